"""Small invented web pages that teach the main-text model.

``keep`` marks an element whose text belongs to the article, ``drop`` one inside
it that doesn't; everything below an element follows it.
"""

PAGES = (
    """<html><body><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><div class=ad>Buy two, pay for one.</div>
    <article keep><h1>Rain ends the drought</h1><p>After seven dry weeks the first rain fell on Monday night, and the rivers rose.</p>
    <p>Good.</p><p>Farmers had waited since early spring; most of the young wheat was already lost by then.</p></article>
    <footer>&copy; Daily Post</footer></body></html>""",
    """<html><body><header><a href=/>The Gazette</a><form><input><button>Search</button></form></header>
    <div id=main><div class=content keep><h2>A bridge reopens</h2><p>The old bridge carries traffic again. Repairs took two years and cost more than planned.</p>
    <ul><li>Two lanes for cars</li><li>One path for bicycles and walkers</li></ul><p>A ferry had served the town meanwhile.</p></div>
    <div class=sidebar><h3>Most read</h3><ul><li><a href=1>Storm warning</a><li><a href=2>Vote today</a></ul></div></div>
    <div class=footer><p>Contact us, terms, privacy</p></div></body></html>""",
    """<html><body><div class="cookie-notice"><p>We use cookies to improve this site. Please accept them.</p><button>Accept</button></div>
    <main keep><h1>How bees find home</h1><p>Bees remember landmarks and the angle of the sun, as a long series of experiments has shown.</p>
    <blockquote>They do not count, but they compare.</blockquote><table><tr><td>Day</td><td>Flights</td></tr></table>
    <aside drop><p>Subscribe to our newsletter for more stories like this one.</p></aside>
    <section class=comments drop><h3>Comments</h3><div class=comment><p>Great article, I learned a lot from it, thank you very much!</p></div>
    <div class=comment><p>My grandfather kept bees and would have agreed.</p></div></section></main></body></html>""",
    """<html><body><div class=menu><a href=a>Start</a> <a href=b>Shop</a></div><div class=post keep>
    <p>We walked along the coast for three days and met nobody but a fisherman and his dog.</p>
    <p>On the last evening the wind turned, and we slept in a barn.</p><div class=share drop><a href=x>Share</a> <a href=y>Pin</a></div>
    <pre>km 12 harbour</pre></div><div id=comments><p>Where did you start? I would like to do the same walk next year.</p></div>
    <div class=related><h4>You may also like</h4><a href=1>Ten hikes</a></div></body></html>""",
    """<html><body><div><div><p>Login</p></div><div keep><h1>Notes on bread</h1><p>Flour, water and salt are enough if there is time. Leave the dough overnight.</p>
    <p>Bake it hot, and do not open the oven before it is brown all over.</p></div></div>
    <section class="promo banner"><p>Only today: knives at half price in our shop!</p></section></body></html>""",
    """<html><body><nav class=breadcrumb><a href=/>Home</a> / <a href=/s>Science</a></nav><article class=story keep>
    <section><h2>Ice</h2><p>The sheet is two kilometres thick and moves towards the sea by a hand's width each day.</p></section>
    <section><h2>Water</h2><p>Below it lies a lake.</p><figure><figcaption>The camp in March</figcaption></figure></section>
    <div class="advert" drop><p>Warm boots for cold days, now in all sizes.</p></div><form drop><label>Your mail</label><button>Send</button></form>
    </article><aside><p>About the author: she writes on science.</p></aside><footer><p>Imprint</p></footer></body></html>""",
    """<html><body><article keep><h1>The last tram</h1><p>It left the depot at midnight, full of people who had ridden it as children.</p></article>
    <section id=comments><h2>Comments</h2><ol><li class=comment><p>I drove this line for thirty years and still dream of the bend at the mill.</p>
    <p>Thank you for writing about it, nobody else did.</p></li><li class=comment><p>The new buses are late every single day, bring the tram back please.</p></li>
    <li class=comment><p>Does anybody know what happened to the old ticket machines from the seventies?</p><div class=reply><p>They are in the museum by
    the harbour, on the second floor next to the maps.</p></div></li></ol></section></body></html>""",
    """<html><body><aside class=sidebar><div><h3>About</h3><p>This site is run by volunteers who love old gardens, and it has no other income than gifts.</p></div>
    <div><p>Our next meeting takes place in the town hall on the first Sunday of May, bring seeds.</p></div></aside>
    <article keep><h1>Pruning roses</h1><p>Cut above an outward bud.</p><p>Never prune in frost.</p><div><p>Burn what is sick.</p></div></article>
    <div class=notice><p>Due to maintenance this site will not be available on Tuesday night between two and four.</p><p>We are sorry for any trouble that this may cause.</p></div>
    <footer><div><p>All texts may be shared under the terms of the licence that is linked at the end of this page.</p><p>Printed on request and sent by post.</p></div></footer></body></html>""",
    """<html><body><header><div><p>The independent weekly for the whole valley, read in every house since the year of the flood.</p></div></header>
    <div class=article keep><p>The council met.</p><p>It voted for the school.</p><p>Nobody spoke against it.</p></div>
    <div class="ads"><div><p>Windows that keep the cold out and the warmth in, fitted within a week by our own people.</p></div><div><p>Second pair of glasses free until the end of the month.</p></div></div>
    <form><p>Tell us what you think about this page, and we will answer as soon as we can.</p><label>Name</label></form></body></html>""",
    """<html><body><nav><a href=/>Front page</a><a href=/m>Markets</a></nav><article keep><header><h1>Shares fall</h1></header>
    <p class="share-price">The paper maker lost a tenth of its value within an hour on Friday.</p><p><a href=2>A year ago the same mill had been the pride of the exchange and of its town.</a></p>
    <p class=legal-story>A court will now decide who has to pay.</p><aside drop><h3>Related</h3><ul><li><a href=3>Other mills</a></li></ul></aside><aside drop>More: paper in numbers</aside>
    <h2>Sources</h2><ul><li><a href=4>Report of the exchange</a></li><li><a href=5>Letter of the owners</a></li></ul></article>
    <div class="share-links"><a href=6>Send</a></div><footer><p>All rights reserved</p></footer></body></html>""",
    """<html><body><div class=page-header><a href=/>The Valley</a></div><div class=post-body keep><h1>Well water</h1><p>It is <a href=1>clean again</a>.</p>
    <p class="comment-free">The village drinks it since Monday, and nobody has fallen ill so far.</p><aside drop><p>Read also: how deep is the well?</p></aside>
    <p><a href=2>The laboratory has published all of its figures.</a></p></div><div class=menu><p><a href=3>Water</a></p><p><a href=4>Roads</a></p></div></body></html>""",
    """<html><body><nav><a href=/>Home</a></nav><article keep><h2>Ferry stops</h2><p><a href=1>The ferry will not run this winter, says a short note on its website.</a></p></article>
    <article keep><h2>Snow</h2><p>The pass is closed from tonight until further notice, and the bus turns at the inn.</p>
    <div class="ad-box" drop><p>New tyres for less than you think, and fitted while you wait.</p></div><p>Ploughs are out.</p>
    <div class="promo" drop><p>Win a week in the sun: answer three questions about our paper.</p></div></article><footer>Imprint</footer></body></html>""",
)
