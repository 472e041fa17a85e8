"""Main text of pages whose layouts the model has not learned from. All pages are made up for the test."""

import pytest

from kpiwright.llm import main_text

FIRST = "The council decided to rebuild the old harbour wall before the winter storms arrive."
SECOND = "Work starts in May and will last for two years, if the money does not run out."
LAYOUTS = {
    "share-price": (
        f"<body><nav><a href=1>Home</a></nav><article><p class=share-price>{FIRST}</p><p class=legal-story>{SECOND}</p></article></body>",
        f"{FIRST}\n{SECOND}",
    ),
    "all linked": (
        f"<body><article><h1>Wall</h1><p><a href=1>{FIRST}</a></p></article><footer>x</footer></body>",
        f"Wall\n{FIRST}",
    ),
    "linked in longer": (
        f"<body><article><h1>Wall</h1><p>{FIRST}</p><p><a href=1>{SECOND}</a></p><p>{FIRST}</p></article></body>",
        f"Wall\n{FIRST}\n{SECOND}\n{FIRST}",
    ),
    "link list in article": (
        f"<body><article><p>{FIRST}</p><ul><li><a href=1>First plan</a></li><li><a href=2>Second plan</a></li></ul><p>{SECOND}</p></article></body>",
        f"{FIRST}\nFirst plan\nSecond plan\n{SECOND}",
    ),
    "aside": (
        f"<body><article><p>{FIRST}</p><aside>Related: other bridges</aside><p>{SECOND}</p></article></body>",
        f"{FIRST}\n{SECOND}",
    ),
    "wordpress": (
        f"<body><div id=page><header id=masthead class=site-header><p class=site-title><a href=/>My blog</a></p><nav class=main-navigation><ul><li><a href=/a>About</a></li></ul></nav></header><div id=content class=site-content><main><article class='post type-post'><header class=entry-header><h1 class=entry-title>Wall</h1></header><div class=entry-content><p>{FIRST}</p><p>{SECOND}</p></div><footer class=entry-footer>Posted in news</footer></article><div id=comments class=comments-area><h2>2 thoughts</h2><ol class=comment-list><li class=comment><p>{SECOND} I agree.</p></li></ol></div></main></div><aside id=secondary class=widget-area><section class=widget><h2>Archives</h2><ul><li><a href=1>May</a></li></ul></section></aside><footer class=site-footer>Proudly made</footer></div></body>",
        f"Wall\n{FIRST}\n{SECOND}",
    ),
    "divs only": (
        f"<body><div class=top><div class=navbar><a href=1>One</a><a href=2>Two</a></div></div><div class=container><div class=row><div class=col-8><h1>Wall</h1><p>{FIRST}</p><p>{SECOND}</p></div><div class='col-4 sidebar'><p>Subscribe now and get the paper for free for a month, every day.</p></div></div></div><div class=footer>Imprint</div></body>",
        f"Wall\n{FIRST}\n{SECOND}",
    ),
    "table layout": (
        f"<body><table><tr><td class=nav><a href=1>Home</a></td><td class=content><h1>Wall</h1><p>{FIRST}</p><p>{SECOND}</p></td></tr></table></body>",
        f"Wall\n{FIRST}\n{SECOND}",
    ),
    "section main": (
        f"<body><header><h2>The Post</h2></header><main id=main><section><h1>Wall</h1><p>{FIRST}</p></section><section><p>{SECOND}</p></section></main><section class=newsletter><p>Get our letter each week, with all that matters in the region.</p></section></body>",
        f"Wall\n{FIRST}\n{SECOND}",
    ),
    "cookie bar": (
        f"<body><div id=cookie-banner><p>We use cookies to make this site work, and for nothing else at all.</p></div><article><h1>Wall</h1><p>{FIRST}</p></article></body>",
        f"Wall\n{FIRST}",
    ),
    "figure quote": (
        f"<body><article><h1>Wall</h1><figure><img src=a><figcaption>The wall in June</figcaption></figure><blockquote><p>{FIRST}</p></blockquote><pre>a  b</pre></article></body>",
        f"Wall\nThe wall in June\n{FIRST}\na b",
    ),
    "ad inside": (
        f"<body><article><p>{FIRST}</p><div class=ad-container><p>Buy boots, now cheaper than ever before in our shop.</p></div><p>{SECOND}</p></article></body>",
        f"{FIRST}\n{SECOND}",
    ),
    "camel": (
        f"<body><div class=siteHeader><a href=/>Home</a></div><div class=articleBody><p>{FIRST}</p><p>{SECOND}</p></div><div class=relatedPosts><a href=1>More walls</a></div></body>",
        f"{FIRST}\n{SECOND}",
    ),
    "dl": (
        f"<body><main><h1>Terms</h1><dl><dt>Wall<dd>{FIRST}<dt>Mole<dd>{SECOND}</dl></main><nav><a href=1>Back</a></nav></body>",
        f"Terms\nWall\n{FIRST}\nMole\n{SECOND}",
    ),
    "form in article": (
        f"<body><article><p>{FIRST}</p><form><label>Your mail</label><input><button>Send</button></form><p>{SECOND}</p></article></body>",
        f"{FIRST}\n{SECOND}",
    ),
}


@pytest.fixture(scope="module")
def model():
    return main_text.train()


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_is_found_whole(model, name):
    page, text = LAYOUTS[name]
    assert main_text.extract(page, model) == text
