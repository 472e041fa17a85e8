"""Extract the main text of web pages with a tree-structured graphical model."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from kpiwright.llm.common import with_python
from kpiwright.llm.labelled_pages import PAGES

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|<[!?][^>]*>""", re.DOTALL)
_CUE = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What decides where a script ends: one that it writes out within a comment has an end tag of its own.
_SCRIPT = re.compile(r"<!--(?!-*>)|-->|<(/?)script(?=[\s/>])[^>]*>?", re.IGNORECASE)
#: Elements whose content is never text of the page.
_SILENT = frozenset("script style title noscript template textarea iframe svg object select datalist".split())
_SILENT_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE) for name in _SILENT}
#: Elements that hold nothing. An option outside a list of choices counts as one, since its end tag may be missing.
_VOID = frozenset("area base br col embed hr img input link meta option source track wbr".split())
#: Elements that run within a line; all others begin and end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label link mark meta q ruby rp rt s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements of formulas; they run within a line and belong to the text around them, whatever their classes.
_FORMULA = frozenset(
    "math annotation maction annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: An element of the first kind ends an open one of the second kind, unless a third one lies between.
_P_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_FENCE = frozenset("ul ol dl table div article section main aside body button td th blockquote".split())
#: Words in class, id and role names that hint at either side.
_BOILERPLATE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie copyright disclaimer discussion disqus footer header legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion recommended related reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT = frozenset("article body content entry main post story text".split())
#: Words that say where or how an element is shown and nothing about what it holds.
_LAYOUT = frozenset("area bar block bottom box button buttons col column container desktop group head inner item items left link links list mobile outer row section site top right wrap wrapper".split())
_KINDS = {
    **dict.fromkeys("article main".split(), "article"),
    **dict.fromkeys("nav footer aside menu dialog".split(), "frame"),
    **dict.fromkeys("header address".split(), "head"),
    **dict.fromkeys("form button input fieldset label".split(), "form"),
    **dict.fromkeys("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split(), "prose"),
    **dict.fromkeys("html head body".split(), "page"),
    **dict.fromkeys("ul ol".split(), "list"),
}

#: Times that a move within the surroundings counts in training.
FRAME_WEIGHT = 2


@dataclass
class Page:
    """The DOM nodes of a page in document order, and its text by block.

    Inline elements without a class, id or role belong to the node around them.
    """

    parent: list[int] = field(default_factory=lambda: [-1])
    kind: list[str] = field(default_factory=lambda: ["page"])
    cue: list[str] = field(default_factory=lambda: ["none"])
    marks: list[str] = field(default_factory=lambda: [""])
    chars: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


@cache
def _cue(attributes: str) -> str:
    """What the names of an element hint at.

    A name counts as a whole: ``share-box`` is boilerplate, but ``share-price`` can be anything,
    since only one of its words is.
    """
    hints = set()
    for name in " ".join("".join(groups) for groups in _CUE.findall(attributes)).split():
        words = {w.lower() for w in _WORD.findall(name)} - _LAYOUT
        if words & _BOILERPLATE:
            hints.add("boilerplate" if words <= _BOILERPLATE | _CONTENT else "unclear")
        elif words & _CONTENT:
            hints.add("content")
    return next((hint for hint in ("boilerplate", "content", "unclear") if hint in hints), "none")


def _after_silent(source: str, name: str, at: int) -> int:
    """Where a silent element ends whose content begins at ``at``; nothing but its own end tag counts as markup there."""
    if name != "script":
        end = _SILENT_END[name].search(source, at)
        return end.end() if end else len(source)
    comment = inner = False
    for mark in _SCRIPT.finditer(source, at):
        if mark[1] is None:
            comment = mark[0] == "<!--"
            inner = inner and comment
        elif not mark[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return mark.end()
    return len(source)


def parse(source: str) -> Page:
    page, stack, at, links = Page(), [("", 0)], 0, 0
    while tag := _TAG.search(source, at):
        name = (tag[2] or "").lower()
        if tag.start() > at:
            _add(page, stack[-1][1], source[at : tag.start()], links)
        at = tag.end()
        if not name:
            continue
        block = name not in _INLINE and name not in _FORMULA
        if block and page.blocks[-1]:
            page.blocks.append([])
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                links -= sum(n == "a" for n, _ in stack[depth:])
                del stack[depth:]
            continue
        if name == "br":
            page.blocks[-1].append((stack[-1][1], " "))
        if name in _VOID:
            continue
        if name in _SILENT:
            if not tag[3].endswith("/"):
                at = _after_silent(source, name, at)
            continue
        ends = _ENDS.get(name, ()) if name not in _P_ENDS else ("p",)
        for i in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[i][0] in ends:
                links -= sum(n == "a" for n, _ in stack[i:])
                del stack[i:]
            elif stack[i][0] in _FENCE:
                break
        node = stack[-1][1]
        if block or (tag[3] and name != "a" and name not in _FORMULA and _CUE.search(tag[3])) or name == "label":
            page.parent.append(node)
            page.kind.append(_KINDS.get(name, "other"))
            page.cue.append(_cue(tag[3]) if tag[3] else "none")
            page.marks.append(tag[3])
            page.chars.append(0)
            page.linked.append(0)
            node = len(page.parent) - 1
        links += name == "a"
        stack.append((name, node))
    if at < len(source):
        _add(page, stack[-1][1], source[at:], links)
    return page


def _add(page: Page, node: int, text: str, links: int) -> None:
    page.blocks[-1].append((node, text))
    size = len(text.strip())
    page.chars[node] += size
    if links:
        page.linked[node] += size


def _features(page: Page) -> list[tuple[tuple[str, str], ...]]:
    """What each node shows of itself: its kind, the hint in its names, its own text's length, and the links around it.

    Links are judged by their share of all text in the element above, and for an entry of a
    list in the one around the list. So a linked sentence or a list of sources does not stand out from its article.
    """
    found, chars, linked = [], page.chars[:], page.linked[:]
    for i in range(len(chars) - 1, 0, -1):
        chars[page.parent[i]] += chars[i]
        linked[page.parent[i]] += linked[i]
    for i, (kind, cue, own) in enumerate(zip(page.kind, page.cue, page.chars, strict=True)):
        length = "none" if not own else "short" if own < 60 else "long"
        above = max(page.parent[i], 0)
        above = page.parent[above] if page.kind[above] == "list" else above
        links = "many" if linked[i] * 2 > chars[i] and linked[above] * 2 > chars[above] else "few"
        found.append((("kind", kind), ("cue", cue), ("text", length), ("links", links)))
    return found


@dataclass
class TreeModel:
    """Potentials in log odds or logs: ``of`` a feature, and ``edge[parent][child]`` for the classes 0 and 1."""

    of: dict[tuple[str, str], float]
    edge: list[list[float]]

    def marginals(self, page: Page) -> list[float]:
        """Probability that each node is content, by sum-product messages up and down the tree.

        Nodes are in document order, so children always follow their parents.
        """
        (a, b), (c, d) = self.edge
        n = len(page.parent)
        own = [exp(sum(self.of.get(f, 0.0) for f in fs)) for fs in _features(page)]
        up = [1.0] * n  # odds that a node's subtree sends to its parent
        for i in range(n - 1, 0, -1):
            x = own[i]
            up[i] = (c + d * x) / (a + b * x)
            p = page.parent[i]
            own[p] = min(max(own[p] * up[i], 1e-12), 1e12)
        odds = own[:]
        for i in range(1, n):
            rest = odds[page.parent[i]] / up[i]  # what the parent knows without this child
            odds[i] = min(max(own[i] * (b + d * rest) / (a + c * rest), 1e-12), 1e12)
        return [x / (1 + x) for x in odds]


def train(pages: tuple[str, ...] = PAGES, smooth: float = 0.5) -> TreeModel:
    """Estimate the potentials from pages whose elements are marked ``keep`` or ``drop``.

    Real pages have several times as many elements around the article as the
    short training pages, so moves within that part count ``FRAME_WEIGHT`` times.
    """
    shown: tuple[Counter, Counter] = Counter(), Counter()
    moves = [[smooth, smooth], [smooth, smooth]]
    for source in pages:
        page, labels = parse(source), [0]
        for i in range(1, len(page.parent)):
            marks = set(page.marks[i].split())
            labels.append(1 if "keep" in marks else 0 if "drop" in marks else labels[page.parent[i]])
            moves[labels[page.parent[i]]][labels[i]] += 1 if labels[page.parent[i]] or labels[i] else FRAME_WEIGHT
        for label, features in zip(labels, _features(page), strict=True):
            shown[label].update(features)
    groups: dict[str, set] = {}
    for f in shown[0] | shown[1]:
        groups.setdefault(f[0], set()).add(f)
    of = {}
    for names in groups.values():
        total = [sum(shown[y][f] + smooth for f in names) for y in (0, 1)]
        of |= {f: log((shown[1][f] + smooth) / total[1]) - log((shown[0][f] + smooth) / total[0]) for f in names}
    return TreeModel(of, [[x / sum(row) for x in row] for row in moves])


def extract(source: str | None, model: TreeModel) -> str:
    """The page's main text, one line for each block."""
    if not source:
        return ""
    page = parse(source)
    kept = [p > 0.5 for p in model.marginals(page)]
    blocks = (" ".join(html.unescape("".join(text for node, text in block if kept[node])).split()) for block in page.blocks)
    return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame, *, html_col: str = "html", into: str = "text", model: TreeModel | None = None) -> DataFrame:
    """Add the main text of every page as column ``into``.

    Null and empty pages, and pages without an article, give an empty text.
    Broken markup is read as browsers do in the common cases (unclosed
    paragraphs, list items and cells, stray end tags). Formulas give the text of
    their symbols in order, within their line. The model is trained on
    ``labelled_pages`` unless another one is given.
    """
    with_python(pages)
    model = model or train()

    @pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        return pd.Series([extract(x, model) for x in sources], dtype=object)

    return pages.withColumn(into, main_text(html_col))
