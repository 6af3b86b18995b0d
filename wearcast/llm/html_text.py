"""Main text of web pages by tag-path ratios.

A page is read as a sequence of text blocks, each with the path of elements it
stands in. Blocks with the same path belong together: running prose has paths
with much text and punctuation per block, menus and notices have little. The
two ratios are summed per path, smoothed along the page, multiplied, and held
against a threshold; the paths above it show which part of the page is the
article, and all of that part is returned.

Elements that never hold an article (scripts, navigation, forms, ...) are left
out from the start, by element name, role, class or id. Names are only a hint: an
article inside such an element is kept if the page has no other, and inside an
article an element whose name merely contains a word like "share" is judged by its
own text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never part of the article.
SKIPPED = frozenset("script style head title nav footer aside form template noscript iframe object svg canvas audio "
                    "video button select textarea menu dialog".split())
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset("ad ads advert advertisement banner sponsored promo cookie cookies consent notice popup modal "
                      "newsletter subscribe sidebar widget menu nav navbar navigation breadcrumb breadcrumbs footer "
                      "comment comments disqus respond related share sharing social complementary contentinfo".split())
#: Of these, words that article sections have in their names as well, such as "related-work" or "share-prices".
AMBIGUOUS = frozenset("ad banner menu nav navigation notice related respond share sharing social widget".split())
#: Furniture that may consist of articles of its own.
OTHER_ARTICLES = frozenset("comment comments disqus respond related".split())
#: Elements that hold content whatever their names contain.
CONTENT = frozenset("table pre figure blockquote dl p h1 h2 h3 h4 h5 h6".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on inside a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var".split())
#: A start tag on the left ends an open element on the right, up to a container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
IMPLIED = frozenset({"p"}.union(*CLOSES.values()))
CONTAINERS = frozenset("article main section div ul ol dl table tbody thead blockquote body".split())
PUNCTUATION = re.compile(r"[.,;:!?\u3001\u3002]")
#: Characters of the shortest block that shows an element to hold prose.
LEAST_PROSE = 40
_WORD = re.compile(r"[a-z]+")


class Path(NamedTuple):
    """A node in the tree of element paths."""

    label: str
    parent: int
    article: int  # the outermost article around it, itself included, or -1


class Element(NamedTuple):
    """An open element, with all that its content needs to know of the elements around it."""

    tag: str
    path: int
    left_out: frozenset[str]  # why: words of its name, or the name of the element
    aside: bool  # in an article within page furniture
    doubt: int  # number of the element around it that may be furniture, or -1
    linked: bool
    implied: dict[str, int]  # open elements that a start tag may end, by place


class Block(NamedTuple):
    path: int
    text: str
    aside: bool
    doubt: int
    linked: int  # characters in links


class _Page(HTMLParser):
    """Collects the text blocks outside page furniture and the tree of their paths."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.paths = [Path("", -1, -1)]
        self.numbers: dict[tuple[int, str], int] = {}
        self.open = [Element("", 0, frozenset(), False, -1, False, {})]
        self.count: dict[str, int] = defaultdict(int)  # open elements of each name
        self.doubts = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            top = self.open[-1]
            self.blocks.append(Block(top.path, text, top.aside, top.doubt, self.linked))
        self.text.clear()
        self.linked = 0

    def _path(self, tag: str, name: str, parent: int) -> int:
        label = f"{tag}.{name}"
        if (parent, label) not in self.numbers:
            self.numbers[parent, label] = number = len(self.paths)
            article = self.paths[parent].article
            self.paths.append(Path(label, parent, number if article < 0 and tag in ("article", "main") else article))
        return self.numbers[parent, label]

    def _cut_back(self, place: int) -> None:
        while len(self.open) > place:
            self.count[self.open.pop().tag] -= 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_block()
            ended = [self.open[-1].implied[t] for t in CLOSES.get(tag, set()) | {"p"} if t in self.open[-1].implied]
            if ended:
                self._cut_back(max(ended))
        around = self.open[-1]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        path, left_out, aside, doubt = around.path, around.left_out, around.aside, around.doubt
        if tag not in INLINE:
            path = self._path(tag, named.get("class", ""), path)
        names = " ".join(named.values()).lower()
        words = frozenset(_WORD.findall(names)) & (FURNITURE | {"header"})
        if tag in SKIPPED:
            left_out = frozenset({"element"})
        elif tag in ("article", "main"):
            if left_out and left_out.isdisjoint(OTHER_ARTICLES | {"element"}) and words.isdisjoint(OTHER_ARTICLES):
                left_out, aside = frozenset(), True
        elif not left_out and tag not in INLINE and tag not in ("html", "body"):
            if self.paths[around.path].article < 0:
                left_out = words | {"header"} if tag == "header" else words
            elif not words.isdisjoint(names.split()) or words - AMBIGUOUS - {"header"}:
                left_out = words - {"header"}
            elif words - {"header"} and tag not in CONTENT and doubt < 0:
                doubt = self.doubts
                self.doubts += 1
        implied = {} if tag in CONTAINERS else around.implied
        if tag in IMPLIED:
            implied = implied | {tag: len(self.open)}
        self.open.append(Element(tag, path, left_out, aside, doubt, around.linked or tag == "a", implied))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            if tag not in INLINE:
                self._end_block()
            while self.open[-1].tag != tag:
                self.count[self.open.pop().tag] -= 1
            self._cut_back(len(self.open) - 1)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.text.append(data)
            self.linked += len(data) if self.open[-1].linked else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def content_blocks(self) -> list[tuple[int, str]]:
        """(path, text) of the blocks outside page furniture, in page order."""
        totals = np.zeros((self.doubts, 3), int)
        lengths = [0, 0]
        for block in self.blocks:
            lengths[block.aside] += len(block.text)
            if block.doubt >= 0:
                is_prose = len(block.text) >= LEAST_PROSE and bool(PUNCTUATION.search(block.text))
                totals[block.doubt] += (len(block.text), block.linked, is_prose)
        prose = (totals[:, 1] * 2 < totals[:, 0]) & (totals[:, 2] > 0)  # links and short notices are furniture
        own = any(self.paths[block.path].article >= 0 for block in self.blocks if not block.aside)
        aside = not own and lengths[True] > lengths[False]
        return [(block.path, block.text) for block in self.blocks
                if (aside or not block.aside) and (block.doubt < 0 or prose[block.doubt])]


def path_scores(blocks: list[tuple[int, str]]) -> dict[int, float]:
    """Fused ratio of text and punctuation per block for each path."""
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for path, text in blocks:
        totals[path] += (len(text), 1 + len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([totals[path][:2] / totals[path][2] for path, _ in blocks])
    window = np.array([0.25, 0.5, 0.25])  # a block shares in the ratios of its neighbours
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = sum(weight * padded[k:k + len(ratios)] for k, weight in enumerate(window))
    fused: dict[int, float] = defaultdict(float)
    for (path, _), (text, marks) in zip(blocks, smooth, strict=True):
        fused[path] += text * marks / totals[path][2]
    return fused


def main_text(html: str | None, threshold: float = 1.0) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none.

    A path counts as prose when its score reaches ``threshold`` standard deviations
    of all scores, or is the best. It stands for its article, else for the element around
    the block. That may be the body, as page furniture is left out before.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    blocks, paths = page.content_blocks(), page.paths
    if not blocks:
        return ""
    scores = path_scores(blocks)
    best = max(scores.values())
    least = min(best, threshold * float(np.std(list(scores.values()))) or best)
    prose = {path for path, score in scores.items() if score >= least}
    regions = {paths[p].article if paths[p].article >= 0 else paths[p].parent for p in prose}
    beside = {paths[p].parent for p in prose}
    inside: list[bool] = []
    for number, path in enumerate(paths):  # parents come before their children
        inside.append(number in regions or path.parent >= 0 and inside[path.parent])
    return "\n".join(text for path, text in blocks if inside[path] or path in prose
                     or re.match(r"h[1-6]\.", paths[path].label) and paths[path].parent in beside)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add column ``text`` with the main text of the page in ``html``.

    The whole page is read, broken markup included. A missing or empty page and one
    without an article give an empty text.
    """
    extract = F.pandas_udf(lambda batch: batch.map(main_text).astype(object), "string")
    return pages.withColumn(text, extract(F.coalesce(F.col(html), F.lit(""))))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text and its length for each page."""
    return (extract_main_text(pages.select("page_id", "url", "html")).drop("html")
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
