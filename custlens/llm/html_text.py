"""Main text of web pages, found with a probabilistic model over the tree of their elements."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from math import exp, log
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from custlens.llm.common import map_texts
from custlens.sources.tables import read_table

LABELLED_PAGES = "labelled_pages.html"
SMOOTHING = 0.5  # added to feature counts
EPOCHS, STEP = 60, 0.1

# Elements that start a block of their own; the others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p page pre search"
    " section summary table tbody td tfoot th thead title tr ul".split()
)
# Never text, whatever the model says.
SILENT = frozenset(
    "annotation annotation-xml applet audio button canvas datalist embed iframe input noembed noframes noscript object script"
    " select style svg template textarea title video".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag on the left ends an open element on the right (up to the nearest list, table or section).
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
SCOPES = frozenset("ol ul dl table select article section div main aside nav".split())
RULE = -3  # in place of a block: a horizontal rule between two
SPACE = re.compile(r"\s+")
NAME_PARTS = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("attributes", "linked", "parent", "size", "tag")

    def __init__(self, tag: str, parent: int, attributes: dict[str, str | None]):
        self.tag, self.parent, self.attributes = tag, parent, attributes
        self.size = self.linked = 0


class PageTree(HTMLParser):
    """The block elements of a page in page order, and its text as (block, text) runs.

    Copes with markup that leaves elements open or closes ones that are not
    open.  Comments and declarations are no text.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1, {})]
        self.runs: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        # How many of each element are open: blocks in all, others within each open block.
        self.n_open = Counter(["html"])
        self.inline = [Counter()]
        self.links = self.silent = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.runs.append((self.open[-1][1], " "))
        if tag in BLOCKS and tag != "html":
            self._end_open({"p"} | ENDS.get(tag, set()))
        if tag == "hr":
            self.runs.append((RULE, ""))
        if tag in EMPTY or tag == "html":
            return
        at = self.open[-1][1]
        if tag in BLOCKS:
            self.elements.append(Element(tag, at, dict(attributes)))
            at = len(self.elements) - 1
        self.links += tag == "a"
        self.silent += tag in SILENT
        self.open.append((tag, at))
        if tag in BLOCKS:
            self.n_open[tag] += 1
            self.inline.append(Counter())
        else:
            self.inline[-1][tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag doesn't reach beyond its block; and pages may close thousands of elements they never opened.
        if not (self.n_open if tag in BLOCKS else self.inline[-1])[tag]:
            return
        self._pop_to(next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), len(self.open)))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            at = self.open[-1][1]
            self.runs.append((at, data))
            length = len(data.strip())
            self.elements[at].size += length
            if self.links:
                self.elements[at].linked += length

    def _end_open(self, tags: set[str]) -> None:
        if not any(self.n_open[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self._pop_to(i)
                return
            if self.open[i][0] in SCOPES:
                return

    def _pop_to(self, depth: int) -> None:
        for tag, _ in reversed(self.open[depth:]):
            if tag in BLOCKS:
                self.n_open[tag] -= 1
                self.inline.pop()
            else:
                self.inline[-1][tag] -= 1
            self.links -= tag == "a"
            self.silent -= tag in SILENT
        del self.open[depth:]


def features(element: Element) -> tuple[str, ...]:
    """What the model sees of an element: its tag, its names, and whether it holds text or links."""
    if element.parent < 0:
        return ("bare", "bare text" if element.size else "")
    kind = "" if not element.size else "links" if element.linked * 2 > element.size else "text"
    if not element.attributes:
        return (element.tag, kind)
    return (element.tag, kind, *(element.attributes.get(k) or "" for k in ("class", "id", "role")))


def evidence(seen: tuple[str, ...]) -> list[str]:
    """The features as separate pieces of evidence; names are split into words."""
    names = NAME_PARTS.findall(" ".join(seen[2:]).lower())
    return [*(f"tag {t}" for t in seen[:1] if t != "bare"), *filter(None, seen[1:2]), *(f"name {n}" for n in dict.fromkeys(names))]


class ContentModel:
    """Potentials of a tree-structured model in which each element is content (1) or not (0).

    Elements have potentials for their features, and each parent and child
    share one that depends on both labels and the parent's tag.  All start as
    smoothed frequencies in labelled pages; the features' potentials are then
    fitted by gradient steps, so that the marginals match the labels.
    """

    def __init__(self, pages: list[tuple[list[Element], list[int]]]):
        counts, totals = defaultdict(lambda: [0, 0]), [0, 0]
        pairs, by_tag = [[1.0, 1.0], [1.0, 1.0]], defaultdict(lambda: [[0, 0], [0, 0]])
        for elements, labels in pages:
            for element, label in zip(elements, labels, strict=True):
                totals[label] += 1
                for feature in evidence(features(element)):
                    counts[feature][label] += 1
                if element.parent >= 0:
                    pairs[labels[element.parent]][label] += 1
                    by_tag[elements[element.parent].tag][labels[element.parent]][label] += 1
        self.evidence = {
            f: log((n[1] + SMOOTHING) / (totals[1] + SMOOTHING)) - log((n[0] + SMOOTHING) / (totals[0] + SMOOTHING))
            for f, n in counts.items()
        }
        whole = sum(labels[0] for _, labels in pages)
        self.whole_page = (whole + SMOOTHING) / (len(pages) - whole + SMOOTHING)
        # For a child of either label under a parent that isn't content, then under one that is.
        self.usual = [n / sum(row) for row in pairs for n in row]
        self.known: dict[tuple[str, ...], float] = {}
        self.pairs = {}
        for tag, seen in by_tag.items():
            self.pairs[tag] = [(seen[i // 2][i % 2] + usual) / (sum(seen[i // 2]) + 1) for i, usual in enumerate(self.usual)]

        for _ in range(EPOCHS):
            for elements, labels in pages:
                self.known.clear()
                for element, label, chance in zip(elements, labels, self.marginals(elements), strict=True):
                    for feature in evidence(features(element)):
                        self.evidence[feature] += STEP * (label - chance)

    def odds(self, seen: tuple[str, ...]) -> float:
        """Odds of content from an element's own features; remembered, as pages repeat them."""
        if seen not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[seen] = exp(max(-30.0, min(30.0, sum(self.evidence.get(f, 0.0) for f in evidence(seen)))))
        return self.known[seen]

    def marginals(self, elements: list[Element]) -> list[float]:
        """The chance that each element is content, by passing messages up the tree and down again."""
        pairs = [self.pairs.get(elements[e.parent].tag, self.usual) for e in elements]
        local = [self.odds(features(e)) for e in elements]
        # Odds of content: from an element's own features and its children's messages.
        below = local[:]
        message = [1.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            stay, turn, lose, keep = pairs[i]
            message[i] = (lose + keep * below[i]) / (stay + turn * below[i])
            parent = elements[i].parent
            below[parent] = max(1e-30, min(1e30, below[parent] * message[i]))
        total = below[:]
        total[0] *= self.whole_page
        for i in range(1, len(elements)):
            stay, turn, lose, keep = pairs[i]
            parent = total[elements[i].parent] / message[i]
            total[i] = below[i] * (turn + keep * parent) / (stay + lose * parent)
        return [t / (1 + t) for t in total]


def train_model(pages: str) -> ContentModel:
    """Fit the model to ``<page>`` elements in which ``main`` attributes mark content and exceptions."""
    labelled = []
    for whole, page in re.findall(r'(?s)<page( main="1")?>(.*?)</page>', pages):
        elements = PageTree(page).elements
        elements[0].attributes["main"] = "1" if whole else None
        labels: list[int] = []
        for element in elements:
            inherited = labels[element.parent] if element.parent >= 0 else 0
            labels.append(int(element.attributes.get("main") or inherited))
        labelled.append((elements, labels))
    return ContentModel(labelled)


def main_text(html: str | None, model: ContentModel) -> str:
    """The article's blocks in page order, one on each line."""
    if not html:
        return ""
    page = PageTree(html)
    chances = model.marginals(page.elements)
    blocks: list[str] = []
    at, parts = -1, []
    for owner, text in [*page.runs, (-2, "")]:
        if owner != at:
            if parts and (block := SPACE.sub(" ", "".join(parts)).strip()):
                blocks.append(block)
            at, parts = owner, []
        if owner >= 0 and chances[owner] > 0.5:
            parts.append(text)
    return "\n".join(blocks)


def extract_text(pages: DataFrame, keep: list[str], html: str = "html", labelled: str | None = None) -> DataFrame:
    """Add ``text``, the main text of each page's HTML, to the columns in ``keep``.

    The article stays; menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and reader comments go.  Character references are decoded
    and white space within a block becomes one space.  ``labelled`` holds the
    training pages; by default those in ``labelled_pages.html``.

    Null, empty and text-free pages give an empty text; markup errors are
    tolerated; repeated rows are each extracted; other columns are ignored.
    """
    model = train_model(labelled or Path(__file__).with_name(LABELLED_PAGES).read_text(encoding="utf-8"))
    return map_texts(pages, keep, html, lambda batch: {"text": [main_text(h, model) for h in batch]}, "text STRING")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(read_table(spark, root, "pages"), ["page_id", "url"])
    return texts.selectExpr("page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars")
