"""The main text of web pages, by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them to its ancestors, half as many
with each step. Links discount a container's points. The container with the most points holds the article;
what stands beside it and beside its ancestors stays if it reads like a part of the article.

Tags and names such as "sidebar" or "widget" put an element under suspicion, and its points count for itself
alone. Some pages wrap the article in such an element, though. If it outweighs all that is not suspected, its
name says nothing on that page, and every element under the same name is read like any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.words import slices
from tidelake.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
                    "summary table tbody td tfoot th thead tr ul").split())
UNREAD = frozenset(("button canvas datalist embed head iframe input noscript object script select style svg template "
                    "textarea title").split())
ASIDE = frozenset("aside dialog footer menu nav".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[_-])(?:ad|ads|adv|advert\w*|banner|breadcrumb\w*|consent|cookie\w*|footer|gdpr|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice\w*|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"widget|(?P<readers>comment\w*|disqus|replies))(?=$|[_-])", re.I)
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
CONTAINERS = BLOCKS - {"p"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SIBLING_SHARE = 0.2
FEWEST_POINTS = 3


class Element:
    """An element with its child elements and texts in page order.

    ``doubts`` are the names that put it under suspicion; ``unread`` ones are never part of a text.
    """

    __slots__ = ("tag", "parent", "parts", "unread", "doubts", "dropped", "points", "score", "chars", "linked", "commas", "leads")

    def __init__(self, tag: str, parent: Element | None, unread: bool = False, doubts: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.unread, self.doubts = tag, parent, unread, doubts
        self.parts: list[Element | str] = []
        self.dropped = unread or bool(doubts)

    def worth(self) -> float:
        """Points without the share of linked text."""
        return self.score * (1 - self.linked / max(1, self.chars))


def ancestors(node: Element | None) -> Iterator[Element]:
    """An element and all above it."""
    while node:
        yield node
        node = node.parent


def doubts_about(tag: str, given: dict[str, str | None], in_article: bool) -> frozenset[str]:
    """What speaks against an element: "aside" for its tag or role, "form", and its names up to the telling word.

    Names of reader comments start with "readers:".
    """
    doubts = set()
    if tag in ASIDE or tag == "header" and not in_article or given.get("role") in ASIDE_ROLES:
        doubts.add("aside")
    if tag == "form" or given.get("role") == "form":
        doubts.add("form")
    for name in f"{given.get('class') or ''} {given.get('id') or ''}".split():
        if found := ASIDE_NAMES.search(name):
            doubts.add("readers:" * bool(found["readers"]) + name[:found.end()].lower())
    return frozenset(doubts)


class TreeBuilder(HTMLParser):
    """Builds the tree and mends what pages leave open: a new block ends a paragraph, a new item the last one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)

    def _close(self, tags: set[str], within: frozenset | set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in within:
            if node.tag in tags:
                self.at = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close({"p"}, CONTAINERS)
        if tag in CLOSES:
            self._close(CLOSES[tag], {"ul", "ol", "dl", "table"})
        given = dict(attrs)
        in_article = tag == "header" and any(a.tag in ("article", "main") for a in ancestors(self.at))
        element = Element(tag, self.at, tag in UNREAD or "hidden" in given, doubts_about(tag, given, in_article))
        self.at.parts.append(element)
        if tag not in VOID:
            self.at = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for node in ancestors(self.at):
            if node.tag == tag and node.parent:
                self.at = node.parent
                return
            if node.tag in ("article", "main", "table") and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def elements(root: Element) -> list[Element]:
    """Elements that may hold text, suspected ones too, parents first."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Element) and not p.unread)
    return found


def blocks(root: Element) -> list[str]:
    """Texts of the blocks below an element, in page order, with white space made single."""
    texts, current = [], []
    stack: list[Element | str | None] = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            current.append(part)
        elif part is None or part.tag in BLOCKS or part.tag == "br":
            if part is not None and part.tag == "br":
                current.append(" ")
                continue
            if text := " ".join("".join(current).split()):
                texts.append(text)
            current = []
            if part is not None:
                stack.append(None)
                stack.extend(p for p in reversed(part.parts) if isinstance(p, str) or not p.dropped)
        else:
            stack.extend(p for p in reversed(part.parts) if isinstance(p, str) or not p.dropped)
    if text := " ".join("".join(current).split()):
        texts.append(text)
    return texts


def score(nodes: list[Element]) -> None:
    """Add up points, text and links from the leaves to the root; dropped elements pass nothing on."""
    for node in nodes:
        node.points, node.score, node.chars, node.linked, node.commas, node.leads = 0.0, 0.0, 0, 0, 0, node.tag in ("h1", "main")
    for node in reversed(nodes):
        inline = [p for p in node.parts if isinstance(p, Element) and not p.dropped and p.tag not in BLOCKS]
        own = [p.strip() for p in node.parts if isinstance(p, str)]
        length = sum(map(len, own))
        node.chars += length
        node.commas = sum(text.count(",") for text in own) + sum(i.commas for i in inline)
        if node.tag == "a":
            node.linked = node.chars
        if node.tag in BLOCKS and (length := length + sum(i.chars for i in inline)):
            node.points = 1 + node.commas + min(length / 100, 3)
        passed = node.points + node.score / 2
        if node.tag not in PROSE:
            node.score += node.points
        if node.parent and not node.dropped:
            node.parent.score += passed if node.tag in BLOCKS else node.score
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.leads |= node.leads


def settle_doubts(nodes: list[Element]) -> Element:
    """Clear the names that say nothing on this page, and return the best container outside what stays dropped.

    A name is cleared if an element under it outweighs all unsuspected ones by far. Navigation, footers and the like
    are never cleared, and reader comments only where they wrap the page's heading.
    """
    cleared: set[str] = set()
    while True:
        score(nodes)
        best, wrapper, most = nodes[0], None, 0.0
        within: dict[Element, Element | None] = {nodes[0]: None}
        for node in nodes[1:]:
            outer = within[node.parent]
            within[node] = outer = node if node.dropped and (outer is None or "aside" not in outer.doubts) else outer
            worth = node.worth()
            if outer is None:
                best = node if worth > best.worth() else best
            elif worth > most and "aside" not in outer.doubts and (outer.leads or not any(d.startswith("readers:") for d in outer.doubts)):
                wrapper, most = outer, worth
        if wrapper is None or most < FEWEST_POINTS or most * SIBLING_SHARE <= best.worth():
            return best
        cleared |= wrapper.doubts
        for node in nodes:
            node.dropped = bool(node.doubts - cleared)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line. Empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    node = best = settle_doubts(elements(builder.root))
    enough = min(SIBLING_SHARE * best.worth(), FEWEST_POINTS)
    in_article = any(a.tag in ("article", "main") for a in ancestors(best.parent))
    while node.parent:
        in_article = in_article and node.tag not in ("article", "main")
        loose = in_article or node.parent.points >= enough

        def belongs(part: Element | str) -> bool:
            if isinstance(part, str) or part.tag not in BLOCKS:
                return loose
            if part.dropped or in_article:
                return not part.dropped
            return part.linked * 4 <= part.chars and (part.tag in PROSE or part.leads or part.worth() >= enough)

        node.parent.parts = [part for part in node.parent.parts if part is node or belongs(part)]
        node = node.parent
    return "\n".join(blocks(builder.root))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page. ``pages`` needs page_id, url and html; one row per input row. NULL or
    empty pages give an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts})

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
