"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered by the share of
characters and tags that links hold. The article is the element whose children
(and own text) have the largest sum of densities. An <article> around it belongs to it
as a whole. Elsewhere the lowest density on its path to the body is the threshold for
other parts of the page that consist mostly of links; all others, as headlines and
further sections, belong to the article too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradewise.llm.texts import pieces

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead title tr ul""".split())
# Elements that end an open paragraph or an open element of their own kind.
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())
NOT_CONTENT = frozenset("""script style noscript template head nav footer aside form button select textarea iframe object
    svg canvas audio video dialog menu""".split())
# Words in an element's class or id that name page furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
WHOLE = frozenset(("article", "main"))
# An element with this share of a page's text is furniture by name only beside an article with ARTICLE_SHARE of it.
MOST_FURNITURE = 0.5
ARTICLE_SHARE = 0.1
MOST_LINKS = 0.5


class Node:
    __slots__ = ("tag", "parent", "own", "chars", "links", "tags", "link_tags", "hidden", "named", "whole",
                 "articles", "sum", "density")

    def __init__(self, tag: str, parent: Node | None, hidden: bool):
        self.tag, self.parent, self.hidden = tag, parent, hidden
        self.named = self.whole = False
        self.articles = self.own = self.chars = self.links = self.link_tags = 0
        self.tags = 1
        self.sum = self.density = 0.0


class Page(HTMLParser):
    """Reads a page into nodes in page order and (node, text) runs; a run without text parts blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Node("body", None, False)
        self.nodes, self.runs = [self.at], []
        self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self.end_open({"p"}, BLOCKS - {"p"})
        if tag in SIBLINGS:
            self.end_open(SIBLINGS[tag], LISTS)
        if tag in BLOCKS:
            self.runs.append((self.at, ""))
        if tag in VOID:
            self.at.tags += 1
            self.runs.append((self.at, " "))
            return
        node = Node(tag, self.at, self.at.hidden or self.no_content(tag, attrs))
        named = self.furniture(attrs)
        node.named, node.whole = named and tag not in WHOLE, tag in WHOLE and not named
        self.at = node
        self.nodes.append(node)

    def no_content(self, tag: str, attrs: list) -> bool:
        """Whether an element is no part of an article by its kind."""
        if tag in NOT_CONTENT:
            return True
        return tag not in WHOLE and (any(k == "hidden" for k, _ in attrs) or tag == "header" and not self.inside(WHOLE))

    def furniture(self, attrs: list) -> bool:
        """Whether an element's name is one of page furniture."""
        names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z0-9]+", v.lower())}
        return bool(names & FURNITURE) or "header" in names and not self.inside(WHOLE)

    def inside(self, tags: frozenset[str]) -> bool:
        node = self.at
        while node and node.tag not in tags:
            node = node.parent
        return node is not None

    def end_open(self, tags: set[str], until: frozenset[str]) -> None:
        """Close the nearest open element of the given kinds, unless one of ``until`` stands between."""
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in until:
            node = node.parent
        if node.parent and node.tag in tags:
            self.at = node.parent
            self.runs.append((self.at, ""))

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent
            if tag in BLOCKS:
                self.runs.append((self.at, ""))

    def handle_data(self, data: str) -> None:
        if not self.at.hidden:
            self.at.own += len(data) if data.strip() else 0
            self.runs.append((self.at, data))


def path(node: Node | None) -> list[Node]:
    """The node and all that hold it, up to the body."""
    out = []
    while node:
        out.append(node)
        node = node.parent
    return out


def hide_furniture(nodes: list[Node]) -> None:
    """Hide elements named as furniture, unless they hold an article or most of the page's text."""
    for node in nodes:
        node.chars = node.own
    for node in reversed(nodes):
        node.articles += node.whole and node.chars > 0
        if node.parent:
            node.parent.chars += node.chars
            node.parent.articles += node.articles
    total = nodes[0].chars
    large = [node for node in nodes if node.whole and node.chars >= max(ARTICLE_SHARE * total, 1)]
    for node in nodes:
        if node.parent and node.parent.hidden:
            node.hidden = True
        elif node.named and not node.articles:
            node.hidden = node.hidden or node.chars < MOST_FURNITURE * total or not set(large) <= set(path(node))


def measure(nodes: list[Node]) -> Node:
    """Set every node's density and sum; the node with the largest sum."""
    for node in nodes:
        node.chars = node.own
    for node in reversed(nodes):
        if node.tag == "a":
            node.links, node.link_tags = node.chars, node.tags
        if node.parent and not node.hidden:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags
            up.links += node.links
            up.link_tags += node.link_tags
    body = nodes[0]
    share = body.links / max(body.chars, 1)
    for node in nodes:
        if node.hidden or not node.chars:
            continue
        links = max(node.links, 1)
        base = math.log(node.chars / max(node.chars - node.links, 1) * links + share * node.chars + math.e)
        node.density = node.chars / node.tags * max(
            math.log(node.chars / links * node.tags / max(node.link_tags, 1)) / math.log(base), 0)
        node.sum += node.own
        if node.parent:
            node.parent.sum += node.density
    return max((node for node in nodes if not node.hidden), key=lambda node: node.sum)


def article_nodes(nodes: list[Node]) -> set[Node]:
    """The densest subtree and what belongs to it: all of its <article>, or else the dense or link-poor rest of the page."""
    hide_furniture(nodes)
    best = measure(nodes)
    above = path(best)
    tags = [node.tag for node in above]
    threshold = min(node.density for node in above)
    top = next((tags.index(tag) for tag in ("article", "main") if tag in tags), len(above) - 1)
    around, inside = set(above[1:top + 1]), {best}
    for node in nodes:
        if not node.hidden and (node.parent in inside or node.parent in around and node not in around and (
                "article" in tags or node.links <= MOST_LINKS * node.chars or node.density >= threshold)):
            inside.add(node)
    return inside | around


def main_text(html: str | None) -> str:
    """The article's blocks, white space within each turned into single spaces, joined by line ends."""
    if not html:
        return ""
    page = Page(html)
    inside, blocks, run = article_nodes(page.nodes), [], []
    for node, text in page.runs:
        if text:
            run += [text] if node in inside else []
        elif run:
            blocks.append(" ".join("".join(run).split()))
            run = []
    blocks.append(" ".join("".join(run).split()))
    return "\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text and its length for each row of ``page_id, url, html``.

    A NULL or empty page, or one without an article, gives an empty text;
    repeated rows are each extracted; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    pages = pages.select("page_id", "url", "html")
    return pages.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, "
                                     "text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
