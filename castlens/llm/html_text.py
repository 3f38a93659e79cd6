"""Main text of web pages, by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. Each block has a cost for calling it content and one for
calling it boilerplate, from its tags, its length and its links. Blocks that follow each other or
stand under the same element pay for having different labels. The labelling with the lowest total
cost is a minimum cut of that graph, found by maximum flow: a short paragraph inside an article stays
with it, and a long notice inside a sidebar goes.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlens.sources.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "head", "title", "select", "textarea", "audio", "video"}
#: Those of them that can hold tags, others of their own name too.
NESTING = {"noscript", "template", "svg", "math", "object", "canvas", "select", "audio", "video"}
#: Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold navigation, notices and forms rather than the text itself.
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "header"}
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Parts of class names, ids and roles that tell what an element is for.
BOILERPLATE_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|"
    r"comments?|replies|disqus|share|social|related|recommend\w*|newsletter|subscribe|login|signup|pagination|pager|widget|toolbar|copyright|complementary|contentinfo)"
    r"($|[\s_-])",
    re.I,
)
#: Class names that only tell how the page is laid out, such as "no-sidebar".
LAYOUT_NAMES = re.compile(r"(?<![\w-])(no|has|with|without|hide|show)[_-][\w-]+", re.I)
#: Elements that hold the text itself, whatever their class names say.
UNNAMED = {"html", "body", "main", "article"}
#: An element with a larger share of the page's text is no menu or sidebar, whatever its name.
LARGEST_PART = 0.9
#: An opening of these closes an open element of the same group.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that closing siblings never reaches beyond.
WALLS = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote", "aside", "nav", "header", "footer", "form"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


@dataclass
class Block:
    """A stretch of text between two breaks: its text, the letters within links, its elements."""

    text: str
    linked: int
    path: tuple[int, ...]
    marks: tuple[int, int]
    heading: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    #: Open elements: name, number, and how many content and boilerplate elements enclose it.
    open: list[tuple[str, int, int, int]] = field(default_factory=lambda: [("", 0, 0, 0)])
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    elements: int = 0
    #: Elements that count as boilerplate by their class name, id or role only.
    named: set[int] = field(default_factory=set)

    def text(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self.parts.append(text)
            if self.links:
                self.linked += len(text)

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(Block(text, self.linked, tuple(e[1] for e in self.open), self.open[-1][2:], self.open[-1][0] in HEADINGS))
            self.parts, self.linked = [], 0

    def close(self, name: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == name:
                del self.open[i:]
                return


def _closings(html: str, name: str) -> dict[int, int]:
    """Where the content of each closed element of this name starts and where its closing tag ends."""
    found, opened = {}, []
    for match in re.finditer(rf"<!--.*?(?:-->|\Z)|<(/?){name}(?=[\s/>])((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", html, re.S | re.I):
        if match[1] and opened:
            found[opened.pop()] = match.end()
        elif match[1] == "" and not _is_empty(name, match[2]):
            opened.append(match.end())
    return found


def _is_empty(name: str, attributes: str) -> bool:
    """Whether a tag is a whole element; only drawings and formulas can close themselves."""
    return name in ("svg", "math") and attributes.endswith("/")


def page_blocks(html: str) -> list[Block]:
    """Cut a page into its text blocks; tags may be unclosed, misplaced or broken off."""
    page, at = _Page(), 0
    closings: dict[str, dict[int, int]] = {}
    unclosed = set()
    while match := _TOKEN.search(html, at):
        page.text(html[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if name in HIDDEN and not match[1]:
            if name in NESTING:
                if name not in closings:
                    closings[name] = _closings(html, name)
                at = closings[name].get(at, at)
            elif name not in unclosed:
                end = re.compile(rf"</{name}\s*(?:>|\Z)", re.I).search(html, at)
                if not end:
                    unclosed.add(name)
                at = end.end() if end else len(html) if name in ("script", "style") else at
            continue
        if name == "a":
            page.links = 0 if match[1] else 1
        if name in INLINE:
            continue
        page.end_block()
        if match[1]:
            page.close(name)
        elif name not in VOID:
            while page.open[-1][0] in SIBLINGS.get(name, ()) and page.open[-1][0] not in WALLS:
                page.open.pop()
            attributes = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(match[3])] if match[3] else []
            against = name in BOILERPLATE or any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attributes)
            page.elements += 1
            if not against and name not in UNNAMED and any(BOILERPLATE_NAMES.search(LAYOUT_NAMES.sub("", v)) for _, v in attributes):
                against = True
                page.named.add(page.elements)
            _, _, content, boilerplate = page.open[-1]
            page.open.append((name, page.elements, content + (name in CONTENT), boilerplate + against))
    page.text(html[at:])
    page.end_block()
    _forget_names_of_large_parts(page)
    return page.blocks


def _forget_names_of_large_parts(page: _Page) -> None:
    """Don't count the name of an element that holds nearly all text of the page."""
    sizes = dict.fromkeys(page.named, 0)
    for block in page.blocks:
        for element in page.named.intersection(block.path):
            sizes[element] += len(block.text)
    large = {element for element, size in sizes.items() if size > LARGEST_PART * sum(len(block.text) for block in page.blocks)}
    for block in page.blocks if large else []:
        block.marks = block.marks[0], block.marks[1] - len(large.intersection(block.path))


def block_costs(block: Block) -> tuple[float, float]:
    """(cost of calling the block content, cost of calling it boilerplate)."""
    words = block.text.count(" ") + 1
    links = min(block.linked / len(block.text), 1)
    content, boilerplate = block.marks
    against = 6.0 * min(boilerplate, 2) + 3.0 * links + (1.0 if words < 4 and not block.heading else 0)
    favour = 4.0 * min(content, 1) + min(words / 10, 3.0) * (1 - links) + (1.0 if block.heading else 0.5)
    return against, favour


def minimum_cut(content: list[float], boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label items so that the sum of their costs and of the edges between different labels is least.

    True means content. Maximum flow by shortest augmenting paths, from a source that is joined to each
    item by the cost of calling it boilerplate to a sink that it joins by the cost of calling it content.
    """
    n = len(content)
    source, sink = n, n + 1
    room: list[dict[int, float]] = [{} for _ in range(n + 2)]
    for i in range(n):
        both = min(content[i], boilerplate[i])  # flows straight through
        room[source][i], room[i][source] = boilerplate[i] - both, 0.0
        room[i][sink], room[sink][i] = content[i] - both, 0.0
    for a, b, cost in edges:
        room[a][b] = room[a].get(b, 0.0) + cost
        room[b][a] = room[b].get(a, 0.0) + cost
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(n)]
        ways = {a: iter(list(room[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                path = path[: next(i for i, (x, y) in enumerate(steps) if room[x][y] <= 1e-9) + 1]
                continue
            for b in ways[a]:
                if room[a][b] > 1e-9 and level.get(b) == level[a] + 1:
                    path.append(b)
                    break
            else:
                path.pop()


def main_text(html: str) -> str:
    """The blocks labelled content, one per line."""
    blocks = page_blocks(html)
    costs = [block_costs(b) for b in blocks]
    edges = []
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = block.path[-2] if len(block.path) > 1 else 0
        if i:
            shared = sum(a == b for a, b in zip(block.path, blocks[i - 1].path))
            edges.append((i - 1, i, 0.3 + shared / max(len(block.path), len(blocks[i - 1].path))))
        if last.get(parent, i - 1) < i - 1:
            edges.append((last[parent], i, 0.5))
        last[parent] = i
    labels = minimum_cut([c for c, _ in costs], [b for _, b in costs], edges)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page; a column of that name is replaced.

    White space within a block becomes one space, blocks are joined by line feeds in page order. Null
    and empty pages, and pages without main text, get an empty text. Repeated rows each keep their row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([main_text(h.as_py() or "") for h in batch.column(1)], pa.string())], ["rest", "text"])

    names = [c for c in pages.columns if c != "text"]
    rest = pages.select(F.struct(*[F.col(c) for c in names if c != html_column] or [F.lit(0).alias("none")]).alias("rest"), F.col(html_column).alias("text"))
    found = rest.mapInArrow(run, rest.schema)
    return found.select(*[F.col("rest").getField(c).alias(c) for c in names if c != html_column], "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page, and its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
