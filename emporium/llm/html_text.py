"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read as a row of text blocks.  Each block's features give a cost
for calling it content and one for calling it boilerplate; these are its edges
to the two terminals.  Neighbouring blocks are joined by edges that are
stronger the closer they lie in the document tree, so that a short paragraph
follows the long ones around it.  The minimum cut, found as a maximum flow,
is the cheapest labelling of all blocks together.  As the blocks stand in a row,
one pass over them finds the flow, whatever the length of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from emporium.llm.words import bound_batches

SKIPPED = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "select", "textarea", "button", "object"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr"}
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id and role values that mark what isn't the article.
ASIDE = re.compile(
    r"^(ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|"
    r"pager|pagination|popup|promo\w*|related|replies|reply|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toc|toolbar|widget)$"
)
MAIN = re.compile(r"^(article|body|content|entry|main|post|story|text)$")
#: Evidence, in nats, for content.
IN_ARTICLE, IN_MAIN_CLASS, IN_ASIDE, LINKED, PER_WORD, SENTENCE, BIAS = 6.0, 2.0, -14.0, -5.0, 0.08, 1.0, -1.0
SMOOTH = 2.0


class Block(NamedTuple):
    text: str
    linked: float  # share of the characters in links
    inside: tuple[int, ...]  # numbers of the elements around it, from the root down
    context: float


class Page(HTMLParser):
    """Collects the blocks of a page; end tags may be missing."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, float]] = []  # block elements: tag, number, evidence
        self.parts: list[str] = []
        self.linked = self.links = self.count = 0
        self.skipped = ""
        self.depth = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            context = self.open[-1][2] if self.open else 0.0
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), tuple(n for _, n, _ in self.open), context))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag in SKIPPED:
            if tag != "head":
                self.skipped, self.depth = tag, 1
            return
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.flush()
            self.links = 0
            if self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
                self.open.pop()
            if tag not in VOID:
                self.count += 1
                self.open.append((tag, self.count, self.evidence(tag, attrs)))

    def evidence(self, tag: str, attrs: list) -> float:
        value = self.open[-1][2] if self.open else 0.0
        in_article = any(t in ("article", "main") for t, _, _ in self.open)
        # In an article, sections and headings have ids made from their titles, and only a whole name tells what a part is.
        telling = ("class", "role") if in_article and tag in TITLED else ("class", "id", "role")
        named = re.split(r"\s+" if in_article else r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in telling).lower()) if attrs else []
        if tag in ("nav", "aside", "footer", "form", "dialog") or tag == "header" and not in_article or tag not in ("html", "body", "article", "main") and any(map(ASIDE.match, named)):
            return min(value, 0.0) + IN_ASIDE
        if tag in ("article", "main") and not in_article:
            return value + IN_ARTICLE
        return value + IN_MAIN_CLASS * any(map(MAIN.match, named))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SKIPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in BLOCKS:
            self.flush()
            self.links = 0
            tags = [t for t, _, _ in self.open]
            if tag in tags:
                del self.open[len(tags) - 1 - tags[::-1].index(tag) :]

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0

    def finish(self) -> list[Block]:
        self.close()
        self.flush()
        return self.blocks


def content_evidence(block: Block) -> float:
    """How much speaks for a block being content; under 0, for boilerplate."""
    words = block.text.count(" ") + 1
    return BIAS + block.context + LINKED * block.linked + PER_WORD * min(words, 50) + SENTENCE * block.text.endswith((".", "!", "?", "…", ":", '"', "”"))


def kinship(a: Block, b: Block) -> float:
    """Weight of the edge between two neighbouring blocks, by their distance in the tree."""
    shared = 0
    for x, y in zip(a.inside, b.inside):
        if x != y:
            break
        shared += 1
    return SMOOTH / max(1, len(a.inside) + len(b.inside) - 2 * shared)


def content_side(evidence: list[float], joined: list[float]) -> list[bool]:
    """The labels of a minimum cut; ``joined`` holds the edges between neighbours.

    A block passes what flow it has left, or still needs, to the next one, as far
    as the edge carries.  The last block shows what remains; going back from
    there, labels change only across edges that are full.
    """
    left, carried = [], 0.0
    for own, edge in zip(evidence, [*joined, 0.0]):
        left.append(carried + own)
        carried = max(-edge, min(edge, left[-1]))
    out = [False] * len(left)
    for i in range(len(left) - 1, -1, -1):
        full = i == len(left) - 1 or abs(left[i]) > joined[i]
        out[i] = left[i] > 0 if full else out[i + 1]
    return out


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if there are none."""
    page = Page()
    page.feed(html or "")
    blocks = page.finish()
    content = content_side([content_evidence(b) for b in blocks], [kinship(a, b) for a, b in zip(blocks, blocks[1:])])
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html) for html in batch.column("_html").to_pylist()], pa.string())
        yield pa.record_batch([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url and ``text`` of every row of ``pages``; the text is empty where there is no article.

    White space inside a block becomes one space, and character references
    are decoded.  Null pages count as empty ones.  Each row is read on its own.
    """
    bound_batches(pages.sparkSession)
    plain = pages.selectExpr(f"`{id_col}`", f"`{url_col}`", f"`{html_col}` as _html")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields[:2])
    return plain.mapInArrow(_extracted, f"{schema}, text string")
