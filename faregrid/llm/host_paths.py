"""Main text of web pages by the container path that a host's pages agree on.

Pages of one host mostly share a template.  Every page names the container
that holds most of its running text, as a path of tags and classes without
numbers; the pages of a host vote, and each page is read again through the
winning path.  Names such as ``share`` or ``header`` guide the vote, but within
the winning container only parts that are plainly something else are left out.
A page that lacks the winning container keeps its own best one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.llm.storage import keep

#: Elements whose content is never text of the page.
SILENT = {"head", "script", "style", "noscript", "template", "iframe", "object", "svg", "math", "select", "textarea", "button", "canvas", "audio", "video"}
#: Elements around the main text that hold menus, headers, footers, sidebars and forms.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
#: Words in a class or id that name such parts, notices, adverts and reader comments.
AROUND_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|side-?bar|widgets?|"
    r"cookies?|consent|notices?|popup|modal|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|comments?|disqus|replies|respond|pagination|pager|login|signup)(?![a-z])")
#: Whole class names and ids of parts that are left out even within the main text.
WITHIN = re.compile(
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|nav|menu|breadcrumbs?|side-?bar|cookies?|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|"
    r"comments?|disqus|replies|respond|pagination|pager|login|signup)(?:[-_]?(?:area|bar|block|box|buttons?|container|form|links?|list|posts?|section|slot|stories|thread|unit|wrapper))*")
#: Words among them for texts that stand beside the main text, however long they are.
BESIDE = re.compile(r"cookie|consent|notice|comment|disqus|repl|respond|footer|aside|dialog|contentinfo")
#: Elements that a head can hold; any other ends it.
IN_HEAD = {"html", "head", "title", "base", "link", "meta", "style", "script", "noscript", "template"}
#: Elements that hold one line of text or no content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin and end a block of text.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "dt", "dd", "td", "th", "caption", "figcaption", "address", "summary"}
#: Elements that hold blocks.
CONTAINERS = {"html", "body", "div", "main", "article", "section", "table", "tbody", "thead", "tr", "ul", "ol", "dl", "figure", "details", "center", "fieldset"}
#: Open elements that a new one of the same group ends.
SIBLINGS = [{"p", "h1", "h2", "h3", "h4", "h5", "h6"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}]


def running(text: str, linked: int) -> int:
    """Characters of running text in a block; none in a list of links."""
    return max(0, len(text) - 2 * linked)


@dataclass(slots=True)
class Part:
    """A container, or an element that seems to stand around the main text."""

    parent: int
    tag: str
    path: str  # digest of the tags and classes down to here, of one length however deep the part lies
    container: bool
    name: str | None = None  # why it seems to stand around the main text
    within: bool = False  # whether that also holds within the main text


class Page(HTMLParser):
    """The blocks of one page, ``(text, linked characters, part, whether a main heading)``, and the tree of its parts.

    Work grows with the page's length, however deep its elements are nested.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts = [Part(-1, "", "", False)]
        self.open: list[tuple[str, int]] = []  # tag and innermost part
        self.frame: list[int] = []  # depths of open blocks and of elements around them
        self.tags: Counter = Counter()  # open elements by tag
        self.hidden = 0  # depth at which a part without text of the page began, plus one
        self.blocks: list[tuple[str, int, int, bool]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()
        self.sizes = [running(text, linked) for text, linked, _, _ in self.blocks]
        self.settle_names()
        beside = self.down(False, lambda part, above: above or part.name is not None)
        self.shown = [not beside[block[2]] for block in self.blocks]

    def down(self, top, step) -> list:
        """A value for each part from the one of the part around it."""
        values = [top]
        for part in self.parts[1:]:
            values.append(step(part, values[part.parent]))
        return values

    def settle_names(self) -> None:
        """Clear the names of parts that hold most of the page's running text, alone or with others of the same name."""
        total = sum(self.sizes)

        def most(name: str) -> float:
            return total * (0.95 if BESIDE.search(name) else 0.5)

        held = [0] * len(self.parts)
        for size, block in zip(self.sizes, self.blocks):
            held[block[2]] += size
        for n in range(len(self.parts) - 1, 0, -1):
            part = self.parts[n]
            held[part.parent] += held[n]
            if part.name and held[n] > most(part.name):
                part.name, part.within = None, False
        names = self.down(frozenset(), lambda part, above: above if part.name is None or part.name in above else above | {part.name})
        together: Counter = Counter()
        for size, block in zip(self.sizes, self.blocks):
            together.update(dict.fromkeys(names[block[2]], size))
        for part in self.parts:
            if part.name and together[part.name] > most(part.name):
                part.name, part.within = None, False

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append((text, min(self.linked, len(text)), self.open[-1][1] if self.open else 0, self.tags["h1"] > 0))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.end(len(self.open) - 1)
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        framing = tag in BLOCKS or tag in CONTAINERS or tag in AROUND or tag in SILENT
        if framing:
            self.end_block()
            for group in SIBLINGS:
                if tag in group or group is SIBLINGS[0] and tag in CONTAINERS | AROUND:
                    self.end_sibling(group)
            self.frame.append(len(self.open))
        given = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
        names = f"{given.get('class', '')} {given.get('id', '')}"
        word = tag not in ("html", "body", "main", "article") and AROUND_WORDS.search(names)
        role = given.get("role") in ("navigation", "banner", "contentinfo", "complementary", "search")
        inner = self.open[-1][1] if self.open else 0
        if tag in CONTAINERS or word or role or tag in AROUND:
            step = tag + "".join(f".{c}" for c in sorted(set(re.sub(r"\d+", "#", given.get("class", "")).split())))
            path = blake2b(f"{self.parts[inner].path}>{step}".encode("utf-8", "replace"), digest_size=12).hexdigest()
            name = word[0].strip(" -_") if word else given["role"] if role else tag if tag in AROUND else None
            within = tag in AROUND - {"header"} or role or bool(word) and any(WITHIN.fullmatch(w) for w in names.split())
            self.parts.append(Part(inner, tag, path, tag in CONTAINERS, name, within))
            inner = len(self.parts) - 1
        self.open.append((tag, inner))
        self.tags[tag] += 1
        if not self.hidden and tag in SILENT:
            self.hidden = len(self.open)

    def end_sibling(self, group: set[str]) -> None:
        for depth in reversed(self.frame):
            if self.open[depth][0] in group:
                return self.end(depth)
            if self.open[depth][0] in CONTAINERS or self.open[depth][0] in AROUND:
                return None
        return None

    def end(self, depth: int) -> None:
        """Close the element at this depth and all within."""
        self.tags.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]
        if self.hidden > depth:
            self.hidden = 0
        while self.frame and self.frame[-1] >= depth:
            self.frame.pop()

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag] > 0:
            depth = next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag)
            if self.frame and self.frame[-1] >= depth:
                self.end_block()
            self.end(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.tags["a"] > 0:
                self.linked += len(data)


def best_path(page: Page) -> str | None:
    """Path of the container that holds the page's main text.

    A container's own blocks count in full, those of each level below by half
    of the level above.  The best one gives way to the article that it lies in, or to a
    container around it that has at least a quarter more running text.
    """
    scores, held = [0.0] * len(page.parts), [0] * len(page.parts)
    for (text, linked, n, _), size, shown in zip(page.blocks, page.sizes, page.shown):
        if shown:
            scores[n] += len(text) - 2 * linked
            held[n] += size
    for n in range(len(page.parts) - 1, 0, -1):
        part = page.parts[n]
        scores[part.parent] += scores[n] / 2 if part.container else scores[n]
        held[part.parent] += held[n]
    filled = {n for (_, _, n, _), shown in zip(page.blocks, page.shown) if shown}
    for n in range(len(page.parts) - 1, 0, -1):
        if n in filled:
            filled.add(page.parts[n].parent)
    best = max((n for n in filled if page.parts[n].container), key=lambda n: (scores[n], n), default=None)
    if best is None:
        return None
    outer = best
    while outer > 0:
        if page.parts[outer].tag == "article":
            return page.parts[outer].path
        if page.parts[outer].container and 4 * (held[outer] - held[best]) >= held[best] > 0:
            best = outer
        outer = page.parts[outer].parent
    return page.parts[best].path


def blocks_within(page: Page, path: str) -> list[str]:
    """Blocks of the containers with this path, after a main heading before them and what stands between."""
    inside = page.down(False, lambda part, above: part.path == path or above and not part.within)
    kept = [n for n, block in enumerate(page.blocks) if inside[block[2]]]
    if kept and not any(page.blocks[n][3] for n in kept):
        heading = next((n for n in range(kept[0] - 1, -1, -1) if page.blocks[n][3] and page.shown[n]), kept[0])
        kept = [n for n in range(heading, kept[0]) if page.shown[n] and page.sizes[n]] + kept
    return [page.blocks[n][0] for n in kept]


def main_text(html: str | None, path: str | None = None) -> str:
    """The page's blocks in the container at ``path``, or in its own best one, with an empty line between."""
    page = Page(html or "")
    blocks = blocks_within(page, path) if path else []
    if not blocks and (own := best_path(page)):
        blocks = blocks_within(page, own)
    return "\n\n".join(blocks or [block[0] for block, shown in zip(page.blocks, page.shown) if shown])


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``(page_id, url, text)``.

    Needs columns ``page_id``, ``url`` and ``html``; others are ignored.  Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out.  Pages without a host vote together; equal
    votes go to the path whose digest is first in the alphabet.  A null or empty page
    has an empty text.  Repeated rows stay repeated; an empty table gives no rows.
    """
    rows = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(
        F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias("host"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = Counter((host, best_path(Page(html or ""))) for host, html in zip(batch["host"], batch["html"]))
            yield pd.DataFrame([(host, path, n) for (host, path), n in votes.items() if path], columns=["host", "path", "votes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), path.as_py()) for html, path in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    votes = rows.select("host", "html").mapInPandas(vote, "host string, path string, votes long").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = keep(votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).alias("w")).select("host", "w.path"))
    page_id = rows.schema["page_id"].dataType.simpleString()
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        read, f"page_id {page_id}, url string, text string")
