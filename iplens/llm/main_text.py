"""The main text of web pages, by comparison with the page next to each and by markup.

Pages of a site share menus, notices and other furniture, and pages whose paths are
close share most.  Pages are sorted by path within their host and each is compared
with the next page that has other lines, or the last such page before it: their lines are
aligned by a longest common subsequence, and the common lines go.  Copies of a page are
passed over, as they would leave nothing of it.  Markup then settles what the comparison cannot: lines of an article
stay although a neighbour carries the same article, and menus, adverts, forms and
comments go although no neighbour has them.  On a page with an article nothing else is
main text.

A line is the text of one block of the page.  Defined results: a null or empty page has
no text; a page whose host has no other lines is judged by markup alone; open and broken tags end
where their container ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import chain, groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from iplens.llm.url_rules import host_of, path_of

ROWS_TOGETHER = 500
FURNITURE_LINE, OPEN_LINE, ARTICLE_LINE = 0, 1, 2
# HTML elements whose text is never shown or never belongs to an article.
SKIPPED = frozenset("script style noscript template svg math head nav header footer aside form button select textarea iframe object canvas dialog menu".split())
RAW_TEXT = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
# Words in class, id and role that name furniture of a page.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "header menu nav navbar navigation newsletter notice notices popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(["article", "main"])
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|(?=<)|\Z)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"[\s\xa0]+")


def _is_furniture(attributes: str) -> bool:
    return any(
        not FURNITURE.isdisjoint(re.split(r"[^a-z0-9]+", "".join(found).lower())) for found in NAMES.findall(attributes)
    )


def page_lines(page: str | None) -> tuple[list[str], list[int]]:
    """The visible lines of a page, and for each whether it is furniture, open or of an article."""
    page, at = page or "", 0
    lines: list[str] = []
    kinds: list[int] = []
    text: list[str] = []
    stack = [("", OPEN_LINE)]

    def end_line() -> None:
        line = SPACE.sub(" ", unescape("".join(text))).strip()
        if line:
            lines.append(line)
            kinds.append(stack[-1][1])
        text.clear()

    while tag := MARKUP.search(page, at):
        text.append(page[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name not in INLINE:
            end_line()
        if closing:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n][0] == name), None)
            if depth:
                del stack[depth:]
        elif name in RAW_TEXT:
            # Its text is no markup and ends at its own closing tag only.
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID:
            kind = stack[-1][1]
            if name in SKIPPED or (name not in ("html", "body", *ARTICLE) and _is_furniture(attributes)):
                kind = FURNITURE_LINE
            elif name in ARTICLE and kind == OPEN_LINE:
                kind = ARTICLE_LINE
            if name not in INLINE or kind != stack[-1][1]:
                stack.append((name, kind))
    text.append(page[at:])
    end_line()
    return lines, kinds


def common_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence of the two.

    Equal beginnings and ends belong to it, and lines that only one page has do
    not.  For the rest, the bits of a row tell where the common length grows.
    """
    head = tail = 0
    while head < min(len(one), len(other)) and one[head] == other[head]:
        head += 1
    while tail < min(len(one), len(other)) - head and one[-1 - tail] == other[-1 - tail]:
        tail += 1
    found = {*range(head), *range(len(one) - tail, len(one))}
    both = set(one[head : len(one) - tail]) & set(other[head : len(other) - tail])
    mine = [n for n in range(head, len(one) - tail) if one[n] in both]
    places: dict[str, int] = {}
    column = 0
    for line in other[head : len(other) - tail]:
        if line in both:
            places[line] = places.get(line, 0) | 1 << column
            column += 1
    rows = [(1 << column) - 1]
    for n in mine:
        row, match = rows[-1], places[one[n]]
        rows.append(((row + (row & match)) | (row & ~match)) & rows[0])
    for n in range(len(mine), 0, -1):
        grown = ~rows[n] & ((1 << column) - 1)
        column = grown.bit_length()
        if grown.bit_count() > (~rows[n - 1] & ((1 << column) - 1)).bit_count():
            found.add(mine[n - 1])
            column -= 1
    return found


class Copies(NamedTuple):
    """Pages next to each other with the same lines; ``pages`` has the id, URL and kinds of lines of each."""

    place: int
    host: str
    lines: list[str]
    pages: list[tuple]


TEXTS = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string()})
EDGES = pa.schema(
    {
        "page_id": pa.int64(), "url": pa.string(), "host": pa.string(), "place": pa.int64(), "lines": pa.list_(pa.string()),
        "kinds": pa.list_(pa.int8()),
    }
)


def _main_text(lines: list[str], kinds: list[int], near: list[str] | None) -> str:
    shared = common_lines(lines, near) if near is not None else set()
    wanted = ARTICLE_LINE if ARTICLE_LINE in kinds else OPEN_LINE
    return " ".join(
        line for k, (line, kind) in enumerate(zip(lines, kinds, strict=True))
        if kind == wanted and (kind == ARTICLE_LINE or k not in shared)
    )


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[Copies]:
    pages = (
        (part.as_py(), host.as_py(), page_id.as_py(), url.as_py(), *page_lines(html.as_py()))
        for batch in batches for part, host, page_id, url, html in zip(*batch.columns, strict=True)
    )
    for n, ((part, host, lines), same) in enumerate(groupby(pages, lambda page: (page[0], page[1], page[4]))):
        yield Copies((part << 33) + n, host, lines, [(page[2], page[3], page[5]) for page in same])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Copies, list[str] | None, bool, list[Copies]]]:
    """All copies in turn: the lines next to them, whether those may lie in another part, and the ends of this part met so far."""
    before = here = None
    for n, after in enumerate(chain(_copies(batches), [None]), -1):
        if here:
            near = next((other for other in (after, before) if other and other.host == here.host), None)
            # The two outermost at each end, as one of them may be a copy of what waits in another part.
            ends = [here] if n < 2 or after is None else []
            if after is None and n > 2:
                ends.append(before)
            yield here, near and near.lines, after is None or (near is None and n == 0), ends
        before, here = here, after


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_TOGETHER)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the pages of one sorted part whose neighbour lies in it too."""
    rows = (
        (page_id, url, _main_text(here.lines, kinds, near))
        for here, near, waits, _ in _neighbours(batches) if not waits for page_id, url, kinds in here.pages
    )
    yield from _in_batches(rows, TEXTS)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages at the ends of a sorted part that wait for a neighbour and, without ``kinds``, the lines at its ends."""

    def rows() -> Iterator[tuple]:
        for here, _, waits, ends in _neighbours(batches):
            if waits:
                yield from ((page_id, url, here.host, here.place, here.lines, kinds) for page_id, url, kinds in here.pages)
            yield from ((None, None, end.host, end.place, end.lines, None) for end in ends)

    yield from _in_batches(rows(), EDGES)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_main_text(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("lines", "kinds", "near")), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages (page_id, url, html)``.

    Pages are sorted over all tasks, so a large host is spread over many, and each task compares its own part.
    Pages at the ends of a part are compared afterwards, through a few pages from each part.  Both steps
    read the sorted pages from one shuffle: pages are parsed twice, but no copy of them is written.
    """
    # A given number of parts is never merged, so both steps see the same ones.
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["host", "path", "page_id", "tie"]
    ordered = (
        pages.select(
            "page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html", F.xxhash64("url", "html").alias("tie")
        )
        .repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), "host", "page_id", "url", "html")
    )
    edges = ordered.mapInArrow(_edges, "page_id long, url string, host string, place long, lines array<string>, kinds array<tinyint>")
    by_place, by_turn = Window.partitionBy("host").orderBy("place"), Window.partitionBy("host").orderBy("turn")
    changed = F.coalesce((F.col("lines") != F.lag("lines").over(by_place)).cast("int"), F.lit(0))
    turns = edges.withColumn("changed", changed).withColumn("turn", F.sum("changed").over(by_place))
    after, before = (F.first("lines").over(by_turn.rangeBetween(step, step)) for step in (1, -1))
    waiting = turns.withColumn("near", F.coalesce(after, before)).where("kinds IS NOT NULL").select("page_id", "url", "lines", "kinds", "near")
    settled = ordered.mapInArrow(_settled, "page_id long, url string, text string")
    return settled.unionByName(waiting.mapInArrow(_finish, "page_id long, url string, text string"))
