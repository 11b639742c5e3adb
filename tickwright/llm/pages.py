"""Main text of web pages by their sites' templates.

Pages of a host are made from one template. What belongs to it occurs equally often
on the same pages: such tokens, here elements and pieces of wording with the elements
around them, form equivalence classes. Classes that span most of a host's pages, keep
their order and lie inside each other are its template. What they leave open are slots,
and the text of a page is in those slots that lie in the article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import in_slices
from tickwright.session import materialized

#: Elements that don't interrupt a line of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
ASIDE = set("aside button dialog footer form head header iframe menu nav noscript select svg template textarea".split())
#: Words of a class, id or role that mark such a part of a page.
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo related"
    " share sidebar social sponsored subscribe widget".split()
)
#: Words by which a class tells what a page has, not what the element is: has-sidebar.
ABOUT_WORDS = {"has", "no", "with", "without"}
#: Elements around the whole page or its main part, whatever their class says.
WHOLE = {"html", "body", "main"}
#: Marks of parts that can be longer than the article, and hold articles themselves.
REPLIES = {"comment", "comments", "disqus", "related"}
#: What a head may hold. Any other element ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
ARTICLE = {"article", "main"}
#: A template spans at least this many different pages of a host, and this part of them.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.5
#: Parts that the pages of a host are dealt into, so that a large one isn't one task.
HOST_PARTS = 128

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block(NamedTuple):
    """A line of text: the elements around it, whether they are an article or a side
    part, and the text. The start of an element is a block without text."""

    path: str
    in_article: bool
    aside: bool
    text: str


class Element:
    """An open element: whether it is an article or a side part, and whether it may
    turn out to be a wrapper around the page instead."""

    def __init__(self, name: str, attributes: str, around: list[Element]):
        names = ["".join(m).lower().split() for m in _NAME.findall(attributes)]
        words = [set(re.split(r"[^a-z]+", n)) for own in names for n in own]
        marks = {w for own in words if not own & ABOUT_WORDS for w in own}
        self.name = name
        self.path = f"{around[-1].path}/{name}" if around else name
        self.article = name in ARTICLE or "main" in marks
        self.aside = name in ASIDE or name not in WHOLE and bool(marks & ASIDE_WORDS)
        self.may_wrap = self.aside and (name == "form" or name not in ASIDE) and not marks & REPLIES


def _unwrap(found: list[tuple[list[Element], str]]) -> None:
    """Where side parts leave nothing of a page's articles, or of a page without any,
    the outermost one that holds most of the text is a wrapper and no side part."""
    articles = [stack for stack, _ in found if any(e.article for e in stack)]
    while not any(all(not e.aside for e in stack) for stack in articles or [s for s, _ in found]):
        sizes: Counter[Element] = Counter()
        total = 0
        for stack, text in found:
            if all(not e.aside or e.may_wrap for e in stack):
                total += len(text)
                sizes.update({e: len(text) for e in stack if e.aside})
        wrapper = next((e for e, size in sizes.items() if 2 * size > total), None)
        if wrapper is None:
            return
        wrapper.aside = False


def blocks(page: str | None) -> list[Block]:
    """The page's elements and text in order, character references decoded and white
    space turned into single spaces. Missing end tags are made up for."""
    found: list[tuple[list[Element], str]] = []
    stack: list[Element] = []
    held: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            found.append((stack[:], text))

    for match in _TOKEN.finditer(page or ""):
        _, end, name, attributes, text = match.groups()
        if text:
            held.append(text)
        elif name:
            name = name.lower()
            if name == "br":
                held.append(" ")
            elif name not in INLINE:
                close()
                if end:
                    depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
                    if depth is not None:
                        del stack[depth:]
                elif name not in VOID and not attributes.endswith("/"):
                    if name in ("p", "li") and stack and stack[-1].name == name:
                        stack.pop()
                    elif name != "p" and stack and stack[-1].name == "p":
                        stack.pop()
                    if name not in IN_HEAD:
                        head = next((i for i, e in enumerate(stack) if e.name == "head"), len(stack))
                        del stack[head:]
                    stack.append(Element(name, attributes, stack))
                    found.append((stack[:], ""))
    close()
    _unwrap([(own, text) for own, text in found if text])
    return [
        Block(own[-1].path if own else "", any(e.article for e in own), any(e.aside for e in own), text)
        for own, text in found
    ]


def _tokens(found: list[Block]) -> list[int | None]:
    """What may belong to a template: all elements, and wording that no mark tells to be
    a side part or an article."""
    return [
        None if b.text and (b.aside or b.in_article) else xxhash.xxh64_intdigest(f"{b.path}\n{b.text}".encode()) - (1 << 63)
        for b in found
    ]


def template_places(tokens: list[int | None], template: list[list[int]]) -> list[int]:
    """Where a page has its template. ``template`` has the classes of tokens, outer ones
    first. A token counts if all its places lie in one slot of the classes before, and if
    it keeps to the order of its class there."""
    places: dict[int | None, list[int]] = {}
    for at, token in enumerate(tokens):
        places.setdefault(token, []).append(at)
    borders: list[int] = []
    for own in template:
        last: dict[int, list[int]] = {}
        inside = []
        for found in (places[token] for token in own if token in places):
            slot = bisect(borders, found[0])
            if slot == bisect(borders, found[-1]) and all(a < b for a, b in zip(last.get(slot, []), found)):
                last[slot] = found
                inside += found
        borders = sorted(borders + inside)
    return borders


def slots(found: list[Block], template: list[list[int]]) -> list[list[Block]]:
    """The text that a page has between the parts of its template."""
    borders = [-1, *template_places(_tokens(found), template), len(found)]
    return [[b for b in found[start + 1 : end] if b.text] for start, end in zip(borders, borders[1:])]


def main_text(page: str | None, template: list[list[int]]) -> str:
    """The text of the slots in the article, joined by empty lines. Where a page names
    no article, that of all slots outside side parts."""
    own = [b for slot in slots(blocks(page), template) for b in slot if not b.aside]
    return "\n\n".join(b.text for b in [b for b in own if b.in_article] or own)


def with_host(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", "html", F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit(""))).alias("host"))


def templates(pages: DataFrame) -> DataFrame:
    """(host, template): the classes of tokens that make up each host's template, outer
    ones first, for ``pages`` (html, host). Copies of a page count once.

    A token's occurrence vector, its count on each page, is told by the exclusive or
    of a hash of each page and count, which Spark adds up before the shuffle. Tokens of a
    class are on the same pages, so the sums of their places have the tokens' order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            contents, tokens = [], []
            for page in batch.column(0).to_pylist():
                found = _tokens(blocks(page))
                first = {t: at for at, t in reversed(list(enumerate(found))) if t is not None}
                counts = Counter(found)
                contents.append(xxhash.xxh64_intdigest((page or "").encode()) - (1 << 63))
                tokens.append([{"token": t, "n": counts[t], "place": at} for t, at in first.items()])
            yield pa.record_batch(
                [batch.column(1), pa.array(contents, pa.int64()), pa.array(tokens, kind)], names=["host", "content", "tokens"]
            )

    kind = pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int32()), ("place", pa.int32())]))
    parsed = pages.select("html", "host").mapInArrow(
        run, "host string, content long, tokens array<struct<token: long, n: int, place: int>>"
    )
    # A row without a token counts the pages.
    different = parsed.dropDuplicates(["host", "content"])
    rows = different.select("host", "content", F.explode(F.concat(F.array(F.lit(None)), "tokens")).alias("t"))
    counted = rows.groupBy("host", "t.token").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("content", "t.n")).alias("vector"), F.sum("t.place").alias("place")
    )
    counted = materialized(counted.where(F.col("token").isNull() | (F.col("pages") >= TEMPLATE_PAGES)), "page-tokens")
    hosts = counted.where("token is null").select("host", F.col("pages").alias("all_pages"))
    common = counted.where("token is not null").join(hosts, "host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages"))
    classes = common.groupBy("host", "pages", "vector").agg(
        F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", "token"))).alias("own")
    )
    outer_first = F.array_sort(F.collect_list(F.struct((-F.col("pages")).alias("order"), "start", F.col("own.token").alias("tokens"))))
    return classes.groupBy("host").agg(outer_first.alias("classes")).select("host", F.col("classes.tokens").alias("template"))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html). Null, empty
    and textless pages give an empty text; a null or broken url is a host of its own."""
    pages = with_host(pages)
    kind = dict(pages.dtypes)["page_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [main_text(p, t or []) for p, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    dealt = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long")))
    found = templates(pages).withColumn("part", parts)
    joined = dealt.join(found, ["host", "part"], "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string")
