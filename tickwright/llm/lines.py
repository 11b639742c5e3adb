"""Remove lines that repeat across a corpus, small edits allowed.

An edit of one word changes at most two pairs of neighbouring words, and those two
overlap. So if a line's pairs are taken in a fixed order until no allowed number of
edits could change them all, and another line's too, two similar lines have one of them
in common: lines are shuffled by these pairs, and no similar lines are missed. Pairs
that begin with rare words come first. Which words count as rare is only a matter of
speed, as long as all tasks agree. Lines that meet are compared by a small sketch of all
their words, and what is left by edit similarity; of each connected group, the first
line in the order of doc_id stays.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components, local_forest
from tickwright.llm.edits import distance
from tickwright.llm.text import in_slices, whole_groups, words
from tickwright.session import materialized

#: Lines of fewer words (headings, list marks, closing formulas) are left alone.
MIN_WORDS = 5
SIMILARITY = 0.8
#: Words are counted by so many bits of their hash.
COUNT_BITS = 18
#: Connected candidates up to so many are compared in one task, which takes seconds. More
#: are dealt out by each rare pair, which repeats their texts.
SMALL_GROUP = 5_000
#: Keys that a task remembers, so as not to send a common line again and again, and pairs
#: found not similar, so as not to compare them again.
REMEMBERED = 100_000
#: Sketches of lines of more words than this grow with the line.
SHORT_SKETCH = 100
#: Lines whose words are looked at together, and characters whose words are hashed together.
LINES_AT_ONCE, HASHED_AT_ONCE = 4096, 250_000


def normal(line: str) -> str:
    """Lower case, runs of white space turned into one space."""
    return " ".join(line.lower().split())


def _long_lines(text: str | None) -> Iterator[tuple[int, str]]:
    for number, line in enumerate((text or "").split("\n")):
        line = normal(line)
        if line.count(" ") >= MIN_WORDS - 1 or not line.isascii() and len(words(line)) >= MIN_WORDS:
            yield number, line


def _key(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode(), 1) - (1 << 63)


def line_table(documents: DataFrame) -> DataFrame:
    """(doc_id, line, key) of every line of MIN_WORDS words or more: its number from
    0 and a hash of its normalised text."""
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 64):
            rows, numbers, keys = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for number, line in _long_lines(text):
                    rows.append(row)
                    numbers.append(number)
                    keys.append(_key(line))
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(keys, pa.int64()),
                ],
                names=["doc_id", "line", "key"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, line int, key long")


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x9E3779B97F4A7C15)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(32)


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x5851F42D4C957F2D


@functools.lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** bits powers of _BASE and of its inverse, modulo 2 ** 64."""
    both = (np.full(1 << bits, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return tuple(np.cumprod(b, dtype=np.uint64) for b in both)


def _word_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all normalised lines, and the number of words of each."""
    if len(lines) > 1 and sum(map(len, lines)) > HASHED_AT_ONCE:
        half = len(lines) // 2
        return tuple(map(np.concatenate, zip(_word_hashes(lines[:half]), _word_hashes(lines[half:]))))
    spaced = (line if line.isascii() else " ".join(words(line)) for line in lines)
    data = np.frombuffer("\n".join(spaced).encode(), dtype=np.uint8)
    power, inverse = _powers(len(data).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64)]
    gaps = np.flatnonzero((data == 32) | (data == 10))
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    line = np.r_[0, np.cumsum(data[gaps] == 10)]
    real = ends > starts
    starts, ends = starts[real], ends[real]
    return _mixed((sums[ends] - sums[starts]) * inverse[starts]), np.bincount(line[real], minlength=len(lines))[: len(lines)]


def word_counts(documents: DataFrame) -> np.ndarray:
    """How often words occur in the lines of all ``documents``, by the lowest COUNT_BITS
    bits of their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in in_slices(batches, 64):
            lines = [line for text in batch.column(0).to_pylist() for _, line in _long_lines(text)]
            for start in range(0, len(lines), LINES_AT_ONCE):
                hashes, _ = _word_hashes(lines[start : start + LINES_AT_ONCE])
                np.add.at(counts, (hashes & np.uint64(len(counts) - 1)).astype(np.int64), 1)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], names=["word", "n"])

    found = documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarity(counts: np.ndarray) -> np.ndarray:
    """Counts as levels from 0 to 63, four for each doubling."""
    return np.minimum(4 * np.log2(1 + counts), 63).astype(np.uint8)


def allowed_edits(size: np.ndarray | int) -> np.ndarray | int:
    """Edits that two similar lines may be apart, the longer one having ``size`` words."""
    return np.floor(size * (1 - SIMILARITY) + 1e-9).astype(np.int64)


def _sketched(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(short, long) sketches of lines with these words. Each bit tells whether the words of
    one cell, by their hash, are odd in number. Short ones have 128 bits; lines of over
    SHORT_SKETCH words also have a long one that grows with them, the others None. Its
    parts of 128 bits add up to the short one, so the first part is left out."""
    wider = np.ceil(np.log2(np.maximum(sizes, SHORT_SKETCH) / SHORT_SKETCH)).astype(np.int64)
    cell, line = (hashes >> np.uint64(57)).astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    long = np.full(len(sizes), None, dtype=object)

    def bits(own: np.ndarray, cells: np.ndarray, lines: int, each: int) -> np.ndarray:
        odd = np.bincount(own * each + cells, minlength=lines * each) & 1
        return np.packbits(odd.astype(np.uint8).reshape(lines, each), axis=1)

    for level in np.unique(wider[wider > 0]).tolist():
        rows = np.flatnonzero(wider == level)
        inside = wider[line] == level
        part = (hashes[inside] >> np.uint64(20)).astype(np.int64) & (1 << level) - 1
        found = bits(np.searchsorted(rows, line[inside]), part << 7 | cell[inside], len(rows), 128 << level)
        long[rows] = [x[16:].tobytes() for x in found]
    return bits(line, cell, len(sizes), 128).view(np.uint64), long


def _sketch_levels(short: np.ndarray, long: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(place, bits) for each width of sketches: where the bits of a line are, -1 if it has
    none so wide. Parts of a wide sketch add up to the narrower ones."""
    levels = [(np.arange(len(short)), short)]
    size = np.fromiter((len(x) + 16 if x is not None else 0 for x in long), np.int64, len(long))
    sizes = np.unique(size[size > 0])
    width = 32

    def whole(own: np.ndarray) -> np.ndarray:
        rest = np.frombuffer(b"".join(long[own]), np.uint64).reshape(len(own), -1, 2)
        first = short[own] ^ np.bitwise_xor.reduce(rest, axis=1)
        return np.concatenate([first[:, None], rest], axis=1)

    while len(sizes := sizes[sizes >= width]):
        rows = [np.flatnonzero(size == n) for n in sizes]
        bits = [whole(own).reshape(len(own), -1, width // 8) for own in rows]
        place = np.full(len(long), -1)
        place[np.concatenate(rows)] = np.arange(sum(map(len, rows)))
        levels.append((place, np.concatenate([np.bitwise_xor.reduce(x, axis=1) for x in bits])))
        width *= 2
    return levels


def numbered_words(hashes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The words of each line as sorted numbers; those of a repeated word differ by
    which time it is."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, line))
    line, word = line[order], hashes[order]
    new = np.r_[True, (line[1:] != line[:-1]) | (word[1:] != word[:-1])][: len(line)]
    starts = np.flatnonzero(new)
    times = np.arange(len(line)) - np.repeat(starts, np.diff(np.r_[starts, len(line)]))
    word = word + times.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.split(word[np.lexsort((word, line))], np.cumsum(sizes)[:-1])


def may_be_similar(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether lines with these numbered words can be so few edits apart: each word of
    the longer one that the other lacks takes an edit."""
    if len(a) > len(b):
        a, b = b, a
    shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return len(b) - shared <= edits


def rare_pairs(lines: list[str], levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(line, pair, hashes, sizes): pairs of neighbouring words by which similar lines meet,
    as positions in ``lines`` and numbers whose lowest 16 bits are free; the hashes of all
    words, and how many each line has. At most LINES_AT_ONCE lines."""
    hashes, sizes = _word_hashes(lines)
    line, at = np.repeat(np.arange(len(lines)), sizes), np.arange(len(hashes))
    first = np.r_[True, line[1:] != line[:-1]][: len(line)]
    after = np.r_[hashes[1:], np.zeros(1, np.uint64)][: len(line)]
    last = np.r_[first[1:], True][: len(line)]
    after[last] = 0
    pair = _mixed(hashes * np.uint64(3) + after) >> np.uint64(24)
    level = levels[(hashes & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64)
    # Neighbouring pairs count little together, so one before a rarer word comes last.
    rank = level << np.uint64(40) | hashes >> np.uint64(24)
    level[~last & (np.r_[rank[1:], rank[:1]] < rank)] = 63
    order = np.argsort(line.astype(np.uint64) << np.uint64(50) | level << np.uint64(44) | pair)
    place = np.empty_like(at)
    place[order] = at - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # A line of n words can be n // 4 edits apart from a longer one. Of pairs in a row,
    # each edit changes two.
    needed = np.where(sizes > 0, sizes // 4 + 1, 0)
    taken = needed.copy()
    while True:
        chosen = place < taken[line]
        new = chosen & (first | ~np.r_[False, chosen[:-1]][: len(line)])
        alone = chosen & ((at - np.maximum.accumulate(np.where(new, at, 0))) % 2 == 0)
        missing = needed - np.bincount(line[alone], minlength=len(lines))
        if not (missing > 0).any():
            break
        taken += np.maximum(missing, 0)
    return line[chosen], (pair[chosen] << np.uint64(16)).view(np.int64), hashes, sizes


def _near_pairs(
    line: np.ndarray,
    word: np.ndarray,
    sizes: np.ndarray,
    sketches: list[tuple[np.ndarray, np.ndarray]],
    parts: Callable[[], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of lines that share a word pair and may be similar by size and sketch. ``word``
    is sorted, and the lines of a word by size. ``parts`` gives a label to each line, equal
    for those that are connected already; their pairs are left out, so many alike lines
    don't take all pairs."""
    group = np.cumsum(np.r_[0, word[1:] != word[:-1]])
    at, apart, label = np.arange(len(word)), 1, np.arange(len(sizes))
    while True:
        at = at[: np.searchsorted(at, len(word) - apart)]
        at = at[group[at] == group[at + apart]]
        if not len(at):
            return
        a, b = line[at], line[at + apart]
        edits, longer = allowed_edits(np.maximum(sizes[a], sizes[b])), np.abs(sizes[a] - sizes[b])
        # Where a line is too long already, those after it are too.
        at, near = at[longer <= edits], (longer <= edits) & (label[a] != label[b])
        a, b, most = a[near], b[near], (2 * edits - longer)[near]
        for place, bits in sketches:
            both = np.flatnonzero((place[a] >= 0) & (place[b] >= 0))
            differ = np.bitwise_count(bits[place[a[both]]] ^ bits[place[b[both]]]).sum(axis=1, dtype=np.int64)
            near = np.ones(len(a), dtype=bool)
            near[both] = differ <= most[both]
            a, b, most = a[near], b[near], most[near]
        yield a, b
        if apart >= 4 and apart & (apart - 1) == 0:
            label = parts()
            own = label[line]
            mixed = np.bincount(group[1:], (own[1:] != own[:-1]) & (group[1:] == group[:-1]), group[-1] + 1) > 0
            at = at[mixed[group[at]]]
        apart += 1


def similar(a: str, b: str) -> bool:
    """Edit similarity of at least SIMILARITY: 1 - edits / longer length, in words."""
    a, b = words(a), words(b)
    allowed = allowed_edits(max(len(a), len(b)))
    return abs(len(a) - len(b)) <= allowed and distance(a, b) <= allowed


def similar_groups(lines: list[str], line: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each of ``lines``, the position of the first line that it is connected with by
    similar ones that share a word. ``line`` and ``word`` tell which line has which.
    Pairs that are connected already need no check."""
    parent = np.arange(len(lines))
    failed = set()

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def roots() -> np.ndarray:
        while not np.array_equal(parent, up := parent[parent]):
            parent[:] = up
        return parent.copy()

    hashes, sizes = _word_hashes(lines)
    sketches = _sketch_levels(*_sketched(hashes, sizes))
    own, edits = numbered_words(hashes, sizes), allowed_edits(sizes).tolist()
    order = np.lexsort((sizes[line], word))
    line, word = line[order], word[order]
    for a, b in _near_pairs(line, word, sizes, sketches, roots):
        for pair in zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()):
            low, high = sorted(map(root, pair))
            if low != high and pair not in failed:
                i, j = pair
                if may_be_similar(own[i], own[j], max(edits[i], edits[j])) and similar(lines[i], lines[j]):
                    parent[high] = low
                else:
                    if len(failed) > REMEMBERED:
                        failed.clear()
                    failed.add(pair)
    return roots()


def _candidate_links(documents: DataFrame, levels: np.ndarray) -> DataFrame:
    """Links (a, b) between keys of lines, by which all similar lines are connected,
    and a few others."""
    sketch = ["sketch_0", "sketch_1"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_slices(batches, 64):
            own = {_key(line): line for text in batch.column(0).to_pylist() for _, line in _long_lines(text)}
            own = {key: line for key, line in own.items() if key not in seen}
            if len(seen) > REMEMBERED:
                seen.clear()
            seen.update(own)
            lines, keys = list(own.values()), np.fromiter(own, np.int64, len(own))
            for start in range(0, len(lines), LINES_AT_ONCE):
                line, word, hashes, sizes = rare_pairs(lines[start : start + LINES_AT_ONCE], levels)
                short, long = _sketched(hashes, sizes)
                columns = [word | np.minimum(sizes, 65535)[line], keys[start + line], *short[line].view(np.int64).T]
                long = pa.array(long, pa.binary()).take(pa.array(line))
                yield pa.record_batch([*map(pa.array, columns), long], names=["word", "key", *sketch, "long"])

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, ["word"], 40_000):
            same = rows["word"].to_numpy()[1:] == rows["word"].to_numpy()[:-1]
            rows = rows[np.r_[False, same] | np.r_[same, False]]
            if rows.empty:
                continue
            keys, first, line = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
            heads = rows.iloc[first]
            found = [(np.empty(0, np.int64),) * 2]

            def parts() -> np.ndarray:
                found[:] = [local_forest(*map(np.concatenate, zip(*found)))]
                label = np.arange(len(keys))
                label[found[0][0]] = found[0][1]
                return label

            short = np.ascontiguousarray(heads[sketch].to_numpy()).view(np.uint64)
            sketches = _sketch_levels(short, heads["long"].to_numpy())
            for pairs in _near_pairs(line, rows["word"].to_numpy(), heads["size"].to_numpy(), sketches, parts):
                found.append(pairs)
            parts()
            yield pd.DataFrame({"a": keys[found[0][0]], "b": keys[found[0][1]]})

    kinds = "word long, key long, sketch_0 long, sketch_1 long, long binary"
    pair, size = F.shiftright("word", 16), F.col("word").bitwiseAND(F.lit(65535))
    rows = documents.select("text").mapInArrow(emit, kinds).repartition(pair).sortWithinPartitions("word")
    return rows.select(pair.alias("word"), size.alias("size"), "key", *sketch, "long").mapInPandas(link, "a long, b long")


def _texts_to_compare(documents: DataFrame, heads: DataFrame, near: DataFrame, levels: np.ndarray) -> DataFrame:
    """(word, key, normal): normalised texts of the lines of ``near`` (key, component), those
    that must be compared having a word in common."""
    size = near.groupBy("component").agg((F.count(F.lit(1)) > SMALL_GROUP).alias("many"))
    wanted = heads.join(near.join(size, "component"), "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "component", "many")).alias("wanted")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 64):
            found = {}
            for text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {x["key"]: (x["component"], x["many"]) for x in own}
                found |= {k: (*own[k], line) for _, line in _long_lines(text) if (k := _key(line)) in own}
            if found:
                keys, lines = np.fromiter(found, np.int64, len(found)), pa.array([line for _, _, line in found.values()])
                component, many = (np.array([x[i] for x in found.values()]) for i in (0, 1))
                # Lines of different components can't be similar.
                at, word = [np.flatnonzero(~many)], [component[~many]]
                for start in range(0, len(keys), LINES_AT_ONCE):
                    some = [line if m else "" for _, m, line in list(found.values())[start : start + LINES_AT_ONCE]]
                    line, pair, _, _ = rare_pairs(some, levels)
                    at.append(start + line)
                    word.append(pair ^ component[start + line])
                at, word = np.concatenate(at), np.concatenate(word)
                yield pa.record_batch([pa.array(word), pa.array(keys[at]), lines.take(pa.array(at))], names=["word", "key", "normal"])

    lines = documents.select("doc_id", "text").join(wanted, "doc_id").select("text", "wanted")
    return lines.mapInArrow(read, "word long, key long, normal string")


def _similar_lines(documents: DataFrame, heads: DataFrame) -> DataFrame:
    """(key, component) of lines that are similar to others, component being the same for
    those that are connected. ``heads`` has a place (doc_id, line) for each key.

    Lines with a candidate are read again and meet once more, now with their text, so
    that only pairs found similar are connected. Few connected candidates meet at once;
    where they are many, they are dealt out by their rare word pairs."""
    levels = rarity(word_counts(documents))
    near = connected_components(_candidate_links(documents, levels)).withColumnRenamed("node", "key")

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, ["word"], 4_000):
            keys, first, line = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
            head = similar_groups(rows["normal"].iloc[first].tolist(), line, rows["word"].to_numpy())
            moved = head != np.arange(len(keys))
            yield pd.DataFrame({"a": keys[moved], "b": keys[head[moved]]})

    rows = _texts_to_compare(documents, heads, near, levels)
    links = rows.repartition("word").sortWithinPartitions("word").mapInPandas(verify, "a long, b long")
    return connected_components(links).withColumnRenamed("node", "key")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line, key) of every line of ``documents`` (doc_id, text) that
    repeats an earlier one, exactly or by similarity.

    Lines end at a newline and count from 0; earlier means a smaller doc_id, then a
    smaller line. Rows that share a doc_id are taken for one document. Rows
    without doc_id, null and empty texts take no part.
    """
    documents = documents.where("doc_id is not null")
    lines = materialized(line_table(documents), "lines")
    heads = materialized(
        lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first")).select("key", "first.*"),
        "first-lines",
    )
    parts = materialized(_similar_lines(documents, heads), "similar-lines")
    grouped = heads.join(parts, "key", "left").withColumn("component", F.coalesce("component", "key"))
    firsts = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "line")).alias("head"))
    head_of = grouped.join(firsts, "component").select("key", "head")
    return (
        lines.join(head_of, "key")
        .where((F.col("doc_id") != F.col("head.doc_id")) | (F.col("line") != F.col("head.line")))
        .select("doc_id", "line", "key")
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, other columns as they
    are. A document of which no line with a word stays is dropped; one that
    loses no line stays as it is, even if it is null or empty."""
    extra = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set(F.struct("line", "key")).alias("cut"))
    joined = documents.join(extra.withColumnRenamed("doc_id", "cut_id"), F.expr("doc_id = cut_id"), "left")

    @F.pandas_udf("string")
    def rest(text: pd.Series, cut: pd.Series) -> pd.Series:
        def one(whole: str, gone) -> str | None:
            gone = {(x["line"], x["key"]) for x in gone}
            numbers = {number for number, _ in gone}
            kept = [
                line
                for number, line in enumerate(whole.split("\n"))
                if number not in numbers or (number, _key(normal(line))) not in gone
            ]
            return "\n".join(kept) if any(map(str.strip, kept)) else None

        return pd.Series([one(t, c) for t, c in zip(text, cut)], dtype=object)

    others = [documents[c] for c in documents.columns if c != "text"]
    names = documents.columns
    untouched = joined.where("cut is null").select(*[documents[c] for c in names])
    changed = joined.where("cut is not null").select(*others, rest(documents["text"], F.col("cut")).alias("text"))
    return untouched.unionByName(changed.where("text is not null"))
