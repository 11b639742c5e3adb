"""Align the tokens of two tokenizers and count which of them end together.

Both tokenizers cut the same bytes. Where a token of each side ends at the same
byte the text falls into groups, and the two tokens are linked. How often two
ids are linked in the whole corpus shows which tokens stand for each other.

The counts come from an external sort. Every task writes its links, with the
place of their document, as sorted and compressed runs, dealt by the low bits of
the second side's id. Merging the runs of a part with a heap counts each pair of
ids, and since they come ordered by the second side's id, its highest count
follows at once. The runs are then read again to give every document its part.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickwright.llm.text import in_slices
from tickwright.session import materialized

#: A link is one 64-bit number: id of the second side, id of the first, document.
ID_BITS, PLACE_BITS = 22, 20
#: Runs of a block are dealt by this many low bits of the second side's id.
PART_BITS = 4
#: Links that a task holds before it writes them as runs, 16 MB.
BLOCK_LINKS = 2_000_000
#: Runs merged at once. More are merged in several passes.
FAN_IN = 128
#: Signs of text that a Python worker remembers the alignment of, each stretch counting
#: as 20 more, before it forgets older ones. That is about 150 MB, and as much for those.
REMEMBERED = 9_000_000

# A stretch ends where white space follows a sign and is a blank or a line feed.
# Neither side has a token that goes on there.
STRETCH = re.compile(r"\s*\S*(?:[^\S \n]\s*\S*)*")


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable
    Latin-1 signs stand for themselves, the signs from U+0100 for the others."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner(dict):
    """Alignment of stretches of text, worked out once per stretch: (ids of the
    first side, of the second side, groups as text, links as 64-bit numbers) or None where a side
    does not give the text's own bytes."""

    def __init__(self, byte_level_path: str, piece_path: str):
        super().__init__()
        self.size, self.older = 0, {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker for every core
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_path)
        alphabet = byte_level_alphabet()
        with open(byte_level_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.first_bytes = {i: bytes(map(alphabet.__getitem__, token)) for token, i in vocabulary.items()}
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁|\n", piece) for piece in pieces):
            raise ValueError("a piece goes on after a blank or holds a line feed")
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]

    def learn(self, stretches: Iterable[str]) -> None:
        """Align the stretches that are not known yet. When there are many, they are set
        aside and those that still occur come back, so that common ones stay known."""
        if self.size > REMEMBERED:
            self.older, self.size = dict(self), 0
            self.clear()
        missing = [s for s in set(stretches) if s not in self]
        self.size += sum(map(len, missing)) + 20 * len(missing)
        new = [s for s in missing if s not in self.older]
        self.update((s, self.older[s]) for s in missing if s in self.older)
        firsts = self.first.encode_batch_fast(new, add_special_tokens=False)
        # The line feed keeps apart the blank that the model puts first.
        seconds = self.second.encode(["\n" + s for s in new], num_threads=1)
        for stretch, first, second in zip(new, firsts, seconds, strict=True):
            self[stretch] = self.aligned(stretch.encode(), first.ids, second[2:])

    def aligned(self, text: bytes, a: list[int], b: list[int]) -> tuple | None:
        a_parts, b_parts = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if b"".join(a_parts) != text or b"".join(b_parts) != text:
            return None
        groups, links, i, j, a_end, b_end, a_from, b_from = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a):
            a_end += len(a_parts[i])
            i += 1
            while b_end < a_end:
                b_end += len(b_parts[j])
                j += 1
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
                links.append(b[j - 1] << ID_BITS | a[i - 1])
                a_from, b_from = i, j
        return len(a), len(b), ";".join(groups), struct.pack(f"{len(links)}Q", *links)


@functools.cache
def aligner_of(byte_level_path: str, piece_path: str) -> Aligner:
    """One for all tasks of a Python worker. Tasks get a copy of any variable that they
    name, but a function of a module is the worker's own."""
    return Aligner(byte_level_path, piece_path)


ALIGNED = (
    "doc_id {kind}, block long, place long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "part int, run binary, pairs binary"
)


def packed(numbers: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as compressed differences."""
    return zstandard.compress(np.diff(numbers, prepend=np.uint64(0)).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint64), dtype=np.uint64)


def _runs(links: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """(part, links, pairs of ids with their counts) of a block, sorted."""
    links = np.sort(links)
    parts = links >> np.uint64(ID_BITS + PLACE_BITS) & np.uint64((1 << PART_BITS) - 1)
    for part in np.unique(parts):
        run = links[parts == part]
        pairs, counts = np.unique(run >> np.uint64(PLACE_BITS), return_counts=True)
        table = np.stack([pairs, counts.astype(np.uint64)], axis=1)
        yield int(part), packed(run), zstandard.compress(table.tobytes(), 1)


def _entries(data: bytes) -> Iterator[tuple[int, int]]:
    """(pair, count) of a compressed table, a little of it in memory at a time."""
    with zstandard.ZstdDecompressor().stream_reader(data) as stream:
        while block := stream.read(1 << 16):
            while len(block) % 16:
                block += stream.read(16 - len(block) % 16)
            yield from map(tuple, np.frombuffer(block, np.uint64).reshape(-1, 2).tolist())


def merge_counts(tables: Iterable[bytes]) -> bytes:
    """One sorted table of pairs and counts from several."""
    merged: list[int] = []
    last = None
    for pair, count in heapq.merge(*map(_entries, tables)):
        if pair == last:
            merged[-1] += count
        else:
            merged += pair, count
            last = pair
    return zstandard.compress(np.array(merged, np.uint64).tobytes(), 1)


def _merged_runs(runs: DataFrame) -> DataFrame:
    """(part, pairs): one table of counts for each part."""
    tables = runs.select("part", F.col("block").alias("number"), "pairs")

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "number": [key[1]], "pairs": [merge_counts(rows["pairs"])]})

    while True:
        most = tables.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        groups = -(-most // FAN_IN) or 1
        dealt = tables.withColumn("number", F.pmod(F.xxhash64("number"), F.lit(groups)))
        merged = dealt.groupBy("part", "number").applyInPandas(merge, "part int, number long, pairs binary")
        tables = materialized(merged, "pair-counts")
        if groups == 1:
            return tables.select("part", "pairs")


def _written_runs(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """A row for each document (part is null) and for each run."""
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(byte_level_path, piece_path)
        block, place, held, count = TaskContext.get().partitionId() << 32, 0, [], 0

        def runs() -> pa.RecordBatch:
            rows = [(block, *r) for r in _runs(np.concatenate(held))] if count else []
            blocks, parts, links, pairs = map(list, zip(*rows, strict=True)) if rows else ([], [], [], [])
            none = [None] * len(rows)
            return pa.record_batch(
                [
                    pa.array(none, doc_type), pa.array(blocks, pa.int64()), *[pa.array(none, pa.int64())] * 4,
                    pa.array(none, pa.string()), pa.array(parts, pa.int32()), pa.array(links, pa.binary()),
                    pa.array(pairs, pa.binary()),
                ],
                names=names,
            )

        names = [column.split()[0] for column in ALIGNED.split(", ")]
        doc_type = None
        for batch in in_slices(batches):
            doc_type = batch.schema.field(0).type
            texts = [STRETCH.findall(" " + text) if text else [] for text in batch.column(1).to_pylist()]
            rows = []
            # Unseen stretches go to the tokenizers together, a bounded number at a time.
            for start in range(0, len(texts), 16):
                some = texts[start : start + 16]
                aligner.learn(s for stretches in some for s in stretches if s)
                for stretches in some:
                    parts = [aligner[s] for s in stretches if s]
                    if not parts or None in parts:
                        rows.append((0, 0, 0, ""))
                        continue
                    links = np.frombuffer(b"".join([p[3] for p in parts]), np.uint64)
                    held.append(links << np.uint64(PLACE_BITS) | np.uint64(place + len(rows)))
                    count += len(links)
                    digest = sha256(";".join([p[2] for p in parts]).encode()).hexdigest()
                    rows.append((sum(p[0] for p in parts), sum(p[1] for p in parts), len(links), digest))
            n_a, n_b, n_groups, digests = zip(*rows, strict=True)
            none = [None] * len(rows)
            yield pa.record_batch(
                [
                    batch.column(0), pa.array([block] * len(rows), pa.int64()),
                    pa.array(range(place, place + len(rows)), pa.int64()), pa.array(n_a, pa.int64()),
                    pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()), pa.array(digests, pa.string()),
                    pa.array(none, pa.int32()), pa.array(none, pa.binary()), pa.array(none, pa.binary()),
                ],
                names=names,
            )
            place += len(rows)
            if count > BLOCK_LINKS or place > (1 << PLACE_BITS) - 512:
                yield runs()
                block, place, held, count = block + 1, 0, [], 0
        if count:
            yield runs()

    return documents.select("doc_id", "text").mapInArrow(run, ALIGNED.format(kind=kind))


def token_links(documents: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How two tokenizers cut every row of ``documents`` (doc_id, text), read as a
    blank and the text: a byte-level BPE (side a) and a piece model (side b).

    Returns for each row doc_id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links of a pair that is linked as often in all rows as any pair with
    the same id of side b), count_sum (how often the pairs of its links are linked
    in all rows, summed) and groups_sha256 (of ``a1,a2|b1;a3|b2,b3``, ids by group).

    A null or empty text has no tokens, nor has one that a side does not give back
    byte for byte; it gives zeros and an empty text. Every row counts, also where
    rows or ids repeat or doc_id is null.
    """
    written = materialized(_written_runs(documents, byte_level_path, piece_path), "token-links")
    rows, runs = written.where("part is null"), written.where("part is not null")
    # Of two tokens that end together the shorter one ends the longer one. So there are
    # at most as many pairs as the tokens of both sides have bytes, however large the corpus.
    counts = {part: pairs for part, pairs in _merged_runs(runs).collect()}
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[int, tuple] = {}
        for batch in in_slices(batches, 1):
            part = batch.column("part")[0].as_py()
            if part not in tables:
                table = np.frombuffer(zstandard.decompress(shared.value[part]), np.uint64).reshape(-1, 2)
                side = table[:, 0] >> np.uint64(ID_BITS)
                starts = np.flatnonzero(np.diff(side, prepend=side[:1] + np.uint64(1)))
                highest = np.maximum.reduceat(table[:, 1], starts)
                best = table[:, 1] == np.repeat(highest, np.diff(starts, append=len(side)))
                tables[part] = table[:, 0], table[:, 1].astype(np.int64), best
            pairs, totals, best = tables[part]
            links = unpacked(batch.column("run")[0].as_py())
            at = np.searchsorted(pairs, links >> np.uint64(PLACE_BITS))
            order = np.argsort(places := links & np.uint64((1 << PLACE_BITS) - 1), kind="stable")
            places, at = places[order], at[order]
            starts = np.flatnonzero(np.diff(places, prepend=places[:1] + np.uint64(1)))
            yield pa.record_batch(
                {
                    "block": pa.array(np.repeat(batch.column("block")[0].as_py(), len(starts)), pa.int64()),
                    "place": pa.array(places[starts].astype(np.int64)),
                    "n_best": pa.array(np.add.reduceat(best[at].astype(np.int64), starts)),
                    "count_sum": pa.array(np.add.reduceat(totals[at], starts)),
                }
            )

    given = runs.select("block", "part", "run").mapInArrow(back, "block long, place long, n_best long, count_sum long")
    given = given.groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(given, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
