"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has several capacities: tokens, documents and attention cost (the
sum of squared piece lengths). A piece goes to the open sequence that can hold
it under every capacity and fits best, by weighted dot-product or by the norm
of what stays free.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwright.llm.text import in_slices
from tickwright.session import materialized

#: Pieces packed together. A group wastes about one sequence in thousands.
GROUP_PIECES = 8192
#: Words whose token ids a Python worker gathers before it forgets older ones, about 150 MB
#: and as much for the older ones.
REMEMBERED_WORDS = 600_000


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit bytes, found once per word.

    The tokenizer never joins text across white space, so a text's ids are the
    ids of its words in order. Once there are REMEMBERED_WORDS, they are set aside
    and those that still occur come back, so that common words stay known.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def of_text(self, text: str) -> bytes:
        # str.split() also splits at these four, which the tokenizer does not.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return b"".join(map(self.__getitem__, regex.split(r"\p{White_Space}+", text)))
        return b"".join(map(self.__getitem__, text.split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    """One for all tasks of a Python worker. Tasks get a copy of any variable that they
    name, but a function of a module is the worker's own."""
    return WordIds(path)


def token_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every row of ``documents``
    (doc_id, text): its token ids (little-endian 32-bit, ``end_id`` last), cut
    into pieces of ``max_tokens`` where there are more. A null text is empty and
    gives ``end_id`` alone."""
    kind = dict(documents.dtypes)["doc_id"]
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        for batch in in_slices(batches):
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = words.of_text(text or "") + end
                for piece, at in enumerate(range(0, len(found), 4 * max_tokens)):
                    part = found[at : at + 4 * max_tokens]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    ids.append(part)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_fit(
    lengths: np.ndarray,
    capacities: tuple[float, float, float],
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece. ``capacities`` and ``weights`` are those of
    tokens, documents and attention cost; the longest pieces go first. ``rule``:
    ``norm`` leaves the smallest weighted residual, ``dot`` takes the largest
    weighted product of demand and residual. A piece over a capacity by itself
    gets a bin of its own."""
    full = np.asarray(capacities, dtype=float)
    scale = np.asarray(weights, dtype=float)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)], axis=1) / full
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, used = np.empty((len(lengths), 3)), np.zeros(len(lengths), np.int64)
    number, opened, made = np.empty(len(lengths), np.int64), 0, 0
    least = needs.min(axis=0) if len(needs) else full
    for count, i in enumerate(np.argsort(-lengths, kind="stable")):
        if count % 512 == 511:  # bins that nothing fits any more
            stay = np.flatnonzero((free[:opened] >= least - 1e-12).all(axis=1))
            free[: len(stay)], number[: len(stay)], opened = free[stay], number[stay], len(stay)
        rest = free[:opened] - needs[i]
        fits = (rest >= -1e-12).all(axis=1)
        if fits.any():
            score = -np.square(rest) @ scale if rule == "norm" else free[:opened] @ (scale * needs[i])
            at = int(np.argmax(np.where(fits, score, -np.inf)))
        else:
            at, opened = opened, opened + 1
            free[at], number[at], made = 1.0, made, made + 1
        free[at] -= needs[i]
        bins[i] = number[at]
        offsets[i] = used[number[at]]
        used[number[at]] += lengths[i]
    return bins, offsets


def assign_sequences(
    pieces: DataFrame,
    max_tokens: int = 4096,
    max_documents: int = 4096,
    max_attention: float = 4096.0**2,
    rule: str = "norm",
) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others but ``packing_group``)
    with sequence_id and offset. Pieces are dealt by hash into groups of about
    GROUP_PIECES, however many there are, and each group is packed by itself."""
    pieces = materialized(pieces, "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = pieces.schema.simpleString()[7:-1]
    capacities = (max_tokens, max_documents, max_attention)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacities, rule=rule)
        return rows.drop(columns="packing_group").assign(
            sequence_id=(int(key[0]) << 32) + bins, offset=offsets
        )

    return (
        pieces.withColumn("packing_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
        .groupBy("packing_group")
        .applyInPandas(pack, f"{schema}, sequence_id long, offset long")
    )


def packed_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, made of the pieces of
    ``token_pieces`` in the places that ``assign_sequences`` gave them."""
    part = F.struct("offset", "ids")
    return (
        pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
        .groupBy("sequence_id")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (a, p) -> a || p.ids)").alias("ids"))
    )
