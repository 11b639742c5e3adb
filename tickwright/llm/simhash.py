"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most 2r bits have a common variant within r
bits of both. So every fingerprint emits its variants, variants that meet name
their owners, and no pair is ever compared that does not meet. Variants are
shuffled by their leading bits: a fingerprint travels once to each group of
leading bits that its variants reach, and the group makes the variants anew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components, local_forest
from tickwright.llm.text import in_slices
from tickwright.session import materialized

#: Variants that one group makes at a time, about 100 MB with their owners.
GROUP_VARIANTS = 4_000_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the whole text: A-Z lower-cased, words split at ASCII
    white space, a bit set where more than half of the shingles' XXH64 (seed 42)
    set it. Fewer words than a shingle: the whole sequence is one. None: zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    size = min(shingle_words, len(words))
    starts = np.append(0, spaces + 1)[: len(words) - size + 1].tolist()
    ends = np.append(spaces, len(joined))[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int32
        )
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, text_key, fp): a hash of each row's ``text`` and its signed 64-bit
    SimHash."""
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "text_key", "fp"],
            )

    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(run, f"doc_id {kind}, text_key long, fp long")


@lru_cache
def _masks(bits: int, flips: int) -> np.ndarray:
    """All masks over the ``bits`` lowest bits with at most ``flips`` set."""
    return np.array(
        [sum(1 << i for i in chosen) for k in range(flips + 1) for chosen in combinations(range(bits), k)],
        dtype=np.uint64,
    )


def _meetings(prints: np.ndarray, prefix: int, lead: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints whose variants with this prefix meet."""
    low_bits = 64 - lead
    low = prints & np.uint64((1 << low_bits) - 1)
    spent = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(prefix))
    variants, owners = [], []
    for used in range(radius + 1):
        own = np.flatnonzero(spent == used)
        masks = _masks(low_bits, radius - used)
        variants.append((low[own, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variant)
    met = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(met):
        return met, met
    spread, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(42)
    seen = np.zeros(1 << 22, dtype=bool)
    seen[(met * spread) >> shift] = True
    near = np.flatnonzero(seen[(variant * spread) >> shift])
    variant, owner = variant[near], prints[owner[near]]
    order = np.lexsort((owner, variant))
    variant, owner = variant[order], owner[order]
    first = np.maximum.accumulate(
        np.where(np.r_[True, variant[1:] != variant[:-1]], np.arange(len(variant)), 0)
    )
    head = owner[first]
    linked = (head != owner) & (np.bitwise_count(head ^ owner) <= 2 * radius)
    return head[linked], owner[linked]


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(doc_id, text_key, fp, component_id) for every row of ``documents`` (doc_id,
    text), text_key being Spark's xxhash64 of the text.

    Documents whose fingerprints differ in at most ``max_bits`` (even) bits are
    linked; component_id is the smallest doc_id reachable over links, the
    document's own included. Texts without words share fingerprint zero. Rows
    that repeat a doc_id each keep their row; a null doc_id counts for no
    component_id, which is null where a component has nothing else. Other
    columns are not read.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: variants meet half way")
    radius = max_bits // 2
    prints = materialized(with_fingerprints(documents, shingle_words), "fingerprints")
    distinct = materialized(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    variants = distinct.count() * sum(math.comb(64, k) for k in range(radius + 1))
    lead = min(40, max(8, math.ceil(math.log2(max(1, variants) / GROUP_VARIANTS))))
    prefixes = _masks(lead, radius)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 4096):
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            groups = (own[:, None] >> np.uint64(64 - lead)) ^ prefixes
            yield pa.record_batch(
                [
                    pa.array(groups.ravel().view(np.int64)),
                    pa.array(np.repeat(own, len(prefixes)).view(np.int64)),
                ],
                names=["prefix", "fp"],
            )

    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _meetings(rows["fp"].to_numpy().view(np.uint64), int(key[0]), lead, radius)
        a, b = local_forest(a.view(np.int64), b.view(np.int64))
        return pd.DataFrame({"a": a, "b": b})

    links = (
        distinct.select("fp")
        .mapInArrow(emit, "prefix long, fp long")
        .groupBy("prefix")
        .applyInPandas(meet, "a long, b long")
    )
    parts = connected_components(links).withColumnRenamed("node", "fp")
    grouped = distinct.join(parts, "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = grouped.join(least, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", "text_key", "fp", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` without the rows that are near-duplicates of a smaller
    doc_id. Rows that share the smallest doc_id are one document and stay. Each row
    is judged by its own text, so others with its doc_id, or also without one, don't
    go with it."""
    found = near_duplicates(documents, shingle_words, max_bits)
    extra = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    extra = extra.select(F.col("doc_id").alias("extra_id"), F.col("text_key").alias("extra_key")).distinct()
    return documents.join(extra, F.expr("doc_id <=> extra_id and xxhash64(text) = extra_key"), "left_anti")
