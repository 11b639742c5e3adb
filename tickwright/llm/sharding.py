"""Shards of near equal size by K-d tree partitioning.

Texts are points in the space of their metadata. The tree halves the bytes of a
node at the weighted median of the dimension along which the node is widest, until
every leaf is a shard. Medians are found by histograms that Spark adds up.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.session import materialized

#: Bins of a histogram, and the share of a node's bytes by which a cut may miss.
BINS, TOLERANCE = 1024, 1e-4
#: Rows of a shard that are numbered together.
NUMBERED_TOGETHER = 1000


def _by_shard(values: dict[int, Column | int]) -> Column:
    """The value of the row's shard, null where it has none."""
    return F.coalesce(*[F.when(F.col("shard") == n, v) for n, v in values.items()])


def _position(dimension: str, low: float, high: float) -> Column:
    """Place of a point along a dimension: how far it lies between the ends, in 2^30
    steps, then 31 bits of its text's hash to tell ties apart."""
    step = ((F.col(dimension) - low) / ((high - low) or 1.0) * (1 << 30)).cast("long")
    return step * (1 << 31) + F.col("text_key").bitwiseAND(F.lit((1 << 31) - 1))


def _medians(points: DataFrame, parts: dict[int, float]) -> dict[int, int]:
    """For each shard of ``parts``, the place in ``at`` that has the given part of
    its bytes before it. Each pass looks for all shards at once into the bin where
    the last one found the cut."""
    spans, before, totals, cuts = dict.fromkeys(parts, (0, 1 << 62)), dict.fromkeys(parts, 0), {}, {}
    while spans:
        width = {n: max(1, (high - low) // BINS) for n, (low, high) in spans.items()}
        low, high = (_by_shard({n: F.lit(span[i]) for n, span in spans.items()}) for i in (0, 1))
        place = F.floor((F.col("at") - low) / _by_shard({n: F.lit(w) for n, w in width.items()}))
        rows = (
            points.where((F.col("at") >= low) & (F.col("at") < high))
            .groupBy("shard", place.alias("bin"))
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        for n, (start, _) in list(spans.items()):
            sizes = np.zeros(BINS + 1)
            for r in rows:
                if r["shard"] == n:
                    sizes[min(r["bin"], BINS)] += r["size"]
            total = totals.setdefault(n, sizes.sum())
            edges = before[n] + np.append(0, sizes.cumsum())
            missed = np.abs(edges - parts[n] * total)
            if missed.min() <= TOLERANCE * total or width[n] == 1:
                cuts[n] = start + int(missed.argmin()) * width[n]
                del spans[n]
            else:
                at = int(np.searchsorted(edges, parts[n] * total)) - 1
                spans[n] = start + at * width[n], start + (at + 1) * width[n]
                before[n] = edges[at]
    return cuts


def split_by_tree(points: DataFrame, dimensions: Sequence[str], shards: int) -> DataFrame:
    """``points`` (text_key, size and a number for each dimension) with ``shard``, 0
    to ``shards`` - 1. A node is known by its first shard until it is split."""
    points, open_shards = points.withColumn("shard", F.lit(0)), {0: shards}
    whole = points.agg(*[F.stddev_pop(d).alias(d) for d in dimensions]).first()
    while True:
        stats = [f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max, F.stddev_pop)]
        places, parts = {}, {}
        for r in points.groupBy("shard").agg(*stats).collect():
            count = open_shards[r["shard"]]
            if count > 1:
                widest = max(dimensions, key=lambda d: r[f"stddev_pop_{d}"] / (whole[d] or 1.0))
                places[r["shard"]] = _position(widest, r[f"min_{widest}"], r[f"max_{widest}"])
                parts[r["shard"]] = (count // 2) / count
        if not places:
            return points
        cuts = _medians(points.where(F.col("shard").isin(*parts)).withColumn("at", _by_shard(places)), parts)
        moved = {n: F.when(places[n] >= cut, F.lit(n + open_shards[n] // 2)) for n, cut in cuts.items()}
        points = points.withColumn("shard", F.coalesce(_by_shard(moved), "shard"))
        points = materialized(points, "split-texts")
        for n in cuts:
            half = open_shards[n] // 2
            open_shards[n + half], open_shards[n] = open_shards[n] - half, half


def with_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``, which numbers the rows of each shard from 0. A hash deals them
    into buckets, and these are numbered one after another."""
    buckets = placed.count() // (16 * NUMBERED_TOGETHER) + 1
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(buckets)))
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_key")
    numbered = placed.withColumn("own", F.row_number().over(within)).join(starts, ["shard", "bucket"])
    return numbered.withColumn("slot", F.col("start") + F.col("own") - 1).drop("bucket", "own", "start")


def sharded(documents: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``documents`` (doc_id,
    text, lang, source).

    The size is the text's UTF-8 bytes plus one, 1 for null. Shards hold near equal
    bytes, and equal texts always share one, so a text whose copies make up more
    than a shard's part fills one by itself. Dimensions are the logarithm of the
    size, the language and the source; of equal texts, the smallest language and
    source count, null being a value like others. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        *[F.xxhash64(c).cast("double").alias(c) for c in ("lang", "source")],
    )
    rows = materialized(rows, "document-sizes")
    texts = rows.groupBy("text_key").agg(
        F.log(F.max("size")).alias("length"), F.min("lang").alias("lang"),
        F.min("source").alias("source"), F.sum("size").alias("size"),
    )
    texts = split_by_tree(materialized(texts, "texts"), ("length", "lang", "source"), shards)
    placed = materialized(rows.join(texts.select("text_key", "shard"), "text_key"), "placed")
    return with_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot")
