"""Order-dependent steps over a key without sorting a whole key in one task.

A window function partitioned by ``key`` puts every row of that key into one
task. Topic partitions and hot symbols hold a large share of all rows, so the
helpers here split each key into chunks of the ordering column, work inside
each chunk, and carry what crosses chunk borders through a per-chunk summary
that is a small fraction of the input. The answers are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def _chunk(order: str, chunk_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(chunk_size))


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    prefix: str = "prev_",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: the value of the row with the
    next smaller ``order`` within the same ``keys`` (null for the first row).

    ``order`` must be numeric and unique within a key.
    """
    keys = list(keys)
    values = list(values)
    chunked = df.withColumn("_chunk", _chunk(order, chunk_size))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order)
    chunked = chunked.select(
        "*",
        *[F.lag(v).over(within).alias(f"_in_{v}") for v in values],
        F.lag(order).over(within).alias("_in_order"),
    )
    # Last row of every chunk, then the last row of the previous non-empty chunk.
    last = df.withColumn("_chunk", _chunk(order, chunk_size)).groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*values), F.col(order)).alias("_last")
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(
        *keys, "_chunk", F.lag("_last").over(by_chunk).alias("_carry")
    )
    joined = chunked.join(carry, on=[*keys, "_chunk"], how="left")
    return joined.select(
        *[c for c in df.columns],
        *[
            F.when(F.col("_in_order").isNotNull(), F.col(f"_in_{v}"))
            .otherwise(F.col(f"_carry.{v}"))
            .alias(prefix + v)
            for v in values
        ],
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows of the same ``keys`` with a
    smaller ``order`` (null when there is none). ``order`` must be numeric and
    unique within a key."""
    keys = list(keys)
    chunked = df.withColumn("_chunk", _chunk(order, chunk_size))
    within = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = chunked.withColumn("_in_max", F.max(value).over(within))
    chunk_max = chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = chunk_max.select(*keys, "_chunk", F.max("_chunk_max").over(before).alias("_carry"))
    joined = chunked.join(carry, on=[*keys, "_chunk"], how="left")
    return joined.select(
        *df.columns,
        F.greatest(F.col("_in_max"), F.col("_carry")).alias(out),
    )


def number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: how many rows of the same ``keys`` come before in ``order``, whose
    columns tell rows apart. The first one must not be null; rows that share it are
    sorted together, and their number must be small enough for one task."""
    chunk = [*keys, order[0]]
    within = F.row_number().over(Window.partitionBy(*chunk).orderBy(*order[1:])) - 1
    before = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(order[0]).rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = df.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(*chunk, F.coalesce(before, F.lit(0)).alias("_before"))
    return df.withColumn("_within", within).join(starts, chunk).select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(out)
    )
