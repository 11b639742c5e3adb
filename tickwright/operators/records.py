"""Operations on landed topic records that do not look inside the value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """One row per record identity. Landed copies of a record are identical, so
    any copy may stand for the record. One shuffle on a near-unique key, so no
    task receives more than its share."""
    return records.dropDuplicates(identity or RECORD_ID)


def record_project(records: DataFrame, with_key: bool = True) -> DataFrame:
    """The key and value of each record, or the value alone."""
    return records.select("key", "value") if with_key else records.select("value")


def batch_preview(records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct records ordered by partition, then offset, with
    position 1..n.

    Removing repeats from the whole topic would shuffle it all for ``n`` rows.
    Instead the first ``limit`` rows are taken with a top-k (each task keeps
    ``limit`` rows, no full shuffle); copies of a record are adjacent in that
    order, so once those rows hold ``n`` distinct records, or the topic has no
    more rows, they contain the answer. Otherwise ``limit`` grows."""
    ordered = records.select("key", "value", *RECORD_ID).orderBy("partition", "offset", "topic")
    limit = max(4 * n, 16)
    while True:
        top = ordered.limit(limit)
        rows, distinct = top.agg(F.count(F.lit(1)), F.count_distinct(*RECORD_ID)).first()
        if distinct >= n or rows < limit:
            break
        limit *= 4
    first = top.dropDuplicates(RECORD_ID).orderBy("partition", "offset", "topic").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("partition", "offset", "topic")).cast("int").alias("position"),
        "key",
        "value",
        "partition",
        "offset",
    )


def channel_relay(records: DataFrame, channel: str = "average-stock-price") -> DataFrame:
    """Every non-null value, unchanged, as a message of ``channel``; partition
    and offset travel along so subscribers can drop repeated deliveries."""
    return records.where(F.col("value").isNotNull()).select(
        F.lit(channel).alias("channel"),
        F.col("value").alias("message"),
        "partition",
        "offset",
    )


def envelope_relay(records: DataFrame) -> DataFrame:
    """Each record wrapped in its topic envelope as JSON: topic, value (still a
    JSON string), offset, partition and key, nulls written as JSON null."""
    envelope = F.to_json(
        F.struct("topic", "value", "offset", "partition", "key"),
        {"ignoreNullFields": "false"},
    )
    return records.select(envelope.alias("message"), "partition", "offset")
