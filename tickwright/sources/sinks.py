"""Sinks: appending records to a topic and publishing messages to a channel.

A topic is either a Kafka topic (needs the Spark Kafka connector) or a folder
of Parquet files, which the file source can stream from. A channel is an external publish/subscribe service reached through a
publisher made once per partition, so connections scale with tasks, not rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..files import newest_note, write_note
from ..functions.sequence import number_in_order
from ..schemas import RECORD

# A publisher takes (channel, message) pairs; ``close`` ends its connection.
PublisherFactory = Callable[[], "Publisher"]


class Publisher:
    """Interface of a channel publisher made on an executor."""

    def publish(self, channel: str, message: str) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def topic_publish(
    records: DataFrame, folder: str, batch: str, order: list[str], partitions: int = 12, first_offset: int = 0
) -> None:
    """Append a batch of records (topic, key, value, timestamp and the columns of
    ``order``) to a topic folder, as full records that any consumer of landed topics
    reads.

    A record's partition follows from its key, or from its place in ``order`` if it has
    none; its offset goes on where the last batch ended, in ``order``. So a batch that is
    written again after a stop has the same partitions and offsets, and consumers tell
    the copies by them. ``batch`` tells it from all others: one that was finished is not
    written again. A folder has one topic and one writer at a time."""
    spark = records.sparkSession
    number, note = newest_note(spark, folder)
    if note.get("batch") == batch:
        return
    ends = {int(p): end for p, end in note.get("ends", {}).items()}
    keyed = F.when(F.col("key").isNull(), F.xxhash64(*order)).otherwise(F.xxhash64("key"))
    placed = records.withColumn("partition", F.pmod(keyed, F.lit(partitions)).cast("int"))
    start = F.lit(first_offset).cast("long")
    for partition, end in ends.items():
        start = F.when(F.col("partition") == partition, F.lit(end).cast("long")).otherwise(start)
    numbered = number_in_order(placed, ["partition"], order, "offset").withColumn("offset", F.col("offset") + start)
    written = f"{folder}/{number + 1:012d}-{uuid.uuid4().hex}"
    numbered.select(*RECORD.names).write.parquet(written)
    last = spark.read.schema(RECORD).parquet(written).groupBy("partition").agg(F.max("offset")).collect()
    write_note(spark, folder, number + 1, {"batch": batch, "ends": ends | {p: offset + 1 for p, offset in last}})


def kafka_publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Append records (topic, key, value) to the Kafka topics that they name."""
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def channel_publish(messages: DataFrame, factory: PublisherFactory) -> None:
    """Publish ``(channel, message)`` rows through one publisher per partition.
    Delivery is at least once: a retried task publishes its rows again, and
    subscribers drop repeats by the ``partition`` and ``offset`` carried along."""

    def run(rows: Iterable) -> None:
        publisher = factory()
        try:
            for row in rows:
                publisher.publish(row["channel"], row["message"])
        finally:
            publisher.close()

    messages.select("channel", "message").foreachPartition(run)
