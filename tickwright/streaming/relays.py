"""Streams that republish: the per-batch console preview, vendor responses as
topic records, and the watchlist service over the command log."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import records, vendor, watchlist
from ..schemas import WATCH_COMMAND
from ..sources import sinks
from .common import DEFAULT_TRIGGER, BatchState, idempotent_batch_write, start


def record_console_preview(
    records_stream: DataFrame,
    sink: str | None,
    checkpoint: str,
    n: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print the first ``n`` distinct records of every micro-batch, ordered by
    partition and offset, with key and value; also keep each preview under
    ``sink`` when given. The top-k keeps ``n`` rows per task."""

    def show(batch: DataFrame, batch_id: int) -> None:
        preview = records.batch_preview(batch, n).cache()
        try:
            print(f"-- batch {batch_id}")
            preview.show(n, truncate=False)
            if sink:
                idempotent_batch_write(preview, sink, batch_id)
        finally:
            preview.unpersist()

    writer = records_stream.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    return start(writer, None, trigger or DEFAULT_TRIGGER)


def _publish(
    responses_stream: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    topic_sink: str,
    checkpoint: str,
    trigger: dict | None,
    kafka_bootstrap: str | None,
    topic: str | None,
    first_offset: int = 0,
) -> StreamingQuery:
    """Append what ``encode`` makes of each micro-batch to a topic: a folder, or the
    topic of that name on a Kafka cluster."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = encode(batch).withColumnRenamed("fetched_at", "timestamp")
        if topic:
            out = out.withColumn("topic", F.lit(topic))
        if kafka_bootstrap:
            sinks.kafka_publish(out, kafka_bootstrap)
        else:
            order = ["timestamp", *vendor.RESPONSE_ORDER[1:]]
            sinks.topic_publish(out, topic_sink, f"{checkpoint}#{batch_id}", order, first_offset=first_offset)

    writer = responses_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start(writer, None, trigger or DEFAULT_TRIGGER)


def intraday_bar_publish(
    responses_stream: DataFrame,
    topic_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka_bootstrap: str | None = None,
    topic: str | None = None,
    first_offset: int = 0,
) -> StreamingQuery:
    """Append each vendor bar to the trading topic as a symbol-keyed record. Its
    timestamp is the time at which the response was fetched. ``topic`` names another
    topic, and a new topic folder starts with ``first_offset``."""
    encode = partial(vendor.intraday_bar_publish, keep=vendor.RESPONSE_ORDER)
    return _publish(responses_stream, encode, topic_sink, checkpoint, trigger, kafka_bootstrap, topic, first_offset)


def quote_tick_publish(
    responses_stream: DataFrame,
    topic_sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka_bootstrap: str | None = None,
    topic: str | None = None,
) -> StreamingQuery:
    """Append each priced quote to the tick topic as an unkeyed tick record, as
    ``intraday_bar_publish`` does with bars."""
    encode = partial(vendor.quote_tick_publish, keep=vendor.RESPONSE_ORDER)
    return _publish(responses_stream, encode, topic_sink, checkpoint, trigger, kafka_bootstrap, topic)


def watchlist_service(
    spark: SparkSession,
    commands_stream: DataFrame,
    log_path: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the watchlist current as commands arrive.

    Every micro-batch appends its commands to the command log, under its batch id, so a
    replay replaces itself. The watchlist follows from the commands that can still
    matter, which are kept from batch to batch, so the work follows the new commands and
    the watchlist and not the length of the log. Commands with an empty symbol are kept
    in the log but have no effect."""
    live = BatchState(f"{checkpoint.rstrip('/')}/live", WATCH_COMMAND)

    def apply(batch: DataFrame, batch_id: int) -> None:
        commands = batch.select("seq", "symbol", "op", "command_time")
        idempotent_batch_write(commands, log_path, batch_id)
        known = live.write(watchlist.live_commands(live.before(spark, batch_id).unionByName(commands)), batch_id)
        watchlist.watchlist_state(known).write.mode("overwrite").parquet(sink)

    writer = commands_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return start(writer, None, trigger or DEFAULT_TRIGGER)
