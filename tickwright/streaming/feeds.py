"""Live chart feeds: closed-window averages and the trailing point buffer.

Averages are event-time windows with a watermark two minutes behind the newest
tick: a window is published once, when the watermark passes its end, and ticks
behind the watermark are dropped. Repeated records are removed with state keyed
by the tick identity and its event time, so the watermark evicts that state too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from ..operators.bars import decode_bars
from ..operators.points import CHART_CHANNEL, point_decode, trailing_points
from ..operators.ticks import TICK_ID, decode_ticks
from ..operators.watchlist import subscription_filter
from ..schemas import TICK, WATCH_COMMAND, with_field
from .common import DEFAULT_TRIGGER, BatchState, idempotent_batch_write, start

WATERMARK = "2 minutes"


def closed_window_points(
    ticks: DataFrame, window: str = "30 seconds", watermark: str = WATERMARK, channel: str = CHART_CHANNEL
) -> DataFrame:
    """Streaming ticks to point messages, one per closed window."""
    watermarked = ticks.withWatermark("trade_time", watermark).dropDuplicates([*TICK_ID, "trade_time"])
    grouped = watermarked.groupBy(F.col("symbol"), F.window("trade_time", window).alias("w"))
    agg = grouped.agg(F.avg("price").alias("average"))
    point = agg.select("symbol", F.unix_seconds(F.col("w.end")).alias("timestamp"), "average")
    return point.select(
        F.lit(channel).alias("channel"),
        "symbol",
        "timestamp",
        "average",
        F.to_json(F.struct("symbol", "timestamp", "average")).alias("message"),
    )


def live_average_feed(
    records: DataFrame,
    sink: str,
    checkpoint: str,
    window: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Tick records to 30-second average point messages on the chart channel.
    Append mode publishes each window once; the file sink and the checkpoint
    make a restart neither lose nor repeat a window."""
    points = closed_window_points(decode_ticks(records, ["topic"]), window)
    writer = points.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return start(writer, sink, trigger or DEFAULT_TRIGGER)


def subscribed_ticks_stage(
    spark: SparkSession,
    records: DataFrame,
    commands_path: str,
    kept_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """First stage of the watched feed: keep ticks that fall inside a watch
    interval. The command log is read again in every micro-batch, so commands
    added since the start apply; kept ticks are written per batch id, so a rerun
    batch overwrites its own output."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        commands = spark.read.schema(WATCH_COMMAND).option("recursiveFileLookup", "true").parquet(commands_path)
        kept = subscription_filter(decode_ticks(batch, ["topic"]), commands)
        idempotent_batch_write(kept, kept_path, batch_id)

    writer = records.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return start(writer, None, trigger or DEFAULT_TRIGGER)


def watched_average_feed(
    spark: SparkSession,
    kept_path: str,
    sink: str,
    checkpoint: str,
    window: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Second stage of the watched feed: average the kept ticks as the live feed
    does. Repeats from a rerun first stage are dropped by the tick identity."""
    kept = spark.readStream.schema(with_field(TICK, "batch_id", LongType())).parquet(kept_path).drop("batch_id")
    points = closed_window_points(kept, window)
    writer = points.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return start(writer, sink, trigger or DEFAULT_TRIGGER)


# -- trailing points ---------------------------------------------------------

TRAIL_COLUMNS = "symbol string, seq long, x double, y double"


def stream_trailing_points(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    n: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each symbol's last ``n`` points by seq current as messages arrive.

    Each micro-batch cuts the last version's series and its own points to ``n`` a
    symbol and writes them as a new version, so a replayed batch starts from the
    same version again. Older versions of this run are removed, all but the last
    one, which readers may still be reading."""
    series = BatchState(sink, TRAIL_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        points = point_decode(batch).select("symbol", "seq", "x", "y")
        points = points.union(series.before(batch.sparkSession, batch_id))
        series.write(trailing_points(points, n).drop("position"), batch_id)

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, None, trigger or DEFAULT_TRIGGER)


def read_trailing_series(spark: SparkSession, sink: str) -> DataFrame:
    """The current series per symbol: the newest version in the trailing points sink."""
    rows = spark.read.schema(TRAIL_COLUMNS + ", batch_id long").parquet(sink)
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(newest)).groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("values")
    )


# -- bar corrections ---------------------------------------------------------

CORRECTION_OUTPUT = (
    "stock_symbol string, trade_time timestamp, versions long, first_close double, last_close double"
)
_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]
_ORDER = "struct<seq: long, partition: int>"
CORRECTION_STATE = (
    "stock_symbol string, trade_time timestamp, reported long, versions array<struct<"
    + ", ".join(f"{c}: double" for c in _VALUES)
    + f", first: {_ORDER}, last: {_ORDER}>>"
)


def _bar_versions(known: DataFrame, sends: DataFrame, batch_id: int) -> DataFrame:
    """The distinct values of each bar with their earliest and latest send, and the batch
    in which the bar first had two of them."""
    bar = ["stock_symbol", "trade_time"]
    order = F.struct(F.col("seq").cast("long").alias("seq"), F.col("partition").cast("int").alias("partition"))
    values = [F.col(c).cast("double").alias(c) for c in _VALUES]
    new = sends.select(*bar, F.lit(None).cast("long").alias("reported"), *values, order.alias("first"), order.alias("last"))
    versions = (
        known.select(*bar, "reported", F.inline("versions"))
        .unionByName(new)
        .groupBy(*bar, *_VALUES)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("reported").alias("reported"))
    )
    found = versions.groupBy(*bar).agg(
        F.min("reported").alias("reported"), F.collect_list(F.struct(*_VALUES, "first", "last")).alias("versions")
    )
    now = F.when(F.size("versions") >= 2, F.lit(batch_id).cast("long"))
    return found.select(*bar, F.coalesce("reported", now).alias("reported"), "versions")


def bar_correction_stream(
    bar_records: DataFrame,
    sink: str,
    checkpoint: str,
    watermark: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report each bar once, when its first correction arrives: the first send
    whose values differ from an earlier send of the same symbol and minute.

    Between micro-batches, the distinct values of each bar are kept until it is
    ``watermark`` behind the newest bar of the batches before; sends arriving later
    than that are not considered."""
    state = BatchState(f"{checkpoint.rstrip('/')}/versions", CORRECTION_STATE)

    def report(batch: DataFrame, batch_id: int) -> None:
        known, sends = state.before(batch.sparkSession, batch_id), decode_bars(batch)
        newest = known.agg(F.unix_micros(F.max("trade_time"))).first()[0]
        if newest is not None:
            recent = F.col("trade_time") > F.timestamp_micros(F.lit(newest)) - F.expr(f"interval {watermark}")
            known, sends = known.where(recent), sends.where(recent)
        bars_ = state.write(_bar_versions(known, sends, batch_id), batch_id)
        first = F.array_min(F.transform("versions", lambda v: F.struct(v["first"], v["close_price"].alias("close"))))
        last = F.array_max(F.transform("versions", lambda v: F.struct(v["last"], v["close_price"].alias("close"))))
        reports = bars_.where(F.col("reported") == batch_id).select(
            "stock_symbol",
            "trade_time",
            F.size("versions").cast("long").alias("versions"),
            first["close"].alias("first_close"),
            last["close"].alias("last_close"),
        )
        idempotent_batch_write(reports, sink, batch_id)

    writer = bar_records.writeStream.foreachBatch(report).option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
    return start(writer, None, trigger or DEFAULT_TRIGGER)
