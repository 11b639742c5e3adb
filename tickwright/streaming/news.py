"""Streams that pass on only what is news: bars that are new or changed, and prices that
jump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.time import utc_date
from ..operators import vendor
from ..sources.changes import ChangeTable
from ..sources.sinks import PublisherFactory, channel_publish, topic_publish
from .common import DEFAULT_TRIGGER, BatchState, idempotent_batch_write, start

# -- bars ------------------------------------------------------------------------

BAR = ["symbol", "dateTime"]
VALUES = ["open", "high", "low", "close", "volume"]
SEND = StructType(
    [
        StructField("symbol", StringType()),
        StructField("dateTime", TimestampType()),
        *[StructField(name, DoubleType()) for name in VALUES[:4]],
        StructField("volume", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("response_id", LongType()),
        StructField("position", IntegerType()),
        StructField("trade_date", DateType()),
    ]
)


def _last_send(sends: DataFrame) -> DataFrame:
    rest = [c for c in SEND.names if c not in (*BAR, "trade_date")]
    last = sends.groupBy(*BAR, "trade_date").agg(F.max_by(F.struct(*rest), F.struct(*vendor.RESPONSE_ORDER)).alias("r"))
    return last.select(*BAR, "trade_date", "r.*").select(*SEND.names)


def bar_changes(sends: DataFrame, known: DataFrame) -> DataFrame:
    """The sends that are a bar's first or differ from the send before it, with ``change``
    (new or changed). ``known`` has the last send of each bar from before."""
    in_order = Window.partitionBy(*BAR).orderBy(*vendor.RESPONSE_ORDER)
    stored = known.select(*BAR, "trade_date", F.struct(*VALUES).alias("stored"))
    rows = sends.join(stored, [*BAR, "trade_date"], "left").withColumn("before", F.lag(F.struct(*VALUES)).over(in_order))
    before = F.coalesce("before", "stored")
    change = F.when(before.isNull(), "new").when(~before.eqNullSafe(F.struct(*VALUES)), "changed")
    return rows.withColumn("change", change).where("change is not null").select(*sends.columns, "change")


def changed_bar_publish(
    spark: SparkSession,
    responses_stream: DataFrame,
    topic_folder: str,
    known_path: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a polled bar to the trading topic only if it is new or its values changed,
    and list what was published in ``sink``.

    The last send of each bar is kept in the table at ``known_path``, by date. A micro-batch
    reads the dates that its bars have, so old dates cost nothing."""
    known = ChangeTable(spark, known_path, SEND, _last_send, sort=BAR)

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = f"{checkpoint}#{batch_id}"
        if known.batch() == name:
            return
        sends = vendor.intraday_flatten(batch).where("dateTime is not null")
        sends = sends.withColumn("trade_date", utc_date(F.col("dateTime"))).select(*SEND.names).persist()
        try:
            dates = [r[0] for r in sends.select("trade_date").distinct().collect()]
            changes = bar_changes(sends, known.read().where(F.col("trade_date").isin(dates)))
            idempotent_batch_write(changes, sink, batch_id)
            changes = spark.read.parquet(f"{sink}/batch_id={batch_id}")
            out = vendor.bar_records(changes, keep=vendor.RESPONSE_ORDER).withColumnRenamed("fetched_at", "timestamp")
            topic_publish(out, topic_folder, name, ["timestamp", *vendor.RESPONSE_ORDER[1:]])
            known.add(sends, name)
        finally:
            sends.unpersist()

    writer = responses_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return start(writer, None, trigger or DEFAULT_TRIGGER)


# -- prices ------------------------------------------------------------------------

POINT = "channel string, symbol string, timestamp long, average double, message string"
ALERT = ["symbol", "timestamp", "average", "previous_average", "change_percent"]


def price_moves(points: DataFrame, last: DataFrame) -> DataFrame:
    """Each point with the average of the symbol's point before it and the change in
    percent. ``last`` has the last point of each symbol from before."""
    both = points.select("symbol", "timestamp", "average", F.lit(True).alias("now"))
    both = both.unionByName(last.select("symbol", "timestamp", "average", F.lit(False).alias("now")))
    before = F.lag("average").over(Window.partitionBy("symbol").orderBy("timestamp"))
    change = F.when(F.col("previous_average") != 0, 100 * (F.col("average") - F.col("previous_average")) / F.col("previous_average"))
    rows = both.withColumn("previous_average", before).where("now")
    return rows.withColumn("change_percent", F.round(change, 6)).select(*ALERT)


def price_move_alerts(
    spark: SparkSession,
    points_folder: str,
    sink: str,
    checkpoint: str,
    limit: float = 3.0,
    channel: str = "price-alerts",
    publisher: PublisherFactory | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Raise an alert when a symbol's average price is ``limit`` percent or more from its
    point before, however long ago that was. ``points_folder`` is what the live average feed
    writes. Alerts are messages of ``channel`` in ``sink`` and, with ``publisher``, of a
    publish/subscribe service.

    The last point of each symbol is carried from one micro-batch to the next."""
    last = BatchState(f"{checkpoint.rstrip('/')}/last", "symbol string, timestamp long, average double")

    def alert(batch: DataFrame, batch_id: int) -> None:
        before = last.before(spark, batch_id)
        moves = price_moves(batch, before).where(F.abs("change_percent") >= limit)
        messages = moves.select(F.lit(channel).alias("channel"), *ALERT, F.to_json(F.struct(*ALERT)).alias("message"))
        idempotent_batch_write(messages, sink, batch_id)
        if publisher:
            channel_publish(messages, publisher)
        newest = batch.select("symbol", "timestamp", "average").unionByName(before)
        last.write(
            newest.groupBy("symbol").agg(F.max("timestamp").alias("timestamp"), F.max_by("average", "timestamp").alias("average")), batch_id
        )

    writer = spark.readStream.schema(POINT).parquet(points_folder).writeStream.foreachBatch(alert)
    return start(writer.option("checkpointLocation", f"{checkpoint}/query"), None, trigger or DEFAULT_TRIGGER)
