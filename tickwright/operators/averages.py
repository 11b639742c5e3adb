"""Average prices at several window lengths from stored parts.

A part is the number and the sum of a symbol's prices in a short window. Parts of the
same window add up, whenever they arrive, and so do those of the short windows inside
a longer one, in which every tick keeps its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ..functions.time import utc_date
from ..sources.changes import ChangeTable
from .points import CHART_CHANNEL

PART = StructType(
    [
        StructField("symbol", StringType()),
        StructField("timestamp", LongType()),  # end of the window in epoch seconds
        StructField("ticks", LongType()),
        StructField("total", DoubleType()),
        StructField("trade_date", DateType()),  # UTC date on which the window starts
    ]
)
PART_KEY = ["symbol", "timestamp", "trade_date"]


def added(parts: DataFrame) -> DataFrame:
    """One part for each symbol and window."""
    sums = parts.groupBy(*PART_KEY).agg(F.sum("ticks").alias("ticks"), F.sum("total").alias("total"))
    return sums.select(*PART.names)


def parts_table(spark: SparkSession, path: str) -> ChangeTable:
    """The table at ``path`` that batches add their parts to."""
    return ChangeTable(spark, path, PART, added, sort=["symbol", "timestamp"])


def _window_end(seconds: Column, length: int) -> Column:
    """End of the epoch-aligned window of ``length`` seconds that holds a time."""
    return ((F.floor(seconds / length) + 1) * length).cast("long")


def window_parts(ticks: DataFrame, window_seconds: int = 30) -> DataFrame:
    """The parts of ticks, one for each symbol and window of ``window_seconds``."""
    end = _window_end(F.unix_seconds("trade_time"), window_seconds)
    rows = ticks.select("symbol", "price", end.alias("timestamp"))
    start = F.timestamp_seconds(F.col("timestamp") - window_seconds)
    return added(rows.select("symbol", "timestamp", F.lit(1).alias("ticks"), F.col("price").alias("total"), utc_date(start).alias("trade_date")))


def average_levels(parts: DataFrame, lengths: Sequence[int] = (30, 300, 86400), window_seconds: int = 30) -> DataFrame:
    """Ticks and average price of each symbol and window of every length, from parts of
    ``window_seconds``, which divides each length. The parts are read once."""
    start = F.col("timestamp") - window_seconds
    levels = F.array(*[F.struct(F.lit(n).alias("window_seconds"), _window_end(start, n).alias("timestamp")) for n in lengths])
    rows = parts.select("symbol", "ticks", "total", F.explode(levels).alias("level"))
    sums = rows.groupBy("level", "symbol").agg(F.sum("ticks").alias("ticks"), F.sum("total").alias("total"))
    return sums.select("level.window_seconds", "symbol", "level.timestamp", "ticks", (F.col("total") / F.col("ticks")).alias("average"))


def changed_messages(stored: DataFrame, parts: DataFrame, channel: str = CHART_CHANNEL) -> DataFrame:
    """A channel record for each window of ``parts``, with its average in ``stored``: topic,
    key (the symbol), value (symbol, timestamp, average) and timestamp (the window's end)."""
    now = stored.join(parts.select(*PART_KEY), PART_KEY, "left_semi")
    value = F.to_json(F.struct("symbol", "timestamp", (F.col("total") / F.col("ticks")).alias("average")))
    return now.select(
        F.lit(channel).alias("topic"), F.col("symbol").alias("key"), value.alias("value"),
        F.timestamp_seconds("timestamp").alias("timestamp"),
    )
