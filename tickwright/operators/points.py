"""Chart points: decoding channel messages, bounded buffers and chart series.

The chart plots ``{symbol, timestamp, average}`` messages of the channel
``average-stock-price``. Its buffer keeps the last ``n`` points of a symbol by
arrival, not by timestamp, and a series starts empty when a symbol is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.sequence import previous_in_order
from ..functions.time import clock_label
from .watchlist import watchlist_state

CHART_CHANNEL = "average-stock-price"
POINT_COLUMNS = ["symbol", "x", "y", "seq"]


def _point_fields(text: Column) -> list[Column]:
    v = J.parse(text)
    return [
        J.string_field(v, "symbol").alias("symbol"),
        J.number_field(v, "timestamp").alias("x"),
        J.number_field(v, "average").alias("y"),
    ]


def _is_point() -> Column:
    return F.col("symbol").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()


def point_decode(messages: DataFrame, channel: str = CHART_CHANNEL) -> DataFrame:
    """Points of the messages of ``channel``: symbol, x = timestamp in epoch
    seconds, y = average, seq of the message."""
    subscribed = messages.where(F.col("channel") == channel)
    decoded = subscribed.select(*_point_fields(F.col("message")), "seq")
    return decoded.where(_is_point())


def channel_messages(records: DataFrame) -> DataFrame:
    """Records of a channel folder as channel messages: the offset is the seq."""
    return records.select(F.col("offset").alias("seq"), F.col("topic").alias("channel"), F.col("value").alias("message"))


def envelope_point_decode(messages: DataFrame) -> DataFrame:
    """Points relayed inside their topic envelope: the envelope's ``value`` string
    is decoded as a point message."""
    inner = J.string_field(J.parse(F.col("message")), "value")
    decoded = messages.select(*_point_fields(inner), "seq")
    return decoded.where(_is_point())


def channel_message_audit(messages: DataFrame) -> DataFrame:
    """Message counts per channel and outcome: point, not_object or incomplete."""
    v = J.parse(F.col("message"))
    fields = _point_fields(F.col("message"))
    complete = fields[0].isNotNull() & fields[1].isNotNull() & fields[2].isNotNull()
    outcome = (
        F.when(v.isNull() | ~J.is_object(v), "not_object").when(complete, "point").otherwise("incomplete")
    )
    return messages.groupBy("channel", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


def trailing_points(points: DataFrame, n: int = 100) -> DataFrame:
    """The last ``n`` points per symbol by arrival (seq), position 1 = oldest kept.

    The rank filter plans as a window group limit, which keeps at most ``n`` rows
    per symbol in every task before the shuffle, so a hot symbol moves only
    ``n`` rows per task."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("seq").desc())
    kept = points.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)
    count = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return kept.select(
        *POINT_COLUMNS, (count - F.col("_rank") + 1).cast("int").alias("position")
    )


def points_to_keep(points: DataFrame, n: int = 100) -> DataFrame:
    """The points that a chart series can still need, whenever its symbol was or will be
    added: the ``n`` newest of each symbol, and older ones with a greater x than some of
    those. Any other point comes after ``n`` newer ones in every series that it could be in."""
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("seq").desc()))
    newest = points.withColumn("_rank", rank).where(F.col("_rank") <= n)
    bounds = newest.groupBy("symbol").agg(F.min("x").alias("_x"), F.min("seq").alias("_seq"), F.count("*").alias("_n"))
    needed = (F.col("_n") < n) | (F.col("seq") >= F.col("_seq")) | (F.col("x") > F.col("_x"))
    return points.join(bounds, "symbol").where(needed).select(*POINT_COLUMNS)


def _series_values(points: DataFrame, n: int, order: str) -> DataFrame:
    """Per symbol, an array of its ``n`` points greatest in ``order``, ascending,
    each with its clock label. At most ``n`` rows per symbol reach the group."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col(order).desc())
    kept = points.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= n)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), "x", "y")))
    return kept.groupBy("symbol").agg(
        F.transform(
            ordered,
            lambda e: F.struct(
                e["x"].alias("x"), e["y"].alias("y"), clock_label(e["x"]).alias("label")
            ),
        ).alias("values")
    )


def chart_series(
    points: DataFrame, watchlist: DataFrame, n: int = 100, order: str = "seq"
) -> DataFrame:
    """One series per watched symbol: its points since the watch began, the ``n``
    greatest in ``order``, ascending, labelled with UTC clock time. A watched
    symbol without points gets an empty series; points of unwatched symbols are
    ignored."""
    watched = watchlist.select("symbol", "since")
    since_points = points.join(watched, "symbol").where(
        F.col("x") >= F.unix_micros(F.col("since")) / 1e6
    )
    series = _series_values(since_points.select("symbol", "x", "y", order), n, order)
    empty = F.array().cast("array<struct<x:double,y:double,label:string>>")
    return watched.join(series, "symbol", "left").select(
        F.col("symbol").alias("key"), F.coalesce(F.col("values"), empty).alias("values")
    )


def dashboard_series(points: DataFrame, commands: DataFrame, n: int = 100) -> DataFrame:
    """The dashboard's chart data: per watched symbol its last ``n`` points by
    arrival since it was added."""
    watched = watchlist_state(commands)
    return chart_series(points, watched, n, order="seq")


def unwatched_point_report(points: DataFrame, commands: DataFrame) -> DataFrame:
    """Symbols with points although nobody watches them: point count, the
    greatest seq and that point's x."""
    watched = watchlist_state(commands).select("symbol")
    unwatched = points.join(watched, "symbol", "left_anti")
    return unwatched.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("points"),
        F.max("seq").alias("last_seq"),
        F.max_by("x", "seq").alias("last_x"),
    )


def point_gap_report(points: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive distinct x values of
    a symbol's points.

    Distinct x per symbol come from a mergeable aggregate; the predecessor of
    each x is found per symbol and week of x with the week's carry-over, so a
    busy symbol is not sorted in one task."""
    distinct_x = points.select("symbol", "x").distinct()
    with_prev = previous_in_order(distinct_x, ["symbol"], "x", ["x"], chunk_size=86400 * 7)
    gaps = with_prev.where(F.col("x") - F.col("prev_x") > gap_seconds)
    return gaps.select(
        "symbol",
        F.col("prev_x").alias("gap_start"),
        F.col("x").alias("gap_end"),
        (F.col("x") - F.col("prev_x")).alias("seconds"),
    )
