"""Batch jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed tables (one
``<name>.parquet`` per table) and returns a DataFrame; nothing is collected.
Jobs that must leave something behind (quarantined rejects, a loaded history
table) write it under the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics, audits, bars, history, models, points, records, ticks, vendor, versions, watchlist
from ..session import materialized, new_work_dir
from ..sources.landed import read_table

# Default range of the range read: the busiest symbol over two weeks.
RANGE_START = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
RANGE_END = dt.datetime(2026, 2, 21, tzinfo=dt.timezone.utc)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.tick_parse(read_table(spark, data_dir, "tick_records"))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.bar_parse(read_table(spark, data_dir, "bar_records"))


def _latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last send of each bar. Repeated records can't change it and stay in."""
    return bars.bar_latest(bars.decode_bars(read_table(spark, data_dir, "bar_records")))


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_commands")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.point_decode(read_table(spark, data_dir, "channel_messages"))


def _quarantine(spark: SparkSession, rejects: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(spark, f"quarantine/{name}")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# -- ticks ------------------------------------------------------------------


def tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ticks of the tick topic, one per valid array element."""
    return _ticks(spark, data_dir).select(*ticks.TICK_COLUMNS)


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick records that give no tick, with the reason, written to a quarantine folder."""
    rejects = ticks.tick_rejects(read_table(spark, data_dir, "tick_records"))
    return _quarantine(spark, rejects, "tick_rejects")


def tick_feed_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks re-encoded as clean one-tick feed records, time cut to the minute."""
    return ticks.tick_feed_encode(_ticks(spark, data_dir))


def average_price(spark: SparkSession, data_dir: str, window: str = "30 seconds") -> DataFrame:
    """Mean tick price per symbol per tumbling window (30 seconds by default)."""
    return analytics.average_price(_ticks(spark, data_dir), window)


def minute_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute open, high, low, close bars per symbol from the ticks."""
    return analytics.minute_bars_from_ticks(_ticks(spark, data_dir))


def symbol_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick count and price range per symbol and UTC date."""
    return analytics.symbol_activity_daily(_ticks(spark, data_dir))


def top_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols with the most ticks on each UTC date."""
    return analytics.top_active_symbols(_ticks(spark, data_dir))


def approx_symbols_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols per UTC date; repeated records don't change it."""
    return analytics.approx_symbols_per_day(ticks.decode_ticks(read_table(spark, data_dir, "tick_records")))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile price per symbol and UTC date."""
    return analytics.approx_price_quantiles(_ticks(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols holding at least 5 % of a date's ticks, with their share."""
    return analytics.approx_heavy_symbols(_ticks(spark, data_dir))


def last_trade_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest trade price and time per symbol, with its tick count."""
    return analytics.last_trade_board(_ticks(spark, data_dir))


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit reads the decoded ticks three times (the ticks, their per-record
    maxima and the chunk summary), so they are decoded once and written as a
    table in the shared checkpoint folder; that also cuts the lineage of this
    many-shuffle job."""
    return audits.late_tick_audit(materialized(_ticks(spark, data_dir), "late_tick_audit"))


def feed_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long prices took from trade to topic on each day, which tells how live
    the chart is and which watermark suits it."""
    delays = ticks.tick_delays(read_table(spark, data_dir, "tick_records"))
    return audits.feed_delay_daily(materialized(delays, "feed_delay_daily"))


def price_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-window price direction, learned from earlier windows and scored on the latest ones."""
    return models.price_direction_model(_ticks(spark, data_dir))


def record_console_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten distinct tick records by partition and offset."""
    return records.batch_preview(read_table(spark, data_dir, "tick_records"), n)


def channel_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null tick record value as a message of the chart channel."""
    recs = records.distinct_records(read_table(spark, data_dir, "tick_records"))
    return records.channel_relay(recs)


def envelope_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick record wrapped in its topic envelope as JSON."""
    recs = records.distinct_records(read_table(spark, data_dir, "tick_records"))
    return records.envelope_relay(recs)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing from the landed tick and bar topics."""
    ticks_ = read_table(spark, data_dir, "tick_records")
    both = ticks_.unionByName(read_table(spark, data_dir, "bar_records"))
    return audits.offset_gap_audit(both)


# -- bars -------------------------------------------------------------------


def bar_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history rows of the bar topic, symbol from the record key."""
    return _bars(spark, data_dir)


def bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar records that cannot become history rows, with the reason, written to a quarantine folder."""
    rejects = bars.bar_rejects(read_table(spark, data_dir, "bar_records"))
    return _quarantine(spark, rejects, "bar_rejects")


def bar_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per symbol and minute, the send with the greatest offset winning."""
    return _latest_bars(spark, data_dir)


def bar_close_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latest close per symbol per five-minute window."""
    return analytics.bar_close_average(_latest_bars(spark, data_dir))


def bar_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars sent with changed values, with the first and final close."""
    return bars.bar_correction_log(_bars(spark, data_dir))


def reject_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected bar records per UTC date of arrival, by reason."""
    return bars.reject_rate_daily(read_table(spark, data_dir, "bar_records"))


def bar_upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars a history load would insert or change, without writing."""
    latest = _latest_bars(spark, data_dir)
    return history.bar_upsert_preview(latest, read_table(spark, data_dir, "bar_history"))


def bar_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor response bars against the latest feed bars, key by key."""
    vendor_bars = vendor.intraday_flatten(read_table(spark, data_dir, "intraday_responses"))
    latest = _latest_bars(spark, data_dir)
    return history.bar_source_reconcile(vendor_bars, latest)


# -- history ----------------------------------------------------------------


def daily_bar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored minute bars rolled up to one daily bar per symbol."""
    return analytics.daily_bar_summary(read_table(spark, data_dir, "bar_history"))


def history_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: stored bars, time span, dates and zero-volume bars."""
    return analytics.history_symbol_coverage(read_table(spark, data_dir, "bar_history"))


def bar_feed_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars as the symbol-keyed bar feed."""
    return bars.bar_feed_encode(read_table(spark, data_dir, "bar_history"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars scored against each symbol's usual return, range and volume."""
    return models.bar_anomaly_scores(read_table(spark, data_dir, "bar_history"))


def busiest_symbol(stored: DataFrame) -> str | None:
    """The symbol with the most stored bars (ties: smallest in code-point order)."""
    counts = stored.groupBy("stock_symbol").count()
    top = counts.orderBy(F.col("count").desc(), F.col("stock_symbol")).limit(1).collect()
    return top[0][0] if top else None


def bar_range_read(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    start: dt.datetime = RANGE_START,
    end: dt.datetime = RANGE_END,
) -> DataFrame:
    """One symbol's stored bars over a time range, in time order (the busiest symbol by default)."""
    stored = read_table(spark, data_dir, "bar_history")
    symbol = symbol if symbol is not None else busiest_symbol(stored)
    return history.bar_range_read(stored, symbol or "", start, end)


# -- vendor responses -------------------------------------------------------

INTRADAY_COLUMNS = [
    "response_id", "position", "symbol", "dateTime", "open", "high", "low", "close",
    "adjustedClose", "volume", "dividendAmount", "splitCoefficient",
]


def intraday_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor minute-bar responses flattened to one bar per element, times made absolute."""
    return vendor.intraday_flatten(read_table(spark, data_dir, "intraday_responses")).select(*INTRADAY_COLUMNS)


def intraday_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bar responses that gave no bars, with the reason and note."""
    return vendor.intraday_failed_responses(read_table(spark, data_dir, "intraday_responses"))


def intraday_bar_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor bars as symbol-keyed records of the bar topic."""
    return vendor.intraday_bar_publish(read_table(spark, data_dir, "intraday_responses"))


QUOTE_COLUMNS = ["response_id", "position", "symbol", "price", "volume", "localDateTime"]


def quote_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-symbol quote responses flattened to one row per requested symbol returned."""
    return vendor.quote_flatten(read_table(spark, data_dir, "quote_responses")).select(*QUOTE_COLUMNS)


def quote_failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote responses that gave no quotes, with the reason."""
    return vendor.quote_failed_responses(read_table(spark, data_dir, "quote_responses"))


def quote_tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced quotes as unkeyed one-tick records of the tick topic."""
    return vendor.quote_tick_publish(read_table(spark, data_dir, "quote_responses"))


def quote_average_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean quoted price per symbol per 30-second window."""
    quotes = vendor.priced_quotes(vendor.quote_flatten(read_table(spark, data_dir, "quote_responses")))
    return analytics.windowed_average(quotes)


def symbol_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol of the tick, bar and quote routes with counts and first and
    last sighting; one union and one mergeable aggregation."""
    t = _ticks(spark, data_dir).select(
        "symbol", F.col("trade_time").alias("seen"), F.lit(1).alias("t"), F.lit(0).alias("b"), F.lit(0).alias("q")
    )
    b = _bars(spark, data_dir).select(
        F.col("stock_symbol").alias("symbol"), F.col("trade_time").alias("seen"),
        F.lit(0).alias("t"), F.lit(1).alias("b"), F.lit(0).alias("q"),
    )
    q = vendor.quote_flatten(read_table(spark, data_dir, "quote_responses")).select(
        "symbol", F.col("fetched_at").alias("seen"), F.lit(0).alias("t"), F.lit(0).alias("b"), F.lit(1).alias("q")
    )
    return t.unionByName(b).unionByName(q).groupBy("symbol").agg(
        F.sum("t").cast("long").alias("ticks"),
        F.sum("b").cast("long").alias("bar_sends"),
        F.sum("q").cast("long").alias("quotes"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )


# -- watchlist and chart ----------------------------------------------------


def watchlist_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbols watched after the last command, with the start of each watch."""
    return watchlist.watchlist_state(_commands(spark, data_dir))


def subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time intervals during which each symbol was watched."""
    return watchlist.subscription_intervals(_commands(spark, data_dir))


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of symbols on the final watchlist."""
    return watchlist.watchlist_filter(_ticks(spark, data_dir), _commands(spark, data_dir))


def subscription_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that fall while their symbol was watched."""
    return watchlist.subscription_filter(_ticks(spark, data_dir), _commands(spark, data_dir))


def watched_quote_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows whose symbol was watched when their response was fetched."""
    quotes = vendor.quote_flatten(read_table(spark, data_dir, "quote_responses"))
    kept = watchlist.watched_quote_poll(quotes, _commands(spark, data_dir))
    return kept.select("response_id", "position", "symbol", "price", "volume", "localDateTime", "fetched_at")


def watchlist_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist as it stood at the end of each UTC date."""
    return watchlist.watchlist_daily_snapshot(_commands(spark, data_dir))


def point_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points decoded from the chart channel's messages."""
    return _points(spark, data_dir)


def envelope_point_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points decoded from messages relayed in their topic envelope."""
    return points.envelope_point_decode(read_table(spark, data_dir, "envelope_messages"))


def trailing_points(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The last 100 chart points per symbol by arrival."""
    return points.trailing_points(_points(spark, data_dir), n)


def dashboard_series(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Chart series per watched symbol: its last 100 points since the watch began."""
    return points.dashboard_series(_points(spark, data_dir), _commands(spark, data_dir), n)


def envelope_dashboard_series(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The same chart series, built from the envelope route."""
    pts = points.envelope_point_decode(read_table(spark, data_dir, "envelope_messages"))
    return points.dashboard_series(pts, _commands(spark, data_dir), n)


def unwatched_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with chart points although nobody watches them."""
    return points.unwatched_point_report(_points(spark, data_dir), _commands(spark, data_dir))


def point_gap_report(spark: SparkSession, data_dir: str, gap_seconds: float = 3600.0) -> DataFrame:
    """Gaps of more than an hour between a symbol's chart points."""
    return points.point_gap_report(_points(spark, data_dir), gap_seconds)


def channel_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart channel message counts by channel and decoding outcome."""
    return points.channel_message_audit(read_table(spark, data_dir, "channel_messages"))


def live_chart_end_to_end(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The live chart route in one batch: subscribed ticks, 30-second averages,
    then per watched symbol its last ``n`` points by time since it was added."""
    commands = _commands(spark, data_dir)
    kept = watchlist.subscription_filter(_ticks(spark, data_dir), commands)
    avgs = analytics.average_price(kept).select(
        "symbol", F.col("timestamp").cast("double").alias("x"), F.col("average").alias("y")
    )
    watched = watchlist.watchlist_state(commands)
    return points.chart_series(avgs, watched, n, order="x")


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar with the time it was valid, written as a table from which
    ``versions.bars_as_of`` reads what was known at a given moment."""
    sends = bars.decode_bars(read_table(spark, data_dir, "bar_records"), ["topic", "timestamp"]).distinct()
    return materialized(versions.bar_versions(sends), "bar_version_history")


def quote_trade_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far and how stale polled quotes are against the last trade before them."""
    quotes = vendor.priced_quotes(vendor.quote_flatten(read_table(spark, data_dir, "quote_responses")))
    return audits.quote_trade_deviation(quotes, _ticks(spark, data_dir))


def symbol_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that are written in several ways on the topics and the watchlist."""
    return audits.symbol_spelling_audit(_ticks(spark, data_dir), _bars(spark, data_dir), _commands(spark, data_dir))

