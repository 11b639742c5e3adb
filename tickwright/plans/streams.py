"""Streaming jobs run over a folder of landed tables until they have consumed
everything, then read back from their sinks.

Each run takes a fresh folder under the shared checkpoint root for its
checkpoints, sinks and quarantine, so runs never see each other's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, averages, ticks, trends, watchlist
from ..operators.history import read_history
from ..schemas import BAR_HISTORY_COLUMNS, RECORD, WATCH_COMMAND
from ..session import materialized, new_work_dir
from ..sources.landed import read_records, read_table, stream_table, table_path
from ..streaming import feeds, loads, news, relays, routes
from ..streaming.common import run_to_completion

POINT_MESSAGE_COLUMNS = ["channel", "symbol", "timestamp", "average", "message"]


def live_average_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "live_average_feed")
    q = feeds.live_average_feed(stream_table(spark, data_dir, "tick_records"), f"{work}/sink", f"{work}/checkpoint")
    run_to_completion(q)
    return spark.read.parquet(f"{work}/sink").select(*POINT_MESSAGE_COLUMNS)


def watched_average_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "watched_average_feed")
    stage = feeds.subscribed_ticks_stage(
        spark,
        stream_table(spark, data_dir, "tick_records"),
        table_path(data_dir, "watch_commands"),
        f"{work}/kept",
        f"{work}/checkpoint/kept",
    )
    run_to_completion(stage)
    q = feeds.watched_average_feed(spark, f"{work}/kept", f"{work}/sink", f"{work}/checkpoint/points")
    run_to_completion(q)
    return spark.read.parquet(f"{work}/sink").select(*POINT_MESSAGE_COLUMNS)


def stream_trailing_points(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    work = new_work_dir(spark, "stream_trailing_points")
    q = feeds.stream_trailing_points(
        stream_table(spark, data_dir, "channel_messages"), f"{work}/sink", f"{work}/checkpoint", n
    )
    run_to_completion(q)
    return feeds.read_trailing_series(spark, f"{work}/sink")


def bar_correction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "bar_correction_stream")
    q = feeds.bar_correction_stream(
        stream_table(spark, data_dir, "bar_records"), f"{work}/sink", f"{work}/checkpoint"
    )
    run_to_completion(q)
    return spark.read.schema(feeds.CORRECTION_OUTPUT).parquet(f"{work}/sink").drop("batch_id")


def _load_history(spark: SparkSession, data_dir: str, work: str) -> str:
    seed = read_table(spark, data_dir, "bar_history")
    q = loads.bar_history_load(
        spark,
        stream_table(spark, data_dir, "bar_records"),
        f"{work}/history",
        f"{work}/quarantine",
        f"{work}/checkpoint",
        seed=seed,
    )
    run_to_completion(q)
    return f"{work}/history"


def bar_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "bar_history_load")
    path = _load_history(spark, data_dir, work)
    return read_history(spark, path).select(*BAR_HISTORY_COLUMNS)


def watchlist_change_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price of each watched symbol and its change since the last close of an
    earlier day: the tick topic joined with the history, loaded up to date first."""
    watched = watchlist.watchlist_state(read_table(spark, data_dir, "watch_commands"))
    found = ticks.decode_ticks(read_table(spark, data_dir, "tick_records"))
    board = analytics.last_trade_board(found.join(watched.select("symbol"), "symbol", "left_semi"))
    board = materialized(board, "watchlist_change_board")
    return analytics.watchlist_change_board(watched, board, bar_history_load(spark, data_dir))


def bar_topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "bar_topic_fanout")
    load, relay = loads.bar_topic_fanout(
        spark,
        stream_table(spark, data_dir, "bar_records"),
        f"{work}/history",
        f"{work}/quarantine",
        f"{work}/channel",
        f"{work}/checkpoint",
        seed=read_table(spark, data_dir, "bar_history"),
    )
    run_to_completion(load)
    run_to_completion(relay)
    return spark.read.parquet(f"{work}/channel").select("channel", "message", "partition", "offset")


def channel_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "channel_relay")
    q = loads.channel_relay_stream(stream_table(spark, data_dir, "tick_records"), f"{work}/sink", f"{work}/checkpoint")
    run_to_completion(q)
    return spark.read.parquet(f"{work}/sink").select("channel", "message", "partition", "offset")


def record_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "record_dedup_stream")
    q = loads.record_dedup_stream(stream_table(spark, data_dir, "bar_records"), f"{work}/sink", f"{work}/checkpoint")
    run_to_completion(q)
    return spark.read.parquet(f"{work}/sink").select(*RECORD.names)


def tick_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "tick_landing_stream")
    q = loads.tick_landing_stream(
        spark, stream_table(spark, data_dir, "tick_records"), f"{work}/ticks", f"{work}/checkpoint"
    )
    run_to_completion(q)
    return spark.read.parquet(f"{work}/ticks").select(*ticks.TICK_COLUMNS, "trade_date")


def quote_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "quote_landing_stream")
    q = loads.quote_landing_stream(
        spark,
        stream_table(spark, data_dir, "quote_responses"),
        f"{work}/quotes",
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    run_to_completion(q)
    return spark.read.parquet(f"{work}/quotes").select(
        "response_id", "position", "symbol", "price", "volume", "localDateTime"
    )


def record_console_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    work = new_work_dir(spark, "record_console_preview")
    q = relays.record_console_preview(
        stream_table(spark, data_dir, "tick_records"), f"{work}/sink", f"{work}/checkpoint", n
    )
    run_to_completion(q)
    return spark.read.parquet(f"{work}/sink").select("position", "key", "value", "partition", "offset")


def intraday_bar_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "intraday_bar_publish")
    q = relays.intraday_bar_publish(
        stream_table(spark, data_dir, "intraday_responses"), f"{work}/trading", f"{work}/checkpoint"
    )
    run_to_completion(q)
    return read_records(spark, f"{work}/trading").select("topic", "key", "value")


def quote_tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "quote_tick_publish")
    q = relays.quote_tick_publish(
        stream_table(spark, data_dir, "quote_responses"), f"{work}/stock-analyzer", f"{work}/checkpoint"
    )
    run_to_completion(q)
    return read_records(spark, f"{work}/stock-analyzer").select("topic", "key", "value")


def bar_route_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after the bars of all vendor responses were published and loaded."""
    work = new_work_dir(spark, "bar_route_end_to_end")
    _, load = routes.bar_route(
        spark,
        stream_table(spark, data_dir, "intraday_responses"),
        f"{work}/trading",
        f"{work}/history",
        f"{work}/quarantine",
        f"{work}/checkpoint",
        seed=read_table(spark, data_dir, "bar_history"),
    )
    run_to_completion(load)
    return read_history(spark, f"{work}/history").select(*BAR_HISTORY_COLUMNS)


def market_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each record of the tick and bar topics gave when one job loaded both."""
    work = new_work_dir(spark, "market_feed_load")
    both = stream_table(spark, data_dir, "tick_records").union(stream_table(spark, data_dir, "bar_records"))
    seed = read_table(spark, data_dir, "bar_history")
    run_to_completion(routes.market_feed_load(spark, both, f"{work}/sink", f"{work}/checkpoint", seed=seed))
    return routes.read_loaded(spark, f"{work}/sink")


def chart_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart's series after all channel messages and watch commands have arrived."""
    work = new_work_dir(spark, "chart_series_stream")
    q = routes.chart_series_stream(
        stream_table(spark, data_dir, "channel_messages"),
        stream_table(spark, data_dir, "watch_commands"),
        f"{work}/series",
        f"{work}/checkpoint",
    )
    run_to_completion(q)
    return routes.read_chart_series(spark, f"{work}/series")


def quote_route_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart's series from polled quotes: published, averaged by minute and sent to the
    chart channel."""
    work = new_work_dir(spark, "quote_route_end_to_end")
    _, average = routes.quote_route(
        spark,
        stream_table(spark, data_dir, "quote_responses"),
        table_path(data_dir, "watch_commands"),
        f"{work}/stock-analyzer",
        f"{work}/channel",
        f"{work}/averages",
        f"{work}/checkpoint",
    )
    run_to_completion(average)
    return routes.quote_chart(spark, f"{work}/channel", read_table(spark, data_dir, "watch_commands"))


def average_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average prices over 30 seconds, 5 minutes and a day, kept as ticks arrive."""
    work = new_work_dir(spark, "average_price_levels")
    records = stream_table(spark, data_dir, "tick_records")
    run_to_completion(routes.average_levels_load(spark, records, f"{work}/parts", f"{work}/checkpoint"))
    return averages.average_levels(averages.parts_table(spark, f"{work}/parts").read())


def watchlist_service(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "watchlist_service")
    q = relays.watchlist_service(
        spark,
        stream_table(spark, data_dir, "watch_commands", WATCH_COMMAND),
        f"{work}/log",
        f"{work}/watchlist",
        f"{work}/checkpoint",
    )
    run_to_completion(q)
    return spark.read.parquet(f"{work}/watchlist").select("symbol", "since")


def history_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    from .backfill import history_daily_backfill as backfill

    work = new_work_dir(spark, "history_daily_backfill")
    path = backfill(
        spark,
        read_table(spark, data_dir, "bar_records"),
        f"{work}/history",
        f"{work}/quarantine",
        f"{work}/backfill",
        seed=read_table(spark, data_dir, "bar_history"),
    )
    return read_history(spark, path).select(*BAR_HISTORY_COLUMNS)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close, volume-weighted price and moving averages after the history's load."""
    return trends.daily_trend(bar_history_load(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each symbol swings and how strongly it follows the market."""
    return trends.market_beta(materialized(daily_trend(spark, data_dir).select("stock_symbol", "trade_date", "close"), "closes"))


def changed_bar_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polled bars that were published because they are new or have changed."""
    work = new_work_dir(spark, "changed_bar_publish")
    responses = stream_table(spark, data_dir, "intraday_responses")
    folders = [f"{work}/{name}" for name in ("trading", "known", "published", "checkpoint")]
    run_to_completion(news.changed_bar_publish(spark, responses, *folders))
    return spark.read.parquet(f"{work}/published").select("response_id", "position", *news.BAR, *news.VALUES, "change")


def price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jumps of the live average prices by three percent or more."""
    work = new_work_dir(spark, "price_move_alerts")
    ticks_stream = stream_table(spark, data_dir, "tick_records")
    run_to_completion(feeds.live_average_feed(ticks_stream, f"{work}/points", f"{work}/checkpoint/points"))
    run_to_completion(news.price_move_alerts(spark, f"{work}/points", f"{work}/alerts", f"{work}/checkpoint/alerts"))
    return spark.read.parquet(f"{work}/alerts").select(*news.ALERT)

