"""Command-line entry points of the streaming jobs.

Each job takes its source (a folder of landed Parquet files watched for new
ones, or for topic records a Kafka subscription), its sink and its checkpoint
location, and runs until stopped; ``--once`` processes what has landed and
exits. Example:

    python -m tickwright.cli live-average-feed --source /landed/ticks \\
        --sink /channels/average-stock-price --checkpoint /ckpt/live-average-feed
"""

from __future__ import annotations

import argparse
import importlib

from .files import make_folder
from .schemas import CHANNEL_MESSAGE, INTRADAY_RESPONSE, QUOTE_RESPONSE, RECORD, WATCH_COMMAND
from .session import build_session
from .sources.landed import topic_scan
from .streaming import feeds, loads, news, relays, routes

SOURCE_SCHEMAS = {
    "live-average-feed": RECORD,
    "watched-average-feed": RECORD,
    "trailing-points": CHANNEL_MESSAGE,
    "bar-history-load": RECORD,
    "bar-topic-fanout": RECORD,
    "channel-relay": RECORD,
    "record-dedup": RECORD,
    "tick-landing": RECORD,
    "quote-landing": QUOTE_RESPONSE,
    "console-preview": RECORD,
    "intraday-bar-publish": INTRADAY_RESPONSE,
    "quote-tick-publish": QUOTE_RESPONSE,
    "watchlist-service": WATCH_COMMAND,
    "bar-corrections": RECORD,
    "bar-route": INTRADAY_RESPONSE,
    "quote-route": QUOTE_RESPONSE,
    "market-feed": RECORD,
    "average-levels": RECORD,
    "chart-series": CHANNEL_MESSAGE,
    "changed-bar-publish": INTRADAY_RESPONSE,
    "price-alerts": RECORD,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickwright", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=sorted(SOURCE_SCHEMAS))
    p.add_argument("--source", help="folder of landed Parquet files to stream")
    p.add_argument("--kafka-bootstrap", help="read records from Kafka at these servers instead of a folder")
    p.add_argument("--topics", help="comma-separated topics to subscribe to (market-feed, or with --kafka-bootstrap)")
    p.add_argument("--min-partitions", type=int, help="split Kafka offset ranges over at least this many tasks")
    p.add_argument("--sink", required=True, help="output table, topic folder or channel folder")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder on a shared file system")
    p.add_argument("--quarantine", help="folder for rejected records (loads)")
    p.add_argument("--channel-sink", help="channel folder of bar-topic-fanout and quote-route")
    p.add_argument("--channel", default="average-stock-price", help="channel that messages are published to")
    p.add_argument("--publisher", help="package.module:function that makes a publisher of channel messages")
    p.add_argument("--topic-folder", help="folder of the topic that a route publishes to")
    p.add_argument("--topic", help="name of the topic to publish to, if not the usual one")
    p.add_argument("--publish-bootstrap", help="publish to Kafka at these servers instead of a folder")
    p.add_argument("--commands", help="command log folder of watched-average-feed, quote-route and chart-series")
    p.add_argument("--work", help="folder that a job keeps for itself (watched-average-feed, changed-bar-publish, price-alerts)")
    p.add_argument("--log", help="command log folder kept by watchlist-service")
    p.add_argument("--seed", help="existing history rows to start a new history table from")
    p.add_argument("--interval", default="30 seconds", help="micro-batch interval")
    p.add_argument("--max-files-per-trigger", type=int)
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


def _publisher(name: str | None):
    """The publisher factory that ``package.module:function`` names."""
    if not name:
        return None
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"tickwright-{args.job}")
    if args.kafka_bootstrap:
        if SOURCE_SCHEMAS[args.job] is not RECORD or not args.topics:
            raise SystemExit("--kafka-bootstrap needs --topics and a job that reads topic records")
        source = topic_scan(spark, args.kafka_bootstrap, args.topics, "earliest", args.min_partitions)
    elif args.source:
        reader = spark.readStream.schema(SOURCE_SCHEMAS[args.job])
        if args.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(args.max_files_per_trigger))
        source = reader.parquet(args.source)
    else:
        raise SystemExit("give --source, or --kafka-bootstrap with --topics")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    seed = spark.read.parquet(args.seed) if args.seed else None
    job = args.job
    if job == "live-average-feed":
        queries = [feeds.live_average_feed(source, args.sink, args.checkpoint, trigger=trigger)]
    elif job == "watched-average-feed":
        stage = feeds.subscribed_ticks_stage(
            spark, source, args.commands, args.work, f"{args.checkpoint}/kept", trigger
        )
        if args.once:
            stage.awaitTermination()
        make_folder(spark, args.work)
        points = feeds.watched_average_feed(spark, args.work, args.sink, f"{args.checkpoint}/points", trigger=trigger)
        queries = [stage, points]
    elif job == "bar-corrections":
        queries = [feeds.bar_correction_stream(source, args.sink, args.checkpoint, trigger=trigger)]
    elif job == "trailing-points":
        queries = [feeds.stream_trailing_points(source, args.sink, args.checkpoint, trigger=trigger)]
    elif job == "bar-history-load":
        queries = [
            loads.bar_history_load(spark, source, args.sink, args.quarantine, args.checkpoint, seed, trigger)
        ]
    elif job == "bar-topic-fanout":
        queries = list(
            loads.bar_topic_fanout(
                spark, source, args.sink, args.quarantine, args.channel_sink, args.checkpoint, seed, trigger
            )
        )
    elif job == "channel-relay":
        queries = [
            loads.channel_relay_stream(
                source, args.sink, args.checkpoint, args.channel, trigger, _publisher(args.publisher)
            )
        ]
    elif job == "record-dedup":
        queries = [loads.record_dedup_stream(source, args.sink, args.checkpoint, trigger)]
    elif job == "tick-landing":
        queries = [loads.tick_landing_stream(spark, source, args.sink, args.checkpoint, trigger)]
    elif job == "quote-landing":
        queries = [loads.quote_landing_stream(spark, source, args.sink, args.quarantine, args.checkpoint, trigger)]
    elif job == "console-preview":
        queries = [relays.record_console_preview(source, args.sink, args.checkpoint, trigger=trigger)]
    elif job == "intraday-bar-publish":
        queries = [
            relays.intraday_bar_publish(source, args.sink, args.checkpoint, trigger, args.publish_bootstrap, args.topic)
        ]
    elif job == "quote-tick-publish":
        queries = [
            relays.quote_tick_publish(source, args.sink, args.checkpoint, trigger, args.publish_bootstrap, args.topic)
        ]
    elif job == "bar-route":
        queries = list(
            routes.bar_route(
                spark, source, args.topic_folder, args.sink, args.quarantine, args.checkpoint, seed, trigger
            )
        )
    elif job == "quote-route":
        names = {"topic": args.topic} if args.topic else {}
        queries = list(
            routes.quote_route(
                spark, source, args.commands, args.topic_folder, args.channel_sink, args.sink, args.checkpoint,
                channel=args.channel, trigger=trigger, publisher=_publisher(args.publisher), **names,
            )
        )
    elif job == "market-feed":
        names = {"topics": args.topics} if args.topics else {}
        queries = [
            routes.market_feed_load(spark, source, args.sink, args.checkpoint, seed=seed, trigger=trigger, **names)
        ]
    elif job == "average-levels":
        queries = [routes.average_levels_load(spark, source, args.sink, args.checkpoint, trigger=trigger)]
    elif job == "changed-bar-publish":
        queries = [
            news.changed_bar_publish(
                spark, source, args.topic_folder, args.work, args.sink, args.checkpoint, trigger
            )
        ]
    elif job == "price-alerts":
        feed = feeds.live_average_feed(source, args.work, f"{args.checkpoint}/points", trigger=trigger)
        if args.once:
            feed.awaitTermination()
        make_folder(spark, args.work)
        queries = [
            feed,
            news.price_move_alerts(
                spark, args.work, args.sink, f"{args.checkpoint}/alerts", channel=args.channel,
                publisher=_publisher(args.publisher), trigger=trigger,
            ),
        ]
    elif job == "chart-series":
        commands = spark.readStream.schema(WATCH_COMMAND).parquet(args.commands)
        queries = [routes.chart_series_stream(source, commands, args.sink, args.checkpoint, trigger=trigger)]
    else:
        queries = [relays.watchlist_service(spark, source, args.log, args.sink, args.checkpoint, trigger)]
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
