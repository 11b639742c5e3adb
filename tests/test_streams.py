"""Streaming jobs, run until they have consumed their input, equal the batch
definitions; restarts from a checkpoint neither lose nor repeat anything."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tickwright.operators import bars, records, ticks, vendor
from tickwright.plans import batch, streams
from tickwright.plans.backfill import history_daily_backfill
from tickwright.schemas import BAR_HISTORY_COLUMNS, CHANNEL_MESSAGE, RECORD
from tickwright.sources.landed import read_table, stream_table
from tickwright.streaming import feeds
from tickwright.streaming.common import run_to_completion

from .compare import normalize


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def same(a, b, cols=None):
    cols = cols or a.columns
    return normalize(a.select(*cols).collect()) == normalize(b.select(*cols).collect())


def _closed(points, ticks_df):
    newest = ticks_df.agg(F.max("trade_time")).first()[0]
    cut = int(newest.timestamp()) - 120 if newest else 0
    return points.where(F.col("timestamp") <= F.lit(cut))


def test_live_average_feed_publishes_closed_windows(spark, sf):
    got = streams.live_average_feed(spark, sf)
    tk = batch.tick_parse(spark, sf)
    expected = _closed(batch.average_price(spark, sf), tk)
    assert same(got, expected, ["symbol", "timestamp", "average"])
    for row in got.limit(20).collect():
        assert row["channel"] == "average-stock-price"
        assert json.loads(row["message"]) == {
            "symbol": row["symbol"], "timestamp": row["timestamp"], "average": row["average"]
        }


def test_stream_trailing_points_equals_batch_buffer(spark, sf):
    got = streams.stream_trailing_points(spark, sf)
    tp = batch.trailing_points(spark, sf)
    expected = tp.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("values"))
    assert same(got, expected)


def test_stream_trailing_points_survives_restart_and_split(spark, sf):
    work = tempfile.mkdtemp(prefix="trail-")
    msgs = read_table(spark, sf, "channel_messages")
    median = msgs.agg(F.percentile_approx("seq", 0.5)).first()[0]
    src = f"{work}/src"
    msgs.where(F.col("seq") <= median).write.parquet(f"{src}/part1")
    stream = spark.readStream.schema(CHANNEL_MESSAGE).option("recursiveFileLookup", "true").parquet(src)
    run_to_completion(feeds.stream_trailing_points(stream, f"{work}/sink", f"{work}/ckpt", n=100))
    msgs.where(F.col("seq") > median).write.parquet(f"{src}/part2")
    stream = spark.readStream.schema(CHANNEL_MESSAGE).option("recursiveFileLookup", "true").parquet(src)
    run_to_completion(feeds.stream_trailing_points(stream, f"{work}/sink", f"{work}/ckpt", n=100))
    got = feeds.read_trailing_series(spark, f"{work}/sink")
    tp = batch.trailing_points(spark, sf)
    expected = tp.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("values"))
    assert same(got, expected)


def _brute_force_history(spark, sf):
    stored = read_table(spark, sf, "bar_history").withColumn("p", F.lit(-1))
    parsed = bars.bar_parse(read_table(spark, sf, "bar_records"))
    new = bars.with_trade_date(parsed).select(*BAR_HISTORY_COLUMNS, F.col("partition").alias("p"))
    both = stored.select(*BAR_HISTORY_COLUMNS, "p").unionByName(new)
    best = both.groupBy("stock_symbol", "trade_time").agg(
        F.max_by(F.struct(*BAR_HISTORY_COLUMNS), F.struct("seq", "p")).alias("r")
    )
    return best.select("r.*")


def _stream_bars(spark, sf):
    return stream_table(spark, sf, "bar_records")


def stream_records_table(spark, sf):
    return stream_table(spark, sf, "tick_records")


def test_other_streams_equal_their_batch_forms(spark, sf):
    assert same(streams.quote_landing_stream(spark, sf), batch.quote_flatten(spark, sf))
    distinct = records.distinct_records(read_table(spark, sf, "bar_records"), ["topic", "partition", "offset"])
    assert same(streams.record_dedup_stream(spark, sf), distinct)
    tick_recs = records.distinct_records(read_table(spark, sf, "tick_records"))
    assert same(streams.channel_relay(spark, sf), records.channel_relay(tick_recs))
    assert same(streams.watchlist_service(spark, sf), batch.watchlist_service(spark, sf))
    assert same(streams.record_console_preview(spark, sf), batch.record_console_preview(spark, sf))
    assert same(streams.intraday_bar_publish(spark, sf), batch.intraday_bar_publish(spark, sf))
    assert same(streams.quote_tick_publish(spark, sf), batch.quote_tick_publish(spark, sf))
    bar_recs = records.distinct_records(read_table(spark, sf, "bar_records"))
    assert same(streams.bar_topic_fanout(spark, sf), records.channel_relay(bar_recs))


def test_vendor_round_trips(spark, sf):
    published = vendor.intraday_bar_publish(read_table(spark, sf, "intraday_responses"))
    as_records = published.select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    decoded = bars.decode_bars(as_records)
    flat = vendor.intraday_flatten(read_table(spark, sf, "intraday_responses"))
    expected = flat.select(
        F.col("symbol").alias("stock_symbol"), F.col("dateTime").alias("trade_time"),
        F.coalesce("open", F.lit(0.0)).alias("open_price"), F.coalesce("close", F.lit(0.0)).alias("close_price"),
        F.coalesce(F.col("volume").cast("double"), F.lit(0.0)).alias("volume"),
    )
    assert same(decoded, expected, ["stock_symbol", "trade_time", "open_price", "close_price", "volume"])
    encoded = bars.bar_feed_encode(read_table(spark, sf, "bar_history"))
    back = bars.decode_bars(encoded.select(
        "key", "value", F.lit("trading").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
    ))
    hist = read_table(spark, sf, "bar_history")
    cols = ["stock_symbol", "trade_time", "open_price", "high_price", "low_price", "close_price", "volume"]
    assert same(back, hist, cols)


def test_watched_feed_applies_commands_added_between_batches(spark, tmp_path):
    """A symbol added to the command log after the first micro-batch is kept in
    the next one. Ticks and commands here are made up for the test."""
    import datetime as dt

    from tickwright.schemas import RECORD, WATCH_COMMAND

    t0 = dt.datetime(2026, 3, 2, 15, 0)

    def tick_file(path, offset, symbol):
        value = f'[{{"StockSymbol":"{symbol}","LastTradePrice":10,"LastTradeDateTime":"2026-03-02T15:00:05Z"}}]'
        spark.createDataFrame([(None, value, "stock-analyzer", 0, offset, t0)], RECORD).coalesce(1).write.parquet(path)

    commands = str(tmp_path / "commands")
    spark.createDataFrame([(1, "AAA", "add", t0 - dt.timedelta(hours=1))], WATCH_COMMAND).write.parquet(f"{commands}/a")
    src, kept = str(tmp_path / "ticks"), str(tmp_path / "kept")

    def run():
        source = spark.readStream.schema(RECORD).option("recursiveFileLookup", "true").parquet(src)
        run_to_completion(feeds.subscribed_ticks_stage(spark, source, commands, kept, str(tmp_path / "ckpt")))
        return sorted(r["symbol"] for r in spark.read.parquet(kept).collect())

    tick_file(f"{src}/1", 1, "AAA")
    tick_file(f"{src}/2", 2, "BBB")
    assert run() == ["AAA"]
    spark.createDataFrame([(2, "BBB", "add", t0 - dt.timedelta(minutes=30))], WATCH_COMMAND).write.parquet(
        f"{commands}/b"
    )
    tick_file(f"{src}/3", 3, "BBB")
    assert run() == ["AAA", "BBB"]


def test_live_feed_watermark_keeps_late_ticks_and_drops_those_behind_it(spark, tmp_path):
    """Four micro-batches of made-up ticks, 30-second windows and a two-minute
    watermark: a tick five seconds late is averaged in, one behind the watermark
    is dropped, and an open window is not published."""
    import datetime as dt


    batches = [
        [("A", "14:30:00", 10), ("A", "14:30:29", 20), ("B", "14:30:10", 5), ("A", "14:30:30", 40)],
        [("A", "14:30:05", 30), ("A", "14:35:00", 50)],
        [("A", "14:35:10", 60)],
        [("A", "14:30:01", 999)],
    ]
    src = str(tmp_path / "ticks")
    offset = 0
    for number, ticks_ in enumerate(batches):
        rows = []
        for symbol, clock, price in ticks_:
            value = f'[{{"StockSymbol":"{symbol}","LastTradePrice":{price},"LastTradeDateTime":"2019-10-18T{clock}Z"}}]'
            rows.append((None, value, "stock-analyzer", 0, offset, dt.datetime(2019, 10, 18, 14, 30)))
            offset += 1
        spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(f"{src}/{number}")
        # Distinct modification times keep the files in batch order.
        time.sleep(1.1)
    source = (
        spark.readStream.schema(RECORD)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", "1")
        .parquet(src)
    )
    run_to_completion(feeds.live_average_feed(source, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).select("symbol", "timestamp", "average").collect())
    assert got == [("A", 1571409030, 20.0), ("A", 1571409060, 40.0), ("B", 1571409030, 5.0)]


def test_bar_correction_stream_reports_each_corrected_bar_once(spark, sf, tmp_path):
    expected = bars.bar_correction_log(bars.bar_parse(read_table(spark, sf, "bar_records"))).select(
        "stock_symbol", "trade_time", "versions", "first_close", "last_close"
    )
    assert same(streams.bar_correction_stream(spark, sf), expected)
    # Split by arrival time over two landed files with a restart: a bar is
    # reported at most once, only bars with a correction are reported, and a
    # correction is missed only when it arrives more than the watermark behind.
    recs = read_table(spark, sf, "bar_records")
    middle = recs.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    src = str(tmp_path / "src")

    def run():
        stream = spark.readStream.schema(RECORD).option("recursiveFileLookup", "true").parquet(src)
        run_to_completion(feeds.bar_correction_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt")))
        return spark.read.schema(feeds.CORRECTION_OUTPUT).parquet(str(tmp_path / "out"))

    recs.where(F.unix_micros("timestamp") <= middle).write.parquet(f"{src}/a")
    run()
    recs.where(F.unix_micros("timestamp") > middle).write.parquet(f"{src}/b")
    got = run()
    keys = ["stock_symbol", "trade_time"]
    assert got.count() == got.select(*keys).distinct().count()
    assert got.select(*keys).subtract(expected.select(*keys)).count() == 0
    assert got.count() >= 0.9 * expected.count()


def _one_file_a_batch(spark, schema, batches, folder):
    """A stream that gets each list of rows in a micro-batch of its own."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i}")
        time.sleep(0.01)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
    return reader.parquet(folder)


def test_trailing_points_keep_large_seq_exact_and_few_versions(spark, tmp_path):
    first = 2**53 + 1
    message = '{{"symbol": "AAAA", "timestamp": {0}, "average": 1.5}}'
    batches = [[(first + i, "average-stock-price", message.format(i))] for i in range(5)]
    stream = _one_file_a_batch(spark, CHANNEL_MESSAGE, batches, str(tmp_path / "src"))
    sink = tmp_path / "sink"
    run_to_completion(feeds.stream_trailing_points(stream, str(sink), str(tmp_path / "ckpt"), n=3))
    (row,) = feeds.read_trailing_series(spark, str(sink)).collect()
    assert [p["seq"] for p in row["values"]] == [first + 2, first + 3, first + 4]
    assert len(list(sink.glob("batch_id=*"))) == 2


def test_bar_correction_stream_survives_a_bar_days_late(spark, tmp_path):
    day, now = 86_400_000, 1_772_461_800_000

    def record(offset, at, close):
        value = json.dumps({"dateTime": at, "open": 1.0, "high": 2.0, "low": 1.0, "close": close, "volume": 5.0})
        return ("AAAA", value, "trading", 0, offset, None)

    batches = [
        [record(0, now, 1.0)],
        [record(1, now - 5 * day, 1.0), record(2, now - 5 * day, 1.5)],
        [record(3, now - 5 * day, 1.7), record(4, now, 2.0)],
    ]
    stream = _one_file_a_batch(spark, RECORD, batches, str(tmp_path / "src"))
    out = str(tmp_path / "out")
    run_to_completion(feeds.bar_correction_stream(stream, out, str(tmp_path / "ckpt")))
    got = {r["last_close"] for r in spark.read.schema(feeds.CORRECTION_OUTPUT).parquet(out).collect()}
    assert 2.0 in got


def test_bar_corrections_run_without_python_per_bar_and_once_over_batches(spark, tmp_path):
    """The bars are made up. A correction counts all values sent before it."""

    def record(offset, close):
        value = {"dateTime": 1_772_461_800_000, "open": 1.0, "high": 2.0, "low": 1.0, "close": close, "volume": 5.0}
        return ("AAAA", json.dumps(value), "trading", 0, offset, None)

    batches = [[record(0, 1.0)], [record(1, 1.0)], [record(2, 1.5), record(3, 1.7)], [record(4, 1.9)]]
    stream = _one_file_a_batch(spark, RECORD, batches, str(tmp_path / "src"))
    query = feeds.bar_correction_stream(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    run_to_completion(query)
    (row,) = spark.read.schema(feeds.CORRECTION_OUTPUT).parquet(str(tmp_path / "out")).collect()
    assert (row["versions"], row["first_close"], row["last_close"]) == (3, 1.0, 1.7)
    assert not query.lastProgress["stateOperators"]
