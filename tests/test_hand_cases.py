"""Small inputs built by the tests, with odd rows, checked against hand-derived
answers. Symbols, prices and messages here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwright.operators import bars, points, records, ticks, vendor, watchlist
from tickwright.schemas import CHANNEL_MESSAGE, INTRADAY_RESPONSE, QUOTE_RESPONSE, RECORD, WATCH_COMMAND

# Naive times are read in the UTC session zone; T0 is epoch second 1571409000.
T0 = dt.datetime(2019, 10, 18, 14, 30)


def _records(spark, rows):
    return spark.createDataFrame(
        [(k, v, "t", p, o, T0) for (k, v, p, o) in rows], RECORD
    )


def test_bar_records_accept_and_reject_by_first_rule(spark):
    rows = [
        ("MSFT", '{"dateTime":1571409000000,"open":10.0,"high":12.0,"low":9.0,"close":11.0,"volume":1200.0}', 0, 0),
        ("MSFT", '{"dateTime":1571409000000,"open":10.0,"high":12.0,"low":9.0,"close":11.5,"volume":1.2345678E7}', 0, 1),
        ("MSFT", '{"dateTime":1571409060000,"close":11.0,"adjustedClose":5.0,"volume":7.9}', 0, 2),
        ("MSFT", "{bad", 0, 3),
        (None, '[{"StockSymbol":"AAPL","LastTradePrice":57,"LastTradeDateTime":"2019-10-18T14:30Z"}]', 0, 4),
        ("MSFT", '{"dateTime":1571409120000,"dividendAmount":1.0}', 0, 5),
        ("MSFT", '{"open":10.0}', 0, 6),
        (None, '{"dateTime":1571409120000,"open":10.0}', 0, 7),
        ("MSFT", '{"dateTime":1571409120000,"open":"10.0"}', 0, 8),
        ("MSFT", '{"dateTime":null,"open":1.0}', 0, 9),
        ("MSFT", None, 0, 10),
        ("MSFT", '{"dateTime":1571409000000,"open":10.0,"high":12.0,"low":9.0,"close":11.0,"volume":1200.0}', 0, 0),
    ]
    recs = _records(spark, rows)
    reasons = {r["offset"]: r["reason"] for r in bars.bar_rejects(recs).collect()}
    assert reasons == {
        3: "malformed", 4: "malformed", 5: "unknown_field", 6: "missing_time",
        7: "missing_symbol", 8: "malformed", 9: "missing_time", 10: "malformed",
    }
    parsed = {r["seq"]: r for r in bars.bar_parse(recs).collect()}
    assert sorted(parsed) == [0, 1, 2]
    assert parsed[2]["open_price"] == 0.0 and parsed[2]["volume"] == 7.0
    latest = bars.bar_latest(bars.bar_parse(recs)).orderBy("trade_time").collect()
    assert [(r["seq"], r["close_price"]) for r in latest] == [(1, 11.5), (2, 11.0)]
    assert latest[0]["volume"] == 12345678.0


def test_bar_latest_breaks_seq_ties_by_partition(spark):
    v = '{"dateTime":1571409000000,"close":%s}'
    recs = _records(spark, [("A", v % "1.0", 3, 7), ("A", v % "2.0", 5, 7), ("A", v % "3.0", 4, 7)])
    (row,) = bars.bar_latest(bars.bar_parse(recs)).collect()
    assert row["close_price"] == 2.0


def test_ticks_decode_each_valid_element_and_reject_the_rest(spark):
    rows = [
        (None, '[{"StockSymbol":"A","LastTradePrice":57,"LastTradeDateTime":"2019-10-18T14:30Z"},'
               '{"StockSymbol":"B","LastTradePrice":"1,811.56","LastTradeDateTime":"2019-10-18T14:30:05Z","ID":"1"},'
               '{"StockSymbol":"","LastTradePrice":1,"LastTradeDateTime":"2019-10-18T14:30Z"}, 5]', 0, 0),
        (None, '[{"StockSymbol":"C","LastTradePrice":"N/A","LastTradeDateTime":"2019-10-18T14:30Z"}]', 0, 1),
        (None, '{"StockSymbol":"D","LastTradePrice":1,"LastTradeDateTime":"2019-10-18T14:30Z"}', 0, 2),
        (None, "[]", 0, 3),
        (None, '[{"StockSymbol":"E","LastT', 0, 4),
        (None, None, 0, 5),
        (None, '[{"StockSymbol":"F","LastTradePrice":1,"LastTradeDateTime":"2019/10/18 14:30"}]', 0, 6),
        (None, '[{"StockSymbol":"Ｇ","LastTradePrice":2.5,"LastTradeDateTime":"2019-10-18T14:31Z"}]', 1, 0),
        (None, '[{"StockSymbol":"Ｇ","LastTradePrice":2.5,"LastTradeDateTime":"2019-10-18T14:31Z"}]', 1, 0),
    ]
    recs = _records(spark, rows)
    got = sorted((r["symbol"], r["price"], r["trade_time"], r["offset"], r["position"]) for r in ticks.tick_parse(recs).collect())
    assert got == [
        ("A", 57.0, T0, 0, 0),
        ("B", 1811.56, T0 + dt.timedelta(seconds=5), 0, 1),
        ("Ｇ", 2.5, T0 + dt.timedelta(minutes=1), 0, 0),
    ]
    reasons = {(r["partition"], r["offset"]): r["reason"] for r in ticks.tick_rejects(recs).collect()}
    assert reasons == {
        (0, 1): "no_valid_element", (0, 2): "not_array", (0, 3): "empty_array",
        (0, 4): "invalid_json", (0, 5): "null_value", (0, 6): "no_valid_element",
    }


def test_tick_feed_round_trip_keeps_symbol_price_and_minute(spark):
    recs = _records(spark, [(None, '[{"StockSymbol":" a","LastTradePrice":"12.5","LastTradeDateTime":"2019-10-18T14:30:59Z"}]', 0, 0)])
    encoded = ticks.tick_feed_encode(ticks.tick_parse(recs))
    (value,) = [r["value"] for r in encoded.collect()]
    assert value == '[{"StockSymbol":" a","LastTradePrice":12.5,"LastTradeDateTime":"2019-10-18T14:30Z"}]'
    back = ticks.tick_parse(_records(spark, [(None, value, 0, 0)])).collect()
    assert [(r["symbol"], r["price"], r["trade_time"]) for r in back] == [(" a", 12.5, T0)]


def test_intraday_flatten_reads_local_time_and_zeroes_adjustments(spark):
    ntz = dt.datetime(2019, 10, 18, 10, 30)
    bar = (ntz, 10.0, 12.0, 9.0, 11.0, 10.5, 1200)
    rows = [
        (1, T0, {"2. Symbol": "MSFT"}, [bar, (ntz, None, 1.0, 1.0, 1.0, 1.0, None)]),
        (2, T0, {"Note": "rate limit"}, None),
        (3, T0, {"2. Symbol": "IBM"}, []),
    ]
    df = spark.createDataFrame(rows, INTRADAY_RESPONSE)
    flat = vendor.intraday_flatten(df).orderBy("response_id", "position").collect()
    assert [(r["symbol"], r["dateTime"], r["adjustedClose"], r["open"]) for r in flat] == [
        ("MSFT", T0, 0.0, 10.0), ("MSFT", T0, 0.0, None)
    ]
    published = vendor.intraday_bar_publish(df).orderBy("value").collect()
    assert published[0]["key"] == "MSFT" and published[0]["topic"] == "trading"
    assert '"open"' not in published[0]["value"]
    failed = {r["response_id"]: (r["reason"], r["note"]) for r in vendor.intraday_failed_responses(df).collect()}
    assert failed == {2: ("no_symbol", "rate limit"), 3: ("no_data", None)}
    # The published value decodes back to the bar, absent fields as 0.0; both
    # records carry the same made-up offset, so decode without removing repeats.
    back = bars.decode_bars(
        vendor.intraday_bar_publish(df).select("key", "value", "topic", F.lit(0).alias("partition"),
                                               F.lit(0).cast("long").alias("offset"), F.lit(T0).alias("timestamp"))
    ).collect()
    assert sorted((r["trade_time"], r["open_price"], r["close_price"], r["volume"]) for r in back) == [
        (T0, 0.0, 1.0, 0.0), (T0, 10.0, 11.0, 1200.0)
    ]


def test_quote_flatten_keeps_requested_symbols_only(spark):
    body = ('[{"symbol":"INTC","price":51.5,"volume":300,"localDateTime":"2019-10-18T10:30:00"},'
            '{"symbol":"TSLA","price":257.0,"volume":40.0,"localDateTime":"2019-10-18T10:30"},'
            '{"symbol":"XXXX","price":1.0},{"symbol":"INTC","price":null,"volume":1.5}]')
    rows = [
        (1, T0, ["INTC", "TSLA"], body),
        (2, T0, ["INTC"], "[]"),
        (3, T0, ["INTC"], body[:40]),
        (4, T0, ["INTC"], '{"Error Message":"bad"}'),
        (5, T0, ["INTC"], None),
        (6, T0, ["ZZZ"], body),
    ]
    df = spark.createDataFrame(rows, QUOTE_RESPONSE)
    flat = vendor.quote_flatten(df).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"], r["symbol"], r["price"], r["volume"]) for r in flat] == [
        (1, 0, "INTC", 51.5, 300), (1, 1, "TSLA", 257.0, 40), (1, 3, "INTC", None, None)
    ]
    failed = {r["response_id"]: r["reason"] for r in vendor.quote_failed_responses(df).collect()}
    assert failed == {2: "no_quotes", 3: "invalid_json", 4: "not_array", 5: "null_body", 6: "no_quotes"}
    published = [r["value"] for r in vendor.quote_tick_publish(df).collect()]
    assert sorted(published) == [
        '[{"StockSymbol":"INTC","LastTradePrice":51.5,"LastTradeDateTime":"2019-10-18T14:30Z"}]',
        '[{"StockSymbol":"TSLA","LastTradePrice":257.0,"LastTradeDateTime":"2019-10-18T14:30Z"}]',
    ]


def _commands(spark):
    rows = [
        (0, "A", "add", T0), (1, "A", "add", T0 + dt.timedelta(minutes=1)),
        (2, "B", "remove", T0 + dt.timedelta(minutes=2)), (3, "A", "remove", T0 + dt.timedelta(minutes=3)),
        (4, "", "add", T0 + dt.timedelta(minutes=4)), (5, "A", "add", T0 + dt.timedelta(minutes=5)),
        (6, "a", "add", T0 + dt.timedelta(minutes=6)),
    ]
    return spark.createDataFrame(rows, WATCH_COMMAND)


def test_watchlist_state_and_intervals(spark):
    cmds = _commands(spark)
    state = {r["symbol"]: r["since"] for r in watchlist.watchlist_state(cmds).collect()}
    assert state == {"A": T0 + dt.timedelta(minutes=5), "a": T0 + dt.timedelta(minutes=6)}
    intervals = sorted(tuple(r) for r in watchlist.subscription_intervals(cmds).collect())
    assert intervals == [
        ("A", T0, T0 + dt.timedelta(minutes=3), 0, 3),
        ("A", T0 + dt.timedelta(minutes=5), None, 5, None),
        ("a", T0 + dt.timedelta(minutes=6), None, 6, None),
    ]
    tick_rows = [("A", 1.0, T0 + dt.timedelta(minutes=m), 0, m, 0) for m in (-1, 0, 2, 3, 5)]
    tk = spark.createDataFrame(tick_rows, "symbol string, price double, trade_time timestamp, partition int, offset long, position int")
    kept = sorted(r["offset"] for r in watchlist.subscription_filter(tk, cmds).collect())
    assert kept == [0, 2, 5]
    assert sorted(r["offset"] for r in watchlist.watchlist_filter(tk, cmds).collect()) == [-1, 0, 2, 3, 5]


def test_daily_snapshot_follows_out_of_order_times_near_midnight(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [
        (1, "A", "add", day + dt.timedelta(hours=10)),
        # seq 2 is timed after midnight, seq 3 just before: on day 1 only seq 3 applies.
        (2, "A", "remove", day + dt.timedelta(days=1, seconds=1)),
        (3, "A", "add", day + dt.timedelta(days=1, seconds=-1)),
        (4, "B", "add", day + dt.timedelta(days=2, hours=1)),
    ]
    snap = sorted(tuple(r) for r in watchlist.watchlist_daily_snapshot(spark.createDataFrame(rows, WATCH_COMMAND)).collect())

    def d(n):
        return (day + dt.timedelta(days=n)).date()

    assert snap == [
        (d(0), "A", day + dt.timedelta(hours=10)),
        (d(1), "A", day + dt.timedelta(days=1, seconds=-1)),
        (d(2), "A", day + dt.timedelta(days=1, seconds=-1)),
        (d(2), "B", day + dt.timedelta(days=2, hours=1)),
    ]


def test_points_decode_through_channel_and_envelope_alike(spark):
    msg = '{"symbol":"A","timestamp":1571409030,"average":20.0}'
    env = ('{"topic":"average-stock-price","value":"{\\"symbol\\":\\"A\\",\\"timestamp\\":1571409030,'
           '\\"average\\":20.0}","offset":0,"partition":0,"key":"A"}')
    ch = spark.createDataFrame(
        [(0, "average-stock-price", msg), (1, "Average-Stock-Price", msg),
         (2, "average-stock-price", '{"symbol":"A","timestamp":"1","average":2}'),
         (3, "average-stock-price", '{"symbol":"A","timestamp":1571409030.0,"average":21,"x":1}'),
         (4, "heartbeat", "ping")],
        CHANNEL_MESSAGE,
    )
    got = sorted(tuple(r) for r in points.point_decode(ch).collect())
    assert got == [("A", 1571409030.0, 20.0, 0), ("A", 1571409030.0, 21.0, 3)]
    ev = spark.createDataFrame([(0, env), (1, env[:30]), (2, '{"value":null}')], "seq long, message string")
    assert [tuple(r) for r in points.envelope_point_decode(ev).collect()] == [("A", 1571409030.0, 20.0, 0)]
    audit = {(r["channel"], r["outcome"]): r["messages"] for r in points.channel_message_audit(ch).collect()}
    assert audit == {
        ("average-stock-price", "point"): 2, ("average-stock-price", "incomplete"): 1,
        ("Average-Stock-Price", "point"): 1, ("heartbeat", "not_object"): 1,
    }


def test_trailing_points_keep_the_newest_by_arrival(spark):
    rows = [("A", float(1000 - s), 1.0, s) for s in range(103)]
    pts = spark.createDataFrame(rows, "symbol string, x double, y double, seq long")
    kept = points.trailing_points(pts).orderBy("position").collect()
    assert [r["seq"] for r in kept] == list(range(3, 103))
    assert kept[-1]["x"] == 898.0 and kept[0]["position"] == 1


def test_chart_series_starts_at_the_watch_and_labels_utc(spark):
    cmds = _commands(spark)
    rows = [("A", 1571409000.0 + 60 * m + 0.9, float(m), m) for m in range(8)]
    pts = spark.createDataFrame(rows, "symbol string, x double, y double, seq long")
    series = {r["key"]: r["values"] for r in points.dashboard_series(pts, cmds).collect()}
    assert set(series) == {"A", "a"} and series["a"] == []
    assert [(v["y"], v["label"]) for v in series["A"]] == [(5.0, "14:35:00"), (6.0, "14:36:00"), (7.0, "14:37:00")]


def test_batch_preview_orders_by_partition_and_offset(spark):
    rows = [(None, f"v{p}{o}", p, o) for p in (2, 0, 1) for o in (5, 1, 3)] + [(None, "v01", 0, 1)]
    prev = records.batch_preview(_records(spark, rows), 4).orderBy("position").collect()
    assert [(r["partition"], r["offset"], r["position"]) for r in prev] == [(0, 1, 1), (0, 3, 2), (0, 5, 3), (1, 1, 4)]


def test_envelope_relay_writes_nulls(spark):
    import json

    (row,) = records.envelope_relay(_records(spark, [(None, None, 3, 9)])).collect()
    assert json.loads(row["message"]) == {"topic": "t", "value": None, "offset": 9, "partition": 3, "key": None}


def test_batch_preview_grows_past_crowding_copies(spark):
    rows = [(None, "first", 0, 0)] * 100 + [(None, f"v{o}", 0, o) for o in range(1, 6)]
    prev = records.batch_preview(_records(spark, rows), 3).orderBy("position").collect()
    assert [(r["offset"], r["value"], r["position"]) for r in prev] == [(0, "first", 1), (1, "v1", 2), (2, "v2", 3)]
    few = records.batch_preview(_records(spark, rows[:3]), 3).collect()
    assert [r["offset"] for r in few] == [0]


def test_daily_snapshot_repeated_adds_straddling_midnight(spark):
    day = dt.datetime(2026, 3, 2)
    rows = [
        # Repeated adds of one watch; seq 2 is timed just after midnight and
        # seq 3 just before it, so on day 0 only seq 3 has entered.
        (2, "A", "add", day + dt.timedelta(days=1, seconds=1)),
        (3, "A", "add", day + dt.timedelta(days=1, seconds=-1)),
        (4, "A", "add", day + dt.timedelta(days=1, hours=5)),
        (5, "B", "add", day + dt.timedelta(days=2)),
    ]
    snap = sorted(tuple(r) for r in watchlist.watchlist_daily_snapshot(spark.createDataFrame(rows, WATCH_COMMAND)).collect())
    assert snap == [
        (day.date(), "A", day + dt.timedelta(days=1, seconds=-1)),
        ((day + dt.timedelta(days=1)).date(), "A", day + dt.timedelta(days=1, seconds=1)),
        ((day + dt.timedelta(days=2)).date(), "A", day + dt.timedelta(days=1, seconds=1)),
        ((day + dt.timedelta(days=2)).date(), "B", day + dt.timedelta(days=2)),
    ]


def test_a_bar_time_that_no_timestamp_holds_is_malformed(spark):
    bar = '{"dateTime": %s, "open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": 1}'
    rows = [("A", bar % t, 0, i) for i, t in enumerate(("1772461800000000000", "1e30", "1772461800000"))]
    recs = _records(spark, rows)
    assert [r["offset"] for r in bars.bar_rejects(recs).where("reason = 'malformed'").orderBy("offset").collect()] == [0, 1]
    assert bars.bar_parse(recs).count() == 1
