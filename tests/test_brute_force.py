"""Queries without an SQL statement of their result, checked against plain pandas computations of
their definitions, error bounds for the estimates, and plan properties."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwright.plans import batch

from .compare import normalize


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def tick_frame(spark, sf):
    pdf = batch.tick_parse(spark, sf).toPandas()
    pdf["trade_date"] = pdf["trade_time"].dt.date
    return pdf


def _exact_quantile(prices: np.ndarray, q: float) -> float:
    s = np.sort(prices)
    n = len(s)
    k = int(np.ceil(q * n - 1e-9))
    return float(s[max(k, 1) - 1])


def test_approx_symbols_per_day_within_five_percent(spark, sf, tick_frame):
    exact = tick_frame.groupby("trade_date")["symbol"].nunique()
    got = {r["trade_date"]: r["symbols_estimate"] for r in batch.approx_symbols_per_day(spark, sf).collect()}
    assert set(got) == set(exact.index)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_price_quantiles_within_rank_band(spark, sf, tick_frame):
    got = batch.approx_price_quantiles(spark, sf).toPandas().set_index(["symbol", "trade_date"])
    groups = tick_frame.groupby(["symbol", "trade_date"])["price"]
    assert len(got) == groups.ngroups
    for key, prices in groups:
        p = prices.to_numpy()
        row = got.loc[key]
        assert row["ticks"] == len(p)
        assert _exact_quantile(p, 0.49) <= row["p50"] <= _exact_quantile(p, 0.51)
        assert _exact_quantile(p, 0.94) <= row["p95"] <= _exact_quantile(p, 0.96)


def test_approx_heavy_symbols_meet_share_bounds(spark, sf, tick_frame):
    counts = tick_frame.groupby(["trade_date", "symbol"]).size()
    share = counts / counts.groupby(level=0).transform("sum")
    got = {(r["trade_date"], r["symbol"]): r["share"] for r in batch.approx_heavy_symbols(spark, sf).collect()}
    for key, s in share.items():
        if s >= 0.05:
            assert key in got
        if s < 0.04:
            assert key not in got
        if key in got:
            assert abs(got[key] - s) <= 0.01


def test_watchlist_daily_snapshot_replays_the_log_per_day(spark, sf):
    cmds = spark.read.parquet(f"{sf}/watch_commands.parquet").toPandas().sort_values("seq")
    first = cmds["command_time"].min().date()
    last = cmds["command_time"].max().date()
    expected = []
    day = first
    while day <= last:
        cut = pd.Timestamp(day + dt.timedelta(days=1))
        state = {}
        for c in cmds[cmds["command_time"] < cut].itertuples():
            if not c.symbol:
                continue
            if c.op == "add" and c.symbol not in state:
                state[c.symbol] = c.command_time
            elif c.op == "remove":
                state.pop(c.symbol, None)
        expected += [(day, s, t.to_pydatetime()) for s, t in state.items()]
        day += dt.timedelta(days=1)
    got = batch.watchlist_daily_snapshot(spark, sf).collect()
    assert normalize(got) == normalize(expected)


def _series(points: pd.DataFrame, watch: dict, order: str, n: int = 100):
    out = {}
    for sym, since in watch.items():
        p = points[(points["symbol"] == sym) & (points["x"] >= since.timestamp())]
        p = p.sort_values(order).tail(n)
        out[sym] = [
            (x, y, dt.datetime.fromtimestamp(int(np.floor(x)), dt.timezone.utc).strftime("%H:%M:%S"))
            for x, y in zip(p["x"], p["y"])
        ]
    return out


def _watch(spark, sf):
    return {
        r["symbol"]: r["since"].replace(tzinfo=dt.timezone.utc)
        for r in batch.watchlist_service(spark, sf).collect()
    }


def test_dashboard_series_matches_definition(spark, sf):
    pts = batch.point_decode(spark, sf).toPandas()
    expected = _series(pts, _watch(spark, sf), "seq")
    got = {r["key"]: [(v["x"], v["y"], v["label"]) for v in r["values"]] for r in batch.dashboard_series(spark, sf).collect()}
    assert got == expected
    env_pts = batch.envelope_point_decode(spark, sf).toPandas()
    env_expected = _series(env_pts, _watch(spark, sf), "seq")
    env_got = {
        r["key"]: [(v["x"], v["y"], v["label"]) for v in r["values"]]
        for r in batch.envelope_dashboard_series(spark, sf).collect()
    }
    assert env_got == env_expected


def test_symbol_catalog_counts_each_route(spark, sf, tick_frame):
    cat = batch.symbol_catalog(spark, sf).toPandas().set_index("symbol")
    assert (cat["ticks"] == tick_frame.groupby("symbol").size().reindex(cat.index).fillna(0)).all()
    bars = batch.bar_parse(spark, sf).toPandas()
    assert (cat["bar_sends"] == bars.groupby("stock_symbol").size().reindex(cat.index).fillna(0)).all()
    quotes = batch.quote_flatten(spark, sf).toPandas()
    assert (cat["quotes"] == quotes.groupby("symbol").size().reindex(cat.index).fillna(0)).all()
    assert set(cat.index) == set(tick_frame["symbol"]) | set(bars["stock_symbol"]) | set(quotes["symbol"])


def test_bar_source_reconcile_is_a_full_outer_comparison(spark, sf):
    rec = batch.bar_source_reconcile(spark, sf)
    latest = batch.bar_latest(spark, sf)
    assert rec.where("in_feed").count() == latest.count()
    vendor_keys = batch.intraday_flatten(spark, sf).select("symbol", "dateTime").distinct().count()
    assert rec.where("in_vendor").count() == vendor_keys
    assert rec.where("same AND NOT (in_vendor AND in_feed)").count() == 0
    assert rec.where("in_vendor AND in_feed AND vendor_close = feed_close AND NOT same").count() == 0


def test_price_direction_model_scores_held_out_windows(spark, sf):
    scored = batch.price_direction_model(spark, sf)
    pdf = scored.toPandas()
    assert len(pdf) > 0
    assert pdf["probability"].between(0, 1).all()
    assert set(pdf["label"]) <= {0.0, 1.0} and set(pdf["prediction"]) <= {0.0, 1.0}
    # The held-out windows are the latest ones: all after every training window.
    avgs = batch.average_price(spark, sf)
    span = avgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert pdf["timestamp"].min() >= span[0] + 0.5 * (span[1] - span[0])


def test_price_direction_model_beats_the_majority_guess_on_held_out_windows(spark, sf):
    from tickwright.operators.models import direction_accuracy

    summary = direction_accuracy(batch.price_direction_model(spark, sf)).first()
    assert summary["windows"] > 1000
    assert summary["accuracy"] >= summary["majority_baseline"] + 0.05


def test_bar_anomaly_scores_are_z_scores_per_symbol(spark, sf):
    scored = batch.bar_anomaly_scores(spark, sf).toPandas()
    hist = spark.read.parquet(f"{sf}/bar_history.parquet").toPandas()
    sym = hist["stock_symbol"].value_counts().index[0]
    h = hist[hist["stock_symbol"] == sym]
    lv = np.log1p(h["volume"].clip(lower=0))
    z = (lv - lv.mean()) / lv.std(ddof=1)
    s = scored[scored["stock_symbol"] == sym].set_index("trade_time").sort_index()
    expected = pd.Series(z.to_numpy(), index=h["trade_time"].to_numpy()).sort_index()
    assert np.allclose(s["volume_z"].to_numpy(), expected.to_numpy())
    assert len(scored) == len(hist)


def test_bar_anomaly_scores_flag_an_extreme_bar(spark, sf):
    from tickwright.operators.models import bar_anomaly_scores

    hist = spark.read.parquet(f"{sf}/bar_history.parquet")
    sym, t = hist.orderBy("stock_symbol", "trade_time").select("stock_symbol", "trade_time").first()
    # A made-up bar of that symbol that moves 30 % within the minute.
    extreme = hist.where((F.col("stock_symbol") == sym) & (F.col("trade_time") == t)).select(
        "stock_symbol", (F.col("trade_time") + F.expr("INTERVAL 7 DAYS")).alias("trade_time"),
        "open_price", (F.col("open_price") * 1.3).alias("high_price"), "low_price",
        (F.col("open_price") * 1.3).alias("close_price"), "volume", F.lit(-1).cast("long").alias("seq"),
        "trade_date",
    )
    scored = bar_anomaly_scores(hist.unionByName(extreme))
    row = scored.where(F.col("stock_symbol") == sym).orderBy(F.col("score").desc()).first()
    assert row["anomaly"] and row["trade_time"] == t + dt.timedelta(days=7)
    share = scored.agg(F.avg(F.col("anomaly").cast("double"))).first()[0]
    assert share < 0.02


@pytest.mark.parametrize(
    "name", ["average_price", "tick_parse", "bar_latest", "dashboard_series", "subscription_filter", "late_tick_audit"]
)
def test_batch_plans_stay_on_the_jvm(spark, sf, name):
    plan = getattr(batch, name)(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_watchlist_filter_broadcasts_the_small_side(spark, sf):
    plan = batch.watchlist_filter(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
