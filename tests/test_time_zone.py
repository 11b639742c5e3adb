"""Results do not depend on the session time zone: dates are UTC dates and
exchange-local times are read in the exchange's zone whatever the session says."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from tickwright.plans import batch

from .compare import normalize

QUERIES = [
    "tick_parse", "symbol_activity_daily", "top_active_symbols", "minute_bars_from_ticks",
    "intraday_flatten", "quote_average_feed", "reject_rate_daily", "watchlist_daily_snapshot",
    "dashboard_series", "bar_range_read", "quote_tick_publish", "tick_feed_encode", "bar_feed_encode",
]


def _portable(df):
    """Timestamps as epoch microseconds and dates as day numbers, which read the
    same in every session zone."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return normalize(df.select(*cols).collect())


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_any_session_zone(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _portable(getattr(batch, name)(spark, data_dir))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = _portable(getattr(batch, name)(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted
