"""Helpers that compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = [
    "tick_records", "bar_records", "bar_history", "intraday_responses", "quote_responses",
    "watch_commands", "channel_messages", "envelope_messages",
]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, rows


class Close(float):
    """A number that equals others within a billionth of its size."""

    def __eq__(self, other):
        return isinstance(other, (int, float)) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __ne__(self, other):
        return not self == other

    def __hash__(self):
        return 0


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else Close(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _order(row):
    """Sorts by all that is exact first, so that a difference within the tolerance never
    sets two rows apart."""
    numbers = []

    def exact(v):
        if isinstance(v, tuple):
            return tuple(map(exact, v))
        if isinstance(v, Close):
            numbers.append(float(v))
            return "number"
        return v

    return repr(exact(row)), numbers


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]
