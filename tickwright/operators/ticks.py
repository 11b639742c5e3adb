"""Decoding and re-encoding of the tick topic.

A tick record's value is a JSON array of objects with ``StockSymbol``,
``LastTradePrice`` and ``LastTradeDateTime``. Producers add fields, quote
prices (sometimes with thousands commas) and cut times to the minute; some
records are null, truncated or not arrays at all. Decoding keeps the record's
partition, offset and the element's position, which order ticks in the topic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.time import format_utc_minute, parse_utc_tick_time, utc_date
from .records import distinct_records

TICK_ID = ["topic", "partition", "offset", "position"]
TICK_COLUMNS = ["symbol", "price", "trade_time", "partition", "offset", "position"]

# Microseconds of 1971-01-01 UTC: earlier record timestamps were sent in seconds.
SECOND_STAMPS_END = 365 * 86_400 * 1_000_000

# A price quoted as text: a decimal number whose integer digits may be grouped
# by commas, such as 1,811.56.
QUOTED_PRICE = r"^-?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?$"


def _symbol(element: Column) -> Column:
    s = J.string_field(element, "StockSymbol")
    return F.when(s != "", s)


def _price(element: Column) -> Column:
    p = J.field(element, "LastTradePrice")
    text = J.as_string(p)
    quoted = F.when(
        J.is_string(p) & text.rlike(QUOTED_PRICE),
        F.regexp_replace(text, ",", "").try_cast("double"),
    )
    return F.when(J.is_number(p), J.as_double(p)).otherwise(quoted)


def _trade_time(element: Column) -> Column:
    return parse_utc_tick_time(J.string_field(element, "LastTradeDateTime"))


def is_valid_tick(element: Column) -> Column:
    """True when an array element decodes to a tick."""
    return (
        _symbol(element).isNotNull()
        & _price(element).isNotNull()
        & _trade_time(element).isNotNull()
    )


def _valid_ticks(elements: Column, fields: Mapping[str, Callable[[Column], Column]]) -> Column:
    """The elements that decode to ticks, each decoded once."""
    decoded = F.transform(
        elements,
        lambda e, i: F.struct(
            _symbol(e).alias("symbol"),
            _price(e).alias("price"),
            _trade_time(e).alias("trade_time"),
            i.alias("position"),
            *[read(e).alias(name) for name, read in fields.items()],
        ),
    )
    return F.filter(
        decoded,
        lambda t: t["symbol"].isNotNull() & t["price"].isNotNull() & t["trade_time"].isNotNull(),
    )


def _tick_rows(records: DataFrame, valid: Column, keep: Sequence[str], names: Sequence[str] = ()) -> DataFrame:
    return records.select("partition", "offset", *keep, F.explode(valid).alias("t")).select(
        "t.symbol", "t.price", "t.trade_time", "partition", "offset", F.col("t.position").cast("int").alias("position"),
        *keep, *[f"t.{name}" for name in names],
    )


def decode_ticks(
    records: DataFrame,
    keep: Sequence[str] = (),
    fields: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Ticks of the given records, without removing repeated records: one row
    per valid element of each record whose value is a JSON array. ``keep`` names
    record columns to carry along, ``fields`` more values to take from an element.

    Each element is decoded once inside ``transform`` and the invalid ones are
    dropped by ``filter`` in the same expression; a row filter after the
    projection would be pushed below it and decode every field twice."""
    fields = fields or {}
    elements = J.as_array(J.parse(F.col("value")))
    return _tick_rows(records, _valid_ticks(elements, fields), keep, list(fields))


def read_ticks(value: Column) -> Column:
    """All that a record's value tells, decoded once: its ``ticks`` and, if there are none,
    the first ``reason`` why. ``ticks_read`` makes rows of the ticks."""

    def found(v: Column, elements: Column, ticks: Column) -> Column:
        return F.struct(_tick_reason(value, v, elements, F.size(ticks) > 0).alias("reason"), ticks.alias("ticks"))

    return J.once(
        J.parse(value), lambda v: J.once(J.as_array(v), lambda e: J.once(_valid_ticks(e, {}), lambda t: found(v, e, t)))
    )


def ticks_read(records: DataFrame, read: str, keep: Sequence[str] = ()) -> DataFrame:
    """The rows of ``decode_ticks`` from a column that ``read_ticks`` made."""
    return _tick_rows(records, F.col(f"{read}.ticks"), keep)


def tick_parse(records: DataFrame) -> DataFrame:
    """Typed ticks, one per valid array element; repeated records count once.

    Elements are decoded map-side. Copies of a record are identical and decode
    to identical rows, so the repetition is removed with ``distinct`` over the
    decoded columns: a hash aggregation (no sort) keyed by the near-unique tick
    identity, whose one shuffle spreads evenly and carries only narrow rows. The topic
    belongs to that identity and is dropped afterwards."""
    return decode_ticks(records, ["topic"]).distinct().select(*TICK_COLUMNS)


def tick_delays(records: DataFrame) -> DataFrame:
    """(arrival_date, whole_minutes, delay_us) for each tick: the UTC date its record
    arrived, whether its time was sent without seconds, and the microseconds from
    trade to arrival. Repeated records count once; records without a timestamp have
    no arrival and are left out.

    One producer stamps records in seconds where milliseconds belong, which puts
    them in 1970; their distance from the epoch is taken times 1000."""
    stamped = F.unix_micros("timestamp")
    arrival = F.when(stamped < SECOND_STAMPS_END, stamped * 1000).otherwise(stamped)
    without_seconds = {"whole_minutes": lambda e: F.length(J.string_field(e, "LastTradeDateTime")) == len("2026-03-02T14:30Z")}
    ticks = decode_ticks(records.where("timestamp is not null"), ["topic", "timestamp"], without_seconds).distinct()
    return ticks.select(
        utc_date(F.timestamp_micros(arrival)).alias("arrival_date"),
        "whole_minutes",
        (arrival - F.unix_micros("trade_time")).alias("delay_us"),
    )


def _tick_reason(value: Column, v: Column, elements: Column, any_valid: Column) -> Column:
    """The first reason why a value gives no tick, null if it gives one."""
    return (
        F.when(value.isNull(), "null_value")
        .when(v.isNull(), "invalid_json")
        .when(elements.isNull(), "not_array")
        .when(F.size(elements) == 0, "empty_array")
        .when(~any_valid, "no_valid_element")
    )


def classify_ticks(records: DataFrame) -> DataFrame:
    """Every record with the first reason why it gives no tick, null if it gives one;
    repeated records are not removed."""
    v = J.parse(F.col("value"))
    arr = J.as_array(v)
    return records.withColumn("reason", _tick_reason(F.col("value"), v, arr, F.exists(arr, is_valid_tick)))


def tick_rejects(records: DataFrame) -> DataFrame:
    """Records that give no tick, with the first reason that applies.

    The reason depends only on the record, so it is computed map-side and only
    the rejected records are shuffled to remove repeats."""
    rejected = distinct_records(classify_ticks(records).where(F.col("reason").isNotNull()))
    return rejected.select("partition", "offset", "value", "reason")


def tick_feed_encode(ticks: DataFrame) -> DataFrame:
    """Each tick as a clean one-element tick feed value, time cut to the minute."""
    value = tick_value(F.col("symbol"), F.col("price"), F.col("trade_time"))
    return ticks.select(value.alias("value"), "partition", "offset", "position")


def tick_value(symbol: Column, price: Column, trade_time: Column) -> Column:
    """The tick feed value for one tick: a JSON array of one object."""
    return F.to_json(
        F.array(
            F.struct(
                symbol.alias("StockSymbol"),
                price.alias("LastTradePrice"),
                format_utc_minute(trade_time).alias("LastTradeDateTime"),
            )
        )
    )
