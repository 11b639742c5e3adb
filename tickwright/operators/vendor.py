"""Landed vendor responses: minute bars and multi-symbol quotes.

Bar responses carry exchange-local times and a metadata map naming the symbol;
quote responses carry the raw JSON body of a multi-symbol request. Both are
flattened map-side with ``posexplode``, so a response never leaves its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.time import EXCHANGE_ZONE, local_to_instant, minute_floor, parse_local_time
from .ticks import tick_value

SYMBOL_ENTRY = "2. Symbol"
NOTE_ENTRY = "Note"
BAR_TOPIC = "trading"
TICK_TOPIC = "stock-analyzer"

# The order in which rows of vendor responses are published.
RESPONSE_ORDER = ["fetched_at", "response_id", "position"]


def _symbol_entry() -> Column:
    return F.try_element_at(F.col("metaData"), F.lit(SYMBOL_ENTRY))


def intraday_flatten(responses: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """One row per bar of each response that names its symbol; local times read
    in ``zone``. adjustedClose, dividendAmount and splitCoefficient are 0.0."""
    named = responses.where(_symbol_entry().isNotNull()).select(
        "response_id",
        "fetched_at",
        _symbol_entry().alias("symbol"),
        F.posexplode("stockData").alias("position", "bar"),
    )
    return named.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "symbol",
        local_to_instant(F.col("bar.dateTime"), zone).alias("dateTime"),
        F.col("bar.open").alias("open"),
        F.col("bar.high").alias("high"),
        F.col("bar.low").alias("low"),
        F.col("bar.close").alias("close"),
        F.lit(0.0).alias("adjustedClose"),
        F.col("bar.volume").alias("volume"),
        F.lit(0.0).alias("dividendAmount"),
        F.lit(0.0).alias("splitCoefficient"),
        "fetched_at",
    )


def intraday_failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no bar: no symbol entry, or no data; with the
    vendor's note when it sent one."""
    reason = F.when(_symbol_entry().isNull(), "no_symbol").when(
        F.coalesce(F.size("stockData"), F.lit(-1)) <= 0, "no_data"
    )
    return responses.select(
        "response_id",
        "fetched_at",
        reason.alias("reason"),
        F.try_element_at(F.col("metaData"), F.lit(NOTE_ENTRY)).alias("note"),
    ).where(F.col("reason").isNotNull())


def bar_records(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flattened bars as records of the bar topic: key = symbol, value = the bar with
    dateTime in epoch milliseconds; null fields are left out. ``keep`` names columns of the
    bars to carry along."""
    value = F.to_json(
        F.struct(
            F.unix_millis("dateTime").alias("dateTime"),
            "open",
            "high",
            "low",
            "close",
            "volume",
        )
    )
    return bars.select(F.lit(BAR_TOPIC).alias("topic"), F.col("symbol").alias("key"), value.alias("value"), *keep)


def intraday_bar_publish(responses: DataFrame, zone: str = EXCHANGE_ZONE, keep: Sequence[str] = ()) -> DataFrame:
    """Each vendor bar as a record of the bar topic, as ``bar_records`` writes it."""
    return bar_records(intraday_flatten(responses, zone), keep)


def _quote_elements(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id",
        "fetched_at",
        "symbols",
        F.posexplode(J.as_array(J.parse(F.col("body")))).alias("position", "element"),
    )


def _whole_number(v: Column) -> Column:
    d = J.as_double(v)
    return F.when(J.is_number(v) & (d == F.floor(d)), F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"))


def quote_flatten(responses: DataFrame) -> DataFrame:
    """One quote row per array element whose symbol is one of the requested
    symbols; a failed response gives no rows."""
    elements = _quote_elements(responses)
    e = F.col("element")
    symbol = J.string_field(e, "symbol")
    price = J.number_field(e, "price")
    rows = elements.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        symbol.alias("symbol"),
        price.alias("price"),
        _whole_number(J.field(e, "volume")).alias("volume"),
        J.string_field(e, "localDateTime").alias("localDateTime"),
        "fetched_at",
        "symbols",
    )
    return rows.where(F.array_contains(F.col("symbols"), F.col("symbol"))).drop("symbols")


def quote_failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no quote row, with the first reason that applies."""
    v = J.parse(F.col("body"))
    arr = J.as_array(v)

    def requested(e: Column) -> Column:
        s = J.string_field(e, "symbol")
        return F.coalesce(F.array_contains(F.col("symbols"), s), F.lit(False))

    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(v.isNull(), "invalid_json")
        .when(arr.isNull(), "not_array")
        .when(~F.exists(arr, requested), "no_quotes")
    )
    return responses.select("response_id", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def priced_quotes(quotes: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Quotes with a price and a readable local time, as ticks: symbol, price and
    the instant of the quote."""
    return quotes.select(
        "response_id",
        "position",
        "fetched_at",
        "symbol",
        "price",
        parse_local_time(F.col("localDateTime"), zone).alias("trade_time"),
    ).where(F.col("price").isNotNull() & F.col("trade_time").isNotNull())


def quote_tick_publish(responses: DataFrame, zone: str = EXCHANGE_ZONE, keep: Sequence[str] = ()) -> DataFrame:
    """Each priced quote as an unkeyed record of the tick topic, time cut to the
    minute. ``keep`` names columns of the quotes to carry along."""
    ticks = priced_quotes(quote_flatten(responses), zone)
    value = tick_value(F.col("symbol"), F.col("price"), minute_floor(F.col("trade_time")))
    return ticks.select(
        F.lit(TICK_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value"), *keep
    )
