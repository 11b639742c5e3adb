"""Decoding, validation and reduction of the bar topic.

A bar record is keyed by symbol and its value is one JSON object with
``dateTime`` (epoch milliseconds), ``open``, ``high``, ``low``, ``close`` and
``volume``; ``adjustedClose`` may appear and is ignored. Each bar is sent again
on every poll, so the topic holds unfinished minutes and later corrections;
the offset orders the sends of one symbol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.time import utc_date
from ..schemas import BAR_VALUE_COLUMNS
from .records import RECORD_ID, distinct_records

# Field names a bar value may carry.
BAR_FIELDS = ["dateTime", "open", "high", "low", "close", "adjustedClose", "volume"]
BAR_KEY = ["stock_symbol", "trade_time"]
# Epoch milliseconds of the years 1 to 9999, which a timestamp can hold.
TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
REJECT_REASONS = ["malformed", "unknown_field", "missing_time", "missing_symbol"]


def _numbers(fields: Column) -> Column:
    """The fields as DOUBLE, null where one is no number."""
    return F.struct(*[F.when(J.is_number(fields[n]), J.as_double(fields[n])).alias(n) for n in BAR_FIELDS])


def _bar_reason(v: Column, key: Column, value: Column, fields: Column, numbers: Column) -> Column:
    """The first rule a record breaks, or null when it is a valid bar; ``v`` is
    the parsed value."""
    non_number = F.lit(False)
    for name in BAR_FIELDS:
        non_number = non_number | (numbers[name].isNull() & J.is_present(fields[name]))
    outside = ~F.coalesce(numbers["dateTime"].between(*TIME_RANGE), F.lit(True))
    allowed = F.array(*[F.lit(n) for n in BAR_FIELDS])
    unknown = F.exists(F.json_object_keys(value), lambda k: ~F.array_contains(allowed, k))
    return (
        F.when(value.isNull() | v.isNull() | ~J.is_object(v) | non_number | outside, "malformed")
        .when(unknown, "unknown_field")
        .when(~J.is_present(fields["dateTime"]), "missing_time")
        .when(key.isNull(), "missing_symbol")
    )


def _truncate(x: Column) -> Column:
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("double")


def _bar_values(fields: Column, numbers: Column) -> list[Column]:
    def price(name: str) -> Column:
        return F.coalesce(numbers[name], F.lit(0.0))

    # Rejected bars are decoded too before they are filtered out.
    millis = F.when(numbers["dateTime"].between(*TIME_RANGE), F.try_variant_get(fields["dateTime"], "$", "bigint"))
    return [
        F.timestamp_millis(millis).alias("trade_time"),
        price("open").alias("open_price"),
        price("high").alias("high_price"),
        price("low").alias("low_price"),
        price("close").alias("close_price"),
        F.coalesce(_truncate(numbers["volume"]), F.lit(0.0)).alias("volume"),
    ]


def classify_bars(records: DataFrame) -> DataFrame:
    """Every record with its reject reason (null when accepted); repeated
    records are not removed."""
    return records.withColumn("reason", read_bar(F.col("key"), F.col("value"))["reason"])


def decode_bars(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted bars of the given records, repeated records not removed. ``keep`` names
    record columns to carry along.

    An empty array drops a rejected record, so no row filter is pushed below the
    extraction to parse the value a second time."""
    accepted = F.filter(F.array(read_bar(F.col("key"), F.col("value"))), lambda b: b["reason"].isNull())
    return _bar_rows(records.select("key", "offset", "partition", *keep, F.explode(accepted).alias("b")), "b", keep)


def read_bar(key: Column, value: Column) -> Column:
    """All that a record tells, its value parsed and each field read once: the values of
    its bar and the ``reason`` why it is rejected, null when accepted. ``bars_read`` makes
    rows of the bars."""

    def read(v: Column) -> Column:
        fields = F.struct(*[J.field(v, name).alias(name) for name in BAR_FIELDS])
        return J.once(fields, lambda f: J.once(_numbers(f), lambda n: bar(v, f, n)))

    def bar(v: Column, fields: Column, numbers: Column) -> Column:
        return F.struct(_bar_reason(v, key, value, fields, numbers).alias("reason"), *_bar_values(fields, numbers))

    return J.once(J.parse(value), read)


def bars_read(records: DataFrame, read: str) -> DataFrame:
    """The rows of ``decode_bars`` from a column that ``read_bar`` made."""
    return _bar_rows(records.where(F.col(read).isNotNull() & F.col(f"{read}.reason").isNull()), read)


def _bar_rows(accepted: DataFrame, read: str, keep: Sequence[str] = ()) -> DataFrame:
    return accepted.select(
        F.col("key").alias("stock_symbol"),
        *[F.col(f"{read}.{c}").alias(c) for c in ["trade_time", *BAR_VALUE_COLUMNS]],
        F.col("offset").alias("seq"),
        "partition",
        *keep,
    )


def bar_parse(records: DataFrame) -> DataFrame:
    """Typed history rows of the accepted bar records; repeated records once.
    Decoding and validation run map-side; only accepted rows are shuffled.
    Copies of a record decode to identical rows, so ``distinct`` removes them
    with a hash aggregation rather than a sort."""
    return decode_bars(records).distinct()


def bar_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot become history rows, unchanged, with the reason."""
    rejected = classify_bars(records).where(F.col("reason").isNotNull())
    return distinct_records(rejected, RECORD_ID)


def bar_latest(bars: DataFrame) -> DataFrame:
    """One row per (stock_symbol, trade_time): the send with the greatest seq,
    ties to the greater partition.

    ``max_by`` over a struct is a mergeable aggregate, so each task reduces its
    own sends before the shuffle; a hot symbol does not pile up in one task."""
    latest = bars.groupBy(*BAR_KEY).agg(
        F.max_by(
            F.struct(*BAR_VALUE_COLUMNS, "seq"),
            F.struct("seq", "partition"),
        ).alias("b")
    )
    return latest.select(*BAR_KEY, *[F.col(f"b.{c}").alias(c) for c in [*BAR_VALUE_COLUMNS, "seq"]])


def with_trade_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("trade_date", utc_date(F.col("trade_time")))



def bar_feed_encode(history: DataFrame) -> DataFrame:
    """History rows as the symbol-keyed bar feed: dateTime in epoch
    milliseconds and the five values as JSON numbers."""
    value = F.to_json(
        F.struct(
            F.unix_millis("trade_time").alias("dateTime"),
            F.col("open_price").alias("open"),
            F.col("high_price").alias("high"),
            F.col("low_price").alias("low"),
            F.col("close_price").alias("close"),
            F.col("volume").alias("volume"),
        )
    )
    return history.select(F.col("stock_symbol").alias("key"), value.alias("value"))


def reject_rate_daily(records: DataFrame) -> DataFrame:
    """Per UTC date of the record timestamp: distinct records, accepted, and one
    count per reject reason. The reason is computed map-side; the repeat removal
    shuffles only the record identity, date and reason."""
    classified = classify_bars(records).select(
        *RECORD_ID, utc_date(F.col("timestamp")).alias("record_date"), "reason"
    )
    distinct = distinct_records(classified)
    counts = [F.count(F.lit(1)).alias("records"), F.count_if(F.col("reason").isNull()).alias("accepted")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return distinct.groupBy("record_date").agg(*counts)


def bar_correction_log(bars: DataFrame) -> DataFrame:
    """Bars sent with at least two distinct value tuples: number of sends and of
    versions, the close of the first send and of the last."""
    values = F.struct(*BAR_VALUE_COLUMNS)
    agg = bars.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("sends"),
        F.count_distinct(values).alias("versions"),
        F.min_by("close_price", F.struct("seq", "partition")).alias("first_close"),
        F.max_by("close_price", F.struct("seq", "partition")).alias("last_close"),
    )
    return agg.where(F.col("versions") >= 2)
