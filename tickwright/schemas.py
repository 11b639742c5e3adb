"""Spark schemas of the landed inputs and of the typed rows the jobs produce.

Every reader passes an explicit schema, so no job infers types from data and a
stream's schema is fixed before its first file arrives.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# A landed topic record: the string key and value plus the topic metadata.
RECORD = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# One vendor response of minute bars, times local to the exchange.
INTRADAY_RESPONSE = StructType(
    [
        StructField("response_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("metaData", MapType(StringType(), StringType())),
        StructField(
            "stockData",
            ArrayType(
                StructType(
                    [
                        StructField("dateTime", TimestampNTZType()),
                        StructField("open", DoubleType()),
                        StructField("high", DoubleType()),
                        StructField("low", DoubleType()),
                        StructField("close", DoubleType()),
                        StructField("adjustedClose", DoubleType()),
                        StructField("volume", LongType()),
                    ]
                )
            ),
        ),
    ]
)

# One multi-symbol quote response; the body is the raw vendor JSON text.
QUOTE_RESPONSE = StructType(
    [
        StructField("response_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("symbols", ArrayType(StringType())),
        StructField("body", StringType()),
    ]
)

# The minute-bar history table.
BAR_HISTORY = StructType(
    [
        StructField("stock_symbol", StringType()),
        StructField("trade_time", TimestampType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("seq", LongType()),
        StructField("trade_date", DateType()),
    ]
)

BAR_HISTORY_COLUMNS = [f.name for f in BAR_HISTORY.fields]
BAR_VALUE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume"]

# The watchlist command log.
WATCH_COMMAND = StructType(
    [
        StructField("seq", LongType()),
        StructField("symbol", StringType()),
        StructField("op", StringType()),
        StructField("command_time", TimestampType()),
    ]
)

# Messages of the chart channel.
CHANNEL_MESSAGE = StructType(
    [
        StructField("seq", LongType()),
        StructField("channel", StringType()),
        StructField("message", StringType()),
    ]
)

# The chart feed relayed with its topic envelope.
ENVELOPE_MESSAGE = StructType(
    [StructField("seq", LongType()), StructField("message", StringType())]
)

# A decoded tick with the position of its record in the topic.
TICK = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("trade_time", TimestampType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("position", IntegerType()),
    ]
)

# A chart point: x is epoch seconds, y the average price.
POINT = StructType(
    [
        StructField("symbol", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("seq", LongType()),
    ]
)

SERIES_ELEMENT = StructType(
    [
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("label", StringType()),
    ]
)

def with_field(schema: StructType, name: str, data_type) -> StructType:
    """A copy of ``schema`` with one more field; the shared schemas stay as they are."""
    return StructType([*schema.fields, StructField(name, data_type)])


TABLE_SCHEMAS = {
    "tick_records": RECORD,
    "bar_records": RECORD,
    "bar_history": BAR_HISTORY,
    "intraday_responses": INTRADAY_RESPONSE,
    "quote_responses": QUOTE_RESPONSE,
    "watch_commands": WATCH_COMMAND,
    "channel_messages": CHANNEL_MESSAGE,
    "envelope_messages": ENVELOPE_MESSAGE,
}

__all__ = [
    "RECORD",
    "INTRADAY_RESPONSE",
    "QUOTE_RESPONSE",
    "BAR_HISTORY",
    "BAR_HISTORY_COLUMNS",
    "BAR_VALUE_COLUMNS",
    "WATCH_COMMAND",
    "CHANNEL_MESSAGE",
    "ENVELOPE_MESSAGE",
    "TICK",
    "POINT",
    "SERIES_ELEMENT",
    "TABLE_SCHEMAS",
    "with_field",
]
