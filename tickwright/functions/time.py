"""Time helpers that give the same answer whatever the session time zone.

Spark renders and truncates TIMESTAMP values in the session zone. The feeds are
defined in UTC or in the exchange's zone, so these helpers work from epoch
numbers or take the zone as an argument instead of relying on the session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
EXCHANGE_ZONE = "America/New_York"

# Tick times: minute or second precision, always marked UTC with a literal Z.
UTC_MINUTE_OR_SECOND = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?Z$"
# Vendor local times: minute or second precision, no zone.
LOCAL_MINUTE_OR_SECOND = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2}))?$"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))




def parse_utc_tick_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mmZ`` or ``yyyy-MM-ddTHH:mm:ssZ`` as an instant; null for
    any other form or an impossible date."""
    return F.when(
        text.rlike(UTC_MINUTE_OR_SECOND),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm[:ss]X")),
    )


def format_utc_minute(ts: Column) -> Column:
    """The instant cut to the minute as ``yyyy-MM-ddTHH:mmZ`` in UTC."""
    secs = F.unix_seconds(ts)
    day_secs = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02dZ",
        utc_date(ts).cast("string"),
        (day_secs / 3600).cast("int"),
        (F.pmod(day_secs, F.lit(3600)) / 60).cast("int"),
    )


def clock_label(epoch_secs: Column) -> Column:
    """``HH:mm:ss`` of epoch seconds in UTC, fractions truncated."""
    secs = F.floor(epoch_secs).cast("long")
    day_secs = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        (day_secs / 3600).cast("int"),
        (F.pmod(day_secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(day_secs, F.lit(60)).cast("int"),
    )


def local_to_instant(ts_ntz: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """A wall-clock TIMESTAMP_NTZ read in ``zone`` as an instant."""
    return F.try_make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_format(ts_ntz, "ss.SSSSSS").cast("decimal(8,6)"),
        F.lit(zone),
    )


def _local_part(text: Column, index: int) -> Column:
    return F.regexp_extract(text, LOCAL_MINUTE_OR_SECOND, index)


def parse_local_time(text: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-ddTHH:mm`` read in ``zone`` as an
    instant; null for any other form or an impossible date."""
    seconds = _local_part(text, 6)
    seconds = F.when(seconds == "", F.lit("0")).otherwise(seconds)
    return F.when(
        text.rlike(LOCAL_MINUTE_OR_SECOND),
        F.try_make_timestamp(
            _local_part(text, 1).cast("int"),
            _local_part(text, 2).cast("int"),
            _local_part(text, 3).cast("int"),
            _local_part(text, 4).cast("int"),
            _local_part(text, 5).cast("int"),
            seconds.cast("decimal(8,6)"),
            F.lit(zone),
        ),
    )


def minute_floor(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)
