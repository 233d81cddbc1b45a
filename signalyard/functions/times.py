"""Time parsing and calendar parts computed from epoch values, so results do not
depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of call times: 2025-07-04T17:42:00.000, read as UTC.
CALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"
CALL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def parse_utc_time(text: Column) -> Column:
    """Timestamp from ``yyyy-MM-dd'T'HH:mm:ss.SSS`` text taken as UTC; null for
    any other text (other layouts, impossible dates) or null."""
    return F.when(text.rlike(CALL_TIME_PATTERN),
                  F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(CALL_TIME_FORMAT)))


def hour_of_day(epoch_ms: Column) -> Column:
    """Hour of day (0-23, UTC) of an epoch-millisecond time."""
    return F.pmod(F.floor(epoch_ms / MS_PER_HOUR), F.lit(24)).cast("int")


def weekday(epoch_ms: Column) -> Column:
    """Day of week of an epoch-millisecond time, 0 for Monday to 6 for Sunday (UTC).
    1970-01-01 was a Thursday (3)."""
    return F.pmod(F.floor(epoch_ms / MS_PER_DAY) + 3, F.lit(7)).cast("int")


def utc_date(epoch_ms: Column) -> Column:
    """Calendar date (UTC) of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(epoch_ms / MS_PER_DAY).cast("int"))


def hour_start(epoch_ms: Column) -> Column:
    """Start of the UTC clock hour holding an epoch-millisecond time."""
    return F.timestamp_millis(F.floor(epoch_ms / MS_PER_HOUR) * MS_PER_HOUR)


def utc_text(ts: Column) -> Column:
    """A timestamp as UTC ``yyyy-MM-dd'T'HH:mm:ss.SSS`` text, whatever the session
    zone. Built from epoch arithmetic: going through local wall time would be
    ambiguous in the hour a daylight-saving change repeats."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / (MS_PER_DAY * 1000))
    of_day = micros - days * (MS_PER_DAY * 1000)

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    return F.when(ts.isNotNull(), F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(of_day / 3_600_000_000)), F.lit(":"),
        two(F.floor(of_day / 60_000_000) % 60), F.lit(":"),
        two(F.floor(of_day / 1_000_000) % 60), F.lit("."),
        F.lpad((F.floor(of_day / 1000) % 1000).cast("string"), 3, "0")))


def utc_day(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (MS_PER_DAY * 1000)).cast("int"))
