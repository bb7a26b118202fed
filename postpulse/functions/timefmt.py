"""Posting-time parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like wall-clock time: date, ' ' or 'T', time with optional fraction,
# then an optional 'Z' or offset, which is ignored.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:?\d{2})?$"
# A spreadsheet date serial: days after 1899-12-30.
SERIAL_PATTERN = r"^\d+(\.\d+)?$"
# Largest serial that still lands before year 10000.
MAX_SERIAL_DAYS = 2958465.0

# English weekday names in Spark's dayofweek order (1 = Sunday).
WEEKDAYS_FROM_SUNDAY = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
# Monday-first order used by weekly reports.
WEEKDAYS_FROM_MONDAY = WEEKDAYS_FROM_SUNDAY[1:] + WEEKDAYS_FROM_SUNDAY[:1]


def parse_posting_time(text: Column) -> Column:
    """Parse posting-time text to ``timestamp_ntz``, keeping the written clock.

    ISO text with or without a zone keeps its wall-clock time (no zone
    conversion). A plain decimal number is a spreadsheet serial, rounded to
    the microsecond. Anything else gives null.
    """
    t = F.trim(text)
    iso = F.concat_ws(
        " ", F.regexp_extract(t, ISO_PATTERN, 1), F.regexp_extract(t, ISO_PATTERN, 2)
    ).try_cast("timestamp_ntz")
    days = t.try_cast("double")
    micros = F.round(days * F.lit(86_400_000_000.0)).try_cast("bigint")
    serial = F.timestamp_add(
        "MICROSECOND", micros, F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    )
    return (
        F.when(t.rlike(ISO_PATTERN), iso)
        .when(t.rlike(SERIAL_PATTERN) & (days <= MAX_SERIAL_DAYS), serial)
    )


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of a timestamp, null for null."""
    names = F.array(*[F.lit(d) for d in WEEKDAYS_FROM_SUNDAY])
    return F.when(ts.isNotNull(), F.element_at(names, F.dayofweek(ts)))


def daypart(hour: Column) -> Column:
    """morning [6,12), afternoon [12,18), evening [18,24), otherwise night.

    A null hour has no daypart.
    """
    return (
        F.when(hour.isNull(), F.lit(None).cast("string"))
        .when((hour >= 6) & (hour < 12), F.lit("morning"))
        .when((hour >= 12) & (hour < 18), F.lit("afternoon"))
        .when((hour >= 18) & (hour < 24), F.lit("evening"))
        .otherwise(F.lit("night"))
    )
