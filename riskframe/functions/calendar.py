"""UTC calendar expressions that do not depend on the session time zone.

Parsing uses an explicit offset pattern, and the fields are computed from
epoch seconds, so a session set to any zone gives the same hours, days and
weekdays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted text layout of a transaction time: 2025-11-01T00:37:27Z.
ISO_UTC_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"

SECONDS_PER_DAY = 86400


def parse_utc_time(text: Column) -> Column:
    """UTC instant of ``YYYY-MM-DDTHH:MM:SSZ`` text; null for any other text.

    The layout is checked first, then the strict parser rejects impossible
    values such as month 13, day 00 or hour 99.
    """
    return F.when(text.rlike(ISO_UTC_REGEX),
                  F.try_to_timestamp(text, F.lit(ISO_UTC_PATTERN)))


def time_reject_reason(text: Column, parsed: Column) -> Column:
    """Why a transaction time is unusable, or null when it is usable."""
    return (F.when(text.isNull(), F.lit("null time"))
            .when(F.trim(text) == "", F.lit("empty time"))
            .when(~text.rlike(ISO_UTC_REGEX), F.lit("unexpected time format"))
            .when(parsed.isNull(), F.lit("impossible time")))


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_epoch_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of week in UTC, Monday = 0 to Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(utc_epoch_day(ts) + F.lit(3), F.lit(7)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_epoch_day(ts))


def utc_day(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))
