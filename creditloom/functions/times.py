"""Strict timestamp parsing and date arithmetic in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# A date, optionally followed by a time and an optional UTC offset of at most 14 hours.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))?)?\z"
)
# The range of full years that fit in a nanosecond timestamp, for pandas compatibility.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, or null if invalid. Assumes UTC when there is no offset."""
    is_valid = (
        (text >= str(FIRST_YEAR))
        & (text < str(LAST_YEAR + 1))
        & text.rlike(TIMESTAMP_PATTERN)
    )
    length = F.octet_length(text)
    text_with_offset = (
        F.when(length == len("2024-01-31"), F.concat(text, F.lit("T00:00:00Z")))
        .when(length == len("2024-01-31T23:59:59"), F.concat(text, F.lit("Z")))
        .otherwise(text)
    )
    return F.when(is_valid, text_with_offset.try_cast("timestamp"))


def parse_padded_time(text: Column) -> Column:
    """Like :func:`parse_time`, but repairing leading zeros as in ``002024-03-01``."""
    parsed_unpadded = parse_time(F.regexp_replace(text, r"\A0+", ""))
    return F.when(text.startswith("0"), parsed_unpadded).otherwise(parse_time(text))


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def utc_weekday(timestamp: Column) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(timestamp))


def is_weekend(timestamp: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday in UTC."""
    return utc_weekday(timestamp) >= 5


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, so 23:00 to 01:00 is 0 even though it crosses midnight."""
    return F.floor(
        (F.unix_micros(end) - F.unix_micros(start)) / (SECONDS_PER_DAY * 1e6)
    )
