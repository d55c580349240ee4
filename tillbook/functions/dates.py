"""Strict date and timestamp parsing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, or return null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def iso_instant(text: Column) -> Column:
    """The UTC time named by text of exactly the form 2024-05-06T07:08:09.123Z, else null."""
    return F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})Z\z", 1
    ).try_cast("timestamp_ntz")


def newest_first(date_col: Column | str) -> Column:
    """Return an ascending sort key that orders nulls first, then dates from newest to oldest."""
    return -F.unix_date(date_col).cast("bigint")


def utc_now() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
