"""String helpers for trimming, blank checks, email validation and city extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CITY = "Unknown"

_WHITESPACE = r"\p{IsWhite_Space}"
# Possessive quantifiers keep matching time linear on long strings with many dots.
_EMAIL_PATTERN = rf"\A[^{_WHITESPACE}@]++@[^{_WHITESPACE}@][^{_WHITESPACE}@.]*+\.[^{_WHITESPACE}@]++\z"


def trim_cell(cell: Column) -> Column:
    """Trim leading and trailing spaces and tabs. Null becomes an empty string."""
    # Trimming a set of characters is several times slower than trimming spaces, and tabs are rare.
    trimmed = F.when(cell.contains("\t"), F.btrim(cell, F.lit(" \t"))).otherwise(
        F.trim(cell)
    )
    return F.coalesce(trimmed, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or only Unicode whitespace. Null input returns null."""
    return text.rlike(rf"\A{_WHITESPACE}*+\z")


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or blank."""
    return text.isNull() | is_blank(text)


def is_email(text: Column) -> Column:
    """Check whether `text` has a local part, a single @, a dotted domain and no whitespace."""
    return text.rlike(_EMAIL_PATTERN)


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def text_or_default(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return F.coalesce(empty_as_null(text), F.lit(default))


def city_of(address: Column) -> Column:
    """Extract the city as an address's last space-separated word, truncating multi-word cities."""
    return text_or_default(F.substring_index(address, " ", -1), UNKNOWN_CITY)


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
