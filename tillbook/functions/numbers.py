"""Lenient number parsing, which skips leading spaces and tabs, and exact money arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schemas import MONEY, WIDE_MONEY

_LEADING_INTEGER = r"\A[ \t]*+([+-]?[0-9]+)"
_LEADING_DECIMAL = r"\A[ \t]*+([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_integer(text: Column) -> Column:
    """Parse the leading integer ('2.9' and '2 pcs' give 2); null if absent or out of range."""
    return F.regexp_extract(text, _LEADING_INTEGER, 1).try_cast("int")


def leading_money(text: Column) -> Column:
    """Parse the leading number, rounded to three decimals; null if absent or out of range.

    The magnitude is checked as a double first, because a decimal cast hangs or fails on
    exponents such as '1e-999999999'.
    """
    number = F.regexp_extract(text, _LEADING_DECIMAL, 1)
    magnitude = F.abs(number.try_cast("double"))
    has_exponent = text.contains("e") | text.contains("E")
    safe_number = (
        F.when(~has_exponent, number)
        .when(magnitude < 1e-9, "0")
        .when(magnitude < 1e18, number)
    )
    return safe_number.try_cast(MONEY)


def or_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def money_or_zero(amount: Column | str) -> Column:
    return or_zero(amount).cast(WIDE_MONEY)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def sum_money_array(amounts: Column) -> Column:
    """Sum the non-null amounts in an array."""
    return F.aggregate(
        F.array_compact(amounts),
        F.lit(0).cast(WIDE_MONEY),
        lambda total, amount: (total + amount).cast(WIDE_MONEY),
    )


def line_value(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price. A null price counts as 0; a null quantity returns null."""
    return (quantity * or_zero(unit_price)).cast(WIDE_MONEY)
