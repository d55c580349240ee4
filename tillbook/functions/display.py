"""Display formatting, independent of locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.functions.text import text_or_default

PLACEHOLDER = "-"


def display_text(text: Column) -> Column:
    return text_or_default(text, PLACEHOLDER)


def display_date(day: Column) -> Column:
    """Format a date as day/month/year, e.g. 5/3/2024."""
    formatted = F.format_string(
        "%d/%d/%04d", F.dayofmonth(day), F.month(day), F.year(day)
    )
    return F.when(day.isNull(), PLACEHOLDER).otherwise(formatted)


def display_money(amount: Column) -> Column:
    """Format as dollars with two decimals and no grouping, e.g. $1234567.50. Null becomes $0.00."""
    return F.concat(F.lit("$"), or_zero(amount).cast("decimal(38,2)").cast("string"))
