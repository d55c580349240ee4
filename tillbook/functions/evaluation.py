"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated only once per row.

    The optimizer inlines a column's expression into every filter on it, repeating work such as
    parsing. It does not inline through generators, so exploding a one-element array prevents this.
    """
    return F.explode(F.array(expr))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.transform(F.array(expr), func)[0]
