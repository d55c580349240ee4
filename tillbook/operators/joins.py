"""Joins and aggregations that handle skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    right_on: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `df[on]` to `lookup_df[right_on]`, where neither was just grouped or joined on the key.

    Filters on the join key are pushed down to both scans, and adaptive query execution splits
    skewed partitions. If `right_on` is omitted, both sides use `on` and it appears once in the result.
    """
    joined = df.join(lookup_df, df[on] == lookup_df[right_on] if right_on else on, how)
    return (
        joined
        if right_on
        else joined.select(*dict.fromkeys([*df.columns, *joined.columns]))
    )


def join_aggregated(
    df: DataFrame,
    aggregated_df: DataFrame,
    on: str,
    right_on: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Like `join_lookup`, for when one side was just aggregated or joined on the same key.

    That side keeps its partitioning, and Spark only splits a skewed join when both sides come
    directly from a shuffle, so a hot key would end up in one task. Joining on a computed copy of
    the key prevents this. Spark still broadcasts a side if runtime statistics show it is small.
    """
    right_key = right_on or on
    left = df.withColumn("_join_key", F.greatest(on, on))
    right = aggregated_df.withColumn("_join_key", F.greatest(right_key, right_key))
    return left.join(right if right_on else right.drop(on), "_join_key", how).drop(
        "_join_key"
    )


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join parents to their children, handling skew in the number of children per parent.

    Spark cannot split skewed partitions on the right side of a left join. This uses an inner
    join, which it can split, and unions in the unmatched parents.
    """
    unmatched = join_aggregated(
        parents, children.select(on).distinct(), on, how="left_anti"
    )
    matched = join_aggregated(parents, children, on, how="inner")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def first_by(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` value per key, using map-side aggregation."""
    if set(df.columns) == {*keys, order_by}:
        # A plain min uses hash aggregation, whereas selecting a whole row forces a sort per task.
        return df.groupBy(*keys).agg(F.min(order_by).alias(order_by)).select(df.columns)
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_by(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` value per key, using map-side aggregation."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_fn: Callable
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(agg_fn(value_struct, order_by).alias("_picked"))
    return selected.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames."""
    weighted = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    count_diffs = weighted.groupBy(*left.columns).agg(F.sum("_side").alias("_balance"))
    return count_diffs.filter(F.col("_balance") != 0).drop("_balance")


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames are equal as multisets. Used to detect convergence in loops."""
    return symmetric_difference(left, right).isEmpty()
