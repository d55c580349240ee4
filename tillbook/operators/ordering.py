"""Ranks, dense ids and running aggregates that avoid moving a whole table or group to one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.evaluation import once
from tillbook.functions.numbers import or_zero
from tillbook.operators.joins import union_all
from tillbook.session import (
    run_concurrently,
    materialize,
    shuffle_partitions,
    task_rows,
)

SLICE_COLUMN = "_slice"

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_SAMPLES_PER_SLICE = 16
_SLICES_PER_TASK = 4
_SAMPLE_RANGE = 2**48


def _partition_id(id_column: str) -> Column:
    return F.shiftright(id_column, _ROW_OFFSET_BITS).cast("int")


def _partition_offset(
    sorted_rows: DataFrame, id_column: str, agg_expr: Column
) -> Column:
    """Sum an aggregate over all preceding partitions. Collects one value per partition."""
    has_multiple_partitions = sorted_rows.rdd.getNumPartitions() > 1
    totals = (
        dict(sorted_rows.groupBy(_partition_id(id_column)).agg(agg_expr).collect())
        if has_multiple_partitions
        else {}
    )
    offsets = accumulate(
        (totals.get(n) or 0 for n in range(max(totals, default=0))), initial=0
    )
    return F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        _partition_id(id_column)
    ]


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Assign consecutive row numbers starting at 1. `order` must have no ties.

    The rows are range-sorted once. A row's number is its position within its partition plus the
    row counts of all preceding partitions.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    row_offset = F.col(name).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_rows.withColumn(
        name, _partition_offset(sorted_rows, name, F.count("*")) + row_offset + 1
    )


def running_sum(
    rows: DataFrame, order: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the sum of an integer `weight` over all preceding rows. `order` must have no ties."""
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    local_sum = or_zero(
        F.sum(weight).over(_preceding_rows_window([_partition_id(name)], [name]))
    )
    return sorted_rows.withColumn(
        name, _partition_offset(sorted_rows, name, F.sum(weight)) + local_sum
    )


def highest_id(*id_columns: DataFrame) -> int | None:
    """Return the maximum value across the given single-column DataFrames."""
    ids = union_all(df.toDF("id") for df in id_columns)
    max_row = ids.orderBy(F.desc("id")).first()
    return max_row and max_row.id


def assign_ids(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    get_max_id: Callable[[], int | None],
) -> DataFrame:
    """Assign consecutive ids starting after `get_max_id()`, or at 1 if it returns None.

    `get_max_id` runs concurrently with the row numbering.
    """
    numbered, max_id = run_concurrently(
        rows.sparkSession, lambda: number_rows(rows, order, name), get_max_id
    )
    return numbered.withColumn(name, F.col(name) + (max_id or 0))


class OrderedGroups:
    """Ordered groups of rows, with skewed groups split into consecutive slices.

    A plain window sends each group to one task. This class uses a bounded sample to pick slice
    boundaries for the groups that are too large for that. Windows then run per slice and are
    combined with the aggregates of preceding slices. Sampling only affects load balancing, never
    the result.

    `order` lists ascending sort keys, nulls first. Null is a valid group key. The boundaries can
    be reused for any DataFrame that has the same key and order columns.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[Column | str]):
        self.key = key
        self._order = [
            F.col(column) if isinstance(column, str) else column for column in order
        ]
        self._place = F.struct(
            *[column.alias(f"by{n}") for n, column in enumerate(self._order)]
        )
        boundaries = self._draw_cuts(rows)
        boundary_rows = boundaries.collect() if boundaries is not None else []
        self._cuts = (
            rows.sparkSession.createDataFrame(boundary_rows, boundaries.schema)
            if boundary_rows
            else None
        )
        self._most_cuts = max((len(bounds) for _, bounds in boundary_rows), default=0)

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def _draw_cuts(self, rows: DataFrame) -> DataFrame | None:
        """Sample sorted boundaries for groups exceeding both `task_rows` and an average partition.

        There are at most `_SLICES_PER_TASK` boundaries per shuffle partition, for any input.
        """
        rows_per_task = max(task_rows(rows.sparkSession), _SLICES_PER_TASK)
        samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_task // _SLICES_PER_TASK)
        samples_per_task = samples_per_slice * _SLICES_PER_TASK
        max_samples = samples_per_task * shuffle_partitions(rows.sparkSession)

        # Hash only the tie-breaker so the filter can be pushed down through joins to its scan.
        sample_hash = F.pmod(F.xxhash64(self._order[-1]), F.lit(_SAMPLE_RANGE))
        hashed = rows.select(
            self.key, self._place.alias("place"), sample_hash.alias("ticket")
        )
        threshold = _SAMPLE_RANGE * samples_per_task // rows_per_task
        sample_count = hashed.filter(F.col("ticket") < threshold).count()
        if sample_count < samples_per_task:
            return None
        return (
            hashed.filter(
                F.col("ticket")
                < threshold * max_samples // max(sample_count, max_samples)
            )
            .orderBy("ticket")
            .limit(max_samples)
            .groupBy(F.col(self.key).alias("_cut_key"))
            .agg(F.sort_array(F.collect_list("place")).alias("_cuts"))
            .filter(F.size("_cuts") >= samples_per_task)
            .withColumn(
                "_cuts",
                F.filter("_cuts", lambda _, n: (n + 1) % samples_per_slice == 0),
            )
        )

    def _is_cut_key(self) -> Column:
        return F.col(self.key).eqNullSafe(F.col("_cut_key"))

    def with_slice(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's slice number: 1, 2, ... in a sliced group, otherwise 0."""
        if self._cuts is None:
            return rows.withColumn(name, F.lit(0))
        joined = rows.join(F.broadcast(self._cuts), self._is_cut_key(), "left")
        joined = joined.withColumn("_probe", F.col("_cuts").isNotNull().cast("int"))
        # Unrolled binary search: generated code avoids copying the boundaries to every row.
        for bit in reversed(range(self._most_cuts.bit_length())):
            reached_boundary = (
                F.get("_cuts", F.col("_probe") + (2**bit - 2)) <= self._place
            )
            stride = F.when(reached_boundary, 2**bit).otherwise(0)
            joined = joined.withColumn("_probe", F.col("_probe") + stride)
        # Block pushdown of slice filters into the search: the expression would double at each step.
        return joined.withColumn(name, once(F.col("_probe"))).drop(
            "_cut_key", "_cuts", "_probe"
        )

    def look_back(
        self,
        rows: DataFrame,
        counts: dict[str, Column] | None = None,
        latest: dict[str, Column] | None = None,
        sums: dict[str, Column] | None = None,
        keep_slice: bool = False,
    ) -> DataFrame:
        """Add running aggregates over the rows strictly before each row in its group.

        `counts` names conditions to count, `sums` values to sum, and `latest` values whose last
        non-null occurrence is carried forward. The order must have no ties within a group. With
        `keep_slice`, grouping the result by key and `SLICE_COLUMN` needs no further shuffle.
        """
        sums = {
            name: condition.cast("int") for name, condition in (counts or {}).items()
        } | (sums or {})
        latest = latest or {}

        def build_running_aggregates(*partition_by: str) -> dict[str, Column]:
            window = _preceding_rows_window(partition_by, self._order)
            return {
                **{
                    name: or_zero(F.sum(value).over(window))
                    for name, value in sums.items()
                },
                **{
                    name: F.last(value, True).over(window)
                    for name, value in latest.items()
                },
            }

        sliced = self.with_slice(rows, SLICE_COLUMN)
        if self._cuts is None:
            result = sliced.withColumns(build_running_aggregates(self.key))
        else:
            same_slice = self._is_cut_key() & (
                F.col(SLICE_COLUMN) == F.col("_cut_slice")
            )
            result = (
                sliced.withColumns(build_running_aggregates(self.key, SLICE_COLUMN))
                .join(
                    F.broadcast(self._carried(sliced, sums, latest)), same_slice, "left"
                )
                .withColumns(
                    {name: F.col(name) + or_zero(f"_carried.{name}") for name in sums}
                )
                .withColumns(
                    {name: F.coalesce(name, f"_carried.{name}") for name in latest}
                )
                .drop("_cut_key", "_cut_slice", "_carried")
            )
        return result if keep_slice else result.drop(SLICE_COLUMN)

    def _carried(
        self, sliced: DataFrame, sums: dict[str, Column], latest: dict[str, Column]
    ) -> DataFrame:
        """Aggregate the slices preceding each slice. Returns at most two rows per boundary."""
        per_slice = (
            sliced.filter(F.col(SLICE_COLUMN) > 0)
            .groupBy(
                F.col(self.key).alias("_cut_key"),
                F.col(SLICE_COLUMN).alias("_cut_slice"),
            )
            .agg(
                *[F.sum(value).alias(name) for name, value in sums.items()],
                *[
                    F.max_by(value, F.when(value.isNotNull(), self._place)).alias(name)
                    for name, value in latest.items()
                ],
            )
        )
        window = _preceding_rows_window(["_cut_key"], ["_cut_slice"])
        preceding_aggregates = F.struct(
            *[F.sum(name).over(window).alias(name) for name in sums],
            *[F.last(name, True).over(window).alias(name) for name in latest],
        )
        return per_slice.select(
            "_cut_key", "_cut_slice", preceding_aggregates.alias("_carried")
        )


def _preceding_rows_window(
    partition_by: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows_within_groups(
    rows: DataFrame, key: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 by ascending sort keys, regardless of group size."""
    numbered = OrderedGroups(rows, key, order).look_back(
        rows, counts={name: F.lit(True)}
    )
    return numbered.withColumn(name, F.col(name) + 1)
