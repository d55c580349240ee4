"""Assign demands to lanes using exact row counts, so that no lane exceeds `task_rows`.

A SKU is contested if all-or-nothing sales request more of it than is in stock. Only contested SKUs
can cause a rejection, so they get separate lanes. Those linked by shared sales form a connected
component (`family`). A component that fits in one lane stays together, so its sales resolve in one
pass. A larger one is split into its SKUs, which are packed in order of first sale to keep related
SKUs close. A SKU whose demand count exceeds the lane capacity is split into slices.

A batch that fits in a single lane cannot overflow any lane, so its SKUs can be hash partitioned.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import join_aggregated, join_lookup
from tillbook.operators.ordering import number_rows_within_groups, running_sum
from tillbook.session import materialize_table, shuffle_partitions, task_rows

DEMAND_COLUMNS = ("seq", "item_no", "sku", "requested")

# Lanes are hash partitioned across tasks. With only one lane per task, the load would be skewed.
_HASH_LANES_PER_TASK = 8


class PlanSection(NamedTuple):
    """Load statistics for the contested or uncontested SKUs. A flag is set if any SKU has it."""

    shared_load: int = 0
    largest_unit: int = 1
    is_cut: bool = False
    is_deep: bool = False
    is_parted: bool = False


class LanePlan(NamedTuple):
    """Lane assignments for a batch of demands.

    `demands` includes the `lane`, `slice`, `atomic` and `is_contested` columns. `skus` has each
    requested SKU's `lane`, number of `demands`, `largest` demand, `available` stock, and the flags
    `is_contested`, `is_cut` (split into slices) and `is_deep` (has many stock rows).
    """

    demands: DataFrame
    skus: DataFrame
    contested: PlanSection
    ample: PlanSection


def _sku_hash() -> Column:
    return F.xxhash64("sku")


def _dedicated_lane_id(*keys: Column | str) -> Column:
    return -1 - F.shiftrightunsigned(F.xxhash64(*keys), 1)


def _compute_sku_loads(
    demands: DataFrame, stock: DataFrame, whole_sales: bool
) -> DataFrame:
    """Compute statistics per requested SKU. `load` is the greater of its demand and stock row counts."""
    stock_levels = stock.select(F.col("product_sku").alias("sku"), "quantity")
    is_contested = F.lit(whole_sales) & (
        F.sum("requested") > or_zero(F.sum("quantity"))
    )
    return (
        demands.unionByName(stock_levels, allowMissingColumns=True)
        .groupBy("sku")
        .agg(
            F.count("requested").alias("demands"),
            F.max("requested").alias("largest"),
            F.min("seq").alias("first_seq"),
            or_zero(F.sum("quantity")).alias("available"),
            F.greatest(F.count("requested"), F.count_if(F.col("quantity") > 0)).alias(
                "load"
            ),
            is_contested.alias("is_contested"),
        )
        .filter(F.col("demands") > 0)
        .withColumns(
            {"family": _sku_hash(), "unit": _sku_hash(), "unit_load": F.col("load")}
        )
        .withColumn("is_parted", F.lit(False))
    )


def _assign_sku_families(
    skus: DataFrame, demands: DataFrame, capacity: int
) -> DataFrame:
    """Set each SKU's connected component (`family`), and pack it as one `unit` if it fits a lane."""
    contested = join_lookup(
        demands, skus.filter("is_contested"), "sku", how="left_semi"
    )
    items = contested.select("seq", _sku_hash().alias("unit"))
    min_unit_per_sale = items.groupBy("seq").agg(F.min("unit").alias("hub"))
    roots = find_component_roots(
        join_aggregated(items, min_unit_per_sale, "seq").drop("seq")
    ).toDF("unit", "root")
    sku_components = skus.join(roots, "unit", "left").withColumn(
        "family", F.coalesce("root", "unit")
    )
    component_loads = sku_components.groupBy("family").agg(F.sum("load").alias("total"))
    fits_in_lane = F.col("total") <= capacity
    return join_aggregated(sku_components, component_loads, "family").withColumns(
        {
            "unit": F.when(fits_in_lane, F.col("family")).otherwise(F.col("unit")),
            "unit_load": F.when(fits_in_lane, F.col("total")).otherwise(F.col("load")),
            "is_parted": ~fits_in_lane & (F.col("total") > F.col("load")),
        }
    )


def _can_hash_partition(skus: DataFrame, capacity: int) -> bool:
    """Return whether the total load fits in one lane and at most half of it is contested."""
    contested_load = F.when(F.col("is_contested"), F.col("load"))
    total, contested_total = skus.agg(
        or_zero(F.sum("load")), or_zero(F.sum(contested_load))
    ).first()
    return 2 * contested_total <= total <= capacity


def _assign_lanes_by_hash(
    skus: DataFrame,
) -> tuple[DataFrame, PlanSection, PlanSection]:
    """Assign contested SKUs to one lane to keep components intact, and hash partition the rest."""
    num_lanes = _HASH_LANES_PER_TASK * shuffle_partitions(skus.sparkSession)
    hash_lane = 1 + F.pmod("unit", F.lit(num_lanes))
    lane = F.when(F.col("is_contested"), 0).otherwise(hash_lane)
    false_lit = F.lit(False)
    return (
        skus.withColumns({"lane": lane, "is_cut": false_lit, "is_deep": false_lit}),
        PlanSection(),
        PlanSection(),
    )


def _assign_lanes_by_bin_packing(
    skus: DataFrame, capacity: int
) -> tuple[DataFrame, PlanSection, PlanSection]:
    """Return the SKUs with their `lane` and flags, plus the contested and uncontested sections.

    Small units are bucketed into fixed-width lanes by cumulative load. A unit is identified by
    its root SKU, which sorts last and carries the unit's load, so all its SKUs get the same offset.
    Split components may need several passes, so they never share a lane with intact ones.
    """
    is_small = F.col("unit_load") <= capacity // 2
    is_root = F.col("unit") == _sku_hash()
    weight = F.when(is_small & is_root, F.col("unit_load"))
    is_contested = F.col("is_contested")
    flags = {
        "is_cut": F.col("demands") > capacity,
        "is_deep": F.col("load") > F.greatest("demands", F.lit(capacity // 2)),
    }
    order_by = [
        ~is_contested,
        ~F.col("is_parted"),
        "family",
        is_root,
        "first_seq",
        "sku",
    ]
    sku_offsets = materialize_table(
        running_sum(skus, order_by, weight, "before").withColumns(flags)
    )
    section_stats = sku_offsets.groupBy(is_contested).agg(
        or_zero(F.sum(weight)),
        F.coalesce(F.max(weight), F.lit(1)),
        *map(F.bool_or, [*flags, "is_parted"]),
    )
    sections = {row[0]: PlanSection(*row[1:]) for row in section_stats.collect()}
    contested, uncontested = (
        sections.get(flag, PlanSection()) for flag in (True, False)
    )

    def compute_shared_lane(section: PlanSection, start: int) -> Column:
        # Fill interdependent lanes to capacity. Keep the others small enough to use all tasks.
        width = capacity - section.largest_unit + 1
        if not section.is_parted:
            width = min(
                width, ceil(section.shared_load / shuffle_partitions(skus.sparkSession))
            )
        return start + F.floor((F.col("before") - start) / max(width, 1))

    lane = (
        F.when(~is_small, _dedicated_lane_id("unit"))
        .when(F.col("is_parted"), _dedicated_lane_id(compute_shared_lane(contested, 0)))
        .when(is_contested, compute_shared_lane(contested, 0))
        .otherwise(compute_shared_lane(uncontested, contested.shared_load))
    )
    return sku_offsets.withColumn("lane", lane), contested, uncontested


def _slice_demands(demands: DataFrame, capacity: int) -> DataFrame:
    """Split each SKU's demands into consecutive slices, one per lane.

    A sale that spans a slice boundary gets its own slices. No single lane can roll it back, so it
    is not `atomic`: its slices allocate stock optimistically, and the forecast handles the rollback.
    """
    numbered = number_rows_within_groups(
        materialize_table(demands), "sku", ["seq", "item_no"], "place"
    )
    chunk_no = F.ceil(F.col("place") / capacity)
    chunked = materialize_table(
        numbered.withColumns({"at": chunk_no, "sale": F.struct("sku", "seq")})
    )
    sale_bounds = chunked.groupBy("sale").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    return (
        join_aggregated(chunked, sale_bounds, "sale")
        .withColumn("slice", F.col("first") + F.col("at") + F.col("last"))
        .withColumn("lane", _dedicated_lane_id("sku", "slice"))
        .withColumn("atomic", F.col("atomic") & (F.col("first") == F.col("last")))
        .select(demands.columns)
    )


def plan_lanes(demands: DataFrame, stock: DataFrame, whole_sales: bool) -> LanePlan:
    """Assign demands to lanes. `demands` is read several times, so it should be materialized."""
    spark = demands.sparkSession
    demands = demands.select(*DEMAND_COLUMNS)
    capacity = task_rows(spark)
    skus = materialize_table(_compute_sku_loads(demands, stock, whole_sales))
    if _can_hash_partition(skus, capacity):
        skus, contested, uncontested = _assign_lanes_by_hash(skus)
    else:
        sku_components = (
            _assign_sku_families(skus, demands, capacity) if whole_sales else skus
        )
        skus, contested, uncontested = _assign_lanes_by_bin_packing(
            sku_components, capacity
        )
    assigned = join_lookup(
        demands, skus.select("sku", "lane", "is_contested", "is_cut"), "sku"
    )
    assigned = assigned.withColumns(
        {"slice": F.lit(0).cast("bigint"), "atomic": F.lit(whole_sales)}
    )
    if contested.is_cut or uncontested.is_cut:
        assigned = assigned.filter(~F.col("is_cut")).union(
            _slice_demands(assigned.filter("is_cut"), capacity)
        )
    return LanePlan(assigned.drop("is_cut"), skus, contested, uncontested)
