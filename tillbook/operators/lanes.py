"""Allocate stock to demands in parallel, with exactly the same result as sequential allocation.

A rejected demand consumes no stock, so allocation is a fold rather than a running sum. It is
parallelized as follows:

* Demands are partitioned into lanes of bounded size (see `lane_plan`), each processed in order by
  one task. Most SKUs share lanes. A hot SKU is split into consecutive slices, one per lane.
* A slice's opening stock depends on earlier slices. It is forecast from their total demand, then
  corrected using their actual allocations.
* An all-or-nothing sale fails if any lane rejects it. Rejections propagate in the next pass.
  Only contested lanes can reject, so they converge first and the other lanes use their outcome.
* Sales invalidated by stock shortages in earlier sales are propagated in the same way.

Passes repeat until forecasts and rejections converge, which guarantees a correct result. Each pass
reprocesses only the lanes whose forecast or rejections changed. Every demand depends only on earlier
ones, so the iteration always converges. Lanes with no sale or SKU in common need one pass;
otherwise, each shortage that cascades across lanes adds another.
"""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from tillbook.operators import shelves
from tillbook.operators.joins import (
    join_aggregated,
    symmetric_difference,
    join_lookup,
    union_all,
)
from tillbook.operators.lane_plan import LanePlan, PlanSection, plan_lanes
from tillbook.operators.nesting import collect_ordered_list
from tillbook.schemas import ID, INT, record
from tillbook.session import materialize_table, shuffle_partitions

cloudpickle.register_pickle_by_value(shelves)

_SLICE_KEYS = ["lane", "sku", "slice"]
_SKU_STOCK_SCHEMA = record(ids=ArrayType(ID), levels=ArrayType(INT), available=ID)
_ALLOCATION_SCHEMA = record(available=ID, stock_id=ID, undone=BooleanType())

# Maps the `seq` of understocked sales to the `seq` of the later sales they invalidate.
InvalidatedSalesFn = Callable[[DataFrame], DataFrame]

log = logging.getLogger(__name__)


def is_short() -> Column:
    return F.col("requested") > F.col("available")


def is_sale_rejected() -> Column:
    """Return whether a processed demand's sale was rejected, in its own lane or elsewhere."""
    return F.col("undone") | F.col("blocked")


def _collect_stock_by_sku(
    stock: DataFrame, skus: DataFrame, section: PlanSection
) -> DataFrame:
    """Collect each requested SKU's total stock and the `ids` and `levels` of its non-empty rows.

    For SKUs with very many stock rows, stream the rows and keep only those allocation can reach.
    """
    in_stock = stock.filter(F.col("quantity") > 0).selectExpr(
        "product_sku AS sku", "id", "quantity"
    )
    stock_rows = in_stock.join(skus, "sku")
    group_keys = ["is_cut", "lane", "sku"]
    # Union in the SKU rows to retain SKUs with no stock. Aggregate within each lane's partition.
    sku_stock = (
        stock_rows.unionByName(skus, allowMissingColumns=True)
        .filter("NOT is_deep")
        .repartition(shuffle_partitions(skus.sparkSession), "lane")
        .groupBy(*group_keys, "available")
        .agg(collect_ordered_list("id", F.struct("id", "quantity")).alias("rows"))
        .selectExpr(
            *group_keys, "rows.id AS ids", "rows.quantity AS levels", "available"
        )
    )
    if not section.is_deep:
        return sku_stock
    large_sku_rows = stock_rows.filter("is_deep").select(
        "sku", "demands", "largest", "id", "quantity"
    )
    sorted_rows = large_sku_rows.repartition("sku").sortWithinPartitions("sku", "id")
    schema = "sku string, ids array<bigint>, levels array<int>"
    pruned_stock = skus.join(sorted_rows.mapInArrow(shelves.thin_stock, schema), "sku")
    return sku_stock.union(pruned_stock.select(sku_stock.columns))


def _find_understocked_sales(allocations: DataFrame) -> DataFrame:
    return allocations.filter(is_short()).select("seq").distinct()


def _find_blocked_lanes(allocations: DataFrame) -> DataFrame:
    """Return the (`seq`, `lane`) pairs where the lane cannot detect a sale's rejection locally."""
    rejections = (
        allocations.filter(is_short())
        .groupBy("seq")
        .agg(F.min("lane").alias("lowest"), F.max("lane").alias("highest"))
    )
    rejected_demands = join_aggregated(
        allocations.select("seq", "lane", "atomic"), rejections, "seq", how="inner"
    )
    is_rejected_elsewhere = (F.col("lowest") != F.col("lane")) | (
        F.col("highest") != F.col("lane")
    )
    return (
        rejected_demands.filter(is_rejected_elsewhere | ~F.col("atomic"))
        .select("seq", "lane")
        .distinct()
    )


def _aggregate_slice_demand(flagged_demands: DataFrame) -> DataFrame:
    """Sum each slice's demand into at most 31 size buckets (`wanted`) and find its `undone_sale`."""
    active_quantity = F.when(~(F.col("atomic") & F.col("blocked")), F.col("requested"))
    rolled_back_seq = F.when(~F.col("atomic") & F.col("blocked"), F.col("seq"))
    size_bucket = F.when(F.col("units") > 0, F.struct("smallest", "units"))
    return (
        flagged_demands.filter(F.col("slice") > 0)
        .groupBy(*_SLICE_KEYS, F.length(F.bin("requested")))
        .agg(
            F.min(active_quantity).alias("smallest"),
            F.sum(active_quantity).alias("units"),
            F.max(rolled_back_seq).alias("seq"),
            F.count("*").alias("demands"),
            F.max("requested").alias("largest"),
        )
        .groupBy(*_SLICE_KEYS)
        .agg(
            F.sort_array(F.collect_list(size_bucket)).alias("wanted"),
            F.max("seq").alias("undone_sale"),
            F.sum("demands").alias("demands"),
            F.max("largest").alias("largest"),
        )
    )


def _aggregate_slice_allocations(allocations: DataFrame) -> DataFrame:
    """Collect the units each slice actually allocated from each stock row as `taken`."""
    return (
        allocations.filter(
            (F.col("slice") > 0) & F.col("stock_id").isNotNull() & ~F.col("undone")
        )
        .groupBy(*_SLICE_KEYS, "stock_id")
        .agg(F.sum("requested").alias("units"))
        .groupBy(*_SLICE_KEYS)
        .agg(F.collect_list(F.struct("stock_id", "units")).alias("taken"))
    )


def _cogroup_by_key(left: DataFrame, right: DataFrame, key: str):
    """Cogroup DataFrames with shared lineage, re-aliasing one side to avoid ambiguous columns."""
    return left.groupBy(key).cogroup(right.toDF(*right.columns).groupBy(key))


def _current(passes: list[DataFrame], last_pass_by_lane: DataFrame) -> DataFrame:
    """Return each lane's rows from the latest pass that processed it."""
    allocations = join_lookup(
        union_all(passes), last_pass_by_lane.toDF("lane", "last_pass"), "lane"
    )
    return allocations.filter(
        F.col("pass_no") == F.coalesce("last_pass", F.lit(1))
    ).drop("last_pass")


class LaneAllocator:
    """Allocates `stock` to materialized demands using a lane plan that is computed once."""

    def __init__(
        self,
        demands: DataFrame,
        stock: DataFrame,
        whole_sales: bool,
        lapsing: InvalidatedSalesFn | None = None,
    ):
        self._plan = plan_lanes(demands, stock, whole_sales)
        self._stock = stock
        self._whole_sales = whole_sales
        self._lapsing = lapsing

    @cached_property
    def _contested(self) -> DataFrame:
        return _AllocationPasses(
            self._plan, self._stock, is_contested=True, lapsing=self._lapsing
        ).serve()

    def short_sales(self) -> DataFrame:
        """Return the `seq` of understocked all-or-nothing sales. Runs only the contested lanes."""
        return _find_understocked_sales(self._contested)

    def serve(self) -> DataFrame:
        """Allocate stock and return all demands with `available`, `stock_id` and their last `pass_no`."""
        uncontested = _AllocationPasses(self._plan, self._stock, is_contested=False)
        if not self._whole_sales:
            return uncontested.serve()
        rejected = self.short_sales()
        if self._lapsing:
            rejected = materialize_table(
                rejected.union(self._lapsing(rejected)).distinct()
            )
        return self._contested.unionByName(uncontested.serve(rejected))


class _AllocationPasses:
    """Runs allocation passes over one section of a lane plan until they converge."""

    def __init__(
        self,
        plan: LanePlan,
        stock: DataFrame,
        is_contested: bool,
        lapsing: InvalidatedSalesFn | None = None,
    ):
        section = plan.contested if is_contested else plan.ample
        in_section = F.col("is_contested") == is_contested
        self._can_refuse = is_contested
        self._has_cut = section.is_cut
        self._lapsing = lapsing
        self._demands = plan.demands.filter(in_section).drop("is_contested")
        self._shelves = _collect_stock_by_sku(
            stock, plan.skus.filter(in_section), section
        )
        self._is_coupled = section.is_cut or section.is_parted or lapsing is not None
        if self._is_coupled:
            self._demands, self._shelves = map(
                materialize_table, (self._demands, self._shelves)
            )

    def serve(self, rejected_sales: DataFrame | None = None) -> DataFrame:
        """Allocate stock in all lanes. The uncontested section takes the `seq` of `rejected_sales`."""
        blocked = rejected_sales or self._demands.select("seq", "lane").limit(0)
        forecast = self._forecast(blocked)
        allocations = self._serve_once(1, blocked, forecast)
        passes = [allocations]
        last_pass_by_lane = allocations.select("lane", "pass_no").limit(0)
        while self._is_coupled:
            prev_blocked, prev_forecast, changes = blocked, forecast, []
            if self._can_refuse:
                blocked = materialize_table(self._blocked(allocations))
                changes.append(symmetric_difference(prev_blocked, blocked))
            if self._has_cut:
                forecast = self._forecast(blocked, allocations, prev_forecast)
                changes.append(symmetric_difference(prev_forecast, forecast))
            stale_lanes = materialize_table(
                union_all(df.select("lane") for df in changes).distinct()
            )
            if stale_lanes.isEmpty():
                log.info("stock settled after %d passes", len(passes))
                break
            passes.append(
                self._serve_once(len(passes) + 1, blocked, forecast, stale_lanes)
            )
            lane_passes = last_pass_by_lane.union(
                stale_lanes.withColumn("pass_no", F.lit(len(passes)))
            )
            last_pass_by_lane = lane_passes.groupBy("lane").agg(
                F.max("pass_no").alias("pass_no")
            )
            allocations = _current(
                passes, last_pass_by_lane := materialize_table(last_pass_by_lane)
            )
        return allocations

    def _blocked(self, allocations: DataFrame) -> DataFrame:
        """Return the (`seq`, `lane`) pairs to block because the sale is rejected or invalidated."""
        blocked = _find_blocked_lanes(allocations)
        if self._lapsing is None:
            return blocked
        invalidated = join_aggregated(
            self._demands,
            self._lapsing(_find_understocked_sales(allocations)),
            "seq",
            how="left_semi",
        )
        return blocked.union(invalidated.select("seq", "lane")).distinct()

    def _marked(self, blocked: DataFrame) -> DataFrame:
        """Flag the demands that match `blocked` on `seq`, and on `lane` if that column is present."""
        flags = blocked.withColumn("blocked", F.lit(True))
        if "lane" in blocked.columns:
            return self._demands.join(flags, ["seq", "lane"], "left").fillna(
                False, "blocked"
            )
        return join_aggregated(self._demands, flags, "seq").fillna(False, "blocked")

    def _serve_once(
        self,
        pass_no: int,
        blocked: DataFrame,
        forecast: DataFrame | None,
        lanes: DataFrame | None = None,
    ) -> DataFrame:
        """Run one allocation pass over `lanes`, or over all lanes if it is None."""
        opening_stock = self._shelves.filter(~F.col("is_cut")).drop("is_cut")
        if forecast is not None:
            opening_stock = opening_stock.unionByName(
                forecast.select(*opening_stock.columns)
            )
        demands = self._marked(blocked).withColumn("pass_no", F.lit(pass_no))
        if lanes is not None:
            demands, opening_stock = (
                df.join(lanes, "lane", "semi") for df in (demands, opening_stock)
            )
        # Demand rows are small but slow to process, so partitions must not be coalesced by size.
        num_partitions = shuffle_partitions(demands.sparkSession)
        demands, opening_stock = (
            df.repartition(num_partitions, "lane") for df in (demands, opening_stock)
        )
        by_lane = _cogroup_by_key(demands, opening_stock, "lane")
        schema = StructType([*demands.schema, *_ALLOCATION_SCHEMA])
        return materialize_table(by_lane.applyInArrow(shelves.serve_lane, schema))

    def _forecast(
        self,
        blocked: DataFrame,
        allocations: DataFrame | None = None,
        prev_forecast: DataFrame | None = None,
    ) -> DataFrame | None:
        """Forecast each slice's opening stock, using the `allocations` made under `prev_forecast`."""
        if not self._has_cut:
            return None
        slices = _aggregate_slice_demand(self._marked(blocked))
        schema = StructType(
            [*slices.select(*_SLICE_KEYS, "wanted").schema, *_SKU_STOCK_SCHEMA]
        )
        if prev_forecast is not None:
            prev_slices = prev_forecast.select(
                *_SLICE_KEYS, F.struct("wanted", *_SKU_STOCK_SCHEMA.names).alias("last")
            )
            slices = slices.join(prev_slices, _SLICE_KEYS).join(
                _aggregate_slice_allocations(allocations), _SLICE_KEYS, "left"
            )
        by_sku = _cogroup_by_key(slices, self._shelves.filter("is_cut"), "sku")
        return materialize_table(by_sku.applyInArrow(shelves.forecast_openings, schema))
