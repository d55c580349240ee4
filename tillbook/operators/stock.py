"""Stock availability checks and allocation.

A demand (`seq`, `item_no`, `sku`, `requested`) is 'rejected' if it exceeds its SKU's total stock,
'allocated' from the lowest-id stock row that can fill it entirely, and otherwise 'unallocated'.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.operators.derived import revalue_stock
from tillbook.operators.joins import join_aggregated, union_all
from tillbook.operators.lane_plan import DEMAND_COLUMNS
from tillbook.operators.lanes import (
    LaneAllocator,
    InvalidatedSalesFn,
    is_sale_rejected,
    is_short,
)
from tillbook.session import materialize_table


class AllocationResult(NamedTuple):
    """The `seq` of sales with insufficient stock, and a callable that allocates all other sales."""

    short: DataFrame
    take_stock: Callable[[], DataFrame]


def _sum_stock_by_sku(stock: DataFrame) -> DataFrame:
    by_sku = stock.groupBy(F.col("product_sku").alias("sku"))
    return by_sku.agg(F.sum("quantity").alias("available"))


def check_demands(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """Check each demand independently against its SKU's total stock, without allocating."""
    checked = join_aggregated(demands, _sum_stock_by_sku(stock), "sku").withColumn(
        "available", or_zero("available")
    )
    # A request's demands originate from a single row, so they fit in one task.
    request_window = Window.partitionBy("seq")
    return checked.withColumns(
        {
            "in_stock": ~is_short(),
            "sale_in_stock": F.bool_and(~is_short()).over(request_window),
        }
    )


def _contested(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """Return demands for SKUs whose total demand exceeds stock. Only these can be rejected."""
    requested = demands.select("sku", F.col("requested").cast("bigint").alias("excess"))
    negated_stock = stock.select("product_sku", -F.col("quantity").cast("bigint"))
    balances = (
        requested.union(negated_stock)
        .groupBy("sku")
        .agg(F.sum("excess").alias("excess"))
    )
    shortages = balances.filter(F.col("excess") > 0)
    contested = join_aggregated(
        demands.select(*DEMAND_COLUMNS), shortages, "sku", how="left_semi"
    )
    return materialize_table(contested)


def _to_movements(allocations: DataFrame) -> DataFrame:
    outcome = (
        F.when(is_short(), "rejected")
        .when(F.col("stock_id").isNull(), "unallocated")
        .otherwise("allocated")
    )
    return allocations.select(
        *DEMAND_COLUMNS, "available", outcome.alias("outcome"), "stock_id"
    )


def allocate(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate each demand individually, in order, adding `available`, `outcome` and `stock_id`.

    `demands` is read several times, so it should be materialized.
    """
    return _to_movements(LaneAllocator(demands, stock, whole_sales=False).serve())


def settle_in_order(
    demands: DataFrame, stock: DataFrame, lapsing: InvalidatedSalesFn | None = None
) -> AllocationResult:
    """Allocate each sale atomically, in order, reusing the allocations that decided its outcome.

    Sales invalidated by `lapsing` consume no stock, even if there is enough for them.
    """
    allocator = LaneAllocator(demands, stock, whole_sales=True, lapsing=lapsing)
    return AllocationResult(
        allocator.short_sales(),
        lambda: _to_movements(allocator.serve().filter(~is_sale_rejected())),
    )


def short_sales(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the `seq` of sales with insufficient stock when allocated atomically, in order."""
    return settle_in_order(demands, stock).short


def find_dropped_sales(demands: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate iteratively, dropping the sales with a rejected item after each round.

    Returns the `seq` and `dropped_in_round` of the dropped sales. Unlike in `short_sales`, a sale
    can be dropped because stock was allocated to another sale that is also dropped.
    """
    dropped = [demands.select("seq", F.lit(0).alias("dropped_in_round")).limit(0)]
    while not (demands := _contested(demands, stock)).isEmpty():
        rejected = allocate(demands, stock).filter(is_short()).select("seq")
        if rejected.isEmpty():
            break
        dropped.append(
            rejected.distinct().withColumn("dropped_in_round", F.lit(len(dropped)))
        )
        demands = join_aggregated(demands, dropped[-1], "seq", how="left_anti")
    return union_all(dropped)


def settle_by_dropping(demands: DataFrame, stock: DataFrame) -> AllocationResult:
    """Allocate stock to all sales except those returned by `find_dropped_sales`."""
    dropped = find_dropped_sales(demands, stock)
    remaining = join_aggregated(demands, dropped, "seq", how="left_anti")
    return AllocationResult(
        dropped, lambda: allocate(materialize_table(remaining), stock)
    )


def units_taken(movements: DataFrame, group_column: str) -> DataFrame:
    """Sum the allocated quantity by `group_column`."""
    allocated = movements.filter(F.col("stock_id").isNotNull())
    return allocated.groupBy(group_column).agg(F.sum("requested").alias("units_taken"))


def get_updated_stock(
    stock: DataFrame, products: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return all stock rows of the allocated SKUs, with updated quantities and values."""
    allocated = units_taken(movements, "stock_id").withColumnRenamed("stock_id", "id")
    remaining = (F.col("quantity") - or_zero("units_taken")).cast("int")
    updated = (
        stock.join(allocated, "id", "left")
        .withColumn("quantity", remaining)
        .drop("units_taken")
    )
    skus = movements.filter(F.col("stock_id").isNotNull()).select(
        F.col("sku").alias("product_sku")
    )
    return revalue_stock(updated, products, skus)
