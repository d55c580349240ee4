"""Derived values: sale lines after changes, sale totals and inventory value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import line_value, money_or_zero, or_zero, sum_money
from tillbook.operators.joins import join_aggregated, last_by, union_all
from tillbook.schemas import WIDE_MONEY


def get_latest_line_changes(changes: DataFrame) -> DataFrame:
    """Return each line's latest change by `seq`. `new_row` is null if the line was deleted."""
    new_row = F.when(F.col("op") != "delete", F.col("new_row"))
    return last_by(
        changes.select("line_id", "seq", new_row.alias("new_row")), ["line_id"], "seq"
    )


def get_upserted_lines(latest_changes: DataFrame) -> DataFrame:
    """Return the inserted or updated sale lines, with the change's `seq` as `last_seq`."""
    upserts = latest_changes.filter(F.col("new_row").isNotNull())
    return upserts.select("line_id", "new_row.*", F.col("seq").alias("last_seq"))


def apply_line_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest changes into the sale lines; `last_seq` is null for unchanged lines."""
    unchanged = lines.join(latest_changes, "line_id", "left_anti")
    return unchanged.unionByName(
        get_upserted_lines(latest_changes), allowMissingColumns=True
    )


def get_affected_sales(changes: DataFrame) -> DataFrame:
    """Return the sale ids referenced by any change; a moved line affects its old and new sale."""
    sale_id = F.explode(F.array_compact(F.array("old_row.sale", "new_row.sale")))
    return changes.select(sale_id.alias("transaction_id")).distinct()


def with_line_sums(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each sale's `line_count` and `line_sum`, both 0 if it has no lines."""
    line_sums = lines.groupBy(F.col("sale").alias("transaction_id")).agg(
        F.count("*").alias("line_count"), F.sum("sub_total").alias("line_sum")
    )
    return sales.join(line_sums, "transaction_id", "left").withColumns(
        {"line_count": or_zero("line_count"), "line_sum": money_or_zero("line_sum")}
    )


def build_line_deltas(lines: DataFrame, sign: int = 1) -> DataFrame:
    """Build each line's delta to its sale's count and sum. A `sign` of -1 subtracts the line."""
    return lines.filter(F.col("sale").isNotNull()).select(
        F.col("sale").alias("transaction_id"),
        F.lit(sign).alias("line_count"),
        money_or_zero(F.col("sub_total") * sign).alias("line_sum"),
        F.lit(False).alias("is_touched"),
    )


def build_zero_deltas(sales: DataFrame) -> DataFrame:
    """Build zero-valued deltas that flag the given sales as affected (`is_touched`)."""
    zeros = {"line_count": F.lit(0), "line_sum": F.lit(0).cast(WIDE_MONEY)}
    return sales.select("transaction_id").withColumns(
        zeros | {"is_touched": F.lit(True)}
    )


def sum_deltas_by_sale(*deltas: DataFrame) -> DataFrame:
    """Aggregate deltas into one row per sale with `line_count`, `line_sum` and `is_touched`."""
    by_sale = union_all(deltas).groupBy("transaction_id")
    return by_sale.agg(
        F.sum("line_count").alias("line_count"),
        sum_money("line_sum").alias("line_sum"),
        F.bool_or("is_touched").alias("is_touched"),
    )


def update_sale_totals(sales: DataFrame, line_sums: DataFrame) -> DataFrame:
    """Return the sales that have a row in `line_sums`, with `total` set to its `line_sum`."""
    joined = sales.join(line_sums, "transaction_id")
    return joined.withColumn("total", F.col("line_sum")).select(sales.columns)


def revalue_stock(
    stock: DataFrame, products: DataFrame, skus: DataFrame | None = None
) -> DataFrame:
    """Revalue stock rows at their product's current price; rows with unknown SKUs keep their value.

    If `skus` (a DataFrame with a `product_sku` column) is given, return only rows for those SKUs.
    """
    if skus is not None:
        stock = join_aggregated(
            stock, skus.select("product_sku").distinct(), "product_sku", how="left_semi"
        )
    prices = products.select("product_sku", or_zero("unit_price").alias("price"))
    value = F.when(
        F.col("price").isNull(), F.col("total_line_value").cast(WIDE_MONEY)
    ).otherwise(line_value(F.col("quantity"), F.col("price")))
    return (
        join_aggregated(stock, prices, "product_sku")
        .withColumn("total_line_value", value)
        .drop("price")
    )
