"""Listings and business reports over the shop tables.

Facts are aggregated by key before they are joined to dimension tables, so most joins are
one-to-one and a skewed key (a best seller or a very active customer) reduces to one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import newest_first
from tillbook.functions.display import display_date, display_money, display_text
from tillbook.functions.numbers import money_or_zero, or_zero, sum_money
from tillbook.operators.joins import (
    join_aggregated,
    join_lookup,
    union_all,
    left_join_children,
)
from tillbook.operators.ordering import number_rows, number_rows_within_groups
from tillbook.schemas import SHOP_TABLES, money_column
from tillbook.session import materialize
from tillbook.shop import Shop

_CUSTOMER_COLUMNS = ("customer_id", "customer_email", "customer_name")


def products_with_category(shop: Shop) -> DataFrame:
    joined = join_lookup(shop.product, shop.category, "product_category", "category_id")
    return joined.drop("category_id")


def customers_with_city(shop: Shop) -> DataFrame:
    return join_lookup(shop.customer, shop.city, "city", "city_id").drop("city_id")


def sales_with_customer(shop: Shop) -> DataFrame:
    """Return sales that have a matching customer, with the customer's id, email and name."""
    customers = shop.customer.select(*_CUSTOMER_COLUMNS)
    return join_lookup(shop.sale, customers, "customer", "customer_id", "inner").drop(
        "customer"
    )


def with_current_product(lines: DataFrame, shop: Shop) -> DataFrame:
    """Add the current `product_name` and `unit_price`. Subtotals keep their historical values."""
    return join_lookup(lines, shop.product.drop("product_category"), "product_sku")


def aggregate_inventory_by(
    dimension: DataFrame, stock: DataFrame, key: str
) -> DataFrame:
    """Add the distinct SKU count, units and stored stock value per `key` to `dimension`."""
    stock_totals = stock.groupBy(key).agg(
        F.count_distinct("product_sku").alias("skus"),
        F.sum("quantity").alias("units"),
        F.sum("total_line_value").alias("value"),
    )
    return dimension.join(stock_totals, key, "left").select(
        *dimension.columns,
        or_zero("skus").alias("total_items_supplied"),
        or_zero("units").alias("total_quantity"),
        money_or_zero("value").alias("total_inventory_value"),
    )


def suppliers_ranked(shop: Shop) -> DataFrame:
    inventory = aggregate_inventory_by(shop.supplier, shop.stock, "supplier_id")
    return number_rows(
        inventory, [F.desc("total_inventory_value"), "supplier_id"], "rank_no"
    )


def top_products(shop: Shop, category: str | None = None) -> DataFrame:
    """Return line count, units and revenue per product, ranked by revenue per category name.

    If `category` is given, only products with exactly that category name are included.
    """
    products = products_with_category(shop)
    if category is not None:
        products = products.filter(F.col("category_name") == category)
    sales_by_sku = shop.line.groupBy("product_sku").agg(
        F.count("sale").alias("lines"),
        F.sum("amount").alias("units"),
        F.sum("sub_total").alias("revenue"),
    )
    revenue = products.join(sales_by_sku, "product_sku", "left").select(
        "product_sku",
        "product_name",
        "category_name",
        or_zero("lines").alias("times_sold"),
        or_zero("units").alias("total_quantity_sold"),
        money_or_zero("revenue").alias("total_revenue"),
    )
    return _rank_products(revenue)


def _rank_products(revenue: DataFrame) -> DataFrame:
    order_by = [-F.col("total_revenue"), "product_sku"]
    return number_rows_within_groups(
        materialize(revenue), "category_name", order_by, "rank_no"
    )


def _shifted(
    report: DataFrame, changes: DataFrame, key: str, **metrics: Column
) -> DataFrame:
    """Add `changes`, weighted by their `sign`, to the report's metrics and drop `rank_no`."""
    sign = F.col("sign").cast("bigint")
    dtypes = dict(report.dtypes)
    deltas = changes.groupBy(key).agg(
        F.struct(
            *[F.sum(value * sign).alias(name) for name, value in metrics.items()]
        ).alias("by")
    )
    updates = {
        name: (F.col(name) + or_zero(f"by.{name}")).cast(dtypes[name])
        for name in metrics
    }
    updated_report = report.join(deltas, key, "left").withColumns(updates)
    return updated_report.select(report.drop("rank_no").columns)


def apply_product_deltas(report: DataFrame, lines: DataFrame) -> DataFrame:
    """Incrementally update `top_products` with added (`sign` 1) and removed (`sign` -1) lines."""
    metrics = {
        "times_sold": F.col("sale").isNotNull().cast("int"),
        "total_quantity_sold": F.col("amount"),
        "total_revenue": F.col("sub_total"),
    }
    return _rank_products(_shifted(report, lines, "product_sku", **metrics))


def stock_on_hand(shop: Shop) -> DataFrame:
    stock_totals = shop.stock.groupBy("product_sku").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("rows")
    )
    return shop.product.join(stock_totals, "product_sku", "left").select(
        "product_sku",
        "product_name",
        or_zero("units").alias("stock"),
        or_zero("rows").alias("stock_rows"),
    )


def customer_activity(shop: Shop) -> DataFrame:
    """Return sale count, units and spend per customer, counting each sale's stored total once.

    `overstated_by` is the amount by which spend is inflated if totals are counted once per line.
    """
    per_sale = shop.line.groupBy(F.col("sale").alias("transaction_id")).agg(
        F.sum("amount").alias("units"), (F.count("*") - 1).alias("extra_lines")
    )
    per_customer = (
        shop.sale.join(per_sale, "transaction_id", "left")
        .groupBy(F.col("customer").alias("customer_id"))
        .agg(
            F.count("*").alias("sales"),
            F.sum("units").alias("units"),
            F.sum("total").alias("spent"),
            F.sum(F.col("total") * F.col("extra_lines")).alias("repeated"),
        )
    )
    return shop.customer.join(per_customer, "customer_id", "left").select(
        *_CUSTOMER_COLUMNS,
        or_zero("sales").alias("total_transactions"),
        or_zero("units").alias("total_items_purchased"),
        money_or_zero("spent").alias("total_spent"),
        money_or_zero("repeated").alias("overstated_by"),
    )


def customer_totals(shop: Shop, once_per_line: bool = False) -> DataFrame:
    """Rank customers by spend.

    `once_per_line` reproduces the legacy report, which counts a sale's total once per line.
    """
    totals = customer_activity(shop)
    if once_per_line:
        inflated_spend = money_or_zero(F.col("total_spent") + F.col("overstated_by"))
        totals = totals.withColumn("total_spent", inflated_spend)
    else:
        totals = totals.drop("overstated_by")
    return _rank_customers(totals)


def _rank_customers(totals: DataFrame) -> DataFrame:
    return number_rows(totals, [F.desc("total_spent"), "customer_id"], "rank_no")


def apply_customer_deltas(
    report: DataFrame, lines: DataFrame, sales: DataFrame
) -> DataFrame:
    """Incrementally update `customer_totals` from lines and sales with `sign` and `customer`."""
    lines, sales = (
        df.withColumnRenamed("customer", "customer_id") for df in (lines, sales)
    )
    updated = _shifted(
        report, lines, "customer_id", total_items_purchased=F.col("amount")
    )
    return _rank_customers(
        _shifted(updated, sales, "customer_id", total_spent=F.col("total"))
    )


def customer_transaction_lines(shop: Shop) -> DataFrame:
    """Return the sale lines of known customers, numbered per customer, newest sale first."""
    sales = sales_with_customer(shop)
    lines = materialize(
        join_lookup(shop.line, sales, "sale", "transaction_id", "inner")
    )
    order_by = [newest_first("datesale"), "transaction_id", "line_id"]
    return with_current_product(
        number_rows_within_groups(lines, "customer_id", order_by, "item_no"), shop
    ).select(
        "line_id",
        *_CUSTOMER_COLUMNS,
        "transaction_id",
        "datesale",
        "product_sku",
        "product_name",
        F.col("amount").alias("quantity"),
        "unit_price",
        F.col("sub_total").alias("line_total"),
        "item_no",
    )


def customer_history_rows(shop: Shop) -> DataFrame:
    """Denormalize customers with their sales, lines, products, stock rows and suppliers.

    A line is repeated for each stock row of its product. This fan-out join runs last, so the
    expanded rows are never shuffled.
    """
    stock_suppliers = join_lookup(
        shop.stock.select("product_sku", "supplier_id"), shop.supplier, "supplier_id"
    )
    product_suppliers = left_join_children(shop.product, stock_suppliers, "product_sku")
    sales = shop.sale.withColumnRenamed("customer", "customer_id")
    lines = shop.line.withColumnsRenamed(
        {"sale": "transaction_id", "product_sku": "line_sku"}
    )
    customer_sales = left_join_children(
        shop.customer.select(*_CUSTOMER_COLUMNS), sales, "customer_id"
    )
    purchases = left_join_children(customer_sales, lines, "transaction_id")
    return join_aggregated(
        purchases, product_suppliers, "line_sku", "product_sku"
    ).select(
        *_CUSTOMER_COLUMNS,
        "transaction_id",
        F.col("datesale").alias("sale_date"),
        "product_sku",
        "product_name",
        "product_category",
        F.col("amount").alias("quantity"),
        "unit_price",
        F.col("sub_total").alias("total_line_value"),
        "supplier_name",
        "supplier_email",
    )


def sales_with_item_count(shop: Shop) -> DataFrame:
    item_counts = shop.line.groupBy(F.col("sale").alias("transaction_id")).agg(
        F.count("product_sku").alias("items")
    )
    joined = sales_with_customer(shop).join(item_counts, "transaction_id", "left")
    report = joined.select(
        "transaction_id",
        "customer_email",
        "customer_name",
        "datesale",
        "total",
        or_zero("items").alias("items_count"),
    )
    return number_rows(
        report, [F.desc_nulls_first("datesale"), "transaction_id"], "rank_no"
    )


def sales_for_display(shop: Shop) -> DataFrame:
    return sales_with_customer(shop).select(
        "transaction_id",
        display_text(F.col("customer_email")).alias("customer_text"),
        display_date(F.col("datesale")).alias("date_text"),
        display_money(F.col("total")).alias("total_text"),
    )


def dashboard_stats(shop: Shop) -> DataFrame:
    """Return a single row with the product, customer and sale counts and the total revenue."""
    null_total = F.lit(None).alias("total")
    combined = union_all(
        [
            shop.product.select(F.lit("products").alias("kind"), null_total),
            shop.customer.select(F.lit("customers").alias("kind"), null_total),
            sales_with_customer(shop).select(F.lit("sales").alias("kind"), "total"),
        ]
    )
    return combined.agg(
        *[
            F.count_if(F.col("kind") == kind).alias(f"total_{kind}")
            for kind in ("products", "customers", "sales")
        ],
        sum_money("total").alias("total_revenue"),
    )


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """Compare monthly revenue across sale headers, customer reports, lines and product reports."""
    skus = shop.product.select(F.col("product_sku").alias("known_sku"))
    per_sale = (
        join_lookup(shop.line, skus, "product_sku", "known_sku")
        .groupBy("sale")
        .agg(
            F.sum("sub_total").alias("of_lines"),
            F.sum(F.when(F.col("known_sku").isNotNull(), F.col("sub_total"))).alias(
                "of_products"
            ),
        )
    )
    sales = join_lookup(
        shop.sale, shop.customer.select("customer_id"), "customer", "customer_id"
    )
    has_header = F.col("transaction_id").isNotNull()
    period = (
        F.when(~has_header, "no_sale")
        .when(F.col("datesale").isNull(), "undated")
        .otherwise(
            F.format_string("%04d-%02d", F.year("datesale"), F.month("datesale"))
        )
    )
    is_stale = has_header & ~F.col("total").eqNullSafe(or_zero("of_lines"))
    known_customer_total = F.when(F.col("customer_id").isNotNull(), F.col("total"))
    return (
        sales.join(per_sale, F.col("transaction_id") == F.col("sale"), "full")
        .groupBy(period.alias("period"))
        .agg(
            F.count("transaction_id").alias("sale_count"),
            F.count_if(is_stale).alias("stale_sales"),
            sum_money("total").alias("header_revenue"),
            sum_money(known_customer_total).alias("customer_revenue"),
            sum_money("of_lines").alias("line_revenue"),
            sum_money("of_products").alias("product_revenue"),
        )
    )


def table_control_totals(shop: Shop) -> DataFrame:
    """Return control totals to validate a load: columns, `row_count` and `money_sum` per table."""
    return union_all(
        shop[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(shop[name].columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            sum_money(money_column(name) or F.lit(0)).alias("money_sum"),
        )
        for name in SHOP_TABLES
    )
