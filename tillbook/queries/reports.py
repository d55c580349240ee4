"""Business reports and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import reports
from tillbook.operators.joins import union_all
from tillbook.plans import stored_reports
from tillbook.queries._inputs import create_seeded_store
from tillbook.sources.catalog import register_reports
from tillbook.sources.store import Snapshot, read_shop
from tillbook.sources.tables import read_table

# Maps each parameterless SQL report to the monetary column to sum.
_REPORT_MEASURES = {
    "suppliers_inventory_summary_view": "total_inventory_value",
    "products_revenue_by_category_view": "total_revenue",
    "customer_transaction_lines_view": "line_total",
    "customer_totals_view": "total_spent",
    "sp_get_suppliers_inventory_summary()": "total_inventory_value",
}

# Maps each stored report to its table and its key, sale count, units and revenue columns.
_STORED_REPORTS = {
    "product": (
        stored_reports.PRODUCT_REPORT,
        "product_sku",
        "times_sold",
        "total_quantity_sold",
        "total_revenue",
    ),
    "customer": (
        stored_reports.CUSTOMER_REPORT,
        "customer_id",
        "total_transactions",
        "total_items_purchased",
        "total_spent",
    ),
}

# Call the table function once per category name. Spark decorrelates the lateral subquery into
# one aggregate and one join.
_CATEGORY_METRICS_SQL = """
    SELECT 'sp_get_products_revenue_by_category' AS object_name, argument, row_count, money_sum
    FROM (
        SELECT DISTINCT category_name AS argument FROM {categories} WHERE category_name IS NOT NULL
    )
    LEFT JOIN LATERAL (
        SELECT count(*) AS row_count, coalesce(sum(total_revenue), 0) AS money_sum
        FROM sp_get_products_revenue_by_category(argument)
    )"""


def suppliers_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by inventory value."""
    return reports.suppliers_ranked(read_shop(spark, data_dir))


def top_products_by_category(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Rank products by revenue within each category, optionally filtered to one category."""
    return reports.top_products(read_shop(spark, data_dir), category)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sale count, units and spend per customer, ranked by spend."""
    return reports.customer_totals(read_shop(spark, data_dir))


def customer_totals_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy spend report, which counts a sale once per line, and its overstatement."""
    return reports.customer_totals(read_shop(spark, data_dir), once_per_line=True)


def customer_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sale lines with customer, sale and product details, newest first per customer."""
    return reports.customer_transaction_lines(read_shop(spark, data_dir))


def customer_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase and matching product-supplier row."""
    return reports.customer_history_rows(read_shop(spark, data_dir))


def sales_with_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sales with their customer and line count, newest first."""
    return reports.sales_with_item_count(read_shop(spark, data_dir))


def sales_display_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales formatted for display."""
    return reports.sales_for_display(read_shop(spark, data_dir))


def products_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all products with their category name."""
    return reports.products_with_category(read_shop(spark, data_dir))


def customers_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all customers with their city name."""
    return reports.customers_with_city(read_shop(spark, data_dir))


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's stock across its suppliers."""
    return reports.stock_on_hand(read_shop(spark, data_dir))


def dashboard_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product, customer and sale counts, plus total revenue."""
    return reports.dashboard_stats(read_shop(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across sale totals, customer reports and product reports."""
    return reports.revenue_reconciliation(read_shop(spark, data_dir))


def sql_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views and table functions, and return their row counts and total amounts."""
    shop = read_shop(spark, data_dir)
    register_reports(spark, shop)
    metric_queries = [
        f"SELECT '{name.removesuffix('()')}', '', count(*), coalesce(sum({measure}), 0) FROM {name}"
        for name, measure in _REPORT_MEASURES.items()
    ]
    return spark.sql(
        " UNION ALL ".join([_CATEGORY_METRICS_SQL, *metric_queries]),
        categories=shop.category,
    )


def _read_report_metrics(snapshot: Snapshot) -> DataFrame:
    return union_all(
        snapshot.read(table)
        .select(F.lit(report), F.col(key).cast("string"), *metric_cols, "rank_no")
        .toDF("report", "row_key", "sale_count", "units", "revenue", "rank_no")
        for report, (table, key, *metric_cols) in _STORED_REPORTS.items()
    )


def refresh_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product and customer reports, and compare before and after line changes."""
    store = create_seeded_store(spark, data_dir)
    changes_df = read_table(spark, data_dir, "line_changes")
    before_df = _read_report_metrics(
        stored_reports.stage_reports(store.begin()).publish()
    )
    after_df = _read_report_metrics(
        stored_reports.stage_refresh(store.begin(), changes_df).publish()
    )
    old_metrics_df = before_df.selectExpr(
        "report", "row_key", "revenue AS old_revenue", "rank_no AS old_rank_no"
    )
    return after_df.join(old_metrics_df, ["report", "row_key"])
