"""SQL interface to the shop: catalog tables, four report views and two table-valued functions."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from tillbook.schemas import SHOP_TABLES, columns_of
from tillbook.session import run_concurrently
from tillbook.shop import Shop
from tillbook.sources.folders import Folder

# `{tables}` and `{views}` are placeholders for the table and view name prefixes.
REPORT_VIEWS = {
    "suppliers_inventory_summary_view": """
        SELECT supplier_id, supplier_name, supplier_email,
               coalesce(skus, 0) AS total_items_supplied,
               coalesce(units, 0) AS total_quantity,
               CAST(coalesce(worth, 0) AS DECIMAL(38, 3)) AS total_inventory_value
        FROM {tables}shop_supplier
        LEFT JOIN (
            SELECT supplier_id, count(DISTINCT product_sku) AS skus, sum(quantity) AS units,
                   sum(total_line_value) AS worth
            FROM {tables}shop_product_supplier GROUP BY supplier_id
        ) USING (supplier_id)""",
    "products_revenue_by_category_view": """
        SELECT product_sku, product_name, category_name,
               coalesce(lines, 0) AS times_sold,
               coalesce(units, 0) AS total_quantity_sold,
               CAST(coalesce(revenue, 0) AS DECIMAL(38, 3)) AS total_revenue
        FROM {tables}shop_product
        LEFT JOIN {tables}shop_category ON product_category = category_id
        LEFT JOIN (
            SELECT product_sku, count(sale) AS lines, sum(amount) AS units,
                   sum(sub_total) AS revenue
            FROM {tables}shop_sale_product GROUP BY product_sku
        ) USING (product_sku)""",
    "customer_transaction_lines_view": """
        SELECT line_id, customer_id, customer_email, customer_name, transaction_id, datesale,
               product_sku, product_name, amount AS quantity, unit_price, sub_total AS line_total
        FROM {tables}shop_sale
        JOIN {tables}shop_customer ON customer = customer_id
        JOIN {tables}shop_sale_product ON sale = transaction_id
        LEFT JOIN {tables}shop_product USING (product_sku)""",
    "customer_totals_view": """
        SELECT customer_id, customer_email, customer_name,
               coalesce(sales, 0) AS total_transactions,
               coalesce(units, 0) AS total_items_purchased,
               CAST(coalesce(spent, 0) AS DECIMAL(38, 3)) AS total_spent
        FROM {tables}shop_customer
        LEFT JOIN (
            SELECT customer, count(*) AS sales, sum(units) AS units, sum(total) AS spent
            FROM {tables}shop_sale
            LEFT JOIN (
                SELECT sale, sum(amount) AS units FROM {tables}shop_sale_product GROUP BY sale
            ) ON sale = transaction_id
            GROUP BY customer
        ) ON customer = customer_id""",
}

REPORT_FUNCTIONS = {
    "sp_get_suppliers_inventory_summary()": """
        SELECT * FROM {views}suppliers_inventory_summary_view
        ORDER BY total_inventory_value DESC, supplier_id""",
    "sp_get_products_revenue_by_category(wanted_category STRING)": """
        SELECT * FROM {views}products_revenue_by_category_view
        WHERE category_name = wanted_category
        ORDER BY total_revenue DESC, product_sku""",
}

_SESSION_PREFIX = "tillbook_"


def _define_reports(
    spark: SparkSession, temp_keyword: str, tables: str, views: str
) -> None:
    """Create the report views, then the functions that depend on them."""
    for name, query in REPORT_VIEWS.items():
        view_sql = query.format(tables=tables)
        spark.sql(f"CREATE OR REPLACE {temp_keyword} VIEW {views}{name} AS {view_sql}")
    for signature, query in REPORT_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE {temp_keyword} FUNCTION {views}{signature} "
            f"RETURNS TABLE RETURN {query.format(views=views)}"
        )


def register_reports(spark: SparkSession, shop: Shop) -> None:
    """Create or replace session-scoped report views and functions over `shop`."""
    for name in SHOP_TABLES.keys() - {"shop_city"}:
        shop[name].createOrReplaceTempView(_SESSION_PREFIX + name)
    _define_reports(spark, "TEMPORARY", tables=_SESSION_PREFIX, views="")


class Warehouse:
    """A catalog database with the eight tables, stored as Parquet under `location`.

    Spark only resolves table-valued functions in the current database, so `USE` this one first.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not database.isidentifier():
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self._location = location

    def _folder(self, name: str) -> str:
        """Create a directory under the warehouse location and return its path as a SQL literal."""
        path = f"{self._location}/{name}"
        Folder(self.spark, path).create()
        return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def shop(self) -> Shop:
        return Shop(lambda name: self.spark.table(f"{self.database}.{name}"))

    def set_up(self) -> None:
        """Create the database and tables if missing and define the reports, preserving all data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {self._folder(self.database)}"
        )
        for name, schema in SHOP_TABLES.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({schema.toDDL()}) "
                "USING parquet"
            )
        _define_reports(
            self.spark, "", tables=f"{self.database}.", views=f"{self.database}."
        )

    def append(self, shop: Shop) -> None:
        writers = {
            name: shop[name].select(columns_of(name)).write for name in SHOP_TABLES
        }
        inserts = [
            partial(w.insertInto, f"{self.database}.{name}")
            for name, w in writers.items()
        ]
        run_concurrently(self.spark, *inserts)

    def clear(self) -> None:
        """Empty all tables by pointing them at new locations. Old files are kept for recovery."""
        for name in SHOP_TABLES:
            new_location = self._folder(f"{name}-{uuid.uuid4().hex}")
            self.spark.sql(
                f"ALTER TABLE {self.database}.{name} SET LOCATION {new_location}"
            )
