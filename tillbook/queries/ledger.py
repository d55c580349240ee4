"""Queries that read, parse and profile the ledger, and derive individual tables from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import addresses, ledger, normalize
from tillbook.operators.derived import revalue_stock
from tillbook.operators.joins import first_by, union_all
from tillbook.operators.ordering import number_rows
from tillbook.operators.reports import aggregate_inventory_by
from tillbook.plans.loading import MALFORMED_RECORDS, UNUSABLE_ROWS
from tillbook.queries._inputs import (
    read_raw_ledger,
    stored,
    read_typed_ledger,
    usable_ledger,
)
from tillbook.session import run_concurrently, materialize, materialize_table
from tillbook.sources import csv_ledger
from tillbook.sources.store import read_shop
from tillbook.sources.tables import empty_shop
from tillbook.sources.text_files import read_landing_lines

# (entity, natural key column, ID column), in the order returned by `normalize.resolve_keys`.
_KEY_RESOLUTION_SPECS = (
    ("category", "category_name", "category_id"),
    ("city", "city_name", "city_id"),
    ("supplier", "supplier_email", "supplier_id"),
    ("customer", "customer_email", "customer_id"),
)


def _get_first_rows(
    spark: SparkSession, data_dir: str, keys: list[str], *columns: str
) -> DataFrame:
    """Deduplicate the ledger on `keys`, keeping the earliest row.

    The result also includes the earliest row for each value of any single key column.
    """
    ledger_df = usable_ledger(spark, data_dir).select("seq", *keys, *columns)
    return materialize(first_by(ledger_df, keys, "seq"))


def _get_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    product_cols = ("product_name", "product_category", "unit_price")
    delivery_cols = ("supplier_name", "quantity", "total_line_value")
    return _get_first_rows(
        spark,
        data_dir,
        ["product_sku", "supplier_email"],
        *product_cols,
        *delivery_cols
    )


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_ledger.parse_records(read_landing_lines(spark, data_dir, "ledger"))


def csv_ledger_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records from the ledger CSV files, leaving fields as strings."""
    return csv_ledger.filter_well_formed(_read_csv_records(spark, data_dir))


def csv_ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records with their source location and failure reason."""
    return stored(
        MALFORMED_RECORDS, csv_ledger.malformed(_read_csv_records(spark, data_dir))
    )


def ledger_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the ledger, flagging invalid rows and copying them to quarantine."""
    typed_df = read_typed_ledger(spark, data_dir)
    stored(UNUSABLE_ROWS, ledger.get_invalid_rows(typed_df))
    return typed_df.drop("raw")


def ledger_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine ledger rows with unparseable dates or numbers, keeping their raw values."""
    typed_df = ledger.parse_ledger(read_raw_ledger(spark, data_dir))
    return stored(UNUSABLE_ROWS, ledger.get_invalid_rows(typed_df))


def ledger_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting attribute values in the ledger and count the rows a load would override."""
    return ledger.find_attribute_conflicts(usable_ledger(spark, data_dir))


def ledger_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of ledger customers, sales, products and suppliers."""
    return ledger.estimate_entity_counts(usable_ledger(spark, data_dir))


def address_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer address variants to a canonical spelling, preserving real address changes."""
    return addresses.clean_addresses(read_raw_ledger(spark, data_dir))


def resolve_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up or assign the surrogate key of each ledger category, city, supplier and customer."""
    ledger_df = materialize_table(usable_ledger(spark, data_dir))
    resolved_dfs = normalize.resolve_keys(ledger_df, read_shop(spark, data_dir))
    return union_all(
        entity_df.select(
            F.lit(entity).alias("entity"),
            F.col(key_column).alias("key_value"),
            F.col("seq").alias("first_seq"),
            F.col(id_column).alias("entity_id"),
            "is_new",
        )
        for entity_df, (entity, key_column, id_column) in zip(
            resolved_dfs, _KEY_RESOLUTION_SPECS
        )
    )


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract categories from the ledger, assigning IDs in order of first appearance."""
    resolved_df = normalize.resolve_categories(
        usable_ledger(spark, data_dir), empty_shop(spark)
    )
    return normalize.select_new_rows(resolved_df, "shop_category")


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cities from ledger address suffixes, assigning IDs in order of first appearance."""
    resolved_df = normalize.resolve_cities(
        usable_ledger(spark, data_dir), empty_shop(spark)
    )
    return normalize.select_new_rows(resolved_df, "shop_city")


def load_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger suppliers by email, keeping the first name seen."""
    resolved_df = normalize.resolve_suppliers(
        usable_ledger(spark, data_dir), empty_shop(spark)
    )
    return normalize.select_new_rows(resolved_df, "shop_supplier")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger customers by email, taking attributes from the earliest row."""
    keys = ["customer_email", "customer_address"]
    shop = empty_shop(spark)
    deduped_df = _get_first_rows(
        spark, data_dir, keys, "customer_name", "customer_phone"
    )
    customers_df, cities_df = run_concurrently(
        spark,
        lambda: normalize.resolve_customers(deduped_df, shop),
        lambda: normalize.resolve_cities(deduped_df, shop),
    )
    return normalize.build_new_customers(customers_df, cities_df)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger products by SKU, taking attributes from the earliest row."""
    keys = ["product_sku", "product_category"]
    deduped_df = _get_first_rows(spark, data_dir, keys, "product_name", "unit_price")
    shop = empty_shop(spark)
    return normalize.build_new_products(
        deduped_df, shop, normalize.resolve_categories(deduped_df, shop)
    )


def load_product_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one stock row per SKU and supplier in the ledger, valued at the product's price."""
    deliveries_df = _get_first_deliveries(spark, data_dir)
    shop = empty_shop(spark)
    stock_df = normalize.build_new_stock_rows(
        deliveries_df, shop, normalize.resolve_suppliers(deliveries_df, shop)
    )
    return revalue_stock(stock_df, normalize.deduplicate_products(deliveries_df))


def load_sale_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sale header per ledger transaction, with the total of its lines."""
    valid_df = ledger.get_valid_rows(read_typed_ledger(spark, data_dir))
    shop = empty_shop(spark)
    return normalize.build_sale_headers(
        valid_df, shop, normalize.resolve_customers(valid_df, shop)
    )


def load_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sale line per valid ledger row, preserving duplicates and source subtotals."""
    return normalize.new_lines(usable_ledger(spark, data_dir), empty_shop(spark))


def ledger_supplier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by inventory value directly from the ledger, without loading shop tables."""
    deliveries_df = _get_first_deliveries(spark, data_dir)
    stock_df = revalue_stock(
        deliveries_df, normalize.deduplicate_products(deliveries_df)
    )
    suppliers_df = deliveries_df.select("supplier_email", "supplier_name", "seq")
    inventory_df = aggregate_inventory_by(
        first_by(suppliers_df, ["supplier_email"], "seq"), stock_df, "supplier_email"
    )
    return number_rows(
        inventory_df, [F.desc("total_inventory_value"), "seq"], "rank_no"
    ).drop("seq")
