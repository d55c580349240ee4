"""Normalize valid ledger rows into the eight shop tables.

Keys must match exactly, attributes come from a key's first row, and the descriptive attributes of
stored rows are never overwritten. A full load is simply a merge into an empty shop.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_money
from tillbook.functions.text import city_of
from tillbook.operators.derived import revalue_stock
from tillbook.operators.joins import first_by, join_lookup, union_all
from tillbook.operators.ordering import assign_ids, number_rows
from tillbook.schemas import columns_of
from tillbook.session import run_concurrently, materialize
from tillbook.shop import (
    CATEGORIES,
    CITIES,
    CUSTOMERS,
    LINES,
    PRODUCTS,
    SALES,
    STOCK,
    SUPPLIERS,
    Shop,
)

_MAX_ID = 2**63 - 1


def get_or_create(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    id_column: str,
    max_stored_id: int | None,
) -> DataFrame:
    """Resolve natural keys to surrogate ids. Return each key's first row with its id and `is_new`.

    An existing key resolves to its lowest stored id. New keys are numbered in order of first
    appearance, starting after `max_stored_id`, which is None only if nothing is stored.
    """
    new_rows = first_by(incoming, [key], "seq")
    existing_dfs = []
    if max_stored_id is not None:
        stored_ids = stored.groupBy(key).agg(F.min(id_column).alias(id_column))
        joined = materialize(new_rows.join(stored_ids, key, "left"))
        is_new = F.col(id_column).isNull()
        new_rows = joined.filter(is_new)
        existing_dfs = [joined.filter(~is_new).withColumn("is_new", is_new)]
    new_ids = {
        id_column: F.col(id_column) + (max_stored_id or 0),
        "is_new": F.lit(True),
    }
    return union_all(
        [*existing_dfs, number_rows(new_rows, ["seq"], id_column).withColumns(new_ids)]
    )


def resolve_categories(ledger: DataFrame, shop: Shop) -> DataFrame:
    incoming = ledger.select("seq", F.col("product_category").alias("category_name"))
    max_stored_id = shop.id_ceiling(CATEGORIES)
    return get_or_create(
        incoming, shop.category, "category_name", "category_id", max_stored_id
    )


def resolve_cities(ledger: DataFrame, shop: Shop) -> DataFrame:
    incoming = ledger.select(
        "seq", city_of(F.col("customer_address")).alias("city_name")
    )
    return get_or_create(
        incoming, shop.city, "city_name", "city_id", shop.id_ceiling(CITIES)
    )


def resolve_suppliers(ledger: DataFrame, shop: Shop) -> DataFrame:
    incoming = ledger.select("seq", "supplier_email", "supplier_name")
    stored = shop.suppliers_near(ledger.select("supplier_email"))
    max_stored_id = shop.id_ceiling(SUPPLIERS)
    return get_or_create(
        incoming, stored, "supplier_email", "supplier_id", max_stored_id
    )


def resolve_customers(ledger: DataFrame, shop: Shop) -> DataFrame:
    incoming = ledger.select(
        "seq", "customer_email", "customer_name", "customer_phone", "customer_address"
    )
    stored = shop.customers_near(
        ledger.select(F.lower("customer_email").alias("email_key"))
    )
    max_stored_id = shop.id_ceiling(CUSTOMERS)
    return get_or_create(
        incoming, stored, "customer_email", "customer_id", max_stored_id
    )


def resolve_keys(ledger: DataFrame, shop: Shop) -> list[DataFrame]:
    """Resolve categories, cities, suppliers and customers concurrently."""
    resolvers = (
        resolve_categories,
        resolve_cities,
        resolve_suppliers,
        resolve_customers,
    )
    return run_concurrently(
        ledger.sparkSession,
        *[partial(resolver, ledger, shop) for resolver in resolvers]
    )


def select_new_rows(resolved: DataFrame, table: str) -> DataFrame:
    return resolved.filter("is_new").select(*columns_of(table))


def build_new_customers(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the new rows among resolved customers, each with the city id of its first address."""
    with_city_name = customers.withColumn(
        "city_name", city_of(F.col("customer_address"))
    )
    city_ids = cities.select("city_name", F.col("city_id").alias("city"))
    return select_new_rows(
        join_lookup(with_city_name, city_ids, "city_name"), "shop_customer"
    )


def deduplicate_products(ledger: DataFrame) -> DataFrame:
    """Return each SKU with the name, category name and price from its first row."""
    incoming = ledger.select(
        "seq",
        "product_sku",
        "product_name",
        F.col("product_category").alias("category_name"),
        "unit_price",
    )
    return first_by(incoming, ["product_sku"], "seq")


def build_new_products(
    ledger: DataFrame, shop: Shop, categories: DataFrame
) -> DataFrame:
    stored = shop.near(PRODUCTS, ledger.select("product_sku"))
    new_products = deduplicate_products(ledger).join(stored, "product_sku", "left_anti")
    category_ids = categories.select(
        "category_name", F.col("category_id").alias("product_category")
    )
    return join_lookup(new_products, category_ids, "category_name").select(
        *columns_of("shop_product")
    )


def deduplicate_deliveries(ledger: DataFrame) -> DataFrame:
    """Keep the first row for each SKU and supplier email. Quantities are not summed."""
    dedup_keys = ["product_sku", "supplier_email"]
    return first_by(
        ledger.select("seq", *dedup_keys, "quantity", "total_line_value"),
        dedup_keys,
        "seq",
    )


def build_new_stock_rows(
    ledger: DataFrame, shop: Shop, suppliers: DataFrame
) -> DataFrame:
    """Build a stock row, not yet revalued, for each SKU and supplier pair that has none."""
    supplier_ids = suppliers.select("supplier_email", "supplier_id")
    join_keys = ["product_sku", "supplier_id"]
    new_stock = join_lookup(
        deduplicate_deliveries(ledger), supplier_ids, "supplier_email"
    ).join(
        shop.near(STOCK, ledger.select("product_sku")).select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    numbered = assign_ids(new_stock, ["seq"], "id", partial(shop.id_ceiling, STOCK))
    return numbered.select(*columns_of("shop_product_supplier"))


def new_lines(ledger: DataFrame, shop: Shop) -> DataFrame:
    """Build one sale line per ledger row. Its id is `seq`, offset past the stored ids if needed.

    The offset needs no shuffle. Lines are renumbered only if the offset ids would overflow.
    """
    lines = ledger.select(
        F.col("seq").alias("line_id"),
        F.col("transaction_id").alias("sale"),
        "product_sku",
        F.col("quantity").alias("amount"),
        F.col("total_line_value").alias("sub_total"),
    )
    max_stored_id = shop.id_ceiling(LINES)
    if max_stored_id is None:
        return lines
    min_seq, max_seq = ledger.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None or min_seq > max_stored_id:
        return lines
    if max(max_stored_id, 0) + 1 + max_seq - min_seq <= _MAX_ID:
        return lines.withColumn(
            "line_id", F.col("line_id") - min_seq + (max_stored_id + 1)
        )
    lines_with_seq = lines.withColumnRenamed("line_id", "seq")
    return assign_ids(lines_with_seq, ["seq"], "line_id", lambda: max_stored_id).select(
        *lines.columns
    )


def build_sale_headers(
    ledger: DataFrame, shop: Shop, customers: DataFrame
) -> DataFrame:
    """Build a header for every sale in the ledger, totalling its stored and new lines.

    A stored sale keeps its date and customer.
    """
    header_fields = F.struct("sale_date", "customer_email").alias("opening")
    new_amounts = ledger.select(
        "transaction_id",
        "seq",
        header_fields,
        F.col("total_line_value").alias("sub_total"),
    )
    transaction_ids = ledger.select("transaction_id")
    stored_lines = shop.rows_with(LINES, transaction_ids.toDF("sale"))
    stored_amounts = stored_lines.select(
        F.col("sale").alias("transaction_id"), "sub_total"
    )
    totals = (
        new_amounts.unionByName(stored_amounts, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            F.min_by("opening", "seq").alias("opening"),
            sum_money("sub_total").alias("total"),
        )
    )
    stored_headers = shop.near(SALES, transaction_ids).select(
        "transaction_id", F.struct("datesale", "customer").alias("stored")
    )
    sales = join_lookup(
        totals.join(stored_headers, "transaction_id", "left").select("*", "opening.*"),
        customers.select("customer_email", "customer_id"),
        "customer_email",
    )
    new_header = F.struct(
        F.col("sale_date").alias("datesale"), F.col("customer_id").alias("customer")
    )
    headers = sales.withColumn("header", F.coalesce("stored", new_header))
    return headers.select("transaction_id", "header.*", "total")


def normalize_ledger(ledger: DataFrame, shop: Shop) -> dict[str, DataFrame]:
    """Return the rows to upsert into each shop table when loading the ledger.

    Only sale totals and stock values can be updated. `ledger` is read many times, so it should
    be materialized.
    """
    categories, cities, suppliers, customers = resolve_keys(ledger, shop)
    new_products, new_stock, new_customers = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(build_new_products(ledger, shop, categories)),
        lambda: build_new_stock_rows(ledger, shop, suppliers),
        lambda: materialize(build_new_customers(customers, cities)),
    )
    restocked_skus = new_stock.select("product_sku")
    existing_stock = shop.rows_with(STOCK, restocked_skus)
    return {
        "shop_city": select_new_rows(cities, "shop_city"),
        "shop_category": select_new_rows(categories, "shop_category"),
        "shop_supplier": select_new_rows(suppliers, "shop_supplier"),
        "shop_product": new_products,
        "shop_product_supplier": revalue_stock(
            new_stock.unionByName(existing_stock),
            shop.near(PRODUCTS, restocked_skus).unionByName(new_products),
        ),
        "shop_customer": new_customers,
        "shop_sale": build_sale_headers(ledger, shop, customers),
        "shop_sale_product": new_lines(ledger, shop),
    }
