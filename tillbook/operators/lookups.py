"""Batched point lookups, resolved with a single join instead of one query per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.operators import reports
from tillbook.operators.joins import join_aggregated, first_by, left_join_children
from tillbook.operators.ordering import number_rows_within_groups
from tillbook.operators.validation import is_verb
from tillbook.session import materialize
from tillbook.shop import Shop


def deduplicate_customers_by_email(customers: DataFrame) -> DataFrame:
    """Keep the customer with the lowest id for each lowercased email (`email_key`)."""
    keyed = customers.withColumn("email_key", F.lower("customer_email"))
    return first_by(
        keyed.filter(F.col("customer_email").isNotNull()), ["email_key"], "customer_id"
    )


def find_by_key(
    requests: DataFrame, table: DataFrame, key: str, request_key: str = "path_key"
) -> DataFrame:
    """Return each request's `seq`, `entity` and `verb` with `is_found` and the matching row."""
    lookups = requests.select(
        "seq", "entity", "verb", F.col(request_key).alias("asked")
    )
    return join_aggregated(lookups, table, "asked", key).select(
        "seq",
        "entity",
        "verb",
        F.col(key).isNotNull().alias("is_found"),
        *table.columns
    )


def find_products(requests: DataFrame, shop: Shop) -> DataFrame:
    return find_by_key(requests, reports.products_with_category(shop), "product_sku")


def find_customers(requests: DataFrame, shop: Shop) -> DataFrame:
    """Look up customers by case-insensitive email for `get` and by id for `get_by_id`."""
    email_requests = requests.filter(is_verb("get")).withColumn(
        "path_key", F.lower("path_key")
    )
    by_email = find_by_key(
        email_requests, deduplicate_customers_by_email(shop.customer), "email_key"
    )
    by_id = find_by_key(
        requests.filter(is_verb("get_by_id")),
        shop.customer,
        "customer_id",
        "customer_id",
    )
    results = by_email.drop("email_key").unionByName(by_id)
    return reports.customers_with_city(shop.replacing(shop_customer=results))


def find_sales(requests: DataFrame, shop: Shop) -> DataFrame:
    """Return one row per line of each requested sale, or one with `item_no` 0 if there are none."""
    requested_ids = requests.select(
        F.col("path_key").alias("transaction_id")
    ).distinct()
    filtered_shop = shop.replacing(
        shop_sale=shop.sale.join(requested_ids, "transaction_id", "left_semi")
    )
    headers = materialize(reports.sales_with_customer(filtered_shop))
    lines = shop.line.withColumnRenamed("sale", "transaction_id")
    items = number_rows_within_groups(
        join_aggregated(lines, headers, "transaction_id", how="left_semi"),
        "transaction_id",
        [F.col("product_sku").isNull(), "product_sku", "line_id"],
        "item_no",
    )
    results = find_by_key(requests, headers, "transaction_id")
    details = left_join_children(
        results, reports.with_current_product(items, shop), "transaction_id"
    )
    return details.select(
        "seq",
        or_zero("item_no").cast("int").alias("item_no"),
        "is_found",
        "transaction_id",
        "customer_email",
        "customer_name",
        "datesale",
        "total",
        "product_sku",
        "product_name",
        F.col("amount").alias("quantity"),
        "unit_price",
        "sub_total",
    )
