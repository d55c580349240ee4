"""Build, report on and reconcile purchase history documents."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.dates import newest_first, utc_now
from tillbook.functions.evaluation import once, evaluate_once
from tillbook.functions.json_values import (
    as_array,
    as_exact_number,
    as_string,
    is_object,
    json_type_of,
    get_field,
)
from tillbook.functions.numbers import money_or_zero, or_zero, sum_money_array
from tillbook.operators import reports
from tillbook.operators.documents import (
    HISTORIES,
    PURCHASE_SCHEMA,
    to_storage_format,
    filter_keyed_lines,
)
from tillbook.operators.joins import join_aggregated, first_by, join_lookup
from tillbook.operators.lookups import deduplicate_customers_by_email, find_by_key
from tillbook.operators.nesting import nest, nest_short, unnest
from tillbook.schemas import MONEY, WIDE_MONEY
from tillbook.session import materialize
from tillbook.shop import CATEGORIES, PRODUCTS, STOCK, SUPPLIERS, Shop

_CATALOGUE_FIELDS = (
    "product_sku",
    "product_name",
    "product_category",
    "unit_price",
    "supplier_name",
    "supplier_email",
)
_REPORTED_FIELDS = ("product_sku", "product_name", "quantity", "unit_price")


def _build_documents(
    customers: DataFrame,
    items: DataFrame,
    key: str,
    order: list,
    nest_fn: Callable = nest,
) -> DataFrame:
    source_columns = {name: name for name in PURCHASE_SCHEMA.names} | {
        "date": "sale_date"
    }
    item = F.struct(
        *[
            F.col(source_columns[f.name]).cast(f.dataType).alias(f.name)
            for f in PURCHASE_SCHEMA
        ]
    )
    nested = nest_fn(customers, items, key, order, item, HISTORIES.items)
    return to_storage_format(nested.withColumn("last_synced", utc_now()), HISTORIES)


def build_histories_from_ledger(ledger: DataFrame) -> DataFrame:
    """Build one document per exact email, preserving ledger order and time-of-sale values."""
    customer_rows = ledger.select("customer_email", "customer_name", "seq")
    customers = first_by(customer_rows, ["customer_email"], "seq")
    return _build_documents(customers, ledger, "customer_email", ["seq"])


def accounts(shop: Shop) -> DataFrame:
    """Return customers with a non-null email, adding the lowercased email as `email_key`."""
    customers = shop.customer.select("customer_id", "customer_email", "customer_name")
    return customers.dropna(subset="customer_email").withColumn(
        "email_key", F.lower("customer_email")
    )


def purchases(shop: Shop) -> DataFrame:
    """Return the sale lines for `accounts`, without mutable product attributes or names."""
    buyers = accounts(shop).selectExpr("customer_id AS customer", "email_key")
    sales = join_lookup(shop.sale, buyers, "customer", how="inner")
    return join_lookup(shop.line, sales, "sale", "transaction_id", "inner").select(
        "line_id",
        "email_key",
        "transaction_id",
        F.col("datesale").alias("sale_date"),
        "product_sku",
        F.col("amount").alias("quantity"),
        F.col("sub_total").alias("total_line_value"),
    )


def build_product_catalogue(shop: Shop) -> DataFrame:
    """Return each product with its category name and the supplier of its lowest-id stock row."""
    first_stock = first_by(
        shop.stock.select("product_sku", "supplier_id", "id"), ["product_sku"], "id"
    )
    return (
        reports.products_with_category(shop)
        .withColumn("product_category", F.col("category_name"))
        .join(
            join_lookup(first_stock, shop.supplier, "supplier_id"),
            "product_sku",
            "left",
        )
        .select(*_CATALOGUE_FIELDS)
    )


def _enrich_purchases(bought: DataFrame, shop: Shop) -> DataFrame:
    """Inner join purchases to current product attributes, looking up only the purchased SKUs."""
    skus = bought.select("product_sku").distinct()
    products = shop.near(PRODUCTS, skus)
    stock = shop.near(STOCK, skus)

    def get_referenced_keys(df: DataFrame, key_expr: str) -> DataFrame:
        return join_aggregated(df, skus, "product_sku", how="left_semi").selectExpr(
            key_expr
        )

    pruned_shop = shop.replacing(
        shop_product=products,
        shop_product_supplier=stock,
        shop_category=shop.near(
            CATEGORIES, get_referenced_keys(products, "product_category AS category_id")
        ),
        shop_supplier=shop.near(SUPPLIERS, get_referenced_keys(stock, "supplier_id")),
    )
    return join_aggregated(
        bought, build_product_catalogue(pruned_shop), "product_sku", how="inner"
    )


def _newest_sale_first() -> list:
    return [newest_first("sale_date"), "transaction_id", "line_id"]


def _build_documents_by_email(
    buyers: DataFrame, items: DataFrame, nest_fn: Callable = nest
) -> DataFrame:
    return _build_documents(
        deduplicate_customers_by_email(buyers),
        items,
        "email_key",
        _newest_sale_first(),
        nest_fn,
    )


def build_histories_from_tables(shop: Shop) -> DataFrame:
    """Build one document per case-insensitive email, newest sale first, with current product data."""
    return _build_documents_by_email(
        accounts(shop), materialize(_enrich_purchases(purchases(shop), shop))
    )


def from_purchases(
    buyers: DataFrame, bought: DataFrame, shop: Shop, strict: bool
) -> DataFrame:
    """Build the same documents as `build_histories_from_tables` for a subset of stored `accounts`.

    `bought` must include all `purchases` of those accounts. If `strict` is false, a history that
    is too large for one row gets a null array.
    """
    buyer_purchases = join_aggregated(
        bought, buyers.select("email_key").distinct(), "email_key", how="left_semi"
    )
    return _build_documents_by_email(
        buyers,
        _enrich_purchases(buyer_purchases, shop),
        partial(nest, strict=strict, outline=buyer_purchases),
    )


def from_few_purchases(
    buyers: DataFrame, bought: DataFrame, shop: Shop, share: Column | None = None
) -> DataFrame:
    """Like `from_purchases`, for buyers whose purchase counts satisfy `all_keys_fit_one_part`.

    `share` is a partitioning expression derived from the exact email. Histories with the same
    value are placed in the same partition.
    """
    customers = deduplicate_customers_by_email(buyers)
    buyer_purchases = join_aggregated(
        bought, customers.select("email_key", HISTORIES.key), "email_key", how="inner"
    )
    nest_fn = partial(nest_short, share=share)
    return _build_documents(
        customers,
        _enrich_purchases(buyer_purchases, shop),
        HISTORIES.key,
        _newest_sale_first(),
        nest_fn,
    )


def summarize_histories(documents: DataFrame, *kept: str) -> DataFrame:
    """Return each history's `item_count`, `total_value`, `first_item` and `kept` columns."""
    items = F.col(HISTORIES.items)
    return documents.select(
        "customer_email",
        "customer_name",
        *kept,
        or_zero(F.array_size(items)).cast("bigint").alias("item_count"),
        money_or_zero(sum_money_array(items["total_line_value"])).alias("total_value"),
        F.get(items, 0).alias("first_item"),
    )


def _report_entry(item: Column, place: Column) -> Column:
    """Convert a purchase to a struct that sorts by transaction, then by position in the history."""
    report_fields = [item[name].alias(name) for name in _REPORTED_FIELDS]
    product = F.struct(
        *report_fields, item["total_line_value"].try_cast(MONEY).alias("line_total")
    )
    return F.struct(
        item["transaction_id"].alias("transaction_id"),
        place.alias("place"),
        item["date"].alias("date"),
        product.alias("product"),
    )


def _group_into_transactions(entries: Column) -> Column:
    """Group sorted report entries into transactions, ordered by first appearance."""

    def mark_group_start(entry: Column, index: Column) -> Column:
        same_transaction = entry["transaction_id"].eqNullSafe(
            F.get(entries, index - 1)["transaction_id"]
        )
        return F.when((index == 0) | ~same_transaction, index)

    def build_transaction(start: Column, end: Column) -> Column:
        first = entries[start]
        products = F.slice(
            entries, start + 1, F.coalesce(end, F.size(entries)) - start
        )["product"]
        transaction = F.struct(
            first["transaction_id"].alias("transaction_id"),
            first["date"].alias("date"),
            products.alias("products"),
            sum_money_array(products["line_total"]).alias("total"),
        )
        return F.struct(first["place"].alias("place"), transaction.alias("transaction"))

    def split_at(starts: Column) -> Column:
        return F.zip_with(starts, F.slice(starts, 2, F.size(starts)), build_transaction)

    starts = F.array_compact(F.transform(entries, mark_group_start))
    return F.sort_array(evaluate_once(starts, split_at))["transaction"]


def build_nested_reports(documents: DataFrame) -> DataFrame:
    """Build one report per history, with `transactions`, their `products` and `total_spent`.

    Each history is a single row and is regrouped within that row, which avoids a shuffle.
    """
    items = F.array_compact(F.coalesce(HISTORIES.items, F.array()))
    entries = F.sort_array(F.transform(items, _report_entry))
    transactions = once(evaluate_once(entries, _group_into_transactions)).alias(
        "transactions"
    )
    grouped = documents.select("customer_email", "customer_name", transactions)
    return grouped.withColumn(
        "total_spent", sum_money_array(F.col("transactions.total"))
    )


def get_requested_reports(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each request's `seq`, `is_found` and the report for the exact email in `path_key`.

    Reports are built only for the requested histories, once per history.
    """
    requested_emails = requests.select(
        F.col("path_key").alias(HISTORIES.key)
    ).distinct()
    requested_histories = documents.join(requested_emails, HISTORIES.key, "left_semi")
    return find_by_key(
        requests, build_nested_reports(requested_histories), HISTORIES.key
    ).drop("entity", "verb")


def get_report_by_email(documents: DataFrame, email: str) -> Row | None:
    """Return the report for an exact email match, or None if there is no history."""
    return build_nested_reports(documents.filter(F.col(HISTORIES.key) == email)).first()


def flatten_reports(nested_reports: DataFrame) -> DataFrame:
    """Flatten reports to one row per product. An empty report yields one row numbered 0."""
    transactions = unnest(nested_reports, "transactions", "transaction")
    header_columns = transactions.drop("transaction", "total_spent").columns
    flattened = transactions.select(*header_columns, "total_spent", "transaction.*")
    return unnest(flattened, "products").select(
        *header_columns,
        "item_no",
        "transaction_id",
        F.col("date").alias("sale_date"),
        "item.*",
        F.col("total").alias("transaction_total"),
        "total_spent",
    )


def _stored_purchase(item: Column) -> Column:
    """Extract the comparison fields from a stored purchase.

    Numbers that exceed the tables' precision are flagged as `inexact` so that they never match.
    """
    raw_numbers = [get_field(item, name) for name in ("quantity", "total_line_value")]
    quantity, value = [as_exact_number(number, WIDE_MONEY) for number in raw_numbers]
    is_quantity_inexact, is_value_inexact = [
        exact.isNull() & json_type_of(number).eqNullSafe("number")
        for number, exact in zip(raw_numbers, (quantity, value))
    ]
    return F.struct(
        as_string(get_field(item, "transaction_id")).alias("transaction_id"),
        as_string(get_field(item, "product_sku")).alias("product_sku"),
        quantity.alias("quantity"),
        value.alias("total_line_value"),
        (is_quantity_inexact | is_value_inexact).alias("inexact"),
    )


def detect_drift(parsed_lines: DataFrame, shop: Shop) -> DataFrame:
    """Compare stored JSON histories against the tables as multisets of purchases.

    Purchases are weighted +1 from the tables and -1 from the documents, which avoids rebuilding
    or sorting the histories.
    """
    items = F.filter(as_array(get_field(F.col("document"), HISTORIES.items)), is_object)
    documents = filter_keyed_lines(parsed_lines, HISTORIES).select(
        "customer_email",
        "line_no",
        F.transform(items, _stored_purchase).alias("purchases"),
    )
    stored = materialize(first_by(documents, ["customer_email"], "line_no"))
    customers = deduplicate_customers_by_email(accounts(shop)).select(
        "email_key", "customer_email"
    )
    valid_purchases = join_lookup(
        purchases(shop), shop.product, "product_sku", how="left_semi"
    )

    match_keys = (
        "customer_email",
        "transaction_id",
        "product_sku",
        "quantity",
        "total_line_value",
    )
    expected = join_aggregated(
        valid_purchases, customers, "email_key", how="inner"
    ).select(*match_keys, F.lit(False).alias("inexact"), F.lit(1).alias("weight"))
    actual = stored.select(
        "customer_email", F.inline("purchases"), F.lit(-1).alias("weight")
    )
    differences = (
        expected.unionByName(actual)
        .groupBy(*match_keys, "inexact")
        .agg(F.sum("weight").alias("balance"))
        .groupBy("customer_email")
        .agg(
            F.sum(F.greatest("balance", F.lit(0))).alias("missing"),
            F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("extra"),
        )
    )
    status = (
        F.when(F.col("line_no").isNull(), "missing")
        .when(F.col("email_key").isNull(), "orphan")
        .when(F.col("missing") + F.col("extra") > 0, "stale")
        .otherwise("current")
    )
    return (
        differences.join(
            stored.select("customer_email", "line_no"), "customer_email", "full"
        )
        .join(customers, "customer_email", "left")
        .select(
            "customer_email",
            status.alias("status"),
            or_zero("missing").alias("missing_items"),
            or_zero("extra").alias("extra_items"),
        )
    )
