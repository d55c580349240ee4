"""Define the document collections and build supplier and sale documents from the tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillbook.functions.evaluation import once
from tillbook.functions.json_values import as_array, as_string, decode_fields, get_field
from tillbook.functions.numbers import or_zero
from tillbook.operators import reports
from tillbook.operators.joins import join_aggregated, first_by, join_lookup
from tillbook.operators.nesting import nest
from tillbook.schemas import TIMESTAMP_NTZ, INT, MONEY, TEXT, WIDE_MONEY, record
from tillbook.shop import Shop


class Collection(NamedTuple):
    """A document collection's table, unique key, name field, array field and nested schema."""

    table: str
    key: str
    holder: str
    items: str
    schema: StructType


SUPPLIERS = Collection(
    table="supplier_documents",
    key="supplier_email",
    holder="supplier_name",
    items="products_supplied",
    schema=record(
        supplier_email=TEXT,
        supplier_name=TEXT,
        products_supplied=ArrayType(
            record(product_sku=TEXT, product_name=TEXT, product_category=TEXT)
        ),
    ),
)

PURCHASE_SCHEMA = record(
    transaction_id=TEXT,
    date=TEXT,
    product_sku=TEXT,
    product_name=TEXT,
    product_category=TEXT,
    quantity=INT,
    unit_price=MONEY,
    total_line_value=WIDE_MONEY,
    supplier_name=TEXT,
    supplier_email=TEXT,
)

HISTORIES = Collection(
    table="history_documents",
    key="customer_email",
    holder="customer_name",
    items="product_history",
    schema=record(
        customer_email=TEXT,
        customer_name=TEXT,
        last_synced=TIMESTAMP_NTZ,
        product_history=ArrayType(PURCHASE_SCHEMA),
    ),
)


def get_storage_schema(collection: Collection) -> StructType:
    return StructType([*collection.schema, *record(source_json=TEXT)])


def to_storage_format(documents: DataFrame, collection: Collection) -> DataFrame:
    """Select the collection's storage columns: the declared fields and `source_json`.

    `source_json` is the raw JSON line of an imported document. It preserves data that does not fit
    the declared schema, and is null for generated documents.
    """
    if "source_json" not in documents.columns:
        documents = documents.withColumn("source_json", F.lit(None).cast("string"))
    return documents.select(get_storage_schema(collection).names)


def _field(name: str) -> Column:
    return get_field(F.col("document"), name)


def decode_documents(parsed_lines: DataFrame, collection: Collection) -> DataFrame:
    """Decode parsed JSON lines into the collection's nested schema, keeping `line_no`."""
    return parsed_lines.select(
        "line_no",
        *decode_fields(F.col("document"), collection.schema),
        F.col("line_text").alias("source_json"),
    )


def filter_keyed_lines(parsed_lines: DataFrame, collection: Collection) -> DataFrame:
    """Keep the parsed lines whose key field is a JSON string, and add that key as a column."""
    keyed = parsed_lines.withColumn(
        collection.key, once(as_string(_field(collection.key)))
    )
    return keyed.filter(F.col(collection.key).isNotNull())


def deduplicate_documents(parsed_lines: DataFrame, collection: Collection) -> DataFrame:
    """Decode JSON lines and deduplicate them by key, keeping the first document by `line_no`."""
    decoded = decode_documents(filter_keyed_lines(parsed_lines, collection), collection)
    return first_by(decoded, [collection.key], "line_no")


def summarize_first_documents(
    parsed_lines: DataFrame, collection: Collection
) -> DataFrame:
    """Return the `holder_name` and `item_count` of each key's first document.

    Unlike `deduplicate_documents`, this avoids shuffling the item arrays.
    """
    summaries = filter_keyed_lines(parsed_lines, collection).select(
        collection.key,
        "line_no",
        as_string(_field(collection.holder)).alias("holder_name"),
        _item_count(collection).cast("bigint").alias("item_count"),
    )
    return first_by(summaries, [collection.key], "line_no")


def _item_count(collection: Collection) -> Column:
    return or_zero(F.array_size(as_array(_field(collection.items))))


def classify_inserts(
    parsed_lines: DataFrame, collection: Collection, existing: DataFrame | None = None
) -> DataFrame:
    """Add each line's `outcome` when inserted in order: 'invalid', 'duplicate' or 'inserted'.

    A line is valid if its key and name are non-empty and its items field is an array or missing.
    Valid lines also get key and `item_count` values.
    """
    key = as_string(_field(collection.key))
    items = _field(collection.items)
    is_valid = (
        (key != "")
        & (as_string(_field(collection.holder)) != "")
        & (items.isNull() | as_array(items).isNotNull())
    )
    validated = parsed_lines.withColumn(collection.key, once(F.when(is_valid, key)))
    has_key = F.col(collection.key).isNotNull()
    first_lines = validated.groupBy(collection.key).agg(
        F.min("line_no").alias("winner")
    )
    if existing is not None:
        first_lines = first_lines.join(
            existing.select(collection.key), collection.key, "left_anti"
        )
    outcome = (
        F.when(~has_key, "invalid")
        .when(F.col("line_no") == F.col("winner"), "inserted")
        .otherwise("duplicate")
    )
    result_columns = {
        "outcome": outcome,
        "item_count": F.when(has_key, _item_count(collection)),
    }
    return (
        join_aggregated(validated, first_lines, collection.key)
        .withColumns(result_columns)
        .drop("winner")
    )


def build_empty_supplier_documents(suppliers: DataFrame) -> DataFrame:
    """Build one document with no products per supplier email, using the lowest-id row's name."""
    with_email = suppliers.filter(F.col("supplier_email").isNotNull())
    empty_products = F.array().cast(SUPPLIERS.schema[SUPPLIERS.items].dataType)
    deduplicated = first_by(with_email, ["supplier_email"], "supplier_id")
    return to_storage_format(
        deduplicated.withColumn(SUPPLIERS.items, empty_products), SUPPLIERS
    )


def supplier_documents(shop: Shop) -> DataFrame:
    """Build one document per supplier with its stock rows' distinct products, sorted by SKU."""
    supplier_skus = shop.stock.select("supplier_id", "product_sku").dropna().distinct()
    items = join_lookup(
        supplier_skus, reports.products_with_category(shop), "product_sku"
    )
    item = F.struct(
        "product_sku", "product_name", F.col("category_name").alias("product_category")
    )
    return nest(
        shop.supplier, items, "supplier_id", ["product_sku"], item, SUPPLIERS.items
    )


def sale_documents(shop: Shop) -> DataFrame:
    """Build one document per sale with a known customer.

    Lines are nested in SKU order, and lines without a SKU are excluded.
    """
    headers = reports.sales_with_customer(shop).select(
        "transaction_id",
        "customer_email",
        "customer_name",
        F.col("datesale").alias("sale_date"),
        "total",
    )
    lines = shop.line.filter(F.col("product_sku") != "").withColumnRenamed(
        "sale", "transaction_id"
    )
    item = F.struct(
        "product_sku",
        "product_name",
        F.col("amount").alias("quantity"),
        "unit_price",
        F.col("sub_total").alias("subtotal"),
    )
    items = reports.with_current_product(lines, shop)
    return nest(
        headers, items, "transaction_id", ["product_sku", "line_id"], item, "items"
    )
