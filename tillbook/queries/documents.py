"""Supplier, sale and audit documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import audit, documents
from tillbook.operators.documents import SUPPLIERS
from tillbook.operators.nesting import unnest
from tillbook.operators.sale_bodies import decode_sale_bodies
from tillbook.plans import collections
from tillbook.queries._inputs import read_json_lines, new_store, stored
from tillbook.session import materialize, new_scratch_path
from tillbook.sources.json_lines import (
    export_json,
    parse_lines,
    read_export,
    parse_valid_documents,
    filter_malformed_lines,
)
from tillbook.sources.store import Store, read_shop


def _read_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the JSON objects in a landing folder and quarantine all other lines."""
    parsed = materialize(parse_lines(read_json_lines(spark, data_dir, folder)))
    collections.stage_rejected_lines(
        new_store(spark).begin(), folder, filter_malformed_lines(parsed)
    ).publish()
    return parsed.filter(F.col("document").isNotNull())


def _explode_supplier_products(suppliers: DataFrame, key: str) -> DataFrame:
    return unnest(suppliers, SUPPLIERS.items).select(
        key, "item_no", "supplier_email", "supplier_name", "item.*"
    )


def _create_supplier_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with its supplier collection seeded from the supplier table."""
    store = new_store(spark)
    seed_documents = documents.build_empty_supplier_documents(
        read_shop(spark, data_dir).supplier
    )
    store.begin().replace(SUPPLIERS.table, seed_documents).publish()
    return store


def supplier_documents_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product listed in the supplier JSON documents."""
    parsed = _read_folder(spark, data_dir, "suppliers")
    return _explode_supplier_products(
        documents.decode_documents(parsed, SUPPLIERS), "line_no"
    )


def supplier_documents_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested document per supplier from the tables, and return its exploded products."""
    supplier_docs = documents.supplier_documents(read_shop(spark, data_dir))
    return _explode_supplier_products(
        stored(SUPPLIERS.table, supplier_docs), "supplier_id"
    )


def supplier_documents_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert supplier JSON documents into the collection, and return each line's outcome."""
    draft = _create_supplier_store(spark, data_dir).begin()
    outcomes = collections.stage_insert(
        draft, SUPPLIERS, read_json_lines(spark, data_dir, "suppliers")
    )
    draft.publish()
    return outcomes.selectExpr(
        "line_no", "outcome", "supplier_email", "item_count AS product_count"
    )


def supplier_documents_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the supplier collection with the valid JSON documents, and summarize the result."""
    draft = _create_supplier_store(spark, data_dir).begin()
    lines = read_json_lines(spark, data_dir, "suppliers")
    collections.stage_insert(draft, SUPPLIERS, lines, replace=True)
    existing_emails = draft.base.read(SUPPLIERS.table).select(
        "supplier_email", F.lit(True).alias("known")
    )
    return (
        draft.publish()
        .read(SUPPLIERS.table)
        .join(existing_emails, "supplier_email", "left")
        .select(
            "supplier_email",
            "supplier_name",
            F.coalesce(F.array_size(SUPPLIERS.items), F.lit(0)).alias("product_count"),
            F.col("known").isNotNull().alias("was_stored"),
        )
    )


def sale_documents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every sale as a nested JSON document, then read the export and explode its items."""
    sales = documents.sale_documents(read_shop(spark, data_dir))
    export_path = new_scratch_path(spark, "sale-documents")
    export_json(sales, export_path)
    return unnest(read_export(spark, export_path, sales.schema), "items").select(
        "transaction_id",
        "item_no",
        "customer_email",
        "customer_name",
        "sale_date",
        "total",
        "item.*",
    )


def sale_bodies_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw JSON sale requests, storing the typed rows and quarantining decode failures."""
    lines = parse_lines(read_json_lines(spark, data_dir, "sale_bodies"))
    decoded = materialize(decode_sale_bodies(lines))
    is_ok = F.col("status") == "ok"
    draft = new_store(spark).begin()
    valid_requests = decoded.filter(is_ok).select(
        "line_no", "customer_email", "products"
    )
    draft.append("sale_requests", valid_requests)
    rejected = decoded.filter(~is_ok).withColumnRenamed("status", "reason")
    collections.stage_rejected_lines(draft, "sale_bodies", rejected).publish()
    total_quantity = F.aggregate(
        "products.quantity", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return decoded.select(
        "line_no",
        "status",
        "customer_email",
        F.array_size("products").alias("items_count"),
        total_quantity.alias("total_quantity"),
        F.when(is_ok, F.to_json(F.struct("customer_email", "products"))).alias("body"),
    )


def audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full JSON audit log, formatted for display."""
    return audit.format_for_display(_read_folder(spark, data_dir, "audit"))


def audit_latest(
    spark: SparkSession, data_dir: str, limit: int = audit.DEFAULT_LIMIT
) -> DataFrame:
    """Return the latest entries in the JSON audit log."""
    lines = read_json_lines(spark, data_dir, "audit")
    entries = audit.format_for_display(parse_valid_documents(lines))
    display_df = entries.drop("changes_kind")
    return audit.get_latest_entries(display_df, limit).select(
        F.col("rank_no").cast("int"), *display_df.columns
    )
