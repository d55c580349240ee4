"""Customer purchase histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import histories
from tillbook.operators.documents import HISTORIES
from tillbook.operators.nesting import unnest
from tillbook.plans import collections, history_requests
from tillbook.queries._inputs import (
    read_json_lines,
    new_store,
    read_request_log,
    requests,
    create_seeded_store,
    stored,
    usable_ledger,
)
from tillbook.schemas import MONEY
from tillbook.session import materialize
from tillbook.sources.json_lines import parse_valid_documents
from tillbook.sources.store import read_shop


def _store_and_list_purchases(documents: DataFrame) -> DataFrame:
    return unnest(stored(HISTORIES.table, documents), HISTORIES.items).select(
        "customer_email",
        F.col("item_no").cast("bigint"),
        "customer_name",
        "item.transaction_id",
        F.col("item.date").cast("date").alias("sale_date"),
        "item.product_sku",
        "item.product_name",
        "item.product_category",
        "item.quantity",
        "item.unit_price",
        F.col("item.total_line_value").cast(MONEY).alias("total_line_value"),
        "item.supplier_name",
        "item.supplier_email",
    )


def history_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's history from the ledger, and return one row per purchase."""
    return _store_and_list_purchases(
        histories.build_histories_from_ledger(
            materialize(usable_ledger(spark, data_dir))
        )
    )


def history_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's history from the tables, and return one row per purchase."""
    return _store_and_list_purchases(
        histories.build_histories_from_tables(read_shop(spark, data_dir))
    )


def history_documents_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert history JSON documents into an empty collection, and return each line's outcome."""
    draft = new_store(spark).begin()
    outcomes = collections.stage_insert(
        draft, HISTORIES, read_json_lines(spark, data_dir, "histories")
    )
    draft.publish()
    return outcomes.select("line_no", "outcome", "customer_email", "item_count")


def _import_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    draft = new_store(spark).begin()
    lines = read_json_lines(spark, data_dir, "histories")
    return (
        collections.stage_import(draft, HISTORIES, lines)
        .publish()
        .read(HISTORIES.table)
    )


def _flatten_reports(reports: DataFrame, key: str) -> DataFrame:
    flattened = histories.flatten_reports(reports)
    key_columns = (key, "transaction_no", "item_no")
    return flattened.select(*key_columns, *flattened.drop(*key_columns).columns)


def customer_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored histories by transaction, write the nested reports and return them flattened."""
    reports = histories.build_nested_reports(_import_histories(spark, data_dir))
    return _flatten_reports(stored("history_reports", reports), "customer_email")


def lookup_history_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested report for each history request, and return the flattened responses."""
    lookup_requests = requests(spark, data_dir, "history", "get")
    responses = histories.get_requested_reports(
        lookup_requests, _import_histories(spark, data_dir)
    )
    return _flatten_reports(stored("requested_history_reports", responses), "seq")


def serve_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import histories, record sales, and return a point-in-time response per history request."""
    store = create_seeded_store(spark, data_dir)
    lines = read_json_lines(spark, data_dir, "histories")
    collections.stage_import(store.begin(), HISTORIES, lines).publish()
    snapshot = history_requests.serve(store, read_request_log(spark, data_dir))
    return snapshot.read(history_requests.HISTORY_ANSWERS)


def sync_customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the histories of customers with sale requests, and summarize the whole collection."""
    store = create_seeded_store(spark, data_dir)
    lines = read_json_lines(spark, data_dir, "histories")
    snapshot = collections.stage_import(store.begin(), HISTORIES, lines).publish()
    before = snapshot.read(HISTORIES.table)
    sale_requests = requests(spark, data_dir, "sale", "create")
    after = (
        collections.stage_history_sync(store.begin(), sale_requests)
        .publish()
        .read(HISTORIES.table)
    )
    flagged = after.withColumn("is_kept", F.col("source_json").isNotNull())
    summaries = histories.summarize_histories(flagged, "is_kept")
    existing_emails = before.select("customer_email", F.lit(True).alias("was_stored"))
    upsert_status = F.when(F.col("was_stored"), "replaced").otherwise("inserted")
    status = F.when(F.col("is_kept"), "kept").otherwise(upsert_status)
    return summaries.join(existing_emails, "customer_email", "left").select(
        "customer_email",
        status.alias("status"),
        "customer_name",
        "item_count",
        "total_value",
    )


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each stored history and the source tables."""
    parsed = parse_valid_documents(read_json_lines(spark, data_dir, "histories"))
    return histories.detect_drift(parsed, read_shop(spark, data_dir))
