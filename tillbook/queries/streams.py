"""Queries that backfill streaming jobs from stored input, restarting between batches."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero, sum_money
from tillbook.operators import histories, reports, sales, stock
from tillbook.operators.change_log import outcome_is
from tillbook.operators.derived import with_line_sums
from tillbook.operators.documents import HISTORIES
from tillbook.operators.joins import join_aggregated, join_lookup
from tillbook.operators.nesting import unnest
from tillbook.plans.history_sync import SYNC_STATUS
from tillbook.plans.outcomes import REQUEST_OUTCOMES
from tillbook.plans.selling import BODY_OUTCOMES, DEMAND_OUTCOMES, SALE_MOVEMENTS
from tillbook.plans.upkeep import touched_sales
from tillbook.queries._inputs import (
    read_json_lines,
    new_store,
    read_raw_ledger,
    read_request_log,
    create_seeded_store,
)
from tillbook.schemas import SHOP_TABLES, WIDE_MONEY
from tillbook.sources.store import Snapshot, read_shop
from tillbook.sources.tables import read_table
from tillbook.streaming import jobs
from tillbook.streaming.feeds import StreamJob, backfill


def _backfill_requests(spark: SparkSession, data_dir: str, job: StreamJob) -> Snapshot:
    return backfill(
        job,
        read_request_log(spark, data_dir),
        create_seeded_store(spark, data_dir),
        F.col("seq"),
    )


def stream_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger in micro-batches and return the resulting sales."""
    ledger_df = read_raw_ledger(spark, data_dir)
    shop = backfill(jobs.load_ledger, ledger_df, new_store(spark), F.col("seq")).shop
    return with_line_sums(reports.sales_with_customer(shop), shop.line).select(
        "transaction_id",
        "datesale",
        "customer_id",
        "customer_email",
        "customer_name",
        "line_count",
        F.col("total").cast(WIDE_MONEY),
    )


def stream_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update totals from line changes streamed by event time, and return the affected sales."""
    store = create_seeded_store(spark, data_dir)
    changes_df = read_table(spark, data_dir, "line_changes")
    event_time = F.unix_micros(F.col("changed_at").cast("timestamp"))
    snapshot = backfill(jobs.keep_sale_totals, changes_df, store, event_time)
    affected_sales_df = touched_sales(snapshot).join(
        snapshot.shop.sale, "transaction_id"
    )
    return affected_sales_df.select("transaction_id", "line_count", "total")


def stream_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate available stock to streaming requests and return the final stock rows."""
    snapshot = _backfill_requests(spark, data_dir, jobs.keep_stock)
    allocated_df = stock.units_taken(snapshot.read(DEMAND_OUTCOMES), "stock_id")
    return snapshot.shop.stock.join(
        allocated_df, F.col("id") == F.col("stock_id"), "left"
    ).select(
        "id",
        "product_sku",
        "supplier_id",
        or_zero("units_taken").alias("units_taken"),
        "quantity",
        "total_line_value",
    )


def stream_record_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record sales from streaming requests and return the inserted sale lines."""
    snapshot = _backfill_requests(spark, data_dir, jobs.record_sales)
    lines_df = snapshot.shop.line.join(snapshot.read(SALE_MOVEMENTS), "line_id")
    return join_lookup(lines_df, snapshot.shop.sale, "sale", "transaction_id").select(
        "seq",
        "item_no",
        F.col("customer").alias("customer_id"),
        "product_sku",
        "amount",
        "sub_total",
        "stock_id",
        "total",
    )


def stream_sale_bodies(
    spark: SparkSession, data_dir: str, sale_date: date = date(2025, 5, 1)
) -> DataFrame:
    """Record sales from a JSON file stream and return receipts with each buyer's history size."""
    lines_df = read_json_lines(spark, data_dir, "sale_bodies")
    arrivals_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("arrival"))
    job = partial(jobs.record_body_files, sale_date=sale_date)
    store = create_seeded_store(spark, data_dir)
    snapshot = backfill(
        job,
        join_aggregated(lines_df, arrivals_df, "file_name"),
        store,
        F.col("arrival"),
    )
    receipts_df = sales.build_receipts(
        snapshot.read(BODY_OUTCOMES), "line_no", "file_name"
    )
    history_sizes_df = snapshot.read(HISTORIES.table).select(
        HISTORIES.key, F.size(HISTORIES.items).cast("bigint").alias("history_items")
    )
    buyers_df = join_lookup(
        snapshot.shop.customer, history_sizes_df, HISTORIES.key, how="inner"
    )
    return join_lookup(
        receipts_df, buyers_df.select("customer_id", "history_items"), "customer_id"
    )


def stream_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streaming product requests and return each product with its last change's `seq`."""
    snapshot = _backfill_requests(spark, data_dir, jobs.keep_products)
    upserts_df = snapshot.read(REQUEST_OUTCOMES).filter(
        outcome_is("inserted", "updated")
    )
    last_seq_df = upserts_df.groupBy(F.col("request_key").alias("product_sku")).agg(
        F.max("seq").alias("last_seq")
    )
    return snapshot.shop.product.join(last_seq_df, "product_sku", "left")


def stream_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all shop tables and buyer histories from a stream of all requests.

    Each sale includes metrics from its buyer's final history. The metrics cover only products in
    the initial snapshot, since whether newer ones appear depends on micro-batch boundaries.
    """
    snapshot = _backfill_requests(spark, data_dir, jobs.replay_requests)
    purchases_df = unnest(snapshot.read(HISTORIES.table), HISTORIES.items)
    initial_skus_df = read_shop(spark, data_dir).product.selectExpr(
        "product_sku AS known_sku"
    )
    line_value = F.when(F.col("known_sku").isNotNull(), F.col("item.total_line_value"))
    history_metrics_df = (
        join_lookup(purchases_df, initial_skus_df, "item.product_sku", "known_sku")
        .groupBy(F.col(HISTORIES.key).alias("history_email"))
        .agg(
            F.count("known_sku").alias("history_items"),
            sum_money(line_value).alias("history_value"),
        )
    )
    sales_df = snapshot.read(SYNC_STATUS).join(snapshot.shop.sale, "transaction_id")
    enriched_sales_df = join_lookup(
        sales_df.select("seq", "total", F.lower("customer_email").alias("buyer")),
        history_metrics_df.withColumn("buyer", F.lower("history_email")),
        "buyer",
    )
    outcomes_df = snapshot.read(REQUEST_OUTCOMES).select(
        "seq", "entity", "verb", "outcome"
    )
    return outcomes_df.join(enriched_sales_df.drop("buyer"), "seq", "left")


def stream_history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh histories from an out-of-order sales stream and summarize each final history."""
    store = create_seeded_store(spark, data_dir, SHOP_TABLES.keys() - {"shop_sale"})
    headers_df = read_table(spark, data_dir, "shop_sale")
    snapshot = backfill(
        jobs.keep_histories, headers_df, store, F.hash("transaction_id")
    )
    return histories.summarize_histories(snapshot.read(HISTORIES.table)).selectExpr(
        "customer_email",
        "customer_name",
        "item_count",
        "total_value",
        "first_item.transaction_id AS first_transaction_id",
        "first_item.product_sku AS first_sku",
        "first_item.supplier_email AS first_supplier_email",
    )
