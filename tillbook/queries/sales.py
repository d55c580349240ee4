"""Queries that price and record sales, allocate stock and recompute derived values."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import sales, stock
from tillbook.operators.documents import HISTORIES
from tillbook.operators.joins import join_aggregated
from tillbook.operators.requests import extract_demands
from tillbook.plans import history_sync, selling, upkeep
from tillbook.plans.outcomes import REQUEST_OUTCOMES
from tillbook.queries._inputs import (
    read_json_lines,
    read_request_log,
    requests,
    create_seeded_store,
)
from tillbook.schemas import TIMESTAMP_NTZ, WIDE_MONEY
from tillbook.sources.store import Draft, Snapshot, Store, read_shop
from tillbook.sources.tables import read_table

_PRICED_COLUMNS = ("customer_id", "sale_date", "items_count", "total")


def price_sale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and price every sale request at current prices, without updating stock."""
    orders = sales.build_orders_from_requests(
        requests(spark, data_dir, "sale", "create")
    )
    priced_orders = sales.price_from_tables(orders, read_shop(spark, data_dir))
    return priced_orders.headers.select("seq", "outcome", *_PRICED_COLUMNS)


def check_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each requested item against its SKU's total stock, without allocating any."""
    demands_df = extract_demands(requests(spark, data_dir, "sale", "create"))
    return stock.check_demands(demands_df, read_shop(spark, data_dir).stock)


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to individual items in arrival order and persist the remaining stock."""
    draft = create_seeded_store(spark, data_dir, ["shop_product_supplier"]).begin()
    movements_df = selling.stage_allocation(draft, read_request_log(spark, data_dir))
    draft.publish()
    return movements_df


def _process_sales(store: Store, requests_df: DataFrame) -> DataFrame:
    draft = store.begin()
    outcomes_df = selling.stage_sales(draft, requests_df)
    draft.publish()
    return outcomes_df


def record_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each sale request atomically, in order, and refresh the buyers' histories."""
    store = create_seeded_store(spark, data_dir)
    outcomes_df = _process_sales(store, read_request_log(spark, data_dir))
    history_sync.refresh_owed_histories(store)
    return sales.build_receipts(outcomes_df, "seq")


def record_sale_bodies(
    spark: SparkSession, data_dir: str, sale_date: date = date(2025, 5, 1)
) -> DataFrame:
    """Parse JSON request bodies, record the sales in order, and refresh the buyers' histories."""
    store = create_seeded_store(spark, data_dir)
    draft = store.begin()
    receipts_df = selling.stage_bodies(
        draft, read_json_lines(spark, data_dir, "sale_bodies"), sale_date
    )
    draft.publish()
    history_sync.refresh_owed_histories(store)
    return receipts_df


def _simulate_history_outage(draft: Draft, buyers: DataFrame) -> Draft:
    raise ConnectionError("the history collection is unavailable")


def _read_history_sizes(snapshot: Snapshot, output_col: str) -> DataFrame:
    item_count = F.array_size(HISTORIES.items).cast("bigint")
    return (
        snapshot.read(HISTORIES.table)
        .select(F.lower(HISTORIES.key), item_count)
        .toDF("buyer", output_col)
    )


def sale_sync_status(
    spark: SparkSession, data_dir: str, outage_start: datetime = datetime(2025, 4, 21)
) -> DataFrame:
    """Record sales during a simulated history collection outage, then sync the pending histories.

    The outage begins with the first sale request received at or after `outage_start` (UTC).
    """
    store = create_seeded_store(spark, data_dir)
    requests_df = read_request_log(spark, data_dir)
    outage_started = F.col("received_at") >= F.lit(outage_start.isoformat()).cast(
        TIMESTAMP_NTZ
    )
    start_seq = (
        requests(spark, data_dir, "sale", "create")
        .filter(outage_started)
        .agg(F.min("seq"))
        .first()[0]
    )
    in_outage = F.coalesce(F.col("seq") >= F.lit(start_seq), F.lit(False))
    _process_sales(store, requests_df.filter(~in_outage))
    history_sync.refresh_owed_histories(store)
    _process_sales(store, requests_df.filter(in_outage))
    with suppress(history_sync.HistoriesOwed):
        history_sync.refresh_owed_histories(store, _simulate_history_outage)
    before_sync = store.snapshot()
    after_sync = history_sync.refresh_owed_histories(store)

    pending_df = (
        history_sync.owed_buyers(before_sync)
        .toDF("buyer")
        .withColumn("is_owed", F.lit(True))
    )
    buyers = (
        _read_history_sizes(after_sync, "items_after")
        .join(_read_history_sizes(before_sync, "items_before"), "buyer", "left")
        .join(pending_df, "buyer", "left")
        .fillna(False, "is_owed")
    )
    sales_df = after_sync.read(history_sync.SYNC_STATUS).join(
        after_sync.shop.sale, "transaction_id"
    )
    return join_aggregated(
        sales_df.withColumn("buyer", F.lower("customer_email")), buyers, "buyer"
    ).select(
        "seq",
        F.col("customer").alias("customer_id"),
        *["total", "is_synced", "is_owed", "items_before", "items_after"],
    )


def record_sales_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a batch of sales, iteratively rejecting those with insufficient stock."""
    draft = create_seeded_store(spark, data_dir).begin()
    outcomes_df = selling.stage_sales(
        draft, read_request_log(spark, data_dir), stock.settle_by_dropping
    )
    draft.publish()
    candidates_df = outcomes_df.filter(
        F.col("outcome").isin("inserted", "insufficient_stock")
    )
    return candidates_df.select(
        "seq", "outcome", "dropped_in_round", "units_taken", "total"
    )


def checkout_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record one sale per email from the cart lines, and return each line with its sale outcome."""
    draft = create_seeded_store(spark, data_dir).begin()
    lines_df = selling.stage_checkout(draft, read_request_log(spark, data_dir))
    draft.publish()
    order_items_df = lines_df.filter(F.col("item_no").isNotNull())
    results_df = order_items_df.withColumns(
        sales.null_unless_outcome("inserted", "total")
    )
    return results_df.select(
        "seq",
        "customer_email",
        F.col("item_no").cast("int"),
        "sku",
        "quantity",
        "outcome",
        "total",
    )


def replay_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log against all shop tables and return each request's outcome."""
    store = create_seeded_store(spark, data_dir)
    requests_df = read_request_log(spark, data_dir)
    draft = store.begin()
    sale_outcomes_df = selling.stage_replay(draft, requests_df).booking.steps
    outcomes_df = draft.publish().read(REQUEST_OUTCOMES)
    history_sync.refresh_owed_histories(store)
    totals_df = sale_outcomes_df.filter(F.col("outcome") == "inserted").select(
        "seq", "total"
    )
    return outcomes_df.join(totals_df, "seq", "left").select(
        "seq", "entity", "verb", "outcome", "total"
    )


def merge_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a CDC feed of inserts, updates and deletes, and return the resulting sale lines."""
    draft = create_seeded_store(spark, data_dir).begin()
    upkeep.stage_line_changes(draft, read_table(spark, data_dir, "line_changes"))
    snapshot = draft.publish()
    return snapshot.shop.line.join(
        snapshot.read(upkeep.LINE_VERSIONS), "line_id", "left"
    )


def recompute_sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale's total before and after applying the sale line CDC feed."""
    draft = create_seeded_store(spark, data_dir).begin()
    snapshot = upkeep.stage_sale_totals(
        draft, read_table(spark, data_dir, "line_changes")
    ).publish()
    old_totals_df = draft.base.shop.sale.selectExpr(
        "transaction_id", "total AS old_total"
    )
    return (
        snapshot.shop.sale.join(old_totals_df, "transaction_id")
        .join(upkeep.touched_sales(snapshot), "transaction_id", "left")
        .select(
            "transaction_id",
            F.col("line_count").isNotNull().alias("touched"),
            "old_total",
            F.col("total").cast(WIDE_MONEY),
        )
    )


def revalue_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue all stock rows at current prices and flag those whose value was stale."""
    draft = create_seeded_store(spark, data_dir).begin()
    old_values_df = draft.base.shop.stock.selectExpr(
        "id", "total_line_value AS old_value"
    )
    revalued_df = (
        upkeep.stage_revaluation(draft).publish().shop.stock.join(old_values_df, "id")
    )
    return revalued_df.select(
        "id",
        "product_sku",
        "supplier_id",
        "quantity",
        "old_value",
        "total_line_value",
        (~F.col("old_value").eqNullSafe(F.col("total_line_value"))).alias("changed"),
    )
