"""Stage sale headers, lines, stock decrements and pending history syncs for one atomic publish.

A batch reads only the buckets for its sale ids, emails and SKUs, and never reads stored sale lines.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import derived, sale_bodies, sales, stock
from tillbook.operators.joins import join_aggregated, join_lookup
from tillbook.operators.nesting import nest
from tillbook.operators.ordering import number_rows
from tillbook.operators.replay import ReplayResult, replay
from tillbook.operators.requests import (
    extract_demands,
    get_entity_requests,
    get_item_skus,
)
from tillbook.operators.validation import is_valid
from tillbook.plans.changes import ENTITIES, get_required_layout, stage_applied_requests
from tillbook.plans.collections import stage_rejected_lines
from tillbook.plans.history_sync import stage_owed
from tillbook.plans.keyed import (
    ACCOUNTS,
    PURCHASES,
    KeyedShop,
    growing,
    stage_line_id_high_water_mark,
    stage_stock,
)
from tillbook.plans.outcomes import stage_outcomes, filter_unprocessed
from tillbook.plans.upkeep import SUMS
from tillbook.schemas import ID, TEXT, record
from tillbook.session import run_concurrently, materialize, materialize_table
from tillbook.shop import LINES, PRODUCTS, SALES, STOCK
from tillbook.sources.json_lines import parse_lines
from tillbook.sources.store import Draft

# The stock row allocated to each sale line and to each standalone demand.
SALE_MOVEMENTS = "sale_movements"
DEMAND_OUTCOMES = "demand_outcomes"
CART_ORDERS = "cart_orders"
# Every processed raw sale body, keyed by transaction id even if no sale was created.
BODY_OUTCOMES = "sale_body_outcomes"
# Every fully processed file of sale bodies.
BODY_FILES = "sale_body_files"

# The layout that `stage_replay` needs for bucket pruning.
REPLAY_LAYOUT = (*get_required_layout(ENTITIES), SALES)

_BODY_FILE_SCHEMA = record(file_name=TEXT, line_count=ID)


def _build_sales_shop(draft: Draft) -> KeyedShop:
    return KeyedShop(draft, ACCOUNTS, PRODUCTS, STOCK, SALES)


def _stage_booking(draft: Draft, booking: sales.BookingResult) -> None:
    with PURCHASES.kept(draft) as has_purchases, SUMS.kept(draft) as has_sums:
        with growing(draft, {SALES: booking.sales, LINES: booking.lines}):
            draft.append(SALES, booking.sales).append(LINES, booking.lines)
        if has_purchases:
            draft.append(PURCHASES.name, booking.purchases.drop("seq"))
        if has_sums:
            draft.append(
                SUMS.name,
                derived.sum_deltas_by_sale(derived.build_line_deltas(booking.lines)),
            )
    stage_line_id_high_water_mark(draft, booking.line_id_ceiling)
    draft.append(SALE_MOVEMENTS, booking.movements)
    stage_stock(draft, booking.stock)
    stage_owed(draft, booking.inserted)


def book_sales(
    draft: Draft, request_log: DataFrame, settle: sales.SettleFn = stock.settle_in_order
) -> sales.BookingResult:
    """Stage unprocessed sale requests, applying each one atomically."""
    requests = get_entity_requests(
        filter_unprocessed(request_log, draft.base), "sale", "create"
    )
    sales_shop = KeyedShop(draft, SALES)
    orders, shop = run_concurrently(
        draft.base.spark,
        lambda: sales.build_orders_from_requests(requests, sales_shop),
        lambda: KeyedShop(draft, ACCOUNTS, PURCHASES, PRODUCTS, STOCK),
    )
    booking = sales.record(orders, shop, settle)
    _stage_booking(draft, booking)
    stage_outcomes(draft, "sale", booking.steps, F.col("customer_email"))
    return booking


def stage_sales(
    draft: Draft, request_log: DataFrame, settle: sales.SettleFn = stock.settle_in_order
) -> DataFrame:
    """Run `book_sales` and return only the requests with their outcomes."""
    return book_sales(draft, request_log, settle).steps


def _stage_ordered_bodies(
    draft: Draft, bodies: DataFrame, sale_date: date | None
) -> DataFrame:
    shop = _build_sales_shop(draft)
    if draft.base.has(BODY_OUTCOMES):
        processed = draft.base.read(BODY_OUTCOMES, keys=bodies.select("transaction_id"))
        bodies = bodies.join(processed, "transaction_id", "left_anti")
    decoded = materialize_table(sale_bodies.decode_sale_bodies(parse_lines(bodies)))
    requests = sale_bodies.to_sale_requests(
        decoded, sale_date or datetime.now(timezone.utc).date()
    )
    booking = sales.record(sales.build_orders_from_requests(requests, shop), shop)
    _stage_booking(draft, booking)

    booked = booking.steps.select("seq", "outcome", *sales.RECEIPT_COLUMNS[1:])
    outcome = F.coalesce(F.nullif("status", F.lit("ok")), "outcome", F.lit("exists"))
    steps = materialize_table(
        decoded.join(booked, "seq", "left").withColumn("outcome", outcome)
    )
    draft.append(
        BODY_OUTCOMES,
        steps.select(*sales.RECEIPT_COLUMNS, "line_no", "file_name", "outcome"),
    )
    draft.key_by(BODY_OUTCOMES, "transaction_id")
    rejected = steps.filter(~F.col("outcome").isin("inserted", "exists"))
    stage_rejected_lines(
        draft, "sale_bodies", rejected.withColumnRenamed("outcome", "reason")
    )
    return sales.build_receipts(steps, "line_no")


def stage_bodies(
    draft: Draft, lines: DataFrame, sale_date: date | None = None
) -> DataFrame:
    """Decode raw JSON sale bodies and stage the new ones in line order, dated today by default.

    Malformed or rejected bodies are quarantined. Returns the new bodies with their `outcome`,
    plus a receipt when the outcome is 'inserted'.
    """
    bodies = sale_bodies.with_transaction_ids(lines).withColumn("seq", F.col("line_no"))
    return _stage_ordered_bodies(draft, bodies, sale_date)


def stage_body_files(
    draft: Draft, lines: DataFrame, sale_date: date | None = None
) -> DataFrame:
    """Stage whole files as in `stage_bodies`, ordering the files by their first line.

    Files are deduplicated by name: a processed file is skipped even if its contents have changed.
    """
    processed_files = draft.base.read(
        BODY_FILES, _BODY_FILE_SCHEMA, lines.select("file_name")
    )
    new_lines = join_lookup(
        lines, processed_files, "file_name", how="left_anti"
    ).dropDuplicates(["line_no"])
    bodies = number_rows(
        sale_bodies.with_transaction_ids(new_lines), ["first_line", "line_no"], "seq"
    )
    files = bodies.groupBy("file_name").agg(F.count("*").alias("line_count"))
    draft.append(BODY_FILES, files).key_by(BODY_FILES, "file_name")
    return _stage_ordered_bodies(draft, bodies, sale_date)


def stage_checkout(draft: Draft, request_log: DataFrame) -> DataFrame:
    """Stage one sale per customer email from the unprocessed cart lines.

    Returns the lines with their `item_no` and their order's `outcome` and `total`. `item_no` is
    null if the line itself fails validation or its sale already exists (outcome 'exists').
    """
    requests = get_entity_requests(
        filter_unprocessed(request_log, draft.base), "cart", "add"
    )
    shop = _build_sales_shop(draft)
    lines = materialize(sales.validate_cart_lines(requests))
    orders = sales.build_orders_from_carts(lines, shop)
    booking = sales.record(orders, shop)
    _stage_booking(draft, booking)

    outcomes = booking.steps.select(
        "seq", "customer_email", "outcome", "errors", "total"
    )
    item = F.struct("sku", F.col("requested").alias("quantity"))
    draft.append(
        CART_ORDERS, nest(outcomes, orders.items, "seq", ["line_seq"], item, "products")
    )
    line_outcomes = join_aggregated(
        orders.items.select("seq", "line_seq", "item_no"), outcomes, "seq"
    ).select(F.col("line_seq").alias("seq"), "item_no", "outcome", "total")
    outcome = F.when(is_valid(), F.coalesce("outcome", F.lit("exists"))).otherwise(
        "invalid"
    )
    steps = lines.join(line_outcomes, "seq", "left").withColumn("outcome", outcome)
    stage_outcomes(draft, "cart", steps, F.col("customer_email"))
    return steps


def stage_allocation(draft: Draft, request_log: DataFrame) -> DataFrame:
    """Allocate stock to each unprocessed demand individually and return the outcomes."""
    requests = get_entity_requests(
        filter_unprocessed(request_log, draft.base, DEMAND_OUTCOMES), "sale", "create"
    )
    shop = KeyedShop(draft, STOCK, PRODUCTS)
    demands = materialize(extract_demands(requests))
    current_stock, products = (
        shop.near(table, get_item_skus(demands)) for table in (STOCK, PRODUCTS)
    )
    movements = stock.allocate(demands, current_stock)
    draft.append(DEMAND_OUTCOMES, movements)
    stage_stock(draft, stock.get_updated_stock(current_stock, products, movements))
    return movements


def stage_replay(draft: Draft, request_log: DataFrame) -> ReplayResult:
    """Replay unprocessed changes and sales in order, so each sees the effects of earlier ones."""
    result = replay(
        filter_unprocessed(request_log, draft.base), _build_sales_shop(draft)
    )
    for entity, applied in result.changes.items():
        stage_applied_requests(draft, entity, applied)
    _stage_booking(draft, result.booking)
    stage_outcomes(draft, "sale", result.booking.steps, F.col("customer_email"))
    return result
