"""Maintain derived data: sale lines, sale totals and inventory valuation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillbook.operators import derived, histories
from tillbook.operators.ordering import highest_id
from tillbook.plans import keyed
from tillbook.plans.keyed import (
    LINE_COUNTS,
    LINE_ID_HIGH_WATER_MARK,
    LINE_SALES,
    PURCHASES,
    DerivedState,
    KeyedShop,
)
from tillbook.schemas import ID, TEXT, WIDE_MONEY, record
from tillbook.session import materialize_table
from tillbook.shop import CUSTOMERS, LINES, PRODUCTS, SALES, STOCK, Shop
from tillbook.sources.store import Draft, Snapshot

# The latest applied `seq` per line. Deleted lines stay as tombstones so late changes cannot restore them.
LINE_VERSIONS = "line_versions"
# Line count and line sum per sale, and whether any change has referenced the sale. Once referenced,
# a sale's total is derived from its lines.
SALE_SUMS = "sale_sums"
SUMS = DerivedState(SALE_SUMS, (LINES,))

_SUMS_SCHEMA = record(
    transaction_id=TEXT, line_count=ID, line_sum=WIDE_MONEY, is_touched=BooleanType()
)


class RowDelta(NamedTuple):
    """The rows that a batch removes from (`old`) and adds to (`new`) a table."""

    old: DataFrame
    new: DataFrame


def _stage_lines(draft: Draft, latest_changes: DataFrame) -> RowDelta:
    """Upsert or delete changed lines, keeping any bucketing by sale and otherwise bucketing by id.

    A change's old sale may be wrong or missing, so the line's current bucket is looked up.
    """
    table_metadata = draft.write().tables.get(LINES)
    line_ids = latest_changes.select("line_id")
    new_lines = derived.get_upserted_lines(latest_changes).drop("last_seq")
    deletes = latest_changes.filter(F.col("new_row").isNull())
    if table_metadata is None or table_metadata.key != "sale":
        old_lines = KeyedShop(draft).rows_with(LINES, line_ids)
        draft.upsert(LINES, new_lines, "line_id", deletes)
        return RowDelta(old_lines, new_lines)
    shop_before = KeyedShop(draft, LINE_SALES)
    candidates = shop_before.near(
        LINES, shop_before.rows_with(LINE_SALES.name, line_ids).select("sale")
    )
    old_lines = materialize_table(candidates.join(line_ids, "line_id", "left_semi"))
    with LINE_SALES.kept(draft):
        draft.upsert(LINES, new_lines, "line_id", old_lines, by="sale")
        draft.upsert(
            LINE_SALES.name, new_lines.select("line_id", "sale"), "line_id", deletes
        )
    return RowDelta(old_lines, new_lines)


def _stage_purchases(draft: Draft, shop_before: Shop, line_delta: RowDelta) -> None:
    changed_lines = line_delta.old.unionByName(line_delta.new)
    sales = shop_before.rows_with(
        SALES, changed_lines.selectExpr("sale AS transaction_id")
    )
    customers = shop_before.near(CUSTOMERS, sales.selectExpr("customer AS customer_id"))
    shop = shop_before.replacing(shop_sale=sales, shop_customer=customers)
    old, new = (
        histories.purchases(shop.replacing(shop_sale_product=df)) for df in line_delta
    )
    draft.upsert(PURCHASES.name, new, "line_id", old, by=PURCHASES.key)


def _stage_line_counts(draft: Draft, shop_before: Shop, line_delta: RowDelta) -> None:
    removed, added = (
        LINE_COUNTS.build(shop_before.replacing(shop_sale_product=df))
        for df in line_delta
    )
    draft.append(
        LINE_COUNTS.name,
        added.unionByName(removed.withColumn("count", -F.col("count"))),
    )


def _merge_line_changes(draft: Draft, changes: DataFrame) -> tuple[DataFrame, RowDelta]:
    line_ids = changes.select("line_id")
    versions = draft.base.read(
        LINE_VERSIONS, record(line_id=ID, last_seq=ID), keys=line_ids
    )
    latest_changes = materialize_table(
        derived.get_latest_line_changes(changes)
        .join(versions, "line_id", "left")
        .filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        .drop("last_seq")
    )
    has_high_water_mark = LINE_ID_HIGH_WATER_MARK.is_current(draft)
    with PURCHASES.kept(draft) as has_purchases, LINE_COUNTS.kept(draft) as has_counts:
        shop_before = (
            KeyedShop(draft, SALES, CUSTOMERS) if has_purchases else KeyedShop(draft)
        )
        line_delta = _stage_lines(draft, latest_changes)
        if has_purchases:
            _stage_purchases(draft, shop_before, line_delta)
        if has_counts:
            _stage_line_counts(draft, shop_before, line_delta)
    if has_high_water_mark:
        max_line_id = highest_id(line_delta.new.select("line_id")) or 0
        keyed.stage_line_id_high_water_mark(
            draft, max(shop_before.line_id_ceiling(), max_line_id)
        )
    draft.upsert(
        LINE_VERSIONS,
        latest_changes.selectExpr("line_id", "seq AS last_seq"),
        "line_id",
    )
    return latest_changes, line_delta


def stage_line_changes(draft: Draft, changes: DataFrame) -> DataFrame:
    """Merge changes into the sale lines and return those applied, excluding stale changes."""
    return _merge_line_changes(draft, changes)[0]


def touched_sales(snapshot: Snapshot) -> DataFrame:
    """Return the `transaction_id` and `line_count` of every sale referenced by a change so far."""
    affected_sums = snapshot.read(SALE_SUMS, _SUMS_SCHEMA).filter("is_touched")
    return affected_sums.select("transaction_id", "line_count")


def _update_sums_incrementally(
    shop_before: Shop, line_delta: RowDelta, zero_deltas: DataFrame
) -> DataFrame:
    """Return the affected sales' stored sums, minus the old lines and plus the new ones."""
    signed_deltas = derived.build_line_deltas(
        line_delta.old, -1
    ), derived.build_line_deltas(line_delta.new)
    net_deltas = materialize_table(
        derived.sum_deltas_by_sale(*signed_deltas, zero_deltas)
    )
    stored_sums = shop_before.rows_with(SALE_SUMS, net_deltas.select("transaction_id"))
    return materialize_table(derived.sum_deltas_by_sale(stored_sums, net_deltas))


def _recompute_sums(
    snapshot: Snapshot, latest_changes: DataFrame, zero_deltas: DataFrame
) -> DataFrame:
    """Recompute the sums of all sales from a full scan of their lines."""
    line_deltas = derived.build_line_deltas(
        derived.apply_line_changes(snapshot.shop.line, latest_changes)
    )
    prior_zero_deltas = derived.build_zero_deltas(touched_sales(snapshot))
    return materialize_table(
        derived.sum_deltas_by_sale(line_deltas, prior_zero_deltas, zero_deltas)
    )


def stage_sale_deltas(draft: Draft, changes: DataFrame) -> dict[str, RowDelta]:
    """Stage the same writes as `stage_sale_totals` and return the row deltas for lines and sales."""
    snapshot = draft.write()
    shop_before = KeyedShop(draft)
    has_sums = SUMS.is_current(draft)
    latest_changes, line_delta = _merge_line_changes(draft, changes)
    zero_deltas = derived.build_zero_deltas(derived.get_affected_sales(changes))
    if has_sums:
        sums = _update_sums_incrementally(shop_before, line_delta, zero_deltas)
        draft.upsert(SALE_SUMS, sums, "transaction_id")
    else:
        sums = _recompute_sums(snapshot, latest_changes, zero_deltas)
        draft.replace(SALE_SUMS, sums)
    SUMS.confirm(draft)
    affected_sums = sums.filter("is_touched")
    headers = shop_before.near(SALES, affected_sums.select("transaction_id"))
    updated_sales = derived.update_sale_totals(headers, affected_sums)
    with PURCHASES.kept(draft), keyed.growing(draft, {}):
        draft.upsert(SALES, updated_sales, "transaction_id")
    return {
        LINES: line_delta,
        SALES: RowDelta(
            headers.join(affected_sums, "transaction_id", "semi"), updated_sales
        ),
    }


def stage_sale_totals(draft: Draft, changes: DataFrame) -> Draft:
    """Merge changes into the sale lines and update the total of every affected sale.

    A previously affected sale is also refreshed when a change removes one of its lines without
    referencing the sale. Sums are maintained incrementally, so a batch reads only the buckets for
    its lines and sales. A full recompute runs the first time and after a load.
    """
    stage_sale_deltas(draft, changes)
    return draft


def stage_revaluation(draft: Draft, skus: DataFrame | None = None) -> Draft:
    """Revalue stock at current prices, optionally limited to the `product_sku` values in `skus`."""
    if skus is None:
        shop = draft.base.shop
        return draft.replace(STOCK, derived.revalue_stock(shop.stock, shop.product))
    shop = KeyedShop(draft, STOCK, PRODUCTS)
    current_stock, products = (
        shop.near(table, skus.select("product_sku")) for table in (STOCK, PRODUCTS)
    )
    return keyed.stage_stock(
        draft, derived.revalue_stock(current_stock, products, skus)
    )
