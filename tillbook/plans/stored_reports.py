"""Materialize the product and customer reports as tables, so readers avoid scanning the sales."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import reports
from tillbook.operators.joins import join_lookup
from tillbook.plans.keyed import DerivedState, KeyedShop
from tillbook.plans.upkeep import RowDelta, stage_sale_deltas, stage_sale_totals
from tillbook.session import run_concurrently
from tillbook.shop import CATEGORIES, CUSTOMERS, LINES, PRODUCTS, SALES
from tillbook.sources.store import Draft

PRODUCT_REPORT = "product_report"
CUSTOMER_REPORT = "customer_report"

_REPORTS = DerivedState(
    "stored reports", (CATEGORIES, PRODUCTS, CUSTOMERS, SALES, LINES)
)


def _stage_report_tables(draft: Draft, *builders: Callable[[], DataFrame]) -> Draft:
    product_report, customer_report = run_concurrently(draft.base.spark, *builders)
    _REPORTS.confirm(draft)
    return draft.replace(PRODUCT_REPORT, product_report).replace(
        CUSTOMER_REPORT, customer_report
    )


def stage_reports(draft: Draft) -> Draft:
    """Rebuild both reports from the source tables, including the draft's staged changes."""
    shop = draft.write().shop
    return _stage_report_tables(
        draft, lambda: reports.top_products(shop), lambda: reports.customer_totals(shop)
    )


def _to_signed_rows(delta: RowDelta) -> DataFrame:
    return delta.old.withColumn("sign", F.lit(-1)).unionByName(
        delta.new.withColumn("sign", F.lit(1))
    )


def stage_refresh(draft: Draft, line_changes: DataFrame) -> Draft:
    """Stage line changes, the affected sale totals and both reports for one atomic publish.

    Stored aggregates are updated incrementally from the batch's deltas, so no other sale or line is
    read. A single sale can change every rank, so the reports are re-ranked. They are fully rebuilt
    only if another job has modified the source tables since the last refresh.
    """
    if not _REPORTS.is_current(draft):
        return stage_reports(stage_sale_totals(draft, line_changes))
    snapshot = draft.write()
    shop_before = KeyedShop(draft)
    deltas = stage_sale_deltas(draft, line_changes)
    line_deltas = _to_signed_rows(deltas[LINES])
    sale_deltas = _to_signed_rows(deltas[SALES])
    headers = shop_before.near(SALES, line_deltas.selectExpr("sale AS transaction_id"))
    enriched_lines = join_lookup(
        line_deltas, headers, "sale", "transaction_id", "inner"
    )
    return _stage_report_tables(
        draft,
        lambda: reports.apply_product_deltas(
            snapshot.read(PRODUCT_REPORT), line_deltas
        ),
        lambda: reports.apply_customer_deltas(
            snapshot.read(CUSTOMER_REPORT), enriched_lines, sale_deltas
        ),
    )
