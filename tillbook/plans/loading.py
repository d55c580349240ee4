"""Load a flat ledger into a store, as either a full load or an incremental merge."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import histories
from tillbook.operators.documents import HISTORIES
from tillbook.operators.joins import join_lookup
from tillbook.operators.ledger import parse_ledger, get_invalid_rows, get_valid_rows
from tillbook.operators.normalize import normalize_ledger
from tillbook.plans import keyed
from tillbook.plans.keyed import (
    ACCOUNTS,
    ID_HIGH_WATER_MARKS,
    KEYS,
    PURCHASES,
    SUPPLIER_IDS,
    KeyedShop,
)
from tillbook.session import materialize, materialize_table
from tillbook.shop import CUSTOMERS, LINES, PRODUCTS, SALES, STOCK, Shop
from tillbook.sources.csv_ledger import parse_records, malformed, filter_well_formed
from tillbook.sources.store import Draft, Snapshot, Store
from tillbook.sources.tables import empty_shop
from tillbook.sources.text_files import read_lines

MALFORMED_RECORDS = "malformed_ledger_records"
UNUSABLE_ROWS = "unusable_ledger_rows"
MODES = ("full", "incremental", "new-sales")
# The layout that lets `stage_merge` read only the buckets its batch touches.
LAYOUT = (
    CUSTOMERS,
    PRODUCTS,
    STOCK,
    SALES,
    LINES,
    ACCOUNTS,
    SUPPLIER_IDS,
    *ID_HIGH_WATER_MARKS.values(),
)

# The tables that a merge upserts into; it only appends to the others.
_REFRESHED_TABLES = ("shop_sale", "shop_product_supplier")
_SALE_TABLES = ("shop_sale", "shop_sale_product")

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    ok: bool
    message: str


def materialize_typed_ledger(
    raw_ledger: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Parse and materialize the ledger once, so later steps read only the columns they need."""
    return materialize_table(parse_ledger(raw_ledger, *passthrough_columns))


def stage_full_load(
    draft: Draft, typed: DataFrame, on_progress: Callable[[str], None] = log.info
) -> Draft:
    """Overwrite the eight tables and purchase histories from `materialize_typed_ledger` output.

    Master tables are written before the much larger sales tables. `on_progress` runs in between.
    """
    ledger = get_valid_rows(typed)
    tables = normalize_ledger(ledger, empty_shop(ledger.sparkSession))
    for name in tables.keys() - _SALE_TABLES:
        draft.replace(name, tables[name])
    draft.write()
    on_progress("master tables written; writing sales and histories")
    for name in _SALE_TABLES:
        draft.replace(name, tables[name])
    draft.replace(HISTORIES.table, histories.build_histories_from_ledger(ledger))
    draft.key_by(HISTORIES.table, HISTORIES.key)
    return draft.replace(UNUSABLE_ROWS, get_invalid_rows(typed))


def _quarantine(draft: Draft, table: str, rows: DataFrame, skip_existing: bool) -> None:
    draft.append(
        table,
        rows.subtract(draft.base.read(table, rows.schema)) if skip_existing else rows,
    )


def _get_new_purchases(
    shop: Shop, tables: dict[str, DataFrame], new_sales: DataFrame
) -> DataFrame:
    """Return purchases from new lines and from stored orphan lines whose sale is in this batch."""
    sales = materialize_table(tables[SALES])
    orphan_lines = shop.rows_with(LINES, new_sales.selectExpr("transaction_id AS sale"))
    buyers = shop.near(CUSTOMERS, sales.selectExpr("customer AS customer_id"))
    batch = shop.replacing(
        shop_sale=sales,
        shop_sale_product=tables[LINES].unionByName(orphan_lines),
        shop_customer=tables[CUSTOMERS].unionByName(buyers),
    )
    return histories.purchases(batch)


def stage_merge(
    draft: Draft, typed: DataFrame, skip_known_sales: bool = False
) -> Draft:
    """Add a typed ledger's new entities and all its lines, and refresh totals and values.

    Loading the same rows twice duplicates their lines, unless `skip_known_sales` excludes all rows
    of already stored sales. If the store has `LAYOUT`, only cities and categories are read in full.
    Other stores are scanned, which is cheaper for a single load than building the layout.
    """
    shop = KeyedShop(draft)
    stored_sales = shop.near(SALES, typed.select("transaction_id"))
    if skip_known_sales:
        usable_id = F.when(F.col("usable"), F.col("transaction_id"))
        with_join_key = typed.withColumn("usable_id", usable_id)
        typed = materialize_table(
            join_lookup(
                with_join_key, stored_sales, "usable_id", "transaction_id", "anti"
            )
        )
    _quarantine(draft, UNUSABLE_ROWS, get_invalid_rows(typed), skip_known_sales)
    ledger = get_valid_rows(typed)
    if ledger.isEmpty():
        return draft
    tables = normalize_ledger(ledger, shop)
    if ID_HIGH_WATER_MARKS[STOCK].is_current(draft):
        # Materialize because these rows are read twice: to find the max id and to write them.
        tables[STOCK] = materialize(tables[STOCK])
    added = tables | {
        SALES: tables[SALES].join(stored_sales, "transaction_id", "left_anti")
    }
    keyed.advance_id_high_water_marks(draft, added)
    with keyed.growing(draft, added), PURCHASES.kept(draft) as has_purchases:
        for name, rows in tables.items():
            if name in _REFRESHED_TABLES:
                draft.upsert(name, rows, KEYS[name])
            else:
                draft.append(name, rows)
        if has_purchases:
            draft.append(PURCHASES.name, _get_new_purchases(shop, tables, added[SALES]))
    return draft


def load_csv(store: Store, lines: DataFrame, mode: str = "full") -> Snapshot:
    """Load the numbered lines of ledger CSV files in one of the `MODES`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    records = parse_records(lines).withColumn("seq", F.col("line_no"))
    typed = materialize_typed_ledger(records, "line_no", "malformed")
    draft = store.begin()
    if mode == "full":
        stage_full_load(draft, filter_well_formed(typed)).replace(
            MALFORMED_RECORDS, malformed(typed)
        )
    else:
        is_idempotent = mode == "new-sales"
        stage_merge(draft, filter_well_formed(typed), is_idempotent)
        _quarantine(draft, MALFORMED_RECORDS, malformed(typed), is_idempotent)
    return draft.publish()


def migrate(
    spark: SparkSession, csv_location: str, target: str, mode: str = "full"
) -> LoadReport:
    """Load CSV files into the store at `target`. A failure leaves the store unchanged."""
    try:
        snapshot = load_csv(Store(spark, target), read_lines(spark, csv_location), mode)
    except Exception as error:
        log.exception("loading %s failed", csv_location)
        return LoadReport(False, f"nothing was published: {error}")
    return LoadReport(True, f"published version {snapshot.version} of {target}")
