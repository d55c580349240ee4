"""Tests for bucket pruning and correctness of small batches on a store with many buckets.

The shop data is synthetic. Tests share it, just as production jobs share a store.
"""

from contextlib import contextmanager
from datetime import date, datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_dicts,
    populate_store,
    create_request_log,
    table,
    collect_sorted_tuples,
)
from tillbook.operators import histories
from tillbook.operators.documents import HISTORIES
from tillbook.operators.entities import PRODUCT
from tillbook.plans import (
    keyed,
    loading,
    upkeep,
)
from tillbook.plans.changes import (
    ENTITIES,
    get_required_layout,
    stage_bulk_change,
    stage_change_log,
)
from tillbook.plans.keyed import ACCOUNTS, PURCHASES, KeyedShop
from tillbook.shop import CUSTOMERS, LINES, PRODUCTS, SALES, STOCK, SUPPLIERS
from tillbook.sources.store import Store
from tillbook.sources.stored_table import Table

pytestmark = pytest.mark.slow

SIZE = 1500
EMAIL_KEYED_TABLES = (ACCOUNTS.name, PURCHASES.name, HISTORIES.table)


def incompressible_text(n: int) -> str:
    """Return text that compresses poorly, so only a few rows are needed to fill a bucket."""
    return sha256(str(n).encode()).hexdigest()


def email(n: int) -> str:
    return f"C{n}@x.test"


def supplier_email(n: int) -> str:
    return f"{incompressible_text(n)}@x.test"


def create_single_row_ledger(
    store: Store, transaction_id: str, customer_email: str, sku: str, supplier: str
):
    """Create a typed ledger with one row: quantity 2, line total 8."""
    customer_fields = ("Name", customer_email, "Calle 1 Lima", "0300")
    row = (
        1,
        transaction_id,
        "2025-01-01",
        *customer_fields,
        "Light",
        sku,
        "Lamp",
        "4",
        "2",
        "8",
        "Maker",
        supplier,
    )
    return loading.materialize_typed_ledger(table(store.spark, "ledger_rows", [row]))


def order(seq: int, customer_id: int, sku: str):
    return (
        "sale",
        "create",
        {"seq": seq, "customer_email": email(customer_id), "products": [(sku, 2)]},
    )


def run(store: Store, stage, *inputs):
    stage(draft := store.begin(), *inputs)
    return draft.publish()


@contextmanager
def reading_one_bucket_of(store: Store, *names: str):
    """Assert that the block reads one of several buckets per named table and no other large table."""
    tables_before = store.snapshot().tables
    parts_read = set()
    original_read = Table.read

    def spy_read(stored_table: Table, spark, parts=None):
        parts_read.update(stored_table.parts if parts is None else parts)
        return original_read(stored_table, spark, parts)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        yield
    for name in {
        *names,
        *EMAIL_KEYED_TABLES,
        CUSTOMERS,
        LINES,
        PRODUCTS,
        SALES,
        STOCK,
        SUPPLIERS,
    }:
        buckets_read = {
            part.bucket for part in tables_before[name].parts if part in parts_read
        }
        assert tables_before[name].buckets > 2 and len(buckets_read) == (
            name in names
        ), name


def assert_history_is_current(
    store: Store, customer_email: str, item_count: int
) -> None:
    snapshot = store.snapshot()
    stored, rebuilt = (
        collect_dicts(
            df.filter(F.col(HISTORIES.key) == customer_email).drop("last_synced")
        )
        for df in (
            snapshot.read(HISTORIES.table),
            histories.build_histories_from_tables(snapshot.shop),
        )
    )
    assert stored == rebuilt and len(stored[0][HISTORIES.items]) == item_count


def assert_derived_tables_are_current(store: Store) -> None:
    draft = store.begin()
    for derived in (ACCOUNTS, PURCHASES):
        assert derived.is_current(draft)
        assert collect_sorted_tuples(
            draft.base.read(derived.name)
        ) == collect_sorted_tuples(derived.build(draft.base.shop))


def assert_indexes_are_current(store: Store) -> None:
    assert_derived_tables_are_current(store)
    draft = store.begin()
    for index in (
        keyed.SUPPLIER_IDS,
        keyed.SALE_COUNTS,
        keyed.LINE_COUNTS,
        keyed.LINE_SALES,
    ):
        entries = draft.base.read(index.name)
        if "count" in entries.columns:
            entries = entries.groupBy(index.key).sum("count")
        assert index.is_current(draft) and collect_sorted_tuples(
            entries
        ) == collect_sorted_tuples(index.build(draft.base.shop))


def get_request_outcomes(
    store: Store, entity, *requests: tuple[str, dict]
) -> list[str]:
    log = create_request_log(
        store.spark, [(entity.name, *request) for request in requests]
    )
    (steps,) = stage_change_log(draft := store.begin(), log, [entity])
    draft.publish()
    return [outcome for _, outcome in collect_sorted_tuples(steps, "seq", "outcome")]


def test_product_can_be_deleted_after_its_last_sale_line_is_reassigned(store):
    populate_store(
        store,
        shop_product=[("K1",), ("K2",)],
        shop_sale_product=[(1, "X1", "K1", 1, None)],
    )
    run(store, keyed.lay_out, *get_required_layout(ENTITIES))
    change = (1, datetime(2025, 4, 1), "update", 1, None, ("X1", "K2", 1, None))
    run(store, upkeep.stage_sale_totals, table(store.spark, "line_changes", [change]))
    assert all(index.is_current(store.begin()) for index in keyed.INDEXES.values())
    deletes = [("delete", {"path_key": sku}) for sku in ("K1", "K2")]
    assert get_request_outcomes(store, PRODUCT, *deletes) == ["deleted", "referenced"]
