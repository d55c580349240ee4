"""Tests for the state of the store after recording sales or replaying a full request log."""

import json
from decimal import Decimal

import pytest
from tests.support import populate_store, create_request_log, collect_sorted_tuples
from tillbook import cli
from tillbook.plans import selling, upkeep
from tillbook.plans.changes import AUDIT_LOG
from tillbook.plans.collections import REJECTED_LINES
from tillbook.plans.outcomes import REQUEST_OUTCOMES
from tillbook.queries import _inputs
from tillbook.queries.sales import checkout_carts
from tillbook.schemas import SHOP_TABLES
from tillbook.sources.store import Store, read_shop

pytestmark = pytest.mark.slow

# Synthetic shop data with only one lamp in stock.
SMALL_SHOP = {
    "shop_customer": [(n, name, f"{name}@x.test") for n, name in enumerate("abc", 1)],
    "shop_product": [("K", "Lamp", None, Decimal(5)), ("L", "Mat", None, Decimal(2))],
    "shop_product_supplier": [(1, "K", 1, 1, Decimal(99)), (2, "L", 1, 8, Decimal(99))],
}


def sale(customer: str, sku: str = "K"):
    return (
        "sale",
        "create",
        {"customer_email": f"{customer}@x.test", "products": [(sku, 1)]},
    )


@pytest.fixture(scope="module")
def replayed(spark, dirty_folder, tmp_path_factory):
    """Return a snapshot of the store after replaying the same log twice."""
    root = str(tmp_path_factory.mktemp("replayed"))
    assert cli.main(["adopt", dirty_folder, root]) == 0
    for _ in range(2):
        assert cli.main(["replay", f"{dirty_folder}/api_requests.parquet", root]) == 0
    return Store(spark, root).snapshot()


@pytest.mark.parametrize(
    ("stage", "adopted"),
    [
        (selling.stage_sales, None),
        (selling.stage_sales, SHOP_TABLES),
        (selling.stage_checkout, SHOP_TABLES),
        (selling.stage_replay, SHOP_TABLES),
    ],
)
def test_recording_sales_is_idempotent_after_import_into_new_store(
    store, tmp_path, stage, adopted
):
    cart_request = (
        "cart",
        "add",
        {"customer_email": "b@x.test", "sku": "L", "quantity": 1},
    )
    log = create_request_log(store.spark, [sale("a", "L"), cart_request])

    def apply_log_and_collect(target: Store) -> list:
        stage(draft := target.begin(), log)
        shop = draft.publish().shop
        return [
            collect_sorted_tuples(table) for table in (shop.sale, shop.line, shop.stock)
        ]

    first_result = apply_log_and_collect(populate_store(store, **SMALL_SHOP))
    new_store = Store(store.spark, str(tmp_path / "successor"))
    new_store.adopt(store.root, adopted)
    assert (
        len(first_result[0]) == 1 and apply_log_and_collect(new_store) == first_result
    )


def test_replay_resolves_dependencies_between_sales_and_deletes(spark, store):
    def create_delete_request(customer: str):
        return "customer", "delete", {"path_key": f"{customer}@x.test"}

    price_update = "product", "update", {"path_key": "L", "unit_price": Decimal(3)}
    requests = [
        sale("a"),
        sale("b"),
        create_delete_request("a"),
        create_delete_request("b"),
        sale("b", "L"),
        price_update,
        sale("a", "L"),
    ]
    draft = populate_store(store, **SMALL_SHOP).begin()
    selling.stage_replay(draft, create_request_log(spark, requests))
    snapshot = draft.publish()
    outcomes = collect_sorted_tuples(snapshot.read(REQUEST_OUTCOMES), "seq", "outcome")
    assert [outcome for _, outcome in outcomes] == [
        "inserted",
        "insufficient_stock",
        "referenced",
        "deleted",
        "unknown_customer",
        "updated",
        "inserted",
    ]
    assert collect_sorted_tuples(
        snapshot.shop.stock, "quantity", "total_line_value"
    ) == [(0, 0), (7, 21)]


def test_checkout_preserves_existing_lines_and_assigns_unique_ids(
    store, sample_root, monkeypatch
):
    folder = str(sample_root / "sf0.001")
    monkeypatch.setattr(_inputs, "new_store", lambda _: store)
    inserted_count = (
        checkout_carts(store.spark, folder).filter("outcome = 'inserted'").count()
    )
    before_df = read_shop(store.spark, folder).line
    after_df = store.snapshot().shop.line
    assert inserted_count and before_df.exceptAll(after_df).isEmpty()
    assert (
        after_df.select("line_id").distinct().count()
        == after_df.count()
        == before_df.count() + inserted_count
    )


def test_checkout_converts_cart_to_single_nested_order(spark, store):
    lines = [("L", 2), ("K", 0), ("K", 1), ("L", 3)]
    cart_requests = [
        (
            "cart",
            "add",
            {"customer_email": "a@x.test", "sku": sku, "quantity": quantity},
        )
        for sku, quantity in lines
    ]
    draft = populate_store(store, **SMALL_SHOP).begin()
    selling.stage_checkout(draft, create_request_log(spark, cart_requests))
    snapshot = draft.publish()
    order = snapshot.read(selling.CART_ORDERS).first()
    assert (order.total, order.products) == (15, [("L", 2), ("K", 1), ("L", 3)])
    rejected_df = snapshot.read(REQUEST_OUTCOMES).filter("outcome != 'inserted'")
    assert collect_sorted_tuples(rejected_df, "seq", "errors") == [
        (2, "quantity_invalid")
    ]
    assert collect_sorted_tuples(snapshot.shop.stock, "id", "quantity") == [
        (1, 0),
        (2, 3),
    ]


def test_inventory_revaluation_updates_only_selected_skus(store):
    draft = populate_store(store, **SMALL_SHOP).begin()
    upkeep.stage_revaluation(draft, draft.base.shop.product.filter("product_sku = 'L'"))
    assert collect_sorted_tuples(
        draft.publish().shop.stock, "id", "total_line_value"
    ) == [(1, 99), (2, 16)]
