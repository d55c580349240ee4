"""Test store state after creates, updates and deletes. All people and companies are fictional."""

import json
from decimal import Decimal

from tests.support import populate_store, create_request_log, collect_sorted_tuples
from tillbook.operators import supplier_log
from tillbook.operators.entities import CUSTOMER, PRODUCT, SUPPLIER
from tillbook.plans.changes import AUDIT_LOG, stage_bulk_change, stage_change_log
from tillbook.plans.outcomes import REQUEST_OUTCOMES


def apply(store, requests, *entities):
    transaction = store.begin()
    stage_change_log(transaction, create_request_log(store.spark, requests), entities)
    return transaction.publish()


def read_outcomes(snapshot) -> list[str]:
    return [
        outcome
        for _, outcome in collect_sorted_tuples(
            snapshot.read(REQUEST_OUTCOMES), "seq", "outcome"
        )
    ]


def email_change_request(old: str, new: str):
    return (
        "supplier",
        "update",
        {"path_key": f"{old}@x.test", "supplier_email": f"{new}@x.test"},
    )


def test_rejected_requests_are_recorded_with_reason(store):
    requests = [
        ("product", "create", {"sku": "", "product_name": "Lamp"}),
        ("product", "delete", {"path_key": "unknown"}),
        ("supplier", "create", {}),
    ]
    outcomes_df = apply(store, requests, PRODUCT, SUPPLIER).read(REQUEST_OUTCOMES)
    assert collect_sorted_tuples(outcomes_df, "seq", "outcome", "errors") == [
        (1, "invalid", "sku_required,category_required,price_required"),
        (2, "not_found", ""),
        (3, "invalid", "email_required,name_required"),
    ]
    bodies = [
        json.loads(body)
        for _, body in collect_sorted_tuples(outcomes_df, "seq", "refused_request")
    ]
    assert bodies == [fields for *_, fields in requests]


def test_update_affects_all_matching_accounts_and_delete_only_the_first(store):
    accounts = [
        (n, "Ada", email, "1", None, None)
        for n, email in enumerate(["a@x.y", "A@x.y", "a@X.y"])
    ]
    populate_store(
        store,
        shop_customer=accounts,
        shop_sale=[("T1", None, 1, None), ("T2", None, 7, None)],
    )
    requests = [
        ("customer", "update", {"path_key": "A@X.Y", "customer_phone": ""}),
        ("customer", "delete", {"path_key": "a@x.y"}),
        ("customer", "delete", {"path_key": "a@x.y"}),
        (
            "customer",
            "create",
            {"customer_email": "b@x.y", "customer_name": "Bo", "city": 0},
        ),
    ]
    snapshot = apply(store, requests, CUSTOMER)
    assert read_outcomes(snapshot) == ["updated", "deleted", "referenced", "inserted"]
    customers = collect_sorted_tuples(
        snapshot.shop.customer, "customer_id", "customer_phone", "city"
    )
    assert customers == [(1, "", None), (2, "", None), (8, None, None)]


def test_recreated_product_does_not_inherit_old_values(store):
    populate_store(
        store, shop_category=[(1, "Tools")], shop_product=[("K", "Old", 1, Decimal(1))]
    )
    create_fields = {
        "sku": "K",
        "product_name": "New",
        "category_id": 1,
        "unit_price": Decimal("0.5"),
    }
    requests = [
        ("product", "update", {"path_key": "K", "unit_price": Decimal(9)}),
        ("product", "delete", {"path_key": "K"}),
        ("product", "update", {"path_key": "K", "product_name": "Ghost"}),
        ("product", "create", create_fields),
    ]
    snapshot = apply(store, requests, PRODUCT)
    assert collect_sorted_tuples(snapshot.shop.product) == [
        ("K", "New", 1, Decimal("0.5"))
    ]
    update_payload, delete_payload = [
        json.loads(payload)
        for _, payload in collect_sorted_tuples(
            snapshot.read(AUDIT_LOG), "seq", "payload"
        )
    ]
    assert (update_payload["before"]["unit_price"], update_payload["after"]) == (
        1,
        {"unit_price": 9},
    )
    assert delete_payload == update_payload["before"] | update_payload["after"]


def test_long_email_change_chains_converge_in_few_passes(store, monkeypatch):
    passes = []
    trace_keys = supplier_log.trace_keys
    monkeypatch.setattr(
        supplier_log, "trace_keys", lambda *args: passes.append(1) or trace_keys(*args)
    )
    chain_length = 60
    suppliers = [(n, "Queued", f"q{n}@x.test") for n in range(chain_length + 1)]
    populate_store(store, shop_supplier=[*suppliers, (100, "Rover", "r0@x.test")])
    valid_requests = [
        email_change_request(f"r{n}", f"r{n + 1}") for n in range(chain_length)
    ]
    unmatched_requests = [
        email_change_request(f"n{n}", f"n{n + 1}") for n in range(chain_length)
    ]
    conflicting_requests = [
        email_change_request(f"q{n + 1}", f"q{n}") for n in range(chain_length)
    ]
    snapshot = apply(
        store, valid_requests + unmatched_requests + conflicting_requests, SUPPLIER
    )
    expected = (
        ["updated"] * chain_length
        + ["not_found"] * chain_length
        + ["duplicate"] * chain_length
    )
    assert read_outcomes(snapshot) == expected
    assert collect_sorted_tuples(snapshot.shop.supplier) == [
        *suppliers,
        (100, "Rover", f"r{chain_length}@x.test"),
    ]
    assert len(passes) <= 6


def test_bulk_changes_are_audited_and_idempotent(spark, store):
    populate_store(
        store, shop_product=[("K", "Lamp", None, None), ("L", "Mat", None, None)]
    )
    requests = [
        ("product", "update", {"path_key": "K", "product_name": "Torch"}),
        ("product", "delete", {"path_key": "L", "performed_by": "clerk"}),
    ]
    for verb in ("update", "delete", "delete"):
        transaction = store.begin()
        stage_bulk_change(
            transaction, create_request_log(spark, requests), PRODUCT, verb
        )
        snapshot = transaction.publish()
    assert collect_sorted_tuples(snapshot.shop.product) == [("K", "Torch", None, None)]
    entries = collect_sorted_tuples(
        snapshot.read(AUDIT_LOG), "seq", "performed_by", "payload"
    )
    assert [(seq, actor) for seq, actor, _ in entries] == [(1, "system"), (2, "clerk")]
    patch = json.loads(entries[0][2])
    assert (patch["before"]["product_name"], patch["after"]) == (
        "Lamp",
        {"product_name": "Torch"},
    )
    assert json.loads(entries[1][2])["product_name"] == "Mat"
