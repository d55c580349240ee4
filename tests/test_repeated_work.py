"""Tests that jobs run expensive steps once and only on rows that need them. All data is synthetic."""

import json
from decimal import Decimal
from hashlib import sha512

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    populate_store,
    create_df,
    create_request_log,
    table,
    collect_sorted_tuples,
)
from tillbook.operators import histories, lanes, sales
from tillbook.operators.change_log import ChangeLog
from tillbook.operators.documents import HISTORIES
from tillbook.plans import collections, keyed, loading, selling
from tillbook.plans.outcomes import REQUEST_OUTCOMES
from tillbook.sources import stored_table
from tillbook.sources.store import Store
from tillbook.sources.stored_table import BUCKET_BYTES_SETTING

pytestmark = pytest.mark.slow

# Initial stock: one lamp, one mat and plenty of nails.
SHOP = {
    "shop_customer": [(n, name, f"{name}@x.test") for n, name in enumerate("abc", 1)],
    "shop_product": [(sku, sku, None, Decimal(2)) for sku in ("lamp", "mat", "nail")],
    "shop_product_supplier": [(1, "lamp", 1, 1), (2, "mat", 1, 1), (3, "nail", 1, 99)],
}


def sale(customer: str, sku: str):
    return (
        "sale",
        "create",
        {"customer_email": f"{customer}@x.test", "products": [(sku, 1)]},
    )


def delete(customer: str):
    return "customer", "delete", {"path_key": f"{customer}@x.test"}


def run(store: Store, stage, *inputs):
    stage(draft := store.begin(), *inputs)
    return draft.publish()


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function and records each call's positional arguments."""

    def spy_on(target, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy_on


def test_dependent_stockouts_and_deletes_are_resolved_with_one_plan(store, watch):
    requests, outcomes = zip(
        (sale("a", "lamp"), "inserted"),
        (sale("b", "lamp"), "insufficient_stock"),
        (delete("b"), "deleted"),
        (sale("b", "mat"), "unknown_customer"),
        (sale("c", "mat"), "inserted"),
        (delete("c"), "referenced"),
        (sale("c", "nail"), "inserted"),
        (sale("b", "nail"), "unknown_customer"),
    )
    plan_calls = watch(lanes, "plan_lanes")
    snapshot = run(
        populate_store(store, **SHOP),
        selling.stage_replay,
        create_request_log(store.spark, requests),
    )
    assert collect_sorted_tuples(
        snapshot.read(REQUEST_OUTCOMES), "seq", "outcome"
    ) == list(enumerate(outcomes, 1))
    assert collect_sorted_tuples(snapshot.shop.stock, "id", "quantity") == [
        (1, 0),
        (2, 0),
        (3, 98),
    ]
    assert len(plan_calls) == 1


def test_change_log_includes_sales_only_for_created_or_deleted_emails(store, watch):
    requests = [
        sale("a", "nail"),
        ("product", "update", {"path_key": "nail", "unit_price": Decimal(3)}),
        sale("d", "nail"),
        ("customer", "create", {"customer_email": "D@x.test", "customer_name": "d"}),
        sale("d", "nail"),
        sale("e", "nail"),
    ]
    steps_calls = watch(ChangeLog, "steps")
    result = selling.stage_replay(
        populate_store(store, **SHOP).begin(), create_request_log(store.spark, requests)
    )
    assert collect_sorted_tuples(
        result.booking.steps, "seq", "outcome", "customer_id", "total"
    ) == [
        (1, "inserted", 1, 2),
        (3, "unknown_customer", None, None),
        (5, "inserted", 4, 3),
        (6, "unknown_customer", None, None),
    ]
    assert sorted(
        seq
        for log, _ in steps_calls
        for (seq,) in collect_sorted_tuples(log.events, "seq")
    ) == [2, 3, 4, 5]


def incompressible_text(n: int) -> str:
    """Return text that compresses poorly, so only a few rows are needed to fill a bucket."""
    return sha512(str(n).encode()).hexdigest()


@pytest.fixture
def bucketed(spark, tmp_path) -> Store:
    """Create a store of 300 customers with one purchase each, far more than one bucket holds."""
    session, ids = spark.newSession(), range(300)
    session.conf.set(BUCKET_BYTES_SETTING, "40000")
    return populate_store(
        Store(session, str(tmp_path / "bucketed")),
        shop_product=SHOP["shop_product"],
        shop_customer=[(n, "Name", f"{incompressible_text(n)}@X.test") for n in ids],
        shop_sale=[
            (incompressible_text(-n) + incompressible_text(n + 300), None, n)
            for n in ids
        ],
        shop_sale_product=[
            (n, incompressible_text(-n) + incompressible_text(n + 300), "nail", 1)
            for n in ids
        ],
    )


def count_rows_written(write_calls: list[tuple], store: Store, column_ddl: str) -> int:
    """Count rows in the recorded Parquet writes where the given column is not null."""
    written_dfs = [
        store.spark.read.schema(column_ddl).parquet(path) for _, path in write_calls
    ]
    return sum(df.dropna(subset=df.columns[0]).count() for df in written_dfs)


def test_refresh_writes_each_history_once(bucketed, watch, monkeypatch):
    def refresh(customers) -> int:
        write_calls.clear()
        run(bucketed, collections.stage_fitting_histories, customers)
        return count_rows_written(write_calls, bucketed, "last_synced timestamp_ntz")

    # Limit the file count: in buckets this small, Parquet footers would be larger than the row data.
    monkeypatch.setattr(stored_table, "SHARES_PER_BUCKET", 2, raising=False)
    write_calls = watch(DataFrameWriter, "parquet")
    shop = bucketed.snapshot().shop
    assert refresh(shop.customer.filter("customer_id < 200")) == 200
    assert refresh(shop.customer.filter("customer_id >= 100")) == 300
    snapshot = bucketed.snapshot()
    stored_df = snapshot.read(HISTORIES.table)
    rebuilt_df = histories.build_histories_from_tables(shop)
    assert collect_sorted_tuples(
        stored_df.drop("last_synced")
    ) == collect_sorted_tuples(rebuilt_df.drop("last_synced"))
    lookup_keys = shop.customer.filter("customer_id = 7").select(HISTORIES.key)
    scanned_keys = collect_sorted_tuples(
        snapshot.read(HISTORIES.table, keys=lookup_keys), HISTORIES.key
    )
    assert (
        collect_sorted_tuples(lookup_keys)[0] in scanned_keys
        and len(scanned_keys) < 150
    )


def test_single_split_import_is_parsed_in_parallel_and_written_once(bucketed, watch):
    documents = [
        json.dumps({HISTORIES.key: incompressible_text(n), "note": "x" * 400})
        for n in range(600)
    ]
    rows = [(n, "histories.json", text) for n, text in enumerate(documents)]
    lines = create_df(
        bucketed.spark, "line_no long, file_name string, line_text string", rows
    )
    parse_calls = watch(collections, "parse_lines")
    write_calls = watch(DataFrameWriter, "parquet")
    snapshot = run(bucketed, collections.stage_import, HISTORIES, lines.coalesce(1))
    [(parser_input_df,)] = parse_calls
    assert max(
        collect_sorted_tuples(
            parser_input_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ) < (150,)
    assert count_rows_written(write_calls, bucketed, "source_json string") == 600
    assert snapshot.tables[HISTORIES.table].buckets > 2


def has_join(df) -> bool:
    return "Join" in df._jdf.queryExecution().optimizedPlan().toString()


def test_request_bodies_and_demands_are_materialized_once(store, watch):
    materialize_calls = watch(sales, "materialize")
    plan_calls = watch(lanes, "plan_lanes")
    log = create_request_log(
        store.spark, [sale("a", "lamp"), sale("b", "lamp"), sale("e", "nail")]
    )
    outcomes = run(populate_store(store, **SHOP), selling.stage_sales, log).read(
        REQUEST_OUTCOMES
    )
    rejected_sku = F.get_json_object("refused_request", "$.products[0].sku")
    assert collect_sorted_tuples(outcomes.select("seq", "outcome", rejected_sku)) == [
        (1, "inserted", None),
        (2, "insufficient_stock", "lamp"),
        (3, "unknown_customer", "nail"),
    ]
    assert sum("products" in df.columns for (df,) in materialize_calls) == 1
    assert not has_join(plan_calls[0][0])


def test_load_does_not_recompute_rows_to_find_max_ids(store, watch):
    customer_fields = ("d", "d@x.test", "Calle 1 Lima", "0300")
    line_fields = ("Light", "bulb", "Bulb", "4", "2", "8")
    row = (
        1,
        "X1",
        "2025-01-01",
        *customer_fields,
        *line_fields,
        "Maker",
        "maker@x.test",
    )
    run(populate_store(store, **SHOP), keyed.lay_out, *loading.LAYOUT)
    highest_id_calls = watch(keyed, "highest_id")
    run(
        store,
        loading.stage_merge,
        loading.materialize_typed_ledger(table(store.spark, "ledger_rows", [row])),
    )
    assert highest_id_calls and not any(has_join(ids) for (ids,) in highest_id_calls)
    shop = keyed.KeyedShop(store.begin())
    assert (
        shop.id_ceiling("shop_customer")
        == shop.id_ceiling("shop_product_supplier")
        == 4
    )


def test_history_is_sliced_only_for_hot_customer_keys(cramped, tmp_path, watch):
    store = populate_store(
        Store(cramped, str(tmp_path / "cramped")),
        **SHOP,
        shop_sale=[("long", None, 1), ("short", None, 2)],
        shop_sale_product=[(n, "long" if n else "short", "nail", n) for n in range(40)],
    )
    sliced_build_calls = watch(histories, "from_purchases")
    snapshot = run(
        store, collections.stage_fitting_histories, store.snapshot().shop.customer
    )
    assert collect_sorted_tuples(
        snapshot.read(HISTORIES.table), "customer_name", "product_history.quantity"
    ) == [
        ("a", list(range(1, 40))),
        ("b", [0]),
        ("c", []),
    ]
    assert [
        collect_sorted_tuples(customers, "customer_name")
        for customers, *_ in sliced_build_calls
    ] == [[("a",)]]


def test_derived_table_is_bucketed_in_single_write(bucketed, watch):
    write_calls = watch(DataFrameWriter, "parquet")
    snapshot = run(bucketed, keyed.lay_out, keyed.PURCHASES)
    assert len(write_calls) == 1 and snapshot.tables[keyed.PURCHASES.name].buckets > 2
    assert collect_sorted_tuples(
        snapshot.read(keyed.PURCHASES.name)
    ) == collect_sorted_tuples(histories.purchases(snapshot.shop))
