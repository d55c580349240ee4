"""Tests for nested documents, using synthetic JSON lines."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    populate_store,
    create_df,
    create_request_log,
    collect_sorted_tuples,
)
from tillbook.operators import documents, histories, lookups
from tillbook.operators.documents import HISTORIES, SUPPLIERS
from tillbook.operators.nesting import (
    DOCUMENT_BYTES_SETTING,
    all_keys_fit_one_part,
    nest,
    nest_short,
)
from tillbook.plans import collections
from tillbook.session import TASK_ROWS_SETTING
from tillbook.sources.json_lines import export_json, parse_valid_documents
from tillbook.sources.store import Store


def create_json_lines_df(spark, *values):
    texts = [value if isinstance(value, str) else json.dumps(value) for value in values]
    rows = [(n, "file", text) for n, text in enumerate(texts, 1)]
    return create_df(spark, "line_no long, file_name string, line_text string", rows)


def create_long_document(spark):
    headers = create_df(spark, "key string", [("long",), ("empty",)])
    items = create_df(
        spark, "key string, n long", [("long", n) for n in range(400, 0, -1)]
    )
    return nest(headers, items, "key", ["n"], -F.col("n"), "items")


def test_sliced_key_produces_single_ordered_document(cramped):
    assert collect_sorted_tuples(create_long_document(cramped)) == [
        ("empty", []),
        ("long", list(range(-1, -401, -1))),
    ]


def test_oversized_document_raises_error(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "16")
    session.conf.set(DOCUMENT_BYTES_SETTING, "1000")
    with pytest.raises(PySparkException, match="the document of long is too large"):
        create_long_document(session).collect()


@pytest.mark.parametrize(("rows_per_task", "partitions"), [(100_000, 8), (900, 3)])
def test_large_sale_is_stored_and_exported_as_single_document(
    spark, tmp_path, rows_per_task, partitions
):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, rows_per_task)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    quantities = list(range(25_000))
    store = populate_store(
        Store(session, str(tmp_path / "store")),
        shop_customer=[(1, "Ada", "a@x.test")],
        shop_sale=[("T", None, 1, Decimal(25_000))],
        shop_sale_product=[(n, "T", "K", n, Decimal(1)) for n in quantities],
        shop_product=[("K", "Lamp", None, Decimal(5))],
    )
    snapshot = collections.stage_history_sync(store.begin()).publish()
    [history] = snapshot.read(HISTORIES.table).collect()
    assert [item.quantity for item in history.product_history] == quantities

    [report] = histories.build_nested_reports(snapshot.read(HISTORIES.table)).collect()
    assert [
        [item.quantity for item in sale.products] for sale in report.transactions
    ] == [quantities]
    assert report.total_spent == 25_000

    export_json(documents.sale_documents(snapshot.shop), str(tmp_path / "export"))
    files = (tmp_path / "export").glob("*.json")
    [sale] = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert [item["quantity"] for item in sale.pop("items")] == quantities
    assert list(sale) == [
        "transaction_id",
        "customer_email",
        "customer_name",
        "sale_date",
        "total",
    ]


def test_report_groups_purchases_by_transaction_in_first_seen_order(spark):
    purchases = [
        ("B", "day 1", "K", 1),
        ("A", "day 2", "L", 2.5),
        ("B", "day 3", "M", None),
    ]
    fields = ("transaction_id", "date", "product_sku", "total_line_value")
    history = {
        "customer_email": "a",
        "product_history": [dict(zip(fields, p)) for p in purchases],
    }
    parsed_df = parse_valid_documents(
        create_json_lines_df(spark, history, {"customer_email": "b"})
    )
    histories_df = documents.deduplicate_documents(parsed_df, HISTORIES)
    report, empty_report, missing_report = (
        histories.get_report_by_email(histories_df, email) for email in "abA"
    )
    assert missing_report is None
    grouped = [
        (
            t["transaction_id"],
            t["date"],
            [p["product_sku"] for p in t["products"]],
            t["total"],
        )
        for t in report["transactions"]
    ]
    assert grouped == [("B", "day 1", ["K", "M"], 1), ("A", "day 2", ["L"], 2.5)]
    assert (
        report["total_spent"],
        empty_report["total_spent"],
        empty_report["transactions"],
    ) == (3.5, 0, [])


def test_sync_leaves_other_documents_unchanged(spark, store):
    populate_store(
        store,
        shop_customer=[(1, "Ada", "a@x.test")],
        shop_sale=[("T", None, 1, None)],
        shop_sale_product=[(1, "T", "K", 2, Decimal(8))],
        shop_product=[("K", "Lamp", None, Decimal(5))],
    )
    nonconforming_json = (
        '{"customer_email": "b@x.test", "note": 1, "product_history": [5]}'
    )
    lines = create_json_lines_df(
        spark, {"customer_email": "a@x.test"}, nonconforming_json, "["
    )
    collections.stage_import(store.begin(), HISTORIES, lines).publish()
    customers = create_df(spark, "customer_email string", [("A@X.TEST",)])
    snapshot = collections.stage_history_sync(store.begin(), customers).publish()
    rebuilt, unchanged = (
        snapshot.read(HISTORIES.table).orderBy("customer_email").collect()
    )
    assert rebuilt.last_synced and rebuilt.product_history[0].total_line_value == 8
    assert (unchanged.source_json, unchanged.last_synced) == (nonconforming_json, None)
    rejected_df = snapshot.read(collections.REJECTED_LINES)
    assert collect_sorted_tuples(rejected_df, "line_no", "reason") == [
        (3, "not_object")
    ]


def test_append_preserves_existing_documents_and_quarantines_rejected_lines(
    spark, store
):
    def create_supplier(email: str, name: str) -> dict:
        products = [{"product_sku": "K"}]
        return {
            "supplier_email": email,
            "supplier_name": name,
            "products_supplied": products,
        }

    for batch in (
        [create_supplier("a", "First")],
        [
            create_supplier("a", "Again"),
            create_supplier("b", ""),
            create_supplier("c", "New"),
        ],
    ):
        draft = store.begin()
        collections.stage_insert(draft, SUPPLIERS, create_json_lines_df(spark, *batch))
        snapshot = draft.publish()
    stored_rows = collect_sorted_tuples(
        snapshot.read(SUPPLIERS.table), "supplier_name", "products_supplied.product_sku"
    )
    assert stored_rows == [("First", ["K"]), ("New", ["K"])]
    rejected_rows = collect_sorted_tuples(
        snapshot.read(collections.REJECTED_LINES), "line_no", "reason"
    )
    assert rejected_rows == [(1, "duplicate"), (2, "invalid")]


def test_lookup_returns_full_document(spark):
    line = {"supplier_email": "a", "products_supplied": [{"product_sku": "K"}, 7]}
    suppliers_df = documents.deduplicate_documents(
        parse_valid_documents(create_json_lines_df(spark, line)), SUPPLIERS
    )
    requests_df = create_request_log(
        spark, [("supplier", "get", {"path_key": key}) for key in "aA"]
    )
    result_df = lookups.find_by_key(requests_df, suppliers_df, SUPPLIERS.key)
    assert collect_sorted_tuples(result_df, "seq", "products_supplied") == [
        (1, [("K", None, None), None]),
        (2, None),
    ]


def test_nest_short_matches_nest_when_no_slicing_is_needed(cramped):
    headers = create_df(cramped, "key string", [("full",), ("bare",), (None,)])
    rows = [("full", [None, 2, 1][n % 3], n) for n in range(16)] + [
        (None, 0, 16),
        ("stray", 0, 17),
    ]
    items = create_df(cramped, "key string, day int, n int", rows)
    assert all_keys_fit_one_part(items, "key") and not all_keys_fit_one_part(
        items.fillna("full", "key"), "key"
    )
    expected_order = [*range(0, 16, 3), *range(2, 16, 3), *range(1, 16, 3)]
    for nest_func in (nest, nest_short):
        nested_df = nest_func(headers, items, "key", ["day", "n"], F.col("n"), "items")
        assert collect_sorted_tuples(nested_df) == [
            (None, [16]),
            ("bare", []),
            ("full", expected_order),
        ]
