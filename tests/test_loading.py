"""Tests for loading files from disk against hand-computed results. The ledger is synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_same_rows,
    collect_dicts,
    populate_store,
    run_sql,
    run_statement,
    table,
    collect_sorted_tuples,
)
from tillbook import cli
from tillbook.operators import histories, normalize, reports
from tillbook.plans import loading
from tillbook.queries import documents, ledger
from tillbook.schemas import SHOP_TABLES
from tillbook.sources.store import Store
from tillbook.sources.tables import read_table
from tillbook.sources.text_files import read_lines

HEADER = (
    "transaction_id,date,customer_name,customer_email,customer_address,customer_phone,"
    "product_category,product_sku,product_name,unit_price,quantity,total_line_value,"
    "supplier_name,supplier_email"
)
RECORDS = [
    'X1,2024-01-05,Ada,ada@x.test,Calle #2 Lima,0300,Tools,K1,"Panel 7""",10,2,20,North,n@x.test',
    "X1,2024-01-05,Ada,ada@x.test,Calle 1 #2-3 Lima,0300,Home,K2,Lamp,5,1,5,North,n@x.test",
    "X2,2024-01-07,Bo,bo@x.test,Av 9 Santa Marta,0301,Tools,K1,Panel,12,3,36,South,s@x.test",
    "X3,2024-01-06,Ada B,ada@x.test,Calle 4 Quito,0300,Tools,K1,Panel,10,4,40,North,n@x.test",
    "X4,2024-01-08, Cy ,cy@x.test,,0302,Home,K2,Lamp,5,2.9,10,South,s@x.test",
    "",
    "X5,2024-01-09,short",
    "X6,soon,Di,di@x.test,,0303,Home,K2,Lamp,$5,1,5,South,s@x.test",
]


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("csv")
    (folder / "a.csv").write_text(
        "\r\n".join([HEADER, *RECORDS[:3]]), encoding="utf-8-sig"
    )
    (folder / "b.csv").write_text("\n".join([HEADER, *RECORDS[3:]]))
    return str(folder)


@pytest.fixture(scope="module")
def loaded(spark, csv_folder, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    populate_store(store, shop_city=[(9, "Stale")])
    assert cli.main(["migrate", csv_folder, store.root]) == 0
    return store


def test_only_incremental_mode_duplicates_lines_on_reload(spark, store, csv_folder):
    for _ in range(2):
        assert loading.migrate(spark, csv_folder, store.root, "new-sales").ok
    tables = ("shop_sale_product", loading.MALFORMED_RECORDS, loading.UNUSABLE_ROWS)
    assert [store.snapshot().read(name).count() for name in tables] == [5, 1, 1]
    assert loading.migrate(spark, csv_folder, store.root, "incremental").ok
    shop = store.snapshot().shop
    assert shop.line.select("line_id").distinct().count() == 10
    assert collect_sorted_tuples(reports.dashboard_stats(shop)) == [(2, 3, 4, 222)]


def test_merging_two_batches_matches_full_load(spark, dirty_folder, tmp_path):
    ledger_df = loading.materialize_typed_ledger(
        read_table(spark, dirty_folder, "ledger_rows")
    )
    full_snapshot = loading.stage_full_load(
        Store(spark, f"{tmp_path}/whole").begin(), ledger_df
    ).publish()
    batched_store = Store(spark, f"{tmp_path}/parts")
    for batch_filter in (F.col("seq") < 100, F.col("seq") >= 100):
        loading.stage_merge(
            batched_store.begin(), ledger_df.filter(batch_filter)
        ).publish()
    for name in SHOP_TABLES:
        assert collect_sorted_tuples(
            batched_store.snapshot().read(name)
        ) == collect_sorted_tuples(full_snapshot.read(name))


def test_line_ids_stay_unique_near_int64_max(spark, store):
    max_id = 2**63 - 10
    shop = (
        populate_store(store, shop_sale_product=[{"line_id": max_id}]).snapshot().shop
    )
    ledger_df = table(spark, "ledger_rows", [{"seq": -5}, {"seq": 2**62}])
    assert collect_sorted_tuples(normalize.new_lines(ledger_df, shop), "line_id") == [
        (max_id + 1,),
        (max_id + 2,),
    ]


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    line_counts = {"a": 300, "b": 2500, "c": 900}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{name} {n}\n" for n in range(count)))
    expected = [
        f"{name} {n}" for name, count in line_counts.items() for n in range(count)
    ]
    lines = read_lines(session, str(tmp_path))
    assert collect_sorted_tuples(lines, "line_no", "line_text") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    ("folder", "query"),
    [
        ("ledger", ledger.csv_ledger_read),
        ("suppliers", documents.supplier_documents_read),
        ("audit", documents.audit_entries),
    ],
)
def test_raw_files_and_archived_lines_produce_same_results(
    spark, dirty_folder, tmp_path, folder, query
):
    lines = run_sql(
        dirty_folder, f"FROM file_lines WHERE folder = '{folder}' ORDER BY line_no"
    )
    (tmp_path / folder).mkdir()
    for line in lines:
        with (tmp_path / folder / line["file_name"]).open(
            "a", encoding="utf-8"
        ) as file:
            file.write(line["line_text"] + "\n")
    actual = collect_dicts(query(spark, str(tmp_path)))
    renumbered = [
        row | {"line_no": lines[row["line_no"] - 1]["line_no"]} for row in actual
    ]
    assert_same_rows(renumbered, run_statement(dirty_folder, query.__name__))
