"""Test incremental maintenance of sale totals. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

from tests.support import populate_store, table, collect_sorted_tuples
from tillbook.plans import upkeep
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.stored_table import BUCKET_BYTES_SETTING, Table


def line(line_id: int, transaction_id: str, amount: int) -> tuple:
    return line_id, transaction_id, "K", 1, Decimal(amount)


def rewrite(store: Store, seq: int, new_line: tuple) -> Snapshot:
    change = seq, datetime(2025, 4, 1), "update", new_line[0], None, new_line[1:]
    changes_df = table(store.spark, "line_changes", [change])
    return upkeep.stage_sale_totals(store.begin(), changes_df).publish()


def test_small_batch_reads_one_bucket_per_table(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "6000")
    store = Store(session, str(tmp_path / "bucketed"))
    lines = [line(n, f"S{n // 2}", 10) for n in range(10_000)]
    populate_store(
        store, shop_sale=[(f"S{n}",) for n in range(5_000)], shop_sale_product=lines
    )
    rewrite(store, 1, line(0, "S0", 1))
    before = rewrite(store, 2, line(2, "S1", 2))

    parts_read, original_read = set(), Table.read

    def spy_read(self: Table, spark, parts=None):
        parts_read.update(self.parts if parts is None else parts)
        return original_read(self, spark, parts)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        after = rewrite(store, 3, line(4, "S2", 3))
    for name in ("shop_sale_product", "shop_sale", upkeep.SALE_SUMS):
        parts = set(before.tables[name].parts)
        assert len(parts) > 1 and len(parts & parts_read) == 1
    totals = collect_sorted_tuples(
        after.shop.sale.filter("total IS NOT NULL"), "transaction_id", "total"
    )
    assert totals == [("S0", 11), ("S1", 12), ("S2", 13)]


def test_totals_include_lines_written_by_another_job_between_batches(spark, store):
    populate_store(
        store, shop_sale=[("A",), ("B",), ("C",)], shop_sale_product=[line(1, "A", 1)]
    )
    rewrite(store, 1, line(1, "A", 2))
    external_lines_df = table(
        spark, "shop_sale_product", [line(2, "B", 30), line(3, "C", 400)]
    )
    store.begin().append("shop_sale_product", external_lines_df).publish()
    after = rewrite(store, 2, line(1, "B", 5))
    assert collect_sorted_tuples(after.shop.sale, "transaction_id", "total") == [
        ("A", 0),
        ("B", 35),
        ("C", None),
    ]
    assert collect_sorted_tuples(upkeep.touched_sales(after)) == [("A", 0), ("B", 2)]
