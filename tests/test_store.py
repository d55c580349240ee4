"""Test that the store publishes atomically and never modifies external data."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_tuples
from tillbook.sources import stored_table
from tillbook.sources.store import Store, read_shop
from tillbook.sources.stored_table import BUCKET_BYTES_SETTING


def create_key_value_df(spark, rows):
    return create_df(spark, "key long, value string", rows)


def test_failed_write_publishes_no_tables(spark, store):
    store.begin().replace("a", create_key_value_df(spark, [(1, "old")])).publish()
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("string").alias("value")
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.begin().replace("a", create_key_value_df(spark, [(1, "new")])).replace(
            "b", failing_df
        ).publish()
    assert collect_sorted_tuples(store.snapshot().read("a")) == [(1, "old")]
    assert not store.snapshot().has("b")


def test_snapshot_is_isolated_from_later_writes(spark, store):
    first_snapshot = (
        store.begin().replace("a", create_key_value_df(spark, [(1, "old")])).publish()
    )
    store.begin().replace("a", create_key_value_df(spark, [(2, "new")])).publish()
    assert collect_sorted_tuples(first_snapshot.read("a")) == [(1, "old")]
    assert collect_sorted_tuples(Store(spark, store.root).snapshot().read("a")) == [
        (2, "new")
    ]


def test_second_concurrent_writer_fails(spark, store):
    first_draft = store.begin()
    second_draft = store.begin()
    first_draft.append("a", create_key_value_df(spark, [(1, "one")])).publish()
    with pytest.raises(FileExistsError):
        second_draft.append("a", create_key_value_df(spark, [(1, "other")])).publish()
    assert collect_sorted_tuples(store.snapshot().read("a")) == [(1, "one")]


@pytest.fixture
def bucketed(spark, tmp_path) -> Store:
    """Create a store with a 600-row table `a` and a bucket size that forces multiple buckets."""
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "3000")
    store = Store(session, str(tmp_path / "bucketed"))
    df = session.range(0, 600, 1, 1).select(
        F.col("id").alias("key"), F.md5(F.bin("id"))
    )
    store.begin().replace("a", df.toDF("key", "value")).publish()
    return store


def test_table_matches_reference_dict_and_reads_in_one_scan_after_20_upserts(bucketed):
    spark, rng = bucketed.spark, random.Random(2)
    expected = dict(collect_sorted_tuples(bucketed.snapshot().read("a")))
    for step in range(20):
        *upserted_keys, deleted_key = rng.sample([*range(12), 1001], 3)
        upserts = dict.fromkeys(upserted_keys, f"step {step}")
        deletes_df = create_key_value_df(spark, [(deleted_key, None)])
        draft = bucketed.begin().upsert(
            "a", create_key_value_df(spark, list(upserts.items())), "key", deletes_df
        )
        expected.pop(deleted_key, None)
        expected |= upserts
        if step % 7 == 1:
            draft.append("a", create_key_value_df(spark, [(2000 + step, "appended")]))
            expected[2000 + step] = "appended"
        result_df = draft.publish().read("a")
        assert collect_sorted_tuples(result_df) == sorted(expected.items())
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and not re.search(
        "Join|Exchange|Aggregate", plan
    )


def test_small_upsert_reads_and_rewrites_only_affected_bucket(bucketed):
    update_df = create_key_value_df(bucketed.spark, [(7, "new")])
    before = bucketed.begin().upsert("a", update_df, "key").publish()
    [affected_part] = before.tables["a"].parts_for(update_df.select("key"))
    assert len(before.tables["a"].parts) > 3
    bucket_df = before.read("a", keys=update_df.select("key"))
    assert (7, "new") in collect_sorted_tuples(bucket_df) and len(
        bucket_df.inputFiles()
    ) == 1
    after = bucketed.begin().upsert("a", update_df, "key").publish()
    assert set(before.tables["a"].parts) - set(after.tables["a"].parts) == {
        affected_part
    }


def test_small_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(stored_table, "SMALL_FOLDERS", 3)
    for key in range(7):
        snapshot = (
            store.begin()
            .append("a", create_key_value_df(spark, [(key, "x")]))
            .publish()
        )
        assert len(snapshot.tables["a"].parts) <= 3
    assert collect_sorted_tuples(snapshot.read("a")) == [(key, "x") for key in range(7)]


def test_append_widens_column_type(spark, store):
    large_total = Decimal(10**30)
    store.begin().append(
        "a", create_df(spark, "total decimal(18,3)", [(Decimal("1.5"),)])
    ).publish()
    snapshot = (
        store.begin()
        .append("a", create_df(spark, "total decimal(38,3)", [(large_total,)]))
        .publish()
    )
    assert collect_sorted_tuples(snapshot.read("a").filter("total > 1")) == [
        (1.5,),
        (large_total,),
    ]


def test_updating_adopted_table_leaves_source_data_unchanged(
    spark, store, dirty_folder
):
    cities_df = store.adopt(dirty_folder).shop.city
    deletes_df = cities_df.filter("city_id > 1")
    store.begin().upsert(
        "shop_city", cities_df.limit(0), "city_id", deletes_df
    ).publish()
    assert collect_sorted_tuples(read_shop(spark, store.root).city) == [(1, "Lima")]
    assert read_shop(spark, dirty_folder).city.count() == 4
