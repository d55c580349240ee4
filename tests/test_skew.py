"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_tuples
from tillbook.operators.components import find_chain_roots, find_component_roots
from tillbook.operators.joins import join_aggregated, left_join_children
from tillbook.operators.ordering import OrderedGroups, number_rows
from tillbook.session import TASK_ROWS_SETTING


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session that treats a few thousand rows as too many for one task or a broadcast."""
    session = spark.newSession()
    for name, value in {
        TASK_ROWS_SETTING: "500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def facts(cluster_like):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 499)
    return cluster_like.range(0, 20_000, 1, 8).select(
        "id", skewed_key.alias("key"), F.sha1(F.bin("id"))
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_aggregated_enables_skew_optimization_unlike_plain_join(facts):
    counts_df = facts.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(facts.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(join_aggregated(facts, counts_df, "key"))


def test_left_join_children_splits_skewed_partitions(cluster_like, facts):
    parents_df = cluster_like.range(600).toDF("key")
    joined_df = left_join_children(parents_df, facts, "key")
    assert "skew=true" in get_executed_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        parents_df.join(facts, "key", "left")
    )


def test_rows_are_numbered_across_partitions(facts):
    numbered_df = number_rows(facts, [F.desc("key"), "id"], "n")
    expected = sorted(
        collect_sorted_tuples(facts, "key", "id"), key=lambda row: (-row[0], row[1])
    )
    assert numbered_df.rdd.getNumPartitions() > 4
    assert collect_sorted_tuples(numbered_df, "n", "key", "id") == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_only_hot_key_is_sliced_and_slice_size_is_bounded(facts):
    sliced_df = OrderedGroups(facts, "key", ["id"]).with_slice(facts, "slice")
    slice_sizes = Counter(collect_sorted_tuples(sliced_df, "key", "slice"))
    assert {key for key, slice_id in slice_sizes if slice_id} == {0}
    assert max(slice_sizes.values()) < 1500


def test_running_aggregates_carry_across_slices(cluster_like):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, None, "a", "a", f"k{n}"]),
            rng.choice([None, 1, 2]),
            n,
            rng.random(),
        )
        for n in range(6000)
    ]
    events_df = create_df(
        cluster_like, "key string, day int, n int, value double", rows
    )
    groups = OrderedGroups(events_df, "key", ["day", "n"])
    rare_value = F.when(F.col("value") < 0.002, F.col("value"))
    result_df = groups.look_back(
        events_df, counts={"high": F.col("value") > 0.5}, latest={"rare": rare_value}
    )

    expected = []
    high_counts = Counter()
    latest_rare = {}
    for key, _, n, value in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        expected.append((n, high_counts[key], latest_rare.get(key)))
        high_counts[key] += value > 0.5
        if value < 0.002:
            latest_rare[key] = value
    assert groups.is_sliced
    assert collect_sorted_tuples(result_df, "n", "high", "rare") == sorted(expected)


def test_finds_connected_components_in_long_chains_with_random_ids(spark):
    ids = random.Random(5).sample(range(-500, 10_000), 1500)
    chains = [ids[:1000], ids[1000:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (ids[0], ids[0])
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_tuples(
            find_component_roots(create_df(spark, "a long, b long", edges * 2))
        )
        == expected
    )


def test_find_chain_roots_maps_each_node_to_its_root(spark):
    edges_df = create_df(
        spark, "node long, parent long", [(n, n - 1) for n in range(300) if n % 100]
    )
    assert collect_sorted_tuples(find_chain_roots(edges_df)) == [
        (n, n - n % 100) for n in range(300) if n % 100
    ]


@pytest.mark.slow
def test_connected_components_query_planning_scales_to_many_iterations(spark):
    edges_df = spark.range(20_000).select("id", F.col("id") + 1).toDF("a", "b")
    assert collect_sorted_tuples(
        find_component_roots(edges_df).groupBy("root").count()
    ) == [(0, 20_000)]
