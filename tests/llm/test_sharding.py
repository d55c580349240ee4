import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    numbered,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.sharding import (
    GroupRange,
    assign_shards,
    compute_minimax_boundaries,
    write_shards,
)


def assert_minimax(rows: list, n_shards: int) -> Counter:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    texts = [row.text or "" for row in rows]
    sizes = [len(text.encode()) + 1 for text in texts]
    shard_sizes, row_counts = Counter(), Counter()
    for row, size in zip(rows, sizes):
        assert row.slot == row_counts[row.shard] and 0 <= row.shard < n_shards
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += size
    group_sizes = brute_force.run_sizes(texts, sizes)
    assert (
        len(group_sizes)
        == len(set(texts))
        == len({(r.shard, t) for r, t in zip(rows, texts)})
    )
    assert max(shard_sizes.values()) == brute_force.minimax_shard_size(
        group_sizes, n_shards
    )
    return shard_sizes


def test_boundaries_give_optimal_contiguous_partition():
    rng = random.Random(5)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 3, 9, 40]) for _ in range(rng.randint(1, 12))]
        *starts, total = accumulate(sizes, initial=0)
        n_shards = rng.randint(1, 6)
        boundaries = compute_minimax_boundaries(
            [GroupRange(start, start, 0, 0) for start in starts], total, n_shards
        )
        assert len(boundaries) < n_shards and set(boundaries) <= set(starts)
        max_shard_size = max(
            high - low for low, high in pairwise([0, *boundaries, total])
        )
        assert max_shard_size == brute_force.minimax_shard_size(sizes, n_shards)


@pytest.mark.parametrize("outline_size", [8, 10_000])
def test_skewed_group_stays_in_one_shard_for_any_outline_size(spark, outline_size):
    texts = [generate_text(n, 1 + n % 37) for n in range(200)] + [
        generate_text(0, 20)
    ] * 100
    rows = assign_shards(
        documents(spark, numbered(texts)), 6, outline_size=outline_size
    ).collect()
    assert len(rows) == 300
    assert len(assert_minimax(rows, 6)) == 6


def test_seeded_shuffle_separates_duplicates_without_changing_shards(spark):
    docs_df = documents(spark, numbered([generate_text(n, 9) for n in range(400)]) * 3)
    seeded = sorted(
        assign_shards(docs_df, 3, seed=1).select("shard", "slot", "doc_id").collect()
    )
    unseeded = assign_shards(docs_df, 3).collect()
    assert [row[:2] for row in seeded] == sorted(
        (row.shard, row.slot) for row in unseeded
    )
    assert Counter(row[::2] for row in seeded) == Counter(
        (row.shard, row.doc_id) for row in unseeded
    )
    assert sum(left.doc_id == right.doc_id for left, right in pairwise(seeded)) < 16
    rerun_df = assign_shards(docs_df.repartition(5), 3, seed=1)
    assert sorted(rerun_df.select("shard", "slot", "doc_id").collect()) == seeded


def test_edge_case_rows_keep_columns_and_are_written_in_slot_order(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, odd_rows()))
    sharded_df = assign_shards(docs_df.withColumn("slot", F.lit("old")), 4)
    assert_minimax(sharded_df.collect(), 4)
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(docs_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_slots = [
        pq.read_table(shard_dir)["slot"]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert all(slots.to_pylist() == list(range(len(slots))) for slots in written_slots)
    assert sum(map(len, written_slots)) == len(odd_rows())
