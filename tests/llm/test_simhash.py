import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    odd_rows,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import create_df
from tillbook.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tillbook.operators.components import find_component_roots


def expected_groups(rows: list[tuple]) -> Counter:
    fingerprints = [brute_force.simhash(text) for _, text, _ in rows]
    roots = brute_force.connected_components(set(fingerprints), 2)
    ids_by_root = defaultdict(list)
    for (doc_id, _, _), fp in zip(rows, fingerprints):
        ids_by_root[roots[fp]] += [] if doc_id is None else [doc_id]
    return Counter(
        (doc_id, f"{fp:016x}", min(ids_by_root[roots[fp]], default=None))
        for (doc_id, _, _), fp in zip(rows, fingerprints)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius):
    masks = build_covering_masks(0, radius)
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_groups_match_brute_force_on_sample_and_edge_cases(spark, sample_root):
    near_duplicates = [
        (1000 + n, f"{generate_text(7, 3000)} {generate_text(n, 2)}", "a")
        for n in range(12)
    ]
    rows = read_sample_documents(sample_root / "sf0.001") + odd_rows() + near_duplicates
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(row[:3] for row in actual) == expected_groups(rows)
    assert len({row.fingerprint for row in actual}) > sum(row.kept for row in actual)
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        for _ in range(400)
    }
    signed_df = create_df(
        spark,
        "fingerprint long",
        [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints],
    )
    roots = find_component_roots(
        find_near_duplicate_edges(signed_df, radius=2, capacity=8)
    ).collect()
    actual = {fp: fp for fp in fingerprints} | {
        node % 2**64: root % 2**64 for node, root in roots
    }
    expected = brute_force.connected_components(fingerprints, 2)
    root_pairs = {(actual[fp], expected[fp]) for fp in fingerprints}
    assert (
        1
        < len(root_pairs)
        == len(set(expected.values()))
        == len(set(actual.values()))
        < len(fingerprints)
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = odd_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected_rows = [rows[n] for n in (0, 3, 4, 7, 8, 9, 11, 12, 13, 14)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df) == row_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )
