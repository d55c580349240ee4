from collections import Counter
from itertools import cycle
from math import ceil, floor

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.mixing import MixConfig, mix_sources, plan_mix, source_rates

ROUND_ROBIN_MIX = MixConfig(weights=(1, 2, 3))


def uneven_rows() -> list[tuple]:
    sources = (
        ["hot"] * 3000 + ["B"] * 900 + ["a"] * 20 + ["\U0001f600"] * 500 + ["Ａ"] * 300
    )
    return [
        (n, generate_text(n, 5 + n % 11), source)
        for n, source in enumerate(sources + [None] * 600)
    ]


@pytest.mark.parametrize("make_rows", [uneven_rows, odd_rows])
def test_targets_match_brute_force_and_output_matches_plan(spark, make_rows):
    rows, sizes = make_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.mix_targets(
        sizes, dict(zip(sorted_sources, cycle([1, 2, 3])))
    )
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs, ROUND_ROBIN_MIX).collect()
    assert len(plan) == len(rows)
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(floor(row.rate) <= row.copies <= ceil(row.rate) <= 3 for row in plan)
    mixed_df = mix_sources(docs.repartition(2), ROUND_ROBIN_MIX)
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df.select("doc_id", "source")) == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_sampled_word_counts_approximate_targets(spark):
    plan = plan_mix(documents(spark, uneven_rows()), ROUND_ROBIN_MIX)
    for _, target, sampled_words in (
        plan.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_words == pytest.approx(target, rel=0.1)


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (1, "a b c d", "books"),
        (2, "a b c d", None),
        (3, "a b", "web"),
        (4, "", "empty"),
    ]
    config = MixConfig(weights={"books": 3, None: 1, "empty": 5}, volume=2.0)
    rates = source_rates(documents(spark, rows), config).select("source", "rate")
    assert dict(rates.collect()) == {"books": 3.0, None: 2.0, "web": 0.0, "empty": 0.0}
