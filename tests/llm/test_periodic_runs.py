import random
from collections import Counter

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
from tillbook.llm import run_search
from tillbook.llm.periodic_runs import (
    collapse_periodic_runs,
    find_periodic_runs,
    longest_run,
)
from tillbook.llm.run_search import find_runs


def fibonacci_word(length: int) -> list[str]:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return list(word[:length])


def generate_nested_repeats(rng: random.Random) -> list[str]:
    """Generate nested repeats over a small alphabet to get adjacent, overlapping and nested runs."""
    words: list[str] = []
    for _ in range(rng.randint(0, 6)):
        words += rng.choices("abc", k=rng.randint(1, 7))
        words += words[-rng.randint(1, 15) :] * rng.randint(0, 3)
    return words


@pytest.mark.parametrize("min_words", [1, 2, 5, 12])
def test_runs_match_brute_force(min_words, monkeypatch):
    monkeypatch.setattr(run_search, "_CHUNK", 2)
    rng = random.Random(min_words)
    texts = [generate_nested_repeats(rng) for _ in range(400)] + [
        fibonacci_word(300),
        ["a"] * 11,
        ["a"] * 12,
    ]
    expected = [brute_force.periodic_runs(words, min_words) for words in texts]
    assert find_runs(texts, min_words) == expected


def test_finds_long_runs_and_periods_without_truncation():
    passage = [str(n) for n in range(40_000)]
    texts = [
        ["a"] * 100_000 + ["b"] + ["a"] * 100_000,
        ["x", *passage, *passage, "0", "y"],
    ]
    assert find_runs(texts, 12) == [
        [(0, 100_000, 1), (100_001, 100_000, 1)],
        [(1, 80_001, 40_000)],
    ]


def test_preserves_columns_on_edge_cases_and_only_changes_periodic_texts(spark):
    periodic_text = f"{generate_text(1, 9)}\n" + "and so\ton " * 5 + "and End"
    rows = odd_rows() + numbered([periodic_text, periodic_text, "a A " * 2 + "a " * 8])
    docs = with_conflicting_columns(documents(spark, rows))
    runs = {periodic_text: [(9, 16, 3)], "again " * 700: [(0, 700, 1)]}
    collapsed = {
        periodic_text: f"{generate_text(1, 9)} and so on End",
        "again " * 700: "again",
    }
    result = find_periodic_runs(docs).collect()
    assert Counter((row.doc_id, row.collapsed, *row.runs) for row in result) == Counter(
        (n, collapsed.get(text, " ".join(brute_force.words(text))), *runs.get(text, []))
        for n, text, _ in rows
    )
    expected = documents(
        spark, [(n, collapsed.get(text, text), source) for n, text, source in rows]
    )
    assert row_multiset(collapse_periodic_runs(docs)) == row_multiset(
        with_conflicting_columns(expected)
    )
    assert find_periodic_runs(docs.limit(0)).collect() == []


def test_collapses_overlapping_runs_and_reports_first_longest_run(spark):
    rng = random.Random(7)
    texts = [generate_nested_repeats(rng) for _ in range(200)] + [
        ["a"] * 12 + ["b"] * 12
    ]
    result = find_periodic_runs(documents(spark, numbered(map(" ".join, texts))))
    for row in result.withColumn("longest", longest_run(F.col("runs"))).collect():
        runs = brute_force.periodic_runs(texts[row.doc_id], 12)
        assert row.runs == runs
        assert row.collapsed == brute_force.collapsed(texts[row.doc_id], runs)
        assert row.longest == max(runs, key=lambda run: run[1], default=None)
