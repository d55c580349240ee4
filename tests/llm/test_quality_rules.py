import random
from collections import Counter, defaultdict

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    numbered,
    odd_rows,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import create_df
from tillbook.llm.quality_rules import (
    fit_beta_prior,
    drop_low_quality,
    evaluate_document_quality,
)


def test_metrics_match_brute_force_on_sample_and_edge_cases(spark, sample_root):
    edge_case_texts = [
        "a b\n \na b\n \na b\r\nA b",
        "a a a a",
        "a b c x a b c",
        "#*$%&|<> !",
    ]
    boundary_texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}",
    ]
    rows = (
        read_sample_documents(sample_root / "sf0.001")
        + odd_rows()
        + numbered(edge_case_texts + boundary_texts)
    )
    quality_df = evaluate_document_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    assert row_multiset(
        quality_df.select("doc_id", *brute_force.quality_metrics(""))
    ) == Counter(
        (doc_id, *brute_force.quality_metrics(text).values())
        for doc_id, text, _ in rows
    )
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_drops_entire_low_quality_host_unless_sample_is_small(spark):
    def make_host_rows(host, n_passing: int, n_failing: int) -> list[tuple]:
        return numbered(
            [generate_text(n, 60) for n in range(n_passing)]
            + ["too short"] * n_failing,
            host,
        )

    baseline_rows = [
        row for n in range(30) for row in make_host_rows(f"site{n}", 18, 2)
    ]
    symbol_heavy_rows = [(99, generate_text(1, 60).replace(" ", " | "), "site0")]
    rows = (
        baseline_rows
        + symbol_heavy_rows
        + make_host_rows("farm", 3, 27)
        + make_host_rows("small", 1, 2)
        + make_host_rows(None, 1, 30)
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    source_counts = Counter(row.source for row in filtered_df.collect())
    assert source_counts == {f"site{n}": 18 for n in range(30)} | {"small": 1, None: 1}


def test_filter_matches_brute_force_across_host_sizes_and_failure_rates(spark):
    rng, rows, failures_by_host = random.Random(5), odd_rows(), defaultdict(list)
    failing_texts = [
        "short",
        "la " * 60,
        generate_text(1, 60).replace(" ", "* "),
        generate_text(2, 60) + "\nx\ny\nx" * 3,
    ]
    for host in range(80):
        failure_rate = rng.betavariate(2, 3)
        texts = (
            (
                rng.choice(failing_texts)
                if rng.random() < failure_rate
                else generate_text(3, 55)
            )
            for _ in range(99)
        )
        rows += [
            (100 * (host + 1) + n, next(texts), f"h{host}")
            for n in range(1 + host % 20)
        ]
    for _, text, host in rows:
        failures_by_host[host].append(brute_force.violates_quality_rule(text))
    rejected = brute_force.rejected_hosts(
        {host: flags for host, flags in failures_by_host.items() if host}
    )
    assert (
        5
        < len(rejected)
        < sum(2 * sum(flags) > len(flags) for flags in failures_by_host.values()) - 2
    )
    assert row_multiset(
        evaluate_document_quality(documents(spark, rows)).select("doc_id", "kept")
    ) == Counter(
        (doc_id, not brute_force.violates_quality_rule(text) and host not in rejected)
        for doc_id, text, host in rows
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    hosts = [(rng.randint(5, 80), rng.betavariate(2, 8)) for _ in range(3000)]
    counts = [
        (n, sum(rng.random() < failure_rate for _ in range(n)))
        for n, failure_rate in hosts
    ]
    prior = fit_beta_prior(create_df(spark, "documents long, failures long", counts))
    assert prior == pytest.approx((0.2, 10), rel=0.1)
