import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import NgramModel
from tests.llm.corpora import (
    documents,
    odd_rows,
    read_sample_documents,
    with_conflicting_columns,
)
from tillbook.llm import count_exchange
from tillbook.llm.backoff_automaton import Smoothing
from tillbook.llm.columns import in_fold
from tillbook.llm.language_model import score_documents


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: repr(row[:5]))


@pytest.mark.parametrize(("order", "block_tokens"), [(2, 10**6), (3, 3000), (4, 1)])
def test_scores_match_reference_model(spark, sample_root, order, block_tokens):
    rows = read_sample_documents(sample_root / "sf0.001") + odd_rows()
    if block_tokens == 1:
        rows = [row for row in rows if len(row[1] or "") < 500]
    smoothing = Smoothing(order=order)
    train_texts = [text for doc_id, text, _ in rows if not is_held_out(doc_id)]
    model = NgramModel(train_texts, order, smoothing.trust, smoothing.prior)
    docs = with_conflicting_columns(documents(spark, rows))
    actual = sort_rows(
        score_documents(docs, in_fold(1), smoothing, block_tokens, fan=7).collect()
    )
    expected = sort_rows(
        (n, is_held_out(n), *model.figures(text).values()) for n, text, _ in rows
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_message_count_scales_with_blocks_while_node_size_stays_bounded(
    spark, monkeypatch
):
    def make_hashes(block: int) -> np.ndarray:
        samples = (
            np.random.PCG64(seed).random_raw(300) for seed in (block, block // 3, 0)
        )
        return np.concatenate(list(samples))

    def count_hashes(predicate, block: int):
        return np.unique(
            make_hashes(block)[predicate(make_hashes(block))], return_counts=True
        )

    def measure_node_sizes(n_blocks: int) -> list[int]:
        levels = set()
        original_at_nodes = count_exchange._at_nodes

        def spy_at_nodes(step, schema, requests, *responses):
            levels.add(requests)
            return original_at_nodes(step, schema, requests, *responses)

        blocks = spark.range(0, n_blocks, 1, 2).select("id", F.col("id").alias("block"))
        with monkeypatch.context() as patch:
            patch.setattr(count_exchange, "_at_nodes", spy_at_nodes)
            counts_df = count_exchange.corpus_counts(
                blocks, n_blocks, count_hashes, fan=20
            )
        totals = Counter(np.concatenate(list(map(make_hashes, range(n_blocks)))))
        actual = [
            count_exchange.unpack(row.counts) for row in sorted(counts_df.collect())
        ]
        expected = (
            totals[h]
            for block in range(n_blocks)
            for h in np.unique(make_hashes(block))
        )
        assert np.concatenate(actual).tolist() == list(expected)
        return [
            n
            for level in levels
            for *_, n in level.groupBy("node", "shard").count().collect()
        ]

    small = measure_node_sizes(60)
    large = measure_node_sizes(240)
    assert sum(large) < 6 * sum(small) and max(large) == max(small) == 20


def test_reference_model_probabilities_sum_to_one():
    model = NgramModel(["a b a c", "a b b", None], order=3, trust=0.6, prior=2.0)
    for history in [("",), ("", "a"), ("a", "b"), ("c", "c"), ("b", "unknown")]:
        total = sum(
            model.probability(history, token)
            for token in [*model.vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b", None), (2, None, None)]), F.lit(True)
    )
    assert sort_rows(scored_df.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
