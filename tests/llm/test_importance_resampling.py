from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    row_multiset,
    documents,
    numbered,
    odd_rows,
    generate_text,
    read_sample_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillbook.llm.hashed_ngrams import Vocabulary, frequent_features, split_words
from tillbook.llm.importance_resampling import (
    ResamplingConfig,
    resample,
    weigh_documents,
)
from tillbook.llm.queries import importance_resampling

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


@pytest.mark.parametrize("head_size", [0, 3, 200, 10_000])
def test_feature_buckets_match_crc32_for_any_head_size(head_size):
    texts = [
        "",
        "The_end; THE END[the]`end` É é 42",
        "?",
        "y" * 32 + f" {'x' * 33} {'y' * 32}" * 3,
    ]
    texts += [generate_text(n % 4, 300) for n in range(6)]
    words = split_words([text.encode() for text in texts])
    top_features = list(
        frequent_features([words, split_words([b""]), words], head_size)
    )
    unigrams, bigrams = (
        [ngram for order, ngram, _ in top_features if order == n] for n in (1, 2)
    )
    assert len(unigrams) <= head_size >= len(bigrams) and bool(bigrams) == bool(
        head_size
    )
    batches = Vocabulary(unigrams, bigrams, 2**31 - 1).features(words, 4)
    assert Counter(feature for batch in batches for feature in zip(*batch)) == Counter(
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in brute_force.feature_buckets(text, 4, 2**31 - 1)
    )


def test_resampling_matches_brute_force_on_sample_data(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    target = [row["text"] for row in read_sample_rows(data_dir, "benchmark")]
    expected = brute_force.importance_resample(read_sample_documents(data_dir), target)
    assert row_multiset(
        importance_resampling(spark, str(data_dir)).select(*OUTPUT_COLUMNS)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "target",
    [[], [None, "", generate_text(3, 90), generate_text(3, 90), generate_text(1, 120)]],
)
def test_handles_edge_case_rows_and_tied_scores(spark, target):
    rows = (
        odd_rows()
        + numbered([generate_text(5, 19), generate_text(5, 20)])
        + [(None, generate_text(1, 120), "b")] * 3
    )
    docs = with_conflicting_columns(documents(spark, rows))
    target_df = with_conflicting_columns(documents(spark, numbered(target)))
    weighted_df = weigh_documents(
        docs, target_df, ResamplingConfig(percent=60, head_size=50)
    )
    assert row_multiset(weighted_df.select(*OUTPUT_COLUMNS)) == Counter(
        brute_force.importance_resample(rows, target, 60)
    )


def test_selects_documents_similar_to_target_and_preserves_columns(spark):
    def generate_math_text(start: int) -> str:
        return " ".join(
            f"what is {n % 7} plus {n % 5}" for n in range(start, start + 8)
        )

    similar_rows = [(100 + n, generate_math_text(n), "maths") for n in range(5)]
    rows = numbered([generate_text(n, 40) for n in range(95)]) + similar_rows
    target_df = documents(spark, numbered([generate_math_text(n) for n in range(300)]))
    sampled_df = resample(with_conflicting_columns(documents(spark, rows)), target_df)
    assert row_multiset(sampled_df) == row_multiset(
        with_conflicting_columns(documents(spark, similar_rows))
    )
