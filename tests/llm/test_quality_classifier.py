import re
import shutil
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    numbered,
    odd_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillbook.llm import queries
from tillbook.llm.quality_classifier import (
    N_STATISTICS,
    TrainingConfig,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_accurately(spark, sample_root):
    data_dir = sample_root / "sf0.01"
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    scored_rows = queries.quality_classifier(spark, str(data_dir)).collect()
    test_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert len(scored_rows) == len(read_sample_rows(data_dir)) and len(test_rows) > 50
    assert np.mean([row.predicted == labels[row.doc_id] for row in test_rows]) >= 0.95
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in test_rows]) <= 0.05


def plain_statistics(text: str) -> list[float]:
    data = text.encode()
    words = data.split()
    lines = [line.strip() for line in data.split(b"\n") if line.strip()]
    char_classes = rb"[a-z] [A-Z] [0-9] [.,;:] [!?] [#*$%&<>] [|/\\_=+~^{}\[\]]".split()
    ratios = [
        len(re.findall(pattern, data)) / len(data) for pattern in char_classes
    ] + [
        np.mean([len(word) <= 3 for word in words]),
        len(set(words)) / len(words),
        sum(left == right for left, right in zip(words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        np.mean([line.endswith((b".", b"?", b'"')) for line in lines]),
    ]
    sizes = [len(words), len(words) / len(lines), np.mean(list(map(len, words)))]
    return [*np.sqrt(ratios), *np.log1p(sizes)]


def reference_scores(
    texts: list[str], labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Score all texts, training on the first `len(labels)` with leave-one-out calibration."""
    n_features = config.n_features
    statistics = np.array(list(map(plain_statistics, texts)))
    n_train = len(labels)
    standardized = (statistics - statistics[:n_train].mean(0)) / statistics[
        :n_train
    ].std(0)
    rng = np.random.default_rng(config.seed)
    angles = (
        standardized @ rng.normal(size=(N_STATISTICS, n_features)) / config.bandwidth
    )
    fourier_features = np.sqrt(2 / n_features) * np.cos(
        angles + rng.uniform(0, 2 * np.pi, n_features)
    )
    features = np.column_stack([fourier_features, np.ones(len(texts))])

    def fit_ridge(indices: np.ndarray) -> np.ndarray:
        design = np.vstack(
            [features[indices], np.sqrt(config.penalty) * np.eye(n_features + 1)]
        )
        return np.linalg.lstsq(
            design, np.r_[labels[indices], np.zeros(n_features + 1)]
        )[0]

    loo_scores = [
        features[i] @ fit_ridge(np.delete(np.arange(n_train), i))
        for i in range(n_train)
    ]
    knots, bin_ids = np.unique(np.clip(loo_scores, 0, 1).round(3), return_inverse=True)
    bins = range(len(knots))
    means = [
        [labels[(a <= bin_ids) & (bin_ids <= b)].mean() for b in bins[a:]] for a in bins
    ]
    isotonic = [max(min(means[low][i - low :]) for low in range(i + 1)) for i in bins]
    return np.interp(features @ fit_ridge(np.arange(n_train)), knots, isotonic)


def test_scores_match_reference_implementation(spark, sample_root):
    texts = [row["text"] for row in read_sample_rows(sample_root / "sf0.001")]
    labels = np.array([(len(texts[n]) > 1200) ^ (n % 9 == 0) for n in range(150)], int)
    config = TrainingConfig(n_features=24)
    labels_df = create_df(spark, LABELS_SCHEMA, list(enumerate(labels)))
    scored_rows = sorted(
        score_quality(documents(spark, numbered(texts)), labels_df, config).collect()
    )
    assert [score for _, score in scored_rows] == pytest.approx(
        reference_scores(texts, labels, config)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_root, tmp_path):
    data_dir = sample_root / "sf0.001"
    labels = [
        (row["doc_id"], row["quality"]) for row in read_sample_rows(data_dir, "labels")
    ]
    flipped = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in labels
    ]
    shutil.copy(data_dir / "documents.parquet", tmp_path)
    create_df(spark, LABELS_SCHEMA, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        dict(
            queries.quality_classifier(spark, str(path))
            .select("doc_id", "score")
            .collect()
        )
        for path in (data_dir, tmp_path)
    )
    assert flipped != labels and after == pytest.approx(before, abs=1e-9)


def test_summed_normal_equations_give_the_ridge_solution(spark):
    statistics = np.random.default_rng(1).normal(size=(300, N_STATISTICS))
    labels = (statistics[:, 0] * statistics[:, 1] > 0).astype(float)
    train_df = create_df(
        spark, "statistics array<double>, label double", list(zip(statistics, labels))
    )
    model = fit_quality_model(
        train_df.repartition(5), TrainingConfig(n_features=32, penalty=0.5)
    )
    features = model.features(statistics)
    gradient = features.T @ (features @ model.weights - labels) + 0.5 * model.weights
    assert gradient == pytest.approx(0, abs=1e-8)
    assert list(model.probabilities) == sorted(model.probabilities)


def test_isotonic_fit_pools_violators_by_weight():
    bins = [(0.1, 1, 0.0), (0.2, 1, 1.0), (0.3, 3, 0.0), (0.4, 2, 1.0)]
    assert isotonic_fit(bins) == [(0.1, 0.0), (0.2, 0.25), (0.3, 0.25), (0.4, 1.0)]


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    noisy_texts = [generate_text(n, 80).upper().replace(" ", "!! ") for n in range(20)]
    clean_texts = [generate_text(n, 80) for n in range(20)]
    synthetic_rows = [
        (100 + n, *rest) for n, *rest in numbered(noisy_texts + clean_texts)
    ]
    labels = [(100 + n, int(n >= 20)) for n in range(1, 39)]
    labels += [(None, 1), (1, None), (7, 1), (7, 1), (12345, 0)]
    docs_df = with_conflicting_columns(documents(spark, odd_rows() + synthetic_rows))
    scored_rows = score_quality(
        docs_df, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1] == scores[2] == scores[3]
    assert scores[100] < 0.3 < 0.7 < scores[139]


def test_scores_default_to_half_without_labels(spark):
    scored_df = score_quality(
        documents(spark, odd_rows()), create_df(spark, LABELS_SCHEMA, [])
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(odd_rows())
