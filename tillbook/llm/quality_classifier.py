"""Score document quality with calibrated kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). Each partition computes partial sums of the normal equations,
so every labelled row is used and only a fixed-size matrix is collected. Isotonic regression then
maps ridge scores to probabilities. It is fitted to leave-one-out scores to avoid label leakage.
"""

import math
import operator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_bytes
from tillbook.llm.staging import stage
from tillbook.llm.tasks import map_groups
from tillbook.operators.joins import join_aggregated

# Character classes whose relative frequencies are included in the text statistics.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#*$%&<>",
    "|/\\_=+~^{}[]",
)
_CLASS_OF_BYTE = np.array(
    [[chr(n) in chars for chars in _CHAR_CLASSES] for n in range(256)], float
)
N_STATISTICS = len(_CHAR_CLASSES) + 8

_BLOCK_ROWS = 2048
# Ridge scores are quantized to this many steps between 0 and 1 for calibration.
_CALIBRATION_STEPS = 1000


@dataclass(frozen=True)
class TrainingConfig:
    """`bandwidth` is the kernel's length scale, in standard deviations of the statistics."""

    n_features: int = 256
    bandwidth: float = 4.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends only on `TrainingConfig.n_features`."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.5,)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return the Fourier features, with a trailing column of ones for the intercept."""
        cosines = np.cos(statistics @ self.frequencies + self.phases)
        return np.column_stack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones(len(cosines))]
        )

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from a `text_statistics` column."""

        @F.arrow_udf("double")
        def predict_quality(rows: pa.Array) -> pa.Array:
            ridge_scores = [
                self.features(block) @ self.weights
                for block in _split_into_blocks(rows, N_STATISTICS)
            ]
            return pa.array(
                np.interp(np.concatenate(ridge_scores), self.knots, self.probabilities)
            )

        return predict_quality(statistics)


def _split_into_blocks(rows: pa.Array, width: int) -> list[np.ndarray]:
    matrix = rows.flatten().to_numpy().reshape(-1, width)
    return np.array_split(matrix, len(matrix) // _BLOCK_ROWS + 1)


def _compute_statistics(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ratios = [
        *(histogram @ _CLASS_OF_BYTE / len(text)),
        np.count_nonzero(lengths <= 3) / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.?"' for line in lines) / len(lines),
    ]
    length_stats = [len(words), len(words) / len(lines), lengths.mean()]
    return [*map(math.sqrt, ratios), *map(math.log1p, length_stats)]


def text_statistics(text: Column) -> Column:
    """Compute character, word and line ratios and three length statistics from UTF-8 bytes."""

    @F.arrow_udf("array<double>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(value.as_py()) for value in texts],
            pa.list_(pa.float64()),
        )

    return compute_batch_statistics(text)


def _initialize_model(examples: DataFrame, config: TrainingConfig) -> QualityModel:
    """Sample random Fourier frequencies and phases that also standardize each statistic."""
    stat_cols = [F.col("statistics")[n] for n in range(N_STATISTICS)]
    moments = examples.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    scale = config.bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
    rng = np.random.default_rng(config.seed)
    frequencies = rng.normal(size=(N_STATISTICS, config.n_features)) / scale[:, None]
    phases = rng.uniform(0, 2 * math.pi, config.n_features) - mean @ frequencies
    return QualityModel(frequencies, phases, np.zeros(config.n_features + 1))


def _normal_equations(df: DataFrame, model: QualityModel) -> np.ndarray:
    """Compute [Z'Z | Z'y]. Per-partition sums are shuffled by matrix row and then added up."""
    size = len(model.weights)

    def sum_partition(batches):
        total = np.zeros((size, size + 1))
        for batch in batches:
            for block in _split_into_blocks(batch[0], N_STATISTICS + 1):
                features = model.features(block[:, :-1])
                total += features.T @ np.column_stack([features, block[:, -1]])
        if total.any():
            yield pa.record_batch({"line": np.arange(size), "sums": list(total)})

    def sum_matrix_row(partial_sums):
        yield partial_sums[0][0], np.sum([sums for _, sums in partial_sums], axis=0)

    schema = "line long, sums array<double>"
    partial_sums = df.mapInArrow(sum_partition, schema).select(
        F.col("line").alias("key"), "*"
    )
    total = np.zeros((size, size + 1))
    for row_index, sums in map_groups(partial_sums, sum_matrix_row, schema).collect():
        total[row_index] = sums
    return total


def isotonic_fit(bins: list[tuple[float, float, float]]) -> list[tuple[float, float]]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Takes (score, weight, mean label) tuples in ascending score order and returns monotonic knots.
    """
    pools: list[tuple[float, float, float, float]] = []
    for score, weight, mean in bins:
        low = score
        while pools and pools[-1][3] >= mean:
            low, _, prev_weight, prev_mean = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight += prev_weight
        pools.append((low, score, weight, mean))
    return sorted(
        {(bound, mean) for low, high, _, mean in pools for bound in (low, high)}
    )


def _calibrate_model(
    df: DataFrame, model: QualityModel, inverse: np.ndarray
) -> QualityModel:
    @F.arrow_udf("double")
    def score_leave_one_out(examples: pa.Array) -> pa.Array:
        scores = []
        for block in _split_into_blocks(examples, N_STATISTICS + 1):
            features = model.features(block[:, :-1])
            leverage = np.sum((features @ inverse) * features, axis=1)
            scores.append(
                (features @ model.weights - leverage * block[:, -1]) / (1 - leverage)
            )
        return pa.array(np.concatenate(scores).clip(0, 1))

    score_bin = (
        F.round(score_leave_one_out("example") * _CALIBRATION_STEPS)
        / _CALIBRATION_STEPS
    )
    scored = df.select(
        score_bin.alias("step"), F.col("example")[N_STATISTICS].alias("label")
    )
    bins = scored.groupBy("step").agg(F.count("*"), F.avg("label")).collect()
    if not bins:
        return model
    knots, probabilities = zip(*isotonic_fit(sorted(bins)))
    return replace(model, knots=knots, probabilities=probabilities)


def fit_quality_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on `statistics` and a `label` in [0, 1]. With no rows, every score is 0.5."""
    examples = stage(examples.select("statistics", F.col("label").cast("double")))
    model = _initialize_model(examples, config)
    df = examples.select(F.array_append("statistics", F.col("label")).alias("example"))
    sums = _normal_equations(df, model)
    # Invert by eigendecomposition: `np.linalg.inv` has been seen to hang alongside a Spark session.
    inverse = np.linalg.pinv(
        sums[:, :-1] + config.penalty * np.eye(len(sums)), hermitian=True
    )
    return _calibrate_model(df, replace(model, weights=inverse @ sums[:, -1]), inverse)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return each document's `doc_id` and `score`, the probability that its `quality` label is 1.

    All rows of `labels` (`doc_id`, `quality`) are used for training, so exclude the test set first.
    Null labels and labels with null or unknown IDs are ignored, and multiple labels for one ID are
    averaged. Scores depend only on the text. A null or empty text is scored with all-zero
    statistics, and duplicate rows are scored separately. With no labels, every score is 0.5. Texts
    are never truncated, and empty input returns no rows.
    """
    doc_stats = stage(
        docs.select("doc_id", text_statistics(text_bytes()).alias("statistics"))
    )
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    model = fit_quality_model(
        join_aggregated(doc_stats, mean_labels, "doc_id", how="inner"), config
    )
    return doc_stats.select("doc_id", model.score(F.col("statistics")).alias("score"))
