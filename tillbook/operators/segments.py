"""Group buyers into percentile tiers and k-means segments by spend and activity."""

from math import ldexp
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schemas import WIDE_MONEY
from tillbook.session import materialize

MEASURES = ("total_spent", "total_transactions", "total_items_purchased")
PERCENTILES = (25, 50, 75, 90, 99)
NUM_SEGMENTS = 4

_RANK_ACCURACY = 10_000
# Candidate grid steps of 2^-n standard deviations, finest first, and the summary's cell limit.
_GRID_BITS = (50, 40, 32, 26, 20, 16, 13, 10, 8, 6, 4, 2, 0)
_MAX_CELLS = 4096
_NUM_RESTARTS = 16
_MAX_ITERATIONS = 100


def compute_spend_quantiles(buyers: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each measure using mergeable sketches.

    Sketches operate on doubles, so each estimate is joined back to a buyer's exact value.
    """
    values = materialize(
        buyers.select([F.col(name).cast(WIDE_MONEY) for name in MEASURES])
    )
    values = values.unpivot([], list(MEASURES), "measure", "threshold")
    values = values.withColumn("estimate", F.col("threshold").cast("double"))
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = (
        values.groupBy("measure")
        .agg(
            F.count("*").alias("buyers"),
            F.percentile_approx("estimate", probabilities, _RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("measure", "buyers", F.posexplode("estimates").alias("n", "estimate"))
        .withColumn("percentile", F.lit(list(PERCENTILES))[F.col("n")])
    )
    # Safe to broadcast: there is only one estimate per measure and percentile.
    matched = values.join(F.broadcast(estimates), ["measure", "estimate"])
    tiers = matched.groupBy("measure", "percentile", "buyers")
    return tiers.agg(F.min("threshold").alias("threshold"))


def _raw_features() -> list[Column]:
    return [F.log1p("total_transactions"), F.log1p(F.greatest("total_spent", F.lit(0)))]


class SegmentModel(NamedTuple):
    """Scaling parameters for (activity, spend), and segment centroids in ascending spend order."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def features(self) -> list[Column]:
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                _raw_features(), self.means, self.deviations
            )
        ]

    def segment(self) -> Column:
        """Return the 1-based index of the nearest centroid.

        Requires the `total_transactions` and `total_spent` columns.
        """
        activity, spend = self.features()
        distances = F.array([F.hypot(activity - x, spend - y) for x, y in self.centres])
        distances = distances.cast("array<double>")
        return F.array_position(distances, F.array_min(distances)).cast("int")

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a one-row DataFrame. Restore with `SegmentModel(*df.first())`."""
        return spark.range(0, 1, 1, 1).select(
            F.lit(self.means).alias("means"),
            F.lit(self.deviations).alias("deviations"),
            F.lit(self.centres).cast("array<array<double>>").alias("centres"),
        )


def _fit_scaling(buyers: DataFrame) -> SegmentModel:
    features = _raw_features()
    stddev_exprs = [
        F.when(F.max(value) > F.min(value), F.stddev_pop(value)) for value in features
    ]
    means, stddevs = buyers.agg(
        F.array(*map(F.avg, features)), F.array(stddev_exprs)
    ).first()
    return SegmentModel(
        [mean or 0.0 for mean in means], [value or 0.0 for value in stddevs], []
    )


def _build_grid_summary(buyers: DataFrame, model: SegmentModel) -> np.ndarray:
    """Bin buyers into weighted cell means on the finest grid estimated to fit in `_MAX_CELLS`."""
    points = buyers.select(model.features()).toDF("x", "y")

    def cell_id(step: Column) -> Column:
        return F.xxhash64(
            F.rint(F.col("x") / step) + 0.0, F.rint(F.col("y") / step) + 0.0
        )

    steps = F.explode(F.lit([ldexp(1, -bits) for bits in _GRID_BITS])).alias("step")
    eligible_steps = (
        points.select("x", "y", steps)
        .groupBy("step")
        .agg(F.approx_count_distinct(cell_id(F.col("step"))).alias("cells"))
        .filter(F.col("cells") <= _MAX_CELLS)
    )
    step = min((row.step for row in eligible_steps.collect()), default=4.0)
    by_cell = points.groupBy(cell_id(F.lit(step)).alias("cell"))
    cells = by_cell.agg(F.avg("x"), F.avg("y"), F.count("*"))
    return np.array(sorted(cells.drop("cell").collect()), dtype=float).reshape(-1, 3)


def _initialize_centroids(summary: np.ndarray, k: int) -> list[list[float]]:
    """Return the lowest-cost centroids of several weighted k-means++ runs on the grid summary."""
    points, weights = summary[:, :2], summary[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (points[:, None, axis] - centroids[:, axis]) ** 2 for axis in range(2)
        )

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while (
            len(centroids) < k
            and (costs := weights * squared_distances(centroids).min(1)).any()
        ):
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(_MAX_ITERATIONS):
            member_weights = (
                np.eye(len(centroids))[squared_distances(centroids).argmin(1)].T
                * weights
            )
            if not member_weights.any(axis=1).all():
                break
            centroids, previous = (
                member_weights @ points / member_weights.sum(1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    runs = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(1)
    ).tolist()


def fit_segment_model(buyers: DataFrame, k: int = NUM_SEGMENTS) -> SegmentModel:
    """Fit k-means on all buyers, running Lloyd iterations as aggregations until none is reassigned.

    A bounded grid summary is used only to initialize the centroids, to avoid a poor local optimum.
    """
    model = _fit_scaling(buyers)
    summary = _build_grid_summary(buyers, model)
    if not len(summary):
        return model
    model = model._replace(centres=_initialize_centroids(summary, k))
    previous_segment = F.lit(0)
    while True:
        assigned = buyers.withColumn("segment", model.segment())
        segment_stats = assigned.groupBy("segment").agg(
            F.array(*map(F.avg, model.features())).alias("mean"),
            F.count_if(F.col("segment") != previous_segment).alias("newcomers"),
        )
        segments = sorted(segment_stats.collect(), key=lambda row: row.mean[::-1])
        previous_segment = model.segment()
        model = model._replace(centres=[row.mean for row in segments])
        if not any(row.newcomers for row in segments):
            return model
