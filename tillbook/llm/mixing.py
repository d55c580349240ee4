"""Mix sources to target weights by upsampling and downsampling their documents.

Each source's sampling rate is its target size divided by its word count. A document is emitted
floor(rate) times, plus once more if its hash falls below the fractional part of the rate. No random
state is involved, so results are deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_or_empty, row_struct, words
from tillbook.llm.staging import stage
from tillbook.operators.ordering import number_rows

_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in code-point order, nulls last. The total target
    is `volume` times the corpus word count, with each source capped at `max_repeats` times its own
    word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def _assign_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    ranked = number_rows(sources, [F.asc_nulls_last("source")], "rank")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("rank")


def _target_size(words_per_weight: float, config: MixConfig) -> Column:
    return F.least(
        F.col("weight") * words_per_weight,
        F.col("source_size") * float(config.max_repeats),
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for words per unit of weight, redistributing the shortfall of capped sources."""
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_uncapped = (
            F.col("weight") * words_per_weight
            < F.col("source_size") * config.max_repeats
        )
        totals = sources.agg(
            F.count_if(is_uncapped).alias("n_open"),
            F.sum(F.when(is_uncapped, F.col("weight"))).alias("open_weight"),
            F.sum(F.when(is_uncapped, 0).otherwise(F.col("source_size"))).alias(
                "full_size"
            ),
            F.sum("source_size").alias("size"),
        ).first()
        if totals.n_open == n_uncapped or not totals.open_weight:
            return words_per_weight
        remaining = config.volume * totals.size - config.max_repeats * totals.full_size
        words_per_weight = max(words_per_weight, remaining / totals.open_weight)
        n_uncapped = totals.n_open


def _word_count() -> Column:
    return F.size(words(text_or_empty())).cast("long").alias("size")


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _uniform_hash(config: MixConfig) -> Column:
    """Hash the document and seed to a deterministic value in [0, 1)."""
    bits = F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty())
    return (
        F.shiftrightunsigned(bits, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)
    ).alias("draw")


def _compute_rates(sizes: DataFrame, config: MixConfig) -> DataFrame:
    sources = stage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = _assign_weights(sources, config.weights)
    targets = sources.withColumn(
        "target", _target_size(_solve_words_per_weight(sources, config), config)
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return stage(targets.withColumn("rate", rate))


def _with_copies(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each document to its source's sampling rate and add a `copies` column.

    Spark broadcasts the rates table if it is small at runtime, and otherwise splits skewed sources.
    """
    rates = rates.withColumnRenamed("source", "rated")
    joined = df.join(rates, F.col("source").eqNullSafe(F.col("rated")))
    has_extra_copy = F.col("draw") < F.col("rate") - F.floor("rate")
    return joined.withColumn(
        "copies", (F.floor("rate") + has_extra_copy.cast("long")).cast("int")
    )


def source_rates(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's `source_size` in words, `weight`, `target` and sampling `rate`."""
    return _compute_rates(docs.select(_source(), _word_count()), config)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's `size`, `copies` and words `taken`, with its source's size and target.

    Null is treated as a regular source. A null or empty text has size zero, and a source with no
    words has a target and rate of zero. Duplicate rows are counted separately and get the same
    `copies`. Texts are never truncated or partially sampled, and empty input returns no rows.
    """
    df = stage(docs.select("doc_id", _source(), _word_count(), _uniform_hash(config)))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return _with_copies(df, _compute_rates(df, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "rate",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus with all columns, replicating documents according to `plan_mix`."""
    df = docs.select(row_struct().alias("doc"), _source(), _uniform_hash(config))
    with_copies = _with_copies(df, source_rates(docs, config))
    return with_copies.select(
        "doc", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("doc.*")
