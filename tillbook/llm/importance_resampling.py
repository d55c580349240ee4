"""Sample documents that resemble a target dataset, using importance weights on hashed n-grams.

A document's weight is its log-likelihood ratio under two bag-of-features models, one for the target
and one for the corpus. Adding Gumbel noise and taking the top-k scores samples in proportion to the
ratios, without replacement. See Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023). Logarithms are floored to thousandths, so sums are exact in any order.

The corpus is scanned three times: to find frequent unigrams and bigrams, which are broadcast (see
`hashed_ngrams`), to compute exact bucket counts, and to compute the weights. Tasks emit only
fixed-size summaries, and only the scores are sorted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import text_bytes, text_or_empty, row_struct
from tillbook.llm.hashed_ngrams import Vocabulary, Words, frequent_features, split_words
from tillbook.llm.staging import (
    join_document_results,
    compute_running_totals,
    stage,
    stage_with_row_ids,
)
from tillbook.llm.tasks import batch_texts_by_size

_BLOCK_BYTES = 1 << 20
_METRIC_COLUMNS = ("n_words", "n_features", "weight")
_MILLI = 1000


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling `percent` of the documents that have at least `min_words` words.

    Features are n-grams of up to `longest_ngram` words. The broadcast vocabulary holds `head_size`
    unigrams (at most 52 bytes each) and as many bigrams (16 bytes each). Its size does not affect
    the results.
    """

    percent: int = 5
    min_words: int = 20
    longest_ngram: int = 3
    buckets: int = 10_000
    seed: int = 42
    head_size: int = 1 << 15


def _word_blocks(batches) -> Iterator[Words]:
    for batch in batches:
        yield from map(split_words, batch_texts_by_size(batch.column(0), _BLOCK_BYTES))


def _build_vocabulary(docs: DataFrame, config: ResamplingConfig) -> Vocabulary:
    """Build a vocabulary of frequent unigrams and bigrams by merging per-partition summaries."""

    def summarize_partition(batches):
        if entries := list(frequent_features(_word_blocks(batches), config.head_size)):
            yield pa.record_batch(list(zip(*entries)), ["n_words", "spelling", "count"])

    schema = "n_words long, spelling binary, count long"
    summaries = docs.select(text_bytes()).mapInArrow(summarize_partition, schema)
    counts = stage(
        summaries.groupBy("n_words", "spelling").agg(F.sum("count").alias("count"))
    )

    def get_top_ngrams(n_words: int) -> list[bytes]:
        ordered = counts.filter(F.col("n_words") == n_words).orderBy(
            F.desc("count"), "spelling"
        )
        return ordered.limit(config.head_size).toArrow()["spelling"].to_pylist()

    return Vocabulary(get_top_ngrams(1), get_top_ngrams(2), config.buckets)


def _bucket_totals(
    texts: DataFrame, vocabulary: Broadcast, config: ResamplingConfig
) -> list[int]:
    def count_by_bucket(batches):
        totals = np.zeros(config.buckets, np.int64)
        for words in _word_blocks(batches):
            for _, buckets in vocabulary.value.features(words, config.longest_ngram):
                totals += np.bincount(buckets, minlength=config.buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonempty_buckets, totals[nonempty_buckets]], ["bucket", "count"]
        )

    counts = texts.select(text_bytes()).mapInArrow(
        count_by_bucket, "bucket long, count long"
    )
    totals = dict(counts.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(config.buckets)]


def _compute_log_ratios(corpus: list[int], target: list[int]) -> np.ndarray:
    """Compute each bucket's target-to-corpus log frequency ratio, with add-one smoothing."""
    corpus_total, target_total = (
        float(sum(totals) + len(totals)) for totals in (corpus, target)
    )
    ratios = (
        (t + 1) * corpus_total / ((c + 1) * target_total)
        for c, t in zip(corpus, target)
    )
    return np.array([math.floor(_MILLI * math.log(ratio)) for ratio in ratios])


def _compute_metrics(
    vocabulary: Broadcast, log_ratios: Broadcast, longest_ngram: int
) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in _METRIC_COLUMNS))
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = metrics = np.zeros(
            (len(_METRIC_COLUMNS), len(texts)), np.int64
        )
        offset = 0
        for block in batch_texts_by_size(texts, _BLOCK_BYTES):
            words = split_words(block)
            np.add.at(n_words[offset:], words.owners, 1)
            for doc_indices, buckets in vocabulary.value.features(words, longest_ngram):
                np.add.at(n_features[offset:], doc_indices, 1)
                np.add.at(weights[offset:], doc_indices, log_ratios.value[buckets])
            offset += len(block)
        return pa.StructArray.from_arrays(list(metrics), _METRIC_COLUMNS)

    return compute_batch_metrics(text_bytes())


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_MILLI * F.log(-F.log(uniform)))


def _score_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig, *extra_cols: Column
) -> DataFrame:
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabulary = broadcast(_build_vocabulary(docs, config))
    totals = [_bucket_totals(texts, vocabulary, config) for texts in (docs, target)]
    metrics = _compute_metrics(
        vocabulary, broadcast(_compute_log_ratios(*totals)), config.longest_ngram
    )
    weighted = docs.select("doc_id", *extra_cols, metrics.alias("figures")).select(
        "*", "figures.*"
    )
    score = F.col("weight") + _gumbel_noise(config.seed)
    return stage_with_row_ids(weighted.drop("figures").withColumn("score", score))


def _select_top_ranked(scored: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Return each sampled document's `row` and `rank`, from a range-partitioned candidate sort."""
    candidates = scored.filter(F.col("n_words") >= config.min_words).withColumns(
        {
            "deficit": -F.col("score"),
            "lacks_id": F.col("doc_id").isNull(),
            "one": F.lit(1),
        }
    )
    ranked = compute_running_totals(
        candidates, ["deficit", "lacks_id", "doc_id", "row"], ["one"], ["row"]
    )
    sampled = ranked.filter(
        F.col("one_before") < config.percent * candidates.count() // 100
    )
    return sampled.select("row", (F.col("one_before") + 1).alias("rank"))


def weigh_documents(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each document's `n_features`, `weight`, `score` and, if sampled, its 1-based `rank`.

    `target` only needs a `text` column. The noise is a hash of the seed and `doc_id`, so results
    are deterministic; a null ID is hashed as an empty string. Ties are broken by ascending ID,
    nulls last.

    Null and empty texts have no features and zero weight. Texts are never truncated. Duplicate rows
    are counted separately in both tables and are ranked separately. An empty target is treated as
    a uniform distribution, and an empty corpus returns no rows.
    """
    scored = _score_documents(docs, target, config)
    ranked = join_document_results(
        scored, _select_top_ranked(scored, config), "row", "left"
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the documents sampled by `weigh_documents`, with all their columns."""
    scored = _score_documents(docs, target, config, row_struct().alias("doc"))
    return join_document_results(
        scored, _select_top_ranked(scored, config), "row", "left_semi"
    ).select("doc.*")
