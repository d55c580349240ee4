"""Predefined `(spark, data_dir)` queries that run each operator on a full table with defaults.

The data directory contains `documents`, `labels`, `benchmark` and `pages` as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import in_fold, text_bytes, text_digest
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.importance_resampling import weigh_documents
from tillbook.llm.language_model import score_documents
from tillbook.llm.mixing import MixConfig, plan_mix
from tillbook.llm.personal_data import STRUCTURED_KINDS, find_personal_data
from tillbook.llm.quality_classifier import score_quality
from tillbook.llm.quality_rules import evaluate_document_quality
from tillbook.llm.sharding import assign_shards
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.suffix_array_dedup import remove_repeated_bytes
from tillbook.llm.suffix_tree_dedup import remove_repeated_words
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tillbook.sources.tables import table_path

NUM_SHARDS = 16
MIX = MixConfig(weights=(1, 2, 3), volume=1.0, max_repeats=3)
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _n_removed() -> Column:
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return total.alias("n_removed")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 400-byte substrings."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(manifest, NUM_SHARDS, F.col("size"), F.col("digest")).select(
        *["doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"],
        F.lit(None).cast("int").alias("grown_shard"),
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return evaluate_document_quality(read_corpus_table(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the labels of 80% of the documents."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(0))
    return score_quality(read_corpus_table(spark, data_dir), labels).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def backoff_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 80% of the corpus."""
    return score_documents(read_corpus_table(spark, data_dir), held_out=in_fold(1))


def suffix_tree_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 35-word sequences."""
    return remove_repeated_words(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", _n_removed(), F.sha2("kept", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with sources weighted 1, 2, 3 round-robin."""
    return plan_mix(read_corpus_table(spark, data_dir), MIX)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the rules or models trained on them."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark)


def _format_spans(spans: Column | str) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with a count for each structured kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRUCTURED_KINDS
        ],
        F.sha2(_format_spans(filter_spans(*STRUCTURED_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans").alias("spans"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark and rank the 5% of documents sampled."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return weigh_documents(read_corpus_table(spark, data_dir), benchmark)
