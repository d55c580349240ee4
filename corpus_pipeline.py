"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Run it as `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`. The data directory must contain
`documents.parquet` and `benchmark.parquet`, and the output directory must not exist yet.

Every stage processes texts of any length without truncation, treats null text as empty, passes
through extra columns regardless of name, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import mix_sources
from tillbook.llm.quality_rules import drop_low_quality
from tillbook.llm.queries import MIX, NUM_SHARDS, read_corpus_table
from tillbook.llm.sharding import assign_shards, write_shards
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.staging import stage
from tillbook.session import build_session

SHUFFLE_SEED = 42


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources whose documents mostly fail.

    Empty texts fail the minimum length rule. Duplicate rows get the same result, and a null source
    is not treated as a host.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Null IDs sort last. Duplicate rows, tied rows and empty texts are each reduced to one row.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`.

    Matching uses only the text, so duplicate rows get the same result. Empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of words.

    Null is treated as its own source, and a source with no words contributes nothing. Duplicate
    rows are counted separately, and each gets the same number of copies.
    """
    return mix_sources(docs, MIX)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a slot (its position within the shard).

    Identical texts share a shard, and duplicate rows get distinct slots. Slots are shuffled so that
    upsampled copies do not end up in the same training batch. Existing `shard` and `slot` columns
    are overwritten.
    """
    return assign_shards(docs, NUM_SHARDS, seed=SHUFFLE_SEED)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
