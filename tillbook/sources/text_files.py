"""Read text files as numbered lines: `line_no`, `file_name` and `line_text`."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import join_lookup
from tillbook.session import materialize
from tillbook.sources.folders import Folder
from tillbook.sources.tables import read_table, ensure_parallelism

_SPLIT_TYPE = pa.struct(
    {"turn": pa.int64(), "file_path": pa.string(), "file_block_start": pa.int64()}
)
_SPLIT_OFFSETS_SCHEMA = pa.schema({"split": _SPLIT_TYPE, "shift": pa.int64()})


def with_splits(text_df: DataFrame, sort_key: Column) -> DataFrame:
    """Tag batch or streaming lines with their input `split`, which sorts by `sort_key` and path."""
    metadata_cols = ("_metadata.file_path", "_metadata.file_block_start")
    split = F.struct(sort_key.cast("bigint").alias("turn"), *metadata_cols).alias(
        "split"
    )
    return text_df.select(
        split, "_metadata.file_name", F.col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory or glob, numbering the lines by file path and position."""
    return number_lines(with_splits(spark.read.text(path), F.lit(0)))


def number_lines(lines_df: DataFrame, start: int = 1) -> DataFrame:
    """Number the lines from `with_splits` consecutively, by split and position within the split.

    Large files are read in parallel splits. Only each split's first position and line count are
    collected, which avoids a global sort of the text.
    """
    spark = lines_df.sparkSession
    indexed_df = materialize(
        lines_df.withColumn("position", F.monotonically_increasing_id())
    )
    split_stats = sorted(
        indexed_df.groupBy("split").agg(F.min("position"), F.count("*")).collect()
    )
    first_line_numbers = accumulate(
        (line_count for *_, line_count in split_stats), initial=start
    )
    offsets = pa.Table.from_pylist(
        [
            {"split": split.asDict(), "shift": first_line_number - min_position}
            for (split, min_position, _), first_line_number in zip(
                split_stats, first_line_numbers
            )
        ],
        _SPLIT_OFFSETS_SCHEMA,
    )
    joined_df = join_lookup(indexed_df, spark.createDataFrame(offsets), "split")
    return joined_df.selectExpr("position + shift AS line_no", "file_name", "line_text")


def read_landing_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the lines of one landing directory under `data_dir`.

    Use the files in `<data_dir>/<folder>` if it exists. Otherwise fall back to the `file_lines`
    table, which archives landed files line by line.
    """
    path = f"{data_dir}/{folder}"
    if Folder(spark, path).exists():
        return read_lines(spark, path)
    archive_df = read_table(spark, data_dir, "file_lines")
    return ensure_parallelism(
        archive_df.filter(F.col("folder") == folder).drop("folder"), "line_no"
    )
