"""Stage intermediate tables in shared storage so jobs can recover from executor loss."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillbook.session import new_scratch_path, with_settings

_STAGING_SPARK_CONF = {
    # Shuffle files are not needed once a table is written; clean them up to limit disk usage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Rows can be megabytes long, so row groups are kept small and their size is checked early.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as compressed Parquet and release its upstream shuffle files."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    with with_settings(spark, _STAGING_SPARK_CONF):
        df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_row_ids(df: DataFrame, id_col: str = "row") -> DataFrame:
    """Stage `df` with a unique row ID, which also distinguishes duplicate rows."""
    return stage(df.withColumn(id_col, F.monotonically_increasing_id()))


def join_document_results(
    docs: DataFrame, results: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join documents to `results`, which must have at most one row per join key `on`.

    Results grow with the corpus and are many times larger in memory than compressed, so they are
    never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), on, how)


def compute_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols`, `weights` and each weight's exclusive prefix sum as `<weight>_before`.

    Rows are range-partitioned, then sorted and summed within each partition. One total per
    partition is collected to compute the partition offsets. `order_by` must have no ties.
    """
    output_cols = [f"{weight}_before" for weight in weights]

    def add_prefix_sums(batches):
        running_totals = dict.fromkeys(weights, 0)
        for batch in batches:
            for weight, name in zip(weights, output_cols):
                values = batch[weight].to_numpy().astype(np.int64)
                prefix_sums = np.cumsum(values) - values + running_totals[weight]
                batch = batch.append_column(name, pa.array(prefix_sums))
                running_totals[weight] += int(values.sum())
            yield batch

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .select(*keep_cols, *weights)
    )
    schema = StructType(
        [*sorted_df.schema, *[StructField(name, LongType()) for name in output_cols]]
    )
    result = stage(
        sorted_df.mapInArrow(add_prefix_sums, schema).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    partition_totals = result.groupBy("_part").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    totals = {row["_part"]: row for row in partition_totals.collect()}
    for weight, name in zip(weights, output_cols):
        subtotals = [
            totals[i][weight] if i in totals else 0
            for i in range(max(totals, default=0))
        ]
        offsets = F.from_json(
            F.lit(str(list(accumulate(subtotals, initial=0)))), "array<bigint>"
        )
        result = result.withColumn(name, F.col(name) + offsets[F.col("_part")])
    return result.drop("_part")
