"""Streaming file sources, and backfills that replay a stored table through a stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillbook.session import new_scratch_path
from tillbook.sources.store import Snapshot, Store
from tillbook.sources.text_files import with_splits

StreamJob = Callable[[DataFrame, Store, str], DataStreamWriter]


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory.

    `batch_bytes` splits a backlog into micro-batches of about that size, oldest files first.
    Order-sensitive jobs then require the files to have arrived in order.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(landing_dir)


def read_text_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of whole text files, with splits that sort by modification time, then path.

    Files must be moved into place by an atomic rename. Files are never skipped because of age.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    text_df = spark.readStream.options(maxFileAge="36500d", **rate_limit).text(
        landing_dir
    )
    return with_splits(text_df, F.unix_micros("_metadata.file_modification_time"))


def catch_up(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    job: StreamJob, df: DataFrame, store: Store, order_col: Column, deliveries: int = 3
) -> Snapshot:
    """Replay `df` through a streaming job in ascending ranges of the numeric `order_col`.

    `deliveries` is the number of ranges, each written as any number of files. The job is restarted
    for each range, as a scheduled job would be.
    """
    scratch_dir = new_scratch_path(store.spark, "backfill")
    landing_dir = f"{scratch_dir}/inbox"
    checkpoint = f"{scratch_dir}/checkpoint"
    percentiles = [n / deliveries for n in range(1, deliveries + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_col, percentiles)).first()[0] or []
    range_index = sum(
        ((order_col > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    for index in range(deliveries):
        df.filter(range_index == index).write.mode("append").parquet(landing_dir)
        catch_up(
            job(
                read_parquet_stream(store.spark, landing_dir, df.schema),
                store,
                checkpoint,
            )
        )
    return store.snapshot()
