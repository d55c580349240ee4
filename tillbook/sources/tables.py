"""Read a data directory with one `<table>.parquet` file or directory per input and shop table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.schemas import TABLES
from tillbook.shop import Shop


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition so expensive parsing uses all cores, unless `df` has enough partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, unique_key)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def empty_shop(spark: SparkSession) -> Shop:
    return Shop(lambda name: empty_table(spark, TABLES[name]))
