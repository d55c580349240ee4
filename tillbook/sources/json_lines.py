"""Read and write JSON Lines documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.evaluation import once
from tillbook.functions.json_values import KEEP_NULLS, parse_object


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add `document`: the line parsed as a variant, or null if it is not a JSON object.

    For duplicate keys the last value is used, provided the session comes from `build_session` or
    was configured with `allow_duplicate_json_keys`. Other sessions treat such lines as malformed.
    """
    return lines_df.withColumn("document", once(parse_object(F.col("line_text"))))


def parse_valid_documents(lines_df: DataFrame) -> DataFrame:
    return parse_lines(lines_df).filter(F.col("document").isNotNull())


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine because they are not JSON objects."""
    return parsed_df.filter(F.col("document").isNull()).withColumn(
        "reason", F.lit("not_object")
    )


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON document per row to a new directory, preserving nulls and empty arrays."""
    df.write.options(**KEEP_NULLS).json(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON export. Fail fast on malformed lines, since this is our own output."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
