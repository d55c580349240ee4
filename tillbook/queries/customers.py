"""Customer analytics: duplicate detection, spend tiers and segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import duplicates, reports, segments
from tillbook.queries._inputs import stored
from tillbook.session import materialize
from tillbook.sources.store import read_shop


def _get_buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = reports.customer_activity(read_shop(spark, data_dir))
    return activity.filter(F.col("total_transactions") > 0)


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of accounts linked by email or phone, with their combined spend."""
    return duplicates.find_duplicate_customer_groups(read_shop(spark, data_dir))


def customer_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend and activity quantiles that divide buyers into tiers."""
    return segments.compute_spend_quantiles(_get_buyer_activity(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a four-segment model, and assign each buyer to a segment."""
    columns = ("customer_id", "total_transactions", "total_spent")
    buyers = materialize(_get_buyer_activity(spark, data_dir).select(*columns))
    model = segments.fit_segment_model(buyers)
    stored("segment_model", model.as_row(spark))
    return buyers.withColumn("segment", model.segment())
