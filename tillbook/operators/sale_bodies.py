"""Decode raw JSON sale requests. Mismatched JSON types are rejected, never coerced."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions.json_values import decode_fields
from tillbook.operators.joins import join_aggregated
from tillbook.operators.sales import transaction_id
from tillbook.schemas import TIMESTAMP_NTZ, INT, TEXT, record

SALE_BODY_SCHEMA = record(
    customer_email=TEXT, products=ArrayType(record(sku=TEXT, quantity=INT))
)


def decode_sale_bodies(parsed_lines: DataFrame) -> DataFrame:
    """Add each line's `status` and, if it is 'ok', its `customer_email` and `products`.

    Only types are checked here; values are checked by `validate_sales`.
    """
    decoded = parsed_lines.select(
        "*", *decode_fields(F.col("document"), SALE_BODY_SCHEMA)
    )
    has_invalid_item = F.exists(
        "products", lambda item: item["sku"].isNull() | item["quantity"].isNull()
    )
    status = (
        F.when(F.col("document").isNull(), "not_object")
        .when(F.col("customer_email").isNull(), "email_type")
        .when(F.col("products").isNull(), "products_type")
        .when(has_invalid_item, "item_type")
        .otherwise("ok")
    )
    body_columns = {
        name: F.when(F.col("status") == "ok", F.col(name))
        for name in SALE_BODY_SCHEMA.fieldNames()
    }
    return (
        decoded.withColumn("status", status).withColumns(body_columns).drop("document")
    )


def with_transaction_ids(lines: DataFrame) -> DataFrame:
    """Add the source file's `first_line` and a deterministic `transaction_id` to each line.

    The id is derived from the file name, the line's offset within the file and its text, so it is
    stable across reruns, even on a later day or after other files have arrived.
    """
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("first_line"))
    key_columns = ("file_name", F.col("line_no") - F.col("first_line"), "line_text")
    joined = join_aggregated(lines, first_lines, "file_name")
    return joined.withColumn("transaction_id", transaction_id(*key_columns))


def to_sale_requests(decoded: DataFrame, sale_date: date) -> DataFrame:
    """Convert decoded bodies with status 'ok' to sale requests. Requires `transaction_id`."""
    return decoded.filter(F.col("status") == "ok").select(
        "seq",
        "transaction_id",
        F.lit(sale_date).cast(TIMESTAMP_NTZ).alias("received_at"),
        *SALE_BODY_SCHEMA.names,
    )
