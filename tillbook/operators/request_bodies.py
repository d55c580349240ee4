"""Decode the raw JSON bodies of customer, product and supplier requests.

Mismatched JSON types are rejected, never coerced. Only presence and types are checked here; values
are validated downstream, as for any typed request.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.evaluation import once
from tillbook.functions.json_values import decode, get_field, parse_object
from tillbook.operators.validation import is_valid, is_verb
from tillbook.schemas import TABLES

NOT_OBJECT = "not_object"


class BodyField(NamedTuple):
    """Mapping from a JSON body field to its column in the typed request."""

    entity: str
    name: str
    column: str
    is_required: bool = False


# Errors are reported in this order. Required fields are only enforced for create requests.
FIELDS = (
    BodyField("customer", "customer_email", "customer_email", is_required=True),
    BodyField("customer", "customer_name", "customer_name", is_required=True),
    BodyField("customer", "customer_phone", "customer_phone"),
    BodyField("customer", "customer_address", "customer_address"),
    BodyField("customer", "city", "city"),
    BodyField("product", "sku", "sku", is_required=True),
    BodyField("product", "name", "product_name", is_required=True),
    BodyField("product", "categoryId", "category_id", is_required=True),
    BodyField("product", "unitPrice", "unit_price", is_required=True),
    BodyField("supplier", "supplier_email", "supplier_email", is_required=True),
    BodyField("supplier", "supplier_name", "supplier_name", is_required=True),
)
DECODED_COLUMNS = tuple(field.column for field in FIELDS)

_REQUEST_SCHEMA = TABLES["api_requests"]


def _supplied_value(field: BodyField) -> Column:
    """Extract the field as a variant, or null. Updates may include the key but cannot change it."""
    value = F.when(
        F.col("entity") == field.entity, get_field(F.col("document"), field.name)
    )
    if field.column == "sku":
        return F.when(is_verb("create"), value)
    if field.column == "customer_email":
        return F.when(is_verb("create") | ~F.is_variant_null(value), value)
    return value


def _field_error(field: BodyField) -> Column:
    is_required = (
        (F.col("entity") == field.entity) & is_verb("create") & F.lit(field.is_required)
    )
    missing_error = F.when(is_required, f"{field.name}:missing")
    error = F.when(_supplied_value(field).isNull(), missing_error).otherwise(
        f"{field.name}:type"
    )
    return F.when(F.col("decoded")[field.column].isNull(), error)


def decode_request_bodies(requests: DataFrame) -> DataFrame:
    """Add `errors` and the `DECODED_COLUMNS` to rows with `entity`, `verb` and a raw text `body`.

    `errors` is 'not_object', or lists 'FIELD:missing' and 'FIELD:type' by JSON field name. JSON
    nulls and numbers that do not fit the column type are type errors. Prices are rounded to three
    decimal places, and unknown fields are dropped. If a body has any error, all of its decoded
    columns are null. Bodies are only parsed for creates and updates, and ignored for other verbs.
    """
    has_body = F.col("verb").isin("create", "update")
    values = [
        decode(_supplied_value(f), _REQUEST_SCHEMA[f.column].dataType).alias(f.column)
        for f in FIELDS
    ]
    parse_error = F.when(has_body & F.col("document").isNull(), NOT_OBJECT)
    errors = parse_error.otherwise(F.concat_ws(",", *map(_field_error, FIELDS)))
    return (
        requests.withColumn(
            "document", once(F.when(has_body, parse_object(F.col("body"))))
        )
        .withColumn("decoded", once(F.struct(*values)))
        .withColumn("errors", once(errors))
        .withColumns(
            {
                name: F.when(is_valid(), F.col("decoded")[name])
                for name in DECODED_COLUMNS
            }
        )
        .drop("document", "decoded")
    )


def to_request_log(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded requests, conformed to the request log schema."""
    null_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in _REQUEST_SCHEMA
        if f.name not in decoded.columns
    }
    return (
        decoded.filter(is_valid())
        .withColumns(null_columns)
        .select(_REQUEST_SCHEMA.names)
    )
