"""Request validation. Each validator adds `errors`, a comma-separated list of violated rules.

In an update, a null field means "not supplied" and passes. Deletes are always valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import (
    empty_as_null,
    is_blank,
    is_email,
    is_missing,
    join_matching_names,
)
from tillbook.operators.joins import join_lookup


def is_valid() -> Column:
    return F.col("errors") == ""


def is_verb(verb: str) -> Column:
    return F.col("verb") == verb


def _is_malformed(email: Column) -> Column:
    return ~is_blank(email) & ~is_email(email)


def validate_customers(requests: DataFrame, cities: DataFrame) -> DataFrame:
    email = F.col("customer_email")
    name = F.col("customer_name")
    is_create = is_verb("create")
    is_update = is_verb("update")
    has_city = (is_create & (F.col("city") != 0)) | (
        is_update & F.col("city").isNotNull()
    )
    errors = join_matching_names(
        {
            "email_required": is_create & is_missing(email),
            "email_invalid": is_create & _is_malformed(email),
            "email_blank": is_update & is_blank(email),
            "name_required": is_create & is_missing(name),
            "name_blank": is_update & is_blank(name),
            "city_unknown": has_city & F.col("city_id").isNull(),
        }
    )
    with_city = join_lookup(requests, cities.select("city_id"), "city", "city_id")
    return with_city.withColumn("errors", errors).drop("city_id")


def validate_products(requests: DataFrame, categories: DataFrame) -> DataFrame:
    name = F.col("product_name")
    category = F.col("category_id")
    price = F.col("unit_price")
    is_create = is_verb("create")
    is_update = is_verb("update")
    has_category = (is_create & (category != 0)) | (is_update & category.isNotNull())
    errors = join_matching_names(
        {
            "sku_required": is_create & is_missing(F.col("sku")),
            "name_required": is_create & is_missing(name),
            "name_blank": is_update & is_blank(name),
            "category_required": is_create & (category.isNull() | (category == 0)),
            "category_unknown": has_category & F.col("known_id").isNull(),
            "price_required": is_create & price.isNull(),
            "price_negative": (is_create | is_update) & (price < 0),
        }
    )
    category_ids = categories.select(F.col("category_id").alias("known_id"))
    with_category = join_lookup(requests, category_ids, "category_id", "known_id")
    return with_category.withColumn("errors", errors).drop("known_id")


def validate_suppliers(requests: DataFrame) -> DataFrame:
    email = F.col("supplier_email")
    name = F.col("supplier_name")
    is_create = is_verb("create")
    is_update = is_verb("update")
    errors = join_matching_names(
        {
            "email_required": (is_create & is_missing(email))
            | (is_update & is_blank(email)),
            "email_invalid": (is_create | is_update) & _is_malformed(email),
            "name_required": (is_create & is_missing(name))
            | (is_update & is_blank(name)),
        }
    )
    return requests.withColumn("errors", errors)


def buyer_rules() -> dict[str, Column]:
    """Map each rule for an order's `customer_email` to the condition that violates it."""
    email = F.col("customer_email")
    return {"email_required": is_missing(email), "email_invalid": _is_malformed(email)}


def validate_sales(requests: DataFrame) -> DataFrame:
    """Validate sales. Item errors end with the item's zero-based index, e.g. `sku_required:2`."""
    items = F.coalesce("products", F.array())

    def get_item_errors(item: Column, index: Column) -> Column:
        violations = join_matching_names(
            {
                "sku_required": is_missing(item["sku"]),
                "quantity_invalid": item["quantity"].isNull() | (item["quantity"] <= 0),
            }
        )
        return F.regexp_replace(
            empty_as_null(violations), r"\w+", F.format_string("$0:%d", index)
        )

    request_errors = join_matching_names(
        buyer_rules() | {"products_required": F.size(items) == 0}
    )
    errors = F.concat_ws(
        ",", empty_as_null(request_errors), F.transform(items, get_item_errors)
    )
    return requests.withColumn("errors", errors)


def select_validation_results(
    validated: DataFrame, *passthrough_columns: str
) -> DataFrame:
    return validated.select(
        *passthrough_columns, is_valid().alias("is_valid"), "errors"
    )
