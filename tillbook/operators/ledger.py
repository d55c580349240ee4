"""Parse and profile the flat ledger, which has one row per sale line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_date
from tillbook.functions.evaluation import once
from tillbook.functions.numbers import leading_integer, leading_money, or_zero
from tillbook.functions.text import join_matching_names, trim_cell
from tillbook.schemas import LEDGER_FIELDS

_PARSERS = {
    "sale_date": lambda cell: iso_date(trim_cell(cell)),
    "unit_price": leading_money,
    "quantity": leading_integer,
    "total_line_value": leading_money,
}

# Attributes that are loaded from the first row for each key.
_ATTRIBUTES_BY_KEY = {
    "product_sku": ("product_name", "product_category", "unit_price"),
    "customer_email": ("customer_name", "customer_address", "customer_phone"),
    "supplier_email": ("supplier_name",),
    "transaction_id": ("sale_date", "customer_email"),
}

_APPROX_COUNT_COLUMNS = {
    "approx_customers": "customer_email",
    "approx_sales": "transaction_id",
    "approx_products": "product_sku",
    "approx_suppliers": "supplier_email",
}
# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_ledger(raw_ledger: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Trim and parse the raw ledger columns, keeping `passthrough_columns` unchanged.

    `errors` lists the columns that failed to parse. Rows without errors are flagged as `usable`;
    invalid rows keep their original values in the `raw` struct.
    """
    parsed = F.struct(
        *[parse(F.col(name)).alias(name) for name, parse in _PARSERS.items()]
    )
    errors = join_matching_names(
        {name: F.col(f"parsed.{name}").isNull() for name in _PARSERS}
    )
    is_valid = F.least(*[F.col(f"parsed.{name}").isNotNull() for name in _PARSERS])
    columns = [
        (F.col(f"parsed.{name}") if name in _PARSERS else trim_cell(F.col(name))).alias(
            name
        )
        for name in LEDGER_FIELDS
    ]
    return raw_ledger.withColumn("parsed", once(parsed)).select(
        "seq",
        *columns,
        errors.alias("errors"),
        is_valid.alias("usable"),
        F.when(~is_valid, F.struct(*LEDGER_FIELDS)).alias("raw"),
        *passthrough_columns,
    )


def get_valid_rows(parsed_ledger: DataFrame) -> DataFrame:
    """Return the rows whose date and numeric columns all parsed successfully."""
    return parsed_ledger.filter("usable").select("seq", *LEDGER_FIELDS)


def get_invalid_rows(parsed_ledger: DataFrame) -> DataFrame:
    """Return the rows that failed to parse, with their raw values and `errors`."""
    return parsed_ledger.filter(~F.col("usable")).select("seq", "raw.*", "errors")


def find_attribute_conflicts(ledger: DataFrame) -> DataFrame:
    """Return the keys with conflicting attribute values, along with the value a load keeps."""
    attribute_values = F.array(
        *[
            F.struct(
                F.lit(key).alias("key_column"),
                F.col(key).alias("key_value"),
                F.lit(attribute).alias("attribute"),
                F.col(attribute).cast("string").alias("value"),
            )
            for key, attributes in _ATTRIBUTES_BY_KEY.items()
            for attribute in attributes
        ]
    )
    group_keys = ("key_column", "key_value", "attribute")
    return (
        ledger.select("seq", F.inline(attribute_values))
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("rows"), F.min("seq").alias("seq"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", "seq").alias("kept_value"),
            (F.sum("rows") - F.min_by("rows", "seq")).alias("rows_overruled"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def estimate_entity_counts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct customer, sale, product and supplier counts, per category and overall.

    Only HyperLogLog sketches are shuffled, and the overall row merges the per-category sketches.
    Keys are hashed first because sketches ignore empty strings.
    """
    per_category = ledger.groupBy(F.col("product_category").alias("category_name")).agg(
        F.count("*").alias("line_count"),
        *[
            F.hll_sketch_agg(F.xxhash64(key), _SKETCH_BITS).alias(name)
            for name, key in _APPROX_COUNT_COLUMNS.items()
        ],
    )
    overall = per_category.agg(
        F.lit("").alias("category_name"),
        or_zero(F.sum("line_count")).alias("line_count"),
        *[F.hll_union_agg(name).alias(name) for name in _APPROX_COUNT_COLUMNS],
    )
    return (
        per_category.withColumn("scope", F.lit("category"))
        .unionByName(overall.withColumn("scope", F.lit("all")))
        .select(
            "scope",
            "category_name",
            "line_count",
            *[
                F.hll_sketch_estimate(name).alias(name)
                for name in _APPROX_COUNT_COLUMNS
            ],
        )
    )
