"""Data quality checks that list every violation of constraints a database enforces on write."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import iso_instant
from tillbook.functions.json_values import as_array, as_string, json_type_of, get_field
from tillbook.operators.joins import join_lookup, union_all
from tillbook.schemas import SHOP_TABLES, columns_of, money_column, primary_key
from tillbook.shop import Shop

# Limits declared by the relational schema: column lengths in characters and the monetary range.
MAX_LENGTHS = {
    "customer_phone": 15,
    "supplier_name": 30,
    "supplier_email": 30,
    "customer_name": 30,
    "customer_email": 30,
    "product_sku": 30,
    "category_name": 50,
    "city_name": 100,
    "product_name": 100,
    "customer_address": 100,
}
MONEY_LIMIT = 10_000_000
NOT_NULL_COLUMNS = ("city_name",)

# (child table, foreign key column, parent table whose primary key it references)
FOREIGN_KEYS = (
    ("shop_product", "product_category", "shop_category"),
    ("shop_product_supplier", "product_sku", "shop_product"),
    ("shop_product_supplier", "supplier_id", "shop_supplier"),
    ("shop_customer", "city", "shop_city"),
    ("shop_sale", "customer", "shop_customer"),
    ("shop_sale_product", "sale", "shop_sale"),
    ("shop_sale_product", "product_sku", "shop_product"),
)


class FieldRule(NamedTuple):
    """A field's allowed JSON types and, for an array, the rules for the objects it contains."""

    name: str
    kinds: tuple[str, ...]
    required: bool = True
    elements: tuple["FieldRule", ...] = ()


_STRING = ("string",)
_NUMBER = ("number",)
_ARRAY = ("array",)
_INSTANT = ("instant",)

DOCUMENT_RULES = {
    "suppliers": (
        FieldRule("supplier_email", _STRING),
        FieldRule("supplier_name", _STRING),
        FieldRule("products_supplied", _ARRAY, required=False),
    ),
    "statements": (
        FieldRule("customer_email", _STRING),
        FieldRule("customer_name", _STRING),
        FieldRule(
            "transactions",
            _ARRAY,
            elements=(
                FieldRule("transaction_id", _STRING),
                FieldRule("date", _INSTANT),
                FieldRule("products", _ARRAY),
                FieldRule("total", _NUMBER, required=False),
            ),
        ),
    ),
    "audit": (
        FieldRule("action", _STRING),
        FieldRule("entity", _STRING),
        FieldRule("entity_key", _STRING),
        FieldRule("payload", ("object", "array", "string", "null"), required=False),
        FieldRule("performed_by", _STRING, required=False),
        FieldRule("created_at", _INSTANT),
    ),
}


def _row_identity(table: str) -> list[Column]:
    row_key = F.col(primary_key(table)).cast("string")
    return [F.lit(table).alias("table_name"), row_key.alias("row_key")]


def _cell_violation(table: str, column: str) -> Column:
    """Return a struct describing the constraint a cell violates, or null if it is valid."""
    value = F.col(column)

    def build_violation(rule: str, char_count: Column | None = None) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.lit(char_count).cast("int").alias("char_count"),
        )

    required = column == primary_key(table) or column in NOT_NULL_COLUMNS
    violation = F.when(value.isNull() & F.lit(required), build_violation("null"))
    if column in MAX_LENGTHS:
        length = F.length(value)
        violation = violation.when(
            length > MAX_LENGTHS[column], build_violation("too_long", length)
        )
    if column == money_column(table):
        violation = violation.when(
            F.abs(value) >= MONEY_LIMIT, build_violation("out_of_range")
        )
    return violation


def find_column_violations(shop: Shop) -> DataFrame:
    """Return one row per cell violating a length, range or not-null constraint, with no shuffle."""
    cells = union_all(
        shop[table].select(
            *_row_identity(table),
            F.inline(
                F.array(
                    *[_cell_violation(table, column) for column in columns_of(table)]
                )
            ),
        )
        for table in SHOP_TABLES
    )
    return cells.filter(F.col("rule").isNotNull())


def find_foreign_key_violations(shop: Shop) -> DataFrame:
    """Return one row per non-null foreign key value with no matching parent row."""

    def find_orphans(table: str, column: str, parent_table: str) -> DataFrame:
        children = shop[table].filter(F.col(column).isNotNull())
        parent_keys = shop[parent_table].select(
            F.col(primary_key(parent_table)).alias(column)
        )
        return join_lookup(children, parent_keys, column, how="left_anti").select(
            *_row_identity(table),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_duplicate_keys(
    rows: DataFrame, check_name: str, keys: Sequence[Column | str], id_column: str
) -> DataFrame:
    """Return the key values that occur in multiple rows, skipping keys with a null component."""
    key_columns = [f"part{n}" for n in range(len(keys))]
    return (
        rows.select(*keys, id_column)
        .toDF(*key_columns, "row_id")
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_id"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit(check_name).alias("check_name"),
            F.concat_ws(
                "|", *[F.col(column).cast("string") for column in key_columns]
            ).alias("key_value"),
            "copies",
            "first_id",
        )
    )


def _violation_struct(path: Column, rule: str) -> Column:
    return F.struct(path.alias("field_path"), F.lit(rule).alias("rule"))


def _object_violations(
    value: Column, rules: Sequence[FieldRule], prefix: Column
) -> Column:
    """Return an array of a JSON object's violations, with nulls for the rules that pass."""
    return F.concat(*[_field_violations(value, rule, prefix) for rule in rules])


def _field_violations(parent: Column, rule: FieldRule, prefix: Column) -> Column:
    value = get_field(parent, rule.name)
    path = F.concat(prefix, F.lit(rule.name))
    if rule.kinds == _INSTANT:
        has_valid_type = iso_instant(as_string(value)).isNotNull()
    else:
        has_valid_type = json_type_of(value).isin(*rule.kinds)
    violations = F.array(
        F.when(
            value.isNull() & F.lit(rule.required), _violation_struct(path, "missing")
        ).when(
            value.isNotNull() & ~has_valid_type, _violation_struct(path, "wrong_type")
        )
    )
    if not rule.elements:
        return violations

    def validate_element(element: Column, index: Column) -> Column:
        element_path = F.format_string("%s[%d]", path, index)
        element_violations = _object_violations(
            element, rule.elements, F.concat(element_path, F.lit("."))
        )
        type_violation = F.array(_violation_struct(element_path, "wrong_type"))
        return F.when(json_type_of(element) == "object", element_violations).otherwise(
            type_violation
        )

    nested_violations = F.flatten(F.transform(as_array(value), validate_element))
    return F.concat(violations, F.coalesce(nested_violations, F.array()))


def find_document_violations(
    parsed_lines: DataFrame, rules: Sequence[FieldRule]
) -> DataFrame:
    """Return one row (`line_no`, `field_path`, `rule`) per missing or wrongly typed JSON field."""
    document = F.col("document")
    violations = F.when(
        document.isNull(), F.array(_violation_struct(F.lit("$"), "not_object"))
    ).otherwise(_object_violations(document, rules, F.lit("")))
    return parsed_lines.select("line_no", F.inline(violations)).filter(
        F.col("rule").isNotNull()
    )
