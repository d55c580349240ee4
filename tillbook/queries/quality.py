"""Request validation and integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import quality, validation
from tillbook.operators.documents import (
    HISTORIES,
    SUPPLIERS,
    Collection,
    filter_keyed_lines,
)
from tillbook.operators.joins import union_all
from tillbook.queries._inputs import read_json_lines, requests
from tillbook.sources.json_lines import parse_lines, parse_valid_documents
from tillbook.sources.store import read_shop


def validate_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations for each customer create or update request."""
    requests_df = requests(spark, data_dir, "customer", "create", "update")
    validated_df = validation.validate_customers(
        requests_df, read_shop(spark, data_dir).city
    )
    return validation.select_validation_results(validated_df, "seq", "verb")


def validate_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations for each product create or update request."""
    requests_df = requests(spark, data_dir, "product", "create", "update")
    validated_df = validation.validate_products(
        requests_df, read_shop(spark, data_dir).category
    )
    return validation.select_validation_results(validated_df, "seq", "verb")


def validate_supplier_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations for each supplier create or update request."""
    requests_df = requests(spark, data_dir, "supplier", "create", "update")
    return validation.select_validation_results(
        validation.validate_suppliers(requests_df), "seq", "verb"
    )


def validate_sale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations for each sale request and its items."""
    requests_df = requests(spark, data_dir, "sale", "create")
    return validation.select_validation_results(
        validation.validate_sales(requests_df), "seq"
    )


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that violate a length, monetary range or not-null constraint."""
    return quality.find_column_violations(read_shop(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows across all seven foreign keys."""
    return quality.find_foreign_key_violations(read_shop(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations in tables and document collections."""
    shop = read_shop(spark, data_dir)

    def read_documents(folder: str, collection: Collection) -> DataFrame:
        return filter_keyed_lines(
            parse_valid_documents(read_json_lines(spark, data_dir, folder)), collection
        )

    checks = (
        (shop.supplier, "supplier_email", ["supplier_email"], "supplier_id"),
        (shop.customer, "customer_email", [F.lower("customer_email")], "customer_id"),
        (shop.stock, "stock_pair", ["product_sku", "supplier_id"], "id"),
        (
            read_documents("suppliers", SUPPLIERS),
            "supplier_document",
            [SUPPLIERS.key],
            "line_no",
        ),
        (
            read_documents("histories", HISTORIES),
            "history_document",
            [HISTORIES.key],
            "line_no",
        ),
    )
    return union_all(quality.find_duplicate_keys(*check) for check in checks)


def check_document_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing fields and type mismatches in supplier, statement and audit documents."""

    def find_violations(folder: str) -> DataFrame:
        parsed_df = parse_lines(read_json_lines(spark, data_dir, folder))
        violations_df = quality.find_document_violations(
            parsed_df, quality.DOCUMENT_RULES[folder]
        )
        return violations_df.select(
            "line_no", "field_path", F.lit(folder).alias("folder"), "rule"
        )

    return union_all(map(find_violations, quality.DOCUMENT_RULES))
