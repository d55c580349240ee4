"""Queries that serve the lookup requests in the request log."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import lookups, replay
from tillbook.operators.documents import (
    HISTORIES,
    SUPPLIERS,
    Collection,
    summarize_first_documents,
)
from tillbook.queries._inputs import read_json_lines, read_request_log, requests
from tillbook.sources.json_lines import parse_valid_documents
from tillbook.sources.store import read_shop


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up products by exact SKU."""
    requests_df = requests(spark, data_dir, "product", "get")
    return lookups.find_products(requests_df, read_shop(spark, data_dir)).drop(
        "entity", "verb"
    )


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up customers by ID or case-insensitive email."""
    requests_df = requests(spark, data_dir, "customer", "get", "get_by_id")
    return lookups.find_customers(requests_df, read_shop(spark, data_dir)).drop(
        "entity"
    )


def lookup_sale_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sales, returning the header, customer and lines of each."""
    return lookups.find_sales(
        requests(spark, data_dir, "sale", "get"), read_shop(spark, data_dir)
    )


def lookup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up supplier and history document summaries by exact email.

    For the full nested documents, pass the result of `documents.deduplicate_documents` to
    `lookups.find_by_key` instead.
    """

    def query_collection(entity: str, folder: str, collection: Collection) -> DataFrame:
        parsed_df = parse_valid_documents(read_json_lines(spark, data_dir, folder))
        requests_df = requests(spark, data_dir, entity, "get")
        results_df = lookups.find_by_key(
            requests_df,
            summarize_first_documents(parsed_df, collection),
            collection.key,
        )
        return results_df.drop("verb", collection.key)

    suppliers_df = query_collection("supplier", "suppliers", SUPPLIERS)
    return suppliers_df.unionByName(query_collection("history", "histories", HISTORIES))


def replay_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run point-in-time customer, product and supplier lookups, with each row's last change."""
    return replay.answer_lookups(
        read_request_log(spark, data_dir), read_shop(spark, data_dir)
    )
