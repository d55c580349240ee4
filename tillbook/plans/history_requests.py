"""Serve point-in-time purchase history requests that are interleaved with sales."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.operators import histories
from tillbook.operators.documents import HISTORIES, get_storage_schema
from tillbook.operators.history_answers import (
    lookup_histories_as_of,
    compute_stored_metrics,
)
from tillbook.operators.joins import join_lookup
from tillbook.operators.requests import get_entity_requests
from tillbook.plans import history_sync, selling
from tillbook.plans.keyed import ACCOUNTS, PURCHASES, KeyedShop
from tillbook.plans.outcomes import filter_unprocessed
from tillbook.session import materialize_table
from tillbook.shop import PRODUCTS
from tillbook.sources.store import Snapshot, Store

# Stores the response to each history request, so that repeated requests are idempotent.
HISTORY_ANSWERS = "history_answers"


def _read_history_buckets(snapshot: Snapshot, emails: DataFrame) -> DataFrame:
    return snapshot.read(
        HISTORIES.table, get_storage_schema(HISTORIES), emails.toDF(HISTORIES.key)
    )


def get_history_report(snapshot: Snapshot, email: str) -> Row | None:
    """Return the full nested report for an exact email match, or None. Reads a single bucket."""
    email_df = snapshot.spark.range(0, 1, 1, 1).select(F.lit(email))
    return histories.get_report_by_email(
        _read_history_buckets(snapshot, email_df), email
    )


def _get_requested_metrics(snapshot: Snapshot, requests: DataFrame) -> DataFrame:
    emails = requests.select(F.col("path_key").alias(HISTORIES.key)).distinct()
    email_key = F.lower(HISTORIES.key).alias("email_key")
    syncs = snapshot.read(
        history_sync.LAST_SYNCS, history_sync.LAST_SYNC, emails.select(email_key)
    )
    metrics = compute_stored_metrics(_read_history_buckets(snapshot, emails))
    # A semi join would be pushed down below the metrics projection and shuffle whole documents.
    return join_lookup(
        metrics.join(emails, HISTORIES.key).select("*", email_key), syncs, "email_key"
    )


def serve(store: Store, request_log: DataFrame) -> Snapshot:
    """Record the log's new sales, and answer its new history requests as of their log position.

    Sales and responses are published atomically. The buyers' histories are refreshed afterwards.
    """
    history_sync.try_owed_histories(store)
    draft = store.begin()
    unprocessed = filter_unprocessed(request_log, draft.base, HISTORY_ANSWERS)
    requests = materialize_table(get_entity_requests(unprocessed, "history", "get"))
    buyers = requests.select(F.lower("path_key").alias("email_key"))
    base_shop = KeyedShop(draft, ACCOUNTS, PURCHASES, PRODUCTS)
    purchases = base_shop.rows_with(PURCHASES.name, buyers)
    products = base_shop.near(PRODUCTS, purchases.select("product_sku"))
    responses = lookup_histories_as_of(
        requests,
        _get_requested_metrics(draft.base, requests),
        base_shop.rows_with(ACCOUNTS.name, buyers),
        earlier=join_lookup(purchases, products, "product_sku", how="left_semi"),
        later=selling.book_sales(draft, request_log).purchases,
    )
    draft.append(HISTORY_ANSWERS, responses).publish()
    return history_sync.refresh_owed_histories(store)
