"""Maintain the document collections: import JSON lines and refresh purchase histories."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import documents, histories
from tillbook.operators.documents import HISTORIES, Collection
from tillbook.operators.joins import join_aggregated
from tillbook.operators.nesting import all_keys_fit_one_part, find_oversized_keys
from tillbook.plans.keyed import ACCOUNTS, CATALOGUE_TABLES, PURCHASES, KeyedShop
from tillbook.session import materialize, materialize_table, shuffle_partitions
from tillbook.sources.json_lines import parse_lines, filter_malformed_lines
from tillbook.sources.store import Draft

REJECTED_LINES = "refused_document_lines"

# Approximate growth in a purchase's size when denormalized with its product and supplier.
_HISTORY_SIZE_FACTOR = 2
# Approximate size ratio of a JSON line to the stored document.
_JSON_SIZE_FACTOR = 2


def stage_rejected_lines(draft: Draft, source: str, rejected: DataFrame) -> Draft:
    """Quarantine rejected JSON lines with their `reason`."""
    columns = [
        F.lit(source).alias("source"),
        "line_no",
        "file_name",
        "reason",
        "line_text",
    ]
    return draft.append(REJECTED_LINES, rejected.select(columns))


def stage_import(draft: Draft, collection: Collection, lines: DataFrame) -> Draft:
    """Replace a collection with the first line for each key, without validating the documents.

    Lines are expensive to parse and may come from only a few splits, so repartition them first.
    """
    repartitioned = lines.repartition(shuffle_partitions(lines.sparkSession), "line_no")
    parsed = materialize(parse_lines(repartitioned))
    text_bytes = parsed.agg(F.sum(F.octet_length("line_text"))).first()[0] or 0
    deduplicated = documents.deduplicate_documents(parsed, collection)
    draft.replace(
        collection.table, documents.to_storage_format(deduplicated, collection)
    )
    draft.key_by(collection.table, collection.key, text_bytes // _JSON_SIZE_FACTOR)
    return stage_rejected_lines(draft, collection.table, filter_malformed_lines(parsed))


def stage_insert(
    draft: Draft, collection: Collection, lines: DataFrame, replace: bool = False
) -> DataFrame:
    """Insert the valid lines with a new key, or `replace` the collection with them.

    The others are quarantined. Returns all lines with their `outcome`.
    """
    keep_stored = not replace and draft.base.has(collection.table)
    stored = draft.base.read(collection.table) if keep_stored else None
    classified = materialize(
        documents.classify_inserts(parse_lines(lines), collection, stored)
    )
    is_inserted = F.col("outcome") == "inserted"
    accepted = documents.decode_documents(classified.filter(is_inserted), collection)
    write = draft.replace if replace else draft.append
    write(collection.table, documents.to_storage_format(accepted, collection))
    draft.key_by(collection.table, collection.key)
    rejected = classified.filter(~is_inserted).withColumnRenamed("outcome", "reason")
    stage_rejected_lines(draft, collection.table, rejected)
    return classified


def _read_buyer_data(
    draft: Draft, buyers: DataFrame
) -> tuple[DataFrame, DataFrame, KeyedShop]:
    """Return the buyers' accounts, all purchases in their buckets, and a shop for enrichment."""
    shop = KeyedShop(draft, ACCOUNTS, PURCHASES, *CATALOGUE_TABLES)
    emails = buyers.select(F.lower("customer_email").alias("email_key"))
    return (
        shop.rows_with(ACCOUNTS.name, emails),
        shop.near(PURCHASES.name, emails),
        shop,
    )


def stage_history_sync(draft: Draft, buyers: DataFrame | None = None) -> Draft:
    """Rebuild the histories of all customers, or of the `customer_email` values in `buyers`.

    Other histories are unchanged. The write fails if a history is too large for one row.
    """
    if buyers is None:
        rebuilt = histories.build_histories_from_tables(draft.base.shop)
    else:
        rebuilt = histories.from_purchases(
            *_read_buyer_data(draft, buyers), strict=True
        )
    return draft.upsert(HISTORIES.table, rebuilt, HISTORIES.key)


def _stage_history_upsert(draft: Draft, build: Callable[[Column], DataFrame]) -> Draft:
    estimated_bytes = _HISTORY_SIZE_FACTOR * draft.size(PURCHASES.name)
    return draft.upsert_built(HISTORIES.table, build, HISTORIES.key, estimated_bytes)


def stage_fitting_histories(draft: Draft, buyers: DataFrame) -> DataFrame | None:
    """Rebuild the histories of `buyers` that fit in one row.

    Returns the `email_key` of oversized histories, or None if there are none. Only multi-part
    histories can be oversized, so the others are neither split nor staged for a size check.
    """
    accounts, purchases, shop = _read_buyer_data(draft, buyers)
    if all_keys_fit_one_part(purchases, "email_key"):
        _stage_history_upsert(
            draft, partial(histories.from_few_purchases, accounts, purchases, shop)
        )
        return None
    hot_keys = materialize_table(find_oversized_keys(purchases, "email_key"))
    large_accounts, small_accounts = (
        join_aggregated(accounts, hot_keys, "email_key", how=how)
        for how in ("semi", "anti")
    )
    rebuilt = histories.from_purchases(
        materialize_table(large_accounts), purchases, shop, strict=False
    )
    rebuilt = materialize_table(
        rebuilt.withColumn("fits", F.col(HISTORIES.items).isNotNull())
    )
    build_small = partial(histories.from_few_purchases, small_accounts, purchases, shop)
    _stage_history_upsert(
        draft,
        lambda partition: build_small(partition).unionByName(
            rebuilt.filter("fits").drop("fits")
        ),
    )
    oversized = rebuilt.filter(~F.col("fits")).select(
        F.lower(HISTORIES.key).alias("email_key")
    )
    return oversized if oversized.count() else None
