"""Single-operation batches. Inserts and patches need only an aggregation and a join, not a sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.change_log import (
    ChangeLog,
    apply_patches,
    outcome_is,
    with_created_row,
)
from tillbook.operators.entities import SUPPLIER, ChangeResult, Entity
from tillbook.operators.joins import join_aggregated
from tillbook.operators.ordering import highest_id
from tillbook.operators.validation import is_valid
from tillbook.session import materialize
from tillbook.shop import Shop


def insert(
    entity: Entity, creates: DataFrame, shop: Shop, after_ceiling: bool = False
) -> ChangeResult:
    """Insert the first valid create request for each key that does not exist yet.

    New ids start after the table's maximum id. With `after_ceiling`, they also start after any
    referenced id.
    """

    def get_max_id(table: str) -> int | None:
        if after_ceiling:
            return shop.id_ceiling(table)
        return highest_id(shop[table].select(entity.id_column))

    requests = entity.keyed_requests(creates, shop)
    existing_keys = entity.stored_keys(shop, requests.select("key").dropna())
    first_creates = requests.groupBy("key").agg(F.min("seq").alias("winner"))
    new_keys = first_creates.join(existing_keys, "key", "left_anti")
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(F.col("seq") == F.col("winner"), "inserted")
        .otherwise(entity.clash)
    )
    classified = materialize(
        join_aggregated(requests, new_keys, "key").withColumn("outcome", outcome)
    )
    steps = with_created_row(entity, classified, get_max_id)
    return ChangeResult(steps, steps.filter(outcome_is("inserted")).select("created.*"))


def _get_before_images(entity: Entity, rows: DataFrame) -> DataFrame:
    """Return each key's lowest-id row as `before`, the pre-batch image used in audit entries."""
    before_image = F.min_by(F.struct(*entity.columns), entity.id_column)
    return rows.groupBy("key").agg(before_image.alias("before"))


def patch(entity: Entity, updates: DataFrame, shop: Shop) -> ChangeResult:
    """Update all rows of each key with the latest value per field from its valid updates."""
    requests = entity.keyed_requests(updates, shop)
    rows = entity.keyed_rows(shop, requests.select("key").dropna().distinct())
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(F.col("before").isNull(), "not_found")
        .otherwise(entity.update_outcome())
    )
    matched = join_aggregated(requests, _get_before_images(entity, rows), "key")
    steps = materialize(matched.withColumn("outcome", outcome))
    return ChangeResult(
        steps, apply_patches(entity, rows, steps.filter(outcome_is("updated")), "key")
    )


def patch_suppliers(updates: DataFrame, shop: Shop) -> ChangeResult:
    """Patch suppliers, including their emails, matching against the pre-batch table state.

    To avoid introducing duplicate emails, an update is rejected as 'duplicate' if its new email
    already exists or was first requested for another supplier.
    """
    requests = SUPPLIER.keyed_requests(updates, shop)
    emails = requests.select(F.explode(F.array("key", "supplier_email")).alias("key"))
    rows = SUPPLIER.keyed_rows(shop, emails.dropna().distinct())
    before_images = _get_before_images(SUPPLIER, rows).select("*", "before.supplier_id")
    is_found = F.col("supplier_id").isNotNull()
    new_email = F.when(
        is_found & (F.col("supplier_email") != F.col("key")), F.col("supplier_email")
    )
    matched = join_aggregated(requests, before_images, "key").withColumn(
        "claim", new_email
    )
    assigned_emails = (
        matched.groupBy("claim")
        .agg(F.min_by("supplier_id", "seq").alias("claimant"))
        .join(before_images, F.col("claim") == F.col("key"), "left_anti")
    )
    is_duplicate = F.col("claim").isNotNull() & ~F.col("claimant").eqNullSafe(
        F.col("supplier_id")
    )
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(~is_found, "not_found")
        .when(is_duplicate, "duplicate")
        .otherwise(SUPPLIER.update_outcome())
    )
    steps = materialize(
        join_aggregated(matched, assigned_emails, "claim").withColumn(
            "outcome", outcome
        )
    )
    accepted = steps.filter(outcome_is("updated"))
    return ChangeResult(steps, apply_patches(SUPPLIER, rows, accepted, "supplier_id"))


def delete(entity: Entity, deletes: DataFrame, shop: Shop) -> ChangeResult:
    """For each request, delete its key's lowest-id remaining row, unless that row is referenced.

    The steps include that row as `before` and its reference counts as `usage`.
    """
    steps = (
        ChangeLog(entity, deletes, shop).judge().withColumnRenamed("stored", "before")
    )
    deleted_ids = steps.filter(outcome_is("deleted")).select(
        f"before.{entity.id_column}"
    )
    return ChangeResult(steps, shop[entity.table].limit(0), deleted_ids)
