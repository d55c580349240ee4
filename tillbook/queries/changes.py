"""Customer, product and supplier changes, and the resulting audit trail."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.operators.change_log import outcome_is
from tillbook.operators.entities import CUSTOMER, PRODUCT, SUPPLIER, Entity
from tillbook.operators.joins import join_aggregated
from tillbook.plans import changes
from tillbook.queries._inputs import read_request_log, create_seeded_store
from tillbook.shop import Shop
from tillbook.sources.store import Snapshot, read_shop


def _run_in_order(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> tuple[list[DataFrame], Snapshot]:
    draft = create_seeded_store(spark, data_dir).begin()
    steps = changes.stage_change_log(draft, read_request_log(spark, data_dir), entities)
    return steps, draft.publish()


def _get_responses(
    spark: SparkSession, data_dir: str, entity: Entity, *columns: str
) -> DataFrame:
    """Return each request's outcome. `row` is the after image, or the before image for a delete."""
    (steps,), _ = _run_in_order(spark, data_dir, entity)
    responses = steps.withColumn("row", F.coalesce("after", "before"))
    return responses.select("seq", "verb", "outcome", *columns)


def _get_audit_entries(
    spark: SparkSession, data_dir: str, action: str, *columns: Column | str
) -> DataFrame:
    _, snapshot = _run_in_order(spark, data_dir, CUSTOMER, PRODUCT, SUPPLIER)
    entries = snapshot.read(changes.AUDIT_LOG).filter(F.col("audit_action") == action)
    common_columns = (
        "seq",
        "audit_action",
        "entity",
        "entity_key",
        "performed_by",
        "created_at",
    )
    return entries.select(*common_columns, *columns, "payload")


def _run_in_bulk(
    spark: SparkSession, data_dir: str, entity: Entity, verb: str
) -> tuple[DataFrame, Shop]:
    draft = create_seeded_store(spark, data_dir).begin()
    steps = changes.stage_bulk_change(
        draft, read_request_log(spark, data_dir), entity, verb
    )
    return steps, draft.publish().shop


def _run_bulk_inserts(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    _, shop = _run_in_bulk(spark, data_dir, entity, "create")
    before = read_shop(spark, data_dir)[entity.table]
    existing_ids = before.select(entity.id_column, F.lit(True).alias("old"))
    flagged = shop[entity.table].join(existing_ids, entity.id_column, "left")
    return flagged.select(*entity.columns, F.col("old").isNull().alias("is_new"))


def _run_bulk_patches(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    steps, shop = _run_in_bulk(spark, data_dir, entity, "update")
    match_counts = (
        steps.filter(outcome_is("updated", "unchanged")).groupBy("key").count()
    )
    with_counts = join_aggregated(entity.keyed_rows(shop), match_counts, "key")
    return with_counts.select(
        *entity.columns, or_zero("count").alias("patches_matched")
    )


def _usage_count(name: str) -> Column:
    return F.when(F.col("before").isNotNull(), or_zero(f"usage.{name}")).alias(name)


def apply_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer creates, updates and deletes in order, and return their outcomes."""
    return _get_responses(
        spark, data_dir, CUSTOMER, "row.customer_name", "row.customer_address"
    )


def apply_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply product creates, updates and deletes in order, and return their outcomes."""
    columns = ("row.product_name", "row.product_category", "row.unit_price")
    return _get_responses(spark, data_dir, PRODUCT, *columns)


def apply_supplier_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply supplier creates, updates and deletes in order, tracking email changes."""
    columns = ("stored_id", "row.supplier_email", "row.supplier_name")
    return _get_responses(spark, data_dir, SUPPLIER, *columns)


def audit_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries for update requests, with the previous row and the patch."""
    return _get_audit_entries(
        spark, data_dir, "update", F.col("row_name").alias("name_before"), "fields_set"
    )


def audit_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit entries for delete requests, with the deleted row."""
    columns = (
        F.col("row_key").alias("removed_key"),
        F.col("row_name").alias("removed_name"),
    )
    return _get_audit_entries(spark, data_dir, "delete", *columns)


def insert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers after a bulk insert that rejects existing emails (case-insensitive)."""
    return _run_bulk_inserts(spark, data_dir, CUSTOMER)


def insert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after a bulk insert that skips existing SKUs."""
    return _run_bulk_inserts(spark, data_dir, PRODUCT)


def insert_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers after a bulk insert that skips existing emails."""
    return _run_bulk_inserts(spark, data_dir, SUPPLIER)


def patch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers after merging a batch of partial updates."""
    return _run_bulk_patches(spark, data_dir, CUSTOMER)


def patch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after merging a batch of partial updates."""
    return _run_bulk_patches(spark, data_dir, PRODUCT)


def patch_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers after a batch of updates, rejecting any that would duplicate an email."""
    steps, shop = _run_in_bulk(spark, data_dir, SUPPLIER, "update")
    counts = steps.groupBy("supplier_id").agg(
        F.count_if(outcome_is("updated", "unchanged")).alias("patches_applied"),
        F.count_if(outcome_is("duplicate")).alias("patches_refused"),
    )
    with_counts = shop.supplier.join(counts, "supplier_id", "left")
    return with_counts.fillna(0, ["patches_applied", "patches_refused"])


def delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk delete customers unless they have sales, and return the count of blocking sales."""
    steps, _ = _run_in_bulk(spark, data_dir, CUSTOMER, "delete")
    columns = (
        "before.customer_id",
        "before.customer_email",
        _usage_count("sale_count"),
    )
    return steps.select("seq", "outcome", *columns)


def delete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk delete products unless sale lines or stock rows reference them."""
    steps, _ = _run_in_bulk(spark, data_dir, PRODUCT, "delete")
    columns = (
        "before.product_sku",
        _usage_count("line_count"),
        _usage_count("stock_rows"),
    )
    return steps.select("seq", "outcome", *columns)


def delete_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk delete suppliers and return the number of stock rows orphaned by each delete."""
    steps, shop = _run_in_bulk(spark, data_dir, SUPPLIER, "delete")
    deletes = steps.select("seq", "outcome", "before.*")
    orphan_count = F.when(outcome_is("deleted"), or_zero("count")).alias(
        "orphaned_stock_rows"
    )
    with_counts = join_aggregated(
        deletes, shop.stock.groupBy("supplier_id").count(), "supplier_id"
    )
    return with_counts.select(*deletes.columns, orphan_count)
