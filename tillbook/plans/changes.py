"""Publish changes to customers, products and suppliers together with their audit trail."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import audit, bulk_changes
from tillbook.operators.change_log import apply_in_order, outcome_is
from tillbook.operators.entities import (
    CUSTOMER,
    PRODUCT,
    SUPPLIER,
    ChangeResult,
    Entity,
)
from tillbook.operators.joins import union_all
from tillbook.operators.request_bodies import decode_request_bodies, to_request_log
from tillbook.operators.requests import CHANGE_VERBS, get_entity_requests
from tillbook.operators.supplier_log import apply_supplier_log
from tillbook.operators.validation import is_valid
from tillbook.plans import keyed
from tillbook.plans.keyed import (
    ID_HIGH_WATER_MARKS,
    INDEXES,
    PURCHASES,
    DerivedState,
    KeyedShop,
)
from tillbook.plans.outcomes import stage_outcomes, filter_unprocessed
from tillbook.session import run_concurrently, materialize_table
from tillbook.shop import CUSTOMERS, PRODUCTS, STOCK, SUPPLIERS, Shop
from tillbook.sources.store import Draft

AUDIT_LOG = "audit_log"
# Quarantine table for 'malformed' or 'invalid' raw requests, with their bodies and errors.
REJECTED_BODIES = "refused_request_bodies"

ENTITIES = (CUSTOMER, PRODUCT, SUPPLIER)

_LAYOUTS = {
    CUSTOMER: (
        CUSTOMERS,
        keyed.ACCOUNTS,
        keyed.SALE_COUNTS,
        ID_HIGH_WATER_MARKS[CUSTOMERS],
    ),
    PRODUCT: (PRODUCTS, STOCK, keyed.LINE_COUNTS),
    SUPPLIER: (SUPPLIERS, keyed.SUPPLIER_IDS, ID_HIGH_WATER_MARKS[SUPPLIERS]),
}


def get_required_layout(entities: Sequence[Entity]) -> list[str | DerivedState]:
    """Return the `keyed.lay_out` arguments that enable bucket pruning for these entities' logs."""
    return [item for entity in entities for item in _LAYOUTS[entity]]


def _stage_outcomes_and_audit(draft: Draft, entity: Entity, steps: DataFrame) -> Draft:
    """Stage the requests' outcomes and, except for bulk inserts, their audit entries."""
    if "before" in steps.columns:
        draft.append(AUDIT_LOG, audit.build_audit_entries(entity, steps))
    return stage_outcomes(draft, entity.name, steps, F.col("key"))


def _stage_email_index(draft: Draft, entity: Entity, result: ChangeResult) -> None:
    """Replace the changed rows' index entries, under both their old and new emails."""
    index = INDEXES[entity.table]
    shop = KeyedShop(draft)
    new_entries = index.build(shop.replacing(**{entity.table: result.changed}))
    emails = new_entries.select(index.key).union(result.steps.select("key").dropna())
    replaced = [rows for rows in (result.changed, result.removed) if rows is not None]
    old_ids = union_all(rows.select(entity.id_column) for rows in replaced)
    keyed.stage_derived_upsert(draft, shop, index, emails, old_ids, new_entries)


def _stage_row_changes(draft: Draft, entity: Entity, result: ChangeResult) -> Draft:
    """Stage upserts and deletes for the entity's table.

    `PURCHASES` stays valid: customer emails are immutable, customers with sales cannot be deleted,
    and new ids never match an orphaned sale.
    """
    name = entity.table
    upsert = partial(
        draft.upsert, name, result.changed, entity.id_column, result.removed
    )
    if entity is PRODUCT:
        return upsert()
    with ID_HIGH_WATER_MARKS[name].kept(draft), PURCHASES.kept(draft), INDEXES[
        name
    ].kept(draft) as has_index:
        if has_index:
            _stage_email_index(draft, entity, result)
        return upsert()


def stage_applied_requests(draft: Draft, entity: Entity, result: ChangeResult) -> Draft:
    """Stage the table changes, outcomes and audit entries of requests applied in order."""
    created = result.steps.filter(outcome_is("inserted")).select("after.*")
    keyed.advance_id_high_water_marks(draft, {entity.table: created})
    _stage_row_changes(draft, entity, result)
    return _stage_outcomes_and_audit(draft, entity, result.steps)


def _apply_requests(entity: Entity, log: DataFrame, shop: Shop) -> ChangeResult:
    requests = get_entity_requests(log, entity.name, *CHANGE_VERBS)
    if entity is SUPPLIER:
        return apply_supplier_log(requests, shop)
    return apply_in_order(entity, requests, shop)


def stage_change_log(
    draft: Draft, log: DataFrame, entities: Sequence[Entity]
) -> list[DataFrame]:
    """Apply each entity's new creates, updates and deletes in order, and return their steps."""
    log, shop = filter_unprocessed(log, draft.base), KeyedShop(draft)
    results = run_concurrently(
        log.sparkSession, *[partial(_apply_requests, e, log, shop) for e in entities]
    )
    for entity, result in zip(entities, results):
        stage_applied_requests(draft, entity, result)
    return [result.steps for result in results]


def _stage_inserts(
    draft: Draft, entity: Entity, requests: DataFrame, shop: Shop
) -> ChangeResult:
    """Append the new rows, assigning ids above the store's high-water mark if it has one.

    Otherwise, ids continue from the table's maximum and may match orphaned foreign keys, so
    derived tables are invalidated.
    """
    has_safe_ids = not entity.has_generated_ids or ID_HIGH_WATER_MARKS[
        entity.table
    ].is_current(draft)
    result = bulk_changes.insert(entity, requests, shop, after_ceiling=has_safe_ids)
    if has_safe_ids:
        added = {entity.table: result.changed}
        keyed.advance_id_high_water_marks(draft, added)
        with keyed.growing(draft, added), PURCHASES.kept(draft):
            draft.append(entity.table, result.changed)
    else:
        draft.append(entity.table, result.changed)
    return result


def stage_bulk_change(
    draft: Draft, log: DataFrame, entity: Entity, verb: str
) -> DataFrame:
    """Apply an entity's new requests for one verb as a set-based change, and return their steps."""
    requests = get_entity_requests(
        filter_unprocessed(log, draft.base), entity.name, verb
    )
    shop = KeyedShop(draft)
    if verb == "create":
        result = _stage_inserts(draft, entity, requests, shop)
    elif entity is SUPPLIER and verb == "update":
        _stage_row_changes(
            draft, entity, result := bulk_changes.patch_suppliers(requests, shop)
        )
    else:
        apply_change = {"update": bulk_changes.patch, "delete": bulk_changes.delete}[
            verb
        ]
        _stage_row_changes(
            draft, entity, result := apply_change(entity, requests, shop)
        )
    _stage_outcomes_and_audit(draft, entity, result.steps)
    return result.steps


def _stage_rejected_bodies(draft: Draft, rejected: DataFrame, outcome: str) -> Draft:
    columns = [
        "seq",
        "entity",
        "verb",
        F.lit(outcome).alias("outcome"),
        "errors",
        "body",
    ]
    return draft.append(REJECTED_BODIES, rejected.select(columns))


def stage_decoding(draft: Draft, raw_requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `seq`, decode each `body`, and quarantine those with `errors`."""
    decoded = materialize_table(
        decode_request_bodies(raw_requests.dropDuplicates(["seq"]))
    )
    _stage_rejected_bodies(draft, decoded.filter(~is_valid()), "malformed")
    return decoded


def stage_request_bodies(draft: Draft, raw_requests: DataFrame) -> DataFrame:
    """Decode, validate and apply the new customer, product and supplier changes, in order.

    A request whose body cannot be decoded is 'malformed' and changes nothing. Returns each
    request's `outcome`, `errors` and `row_name` (from the after image, or else the before image).
    """
    is_known_entity = F.col("entity").isin([entity.name for entity in ENTITIES])
    change_requests = raw_requests.filter(
        is_known_entity & F.col("verb").isin(*CHANGE_VERBS)
    )
    decoded = stage_decoding(draft, filter_unprocessed(change_requests, draft.base))
    columns = ("seq", "entity", "verb", "outcome", "errors")
    row_image = F.coalesce("after", "before")
    results = union_all(
        steps.select(*columns, row_image[entity.name_column].alias("row_name"))
        for entity, steps in zip(
            ENTITIES, stage_change_log(draft, to_request_log(decoded), ENTITIES)
        )
    )
    invalid = results.filter(~is_valid()).join(decoded.select("seq", "body"), "seq")
    _stage_rejected_bodies(draft, invalid, "invalid")
    malformed = decoded.filter(~is_valid()).withColumn("outcome", F.lit("malformed"))
    for entity in ENTITIES:
        entity_malformed = malformed.filter(F.col("entity") == entity.name)
        stage_outcomes(draft, entity.name, entity_malformed, F.col("path_key"))
    return results.unionByName(malformed.select(*columns), allowMissingColumns=True)
