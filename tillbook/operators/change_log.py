"""Apply creates, updates and deletes in `seq` order, using running windows instead of a loop.

Stored rows that share a key form a queue ordered by id. A delete removes the head of the queue
unless it is referenced, and a create only succeeds while the key does not exist. A request's
outcome therefore depends on two running values: the number of preceding deletes, and whether the
most recent create or delete was a create. The row it matches is the head of the queue, with the
latest write to each field applied.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.entities import ChangeResult, Entity
from tillbook.operators.joins import join_aggregated, last_by
from tillbook.operators.ordering import (
    OrderedGroups,
    assign_ids,
    number_rows_within_groups,
)
from tillbook.operators.validation import is_valid, is_verb
from tillbook.session import materialize
from tillbook.shop import Shop


def outcome_is(*outcomes: str) -> Column:
    return F.col("outcome").isin(*outcomes)


def get_stored_matches(entity: Entity, shop: Shop, events: DataFrame) -> DataFrame:
    """Return stored rows matching an event's key, with queue `position`, `stored` and `usage`.

    References are only counted for keys with a delete event. A natural primary key can be
    referenced without being stored, in which case it gets a row with a null position.
    """
    keys = events.groupBy("key").agg(F.bool_or(is_verb("delete")).alias("is_deleted"))
    rows = join_aggregated(
        entity.keyed_rows(shop, keys.select("key")), keys, "key", how="inner"
    )
    rows = rows.withColumn("stored", F.struct(*entity.columns))
    if entity.has_generated_ids:
        usage = entity.usage(shop, rows.filter("is_deleted").select(entity.id_column))
        ranked = number_rows_within_groups(rows, "key", [entity.id_column], "position")
        matches = ranked.join(usage, entity.id_column, "left")
    else:
        usage = entity.usage(shop, keys.filter("is_deleted").select("key")).toDF(
            "key", "usage"
        )
        matches = rows.withColumn("position", F.lit(1).cast("bigint")).join(
            usage, "key", "full"
        )
    return matches.select("key", "position", "stored", "usage")


def with_queue_stats(events: DataFrame, stored_matches: DataFrame) -> DataFrame:
    """Add each key's queue length (`queued`) and first referenced position (`in_use_at`).

    `is_claimed` flags a key that is referenced but not stored: a row created with that key cannot
    be deleted.
    """
    is_referenced = F.col("usage").isNotNull()
    queue_stats = stored_matches.groupBy("key").agg(
        F.count("position").alias("queued"),
        F.min(F.when(is_referenced, F.col("position"))).alias("in_use_at"),
        F.bool_or(is_referenced & F.col("position").isNull()).alias("is_claimed"),
    )
    return join_aggregated(events, queue_stats, "key")


def trace_keys(
    events: DataFrame, groups: OrderedGroups, adds: Column, removes: Column
) -> DataFrame:
    """Add whether the key exists (`is_held`) and its head `position` just before each event."""
    with_state = groups.look_back(
        events,
        counts={"removals": removes},
        latest={"was_added": F.when(adds | removes, adds)},
    )
    head_position = F.least(F.col("removals") + 1, "in_use_at")
    position = F.when(head_position <= F.col("queued"), head_position)
    key_exists = position.isNotNull() | F.col("was_added").eqNullSafe(True)
    return with_state.withColumns({"position": position, "is_held": key_exists}).drop(
        "removals", "was_added"
    )


def with_stored_head(events: DataFrame, stored_matches: DataFrame) -> DataFrame:
    """Add `stored` and `usage` from the stored row at each event's position."""
    join_key = F.struct("key", "position")
    stored_rows = stored_matches.select(join_key.alias("seat"), "stored", "usage")
    return join_aggregated(
        events.withColumn("seat", join_key), stored_rows, "seat"
    ).drop("seat")


def with_created_row(
    entity: Entity, steps: DataFrame, get_max_id: Callable[[str], int | None]
) -> DataFrame:
    """Add the `created` struct to inserts. New ids follow `get_max_id(table)`, in `seq` order."""
    values = entity.new_values()
    if entity.has_generated_ids:
        inserts = steps.filter(outcome_is("inserted")).select("seq")
        ids = assign_ids(inserts, ["seq"], "new_id", partial(get_max_id, entity.table))
        steps = steps.join(ids, "seq", "left")
        values[entity.id_column] = F.col("new_id")
    created = F.when(outcome_is("inserted"), entity.row(values))
    return steps.withColumn("created", created).drop("new_id")


def with_row_images(
    entity: Entity, steps: DataFrame, groups: OrderedGroups
) -> DataFrame:
    """Add each request's `before` and `after` row images, derived from `stored` and `created`.

    `changed_seq` is the most recent earlier request that wrote the row. Writes are wrapped in a
    struct so that an inserted null overrides older values.
    """
    field_by_column = {column: field for field, column in entity.patch_fields.items()}

    def get_written_value(column: str) -> Column:
        written = F.when(
            outcome_is("inserted"), F.struct(F.col("created")[column].alias("value"))
        )
        if column not in field_by_column:
            return written
        value = F.col(field_by_column[column])
        is_set = outcome_is("updated") & value.isNotNull()
        return written.when(is_set, F.struct(value.alias("value")))

    def get_current_value(column: str) -> Column:
        last_write = F.col(f"last_{column}")
        return F.when(last_write.isNotNull(), last_write["value"]).otherwise(
            F.col("stored")[column]
        )

    writes = {f"last_{column}": get_written_value(column) for column in entity.columns}
    before = F.when(
        F.col("is_held"),
        entity.row({name: get_current_value(name) for name in entity.columns}),
    )
    after = (
        F.when(outcome_is("inserted"), F.col("created"))
        .when(outcome_is("updated"), entity.patched(F.col("before")))
        .when(~outcome_is("deleted"), F.col("before"))
    )
    changed_seq = {
        "changed_seq": F.when(outcome_is("inserted", "updated"), F.col("seq"))
    }
    with_before = groups.look_back(steps, latest=writes | changed_seq).withColumn(
        "before", before
    )
    return with_before.withColumn("after", after).drop(*writes, "stored", "created")


def reduce_to_change_result(entity: Entity, steps: DataFrame) -> ChangeResult:
    """Reduce steps with row images to their net upserts and deletes."""
    changes = steps.filter(outcome_is("inserted", "updated", "deleted")).select(
        F.coalesce("after", "before")[entity.id_column].alias(entity.id_column),
        "seq",
        "after",
    )
    latest_changes = last_by(changes, [entity.id_column], "seq")
    is_upsert = F.col("after").isNotNull()
    upserts = latest_changes.filter(is_upsert).select("after.*")
    return ChangeResult(
        steps, upserts, latest_changes.filter(~is_upsert).select(entity.id_column)
    )


def merge_patches(entity: Entity, updates: DataFrame, group_key: str) -> DataFrame:
    """Return one `patch` struct per `group_key`, with the latest non-null value of each field."""
    latest_values = [
        F.max_by(field, F.when(F.col(field).isNotNull(), F.col("seq"))).alias(column)
        for field, column in entity.patch_fields.items()
    ]
    return updates.groupBy(group_key).agg(F.struct(*latest_values).alias("patch"))


def apply_patches(
    entity: Entity, rows: DataFrame, updates: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows that match an update on `join_key`, with all their updates applied."""
    matched = join_aggregated(
        rows, merge_patches(entity, updates, join_key), join_key, how="inner"
    )
    values = {
        name: F.coalesce(f"patch.{name}", name) for name in entity.patch_fields.values()
    }
    return matched.withColumns(values).select(*entity.columns)


class ChangeLog:
    """Ordered request log for an entity with an immutable natural key: customers or products.

    `lookups` are point-in-time reads (`seq`, `key`) of a key's row that another job needs.
    They are added to the log with the verb 'read' and, like a 'get', change nothing.
    """

    def __init__(
        self,
        entity: Entity,
        requests: DataFrame,
        shop: Shop,
        lookups: DataFrame | None = None,
    ):
        self._entity, self._shop = entity, shop
        events = entity.keyed_requests(requests, shop)
        if lookups is not None:
            lookups = lookups.withColumns({"verb": F.lit("read"), "errors": F.lit("")})
            events = events.unionByName(lookups, allowMissingColumns=True)
        self.events = materialize(events)
        self._groups = OrderedGroups(self.events, "key", ["seq"])
        self._holders = materialize(get_stored_matches(entity, shop, self.events))

    def _traced(self, events: DataFrame, is_blocked: Column) -> DataFrame:
        adds = is_verb("create") & is_valid()
        removes = is_verb("delete") & ~is_blocked
        return trace_keys(events, self._groups, adds, removes)

    def traced_readings(self) -> DataFrame:
        """Return each lookup's `seq`, `key` and `is_held`, without applying `blocked_deletes`."""
        events = self.events.filter(
            is_valid() & F.col("verb").isin("create", "delete", "read")
        )
        is_blocked = F.col("is_claimed").eqNullSafe(True)
        with_state = self._traced(with_queue_stats(events, self._holders), is_blocked)
        return with_state.filter(is_verb("read")).select("seq", "key", "is_held")

    def judge(self, blocked_deletes: DataFrame | None = None) -> DataFrame:
        """Return every event with its `outcome` and `stored` row.

        `blocked_deletes` lists the `seq` of additional deletes to reject.
        """
        events = with_queue_stats(self.events, self._holders)
        is_blocked = F.col("is_claimed").eqNullSafe(True)
        if blocked_deletes is not None:
            events = events.join(
                blocked_deletes.withColumn("blocked", F.lit(True)), "seq", "left"
            )
            is_blocked |= F.col("blocked").isNotNull()
        with_state = self._traced(events, is_blocked)
        outcome = (
            F.when(~is_valid(), "invalid")
            .when(is_verb("create") & F.col("is_held"), self._entity.clash)
            .when(is_verb("create"), "inserted")
            .when(~F.col("is_held"), "not_found")
            .when(is_verb("read") | is_verb("get"), "found")
            .when(is_verb("update"), self._entity.update_outcome())
            .when(is_blocked | (F.col("position") == F.col("in_use_at")), "referenced")
            .otherwise("deleted")
        )
        return materialize(
            with_stored_head(with_state.withColumn("outcome", outcome), self._holders)
        )

    def steps(self, classified_events: DataFrame) -> DataFrame:
        """Add `before` and `after` row images to the events returned by `judge`."""
        with_created = with_created_row(
            self._entity, classified_events, self._shop.id_ceiling
        )
        return materialize(with_row_images(self._entity, with_created, self._groups))

    def effect(self, steps: DataFrame) -> ChangeResult:
        """Return the net changes that the steps make to the table.

        An update applies to every stored row with its key, not just the head row in the steps.
        """
        entity = self._entity
        id_column = self._entity.id_column
        result = reduce_to_change_result(entity, steps.filter(~is_verb("read")))
        if not entity.has_generated_ids:
            return result
        stored_rows = self._holders.select("key", "stored.*")
        patched_rows = apply_patches(
            entity, stored_rows, steps.filter(outcome_is("updated")), "key"
        )
        updated_rows = patched_rows.join(result.removed, id_column, "left_anti")
        inserted_rows = result.changed.join(stored_rows, id_column, "left_anti")
        return result._replace(changed=updated_rows.unionByName(inserted_rows))


def apply_in_order(entity: Entity, requests: DataFrame, shop: Shop) -> ChangeResult:
    """Apply customer or product requests as if they were processed sequentially."""
    log = ChangeLog(entity, requests, shop)
    return log.effect(log.steps(log.judge()))
