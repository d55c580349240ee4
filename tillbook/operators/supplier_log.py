"""Apply supplier requests in `seq` order, where an update may move a supplier to a new email.

A move is a delete at the old email and a create at the new one, and each event applies only if the
other can. All moves are initially assumed to succeed. Each email is then traced independently and
events whose counterpart fails are blocked, repeating until convergence. A request depends only on
earlier ones, so each iteration resolves at least the earliest unresolved move.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.change_log import (
    reduce_to_change_result,
    outcome_is,
    get_stored_matches,
    trace_keys,
    with_created_row,
    with_queue_stats,
    with_row_images,
    with_stored_head,
)
from tillbook.operators.components import find_chain_roots
from tillbook.operators.entities import SUPPLIER, ChangeResult
from tillbook.operators.joins import join_aggregated, have_same_rows
from tillbook.operators.ordering import OrderedGroups
from tillbook.operators.validation import is_valid, is_verb
from tillbook.session import materialize, materialize_table
from tillbook.shop import Shop

# Failures propagate one move per iteration, so periodically propagate them along entire chains.
_PASSES_PER_SHORTCUT = 4


def _build_email_events(requests: DataFrame) -> DataFrame:
    """Convert requests to per-email events. A move becomes a 'leave' and an 'arrive'."""
    keyed = requests.filter(F.col("key").isNotNull())
    is_move = is_verb("update") & (F.col("supplier_email") != F.col("key"))
    key_events = keyed.select(
        "seq", "key", F.when(is_move, "leave").otherwise(F.col("verb")).alias("verb")
    )
    arrive_events = keyed.filter(is_move).select(
        "seq", F.col("supplier_email").alias("key"), F.lit("arrive").alias("verb")
    )
    return key_events.unionByName(arrive_events)


def _counterpart_event(seq: str) -> Column:
    """Identify the event of move `seq` whose verb is the opposite of the current row's."""
    verb = F.when(is_verb("leave"), "arrive").otherwise("leave")
    return F.struct(F.col(seq).alias("seq"), verb.alias("verb"))


def _is_failed_move() -> Column:
    """Check whether a 'leave' matches no supplier, or an 'arrive' targets an email in use."""
    return is_verb("arrive") == F.col("is_held")


def _propagate_blocked_moves(blocked: DataFrame, move_events: DataFrame) -> DataFrame:
    """Extend `blocked` with every move that transitively depends on a blocked move."""
    dependents = move_events.filter(~_is_failed_move() & F.col("since").isNotNull())
    chains = find_chain_roots(
        dependents.select(_counterpart_event("seq"), _counterpart_event("since"))
    )
    return blocked.union(
        join_aggregated(chains, blocked, "root", "half", "left_semi").select("node")
    )


def _resolve_email_moves(events: DataFrame) -> DataFrame:
    """Trace emails until moves converge. `since` is the `seq` that last claimed or freed each."""
    groups = OrderedGroups(events, "key", ["seq"])
    is_active = F.col("half").isNull()
    adds_key = F.col("verb").isin("create", "arrive") & is_active
    removes_key = F.col("verb").isin("delete", "leave") & is_active
    change_seq = F.when(
        (adds_key & ~F.col("is_held")) | (removes_key & F.col("is_held")), F.col("seq")
    )

    blocked = events.select(_counterpart_event("seq").alias("half")).limit(0)
    for iteration in count(1):
        flagged = events.join(blocked, F.struct("seq", "verb") == F.col("half"), "left")
        traced = trace_keys(flagged, groups, adds_key, removes_key)
        traced = materialize(groups.look_back(traced, latest={"since": change_seq}))
        move_events = traced.filter(F.col("verb").isin("leave", "arrive"))
        prev_blocked = blocked
        blocked = move_events.filter(_is_failed_move()).select(
            _counterpart_event("seq").alias("half")
        )
        if have_same_rows(prev_blocked, blocked):
            return traced
        if iteration % _PASSES_PER_SHORTCUT == 0:
            blocked = materialize_table(_propagate_blocked_moves(blocked, move_events))


def _with_supplier_id(steps: DataFrame) -> DataFrame:
    """Add each request's `supplier_id` by tracing email moves back to the original row."""
    direct_id = F.coalesce("created.supplier_id", "stored.supplier_id")
    origin = F.when(F.col("is_held") & direct_id.isNull(), F.col("since"))
    moves = steps.filter(outcome_is("updated") & F.col("is_move") & origin.isNotNull())
    roots = find_chain_roots(moves.select("seq", "since"))
    traced = join_aggregated(
        steps.withColumn("origin", origin), roots, "origin", "node"
    )
    ids = steps.select(F.col("seq").alias("origin"), direct_id.alias("original_id"))
    with_ids = join_aggregated(
        traced.withColumn("origin", F.coalesce("root", "origin")), ids, "origin"
    )
    return with_ids.select(
        *steps.columns, F.coalesce(direct_id, "original_id").alias("supplier_id")
    )


def apply_supplier_log(requests: DataFrame, shop: Shop) -> ChangeResult:
    """Apply supplier requests as if sequentially. Steps on a stored supplier have `stored_id`."""
    keyed = materialize(SUPPLIER.keyed_requests(requests, shop))
    events = _build_email_events(keyed)
    stored_matches = materialize(get_stored_matches(SUPPLIER, shop, events))
    traced = _resolve_email_moves(materialize(with_queue_stats(events, stored_matches)))

    is_arrive = is_verb("arrive")
    request_states = traced.groupBy("seq").agg(
        *[
            F.max(F.when(~is_arrive, F.col(name))).alias(name)
            for name in ("is_held", "position", "since")
        ],
        F.max(is_arrive).alias("is_move"),
        F.max(is_arrive & F.col("is_held")).alias("is_taken"),
    )
    key_exists = F.col("is_held").eqNullSafe(True)
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(is_verb("create") & key_exists, SUPPLIER.clash)
        .when(is_verb("create"), "inserted")
        .when(~key_exists, "not_found")
        .when(is_verb("get"), "found")
        .when(is_verb("delete"), "deleted")
        .when(F.col("is_taken"), "duplicate")
        .otherwise(SUPPLIER.update_outcome())
    )
    with_outcomes = keyed.join(request_states, "seq", "left").withColumn(
        "outcome", outcome
    )
    steps = materialize(with_stored_head(with_outcomes, stored_matches))
    with_ids = _with_supplier_id(with_created_row(SUPPLIER, steps, shop.id_ceiling))

    stored = stored_matches.select(
        F.col("stored.supplier_id").alias("stored_id"), "stored"
    )
    histories = join_aggregated(
        with_ids.drop("stored"), stored, "supplier_id", "stored_id"
    )
    groups = OrderedGroups(with_ids, "supplier_id", ["seq"])
    return reduce_to_change_result(
        SUPPLIER, materialize(with_row_images(SUPPLIER, histories, groups))
    )
