"""Replay customer, product, supplier and sale requests in a batch, as if applied sequentially.

There are few dependencies between them. Suppliers are independent. A product can only be sold if
it has stock rows, which already block its deletion, so products do not depend on sales. That leaves
one cycle: a sale blocks the deletion of its customer, and a deleted customer cannot buy. However,
sales do not affect an email before its first sale, and from then on its customer always exists. So
each email's history is computed once, ignoring sales. A sale whose customer is missing from that
history depends on earlier sales for the same email, and is invalidated if they all have
insufficient stock. This is resolved during stock allocation.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero
from tillbook.operators import reports, sales, stock
from tillbook.operators.change_log import ChangeLog, apply_in_order, outcome_is
from tillbook.operators.entities import (
    CUSTOMER,
    PRODUCT,
    SUPPLIER,
    ChangeResult,
    Entity,
)
from tillbook.operators.joins import join_aggregated
from tillbook.operators.ordering import OrderedGroups
from tillbook.operators.requests import CHANGE_VERBS, get_entity_requests, get_item_skus
from tillbook.operators.supplier_log import apply_supplier_log
from tillbook.operators.validation import is_valid, is_verb
from tillbook.session import run_concurrently, materialize_table
from tillbook.shop import PRODUCTS, STOCK, Shop

_LOOKUP_DETAILS = (
    "customer_phone",
    "customer_address",
    "city_name",
    "category_name",
    "unit_price",
)


class ReplayResult(NamedTuple):
    changes: dict[Entity, ChangeResult]
    booking: sales.BookingResult


def _replay_products(
    requests: DataFrame, items: DataFrame, shop: Shop
) -> tuple[ChangeResult, DataFrame]:
    """Return the product changes and the items with their point-in-time `price`, null if unknown.

    Items never modify a product, so they bypass the change log and use an as-of price lookup.
    """
    product_changes = apply_in_order(PRODUCT, requests, shop)

    def wrap_price(price: Column) -> Column:
        # Wrap in a struct so a deleted product's null price overrides its earlier prices.
        return F.struct(price.alias("price")).alias("offer")

    new_price = F.when(F.col("after").isNotNull(), or_zero("after.unit_price"))
    writes = product_changes.steps.filter(outcome_is("inserted", "updated", "deleted"))
    events = items.unionByName(
        writes.select("seq", F.col("key").alias("sku"), wrap_price(new_price)),
        allowMissingColumns=True,
    )
    stored_prices = shop.near(PRODUCTS, get_item_skus(items)).select(
        F.col("product_sku").alias("sku"), wrap_price(or_zero("unit_price"))
    )
    # Stored prices have a null `seq`, so they sort first. Only items can tie, and they set no price.
    forward_filled = OrderedGroups(events, "sku", ["seq"]).look_back(
        events.unionByName(stored_prices, allowMissingColumns=True),
        latest={"seen": F.col("offer")},
    )
    priced_items = forward_filled.filter(F.col("offer").isNull()).select(
        *items.columns, "seen.price"
    )
    return product_changes, materialize_table(priced_items)


def _replay_customers(
    requests: DataFrame, headers: DataFrame, shop: Shop
) -> tuple[ChangeLog, DataFrame]:
    """Return the customer change log, and `seq` and nullable `customer_id` of orders bypassing it.

    An order only has to read the log if its email is created or deleted there.
    """
    buyers = headers.filter(is_valid()).select(
        "seq", F.lower("customer_email").alias("key")
    )
    stored = shop.customers_near(buyers.selectExpr("key AS email_key"))
    target_email = F.when(is_verb("create"), F.col("customer_email")).otherwise(
        F.col("path_key")
    )
    changed_emails = requests.filter(is_verb("create") | is_verb("delete")).select(
        target_email.alias("customer_email"), F.lit(True).alias("changes")
    )
    emails = (
        stored.select("customer_email", "customer_id")
        .unionByName(changed_emails, allowMissingColumns=True)
        .groupBy(F.lower("customer_email").alias("key"))
        .agg(
            F.min("customer_id").alias("customer_id"), F.max("changes").alias("changes")
        )
    )
    buyers = materialize_table(join_aggregated(buyers, emails, "key"))
    customer_log = ChangeLog(
        CUSTOMER, requests, shop, buyers.filter("changes").select("seq", "key")
    )
    return customer_log, buyers.filter(F.col("changes").isNull()).select(
        "seq", "customer_id"
    )


def _with_delete_protection(events: DataFrame, sale_events: DataFrame) -> DataFrame:
    """Add `is_kept`: whether an earlier sale in `sale_events` blocks deleting the customer."""
    first_sales = (
        sale_events.filter("is_held")
        .groupBy("key")
        .agg(F.min("seq").alias("first_sale"))
    )
    is_protected = (F.col("seq") > F.col("first_sale")).eqNullSafe(True)
    return (
        join_aggregated(events, first_sales, "key")
        .withColumn("is_kept", is_protected)
        .drop("first_sale")
    )


def _resolve_customers_and_sales(
    customer_log: ChangeLog, demands: DataFrame, available_stock: DataFrame
) -> tuple[DataFrame, stock.AllocationResult]:
    """Return mutually consistent customer event outcomes and stock allocations for the sales."""
    buyers = materialize_table(
        customer_log.traced_readings().join(demands, "seq", "left_semi")
    )
    missing_buyers = materialize_table(
        _with_delete_protection(buyers.filter("NOT is_held"), buyers)
    )
    dependent_sales = missing_buyers.filter("is_kept").select("seq", "key")
    eligible = demands.join(missing_buyers.filter("NOT is_kept"), "seq", "left_anti")
    find_invalidated = None
    if not dependent_sales.isEmpty():
        supporting_sales = join_aggregated(
            buyers, dependent_sales.select("key").distinct(), "key", how="left_semi"
        )
        find_invalidated = partial(
            _find_invalidated_sales,
            dependent_sales,
            materialize_table(supporting_sales),
        )
    allocation = stock.settle_in_order(
        materialize_table(eligible), available_stock, find_invalidated
    )
    in_stock_sales = buyers.join(allocation.short, "seq", "left_anti")
    deletes = _with_delete_protection(
        customer_log.events.filter(is_verb("delete")), in_stock_sales
    )
    return customer_log.judge(deletes.filter("is_kept").select("seq")), allocation


def _find_invalidated_sales(
    relying: DataFrame, relied_on: DataFrame, short: DataFrame
) -> DataFrame:
    """Return the `seq` of dependent sales whose customer was deleted.

    This happens when every sale that would have blocked the deletion has insufficient stock.
    """
    flagged = _with_delete_protection(
        relying, relied_on.join(short, "seq", "left_anti")
    )
    return flagged.filter("NOT is_kept").select("seq")


def _replay_sales_entities(
    log: DataFrame, shop: Shop, verbs: Sequence[str]
) -> tuple[dict[Entity, ChangeResult], Callable[[], sales.BookingResult]]:
    orders = sales.build_orders_from_requests(
        get_entity_requests(log, "sale", "create"), shop
    )
    (product_changes, items), (customer_log, unchanged_buyers) = run_concurrently(
        log.sparkSession,
        lambda: _replay_products(
            get_entity_requests(log, PRODUCT.name, *verbs), orders.items, shop
        ),
        lambda: _replay_customers(
            get_entity_requests(log, CUSTOMER.name, *verbs), orders.headers, shop
        ),
    )
    unpriced = items.filter(F.col("price").isNull()).select("seq")
    unknown_buyers = unchanged_buyers.filter(F.col("customer_id").isNull()).select(
        "seq"
    )
    demands = items.join(unpriced.union(unknown_buyers), "seq", "left_anti").drop(
        "price"
    )
    demands = materialize_table(demands)
    available_stock = shop.near(STOCK, get_item_skus(demands))
    customer_outcomes, allocation = _resolve_customers_and_sales(
        customer_log, demands, available_stock
    )
    steps = customer_log.steps(customer_outcomes)

    def book_sales() -> sales.BookingResult:
        customer_ids = (
            steps.filter(is_verb("read"))
            .select("seq", "before.customer_id")
            .union(unchanged_buyers)
        )
        priced_orders = sales.price(
            orders.headers.join(customer_ids, "seq", "left"), items
        )
        return sales.book_orders(priced_orders, allocation, available_stock, shop)

    return {CUSTOMER: customer_log.effect(steps), PRODUCT: product_changes}, book_sales


def _replay_changes(
    log: DataFrame, shop: Shop, verbs: Sequence[str]
) -> tuple[dict[Entity, ChangeResult], Callable[[], sales.BookingResult]]:
    """Return each entity's result for requests with `verbs`, and a callable that books the sales."""
    (changes, book_sales), supplier_changes = run_concurrently(
        log.sparkSession,
        lambda: _replay_sales_entities(log, shop, verbs),
        lambda: apply_supplier_log(
            get_entity_requests(log, SUPPLIER.name, *verbs), shop
        ),
    )
    return changes | {SUPPLIER: supplier_changes}, book_sales


def replay(log: DataFrame, shop: Shop) -> ReplayResult:
    """Apply all creates, updates, deletes and sales of a request log to the shop."""
    changes, book_sales = _replay_changes(log, shop, CHANGE_VERBS)
    return ReplayResult(changes, book_sales())


def _select_lookup_results(entity: Entity, steps: DataFrame) -> DataFrame:
    return steps.filter(is_verb("get")).select(
        "seq",
        "entity",
        outcome_is("found").alias("is_found"),
        F.col("before")[entity.key_column].alias("row_key"),
        F.col("before")[entity.name_column].alias("row_name"),
        F.when(outcome_is("found"), F.col("changed_seq")).alias("changed_seq"),
        "before.*",
    )


def answer_lookups(log: DataFrame, shop: Shop) -> DataFrame:
    """Return the point-in-time row for each customer, product and supplier 'get' in the log.

    `changed_seq` is the create or update that last wrote that row, if the log has one. Lookups are
    evaluated in the same running windows as the changes, so no table snapshots are built.
    """
    changes, _ = _replay_changes(log, shop, (*CHANGE_VERBS, "get"))
    results_by_table = {
        entity.table: _select_lookup_results(entity, result.steps)
        for entity, result in changes.items()
    }
    results = shop.replacing(**results_by_table)
    return (
        results.supplier.unionByName(
            reports.customers_with_city(results), allowMissingColumns=True
        )
        .unionByName(reports.products_with_category(results), allowMissingColumns=True)
        .select(
            "seq",
            "entity",
            "is_found",
            "row_key",
            "row_name",
            *_LOOKUP_DETAILS,
            "changed_seq"
        )
    )
