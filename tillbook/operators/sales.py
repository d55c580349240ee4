"""Build and price orders from requests and carts, then derive sales, lines and stock updates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import line_value, or_zero, sum_money
from tillbook.functions.text import empty_as_null, is_blank, join_matching_names
from tillbook.operators import stock
from tillbook.operators.joins import join_aggregated, join_lookup
from tillbook.operators.lane_plan import DEMAND_COLUMNS
from tillbook.operators.ordering import number_rows, number_rows_within_groups
from tillbook.operators.requests import explode_request_items, get_item_skus
from tillbook.operators.validation import buyer_rules, is_valid, validate_sales
from tillbook.session import run_concurrently, materialize, materialize_table
from tillbook.shop import PRODUCTS, SALES, STOCK, Shop

# Takes demands and stock rows and determines which priced sales to reject for insufficient stock.
SettleFn = Callable[[DataFrame, DataFrame], stock.AllocationResult]

RECEIPT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "sale_date",
    "items_count",
    "total",
    "units_taken",
)
# Order header columns produced by pricing.
_OUTCOME_COLUMNS = ("outcome", "customer_id", "sale_date", "items_count", "total")


class Orders(NamedTuple):
    """Sale requests as two flat DataFrames, so row size is independent of order size.

    `headers` has one row per `seq` with its `errors`. `items` has `seq`, `item_no`, `sku` and
    `requested`, at least for the valid orders.
    """

    headers: DataFrame
    items: DataFrame


class BookingResult(NamedTuple):
    """Booking output: all orders (`steps`), `inserted` orders, stock `movements` and rows to write.

    `purchases` holds the new lines in the format used by histories, with the `seq` of their sale.
    """

    steps: DataFrame
    inserted: DataFrame
    movements: DataFrame
    sales: DataFrame
    lines: DataFrame
    purchases: DataFrame
    stock: DataFrame
    line_id_ceiling: int


def transaction_id(*key_columns: Column | str) -> Column:
    """Hash an order's key columns into a UUID-formatted id that is stable across reruns."""
    digest = F.sha2(F.concat_ws("|", *key_columns), 256)
    return F.regexp_replace(
        digest, r"(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def _exclude_recorded_orders(orders: DataFrame, shop: Shop | None) -> DataFrame:
    """Add `transaction_id` if missing, and drop orders already in the shop's sales."""
    if "transaction_id" not in orders.columns:
        key_columns = ("seq", F.col("received_at").cast("string"), "customer_email")
        orders = orders.withColumn("transaction_id", transaction_id(*key_columns))
    if shop is None:
        return orders
    existing_sales = shop.near(SALES, orders.select("transaction_id"))
    return orders.join(existing_sales, "transaction_id", "left_anti")


def build_orders_from_requests(requests: DataFrame, shop: Shop | None = None) -> Orders:
    """Build validated orders, dropping those already recorded before any stock is allocated."""
    headers = materialize_table(
        validate_sales(_exclude_recorded_orders(requests, shop))
    )
    return Orders(headers, explode_request_items(headers.filter(is_valid())))


def validate_cart_lines(lines: DataFrame) -> DataFrame:
    """Add `errors` to cart lines. A rejected line does not invalidate the rest of its cart."""
    quantity = F.col("quantity")
    rules = {
        "email_required": empty_as_null(F.col("customer_email")).isNull(),
        "sku_required": empty_as_null(F.col("sku")).isNull(),
        "quantity_invalid": quantity.isNull() | (quantity <= 0),
    }
    return lines.withColumn("errors", join_matching_names(rules))


def build_orders_from_carts(
    validated_lines: DataFrame, shop: Shop | None = None
) -> Orders:
    """Group valid cart lines into one order per exact email, dropping orders already recorded.

    Each order uses the `seq` of its first line. Items keep their original `seq` as `line_seq`.
    """
    lines = validated_lines.filter(is_valid())
    carts = lines.groupBy("customer_email").agg(
        F.min("seq").alias("seq"),
        F.max_by("received_at", "seq").alias("received_at"),
        F.bool_or(is_blank(F.col("sku"))).alias("has_blank_sku"),
    )
    rules = buyer_rules() | {"sku_required": F.col("has_blank_sku")}
    validated_carts = carts.withColumn("errors", join_matching_names(rules)).drop(
        "has_blank_sku"
    )
    headers = materialize(_exclude_recorded_orders(validated_carts, shop))
    items = number_rows_within_groups(
        lines, "customer_email", ["seq"], "item_no"
    ).select(
        "customer_email",
        F.col("seq").alias("line_seq"),
        "item_no",
        "sku",
        F.col("quantity").alias("requested"),
    )
    order_keys = headers.select("customer_email", "seq")
    return Orders(
        headers, join_aggregated(items, order_keys, "customer_email", how="inner")
    )


def price(headers: DataFrame, items: DataFrame) -> Orders:
    """Price orders whose `customer_id` and item `price` are already resolved (null if unknown).

    Adds `sub_total` to items and `outcome` to headers. Headers with outcome 'priced' also get
    `sale_date`, `items_count` and `total`.
    """
    sub_total = line_value(F.col("requested"), F.col("price"))
    items = materialize(items.withColumn("sub_total", sub_total))
    order_totals = items.groupBy("seq").agg(
        F.count("*").cast("int").alias("items_count"),
        sum_money("sub_total").alias("total"),
        F.bool_or(F.col("price").isNull()).alias("lacks_product"),
    )
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(F.col("customer_id").isNull(), "unknown_customer")
        .when(F.col("lacks_product"), "unknown_product")
        .otherwise("priced")
    )
    with_outcome = headers.join(order_totals, "seq", "left").withColumns(
        {"outcome": outcome, "sale_date": F.col("received_at").cast("date")}
    )
    sale_columns = null_unless_outcome(
        "priced", "customer_id", "sale_date", "items_count", "total"
    )
    return Orders(with_outcome.withColumns(sale_columns).drop("lacks_product"), items)


def null_unless_outcome(outcome: str, *columns: str) -> dict[str, Column]:
    """Return expressions that set `columns` to null unless the row has the given `outcome`."""
    return {name: F.when(F.col("outcome") == outcome, F.col(name)) for name in columns}


def price_from_tables(orders: Orders, shop: Shop) -> Orders:
    """Price orders at the stored prices, resolving each email to its lowest `customer_id`."""
    headers = orders.headers.withColumn("email_key", F.lower("customer_email"))
    customers = shop.customers_near(headers.select("email_key"))
    customer_ids = customers.groupBy(F.lower("customer_email").alias("email_key")).agg(
        F.min("customer_id").alias("customer_id")
    )
    products = shop.near(PRODUCTS, get_item_skus(orders.items))
    prices = products.select("product_sku", or_zero("unit_price")).toDF("sku", "price")
    return price(
        join_aggregated(headers, customer_ids, "email_key"),
        join_lookup(orders.items, prices, "sku"),
    )


def _with_final_outcome(headers: DataFrame, shortages: DataFrame) -> DataFrame:
    """Resolve each 'priced' outcome to 'inserted' or 'insufficient_stock'."""
    outcome = (
        F.when(F.col("outcome") != "priced", F.col("outcome"))
        .when(F.col("is_short"), "insufficient_stock")
        .otherwise("inserted")
    )
    return materialize(
        headers.join(shortages.withColumn("is_short", F.lit(True)), "seq", "left")
        .withColumn("outcome", outcome)
        .withColumns(null_unless_outcome("inserted", "transaction_id"))
    )


def _number_sold_items(
    items: DataFrame, final_headers: DataFrame
) -> tuple[DataFrame, int]:
    """Return the items of inserted orders with a 1-based `line_no`, and their row count."""
    inserted = final_headers.filter(F.col("outcome") == "inserted").select(
        "seq",
        "transaction_id",
        "sale_date",
        F.lower("customer_email").alias("email_key"),
    )
    sold_items = number_rows(
        join_aggregated(items, inserted, "seq", how="inner"),
        ["seq", "item_no"],
        "line_no",
    )
    return sold_items, sold_items.count()


def book_orders(
    priced_orders: Orders,
    allocation: stock.AllocationResult,
    current_stock: DataFrame,
    shop: Shop,
    prices: DataFrame | None = None,
) -> BookingResult:
    """Record priced orders that have sufficient stock, and deduct their items from `current_stock`.

    A SKU's stock rows are revalued at the price of the last item allocated from them. If no price
    changed during the batch, pass the products as `prices` to skip looking up that item.
    """

    def finalize_orders() -> tuple[DataFrame, DataFrame, int]:
        final_headers = _with_final_outcome(priced_orders.headers, allocation.short)
        return final_headers, *_number_sold_items(priced_orders.items, final_headers)

    (final_headers, sold_items, n_lines), movements, max_line_id = run_concurrently(
        current_stock.sparkSession,
        finalize_orders,
        allocation.take_stock,
        shop.line_id_ceiling,
    )
    inserted = final_headers.filter(F.col("outcome") == "inserted")
    sold_items = sold_items.withColumns(
        {"line_id": F.col("line_no") + max_line_id, "product_sku": F.col("sku")}
    )
    steps = final_headers.join(stock.units_taken(movements, "seq"), "seq", "left")
    line_movements = movements.join(
        sold_items.select("seq", "item_no", "line_id", "price"), ["seq", "item_no"]
    )
    last_prices = prices or (
        line_movements.filter(F.col("stock_id").isNotNull())
        .groupBy(F.col("sku").alias("product_sku"))
        .agg(F.max_by("price", "seq").alias("unit_price"))
    )
    return BookingResult(
        steps=steps.withColumn("units_taken", or_zero("units_taken")),
        inserted=inserted,
        movements=line_movements.drop("price"),
        sales=inserted.selectExpr(
            "transaction_id",
            "sale_date AS datesale",
            "customer_id AS customer",
            "total",
        ),
        lines=sold_items.selectExpr(
            "line_id",
            "transaction_id AS sale",
            "product_sku",
            "requested AS amount",
            "sub_total",
        ),
        purchases=sold_items.selectExpr(
            *[
                "seq",
                "line_id",
                "email_key",
                "transaction_id",
                "sale_date",
                "product_sku",
            ],
            "requested AS quantity",
            "sub_total AS total_line_value",
        ),
        stock=stock.get_updated_stock(current_stock, last_prices, movements),
        line_id_ceiling=max_line_id + n_lines,
    )


def record(
    orders: Orders, shop: Shop, settle: SettleFn = stock.settle_in_order
) -> BookingResult:
    """Price and book orders against the current shop state. Each order is booked atomically.

    Request bodies are excluded from pricing and shuffled only once, to join them to the outcomes.
    """
    priced_headers, items = price_from_tables(orders, shop)
    outcomes = materialize(priced_headers.select("seq", *_OUTCOME_COLUMNS))
    current_stock = shop.near(STOCK, get_item_skus(items))
    eligible_items = join_aggregated(
        items, outcomes.filter(F.col("outcome") == "priced"), "seq", how="left_semi"
    )
    demands = materialize_table(eligible_items.select(*DEMAND_COLUMNS))
    headers = orders.headers.drop(*_OUTCOME_COLUMNS).join(outcomes, "seq")
    products = shop.near(PRODUCTS, get_item_skus(items))
    return book_orders(
        Orders(headers, items),
        settle(demands, current_stock),
        current_stock,
        shop,
        products,
    )


def build_receipts(steps: DataFrame, *keys: str) -> DataFrame:
    """Return each order's `keys` and outcome, plus receipt columns (null unless inserted)."""
    return steps.withColumns(null_unless_outcome("inserted", *RECEIPT_COLUMNS)).select(
        *keys, "outcome", *RECEIPT_COLUMNS
    )
