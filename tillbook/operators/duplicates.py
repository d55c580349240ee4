"""Entity resolution: find customer accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_money
from tillbook.functions.text import empty_as_null
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import join_aggregated
from tillbook.shop import Shop


def _build_match_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the minimum id sharing its email or phone, avoiding all-pairs edges."""
    email = empty_as_null(F.lower("customer_email"))
    phone = F.when(F.col("customer_phone").rlike("[^0]"), F.col("customer_phone"))
    match_keys = F.array_compact(
        F.array(F.concat(F.lit("e"), email), F.concat(F.lit("p"), phone))
    )
    customer_keys = customers.select(
        "customer_id", F.explode(match_keys).alias("handle")
    )
    shared_keys = (
        customer_keys.groupBy("handle")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return join_aggregated(customer_keys, shared_keys, "handle", how="inner").select(
        "customer_id", "first_id"
    )


def find_duplicate_customer_groups(shop: Shop) -> DataFrame:
    """Return every customer with the id, size and total spend of its duplicate group.

    A group is a connected component of accounts linked by a shared email or phone.
    """
    roots = find_component_roots(_build_match_edges(shop.customer)).withColumnRenamed(
        "node", "customer_id"
    )
    members = shop.customer.join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("group_id")
    )
    customer_spend = shop.sale.groupBy(F.col("customer").alias("customer_id")).agg(
        F.sum("total").alias("spent")
    )
    group_stats = (
        members.join(customer_spend, "customer_id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), sum_money("spent").alias("group_spent"))
    )
    return join_aggregated(members, group_stats, "group_id")
