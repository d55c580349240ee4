"""Point-in-time lookups of purchase histories for requests interleaved with sales.

Histories are not rebuilt for every sale. After a sale, a history contains the customer's earlier
purchases plus the sales so far, so its metrics are a baseline plus running sums. Requests are
merged into those sums by `seq`, and emails that are hot keys are processed in slices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import or_zero, sum_money, sum_money_array
from tillbook.operators.documents import HISTORIES
from tillbook.operators.joins import join_aggregated
from tillbook.operators.lookups import deduplicate_customers_by_email
from tillbook.operators.ordering import OrderedGroups
from tillbook.schemas import ID, MONEY, WIDE_MONEY
from tillbook.session import materialize

_METRIC_TYPES = {"transaction_count": ID, "item_count": ID, "total_spent": WIDE_MONEY}


def _aggregate_purchase_metrics(purchases: DataFrame, *keys: str) -> DataFrame:
    return purchases.groupBy(*keys).agg(
        F.count_distinct("transaction_id").alias("transaction_count"),
        F.count("*").alias("item_count"),
        sum_money(F.col("total_line_value").try_cast(MONEY)).alias("total_spent"),
    )


def _response_struct(source: Column, *metrics: Column) -> Column:
    typed_metrics = [
        value.cast(dtype).alias(name)
        for value, (name, dtype) in zip(metrics, _METRIC_TYPES.items())
    ]
    return F.struct(
        source.alias("source"), "synced_seq", "customer_name", *typed_metrics
    )


def compute_stored_metrics(documents: DataFrame) -> DataFrame:
    """Reduce each history to the metrics a response needs, to avoid shuffling arrays."""
    items = F.array_compact(F.coalesce(HISTORIES.items, F.array()))
    line_totals = F.transform(
        items, lambda item: item["total_line_value"].try_cast(MONEY)
    )
    return documents.select(
        HISTORIES.key,
        "customer_name",
        F.when(F.col("source_json").isNull(), "rebuilt")
        .otherwise("imported")
        .alias("source"),
        F.size(F.array_distinct(items["transaction_id"])).alias("transaction_count"),
        F.size(items).alias("item_count"),
        sum_money_array(line_totals).alias("total_spent"),
    )


def _build_stored_responses(stored_metrics: DataFrame) -> DataFrame:
    response = _response_struct(F.col("source"), *map(F.col, _METRIC_TYPES))
    return stored_metrics.select(
        F.col(HISTORIES.key).alias("path_key"), response.alias("stored")
    )


def lookup_histories_as_of(
    requests: DataFrame,
    stored_metrics: DataFrame,
    accounts: DataFrame,
    earlier: DataFrame,
    later: DataFrame,
) -> DataFrame:
    """Return the history metrics for the exact email in `path_key` as of each request's `seq`.

    `stored_metrics` is the output of `compute_stored_metrics` before any new sales, plus each
    history's `synced_seq`. `earlier` contains the purchases of known products up to that point,
    and `later` the new purchases with their sale's `seq`. A response's `source` is 'imported',
    'rebuilt' or 'not_found'.
    """
    customers = deduplicate_customers_by_email(accounts).withColumnRenamed(
        "customer_email", "path_key"
    )
    sales = join_aggregated(
        _aggregate_purchase_metrics(later, "email_key", "seq"),
        customers,
        "email_key",
        how="inner",
    )
    events = materialize(
        sales.select("seq", "path_key", *_METRIC_TYPES).unionByName(
            requests.select("seq", "path_key"), allowMissingColumns=True
        )
    )
    is_sale = F.col("item_count").isNotNull()
    running_totals = OrderedGroups(events, "path_key", ["seq"]).look_back(
        events,
        sums={f"added_{name}": F.col(name) for name in _METRIC_TYPES},
        latest={"synced_seq": F.when(is_sale, F.col("seq"))},
    )
    baseline = customers.join(
        _aggregate_purchase_metrics(earlier, "email_key"), "email_key", "left"
    )
    request_metrics = join_aggregated(
        running_totals.filter(~is_sale).drop(*_METRIC_TYPES), baseline, "path_key"
    )
    totals = [or_zero(name) + F.col(f"added_{name}") for name in _METRIC_TYPES]
    rebuilt = F.when(
        F.col("synced_seq").isNotNull(), _response_struct(F.lit("rebuilt"), *totals)
    )
    return (
        join_aggregated(
            request_metrics, _build_stored_responses(stored_metrics), "path_key"
        )
        .select("seq", F.coalesce(rebuilt, "stored").alias("answer"))
        .select("seq", "answer.*")
        .fillna("not_found", "source")
    )
