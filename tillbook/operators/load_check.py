"""Reconcile stored sales against a ledger, before or after it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import sum_money
from tillbook.functions.text import join_matching_names
from tillbook.operators.joins import join_lookup
from tillbook.shop import Shop

_LINE_COLUMNS = ("transaction_id", "product_sku", "quantity", "total_line_value")


def _reconcile_sale_lines(ledger: DataFrame, shop: Shop) -> DataFrame:
    """Return each ledger sale with the number of unmatched lines on each side.

    Avoids a line-level join by weighting ledger lines +1 and stored lines -1, then summing.
    """
    header = F.struct("seq", "sale_date", "customer_email").alias("opening")
    ledger_lines = ledger.select(*_LINE_COLUMNS, F.lit(1).alias("weight"), header)
    stored_lines = shop.line.select(
        "sale", "product_sku", "amount", "sub_total", F.lit(-1)
    )
    ledger_value = F.when(F.col("weight") > 0, F.col("total_line_value"))
    first_header = F.min("opening").alias("opening")
    return (
        ledger_lines.unionByName(
            stored_lines.toDF(*_LINE_COLUMNS, "weight"), allowMissingColumns=True
        )
        .groupBy(*_LINE_COLUMNS)
        .agg(
            first_header,
            F.sum("weight").alias("balance"),
            F.sum(ledger_value).alias("value"),
        )
        .groupBy("transaction_id")
        .agg(
            first_header,
            F.sum(F.greatest("balance", F.lit(0))).alias("missing_lines"),
            F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("extra_lines"),
            sum_money("value").alias("ledger_total"),
        )
        .filter(F.col("opening").isNotNull())
    )


def _differs_or_is_null(left_column: str, right_column: str) -> Column:
    return F.coalesce(F.col(left_column) != F.col(right_column), F.lit(True))


def compare_sales(ledger: DataFrame, shop: Shop) -> DataFrame:
    """Return the match status and differences of every sale in the valid ledger rows or the shop.

    A ledger sale takes its date and customer from its first row. Strings must match exactly,
    nulls never match, and lines are compared as multisets.
    """
    emails = shop.customer.select("customer_id", "customer_email")
    stored_sales = join_lookup(shop.sale, emails, "customer", "customer_id").withColumn(
        "stored", F.lit(True)
    )
    in_both = F.col("stored") & F.col("opening").isNotNull()
    differences = join_matching_names(
        {
            "date": _differs_or_is_null("opening.sale_date", "datesale"),
            "customer": _differs_or_is_null("opening.customer_email", "customer_email"),
            "lines": F.col("missing_lines") + F.col("extra_lines") > 0,
            "total": _differs_or_is_null("ledger_total", "total"),
        }
    )
    status = (
        F.when(F.col("stored").isNull(), "ledger_only")
        .when(~in_both, "stored_only")
        .when(differences == "", "equal")
        .otherwise("different")
    )
    return (
        _reconcile_sale_lines(ledger, shop)
        .join(stored_sales, "transaction_id", "full")
        .select(
            "transaction_id",
            status.alias("status"),
            F.when(in_both, differences).alias("differences"),
            *[
                F.when(in_both, F.col(name)).alias(name)
                for name in ("missing_lines", "extra_lines")
            ],
            "ledger_total",
            F.col("total").alias("stored_total"),
        )
    )
