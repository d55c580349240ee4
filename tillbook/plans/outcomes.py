"""Track processed requests to record rejection reasons and make redelivery idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.requests import BODY_FIELDS
from tillbook.sources.store import Draft, Snapshot

REQUEST_OUTCOMES = "request_outcomes"
_ACCEPTED_OUTCOMES = ("inserted", "updated", "unchanged", "deleted")


def filter_unprocessed(
    request_log: DataFrame, snapshot: Snapshot, table: str = REQUEST_OUTCOMES
) -> DataFrame:
    """Return the requests whose `seq` is not yet in the given outcomes table.

    The table is read from the log's minimum `seq` onward, so Parquet statistics skip older data.
    """
    if not snapshot.has(table):
        return request_log
    min_seq = request_log.agg(F.min("seq")).first()[0]
    processed = snapshot.read(table).filter(F.col("seq") >= F.lit(min_seq))
    return request_log.join(processed.select("seq"), "seq", "left_anti")


def stage_outcomes(draft: Draft, entity: str, steps: DataFrame, key: Column) -> Draft:
    """Stage each request's outcome and validation errors, plus its body if it was rejected."""
    body = F.struct(
        *[name for name in ("path_key", *BODY_FIELDS[entity]) if name in steps.columns]
    )
    outcomes = steps.select(
        "seq",
        "entity",
        "verb",
        key.alias("request_key"),
        "outcome",
        "errors",
        F.when(~F.col("outcome").isin(*_ACCEPTED_OUTCOMES), F.to_json(body)).alias(
            "refused_request"
        ),
    )
    return draft.append(REQUEST_OUTCOMES, outcomes)
