"""Test streaming jobs with duplicates, late events and crashes. All data is synthetic."""

import json
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import table
from tillbook import cli
from tillbook.plans.changes import AUDIT_LOG
from tillbook.sources.store import Draft
from tillbook.streaming.feeds import backfill, catch_up, read_parquet_stream
from tillbook.streaming.jobs import record_sales_from_folder
from tillbook.streaming.sink import into_store

pytestmark = pytest.mark.slow


@pytest.fixture
def deliver(store, tmp_path):
    """Return a helper that writes rows to the inbox and resumes a job from its checkpoint."""

    def run_job(job: str, df=None):
        if df is not None:
            df.write.mode("append").parquet(f"{tmp_path}/inbox")
        assert cli.main(["stream", job, f"{tmp_path}/inbox", store.root]) == 0
        return store.snapshot()

    return run_job


def test_backlog_is_processed_in_bounded_batches(spark, store, tmp_path):
    df, batch_sizes = spark.range(0, 6, 1, 3), []
    df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/inbox", df.schema, batch_bytes=1
    )
    catch_up(
        into_store(
            stream_df,
            store,
            f"{tmp_path}/state",
            lambda _, batch_df: batch_sizes.append(batch_df.count()),
        )
    )
    assert batch_sizes == [2, 2, 2]


def test_batches_run_with_adaptive_execution(spark, store):
    plans = []

    def capture_plan(_: Draft, batch_df) -> None:
        plans.append(
            batch_df.distinct()._jdf.queryExecution().executedPlan().toString()
        )

    backfill(
        partial(into_store, stage=capture_plan),
        spark.range(5),
        store,
        F.col("id"),
        deliveries=1,
    )
    assert "AdaptiveSparkPlan" in plans[0]
