"""Spark session setup, checkpointing and job execution helpers."""

import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_ROWS_SETTING = "spark.tillbook.taskRows"
DEFAULT_TASK_ROWS = 100_000

_DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_SETTINGS = {
    _DUPLICATE_JSON_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Stack of previous values saved by active overrides, per (session, config key), oldest first.
_SAVED_SETTINGS: dict[tuple[SparkSession, str], list[str | None]] = defaultdict(list)
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended settings. All jobs also run on a custom session."""
    builder = SparkSession.builder.appName("tillbook").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    spark.conf.set(_DUPLICATE_JSON_KEYS_SETTING, "true")


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Threads sharing a session may override the same setting concurrently. The last one to exit
    restores the original value.
    """
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            _SAVED_SETTINGS[spark, key].append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in settings:
                _restore_setting(spark, key)


def _restore_setting(spark: SparkSession, key: str) -> None:
    previous_value = _SAVED_SETTINGS[spark, key].pop()
    if not _SAVED_SETTINGS[spark, key]:
        del _SAVED_SETTINGS[spark, key]
    if previous_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, previous_value)


def task_rows(spark: SparkSession) -> int:
    """Return the row count above which an ordered group is split across tasks."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, initializing it if needed.

    It is created under `spark.checkpoint.dir`, which must be accessible to all executors. If that
    is unset, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` by writing it to Parquet and reading it back.

    Prefer this to `materialize` for wide DataFrames that benefit from column pruning, and for
    results passed between loop iterations. A checkpoint inherits the optimizer's size estimate,
    which self-joins square on every iteration until planning stalls on big-integer arithmetic.
    A Parquet table's estimate comes from its actual file sizes.
    """
    path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
