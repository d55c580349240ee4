"""Input readers and scratch store helpers shared by the queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.ledger import parse_ledger, get_valid_rows
from tillbook.operators.requests import get_entity_requests
from tillbook.plans.loading import materialize_typed_ledger
from tillbook.session import allow_duplicate_json_keys, new_scratch_path
from tillbook.sources.store import Store
from tillbook.sources.tables import read_table, ensure_parallelism
from tillbook.sources.text_files import read_landing_lines


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def requests(spark: SparkSession, data_dir: str, entity: str, *verbs: str) -> DataFrame:
    return get_entity_requests(read_request_log(spark, data_dir), entity, *verbs)


def read_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "ledger_rows"), "seq")


def read_typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_typed_ledger(read_raw_ledger(spark, data_dir))


def usable_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_rows(parse_ledger(read_raw_ledger(spark, data_dir)))


def read_json_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read raw JSON lines from a landing folder and configure the session to allow duplicate keys."""
    allow_duplicate_json_keys(spark)
    return read_landing_lines(spark, data_dir, folder)


def new_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, tables: Iterable[str] | None = None
) -> Store:
    """Create a store seeded with all or selected tables from a data directory or another store."""
    store = new_store(spark)
    store.adopt(data_dir, tables)
    return store


def stored(name: str, rows: DataFrame) -> DataFrame:
    """Publish rows as a table in a new store and read them back."""
    return new_store(rows.sparkSession).begin().replace(name, rows).publish().read(name)
