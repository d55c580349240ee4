"""Helpers shared by the tests."""

import json
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.queries import sql
from tillbook.schemas import TABLES
from tillbook.sources.store import Store

# JSON string columns, normalized before comparison because their formatting may vary.
JSON_COLUMNS = ("changes", "body", "payload")


def run_sql(folder: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_statement(folder: str, name: str) -> list[dict]:
    return run_sql(folder, sql.statement(name))


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build an input or shop table from tuples or dicts. Columns missing from a dict are null."""
    columns = TABLES[name].fieldNames()
    full_rows = [
        [row.get(column) for column in columns] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_df(spark, TABLES[name], full_rows)


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_request_log(
    spark: SparkSession, requests: list[tuple[str, str, dict]]
) -> DataFrame:
    """Build a request log from (entity, verb, fields). `seq` counts from 1 unless set in fields."""
    defaults = {"received_at": datetime(2025, 4, 1)}
    rows = [
        defaults | {"seq": seq, "entity": entity, "verb": verb} | fields
        for seq, (entity, verb, fields) in enumerate(requests, 1)
    ]
    return table(spark, "api_requests", rows)


def populate_store(store: Store, **tables: list) -> Store:
    transaction = store.begin()
    for name, rows in tables.items():
        transaction.replace(name, table(store.spark, name, rows))
    transaction.publish()
    return store


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(column: str, value):
    if column in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return repr(value) if isinstance(value, (list, dict)) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    actual_counts, expected_counts = [
        Counter(
            tuple((name, _normalize_value(name, row[name])) for name in sorted(row))
            for row in rows
        )
        for rows in (actual, expected)
    ]
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:2]}\n"
        f"{len(missing)} missing, such as {missing[:2]}"
    )
