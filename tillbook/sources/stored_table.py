"""A copy-on-write table: a list of Parquet directories read in a single scan.

Directories are immutable, so each write returns a new list. Upserted tables are hash-bucketed by
key. An upsert reads and rewrites only the buckets that its keys hash to, and leaves the others
unchanged.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.joins import join_aggregated
from tillbook.session import new_scratch_path, shuffle_partitions
from tillbook.sources.folders import Folder
from tillbook.sources.tables import empty_table

BUCKET_BYTES_SETTING = "spark.tillbook.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 << 20
# Appends trigger compaction at this many small parts per bucket. A part is small if it is under
# 1 / SMALL_FOLDERS of the target bucket size.
SMALL_FOLDERS = 16
# Wide rows take several times their on-disk size in memory, so each bucket is split across tasks.
SHARES_PER_BUCKET = 8

_BUCKET = "bucket_no"
_REMOVED = "_removed"
_SHARE = "_share"


class Part(NamedTuple):
    """A Parquet directory with its size in bytes and, for bucketed tables, its bucket id."""

    path: str
    size: int
    bucket: int = 0


def _bucket_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def bucket_shuffle_key(spark: SparkSession, key: str, buckets: int) -> Column:
    """Return a shuffle key whose values are never shared between buckets."""
    num_sub_buckets = SHARES_PER_BUCKET * (
        buckets if buckets > 1 else shuffle_partitions(spark)
    )
    return F.pmod(F.xxhash64(key), F.lit(num_sub_buckets))


@dataclass(frozen=True)
class Table:
    """Immutable table metadata. A table without a `key` has a single bucket.

    Write methods create new parts under the `home` directory and return the updated table.
    """

    schema: StructType
    parts: Sequence[Part] = ()
    key: str | None = None
    buckets: int = 1

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @staticmethod
    def from_json(entry: dict) -> "Table":
        parts = [Part(*part) for part in entry["parts"]]
        return Table(
            StructType.fromJson(entry["schema"]), parts, entry["key"], entry["buckets"]
        )

    def read(
        self, spark: SparkSession, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        paths = [part.path for part in (self.parts if parts is None else parts)]
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def parts_for(self, keys: DataFrame) -> Sequence[Part]:
        """Return the parts that may contain `keys`. Only distinct bucket ids are collected."""
        if self.buckets == 1 or keys.columns != [self.key]:
            return self.parts
        bucket_ids = {
            bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
        }
        return [part for part in self.parts if part.bucket in bucket_ids]

    def appended(self, rows: DataFrame, home: str) -> "Table":
        spark = rows.sparkSession
        threshold_bytes = _bucket_bytes(spark) // SMALL_FOLDERS
        small_parts = [part for part in self.parts if part.size < threshold_bytes]
        to_compact = (
            small_parts if len(small_parts) >= SMALL_FOLDERS * self.buckets else []
        )
        return self._swapped(
            to_compact, self.read(spark, to_compact).unionByName(rows), home
        )

    def keyed(self, spark: SparkSession, key: str, home: str) -> "Table":
        """Bucket the table by `key`. No data is rewritten if it fits in a single bucket."""
        table = self.laid_out(spark, key)
        if table is self or table.buckets == 1:
            return table
        return table._swapped(self.parts, self.read(spark), home)

    def upserted(
        self, rows: DataFrame, key: str, removed: DataFrame | None, by: str, home: str
    ) -> "Table":
        """Delete existing rows whose key is in `rows` or `removed`, then insert `rows`."""
        spark = rows.sparkSession
        changes_df = rows.withColumn(_REMOVED, F.lit(False))
        if not self.parts:
            return self.appended(rows, home).keyed(spark, by, home)
        if removed is not None:
            tombstones_df = removed.select(*{key, by}, F.lit(True).alias(_REMOVED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        staged = Table(changes_df.schema).appended(
            changes_df, new_scratch_path(spark, "changes")
        )
        changes_df = staged.read(spark)
        table = self.laid_out(spark, by, self.size + staged.size)
        keys = changes_df.select(key)
        affected_parts = (
            self.parts_for(changes_df.select(by)) if table is self else self.parts
        )
        # Only a table's first column is unique. Deduplicate any other key, as it may be skewed.
        keys = keys if key == self.schema.names[0] else keys.distinct()
        unchanged_df = join_aggregated(
            self.read(spark, affected_parts), keys, key, how="left_anti"
        )
        upserts_df = changes_df.filter(~F.col(_REMOVED)).drop(_REMOVED)
        return table._swapped(
            affected_parts, unchanged_df.unionByName(upserts_df), home
        )

    def merged(self, rows: DataFrame, key: str, buckets: int, home: str) -> "Table":
        """Like `upserted` on a unique key, for rows already partitioned by `bucket_shuffle_key`.

        New rows are written once, without repartitioning. Existing rows in the affected buckets
        are shuffled once.
        """
        spark = rows.sparkSession
        incoming = Table(rows.schema, (), key, buckets)._swapped(
            [], rows, home, is_dealt=True
        )
        bucket_ids = {part.bucket for part in incoming.parts}
        needs_rebucketing = (self.key, self.buckets) != (key, buckets)
        affected_parts = [
            part
            for part in self.parts
            if needs_rebucketing or part.bucket in bucket_ids
        ]
        existing_df = self.read(spark, affected_parts).unionByName(
            incoming.read(spark, [])
        )
        table = replace(
            incoming, schema=existing_df.schema, parts=[*self.parts, *incoming.parts]
        )
        if affected_parts:
            tombstones_df = (
                incoming.read(spark).select(key, F.lit(True).alias(_REMOVED)).dropna()
            )
            unchanged_df = (
                existing_df.unionByName(tombstones_df, allowMissingColumns=True)
                .withColumn(_SHARE, bucket_shuffle_key(spark, key, buckets))
                .repartition(_SHARE)
                .withColumn(
                    _REMOVED, F.max(_REMOVED).over(Window.partitionBy(_SHARE, key))
                )
                .filter(F.col(_REMOVED).isNull())
            )
            table = table._swapped(
                affected_parts, unchanged_df.drop(_SHARE, _REMOVED), home, is_dealt=True
            )
        return table.keyed(spark, key, home)

    def laid_out(self, spark: SparkSession, key: str, size: int = 0) -> "Table":
        """Plan the bucket layout for `key` without moving data.

        Return `self` if it is already bucketed by `key`, with enough buckets for the larger of its
        current size and `size` bytes.
        """
        required_buckets = max(self.size, size) // _bucket_bytes(spark) + 1
        can_reuse_layout = self.key == key and required_buckets <= 2 * self.buckets
        return (
            self
            if can_reuse_layout
            else replace(self, key=key, buckets=required_buckets)
        )

    def _bucket(self) -> Column:
        key = F.col(self.key).cast(self.schema[self.key].dataType)
        return F.pmod(F.xxhash64(key), F.lit(self.buckets))

    def _swapped(
        self,
        old_parts: Sequence[Part],
        rows: DataFrame,
        home: str,
        is_dealt: bool = False,
    ) -> "Table":
        """Write `rows` to new parts and return the table with those in place of `old_parts`.

        Set `is_dealt` to skip the rebalance when `rows` is already partitioned by bucket.
        """
        folder = Folder(rows.sparkSession, f"{home}/{uuid.uuid4().hex}")
        if self.buckets == 1:
            rows.write.parquet(folder.path)
            new_parts = [Part(folder.path, folder.size())]
        else:
            bucketed_df = rows.withColumn(_BUCKET, self._bucket())
            partitioned_df = (
                bucketed_df if is_dealt else bucketed_df.hint("rebalance", _BUCKET)
            )
            partitioned_df.write.partitionBy(_BUCKET).parquet(folder.path)
            new_parts = [
                Part(
                    f"{folder.path}/{name}", size, int(name.removeprefix(f"{_BUCKET}="))
                )
                for name, size in folder.subfolder_sizes().items()
            ]
        stale_parts = set(old_parts)
        parts = [part for part in self.parts if part not in stale_parts] + new_parts
        return replace(self, schema=rows.schema, parts=parts)
