"""A versioned store of Parquet tables with atomic multi-table commits.

Files are immutable and never deleted. A job writes new Parquet directories and then publishes the
next numbered manifest, which lists the directories of every table. Readers use the latest
manifest, so they never see partial writes from a failed job.

    draft = store.begin()
    draft.append("audit_log", entries)
    draft.upsert("shop_product", changed, key="product_sku", removed=deleted)
    products = draft.publish().read("shop_product")
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schemas import SHOP_TABLES
from tillbook.session import run_concurrently
from tillbook.shop import Shop
from tillbook.sources.folders import Folder
from tillbook.sources.stored_table import Part, Table, bucket_shuffle_key
from tillbook.sources.tables import read_table, table_path


class Snapshot:
    """One published version of a store, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, version: int, tables: dict[str, Table], marks: dict
    ):
        self.spark = spark
        self.version = version
        self.tables = tables
        self.marks = marks
        self.shop = Shop(lambda name: self.read(name, SHOP_TABLES[name]))

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(
        self,
        name: str,
        fallback_schema: StructType | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table. A missing table is empty with `fallback_schema` and an error without it.

        Pass `keys`, a DataFrame of the table's bucketing column, to prune buckets that cannot
        contain any of those keys.
        """
        table = (
            self.tables[name]
            if self.has(name) or fallback_schema is None
            else Table(fallback_schema)
        )
        return table.read(self.spark, None if keys is None else table.parts_for(keys))


class Store:
    """Versioned tables under `root`. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).absolute_path()
        self._manifests = Folder(spark, f"{self.root}/manifests")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been published."""
        version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, 0, {}, {})
        manifest = json.loads(self._manifests.read_text(f"{version}.json"))
        tables = {
            name: Table.from_json(entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, version, tables, manifest["marks"])

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""
        version, step = 0, 1
        while step:
            if self._manifests.holds(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def begin(self) -> "Draft":
        return Draft(self, self.snapshot())

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Commit a snapshot. Raise FileExistsError if another job committed the same version."""
        tables = {name: table.to_json() for name, table in snapshot.tables.items()}
        manifest = json.dumps({"tables": tables, "marks": snapshot.marks})
        self._manifests.create_text(f"{snapshot.version}.json", manifest)
        return snapshot

    def adopt(self, source_dir: str, tables: Iterable[str] | None = None) -> Snapshot:
        """Publish a shallow clone of the tables in another store or a data directory.

        No files are copied. Defaults to all tables, including a store's log of processed requests.
        """
        available = Store(
            self.spark, source_dir
        ).snapshot().tables or _discover_shop_tables(self.spark, source_dir)
        selected = (
            available
            if tables is None
            else {name: available[name] for name in available.keys() & tables}
        )
        base = self.snapshot()
        _increment_edit_counts(base.marks, *selected)
        return self.publish(
            Snapshot(self.spark, base.version + 1, base.tables | selected, base.marks)
        )


def _increment_edit_counts(marks: dict, *names: str) -> None:
    for name in names:
        marks[f"edits of {name}"] = marks.get(f"edits of {name}", 0) + 1


class _PendingWrite(NamedTuple):
    """A staged append, or an upsert if `key` is set.

    If `buckets` is set, the rows are already shuffled for that bucket count.
    """

    rows: DataFrame
    key: str | None = None
    removed: DataFrame | None = None
    by: str | None = None
    buckets: int | None = None

    def applied_to(self, table: Table, table_dir: str) -> Table:
        if self.buckets:
            return table.merged(self.rows, self.key, self.buckets, table_dir)
        if self.key:
            return table.upserted(self.rows, self.key, self.removed, self.by, table_dir)
        return table.appended(self.rows, table_dir)


class Draft:
    """A transaction on the `base` snapshot. Changes are invisible to readers until published.

    `marks` holds small metadata values committed with the tables, such as a stream's last batch id.
    """

    def __init__(self, store: Store, base: Snapshot):
        self.base = base
        self.marks = dict(base.marks)
        self._store = store
        self._tables = dict(base.tables)
        self._unwritten: dict[str, list[_PendingWrite]] = defaultdict(list)
        self._keys: dict[str, tuple[str, int]] = {}

    def edits(self, *names: str) -> list[int]:
        """Return each table's edit count, which increases whenever its rows may have changed."""
        return [self.marks.get(f"edits of {name}", 0) for name in names]

    def size(self, *names: str) -> int:
        """Return the total size of these tables in bytes, excluding pending writes."""
        return sum(self._tables[name].size for name in names if name in self._tables)

    def drop(self, name: str) -> "Draft":
        """Remove a table from the manifest. Its files are retained for earlier versions."""
        _increment_edit_counts(self.marks, name)
        self._tables.pop(name, None)
        self._unwritten.pop(name, None)
        return self

    def replace(self, name: str, df: DataFrame) -> "Draft":
        return self.drop(name).append(name, df)

    def append(self, name: str, df: DataFrame) -> "Draft":
        _increment_edit_counts(self.marks, name)
        pending_writes = self._unwritten[name]
        if pending_writes and pending_writes[-1].key is None:
            df = pending_writes.pop().rows.unionByName(df)
        pending_writes.append(_PendingWrite(df))
        return self

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: str,
        removed: DataFrame | None = None,
        by: str | None = None,
    ) -> "Draft":
        """Upsert `df` on `key`, and delete existing rows whose key is in `removed`.

        When `by` buckets the table on another column, `removed` must include the replaced rows too.
        """
        _increment_edit_counts(self.marks, name)
        self._unwritten[name].append(_PendingWrite(df, key, removed, by or key))
        return self

    def upsert_built(
        self,
        name: str,
        build_rows: Callable[[Column], DataFrame],
        key: str,
        estimated_bytes: int,
    ) -> "Draft":
        """Like `upsert` on a unique key, optimized for wide rows produced by a shuffle.

        `build_rows` receives a partitioning expression derived from the key, so its shuffle also
        buckets the rows. `estimated_bytes` is the expected size of the whole table. Both affect
        only the physical layout.
        """
        spark = self._store.spark
        table = self._tables.get(name) or Table(StructType())
        buckets = table.laid_out(spark, key, estimated_bytes).buckets
        df = build_rows(bucket_shuffle_key(spark, key, buckets))
        _increment_edit_counts(self.marks, name)
        self._unwritten[name].append(_PendingWrite(df, key, buckets=buckets))
        return self

    def key_by(self, name: str, key: str, estimated_bytes: int = 0) -> "Draft":
        """Bucket a table by `key`, as an upsert would, without changing its rows.

        Given `estimated_bytes`, a new table is written directly into its buckets.
        """
        self._keys[name] = key, estimated_bytes
        return self

    def _written(self, name: str) -> Table:
        pending_writes = self._unwritten[name]
        table_dir = f"{self._store.root}/tables/{name}"
        spark, (key, estimated_bytes) = self._store.spark, self._keys.get(
            name, (None, 0)
        )
        table = self._tables.get(name) or Table(pending_writes[0].rows.schema)
        if estimated_bytes and not table.parts:
            table = table.laid_out(spark, key, estimated_bytes)
        for pending_write in pending_writes:
            table = pending_write.applied_to(table, table_dir)
        return table.keyed(spark, key, table_dir) if key else table

    def write(self) -> Snapshot:
        """Write staged changes to all tables concurrently and return the unpublished snapshot."""
        spark = self._store.spark
        names = list(self._unwritten.keys() | self._keys.keys() & self._tables.keys())
        written_tables = run_concurrently(
            spark, *[partial(self._written, name) for name in names]
        )
        self._tables.update(zip(names, written_tables))
        self._unwritten.clear()
        self._keys.clear()
        return Snapshot(
            spark, self.base.version + 1, dict(self._tables), dict(self.marks)
        )

    def publish(self) -> Snapshot:
        return self._store.publish(self.write())


def _discover_shop_tables(spark: SparkSession, data_dir: str) -> dict[str, Table]:
    folders = {name: Folder(spark, table_path(data_dir, name)) for name in SHOP_TABLES}
    existing_folders = {
        name: folder for name, folder in folders.items() if folder.exists()
    }
    if not existing_folders:
        raise FileNotFoundError(f"{data_dir} holds neither a store nor any shop table")
    return {
        name: Table(SHOP_TABLES[name], [Part(folder.absolute_path(), folder.size())])
        for name, folder in existing_folders.items()
    }


def read_shop(spark: SparkSession, source_dir: str) -> Shop:
    """Read the shop tables from a store or a data directory."""
    snapshot = Store(spark, source_dir).snapshot()
    return (
        snapshot.shop
        if snapshot.version
        else Shop(partial(read_table, spark, source_dir))
    )
