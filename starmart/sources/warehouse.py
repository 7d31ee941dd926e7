"""A warehouse of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and overwriting a folder loses the existing data if the job fails.
Each write therefore goes to a new folder, and a small versioned manifest lists the folders that make up
each table. Changes become visible to readers only when the next manifest is written.

    <root>/_manifests/0000000007.json
    <root>/dim_product/write=<id>/
    <root>/fact_sales/write=<id>/order_month=202201/

A warehouse supports one writer application at a time and any number of concurrent readers.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.runtime import run_in_parallel
from starmart.sources.files import Folder

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet skips pages using min/max statistics, so small pages minimize I/O when filtering sorted data.
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}


class WriteConflict(RuntimeError):
    """Raised when a concurrent job has already modified the same table or progress marker."""


@dataclass(frozen=True)
class Table:
    """A table's manifest entry: its schema, layout, folders under the root and external (`adopted`) locations."""

    schema: dict
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)


@dataclass
class Snapshot:
    """A point-in-time view of all tables and job progress markers (`marks`)."""

    spark: SparkSession
    root: Folder
    tables: dict[str, Table]
    marks: dict[str, str | int]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table. Later writes don't affect the returned DataFrame."""
        if name not in self:
            raise LookupError(f"The warehouse at {self.root} has no table {name}")
        return self._scan(name, self.tables[name])

    def read_last_write(self, name: str) -> DataFrame:
        """Read only the rows added by the table's latest write."""
        table = self.tables[name]
        return self._scan(name, replace(table, folders=table.folders[-1:], adopted=[]))

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `template_df` if it doesn't exist."""
        return self.read(name) if name in self else template_df.limit(0)

    def revisions(self, name: str) -> int:
        """Return the number of revisions appended to the table by `accumulate`."""
        return self.marks.get(f"{name}.revisions", 0) if name in self else 0

    def create_views(self, names: Sequence[str]) -> None:
        """Register each table as a temporary view of the same name for use in `spark.sql`."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def locations(self, name: str) -> list[str]:
        """Return the table's data paths, for tools that read Parquet directly."""
        return self._locations(self.tables[name])

    def _locations(self, table: Table) -> list[str]:
        return table.adopted + [str(self.root / folder) for folder in table.folders]

    def _scan(self, name: str, table: Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        reader = self.spark.read.schema(schema)
        if not table.partition_by:
            return reader.parquet(*self._locations(table))
        partitioned_df = reader.option("basePath", str(self.root / name)).parquet(
            *self._locations(table)
        )
        return partitioned_df.selectExpr(*schema.names)


@dataclass
class Transaction(Snapshot):
    """A set of changes that are visible only within the transaction until committed atomically."""

    written: list[str] = field(default_factory=list)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`. Each file is sorted by `sort_by`."""
        self._add(
            name,
            Table(df.schema.jsonValue(), list(partition_by), sort_by=list(sort_by)),
            df,
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        """Append `df`, matching columns by name. The first write sets the partitioning and sort order."""
        if name in self:
            self._add(name, self.tables[name], df)
        else:
            self.replace(name, df, partition_by, sort_by)

    def accumulate(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        fan_in: int = 16,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append `df` with tiered compaction, for long-running jobs, and return the written rows.

        Every `fan_in` writes in a tier are compacted into one in the next tier, applying `reduce` if given.
        Both the folder count and write amplification grow only logarithmically with the number of writes.
        """
        write_count = self.marks[f"{name}.revisions"] = self.revisions(name) + 1
        self.append(name, df, partition_by, sort_by)
        written_df = self.read_last_write(name)
        while write_count % fan_in == 0:
            self._merge_last(name, fan_in, reduce)
            write_count //= fan_in
        return written_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables in parallel."""
        run_in_parallel(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to multiple tables in parallel."""
        run_in_parallel(
            self.spark, [partial(self.append, name, df) for name, df in tables.items()]
        )

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends, without changing the table's data."""
        self._rewrite(
            name, replace(self.tables[name], folders=[], adopted=[]), self.read(name)
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Collection[int | None],
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions where `column` is in `values` with `df`.

        Pass `rebalance=False` to skip the shuffle if `df` is already clustered by the partition columns.
        """
        table = self.tables.get(name) or Table(df.schema.jsonValue(), [column])
        if column not in table.partition_by:
            raise ValueError(f"{name} is not partitioned by {column}")
        replaced_suffixes = tuple(
            f"/{column}={_NULL_PARTITION if value is None else value}"
            for value in values
        )
        partitions = [
            partition
            for folder in table.folders
            for partition in self._partitions(folder, column)
        ]
        retained_partitions = [
            partition
            for partition in partitions
            if not partition.endswith(replaced_suffixes)
        ]
        self._add(name, replace(table, folders=retained_partitions), df, rebalance)

    def adopt(self, name: str, location: str, schema: StructType) -> None:
        """Register existing Parquet data as an external table. The data is never copied or modified."""
        self.tables[name] = Table(
            schema.jsonValue(), adopted=[str(Folder.at(self.spark, location))]
        )

    def forget(self, *names: str) -> None:
        """Remove tables from the manifest, if present, without deleting their files."""
        for name in names:
            self.tables.pop(name, None)

    def _merge_last(
        self,
        name: str,
        write_count: int,
        reduce: Callable[[DataFrame], DataFrame] | None,
    ) -> None:
        table = self.tables[name]
        latest_writes = list(dict.fromkeys(map(_parent_write_folder, table.folders)))[
            -write_count:
        ]
        older_folders = [
            folder
            for folder in table.folders
            if _parent_write_folder(folder) not in latest_writes
        ]
        df = self._scan(
            name,
            replace(table, folders=table.folders[len(older_folders) :], adopted=[]),
        )
        self._rewrite(
            name, replace(table, folders=older_folders), reduce(df) if reduce else df
        )

    def _rewrite(self, name: str, base_table: Table, df: DataFrame) -> None:
        if not base_table.partition_by:
            df = (
                df.repartitionByRange(*base_table.sort_by)
                if base_table.sort_by
                else df.hint("rebalance")
            )
        self._add(name, base_table, df)

    def _add(
        self, name: str, table: Table, df: DataFrame, rebalance: bool = True
    ) -> None:
        schema = StructType.fromJson(table.schema)
        if dict(df.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise TypeError(
                f"{name} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        if table.partition_by and rebalance:
            # Cluster rows by partition to produce well-sized files, splitting large partitions across tasks.
            df = df.hint("rebalance", *table.partition_by)
        folder = new_write_folder(name)
        self.written.append(folder)
        writer = (
            df.sortWithinPartitions(table.sort_by).write.options(**_SMALL_PAGES)
            if table.sort_by
            else df.write
        )
        writer.partitionBy(table.partition_by).parquet(str(self.root / folder))
        self.tables[name] = replace(table, folders=[*table.folders, folder])

    def _partitions(self, folder: str, column: str) -> list[str]:
        if f"/{column}=" in folder:
            return [folder]
        children = (f"{folder}/{name}" for name in (self.root / folder).names())
        return [
            partition
            for child in children
            for partition in self._partitions(child, column)
        ]


class Warehouse:
    """A collection of tables stored under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | Folder,
        manifest_folder: str = "_manifests",
    ):
        self.spark = spark
        self.root = Folder.at(spark, str(root))
        self._manifests = self.root / manifest_folder
        self._version = max(
            (int(name.partition(".")[0]) for name in self._manifests.names()), default=0
        )
        self._latest = self._load(self._version)
        self._own_folders: set[str] = set()
        self._lock = threading.RLock()

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Read related tables from the same snapshot for consistency."""
        with self._lock:
            cached_version = self._version
            while (self._manifests / _manifest_name(self._version + 1)).exists():
                self._version += 1
            if self._version > cached_version:
                self._latest = self._load(self._version)
            return self._latest

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes and progress markers atomically, or roll back if it raises."""
        base_snapshot = self.snapshot()
        txn = Transaction(
            self.spark, self.root, dict(base_snapshot.tables), dict(base_snapshot.marks)
        )
        try:
            yield txn
        except Exception:
            for folder in txn.written:
                (self.root / folder).remove()
            raise
        self._commit(base_snapshot, txn)
        self._own_folders.update(txn.written)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the written rows. A failed write leaves the existing data intact."""
        with self.transaction() as txn:
            txn.replace(name, df, partition_by)
        return txn.read(name)

    @contextmanager
    def staged(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Write `df` to the staging table `name` and yield the staged rows.

        Any staging table left by an interrupted run is dropped first, and the new one is dropped on exit.
        """
        self.drop(name)
        try:
            yield self.replace(name, df)
        finally:
            self.drop(name)

    def drop(self, name: str) -> None:
        """Drop a table if it exists. Only files written through this instance are deleted."""
        with self.transaction() as txn:
            dropped_table = txn.tables.get(name)
            txn.forget(name)
        for folder in self._own_folders.intersection(
            dropped_table.folders if dropped_table else ()
        ):
            (self.root / folder).remove()

    def unused_folders(self) -> list[str]:
        """List unreferenced write folders. They are safe to delete when no job is running or waiting to resume."""
        tables = self.snapshot().tables.values()
        referenced = {
            _parent_write_folder(folder) for table in tables for folder in table.folders
        }
        folders = (
            f"{name}/{child}"
            for name in self.root.names()
            for child in (self.root / name).names()
        )
        return [
            str(self.root / folder)
            for folder in folders
            if "/write=" in folder and folder not in referenced
        ]

    def _commit(self, base: Snapshot, updated: Snapshot) -> None:
        if (base.tables, base.marks) == (updated.tables, updated.marks):
            return
        with self._lock:
            current = self.snapshot()
            tables = _merge_manifest_changes(
                current.tables, base.tables, updated.tables
            )
            self._save(
                tables,
                _merge_manifest_changes(current.marks, base.marks, updated.marks),
            )

    def _load(self, version: int) -> Snapshot:
        if not version:
            return Snapshot(self.spark, self.root, {}, {})
        manifest = json.loads(self._manifests.read_text(_manifest_name(version)))
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return Snapshot(self.spark, self.root, tables, manifest["marks"])

    def _save(self, tables: dict[str, Table], marks: dict[str, str | int]) -> None:
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "marks": marks,
        }
        self._manifests.write_text(
            _manifest_name(self._version + 1), json.dumps(manifest)
        )
        self._version += 1
        self._latest = Snapshot(self.spark, self.root, dict(tables), dict(marks))


class Draft(Warehouse):
    """An isolated branch of a warehouse, where a long-running job commits incrementally before publishing.

    Reopening a draft with the same `job_key` resumes it, unless the `tables` it depends on
    have changed in the meantime.
    """

    def __init__(self, warehouse: Warehouse, job_key: str, tables: Sequence[str]):
        current = warehouse.snapshot()
        fingerprint = hashlib.sha256(
            repr((job_key, [current.tables.get(name) for name in tables])).encode()
        )
        super().__init__(
            warehouse.spark, warehouse.root, f"_drafts/{fingerprint.hexdigest()}"
        )
        if not self._version:
            self._save(current.tables, current.marks)
        self._warehouse, self._origin = warehouse, self._load(1)

    def finished_tables(self) -> set[str]:
        """Return the names of tables written since the draft was created, including by earlier attempts."""
        return {
            name
            for name, table in self.snapshot().tables.items()
            if table != self._origin.tables.get(name)
        }

    def publish(self) -> None:
        """Atomically publish all of the draft's commits to the parent warehouse."""
        self._warehouse._commit(self._origin, self.snapshot())


def new_write_folder(name: str) -> str:
    """Return a unique path, relative to the warehouse root, for a single table write."""
    return f"{name}/write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _parent_write_folder(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _merge_manifest_changes(current: dict, base: dict, updated: dict) -> dict:
    """Three-way merge the changes between `base` and `updated` into `current`, raising on conflicts."""
    changed = {
        name
        for name in base.keys() | updated.keys()
        if base.get(name) != updated.get(name)
    }
    conflicts = sorted(name for name in changed if current.get(name) != base.get(name))
    if conflicts:
        raise WriteConflict(f"Another job has changed {', '.join(conflicts)}")
    unchanged = {name: entry for name, entry in current.items() if name not in changed}
    return unchanged | {
        name: entry for name, entry in updated.items() if name in changed
    }
