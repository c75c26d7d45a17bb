"""A Parquet table store with atomic multi-table commits.

Spark commits one directory at a time, but a load updates six tables. Data is therefore always written to
new directories, and a versioned JSON manifest lists the directories that make up each table. Creating the
next manifest commits the transaction: until then the new directories are invisible to readers, so a failed
writer never exposes partial results.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.schemas import Table
from reelmart.sources.paths import SharedPath
from reelmart.sources.tables import create_empty_df

DATA_PREFIX = "data/"
DAY_PARTITION_COLUMN = "day"
# Compact a patch into its base table once it would reach this fraction of the base row count.
MAX_PATCH_RATIO = 0.25


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed while this transaction was open. This transaction is rolled back."""


@dataclass(frozen=True)
class TablePart:
    """One Parquet directory of a table.

    ``batch`` is set if the directory contains exactly that batch. A multi-batch directory is not rewritten
    when one of its batches is reloaded; that batch is listed in ``superseded`` and filtered out on read.
    ``days`` lists the day partitions, if any. A part with ``replaces_by`` is the table's merge-on-read patch:
    its rows override rows in the other parts that have the same value in that key column.
    """

    path: str
    batch: str | None = None
    superseded: list[str] = field(default_factory=list)
    days: list[str] | None = None
    replaces_by: str | None = None


def day_partition_expr(table: Table) -> Column:
    """Return the partition value expression for a table partitioned by day."""
    return F.coalesce(
        F.col(table.day_column).cast("date").cast("string"), F.lit("none")
    )


class Snapshot:
    """A consistent view of all tables at one commit. ``marks`` holds metadata committed with the data."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._parts = {
            name: [TablePart(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def parts(self, table: Table) -> list[TablePart]:
        return self._parts.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        full_parts, filtered_parts, patch = self._kinds_of_parts(table)
        scans = (
            [self._scan(table, full_parts)] if full_parts or not filtered_parts else []
        )
        scans += [
            self._scan(table, [part]).filter(_build_not_superseded_filter(table, part))
            for part in filtered_parts
        ]
        base_df = reduce(DataFrame.union, scans)
        return (
            _upsert_rows(base_df, self._scan(table, [patch]), patch.replaces_by)
            if patch
            else base_df
        )

    def read_days(self, table: Table, days: Collection[str]) -> DataFrame:
        """Read the given day partitions (values of ``day_partition_expr``) without listing any others."""
        paths = (
            f"{part.path}/{DAY_PARTITION_COLUMN}={day}"
            for part in self.parts(table)
            for day in part.days
            if day in days
        )
        return self._scan(table, list(map(TablePart, paths)))

    def select_text(self, table: Table) -> str:
        """Return the SQL equivalent of ``read``. It references paths directly, so any session can run it."""
        columns = ", ".join(
            f"CAST({name} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in table.types.items()
        )
        null_columns = ", ".join(f"NULL AS {name}" for name in table.columns)

        def build_select(parts: list[TablePart]) -> str:
            managed_paths = [
                part.path for part in parts if part.path.startswith(DATA_PREFIX)
            ]
            paths = [part.path for part in parts if part.path not in managed_paths]
            paths += (
                [
                    f"{SharedPath(self.spark, self.root).absolute()}/{{{','.join(managed_paths)}}}"
                ]
                if managed_paths
                else []
            )
            return " UNION ALL ".join(
                f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
                for path in paths
            )

        full_parts, filtered_parts, patch = self._kinds_of_parts(table)
        selects = [
            build_select(full_parts)
            or f"SELECT {columns} FROM (SELECT {null_columns}) WHERE false"
        ]
        selects += [
            f"{build_select([part])} WHERE {_build_not_superseded_filter(table, part)}"
            for part in filtered_parts
        ]
        base_sql = " UNION ALL ".join(selects)
        if not patch:
            return base_sql
        patch_sql = build_select([patch])
        return f"SELECT {columns} FROM ({base_sql}) ANTI JOIN ({patch_sql}) USING ({patch.replaces_by}) UNION ALL {patch_sql}"

    def _kinds_of_parts(
        self, table: Table
    ) -> tuple[list[TablePart], list[TablePart], TablePart | None]:
        """Return the parts to read in full, the parts with superseded batches, and the patch, if any."""
        base_parts = [part for part in self.parts(table) if not part.replaces_by]
        patch = next((part for part in self.parts(table) if part.replaces_by), None)
        return (
            [part for part in base_parts if not part.superseded],
            [part for part in base_parts if part.superseded],
            patch,
        )

    def _scan(self, table: Table, parts: list[TablePart]) -> DataFrame:
        """Read the given parts. They are immutable, so scans are memoized to avoid repeated file listing."""
        paths = tuple(map(self._locate, parts))
        if not paths:
            return create_empty_df(self.spark, table)
        if paths not in self._scans:
            reader = self.spark.read.schema(table.schema).option(
                "recursiveFileLookup", bool(table.day_column)
            )
            self._scans[paths] = reader.parquet(*paths).selectExpr(*table.columns)
        return self._scans[paths]

    def _locate(self, part: TablePart) -> str:
        return (
            f"{self.root}/{part.path}"
            if part.path.startswith(DATA_PREFIX)
            else part.path
        )


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Different tables may be written from different threads."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        super().__init__(spark, root, manifest)
        self._folder = f"{DATA_PREFIX}{uuid.uuid4().hex}"

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and return them as read back from storage."""
        part = self._write(table, df)
        self._parts[table.name] = [*self.parts(table), part]
        return self._scan(table, [part])

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table. ``df`` may be derived from the table's current contents."""
        self._parts[table.name] = [self._write(table, df)]

    def upsert(
        self, table: Table, key: str, updates_df: DataFrame, num_updates: int
    ) -> None:
        """Upsert ``num_updates`` rows by ``key``. Small updates go to a patch to avoid rewriting the base table."""
        full_parts, filtered_parts, patch = self._kinds_of_parts(table)
        patch_df = self._scan(table, [patch] if patch else [])
        if (
            num_updates + (patch_df.count() if patch else 0)
            >= MAX_PATCH_RATIO * self._scan(table, full_parts).count()
        ):
            self.overwrite(table, _upsert_rows(self.read(table), updates_df, key))
        else:
            part = self._write(table, _upsert_rows(patch_df, updates_df, key))
            self._parts[table.name] = [
                *full_parts,
                *filtered_parts,
                replace(part, replaces_by=key),
            ]

    def clear(self, table: Table) -> None:
        self._parts[table.name] = []

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data as the table's contents. The data is never copied or modified."""
        external_path = SharedPath(self.spark, path)
        if not external_path.exists():
            raise FileNotFoundError(f"{path} does not exist")
        self._parts[table.name] = [TablePart(external_path.absolute())]

    def append_batch(self, table: Table, batch_id: str, df: DataFrame) -> DataFrame:
        part = self._write(table, df.withColumn(table.batch_column, F.lit(batch_id)))
        self._parts[table.name] = [*self.parts(table), replace(part, batch=batch_id)]
        return self._scan(table, [part])

    def drop_batch(self, table: Table, batch_id: str) -> None:
        """Remove a batch from the table. This is a metadata-only operation."""
        self._parts[table.name] = [
            (
                replace(part, superseded=sorted({*part.superseded, batch_id}))
                if part.batch is None
                else part
            )
            for part in self.parts(table)
            if part.batch != batch_id
        ]

    def manifest(self) -> dict[str, Any]:
        tables = {
            name: [asdict(part) for part in parts]
            for name, parts in self._parts.items()
        }
        return {"tables": tables, "marks": self.marks}

    def discard(self) -> None:
        """Delete all data written by this transaction."""
        SharedPath(self.spark, f"{self.root}/{self._folder}").remove()

    def _write(self, table: Table, df: DataFrame) -> TablePart:
        part = TablePart(f"{self._folder}/{table.name}-{uuid.uuid4().hex[:8]}")
        df = df.selectExpr(*table.columns).to(table.schema)
        if not table.day_column:
            df.write.parquet(self._locate(part))
            return part
        partitioned_df = df.withColumn(
            DAY_PARTITION_COLUMN, day_partition_expr(table)
        ).hint("rebalance", DAY_PARTITION_COLUMN)
        partitioned_df.write.parquet(
            self._locate(part), partitionBy=DAY_PARTITION_COLUMN
        )
        names = SharedPath(self.spark, self._locate(part)).child_names()
        return replace(
            part,
            days=sorted(
                name.partition("=")[2]
                for name in names
                if name.startswith(DAY_PARTITION_COLUMN)
            ),
        )


class TableStore:
    """A directory of tables with atomic commits. Earlier versions remain readable."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """Return the latest version, or 0 before the first commit. Uses exponential search to avoid listing commits."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        return Snapshot(
            self.spark,
            self.root,
            self._manifest(self.version() if version is None else version),
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        version = self.version()
        txn = Transaction(self.spark, self.root, self._manifest(version))
        try:
            yield txn
        except Exception:
            txn.discard()
            raise
        try:
            self._commit_file(version + 1).create_text(
                json.dumps(txn.manifest(), indent=1)
            )
        except FileExistsError:
            txn.discard()
            raise ConcurrentWriteError(
                f"{self.root} has moved on from version {version}"
            ) from None
        self._committed()

    def unused_folders(self, keep: int) -> list[str]:
        """List managed directories referenced only by commits before the latest ``keep``. These are safe to delete."""
        if keep < 1:
            raise ValueError("The latest commit must be kept")
        versions = range(1, self.version() + 1)

        def get_managed_paths(version_range: range) -> set[str]:
            tables = (
                parts
                for version in version_range
                for parts in self._manifest(version)["tables"].values()
            )
            return {
                part["path"]
                for parts in tables
                for part in parts
                if part["path"].startswith(DATA_PREFIX)
            }

        return [
            f"{self.root}/{path}"
            for path in sorted(
                get_managed_paths(versions[:-keep])
                - get_managed_paths(versions[-keep:])
            )
        ]

    def _committed(self) -> None:
        """Post-commit hook for subclasses."""

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:010d}.json")

    def _manifest(self, version: int) -> dict[str, Any]:
        return json.loads(self._commit_file(version).read_text()) if version else {}


def _build_not_superseded_filter(table: Table, part: TablePart) -> str:
    """Build a SQL predicate excluding superseded batches. IDs can be any string, so hex literals avoid escaping."""
    batch_literals = ", ".join(
        f"string(X'{batch_id.encode().hex()}')" for batch_id in part.superseded
    )
    return f"{table.batch_column} IS NULL OR {table.batch_column} NOT IN ({batch_literals})"


def _upsert_rows(base_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    return (
        base_df.join(updates_df.select(key), key, "left_anti")
        .unionByName(updates_df)
        .select(*base_df.columns)
    )
