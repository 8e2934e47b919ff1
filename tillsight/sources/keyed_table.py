"""Upserts on plain Parquet, with cost proportional to the change set rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tillsight.errors import MissingInputError
from tillsight.sources.store import Store

ColumnAggregators = Mapping[str, Callable[[str], Column]]

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_CHANGES_DIR = "changes"
_COMPACTED_DIR = "compacted"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as versioned change sets.

    By default, reads return the latest row for each key. With ``combine``, upserts are instead
    aggregated with the stored row per column, using ``F.sum``, ``F.min`` or ``F.max``.

    A change set is visible only once committed, and rewriting a version overwrites it, so retried
    upserts are idempotent. Every ``compact_every`` versions the table is compacted into a full
    snapshot; directories older than the latest snapshot are no longer read. Versions are grouped
    into parent directories of 1,000, and older groups are never listed. Filters on the
    ``partition_by`` keys benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: ColumnAggregators | None = None,
        compact_every: int = 32,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._store = Store(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.compact_every = compact_every
        self.partition_by = list(partition_by)

    def version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally limited to those below ``before``."""
        version_dirs = self._live_folders(before)
        return _parse_version(version_dirs[0]) if version_dirs else None

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert one row per changed key, or delete the key if ``DELETED_COLUMN`` is true."""
        self._write(rows, version, _CHANGES_DIR)
        if len(self._live_folders()) > self.compact_every:
            self._write(
                self.read().sortWithinPartitions(*self.keys), version, _COMPACTED_DIR
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before a version, isolated from later upserts."""
        version_dirs = self._live_folders(before)
        if not version_dirs:
            raise MissingInputError(
                f"Nothing has been written to {self._store.root.path} yet."
            )
        # Spark's partition discovery supports only one root directory per scan.
        scans = (
            [[version_dir] for version_dir in version_dirs]
            if self.partition_by
            else [version_dirs]
        )
        changes = reduce(DataFrame.union, (self._store.read(*scan) for scan in scans))
        table = changes.drop(_VERSION_COLUMN, DELETED_COLUMN)
        if self.combine:
            agg_exprs = [
                agg_func(name).cast(table.schema[name].dataType).alias(name)
                for name, agg_func in self.combine.items()
            ]
            return table.groupBy(*self.keys).agg(*agg_exprs).select(table.columns)
        latest_row = max_by(
            struct(*table.drop(*self.keys).columns, DELETED_COLUMN), _VERSION_COLUMN
        )
        return (
            changes.groupBy(*self.keys)
            .agg(latest_row.alias("newest"))
            .select(*self.keys, "newest.*")
            .filter(~col(DELETED_COLUMN))
            .select(table.columns)
        )

    def _write(self, rows: DataFrame, version: int, content: str) -> None:
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else lit(False)
        )
        versioned_rows = rows.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION_COLUMN: lit(version).cast("long")}
        )
        if self.partition_by:
            versioned_rows = versioned_rows.hint("rebalance", *self.partition_by)
        parent_dir = f"{version // 1000:09d}xxx"
        self._store.write(
            f"{parent_dir}/{version:012d}-{content}", versioned_rows, self.partition_by
        )

    def _newest_first(self) -> Iterator[str]:
        for name in reversed(self._store.root.names("[0-9]*")):
            if name.endswith("xxx"):
                version_dirs = (self._store.root / name).names("[0-9]*")
                yield from (
                    f"{name}/{version_dir}" for version_dir in reversed(version_dirs)
                )
            else:
                yield name

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List committed version directories, newest first, back to the latest compaction."""
        active_dirs = []
        for name in self._newest_first():
            if (before is None or _parse_version(name) < before) and self._store.has(
                name
            ):
                active_dirs.append(name)
                if name.endswith(_COMPACTED_DIR):
                    break
        return active_dirs


def _parse_version(version_dir: str) -> int:
    return int(version_dir.split("/")[-1].split("-")[0])
