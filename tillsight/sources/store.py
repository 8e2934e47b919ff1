"""A directory of named Parquet tables and JSON documents, used to share results between jobs."""

from __future__ import annotations

import json
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillsight.errors import MissingInputError, OutputConflictError
from tillsight.sources.files import HadoopPath

_SCHEMA_FILE = "_schema.json"
_COMPLETE = "_COMPLETE"
_CLAIMS_DIR = "_claims"
_AMENDMENTS_DIR = "_amendments"
_VERSION_COLUMN = "_amended"


class Store:
    """Stores each output as a directory of plain files that any tool can read.

    The schema is saved with the data, so empty and all-null outputs keep their types. A completion
    marker is written last, so a partial write is never mistaken for a complete table. A table's
    amendments are kept in a subdirectory that other tools ignore.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root.path}/{name}"

    def has(self, name: str) -> bool:
        return (self.root / f"{name}/{_COMPLETE}").exists()

    def require(self, *names: str) -> None:
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingInputError(
                f"{self.root.path} has no complete {', '.join(missing)}. "
                "Run the job that writes it first."
            )

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite a table, removing all of its existing partitions."""
        self._replacing(name, df, partition_by).parquet(self.path(name))
        self._complete(name, df.schema)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table.

        Each append uses its own attempt id. With the default id, its commit would also publish the
        completed tasks of a previously killed append, duplicating their rows.
        """
        writer = df.to(self._schema(name)).write.partitionBy(*partition_by)
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.parquet(self.path(name), mode="append")

    def amend(
        self, name: str, df: DataFrame, version: int, key: str | None = None
    ) -> None:
        """Upsert ``df`` by ``key``, or replace all rows if no key is given.

        Existing files are not modified, and readers only see the amendment once it is complete.
        Versions must increase. Overwriting the table removes its amendments.
        """
        versioned_df = df.to(self._schema(name)).withColumn(
            _VERSION_COLUMN, lit(version).cast("long")
        )
        self._amendment_store(name).write(f"{version:020d}-{key or ''}", versioned_df)

    def amended_through(self, name: str) -> int | None:
        """Return the version of a table's latest amendment, or None if it has none."""
        return max(
            (int(folder.split("-")[0]) for folder in self._amendments(name)),
            default=None,
        )

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read a table with its amendments merged, or several tables with the same schema."""
        self.require(*other_names)
        base_df = self.spark.read.schema(self._schema(name)).parquet(
            *map(self.path, (name, *other_names))
        )
        folders = self._amendments(name)
        if not folders:
            return base_df
        _, key = folders[-1].split("-")
        if not key:
            return self._amendment_store(name).read(folders[-1]).drop(_VERSION_COLUMN)
        amendments = self._amendment_store(name).read(*folders)
        latest_versions = amendments.groupBy(key).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        updates = amendments.join(
            latest_versions, [key, _VERSION_COLUMN], "left_semi"
        ).drop(_VERSION_COLUMN)
        return (
            base_df.join(latest_versions, key, "left_anti")
            .unionByName(updates)
            .select(base_df.columns)
        )

    def write_document(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._replacing(name, df, partition_by).json(
            self.path(name), ignoreNullFields=False
        )
        self._complete(name, df.schema)

    def read_document(self, name: str, *other_names: str) -> DataFrame:
        """Read one or more JSON documents with the same schema."""
        self.require(*other_names)
        paths = list(map(self.path, (name, *other_names)))
        return self.spark.read.json(paths, schema=self._schema(name), mode="FAILFAST")

    def outputs_in(self, folder: str) -> list[str]:
        """List the names of the complete outputs in a directory, in order."""
        names = (f"{folder}/{name}" for name in (self.root / folder).names())
        return list(filter(self.has, names))

    def mark(self, name: str, marker: str = _COMPLETE) -> None:
        """Create an empty marker file for an output. It persists until the output is overwritten."""
        (self.root / f"{name}/{marker}").touch()

    def marks(self, name: str, prefix: str) -> list[str]:
        """List an output's markers that start with ``prefix``, with the prefix removed."""
        return [
            marker.removeprefix(prefix)
            for marker in (self.root / name).names(f"{prefix}*")
        ]

    def _amendment_store(self, name: str) -> Store:
        return Store(self.spark, self.path(f"{name}/{_AMENDMENTS_DIR}"))

    def _amendments(self, name: str) -> list[str]:
        store = self._amendment_store(name)
        return list(filter(store.has, store.root.names("[0-9]*")))

    def _replacing(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrameWriter:
        """Return an overwrite-mode writer. Raise if the path exists but this store does not own it."""
        ownership_marker = self.root / f"{_CLAIMS_DIR}/{name}"
        if not ownership_marker.exists():
            if (self.root / name).exists():
                raise OutputConflictError(
                    f"{self.path(name)} holds files that no job here has written."
                )
            ownership_marker.touch()
        writer = df.write.partitionBy(*partition_by).mode("overwrite")
        return writer.option("partitionOverwriteMode", "static")

    def _complete(self, name: str, schema: StructType) -> None:
        (self.root / f"{name}/{_SCHEMA_FILE}").write_text(schema.toNullable().json())
        self.mark(name)

    def _schema(self, name: str) -> StructType:
        self.require(name)
        return StructType.fromJson(
            json.loads((self.root / f"{name}/{_SCHEMA_FILE}").read_text())
        )
