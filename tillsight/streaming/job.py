"""Shared streaming job logic: reading a landing directory, starting, stopping and resuming."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillsight.errors import MissingInputError
from tillsight.operators.cleaning import CleaningPolicy
from tillsight.runtime import is_local_mode
from tillsight.schema import TYPED_FEED_SCHEMA
from tillsight.settings import Settings
from tillsight.sources.keyed_table import ColumnAggregators, KeyedTable
from tillsight.sources.store import Store
from tillsight.streaming.sightings import find_first_occurrences

# State must be able to exceed the heap, because a duplicate may arrive arbitrarily late.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def line_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1000,
    schema: str = TYPED_FEED_SCHEMA,
) -> DataFrame:
    """Stream typed invoice lines from the Parquet files in a landing directory."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs, so a starting query can copy them."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming query that keeps its tables and checkpoint in one directory.

    Writes are idempotent: each is keyed by batch id, so a batch replayed after a failure overwrites
    its own output. A new job on the same directory resumes without losing or duplicating lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = Settings()
    ) -> None:
        self.spark = spark
        self.store = Store(spark, folder)
        self.settings = settings
        self.policy = CleaningPolicy.of(settings.cleaning)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last complete batch."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query. Keyword arguments set the trigger, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.store.path("_checkpoint"))
            .foreachBatch(self.apply)
        )
        with _apply_state_defaults(stream_df.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input in micro-batches, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def sighted(
        self, batch_df: DataFrame, batch_id: int, **facets: Sequence[str]
    ) -> DataFrame:
        """Deduplicate a batch of sales and returns using `find_first_occurrences`."""
        store = Store(batch_df.sparkSession, self.store.root.path)
        return find_first_occurrences(store, batch_df, batch_id, self.policy, facets)

    def keyed_table(
        self,
        name: str,
        keys: list[str],
        aggregators: ColumnAggregators | None = None,
        **options: object,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.store.path(name), keys, aggregators, **options
        )

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch to a table as its own partition."""
        self.store.write(f"{name}/batch={batch_id}", df)

    def appended(self, name: str) -> DataFrame:
        """Read all complete batches of a table. Only the latest batch can be incomplete."""
        batch_ids_desc = sorted(
            map(int, self.store.marks(name, "batch=")), reverse=True
        )
        for batch_id in batch_ids_desc:
            if self.store.has(partition := f"{name}/batch={batch_id}"):
                reader = self.spark.read.schema(self.store.read(partition).schema)
                df = reader.parquet(self.store.path(name))
                return df.filter(col("batch") <= batch_id).drop("batch")
        raise MissingInputError(
            f"Nothing has been written to {self.store.path(name)} yet."
        )
