"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    length,
    lit,
    raise_error,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.operators import joins
from tillsight.operators.cleaning import clean
from tillsight.queries.tables import SCHEMAS
from tillsight.schema import TYPED_FEED_SCHEMA
from tillsight.sources.store import Store


def create_df(spark, rows, schema: str):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def line(
    invoice="1",
    time="2024-01-01 10:00",
    customer="7",
    product="10001",
    name="Mug",
    quantity=1,
    price="5",
    region="North",
) -> tuple:
    timestamp = datetime.fromisoformat(time) if isinstance(time, str) else time
    unit_price = None if price is None else Decimal(str(price))
    return (invoice, timestamp, customer, product, name, quantity, unit_price, region)


def create_feed(spark, lines, first_seq: int = 1):
    rows = [(seq, *values) for seq, values in enumerate(lines, first_seq)]
    return create_df(spark, rows, TYPED_FEED_SCHEMA)


def create_large_feed(spark, size: int = 60_000):
    """Create a synthetic feed with long, hashed product names. Every 50th line is a duplicate."""
    line_id = col("id") - (col("id") % 50 == 1).cast("long")
    invoice = floor(line_id / 20).cast("int")
    return spark.range(size, numPartitions=4).select(
        col("id").alias("row_seq"),
        invoice.cast("string").alias("transaction_id"),
        date_from_unix_date(19_000 + invoice % 700)
        .cast("timestamp_ntz")
        .alias("invoice_date"),
        (invoice % 97).cast("string").alias("customer_id"),
        (10_000 + line_id % 7).cast("string").alias("product_id"),
        sha2(line_id.cast("string"), 512).alias("product_name"),
        lit(2).cast("long").alias("quantity"),
        lit(5).cast("decimal(18,4)").alias("unit_price"),
        lit("North").alias("region"),
    )


def estimate_name_bytes(feed) -> int:
    """Sum product name lengths, roughly the minimum bytes to fully shuffle `create_large_feed`."""
    return feed.agg(F.sum(length("product_name"))).first()[0]


def cleaned(spark, *lines):
    return clean(create_feed(spark, lines))


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_single_row(df) -> dict:
    (row,) = df.collect()
    return row.asDict(recursive=True)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 4) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames or lists of tuples match, ignoring order, within float tolerance."""
    actual, expected = (
        (
            sorted(rows, key=_sort_key)
            if isinstance(rows, list)
            else collect_sorted_tuples(rows)
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_records(data_dir: str, sql: str) -> list[dict]:
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} is not {columns}"
    assert_same_rows(df, expected)


@contextmanager
def session_options(spark, options: dict[str, str]):
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


@contextmanager
def cluster_conditions(spark):
    """Simulate large inputs by forcing salting and disabling broadcasts and AQE coalescing."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    patched_limits = patch.multiple(joins, MAX_BROADCAST_BYTES=-1, MIN_PIECE_ROWS=10)
    with session_options(spark, options), patched_limits:
        yield


def get_file_mtimes(directory) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def measure_shuffle_bytes(spark, job) -> int:
    """Run a job and return the total shuffle write bytes across its stages."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = {
        stage for info in jobs for stage in info.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


class FailingStore(Store):
    """Store that shares another store's root and injects write failures for one table."""

    def __init__(self, store: Store, failing_table: str) -> None:
        super().__init__(store.spark, store.root.path)
        self.doomed = failing_table

    def write(self, name, df, partition_by=()):
        if name == self.doomed:
            df.limit(1).write.parquet(self.path(name), mode="overwrite")
            raise OSError(f"Lost the disk while writing {name}.")
        super().write(name, df, partition_by)

    def append(self, name, df, partition_by=()):
        if name == self.doomed:
            raise OSError(f"Lost the disk while adding to {name}.")
        super().append(name, df, partition_by)

    def amend(self, name, df, version, key=None):
        if name == self.doomed:
            df = df.where(
                raise_error(f"Lost the disk while amending {name}.").cast("boolean")
            )
        super().amend(name, df, version, key)
