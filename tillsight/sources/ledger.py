"""Storage for cleaned invoice lines: a sales and a returns table, both partitioned by month."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc

from tillsight.errors import MissingInputError
from tillsight.functions.dates import invoice_day
from tillsight.operators.cleaning import RETURN, SALE, derive_line_columns
from tillsight.operators.daily import MONTH_PARTITION
from tillsight.runtime import run_concurrently
from tillsight.schema import LINE_COLUMNS
from tillsight.sources.store import Store

TABLE_BY_KIND = {SALE: "sales", RETURN: "returns"}
STORED_COLUMNS = ("row_seq", *LINE_COLUMNS, "line_revenue", "has_customer_id")

# Marker files for both tables are kept in the sales table. Each full write starts a new version.
_SALES_TABLE = TABLE_BY_KIND[SALE]
_VERSION_MARKER_PREFIX = "_EDITION_"
_DELIVERY_MARKER_PREFIX = "_DELIVERED_"

# Maximum month partitions a task writes at once. Beyond this, it sorts its remaining rows.
MAX_CONCURRENT_WRITERS = 32
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def invoice_month() -> Column:
    return trunc(invoice_day(), "month").alias(MONTH_PARTITION)


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers to skip the partition sort, unless the session sets its own limit.

    The setting is never unset, as removing it would fail a write already planned in another thread.
    """
    if spark.conf.get(_CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(_CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)


class Ledger:
    """Exposes a store's sales and returns tables to operators as one table of cleaned lines.

    ``scope`` lists partition columns that precede the month, such as the shop.
    """

    def __init__(self, store: Store, scope: Sequence[str] = ()) -> None:
        self.store = store
        self.scope = list(scope)

    def read(self) -> DataFrame:
        self.store.require(*TABLE_BY_KIND.values())
        sales, returns = (
            self.store.read(table).withColumn("kind", lit(kind))
            for kind, table in TABLE_BY_KIND.items()
        )
        return sales.unionByName(returns)

    def write(self, lines: DataFrame, keep_order: bool = False) -> None:
        """Overwrite the sales and returns tables, splitting the lines by kind.

        ``keep_order`` writes the lines in their current order, without a shuffle. Use it for lines
        that are still in source order, where an invoice's lines are usually adjacent.
        """
        if keep_order:
            _enable_concurrent_writers(lines.sparkSession)
        self._store_kinds(self.store.write, lines, keep_order)
        self.store.mark(_SALES_TABLE, f"{_VERSION_MARKER_PREFIX}{uuid.uuid4().hex}")
        max_row_seq = self.read().agg(coalesce(F.max("row_seq"), lit(-1))).first()[0]
        self.mark_reflected(_SALES_TABLE, max_row_seq)

    def append(self, lines: DataFrame, delivery_id: str, position: int) -> None:
        """Append a delivery's lines, which must follow :meth:`position`, and advance to ``position``.

        A single marker records the delivery and the position, so both are committed atomically.
        """
        if not lines.isEmpty():
            self._store_kinds(self.store.append, lines)
        self.store.mark(
            _SALES_TABLE, f"{_DELIVERY_MARKER_PREFIX}{position}_{delivery_id}"
        )

    def deliveries(self) -> dict[str, int]:
        """Map the id of each delivery appended since the last full write to its end position."""
        markers = (
            marker.split("_", 1)
            for marker in self.store.marks(_SALES_TABLE, _DELIVERY_MARKER_PREFIX)
        )
        return {delivery_id: int(position) for position, delivery_id in markers}

    def position(self) -> int:
        """Return the high-water mark: the highest ``row_seq`` of the last committed write."""
        position = self.reflected_by(_SALES_TABLE)
        if position is None:
            raise MissingInputError(
                f"{self.store.root.path} has no complete sales and returns."
            )
        return max([position, *self.deliveries().values()])

    def settled(self) -> DataFrame:
        """Return only committed lines, from which downstream tables are derived."""
        return self.read().filter(col("row_seq") <= self.position())

    def mark_reflected(self, table: str, position: int) -> None:
        self.store.mark(table, f"{self._marker_prefix()}{position}")

    def reflected_by(self, table: str) -> int | None:
        """Return a table's high-water mark, or None if it was built from an older ledger version."""
        written = max(
            map(int, self.store.marks(table, self._marker_prefix())), default=None
        )
        amended = None if written is None else self.store.amended_through(table)
        return written if amended is None else amended

    def _marker_prefix(self) -> str:
        return f"_THROUGH_{''.join(self.store.marks(_SALES_TABLE, _VERSION_MARKER_PREFIX))}_"

    def _store_kinds(
        self, write_fn: Callable[..., None], lines: DataFrame, keep_order: bool = False
    ) -> None:
        """Write each kind to its table, range-partitioned by time unless ``keep_order`` is set.

        This gives evenly sized files and colocates an order's lines, so partial aggregation reduces
        downstream shuffles. ``row_seq`` spreads a skewed month or timestamp across many files.
        Derived columns are dropped before the shuffle and recomputed afterwards.
        """
        partition_by = [*self.scope, MONTH_PARTITION]
        sort_columns = ["invoice_date", "row_seq"]

        def write_kind(kind: str) -> None:
            df = lines.filter(col("kind") == kind).select(
                "row_seq", *LINE_COLUMNS, *self.scope
            )
            if not keep_order:
                df = df.repartitionByRange(*self.scope, *sort_columns)
            df = derive_line_columns(df).select(
                *STORED_COLUMNS, *self.scope, invoice_month()
            )
            if not keep_order:
                df = df.sortWithinPartitions(*partition_by, *sort_columns)
            write_fn(TABLE_BY_KIND[kind], df, partition_by)

        run_concurrently(
            self.store.spark, *(partial(write_kind, kind) for kind in TABLE_BY_KIND)
        )
