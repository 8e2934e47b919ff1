"""Exact ranks and running aggregates without moving a whole table or group into a single task.

A standard window processes each group in one task. These operators instead range-partition rows
into roughly equal partitions, so a large group spans many of them. Each partition is aggregated
locally and then merged with partial aggregates from the others. The partitioning is checkpointed
because Spark samples the range boundaries and would pick different ones on recomputation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tillsight.functions.amounts import MONEY, as_column, coalesce_zero
from tillsight.runtime import materialize

_PARTITION_ID = "_slice"
_ROW_INDEX = "_place"

# Number of low bits ``monotonically_increasing_id`` uses for the row index within a partition.
ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND((1 << ROW_INDEX_BITS) - 1)


def take_top_rows(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, with a 1-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(position.alias("position"), "*")


def _range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    index_columns = {
        _PARTITION_ID: spark_partition_id(),
        _ROW_INDEX: row_index_in_partition(),
    }
    return materialize(df.orderBy(*order_by).withColumns(index_columns))


def with_global_rank(
    df: DataFrame, name: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a 1-based global rank and also return the row count. ``order_by`` must have no ties."""
    partitioned = _range_partition(df, *order_by)
    sizes = dict(partitioned.groupBy(_PARTITION_ID).count().collect())
    partition_ids = range(max(sizes, default=0) + 1)
    offsets = list(
        accumulate((sizes.get(index, 0) for index in partition_ids), initial=0)
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(_PARTITION_ID)]
    return (
        partitioned.withColumn(name, offset + col(_ROW_INDEX) + 1).drop(
            _PARTITION_ID, _ROW_INDEX
        ),
        offsets[-1],
    )


class FrameExtent(Enum):
    """The window frame an aggregate covers within a group, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results over two row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reach: FrameExtent


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce_zero(left) + coalesce_zero(right)


def running_sum(
    value: Column | str, extent: FrameExtent = FrameExtent.THROUGH
) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.sum, _null_safe_add, extent)


def running_money_sum(
    value: Column | str, extent: FrameExtent = FrameExtent.THROUGH
) -> MergeableAggregate:
    """Build a running sum that preserves decimal scale; adding uncast sums rounds the last digit."""

    def add(left: Column, right: Column) -> Column:
        return _null_safe_add(left.cast(MONEY), right.cast(MONEY)).cast(MONEY)

    return MergeableAggregate(as_column(value), F.sum, add, extent)


def running_max(
    value: Column | str, extent: FrameExtent = FrameExtent.THROUGH
) -> MergeableAggregate:
    return MergeableAggregate(as_column(value), F.max, greatest, extent)


def running_count(extent: FrameExtent = FrameExtent.THROUGH) -> MergeableAggregate:
    return running_sum(lit(1), extent)


def scan(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    *passes: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add a column per named aggregate, grouped on ``by`` and sorted on ``order_by`` (no ties).

    Later passes can reference columns added by earlier ones.
    """
    partitioned = _range_partition(df, *by, *order_by)
    # A group can span partitions only if it is first in one of them: at most one per partition.
    first_groups = partitioned.filter(col(_ROW_INDEX) == 0).select(
        struct(*by).alias("_group")
    )
    boundary_rows = partitioned
    if by:
        boundary_rows = partitioned.join(
            broadcast(first_groups), struct(*by) == col("_group"), "left_semi"
        )
    for pass_index, aggregates in enumerate(passes):
        carries = _compute_partition_carries(boundary_rows, by, aggregates)
        if pass_index == 0:
            # A window would hash the partition IDs and could send several partitions to one task.
            num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
            partitioned, boundary_rows = (
                rows.repartitionById(num_partitions, _PARTITION_ID)
                for rows in (partitioned, boundary_rows)
            )
        partitioned, boundary_rows = (
            _aggregate_partitions(rows, carries, by, aggregates)
            for rows in (partitioned, boundary_rows)
        )
    return partitioned.drop(_PARTITION_ID, _ROW_INDEX)


def _build_window_specs(*partition_by: str) -> dict[FrameExtent, WindowSpec]:
    """Build a window spec over ``_ROW_INDEX`` for each frame extent.

    ``AFTER`` sorts in descending order because expanding frames are evaluated in linear time.
    """
    window = Window.partitionBy(*partition_by)
    ascending = window.orderBy(_ROW_INDEX)
    descending = window.orderBy(desc(_ROW_INDEX))
    return {
        FrameExtent.BEFORE: ascending.rowsBetween(Window.unboundedPreceding, -1),
        FrameExtent.THROUGH: ascending.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
        FrameExtent.AFTER: descending.rowsBetween(Window.unboundedPreceding, -1),
        FrameExtent.WHOLE: ascending.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }


def _compute_partition_carries(
    boundary_rows: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Compute the aggregates carried into each partition from a group's other partitions.

    Only the first and last group of a partition are involved, so the result has at most two rows
    per partition regardless of the number of groups or input rows.
    """
    partials = boundary_rows.groupBy(*by, col(_PARTITION_ID).alias(_ROW_INDEX)).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    windows = _build_window_specs(*by)
    windows[FrameExtent.THROUGH] = windows[FrameExtent.BEFORE]
    carry_columns = [
        agg.aggregate(col(name)).over(windows[agg.reach]).alias(name)
        for name, agg in aggregates.items()
    ]
    return partials.select(
        struct(*by, col(_ROW_INDEX).alias(_PARTITION_ID), *carry_columns).alias(
            "_carry"
        )
    )


def _aggregate_partitions(
    partitioned: DataFrame,
    carries: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    windows = _build_window_specs(_PARTITION_ID, *by)
    carry = col("_carry")
    local_columns, merged_columns = {}, {}
    for name, agg in aggregates.items():
        merge = coalesce if agg.reach is FrameExtent.WHOLE else agg.merge
        local_columns[name] = agg.aggregate(agg.value).over(windows[agg.reach])
        merged_columns[name] = merge(carry[name], col(name))

    join_conditions = [col(key).eqNullSafe(carry[key]) for key in (*by, _PARTITION_ID)]
    return (
        partitioned.withColumns(local_columns)
        .join(broadcast(carries), join_conditions, "left")
        .withColumns(merged_columns)
        .drop("_carry")
    )
