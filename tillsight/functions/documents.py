"""Helpers for building nested report rows from small DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    first,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType


def as_struct(df: DataFrame) -> Column:
    """Convert a DataFrame with at most one row to a struct-valued scalar subquery."""
    return df.select(struct("*")).scalar()


def as_sorted_array(df: DataFrame, *order_by: str) -> Column:
    """Convert a small DataFrame, such as a top-N result, to a sorted array of structs."""
    return df.agg(
        collect_sorted_structs(*order_by, *df.drop(*order_by).columns)
    ).scalar()


def collect_sorted_structs(*columns: Column | str) -> Column:
    """Aggregate a small group into an array of structs, sorted by the given columns."""
    return sort_array(collect_list(struct(*columns)))


def combine_aggregates(group_keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Merge the columns of DataFrames with at most one row per group, globally if no keys are given."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in union_df.drop(*group_keys).columns
    ]
    return union_df.groupBy(*group_keys).agg(*agg_exprs)


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so executors need no Python."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, values, strict=True)) for values in records]
    )
    rows_expr = inline(from_json(lit(records_json), ArrayType(struct_type)))
    return spark.range(1, numPartitions=1).select(rows_expr)


def record(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def build_document(spark: SparkSession, **sections: object) -> DataFrame:
    """Build a single-row DataFrame with a ``generated_at`` timestamp and the given sections."""
    columns = [lit(value).alias(name) for name, value in sections.items()]
    return spark.range(1, numPartitions=1).select(
        current_timestamp().alias("generated_at"), *columns
    )
