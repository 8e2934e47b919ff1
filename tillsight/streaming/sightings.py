"""Streaming deduplication: find the first occurrence of a line, or of a day's order or customer.

After deduplication, exact distinct counts become plain sums that can be updated incrementally
with each batch. No watermark is used, because late lines must never be dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    sha2,
    when,
    xxhash64,
)

from tillsight.operators.cleaning import (
    CleaningPolicy,
    derive_line_columns,
    filter_sales_not_null,
)
from tillsight.operators.joins import sifted, bloom_prefilter
from tillsight.runtime import run_concurrently, materialize
from tillsight.schema import LINE_COLUMNS
from tillsight.sources.store import Store

LINE = "line"
# Number of seen-row tables compacted into one, so that a long-running stream opens few files.
TABLES_PER_MERGE = 16
# Bloom filtering costs a pass over the batch, and pays off if seen rows outnumber it by this factor.
THINNING_RATIO = 4

_FINGERPRINT = "_fingerprint"
_LONG_NAME = "long_name"
# Names at least as long as a digest are hashed, so a raw name can never collide with a digest.
_DIGEST_LENGTH = 64


def get_dedup_keys(policy: CleaningPolicy) -> tuple[str, ...]:
    """Return the columns that must match for two lines to be duplicates."""
    return LINE_COLUMNS if policy.drop_repeats else ("row_seq", *LINE_COLUMNS)


def is_facet(facet: str) -> Column:
    return col("facet") == facet


def deduplicate_lines(stream_df: DataFrame, policy: CleaningPolicy) -> DataFrame:
    """Deduplicate a stream of lines. Long product names are hashed in state but output in full."""
    product_name = col("product_name")
    dedup_keys = list(get_dedup_keys(policy))
    return (
        stream_df.select(
            *dedup_keys,
            when(F.length(product_name) >= _DIGEST_LENGTH, product_name).alias(
                _LONG_NAME
            ),
        )
        .withColumn("product_name", coalesce(sha2(_LONG_NAME, 256), product_name))
        .dropDuplicates(dedup_keys)
        .withColumn("product_name", coalesce(_LONG_NAME, product_name))
        .drop(_LONG_NAME)
    )


def find_first_occurrences(
    store: Store,
    batch_df: DataFrame,
    batch_id: int,
    policy: CleaningPolicy,
    facets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return previously unseen sales and returns, plus each facet's new values among sales.

    A facet is a named list of columns, the first of which tends to increase over time. Facet rows
    are non-null in those columns and null in the other data columns. Lines include kind and revenue
    but not the product name, which can be very long and so is stored only as a hash.
    """
    facet_columns = [name for columns in facets.values() for name in columns]
    hashed_df = batch_df.withColumn("product_name", xxhash64("product_name")).select(
        *dict.fromkeys(["invoice_date", *get_dedup_keys(policy), *facet_columns])
    )
    lines = record_unseen_rows(store, LINE, hashed_df, batch_id, sift=True).drop(
        "product_name"
    )
    lines = derive_line_columns(lines.withColumn("kind", policy.kind))
    # Duplicate lines add no new facet values, so facets can skip the cost of line deduplication.
    stored_batch_df = store.read(
        _get_seen_table_name(LINE, range(batch_id, batch_id + 1))
    )

    def record_new_values(facet: str) -> DataFrame:
        sales = filter_sales_not_null(
            stored_batch_df.withColumn("kind", policy.kind), *facets[facet]
        )
        facet_df = sales.select(*facets[facet])
        return record_unseen_rows(store, facet, facet_df, batch_id).withColumn(
            "facet", lit(facet)
        )

    first_occurrences = lines.withColumn("facet", lit(LINE))
    for facet_df in run_concurrently(
        batch_df.sparkSession, *(partial(record_new_values, name) for name in facets)
    ):
        first_occurrences = first_occurrences.unionByName(
            facet_df, allowMissingColumns=True
        )
    return first_occurrences


def record_unseen_rows(
    store: Store, facet: str, rows: DataFrame, batch_id: int, sift: bool = False
) -> DataFrame:
    """Record and return the distinct ``rows`` not seen in earlier batches, using null-safe equality.

    Rows are compared in bulk, because state store lookups slow down once state exceeds the caches.
    A replayed batch is not compared with its own stored rows, so it returns the same result.
    ``sift`` avoids most of the shuffle when duplicates are rare: ``rows`` is computed once and
    stored with a fingerprint, duplicates included. The fingerprint alone identifies candidate
    duplicates, and only those are compared in full. Stored duplicates are dropped on compaction.
    """

    def add_fingerprint(df: DataFrame) -> DataFrame:
        if sift and _FINGERPRINT not in df.columns:
            return df.withColumn(_FINGERPRINT, xxhash64(*rows.columns))
        return df

    def read_seen_rows(batch_ranges: Iterable[range]) -> DataFrame:
        dfs = (
            add_fingerprint(store.read(_get_seen_table_name(facet, batch_ids)))
            for batch_ids in batch_ranges
        )
        return reduce(DataFrame.unionByName, dfs)

    def filter_unseen(df: DataFrame) -> DataFrame:
        return df.filter(~col("_known")).select(rows.columns)

    def get_distinct_unseen(df: DataFrame) -> DataFrame:
        return filter_unseen(
            df.groupBy(*rows.columns).agg(bool_or("_known").alias("_known"))
        )

    def union_with_seen(batch_df: DataFrame) -> DataFrame:
        flagged_df = batch_df.withColumn("_known", lit(False))
        if not batch_id:
            return flagged_df
        seen_df = _prune_seen_rows(
            read_seen_rows(_get_prior_batch_ranges(batch_id)),
            batch_df.select(rows.columns),
        )
        return flagged_df.unionByName(seen_df.withColumn("_known", lit(True)))

    end = batch_id + 1
    batch_table = _get_seen_table_name(facet, range(batch_id, end))
    if sift:
        store.write(batch_table, add_fingerprint(rows))
        flagged_df = union_with_seen(store.read(batch_table))
        unique_df, candidates_df = sifted(
            flagged_df, [_FINGERPRINT], involving=~col("_known")
        )
        unseen_df = filter_unseen(unique_df).unionByName(
            materialize(get_distinct_unseen(candidates_df))
        )
    else:
        store.write(batch_table, get_distinct_unseen(union_with_seen(rows)))
        unseen_df = store.read(batch_table)

    step = 1
    while end % (length := step * TABLES_PER_MERGE) == 0:
        batch_ids = range(end - length, end)
        combined_df = read_seen_rows(
            range(start, start + step) for start in batch_ids[::step]
        )
        compacted_df = combined_df.distinct() if sift else combined_df
        store.write(
            _get_seen_table_name(facet, batch_ids),
            compacted_df.orderBy(rows.columns[0]),
        )
        step = length
    return unseen_df


def _get_seen_table_name(facet: str, batch_ids: range) -> str:
    return f"sightings/{facet}/{batch_ids[0]}-{batch_ids[-1]}"


def _get_prior_batch_ranges(end: int) -> list[range]:
    """Split the batch ids before ``end`` into the largest ranges that each have a table."""
    batch_ranges, length = [], 1
    while end:
        while end % (length * TABLES_PER_MERGE) == 0:
            length *= TABLES_PER_MERGE
        batch_ranges.append(range(end - length, end))
        end -= length
    return batch_ranges


def _prune_seen_rows(seen_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the seen rows that may match ``rows``, using the first column for file skipping."""
    first_field = rows.schema[0]
    column = col(first_field.name)
    # Collect the bounds as bytes, since Python cannot represent every Spark date and string.
    bound_exprs = (
        agg_fn(column).cast("string").cast("binary") for agg_fn in (F.min, F.max)
    )
    *bounds, has_null, row_count = rows.agg(
        *bound_exprs, bool_or(column.isNull()), count("*")
    ).first()
    in_range = column.between(
        *(lit(bound).cast("string").cast(first_field.dataType) for bound in bounds)
    )
    candidates_df = seen_df.filter(in_range | column.isNull() if has_null else in_range)
    if candidates_df.count() > THINNING_RATIO * row_count:
        return bloom_prefilter(candidates_df, rows, rows.columns)
    return candidates_df
