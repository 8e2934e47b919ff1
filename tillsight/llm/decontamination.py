"""Detect benchmark contamination in training documents using a positional index.

A benchmark is a table of ``item_id`` and ``text``. Each n-gram of ``window`` words in an item is
run as a phrase query. Shorter items produce a single phrase, and items with no words produce none.
Rows sharing an ``item_id`` form one item. Items with a null ID count toward hits but are not listed.

Null text is treated as empty, and long texts are never truncated. Each row is evaluated on its own
text, even if the row or its ID is a duplicate, and null IDs are preserved. Extra columns are never
read, and the filter passes them through. An empty corpus produces no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from tillsight.llm.columns import let, text_or_empty, word_array
from tillsight.llm.positional_index import PositionalIndex
from tillsight.operators.joins import skew_aware_join
from tillsight.runtime import materialize_and_release, create_scratch_dir


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if it has matches covering at least ``min_percent`` of its words.

    At least one match is required. ``slop`` is the maximum number of inserted words per match.
    """

    window: int = 13
    min_percent: int = 5
    slop: int = 0


def index_corpus(docs_df: DataFrame, path: str) -> PositionalIndex:
    """Build a positional index of ``docs_df`` at ``path`` for reuse across benchmarks."""
    return PositionalIndex.build(docs_df.select(_row_key(), "text"), path)


def contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, sorted ``item_ids`` and a ``contaminated`` flag for each row.

    ``n_hit`` counts the words covered by any n-gram match. Text with no words is never flagged.
    If no ``index`` of ``docs_df`` from `index_corpus` is given, one is built in shared storage.
    """
    stats_df = materialize_and_release(
        _compute_contamination_stats(docs_df, benchmark_df, rule, index)
    )
    keyed_df = docs_df.select(col("doc_id").alias("given_id"), _row_key())
    empty_item_ids = array().cast(stats_df.schema["item_ids"].dataType)
    return keyed_df.join(stats_df, "doc_id", "left").select(
        col("given_id").alias("doc_id"),
        coalesce("n_words", lit(0)).alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", empty_item_ids).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Filter out the rows that `contamination` flags as contaminated."""
    stats_df = _compute_contamination_stats(docs_df, benchmark_df, rule, index)
    contaminated_df = materialize_and_release(
        stats_df.filter("contaminated").select("doc_id")
    )
    keyed_df = docs_df.select(
        _row_key(), spark_partition_id().alias("part"), struct("*").alias("row")
    )
    return skew_aware_join(
        keyed_df, contaminated_df, ["doc_id"], "left_anti", spread_by="part"
    ).select("row.*")


def benchmark_windows(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams as ``words``, with their hash as ``phrase_id``."""
    ngrams = let(
        word_array("text"),
        lambda words: transform(
            sequence(lit(1), greatest(size(words) - ngram_size + 1, lit(1))),
            lambda start: F.slice(words, start, ngram_size),
        ),
    )
    ngrams_df = benchmark_df.select("item_id", explode(ngrams).alias("words")).filter(
        "size(words) > 0"
    )
    return ngrams_df.distinct().withColumn(
        "phrase_id", xxhash64(array_join("words", " "))
    )


def _row_key() -> Column:
    """Return a row's index key, which distinguishes texts with a duplicate or null ``doc_id``."""
    return xxhash64("doc_id", text_or_empty()).alias("doc_id")


def _compute_contamination_stats(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule,
    index: PositionalIndex | None,
) -> DataFrame:
    """Return one row per document containing words. Match columns are null if it has no hits."""
    if index is None:
        scratch_dir = create_scratch_dir(docs_df.sparkSession, "index")
        index = index_corpus(docs_df, f"{scratch_dir}/postings")
    ngrams_df = materialize_and_release(benchmark_windows(benchmark_df, rule.window))
    phrases_df = materialize_and_release(
        ngrams_df.select("phrase_id", "words").distinct()
    )
    matches_df = materialize_and_release(index.search(phrases_df, rule.slop))
    doc_lengths_df = materialize_and_release(index.lengths())

    match_end = expr("start + length + distance - 1")
    hit_positions_df = matches_df.select(
        "doc_id", explode(sequence("start", match_end))
    )
    hit_counts_df = (
        hit_positions_df.distinct().groupBy("doc_id").agg(count("*").alias("n_hit"))
    )

    phrase_items_df = ngrams_df.select("phrase_id", "item_id")
    matched_items_df = skew_aware_join(
        matches_df.select("doc_id", "phrase_id").distinct(),
        phrase_items_df,
        ["phrase_id"],
        spread_by="doc_id",
    )
    item_ids_df = matched_items_df.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    stats_df = doc_lengths_df.join(
        hit_counts_df.join(item_ids_df, "doc_id"), "doc_id", "left"
    )
    return stats_df.withColumn(
        "contaminated", 100 * col("n_hit") >= rule.min_percent * col("n_words")
    )
