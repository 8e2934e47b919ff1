"""Quality filter based on the likelihood ratio between trusted documents and the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets, over which the trusted documents and
the full corpus each define a multinomial distribution (Xie et al., 2023). A text's score is the
mean log-likelihood ratio of its n-grams. The threshold is set from leave-one-out scores to retain
at least a given fraction of the trusted documents. All counts are exact integers over all rows, so
results are deterministic and independent of partitioning.

Null text is treated as empty, and long text is not truncated. Each input row, including duplicates,
produces one output row, and null ids are preserved. Other columns are ignored, and an empty corpus
returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tillsight.llm import ragged, repetition
from tillsight.llm.columns import text_or_empty
from tillsight.llm.tasks import (
    select_document_fields,
    prepare_session,
    slice_batch,
    make_text_udf,
)
from tillsight.llm.words import TokenizedBatch

THRESHOLD_STEPS_PER_NAT = 1000


def _hash_ngrams_to_buckets(
    words: TokenizedBatch, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    text_indices = ragged.parent_indices(words.counts)
    bigram_hashes, bigram_starts = words.windows(2)
    buckets = np.concatenate([words.hashes, bigram_hashes]) >> (64 - bits)
    return buckets.astype(np.int64), np.concatenate(
        [text_indices, text_indices[bigram_starts]]
    )


def _mean_per_text(
    values: np.ndarray, text_indices: np.ndarray, words: TokenizedBatch
) -> np.ndarray:
    return np.bincount(text_indices, values, words.n_texts) / np.maximum(
        2 * words.counts - 1, 1
    )


def bucket_counts(docs: DataFrame, bits: int) -> np.ndarray:
    """Count the n-grams of ``docs`` in each of ``2 ** bits`` hash buckets."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bits, np.int64)
        for batch in batches:
            for batch_slice in slice_batch(batch["text"]):
                words = TokenizedBatch.of(batch["text"][batch_slice], fold_case=False)
                np.add.at(counts, _hash_ngrams_to_buckets(words, bits)[0], 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    prepare_session(docs.sparkSession)
    partial_counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition_ngrams, "bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(2**bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


@dataclass(frozen=True)
class LikelihoodRatioRule:
    """Quality rule defined by trusted and raw bucket counts and a minimum passing score."""

    bits: int
    trusted: np.ndarray
    raw: np.ndarray
    threshold: float = -math.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted_docs: DataFrame,
        keep_share: float = 0.99,
        bits: int = 18,
    ) -> LikelihoodRatioRule:
        """Count n-grams in the raw corpus ``docs`` and in ``trusted_docs``, and fit the threshold.

        The threshold is one interquartile range below the score reached by ``keep_share`` of the
        trusted documents, because scores vary more for good documents outside the trusted set. If
        either corpus has no words, no comparison is possible: every score is 0 and passes.
        """
        if not 0 < keep_share <= 1:
            raise ValueError(
                f"keep_share must be above 0 and at most 1, not {keep_share}."
            )
        rule = cls(bits, bucket_counts(trusted_docs, bits), bucket_counts(docs, bits))
        if not (rule.trusted.any() and rule.raw.any()):
            return rule

        leave_one_out = make_text_udf(
            rule._left_out_scores, "score double, n_words long"
        )("text")
        scores_df = trusted_docs.select(leave_one_out.alias("result")).select(
            "result.*"
        )
        score_bin = when(
            col("n_words") > 0, floor(col("score") * THRESHOLD_STEPS_PER_NAT)
        )
        histogram = scores_df.groupBy(score_bin.alias("step")).count().collect()
        bins, counts = np.array(
            sorted(row for row in histogram if row.step is not None)
        ).T
        tail_counts = np.cumsum(counts[::-1])[::-1]
        cutoff, lower_quartile, upper_quartile = (
            int(bins[tail_counts >= fraction * tail_counts[0]][-1])
            for fraction in (keep_share, 0.75, 0.25)
        )
        iqr = upper_quartile - lower_quartile
        return replace(rule, threshold=(cutoff - iqr) / THRESHOLD_STEPS_PER_NAT)

    def apply(
        self, docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30
    ) -> DataFrame:
        """Return the `repetition.TEXT_COUNTS_SCHEMA` columns, ``score`` and ``kept`` per document.

        ``base_failed`` flags texts that are too short or too repetitive for a reliable mean score;
        they are always rejected. A text with no words scores 0. The threshold is inclusive.
        """
        metrics_udf = make_text_udf(
            self._measure, f"{repetition.TEXT_COUNTS_SCHEMA}, score double"
        )
        base_failed = (col("n_words") < min_words) | (
            100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
        )
        metrics_df = select_document_fields(docs, metrics_udf("text"))
        return metrics_df.select(
            *metrics_df.columns[:-1],
            base_failed.alias("base_failed"),
            (~base_failed & (col("score") >= self.threshold)).alias("kept"),
            "score",
        )

    def _log_ratios(
        self,
        buckets: np.ndarray,
        trusted_counts: np.ndarray,
        trusted_total: np.ndarray | int,
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each given bucket, or 0 if either corpus has no words.

        Raw counts are scaled to the trusted total before add-one smoothing, so both distributions
        are smoothed equally and rare n-grams contribute little.
        """
        if not self.raw.any():
            return np.zeros(len(buckets))
        expected_counts = self.raw[buckets] * (trusted_total / self.raw.sum())
        return np.log((trusted_counts + 1) / (expected_counts + 1))

    def _measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedBatch.of(texts, fold_case=False)
        buckets, text_indices = _hash_ngrams_to_buckets(words, self.bits)
        log_ratios = self._log_ratios(
            buckets, self.trusted[buckets], self.trusted.sum()
        )
        return repetition.text_counts(words) | {
            "score": _mean_per_text(log_ratios, text_indices, words)
        }

    def _left_out_scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedBatch.of(texts, fold_case=False)
        buckets, text_indices = _hash_ngrams_to_buckets(words, self.bits)
        _, inverse, per_text_counts = np.unique(
            text_indices << self.bits | buckets, return_inverse=True, return_counts=True
        )
        remaining_total = self.trusted.sum() - np.bincount(text_indices)[text_indices]
        log_ratios = self._log_ratios(
            buckets, self.trusted[buckets] - per_text_counts[inverse], remaining_total
        )
        return {
            "score": _mean_per_text(log_ratios, text_indices, words),
            "n_words": words.counts,
        }
