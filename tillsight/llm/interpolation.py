"""Scoring texts with an n-gram language model smoothed by deleted interpolation.

A token's probability is a mixture of a uniform floor and the maximum-likelihood estimates of every
order (Jelinek and Mercer, 1980). The mixture depends on a bucket: the longest context that training
has seen, and the octave of its frequency. Each bucket's weights are learned by
expectation-maximisation on held-out counts, for which every training document in turn is deleted
from the counts and predicted from the rest.

The model is as large as the corpus, so it is never gathered. The corpus is packed into blocks of a
few megabytes. Each block sends its distinct n-grams, with its own counts, to shards that split the
n-grams by hash, and each shard answers with the totals. However common an n-gram or a context is,
it costs its shard one entry per block. No n-gram is pruned.

A null text counts as empty, and a long one is read whole. Every row gives one row, repeated or not,
and a null id stays null. Other columns are ignored, and an empty corpus gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tillsight.llm import ragged
from tillsight.llm.columns import text_or_empty
from tillsight.llm.tasks import prepare_session, slice_batch
from tillsight.llm.words import TokenizedBatch, combine
from tillsight.runtime import materialize, materialize_and_release

MAX_ORDER = 5
BLOCK_BYTES = 4 * 2**20
SHARD_TOKENS = 2**19

_START, _END = np.uint64(1), np.uint64(2)
_OCTAVES = 64
# Held-out events are grouped by probability, quantised to steps of 0.5 on a log2 scale.
_LEVELS_PER_OCTAVE = 2
_LEVEL_BITS = 7
_ZERO_PROBABILITY_LEVEL = 2**_LEVEL_BITS - 1

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>, vocabulary binary, "
    "tokens binary, n_tokens long, train_tokens long, train_texts long"
)
_REQUESTS_SCHEMA = "shard long, block long, ngrams binary, counts binary"
_RESPONSES_SCHEMA = "block long, shard long, totals binary, n_distinct long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class _TrainingStats:
    """The order of the model and the size of its training data."""

    order: int
    tokens: int
    texts: int
    vocabulary: int

    @property
    def floor(self) -> float:
        return 1 / (self.vocabulary + 1)


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on rows where ``held_out`` is false or null, then score all rows.

    Text is split on whitespace, ASCII letters are lowercased and an end token is appended, so an
    empty text has one token. Duplicate rows are all counted. With no training rows, every token is
    treated as the unknown word and all scores are 0.

    ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram model
    with add-one smoothing. ``n_known`` is how many of its ``n_tokens`` were seen in training,
    ``train_tokens`` is the total training token count, and ``perplexity`` is per token.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}.")
    spark = docs.sparkSession
    prepare_session(spark)

    texts = docs.select(
        col("doc_id").cast("long"),
        (~coalesce(held_out, lit(False))).alias("training"),
        text_or_empty().alias("text"),
    )
    packed = texts.mapInArrow(partial(_pack_blocks, block_bytes), _BLOCKS_SCHEMA)
    blocks = materialize(packed.withColumn("block", monotonically_increasing_id()))
    totals = blocks.groupBy().sum("n_tokens", "train_tokens", "train_texts").first()
    n_tokens, train_tokens, train_texts = (total or 0 for total in totals)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(4 * n_partitions, n_tokens // SHARD_TOKENS)
    ngram_counts = [
        _count_corpus_ngrams(blocks, size, shards) for size in range(1, order + 1)
    ]
    vocabulary_size = ngram_counts[0].groupBy().sum("n_distinct").first()[0] or 0
    training = _TrainingStats(order, train_tokens, train_texts, vocabulary_size)
    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, ngram_counts).groupBy("block")
    )

    def apply_per_block(
        func: Callable[[_Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return cogrouped.applyInArrow(
            lambda block, counts: func(_Block(block), counts), schema
        )

    events = apply_per_block(
        partial(_count_held_out_events, training), "event long, count long"
    )
    weights = _learn_weights(events, training)
    scores = apply_per_block(partial(_score_block, training, weights), _SCORES_SCHEMA)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts as a vocabulary (most frequent first) and token ranks."""
    for batch in batches:
        for block_slice in slice_batch(batch["text"], block_bytes):
            rows = batch[block_slice]
            words = TokenizedBatch.of(rows["text"])
            encoded = pc.dictionary_encode(
                np.insert(words.hashes, words.offsets[1:], _END)
            )
            codes = encoded.indices.to_numpy()
            by_frequency = np.argsort(-np.bincount(codes))
            lengths = words.counts + 1
            is_training = rows["training"].to_numpy(zero_copy_only=False)
            block_offsets = np.array([0, len(lengths)])
            ranks = np.argsort(by_frequency)[codes]
            yield pa.record_batch(
                {
                    "doc_ids": ragged.to_lists(rows["doc_id"], block_offsets),
                    "training": ragged.to_lists(is_training, block_offsets),
                    "lengths": ragged.to_lists(lengths, block_offsets),
                    "vocabulary": [
                        encoded.dictionary.to_numpy()[by_frequency].tobytes()
                    ],
                    "tokens": ragged.to_varints(ranks, np.array([0, len(ranks)])),
                    "n_tokens": [len(ranks)],
                    "train_tokens": [lengths[is_training].sum()],
                    "train_texts": [is_training.sum()],
                }
            )


class _Block:
    """A deserialised block of tokenised documents."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.offsets = ragged.lengths_to_offsets(self.lengths)
        self.in_training = np.repeat(self.training, self.lengths)
        self._vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        self._ranks = ragged.from_varints(row["tokens"])

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if size == 1:
            distinct, ngram_indices = np.unique(self._vocabulary, return_inverse=True)
            return distinct, ngram_indices[self._ranks]
        keys = tokens = self._vocabulary[self._ranks]
        for _ in range(size - 1):
            keys = combine(self.previous(keys, _START), tokens)
        return np.unique(keys, return_inverse=True)

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        sorted_keys = np.sort(ngram_indices << 32 | np.arange(len(ngram_indices)))
        positions = sorted_keys & (2**32 - 1)
        starts = ragged.run_starts(
            sorted_keys - positions + ragged.parent_indices(self.lengths)[positions]
        )
        run_lengths = np.diff(starts, append=len(ngram_indices))
        counts = np.empty(len(ngram_indices), np.int64)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts


def _count_corpus_ngrams(blocks: DataFrame, size: int, shards: int) -> DataFrame:
    """Compute global training counts for each block's n-grams, one size at a time to limit disk usage."""
    requests = blocks.mapInArrow(
        partial(_request_counts, size, shards), _REQUESTS_SCHEMA
    )
    responses = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_counts, _RESPONSES_SCHEMA
    )
    return materialize_and_release(responses.withColumn("size", lit(size)))


def _request_counts(
    size: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            block = _Block(batch.slice(index, 1))
            distinct, ngram_indices = block.ngrams(size)
            counts = np.bincount(
                ngram_indices[block.in_training], minlength=len(distinct)
            )
            shard_ids = ((distinct >> 32) * shards >> 32).astype(np.int64)
            offsets = np.append(ragged.run_starts(shard_ids), len(shard_ids))
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block_id),
                    "ngrams": ragged.to_binary(distinct, offsets),
                    "counts": ragged.to_varints(counts, offsets),
                }
            )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts. The first output row also holds its number of distinct training n-grams."""
    data, offsets = ragged.from_binary(requests["ngrams"])
    ngram_indices = pc.dictionary_encode(data.view(np.uint64)).indices.to_numpy()
    totals = np.bincount(ngram_indices, ragged.from_varints(requests["counts"])).astype(
        np.int64
    )
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "totals": ragged.to_varints(totals[ngram_indices], offsets // 8),
            "n_distinct": n_distinct,
        }
    )


def _unpack_ngram_counts(answers: pa.Table, size: int) -> np.ndarray:
    """Decode the counts of a block's distinct n-grams.

    Shards cover contiguous hash ranges, so sorting by shard restores ascending hash order.
    """
    return ragged.from_varints(
        answers.filter(pc.equal(answers["size"], size)).sort_by("shard")["totals"]
    )


def _estimate_probabilities(
    block: _Block, counts: list[np.ndarray], token_totals: np.ndarray, n_texts: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood probability for every order.

    The context count is the count of the n-gram ending at the previous token, or ``n_texts`` at
    the start of a document.
    """
    context_counts = [
        token_totals,
        *(block.previous(count, n_texts) for count in counts[:-1]),
    ]
    buckets = np.zeros(len(token_totals), np.int64)
    for size, context_count in enumerate(context_counts, 1):
        buckets = np.where(
            context_count > 0, size * _OCTAVES + np.frexp(context_count)[1], buckets
        )
    return buckets, [
        count / np.maximum(total, 1) for count, total in zip(counts, context_counts)
    ]


def _count_held_out_events(
    training: _TrainingStats, block: _Block, answers: pa.Table
) -> pa.Table:
    """Count training tokens by bucket and quantised leave-one-document-out probabilities."""
    counts = []
    for size in range(1, training.order + 1):
        _, ngram_indices = block.ngrams(size)
        counts.append(
            _unpack_ngram_counts(answers, size)[ngram_indices]
            - block.own_counts(ngram_indices)
        )
    other_token_totals = training.tokens - np.repeat(block.lengths, block.lengths)
    buckets, estimates = _estimate_probabilities(
        block, counts, other_token_totals, training.texts - 1
    )

    events = buckets[block.in_training]
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            levels = np.rint(-_LEVELS_PER_OCTAVE * np.log2(estimate[block.in_training]))
        events = events << _LEVEL_BITS | np.minimum(
            levels, _ZERO_PROBABILITY_LEVEL
        ).astype(np.int64)
    return pa.table(list(np.unique(events, return_counts=True)), ["event", "count"])


def fit_mixture_weights(
    probabilities: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-7,
    max_steps: int = 1000,
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation.

    ``probabilities`` has one row per event, weighted by ``counts``, and one column per component.
    Each component gets a pseudocount of 1 so that no weight becomes 0.
    """
    n_components = probabilities.shape[1]
    weights = np.full(n_components, 1 / n_components)
    for _ in range(max_steps):
        expected_counts = (
            weights * ((counts / (probabilities @ weights)) @ probabilities) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < tolerance:
            break
    return weights


def _learn_weights(events: DataFrame, training: _TrainingStats) -> np.ndarray:
    """Fit per-bucket weights for the uniform floor and each order. Unseen contexts get zero weight."""

    def fit_bucket(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("event")
        bucket = rows["bucket"][0].as_py()
        shifts = _LEVEL_BITS * np.arange(training.order)[::-1][: bucket // _OCTAVES]
        levels = rows["event"].to_numpy()[:, None] >> shifts & _ZERO_PROBABILITY_LEVEL
        estimates = np.where(
            levels == _ZERO_PROBABILITY_LEVEL, 0, 2 ** (-levels / _LEVELS_PER_OCTAVE)
        )
        probabilities = np.insert(estimates, 0, training.floor, axis=1)
        fitted_weights = fit_mixture_weights(probabilities, rows["count"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [fitted_weights]})

    event_counts = events.groupBy("event").agg(F.sum("count").alias("count"))
    bucketed = event_counts.withColumn(
        "bucket", shiftright("event", _LEVEL_BITS * training.order)
    )
    bucket_weights = bucketed.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )

    component_mask = np.repeat(np.tri(training.order + 1), _OCTAVES, axis=0)
    weights = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, fitted_weights in materialize_and_release(bucket_weights).collect():
        weights[bucket, : len(fitted_weights)] = fitted_weights
    return weights.T.copy()


def _score_block(
    training: _TrainingStats, weights: np.ndarray, block: _Block, answers: pa.Table
) -> pa.Table:
    sizes = range(1, training.order + 1)
    counts = [
        _unpack_ngram_counts(answers, size)[block.ngrams(size)[1]] for size in sizes
    ]
    token_totals = np.full(len(counts[0]), training.tokens)
    buckets, estimates = _estimate_probabilities(
        block, counts, token_totals, training.texts
    )
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights, [training.floor, *estimates])
    )
    add_one_probs = (counts[0] + 1) / (training.tokens + training.vocabulary + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.training,
            "n_tokens": block.lengths,
            "n_known": ragged.segment_sums(counts[0] > 0, block.offsets),
            "train_tokens": np.full(len(block.lengths), training.tokens),
            "base_score": ragged.segment_sums(np.log10(add_one_probs), block.offsets),
            "score": ragged.segment_sums(np.log10(interpolated_probs), block.offsets),
        }
    )
