"""Document quality classifier using a factorisation machine over word, structure and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are modelled as dot
products of the latent vectors (Rendle, 2010). The interaction term is computed as
(square of the sum - sum of the squares) / 2, so scoring is linear in a document's feature count.

Training uses iterative parameter mixing (McDonald et al., 2010): in each round, fixed shards of the
examples run AdaGrad in separate tasks and the resulting parameters are averaged. Sharding and update
steps are determined by the examples, so the model is independent of cluster size.

Null text is treated as empty and long text is not truncated. Scoring returns one row per input row,
including duplicates and null ids. Other columns are ignored, and an empty corpus returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod, xxhash64

from tillsight.llm import ragged, repetition
from tillsight.llm.supervision import sample_labels, sigmoid, join_texts
from tillsight.llm.tasks import select_document_fields, make_text_udf
from tillsight.llm.words import TokenizedBatch, build_byte_mask_table
from tillsight.runtime import materialize_and_release

# Feature layout: hashed words, hashed metadata, binned statistics, then a bias term.
WORD_BITS = 16
METADATA_BUCKETS = 2**10
N_STATISTICS = 13
N_BINS = 12
_STATISTICS_OFFSET = 2**WORD_BITS + METADATA_BUCKETS
N_FEATURES = _STATISTICS_OFFSET + N_STATISTICS * (N_BINS + 1) + 1

_CAPITAL = build_byte_mask_table(rb"[A-Z]")
_DIGIT = build_byte_mask_table(rb"[0-9]")
_PUNCTUATION = build_byte_mask_table(rb"[.,;:]")
_EXCLAMATION = build_byte_mask_table(rb"[!?]")


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Up to ``max_examples`` labelled documents are sampled by id hash."""

    max_examples: int = 20_000
    rank: int = 8
    shards: int = 8
    rounds: int = 4
    steps_per_round: int = 100
    batch_size: int = 32
    learning_rate: float = 0.05
    penalty: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in compressed sparse row (CSR) format. Every row must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = ragged.concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[entries],
            self.values[entries],
            ragged.lengths_to_offsets(lengths),
        )


def compute_margins(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the log-odds for each row.

    Column 0 of ``parameters`` holds the linear weights; the rest hold the latent vectors.
    """
    return _forward(parameters, rows)[0]


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums = np.add.reduceat(terms, rows.offsets[:-1])
    squares = np.add.reduceat(np.square(terms[:, 1:]), rows.offsets[:-1])
    return sums[:, 0] + (np.square(sums[:, 1:]) - squares).sum(axis=1) / 2, terms, sums


def loss_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in ``rows`` and the gradient of the mean log loss for each."""
    margins, terms, sums = _forward(parameters, rows)
    row_indices = ragged.parent_indices(np.diff(rows.offsets))
    gradients = sums[row_indices] - terms
    gradients[:, 0] = 1
    gradients *= ((sigmoid(margins) - labels)[row_indices] * rows.values / len(labels))[
        :, None
    ]
    active_features, inverse = np.unique(rows.features, return_inverse=True)
    return active_features, np.column_stack(
        [np.bincount(inverse, column) for column in gradients.T]
    )


def _compute_text_statistics(
    words: TokenizedBatch, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute `N_STATISTICS` structural statistics for each text, scaled to [0, 1]."""
    counts = repetition.text_counts(words)
    n_words = np.maximum(counts["n_words"], 1)
    n_characters = np.maximum(counts["word_chars"], 1)
    n_lines = ragged.segment_sums(
        np.frombuffer(words.data, np.uint8) == ord("\n"), words.text_offsets
    )
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    ratios = [
        *(
            words.count_bytes(byte_mask) / n_characters
            for byte_mask in (_CAPITAL, _DIGIT, _PUNCTUATION, _EXCLAMATION)
        ),
        counts["n_symbols"] / n_characters,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / n_words,
        ragged.segment_sums(repeats_previous, words.offsets) / n_words,
        ragged.segment_sums(words.ends - words.starts <= 3, words.offsets) / n_words,
        n_distinct / n_words,
        n_lines / n_words,
    ]
    log_lengths = [np.log2(n_words) / 16, np.log2(n_characters / n_words) / 4]
    return np.clip(np.column_stack([*np.sqrt(ratios), *log_lengths]), 0, 1)


def featurise(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build features: an L2-normalised bag of words, hashed metadata, and each statistic with its bin."""
    words = TokenizedBatch.of(texts, fold_case=False)
    buckets = (words.hashes >> (64 - WORD_BITS)).astype(np.int64)
    keys, counts = np.unique(
        ragged.parent_indices(words.counts) << WORD_BITS | buckets, return_counts=True
    )
    row_indices = keys >> WORD_BITS
    n_distinct = np.bincount(row_indices, minlength=words.n_texts)

    statistics = _compute_text_statistics(words, n_distinct)
    stat_indices = np.broadcast_to(
        _STATISTICS_OFFSET + (N_BINS + 1) * np.arange(N_STATISTICS), statistics.shape
    )
    indicators = np.column_stack(
        [
            stat_indices
            + 1
            + np.minimum(statistics * N_BINS, N_BINS - 1).astype(np.int64),
            2**WORD_BITS
            + metadata.flatten().to_numpy().reshape(len(texts), -1) % METADATA_BUCKETS,
            np.full(words.n_texts, N_FEATURES - 1),
        ]
    )
    dense_features = np.hstack([stat_indices, indicators])
    dense_values = np.hstack([statistics, np.full(indicators.shape, 0.5)])

    insert_positions = np.repeat(np.cumsum(n_distinct), dense_features.shape[1])
    features = np.insert(
        keys & (2**WORD_BITS - 1), insert_positions, dense_features.ravel()
    )
    values = np.insert(
        np.sqrt(counts / words.counts[row_indices]),
        insert_positions,
        dense_values.ravel(),
    )
    offsets = ragged.lengths_to_offsets(n_distinct + dense_features.shape[1])
    return SparseRows(features.astype(np.int32), values.astype(np.float32), offsets)


def _pack_features(texts: pa.Array, metadata: pa.ListArray) -> dict[str, pa.Array]:
    rows = featurise(texts, metadata)
    return {
        "features": ragged.to_binary(rows.features, rows.offsets),
        "values": ragged.to_binary(rows.values, rows.offsets),
    }


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    return array(*hashes).cast("array<long>")


def _train_shard(
    start: np.ndarray,
    training: TrainingSettings,
    round_number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    examples = pa.Table.from_batches(batches).sort_by("draw")
    features, offsets = ragged.from_binary(examples["features"])
    values, _ = ragged.from_binary(examples["values"])
    rows = SparseRows(features.view(np.int32), values.view(np.float32), offsets // 4)
    labels = examples["label"].to_numpy()
    shard = examples["shard"][0].as_py()

    parameters = start.copy()
    grad_sq_sum = np.full_like(parameters, 1e-4)
    rng = np.random.default_rng([training.seed, round_number, shard])
    for batch in rng.integers(
        len(labels), size=(training.steps_per_round, training.batch_size)
    ):
        active_features, gradient = loss_gradient(
            parameters, rows.take(batch), labels[batch]
        )
        gradient += training.penalty * parameters[active_features]
        grad_sq_sum[active_features] += np.square(gradient)
        parameters[active_features] -= (
            training.learning_rate * gradient / np.sqrt(grad_sq_sum[active_features])
        )
    yield pa.record_batch(
        {"shard": [shard], "size": [len(labels)], "fit": [parameters.tobytes()]}
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model: one parameter row per feature, plus the metadata columns used in training."""

    parameters: np.ndarray
    metadata: Sequence[Column] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        training: TrainingSettings = TrainingSettings(),
    ) -> FactorisationMachine:
        """Fit the model to ``labels``, a DataFrame of ``doc_id`` and ``label`` (0 or 1).

        Each ``metadata`` expression is a categorical feature, with null as its own category. Null
        labels are ignored and rows are deduplicated. With no training examples, every score is 0.5.
        """
        sample = sample_labels(docs, labels, training.max_examples)
        docs_with_metadata = docs.select(
            "doc_id", "text", _hash_metadata(metadata).alias("metadata")
        )
        pack_udf = make_text_udf(_pack_features, "features binary, values binary")
        packed = join_texts(docs_with_metadata, sample, "metadata").select(
            xxhash64("doc_id").alias("draw"),
            "label",
            pack_udf("text", "metadata").alias("row"),
        )
        deduplicated = packed.groupBy("draw", "label").agg(F.min("row").alias("row"))
        shard = pmod(F.hash("draw"), lit(training.shards)).alias("shard")
        sharded = deduplicated.select(shard, "draw", "label", "row.*")
        examples = materialize_and_release(
            sharded.repartitionById(training.shards, "shard")
        )

        rng = np.random.default_rng(training.seed)
        parameters = rng.normal(0, 0.01, (N_FEATURES, 1 + training.rank)).astype(
            np.float32
        )
        for round_number in range(training.rounds):
            train = partial(_train_shard, parameters, training, round_number)
            shard_results = sorted(
                examples.mapInArrow(
                    train, "shard long, size long, fit binary"
                ).collect()
            )
            if not shard_results:
                return cls(np.zeros_like(parameters), metadata)
            shard_parameters = [
                np.frombuffer(row.fit, np.float32) for row in shard_results
            ]
            mean = np.average(
                shard_parameters, axis=0, weights=[row.size for row in shard_results]
            )
            parameters = mean.astype(np.float32).reshape(parameters.shape)
        return cls(parameters, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score``, the probability of label 1. Empty texts are also scored."""
        parameters = self.parameters

        def predict(texts: pa.Array, metadata: pa.ListArray) -> dict[str, np.ndarray]:
            return {
                "score": sigmoid(
                    compute_margins(parameters, featurise(texts, metadata)).astype(
                        float
                    )
                )
            }

        score_udf = make_text_udf(predict, "score double")
        return select_document_fields(
            docs, score_udf("text", _hash_metadata(self.metadata))
        )
