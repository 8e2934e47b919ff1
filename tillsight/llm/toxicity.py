"""Detect toxic passages as the maximum-scoring segments of a text's token log-odds.

1. Words and their byte prefixes (stems) are scored by the log-odds of toxic versus clean documents
   under a Dirichlet prior (Monroe et al., 2008). Terms significantly associated with toxicity form
   the lexicon. All other words share one out-of-vocabulary token with slightly negative log-odds.
2. A single scan finds all maximal segments, regardless of the length of the surrounding text.
3. Segment scores are tested against the extreme value distribution of clean documents, which
   adjusts for text length. Their surprisals are summed into the evidence, which logistic
   calibration maps to a score.

The distribution and calibration are fitted on leave-one-out scores of the training documents.

Null text is treated as empty, and long text is not truncated. Every row is scored, including
duplicates, and null ids are preserved. Other columns are never read and pass through the filter
unchanged. An empty corpus returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit, log, when

from tillsight.llm import ragged
from tillsight.llm.segments import ExtremeValueDistribution, maximal_segments
from tillsight.llm.supervision import Calibration, sample_labels, join_texts
from tillsight.llm.tasks import select_document_fields, slice_batch, make_text_udf
from tillsight.llm.words import ALPHANUMERIC, GOLDEN_GAMMA, TokenizedBatch, hash_spans
from tillsight.runtime import materialize_and_release

STEM_BYTES = range(4, 8)
# Document pseudocount per term, split between the classes in proportion to their total term counts.
PRIOR_DOCUMENTS = 4.0
MIN_LOG_ODDS = 1.5
MIN_Z = 4.0

_FILTER_BITS = 20
_COUNT_BATCH_BYTES = 4 * 2**20
# Two synthetic (evidence, label) examples keep the calibration increasing when a class is missing.
_ANCHORS = np.array([[0.0, 0], [100.0, 1]])

_PASSAGE_FIELDS = "start: long, end: long, log_odds: double, p_value: double"
_RESULT_SCHEMA = (
    f"score double, evidence double, passages array<struct<{_PASSAGE_FIELDS}>>"
)


def _iter_term_hashes(words: TokenizedBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and their word indices, first for whole words, then for each stem size."""
    yield words.hashes, np.arange(len(words.hashes))
    data = words.data.lower()
    lengths = words.ends - words.starts
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= size)
        starts = words.starts[word_indices]
        yield hash_spans(data, starts, starts + size) + GOLDEN_GAMMA, word_indices


@dataclass(frozen=True)
class Lexicon:
    """Toxic term hashes in ascending order, their log-odds, and the out-of-vocabulary log-odds.

    ``log_odds`` has three rows: leaving out one clean document containing the term, leaving out one
    toxic document, and using all documents.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    other: float = -1.0

    def word_scores(
        self, words: TokenizedBatch, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the maximum log-odds among each word's terms, or 0 if none is in the lexicon.

        Pass the texts' training ``labels`` to get leave-one-out scores.
        """
        prefilter = np.zeros(2**_FILTER_BITS, bool)
        prefilter[self.terms >> (64 - _FILTER_BITS)] = True
        variants = np.repeat(
            np.full(words.n_texts, 2) if labels is None else labels, words.counts
        )
        scores = np.zeros(len(words.hashes))
        for hashes, word_indices in _iter_term_hashes(words):
            candidates = np.flatnonzero(
                prefilter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            term_indices = np.searchsorted(self.terms, hashes[candidates], "right") - 1
            in_lexicon = self.terms[term_indices] == hashes[candidates]
            word_indices = word_indices[candidates[in_lexicon]]
            term_scores = self.log_odds[
                variants[word_indices], term_indices[in_lexicon]
            ]
            scores[word_indices] = np.maximum(scores[word_indices], term_scores)
        return scores

    def segments(
        self, words: TokenizedBatch, labels: np.ndarray | None = None
    ) -> np.recarray:
        """Return each maximal segment's ``text``, ``first`` and ``last`` indices and ``score``.

        Each run of out-of-vocabulary words is collapsed into one step, since no maximal segment can
        end inside it.
        """
        scores = self.word_scores(words, labels)
        hits = np.flatnonzero(scores)
        hit_offsets = np.searchsorted(hits, words.offsets)
        segments = []
        for text_index in np.flatnonzero(np.diff(hit_offsets)):
            text_hits = hits[hit_offsets[text_index] : hit_offsets[text_index + 1]]
            steps = np.empty(2 * len(text_hits) - 1)
            steps[::2], steps[1::2] = scores[text_hits], self.other * (
                np.diff(text_hits) - 1
            )
            for first, last, score in maximal_segments(steps.tolist()):
                segments.append(
                    (text_index, text_hits[first // 2], text_hits[last // 2], score)
                )
        dtype = [("text", int), ("first", int), ("last", int), ("score", float)]
        return np.array(segments, dtype).view(np.recarray)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: ExtremeValueDistribution
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_terms: int = 100_000,
    ) -> ToxicityModel:
        """Fit the model to ``labels``, a table of ``doc_id`` and ``label`` (1 toxic, 0 clean).

        Samples at most ``max_examples`` labelled documents by id hash and keeps the ``max_terms``
        most significant terms in the lexicon. Null labels are ignored and duplicates count once.
        If there are no toxic examples, the model flags nothing as toxic.
        """
        examples = _deduplicate_by_min_shingle(
            join_texts(docs, sample_labels(docs, labels, max_examples))
        )
        lexicon = _fit_lexicon(examples, max_terms)

        def score_segments(texts: pa.Array, labels: pa.Array) -> dict[str, object]:
            words = TokenizedBatch.of(texts, ALPHANUMERIC)
            segments = lexicon.segments(words, labels.to_numpy())
            offsets = np.searchsorted(segments.text, np.arange(words.n_texts + 1))
            return {
                "n_words": words.counts,
                "scores": ragged.to_lists(segments.score.copy(), offsets),
            }

        scan_col = make_text_udf(score_segments, "n_words long, scores array<double>")(
            "text", "label"
        )
        scored_df = examples.select("family", "label", scan_col.alias("scan"))
        table = scored_df.select("family", "label", "scan.*").toArrow()
        table = table.sort_by([("family", "ascending"), ("label", "ascending")])
        is_toxic = table["label"].to_numpy()
        n_words = table["n_words"].to_numpy()
        score_lists = table["scores"].combine_chunks()
        scores = score_lists.flatten().to_numpy()
        text_indices = score_lists.value_parent_indices().to_numpy()

        clean_scores = scores[is_toxic[text_indices] == 0]
        null_dist = ExtremeValueDistribution.fit(
            clean_scores, n_words[is_toxic == 0].sum()
        )
        evidence = _sum_segment_surprisal(null_dist, scores, text_indices, n_words)
        evidence, is_toxic = np.vstack(
            [np.column_stack([evidence, is_toxic]), _ANCHORS]
        ).T
        return cls(lexicon, null_dist, Calibration.fit(np.log1p(evidence), is_toxic))

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Return each document's ``score`` (0 to 1), ``evidence`` and significant ``passages``.

        Each passage spans ``[start, end)`` in code points and has a ``p_value`` of at most
        ``significance``. Empty text has no evidence, so it gets the lowest score.
        """
        return select_document_fields(docs, self._judgement(significance))

    def without_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose toxicity score is below ``threshold``."""
        return docs.filter(self._judgement(0.0)["score"] < threshold)

    def _judgement(self, significance: float) -> Column:
        def score_batch(texts: pa.Array) -> dict[str, object]:
            words = TokenizedBatch.of(texts, ALPHANUMERIC)
            segments = self.lexicon.segments(words)
            evidence = _sum_segment_surprisal(
                self.chance, segments.score, segments.text, words.counts
            )
            p_values = self.chance.p_values(segments.score, words.counts[segments.text])
            segments = segments[p_values <= significance]
            p_values = p_values[p_values <= significance]
            starts, ends = words.characters_before(
                np.stack([words.starts[segments.first], words.ends[segments.last]])
            )
            passages = pa.StructArray.from_arrays(
                [starts, ends, segments.score.copy(), p_values],
                ["start", "end", "log_odds", "p_value"],
            )
            offsets = np.searchsorted(segments.text, np.arange(words.n_texts + 1))
            return {
                "score": self.calibration(np.log1p(evidence)),
                "evidence": evidence,
                "passages": ragged.to_lists(passages, offsets),
            }

        return make_text_udf(score_batch, _RESULT_SCHEMA)("text")


def _sum_segment_surprisal(
    null_dist: ExtremeValueDistribution,
    scores: np.ndarray,
    text_indices: np.ndarray,
    n_words: np.ndarray,
) -> np.ndarray:
    """Sum each text's segment surprisals under the null distribution, clipping negatives to 0."""
    surprisals = np.maximum(null_dist.surprise(scores, n_words[text_indices]), 0)
    return np.bincount(text_indices, surprisals, len(n_words)).astype(float)


def _deduplicate_by_min_shingle(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash.

    This removes exact duplicates and most near-duplicates. Otherwise every word of a heavily
    duplicated toxic document would look toxic.
    """

    def compute_min_shingle(texts: pa.Array) -> dict[str, np.ndarray]:
        shingles, offsets = TokenizedBatch.of(texts).shingle_sets(5)
        min_hashes = np.append(shingles.view(np.int64), 0)[offsets[:-1]]
        return {"family": np.where(np.diff(offsets) > 0, min_hashes, 0)}

    dedup_key = make_text_udf(compute_min_shingle, "family long")("text")["family"]
    keyed_df = examples.select(dedup_key.alias("family"), "label", "text")
    return materialize_and_release(
        keyed_df.groupBy("family", "label").agg(F.min("text").alias("text"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial clean and toxic document frequencies, counting each term once per text."""
    for batch in batches:
        for chunk in slice_batch(batch["text"], _COUNT_BATCH_BYTES):
            words = TokenizedBatch.of(batch["text"][chunk], ALPHANUMERIC)
            text_indices = ragged.parent_indices(words.counts)
            labels = batch["label"][chunk].to_numpy()
            for hashes, word_indices in _iter_term_hashes(words):
                encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
                pairs = np.sort(
                    encoded.indices.to_numpy().astype(np.int64) << 32
                    | text_indices[word_indices]
                )
                pairs = pairs[ragged.run_starts(pairs)]
                bin_indices = 2 * (pairs >> 32) + labels[pairs & (2**32 - 1)]
                counts = np.bincount(bin_indices, minlength=2 * len(encoded.dictionary))
                clean, toxic = counts.reshape(-1, 2).T
                yield pa.record_batch(
                    {"term": encoded.dictionary, "clean": clean, "toxic": toxic}
                )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    partial_df = examples.mapInArrow(_count_terms, "term long, clean long, toxic long")
    counts_df = materialize_and_release(
        partial_df.groupBy("term").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts_df.groupBy().sum("clean", "toxic").first()
    if not (total_clean and total_toxic):
        return Lexicon(np.zeros(0, np.uint64), np.zeros((3, 0)))
    toxic_rate = total_toxic / (total_clean + total_toxic)

    def z_squared(clean: Column, toxic: Column) -> Column:
        """Compute the likelihood-ratio statistic, which handles zero counts unlike a z-test."""
        summands = [
            when(
                observed > 0, observed * log(observed / ((clean + toxic) * rate))
            ).otherwise(0)
            for observed, rate in ((clean, 1 - toxic_rate), (toxic, toxic_rate))
        ]
        return 2 * (summands[0] + summands[1])

    def log_odds(clean: Column, toxic: Column) -> Column:
        odds = (toxic / toxic_rate + PRIOR_DOCUMENTS) / (
            clean / (1 - toxic_rate) + PRIOR_DOCUMENTS
        )
        is_significant = (log(odds) >= MIN_LOG_ODDS) & (
            z_squared(clean, toxic) >= MIN_Z**2
        )
        return when(is_significant, log(odds)).otherwise(0.0)

    clean, toxic = col("clean"), col("toxic")
    clean_minus_one, toxic_minus_one = (
        greatest(count - 1, lit(0)) for count in (clean, toxic)
    )
    variants = array(
        log_odds(clean_minus_one, toxic),
        log_odds(clean, toxic_minus_one),
        log_odds(clean, toxic),
    )
    toxic_terms_df = counts_df.withColumn("log_odds", variants).filter(
        array_max("log_odds") > 0
    )
    rows = (
        toxic_terms_df.orderBy(z_squared(clean, toxic).desc(), "term")
        .limit(max_terms)
        .collect()
    )
    terms = np.array([row.term for row in rows], np.int64).view(np.uint64)
    order = np.argsort(terms)
    scores = np.array([row.log_odds for row in rows]).reshape(-1, 3)
    lexicon = Lexicon(terms[order], scores[order].T)
    return replace(lexicon, other=_out_of_vocabulary_log_odds(examples, lexicon))


def _out_of_vocabulary_log_odds(examples: DataFrame, lexicon: Lexicon) -> float:
    """Estimate the out-of-vocabulary log-odds, capped below 0 so that segments terminate."""

    def count_oov_words(texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedBatch.of(texts, ALPHANUMERIC)
        oov_counts = ragged.segment_sums(lexicon.word_scores(words) == 0, words.offsets)
        return {"others": oov_counts, "words": words.counts}

    counts_df = examples.select(
        "label",
        make_text_udf(count_oov_words, "others long, words long")("text").alias("n"),
    )
    oov_rate = (F.sum("n.others") + 1) / (F.sum("n.words") + 2)
    rate_by_label = dict(counts_df.groupBy("label").agg(oov_rate).collect())
    return min(math.log(rate_by_label[1] / rate_by_label[0]), -1e-3)
