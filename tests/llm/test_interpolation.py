import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, spaced_words
from tillsight.llm.interpolation import fit_mixture_weights, score_documents


def extract_token_ngrams(text):
    """Return the unigram, bigram and trigram ending at each token."""
    tokens = [" start", " start", *spaced_words(text), " end"]
    return [
        [tuple(tokens[n - k : n + 1]) for k in range(3)] for n in range(2, len(tokens))
    ]


def fit_reference_estimator(train_texts):
    ngram_counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_token_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())

    def get_bucket_and_probabilities(ngrams):
        with_known_context = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
        bucket = (
            len(with_known_context),
            context_counts[with_known_context[-1][:-1]].bit_length(),
        )
        return bucket, [
            ngram_counts[ngram] / context_counts[ngram[:-1]]
            for ngram in with_known_context
        ]

    return get_bucket_and_probabilities


def reference_scores(train_texts, texts):
    """Score texts by in-memory deleted interpolation, recounting for each held-out document."""
    uniform_prob = 1 / (
        len(
            {ngrams[0] for text in train_texts for ngrams in extract_token_ngrams(text)}
        )
        + 1
    )
    held_out = defaultdict(list)
    for n, text in enumerate(train_texts):
        for bucket, probs in map(
            fit_reference_estimator(train_texts[:n] + train_texts[n + 1 :]),
            extract_token_ngrams(text),
        ):
            rounded = [p and 2 ** (round(2 * math.log2(p)) / 2) for p in probs]
            held_out[bucket].append([uniform_prob, *rounded])
    weights = {
        bucket: fit_mixture_weights(np.array(rows), np.ones(len(rows)))
        for bucket, rows in held_out.items()
    }
    estimate = fit_reference_estimator(train_texts)
    return [
        sum(
            math.log10(np.average([uniform_prob, *probs], weights=weights.get(bucket)))
            for bucket, probs in map(estimate, extract_token_ngrams(text))
        )
        for text in texts
    ]


def generate_markov_text(rng):
    """Generate synthetic text from a noisy second-order Markov chain."""
    words = [rng.randrange(9), rng.randrange(9)]
    for _ in range(rng.randrange(60)):
        words.append(
            (words[-1] + 2 * words[-2]) % 9 if rng.random() < 0.8 else rng.randrange(14)
        )
    return " ".join(f"w{word}" for word in words)


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, as_on_a_cluster
):
    rng = Random(1)
    texts = [generate_markov_text(rng) for _ in range(60)] + ["", "never seen words"]
    docs = corpus(spark, texts).repartition(3)
    rows = (
        score_documents(docs, col("doc_id") >= 50, block_bytes=700)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(texts[:50], texts), rel=1e-5
    )
    held_out = rows[50:60]
    assert all(row.held_out for row in held_out)
    assert sum(row.score for row in held_out) > 0.75 * sum(
        row.base_score for row in held_out
    )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    counts = 1e6 * components @ [0.3, 0.7]
    assert fit_mixture_weights(components, counts) == pytest.approx(
        [0.3, 0.7], abs=1e-4
    )


def test_edge_case_rows_are_counted_and_scored(odd_docs):
    scores = score_documents(odd_docs, col("doc_id") == 4, order=2).cache()
    lengths = [(doc_id, len(spaced_words(text)) + 1) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(scores.select("doc_id", "n_tokens"), lengths)
    assert collect_sorted_tuples(
        scores.filter("held_out"), "n_known", "train_tokens"
    ) == [(1, sum(length for _, length in lengths) - 2)]
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scores, "score")
    )
    assert scores.filter("doc_id IN (6, 7)").select("score").distinct().count() == 1
    scores.unpersist()


def test_scores_are_zero_without_training_data(spark, no_docs):
    scores = score_documents(corpus(spark, ["a b", None]), lit(True), order=1)
    assert (
        collect_sorted_tuples(scores, "n_known", "train_tokens", "base_score", "score")
        == [(0, 0, 0, 0)] * 2
    )
    assert score_documents(no_docs, lit(False)).collect() == []
