import math
from collections import Counter
from random import Random

import pytest

from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
    spaced_words,
)
from tillsight.llm.likelihood_ratio import LikelihoodRatioRule

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_random = Random(2)
HIGH_QUALITY_TEXTS = [generate_text(_random, 150, 30) for _ in range(120)]
# Synthetic low-quality documents.
LOW_QUALITY_TEXTS = [
    generate_text(_random, 150, 30).upper().replace(" ", "!! ") for _ in range(20)
]


def reference_text_counts(doc_id, text):
    words = spaced_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        n + k
        for n, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def ngrams(text):
    words = text.split()
    return [*words, *zip(words, words[1:])]


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)


@pytest.fixture(scope="module")
def rule(docs):
    return LikelihoodRatioRule.fit(docs, docs.filter("doc_id < 80"), bits=20)


def test_scores_are_mean_log_ratios_and_reject_low_quality_docs(docs, rule):
    trusted_counts, raw_counts = (
        Counter(sum(map(ngrams, texts), []))
        for texts in (HIGH_QUALITY_TEXTS[:80], HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    )

    def log_ratio(ngram):
        return math.log(
            (trusted_counts[ngram] + 1)
            / (raw_counts[ngram] * trusted_counts.total() / raw_counts.total() + 1)
        )

    rows = rule.apply(docs).orderBy("doc_id").collect()
    expected = [
        sum(map(log_ratio, ngrams(text))) / len(ngrams(text))
        for text in HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS
    ]
    assert [row.score for row in rows] == pytest.approx(expected, abs=0.02)
    assert sum(row.kept for row in rows[80:120]) >= 38
    assert not any(row.kept for row in rows[120:])


def test_threshold_is_independent_of_partitioning(docs, rule):
    repartitioned_df = docs.repartition(5)
    refitted_rule = LikelihoodRatioRule.fit(
        repartitioned_df, repartitioned_df.filter("doc_id < 80"), bits=20
    )
    assert refitted_rule.threshold == rule.threshold > -1


def test_counts_match_reference_for_edge_case_and_repetitive_texts(
    spark, odd_docs, rule
):
    rng = Random(3)
    fragments = ["a ", "a ", "A ", "b\n", "\n", "#|", " \n", "é\r\n"]
    rows = [(100 + n, "".join(rng.choices(fragments, k=90))) for n in range(40)]
    scored_df = rule.apply(
        odd_docs.unionByName(corpus(spark, rows), allowMissingColumns=True)
    )
    assert_same_rows(
        scored_df.select(COUNT_COLUMNS),
        [reference_text_counts(*row) for row in EDGE_CASE_ROWS + rows],
    )


def test_word_count_and_repetition_limits_are_inclusive(spark, docs, no_docs):
    def make_text(n_repeated, n_words):
        repeated = [f"r{n}" for n in range(n_repeated // 2)]
        return " ".join([*repeated, *map(str, range(n_words - n_repeated)), *repeated])

    lenient_rule = LikelihoodRatioRule.fit(docs, no_docs)
    texts = [
        make_text(0, 19),
        make_text(0, 20),
        make_text(30, 100),
        make_text(30, 99),
        None,
    ]
    rows = collect_by_doc_id(lenient_rule.apply(corpus(spark, texts)))
    assert [rows[n].kept for n in range(5)] == [False, True, True, False, False]
    assert all(row.score == 0 and row.kept != row.base_failed for row in rows.values())


def test_empty_corpus_returns_no_rows(no_docs):
    assert (
        collect_sorted_tuples(LikelihoodRatioRule.fit(no_docs, no_docs).apply(no_docs))
        == []
    )
