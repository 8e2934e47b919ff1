from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    corpus,
    generate_text,
)
from tillsight.llm.segments import ExtremeValueDistribution, maximal_segments
from tillsight.llm.toxicity import ToxicityModel

# Nonsense words used as placeholders for toxic terms.
TOXIC_WORDS = ["zorch", "Blargh", "snürk"]
LABELS_SCHEMA = "doc_id long, label int"


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    prefix_sums = [0, *accumulate(scores)]
    spans = [
        (a, b)
        for b in range(len(prefix_sums))
        for a in range(b)
        if prefix_sums[b] > prefix_sums[a]
    ]
    if not spans:
        return []
    a, b = max(
        spans,
        key=lambda span: (
            prefix_sums[span[1]] - prefix_sums[span[0]],
            span[0] - span[1],
        ),
    )
    best = offset + a, offset + b - 1, prefix_sums[b] - prefix_sums[a]
    return [
        *reference_maximal_segments(scores[:a], offset),
        best,
        *reference_maximal_segments(scores[b:], offset + b),
    ]


def generate_toxic_text(rng, n_words):
    words = generate_text(rng, n_words).split()
    for _ in range(4):
        words.insert(rng.randrange(n_words), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(5)
    duplicate_text = (
        f"{generate_toxic_text(rng, 60)} harmless bystander harmless bystander"
    )
    texts = [generate_toxic_text(rng, 80) for _ in range(40)] + [duplicate_text] * 30
    texts += [generate_text(rng, 80) for _ in range(300)] + [None]
    labels = [(n, int(n < 70)) for n in range(len(texts))] + [
        (0, 1),
        (80, None),
        (None, 1),
    ]
    return ToxicityModel.fit(
        corpus(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_maximal_segments_match_reference():
    rng = Random(6)
    for _ in range(500):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(25))]
        assert maximal_segments(scores) == reference_maximal_segments(scores)


def test_p_values_are_calibrated_on_random_sequences():
    rng = np.random.default_rng(7)
    segments = [
        maximal_segments(row) for row in rng.normal(-2, 2.5, (1000, 300)).tolist()
    ]
    distribution = ExtremeValueDistribution.fit(
        np.array([s.score for row_segments in segments for s in row_segments]), 300_000
    )
    max_scores = np.array(
        [max(s.score for s in row_segments) for row_segments in segments]
    )
    assert (
        0.02
        < np.mean(distribution.p_values(max_scores, np.full(1000, 300)) <= 0.05)
        < 0.09
    )


def test_classifies_unseen_documents(spark, model):
    rng = Random(8)
    texts = [generate_toxic_text(rng, 100) for _ in range(20)] + [
        generate_text(rng, 500) for _ in range(20)
    ]
    non_toxic_df = model.without_toxic(
        corpus(spark, [*texts, "harmless bystander " * 5])
    )
    assert sorted(
        doc_id for (doc_id,) in collect_sorted_tuples(non_toxic_df, "doc_id")
    ) == list(range(20, 41))


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "ZORCH, ba zorch! Snürks"
    second = "blargh blargh de blargh"
    text = f"😀 {first} {LONG_TEXT} é {second}."
    (row,) = model.score(corpus(spark, [text])).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.5


def test_edge_case_rows_are_non_toxic_and_unchanged(model, odd_docs, no_docs):
    rows = model.score(odd_docs).collect()
    assert [(row.evidence, row.passages) for row in rows] == [(0, [])] * len(
        EDGE_CASE_ROWS
    )
    assert 0 < rows[0].score < 0.1
    assert_same_rows(model.without_toxic(odd_docs), odd_docs)
    assert collect_sorted_tuples(model.score(no_docs)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean ones"])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = corpus(spark, ["zorch zorch zorch"])
    assert (
        collect_by_doc_id(
            ToxicityModel.fit(docs, create_df(spark, labels, LABELS_SCHEMA)).score(docs)
        )[0].score
        < 0.5
    )
