from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import create_df, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tillsight.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingSettings,
    loss_gradient,
    compute_margins,
)

PARAMETERS = np.random.default_rng(0).normal(size=(6, 4))
ROWS = SparseRows(
    np.array([0, 2, 5, 1, 2]), np.array([1, 0.5, -2, 3, 1.0]), np.array([0, 3, 5])
)
LABELS_SCHEMA = "doc_id long, label int"


def test_margins_match_explicit_pairwise_sum():
    def compute_pairwise_margin(row_slice):
        terms = PARAMETERS[ROWS.features[row_slice]] * ROWS.values[row_slice, None]
        return terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))

    expected = [
        compute_pairwise_margin(slice(0, 3)),
        compute_pairwise_margin(slice(3, 5)),
    ]
    assert compute_margins(PARAMETERS, ROWS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0])

    def compute_loss(parameters):
        margins = compute_margins(parameters, ROWS)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    active_features, gradient = loss_gradient(PARAMETERS, ROWS, labels)
    for (row, column), derivative in np.ndenumerate(gradient):
        perturbed = PARAMETERS.copy()
        perturbed[active_features[row], column] += 1e-6
        assert derivative == pytest.approx(
            (compute_loss(perturbed) - compute_loss(PARAMETERS)) / 1e-6, abs=1e-4
        )


def test_learns_word_metadata_interaction_regardless_of_partitioning(spark):
    rng = Random(4)
    cases = [(n, rng.randrange(2), rng.randrange(2)) for n in range(500)]
    rows = [
        (n, f"{['left', 'right'][a]} {generate_text(rng, 3, 20)}", [None, "web"][b])
        for n, a, b in cases
    ]
    docs = create_df(spark, rows, "doc_id long, text string, origin string")
    labels = create_df(spark, [(n, a ^ b) for n, a, b in cases[:400]], LABELS_SCHEMA)
    settings = TrainingSettings(shards=2, rounds=2, steps_per_round=200)
    model, repartitioned_model = (
        FactorisationMachine.fit(train_df, labels, [col("origin")], settings)
        for train_df in (docs, docs.union(docs).repartition(5))
    )
    assert np.array_equal(model.parameters, repartitioned_model.parameters)
    scores = dict(model.score(docs).collect())
    assert sum((scores[n] > 0.5) == a ^ b for n, a, b in cases[400:]) >= 97


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    rows = [(1, 0), (2, None), (None, 1), (6, 1), (6, 1), (4, 7), (99, 0), (2**62, 1)]
    settings = TrainingSettings(rounds=1, steps_per_round=5)
    model = FactorisationMachine.fit(
        odd_docs, create_df(spark, rows, LABELS_SCHEMA), training=settings
    )
    scores = collect_sorted_tuples(model.score(odd_docs))
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2] < dict(scores)[6]


def test_scores_are_one_half_without_training_data(spark, odd_docs, no_docs):
    model = FactorisationMachine.fit(no_docs, create_df(spark, [], LABELS_SCHEMA))
    assert {score for _, score in collect_sorted_tuples(model.score(odd_docs))} == {0.5}
    assert collect_sorted_tuples(model.score(no_docs)) == []
