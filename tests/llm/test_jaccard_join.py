from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import (
    assert_same_rows,
    cluster_conditions,
    create_df,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    LONG_TEXT,
    corpus,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)
from tillsight.llm.components import find_connected_components, compute_component_labels
from tillsight.llm.jaccard_join import Banding, JaccardJoin, sketch


def shingles(text):
    words = spaced_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


@pytest.fixture(scope="module")
def texts():
    """Unique texts, exact duplicates, a large near-threshold group, a chain and boundary pairs."""
    rng = Random(9)
    base_text = generate_text(rng, 150)
    duplicate_text = generate_text(rng, 40)
    texts = [generate_text(rng, 50) for _ in range(30)] + [duplicate_text] * 50
    texts += [apply_random_edits(rng, base_text, rng.randrange(4)) for _ in range(90)]
    texts += [make_number_text(start, start + 100) for start in range(0, 160, 8)]
    texts += [
        make_number_text(1000, 1044),
        make_number_text(1000, 1054),
        make_number_text(2000, 2043),
        make_number_text(2000, 2054),
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def links(texts):
    shingle_sets = list(map(shingles, texts))
    similarities = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    return {pair: value for pair, value in similarities.items() if value >= 0.8}


@pytest.fixture(scope="module")
def join(spark, texts):
    with cluster_conditions(spark):
        return JaccardJoin(corpus(spark, texts), cell_ngrams=12_000)


def test_clusters_and_edge_counts_match_brute_force(join, texts, links):
    labels = reference_components(range(len(texts)), links)
    expected = [(n, labels[n], sum(n in pair for pair in links)) for n in labels]
    assert_same_rows(join.classes(), expected)


def test_large_cluster_fast_path_keeps_lowest_id_per_cluster(join, texts, links):
    cluster_ids = set(reference_components(range(len(texts)), links).values())
    assert_same_rows(join.one_per_class(), [(n, texts[n]) for n in cluster_ids])


def test_shared_passage_preserves_edges_and_excludes_singletons_from_tiles(spark):
    """Pairs and singletons share LSH buckets with a large cluster but fall below the threshold."""
    rng = Random(16)
    shared_passage = make_number_text(0, 100)
    texts = [f"{shared_passage} crowd{n}" for n in range(40)]
    for start in range(1000, 4000, 100):
        texts += [
            f"{shared_passage} {make_number_text(start, start + 30)} {suffix}"
            for suffix in "ab"
        ]
    texts[1:] = rng.sample(texts[1:], len(texts) - 1)
    singletons = [
        f"{shared_passage} {make_number_text(start, start + 30)}"
        for start in range(4000, 14000, 100)
    ]
    join = JaccardJoin(corpus(spark, texts + singletons), cell_ngrams=6000)
    assert join.one_per_class().count() == 1 + 30 + 100
    assert join._members.count() == len(texts)


def test_pairs_and_membership_match_brute_force(join, texts, links):
    expected_membership = [(n, texts.index(text)) for n, text in enumerate(texts)]
    assert_same_rows(join.membership(), expected_membership)
    representatives = {first_id for _, first_id in expected_membership}
    expected_pairs = [
        (*pair, value)
        for pair, value in links.items()
        if representatives.issuperset(pair)
    ]
    assert_same_rows(join.pairs(), expected_pairs)
    assert 0.8 in links.values()


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.999, 160)
    assert banding == Banding(bands=23, rows=6)
    assert Banding(22, 6).recall(0.8) < 0.999 and Banding(22, 7).recall(0.8) < 0.999
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    pairs = [
        make_number_text(100 * n, 100 * n + end)
        for n in range(2000)
        for end in (44, 54)
    ]
    bands = sketch(5, Banding(23, 6), pa.array(pairs))["bands"].flatten().to_numpy()
    collisions = np.equal(*bands.reshape(-1, 2, 23).transpose(1, 0, 2))
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert collisions.any(axis=1).mean() >= 0.997


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = Random(10).sample(range(160), 160)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:150]),
    ]
    labels = reference_components(range(160), edges)
    assert compute_component_labels(160, *np.array(edges).T).tolist() == list(
        labels.values()
    )
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    assert_same_rows(
        find_connected_components(edges_df),
        [pair for pair in labels.items() if pair[0] != pair[1]],
    )


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, odd_docs):
    extra_rows = [
        (9, f"{LONG_TEXT} and more"),
        (10, "one"),
        (11, "some text"),
        (11, "another text"),
    ]
    deduplicated_df = JaccardJoin(
        odd_docs.union(with_conflicting_columns(corpus(spark, extra_rows)))
    ).one_per_class()
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [1, 2, 3, 4, 5, 6, None, -8, 9, 11]
    assert_same_rows(
        deduplicated_df.select("doc_id", "class_id"),
        [(n, "extra") for n in expected_ids],
    )


def test_empty_corpus_has_no_clusters(no_docs):
    assert collect_sorted_tuples(JaccardJoin(no_docs).classes()) == []
