import math
import os
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, create_df, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text
from tillsight.llm.piece_sampling import decode, encode, sample_pieces
from tillsight.llm.queries import PIECE_MODEL


def enumerate_segmentations(data, piece_to_id):
    if not data:
        yield ()
    for size in range(1, len(data) + 1):
        if data[:size] in piece_to_id:
            yield from (
                (piece_to_id[data[:size]], *rest)
                for rest in enumerate_segmentations(data[size:], piece_to_id)
            )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
def test_segmentation_frequencies_match_exact_distribution(vocabulary, alpha):
    piece_to_id = {
        vocabulary.surfaces[id_]: id_ for id_ in vocabulary.ordinary_ids.tolist()
    }
    weights = {
        path: math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_segmentations(" thé in".encode(), piece_to_id)
    }
    n_samples = 100_000
    seeds = np.random.default_rng(0).integers(2**63, size=n_samples)
    ids, offsets = sample_pieces(
        vocabulary, alpha, pa.array(["thé in"] * n_samples), seeds
    )
    counts = Counter(tuple(path.tolist()) for path in np.split(ids, offsets[1:-1]))
    assert len(weights) > 10 and set(counts) <= set(weights)
    for path, weight in weights.items():
        assert counts[path] / n_samples == pytest.approx(
            weight / sum(weights.values()), abs=0.005
        )


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁<s>\n0xé"), min_size=1, max_size=4))
def test_sentencepiece_decodes_samples_to_original_text(vocabulary, library, texts):
    ids, offsets = sample_pieces(
        vocabulary, 0.1, pa.array(texts), np.arange(len(texts))
    )
    assert [
        library.decode(path.tolist()) for path in np.split(ids, offsets[1:-1])
    ] == texts


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary):
    rng = Random(12)
    texts = [generate_text(rng, 60)] * 2 + [generate_text(rng, 60) for _ in range(20)]
    docs = corpus(spark, texts)

    def collect_piece_ids(df, seed=0):
        return dict(
            encode(df, vocabulary, seed=seed).select("doc_id", "piece_ids").collect()
        )

    baseline = collect_piece_ids(docs.coalesce(1))
    assert collect_piece_ids(docs.repartition(7)) == baseline
    assert baseline[0] != baseline[1]
    assert all(
        ids != baseline[doc_id]
        for doc_id, ids in collect_piece_ids(docs, seed=1).items()
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary):
    encoded_df = encode(odd_docs, vocabulary)
    assert_same_rows(
        decode(encoded_df, vocabulary), [(n, text or "") for n, text in EDGE_CASE_ROWS]
    )
    assert collect_sorted_tuples(
        encoded_df.filter("n_pieces = 0 OR NOT lossless"), "doc_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(decode(encode(no_docs, vocabulary), vocabulary)) == []


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("Hello  world")
    rows = [(0, [1, *hello_ids, 2]), (1, None), (2, [None, -1, 10**6]), (3, [3 + 0xC3])]
    decoded_df = decode(
        create_df(spark, rows, "doc_id long, piece_ids array<int>"), vocabulary
    )
    assert collect_sorted_tuples(decoded_df) == [
        (0, "Hello  world"),
        (1, ""),
        (2, ""),
        (3, "\N{REPLACEMENT CHARACTER}"),
    ]
