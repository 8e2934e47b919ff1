import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import alphanumeric_words, spaced_words
from tillsight.llm import ragged
from tillsight.llm.tasks import slice_batch
from tillsight.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedBatch

TEXTS = st.lists(st.text("aaabB É.\n\x00😀", max_size=40), min_size=1, max_size=5)
hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    for alphabet, tokenize in (
        (NON_SPACE, spaced_words),
        (ALPHANUMERIC, alphanumeric_words),
    ):
        batch = TokenizedBatch.of(pa.array(["skipped", *texts])[1:], alphabet)
        expected = [word for text in texts for word in tokenize(text)]
        assert batch.counts.tolist() == [len(tokenize(text)) for text in texts]
        pairs = set(zip(expected, batch.hashes.tolist(), strict=True))
        assert len(pairs) == len(set(expected)) == len(set(batch.hashes.tolist()))


@hypothesis_settings
@given(TEXTS)
def test_positions_are_in_code_points(texts):
    batch = TokenizedBatch.of(pa.array(texts))
    starts, ends = map(batch.characters_before, (batch.starts, batch.ends))
    actual = [
        texts[n][a:b]
        for n, a, b in zip(ragged.parent_indices(batch.counts), starts, ends)
    ]
    assert actual == [word for text in texts for word in spaced_words(text, fold=False)]


@hypothesis_settings
@given(TEXTS)
def test_shingle_sets_are_deduplicated(texts):
    def count_distinct_shingles(words):
        return len(
            {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}
        )

    _, offsets = TokenizedBatch.of(pa.array(texts)).shingle_sets(3)
    assert np.diff(offsets).tolist() == [
        count_distinct_shingles(spaced_words(text)) for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1)), min_size=1))
def test_varints_round_trip_per_list(lists):
    flat = np.array(sum(lists, []), np.int64)
    encoded = ragged.to_varints(
        flat, ragged.lengths_to_offsets(np.array([len(values) for values in lists]))
    )
    assert [
        ragged.from_varints(encoded[n : n + 1]).tolist() for n in range(len(lists))
    ] == lists


def test_slice_batch_splits_by_size_and_covers_all_texts():
    texts = pa.array(["ab", None, "x" * 50, "", "cd", "ef", "gh"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in slice_batch(texts, 10)
    ] == [
        ["ab", None, "x" * 50],
        ["", "cd", "ef"],
        ["gh"],
    ]
