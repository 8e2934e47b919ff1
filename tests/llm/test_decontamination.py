from itertools import combinations
from random import Random

import pytest

from tests.helpers import assert_same_rows, create_df, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    alphanumeric_words,
    corpus,
    with_conflicting_columns,
)
from tillsight.llm.columns import word_array
from tillsight.llm.decontamination import (
    ContaminationRule,
    contamination,
    index_corpus,
    remove_contaminated,
)
from tillsight.llm.positional_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id long, text string"

_random = Random(11)
# A tiny vocabulary makes repeated, overlapping and near-matching phrases common.
TEXTS = [
    " ".join(_random.choices("aaabbc", k=_random.randrange(40))) for _ in range(30)
]


def reference_phrase_matches(phrases, slop):
    for doc_id, words in enumerate(map(str.split, TEXTS)):
        for phrase_id, phrase in filter(lambda entry: entry[1], phrases):
            for start in range(len(words)):
                window = range(start + 1, min(start + len(phrase) + slop, len(words)))
                candidates = (
                    (start, *rest) for rest in combinations(window, len(phrase) - 1)
                )
                ends = [
                    positions[-1]
                    for positions in candidates
                    if [words[n] for n in positions] == phrase
                ]
                if ends:
                    yield phrase_id, doc_id, start, len(phrase), min(
                        ends
                    ) + 1 - start - len(phrase)


def reference_contamination(doc_id, text, items):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        size = min(len(item), 13)
        ngrams = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        0 < 20 * len(matched_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return PositionalIndex.build(
        corpus(spark, TEXTS), str(tmp_path_factory.mktemp("index") / "x")
    )


def test_tokenization_matches_reference_for_characters_in_any_position(spark):
    chars = [*map(chr, range(256)), "İ", "\N{KELVIN SIGN}", "\N{LINE SEPARATOR}", "😀"]
    texts = [
        template.format(char)
        for char in chars
        for template in ("{0}", "{0}A{0}{0}b{0}")
    ] + ["", None]
    words = corpus(spark, texts).select("doc_id", word_array("text"))
    assert dict(words.collect()) == dict(enumerate(map(alphanumeric_words, texts)))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, index, slop, request):
    if slop:
        request.getfixturevalue("as_on_a_cluster")
    phrases = list(enumerate(map(list, ["c", "cc", "abc", "aaaaa", "cbacb", "az", ""])))
    phrases_df = create_df(spark, phrases, "phrase_id long, words array<string>")
    assert_same_rows(
        index.search(phrases_df, slop), list(reference_phrase_matches(phrases, slop))
    )


def test_contamination_matches_brute_force_on_edge_cases(spark, odd_docs):
    question = " ".join(f"q{n}" for n in range(20))
    suffix = " ".join(LONG_TEXT.split()[-15:])
    items = [
        (10, question),
        (10, question),
        (9, question),
        (3, "SIX words"),
        (4, "École"),
    ]
    items += [(5, None), (6, "?!"), (None, "no id"), (7, suffix)]
    rows = [
        (20, question.upper().replace(" ", ",\n")),
        (21, " ".join(question.split()[:12])),
        (22, "six words" + " filler" * 38),
        (23, "six words" + " filler" * 39),
    ]
    docs = odd_docs.union(with_conflicting_columns(corpus(spark, rows)))
    expected = [reference_contamination(*row, items) for row in EDGE_CASE_ROWS + rows]
    assert [result[-1] for result in expected[-4:]] == [True, False, True, False]
    assert_same_rows(
        contamination(docs, create_df(spark, items, BENCHMARK_SCHEMA)), expected
    )


def test_slop_matches_phrase_with_inserted_words(spark, odd_docs):
    clean_df = remove_contaminated(
        odd_docs,
        create_df(spark, [(1, "row has no id")], BENCHMARK_SCHEMA),
        ContaminationRule(slop=1),
    )
    assert_same_rows(clean_df, odd_docs.filter("doc_id IS NOT NULL"))


def test_slop_does_not_reorder_or_reuse_words(spark):
    docs = corpus(
        spark, ["no no never", "no never", "never no no", "no oh no not ever never"]
    )
    result_df = contamination(
        docs,
        create_df(spark, [(1, "no no never")], BENCHMARK_SCHEMA),
        ContaminationRule(slop=3),
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit") == [
        (0, 3),
        (1, 0),
        (2, 0),
        (3, 6),
    ]


def test_texts_with_duplicate_ids_are_evaluated_independently(spark):
    rows = [
        (1, "red herring"),
        (1, "arctic fox cub"),
        (2, "a red fox"),
        (2, "clean"),
        (2, None),
    ]
    items = [(1, "red fox")]
    docs = corpus(spark, rows)
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        contamination(docs, benchmark),
        [reference_contamination(*row, items) for row in rows],
    )
    assert_same_rows(remove_contaminated(docs, benchmark), rows[:2] + rows[3:])


def test_handles_empty_corpus_or_benchmark(spark, tmp_path, no_docs):
    assert (
        collect_sorted_tuples(
            contamination(no_docs, create_df(spark, [(1, "a")], BENCHMARK_SCHEMA))
        )
        == []
    )
    docs = corpus(spark, TEXTS)
    index = index_corpus(docs, str(tmp_path / "index"))
    result_df = contamination(docs, create_df(spark, [], BENCHMARK_SCHEMA), index=index)
    assert_same_rows(
        result_df, [reference_contamination(*row, []) for row in enumerate(TEXTS)]
    )
