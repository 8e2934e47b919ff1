import re
from itertools import product

import pytest

from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    alphanumeric_words,
    collect_by_doc_id,
    corpus,
)
from tillsight.llm.licenses import scan
from tillsight.llm.template_automata import MAX_REPLACED_WORDS, Automaton, hash_words

# The copyright holder is fictitious.
ISC_HEADER = """/* Copyright (c) 2020 Example Widgets Ltd
 *
 * Permission to use, copy, modify, and distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies.
 *
 * THE SOFTWARE IS PROVIDED “AS IS” AND EXAMPLE WIDGETS LTD DISCLAIMS ALL WARRANTIES
 * WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
 * ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
 * WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
 * ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
 * OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE. */"""


def expand_markup(shorthand: str) -> str:
    expanded = shorthand.replace("[", "<<beginOptional>>").replace(
        "]", "<<endOptional>>"
    )
    return re.sub(r"\{(.*?)\}", r'<<var;name="x";original="y";match="\1">>', expanded)


@pytest.mark.parametrize(
    ("template", "pattern"),
    [
        ("a [b [c] a] b", "a(bc?a)?b"),
        ("[a] b {.+} c", "a?b.+c"),
        ("a {.*} a [a]", "a.*aa?"),
        ("{a b|c|} b {a|a c}", "(ab|c|)b(a|ac)"),
    ],
)
def test_automaton_matches_equivalent_regex(template, pattern):
    automaton = Automaton(expand_markup(template))
    hashes = dict(zip("abc", hash_words("a b c")))
    for text in map("".join, product("abc", repeat=7)):
        expected = []
        for start in range(7):
            ends = [end for end in range(8) if re.fullmatch(pattern, text[start:end])]
            if ends and start >= max((end for _, end in expected), default=0):
                expected.append((start, ends[-1]))
        assert list(automaton.matches([hashes[word] for word in text])) == expected


def test_wildcard_match_is_limited_to_max_replaced_words():
    automaton = Automaton(expand_markup("by {.+} only"))
    at_limit, over_limit = (
        f"by {'x ' * (MAX_REPLACED_WORDS + extra)} only" for extra in (0, 1)
    )
    assert list(automaton.matches(hash_words(at_limit)))
    assert not list(automaton.matches(hash_words(over_limit)))


@pytest.mark.parametrize(
    "template", ["", "[a]", "{.+} a", "a [b", "a ] b", "a {(b|c)+}"]
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton(expand_markup(template))


def test_license_match_requires_unmodified_mandatory_text(spark):
    cases = {
        ISC_HEADER: (["isc"], 1),
        ISC_HEADER.replace("and distribute", "and/or distribute"): (["isc"], 1),
        ISC_HEADER.replace("for any", "for any non-commercial"): ([], 0),
        ISC_HEADER.replace("or without", ""): ([], 0),
        "SPDX-License-Identifier: BSD-3-Clause": (["bsd-3-clause"], 1),
        "Licensed under CC BY-NC-SA 4.0": (["cc-by-nc-sa-4.0"], 1),
        "Released under the GNU Lesser General Public License v3": (
            ["gpl", "lgpl-3.0"],
            1,
        ),
        f"{LONG_TEXT} We never liked the MIT License": (["mit"], 0.5),
        "submit license mit": ([], 0),
        "license": ([], 0),
    }
    rows = collect_by_doc_id(scan(corpus(spark, cases).coalesce(1)))
    assert [(rows[n].labels, rows[n].score) for n in range(len(cases))] == list(
        cases.values()
    )
    (match,) = rows[0].matches
    assert re.fullmatch(
        "(?s)Permission.*THIS SOFTWARE", ISC_HEADER[match.start : match.end]
    )


def test_counts_all_license_mentions(spark):
    text = "An APACHE-license, the mit\nlicense; MIT License."
    assert collect_sorted_tuples(scan(corpus(spark, [text])))[0][1:6] == (
        8,
        3,
        1,
        6,
        ["apache", "mit"],
    )


def test_edge_case_rows_have_no_license(odd_docs, no_docs):
    no_match_values = 0, None, None, [], [], 0.0, []
    expected = [
        (n, len(alphanumeric_words(text)), *no_match_values)
        for n, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan(odd_docs), expected)
    assert collect_sorted_tuples(scan(no_docs)) == []
