"""All names, addresses, numbers and keys in these tests are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, create_df, collect_sorted_tuples
from tests.llm.corpora import collect_by_doc_id, corpus
from tillsight.llm.pii import PersonalDataModel

ANNOTATED_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_texts(spark, model, texts):
    return [row.text for row in model.redact(corpus(spark, texts)).collect()]


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, pii_model):
    rng = Random(13)
    fragments = [
        "1",
        "42",
        "007",
        "256",
        "4111",
        ".1",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "a.b",
        "_",
        "😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=150)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4@x.yz",
        "0000255.1.1.1.1.2.3.4",
        "+4111111111111111",
    ]
    detections = collect_by_doc_id(pii_model.find(corpus(spark, texts)))
    expected = list(map(plain_base_spans, texts))
    assert {span[0] for spans in expected[:400] for span in spans} == set(BASE_RULES)
    assert [
        [s[:3] for s in detections[n].spans if s.base] for n in range(len(texts))
    ] == expected


def test_redaction_depends_on_format_and_context(spark, pii_model):
    key = "0123456789abcdef0123456789abcdef01234567"
    redactions = {
        "é😀 kim@example.org, 192.0.2.1.": "é😀 [EMAIL], [IP].",
        "write to kim [at] example [dot] org": "write to [EMAIL]",
        "Call me on 2025550143 today": "Call me on [PHONE] today",
        "+1 (202) 555-0143 or (202) 555-0199": "[PHONE] or [PHONE]",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "SSN: 000-12-3456": "SSN: [NATIONAL_ID]",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        f'api_key = "{key}"': 'api_key = "[SECRET]"',
        "Dr. Kim Doe was born on 1980-01-12": "Dr. [NAME] was born on [BIRTH_DATE]",
        "from 2001:db8::8a2e:370:7334": "from [IP]",
    }
    clean_texts = [
        f"fixed in commit {key}",
        "a population of 2025550143 people",
        "order 1234567812345678, published 1980-01-12 at 10:30:45",
        "version 1.2.3.400 took 1999-2004",
    ]
    assert redact_texts(spark, pii_model, [*redactions, *clean_texts]) == [
        *redactions.values(),
        *clean_texts,
    ]


def test_redaction_handles_many_spans_and_long_character_runs(spark, pii_model):
    long_runs = ["a" * 300_000 + " @", "1 " * 100_000, "9" * 200_000]
    many_emails = "é" * 3000 + " kim@example.org ü" * 5000 + " end"
    assert redact_texts(
        spark, pii_model, [*long_runs, many_emails, "x@y" + ".z" * 100_000]
    ) == [
        *long_runs,
        many_emails.replace("kim@example.org", "[EMAIL]"),
        "[EMAIL]",
    ]


def test_redaction_preserves_edge_case_rows_without_shuffle_or_udf(
    pii_model, odd_docs, no_docs
):
    redacted_df = pii_model.redact(odd_docs)
    assert_same_rows(redacted_df, odd_docs)
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|UDF", plan)
    assert collect_sorted_tuples(pii_model.find(no_docs)) == []


def test_redaction_merges_overlapping_spans_and_updates_length(spark, pii_model):
    docs = corpus(spark, ["to 192.0.2.1@example.org!", "none", None]).withColumn(
        "n", lit(-1)
    )
    assert collect_sorted_tuples(pii_model.redact(docs, "n")) == [
        (0, "to [EMAIL]!", 11),
        (1, "none", -1),
        (2, None, -1),
    ]


def test_fit_learns_from_custom_annotations(spark):
    rng = Random(14)
    rows = [(None, None)]
    for number in (rng.randrange(10**9, 10**10) for _ in range(60)):
        rows += [(f"order {number}", [(6, 16)]), (f"call {number}", None)]
    model = PersonalDataModel.fit(
        create_df(spark, rows, ANNOTATED_SCHEMA), trees=2, depth=2
    )
    texts = ["order 2025550143", "call 2025550143"]
    assert redact_texts(spark, model, texts) == ["order [PHONE]", texts[1]]
    with pytest.raises(ValueError, match="no candidate"):
        PersonalDataModel.fit(create_df(spark, [], ANNOTATED_SCHEMA))
