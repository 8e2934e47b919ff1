"""Generate candidate PII spans and extract their format and context features.

Generators favour recall. They run independently, so their spans may overlap. Everything is a
row-level column expression. Every pattern runs in linear time and without recursion on any text,
and context comes from the gaps between matches, so a long text is never rescanned for each span.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillsight.llm.columns import let, prefix_scan

CONTEXT_CHARACTERS = 32

# Keywords that typically precede each PII type. Spans with the same start sort in this order.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|host|client|mac|device|login",
    "card": "card|visa|mastercard|amex|credit|debit",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|text",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national|taxpayer|passport",
    "secret": "token|secret|key|apikey|password|passwd|bearer|credentials?",
    "birth_date": "born|birth|birthday|dob",
    "address": "address|lives?|home|resides?|ship|deliver",
    "name": "mr|mrs|ms|dr|prof|name|dear|patient",
}
PII_TYPES = tuple(CONTEXT_KEYWORDS)

# Preceding keywords and trailing units that suggest a number or code is not PII.
_NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|sku|isbn|item|part|model|ref|version|build|commit|sha[0-9]*|md5|"
    "checksum|hash|page|pages|total|price|population|published|released|updated|ticket|years"
)
_UNITS = "units|items|bytes|km|kg|miles|people|dollars|euros|usd|eur|gbp|ms|am|pm|utc"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string, modulo 10."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def iban_remainder(value: Column) -> Column:
    """Return an IBAN modulo 97, moving its first four characters last and mapping A-Z to 10-35."""
    rotated = regexp_replace(replace(value, lit(" "), lit("")), "^(.{4})(.*)$", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return when(length(digits).between(12, 19), luhn_remainder(digits) == 0).otherwise(
        False
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates spans of one ``kind`` from the leftmost non-overlapping matches of ``pattern``.

    The pattern only runs on texts that match ``hint``, a cheaper prefilter. A ``base`` generator's
    matches count as PII if they pass ``check`` and are dropped otherwise. For other generators the
    check result is only a feature.
    """

    kind: str
    pattern: str
    hint: str = "[0-9]"
    check: Callable[[Column], Column] = lambda value: lit(True)
    base: bool = False


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        base=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=lambda value: forall(
            split(value, r"\."), lambda part: part.rlike(f"^{_OCTET}$")
        ),
        base=True,
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", check=_is_card, base=True),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\p{L}\d._+-])[\p{L}\d._+-]{1,64}+(?: ?[\[(]at[\])] ?| at | ?@ ?)"
        r"[\p{L}\d-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\p{L}\d-]{2,63}+){1,4}",
        hint=r"@|(?i:[\[(]at[\])]|dot[ \])])",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])", hint=":"
    ),
    CandidateGenerator(
        "card",
        r"(?<!\w)(?:\d{12,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
        check=_is_card,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?)?(?:(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)\d{3,4}[ .-]?\d{3,4}"
        r"|\d{1,2}(?:[ .]\d{2}){4}|\d{3}-\d{4})(?![.-]?\w)",
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        check=lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator("national_id", r"(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{20,}+={0,2}",
    ),
    CandidateGenerator(
        "birth_date", r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\w)"
    ),
    CandidateGenerator(
        "address",
        r"(?<!\w)\d{1,5} (?:\p{Lu}\p{Ll}{1,30} ){1,3}"
        r"(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Court|Place)\b",
    ),
    CandidateGenerator(
        "name",
        r"(?=\p{Lu})(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\.? |[Nn]ame is |Name: |Dear )"
        r"(?!(?:Mr|Mrs|Ms|Dr|Prof)\b)\p{Lu}\p{Ll}{1,30}(?: \p{Lu}\p{Ll}{1,30})?\b",
        hint=r"[MDP](?:rs?|s|rof|ear)\.? |ame(?: is|:) ",
    ),
)


def _find_candidate_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans, with offsets from a prefix sum of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                lit(PII_TYPES.index(generator.kind)).alias("kind"),
                lit(generator.base).alias("base"),
                generator.check(matches[index]).alias("checked"),
                matches[index].alias("value"),
                substring(gaps[index], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                substring(gaps[index + 1], 1, CONTEXT_CHARACTERS).alias("after"),
            )

        lengths = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            let(lengths, lambda sizes: prefix_scan(sizes, lambda a, b: a + b)),
            build_span,
        )

    return let(
        regexp_extract_all(text, lit(generator.pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            let(
                split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        ),
    )


def candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. ``kind`` is an index into `PII_TYPES`."""
    span_groups = []
    for hint in dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS):
        span_arrays = [
            _find_candidate_spans(text, gen)
            for gen in CANDIDATE_GENERATORS
            if gen.hint == hint
        ]
        span_groups.append(
            when(text.rlike(hint), flatten(array_compact(array(*span_arrays))))
        )
    all_spans = flatten(array_compact(array(*span_groups)))
    return F.filter(all_spans, lambda span: span["checked"] | ~span["base"])


def features(span: Column) -> Column:
    """Return a candidate's feature vector, which encodes its PII type, format and context."""
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(f"(?i)(?<![a-z])(?:{keywords})(?![a-z])")

    has_type_keyword = coalesce(
        *(
            when(span["kind"] == index, is_preceded_by(CONTEXT_KEYWORDS[pii_type]))
            for index, pii_type in enumerate(PII_TYPES)
        )
    )
    type_features = [span["kind"] == index for index in range(len(PII_TYPES))]
    format_features = [
        span["checked"],
        length(value),
        *map(
            count_matches,
            ("[0-9]", "[0-9]+", "[A-Z]", "[a-f]", "[g-z]", " ", "-", r"\.", ":", "/"),
        ),
        value.rlike(r"[(\[+@]"),
    ]
    context_features = [
        has_type_keyword,
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"[=:] ?[\"']?\z"),
        before.rlike(r"[$€£#] ?\z"),
        before.rlike(r"[0-9][ ,.-]\z"),
        after.rlike("^[ ,.-][0-9]"),
        after.rlike(rf"(?i)^ (?:{_UNITS})\b"),
    ]
    return array(
        *(
            col.cast("double")
            for col in (*type_features, *format_features, *context_features)
        )
    )
