"""Synthetic PII training sentences, for use when no annotated documents are available.

Each sentence contains one random value in a known format: either synthetic PII or a hard negative
that resembles it. None of the values is real personal data.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tillsight.llm.pii_candidates import iban_remainder, luhn_remainder

# Characters for each placeholder. A final "!" is a Luhn check digit and "??" the IBAN check digits.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = "|and then |as in |see also |with |it was "

_CARDS = "4##############!|5### #### #### ###!|4###.####.####.###!|37## ###### ####!"
_LONG_NUMBERS = "################|#### #### #### ####|####-####-####-####"
_PHONES = (
    "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ## #### ####|0## #### ####|"
    "0# ## ## ## ##"
)
_HASHES = f"{'%' * 32}|{'%' * 40}|{'%' * 64}"
_DATES = "19##-0#-1#|1#/0#/19##|2#.0#.200#"

# Each entry is (is PII, value formats, prefixes, suffixes).
_TEMPLATE_FAMILIES = (
    (
        True,
        "~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~~(at)~~~~.org|~~~é~@~~~~~.net",
        _NEUTRAL_PREFIXES + "|mail ",
        "",
    ),
    (
        True,
        "~~~~~~.##@~~~~#.~~~~~~~.com|~~~~ @ ~~~~~.org|~~~~~ at ~~~~~ dot net",
        _NEUTRAL_PREFIXES,
        "",
    ),
    (
        True,
        "~~~~~ at ~~~~~~.com|~~~~ at ~~~~~ dot org",
        "e-mail: |write to |contact ",
        "",
    ),
    (
        False,
        "~~~~~~ at ~~~~~~.com|~~~~~~~~~ at www.~~~~~.org|~~~~ at ##.##",
        _NEUTRAL_PREFIXES,
        "",
    ),
    (
        True,
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|fe80::%%%%:%%%:%%%%|%%:%%:%%:%%:%%:%%",
        _NEUTRAL_PREFIXES + "|ip ",
        "",
    ),
    (
        False,
        "1#:3#:4#|#:##:##|#:#:#|##:##:##:##",
        _NEUTRAL_PREFIXES + "|login ",
        "| pm| UTC",
    ),
    (True, _CARDS, _NEUTRAL_PREFIXES + "|card |Visa: |order paid by card ", ""),
    (True, _LONG_NUMBERS, _NEUTRAL_PREFIXES + "|credit card number ", ""),
    (False, _LONG_NUMBERS, "order |tracking number |serial: |ref #", ""),
    (
        False,
        "############|978##########|##############|##################",
        _NEUTRAL_PREFIXES + "|ISBN ",
        "| bytes",
    ),
    (True, _PHONES, _NEUTRAL_PREFIXES + "|call |Tel: ", "| 24 hours a day"),
    (
        True,
        "##########|###-####|0#### ######|### ### ####",
        "phone: |call me on |mobile ",
        "",
    ),
    (
        False,
        "##########|########|###-####|19##-20##|## ### ###|###.###.###",
        _NEUTRAL_PREFIXES + "|$",
        "| people",
    ),
    (
        False,
        "###-###-####|#### ######|###-##-####",
        "part |SKU: |invoice #|ticket ",
        "",
    ),
    (
        True,
        "DE?? #### #### #### #### ##|GB??^^^^##############|NL??^^^^##########",
        _NEUTRAL_PREFIXES + "|IBAN ",
        "",
    ),
    (
        False,
        "^^##^^^^########|^^############|^^## #### #### ####",
        _NEUTRAL_PREFIXES + "|model ",
        "",
    ),
    (True, "###-##-####", _NEUTRAL_PREFIXES + "|SSN ", ""),
    (True, "#########|### ## ####", "SSN: |social security number |passport ", ""),
    (False, "#########", _NEUTRAL_PREFIXES + "|total |order ", "| units"),
    (
        True,
        f"{_HASHES}|#{'*' * 23}|#{'*' * 42}=",
        'token = "|api_key: |secret=|Bearer |PASSWORD ',
        '|"',
    ),
    (True, f"~~_~~~~_#{'*' * 23}|~~~_#{'*' * 35}", _NEUTRAL_PREFIXES, ""),
    (
        False,
        f"{_HASHES}|%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
        _NEUTRAL_PREFIXES + '|commit |sha256 = "',
        "",
    ),
    (
        False,
        "~~~/20##/~~~~~~-~~~~~~-~~~~|~~~~~~~_~~~~~~~_~~~~_v#|^~~~~~^~~~~~~^~~~~~~##",
        _NEUTRAL_PREFIXES,
        "",
    ),
    (True, _DATES, "born |date of birth: |DOB |was born on ", ""),
    (False, _DATES, _NEUTRAL_PREFIXES + "|published |updated: ", ""),
    (
        True,
        "### ^~~~~ Street|## ^~~~~~~ ^~~~ Road|#### ^~~~~ Ave",
        _NEUTRAL_PREFIXES + "|lives at ",
        "",
    ),
    (False, "## ^~~~~~ Court|# ^~~~ Drive", "page |model |item ", ""),
    (True, "^~~~~ ^~~~~~~|^~~~~~~|^~~ ^~~~", "Mr. |Mrs |Dr. |my name is |Name: ", ""),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and its PII ``spans`` (``start``, ``end``)."""

    def hash_row(*salt: Column | str) -> Column:
        return xxhash64(lit(seed), "id", *map(lit, salt))

    def choose(options: Column, salt: str) -> Column:
        return options[pmod(hash_row(salt), size(options)).cast("int")]

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(char == placeholder, chars)
                for placeholder, chars in _ALPHABETS.items()
            ),
            char,
        )
        return substr(
            alphabet, pmod(hash_row(index), length(alphabet)).cast("int") + 1, lit(1)
        )

    families = array(*(struct(*map(lit, family)) for family in _TEMPLATE_FAMILIES))
    df = spark.range(n_examples).select("id", inline(array(choose(families, "family"))))
    df = df.toDF("id", "personal", "value", "before", "after").withColumns(
        {
            name: choose(split(name, r"\|"), name)
            for name in ("value", "before", "after")
        }
    )
    df = df.withColumn(
        "value", array_join(transform(split("value", ""), fill_placeholder), "")
    )
    df = df.withColumn("value", _with_check_digits(col("value")))

    start = length("before")
    span = struct(start.alias("start"), (start + length("value")).alias("end"))
    text = concat(
        "before",
        "value",
        "after",
        choose(lit(["", ".", ", they said", " or so"]), "end"),
    )
    return df.select(
        text.alias("text"),
        F.filter(array(span), lambda _: col("personal")).alias("spans"),
    )


def _with_check_digits(value: Column) -> Column:
    zeroed = translate(value, "!?", "00")
    luhn_digit = (10 - luhn_remainder(regexp_replace(zeroed, "[^0-9]", ""))) % 10
    iban_digits = lpad((98 - iban_remainder(zeroed)).cast("string"), 2, "0")
    return (
        when(value.endswith("!"), replace(value, lit("!"), luhn_digit.cast("string")))
        .when(value.contains("??"), replace(value, lit("??"), iban_digits))
        .otherwise(value)
    )
