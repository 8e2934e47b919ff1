"""Small test corpora and pure-Python reference tokenizers."""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql.functions import lit

from tests.helpers import create_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "result score spans row digest label n_words block shard sketch term position class_id "
    "changed described metadata training kept"
).split()


def spaced_words(text: str | None, fold: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if fold else {})
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(rng: Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    syllables = ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru"]
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def corpus(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs or from texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return create_df(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


LONG_TEXT = generate_text(Random(0), 120_000)

# Null, empty and very long texts, special characters, exact and normalised duplicates, a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "ÉCOLE école İi 漢字 😀 a\x00b no\xa0break ▁mark ﻿"),
    (6, "the same six words come twice"),
    (6, "the same six words come twice"),
    (7, "The same six  words come TWICE"),
    (None, "a row that has no id at all"),
    (-8, "x" * 20_000),
    (2**62, LONG_TEXT),
]
