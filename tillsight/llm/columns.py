"""Column expressions that several operators share. All are built-in functions, with no Python."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    split,
    transform,
    translate,
    xxhash64,
)

_WORD_DELIMITER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCAN_BLOCK_SIZE = 256


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def document_key() -> Column:
    """What identifies a document in joins: its id or, if it has none, a hash of its text."""
    return coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))


def word_array(text: Column | str) -> Column:
    """The runs of digits, letters and non-ASCII characters, with A to Z in lower case.

    Splitting at the gaps is several times faster than extracting the words as matches.
    """
    folded = translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(folded, _WORD_DELIMITER), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once, even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold a non-empty array of integers from 0, and list the result after each element.

    Appending to an array copies it, so the results are gathered in blocks.
    """

    def scan_block(blocks: Column, first: Column) -> Column:
        results = aggregate(
            F.slice(values, first, _SCAN_BLOCK_SIZE),
            F.slice(element_at(blocks, -1), -1, 1),
            lambda done, value: array_append(done, step(element_at(done, -1), value)),
        )
        return array_append(blocks, F.slice(results, 2, _SCAN_BLOCK_SIZE))

    firsts = sequence(lit(1), size(values), lit(_SCAN_BLOCK_SIZE))
    blocks = aggregate(firsts, array(array(lit(0))), scan_block)
    return F.slice(flatten(blocks), 2, size(values))
