"""Basic text statistics: length, symbol and repetition counts."""

from __future__ import annotations

import numpy as np

from tillsight.llm import ragged
from tillsight.llm.words import (
    TokenizedBatch,
    build_byte_mask_table,
    combine,
    hash_spans,
)

REPEAT_WINDOW = 8

TEXT_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_WORD_CHARACTER_START = build_byte_mask_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = build_byte_mask_table(rb"[#*$%&|<>]")


def text_counts(batch: TokenizedBatch) -> dict[str, np.ndarray]:
    """Compute the `TEXT_COUNTS_SCHEMA` fields for each text. ``word_chars`` counts code points."""
    return {
        "n_words": batch.counts,
        "word_chars": batch.count_bytes(_WORD_CHARACTER_START),
        "n_symbols": batch.count_bytes(_SYMBOL),
        "n_dup_lines": count_duplicate_lines(batch),
        "n_repeat_words": count_repeated_words(batch),
    }


def count_duplicate_lines(batch: TokenizedBatch) -> np.ndarray:
    """Count the lines in each text that duplicate an earlier line, ignoring lines without words."""
    ends = np.flatnonzero(np.frombuffer(batch.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.diff(np.searchsorted(batch.starts, ends), prepend=0) > 0
    starts, ends = starts[has_words], ends[has_words]
    text_ids = np.searchsorted(batch.text_offsets, starts, "right") - 1
    _, first_indices = np.unique(
        combine(text_ids, hash_spans(batch.data, starts, ends)), return_index=True
    )
    return np.bincount(np.delete(text_ids, first_indices), minlength=batch.n_texts)


def count_repeated_words(
    batch: TokenizedBatch, size: int = REPEAT_WINDOW
) -> np.ndarray:
    """Count the words in each text covered by a ``size``-word n-gram repeated within that text."""
    hashes, ngram_starts = batch.windows(size)
    keys = combine(ragged.parent_indices(batch.counts)[ngram_starts], hashes)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    repeat_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(batch.hashes), bool)
    for offset in range(size):
        covered[repeat_starts + offset] = True
    return ragged.segment_sums(covered, batch.offsets)
