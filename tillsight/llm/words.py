"""Vectorized tokenization of text batches into 64-bit word and n-gram hashes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm import ragged


def build_byte_mask_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_mask_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_mask_table(rb"[0-9A-Za-z\x80-\xFF]")
_UTF8_CONTINUATION = build_byte_mask_table(rb"[\x80-\xBF]")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of values. ``second`` must already be hashed."""
    return mix64(first.astype(np.uint64, copy=False) * GOLDEN_GAMMA + second)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * ragged.concat_ranges(1, n_tail_blocks)
    spans = np.repeat(long_spans, n_tail_blocks)
    tail_blocks = (
        blocks[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] += ragged.segment_sums(
        combine(offsets, mix64(tail_blocks)), ragged.lengths_to_offsets(n_tail_blocks)
    )
    return combine(lengths, hashes)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts tokenized into words.

    ``data`` holds the UTF-8 texts, each followed by a newline. ``text_offsets`` gives the byte
    offsets of the texts in ``data``, and ``starts`` and ``ends`` give those of the words.
    ``offsets`` groups the words by text.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, fold_case: bool = True
    ) -> TokenizedBatch:
        """Tokenize texts into maximal runs of ``alphabet`` bytes. Case folding is ASCII-only."""
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b"\n"
        )
        content, text_offsets = ragged.from_binary(terminated_texts)
        data = content.tobytes()
        in_word = np.frombuffer(b"\0" + data.translate(alphabet), bool)
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        hashes = hash_spans(data.lower() if fold_case else data, starts, ends)
        return cls(
            data,
            text_offsets,
            starts,
            ends,
            hashes,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def count_bytes(self, mask_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match ``mask_table``.

        The table comes from `build_byte_mask_table` and must not match newlines.
        """
        return ragged.segment_sums(
            np.frombuffer(self.data.translate(mask_table), bool), self.text_offsets
        )

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the containing text."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data.translate(_UTF8_CONTINUATION), bool)
        )
        text_starts = self.text_offsets[
            np.searchsorted(self.text_offsets, byte_offsets, "right") - 1
        ]
        n_continuations = np.searchsorted(
            continuations, byte_offsets
        ) - np.searchsorted(continuations, text_starts)
        return byte_offsets - text_starts - n_continuations

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each ``size``-word n-gram within a single text."""
        n_windows = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for shift in range(1, size):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[shift : shift + n_windows]
        starts = ragged.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - size + 1, 0)
        )
        return mix64(hashes[starts]), starts

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, with per-text offsets.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        hashes, starts = self.windows(size)
        counts = self.counts
        short_texts = np.flatnonzero((counts > 0) & (counts < size))
        positional_hashes = combine(
            ragged.concat_ranges(1, counts[short_texts]),
            self.hashes[
                ragged.concat_ranges(self.offsets[short_texts], counts[short_texts])
            ],
        )
        text_hashes = ragged.segment_sums(
            positional_hashes, ragged.lengths_to_offsets(counts[short_texts])
        )
        hashes = np.insert(
            hashes, np.searchsorted(starts, self.offsets[short_texts]), text_hashes
        )

        offsets = ragged.lengths_to_offsets(np.maximum(counts - size + 1, counts > 0))
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.zeros(len(hashes) + 1, bool)
        is_first_occurrence[ragged.run_starts(hashes)] = True
        is_first_occurrence[offsets] = True
        unique_indices = np.flatnonzero(is_first_occurrence[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
