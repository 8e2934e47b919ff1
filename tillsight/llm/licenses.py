"""Detect license mentions and full license template matches in documents.

Null text is treated as empty, and long text is not truncated. Each input row, including duplicates,
produces one output row, and null ids are preserved. Other columns are ignored, and an empty corpus
returns no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_union,
    size,
    sort_array,
    when,
)

from tillsight.llm.license_templates import MENTIONS, TEMPLATES
from tillsight.llm.tasks import select_document_fields, make_text_udf
from tillsight.llm.template_automata import Automaton, hash_words
from tillsight.llm.words import ALPHANUMERIC, TokenizedBatch

# Typographic variants of ASCII characters: no-break spaces, curly quotes, dashes and bullets.
_UNICODE_PUNCTUATION = r"[\x{A0}\x{AB}\x{BB}\x{2000}-\x{206F}]"

_FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<label: string, word: long>>, "
    "matches array<struct<start: long, end: long, label: string>>"
)


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[tuple[str, str]], mentions: Mapping[str, str]
    ) -> None:
        self.phrases = [
            (hash_words(phrase), label) for phrase, label in mentions.items()
        ]
        self.labels = [label for label, _ in templates]
        self.automata = [Automaton(template) for _, template in templates]
        mandatory_words = sorted(
            {word for automaton in self.automata for word in automaton.mandatory}
        )
        self.needed = pa.array(mandatory_words, pa.uint64())
        self.needs = np.array(
            [
                [word in automaton.mandatory for automaton in self.automata]
                for word in mandatory_words
            ],
            np.float32,
        ).reshape(len(mandatory_words), len(templates))

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        words = TokenizedBatch.of(texts, ALPHANUMERIC)
        normalized = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
        normalized_words = (
            words
            if normalized.equals(texts)
            else TokenizedBatch.of(normalized, ALPHANUMERIC)
        )
        return {
            "n_words": words.counts,
            "mentions": self._mentions(words),
            "matches": self._matches(normalized_words),
        }

    def _mentions(self, words: TokenizedBatch) -> list[list[tuple]]:
        mentions_by_text = [[] for _ in range(words.n_texts)]
        for phrase, label in self.phrases:
            positions = np.flatnonzero(words.hashes == phrase[0])
            text_indices = np.searchsorted(words.offsets, positions, "right") - 1
            in_bounds = positions + len(phrase) <= words.offsets[text_indices + 1]
            positions = positions[in_bounds]
            text_indices = text_indices[in_bounds]
            windows = words.hashes[positions[:, None] + np.arange(len(phrase))]
            is_match = (windows == np.array(phrase, np.uint64)).all(axis=1)
            for text_idx, position in zip(text_indices[is_match], positions[is_match]):
                mentions_by_text[text_idx].append(
                    (label, position - words.offsets[text_idx])
                )
        return mentions_by_text

    def _matches(self, words: TokenizedBatch) -> list[list[tuple]]:
        """Run each automaton on the texts that contain all of its mandatory words."""
        mandatory_indices = (
            pc.index_in(words.hashes, self.needed).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(mandatory_indices >= 0)
        is_missing = np.ones((words.n_texts, len(self.needed)), np.float32)
        is_missing[
            np.searchsorted(words.offsets, positions, "right") - 1,
            mandatory_indices[positions],
        ] = 0

        match_keys, bounds = [], []
        for text_idx, template_idx in np.argwhere(is_missing @ self.needs == 0):
            text_start, text_end = words.offsets[text_idx : text_idx + 2]
            for start, stop in self.automata[template_idx].matches(
                words.hashes[text_start:text_end].tolist()
            ):
                match_keys.append((text_idx, self.labels[template_idx]))
                bounds.append(
                    (
                        words.starts[text_start + start],
                        words.ends[text_start + stop - 1],
                    )
                )

        matches_by_text = [[] for _ in range(words.n_texts)]
        for (text_idx, label), span in zip(
            match_keys, words.characters_before(np.array(bounds, int))
        ):
            matches_by_text[text_idx].append((*span, label))
        return [sorted(matches) for matches in matches_by_text]


def scan(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Scan each document for license mentions and template matches.

    ``mentions`` maps phrases to labels, and ``templates`` holds (label, markup) pairs.

    ``n_base`` is the number of mentions and ``base_labels`` holds their labels. ``first_word`` and
    ``last_word`` are the word offsets of the first and last mention, or null if there are none.
    ``matches`` holds the spans that match a template, as code point offsets; spans from different
    templates may overlap. ``labels`` is the sorted union of mention and match labels. ``score`` is
    1 if a template matches, 0.5 if there are only mentions, and 0 otherwise, including for empty
    text.
    """
    findings_df = select_document_fields(
        docs,
        make_text_udf(_LicenseScanner(templates, mentions), _FINDINGS_SCHEMA)("text"),
    )
    score = (
        when(size("matches") > 0, 1.0).when(size("mentions") > 0, 0.5).otherwise(0.0)
    )
    return findings_df.select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        sort_array(array_distinct("mentions.label")).alias("base_labels"),
        sort_array(array_union("mentions.label", "matches.label")).alias("labels"),
        score.alias("score"),
        "matches",
    )
