"""Compile marked-up templates into word-level automata.

Templates use the SPDX license list markup:

- ``<<beginOptional>> ... <<endOptional>>`` marks optional text. Optional regions can be nested.
- ``<<var;name="holder";match=".+">>`` marks replaceable text. The pattern is ``.+`` for one or more
  words, ``.*`` for zero or more, or literal phrases separated by ``|``.

All other text is mandatory and must match word for word. Case, whitespace and punctuation are
ignored, so line wrapping and comment markers do not affect matching.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa

from tillsight.llm.words import ALPHANUMERIC, TokenizedBatch

MAX_REPLACED_WORDS = 24


def hash_words(text: str) -> list[int]:
    return TokenizedBatch.of(pa.array([text]), ALPHANUMERIC).hashes.tolist()


def _members(states: int) -> Iterator[int]:
    while states:
        lowest_bit = states & -states
        yield lowest_bit.bit_length() - 1
        states ^= lowest_bit


@dataclass(frozen=True)
class _Fragment:
    """A compiled template fragment with its start states, end states and mandatory words."""

    first: int = 0
    last: int = 0
    optional: bool = True
    mandatory: frozenset[int] = frozenset()


class Automaton:
    """A position automaton (Glushkov, 1961) with one state per template word.

    State sets are integer bitmasks, so all paths through the template are followed at once without
    backtracking. ``mandatory`` holds the words present in every match, and ``openers`` holds the
    words a match can start with.
    """

    def __init__(self, template: str) -> None:
        self._following: list[int] = []
        self._states_of: dict[int | None, int] = defaultdict(int)
        root = self._compile(template)
        self._any_word = self._states_of.pop(None, 0)
        if root.optional or root.first & self._any_word:
            raise ValueError(
                "A template needs mandatory wording, and cannot begin with free text."
            )
        self._first, self._last = root.first, root.last
        self.mandatory = root.mandatory
        self.openers = {
            word for word, states in self._states_of.items() if states & root.first
        }

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the ``[start, end)`` word range of each leftmost-longest, non-overlapping match."""
        end = 0
        for start in [
            position for position, word in enumerate(words) if word in self.openers
        ]:
            if start >= end and (match_end := self._longest_from(words, start)):
                end = match_end
                yield start, end

    def _longest_from(self, words: Sequence[int], start: int) -> int | None:
        next_states, end = self._first, None
        for position in range(start, len(words)):
            states = next_states & (
                self._states_of.get(words[position], 0) | self._any_word
            )
            if not states:
                break
            if states & self._last:
                end = position + 1
            next_states = 0
            for state in _members(states):
                next_states |= self._following[state]
        return end

    def _compile(self, template: str) -> _Fragment:
        stack = [_Fragment()]
        for token in re.split(r"(<<.*?>>)", template, flags=re.DOTALL):
            if token.startswith("<<beginOptional"):
                stack.append(_Fragment())
                continue
            if token == "<<endOptional>>" and len(stack) > 1:
                fragment = replace(stack.pop(), optional=True, mandatory=frozenset())
            elif var_match := re.fullmatch(
                r'<<var;.*match="(.*?)".*>>', token, re.DOTALL
            ):
                fragment = self._replaceable(var_match[1])
            elif token.startswith("<<"):
                raise ValueError(f"Unexpected markup: {token}")
            else:
                fragment = self._phrase(token)
            stack[-1] = self._then(stack[-1], fragment)
        if len(stack) > 1:
            raise ValueError("An optional region is never closed.")
        return stack[0]

    def _word(self, word: int | None) -> _Fragment:
        """Add a state that matches ``word``, or any word if it is None."""
        state = 1 << len(self._following)
        self._following.append(0)
        self._states_of[word] |= state
        return _Fragment(state, state, False, frozenset({word} - {None}))

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for state in _members(left.last):
            self._following[state] |= right.first
        return _Fragment(
            left.first | (right.first if left.optional else 0),
            right.last | (left.last if right.optional else 0),
            left.optional and right.optional,
            left.mandatory | right.mandatory,
        )

    def _phrase(self, text: str) -> _Fragment:
        return reduce(self._then, map(self._word, hash_words(text)), _Fragment())

    def _replaceable(self, pattern: str) -> _Fragment:
        if pattern in (".+", ".*"):
            wildcards = [self._word(None) for _ in range(MAX_REPLACED_WORDS)]
            chain = reduce(self._then, wildcards)
            return _Fragment(
                chain.first, sum(word.last for word in wildcards), pattern == ".*"
            )
        if re.search(r"[\\()\[\]{}*+?^$]", pattern):
            raise ValueError(
                f"Only .+, .* and plain alternatives can be matched, not {pattern}"
            )
        choices = [self._phrase(choice) for choice in pattern.split("|")]
        return _Fragment(
            sum(choice.first for choice in choices),
            sum(choice.last for choice in choices),
            any(choice.optional for choice in choices),
            frozenset.intersection(*(choice.mandatory for choice in choices)),
        )
