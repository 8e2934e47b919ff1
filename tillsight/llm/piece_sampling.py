"""Reproducible, lossless sampling of SentencePiece segmentations.

The possible segmentations of a text form a lattice. A forward pass sums the path weights, and a
backward pass samples one path with probability proportional to its weight (Kudo, 2018). Random
numbers are hashes of the seed, the row key and the position in the text, so a row's encoding is
deterministic across partitions, batches and retries.

The lattice splits into independent chunks between any two bytes that are never adjacent in a piece.
Each batch builds the lattice once per distinct chunk, then samples all occurrences together.

Null text is treated as empty, and long text is not truncated. Each input row, including duplicates,
produces one output row, and null ids are preserved. Other columns are ignored, and an empty corpus
returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tillsight.llm import ragged
from tillsight.llm.tasks import select_document_fields, prepare_session, make_text_udf
from tillsight.llm.words import GOLDEN_GAMMA, hash_spans, mix64

# Quantize probabilities to integers so their cumulative sums don't depend on the rest of the batch.
_SAMPLING_RESOLUTION = 2**30


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece vocabulary with each piece's surface bytes and log probability, by id."""

    surfaces: tuple[bytes, ...]
    log_probabilities: np.ndarray
    ordinary_ids: np.ndarray
    byte_ids: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Load a SentencePiece model from the submitting machine. It must have byte fallback.

        Unigram model scores are log probabilities. BPE scores are only ranks, so they are converted
        to probabilities using Zipf's law. Text normalization is never applied because it is lossy.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        )
        if not all(model.is_byte(byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text."
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary_ids = [
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        surfaces = [b""] * len(model)
        for id_ in ordinary_ids:
            surfaces[id_] = model.id_to_piece(id_).replace("▁", " ").encode()
        for value, id_ in enumerate(byte_ids):
            surfaces[id_] = bytes([value])

        scores = np.array(model.get_score(ordinary_ids))
        if np.array_equal(scores, np.rint(scores)):
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(model), scores.min())
        log_probabilities[ordinary_ids] = scores
        prefix = b" " if model.encode("a", out_type=str)[0].startswith("▁") else b""
        return cls(
            tuple(surfaces), log_probabilities, np.array(ordinary_ids), byte_ids, prefix
        )

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's transition table and the piece id at each node (-1 if none).

        Transitions are indexed by ``256 * node + byte``, and 0 means no transition.
        """
        data, offsets = ragged.from_binary(self._surface_array.take(self.ordinary_ids))
        lengths = np.diff(offsets)
        nodes = np.zeros(len(lengths), np.int64)
        transition_keys = [np.zeros(1, np.int64)]
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            new_keys, inverse = np.unique(
                256 * nodes[active] + data[offsets[active] + depth], return_inverse=True
            )
            nodes[active] = sum(map(len, transition_keys)) + inverse
            transition_keys.append(new_keys)
        transition_keys = np.concatenate(transition_keys)
        transitions = np.zeros(
            256 * len(transition_keys), np.min_scalar_type(len(transition_keys))
        )
        transitions[transition_keys[1:]] = np.arange(1, len(transition_keys))
        node_piece_ids = np.full(len(transition_keys), -1, np.int32)
        node_piece_ids[nodes] = self.ordinary_ids
        return transitions, node_piece_ids

    @cached_property
    def separates(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split, indexed by ``256 * byte + next_byte``.

        A pair is safe to split if it never occurs within a piece or a UTF-8 character.
        """
        data, offsets = ragged.from_binary(self._surface_array.take(self.ordinary_ids))
        pair_starts = ragged.concat_ranges(offsets[:-1], np.diff(offsets) - 1)
        can_split = np.ones((256, 256), bool)
        can_split[data[pair_starts], data[pair_starts + 1]] = False
        can_split[:, 0x80:0xC0] = False
        return can_split.ravel()

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        data, byte_offsets = ragged.from_binary(self._surface_array.take(ids))
        decoded = ragged.to_binary(data, byte_offsets[offsets])
        stripped = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(decoded, self.prefix), stripped, decoded)


class _Lattice:
    """Forward-filtered segmentation lattice for the text chunks concatenated in ``data``.

    Node n is the position after byte n - 1, and node 0 is the start of every chunk. A node's
    incoming edges are stored contiguously from ``first_edge``, and their quantized probabilities
    sum to its ``n_tickets``.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        alpha: float,
        data: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        depths = ragged.concat_ranges(0, lengths)
        starts, sizes, piece_ids = _find_lattice_edges(
            vocabulary, data, np.repeat(lengths, lengths) - depths
        )
        ends = starts + sizes
        order = np.argsort(depths[ends - 1] * len(data) + ends, kind="stable")
        starts, ends = starts[order], ends[order]
        self.sizes = sizes[order]
        self.pieces = piece_ids[order]
        self.sources = np.where(depths[starts] == 0, 0, starts)

        first_edges = ragged.run_starts(ends)
        edge_offsets = np.append(first_edges, len(ends))
        nodes = ends[first_edges]
        level_offsets = np.append(
            ragged.run_starts(depths[nodes - 1]), len(nodes)
        ).tolist()
        fan_in = np.diff(edge_offsets)
        weights = alpha * vocabulary.log_probabilities[self.pieces]
        forward_scores = np.zeros(len(data) + 1)
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(edge_offsets[low], edge_offsets[high])
            group_starts = edge_offsets[low:high] - edge_offsets[low]
            path_scores = forward_scores[self.sources[edges]] + weights[edges]
            max_scores = np.maximum.reduceat(path_scores, group_starts)
            weights[edges] = np.exp(
                path_scores - np.repeat(max_scores, fan_in[low:high])
            )
            forward_scores[nodes[low:high]] = max_scores + np.log(
                np.add.reduceat(weights[edges], group_starts)
            )

        probabilities = weights / np.repeat(
            np.add.reduceat(weights, first_edges), fan_in
        )
        cum_weights = ragged.lengths_to_offsets(
            (probabilities * _SAMPLING_RESOLUTION).astype(np.int64)
        )
        self.ticket_ends = (
            cum_weights[1:] - np.repeat(cum_weights[first_edges], fan_in)
        ).astype(np.uint32)
        self.first_edge = np.zeros(len(forward_scores), np.int64)
        self.first_edge[nodes] = first_edges
        self.n_tickets = np.zeros(len(forward_scores), np.uint32)
        self.n_tickets[nodes] = self.ticket_ends[edge_offsets[1:] - 1]

    def draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one incoming edge for each of ``nodes``, given 64 random bits per node."""
        draws = ((random_bits >> 32) * self.n_tickets[nodes] >> 32).astype(np.uint32)
        edges = self.first_edge[nodes]
        active = np.flatnonzero(draws >= self.ticket_ends[edges])
        while len(active):
            edges[active] += 1
            active = active[draws[active] >= self.ticket_ends[edges[active]]]
        return edges


def _find_lattice_edges(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> list[np.ndarray]:
    """Return the start, size and id of every matching piece, longest first.

    A piece must fit within ``remaining_bytes`` at its start position. Characters without a piece of
    their own also get byte fallback edges.
    """
    transitions, node_piece_ids = vocabulary.trie
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_sizes = np.diff(char_starts, append=len(data))
    unmatched_sizes = np.zeros(len(data), np.int64)
    unmatched_sizes[char_starts] = char_sizes

    edges_by_size = []
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(starts):
        size = len(edges_by_size) + 1
        nodes = transitions[256 * nodes + data[starts + size - 1]].astype(np.int64)
        matched = np.flatnonzero(node_piece_ids[nodes] >= 0)
        edges_by_size.append(
            (
                starts[matched],
                np.full(len(matched), size, np.int16),
                node_piece_ids[nodes[matched]],
            )
        )
        unmatched_sizes[starts[matched][unmatched_sizes[starts[matched]] == size]] = 0
        active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > size))
        starts, nodes = starts[active], nodes[active]

    unmatched_starts = np.flatnonzero(unmatched_sizes)
    starts = ragged.concat_ranges(unmatched_starts, unmatched_sizes[unmatched_starts])
    ids = vocabulary.byte_ids[data[starts]].astype(np.int32)
    fallback_edges = starts, np.ones(len(starts), np.int16), ids
    return [
        np.concatenate(parts) for parts in zip(*reversed(edges_by_size), fallback_edges)
    ]


def sample_pieces(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation per text and return the flattened piece ids and per-text offsets."""
    texts = texts.cast(pa.binary())
    prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, b"")
    data, offsets = ragged.from_binary(
        pc.if_else(pc.equal(texts, b""), texts, prefixed)
    )
    if not len(data):
        return np.zeros(0, np.int32), offsets

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.separates[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunk_hashes = pc.dictionary_encode(
        hash_spans(data.tobytes(), chunk_offsets[:-1], chunk_offsets[1:])
    )
    chunk_ids = chunk_hashes.indices.to_numpy()
    unique_indices = np.empty(len(chunk_hashes.dictionary), np.int64)
    unique_indices[chunk_ids] = np.arange(len(chunk_ids))
    lengths = np.diff(chunk_offsets)[unique_indices]
    lattice = _Lattice(
        vocabulary,
        alpha,
        data[ragged.concat_ranges(chunk_offsets[unique_indices], lengths)],
        lengths,
    )

    positions = chunk_offsets[1:]
    nodes = np.cumsum(lengths)[chunk_ids]
    text_seeds = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
    chunk_seeds = np.repeat(
        text_seeds, np.diff(np.searchsorted(chunk_offsets, offsets))
    )
    piece_ids_by_end = np.full(len(data) + 1, -1, np.int32)
    while len(nodes):
        edges = lattice.draw(
            nodes, mix64(chunk_seeds + positions.view(np.uint64) * GOLDEN_GAMMA)
        )
        piece_ids_by_end[positions] = lattice.pieces[edges]
        nodes = lattice.sources[edges]
        active = np.flatnonzero(nodes > 0)
        positions = positions[active] - lattice.sizes[edges[active]]
        nodes = nodes[active]
        chunk_seeds = chunk_seeds[active]
    ends = np.flatnonzero(piece_ids_by_end >= 0)
    return piece_ids_by_end[ends], np.searchsorted(ends, offsets, "right")


def _encode_texts(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: pa.Array
) -> dict[str, object]:
    ids, offsets = sample_pieces(vocabulary, alpha, texts, seeds.to_numpy())
    return {
        "piece_ids": ragged.to_lists(ids, offsets),
        "n_pieces": np.diff(offsets),
        "lossless": pc.equal(vocabulary.spell(ids, offsets), texts.cast(pa.binary())),
    }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return each document's sampled ``piece_ids``, their count, and whether they round-trip.

    Segmentations are sampled in proportion to their probability raised to the power ``alpha``: 0
    samples uniformly, and a large value almost always selects the most likely one. Change ``seed``
    for each epoch. Rows with the same ``doc_id`` (including null) and the same text get the same
    pieces. Empty text produces no pieces.
    """
    if alpha < 0:
        raise ValueError(f"alpha cannot be negative, as {alpha} is.")
    schema = "piece_ids array<int>, n_pieces long, lossless boolean"
    encode_udf = make_text_udf(partial(_encode_texts, vocabulary, alpha), schema)
    return select_document_fields(
        docs, encode_udf("text", xxhash64(lit(seed), col("doc_id").cast("long")))
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``piece_ids`` and return its ``doc_id`` and ``text``.

    Control pieces, nulls and out-of-vocabulary ids are skipped. Invalid UTF-8 sequences, which
    `encode` never produces, become replacement characters.
    """
    prepare_session(encoded_df.sparkSession)

    @arrow_udf("binary")
    def decode_piece_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(vocabulary.surfaces))
        offsets = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return vocabulary.spell(
            ids[is_valid],
            ragged.lengths_to_offsets(ragged.segment_sums(is_valid, offsets)),
        )

    text = make_valid_utf8(decode_piece_ids("piece_ids").cast("string"))
    return encoded_df.select("doc_id", text.alias("text"))
