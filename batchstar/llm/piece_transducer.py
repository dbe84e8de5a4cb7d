"""A SentencePiece model compiled to a weighted finite-state transducer from bytes to piece ids.

The normaliser is deterministic and runs first. The pieces form a trie whose final nodes have an
arc that emits the piece and returns to the root. Every byte also has a high-cost arc that emits
its fallback piece. Weights are in the tropical semiring: they are summed along a path and
minimised across paths. In a unigram model, a piece's weight is its negated score. A BPE model has
ranks instead of probabilities, so a piece's weight is 0, or infinity if the merge order does not
allow it after the previous piece. In both cases, the shortest path is the model's encoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from batchstar.llm import texts as tx
from batchstar.llm.piece_merges import MergeOrder
from batchstar.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    Piece,
    PieceModel,
)
from batchstar.llm.piece_normaliser import Normaliser
from batchstar.llm.texts import RaggedArray

# Score penalty for an unknown character, relative to a unigram model's rarest piece.
_UNKNOWN_PENALTY = 10.0
# Longer segments would be stragglers in a batch, so they run through the same steps individually.
LONG_SEGMENT_BYTES = 2**14
_STEP_CACHE_SIZE = 2**16


class _Frontier(NamedTuple):
    """The active composition states for a batch of inputs, processed in parallel lanes."""

    # Per trie traversal: its lane and node, and the path cost and previous piece at its start.
    lane: np.ndarray
    node: np.ndarray
    paid: np.ndarray
    before: np.ndarray
    # Per lane: the cost and last piece of the shortest path over the input consumed so far.
    best: np.ndarray
    last: np.ndarray


class ByteTrie:
    """A byte trie with vectorised traversal. Node 0 is the root.

    Nodes are numbered breadth-first, so a child is located by a popcount of its parent's bitmap.
    """

    def __init__(self, values: Mapping[bytes, int]) -> None:
        prefixes = {key[:size] for key in values for size in range(len(key) + 1)} | {
            b""
        }
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_ids = {path: node for node, path in enumerate(paths)}
        edges = np.array(
            [256 * node_ids[path[:-1]] + path[-1] for path in paths[1:]], np.uint64
        )
        self._bits = np.zeros(4 * len(paths), np.uint64)
        np.bitwise_or.at(self._bits, edges >> 6, np.uint64(1) << (edges & 63))
        self._last_child = np.cumsum(np.bitwise_count(self._bits), dtype=np.int32)
        self.value_at = np.array([values.get(path, -1) for path in paths])

    def step(
        self, nodes: np.ndarray, input_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each traversal by one byte; return the matching indices and their new nodes."""
        word_idx = 4 * nodes + (input_bytes >> 6)
        shifted_bits = self._bits[word_idx] >> (input_bytes & 63)
        matched = np.flatnonzero((shifted_bits & 1).astype(bool))
        return matched, self._last_child[word_idx[matched]] + 1 - np.bitwise_count(
            shifted_bits[matched]
        )


class PieceTransducer:
    """Encodes and decodes batches of texts."""

    def __init__(self, model: PieceModel) -> None:
        self._n_pieces = len(model.pieces)
        self._has_fallback = any(piece.kind == BYTE for piece in model.pieces)
        # Without byte fallback, byte arcs emit out-of-vocabulary ids that later map to unknown.
        placeholders = (
            []
            if self._has_fallback
            else [Piece(bytes([b]), 0.0, BYTE) for b in range(256)]
        )
        model = replace(model, pieces=(*model.pieces, *placeholders))
        surfaces, scores, kinds = zip(*model.pieces)
        self._kinds = np.array(kinds, np.int8)
        if np.count_nonzero(self._kinds == BYTE) != 256 or UNKNOWN not in kinds:
            raise ValueError(
                "the model must have an unknown piece, and all byte pieces or none"
            )
        self._normaliser = Normaliser(model)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in surfaces])
        self._unknown = kinds.index(UNKNOWN)
        self._is_space = np.array(
            [p.surface == b" " and p.kind == NORMAL for p in model.pieces]
        )

        self._merges = MergeOrder(model) if model.kind == BPE else None
        is_usable = self._merges.is_reachable if self._merges else self._kinds == NORMAL
        usable_ids = np.flatnonzero(is_usable)
        self._trie = ByteTrie({surfaces[piece]: piece for piece in usable_ids})
        self._weights = np.zeros(len(scores)) if self._merges else -np.array(scores)

        byte_pieces = sorted(
            np.flatnonzero(self._kinds == BYTE), key=surfaces.__getitem__
        )
        self._fallbacks = np.array(byte_pieces)
        is_char_start = np.arange(256) >> 6 != 0b10
        penalty = self._weights[usable_ids].max(initial=0) + _UNKNOWN_PENALTY
        self._weights[self._fallbacks] = penalty * is_char_start

        # Mark byte pairs that a piece or character can span. Any other pair is a segment boundary,
        # where all paths converge.
        self._spanned = np.tile(~is_char_start, (256, 1))
        piece_bytes = tx.text_bytes(self._surfaces.take(usable_ids))
        pair_starts = tx.ragged_ranges(
            piece_bytes.offsets[:-1], piece_bytes.sizes - 1
        ).values
        self._spanned[
            piece_bytes.values[pair_starts], piece_bytes.values[pair_starts + 1]
        ] = True

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each text as piece ids. Segments are deduplicated so that each is encoded once."""
        data, offsets = self._normaliser.apply(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        paths = self._shortest_paths(tx.text_bytes(segments.dictionary))
        encoded = paths.to_lists().take(segments.indices)
        id_offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = RaggedArray(encoded.values.to_numpy(), id_offsets)
        return ids if self._has_fallback else self._with_unknowns(ids)

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of ids to bytes, treating out-of-vocabulary ids as the unknown piece."""
        is_known = (ids.values >= 0) & (ids.values < self._n_pieces)
        ids = RaggedArray(np.where(is_known, ids.values, self._unknown), ids.offsets)
        ids = ids.where(self._kinds[ids.values] != CONTROL)
        if self._normaliser.squeezes_spaces:
            ids = self._without_leading_spaces(ids)
        data, piece_starts = tx.text_bytes(self._surfaces.take(ids.values))
        offsets = piece_starts[ids.offsets]
        if not (self._normaliser.adds_prefix or self._normaliser.squeezes_spaces):
            return RaggedArray(data, offsets)
        row_starts = ids.offsets[:-1][ids.sizes > 0]
        text_starts = piece_starts[
            row_starts[self._kinds[ids.values[row_starts]] == NORMAL]
        ]
        prefixes = text_starts[data[text_starts] == ord(" ")]
        return RaggedArray(
            np.delete(data, prefixes), offsets - np.searchsorted(prefixes, offsets)
        )

    def _without_leading_spaces(self, ids: RaggedArray) -> RaggedArray:
        non_space_counts = tx.sizes_to_offsets(~self._is_space[ids.values])
        return ids.where(
            non_space_counts[1:]
            > np.repeat(non_space_counts[ids.offsets[:-1]], ids.sizes)
        )

    def _with_unknowns(self, ids: RaggedArray) -> RaggedArray:
        """Collapse each run of out-of-vocabulary bytes into a single unknown piece."""
        is_unknown = ids.values >= self._n_pieces
        ids = RaggedArray(np.where(is_unknown, self._unknown, ids.values), ids.offsets)
        return ids.where(~is_unknown | ids.changes())

    def _shortest_paths(self, segments: RaggedArray) -> RaggedArray:
        """Run Viterbi: record the last piece on the shortest path to each byte, then backtrack."""
        data = segments.values
        starts = segments.offsets[:-1]
        ends = segments.offsets[1:]
        is_long = segments.sizes > LONG_SEGMENT_BYTES
        last_piece = self._compose_together(
            data, starts[~is_long], segments.sizes[~is_long]
        )
        on_path = np.zeros(len(data), bool)
        for start, end in zip(starts[is_long], ends[is_long]):
            last_piece[start:end] = np.fromiter(
                self._compose_alone(data[start:end]), np.int32
            )
            while end > start:
                on_path[end - 1] = True
                end -= self._lengths[last_piece[end - 1]]

        starts, ends = starts[~is_long], ends[~is_long]
        while len(ends):
            on_path[ends - 1] = True
            ends = ends - self._lengths[last_piece[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return RaggedArray(last_piece, segments.offsets).where(on_path)

    def _compose_together(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the best last piece at each byte, vectorised over many segments of `data`."""
        starts = starts[np.argsort(-sizes, kind="stable")]
        active_counts = len(starts) - np.cumsum(np.bincount(sizes))[:-1]
        last_piece = np.empty(len(data), np.int32)
        frontier = self._at_start(len(starts))
        for step, n_lanes in enumerate(active_counts.tolist()):
            positions = starts[:n_lanes] + step
            frontier = self._advance(frontier, data[positions])
            last_piece[positions] = frontier.last
        return last_piece

    def _compose_alone(self, segment: np.ndarray) -> Iterator[int]:
        """Yield the best last piece at each byte of one long segment, using lazy determinisation.

        Only text with few distinct characters produces long segments. Once costs are made relative
        to the best path, such text keeps revisiting frontiers whose transitions are already cached.
        """
        initial = self._at_start(1)

        def to_cache_key(frontier: _Frontier) -> tuple[bytes, ...]:
            return tuple(
                field.astype(template.dtype).tobytes()
                for field, template in zip(frontier, initial)
            )

        @lru_cache(_STEP_CACHE_SIZE)
        def step(state: tuple[bytes, ...], byte: int) -> tuple[tuple[bytes, ...], int]:
            fields = (
                np.frombuffer(field, template.dtype)
                for field, template in zip(state, initial)
            )
            advanced = self._advance(_Frontier(*fields), np.array([byte], np.uint8))
            relative = advanced._replace(
                paid=advanced.paid - advanced.best, best=initial.best
            )
            return to_cache_key(relative), int(advanced.last[0])

        state = to_cache_key(initial)
        for byte in segment.tobytes():
            state, piece = step(state, byte)
            yield piece

    def _at_start(self, n_lanes: int) -> _Frontier:
        empty_fields = (
            np.empty(0, dtype) for dtype in (np.int64, np.int32, float, np.int64)
        )
        return _Frontier(
            *empty_fields, np.zeros(n_lanes), np.full(n_lanes, self._unknown)
        )

    def _advance(self, frontier: _Frontier, input_bytes: np.ndarray) -> _Frontier:
        """Consume one byte in each of the first `len(input_bytes)` lanes; the rest are finished."""
        n_lanes = len(input_bytes)
        best_cost = frontier.best[:n_lanes]
        is_active = frontier.lane < n_lanes
        root_states = (
            np.arange(n_lanes),
            np.zeros(n_lanes, np.int32),
            best_cost,
            frontier.last[:n_lanes],
        )
        lane, node, prefix_cost, prev_piece = (
            np.concatenate((old[is_active], new))
            for old, new in zip(frontier, root_states)
        )
        matched, node = self._trie.step(node, input_bytes[lane])
        lane = lane[matched]
        prefix_cost = prefix_cost[matched]
        prev_piece = prev_piece[matched]

        piece = self._trie.value_at[node]
        arcs = np.flatnonzero(piece >= 0)
        if self._merges:
            arcs = arcs[self._merges.allows(prev_piece[arcs], piece[arcs])]
        last_piece = self._fallbacks[input_bytes]
        best_cost = best_cost + self._weights[last_piece]
        path_cost = prefix_cost[arcs] + self._weights[piece[arcs]]
        np.minimum.at(best_cost, lane[arcs], path_cost)
        # Break ties in favour of the longest last piece by assigning it last.
        best_arcs = arcs[path_cost == best_cost[lane[arcs]]][::-1]
        last_piece[lane[best_arcs]] = piece[best_arcs]
        return _Frontier(lane, node, prefix_cost, prev_piece, best_cost, last_piece)
