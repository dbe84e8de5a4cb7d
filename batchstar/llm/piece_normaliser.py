"""SentencePiece normalisation, implemented as a deterministic byte-to-byte transducer.

Depending on the model's settings, it applies the character map (such as NFKC or case folding),
removes extra spaces and adds the leading space prefix.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from batchstar.llm import texts as tx
from batchstar.llm.piece_model import SPACE_MARK, PieceModel
from batchstar.llm.texts import RaggedArray

# Bit fields of a 32-bit double-array trie unit. A leaf has its top bit set, so it matches no label.
_LABEL = 2**31 | 0xFF
_HAS_LEAF = 2**8
_IS_FAR = 2**9
_OFFSET_SHIFT = 10
_VALUE = 2**31 - 1


class CharacterMap:
    """Replaces character sequences using leftmost-longest matching.

    The serialised map holds the size of a double-array trie, the trie itself, and the
    null-terminated replacements. Each trie leaf stores the offset of its replacement.
    """

    def __init__(self, blob: bytes) -> None:
        trie_bytes = int.from_bytes(blob[:4], "little")
        self._units = np.frombuffer(blob, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._offsets = (
            self._units >> _OFFSET_SHIFT << np.where(self._units & _IS_FAR, 8, 0)
        )
        self._replacements = np.frombuffer(blob, np.uint8, offset=4 + trie_bytes)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: RaggedArray) -> RaggedArray:
        starts, ends, repl_starts = self._longest_matches(texts)
        is_selected = _select_leftmost_matches(starts, ends)
        starts = starts[is_selected]
        ends = ends[is_selected]
        repl_starts = repl_starts[is_selected]
        repl_sizes = (
            self._replacement_ends[np.searchsorted(self._replacement_ends, repl_starts)]
            - repl_starts
        )

        old = tx.ragged_ranges(starts, ends - starts)
        new = tx.ragged_ranges(repl_starts, repl_sizes)
        insert_positions = np.repeat(starts - old.offsets[:-1], repl_sizes)
        data = np.insert(
            np.delete(texts.values, old.values),
            insert_positions,
            self._replacements[new.values],
        )
        offset_shifts = new.offsets - old.offsets
        return RaggedArray(
            data, texts.offsets + offset_shifts[np.searchsorted(starts, texts.offsets)]
        )

    def _longest_matches(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and leaf value of the longest match at each matching position."""
        all_bytes = np.arange(256)
        can_start_match = (
            self._units[self._offsets[0] ^ all_bytes] & _LABEL == all_bytes
        )
        starts = np.flatnonzero(can_start_match[texts.values])
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
        ends = starts.copy()
        values = np.zeros_like(starts)

        candidates = np.arange(len(starts))
        pos = starts
        nodes = np.full(len(starts), self._offsets[0])
        while len(candidates):
            input_bytes = texts.values[pos]
            nodes = nodes ^ input_bytes
            active = self._units[nodes] & _LABEL == input_bytes
            candidates = candidates[active]
            pos = pos[active] + 1
            nodes = nodes[active]
            has_leaf = self._units[nodes] & _HAS_LEAF > 0
            nodes = nodes ^ self._offsets[nodes]
            ends[candidates[has_leaf]] = pos[has_leaf]
            values[candidates[has_leaf]] = self._units[nodes[has_leaf]] & _VALUE
            active = pos < text_ends[candidates]
            candidates = candidates[active]
            pos = pos[active]
            nodes = nodes[active]
        is_match = ends > starts
        return starts[is_match], ends[is_match], values[is_match]


class Normaliser:
    """Normalises batches of texts to the form used by the model's vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        self._characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.adds_prefix = model.adds_prefix
        self.squeezes_spaces = model.squeezes_spaces

    def apply(self, texts: RaggedArray) -> RaggedArray:
        column = (
            self._characters.apply(texts) if self._characters else texts
        ).to_binary()
        if self.squeezes_spaces:
            column = pc.replace_substring_regex(column, "^ +|( ) +", r"\1")
        column = pc.replace_substring(column, SPACE_MARK, " ")
        if self.squeezes_spaces:
            column = pc.replace_substring_regex(column, " +$", "")
        normalised = tx.text_bytes(column)
        # Unless extra spaces are removed, a text gets its prefix even if the map empties it.
        needs_prefix = (
            (normalised if self.squeezes_spaces else texts).sizes > 0
        ) & self.adds_prefix
        data = np.insert(
            normalised.values, normalised.offsets[:-1][needs_prefix], ord(" ")
        )
        return RaggedArray(data, normalised.offsets + tx.sizes_to_offsets(needs_prefix))


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted matches selected by a greedy left-to-right scan.

    Only overlapping matches need to be scanned.
    """
    max_ends = np.maximum.accumulate(ends)
    overlapping = np.flatnonzero(starts[1:] < max_ends[:-1]) + 1
    is_selected = np.ones(len(starts), bool)
    last_end = 0
    for match in np.union1d(overlapping - 1, overlapping).tolist():
        is_selected[match] = starts[match] >= last_end
        if is_selected[match]:
            last_end = ends[match]
    return is_selected
