"""Determine which pieces can be adjacent in a byte-pair encoding (BPE) tokenisation.

A piece sequence is the canonical BPE tokenisation if and only if every adjacent pair is the
tokenisation of its own text (Berglund and van der Merwe, 2023). The encoding is therefore a regular
language whose state is the previous piece, so a transducer can produce it without applying merges.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from batchstar.llm import texts as tx
from batchstar.llm.piece_model import NORMAL, PieceModel

_NO_MERGE_RANK = 2**31 - 1
_CACHE_BITS = 20


class MergeOrder:
    """Records each piece's first and last symbol at every step of its BPE merge history."""

    def __init__(self, model: PieceModel) -> None:
        ids = {
            p.surface.decode(): i
            for i, p in enumerate(model.pieces)
            if p.kind == NORMAL
        }
        ranks = np.unique(
            [-piece.score for piece in model.pieces], return_inverse=True
        )[1].tolist()
        merge_ranks = {text: ranks[i] for text, i in ids.items()}
        # Reserve a sentinel id for symbols that never merge.
        self._size = len(model.pieces) + 1
        sentinel = self._size - 1

        self.is_reachable = np.zeros(len(model.pieces), bool)
        histories = [[(sentinel, sentinel, _NO_MERGE_RANK)] for _ in model.pieces]
        for text, i in ids.items():
            steps = _trace_merge_steps(text, merge_ranks)
            self.is_reachable[i] = steps[-1][0] == text
            histories[i] = [
                (ids.get(first, sentinel), ids.get(last, sentinel), rank)
                for first, last, rank in steps
            ]
        self._history_at = tx.sizes_to_offsets([len(history) for history in histories])
        flat_steps = np.array(
            [step for history in histories for step in history], np.int32
        )
        self._first, self._last, self._next_rank = flat_steps.T.copy()

        merges = sorted(
            (ids[text[:split]] * self._size + ids[text[split:]], rank)
            for text, rank in merge_ranks.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (self._size**2, _NO_MERGE_RANK)]
        ).T.copy()
        self._memo: np.ndarray | None = None

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that BPE keeps separate. Recent results are cached."""
        if self._memo is None:
            self._memo = np.full(2**_CACHE_BITS, -1)
        pair_keys = left_ids * self._size + right_ids
        slots = (
            (pair_keys.view(np.uint64) * tx.GOLDEN_RATIO_64) >> (64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (unique_keys << 1 | self._stay_apart(unique_keys))[
                inverse
            ]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in which no merge crosses the piece boundary.

        Replays both pieces' merges in rank order, leftmost first on ties.
        """
        is_separate = np.ones(len(pair_keys), bool)
        pending = np.arange(len(pair_keys))
        left, right = (
            self._history_at[piece] for piece in np.divmod(pair_keys, self._size)
        )
        while len(pending):
            boundary_keys = (
                self._last[left].astype(np.int64) * self._size + self._first[right]
            )
            idx = np.searchsorted(self._pairs, boundary_keys)
            boundary_rank = np.where(
                self._pairs[idx] == boundary_keys, self._pair_ranks[idx], _NO_MERGE_RANK
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_separate[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return is_separate


def _trace_merge_steps(
    text: str, merge_ranks: Mapping[str, int]
) -> list[tuple[str, str, int]]:
    """Run BPE on `text` and return (first symbol, last symbol, next merge rank) for each step."""
    symbols, steps = list(text), []
    while True:
        merges = (
            (merge_ranks.get(a + b, _NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
        )
        rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
        steps.append((symbols[0], symbols[-1], rank))
        if rank == _NO_MERGE_RANK:
            return steps
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
