"""Exchange clustering: assign words to classes to maximise a class bigram model's likelihood.

This is the distributed form of the exchange algorithm (Kneser and Ney, 1993; Uszkoreit and Brants,
2008). In each pass, tasks hold the class bigram counts fixed and move a subset of their words to
the class with the largest likelihood gain. The counts are then recomputed. Concurrent moves can
conflict, so a pass that lowers the likelihood is rolled back, and fewer words move in the next.

Words are partitioned into blocks, whose number grows with the corpus. A block holds all bigrams of
its words and is not shuffled once stored. After a pass, it sends each block the classes of its
words that have a neighbour there, so no process needs all bigrams or all class assignments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from batchstar.llm import packing
from batchstar.llm import texts as tx
from batchstar.llm.packing import pack_columns, unpack_columns, unpack_columns_narrow
from batchstar.llm.texts import RaggedArray
from batchstar.llm.word_lists import iter_rows, unique_with_inverse, run_length_encode
from batchstar.runtime import stored, checkpoint_bucketed

TokenReader = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

# Target number of corpus tokens per block.
_BLOCK_TOKENS = 2**20
# Target number of blocks per task, since task startup costs as much as processing one block.
_BLOCKS_PER_TASK = 8
# Minimum number of bigrams a task buffers before aggregating duplicates.
_SUMMED_TOGETHER = 2**21
# Number of (word, class) pairs a task evaluates per batch.
_GAIN_BATCH_SIZE = 2**18
# Smaller gains are rounding error. Moves on a tie gain nothing and may conflict with each other.
_TIE_TOLERANCE = 1e-6

_BLOCK_SCHEMA = "block bigint, words binary, after binary, before binary, readers binary, read binary"
_MESSAGE_SCHEMA = "block bigint, sender bigint, classes binary"


def run_exchange_clustering(
    lots: DataFrame,
    read_tokens: TokenReader,
    n_tokens: int,
    last: int,
    n_classes: int,
    passes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return a DataFrame mapping each `word` to its `class`, and the class bigram count matrix.

    For one chunk (a row of `lots`), `read_tokens` returns word IDs up to `last` and the tokens as
    indices into those IDs. Word 0 is the end-of-text marker and the only member of class 0.
    Each pass covers part of a sweep over the words. Iteration continues beyond `passes` if the
    first sweep is not yet complete.
    """
    min_blocks = n_tokens // _BLOCK_TOKENS + 1
    parallelism = lots.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min_blocks // _BLOCKS_PER_TASK, min(min_blocks, parallelism))
    # Use a multiple of the bucket count so each task that builds blocks writes a single file.
    n_blocks = math.ceil(min_blocks / n_tasks) * n_tasks
    blocks = checkpoint_bucketed(
        _build_blocks(lots, read_tokens, last, n_blocks), "block", n_tasks
    )

    def init_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            classes = assign_initial_classes(
                unpack_columns(block["words"][0])[0], n_classes
            )
            yield from _build_messages(block, classes, n_classes).to_batches()

    messages = stored(
        blocks.drop("after", "before").mapInArrow(init_messages, _MESSAGE_SCHEMA)
    )
    class_bigrams = _count_class_bigrams(blocks, messages, n_classes)
    iteration, progress, move_fraction = 0, 0.0, 0.5
    while iteration < passes or progress < 1:
        iteration = iteration + 1
        next_progress = min(progress + move_fraction, int(progress) + 1)
        new_messages = stored(
            _reassign_classes(blocks, messages, class_bigrams, progress, next_progress)
        )
        new_bigrams = _count_class_bigrams(blocks, new_messages, n_classes)
        old_score = log_likelihood(class_bigrams)
        new_score = log_likelihood(new_bigrams)
        if new_score > old_score:
            messages = new_messages
            class_bigrams = new_bigrams
        if new_score > old_score or math.isclose(new_score, old_score):
            progress = next_progress
            move_fraction = min(2 * move_fraction, 0.5)
        else:
            move_fraction = (next_progress - progress) / 2

    def extract_assignments(block: pa.Table, received: pa.Table) -> pa.Table:
        classes, local_slice = _unpack_classes(received, n_classes)
        words = unpack_columns(block["words"][0])[0]
        return pa.table({"word": words, "class": classes[local_slice].astype(np.int32)})

    cogrouped = _cogroup_with_messages(blocks.select("block", "words"), messages)
    return (
        stored(cogrouped.applyInArrow(extract_assignments, "word bigint, class int")),
        class_bigrams,
    )


def assign_initial_classes(words: np.ndarray, n_classes: int) -> np.ndarray:
    """Return each word's initial class, which is final for words without any bigrams."""
    return np.where(words > 0, 1 + words % (n_classes - 1), 0)


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood from class bigram counts."""
    return (
        _n_log_n(counts).sum()
        - _n_log_n(counts.sum(0)).sum()
        - _n_log_n(counts.sum(1)).sum()
    )


def _build_blocks(
    lots: DataFrame, read_tokens: TokenReader, last: int, n_blocks: int
) -> DataFrame:
    """Build one row per block with its `words`, aggregated bigram counts and routing table.

    `after` and `before` list each word's neighbours and counts; `words` includes the list lengths.
    `readers` lists the destination blocks, and `read` the words whose classes each one needs.
    """
    # Slots renumber the words contiguously by block. A cell encodes (side, local word, neighbour).
    block_size = last // n_blocks + 1
    n_slots = n_blocks * block_size

    def partition_bigrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            words, tokens = read_tokens(chunk)
            slots, inverse = unique_with_inverse(
                words % n_blocks * block_size + words // n_blocks
            )
            blocks, sizes = run_length_encode(slots // block_size)
            tokens = inverse.take(tokens)
            # Wrapping around is safe: the last token is an end marker, which also precedes a text.
            for side, shift in enumerate((-1, 1)):
                pairs, counts = _count_unique(tokens << 32 | np.roll(tokens, shift))
                offsets = np.searchsorted(pairs, tx.sizes_to_offsets(sizes) << 32)
                base_cells = (side * block_size + slots % block_size) * n_slots
                for block_slice in tx.slice_by_size(
                    np.diff(offsets), tx.SLICE_BYTES // 8
                ):
                    bounds = offsets[block_slice.start : block_slice.stop + 1]
                    span = slice(bounds[0], bounds[-1])
                    bounds = bounds - bounds[0]
                    cells = (
                        base_cells[pairs[span] >> 32] + slots[pairs[span] & (2**32 - 1)]
                    )
                    part = {
                        "block": blocks[block_slice],
                        "cells": packing.pack_sorted_rows(RaggedArray(cells, bounds)),
                        "counts": packing.pack_rows(RaggedArray(counts[span], bounds)),
                    }
                    yield pa.record_batch(part)

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, cells, counts = _merge_block_counts(parts, _SUMMED_TOGETHER)
        side_keys = cells // n_slots
        cells -= side_keys * n_slots
        side_keys, sizes = run_length_encode(side_keys)
        local_ids = side_keys[side_keys < block_size]
        known_slots, neighbours = unique_with_inverse(
            np.append(cells, block * block_size + local_ids)
        )
        after = slice(sizes[: len(local_ids)].sum())
        before = slice(sizes[: len(local_ids)].sum(), len(cells))
        # Each bigram is stored in the blocks of both its words, so routes can be derived locally.
        word_indices = np.arange(len(local_ids))
        routes = (known_slots // block_size << 32)[neighbours]
        routes |= np.append(np.repeat(np.tile(word_indices, 2), sizes), word_indices)
        routes = _count_unique(run_length_encode(routes)[0])[0]
        row = {
            "block": block,
            "words": pack_columns(local_ids * n_blocks + block, *sizes.reshape(2, -1)),
            "after": pack_columns(neighbours[after], counts[after]),
            "before": pack_columns(neighbours[before], counts[before]),
            "readers": pack_columns(*run_length_encode(routes >> 32)),
            "read": pack_columns(routes & (2**32 - 1)),
        }
        yield pa.RecordBatch.from_pylist([row])

    parts = lots.mapInArrow(
        partition_bigrams, "block bigint, cells binary, counts binary"
    )
    return (
        parts.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(merge, _BLOCK_SCHEMA)
    )


def _count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts. Sorts `values` in place."""
    values.sort()
    return run_length_encode(values)


def _merge_block_counts(
    parts: Iterable[pa.RecordBatch], buffer_size: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge partial counts incrementally; return the block ID, distinct cells and their counts."""
    cells, counts = [], []
    for part in parts:
        for rows in tx.iter_text_slices(part["cells"]):
            if cells and sum(map(len, cells)) > max(buffer_size, 2 * len(cells[0])):
                cells, counts = (
                    [column] for column in _sum_counts_by_cell(cells, counts)
                )
            cells.append(packing.unpack_sorted_rows(part["cells"][rows]).values)
            counts.append(packing.unpack_rows(part["counts"][rows]).values)
    return part["block"][0].as_py(), *_sum_counts_by_cell(cells, counts)


def _sum_counts_by_cell(
    cells: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct cells and their summed counts. Only the few counts above 1 need a search."""
    distinct, sums = _count_unique(np.concatenate(cells))
    for part_cells, part_counts in zip(cells, counts):
        repeated = np.flatnonzero(part_counts > 1)
        np.add.at(
            sums,
            np.searchsorted(distinct, part_cells[repeated]),
            part_counts[repeated] - 1,
        )
    return distinct, sums


def _build_messages(
    block: pa.Table | pa.RecordBatch, classes: np.ndarray, n_classes: int
) -> pa.Table:
    """Build one message per destination block, containing the `classes` it needs."""
    destinations, sizes = unpack_columns(block["readers"][0])
    outgoing = classes.astype(np.min_scalar_type(n_classes)).take(
        unpack_columns_narrow(block["read"][0])[0]
    )
    sender = np.full(len(destinations), block["block"][0].as_py())
    payloads = packing.to_raw_rows(RaggedArray(outgoing, tx.sizes_to_offsets(sizes)))
    return pa.table({"block": destinations, "sender": sender, "classes": payloads})


def _cogroup_with_messages(
    blocks: DataFrame, messages: DataFrame
) -> PandasCogroupedOps:
    return blocks.groupBy("block").cogroup(messages.groupBy("block"))


def _unpack_classes(received: pa.Table, n_classes: int) -> tuple[np.ndarray, slice]:
    """Return the classes of all words a block references, and the slice for its local words."""
    received = received.sort_by("sender")
    classes = packing.from_raw_rows(received["classes"], np.min_scalar_type(n_classes))
    local_idx = np.searchsorted(
        received["sender"].to_numpy(), received["block"][0].as_py()
    )
    return classes.values, slice(*classes.offsets[local_idx : local_idx + 2])


def _count_class_bigrams(
    blocks: DataFrame, messages: DataFrame, n_classes: int
) -> np.ndarray:
    def count_block_bigrams(block: pa.Table, received: pa.Table) -> pa.Table:
        classes, local_slice = _unpack_classes(received, n_classes)
        neighbours, counts = unpack_columns_narrow(block["after"][0])
        cells = np.repeat(
            classes[local_slice].astype(np.int64) * n_classes,
            unpack_columns(block["words"][0])[1],
        )
        cells += classes.take(neighbours)
        cell_counts = np.bincount(cells, counts)
        cells = np.flatnonzero(cell_counts)
        return pa.table({"cell": cells, "count": cell_counts[cells].astype(float)})

    cogrouped = _cogroup_with_messages(
        blocks.select("block", "words", "after"), messages
    )
    partial_counts = cogrouped.applyInArrow(
        count_block_bigrams, "cell bigint, count double"
    )
    class_bigrams = np.zeros((n_classes, n_classes))
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        class_bigrams.flat[cell] = count
    return class_bigrams


def _reassign_classes(
    blocks: DataFrame,
    messages: DataFrame,
    class_bigrams: np.ndarray,
    start: float,
    end: float,
) -> DataFrame:
    """Reassign the words in the sweep interval [`start`, `end`) and return the new messages.

    Each word moves to its best class, assuming that all other assignments stay fixed.
    """
    n_classes, sweep = len(class_bigrams), int(start)

    def reassign_block(block: pa.Table, received: pa.Table) -> pa.Table:
        words, *sizes = unpack_columns(block["words"][0])
        classes, local_slice = _unpack_classes(received, n_classes)
        local_classes = classes[local_slice].astype(np.int64)
        local_offset = local_slice.start
        sides = [
            (tx.sizes_to_offsets(size), *unpack_columns_narrow(block[side][0]))
            for side, size in zip(("after", "before"), sizes)
        ]
        draws = (tx.mix64(tx.mix64(words.view(np.uint64)) + sweep) >> 11) / 2.0**53
        candidates = np.flatnonzero(
            (draws >= start - sweep) & (draws < end - sweep) & (words > 0)
        )

        def count_neighbour_classes(
            batch: np.ndarray, side: tuple[np.ndarray, ...]
        ) -> np.ndarray:
            offsets, neighbours, counts = side
            indices = tx.ragged_ranges(
                offsets[batch], offsets[batch + 1] - offsets[batch]
            )
            batch_neighbours = neighbours[indices.values]
            width = n_classes + 1
            # The last column counts self-bigrams, where a word is its own neighbour.
            is_self_bigram = batch_neighbours == np.repeat(
                local_offset + batch, indices.sizes
            )
            columns = np.where(
                is_self_bigram, n_classes, classes.take(batch_neighbours)
            )
            cells = np.repeat(np.arange(len(batch)) * width, indices.sizes) + columns
            return np.bincount(
                cells, counts[indices.values], len(batch) * width
            ).reshape(-1, width)

        for batch_slice in tx.slice_by_size(
            np.full(len(candidates), n_classes), _GAIN_BATCH_SIZE
        ):
            batch = candidates[batch_slice]
            after, before = (count_neighbour_classes(batch, side) for side in sides)
            gains = _compute_likelihood_gains(
                class_bigrams,
                local_classes[batch],
                after[:, :-1],
                before[:, :-1],
                after[:, -1],
            )
            gains[np.arange(len(batch)), local_classes[batch]] += _TIE_TOLERANCE
            local_classes[batch] = 1 + gains[:, 1:].argmax(1)
        return _build_messages(block, local_classes, n_classes)

    return _cogroup_with_messages(blocks, messages).applyInArrow(
        reassign_block, _MESSAGE_SCHEMA
    )


def _compute_likelihood_gains(
    class_bigrams: np.ndarray,
    current: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each word to each class.

    Gains are measured after removing the word from its `current` class. `after` and `before` count
    the other words that follow and precede it, by class. `self_counts` counts its self-bigrams.
    """
    word_indices = np.arange(len(current))
    gains = np.zeros(after.shape)
    follows = after > 0
    precedes = before > 0
    word, class_id = _nonzero_indices(follows | precedes | (self_counts > 0)[:, None])
    within_class = after[word, class_id] + before[word, class_id] + self_counts[word]
    gains[word, class_id] = _n_log_n_delta(
        class_bigrams[class_id, class_id], within_class
    )
    current_gains = -_n_log_n_delta(
        class_bigrams[current, current],
        -(after[word_indices, current] + before[word_indices, current] + self_counts),
    )

    for cells, forward, reverse, has_forward, has_reverse in (
        (class_bigrams, after, before, follows, precedes),
        (class_bigrams.T, before, after, precedes, follows),
    ):
        word, class_id = _nonzero_indices(has_forward)
        amounts = forward[word, class_id]
        is_other_class = class_id != current[word]
        class_totals = cells.sum(1)
        word_totals = np.bincount(word, amounts, len(current)) + self_counts
        deltas, inverse = _n_log_n_delta_by_column(cells, class_id, amounts)
        _scatter_add_rows(gains, word[is_other_class], deltas, inverse[is_other_class])
        np.subtract.at(
            current_gains,
            word[is_other_class],
            _n_log_n_delta(cells[current[word], class_id], -amounts)[is_other_class],
        )
        # Cells shared with the current class must exclude any bigrams the word contributed.
        word = word[~is_other_class]
        amounts = amounts[~is_other_class]
        deltas = deltas.take(inverse[~is_other_class], axis=0)
        row, class_id = _nonzero_indices(has_reverse[word])
        remaining = cells[class_id, current[word[row]]] - reverse[word[row], class_id]
        deltas[row, class_id] = _n_log_n_delta(remaining, amounts[row])
        gains[word] += deltas
        gains -= _n_log_n_delta_by_amount(class_totals, word_totals)
        current_gains += _n_log_n_delta(class_totals[current], -word_totals)
    gains[word_indices, current] = current_gains
    return gains


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of nonzero entries, several times faster than `np.nonzero`."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _scatter_add_rows(
    totals: np.ndarray, targets: np.ndarray, rows: np.ndarray, sources: np.ndarray
) -> None:
    """Accumulate `rows[sources]` into `totals[targets]`, in order. `targets` must be sorted.

    Each step adds one row per target. Ordering targets by descending row count makes each step a
    plain slice addition.
    """
    sizes = np.bincount(targets, minlength=len(totals))
    order = np.argsort(-sizes)
    starts = tx.sizes_to_offsets(sizes)[order]
    sums = totals[order]
    for step, n_active in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))[:-1]):
        sums[:n_active] += rows.take(sources[starts[:n_active] + step], axis=0)
    totals[order] = sums


def _n_log_n_delta_by_column(
    cells: np.ndarray, columns: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `_n_log_n_delta` per distinct (column, amount) pair, and the inverse indices.

    Entries for the diagonal of `cells` are set to zero.
    """
    encoded = pa.array(
        amounts.astype(np.int64) * len(cells) + columns
    ).dictionary_encode()
    amounts, columns = np.divmod(encoded.dictionary.to_numpy(), len(cells))
    by_column = np.ascontiguousarray(cells.T)
    deltas = _n_log_n(by_column.take(columns, axis=0) + amounts.astype(float)[:, None])
    deltas -= _n_log_n(by_column).take(columns, axis=0)
    deltas[np.arange(len(columns)), columns] = 0
    return deltas, encoded.indices.to_numpy()


def _n_log_n_delta(counts: np.ndarray, more: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + more) - _n_log_n(counts)


def _n_log_n_delta_by_amount(counts: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Return a row of `_n_log_n_delta` per amount. Most words are rare, so few amounts differ."""
    distinct, inverse = np.unique(amounts, return_inverse=True)
    return _n_log_n_delta(counts, distinct[:, None])[inverse]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(terms, out=terms), out=terms)
