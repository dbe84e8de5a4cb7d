"""Vectorised text utilities that run on executors, one small slice of a text column at a time.

Texts are stored as UTF-8 bytes in a single buffer. Words are offsets into that buffer and are never
converted to Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Part = TypeVar("Part", bound=Sized)

# Target number of text bytes a task processes at once. A longer text is processed whole.
SLICE_BYTES = 2**19

# The odd integer nearest to 2^64 divided by the golden ratio, and the SplitMix64 multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type = np.int64
    ) -> np.ndarray:
        """Reduce each row to a scalar, returning 0 for empty rows."""
        is_nonempty = self.sizes > 0
        result = np.zeros(len(is_nonempty), dtype)
        result[is_nonempty] = operation.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return result

    def sorted(self) -> RaggedArray:
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return RaggedArray(values, self.offsets)

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = np.ones(len(self.values) + 1, bool)
        changed[1:-1] = self.values[1:] != self.values[:-1]
        changed[self.offsets] = True
        return changed[:-1]

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class Spans(NamedTuple):
    """Half-open index ranges. The spans of row i are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def make_text_udf(
    func: Callable[[RaggedArray], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each slice of texts, treating nulls as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_text_slices(batch, slice_bytes):
                yield func(text_bytes(batch[rows]))

    # Marked nondeterministic only to stop the optimiser duplicating the call in downstream filters.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to roughly `target_size`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(sizes)])
    )


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(column).fill_null(0).to_numpy(), slice_bytes)


def batch_parts(parts: Iterable[Part], target_rows: int) -> Iterator[list[Part]]:
    """Group consecutive parts into lists totalling roughly `target_rows` rows each."""
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += len(part)
        if n_rows >= target_rows:
            yield buffer
            buffer, n_rows = [], 0
    if n_rows:
        yield buffer


def text_bytes(column: pa.Array) -> RaggedArray:
    """Return the bytes of each text, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_ranges(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Return a ragged array whose row i is `range(starts[i], starts[i] + sizes[i])`."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the ASCII range `first` to `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def find_word_spans(texts: RaggedArray, alone: np.ndarray | None = None) -> Spans:
    """Return the byte span of each word. Bytes flagged in `alone` become single-byte words."""
    is_word_byte = (texts.values != ord(" ")) & ~in_ascii_range(
        texts.values, "\t", "\r"
    )
    is_boundary = np.append(RaggedArray(is_word_byte, texts.offsets).changes(), True)
    if alone is not None:
        is_boundary[:-1] |= alone
        is_boundary[1:] |= alone
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def lowercase_bytes(data: np.ndarray) -> np.ndarray:
    return data + in_ascii_range(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def hash_words(texts: RaggedArray, words: Spans) -> RaggedArray:
    """Return a 64-bit hash of each word, ignoring ASCII case."""
    return RaggedArray(
        hash_spans(lowercase_bytes(texts.values), words.starts, words.ends),
        words.offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each offset as a little-endian uint64."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span to 64 bits by summing position-keyed hashes of its 8-byte blocks."""
    block_counts = (ends - starts + 7) >> 3
    block_offsets = sizes_to_offsets(block_counts)
    byte_positions = np.arange(0, 8 * block_offsets[-1], 8) + np.repeat(
        starts - 8 * block_offsets[:-1], block_counts
    )
    remaining_bytes = (np.repeat(ends, block_counts) - byte_positions).view(np.uint64)
    blocks = sliding_uint64(data)[byte_positions] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(blocks ^ (remaining_bytes * GOLDEN_RATIO_64)))
    return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a rolling hash of each short range of `hashes`, in O(1) each regardless of overlap."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
