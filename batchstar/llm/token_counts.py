"""Count greedy WordPiece tokens in linear time, without materialising them (Song et al., 2021).

WordPiece tokenisation repeatedly takes the longest matching piece. A naive implementation rescans
bytes after each match. Here the vocabulary is a trie in which each node stores the number of pieces
emitted when matching fails there, and a failure link to the node for the remaining bytes. Each byte
is therefore read once, and only a count is kept.
"""

from __future__ import annotations

import base64
import string
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.llm import texts as tx
from batchstar.llm.columns import nest_row, unnest_row
from batchstar.llm.piece_model import NORMAL, read_piece_model
from batchstar.llm.texts import RaggedArray

# Words are deduplicated per slice, so larger slices avoid more repeated tokenisation.
_SLICE_BYTES = 2**22
_WORD_START, _INSIDE_WORD, _STUCK = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, encoded as UTF-8."""

    starting: frozenset[bytes]
    continuing: frozenset[bytes]


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a vocabulary from a WordPiece list (`.txt`), rank file (`.tiktoken`) or `.model` file.

    A WordPiece list prefixes continuation pieces with `##`. In the other two formats, a leading
    space marks word-initial pieces, and single characters or bytes may appear anywhere. Only their
    pieces are used, so greedy counts approximate those of the original tokenisers.
    """
    path = Path(path)
    if path.suffix == ".txt":
        pieces = set(path.read_bytes().split())
        prefixed = {
            piece for piece in pieces if piece.startswith(b"##") and piece != b"##"
        }
        return Vocabulary(
            frozenset(pieces - prefixed), frozenset(piece[2:] for piece in prefixed)
        )
    if path.suffix == ".tiktoken":
        return _split_vocabulary_by_leading_space(
            map(base64.b64decode, path.read_bytes().split()[::2])
        )
    if path.suffix == ".model":
        pieces = read_piece_model(path).pieces
        return _split_vocabulary_by_leading_space(
            piece.surface for piece in pieces if piece.kind == NORMAL
        )
    raise ValueError(f"{path} is not a .txt, .tiktoken or .model file")


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the WordPiece count of each full text, and `n_unknown`, without a shuffle.

    Texts are split on whitespace, and each ASCII punctuation mark is a separate word. A word that
    cannot be tokenised greedily counts as one unknown token. Case is preserved, and there is no
    limit on word length.

    Null and empty texts have 0 tokens. Rows are processed independently, so duplicates get equal
    counts. Empty input produces empty output.
    """
    trie = LongestMatchTrie(vocabulary)
    is_punctuation = np.isin(np.arange(256), list(string.punctuation.encode()))

    def count_batch_tokens(texts: RaggedArray) -> pa.Array:
        spans = tx.find_word_spans(texts, alone=is_punctuation[texts.values])
        is_space = (texts.values == ord(" ")) | tx.in_ascii_range(
            texts.values, "\t", "\r"
        )
        words = RaggedArray(
            texts.values[~is_space], tx.sizes_to_offsets(spans.ends - spans.starts)
        )
        encoded = words.to_binary().dictionary_encode()
        lengths = np.fromiter(
            map(trie.pieces_in, encoded.dictionary.to_numpy(False)), np.int32
        )
        n_pieces = lengths[encoded.indices.to_numpy()]
        known, unknown = (
            RaggedArray(x, spans.offsets).reduce() for x in (n_pieces, n_pieces == 0)
        )
        return pa.StructArray.from_arrays(
            [known + unknown, unknown], ["tokens", "unknown"]
        )

    count_udf = tx.make_text_udf(
        count_batch_tokens, "tokens bigint, unknown bigint", _SLICE_BYTES
    )
    counts_df = nest_row(docs, counts=count_udf(F.col(text_column)))
    return unnest_row(
        counts_df, n_tokens=F.col("counts.tokens"), n_unknown=F.col("counts.unknown")
    )


class LongestMatchTrie:
    """A vocabulary trie with a failure link and a failure pop count at each node."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._children: dict[int, int] = {}
        self._failures = [_STUCK, _STUCK]
        self._popped = [0, 0]
        node_ids = {(_WORD_START, b""): _WORD_START, (_INSIDE_WORD, b""): _INSIDE_WORD}
        prefixes = {
            (length, root, piece[:length])
            for root in (_WORD_START, _INSIDE_WORD)
            for piece in vocabulary[root]
            for length in range(1, len(piece) + 1)
        }
        # Build breadth-first, because a node's failure link depends on those of shallower nodes.
        for _, root, prefix in sorted(prefixes):
            parent = node_ids[root, prefix[:-1]]
            node_ids[root, prefix] = self._children[256 * parent + prefix[-1]] = len(
                self._failures
            )
            is_piece = prefix in vocabulary[root]
            failure, n_popped = (
                (_INSIDE_WORD, 1) if is_piece else self._recover(parent, prefix[-1])
            )
            self._failures.append(failure)
            self._popped.append(n_popped)

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if it cannot be tokenised."""
        get_child = self._children.get
        node = _WORD_START
        count = 0
        for byte in word:
            if (child := get_child(256 * node + byte)) is None:
                child, n_popped = self._recover(node, byte)
                if child == _STUCK:
                    return 0
                count += n_popped
            node = child
        while node > _INSIDE_WORD:
            count += self._popped[node]
            node = self._failures[node]
        return count if node == _INSIDE_WORD else 0

    def _recover(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches; return the next node and the pop count."""
        count = 0
        while node != _STUCK:
            count += self._popped[node]
            node = self._failures[node]
            if (child := self._children.get(256 * node + byte)) is not None:
                return child, count
        return _STUCK, 0


def _split_vocabulary_by_leading_space(surface_forms: Iterable[bytes]) -> Vocabulary:
    pieces = set(surface_forms)
    continuing = {piece for piece in pieces if not piece.startswith(b" ")}
    single_chars = {
        piece for piece in continuing if len(piece.decode(errors="replace")) == 1
    }
    starting = {piece[1:] for piece in pieces - continuing} | single_chars
    return Vocabulary(frozenset(starting - {b""}), frozenset(continuing - {b""}))
