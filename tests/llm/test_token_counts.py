from __future__ import annotations

import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from batchstar.llm.queries import PIECE_MODEL_FILE, WORD_PIECE_FILE, token_counts
from batchstar.llm.token_counts import (
    LongestMatchTrie,
    Vocabulary,
    count_tokens,
    read_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_numbered_documents,
    generate_text,
    words,
)
from tests.support import collect_rows


def count_greedy_pieces(word: bytes, vocabulary: Vocabulary) -> int:
    count, pieces = 0, vocabulary.starting
    while word:
        match_length = next(
            (length for length in range(len(word), 0, -1) if word[:length] in pieces),
            None,
        )
        if match_length is None:
            return 0
        count, word, pieces = count + 1, word[match_length:], vocabulary.continuing
    return count


def count_greedy_tokens(text: str | None, vocabulary: Vocabulary) -> int:
    spaced_text = re.sub(f"[{re.escape(string.punctuation)}]", r" \g<0> ", text or "")
    return sum(
        count_greedy_pieces(word.encode(), vocabulary) or 1
        for word in words(spaced_text)
    )


def word_strategy(max_length):
    return st.text("abc", min_size=1, max_size=max_length).map(str.encode)


@settings(max_examples=500, database=None, derandomize=True, deadline=None)
@given(
    st.frozensets(word_strategy(5)),
    st.frozensets(word_strategy(4)),
    st.lists(word_strategy(12)),
)
def test_trie_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, sample_words
):
    for single_char_pieces in (set(), {b"a", b"b"}):
        vocabulary = Vocabulary(
            initial_pieces | single_char_pieces,
            continuation_pieces | single_char_pieces,
        )
        trie = LongestMatchTrie(vocabulary)
        for word in [
            *sample_words,
            *(a + b[:-1] for a in initial_pieces for b in continuation_pieces),
        ]:
            assert trie.pieces_in(word) == count_greedy_pieces(word, vocabulary)


def test_wordpiece_counts_handle_unknown_words_and_punctuation(spark, tmp_path):
    path = tmp_path / "pieces.txt"
    path.write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n")
    texts = ["abcdz", "abcd", "abcdx,a!", "A", None, "", "a" + "b" * 300_000]
    counts_df = count_tokens(
        make_numbered_documents(spark, texts), read_vocabulary(path)
    )
    actual = [
        row[1:] for row in collect_rows(counts_df, "doc_id", "n_tokens", "n_unknown")
    ]
    assert actual == [(4, 0), (1, 1), (4, 1), (1, 1), (0, 0), (0, 0), (300_001, 0)]


def test_counts_match_wordpiece_tokeniser(spark, tokenizer_dir, sample_docs):
    vocabulary = read_vocabulary(tokenizer_dir / PIECE_MODEL_FILE)
    pieces = {
        b"[UNK]",
        *vocabulary.starting,
        *(b"##" + piece for piece in vocabulary.continuing),
    }
    piece_to_id = {piece.decode(): piece_id for piece_id, piece in enumerate(pieces)}
    tokeniser = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**6))
    tokeniser.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [doc["text"] for doc in sample_docs] + [
        generate_text(1, 50_000),
        "unknown \U0010ffff sign",
    ]
    expected = [len(tokeniser.encode(text).ids) for text in texts]
    assert (
        collect_column(
            count_tokens(make_numbered_documents(spark, texts), vocabulary), "n_tokens"
        )
        == expected
    )


def test_byte_level_vocabulary_produces_no_unknown_tokens(
    spark, tokenizer_dir, sample_dir, sample_docs
):
    vocabulary = read_vocabulary(tokenizer_dir / WORD_PIECE_FILE)
    for counts_df, texts in (
        (
            count_tokens(make_numbered_documents(spark, EDGE_CASE_TEXTS), vocabulary),
            EDGE_CASE_TEXTS,
        ),
        (token_counts(spark, sample_dir), [doc["text"] for doc in sample_docs]),
    ):
        expected = [
            (i, count_greedy_tokens(text, vocabulary), 0)
            for i, text in enumerate(texts)
        ]
        assert collect_rows(counts_df, "doc_id", "n_tokens", "n_unknown") == expected


def test_rejects_unsupported_vocabulary_format(tmp_path):
    with pytest.raises(ValueError):
        read_vocabulary(tmp_path / "pieces.csv")
