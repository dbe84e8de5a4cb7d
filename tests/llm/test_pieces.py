from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from batchstar.llm import piece_model as kinds
from batchstar.llm.piece_model import read_piece_model
from batchstar.llm.piece_transducer import LONG_SEGMENT_BYTES
from batchstar.llm.pieces import decode_pieces, encode_pieces
from batchstar.llm.queries import PIECE_MODEL_FILE, piece_encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_numbered_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return str(tokenizer_dir / PIECE_MODEL_FILE)


def encode_varint(value: int) -> bytes:
    high, low = divmod(value, 128)
    return bytes([low + 128]) + encode_varint(high) if high else bytes([low])


def message(*fields: tuple[int, int | float | bytes]) -> bytes:
    """Serialise unsigned integer, float and bytes fields as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, bytes):
            wire_type = 2
            payload = encode_varint(len(value)) + value
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            wire_type, payload = 0, encode_varint(value)
        encoded += encode_varint(8 * field_number + wire_type) + payload
    return encoded


def character_map(rule_name: str) -> bytes:
    """Return a built-in SentencePiece character map in its serialised model format."""
    model_proto = SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    normaliser = dict(kinds._parse_fields(model_proto, kinds._MODEL_FIELDS))[
        "normaliser"
    ]
    return dict(kinds._parse_fields(normaliser, kinds._NORMALISER_FIELDS))[
        "character_map"
    ]


def write_model(
    path, kind, seed=0, prefix=1, squeeze=0, more=(), characters=b"", fallback=1
):
    """A model that is made up for the test: random pieces whose scores obey no merge order."""
    rng = random.Random(seed)
    texts = {
        "".join(rng.choices("ab▁é", k=rng.randint(2, 5))) for _ in range(150)
    } | set("ab▁é")
    pieces = [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), *more]
    pieces += [(f"<0x{byte:02X}>", 0, kinds.BYTE) for byte in range(256 * fallback)]
    pieces += [(text, -rng.randint(1, 40), kinds.NORMAL) for text in sorted(texts)]
    piece_fields = [
        (1, message((1, t.encode()), (2, float(s)), (3, k))) for t, s, k in pieces
    ]
    normaliser = message((2, characters), (3, prefix), (4, squeeze))
    spec_fields = (2, message((3, kind), (35, fallback))), (3, normaliser)
    path.write_bytes(message(*piece_fields, *spec_fields))
    return str(path)


def assert_matches_sentencepiece(spark, path, texts):
    processor = SentencePieceProcessor(model_file=path)
    model = read_piece_model(path)
    round_trip_df = decode_pieces(
        encode_pieces(make_numbered_documents(spark, texts), model), model
    )
    for row, text in zip(collect_by_id(round_trip_df), texts, strict=True):
        assert row["piece_ids"] == processor.encode(text or "")
        assert row["n_pieces"] == len(row["piece_ids"])
        assert row["text"] == processor.decode(row["piece_ids"])
        assert row["round_trip"] == (row["text"] == (text or ""))


def test_piece_encoding_query_matches_sentencepiece(
    spark, model_path, sample_dir, sample_docs
):
    processor = SentencePieceProcessor(model_file=model_path)
    expected = processor.encode([doc["text"] for doc in sample_docs])
    rows = collect_by_id(piece_encoding(spark, sample_dir))
    assert [row["piece_ids"] for row in rows] == expected
    assert all(row["round_trip"] for row in rows)


def test_edge_case_long_and_random_texts_match_sentencepiece(spark, model_path):
    rng = random.Random(1)
    pieces = [
        p.surface.decode() for p in read_piece_model(model_path).pieces if p.kind == 1
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "a" * 3001,
        "=" * 1000,
        "thethe" * 500,
    ]
    texts += [" " * size + "x" + " " * size for size in range(70)]
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(2000)]
    assert_matches_sentencepiece(spark, model_path, texts)


def test_long_segments_match_sentencepiece(spark, model_path, tmp_path):
    rng = random.Random(6)
    size = 3 * LONG_SEGMENT_BYTES + 1
    texts = [
        "a" * size,
        f"x{' ' * size}y and {'=' * size}",
        "ha" * size,
        "short ones too",
    ]
    texts += ["".join(rng.choices(alphabet, k=size)) for alphabet in ("acgt", "ab")]
    assert_matches_sentencepiece(spark, model_path, texts)
    assert_matches_sentencepiece(
        spark, write_model(tmp_path / "made_up.model", kinds.UNIGRAM), texts
    )


@pytest.mark.parametrize("kind", [kinds.BPE, kinds.UNIGRAM])
@pytest.mark.parametrize("prefix, squeeze", [(1, 0), (1, 1), (0, 0), (0, 1)])
def test_models_with_tied_scores_match_sentencepiece(
    spark, tmp_path, kind, prefix, squeeze
):
    path = write_model(
        tmp_path / "made_up.model", kind, 2 * prefix + squeeze, prefix, squeeze
    )
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aaabbb  é😀", k=rng.randint(0, 40))) for _ in range(1000)
    ]
    assert_matches_sentencepiece(spark, path, texts)


@pytest.mark.parametrize(
    "rule_name, squeeze", [("nmt_nfkc", 1), ("nmt_nfkc_cf", 0), ("nfkc", 1)]
)
def test_character_normalisation_matches_sentencepiece(
    spark, tmp_path, rule_name, squeeze
):
    settings = {"squeeze": squeeze, "characters": character_map(rule_name)}
    path = write_model(tmp_path / "made_up.model", kinds.BPE, **settings)
    rng = random.Random(4)
    # Combining characters, ligatures, full- and half-width forms, Unicode spaces and control codes.
    alphabet = "aAbeÉ \u0301\u0323\u0308\u1100\u1161\u11a8ﬁａｶﾞ㍿¨\xa0\u3000\u200b\t\n\x00\x01▁"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)
    ]
    assert_matches_sentencepiece(spark, path, [*EDGE_CASE_TEXTS, *texts])


@pytest.mark.parametrize("kind", [kinds.BPE, kinds.UNIGRAM])
def test_merges_consecutive_unknown_characters_without_byte_fallback(
    spark, tmp_path, kind
):
    path = write_model(tmp_path / "made_up.model", kind, fallback=0)
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aaabbb  éx😀", k=rng.randint(0, 20))) for _ in range(1000)
    ]
    assert_matches_sentencepiece(spark, path, [*EDGE_CASE_TEXTS, *texts])


def test_decoding_random_ids_matches_sentencepiece(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(3)
    id_lists = [rng.choices(range(400), k=rng.randint(0, 8)) for _ in range(500)] + [
        [1, 272, 2]
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    decoded_df = decode_pieces(encoded_df, read_piece_model(model_path))
    assert collect_column(decoded_df, "text") == [
        processor.decode(ids) for ids in id_lists
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model_path):
    id_lists = [None, [], [None], [-1, 10**12]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<long>"
    )
    decoded_df = decode_pieces(encoded_df, read_piece_model(model_path))
    assert collect_column(decoded_df, "text") == [None, "", " ⁇ ", " ⁇  ⁇ "]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    path = write_model(
        tmp_path / "made_up.model", kinds.BPE, more=[("<x>", 0, kinds.USER_DEFINED)]
    )
    with pytest.raises(ValueError, match="user-defined"):
        read_piece_model(path)
