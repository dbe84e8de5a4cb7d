"""Parse a SentencePiece model from its protobuf file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

# The character that represents a space in pieces.
SPACE_MARK = "▁"
# Piece type and model type enums from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model message and its three nested message types.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normaliser"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {3: "model_kind", 24: "space_as_suffix", 44: "unknown_surface"}
_NORMALISER_FIELDS = {
    2: "character_map",
    3: "adds_prefix",
    4: "squeezes_spaces",
    5: "marks_spaces",
}


class Piece(NamedTuple):
    """A vocabulary entry. `surface` holds the bytes it decodes to."""

    surface: bytes
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by piece id, with its normalisation and tokenisation settings."""

    pieces: tuple[Piece, ...]
    kind: int = BPE
    adds_prefix: bool = True
    squeezes_spaces: bool = False
    character_map: bytes = b""


def read_piece_model(path: str | Path) -> PieceModel:
    """Load a model file. Raise ValueError for unsupported features that would encode wrongly."""
    fields = list(_parse_fields(Path(path).read_bytes(), _MODEL_FIELDS))
    trainer = dict(_parse_fields(dict(fields).get("trainer", b""), _TRAINER_FIELDS))
    normaliser = dict(
        _parse_fields(dict(fields).get("normaliser", b""), _NORMALISER_FIELDS)
    )
    unk_surface = trainer.get("unknown_surface", " ⁇ ".encode())
    model = PieceModel(
        pieces=tuple(
            _parse_piece(value, unk_surface)
            for name, value in fields
            if name == "piece"
        ),
        kind=trainer.get("model_kind", UNIGRAM),
        adds_prefix=bool(normaliser.get("adds_prefix", True)),
        squeezes_spaces=bool(normaliser.get("squeezes_spaces", True)),
        character_map=normaliser.get("character_map", b""),
    )
    unsupported = {
        "a word or character model": model.kind not in (UNIGRAM, BPE),
        "unmarked spaces": not normaliser.get("marks_spaces", True),
        "spaces as suffixes": trainer.get("space_as_suffix"),
        "user-defined or unused pieces": {p.kind for p in model.pieces}
        & {USER_DEFINED, UNUSED},
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"{path} needs what is not supported: {', '.join(found)}")
    return model


def _parse_piece(message: bytes, unk_surface: bytes) -> Piece:
    fields = dict(_parse_fields(message, _PIECE_FIELDS))
    text = fields["text"]
    kind = fields.get("kind", NORMAL)
    if kind == BYTE:
        surface = bytes([int(text.strip(b"<>"), 16)])
    else:
        unescaped = text.replace(SPACE_MARK.encode(), b" ")
        surface = {UNKNOWN: unk_surface, CONTROL: b""}.get(kind, unescaped)
    return Piece(surface, struct.unpack("<f", fields.get("score", bytes(4)))[0], kind)


def _parse_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield (name, value) for fields listed in `field_names`: varints as ints, others as bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type in (1, 2, 5):
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        else:
            raise ValueError("not a SentencePiece model")
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[pos : pos + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, pos + i + 1
    raise ValueError("not a SentencePiece model")
