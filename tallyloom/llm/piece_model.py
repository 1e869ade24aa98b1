"""Vocabulary parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

# SentencePiece's whitespace marker.
SPACE = "▁"

# Enum values for the piece types and the BPE model type.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
_BPE_MODEL_TYPE = 2

# Field numbers of the model's protobuf messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """The text, score and piece type of each token id, plus special token and leading space settings."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    unknown_text: str
    leading_space: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE model with byte fallback and no normalization; raise ``ValueError`` for any other model."""
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        piece_types = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("only BPE models with byte fallback are supported")
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZE_SPACES, 1):
            raise ValueError(
                "models that normalize characters or squeeze spaces are not supported"
            )
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, 1):
            raise ValueError(
                f"only models that mark the start of a word with {SPACE} are supported"
            )
        if set(piece_types) - {NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE}:
            raise ValueError("models with unused pieces are not supported")
        return cls(
            texts=tuple(piece[_TEXT].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds=piece_types,
            begin_id=trainer.get(_BEGIN_ID, 1),
            end_id=trainer.get(_END_ID, 2),
            unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
            leading_space=bool(normalizer.get(_LEADING_SPACE, 1)),
        )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Map piece text to token id for one piece type, replacing whitespace markers with spaces."""
        return {
            text.replace(SPACE, " "): i
            for i, text in enumerate(self.texts)
            if self.kinds[i] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
