"""Prefix-table SentencePiece encoder and a decoder, both matching the reference library exactly.

A token sequence is a valid byte-pair encoding (BPE) if and only if every adjacent pair is compatible:
encoding their concatenated text yields the same two tokens. Each prefix of a text therefore has exactly
one possible last token, the piece ending there that is compatible with the preceding token (van
Antwerpen and Neubeck, 2024). An Aho-Corasick automaton finds the pieces that end at each position,
a table stores the compatible one, and backtracking through the table recovers the ids in linear time.

Texts are first split between any two bytes that are never adjacent in a piece, since no merge can span
them, and around user-defined pieces, such as chat markers, which never merge. Each distinct segment is
encoded once. No shuffle is required.
"""

from __future__ import annotations

import codecs
import math
import re
from array import array
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyloom.functions.columns import ColumnLike
from tallyloom.llm.arrays import split_bytes, lengths_to_offsets, texts_to_bytes
from tallyloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tallyloom.llm.tasks import apply_arrow_udf

_REMEMBERED_SEGMENTS = 1 << 18
_REMEMBERED_PAIRS = 1 << 17

_DECODE_ERROR_HANDLER = "tallyloom.replace_each_byte"
codecs.register_error(
    _DECODE_ERROR_HANDLER, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a serialized model, which is sent to the executors with the job."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> Tokenizer:
        """Load and validate a model file. See :meth:`PieceModel.parse` for the supported models."""
        content = Path(path).read_bytes()
        PieceModel.parse(content)
        return cls(content)

    def encode(self, text: ColumnLike, framed: bool = True) -> Column:
        """Encode all of ``text`` as token ids, adding BOS and EOS if ``framed``. Null is treated as empty."""
        return apply_arrow_udf(
            lambda texts: _load_encoder(self.content).encode(texts, framed),
            "array<int>",
            text,
        )

    def decode(self, ids: ColumnLike) -> Column:
        """Decode token ids to text. A null list gives an empty string; a null or out-of-vocabulary id is an error.

        Control tokens produce no output, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        return apply_arrow_udf(
            lambda id_lists: _load_decoder(self.content).decode(id_lists), "string", ids
        )

    def round_trip(self, text: ColumnLike, packed: bool = False) -> Column:
        """Encode and decode ``text`` in one pass, returning a struct of ``ids`` (with BOS and EOS) and ``decoded``.

        If ``packed``, the ids are one binary value of little-endian 32-bit integers, as in token files.
        """

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = _load_encoder(self.content).encode(texts, framed=True)
            decoded = _load_decoder(self.content).decode(ids)
            if packed:
                ids = split_bytes(
                    ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
                ).cast(pa.binary())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return apply_arrow_udf(
            encode_and_decode,
            f"ids {'binary' if packed else 'array<int>'}, decoded string",
            text,
        )


class Encoder:
    """Encodes Arrow string arrays as token ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        normal_ids = model.ids_of(NORMAL)
        byte_ids = model.ids_of(BYTE)
        self._ids = normal_ids
        self._byte_ids = [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)]
        self._scores = {
            piece: model.scores[token_id] for piece, token_id in normal_ids.items()
        }

        self._automaton = ahocorasick.Automaton()
        for piece in {*normal_ids, *chain.from_iterable(normal_ids)}:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        can_split[
            tuple(
                zip(
                    *{pair for piece in normal_ids for pair in pairwise(piece.encode())}
                )
            )
        ] = False
        self._cuts = can_split.ravel()

        self._whole_ids = {
            piece.encode(): token_id
            for piece, token_id in model.ids_of(USER_DEFINED).items()
        }
        self._whole_piece = re.compile(
            b"|".join(map(re.escape, sorted(self._whole_ids, key=len, reverse=True)))
        )

        self._history = cache(self._trace_merges)
        self._compatible = lru_cache(_REMEMBERED_PAIRS)(self._test_pair)
        self._segment_ids = lru_cache(_REMEMBERED_SEGMENTS)(self._encode_segment)

    def encode(self, texts: pa.Array, framed: bool) -> pa.ListArray:
        """See :meth:`Tokenizer.encode`."""
        data, offsets = texts_to_bytes(pc.replace_substring(texts, SPACE, " "))
        if self._model.leading_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        segment_bounds = self._segment_bounds(data, offsets)

        segments = split_bytes(data, segment_bounds).dictionary_encode()
        encoded_segments = [
            (
                self._segment_ids(segment)
                if len(segment) <= 32
                else self._encode_segment(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids, encoded_offsets = texts_to_bytes(
            pa.array(encoded_segments, pa.large_binary()).take(segments.indices)
        )
        ids = ids.view(np.int32)
        bounds = encoded_offsets[np.searchsorted(segment_bounds, offsets)] // 4
        if framed:
            bos_eos_ids = np.tile(
                [self._model.begin_id, self._model.end_id], len(texts)
            )
            ids = np.insert(ids, bounds.repeat(2)[1:-1], bos_eos_ids)
            bounds = bounds + 2 * np.arange(len(bounds))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)

    def _segment_bounds(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token can span. User-defined pieces use leftmost-longest matching."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[offsets] = True
        if self._whole_ids:
            for bounds in pairwise(offsets.tolist()):
                for start, end in map(
                    re.Match.span, self._whole_piece.finditer(content.data, *bounds)
                ):
                    is_boundary[start:end] = False
                    is_boundary[start] = is_boundary[end] = True
        return np.flatnonzero(is_boundary)

    def _encode_segment(self, segment: bytes) -> bytes:
        """Return the segment's token ids as packed 32-bit integers."""
        if segment in self._whole_ids:
            return array("i", [self._whole_ids[segment]]).tobytes()
        text = segment.decode()
        is_compatible = self._compatible
        # last_token[i] is the final token of the prefix text[: i + 1]. It stays empty for a character
        # that occurs in no piece, and in the sentinel slot (index -1) that marks the start of the text.
        last_token = [""] * (len(text) + 1)
        for end, piece in self._automaton.iter(text):
            if not last_token[end] and is_compatible(
                last_token[end - len(piece)], piece
            ):
                last_token[end] = piece

        ids, end = array("i"), len(text) - 1
        while end >= 0:
            if (piece := last_token[end]) in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[end].encode())
                )
            end -= len(piece) or 1
        ids.reverse()
        return ids.tobytes()

    def _test_pair(self, left: str, right: str) -> bool:
        """Return whether BPE yields exactly these two tokens. An empty ``left`` marks the start of a text."""
        if self._history(right)[-1][1] != right:
            return False
        if not left:
            return True
        # Replay both tokens' merges in priority order and check whether a merge across their boundary
        # would apply first. Ties go to the leftmost merge.
        left_states = iter(self._history(left))
        right_states = iter(self._history(right))
        (left_score, _, left_tail), (right_score, right_head, _) = next(
            left_states
        ), next(right_states)
        while True:
            boundary_score = self._scores.get(left_tail + right_head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_tail = next(left_states)
            else:
                right_score, right_head, _ = next(right_states)

    def _trace_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Run BPE on ``piece`` and return (next merge score, first symbol, last symbol) for each step."""
        symbols, states = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            states.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return states
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]


class Decoder:
    """Decodes Arrow arrays of token id lists to strings."""

    def __init__(self, model: PieceModel):
        special_texts = {CONTROL: "", UNKNOWN: model.unknown_text}
        token_bytes = [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_texts.get(kind, text.replace(SPACE, " ")).encode()
            )
            for text, kind in zip(model.texts, model.kinds)
        ]
        self._surfaces = pa.array(token_bytes, pa.large_binary())
        self._is_control = np.array(model.kinds) == CONTROL
        self._added_space = [
            model.leading_space and text.startswith(SPACE) for text in model.texts
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """See :meth:`Tokenizer.decode`."""
        ids = id_lists.flatten().to_numpy()
        data, offsets = texts_to_bytes(self._surfaces.take(ids))
        texts = []
        for start, end in pairwise(
            lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ).tolist()
        ):
            # Split at control tokens so that bytes on either side do not combine into one character.
            control_indices = (
                start + np.flatnonzero(self._is_control[ids[start:end]])
            ).tolist()
            spans = [
                (lo + 1, hi)
                for lo, hi in pairwise([start - 1, *control_indices, end])
                if lo + 1 < hi
            ]
            text = "".join(
                str(data[offsets[a] : offsets[b]], "utf-8", _DECODE_ERROR_HANDLER)
                for a, b in spans
            )
            texts.append(
                text[1:] if spans and self._added_space[ids[spans[0][0]]] else text
            )
        return pa.array(texts, pa.string())


@lru_cache(1)
def _load_encoder(content: bytes) -> Encoder:
    return Encoder(PieceModel.parse(content))


@lru_cache(1)
def _load_decoder(content: bytes) -> Decoder:
    return Decoder(PieceModel.parse(content))
