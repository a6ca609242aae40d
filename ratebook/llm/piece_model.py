"""Load the vocabulary and normaliser from a SentencePiece ``.model`` file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.words import Words, to_utf8_buffers

# SentencePiece's whitespace marker, piece types and model types.
SPACE_MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BYTE_PAIR = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A model's ``pieces``, ``scores`` and ``kinds``, indexed by id, and its normaliser settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_byte_pair: bool
    unknown_surface: str
    rewrite_rules: bytes
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Read a unigram or BPE model. Raises ``ValueError`` for unsupported features."""
        model_proto = _parse_fields(Path(path).read_bytes())
        pieces = [_parse_singular_fields([piece]) for piece in model_proto[1]]
        trainer_spec = _parse_singular_fields(model_proto[2])
        normaliser_spec = _parse_singular_fields(model_proto[3])
        kinds = [piece.get(3, NORMAL) for piece in pieces]
        unsupported = {
            "word or character models": trainer_spec.get(3, UNIGRAM)
            not in (UNIGRAM, BYTE_PAIR),
            "spaces as suffixes": trainer_spec.get(24),
            "unmarked spaces": not normaliser_spec.get(5, True),
            "rules for decoding": _parse_singular_fields(model_proto[5]).get(2),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(kinds),
        }
        if detected := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(f"{path}: {' and '.join(detected)} are not supported")
        return cls(
            pieces=[piece[1].decode() for piece in pieces],
            scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
            kinds=kinds,
            is_byte_pair=trainer_spec.get(3) == BYTE_PAIR,
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            rewrite_rules=normaliser_spec.get(2, b""),
            adds_space=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
        )

    def text_pieces(self) -> dict[str, int]:
        """Map each text piece to its id, replacing whitespace markers with plain spaces."""
        return {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL and " " not in piece
        }

    def costs(self) -> dict[str, float]:
        """Map each text piece to its negated score: a merge rank or negative log probability."""
        return {
            piece: -self.scores[piece_id]
            for piece, piece_id in self.text_pieces().items()
        }

    def byte_pieces(self) -> dict[int, int]:
        """Map each byte value to its piece id. Empty if the model has no byte fallback."""
        return {
            int(piece[3:5], 16): piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == BYTE
        }


class Normaliser:
    """A model's deterministic transducer from raw text to normalised text.

    Every input has exactly one path, so composition takes a single pass, run here on a whole
    batch. The output is split at character boundaries that no piece can span. All segmentations
    share those split points, so the resulting units can be encoded independently.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        trie_end = 4 + int.from_bytes(model.rewrite_rules[:4], "little")
        self._trie = np.frombuffer(model.rewrite_rules[4:trie_end], "<u4").tolist()
        self._outputs = model.rewrite_rules[trie_end:]

        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        utf8_pieces = [piece.encode() for piece in model.text_pieces()]
        left_bytes = np.frombuffer(
            b"".join(utf8_piece[:-1] for utf8_piece in utf8_pieces), np.uint8
        )
        right_bytes = np.frombuffer(
            b"".join(utf8_piece[1:] for utf8_piece in utf8_pieces), np.uint8
        )
        self._can_cut[left_bytes, right_bytes] = False

    def units(self, texts: pa.Array) -> Words:
        data, byte_offsets = to_utf8_buffers(self._normalise(texts.cast(pa.string())))
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = self._can_cut[data[:-1], data[1:]]
        is_split_point[byte_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return Words.cut(
            data, split_points, np.searchsorted(split_points, byte_offsets)
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        is_empty = pc.equal(texts, "")
        if self._trie:
            texts = pa.array(
                map(self._rewrite, texts.cast(pa.binary()).to_pylist()), pa.string()
            )
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        if self._model.adds_space:
            texts = pc.if_else(
                is_empty, "", pc.binary_join_element_wise("", texts, " ")
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.ascii_rtrim(texts, " ") if self._model.squeezes_spaces else texts

    def _rewrite(self, text: bytes) -> bytes:
        """Apply the longest matching rule at each position, using the model's double-array trie."""
        trie, result, start = self._trie, bytearray(), 0
        while start < len(text):
            output, end = text[start : start + 1], start + 1
            state = _child_offset(trie[0])
            for pos in range(start, len(text)):
                state ^= text[pos]
                unit = trie[state]
                if unit & 0x800000FF != text[pos]:
                    break
                state ^= _child_offset(unit)
                if unit & 0x100:
                    output_start = trie[state] & 0x7FFFFFFF
                    output = self._outputs[
                        output_start : self._outputs.index(0, output_start)
                    ]
                    end = pos + 1
            result += output
            start = end
        return bytes(result)


def _child_offset(unit: int) -> int:
    return unit >> 10 << (8 if unit & 0x200 else 0)


def _parse_singular_fields(parts: list[bytes]) -> dict[int, int | bytes]:
    """Concatenate the parts of a protobuf message and return the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(b"".join(parts)).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
