"""Parse a SentencePiece model file and rebuild it with the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from halfstar.llm.character_map import CharacterMap

# The character that represents a space within pieces.
METASPACE = "▁"

# Field numbers and enum values from the model's protobuf schema.
MODEL_PIECES = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM, TRAINER_SPACE_AS_SUFFIX = 3, 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_TEXT = 44
NORMALIZER_CHARSMAP = 2
NORMALIZER_DUMMY_PREFIX = 3
NORMALIZER_TRIM = 4
NORMALIZER_ESCAPE = 5
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
# Protobuf wire types, with byte sizes for the fixed-width ones.
VARINT = 0
DELIMITED = 2
FIXED_WIDTHS = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and tokenization settings parsed from a model file."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_text: str
    charsmap: bytes
    adds_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model, rejecting settings that cannot be reproduced exactly."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for number, value in fields if number == MODEL_PIECES
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (MODEL_TRAINER, MODEL_NORMALIZER)
        )
        model = cls(
            pieces=tuple(map(_parse_piece, entries)),
            algorithm=trainer.get(TRAINER_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer.get(TRAINER_BYTE_FALLBACK, False)),
            unknown_text=trainer.get(TRAINER_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(NORMALIZER_CHARSMAP, b""),
            adds_prefix=bool(normalizer.get(NORMALIZER_DUMMY_PREFIX, True)),
            trims_spaces=bool(normalizer.get(NORMALIZER_TRIM, True)),
        )
        if model.algorithm not in (UNIGRAM, BPE) or len(model.ids_of(UNKNOWN)) != 1:
            raise ValueError(
                "this is not a unigram or BPE model with one unknown piece"
            )
        if trainer.get(TRAINER_SPACE_AS_SUFFIX) or not normalizer.get(
            NORMALIZER_ESCAPE, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of pieces are supported"
            )
        if model.ids_of(USER_DEFINED) or model.ids_of(UNUSED):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return model

    @cached_property
    def character_map(self) -> CharacterMap:
        """The normalisation map, which must be applied before passing text to any other method."""
        return CharacterMap(self.charsmap)

    def ids_of(self, kind: int) -> list[int]:
        """Return the ids of all pieces of the given kind."""
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    def encodes_words_apart(self) -> bool:
        """Return whether words separated by single spaces can be encoded independently."""
        texts = [piece.text for piece in self.pieces]
        spans_words = any(METASPACE in text.lstrip(METASPACE) for text in texts)
        is_prefixed_bpe = self.algorithm == BPE and self.adds_prefix
        return is_prefixed_bpe and METASPACE in texts and not spans_words

    def is_boundary(self, text: str, offset: int) -> bool:
        """Return whether ``text[:offset]`` encodes independently of the text that follows.

        This holds if no piece contains the character pair around ``offset``, and the pair is not
        joined by a run of spaces or unknown characters.
        """
        before, after = pair = text[offset - 1 : offset + 1].replace(" ", METASPACE)
        if before == METASPACE or pair in self._adjacent:
            return False
        return self.byte_fallback or not self._adjacent.isdisjoint([before, after])

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer for character-mapped text. Its decoder keeps metaspaces."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Split literal text such as "<0x41>" so it is not mistaken for a byte token.
            byte_pattern = Regex("<0(?=x[0-9A-F]{2}>)")
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                byte_pattern, "merged_with_previous"
            )
        tokenizer.decoder = decoders.ByteFallback()
        return tokenizer

    @cached_property
    def _adjacent(self) -> frozenset[str]:
        """All character bigrams within pieces, plus the single-character pieces."""
        texts = (piece.text for piece in self.pieces)
        return frozenset(
            text[i : i + 2] for text in texts for i in range(len(text) - 1 or 1)
        )

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.trims_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            # Trailing metaspaces are stripped along with trailing spaces.
            blank = f"[ {METASPACE}]"
            yield normalizers.Replace(Regex(rf"(?<!{blank}){blank}++\z|\A "), "")
        if self.adds_prefix:
            yield normalizers.Prepend(METASPACE)
        yield normalizers.Replace(" ", METASPACE)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model. A space prefix stops control and unknown pieces matching text."""
        scores = [
            (text if kind in (NORMAL, BYTE) else f" {text}", score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(scores, self.ids_of(UNKNOWN)[0], self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving merges from the vocabulary because the file stores none.

        Any two pieces that concatenate to a third form a merge, ranked by descending score. Ties
        go to the longest left piece, so that the leftmost pair merges first.
        """
        scores = {text: score for text, score, kind in self.pieces if kind == NORMAL}
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in merges],
            unk_token=self.pieces[self.ids_of(UNKNOWN)[0]].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(entry: dict) -> Piece:
    (score,) = struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))
    return Piece(entry[PIECE_TEXT].decode(), score, entry.get(PIECE_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type == DELIMITED:
            width, offset = _read_varint(message, offset)
            value = message[offset : offset + width]
            offset = offset + width
        elif width := FIXED_WIDTHS.get(wire_type):
            value = message[offset : offset + width]
            offset = offset + width
        else:
            raise ValueError("this is not a SentencePiece model file")
        yield number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    """Decode the varint at ``start`` and return its value and the next offset."""
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("the model file is cut off")
