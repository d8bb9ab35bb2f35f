"""Locate and parse tokenizer files, and find split points that don't affect tokenization.

Each file is read once on the driver and shipped to the executors in the task closure.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# Field numbers and enum values of the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_KIND = 3
_USER_DEFINED = 4
_SINGLE_BYTE = 6
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BPE = 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_VARINT, _BYTES, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}

# `tokenizers` pipeline steps that are known never to cross a word boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_SPLIT_KEEPING_SPACES = [_BYTE_LEVEL | {"use_regex": True}]
_SPLIT_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
_END_OF_WORD = re.compile(r"(?<=\S)[ \t\n\r]|(?<=[A-Za-z])[,.]")


def get_tokenizer_path(name: str) -> Path:
    """Resolve a file name against the TOKENIZER_DIR environment variable."""
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def split_at_word_boundaries(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks of just over `chunk_size` characters, split as `infer_word_rules` describes."""
    start = 0
    while boundary := _END_OF_WORD.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


@dataclass(frozen=True)
class WordRules:
    """The preprocessing that a tokenizer applies to each word before byte-level encoding."""

    lowers: bool
    keeps_space: bool


def infer_word_rules(tokenizer_json: str) -> WordRules | None:
    """Return the rules of a `tokenizers` config if splitting at word boundaries preserves its ids.

    A word boundary is the start of a whitespace run, or the position between an ASCII letter and a
    comma or period. Return None if any pipeline step isn't known to be safe.
    """
    config = json.loads(tokenizer_json)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]

    def may_cross_boundary(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return depends_on_context or bool(
            re.search(r"[\s,.]|\A\w+\Z", token["content"])
        )

    is_safe = (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizers in (_SPLIT_KEEPING_SPACES, _SPLIT_DROPPING_SPACES)
        and not any(map(may_cross_boundary, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
    rules = WordRules(
        {"type": "Lowercase"} in normalizers, pre_tokenizers == _SPLIT_KEEPING_SPACES
    )
    return rules if is_safe else None


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model and the settings that the library doesn't expose."""

    serialized: bytes
    character_map: bytes
    protected_symbols: tuple[bytes, ...]
    adds_dummy_space: bool
    removes_extra_spaces: bool
    escapes_spaces: bool
    space_is_suffix: bool
    merges_pairs: bool
    falls_back_to_bytes: bool
    # Single-character pieces, and the character bigrams that occur within any piece.
    known_characters: frozenset[str]
    joined_pairs: frozenset[str]

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        serialized = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(serialized))

        def parse_submessage(field_number: int) -> dict:
            return dict(
                _iter_protobuf_fields(
                    b"".join(
                        value for number, value in fields if number == field_number
                    )
                )
            )

        trainer = parse_submessage(_TRAINER)
        normalizer = parse_submessage(_NORMALIZER)
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        non_byte_pieces = (
            piece for piece in pieces if piece.get(_PIECE_KIND) != _SINGLE_BYTE
        )
        texts = [piece[_PIECE_TEXT].decode() for piece in non_byte_pieces]
        bigrams = (text[i : i + 2] for text in texts for i in range(len(text) - 1))
        return cls(
            serialized=serialized,
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            protected_symbols=tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_KIND) == _USER_DEFINED
            ),
            adds_dummy_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            removes_extra_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, True)),
            escapes_spaces=bool(normalizer.get(_ESCAPE_SPACES, True)),
            space_is_suffix=bool(trainer.get(_SPACE_AS_SUFFIX, False)),
            merges_pairs=trainer.get(_ALGORITHM) == _BPE,
            falls_back_to_bytes=bool(trainer.get(_BYTE_FALLBACK, False)),
            known_characters=frozenset(text for text in texts if len(text) == 1),
            joined_pairs=frozenset(bigrams),
        )

    def cut_between_pieces(
        self, normalized_text: str, chunk_size: int
    ) -> Iterator[str]:
        """Yield chunks of just over `chunk_size` characters that tokenize like the unsplit text.

        Every BPE merge yields a piece, so no merge can span a bigram that occurs in no piece. This
        holds for any script, with or without spaces. Text is not split for non-BPE models.
        """
        start, position = 0, chunk_size
        while self.merges_pairs and position < len(normalized_text):
            if self._separates(normalized_text[position - 1 : position + 1]):
                yield normalized_text[start:position]
                start, position = position, position + chunk_size
            else:
                position += 1
        yield normalized_text[start:]

    def _separates(self, bigram: str) -> bool:
        # Without byte fallback, consecutive unknown characters collapse into a single token id.
        return bigram not in self.joined_pairs and (
            self.falls_back_to_bytes or not self.known_characters.isdisjoint(bigram)
        )

    def without_normalizer(self) -> bytes:
        """Serialize the model with normalization disabled, for already normalized input."""
        flags = {
            _DUMMY_PREFIX: 0,
            _REMOVE_EXTRA_SPACES: 0,
            _ESCAPE_SPACES: self.escapes_spaces,
        }
        normalizer_spec = b"".join(
            bytes((number << 3, value)) for number, value in flags.items()
        )
        fields = [
            field
            for field in _iter_protobuf_fields(self.serialized)
            if field[0] in (_PIECES, _TRAINER)
        ]
        return b"".join(
            bytes((number << 3 | _BYTES,)) + _encode_varint(len(value)) + value
            for number, value in [*fields, (_NORMALIZER, normalizer_spec)]
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _decode_varint(message, position)
        number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _decode_varint(message, position)
        else:
            size = _FIXED_SIZES.get(wire_type)
            if size is None:
                size, position = _decode_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield number, value


def _decode_varint(message: bytes, position: int) -> tuple[int, int]:
    if message[position] < 0x80:
        return message[position], position + 1
    high_bits, end = _decode_varint(message, position + 1)
    return high_bits << 7 | message[position] & 0x7F, end


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes((value,))
    return bytes((value & 0x7F | 0x80,)) + _encode_varint(value >> 7)
