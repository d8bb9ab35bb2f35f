"""Tokenization with a word cache, several times faster than calling `tokenizers` directly.

The library spends most of its time on overhead for each occurrence of a word. This module splits a
batch of texts into words with vectorized operations, encodes only the words missing from the
worker's cache, and assembles each text's token ids from those of its words.
"""

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from casario.llm.batches import (
    split_balanced_batches,
    to_binary_array,
    byte_lengths,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from casario.llm.vocabularies import infer_word_rules

# Target input size for each call to `WordEncoder.encode`.
BATCH_BYTES = 4 * 2**20
WORD_CACHE_SIZE = 400_000

_TOKENIZER_CALL_BYTES = 2**15
_USAGE_DECAY_FACTOR = 0.98
# Delimits words within one tokenizer call. No word can contain it, as it would split at the space.
_SEPARATOR = "\x00 \x00"
# Words of these Latin or Cyrillic letters are already in NFC and no pre-tokenizer splits them.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-įА-я]+\z"
# A byte-level vocabulary maps visible bytes to themselves and the rest to code points from 256 up.
_IS_INVISIBLE = np.array(
    [byte == 0x20 or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_CHAR = np.where(
    _IS_INVISIBLE, 255 + _IS_INVISIBLE.cumsum(), range(256)
).astype("<u2")

# All characters classified as whitespace in any Unicode version.
_ASCII_SPACES = b"\t\n\v\f\r "
_NON_ASCII_SPACES = [code for code in range(0x80, 0x3001) if chr(code).isspace()] + [
    0x180E,
    0x200B,
]


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with padding and truncation disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class WordEncoder:
    """Encodes texts without adding special tokens, then appends `end_id` to each.

    Falls back to encoding whole texts if word-by-word encoding isn't known to be safe.
    """

    def __init__(
        self, tokenizer_path: str | Path, end_id: int, remembered: int = WORD_CACHE_SIZE
    ):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._rules = infer_word_rules(self._definition)
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._end_id = end_id
        self._remembered = remembered
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.binary())
        self._ids_of_words = self._as_lists(np.empty(0), np.zeros(1))
        self._uses = np.empty(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._tokenizer is None:
            self._tokenizer = load_tokenizer(self._definition)
            if self._rules:
                self._tokenizer.add_special_tokens(
                    [AddedToken(_SEPARATOR, normalized=False)]
                )
        ids, offsets = self._by_words(texts) if self._rules else self._as_wholes(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _as_wholes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            np.array(self._library_ids(text), self.id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _word_offsets(data, text_offsets)
        num_cached = len(self._words)
        # Dictionary indices follow the order of first occurrence, so cached words keep theirs.
        words = pa.concat_arrays([self._words, to_binary_array(data, word_offsets)])
        dict_encoded = words.dictionary_encode()
        word_indices = dict_encoded.indices[num_cached:]
        self._words = dict_encoded.dictionary
        new_ids = self._encode_words(self._words[num_cached:])
        self._ids_of_words = pa.concat_arrays([self._ids_of_words, new_ids])
        ids_per_word = self._ids_of_words.take(word_indices)
        self._forget_rare_words(word_indices.to_numpy())
        first_word_positions = np.searchsorted(word_offsets, text_offsets)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[first_word_positions],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero(is_plain)
        other_idx = np.flatnonzero(~is_plain)
        ids = [
            self._by_model(words.take(plain_idx)),
            self._by_all_steps(words.take(other_idx)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate((plain_idx, other_idx)))
        )

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the model, in a third of the full pipeline's time."""
        words = pc.utf8_lower(words) if self._rules.lowers else words
        data, offsets = get_bytes_and_offsets(
            words if self._rules.keeps_space else pc.ascii_ltrim(words, " ")
        )
        byte_level_text = _BYTE_TO_CHAR[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return self._as_lists(np.array(ids), np.array(id_offsets))

    def _by_all_steps(self, words: pa.Array) -> pa.Array:
        id_batches = (
            self._library_ids(_SEPARATOR.join([*words[batch_slice].to_pylist(), ""]))
            for batch_slice in split_balanced_batches(
                byte_lengths(words), _TOKENIZER_CALL_BYTES
            )
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int64)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return self._as_lists(ids[~is_separator], np.concatenate(([0], end_offsets)))

    def _as_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(
            offsets.astype(np.int64), ids.astype(self.id_type)
        )

    def _forget_rare_words(self, word_indices: np.ndarray) -> None:
        usage_counts = np.bincount(word_indices, minlength=len(self._words)).astype(
            np.float32
        )
        usage_counts[: len(self._uses)] += _USAGE_DECAY_FACTOR * self._uses
        self._uses = usage_counts
        if len(usage_counts) > self._remembered:
            top_idx = np.sort(
                np.argpartition(usage_counts, -self._remembered)[-self._remembered :]
            )
            self._words, self._ids_of_words = self._words.take(
                top_idx
            ), self._ids_of_words.take(top_idx)
            self._uses = usage_counts[top_idx]


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text and word boundaries (see `infer_word_rules`)."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True

    is_space = np.isin(data, list(_ASCII_SPACES), kind="sort")
    space_offsets = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    prev_two_bytes = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:]) for space in _NON_ASCII_SPACES
    ]
    is_boundary[space_offsets[~np.isin(prev_two_bytes, space_suffixes)]] = True

    punct_offsets = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lowercase = data[punct_offsets - 1] | 0x20
    is_boundary[
        punct_offsets[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
    ] = True
    return np.flatnonzero(is_boundary)
