"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from typing import NamedTuple

import numpy as np

from casario.llm.batches import expand_ranges
from casario.llm.vocabularies import SPACE_MARK, PieceModel

_SPACE = ord(" ")


class RuleMatches(NamedTuple):
    """The longest rule match starting at each byte; `matched` is its length, or 0 for no match."""

    matched: np.ndarray
    replacement_start: np.ndarray
    replacement_size: np.ndarray


class CharacterMap:
    """Compiled rules: a double-array trie over UTF-8, followed by NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._label = units & 0x800000FF
        self._has_leaf = units & 0x100 > 0
        self._offset = units >> 10 << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._replacement_ends = np.flatnonzero(self.replacements == 0)

    def longest_prefixes(self, text: np.ndarray) -> RuleMatches:
        """Find the longest match at each character with a vectorised, bytewise trie traversal."""
        match_lengths, values, sizes = np.zeros((3, len(text)), np.int64)
        if not len(self._label):
            return RuleMatches(match_lengths, values, sizes)
        starts = np.flatnonzero(_is_utf8_start_byte(text))
        nodes = np.full(len(starts), self._offset[0])
        depth = 0
        while len(starts):
            byte = text[starts + depth]
            nodes ^= byte
            has_transition = self._label[nodes] == byte
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self._has_leaf[nodes]
            nodes ^= self._offset[nodes]
            match_lengths[starts[is_terminal]] = depth
            values[starts[is_terminal]] = self._value[nodes[is_terminal]]
            has_more = starts + depth < len(text)
            starts, nodes = starts[has_more], nodes[has_more]
        match_starts = np.flatnonzero(match_lengths)
        ends = self._replacement_ends[
            np.searchsorted(self._replacement_ends, values[match_starts])
        ]
        sizes[match_starts] = ends - values[match_starts]
        return RuleMatches(match_lengths, values, sizes)


class Normalizer:
    """Normalises text exactly as the SentencePiece model's built-in normaliser does."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._rules = CharacterMap(model.character_map)
        self._space = (SPACE_MARK if model.escapes_spaces else " ").encode()
        symbols = b"|".join(
            map(re.escape, sorted(model.protected_symbols, key=len, reverse=True))
        )
        self._protected = re.compile(b"(?=(" + symbols + b"))") if symbols else None

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus the end offset.

        All bytes produced by one character or rule match map to the offset of its first byte.
        """
        model = self._model
        text, offsets, content_start = self._rewritten(source)
        if not model.removes_extra_spaces:
            content_start = 0
        if content_start == len(source):
            return b"", np.array([len(source)], np.int32)
        if model.removes_extra_spaces:
            keep_mask = ~_is_extra_space(text, offsets)
            text = text[keep_mask]
            offsets = offsets[keep_mask]

        offsets = np.repeat(offsets, np.where(text == _SPACE, len(self._space), 1))
        dummy_space = self._space if model.adds_dummy_space else b""
        prefix, suffix = (
            (b"", dummy_space) if model.space_is_suffix else (dummy_space, b"")
        )
        normalized = prefix + text.tobytes().replace(b" ", self._space)
        offsets = np.concatenate(
            (np.full(len(prefix), content_start), offsets, [len(source)]),
            dtype=np.int32,
        )
        end = len(normalized)
        while model.removes_extra_spaces and normalized.endswith(self._space, 0, end):
            end -= len(self._space)
        end_offsets = np.full(len(suffix) + 1, offsets[end])
        return normalized[:end] + suffix, np.concatenate((offsets[:end], end_offsets))

    def _rewritten(self, source: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the normalisation rules.

        Return the output bytes, their source offsets, and the source offset after leading spaces.
        """
        text = np.frombuffer(source, np.uint8)
        positions = np.arange(len(text), dtype=np.int32)
        is_unit_start = _is_utf8_start_byte(text)
        if not self._model.character_map:
            offsets = np.maximum.accumulate(positions * is_unit_start)
            return text, offsets, len(source) - len(source.lstrip(b" "))

        # Output bytes are copied from a buffer holding the replacements followed by the input text.
        text_start = len(self._rules.replacements)
        match_lengths, starts, sizes = self._rules.longest_prefixes(text)
        for symbol in self._protected.finditer(source) if self._protected else ():
            position = symbol.start()
            match_lengths[position] = sizes[position] = len(symbol[1])
            starts[position] = text_start + position
        applied = _select_leftmost_matches(match_lengths)
        copy_starts = text_start + positions.astype(np.int64)
        copy_sizes = np.ones(len(text), np.int64)
        consumed = expand_ranges(applied + 1, match_lengths[applied] - 1)
        copy_sizes[consumed], is_unit_start[consumed] = 0, False
        copy_starts[applied], copy_sizes[applied] = starts[applied], sizes[applied]

        buffer = np.concatenate((self._rules.replacements, text))
        is_content = is_unit_start & (
            (copy_sizes != 1) | (buffer[copy_starts] != _SPACE)
        )
        offsets = np.repeat(
            np.maximum.accumulate(positions * is_unit_start), copy_sizes
        )
        content_start = int(is_content.argmax()) if is_content.any() else len(source)
        return buffer[expand_ranges(copy_starts, copy_sizes)], offsets, content_start


def _is_utf8_start_byte(text: np.ndarray) -> np.ndarray:
    return text & 0xC0 != 0x80


def _select_leftmost_matches(match_lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of the non-overlapping matches chosen by a left-to-right scan."""
    starts = np.flatnonzero(match_lengths)
    next_disjoint = np.searchsorted(starts, starts + match_lengths[starts])
    is_applied = np.ones(len(starts), bool)
    for overlap_index in np.flatnonzero(next_disjoint > np.arange(1, len(starts) + 1)):
        if is_applied[overlap_index]:
            is_applied[overlap_index + 1 : next_disjoint[overlap_index]] = False
    return starts[is_applied]


def _is_extra_space(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag leading spaces and spaces that continue a run started by an earlier source character."""
    is_space = text == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(text) + 1))
    )
    return is_space & (
        (run_start == 0) | (offsets.take(run_start, mode="clip") != offsets)
    )
