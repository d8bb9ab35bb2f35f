"""Vectorized CRC-32C (Castagnoli) for batches of messages.

A CRC is normally computed sequentially, but its linearity allows messages to be split into blocks
that are processed in parallel. Each block's state is then advanced by the number of bytes that
follow it in its message, and the results are combined with XOR.
"""

from collections.abc import Sequence

import numpy as np

from casario.llm.batches import lengths_to_offsets

_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK_BYTES = 128


def _advance_states(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Apply a linear map to CRC states, using a lookup table indexed by byte position and value."""
    state_bytes = states.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    term0, term1, term2, term3 = map(np.take, table, state_bytes.T)
    return term0 ^ term1 ^ term2 ^ term3


def _build_zero_run_tables() -> list[np.ndarray]:
    """Build the lookup tables that advance a CRC state over 1, 2, 4, ... zero bytes."""
    states = (
        np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
    ).ravel()
    for _ in range(8):
        states = states >> 1 ^ (states & 1) * _POLYNOMIAL
    tables = [states.reshape(4, 256)]
    while len(tables) < 40:
        tables.append(_advance_states(tables[-1], tables[-1].ravel()).reshape(4, 256))
    return tables


_ZERO_RUN_TABLES = _build_zero_run_tables()


def _advance_over_zeros(states: np.ndarray, zero_counts: np.ndarray) -> np.ndarray:
    for power in range(int(zero_counts.max()).bit_length()):
        indices = np.flatnonzero(zero_counts >> power & 1)
        states[indices] = _advance_states(_ZERO_RUN_TABLES[power], states[indices])
    return states


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the checksum of each message. Requires at least one message."""
    lengths = np.array([len(message) for message in messages])
    block_counts = lengths // _BLOCK_BYTES + 1
    # Left-padding is safe because leading zeros leave a zero state unchanged.
    padded = b"".join(
        bytes(_BLOCK_BYTES - len(message) % _BLOCK_BYTES) + message
        for message in messages
    )
    states = np.zeros(block_counts.sum(), np.uint32)
    for words in np.frombuffer(padded, "<u4").reshape(len(states), -1).T:
        states = _advance_states(_ZERO_RUN_TABLES[2], states ^ words)
    block_offsets = lengths_to_offsets(block_counts)
    trailing_blocks = np.repeat(block_offsets[1:], block_counts) - np.arange(
        1, len(states) + 1
    )
    content_term = np.bitwise_xor.reduceat(
        _advance_over_zeros(states, trailing_blocks * _BLOCK_BYTES), block_offsets[:-1]
    )
    init_term = _advance_over_zeros(
        np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths
    )
    return ~(content_term ^ init_term)


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return masked (rotated and offset) checksums, which are safe for data with embedded CRCs."""
    checksums = crc32c(messages)
    return (checksums >> 15 | checksums << 17) + _MASK_DELTA
