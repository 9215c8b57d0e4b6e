"""Vectorised, masked CRC-32C checksums for batches of messages.

A CRC is linear over GF(2), so messages can be split into blocks that are processed in parallel.
Each block's remainder is shifted by the length of the blocks that follow it, and the remainders
of each message are then combined with XOR.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from starsift.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# The reflected Castagnoli polynomial, and the constant used to mask stored checksums.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

ALL_ONES = 0xFFFFFFFF
BLOCK_BYTES = 128


def masked_crc32c(messages: Sequence[bytes | memoryview]) -> np.ndarray:
    """Return masked (rotated and offset) CRCs, so data that embeds them is safe to checksum."""
    checksums = crc32c(messages)
    return (((checksums >> 15) | (checksums << 17)) + np.uint32(MASK_DELTA)).astype(
        "<u4"
    )


def crc32c(messages: Sequence[bytes | memoryview]) -> np.ndarray:
    if not messages:
        return np.zeros(0, np.uint32)
    prefix = _initial_value_prefix()
    lengths = np.fromiter(map(len, messages), np.int64, len(messages)) + len(prefix)
    padded_prefixes = (
        prefix.rjust(len(prefix) + pad, b"\0")
        for pad in (-lengths % BLOCK_BYTES).tolist()
    )
    padded = b"".join(part for pair in zip(padded_prefixes, messages) for part in pair)

    blocks = np.frombuffer(padded, "<u4").reshape(-1, BLOCK_BYTES // 4)
    remainders = np.zeros(len(blocks), np.uint32)
    for words in blocks.T.copy():
        remainders = _shift_crc(remainders ^ words, 4)

    offsets = lengths_to_offsets(-(-lengths // BLOCK_BYTES))
    trailing_blocks = (
        offsets[1:][offsets_to_row_indices(offsets)] - 1 - np.arange(len(blocks))
    )
    for bit in range(int(trailing_blocks.max()).bit_length()):
        shift_indices = np.flatnonzero(trailing_blocks >> bit & 1)
        remainders[shift_indices] = _shift_crc(
            remainders[shift_indices], BLOCK_BYTES << bit
        )
    return np.bitwise_xor.reduceat(remainders, offsets[:-1]) ^ np.uint32(ALL_ONES)


def _shift_crc(remainders: np.ndarray, zero_bytes: int) -> np.ndarray:
    """Advance CRC remainders over ``zero_bytes`` zero bytes. The count must be a power of two."""
    tables = _build_shift_tables(zero_bytes)
    byte_columns = remainders.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    shifted = tables[0].take(byte_columns[0])
    for table, byte_column in zip(tables[1:], byte_columns[1:]):
        shifted ^= table.take(byte_column)
    return shifted.reshape(remainders.shape)


@cache
def _build_shift_tables(zero_bytes: int) -> np.ndarray:
    """Build four lookup tables, one per remainder byte, for a shift of ``zero_bytes``."""
    if zero_bytes > 1:
        return _shift_crc(_build_shift_tables(zero_bytes // 2), zero_bytes // 2)
    values = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        values = (values >> 1) ^ (values & 1) * np.uint32(POLYNOMIAL)
    return values


@cache
def _initial_value_prefix() -> bytes:
    """Return the four bytes that advance a zero remainder to the CRC initial value.

    Leading zero padding is safe because it leaves a zero remainder unchanged.
    """
    value = ALL_ONES
    for _ in range(32):
        value = (value ^ POLYNOMIAL) << 1 | 1 if value >> 31 else value << 1
    return value.to_bytes(4, "little")
