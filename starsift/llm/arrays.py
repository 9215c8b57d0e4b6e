"""Task-local helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def chunk_rows(offsets: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks of ``chunk_size`` values; return the chunk offsets and row indices.

    The last chunk of each row may be shorter.
    """
    counts = -(-np.diff(offsets) // chunk_size)
    row_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    starts = offsets[row_indices] + chunk_size * concat_ranges(
        np.zeros_like(counts), counts
    )
    return np.append(starts, offsets[-1]), row_indices


def iter_slices(total: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``size`` items (at least one) covering ``total`` items."""
    size = max(size, 1)
    return (slice(start, min(start + size, total)) for start in range(0, total, size))


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``limit`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_code_points(utf8: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their byte offsets."""
    code_points = np.frombuffer(str(utf8.data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(utf8.view(np.int8) >= -0x40, True))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = row_sums(
        is_word, lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    )
    encoded = tokens.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
