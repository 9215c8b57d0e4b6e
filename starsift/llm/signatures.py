"""Shingle sets, b-bit MinHash signatures, and multi-index hashing keys for similarity joins."""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from starsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    splitmix64_finalize,
    split_words,
    iter_slices,
)

SYMBOL_DTYPE = np.dtype("<u2")

# Approximate number of array elements that fit in the CPU cache.
CACHED_VALUES = 1 << 17


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing layout for a Hamming join on 16-bit symbols (Norouzi et al., 2012).

    By the pigeonhole principle, two signatures that differ in at most :attr:`radius` symbols have
    a chunk with at most ``chunk_errors`` mismatches. Each way of masking that many positions in a
    chunk produces a join key from the remaining symbols, so such signatures always share a key.
    """

    chunks: int
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        max_miss_rate: float = 1e-4,
        chunk_symbols: int = 5,
        chunk_errors: int = 1,
    ) -> "MultiIndex":
        """Return the index with the fewest chunks that meets ``max_miss_rate`` at ``similarity``."""
        for chunks in range(1, 1000 // chunk_symbols):
            index = cls(chunks, chunk_symbols, chunk_errors)
            if index.miss_rate(similarity) <= max_miss_rate:
                return index
        raise ValueError(
            f"A similarity of {similarity} needs shorter chunks or more chunk errors"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity exceeds the radius."""
        n_symbols = self.symbols
        return sum(
            math.comb(n_symbols, errors)
            * (1 - similarity) ** errors
            * similarity ** (n_symbols - errors)
            for errors in range(self.radius + 1, n_symbols + 1)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's 64-bit join keys, one per chunk and set of masked positions."""
        unmasked_positions = list(
            combinations(
                range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
            )
        )
        positions = (
            self.chunk_symbols * np.arange(self.chunks)[:, None, None]
            + unmasked_positions
        )
        positions = positions.reshape(self.chunks * len(unmasked_positions), -1)
        keys = splitmix64_finalize(np.arange(1, len(positions) + 1, dtype=np.uint64))
        for column in positions.T:
            keys = splitmix64_finalize(keys + signatures[:, column])
        return keys.view(np.int64)

    def close_pairs(self, signatures: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the left and right row indices of cross-group pairs within the Hamming radius."""
        _, codes, group_sizes = np.unique(
            groups, return_inverse=True, return_counts=True
        )
        order = np.lexsort([codes, group_sizes[codes]])
        signatures = signatures[order]
        codes = codes[order]
        pairs = [np.zeros((0, 2), np.int64)]
        for rows in iter_slices(
            len(codes) - group_sizes.max(), 4 * CACHED_VALUES // signatures.size
        ):
            mismatches = signatures[rows, None] != signatures[rows.start :]
            is_close = (
                mismatches.view(np.uint8).sum(axis=2, dtype=np.uint16) <= self.radius
            )
            is_close &= codes[rows, None] != codes[rows.start :]
            pairs.append(np.argwhere(np.triu(is_close)) + rows.start)
        return order[np.concatenate(pairs).T]


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with their offsets.

    A text with fewer than ``shingle_size`` words produces a single shingle of all its words.
    A text with no words produces no shingles.
    """
    words = split_words(texts)
    distinct_words = words.distinct.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.codes
    ]
    padding = shingle_size - 1
    padded = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    shingles = padded[: len(padded) - padding]
    for shift in range(1, shingle_size):
        shingles = splitmix64_finalize(shingles) + padded[shift : shift + len(shingles)]

    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - padding, n_words > 0)
    shingles = shingles[
        concat_ranges(words.offsets[:-1] + padding * np.arange(len(counts)), counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def minhash(shingles: np.ndarray, offsets: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return the low 16 bits of each set's MinHash value for ``n_symbols`` permutations."""
    multipliers = (
        splitmix64_finalize(np.arange(1, n_symbols + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    hashes = (splitmix64_finalize(shingles) >> 32).astype(np.uint32)
    rows = offsets_to_row_indices(offsets)
    minima = np.full((len(offsets) - 1, n_symbols), 0xFFFFFFFF, np.uint32)
    for block in iter_slices(len(hashes), CACHED_VALUES):
        starts = np.flatnonzero(np.diff(rows[block], prepend=-1))
        block_minima = [
            np.minimum.reduceat(hashes[block] * factor, starts)
            for factor in multipliers
        ]
        set_indices = rows[block][starts]
        minima[set_indices] = np.minimum(
            minima[set_indices], np.transpose(block_minima)
        )
    return minima.astype(SYMBOL_DTYPE)


def intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets over repeated shingles."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bit_indices = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]].astype(np.uint64)
    bitsets = np.zeros((len(offsets) - 1, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (offsets_to_row_indices(offsets)[is_shared[codes]], bit_indices // 64),
        1 << bit_indices % 64,
    )
    sizes = np.zeros(len(left), np.int64)
    for pairs in iter_slices(len(left), CACHED_VALUES // bitsets.shape[1]):
        sizes[pairs] = np.bitwise_count(
            bitsets[left[pairs]] & bitsets[right[pairs]]
        ).sum(axis=1)
    return sizes
