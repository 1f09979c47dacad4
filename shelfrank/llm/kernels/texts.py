"""Vectorised word and n-gram hashing: converts blocks of texts to arrays of 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hash texts in blocks of about this size so that intermediate arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 18
SPACE = ord(" ")
# Byte translation tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = bytes(
    SPACE if bytes([b]).isspace() else b for b in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else SPACE for b in range(256)
).lower()
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_tied(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking the elements that belong to a run of two or more."""
    return ~(run_start_mask & np.append(run_start_mask[1:], True))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Check whether each signed hash's bit is set. The bitmap length must be a power of two."""
    return (bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1).astype(bool)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(is_run_start(sizes_to_offsets(sizes)[:-1] // limit))
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)]))


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts`` into blocks of about ``BLOCK_BYTES``. The input must not contain nulls."""
    return (
        texts[rows] for rows in slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def hash_words(texts: list[bytes], table: bytes) -> RaggedArray:
    """Tokenise each text and hash its words, processing each word in 8-byte chunks."""
    joined = b" ".join([b"", *texts, b""]).translate(table)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(joined, np.uint8) != SPACE)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(n_chunks)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining = np.repeat(ends, n_chunks) - positions
    values = (
        sliding_uint64(joined)[positions] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = np.add.reduceat(
        mix(values + remaining.view(np.uint64) * GOLDEN), chunk_offsets[:-1]
    )
    return RaggedArray(
        hashes,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return the hashes of each text's word n-grams, in order."""
    count = max(len(words.values) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN
        hashes += words.values[offset : offset + count]
    sizes = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray(
        mix(hashes[concat_ranges(words.bounds[:-1], sizes)]), sizes_to_offsets(sizes)
    )
