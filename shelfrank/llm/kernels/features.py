"""Sparse text features: structural statistics, hashed words and hashed metadata."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels import texts

# Byte classes whose relative frequencies are used as statistics. Unlisted bytes form one more class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+=@^_`~",
    "/\\|<>[]{}",
)
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
# Statistics occupy the first feature indices, followed by the hashed features.
N_STATISTICS = len(BYTE_CLASSES) + 9
HASH_BITS = 16
N_FEATURES = N_STATISTICS + (1 << HASH_BITS)


class Features(NamedTuple):
    """A CSR matrix with no empty rows. Row i spans entries ``bounds[i]:bounds[i + 1]``."""

    numbers: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.ListArray) -> "Features":
        entries = rows.flatten()
        offsets = texts.sizes_to_offsets(rows.value_lengths().to_numpy())
        return cls(
            entries.field("number").to_numpy(),
            entries.field("value").to_numpy(),
            offsets,
        )

    def to_arrow(self) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(
            [self.numbers, self.values], ["number", "value"]
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), entries)

    def take(self, rows: np.ndarray) -> "Features":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = texts.concat_ranges(self.bounds[rows], sizes)
        return Features(
            self.numbers[entries], self.values[entries], texts.sizes_to_offsets(sizes)
        )


def extract_feature_blocks(batch: pa.Array, metadata: pa.Array) -> Iterator[Features]:
    """Extract features from each text and its list of ``metadata`` hashes, one block at a time.

    A word's value is the square root of its relative frequency, so word features have unit L2 norm.
    """
    for rows in texts.slices(pc.binary_length(batch).to_numpy(), texts.BLOCK_BYTES):
        yield _extract_features(batch[rows], metadata[rows])


def _extract_features(block: pa.Array, metadata: pa.Array) -> Features:
    bodies = texts.as_bytes(block)
    words = texts.hash_words(bodies, texts.WHITESPACE_SPLIT_TABLE)
    indices, values = [], []
    for body, row_words, tags in zip(bodies, words.rows(), metadata.to_pylist()):
        buckets = np.sort((row_words >> (64 - HASH_BITS)).astype(np.int32))
        run_starts = np.flatnonzero(texts.is_run_start(buckets))
        counts = np.append(run_starts[1:], len(buckets))[: len(run_starts)] - run_starts
        hashed_indices = np.append(
            buckets[run_starts], [tag % (1 << HASH_BITS) for tag in tags]
        )
        indices.append(
            np.concatenate([np.arange(N_STATISTICS), N_STATISTICS + hashed_indices])
        )
        word_values = np.sqrt(counts / max(len(row_words), 1))
        values.append(
            np.concatenate(
                [
                    _compute_text_statistics(body, row_words, counts),
                    word_values,
                    np.ones(len(tags)),
                ]
            )
        )
    return Features(
        np.concatenate(indices).astype(np.int32),
        np.concatenate(values).astype(np.float32),
        texts.sizes_to_offsets([len(row) for row in indices]),
    )


def _compute_text_statistics(
    body: bytes, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    classes = np.frombuffer(body.translate(CLASS_OF_BYTE), np.uint8)
    class_frequencies = np.bincount(classes, minlength=len(BYTE_CLASSES) + 1) / max(
        len(body), 1
    )
    lines = body.split(b"\n")
    n_words = max(len(words), 1)
    ratios = [
        1 / n_words,
        len(counts) / n_words,
        counts.max(initial=0) / n_words,
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        len(set(lines)) / len(lines),
    ]
    log_lengths = np.log1p([len(words), len(body) / n_words, len(words) / len(lines)])
    return np.concatenate([np.sqrt(class_frequencies), ratios, log_lengths])
