"""A common tokenizer interface, and kernels for tokenizing text in overlapping chunks.

A *boundary* is the start of a pre-tokenizer unit: no token can cross it, and the tokenizer carries
no state past it. If two encodings of overlapping text have a boundary at the same position, they
are identical from that point on and can be spliced there.
"""

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm.kernels import texts

# Maximum number of characters a pre-tokenizer may look ahead to decide where a unit ends.
LOOKAHEAD = 8
SPACE_MARK = "▁"

Batches = Iterator[pa.RecordBatch]


class HuggingFaceEncoder:
    """Wraps a tokenizer from the ``tokenizers`` library."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        return len(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        )

    def encode(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return each token's character offsets and whether it starts at a boundary."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return encoding.offsets, texts.is_run_start(np.array(encoding.word_ids))


class SentencePieceEncoder:
    """Wraps a tokenizer from the ``sentencepiece`` library."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self._splits_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self.margin = LOOKAHEAD + max(map(len, pieces))

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def encode(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Return each token's character offsets and whether it starts at the space after a word."""
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        is_boundary = [
            self._splits_words
            and piece.startswith(SPACE_MARK)
            and not previous.endswith(SPACE_MARK)
            for previous, piece in zip(["", *pieces], pieces)
        ]
        return encoding["offsets"], np.array(is_boundary, bool)


ENCODERS = {".json": HuggingFaceEncoder, ".model": SentencePieceEncoder}


class TokenizerFile(NamedTuple):
    """The extension and contents of a tokenizer file."""

    suffix: str
    content: bytes

    def encoder(self) -> HuggingFaceEncoder | SentencePieceEncoder:
        return ENCODERS[self.suffix](self.content)


def count_text_tokens(
    batches: Iterator[pa.Array], tokenizer_file: TokenizerFile
) -> Iterator[pa.Array]:
    """Count the tokens in each text."""
    encoder = None
    for batch in batches:
        encoder = encoder or tokenizer_file.encoder()
        yield pa.array([encoder.count(text.as_py()) for text in batch], pa.int64())


def cut_chunks(batches: Batches, stride: int, overlap: int) -> Batches:
    """Split each text into chunks that start ``stride`` characters apart and share ``overlap``."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch["text"][row].as_py()
            starts = np.arange(0, max(len(text) - overlap, 1), stride)
            yield pa.record_batch(
                {
                    "text_key": pa.repeat(batch["text_key"][row], len(starts)),
                    "start": starts,
                    "chunk": [
                        text[start : start + stride + overlap] for start in starts
                    ],
                }
            )


def encode_chunks(
    batches: Batches, tokenizer_file: TokenizerFile, stride: int, overlap: int
) -> Batches:
    """Yield each chunk's ``n_tokens`` and the boundaries in its ``head`` and ``tail`` overlaps.

    Boundaries are maps from text position to the number of preceding tokens in the chunk. Those
    near a chunk edge are excluded, since they may come from a split word or special token.
    """
    encoder = None
    boundary_map_type = pa.map_(pa.int64(), pa.int64())
    for batch in batches:
        encoder = encoder or tokenizer_file.encoder()
        counts, heads, tails = [], [], []
        for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
            offsets, is_boundary = encoder.encode(chunk.as_py())
            token_indices = np.flatnonzero(is_boundary)
            positions = np.array(
                [offsets[i][0] for i in token_indices.tolist()], np.int64
            )
            is_unique = ~texts.is_tied(texts.is_run_start(positions))[: len(positions)]
            counts.append(len(offsets))
            for boundaries, overlap_start in ((heads, 0), (tails, stride)):
                lower = overlap_start + encoder.margin
                upper = overlap_start + overlap - encoder.margin
                is_safe = is_unique & (lower < positions) & (positions < upper)
                boundaries.append(
                    list(zip(start + positions[is_safe], token_indices[is_safe]))
                )
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "start": batch["start"],
                "n_tokens": pa.array(counts, pa.int64()),
                "head": pa.array(heads, boundary_map_type),
                "tail": pa.array(tails, boundary_map_type),
            }
        )
