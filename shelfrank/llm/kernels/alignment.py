"""Task-level kernels for finding test items in texts by n-gram seeding and local alignment."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels import texts
from shelfrank.llm.kernels.texts import RaggedArray

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
# Each alignment cell packs its start position into this many low bits, with its score above them.
START_BITS = 32
# Approximate number of (n-gram, word) context keys generated per chunk.
KEYS_PER_CHUNK = 1 << 16


def hash_normalized_words(block: pa.Array) -> RaggedArray:
    """Hash the words of each text, ignoring case and ASCII punctuation."""
    return texts.hash_words(
        texts.as_bytes(pc.utf8_lower(block)), texts.PUNCTUATION_SPLIT_TABLE
    )


def hash_items(batch: pa.Array, n: int) -> pa.Array:
    """Return each text's word hashes (``words``) and n-gram hashes (``grams``)."""
    words = hash_normalized_words(batch)
    signed_hashes = (
        RaggedArray(hashes.view(np.int64), offsets).to_arrow()
        for hashes, offsets in (words, texts.hash_ngrams(words, n))
    )
    return pa.StructArray.from_arrays(list(signed_hashes), ["words", "grams"])


def count_keys(batch: pa.Array, n: int, bitmap: np.ndarray) -> pa.RecordBatch:
    """Return the ``key`` and ``count`` of each word and n-gram that passes the bitmap filter."""
    hits = [np.empty(0, np.int64)]
    for block in texts.blocks(batch):
        words = hash_normalized_words(block)
        hits += [
            _filter_by_bitmap(hashes, bitmap)[0]
            for hashes in (words, texts.hash_ngrams(words, n))
        ]
    keys, counts = np.unique(np.concatenate(hits), return_counts=True)
    return pa.record_batch({"key": keys, "count": counts})


def find_seed_hits(
    batch: pa.Array,
    n: int,
    bitmap: np.ndarray,
    context_bitmap: np.ndarray,
    context_radius: int,
) -> pa.Array:
    """Return each text's hits in ``bitmap`` as a list of ``key`` and word position ``at``.

    Every n-gram is a key. N-grams in ``context_bitmap`` also produce a context key,
    ``ngram ^ word``, for each word within ``context_radius``.
    """
    results = []
    for block in texts.blocks(batch):
        words = hash_normalized_words(block)
        ngrams = texts.hash_ngrams(words, n)
        hits = [_filter_by_bitmap(ngrams, bitmap)]
        for keys, positions in _iter_context_keys(
            words, ngrams, context_bitmap, context_radius
        ):
            is_hit = texts.in_bitmap(keys, bitmap)
            hits.append((keys[is_hit], positions[is_hit]))
        keys, positions = map(np.concatenate, zip(*hits))
        order = np.lexsort((keys, positions))
        distinct = order[
            texts.is_run_start(keys[order]) | texts.is_run_start(positions[order])
        ]
        results.append(_group_hits_by_text(ngrams, keys[distinct], positions[distinct]))
    return pa.concat_arrays(results)


def max_inserted_words(item_length, required_words):
    """Return the maximum number of insertions in a match of an item. Accepts scalars or columns."""
    return MATCH * (item_length - required_words) / -GAP


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and stop in the passage.

    Only one row of the score matrix is kept at a time. Gaps within a row use a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << START_BITS)
    row, best_cell, stop = initial_row, 0, 0
    for word in item:
        match_scores = np.where(
            passage == word, MATCH << START_BITS, MISMATCH << START_BITS
        )
        cells = np.maximum(initial_row, row + (GAP << START_BITS))
        cells[1:] = np.maximum(cells[1:], row[:-1] + match_scores)
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] >> START_BITS > best_cell >> START_BITS:
            best_cell, stop = int(row[end]), end
    return best_cell >> START_BITS, best_cell & ((1 << START_BITS) - 1), stop


@dataclass(frozen=True)
class Aligner:
    """Aligns candidate passages with test items. See ``decontamination`` for the settings."""

    min_score: float
    min_words: int
    full_words: int

    def best_match(
        self, item: np.ndarray, words: np.ndarray, starts: list[int]
    ) -> dict | None:
        """Return the best alignment near the sorted candidate starts, or None if below threshold."""
        full_length = min(len(item), self.full_words)
        required_score = MATCH * max(
            self.min_score * full_length, min(self.min_words, len(item))
        )
        best, item_words = (0, 0, 0), item.tolist()
        padding = math.ceil(max_inserted_words(len(item), required_score / MATCH))
        for span_start, span_stop in _merge_candidate_spans(starts, len(item), padding):
            passage = words[span_start:span_stop]
            # The number of item words present in the passage gives an upper bound on the score.
            if (
                MATCH * sum(map(set(passage.tolist()).__contains__, item_words))
                >= required_score
            ):
                raw_score, start, stop = smith_waterman(item, passage)
                best = max(best, (raw_score, span_start + start, span_start + stop))
        raw_score, start, stop = best
        if raw_score < required_score:
            return None
        return {
            "score": min(raw_score / (MATCH * full_length), 1.0),
            "start": start,
            "stop": stop,
        }

    def align(self, batch: pa.Array, candidates: pa.Array) -> pa.Array:
        """Return a match or null for each of a text's candidates (item ``words`` and ``starts``)."""
        pairs = candidates.flatten()
        lengths = pc.list_value_length(pairs.field("words")).to_numpy()
        items = RaggedArray(
            pairs.field("words").flatten().to_numpy(), texts.sizes_to_offsets(lengths)
        ).rows()
        starts = iter(pairs.field("starts").to_pylist())
        documents = (
            row
            for block in texts.blocks(batch)
            for row in hash_normalized_words(block).rows()
        )
        matches = [
            [
                self.best_match(next(items), words.view(np.int64), next(starts))
                for _ in range(count)
            ]
            for words, count in zip(
                documents, pc.list_value_length(candidates).to_pylist()
            )
        ]
        match_type = pa.struct(
            {"score": pa.float64(), "start": pa.int64(), "stop": pa.int64()}
        )
        return pa.array(matches, pa.list_(match_type))


def _filter_by_bitmap(
    row_hashes: RaggedArray, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed hashes that pass the bitmap filter and their flat positions."""
    hashes = row_hashes.values.view(np.int64)
    positions = np.flatnonzero(texts.in_bitmap(hashes, bitmap))
    return hashes[positions], positions


def _iter_context_keys(
    words: RaggedArray, ngrams: RaggedArray, bitmap: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of ``ngram ^ word`` keys around each n-gram hit, with its position."""
    hashes, positions = _filter_by_bitmap(ngrams, bitmap)
    rows = np.searchsorted(ngrams.bounds, positions, "right") - 1
    word_positions = positions - ngrams.bounds[rows] + words.bounds[rows]
    starts = np.maximum(word_positions - radius, words.bounds[rows])
    sizes = np.minimum(word_positions + radius, words.bounds[rows + 1]) - starts
    for chunk in texts.slices(sizes, KEYS_PER_CHUNK):
        context = words.values.view(np.int64)[
            texts.concat_ranges(starts[chunk], sizes[chunk])
        ]
        yield np.repeat(hashes[chunk], sizes[chunk]) ^ context, np.repeat(
            positions[chunk], sizes[chunk]
        )


def _group_hits_by_text(
    ngrams: RaggedArray, keys: np.ndarray, positions: np.ndarray
) -> pa.Array:
    """Group hits, sorted by n-gram position, into per-text lists of ``key`` and position ``at``."""
    offsets = np.searchsorted(positions, ngrams.bounds)
    word_positions = positions - np.repeat(ngrams.bounds[:-1], np.diff(offsets))
    hits = pa.StructArray.from_arrays([keys, word_positions], ["key", "at"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hits)


def _merge_candidate_spans(
    starts: list[int], length: int, padding: int
) -> Iterator[tuple[int, int]]:
    """Yield merged spans that cover an item at each candidate start, padded to allow for edits."""
    span_start = span_stop = starts[0] - padding
    for start in starts:
        if start - padding > span_stop:
            yield max(span_start, 0), span_stop
            span_start = start - padding
        span_stop = start + length + padding
    yield max(span_start, 0), span_stop
