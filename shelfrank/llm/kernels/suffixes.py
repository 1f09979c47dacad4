"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A difference cover is a set of residues such that any two positions can be shifted into the set by
a common offset smaller than the period. The sample suffixes at those positions are ranked once.
Any two suffixes that share a prefix of one period can then be ordered by comparing two ranks,
regardless of the length of their common prefix. Each bucket of suffixes is therefore sorted
independently, and only the text, the ranks and one bucket's working arrays are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from shelfrank.llm.kernels.texts import sliding_uint64, is_tied

# A minimum-size difference cover modulo 32.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)
MIN_DEPTH = 2 * PERIOD
BUCKET_SUFFIXES = 1 << 15

IN_COVER = np.isin(np.arange(PERIOD), COVER)
COVER_INDEX = np.cumsum(IN_COVER) - 1
# For each pair of residues, the smallest offset that shifts both into the cover.
COVER_OFFSETS = np.array(
    [
        [
            np.argmax(np.roll(IN_COVER, -a) & np.roll(IN_COVER, -b))
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Requires ``depth >= MIN_DEPTH``."""

    def __init__(self, data: bytes, depth: int):
        self._depth = depth
        # Ranks cover whole periods and must not extend past the depth, even at the largest shift.
        self._ranked_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
        self._eights = sliding_uint64(data + bytes(2 * PERIOD), ">")
        self._ranks = self._rank_sample(len(data))

    def sorted_buckets(
        self, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``starts`` by bucket. Each suffix needs at least ``depth`` bytes.

        Each bucket is paired with a mask of the suffixes that differ from their predecessor.
        """
        prefixes = self._bytes(starts, 0, 8)
        n_buckets = -(-len(starts) // BUCKET_SUFFIXES)
        sample = np.sort(prefixes[:: max(BUCKET_SUFFIXES // 256, 1)])
        splitters = sample[np.arange(1, n_buckets) * len(sample) // max(n_buckets, 1)]
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            order, is_run_start = self._sort_first_period(
                starts[bucket_ids == bucket_id]
            )
            self._resolve_ties(order, is_run_start)
            yield order, is_run_start

    def _bytes(self, starts: np.ndarray, offset: int, end: int) -> np.ndarray:
        """Read up to eight bytes in ``[offset, end)`` of each suffix as order-preserving integers."""
        return self._eights[starts + offset].astype(np.uint64) >> 8 * max(
            offset + 8 - end, 0
        )

    def _sort_first_period(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_run_start = np.arange(len(order)) == 0
        for offset in range(0, PERIOD, 8):
            _refine_runs(order, is_run_start, self._bytes(order, offset, PERIOD))
        return order, is_run_start

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling, using steps that stay within the cover."""
        sample = (np.arange(0, size, PERIOD)[:, None] + COVER).ravel()
        ranks = np.zeros(len(sample) + self._depth, np.int32)
        order, is_run_start = self._sort_first_period(sample)
        sample_indices = _sample_index(order)
        sorted_depth = PERIOD
        while True:
            ranks[sample_indices] = np.cumsum(is_run_start)
            step = min(sorted_depth, self._ranked_depth - sorted_depth)
            if not step:
                return ranks
            _refine_runs(
                sample_indices,
                is_run_start,
                ranks[sample_indices + step // PERIOD * len(COVER)],
            )
            sorted_depth += step

    def _resolve_ties(self, order: np.ndarray, is_run_start: np.ndarray) -> None:
        """Sort all runs tied on their first period with a vectorized three-way quicksort."""
        unresolved = np.flatnonzero(is_tied(is_run_start))
        while len(unresolved):
            suffixes = order[unresolved]
            is_subrun_start = is_run_start[unresolved]
            run_starts = np.flatnonzero(is_subrun_start)
            sizes = np.diff(run_starts, append=len(suffixes))
            signs = self._compare(
                suffixes, np.repeat(suffixes[run_starts + sizes // 2], sizes)
            )
            _refine_runs(suffixes, is_subrun_start, signs)
            order[unresolved], is_run_start[unresolved] = suffixes, is_subrun_start
            unresolved = unresolved[(signs != 0) & is_tied(is_subrun_start)]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes tied for one period by rank, then trailing bytes. Return -1, 0 or 1."""
        shift = COVER_OFFSETS[left % PERIOD, right % PERIOD]
        signs = np.sign(
            self._ranks[_sample_index(left + shift)]
            - self._ranks[_sample_index(right + shift)]
        )
        tied = np.flatnonzero((signs == 0) & (left != right))
        for offset in range(self._ranked_depth, self._depth, 8):
            left_bytes = self._bytes(left[tied], offset, self._depth)
            right_bytes = self._bytes(right[tied], offset, self._depth)
            signs[tied] = (left_bytes > right_bytes).astype(np.int8) - (
                left_bytes < right_bytes
            )
            tied = tied[left_bytes == right_bytes]
        return signs


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + COVER_INDEX[positions % PERIOD]


def _refine_runs(order: np.ndarray, is_run_start: np.ndarray, keys: np.ndarray) -> None:
    """Sort each run by ``keys`` and split it where they differ. Modifies all three arrays in place."""
    run_ids = np.cumsum(is_run_start)
    has_mixed_keys = np.zeros(len(order) + 1, bool)
    has_mixed_keys[run_ids[1:][(keys[1:] != keys[:-1]) & ~is_run_start[1:]]] = True
    positions = np.flatnonzero(has_mixed_keys[run_ids])
    by_key = positions[np.argsort(keys[positions])]
    # Sorting packed integers is several times faster than a stable or a two-key sort.
    by_run_and_key = by_key[
        np.sort(run_ids[by_key] << 32 | np.arange(len(positions))) & 0xFFFFFFFF
    ]
    order[positions], keys[positions] = order[by_run_and_key], keys[by_run_and_key]
    is_run_start[1:] |= keys[1:] != keys[:-1]
