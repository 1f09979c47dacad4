"""Task-level kernels for exact substring deduplication: anchor, split, sort and remove.

A *window* is the minimum-length substring at a given position. Its *anchor* is the minimum hash of
its substrings of a fixed shorter length, so equal windows have equal anchors, and adjacent windows
usually share one (minimizers; Roberts et al., 2004). A *piece* is the text covered by a run of
consecutive windows with the same anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.kernels import texts
from shelfrank.llm.kernels.suffixes import SuffixSorter

# Maximum number of windows hashed at once, and maximum number per piece.
SEGMENT_WINDOWS = 1 << 16
WINDOWS_PER_PIECE = 512
# Approximate number of text bytes per suffix array.
SORT_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def anchor_runs(batches: Batches, window: int, anchor_length: int) -> Batches:
    """Map ``(key, body, copies)`` rows to one ``(key, anchor, start, stop, weight)`` row per run.

    ``weight`` exceeds 1 if the run may contain duplicates even when no other run shares its anchor.
    """
    for batch in batches:
        for rows in texts.slices(
            pc.binary_length(batch["body"]).to_numpy(), SORT_BYTES
        ):
            block = batch[rows]
            segments = [
                (row, _find_anchor_runs(body, segment_start, window, anchor_length))
                for row, body in enumerate(block["body"].to_pylist())
                for segment_start in range(0, len(body) - window + 1, SEGMENT_WINDOWS)
            ]
            if not segments:
                continue
            row_indices = np.repeat(
                [row for row, _ in segments], [runs.shape[1] for _, runs in segments]
            )
            anchors, starts, stops, anchor_counts = np.hstack(
                [runs for _, runs in segments]
            )
            n_pieces = -(-(stops - starts) // WINDOWS_PER_PIECE)
            run_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
            starts = starts[run_indices] + WINDOWS_PER_PIECE * texts.concat_ranges(
                np.zeros_like(n_pieces), n_pieces
            )
            yield pa.record_batch(
                {
                    "key": block["key"].take(row_indices[run_indices]),
                    "anchor": anchors[run_indices],
                    "start": starts.astype(np.int32),
                    "stop": np.minimum(
                        starts + WINDOWS_PER_PIECE, stops[run_indices]
                    ).astype(np.int32),
                    "weight": (anchor_counts * block["copies"].to_numpy()[row_indices])[
                        run_indices
                    ],
                }
            )


def _find_anchor_runs(
    body: bytes, segment_start: int, window: int, anchor_length: int
) -> np.ndarray:
    """Return the anchor, start, stop and number of anchor positions of each run in a segment."""
    hashes = _substring_hashes(
        body[segment_start : segment_start + SEGMENT_WINDOWS + window - 1],
        anchor_length,
    )
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    position_bits = (SEGMENT_WINDOWS + window).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    change_points = np.flatnonzero(texts.is_run_start(minimizers))
    anchors = hashes[minimizers[change_points] & ((1 << position_bits) - 1)].view(
        np.int64
    )
    run_offsets = np.append(np.flatnonzero(texts.is_run_start(anchors)), len(anchors))
    bounds = segment_start + np.append(change_points, len(minimizers))[run_offsets]
    return np.array(
        [
            anchors[run_offsets[:-1]],
            bounds[:-1],
            bounds[1:],
            run_offsets[1:] - run_offsets[:-1],
        ]
    )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    hashes = texts.sliding_uint64(data)[:-7] * texts.MIX_1
    hashes ^= hashes >> 29
    for step in _doubling_steps(8, length):
        hashes = hashes[:-step] * (texts.GOLDEN + 2 * step) + hashes[step:]
    return hashes


def _doubling_steps(length: int, target_length: int) -> Iterator[int]:
    """Yield increments that grow ``length`` to ``target_length``, at most doubling it each time."""
    while length < target_length:
        yield min(length, target_length - length)
        length *= 2


def cut_pieces(batches: Batches, window: int) -> Batches:
    """Explode ``(key, body, copies, runs)`` into one ``(key, start, anchor, copies, body)`` per run."""
    for batch in batches:
        run_counts = pc.list_value_length(batch["runs"]).to_numpy()
        for rows in texts.slices(run_counts, SORT_BYTES // window):
            block = batch[rows]
            runs, bodies = block["runs"].flatten(), block["body"].to_pylist()
            row_indices = np.repeat(np.arange(len(block)), run_counts[rows])
            starts, stops = (
                runs.field(name).to_numpy().tolist() for name in ("start", "stop")
            )
            pieces = [
                bodies[row][start : stop + window - 1]
                for row, start, stop in zip(row_indices.tolist(), starts, stops)
            ]
            yield pa.record_batch(
                {
                    "key": block["key"].take(row_indices),
                    "start": runs.field("start"),
                    "anchor": runs.field("anchor"),
                    "copies": block["copies"].take(row_indices),
                    "body": pa.array(pieces, pa.binary()),
                }
            )


def tied_windows(batches: Batches, window: int) -> Batches:
    """Yield ``(key, start, stop)`` ranges of duplicate windows from ``pieces`` grouped by anchor.

    A window is a duplicate if it equals an adjacent suffix array entry or its piece has copies.
    """
    for batch in batches:
        for rows in texts.slices(batch["n_bytes"].to_numpy(), SORT_BYTES):
            pieces = batch["pieces"][rows].flatten()
            sizes = pc.binary_length(pieces.field("body")).to_numpy()
            offsets = texts.sizes_to_offsets(sizes)
            n_windows = sizes - window + 1
            starts = texts.concat_ranges(offsets[:-1], n_windows)
            is_duplicate = np.zeros(offsets[-1], bool)
            is_duplicate[starts] = np.repeat(
                pieces.field("copies").to_numpy() > 1, n_windows
            )
            sorter = SuffixSorter(b"".join(pieces.field("body").to_pylist()), window)
            for order, is_run_start in sorter.sorted_buckets(starts):
                is_duplicate[order[texts.is_tied(is_run_start)]] = True

            bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
            piece_indices = np.searchsorted(offsets, bounds[::2], "right") - 1
            yield pa.record_batch(
                {
                    "key": pieces.field("key").take(piece_indices),
                    "start": (bounds[::2] - offsets[piece_indices]).astype(np.int32),
                    "stop": (bounds[1::2] - offsets[piece_indices]).astype(np.int32),
                }
            )


def remove_windows(bodies: pa.Array, duplicate_runs: pa.Array, window: int) -> pa.Array:
    """Remove duplicate windows; return their merged byte ``spans`` and the rest as ``kept``."""
    all_spans, deduplicated = [], []
    for body, runs in zip(bodies.to_pylist(), duplicate_runs.to_pylist()):
        bounds = [0]
        for start, stop in sorted(
            (run["start"], run["stop"] + window - 1) for run in runs or ()
        ):
            if len(bounds) > 1 and start <= bounds[-1]:
                bounds[-1] = max(bounds[-1], stop)
            else:
                bounds += [start, stop]
        all_spans.append(list(zip(bounds[1::2], bounds[2::2])))
        deduplicated.append(
            b"".join(body[a:b] for a, b in zip(bounds[::2], [*bounds[1::2], len(body)]))
        )
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    columns = [
        pa.array(all_spans, pa.list_(span_type)),
        pa.array(deduplicated, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
