"""Test suffix sorting against Python's sort, and span removal against brute-force window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries, repeated_spans
from shelfrank.llm.kernels import repeats, suffixes
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    generate_random_text,
    load_sample_rows,
)


def brute_force_spans(texts, length):
    """Return the removed spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [hash(b[i : i + length]) for i in range(len(b) - length + 1)]
        for b in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for encoded, doc_windows in zip(encoded_texts, windows):
        removed = np.zeros(len(encoded), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(encoded, np.uint8)[~removed].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), kept_bytes))
    return results


def test_difference_cover_is_complete():
    differences = {
        (a - b) % suffixes.PERIOD for a in suffixes.COVER for b in suffixes.COVER
    }
    assert differences == set(range(suffixes.PERIOD))


byte_patterns = st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"aab"])
byte_runs = st.lists(st.tuples(byte_patterns, st.integers(1, 150)), max_size=12)


@settings(deadline=None, max_examples=150, database=None)
@given(byte_runs, st.sampled_from([64, 95, 96, 131, 200]))
def test_concatenated_buckets_form_suffix_array(runs, depth):
    data = b"".join(pattern * count for pattern, count in runs) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "BUCKET_SUFFIXES", 50)
        buckets = list(suffixes.SuffixSorter(data, depth).sorted_buckets(starts))
    order, is_group_start = map(np.concatenate, zip(*buckets))
    prefixes = [data[offset : offset + depth] for offset in order]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [a != b for a, b in zip([None, *prefixes], prefixes)]


def test_min_length_is_exact_and_matches_never_cross_documents(spark):
    passage = generate_random_text(0, 200).replace("é", "e")
    at_min = passage[:200]
    below_min = passage[200:399]
    left = passage[400:520]
    right = passage[520:640]
    texts = [
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
        left,
        right,
        left + right,
    ]
    texts += ["z" * 201, "y" * 200]
    result = repeated_spans.remove_repeated_spans(documents(spark, texts))
    actual = [
        kept_bytes.decode()
        for kept_bytes in collect_sorted_by_doc_id(result, "kept_bytes")
    ]
    assert actual == ["12", "34", *texts[2:7], "", "y" * 200]


@pytest.mark.parametrize(("length", "crowd"), [(200, 512), (200, 2), (70, 3)])
def test_edge_case_repeats_match_brute_force_regardless_of_anchor_skew(
    spark, monkeypatch, length, crowd
):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    monkeypatch.setattr(repeats, "SEGMENT_WINDOWS", 700)
    monkeypatch.setattr(repeats, "SORT_BYTES", 5_000)
    rng = random.Random(length)
    shared = generate_random_text(0, 150)

    def generate_fragment():
        start = rng.randrange(len(shared))
        periodic = rng.choice(["ab", "😀 x ", "\0"]) * rng.randint(10, 900)
        return rng.choice(
            [
                shared[start : start + 330],
                generate_random_text(rng.random(), 30),
                periodic,
            ]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 5)))
        for _ in range(60)
    ]
    texts += [texts[7], None, f"è{shared}é", f"¨{shared}è", "only here " * 25]
    result = repeated_spans.remove_repeated_spans(documents(spark, texts), length)
    assert collect_sorted_by_doc_id(result, "spans", "kept_bytes") == brute_force_spans(
        texts, length
    )


def test_sample_matches_brute_force(spark, folders):
    texts = [row["text"] for row in load_sample_rows(folders["sample"], "documents")]
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            (len(t.encode()) for t in texts), brute_force_spans(texts, 200)
        )
    ]
    result = queries.repeated_span_removal(spark, folders["sample"])
    assert (
        collect_sorted_by_doc_id(
            result, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
