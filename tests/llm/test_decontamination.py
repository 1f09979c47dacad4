"""Test Smith-Waterman against a reference implementation, and detection of synthetic leaks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.kernels.alignment import smith_waterman
from tests.llm.corpus import (
    documents,
    replace_words,
    collect_sorted_by_doc_id,
    generate_random_text,
    load_sample_rows,
    table,
)

word_id_lists = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def benchmark(spark, texts):
    return table(spark, list(enumerate(texts)), "item_id bigint, text string")


def inside(passage, seed=0):
    return f"{generate_random_text(f'before {seed}', 100)}\n{passage} {generate_random_text(f'after {seed}', 100)}"


@settings(deadline=None, max_examples=300, database=None)
@given(word_id_lists, word_id_lists)
def test_alignment_matches_reference(item, passage):
    score, start, stop = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


def test_flags_edited_copies_but_not_shared_phrases(spark):
    item = generate_random_text(1, 40)
    long_item = generate_random_text(2, 600)
    words = item.split()
    leaks = [
        item,
        item.upper().replace(" ", ", "),
        replace_words(item, range(3, 40, 4)),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(
            f"{word} also" if i % 3 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(long_item.split()[300:330]),
    ]
    non_leaks = [" ".join(words[5:17]), " ".join(words[::-1]), "too short", ""]
    docs = documents(spark, map(inside, leaks + non_leaks))
    result = find_contamination(
        docs, benchmark(spark, [None, item, item, long_item, "too short", ""])
    )
    actual = collect_sorted_by_doc_id(result, "leaks")
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in actual] == [
        [1]
    ] * 5 + [[3]] + [[]] * 4
    assert actual[0] == actual[1] == [(1, 1.0, 100, 140)]
    assert actual[2][0].score == (2 * 30 - 9) / 80


def test_detects_edited_copies_regardless_of_leak_frequency(spark):
    # Synthetic leaks: a passage shared by 100 documents, 100 duplicate documents, and a single
    # edited copy alongside 100 verbatim copies.
    items = [generate_random_text(i, 40) for i in range(3)]
    shared, duplicated, single = (
        replace_words(item, range(3, 40, 4)) for item in items
    )
    texts = (
        [inside(shared, i) for i in range(100)]
        + [inside(duplicated)] * 100
        + [inside(single)]
    )
    texts += [inside(items[2], i) for i in range(100)]
    actual = collect_sorted_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark, items)), "leaks"
    )
    expected = [
        [(item_id, (2 * 30 - 9) / 80, 100, 139)]
        for item_id in [0] * 100 + [1] * 100 + [2]
    ]
    assert actual == expected + [[(2, 1.0, 100, 140)]] * 100


def test_one_frequent_seed_detects_minimal_and_heavily_padded_leaks(spark):
    item = generate_random_text(1, 40)
    words = item.split()
    # Synthetic leaks: the shortest prefix that qualifies, and the full item padded so that only
    # three of its words remain consecutive.
    padded = " ".join(words[:3] + [f"also {word}" for word in words[3:]])
    passages = [" ".join(words[:20]), padded] + [" ".join(words[:19])] * 30
    docs = documents(spark, [inside(text, i) for i, text in enumerate(passages)])
    actual = collect_sorted_by_doc_id(
        find_contamination(docs, benchmark(spark, [item])), "leaks"
    )
    assert (
        actual
        == [[(0, 0.5, 100, 120)], [(0, (2 * 40 - 37) / 80, 100, 177)]] + [[]] * 30
    )


@pytest.fixture
def seeded(monkeypatch):
    """Record the number of (text, item) candidate pairs aligned by each search."""
    original_aligned = decontamination._aligned
    pair_counts = []

    def aligned_spy(texts, aligner):
        pair_counts.append(texts.selectExpr("sum(size(seeded))").first()[0])
        return original_aligned(texts, aligner)

    monkeypatch.setattr(decontamination, "_aligned", aligned_spy)
    return pair_counts


def test_stock_phrase_yields_no_candidates_but_shared_passage_matches_all_its_items(
    spark, seeded
):
    phrase = "which of the following is the best answer"
    passage = generate_random_text("passage", 40)
    questions = [f"{phrase} {generate_random_text(i, 30)}" for i in range(100)]
    reading_items = [
        f"{passage} {generate_random_text(f'question {i}', 8)}" for i in range(25)
    ]
    passages = [questions[7]] + [passage] * 30 + [phrase] * 100
    docs = documents(spark, [inside(text, i) for i, text in enumerate(passages)])
    actual = collect_sorted_by_doc_id(
        find_contamination(docs, benchmark(spark, questions + reading_items)), "leaks"
    )
    leaked_ids = [[leak.item_id for leak in doc_leaks] for doc_leaks in actual]
    assert leaked_ids == [[7]] + [list(range(100, 125))] * 30 + [[]] * 100
    assert seeded == [1 + 30 * 25]


def test_detects_leak_combining_stock_phrase_and_scattered_words(spark, seeded):
    # A synthetic instruction, and an edited copy of one item with no other trigram left intact.
    instruction = generate_random_text("instruction", 15)
    items = [f"{instruction} {generate_random_text(i, 25, (5, 8))}" for i in range(25)]
    passages = (
        [replace_words(items[7], range(15, 40, 3))]
        + [items[8]] * 30
        + [instruction] * 30
    )
    docs = documents(spark, [inside(text, i) for i, text in enumerate(passages)])
    actual = collect_sorted_by_doc_id(
        find_contamination(docs, benchmark(spark, items)), "leaks"
    )
    assert actual[0] == [(7, (2 * 31 - 8) / 80, 100, 139)]
    assert actual[1:] == [[(8, 1.0, 100, 140)]] * 30 + [[]] * 30
    assert seeded == [1 + 30]


def test_common_phrases_yield_no_candidates_but_frequent_item_is_detected(
    spark, seeded
):
    phrase = "which of the following"
    frequent_item = generate_random_text(1, 30)
    texts = [
        inside(f"{phrase} {frequent_item if i < 60 else ''}", i) for i in range(100)
    ]
    items = benchmark(spark, [frequent_item, f"{phrase} {generate_random_text(2, 20)}"])
    actual = collect_sorted_by_doc_id(
        find_contamination(documents(spark, texts), items), "contaminated"
    )
    assert actual == [True] * 60 + [False] * 40 and seeded == [60]


def test_flags_verbatim_leaks_and_few_other_documents_in_sample(spark, folders):
    items = [row["text"] for row in load_sample_rows(folders["sample"], "benchmark")]
    texts = [row["text"] for row in load_sample_rows(folders["sample"], "documents")]
    verbatim = np.array([any(item in text for item in items) for text in texts])
    flagged = np.array(
        collect_sorted_by_doc_id(
            queries.benchmark_leaks(spark, folders["sample"]), "contaminated"
        )
    )
    assert (
        verbatim.any() and flagged[verbatim].all() and flagged[~verbatim].mean() < 0.003
    )
