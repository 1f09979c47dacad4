"""Test chunked token counts against encoding each full text with the tokenizer's own library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.token_counts import count_tokens
from tests.llm.corpus import (
    documents,
    collect_sorted_by_doc_id,
    generate_random_text,
    load_sample_rows,
    get_tokenizer_path,
)

# Strings that tokenize differently when a chunk boundary falls inside or next to them.
BOUNDARY_SENSITIVE_STRINGS = ["<|endoftext|>", "'ll", "'", " ", "   ", "\n\n", "\t"]
BOUNDARY_SENSITIVE_STRINGS += ["😀", "𝔘", "漢字", "é", "123", "."]


def count_tokens_unchunked(tokenizer_name, texts):
    if tokenizer_name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(
                    model_file=get_tokenizer_path(tokenizer_name)
                ).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_are_exact_and_overlap_grows_when_needed(
    spark, concurrently, name
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*BOUNDARY_SENSITIVE_STRINGS, "word", " the"], k=500))
        for _ in range(60)
    ]
    texts += [
        generate_random_text(0, 2_000),
        f"{generate_random_text(1, 999)} {'ab' * 150} {generate_random_text(2, 999)}",
    ]
    texts += [f"a{' ' * 700}b c", "x" * 9_000, "y" * 164, "y " * 83]

    def check(name):
        result = count_tokens(
            documents(spark, texts), get_tokenizer_path(name), 100, overlap=64
        )
        token_counts, chunk_counts = zip(
            *collect_sorted_by_doc_id(result, "n_tokens", "n_chunks")
        )
        assert list(token_counts) == count_tokens_unchunked(name, texts)
        assert chunk_counts[60] > 40 > chunk_counts[61] > 1 == chunk_counts[63]

    concurrently(check)


def test_sample_counts_match_tokenizer_library(spark, folders):
    texts = [row["text"] for row in load_sample_rows(folders["tiny"], "documents")]
    token_counts = count_tokens_unchunked(queries.TOKENIZER, texts)
    expected = [
        (len(text.encode()), n, n > 1_024) for text, n in zip(texts, token_counts)
    ]
    result = queries.document_token_counts(spark, folders["tiny"])
    assert (
        collect_sorted_by_doc_id(result, "n_bytes", "n_tokens", "over_limit")
        == expected
    )
