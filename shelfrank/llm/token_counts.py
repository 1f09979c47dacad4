"""Exact token counts, using overlapping chunks for very long documents.

Encoding a text takes around a hundred times its size in memory and runs on a single core, so long
texts are split into overlapping chunks that can be encoded in parallel. A split changes the tokens
near it, but adjacent chunks soon resynchronise within the overlap and are merged at a shared token
boundary (see ``kernels.encoders``). If there is no such boundary, for example inside a very long
word, the text is split again with a larger overlap.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lead, length, lit, when

from shelfrank.llm.kernels import encoders
from shelfrank.llm.rows import (
    pack_input_row,
    checkpoint,
    content_key,
    deduplicate_texts,
    null_to_empty,
    unpack_input_row,
)
from shelfrank.operators.joins import skew_join, spread
from shelfrank.session import create_empty_df

OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 1 << 15, overlap: int = 256
) -> DataFrame:
    """Add ``n_tokens``, the exact token count of the whole ``text``, and ``n_chunks``.

    The tokenizer is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file. It is
    read once and broadcast. No special tokens are added, and nothing is truncated or padded.
    ``chunk_chars`` and ``overlap`` affect the plan but never the token count.

    Null text is treated as empty and has no tokens. Duplicate rows get equal counts, and long
    texts are deduplicated before encoding. A text with no usable token boundary is eventually
    encoded as a single chunk.
    """
    path = Path(tokenizer_path)
    if path.suffix not in encoders.ENCODERS or min(chunk_chars, overlap) < 1:
        raise ValueError(
            "give a .json or .model tokenizer, and a positive chunk size and overlap"
        )
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(encoders.TokenizerFile(path.suffix, path.read_bytes()))

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoders.count_text_tokens(batches, tokenizer_bc.value)

    texts = pack_input_row(docs, text=null_to_empty())
    is_long = length("text") > chunk_chars + overlap
    short_counts = unpack_input_row(
        texts.filter(~is_long), n_tokens=count_tokens_udf("text"), n_chunks=lit(1)
    )
    long_texts = texts.filter(is_long).withColumn("text_key", content_key(col("text")))
    long_counts = _count_in_chunks(
        deduplicate_texts(long_texts), tokenizer_bc, chunk_chars, overlap
    )
    return short_counts.union(
        unpack_input_row(
            skew_join(long_texts, long_counts, "text_key"), "n_tokens", "n_chunks"
        )
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens in chunks, retrying with a larger overlap for texts that fail to merge."""
    completed = create_empty_df(
        texts.sparkSession, "text_key binary, n_tokens bigint, n_chunks bigint"
    )
    texts = checkpoint(texts.select("text_key", "text"))
    while True:
        chunk_params = {"stride": max(chunk_chars, 4 * overlap), "overlap": overlap}
        counts = checkpoint(
            _merge_chunk_counts(_encode_text_chunks(texts, tokenizer_bc, chunk_params))
        )
        completed = completed.unionByName(counts.filter("n_tokens IS NOT NULL"))
        failed = counts.filter("n_tokens IS NULL")
        if failed.isEmpty():
            return completed
        texts = checkpoint(texts.join(failed, "text_key", "left_semi"))
        overlap *= OVERLAP_GROWTH_FACTOR


def _encode_text_chunks(
    texts: DataFrame, tokenizer_bc: Broadcast, chunk_params: dict[str, int]
) -> DataFrame:
    chunks = texts.mapInArrow(
        partial(encoders.cut_chunks, **chunk_params),
        "text_key binary, start bigint, chunk string",
    )
    return spread(chunks, "text_key", "start").mapInArrow(
        lambda batches: encoders.encode_chunks(
            batches, tokenizer_bc.value, **chunk_params
        ),
        "text_key binary, start bigint, n_tokens bigint, "
        "head map<bigint,bigint>, tail map<bigint,bigint>",
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Return each text's ``n_tokens``, or null if two adjacent chunks share no token boundary."""
    next_head = lead("head").over(Window.partitionBy("text_key").orderBy("start"))
    chunk_counts = chunks.withColumn("next_head", next_head).selectExpr(
        "text_key",
        "array_min(array_intersect(map_keys(tail), map_keys(next_head))) AS seam",
        # Count tokens before the shared boundary, minus the next chunk's, to avoid double counting.
        "if(next_head IS NULL, n_tokens, tail[seam] - next_head[seam]) AS added",
    )
    return chunk_counts.groupBy("text_key").agg(
        when(count("added") == count("*"), F.sum("added")).alias("n_tokens"),
        count("*").alias("n_chunks"),
    )
