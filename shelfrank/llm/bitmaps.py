"""Bounded-size bitmaps that filter out most non-matching rows before a join.

Like a Bloom filter, a bitmap has no false negatives. Its false positive rate rises as it fills up,
which slows the join but does not change the result.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from shelfrank.llm.kernels import texts

# Maximum bitmap size in 64-bit words (32 MB).
MAX_WORDS = 1 << 22


def broadcast_bitmap(df: DataFrame, hashes: Column, bits_per_row: int) -> Broadcast:
    """Build and broadcast a bitmap of the rows' 64-bit ``hashes``, for ``kernels.texts.in_bitmap``."""
    n_words = min(1 << (df.count() * bits_per_row // 64).bit_length(), MAX_WORDS)
    nonzero_words = (
        df.select(hashes.alias("value"))
        .groupBy(expr(f"shiftright(value, 6) & {n_words - 1} AS word_no"))
        .agg(expr("bit_or(shiftleft(1L, int(value & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_words, np.int64)
    bitmap[nonzero_words["word_no"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def might_contain(key: Column, df: DataFrame, column: str) -> Column:
    """Test whether ``key`` is in ``df[column]``, allowing false positives."""
    bitmap = broadcast_bitmap(df, xxhash64(column), bits_per_row=64)

    @arrow_udf("boolean")
    def is_set(hashes: pa.Array) -> pa.Array:
        return pa.array(texts.in_bitmap(hashes.to_numpy(), bitmap.value))

    return is_set(xxhash64(key))
