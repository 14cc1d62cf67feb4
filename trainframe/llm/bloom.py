"""A Bloom filter for 64-bit hashes, capped at 16 MiB, that sets two bits in one word per hash.

It is only used to prefilter rows that would have no match in a join. As the filter saturates, the
false positive rate rises, but the join result is unchanged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_WORDS = 2**21
_PAGE_BITS = 14


def broadcast_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast:
    """Build and broadcast a Bloom filter from the hash column of a materialized DataFrame."""
    n_words = min(_MAX_WORDS, 4 << df.count().bit_length())
    low_mask, high_mask = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (F.col(hash_col), F.shiftright(hash_col, 6))
    )
    word_index = F.shiftright(hash_col, 12).bitwiseAND(n_words - 1).alias("word")
    words_df = df.groupBy(word_index).agg(
        F.bit_or(low_mask.bitwiseOR(high_mask)).alias("bits")
    )
    pages = words_df.groupBy(F.shiftright("word", _PAGE_BITS))
    words = np.zeros(n_words, np.int64)
    for start, page in pages.applyInArrow(
        _build_dense_page, "first bigint, page binary"
    ).collect():
        words[start : start + len(page) // 8] = np.frombuffer(page, np.int64)
    return df.sparkSession.sparkContext.broadcast(words)


def probe_bloom_filter(hashes: np.ndarray, known: Broadcast) -> np.ndarray:
    """Return the indices of the signed hashes that may be in the broadcast filter `known`."""
    words = known.value[(hashes >> 12) & (len(known.value) - 1)]
    return np.flatnonzero((words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1)


def _build_dense_page(filled: pa.Table) -> pa.Table:
    word_indices = filled["word"].to_numpy()
    page = np.zeros(np.ptp(word_indices) + 1, np.int64)
    page[word_indices - word_indices.min()] = filled["bits"].to_numpy()
    return pa.table({"first": [word_indices.min()], "page": [page.tobytes()]})
