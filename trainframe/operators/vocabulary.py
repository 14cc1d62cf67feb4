"""Token counts, vocabularies ordered by first occurrence, and token encoding and decoding.

All steps read the `tokens` column that a tokenizer adds. A vocabulary is a table of `token` and
`token_index`; it grows with the corpus, so it is only broadcast after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.text import (
    PAD_INDEX,
    PAD_TOKEN,
    SEQUENCE_LENGTH,
    UNKNOWN_INDEX,
    UNKNOWN_TOKEN,
    pad_truncate,
)
from trainframe.operators.distribution import (
    SizedTable,
    lookup_join,
    map_array_elements,
    create_small_table,
)
from trainframe.operators.ranking import add_row_numbers
from trainframe.workspace import materialize_with_metrics

VOCABULARY_SCHEMA = "token string, token_index bigint, freq bigint"

# Minimum number of occurrences for a token to be included in the vocabulary.
MIN_FREQ = 2

_POSITION_BITS = 31
_INT32_RANGE = 2**32


def _explode_tokens(texts: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    # A plain explode would add a filter on the array size, which tokenizes every text twice.
    exploded = texts.select(
        *key, F.posexplode_outer("tokens").alias("position", "token")
    )
    return exploded.where(F.col("token").isNotNull())


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return every distinct `token` with its number of occurrences, `freq`."""
    return _explode_tokens(texts).groupBy("token").agg(F.count("*").alias("freq"))


def compute_token_statistics(texts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `count_tokens`, plus `first`: the key and `position` of the token's first occurrence.

    Spark would sort all occurrences to find the minimum of a struct. A key of one bigint and an
    optional int is therefore packed with the position into a decimal, allowing hash aggregation.
    """
    key_types = [texts.schema[name].dataType.simpleString() for name in key]
    freq = F.count("*").alias("freq")
    if key_types not in (["bigint"], ["bigint", "int"]):
        first_occurrence = F.min(F.struct(*key, "position")).alias("first")
        return _explode_tokens(texts, key).groupBy("token").agg(freq, first_occurrence)
    packed_df = texts.withColumn("_start", pack_token_position(*map(F.col, key)))
    first_occurrence = F.min(F.col("_start") + F.col("position")).alias("first")
    return (
        _explode_tokens(packed_df, ["_start", key[0]])
        .groupBy("token")
        .agg(freq, first_occurrence, F.min(key[0]).alias("_major"))
        .select(
            "token",
            "freq",
            unpack_token_position(F.col("first"), F.col("_major"), key).alias("first"),
        )
    )


def build_vocabulary(
    texts: DataFrame, key: Sequence[str], min_freq: int = MIN_FREQ
) -> SizedTable:
    """Index the two special tokens, then all tokens that reach `min_freq`, by first occurrence."""
    special_entries = [(PAD_TOKEN, PAD_INDEX, 0), (UNKNOWN_TOKEN, UNKNOWN_INDEX, 0)]
    special_tokens = create_small_table(
        texts.sparkSession, special_entries, VOCABULARY_SCHEMA
    )
    frequent_tokens = compute_token_statistics(texts, key).where(
        F.col("freq") >= min_freq
    )
    indexed_tokens = add_row_numbers(
        frequent_tokens,
        _first_occurrence_columns(key),
        "token_index",
        start=len(special_entries),
    )
    vocabulary = special_tokens.unionByName(indexed_tokens.frame.drop("first"))
    return SizedTable(
        vocabulary, indexed_tokens.n_rows + len(special_entries), indexed_tokens.n_bytes
    )


def extend_vocabulary(
    vocabulary: DataFrame,
    texts: DataFrame,
    key: Sequence[str],
    min_freq: int = MIN_FREQ,
) -> DataFrame:
    """Append a corpus's frequent new tokens after the maximum index, preserving existing indexes.

    `freq` counts the occurrences in this corpus. Any extra vocabulary columns are kept, and are
    null for the appended tokens.
    """
    is_known = F.col("token_index").isNotNull()
    merged = (
        vocabulary.drop("freq")
        .join(compute_token_statistics(texts, key), "token", "full")
        .where(is_known | (F.col("freq") >= min_freq))
        .fillna(0, "freq")
    )
    merged, metrics = materialize_with_metrics(merged, last_index=F.max("token_index"))
    next_index = max(metrics["last_index"] or 0, UNKNOWN_INDEX) + 1
    new_tokens = add_row_numbers(
        merged.where(~is_known),
        _first_occurrence_columns(key),
        "token_index",
        next_index,
    )
    return merged.where(is_known).unionByName(new_tokens.frame).drop("first")


def _first_occurrence_columns(key: Sequence[str]) -> list[str]:
    return [f"first.{name}" for name in (*key, "position")]


def tokens_to_ids(
    texts: DataFrame, key: Sequence[str], vocabulary: SizedTable
) -> DataFrame:
    """Add `indexes`: one per token, in order, with `UNKNOWN_INDEX` for out-of-vocabulary tokens."""
    mapping = vocabulary.select(element="token", _value="token_index")
    return _remap_elements(texts, key, "tokens", mapping, UNKNOWN_INDEX, "indexes")


def ids_to_tokens(
    encoded: DataFrame, key: Sequence[str], vocabulary: SizedTable
) -> DataFrame:
    """Decode `indexes` into `tokens`, including padding and unknown tokens."""
    mapping = vocabulary.select(element="token_index", _value="token")
    ids_df = encoded.withColumn("tokens", F.col("indexes").cast("array<bigint>"))
    return _remap_elements(ids_df, key, "tokens", mapping, UNKNOWN_TOKEN, "tokens")


def encode_sequences(
    texts: DataFrame,
    key: Sequence[str],
    vocabulary: SizedTable,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Replace `tokens` with `n_tokens` and float `indexes`, padded or truncated to `length`."""
    if vocabulary.is_small:
        # With no step in between, Spark runs the lookup in the same Python worker as the segmenter.
        mapping = vocabulary.select(element="token", _value="token_index")
        lookup_result = _remap_with_broadcast(
            F.col("tokens"), mapping, UNKNOWN_INDEX, length
        )
        columns = {"indexes": F.col("_found.values"), "n_tokens": F.col("_found.size")}
        indexed = (
            texts.withColumn("_found", lookup_result)
            .withColumns(columns)
            .drop("_found")
        )
    else:
        truncated_columns = {
            "n_tokens": F.size("tokens"),
            "tokens": F.slice("tokens", 1, length),
        }
        indexed = tokens_to_ids(texts.withColumns(truncated_columns), key, vocabulary)
    return indexed.drop("tokens").withColumn("indexes", pad_truncate("indexes", length))


def _remap_elements(
    df: DataFrame,
    key: Sequence[str],
    column: str,
    mapping: SizedTable,
    default: int | str,
    output: str,
) -> DataFrame:
    """Map each array `element` to its `_value`, without a shuffle if the mapping is small."""
    if not mapping.is_small:

        def join_values(elements: DataFrame) -> DataFrame:
            value = F.coalesce("_value", F.lit(default))
            return lookup_join(elements, mapping, "element", key).withColumn(
                "element", value
            )

        return map_array_elements(df, key, column, join_values, output)
    return df.withColumn(
        output, _remap_with_broadcast(F.col(column), mapping, default)["values"]
    )


def _remap_with_broadcast(
    array_column: Column,
    mapping: SizedTable,
    default: int | str,
    limit: int | None = None,
) -> Column:
    """Return a struct of an array's `size` and the mapped `values` of its first `limit` elements."""
    elements, values = mapping.frame.toArrow().columns
    values_with_default = pa.concat_arrays(
        [values.combine_chunks(), pa.array([default], values.type)]
    )
    # Workers cache broadcast values, and a pandas Index reuses the hash table of its first lookup.
    index = pd.Index(elements.to_numpy())
    broadcast_mapping = mapping.frame.sparkSession.sparkContext.broadcast(
        (index, values_with_default)
    )

    @F.arrow_udf(
        f"size int, values array<{mapping.frame.schema['_value'].dataType.simpleString()}>"
    )
    def remap(arrays: pa.Array) -> pa.Array:
        lookup_index, lookup_values = broadcast_mapping.value
        truncated = arrays if limit is None else pc.list_slice(arrays, 0, limit)
        encoded = truncated.flatten().dictionary_encode(null_encoding="encode")
        positions = lookup_index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        mapped_values = lookup_values.take(
            np.where(positions < 0, len(lookup_index), positions)
        ).take(encoded.indices)
        offsets = pc.subtract(truncated.offsets, truncated.offsets[0])
        result = pa.ListArray.from_arrays(offsets, mapped_values, mask=arrays.is_null())
        return pa.StructArray.from_arrays(
            [pc.list_value_length(arrays), result], ["size", "values"]
        )

    return remap(array_column)


def estimate_vocabulary_size(texts: DataFrame, min_freq: int = MIN_FREQ) -> DataFrame:
    """Return one row: exact `n_texts` and `n_tokens`, estimated `n_distinct` and `vocab_size`.

    Tokens are counted by 64-bit hash in one pass, so no token is shuffled, ranked or sorted, and
    hash collisions are the only source of error. A fixed-size sketch would not work: when few
    tokens repeat, it would sample too few of them.
    """
    grouped_by_hash = texts.select(F.posexplode_outer("tokens")).groupBy(
        F.xxhash64("col")
    )
    counts = grouped_by_hash.agg(
        F.count("col").alias("freq"),
        F.count_if(F.zeroifnull("pos") == 0).alias("starts"),
    )
    return counts.agg(
        F.zeroifnull(F.sum("starts")).alias("n_texts"),
        F.zeroifnull(F.sum("freq")).alias("n_tokens"),
        F.count_if(F.col("freq") > 0).alias("n_distinct"),
        (F.count_if(F.col("freq") >= min_freq) + 2).alias("vocab_size"),
    )


def pack_token_position(major_key: Column, minor_key: Column | int = 0) -> Column:
    """Return the packed position of a text's first token. Add an offset to get any other token's.

    A packed position is one decimal that sorts like (text key, position in the text). A bigint, an
    optional int and an array position take 127 bits, which just fit in 38 digits.
    """
    return (
        major_key.cast("decimal(19)") * _INT32_RANGE + minor_key + _INT32_RANGE // 2
    ) * 2**_POSITION_BITS


def unpack_token_position(
    packed: Column, major_key: Column, key: Sequence[str]
) -> Column:
    """Unpack a packed position into a struct of the one or two key columns and `position`.

    Passing in `major_key` avoids decimal division, which is very slow.
    """
    remainder = (packed - pack_token_position(major_key, -_INT32_RANGE // 2)).cast(
        "long"
    )
    minor_key = (F.shiftright(remainder, _POSITION_BITS) - _INT32_RANGE // 2).cast(
        "int"
    )
    position = remainder.bitwiseAND(2**_POSITION_BITS - 1).cast("int").alias("position")
    return F.struct(
        *[part.alias(name) for name, part in zip(key, (major_key, minor_key))], position
    )
