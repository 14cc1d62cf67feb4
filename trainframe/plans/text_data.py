"""Encode labelled texts as fixed-length sequences of token indexes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.functions.text import (
    PAD_INDEX,
    SEQUENCE_LENGTH,
    UNKNOWN_INDEX,
    count_occurrences,
)
from trainframe.operators.distribution import SizedTable, repartition_if_needed
from trainframe.operators.splits import label_exclusion_reason, write_excluded_rows
from trainframe.operators.tokenizers import Tokenizer
from trainframe.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    encode_sequences,
    build_vocabulary,
    extend_vocabulary,
)
from trainframe.sources.upserts import KeyedTable
from trainframe.workspace import stage_parquet, write_table


@dataclass(frozen=True)
class TextDataset:
    """Stored `examples` (key, `split`, `label`, `n_tokens`, `indexes`) and their vocabulary."""

    examples: DataFrame
    key: Sequence[str]
    vocabulary: SizedTable


def tokenize_text_column(
    df: DataFrame, key: Sequence[str], text: str, tokenizer: Tokenizer
) -> DataFrame:
    """Replace the `text` column with `tokens`, repartitioning if needed to use all cores."""
    return tokenizer(repartition_if_needed(df, key), key, text).drop(text)


def build_text_examples(
    df: DataFrame,
    key: Sequence[str],
    text: str,
    tokenizer: Tokenizer,
    vocabulary: SizedTable | None = None,
    length: int = SEQUENCE_LENGTH,
) -> tuple[DataFrame, SizedTable]:
    """Replace `text` with `n_tokens` and `indexes`, building a vocabulary if none is given."""
    tokenized_df = tokenize_text_column(df, key, text, tokenizer)
    if vocabulary is None:
        tokenized_df = stage_parquet(tokenized_df, "tokens")
        vocabulary = build_vocabulary(tokenized_df, key)
    return encode_sequences(tokenized_df, key, vocabulary, length), vocabulary


def write_text_dataset(
    split_df: DataFrame,
    key: Sequence[str],
    text: str,
    tokenizer: Tokenizer,
    output: str,
    length: int = SEQUENCE_LENGTH,
) -> TextDataset:
    """Report rows without a split in `set_aside`, and write the rest with `write_examples`."""
    write_excluded_rows(split_df, key, label_exclusion_reason("label"), output)
    return write_examples(split_df, key, text, tokenizer, output, length)


def write_examples(
    split_df: DataFrame,
    key: Sequence[str],
    text: str,
    tokenizer: Tokenizer,
    output: str,
    length: int = SEQUENCE_LENGTH,
) -> TextDataset:
    """Encode rows that have a `label` and a `split` with a vocabulary built on the training split.

    Writes `examples` (partitioned by split) and `vocabulary` under `output`. The input is read once
    and its tokens are staged by split, which is cheaper than tokenizing again.
    """
    included_df = split_df.filter(F.col("split").isNotNull()).select(
        *key, "split", "label", text
    )
    tokenized_df = stage_parquet(
        tokenize_text_column(included_df, key, text, tokenizer), "tokens", "split"
    )
    vocabulary = build_vocabulary(tokenized_df.filter(F.col("split") == "train"), key)
    write_table(vocabulary.frame, f"{output}/vocabulary")
    encoded_df = encode_sequences(tokenized_df, key, vocabulary, length)
    examples = encoded_df.select(*key, "split", "label", "n_tokens", "indexes")
    return TextDataset(
        write_table(examples, f"{output}/examples", "split"), key, vocabulary
    )


def add_coverage_columns(encoded_df: DataFrame) -> DataFrame:
    """Add a `truncated` flag and the counts of padding (`n_pad`) and unknown (`n_unk`) tokens."""
    return encoded_df.withColumns(
        {
            "truncated": F.col("n_tokens") > F.size("indexes"),
            "n_pad": count_occurrences("indexes", PAD_INDEX),
            "n_unk": count_occurrences("indexes", UNKNOWN_INDEX),
        }
    )


def aggregate_coverage(encoded_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count texts, tokens, truncated texts, padding tokens and unknown tokens per group."""
    return (
        add_coverage_columns(encoded_df)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("n_tokens").alias("n_tokens"),
            F.count_if("truncated").alias("n_truncated"),
            F.sum("n_pad").alias("n_pad"),
            F.sum("n_unk").alias("n_unk"),
        )
    )


def merge_vocabulary(
    base_vocabulary: DataFrame, tokenized_df: DataFrame, key: Sequence[str], output: str
) -> DataFrame:
    """Upsert a corpus's tokens into the `vocabulary` table under `output` and return the table.

    The table is seeded from `base_vocabulary`, and `is_new` flags tokens missing from it. Existing
    tokens get their frequency in this corpus, and frequent new tokens are appended. An interrupted
    merge is first either completed or discarded entirely. Merges are idempotent.
    """
    schema = f"{VOCABULARY_SCHEMA}, is_new boolean"
    table = KeyedTable(
        tokenized_df.sparkSession, f"{output}/vocabulary", schema, ["token"]
    )
    table.publish()
    stored_df = table.read()
    current_vocabulary = (
        base_vocabulary.withColumn("is_new", F.lit(False))
        if stored_df.isEmpty()
        else stored_df
    )
    merged_df = extend_vocabulary(current_vocabulary, tokenized_df, key).fillna(
        True, "is_new"
    )
    table.upsert(
        merged_df.join(stored_df, ["token", "freq"], "left_anti"),
        f"merge-{uuid.uuid4().hex}",
    )
    return table.read()
