"""Tokenizers for raw text, with or without a dictionary.

A tokenizer takes `(rows, key, text column)` and adds `tokens`: every run of ASCII letters, every
space and the segments of every run of Han characters. Concatenated, they equal the cleaned text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.functions.text import HAN, tokenize_chars, text_clean
from trainframe.kernels.word_cuts import WordTrie, build_trie, segment_texts
from trainframe.operators.distribution import SizedTable, lookup_join
from trainframe.workspace import materialize

Tokenizer = Callable[[DataFrame, Sequence[str], str], DataFrame]

_HAN_WORD_PATTERN = rf"\A[{HAN}]+\z"


def tokenize(rows: DataFrame, key: Sequence[str], text: str) -> DataFrame:
    """Tokenize without a dictionary, treating each Han character as a token."""
    return rows.withColumn("tokens", tokenize_chars(text_clean(text)))


def build_word_segmenter(lexicon: DataFrame) -> Tokenizer:
    """Build a tokenizer that segments Han runs into words using a (`word`, `freq`) table.

    It picks the segmentation that maximizes the sum of ln(freq / total), breaking ties by the
    longer first word. A character missing from the lexicon has frequency 1. Rows without a
    positive `freq` are ignored, and a duplicate word keeps its maximum `freq`.

    A lexicon that fits the broadcast limit makes this a map-only step, which also works on a
    stream. A larger one is joined to the substrings of the texts.
    """
    entries = SizedTable.measure(
        lexicon.filter(F.col("freq") > 0).select("word", "freq")
    )
    return (_build_broadcast_segmenter if entries.is_small else _build_join_segmenter)(
        entries.frame
    )


def _deduplicate_words(entries: pa.Table) -> pa.Table:
    return entries.group_by("word", use_threads=False).aggregate([("freq", "max")])


def _build_lexicon_trie(words: pa.Table, total_freq: int) -> WordTrie:
    log_total = math.log(max(total_freq, 1))
    log_prob = np.log(words["freq_max"].to_numpy().astype(float)) - log_total
    return build_trie(words["word"].combine_chunks(), log_prob, -log_total)


def _build_broadcast_segmenter(entries: DataFrame) -> Tokenizer:
    words = _deduplicate_words(entries.toArrow())
    total_freq = sum(words["freq_max"].to_numpy().tolist())
    han_words = words.filter(pc.match_substring_regex(words["word"], _HAN_WORD_PATTERN))
    broadcast_trie = entries.sparkSession.sparkContext.broadcast(
        tuple(_build_lexicon_trie(han_words, total_freq))
    )

    @F.arrow_udf("array<string>")
    def segment(texts: pa.Array) -> pa.Array:
        return segment_texts(WordTrie(*broadcast_trie.value), texts)

    def tokenizer(rows: DataFrame, key: Sequence[str], text: str) -> DataFrame:
        return rows.withColumn("tokens", segment(text))

    return tokenizer


def _build_join_segmenter(entries: DataFrame) -> Tokenizer:
    """Build a tokenizer that finds each text's words with two joins and segments using only those.

    The first join finds the possible word lengths for each two-character prefix, so that the
    second looks up about one substring per word of the text rather than every substring.
    """
    words = SizedTable.materialize(
        entries.groupBy("word").agg(F.max("freq").alias("freq"))
    )
    total_freq = int(
        words.frame.agg(F.sum(F.col("freq").cast("decimal(38)"))).first()[0] or 0
    )
    han_words = words.frame.filter(F.col("word").rlike(_HAN_WORD_PATTERN))
    prefixes = SizedTable.materialize(
        han_words.filter(F.length("word") > 1)
        .groupBy(F.substring("word", 1, 2).alias("_beginning"))
        .agg(F.collect_set(F.length("word")).alias("_lengths"))
    )
    max_word_length = prefixes.frame.agg(F.max(F.array_max("_lengths"))).first()[0] or 2
    # Safe to collect: however large the lexicon, there are only 20,902 Han characters.
    single_char_words = han_words.filter(F.length("word") == 1).toArrow()

    @F.arrow_udf("array<string>")
    def segment(texts: pa.Array, matched_words: pa.Array) -> pa.Array:
        batch_words = pa.Table.from_struct_array(matched_words.flatten())
        batch_lexicon = pa.concat_tables(
            [single_char_words, batch_words], promote_options="permissive"
        )
        return segment_texts(
            _build_lexicon_trie(_deduplicate_words(batch_lexicon), total_freq), texts
        )

    def tokenizer(rows: DataFrame, key: Sequence[str], text: str) -> DataFrame:
        lookaheads = F.regexp_extract_all(
            text_clean(text), F.lit(f"(?=([{HAN}]{{2,{max_word_length}}}))")
        )
        candidates = rows.select(*key, F.explode(lookaheads).alias("_ahead"))
        candidates = candidates.withColumn("_beginning", F.substring("_ahead", 1, 2))
        substrings = materialize(
            lookup_join(candidates, prefixes, "_beginning", key, "inner")
            .withColumn("_length", F.explode("_lengths"))
            .select(*key, F.left("_ahead", "_length").alias("word"))
        )
        matched_words = (
            lookup_join(substrings, words, "word", key, "inner")
            .groupBy(*key)
            .agg(F.collect_list(F.struct("word", "freq")).alias("_words"))
        )
        joined = rows.join(matched_words.hint("merge"), list(key), "left")
        return joined.withColumn("tokens", segment(text, "_words")).drop("_words")

    return tokenizer
