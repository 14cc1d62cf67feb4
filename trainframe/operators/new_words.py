"""Discovery of out-of-vocabulary words from corpus statistics.

Dictionary-based segmentation splits names and unknown words into single characters. Those
characters co-occur far more often than chance predicts, which distinguishes them from adjacent
single-character words. Statistics are computed over the whole corpus, so more data improves them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.functions.text import HAN
from trainframe.operators.distribution import (
    SizedTable,
    lookup_join,
    map_array_elements,
)
from trainframe.operators.tokenizers import build_word_segmenter
from trainframe.workspace import materialize, materialize_with_metrics


def discover_words(
    segmented_df: DataFrame,
    lexicon_df: DataFrame,
    min_lift: float = 25.0,
    min_evidence: float = 14.0,
) -> DataFrame:
    """Find new words in segmented text, returning one row per `word` with `occurrences` and `freq`.

    Two adjacent single-character tokens are linked if their lift is at least `min_lift` and
    occurrences * ln(lift) is at least `min_evidence`. They are also linked if neither is a lexicon
    word and the pair accounts for most occurrences of the rarer one, which catches names seen only
    once. A new word is a run of linked characters of any length. `freq` is scaled to the lexicon.
    """
    runs_df, n_tokens = _count_single_char_runs(segmented_df)
    bigrams = F.regexp_extract_all("stretch", F.lit("(?=(..))"))
    bigrams_df = runs_df.filter(F.length("stretch") > 1).withColumn("pairs", bigrams)
    links = _find_collocations(
        bigrams_df,
        _compute_char_stats(runs_df, lexicon_df),
        n_tokens,
        min_lift,
        min_evidence,
    )

    def mark_word_boundaries(elements_df: DataFrame) -> DataFrame:
        separator = F.when(F.col("linked"), "").otherwise(" ")
        joined_df = lookup_join(elements_df, links, "element", ["stretch"])
        return joined_df.withColumn(
            "element", F.concat(separator, F.substring("element", 2, 1))
        )

    known_words_df = lexicon_df.filter(F.col("freq") > 0)
    total_freq = (
        known_words_df.agg(F.sum(F.col("freq").cast("double"))).collect()[0][0] or 0.0
    )
    delimited_run = F.concat(F.substring("stretch", 1, 1), F.array_join("rest", ""))
    return (
        map_array_elements(
            bigrams_df, ["stretch"], "pairs", mark_word_boundaries, "rest"
        )
        .select(F.explode(F.split(delimited_run, " ")).alias("word"), "n")
        .filter(F.length("word") > 1)
        .groupBy("word")
        .agg(F.sum("n").alias("occurrences"))
        .join(known_words_df, "word", "left_anti")
        .withColumn(
            "freq", F.ceil(F.col("occurrences") * max(1.0, total_freq / n_tokens))
        )
    )


def segment_with_new_words(
    df: DataFrame, key: Sequence[str], text_col: str, lexicon_df: DataFrame
) -> DataFrame:
    """Add `tokens`, segmenting with the lexicon plus the words `discover_words` finds in `df`."""
    discovered_df = discover_words(
        build_word_segmenter(lexicon_df)(df, key, text_col), lexicon_df
    )
    new_words_df = materialize(discovered_df.select("word", "freq"))
    return build_word_segmenter(lexicon_df.select("word", "freq").union(new_words_df))(
        df, key, text_col
    )


def _count_single_char_runs(segmented_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the count `n` of each run of single-character Han tokens, and the total token count."""
    single_char_runs = F.regexp_extract_all(
        F.array_join("tokens", "/"), F.lit(rf"(?<![^/])(?:[{HAN}](?:/|\z))++"), 0
    )
    # An empty-string sentinel carries each text's token count, so one pass computes both results.
    is_total = F.col("stretch") == ""
    counts_df = (
        segmented_df.select(
            F.size("tokens").alias("n"),
            F.array_append(single_char_runs, "").alias("singles"),
        )
        .select("n", F.explode_outer("singles").alias("stretch"))
        .groupBy(F.replace("stretch", F.lit("/")).alias("stretch"))
        .agg(F.sum(F.when(is_total, F.col("n")).otherwise(1)).alias("n"))
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df, n_tokens=F.max(F.when(is_total, F.col("n")))
    )
    return counts_df.filter(~is_total), metrics["n_tokens"] or 1


def _compute_char_stats(runs_df: DataFrame, lexicon_df: DataFrame) -> SizedTable:
    """Count each Han character's occurrences as a token and flag whether it is a lexicon word."""
    char_words_df = lexicon_df.filter((F.col("freq") > 0) & (F.length("word") == 1))
    char_counts_df = runs_df.select(
        F.explode(F.split("stretch", "")).alias("word"), "n"
    )
    combined_df = char_counts_df.unionByName(
        char_words_df.select("word", "freq"), allowMissingColumns=True
    )
    aggregates = F.sum("n").alias("n"), (F.count("freq") > 0).alias("is_word")
    return SizedTable.materialize(combined_df.groupBy("word").agg(*aggregates))


def _find_collocations(
    bigrams_df: DataFrame,
    char_stats: SizedTable,
    n_tokens: int,
    min_lift: float,
    min_evidence: float,
) -> SizedTable:
    """Return the character bigrams, as `element`, that meet the criteria in `discover_words`."""
    counts_df = (
        bigrams_df.select(F.explode("pairs").alias("element"), "n")
        .groupBy("element")
        .sum("n")
    )
    counts_df = counts_df.toDF("element", "n")
    for position, side in enumerate(("left", "right"), 1):
        side_stats = char_stats.select(
            **{side: "word", f"n_{side}": "n", f"{side}_is_word": "is_word"}
        )
        counts_df = counts_df.withColumn(side, F.substring("element", position, 1))
        counts_df = lookup_join(counts_df, side_stats, side, ["element"])
    lift = F.col("n") / F.col("n_left") / F.col("n_right") * n_tokens
    is_significant = (lift >= min_lift) & (F.col("n") * F.log(lift) >= min_evidence)
    mostly_cooccur = F.col("n") * 2 > F.least("n_left", "n_right")
    is_oov_pair = ~F.col("left_is_word") & ~F.col("right_is_word") & mostly_cooccur
    linked_df = counts_df.filter(is_significant | is_oov_pair).select(
        "element", F.lit(True).alias("linked")
    )
    return SizedTable.materialize(linked_df)
