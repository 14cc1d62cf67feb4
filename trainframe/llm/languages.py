"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

A word seen in any language is scored in every language by its log frequency there. Any other word
gets the mean score of its longest n-grams seen in any language (Jauhiainen et al., 2016).

The model is a table of arbitrary size, and each distinct word in a corpus is scored once via joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trainframe.llm.corpus import chunk_batches, select_id_and_text, valid_utf8_text
from trainframe.llm.hashing import hash_strings
from trainframe.operators.distribution import (
    SizedTable,
    get_broadcast_limit,
    lookup_join,
    salted_join,
)
from trainframe.workspace import stage_parquet

UNDETERMINED = "und"

_WORD_LEVEL = 0
# Smoothing: a feature unseen in a language gets the level's minimum frequency divided by this.
_UNSEEN_RATIO = 4

_CHUNK_BYTES = 4 * 2**20
_PARTIAL_SUMS_SCHEMA = "doc_id bigint, n_words bigint, sums array<double>, rare array<struct<key: bigint, uses: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model, with `languages` sorted by descending training data size.

    `features` has one row per `level` and `feature`: words at level 0 and n-grams at level n. Its
    `gains` column maps language index to the feature's log frequency minus that of an unseen one.
    """

    languages: list[str]
    longest_ngram: int
    features: DataFrame


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked `held_out` from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = build_language_model(count_language_features(docs.where(~held_out)))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def count_language_features(docs: DataFrame, longest_ngram: int = 5) -> DataFrame:
    """Return (lang, level, feature, n) counts over all rows with a `lang`, including duplicates.

    Words are counted first, so n-grams are extracted once per distinct space-padded word.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    word_counts = _count_words(labelled.where(F.col("lang").isNotNull()))
    ngrams = _explode_ngrams(word_counts, range(1, longest_ngram + 1)).groupBy(
        "lang", "level", "feature"
    )
    word_features = word_counts.select(
        "lang", F.lit(_WORD_LEVEL).alias("level"), "word", "n"
    )
    return stage_parquet(ngrams.agg(F.sum("n").alias("n")), "ngram-counts").union(
        word_features
    )


def build_language_model(counts: DataFrame) -> LanguageModel:
    """Build a model from feature counts, keeping every feature."""
    counts = counts.withColumn("part", F.struct("lang", "level"))
    min_frequency = F.min(F.col("least_n") / F.col("total")).over(
        Window.partitionBy("part.level")
    )
    level_stats = counts.groupBy("part").agg(
        F.sum("n").alias("total"), F.min("n").alias("least_n")
    )
    level_stats = SizedTable.materialize(
        level_stats.withColumn("rarest", min_frequency)
    )
    lang_stats = (
        level_stats.frame.groupBy("part.lang")
        .agg(F.max("total"), F.max("part.level"))
        .collect()
    )
    languages = [
        lang for _, lang in sorted((-total, lang) for lang, total, _ in lang_stats)
    ]

    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    gain = F.ln(F.col("n") / F.col("total") * _UNSEEN_RATIO / F.col("rarest"))
    gains = F.map_from_entries(
        F.collect_list(F.struct(lang_index.cast("int"), gain.cast("float")))
    )
    features = lookup_join(counts, level_stats, "part", ["feature"]).groupBy(
        "level", "feature"
    )
    features = stage_parquet(
        features.agg(gains.alias("gains")), "language-model", "level"
    )
    return LanguageModel(
        languages, max((level for *_, level in lang_stats), default=0), features
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and a confidence `score` for every input row, regardless of its id.

    The score is the top softmax probability of the summed word scores divided by sqrt(n_words).
    Texts are never truncated. Ties go to the language with more training data. A text without
    letters is labelled 'und' with score 0, as is every text if the model has no languages.
    """
    texts = select_id_and_text(docs)
    vocabulary = _count_words(texts.select("text"))
    scored = _sum_scores(
        texts, score_words(vocabulary, model), max(1, len(model.languages))
    )

    max_score = F.array_max("sums")
    scale = F.sqrt("n_words")
    languages = F.lit(model.languages).cast("array<string>")
    predicted_lang = F.get(
        languages, F.array_position("sums", max_score).cast("int") - 1
    )
    softmax_denominator = F.aggregate(
        "sums", F.lit(0.0), lambda acc, x: acc + F.exp((x - max_score) / scale)
    )
    has_prediction = (F.col("n_words") > 0) & F.lit(bool(model.languages))
    return scored.select(
        "doc_id",
        F.when(has_prediction, predicted_lang)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(has_prediction, 1 / softmax_denominator).otherwise(0.0).alias("score"),
    )


def score_words(vocabulary: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `key`, `n` and per-language `scores` for each distinct (word, key, n) row."""
    lang_indices = range(max(1, len(model.languages)))
    gains = [F.zeroifnull(F.try_element_at("gains", F.lit(i))) for i in lang_indices]

    def to_score_array(values: list[Column]) -> Column:
        return F.array(*values).cast("array<float>").alias("scores")

    def get_level_features(level: int) -> DataFrame:
        return model.features.where(F.col("level") == level).select("feature", "gains")

    is_known = F.col("gains").isNotNull()
    known_words = get_level_features(_WORD_LEVEL).toDF("word", "gains")
    joined = vocabulary.join(known_words.hint("merge"), "word", "left")
    result_cols = F.when(is_known, to_score_array(gains)).alias("scores"), F.when(
        ~is_known, F.col("word")
    )
    words = joined.select("key", "n", *result_cols).toDF("key", "n", "scores", "word")
    words = stage_parquet(words, "word-scores")
    scored_dfs = [words.dropna(subset="scores").drop("word")]
    unscored = words.dropna(subset="word")
    for level in range(model.longest_ngram, 0, -1):
        if unscored.isEmpty():
            break
        ngrams = _explode_ngrams(unscored, [level]).select("key", "n", "feature")
        matched = salted_join(
            ngrams, get_level_features(level), "feature", ["key"]
        ).groupBy("key", "n")
        scored_dfs.append(
            stage_parquet(
                matched.agg(to_score_array([*map(F.avg, gains)])), "ngram-scores"
            )
        )
        unscored = stage_parquet(
            unscored.join(scored_dfs[-1].hint("merge"), "key", "left_anti"),
            "unseen-words",
        )
    zero_scores = unscored.select("key", "n", to_score_array([F.lit(0)] * len(gains)))
    return reduce(DataFrame.unionByName, [*scored_dfs, zero_scores])


def _sum_scores(texts: DataFrame, scores: DataFrame, n_languages: int) -> DataFrame:
    """Compute each text's `n_words` and the per-language `sums` of its word scores.

    If k words fit in a broadcast, those making up at least 1/k of the corpus (at most k words) are
    broadcast and summed map-side. The rest are joined, and none is frequent enough to cause skew.
    """
    spark = texts.sparkSession
    max_broadcast_words = max(0, get_broadcast_limit(spark)) // (8 + 4 * n_languages)
    is_common = F.col("n") * float(max_broadcast_words) >= (
        scores.agg(F.sum("n")).first()[0] or 0
    )
    common_words = scores.where(is_common).select("key", "scores").toArrow()
    score_matrix = (
        pc.list_flatten(common_words["scores"]).to_numpy().reshape(-1, n_languages)
    )
    broadcast_scores = spark.sparkContext.broadcast(
        (common_words["key"].to_numpy(), score_matrix.T.copy())
    )

    def sum_common_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_keys = pd.Index(broadcast_scores.value[0])
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            yield _compute_partial_sums(chunk, common_keys, broadcast_scores.value[1])

    partial_sums = texts.mapInArrow(sum_common_scores, _PARTIAL_SUMS_SCHEMA)
    partial_sums = stage_parquet(
        partial_sums.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    term_count = F.col("uses").cast("double")
    rare_sums = F.array(
        *[F.sum(term_count * F.col("scores")[i]) for i in range(n_languages)]
    )
    rare_sums_df = (
        partial_sums.select("row", F.inline("rare"))
        .join(scores.where(~is_common).hint("merge"), "key")
        .groupBy("row")
        .agg(rare_sums.alias("rare_sums"))
    )
    sums = F.coalesce(
        F.zip_with("sums", "rare_sums", lambda common, rare: common + rare), "sums"
    )
    return partial_sums.join(rare_sums_df.hint("merge"), "row", "left").withColumn(
        "sums", sums
    )


def _compute_partial_sums(
    batch: pa.RecordBatch, common_keys: pd.Index, scores: np.ndarray
) -> pa.RecordBatch:
    """For each text, sum the `scores` of words in `common_keys` and count each remaining word."""
    text_indices, word_ids, vocabulary = _split_words(batch["text"])
    keys = hash_strings(vocabulary).view(np.int64)
    score_indices = common_keys.get_indexer(keys)[word_ids]
    offsets = np.arange(len(batch) + 1)
    is_common = score_indices >= 0
    sums = [
        np.bincount(
            text_indices[is_common], lang_scores[score_indices[is_common]], len(batch)
        )
        for lang_scores in scores
    ]
    rare_words = pa.table(
        {"text": text_indices[~is_common], "key": keys[word_ids[~is_common]]}
    )
    rare_words = rare_words.group_by(["text", "key"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    rare_text_indices, rare_keys, rare_counts = (
        column.to_numpy() for column in rare_words.sort_by("text").columns
    )
    entries = pa.StructArray.from_arrays(
        [rare_keys, np.int32(rare_counts)], ["key", "uses"]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "n_words": np.bincount(text_indices, minlength=len(batch)),
        "sums": pa.ListArray.from_arrays(
            offsets * len(scores), np.float64(sums).T.ravel()
        ),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_text_indices, offsets), entries
        ),
    }
    return pa.record_batch(columns)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each `word` with its hash `key` and count `n`, grouped by all columns but `text`."""
    group_schema = texts.drop("text").schema

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            text_indices, word_ids, vocabulary = _split_words(chunk["text"])
            tokens = pa.table(
                {name: chunk[name].take(text_indices) for name in group_schema.names}
                | {"word": word_ids}
            )
            counts = tokens.group_by(tokens.column_names, False).aggregate(
                [([], "count_all")]
            )
            *group_cols, word_id_col, count_col = counts.columns
            keys = hash_strings(vocabulary).view(np.int64)[word_id_col.to_numpy()]
            names = [*group_schema.names, "word", "key", "n"]
            yield from pa.table(
                [*group_cols, vocabulary.take(word_id_col), keys, count_col], names
            ).to_batches()

    output_schema = StructType(
        [*group_schema, *StructType.fromDDL("word string, key bigint, n bigint")]
    )
    counts = texts.mapInArrow(count_partition, output_schema).groupBy(
        *group_schema.names, "word", "key"
    )
    return stage_parquet(counts.agg(F.sum("n").alias("n")), "word-counts")


def _split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's text index and word id, plus the vocabulary that the ids index into.

    Words are lowercased runs of letters and their combining marks. Whitespace-delimited tokens are
    dictionary-encoded first, so each distinct token is split into words only once.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    separator_pattern = r"^\p{M}+|[^\p{L}\p{M}]\P{L}*"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), separator_pattern, " "
    )
    word_lists = pc.split_pattern(normalized, " ")
    words = pc.if_else(
        pc.equal(word_lists.values, ""), None, word_lists.values
    ).dictionary_encode()
    ids_per_token = pa.ListArray.from_arrays(word_lists.offsets, words.indices).take(
        tokens.indices
    )
    text_indices = pc.list_parent_indices(token_lists).take(
        pc.list_parent_indices(ids_per_token)
    )
    index_arrays = (
        column.filter(ids_per_token.values.is_valid()).to_numpy()
        for column in (text_indices, ids_per_token.values)
    )
    return *index_arrays, words.dictionary


def _explode_ngrams(words: DataFrame, levels: range | list[int]) -> DataFrame:
    """Explode each space-padded `word` into one row per `level` and n-gram (`feature`)."""
    letters, level = F.col("letters"), F.col("level")
    return (
        words.withColumn(
            "letters", F.split(F.concat(F.lit(" "), "word", F.lit(" ")), "")
        )
        .withColumn("level", F.explode(F.lit(list(levels)).cast("array<int>")))
        .where(F.size(letters) >= level)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size(letters) - level + 1))
        )
        .withColumn("feature", F.concat_ws("", F.slice(letters, F.col("start"), level)))
    )
