"""Queries that split, tokenize and encode the review corpus and the labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.text import (
    PAD_TOKEN,
    UNKNOWN_INDEX,
    count_occurrences,
    parse_sentiment_label,
    text_clean,
)
from trainframe.operators import new_words, vocabulary
from trainframe.operators.batches import assign_shuffled_batches
from trainframe.operators.distribution import SizedTable, repartition_if_needed
from trainframe.operators.splits import (
    label_exclusion_reason,
    write_excluded_rows,
    count_rows_by_split,
    split_stable,
    split_stratified_three_way,
)
from trainframe.operators.tokenizers import tokenize, build_word_segmenter
from trainframe.plans import text_data
from trainframe.plans.jobs import export_review_splits
from trainframe.sources.tables import SCHEMAS
from trainframe.workspace import materialize, new_staging_path, write_table

KEY = ("review_id",)
LENGTH_PERCENTILES = (25, 50, 75, 90, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def sentiment_label_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's raw label and its parsed value (0, 1 or null)."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    label_cols = F.col("label").alias("raw_label"), parse_sentiment_label(
        F.col("label")
    ).alias("label")
    return reviews.select(*KEY, *label_cols)


def review_stratified_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Split reviews exactly 80/10/10, stratified by raw label."""
    output = output or new_staging_path(spark, "review-split")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    reviews = reviews.select(*KEY, "label")
    split_df = split_stratified_three_way(reviews, KEY, "label")
    write_excluded_rows(split_df, KEY, label_exclusion_reason("label"), output)
    return split_df.filter(F.col("split").isNotNull())


def review_split_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reviews in each stratified split and in total."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    return count_rows_by_split(split_stratified_three_way(reviews, KEY, "label"))


def review_stable_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split reviews roughly 80/10/10, keeping assignments stable as new reviews are added."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    return split_stable(reviews.select(*KEY, "label"), KEY)


def review_split_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export reviews to train, test and val CSV folders and return their contents."""
    output = output or new_staging_path(spark, "review-export")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    return export_review_splits(reviews, KEY, output)


def review_shuffled_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign reviews to batches of 32, reshuffling for each of ten epochs."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    batches = assign_shuffled_batches(reviews, KEY, size=32, epochs=10)
    return batches.select("epoch", *KEY, "batch_no", "batch_pos")


def review_text_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean review text, keeping only Han characters, ASCII letters and single spaces."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    return reviews.select(*KEY, text_clean("review").alias("cleaned"))


def review_char_tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each review into Latin words, spaces and individual Han characters."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    tokenized = text_data.tokenize_text_column(reviews, KEY, "review", tokenize)
    return tokenized.select(*KEY, "tokens", F.size("tokens").alias("n_tokens"))


def review_word_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each review into Latin words, spaces and the most probable lexicon words."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    return tokenized.select(*KEY, "tokens", F.size("tokens").alias("n_tokens"))


def review_new_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover out-of-lexicon words in the reviews, ready to append to the lexicon."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    return new_words.discover_words(tokenized, lexicon)


def review_unknown_word_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each review into words, keeping out-of-lexicon words as single tokens."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    tokenized = new_words.segment_with_new_words(
        repartition_if_needed(reviews, KEY), KEY, "review", lexicon
    )
    return tokenized.select(*KEY, "tokens", F.size("tokens").alias("n_tokens"))


def review_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute token frequencies across all reviews."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    return vocabulary.count_tokens(tokenized)


def review_vocab_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a vocabulary from all reviews, indexed in order of first occurrence."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    return vocabulary.build_vocabulary(tokenized, KEY).frame


def review_vocab_merge(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Merge review counts and new tokens into the saved vocabulary, preserving its indexes."""
    output = output or new_staging_path(spark, "vocabulary")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    return text_data.merge_vocabulary(vocab, tokenized, KEY, output)


def review_tokens_to_indexes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode untruncated reviews with the saved vocabulary and count out-of-vocabulary tokens."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    indexed = vocabulary.tokens_to_ids(tokenized, KEY, SizedTable.measure(vocab))
    return indexed.select(
        *KEY, "indexes", count_occurrences("indexes", UNKNOWN_INDEX).alias("n_unknown")
    )


def review_padded_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each review as a length-60 input for the saved network, with a truncation flag."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    sequences = vocabulary.encode_sequences(tokenized, KEY, SizedTable.measure(vocab))
    return text_data.add_coverage_columns(sequences).select(
        *KEY, "indexes", "truncated"
    )


def review_indexes_to_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each review's sequence to tokens and text to show the network's actual input."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    sized_vocab = SizedTable.measure(vocab)
    sequences = vocabulary.encode_sequences(tokenized, KEY, sized_vocab)
    decoded = F.array_join(F.array_remove("tokens", PAD_TOKEN), "").alias("decoded")
    return vocabulary.ids_to_tokens(sequences, KEY, sized_vocab).select(
        *KEY, "tokens", decoded
    )


def encoding_coverage_by_hotel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count truncation, padding and tokens outside the saved vocabulary by hotel and label."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    reviews = reviews.withColumn("label", parse_sentiment_label(F.col("label")))
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    sequences = vocabulary.encode_sequences(tokenized, KEY, SizedTable.measure(vocab))
    coverage = text_data.aggregate_coverage(sequences, ["hotel_id", "label"])
    return coverage.withColumnRenamed("n_texts", "n_reviews")


def review_dataset_prepare(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return train, validation and test sequences encoded with the train vocabulary."""
    output = output or new_staging_path(spark, "review-dataset")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    reviews = reviews.withColumn("label", parse_sentiment_label(F.col("label")))
    split_df = split_stratified_three_way(reviews, KEY, "label")
    dataset = text_data.write_text_dataset(
        split_df, KEY, "review", build_word_segmenter(lexicon), output
    )
    return dataset.examples


def _prepare_documents(
    spark: SparkSession, sf_dir: str, output: str | None
) -> tuple[DataFrame, DataFrame]:
    output = output or new_staging_path(spark, "document-dataset")
    labels = spark.read.schema(SCHEMAS["labels"]).parquet(f"{sf_dir}/labels.parquet")
    documents = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{sf_dir}/documents.parquet"
    )
    key_cols = ["doc_id"]
    label_col = F.col("quality").cast("long").alias("label")
    labels = labels.select("doc_id", label_col).dropna()
    matched_labels = materialize(labels.join(documents, key_cols, "left_semi"))
    splits = split_stratified_three_way(matched_labels, key_cols, "label")
    write_excluded_rows(splits, key_cols, label_exclusion_reason("label"), output)
    split_df = documents.join(splits, key_cols)
    examples = text_data.write_examples(
        split_df, key_cols, "text", tokenize, output
    ).examples
    coverage = text_data.aggregate_coverage(examples, ["split", "label"])
    return examples, write_table(
        coverage.withColumnRenamed("n_texts", "n_docs"), f"{output}/totals"
    )


def document_dataset_prepare(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each labelled document's split and truncation, padding and unknown-token metrics."""
    examples, _ = _prepare_documents(spark, sf_dir, output)
    return text_data.add_coverage_columns(examples).drop("indexes")


def document_encoding_summary(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return document, token, truncation, padding and unknown-token counts by split and label."""
    _, coverage = _prepare_documents(spark, sf_dir, output)
    return coverage


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the corpus size and approximate vocabulary size."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    return vocabulary.estimate_vocabulary_size(tokenized).withColumnRenamed(
        "n_texts", "n_reviews"
    )


def approx_review_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of review length in tokens for each label."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    reviews = reviews.withColumn("label", parse_sentiment_label(F.col("label")))
    tokenized = text_data.tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    probabilities = [percent / 100 for percent in LENGTH_PERCENTILES]
    quantiles = tokenized.groupBy("label").agg(
        F.count("*").alias("n_reviews"),
        F.lit(list(LENGTH_PERCENTILES)).alias("percent"),
        F.percentile_approx(F.size("tokens"), probabilities, _QUANTILE_ACCURACY).alias(
            "n_tokens"
        ),
    )
    lengths = quantiles.select(
        "label", "n_reviews", F.inline(F.arrays_zip("percent", "n_tokens"))
    )
    return lengths.select("label", "percent", "n_reviews", "n_tokens")
