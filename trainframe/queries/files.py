"""Queries that read, validate, split and train on the raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.operators.tokenizers import build_word_segmenter
from trainframe.plans import jobs
from trainframe.plans.text_data import build_text_examples
from trainframe.sources import datasets
from trainframe.sources.deliveries import (
    RECORD_KEY,
    validate_by_alias,
    write_parsed_records,
    read_input_files,
)
from trainframe.sources.epoch_journal import EpochJournal
from trainframe.sources.tables import SCHEMAS
from trainframe.sources.typed_tables import CsvOptions, infer_columns
from trainframe.workspace import new_staging_path

# Maximum percentage of type mismatches in a wine column before it is inferred as a string.
WINE_TOLERANCE = 5


def flower_csv_read(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all headerless flower files into typed records."""
    output = output or new_staging_path(spark, "flowers")
    files = read_input_files(spark, f"{sf_dir}/csv_files.parquet", "flowers")
    return write_parsed_records(datasets.parse_flowers(files), output)


def wine_csv_read(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all wine files into typed records, matching columns by each file's header."""
    output = output or new_staging_path(spark, "wines")
    files = read_input_files(spark, f"{sf_dir}/csv_files.parquet", "wines")
    return write_parsed_records(datasets.parse_wines(files), output)


def wine_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the merged schema of the wine files, typing each column by its values in all files."""
    files = read_input_files(spark, f"{sf_dir}/csv_files.parquet", "wines")
    return infer_columns(files, CsvOptions(";"), WINE_TOLERANCE)


def wine_csv_read_inferred(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all wine files with the inferred schema, retaining fields that do not fit it."""
    output = output or new_staging_path(spark, "typed-wines")
    return jobs.typed_table(
        spark, f"{sf_dir}/csv_files.parquet", output, tolerance=WINE_TOLERANCE
    )


def review_csv_read_by_position(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read the first two columns of all raw review files as label and review."""
    output = output or new_staging_path(spark, "raw_reviews")
    files = read_input_files(spark, f"{sf_dir}/csv_files.parquet", "raw_reviews")
    return write_parsed_records(datasets.parse_raw_reviews(files), output)


def review_csv_read_by_alias(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read label and review from all labelled files, detecting encodings and header aliases."""
    output = output or new_staging_path(spark, "labelled_reviews")
    files = read_input_files(spark, f"{sf_dir}/csv_files.parquet", "labelled_reviews")
    return write_parsed_records(datasets.parse_labelled_reviews(files), output)


def review_file_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each labelled review file's encoding, columns, validation status and record count."""
    files = read_input_files(spark, f"{sf_dir}/csv_files.parquet", "labelled_reviews")
    return validate_by_alias(files, datasets.REVIEW_ALIASES)


def review_file_examples(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each labelled review as token indexes, using a vocabulary built from all records."""
    output = output or new_staging_path(spark, "review-examples")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    records = jobs.labelled_reviews(spark, f"{sf_dir}/csv_files.parquet", output)
    segmenter = build_word_segmenter(lexicon)
    examples, vocabulary = build_text_examples(records, RECORD_KEY, "review", segmenter)
    vocab_size = F.lit(vocabulary.n_rows).cast("long").alias("vocab_size")
    return examples.select(
        "file_id", F.col("record_no").cast("long"), "label", "indexes", vocab_size
    )


def flower_classification_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train the species classifier on raw files; return train loss and test accuracy per epoch."""
    output = output or new_staging_path(spark, "flower-job")
    return jobs.flower_classification(spark, f"{sf_dir}/csv_files.parquet", output)


def wine_regression_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train the rating regressor on raw files; return its losses, best epoch and test error."""
    output = output or new_staging_path(spark, "wine-job")
    return jobs.wine_regression(spark, f"{sf_dir}/csv_files.parquet", output)


def wine_own_columns_job(
    spark: SparkSession, sf_dir: str, output: str | None = None, target: str = "alcohol"
) -> DataFrame:
    """Predict `target` for each wine record, using the other columns in its file as features."""
    output = output or new_staging_path(spark, "wine-job")
    return jobs.own_columns_regression(
        spark, f"{sf_dir}/csv_files.parquet", output, target
    )


def review_split_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Split the raw review files into train, test and val directories and return their sizes."""
    output = output or new_staging_path(spark, "review-split")
    return jobs.review_split(spark, f"{sf_dir}/csv_files.parquet", output)


def review_sentiment_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment model on raw files; return its history and best-checkpoint test metrics."""
    output = output or new_staging_path(spark, "review-job")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    segmenter = build_word_segmenter(lexicon)
    return jobs.review_sentiment(
        spark, f"{sf_dir}/csv_files.parquet", output, segmenter
    )


def review_train_test_files_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the labelled review files and return its logits on the raw ones."""
    output = output or new_staging_path(spark, "review-job")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    segmenter = build_word_segmenter(lexicon)
    source_path = f"{sf_dir}/csv_files.parquet"
    return jobs.review_train_test(spark, source_path, source_path, output, segmenter)


def review_sentiment_job_resume(
    spark: SparkSession, sf_dir: str, output: str | None = None, stop_after: int = 4
) -> DataFrame:
    """Stop sentiment training after `stop_after` epochs, resume it and return the history.

    Both training calls resume from the state in `output`, so this function is idempotent.
    """
    output = output or new_staging_path(spark, "review-job")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    source_path = f"{sf_dir}/csv_files.parquet"
    segmenter = build_word_segmenter(lexicon)
    jobs.train_sentiment(
        spark, source_path, output, segmenter, resume=True, epochs=stop_after
    )
    jobs.train_sentiment(spark, source_path, output, segmenter, resume=True)
    return EpochJournal(spark, output).history().drop("n_val")
