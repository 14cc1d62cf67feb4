"""Queries that train, score, evaluate and store sentiment models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.text import SEQUENCE_LENGTH, parse_sentiment_label
from trainframe.operators import scoring
from trainframe.operators.distribution import SizedTable
from trainframe.operators.metrics import classifier_metrics, evaluate_logits
from trainframe.operators.splits import sample_exact, split_stratified_three_way
from trainframe.operators.tokenizers import build_word_segmenter
from trainframe.operators.vocabulary import encode_sequences
from trainframe.plans import text_models
from trainframe.plans.text_data import build_text_examples, tokenize_text_column
from trainframe.queries.texts import KEY
from trainframe.sources.checkpoints import ModelStore, load_checkpoint
from trainframe.sources.tables import SCHEMAS
from trainframe.workspace import new_staging_path


def _binary_logit_columns(logits_col: str) -> list[Column]:
    return [F.get(logits_col, i).alias(f"logit_{i}") for i in (0, 1)]


def review_cnn_fit(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train and reload a sentiment CNN, then predict the sentiment of every review."""
    output = output or new_staging_path(spark, "review-model")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    reviews = reviews.select(
        *KEY, parse_sentiment_label(F.col("label")).alias("label"), "review"
    )
    segmenter = build_word_segmenter(lexicon)
    split_df = split_stratified_three_way(reviews, KEY, "label")
    dataset = text_models.train_text_classifier(
        spark, lambda: split_df, KEY, "review", segmenter, "review", output
    )
    store = ModelStore(spark, f"{output}/model")
    checkpoint, vocabulary = text_models.restore_text_classifier(store, "review")
    excluded_df = split_df.filter(F.col("split").isNull())
    excluded_examples, _ = build_text_examples(
        excluded_df, KEY, "review", segmenter, vocabulary, checkpoint.n_inputs
    )
    predictions = text_models.classify_sequences(
        dataset.examples.unionByName(excluded_examples), checkpoint
    )
    return predictions.select(*KEY, "label", "split", "predicted")


def review_cnn_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each review's logits and predicted sentiment from the latest saved model."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    saved_vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    tokenized_df = tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    checkpoint = load_checkpoint(tensors, "review")
    scored_df = text_models.classify_texts(
        tokenized_df, KEY, checkpoint, SizedTable.measure(saved_vocab)
    )
    return scored_df.select(*KEY, *_binary_logit_columns("logits"), "predicted")


def review_evaluation_by_hotel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest saved model's accuracy (in percent) and loss per hotel."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    saved_vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    reviews = reviews.withColumn("label", parse_sentiment_label(F.col("label")))
    tokenized_df = tokenize_text_column(
        reviews, KEY, "review", build_word_segmenter(lexicon)
    )
    checkpoint = load_checkpoint(tensors, "review")
    scored_df = text_models.classify_texts(
        tokenized_df, KEY, checkpoint, SizedTable.measure(saved_vocab)
    )
    return classifier_metrics(evaluate_logits(scored_df), ["hotel_id"]).select(
        "hotel_id",
        (F.col("n_examples") + F.col("n_skipped")).alias("n_reviews"),
        F.col("n_examples").alias("n_labelled"),
        "n_correct",
        F.col("accuracy_percent").alias("accuracy"),
        "loss",
    )


def review_checkpoint_selection(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each checkpoint's accuracy and loss on all labelled reviews and publish the best."""
    output = output or new_staging_path(spark, "review-model")
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    saved_vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    reviews = reviews.withColumn("label", parse_sentiment_label(F.col("label")))
    tokenized_df = tokenize_text_column(
        reviews.dropna(subset="label"), KEY, "review", build_word_segmenter(lexicon)
    )
    examples = encode_sequences(tokenized_df, KEY, SizedTable.measure(saved_vocab))
    store = ModelStore(spark, output)
    metrics_df = text_models.publish_best_checkpoint(
        examples, tensors, saved_vocab, "review", store
    )
    accuracy = F.col("accuracy_percent").alias("accuracy")
    return metrics_df.select(
        "epoch", "n_examples", "n_correct", accuracy, "loss", "saved", "is_best"
    )


def approx_checkpoint_accuracy(
    spark: SparkSession, sf_dir: str, sample_size: int = 20_000
) -> DataFrame:
    """Estimate each checkpoint's accuracy on a shared random sample, tokenizing only the sample."""
    reviews = spark.read.schema(SCHEMAS["reviews"]).parquet(f"{sf_dir}/reviews.parquet")
    lexicon = spark.read.schema(SCHEMAS["lexicon"]).parquet(f"{sf_dir}/lexicon.parquet")
    saved_vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    reviews = reviews.withColumn("label", parse_sentiment_label(F.col("label")))
    sampled_df, n_labelled = sample_exact(
        reviews.dropna(subset="label"), KEY, sample_size
    )
    tokenized_df = tokenize_text_column(
        sampled_df, KEY, "review", build_word_segmenter(lexicon)
    )
    examples = encode_sequences(tokenized_df, KEY, SizedTable.measure(saved_vocab))
    return scoring.evaluate_classifiers(
        examples, F.col("indexes"), tensors, "review"
    ).select(
        "epoch",
        F.lit(n_labelled).cast("long").alias("n_examples"),
        F.col("n_examples").alias("n_sampled"),
        F.col("accuracy_percent").alias("accuracy"),
    )


def review_network_smoke_check(
    spark: SparkSession, sf_dir: str, n_inputs: int = 20
) -> DataFrame:
    """Smoke-test every saved sentiment checkpoint by scoring the same random inputs."""
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    inputs = scoring.generate_random_inputs(spark, n_inputs, SEQUENCE_LENGTH)
    scored_df = scoring.map_checkpoint_groups(
        tensors,
        "review",
        lambda checkpoints: scoring.score_checkpoints(
            inputs, F.col("inputs"), checkpoints
        ),
    )
    n_logits = F.size("outputs").alias("n_logits")
    return scored_df.select(
        "epoch", "input_no", "inputs", n_logits, *_binary_logit_columns("outputs")
    )


def checkpoint_store_restore(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all saved checkpoints to a model store and read back the latest for each network."""
    output = output or new_staging_path(spark, "model-store")
    saved_vocab = spark.read.schema(SCHEMAS["saved_vocab"]).parquet(
        f"{sf_dir}/saved_vocab.parquet"
    )
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    store = ModelStore(spark, output)
    dictionaries = {"review": saved_vocab}
    store.save_all(tensors, dictionaries)
    latest_df = store.latest().withColumnRenamed("dictionary_size", "vocab_size")
    return latest_df.select(
        "network", "tensor", "epoch", "shape", "numbers", "vocab_size"
    )
