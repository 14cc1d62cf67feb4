"""Batch inference jobs that apply a saved model to new CSV files. Labels are not required.

`model` is the path of the `model` folder written by a training job. It includes the scaler, class
names or vocabulary, so nothing is refitted. Each job writes `parsed` and `rejected`, and returns
one row per accepted record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainframe.operators.features import feature_vector
from trainframe.operators.scoring import score_regressor
from trainframe.operators.tokenizers import Tokenizer
from trainframe.plans.tabular_models import predict_classes
from trainframe.plans.text_data import tokenize_text_column
from trainframe.plans.text_models import classify_texts, restore_text_classifier
from trainframe.sources import datasets
from trainframe.sources.checkpoints import ModelStore
from trainframe.sources.deliveries import (
    RECORD_KEY,
    write_parsed_records,
    read_input_files,
)
from trainframe.sources.tables import FLOWER_FEATURES, WINE_FEATURES


def flower_predict(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Predict the species of new flowers; null unless all four features are numeric."""
    records = write_parsed_records(
        datasets.parse_flowers(read_input_files(spark, source, "flowers")), output
    )
    store = ModelStore(spark, model)
    predictions = predict_classes(records, RECORD_KEY, FLOWER_FEATURES, store, "flower")
    return predictions.withColumnRenamed("predicted_class", "predicted_species")


def wine_predict(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Predict the rating of new wines; null unless all eleven features are numeric."""
    checkpoint = ModelStore(spark, model).restore("wine")
    files = read_input_files(spark, source, "wines")
    records = write_parsed_records(datasets.parse_wine_features(files), output)
    return score_regressor(records, feature_vector(WINE_FEATURES), checkpoint)


def review_predict(
    spark: SparkSession, source: str, model: str, output: str, tokenizer: Tokenizer
) -> DataFrame:
    """Predict the sentiment of new reviews. `tokenizer` must match the one used in training."""
    checkpoint, vocabulary = restore_text_classifier(ModelStore(spark, model), "review")
    files = read_input_files(spark, source, "labelled_reviews")
    records = write_parsed_records(datasets.parse_review_texts(files), output)
    tokenized_df = tokenize_text_column(records, RECORD_KEY, "text", tokenizer)
    return classify_texts(tokenized_df, RECORD_KEY, checkpoint, vocabulary)
