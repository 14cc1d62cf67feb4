"""Wine preprocessing, training and scoring queries, plus embedding standardization."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainframe.functions.numbers import all_finite, finite_or_null
from trainframe.operators.distribution import repartition_if_needed
from trainframe.operators.features import (
    feature_vector,
    select_features_excluding_target,
)
from trainframe.operators.scaling import (
    Scaler,
    fit_scaler,
    apply_vector_scaler,
    fit_vector_scaler,
)
from trainframe.operators.scoring import evaluate_regressors, score_regressor
from trainframe.operators.splits import split_random, split_train_val_test
from trainframe.plans.group_models import train_group_regressors
from trainframe.plans.tabular_data import prepare_regression
from trainframe.plans.tabular_models import grid_search_regressor, train_regressor
from trainframe.sources.checkpoints import ModelStore, load_checkpoint
from trainframe.sources.tables import SCHEMAS, WINE_COLUMNS, WINE_FEATURES
from trainframe.workspace import new_staging_path

KEY_COLUMNS = ("wine_id",)

# In time-based splits, wines measured before this timestamp form the training set.
TRAIN_CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)


def _is_train() -> Column:
    return F.col("measured_at") < TRAIN_CUTOFF


def _quality() -> Column:
    return finite_or_null(F.col("quality")).alias("quality")


def wine_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each wine's quality and feature vector, inferring features from the file schema."""
    wines = spark.read.parquet(f"{sf_dir}/wines.parquet")
    return select_features_excluding_target(
        wines, KEY_COLUMNS, "quality", ignore=("winery_id", "measured_at")
    )


def wine_holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an exact, reproducible 80/20 split of all wines."""
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    return split_random(wines.select(*KEY_COLUMNS), KEY_COLUMNS)


def wine_three_way_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an exact 64/16/20 split with the same test set as the 80/20 holdout split."""
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    return split_train_val_test(wines.select(*KEY_COLUMNS), KEY_COLUMNS)


def wine_scaler_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each column's mean and scale over wines measured before the training cutoff."""
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    return fit_scaler(wines.filter(_is_train()), WINE_COLUMNS)


def wine_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize all wines with a scaler fitted on those measured before the training cutoff."""
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    scaler = Scaler.of(fit_scaler(wines.filter(_is_train()), WINE_COLUMNS))
    return wines.select(
        *KEY_COLUMNS,
        _is_train().eqNullSafe(True).alias("is_train"),
        scaler.apply_all(WINE_FEATURES).alias("features"),
        scaler.apply("quality").alias("target"),
    )


def embedding_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize each embedding dimension independently."""
    vectors = spark.read.schema(SCHEMAS["embeddings"]).parquet(
        f"{sf_dir}/embeddings.parquet"
    )
    scaler = fit_vector_scaler(vectors, "embedding")
    standardized = apply_vector_scaler(vectors, ["vec_id"], "embedding", scaler)
    return standardized.select("vec_id", "label", "features")


def wine_dataset_prepare(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return train, validation and test sets with standardized features and target."""
    output = output or new_staging_path(spark, "wine-dataset")
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    dataset = prepare_regression(wines, KEY_COLUMNS, WINE_FEATURES, "quality", output)
    return dataset.write_examples(output)


def wine_regressor_fit(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train and reload a regressor, then predict quality for every wine with finite features."""
    output = output or new_staging_path(spark, "wine-model")
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    dataset = prepare_regression(wines, KEY_COLUMNS, WINE_FEATURES, "quality", output)
    train_regressor(dataset, "wine", output)
    checkpoint = ModelStore(spark, f"{output}/model").restore("wine")
    valid_wines = dataset.rows.filter(all_finite(WINE_FEATURES))
    scored = score_regressor(valid_wines, feature_vector(WINE_FEATURES), checkpoint)
    return scored.select(*KEY_COLUMNS, _quality(), "split", "prediction")


def wine_regressor_per_winery(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train one regressor per winery with at least 100 valid wines and report its test error."""
    output = output or new_staging_path(spark, "winery-models")
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    report = train_group_regressors(
        wines, KEY_COLUMNS, "winery_id", WINE_FEATURES, "quality", output
    )
    return report.withColumnRenamed("n_rows", "n_wines")


def wine_settings_search(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Report validation loss for eight hyperparameter combinations and test error for the best."""
    output = output or new_staging_path(spark, "wine-search")
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    dataset = prepare_regression(wines, KEY_COLUMNS, WINE_FEATURES, "quality", output)
    return grid_search_regressor(dataset, "wine", output)


def wine_regressor_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each wine's quality with the latest saved regressor."""
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    checkpoint = load_checkpoint(tensors, "wine")
    scored = score_regressor(wines, feature_vector(WINE_FEATURES), checkpoint)
    return scored.select(*KEY_COLUMNS, _quality(), "prediction")


def wine_checkpoint_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each checkpoint on wines with finite features and quality, and flag the best."""
    wines = spark.read.schema(SCHEMAS["wines"]).parquet(f"{sf_dir}/wines.parquet")
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    valid_wines = wines.filter(all_finite(WINE_COLUMNS))
    examples = repartition_if_needed(valid_wines, KEY_COLUMNS).withColumnRenamed(
        "quality", "target"
    )
    metrics = evaluate_regressors(
        examples, feature_vector(WINE_FEATURES), tensors, "wine"
    )
    mse_window = Window.partitionBy("network").orderBy(F.asc_nulls_last("mse"), "epoch")
    is_best = ((F.row_number().over(mse_window) == 1) & F.col("mse").isNotNull()).alias(
        "is_best"
    )
    return metrics.select("epoch", "n_examples", "mse", "scaled_mse", is_best)
