"""Feature preparation, training and scoring queries for the flowers table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import all_finite, predict_class
from trainframe.operators.batches import assign_ordered_batches
from trainframe.operators.distribution import create_small_table, repartition_if_needed
from trainframe.operators.epoch_choice import best_checkpoints
from trainframe.operators.features import (
    feature_vector,
    build_label_dictionary,
    label_encode,
    select_features,
)
from trainframe.operators.scoring import evaluate_classifiers, score_classifier
from trainframe.operators.splits import (
    label_exclusion_reason,
    write_excluded_rows,
    split_stratified,
)
from trainframe.operators.training import fine_tune
from trainframe.plans import jobs
from trainframe.plans.tabular_data import prepare_classification
from trainframe.plans.tabular_models import predict_classes, train_classifier
from trainframe.sources.checkpoints import ModelStore, load_checkpoint
from trainframe.sources.tables import FLOWER_FEATURES, SCHEMAS
from trainframe.workspace import new_staging_path, write_table

KEY = ("flower_id",)

# Species names for class indexes 0, 1 and 2 of the saved flower network.
SAVED_SPECIES = ["brevanta", "olumira", "tessavel"]


def _select_known_species_examples(flowers: DataFrame) -> DataFrame:
    is_valid = all_finite(FLOWER_FEATURES) & F.col("species").isin(SAVED_SPECIES)
    label = F.array_position(F.lit(SAVED_SPECIES), F.col("species")) - 1
    labelled_df = flowers.filter(is_valid).withColumn("label", label)
    return select_features(labelled_df, KEY, FLOWER_FEATURES, "label")


def flower_feature_vectors(
    spark: SparkSession, sf_dir: str, features: Sequence[str] = FLOWER_FEATURES
) -> DataFrame:
    """Return each flower's feature vector and species."""
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    return select_features(flowers, KEY, features, "species")


def flower_stratified_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return an exact 80/20 train/test split, stratified by species."""
    output = output or new_staging_path(spark, "flower-split")
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    split_df = split_stratified(flowers.select(*KEY, "species"), KEY, "species")
    write_excluded_rows(split_df, KEY, label_exclusion_reason("species"), output)
    return split_df.filter(F.col("split").isNotNull())


def flower_ordered_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign flowers to evaluation batches of 16, ordered by ID."""
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    return assign_ordered_batches(flowers.select(*KEY), KEY, 16)


def species_label_encode(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode each flower's species, assigning indexes in sorted name order."""
    output = output or new_staging_path(spark, "species")
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    flowers = flowers.select(*KEY, "species")
    label_dictionary = build_label_dictionary(flowers, "species")
    write_table(label_dictionary.frame, f"{output}/classes")
    encoded_df = label_encode(flowers, KEY, "species", label_dictionary)
    return encoded_df.withColumn(
        "n_classes", F.lit(label_dictionary.n_rows).cast("long")
    )


def flower_dataset_prepare(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return train and test examples with encoded labels and standardized features."""
    output = output or new_staging_path(spark, "flower-dataset")
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    dataset = prepare_classification(flowers, KEY, FLOWER_FEATURES, "species", output)
    examples = dataset.write_examples(output)
    return examples.select(*KEY, "split", "label", "features")


def flower_classifier_fit(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train and reload a classifier, then predict species for flowers with finite features."""
    output = output or new_staging_path(spark, "flower-model")
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    dataset = prepare_classification(flowers, KEY, FLOWER_FEATURES, "species", output)
    train_classifier(dataset, "flower", output)
    valid_df = dataset.rows.filter(all_finite(FLOWER_FEATURES))
    store = ModelStore(spark, f"{output}/model")
    predictions = predict_classes(valid_df, KEY, FLOWER_FEATURES, store, "flower")
    predicted_species = F.col("predicted_class").alias("predicted_species")
    return predictions.select(*KEY, "species", "split", predicted_species)


def flower_cross_validation_job(
    spark: SparkSession, sf_dir: str, output: str | None = None, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return each labelled flower's out-of-fold prediction."""
    output = output or new_staging_path(spark, "flower-folds")
    return jobs.flower_cross_validation(
        spark, f"{sf_dir}/flowers.parquet", output, folds
    )


def flower_classifier_fine_tune(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fine-tune the latest checkpoint for 50 full-batch steps; return loss and accuracy history."""
    output = output or new_staging_path(spark, "flower-model")
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    initial_checkpoint = load_checkpoint(tensors, "flower")
    examples = _select_known_species_examples(flowers).withColumnRenamed(
        "label", "target"
    )
    tuned_checkpoint, history = fine_tune(examples, KEY, initial_checkpoint)
    classes = create_small_table(
        spark, zip(SAVED_SPECIES, range(3)), "class_name string, label bigint"
    )
    ModelStore(spark, output).save(tuned_checkpoint, classes)
    schema = "n_updates int, n_examples bigint, loss double, accuracy double"
    return create_small_table(spark, history, schema)


def flower_classifier_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each flower's logits and predicted species from the latest saved classifier."""
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    checkpoint = load_checkpoint(tensors, "flower")
    scored_df = score_classifier(flowers, feature_vector(FLOWER_FEATURES), checkpoint)
    logit_cols = [
        F.get("logits", i).alias(f"logit_{i}") for i in range(len(SAVED_SPECIES))
    ]
    predicted_species = F.get(F.lit(SAVED_SPECIES), predict_class(F.col("logits")))
    return scored_df.select(
        *KEY, *logit_cols, predicted_species.alias("predicted_species")
    )


def flower_checkpoint_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each checkpoint's accuracy and loss on all labelled flowers and flag the best."""
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(f"{sf_dir}/flowers.parquet")
    tensors = spark.read.schema(SCHEMAS["saved_tensors"]).parquet(
        f"{sf_dir}/saved_tensors.parquet"
    )
    examples = repartition_if_needed(_select_known_species_examples(flowers), KEY)
    metrics_df = evaluate_classifiers(examples, F.col("features"), tensors, "flower")
    flagged_df = best_checkpoints(metrics_df, "accuracy", run="network")
    return flagged_df.select(
        "epoch", "n_examples", "n_correct", "accuracy", "loss", "is_best"
    )
