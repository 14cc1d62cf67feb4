"""End-to-end jobs that read from a `source` location and write tables to an `output` folder.

Unless documented otherwise, a job reads raw CSV with `read_input_files` and reports unparseable
input in `rejected`. Jobs that process the records further write them to `parsed` and report the
excluded ones in `set_aside`. A rerun overwrites the tables of the previous run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.text import parse_sentiment_label
from trainframe.operators.distribution import (
    SizedTable,
    lookup_join,
    create_small_table,
)
from trainframe.operators.metrics import (
    classifier_metrics,
    evaluate_logits,
    regressor_metrics,
)
from trainframe.operators.scoring import score_classifier
from trainframe.operators.splits import (
    SPLITS,
    label_exclusion_reason,
    write_excluded_rows,
    split_stratified,
    split_stratified_three_way,
)
from trainframe.operators.tokenizers import Tokenizer
from trainframe.plans.cross_validation import cross_validate
from trainframe.plans.group_models import fit_group_models, is_complete
from trainframe.plans.tabular_data import prepare_classification, prepare_regression
from trainframe.plans.tabular_models import (
    compute_test_mse,
    train_classifier,
    train_regressor,
)
from trainframe.plans.text_data import TextDataset, build_text_examples
from trainframe.plans.text_models import restore_text_classifier, train_text_classifier
from trainframe.sources import datasets
from trainframe.sources.checkpoints import ModelStore
from trainframe.sources.csv_folders import read_split_folders, split_csv_sink
from trainframe.sources.deliveries import (
    RECORD_KEY,
    write_parsed_records,
    parse_features,
    read_input_files,
)
from trainframe.sources.epoch_journal import EpochJournal
from trainframe.sources.profiles import profile_columns
from trainframe.sources.tables import FLOWER_FEATURES, SCHEMAS, WINE_FEATURES
from trainframe.sources.typed_tables import CsvOptions, infer_columns, parse_typed
from trainframe.workspace import materialize, write_table


def column_profile(
    spark: SparkSession, source: str, output: str, separator: str = ";"
) -> DataFrame:
    """Infer the type of each column in each file and count its numeric, text and missing values."""
    profile, rejected = profile_columns(
        read_input_files(spark, source, "wines"), separator
    )
    write_table(rejected, f"{output}/rejected")
    return profile


def typed_table(
    spark: SparkSession,
    source: str,
    output: str,
    separator: str = ";",
    names: Sequence[str] | None = None,
    fallback: str | None = None,
    tolerance: float = 0,
) -> DataFrame:
    """Load files with arbitrary columns into one table, inferring the schema from all records.

    Writes the inferred types to `columns`. Up to `tolerance` percent of a column's values may not
    match its type; these are preserved in each record's `unplaced` column.
    """
    files = read_input_files(spark, source, "wines")
    csv_options = CsvOptions(separator, names, fallback)
    columns = write_table(
        infer_columns(files, csv_options, tolerance), f"{output}/columns"
    )
    return write_parsed_records(parse_typed(files, columns, csv_options), output)


def flower_classification(
    spark: SparkSession, source: str, output: str, **settings
) -> DataFrame:
    """Train the species classifier and return the training loss and test accuracy per epoch."""
    records = write_parsed_records(
        datasets.parse_flowers(read_input_files(spark, source, "flowers")), output
    )
    dataset = prepare_classification(
        records, RECORD_KEY, FLOWER_FEATURES, "species", output
    )
    return train_classifier(dataset, "flower", output, **settings)


def flower_cross_validation(
    spark: SparkSession, source: str, output: str, folds: int = 5, **settings
) -> DataFrame:
    """Cross-validate the species classifier on `source`, a Parquet table of flowers.

    Returns each flower assigned to a fold, with its fold, predicted species and fold accuracies.
    """
    flowers = spark.read.schema(SCHEMAS["flowers"]).parquet(source)
    predictions = cross_validate(
        flowers, ["flower_id"], FLOWER_FEATURES, "species", output, folds, **settings
    )
    return predictions.withColumnRenamed("predicted_class", "predicted_species")


def wine_regression(
    spark: SparkSession, source: str, output: str, **settings
) -> DataFrame:
    """Train the rating regressor and return one row of split sizes, losses, epochs and test MSE."""
    records = write_parsed_records(
        datasets.parse_wines(read_input_files(spark, source, "wines")), output
    )
    dataset = prepare_regression(records, RECORD_KEY, WINE_FEATURES, "quality", output)
    run = train_regressor(dataset, "wine", output, **settings)
    n_test = dataset.sizes["test"]
    test_mse = compute_test_mse(dataset, "wine", output)
    summary = (run.n_train, run.n_holdout, n_test, run.train_losses, run.holdout_losses)
    schema = (
        "n_train bigint, n_val bigint, n_test bigint, train_losses array<double>, "
        "val_losses array<double>, best_epoch int, last_epoch int, test_mse double"
    )
    return create_small_table(
        spark, [(*summary, run.best_epoch, run.last_epoch, test_mse)], schema
    )


def own_columns_regression(
    spark: SparkSession,
    source: str,
    output: str,
    target: str = "quality",
    features: Sequence[str] | None = None,
    separator: str = ";",
    **settings,
) -> DataFrame:
    """Train regressors that predict `target` from files with arbitrary columns.

    `features` defaults to all other columns. Files are grouped by their feature names, and each
    group with at least three complete records is split, standardized and trained independently.
    Writes `models`, `curves` and `predictions`. Returns each included record with its split, its
    prediction and its group's `test_mse`.
    """
    files = read_input_files(spark, source, "wines")
    records = write_parsed_records(
        parse_features(files, target, features, separator), output
    )
    records = records.withColumn("feature_names", F.to_json("names")).drop("names")
    models = fit_group_models(records, RECORD_KEY, "feature_names", output, **settings)
    reason = F.when(is_complete(), "too_few_in_group").otherwise("missing_value")
    write_excluded_rows(models.division.rows, RECORD_KEY, reason, output)

    predictions = models.predict(
        models.division.rows.dropna(subset="split"), RECORD_KEY
    )
    predictions = predictions.withColumn("n_features", F.size("features")).drop(
        "features"
    )
    predictions = write_table(predictions, f"{output}/predictions")
    test_metrics = regressor_metrics(
        predictions.filter(F.col("split") == "test"), ["feature_names"]
    )
    test_metrics = SizedTable.materialize(
        test_metrics.select("feature_names", F.col("mse").alias("test_mse"))
    )
    scored_df = lookup_join(predictions, test_metrics, "feature_names", RECORD_KEY)
    return scored_df.select(
        *RECORD_KEY, "n_features", "target", "split", "prediction", "test_mse"
    )


def export_review_splits(
    reviews: DataFrame, key: tuple[str, ...], output: str
) -> DataFrame:
    """Split reviews 80/10/10, stratified by raw label, into CSV folders and read them back."""
    split_df = split_stratified_three_way(reviews, key, "label")
    write_excluded_rows(split_df, key, label_exclusion_reason("label"), output)
    split_csv_sink(split_df, ["label", "review"], output)
    return read_split_folders(reviews.sparkSession, ["label", "review"], output)


def review_split(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split raw review files and return the written row counts per split and label, with totals."""
    files = read_input_files(spark, source, "raw_reviews")
    records = write_parsed_records(datasets.parse_raw_reviews(files), output)
    exported_df = export_review_splits(records, RECORD_KEY, output)
    counts = materialize(
        exported_df.groupBy("split", "label").agg(F.count("*").alias("n_rows"))
    )
    sizes = dict.fromkeys(SPLITS, 0) | dict(
        counts.groupBy("split").sum("n_rows").collect()
    )
    size_by_split = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))
    totals = {
        "split_rows": size_by_split[F.col("split")],
        "total_rows": F.lit(sum(sizes.values())),
    }
    return counts.withColumns(
        {name: total.cast("long") for name, total in totals.items()}
    )


def labelled_reviews(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load labelled review files, adding `folder` and parsing `label` to 0, 1 or null."""
    return _ingest_reviews(read_input_files(spark, source, "labelled_reviews"), output)


def _ingest_reviews(files: DataFrame, output: str) -> DataFrame:
    folder = F.split_part("file_name", F.lit("/"), F.lit(-2))
    records = write_parsed_records(
        datasets.parse_labelled_reviews(files).withColumn("folder", folder), output
    )
    # Cast to int so the key can be packed. The cast fails for files over about two billion records.
    conversions = {
        "record_no": F.col("record_no").cast("int"),
        "label": parse_sentiment_label(F.col("label")),
    }
    return records.withColumns(conversions)


def train_sentiment(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: Tokenizer,
    split_by_folder: bool = False,
    **settings,
) -> TextDataset:
    """Train the sentiment classifier, or continue an interrupted run with `resume=True`.

    Records are split 80/10/10 by default. Set `split_by_folder` if the files are already in train,
    test and val folders, as written by `review_split`.
    """

    def load_splits() -> DataFrame:
        records = labelled_reviews(spark, source, output)
        if not split_by_folder:
            return split_stratified_three_way(records, RECORD_KEY, "label")
        if invalid_row := records.filter(~F.col("folder").isin(*SPLITS)).first():
            raise ValueError(f"the folder '{invalid_row.folder}' is none of {SPLITS}")
        return records.withColumn(
            "split", F.when(F.col("label").isNotNull(), F.col("folder"))
        )

    return train_text_classifier(
        spark,
        load_splits,
        RECORD_KEY,
        "review",
        tokenizer,
        "review",
        output,
        **settings,
    )


def review_sentiment(
    spark: SparkSession, source: str, output: str, tokenizer: Tokenizer, **settings
) -> DataFrame:
    """Run `train_sentiment`, then reload the best checkpoint and evaluate it on the test split.

    Returns one row per epoch. Test loss and accuracy are set only for the best checkpoint's epoch.
    """
    dataset = train_sentiment(spark, source, output, tokenizer, **settings)
    checkpoint = ModelStore(spark, f"{output}/model").restore("review")
    test_df = dataset.examples.filter(F.col("split") == "test")
    scored_df = score_classifier(test_df, F.col("indexes"), checkpoint)
    test_metrics = classifier_metrics(evaluate_logits(scored_df)).collect()[0]
    is_best_epoch = F.col("epoch") == checkpoint.epoch
    history = EpochJournal(spark, output).history()
    return history.select(
        "epoch",
        "n_train",
        "n_val",
        F.lit(test_metrics.n_examples + test_metrics.n_skipped)
        .cast("long")
        .alias("n_test"),
        F.lit(dataset.vocabulary.n_rows).cast("long").alias("vocab_size"),
        "train_loss",
        "val_loss",
        "val_accuracy",
        "saved",
        F.when(is_best_epoch, test_metrics.loss).cast("double").alias("test_loss"),
        F.when(is_best_epoch, test_metrics.accuracy_percent)
        .cast("double")
        .alias("test_accuracy"),
    )


def review_train_test(
    spark: SparkSession,
    source: str,
    test_source: str,
    output: str,
    tokenizer: Tokenizer,
    test_dataset: str = "raw_reviews",
    **settings,
) -> DataFrame:
    """Train the sentiment classifier on one set of files and test it on another.

    A stratified 20% of the training records is held out for checkpoint selection. The test files
    are parsed only after training, and their reports are written under `test_files`. If
    `test_source` is a table of input files, `test_dataset` selects which ones to read. Writes
    `predictions`, and returns each labelled record with the reloaded checkpoint's logits and its
    split's loss and accuracy.
    """
    # List the test files before training to fail fast if the location is missing.
    read_input_files(spark, test_source, test_dataset)

    def load_splits() -> DataFrame:
        split_df = split_stratified(
            labelled_reviews(spark, source, output), RECORD_KEY, "label"
        )
        return split_df.replace("test", "val", "split")

    dataset = train_text_classifier(
        spark,
        load_splits,
        RECORD_KEY,
        "review",
        tokenizer,
        "review",
        output,
        **settings,
    )
    checkpoint, vocabulary = restore_text_classifier(
        ModelStore(spark, f"{output}/model"), "review"
    )

    next_file_id = dataset.examples.agg(F.max("file_id")).first()[0] + 1
    reports_dir = f"{output}/test_files"
    test_df = _ingest_reviews(
        read_input_files(spark, test_source, test_dataset, next_file_id), reports_dir
    )
    test_df = test_df.withColumn(
        "split", F.when(F.col("label").isNotNull(), "test")
    ).drop("folder")
    write_excluded_rows(
        test_df, RECORD_KEY, label_exclusion_reason("label"), reports_dir
    )
    test_df, _ = build_text_examples(
        test_df.dropna(subset="split"),
        RECORD_KEY,
        "review",
        tokenizer,
        vocabulary,
        checkpoint.n_inputs,
    )
    scored_df = score_classifier(
        dataset.examples.unionByName(test_df), F.col("indexes"), checkpoint
    )
    scored_df = write_table(
        scored_df.drop("indexes", "n_tokens"), f"{output}/predictions"
    )
    split_metrics = classifier_metrics(evaluate_logits(scored_df), ["split"])
    return scored_df.join(F.broadcast(split_metrics), "split").select(
        "file_id",
        F.col("record_no").cast("long"),
        "label",
        "split",
        F.lit(vocabulary.n_rows).cast("long").alias("vocab_size"),
        *[F.get("logits", position).alias(f"logit_{position}") for position in (0, 1)],
        "loss",
        F.col("accuracy_percent").alias("accuracy"),
    )
