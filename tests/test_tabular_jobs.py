"""End-to-end tests for the flower and wine jobs, evaluated on held-out data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from trainframe.plans import jobs
from trainframe.plans.group_models import fit_group_models
from trainframe.queries import files, flowers, wines
from trainframe.sources.checkpoints import ModelStore
from trainframe.sources.tables import FLOWER_FEATURES, WINE_COLUMNS, WINE_FEATURES


def load_finite_rows(data_dir, table, columns):
    return [
        row
        for row in read_table_rows(data_dir, table)
        if plain.all_finite(row, columns)
    ]


def standardize_rows(rows, columns, is_train):
    values = np.array([[row[name] for name in columns] for row in rows])
    train_values = values[np.array(is_train)]
    return ((values - train_values.mean(0)) / train_values.std(0)).tolist()


def three_way_sizes(n):
    n_test = math.ceil(n / 5)
    n_val = math.ceil((n - n_test) / 5)
    return {"train": n - n_test - n_val, "val": n_val, "test": n_test}


def test_flower_dataset(spark, odd_dir, output):
    actual = collect_rows(flowers.flower_dataset_prepare(spark, odd_dir, output))
    split_by_id = {row[0]: row[1] for row in actual}
    all_rows = read_table_rows(odd_dir, "flowers")
    finite_rows = [row for row in all_rows if plain.all_finite(row, FLOWER_FEATURES)]
    valid_rows = [
        r | {"split": split_by_id[r["flower_id"]]}
        for r in finite_rows
        if r["flower_id"] in split_by_id
    ]
    sizes = plain.stratified_sizes(
        [row["species"] for row in finite_rows], three_way=False
    )
    assert Counter((row["split"], row["species"]) for row in valid_rows) == sizes

    class_names = sorted({row["species"] for row in valid_rows})
    features = standardize_rows(
        valid_rows, FLOWER_FEATURES, [row["split"] == "train" for row in valid_rows]
    )
    expected = [
        (row["flower_id"], row["split"], class_names.index(row["species"]), x)
        for row, x in zip(valid_rows, features)
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/classes"),
        zip(class_names, range(len(class_names))),
    )
    assert spark.read.parquet(f"{output}/scaler").count() == 4
    assert spark.read.parquet(f"{output}/set_aside").count() == len(all_rows) - len(
        valid_rows
    )


def test_wine_dataset(spark, odd_dir, output):
    actual = collect_rows(wines.wine_dataset_prepare(spark, odd_dir, output))
    split_by_id = {row[0]: row[1] for row in actual}
    all_rows = read_table_rows(odd_dir, "wines")
    valid_rows = [row for row in all_rows if plain.all_finite(row, WINE_COLUMNS)]
    assert Counter(split_by_id.values()) == three_way_sizes(len(valid_rows))
    values = standardize_rows(
        valid_rows,
        WINE_COLUMNS,
        [split_by_id[row["wine_id"]] == "train" for row in valid_rows],
    )
    expected = [
        (r["wine_id"], split_by_id[r["wine_id"]], x[:-1], x[-1])
        for r, x in zip(valid_rows, values)
    ]
    assert_same_rows(actual, expected)
    expected_rejects = [
        (
            row["wine_id"],
            "no_target" if plain.all_finite(row, WINE_FEATURES) else "missing_feature",
        )
        for row in all_rows
        if row["wine_id"] not in split_by_id
    ]
    assert_same_rows(spark.read.parquet(f"{output}/set_aside"), expected_rejects)


def test_empty_input_produces_empty_dataset_and_no_model(spark, empty_dir):
    assert flowers.flower_dataset_prepare(spark, empty_dir).count() == 0
    assert wines.wine_dataset_prepare(spark, empty_dir).count() == 0
    assert wines.wine_regressor_per_winery(spark, empty_dir).count() == 0
    with pytest.raises(ValueError, match="no complete rows"):
        files.wine_regression_job(spark, empty_dir)


def test_flower_job_learns_to_classify_species(spark, medium_dir, output):
    curves = sorted(
        files.flower_classification_job(spark, medium_dir, output).collect()
    )
    species = [
        row[-1]
        for row in plain.load_csv_records(medium_dir, "flowers")
        if None not in row
    ]
    sizes = Counter(
        split for split, _ in plain.stratified_sizes(species, False).elements()
    )
    assert [row[:3] for row in curves] == [
        (n, sizes["train"], sizes["test"]) for n in range(1, 51)
    ]
    assert curves[-1].train_loss < curves[0].train_loss
    assert curves[-1].test_accuracy >= 0.88
    assert_same_rows(spark.read.parquet(f"{output}/curves"), curves)
    assert_same_rows(
        files.flower_classification_job(spark, medium_dir, output), curves, 0
    )


def test_wine_job_evaluates_best_epoch_on_test_set(spark, medium_dir, output):
    result = files.wine_regression_job(spark, medium_dir, output).first()
    quality = [
        row[-1]
        for row in plain.load_csv_records(medium_dir, "wines")
        if None not in row
    ]
    assert result[:3] == tuple(three_way_sizes(len(quality)).values())
    best_epoch, stop_epoch = plain.early_stop(result.val_losses)
    assert (result.best_epoch, result.last_epoch) == (best_epoch, stop_epoch or 200)
    assert len(result.train_losses) == len(result.val_losses) == result.last_epoch
    assert result.test_mse <= 0.65 * np.var(quality)
    best_epoch_df = spark.read.parquet(f"{output}/curves").where(F.col("is_best"))
    assert collect_rows(best_epoch_df.select("epoch")) == [(best_epoch,)]
    assert ModelStore(spark, f"{output}/model").restore("wine").epoch == best_epoch


@pytest.mark.parametrize(
    "job",
    [jobs.flower_classification, jobs.wine_regression, jobs.own_columns_regression],
)
def test_every_epoch_is_distributed_across_tasks(
    spark, large_dir, output, tasks_per_pass, job
):
    job(spark, f"{large_dir}/csv_files.parquet", output, epochs=2)
    assert len(tasks_per_pass) >= 3 and min(tasks_per_pass) >= 4


def test_fits_one_regressor_per_schema(spark, medium_dir, output):
    result_pdf = files.wine_own_columns_job(spark, medium_dir, output).toPandas()
    headers = {
        file["file_id"]: frozenset(records[0])
        for file in plain.load_csv_files(medium_dir, "wines")
        if (records := plain.decode_and_parse_csv(file["content"], ";")[1])
    }
    groups = [
        group_pdf
        for _, group_pdf in result_pdf.groupby(
            result_pdf.file_id.map(headers), sort=False
        )
    ]
    for group_pdf in groups:
        assert {*group_pdf.n_features} == {len(headers[group_pdf.file_id.iloc[0]]) - 1}
        assert Counter(group_pdf.split) == three_way_sizes(len(group_pdf))
        test_pdf = group_pdf[group_pdf.split == "test"]
        mse = ((test_pdf.prediction - test_pdf.target) ** 2).mean()
        assert group_pdf.test_mse.tolist() == pytest.approx([mse] * len(group_pdf))
        assert len(group_pdf) < 700 or mse <= 0.75 * test_pdf.target.var(ddof=0)
    assert max(map(len, groups)) >= 700
    assert spark.read.parquet(f"{output}/curves").where(
        F.col("is_best")
    ).count() == len(groups)


def test_group_models_support_different_feature_counts(spark, output):
    df = spark.range(402).withColumns(
        {"kind": F.floor(F.col("id") / 200), "target": (F.col("id") % 9).cast("float")}
    )
    df = df.withColumn(
        "features", F.array_repeat("target", F.col("kind").cast("int") + 1)
    )
    reports = []
    for row_limit in (0, 1000):
        settings = {
            "max_solo_rows": row_limit,
            "epochs": 6,
            "learning_rate": 0.02,
            "shards": 2,
        }
        models = fit_group_models(df, ["id"], "kind", output, **settings)
        reports.append(models.report.collect())
    assert_same_rows(*reports, 0)
    predictions_df = models.predict(models.division.rows, ["id"])
    eval_df = predictions_df.where((F.col("split") == "test") | (F.col("kind") == 2))
    mse_df = eval_df.groupBy("kind").agg(
        F.avg((F.col("prediction") - F.col("target")) ** 2)
    )
    assert_same_rows(mse_df, [(row.kind, row.test_mse) for row in reports[0]], 1e-4)


def test_reloaded_classifier_reproduces_reported_test_accuracy(
    spark, medium_dir, output
):
    result_pdf = flowers.flower_classifier_fit(spark, medium_dir, output).toPandas()
    finite_rows = load_finite_rows(medium_dir, "flowers", FLOWER_FEATURES)
    assert sorted(result_pdf.flower_id) == sorted(
        row["flower_id"] for row in finite_rows
    )
    assert (
        result_pdf.predicted_species.notna().all()
        and result_pdf.split[result_pdf.species.isna()].isna().all()
    )
    accuracy = (result_pdf.species == result_pdf.predicted_species)[
        result_pdf.split == "test"
    ].mean()
    assert accuracy >= 0.88
    assert (
        accuracy == max(spark.read.parquet(f"{output}/curves").collect()).test_accuracy
    )


def test_reloaded_regressor_uses_best_epoch_not_last(spark, medium_dir, output):
    result_pdf = wines.wine_regressor_fit(spark, medium_dir, output).toPandas()
    assert len(result_pdf) == len(load_finite_rows(medium_dir, "wines", WINE_FEATURES))
    assert (
        result_pdf.prediction.notna().all()
        and (result_pdf.split.isna() == result_pdf.quality.isna()).all()
    )
    mse_by_split = (
        ((result_pdf.prediction - result_pdf.quality) ** 2)
        .groupby(result_pdf.split)
        .mean()
    )
    variances = result_pdf.quality.astype(float).groupby(result_pdf.split).var(ddof=0)
    assert mse_by_split["test"] <= 0.65 * variances["test"]
    best_row = spark.read.parquet(f"{output}/curves").where(F.col("is_best")).first()
    assert mse_by_split["val"] / variances["train"] == pytest.approx(
        best_row.val_loss, rel=1e-5
    )


def test_hyperparameter_search_evaluates_only_best_trial_on_test_set(
    spark, medium_dir, output
):
    trials = wines.wine_settings_search(spark, medium_dir, output).collect()
    assert len({row[:3] for row in trials}) == 8
    best_trial = min(trials, key=lambda row: row.val_loss)
    for row in trials:
        assert row.val_loss < 0.85 and row.last_epoch == min(200, row.best_epoch + 16)
        assert row.chosen == (row is best_trial) == (row.test_mse is not None)
    assert spark.read.parquet(f"{output}/curves").count() == sum(
        row.last_epoch for row in trials
    )
    checkpoint = ModelStore(spark, f"{output}/model").restore("wine")
    assert checkpoint.tensors["dense2_weight"].shape == (
        best_trial.hidden,
        best_trial.hidden,
    )
    assert best_trial.test_mse <= 0.65 * checkpoint.tensors["target_scale"].item() ** 2


def test_per_winery_regressors_beat_mean_baseline(spark, medium_dir):
    result_pdf = wines.wine_regressor_per_winery(spark, medium_dir).toPandas()
    valid_rows = load_finite_rows(medium_dir, "wines", [*WINE_COLUMNS, "winery_id"])
    assert dict(zip(result_pdf.winery_id, result_pdf.n_wines)) == Counter(
        row["winery_id"] for row in valid_rows
    )
    assert result_pdf[result_pdf.n_wines < 100].iloc[:, 2:].isna().all(axis=None)
    trained_pdf = result_pdf[result_pdf.n_wines >= 100]
    assert (trained_pdf.n_test == np.ceil(trained_pdf.n_wines / 5)).all()
    assert (
        trained_pdf.last_epoch == np.minimum(200, trained_pdf.best_epoch + 16)
    ).all()
    assert trained_pdf.test_mse @ trained_pdf.n_test <= 0.75 * (
        trained_pdf.baseline_mse @ trained_pdf.n_test
    )
