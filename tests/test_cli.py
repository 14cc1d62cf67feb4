"""Tests for the command-line interface, using synthetic CSV files."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from trainframe import workspace
from trainframe.cli import main


def test_sentiment_job_reads_exported_split_folders(spark, tmp_path):
    lines = [f"{n % 2},{'很好 nice' if n % 2 else '太差'}" for n in range(60)]
    (tmp_path / "reviews.csv").write_text("\n".join(["y,body", *lines]), "utf-8")
    main(["review-split", str(tmp_path / "reviews.csv"), str(tmp_path / "split")])
    splits_dir = str(tmp_path / "split" / "splits")
    Path(splits_dir, "val", "extra.csv").write_bytes(
        "情感,评论\n正面,很好\n中性,一般\n".encode("gbk")
    )
    command = [
        "review-sentiment",
        splits_dir,
        str(tmp_path / "model"),
        "--split-by-folder",
    ]
    main([*command, "--epochs", "2"])
    result = spark.read.parquet(str(tmp_path / "model" / "result")).collect()
    assert sorted(row[:4] for row in result) == [(1, 48, 7, 6), (2, 48, 7, 6)]
    Path(splits_dir, "stray.csv").write_text("label,text\n1,a\n")
    with pytest.raises(ValueError, match="'splits' is none of"):
        main(command)


def test_regression_with_custom_column_names(spark, tmp_path, output):
    lines = [f"{n % 7},{n % 7 * 2 + 1},note" for n in range(200)]
    (tmp_path / "red.csv").write_text("\n".join(["fixed acidity,pH,remark", *lines]))
    column_args = ["--separator", ",", "--target", "pH", "--features", "fixed acidity"]
    training_args = [
        "--hidden",
        "8",
        "--dropout",
        "0",
        "--weight-decay",
        "0",
        "--patience",
        "3",
    ]
    main(
        [
            "own-columns-regression",
            str(tmp_path / "red.csv"),
            output,
            *column_args,
            *training_args,
        ]
    )
    result = spark.read.parquet(f"{output}/result").collect()
    assert len(result) == 200 and result[0].n_features == 1 and result[0].test_mse < 1
    models_df = spark.read.parquet(f"{output}/models")
    assert models_df.filter(F.col("shape") == F.lit([8, 1])).count() == 1


def test_separate_train_and_test_files(spark, tmp_path, output):
    lines = [f"{n % 2},{'很好 nice' if n % 2 else '太差'}" for n in range(60)]
    (tmp_path / "a.csv").write_text("\n".join(["label,text", *lines]), "utf-8")
    (tmp_path / "b.csv").write_bytes(
        "评论,情感\n太差,负面\n新新,正面\n一般,中性\n".encode("gbk")
    )
    train_path = str(tmp_path / "a.csv")
    training_args = ["--length", "9", "--epochs", "3", "--shards", "2"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["review-train-test", train_path, str(tmp_path / "none.csv"), output])
    assert not Path(output).exists()
    main(
        [
            "review-train-test",
            train_path,
            str(tmp_path / "b.csv"),
            output,
            *training_args,
        ]
    )
    counts_df = (
        spark.read.parquet(f"{output}/result")
        .groupBy("file_id", "split", "vocab_size")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (1, "train", 8, 48),
        (1, "val", 8, 12),
        (2, "test", 8, 2),
    ]
    assert spark.read.parquet(f"{output}/test_files/set_aside").count() == 1


def test_lists_and_runs_queries(spark, small_dir, output, capsys):
    main(["list"])
    assert "early_stopping" in capsys.readouterr().out
    main(["query", "species_label_encode", small_dir, output])
    n_classes = spark.read.parquet(f"{output}/classes").count()
    assert spark.read.parquet(f"{output}/result").first().n_classes == n_classes


@pytest.mark.parametrize(
    "query, folder",
    [
        ("species_label_encode", "classes"),
        ("review_split_export", "splits"),
        ("checkpoint_store_restore", "checkpoints"),
    ],
)
def test_does_not_overwrite_externally_written_folder(
    spark, small_dir, output, query, folder
):
    existing_file = Path(output, folder, "precious.txt")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError, match="not written by this library"):
        main(["query", query, small_dir, output])
    assert existing_file.read_text() == "keep"


def test_staging_path_is_under_checkpoint_dir(spark):
    assert workspace.new_staging_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
