"""End-to-end tests for the review jobs, including interrupted and resumed runs."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from trainframe.operators.tokenizers import tokenize
from trainframe.plans import jobs
from trainframe.queries import files, sentiment
from trainframe.sources.checkpoints import ModelStore
from trainframe.sources.epoch_journal import EpochJournal

HISTORY_COLUMNS = [
    "epoch",
    "n_train",
    "train_loss",
    "val_loss",
    "val_accuracy",
    "saved",
]


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def loss_and_accuracy(logits, labels) -> tuple[float, float]:
    labels = np.asarray(labels)
    return plain.cross_entropy_losses(logits, labels).mean(), 100 * np.mean(
        logits.argmax(1) == labels
    )


def test_split_job_overwrites_incomplete_export(spark, small_dir, odd_dir, output):
    files.review_split_job(spark, small_dir, output)
    for stale_dir in ("train", "split=val"):
        Path(output, "splits", stale_dir).mkdir(exist_ok=True)
        Path(output, "splits", stale_dir, "part-old.csv").write_text(
            "label,review\n1,stale\n"
        )
    Path(output, "notes.txt").write_text("not the job's")
    labels = [row[2] for row in plain.load_csv_records(odd_dir, "raw_reviews")]
    sizes = plain.stratified_sizes(labels, three_way=True)
    totals = Counter(split for split, _ in sizes.elements())
    expected = [
        (*group, n, totals[group[0]], sizes.total()) for group, n in sizes.items()
    ]
    assert_same_rows(files.review_split_job(spark, odd_dir, output), expected)
    assert (
        spark.read.parquet(f"{output}/set_aside").count() == len(labels) - sizes.total()
    )
    assert Path(output, "notes.txt").exists()


def test_resumed_sentiment_job_matches_uninterrupted_run(spark, medium_dir, output):
    uninterrupted_df = files.review_sentiment_job(spark, medium_dir, output)
    history = sorted(uninterrupted_df.collect())
    labels = [
        plain.SENTIMENT_LABELS.get(r[2])
        for r in plain.load_csv_records(medium_dir, "labelled_reviews")
    ]
    sizes = Counter(
        split for split, _ in plain.stratified_sizes(labels, True).elements()
    )
    assert {row[1:4] for row in history} == {
        (sizes["train"], sizes["val"], sizes["test"])
    }
    assert history[-1].train_loss < history[0].train_loss
    accuracies = [0] + [row.val_accuracy for row in history]
    is_new_best = [accuracies[n] > max(accuracies[:n]) for n in range(1, 11)]
    assert [row.saved for row in history] == is_new_best
    store = ModelStore(spark, f"{output}/model")
    best_checkpoint = store.restore("review")
    assert best_checkpoint.epoch == accuracies.index(max(accuracies))
    assert [row.epoch for row in history if row.test_accuracy is not None] == [
        best_checkpoint.epoch
    ]
    assert (
        store.dictionary(best_checkpoint, "token", "index").count()
        == history[0].vocab_size
    )

    test_pdf = (
        spark.read.parquet(f"{output}/examples")
        .where(F.col("split") == "test")
        .toPandas()
    )
    tensors = {
        name: tensor.astype(float) for name, tensor in best_checkpoint.tensors.items()
    }
    logits = plain.conv_logits(tensors, np.stack(test_pdf.indexes).astype(float))
    assert history[best_checkpoint.epoch - 1][-2:] == pytest.approx(
        loss_and_accuracy(logits, test_pdf.label)
    )

    resumed_df = files.review_sentiment_job_resume(
        spark, medium_dir, f"{output}-resumed"
    )
    assert_same_rows(
        resumed_df.select(HISTORY_COLUMNS), uninterrupted_df.select(HISTORY_COLUMNS), 0
    )
    assert [row.attempt for row in sorted(resumed_df.collect())] == [1] * 4 + [2] * 6
    mtimes_before = get_modification_times(Path(f"{output}-resumed"))
    rerun_df = files.review_sentiment_job_resume(spark, medium_dir, f"{output}-resumed")
    assert_same_rows(rerun_df, resumed_df, 0)
    assert get_modification_times(Path(f"{output}-resumed")) == mtimes_before


def test_sentiment_job_beats_majority_baseline_by_eight_points_on_10k_records(
    spark, large_dir, output
):
    best_row = files.review_sentiment_job(spark, large_dir, output).dropna().first()
    examples_df = spark.read.parquet(f"{output}/examples")
    labels = examples_df.where(F.col("split") == "test").toPandas().label
    assert best_row.n_train + best_row.n_val + best_row.n_test >= 10_000
    assert best_row.test_accuracy >= 100 * labels.value_counts(normalize=True).max() + 8


def test_separate_test_files_are_scored_with_best_checkpoint(spark, medium_dir, output):
    result_pdf = files.review_train_test_files_job(spark, medium_dir, output).toPandas()
    labels = [
        plain.SENTIMENT_LABELS.get(r[2])
        for r in plain.load_csv_records(medium_dir, "labelled_reviews")
    ]
    train_val_pdf = result_pdf[result_pdf.split != "test"]
    test_pdf = result_pdf[result_pdf.split == "test"]
    sizes = Counter(
        zip(train_val_pdf.split.replace("val", "test"), train_val_pdf.label)
    )
    assert sizes == plain.stratified_sizes(labels, three_way=False)
    assert {*test_pdf.file_id} <= {
        f["file_id"] for f in plain.load_csv_files(medium_dir, "raw_reviews")
    }
    for _, split_pdf in result_pdf.groupby("split"):
        expected = loss_and_accuracy(
            split_pdf[["logit_0", "logit_1"]].to_numpy(), split_pdf.label
        )
        assert_same_rows({*zip(split_pdf.loss, split_pdf.accuracy)}, [expected])
    best_accuracy = max(
        row.val_accuracy for row in EpochJournal(spark, output).history().collect()
    )
    assert result_pdf[result_pdf.split == "val"].accuracy.iloc[0] == pytest.approx(
        best_accuracy
    )
    assert (
        test_pdf.accuracy.iloc[0]
        >= 100 * test_pdf.label.value_counts(normalize=True).max() + 8
    )


def test_resume_ignores_partially_written_epoch(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_job(name, source=f"{small_dir}/csv_files.parquet", **options):
        output = str(tmp_path / name)
        options = {"epochs": 3} | options
        return collect_rows(
            jobs.review_sentiment(spark, source, output, tokenize, **options)
        )

    def crash_in_second_epoch(
        journal, state, attempt, original_record=EpochJournal.record
    ):
        if state.last_epoch < 2:
            return original_record(journal, state, attempt)
        # Simulate an interrupted write with a truncated Parquet file.
        partial_dir = Path(journal.path, "epoch-000002-trained-000003")
        partial_dir.mkdir()
        (partial_dir / "part-0.parquet").write_bytes(b"PAR1")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(EpochJournal, "record", crash_in_second_epoch)
        run_job("stopped")
    uninterrupted_rows = run_job("undisturbed")
    assert_same_rows(
        run_job("stopped", source="is not read again", resume=True),
        uninterrupted_rows,
        0,
    )

    mtimes_before = get_modification_times(tmp_path / "stopped")
    assert_same_rows(run_job("stopped", resume=True), uninterrupted_rows, 0)
    with pytest.raises(ValueError, match="other settings"):
        run_job("stopped", resume=True, learning_rate=0.5)
    assert get_modification_times(tmp_path / "stopped") == mtimes_before

    store = ModelStore(spark, str(tmp_path / "stopped" / "model"))
    best_checkpoint = store.restore("review")
    store.publish(replace(best_checkpoint, epoch=99))
    assert_same_rows(run_job("stopped", resume=True), uninterrupted_rows, 0)
    assert store.epochs("review") == [best_checkpoint.epoch]
    assert len(run_job("stopped", epochs=1)) == 1


def test_each_epoch_takes_one_pass_and_resume_repeats_no_passes(
    spark, small_dir, tmp_path, monkeypatch, tasks_per_pass
):
    def run_job(name):
        source = f"{small_dir}/csv_files.parquet"
        output = str(tmp_path / name)
        jobs.train_sentiment(spark, source, output, tokenize, resume=True, epochs=3)
        return EpochJournal(spark, output).history()

    def crash_after_each_pass(
        journal, state, attempt, original_record=EpochJournal.record
    ):
        original_record(journal, state, attempt)
        raise OSError("stopped")

    uninterrupted_df = run_job("undisturbed")
    assert len(tasks_per_pass) == 4
    monkeypatch.setattr(EpochJournal, "record", crash_after_each_pass)
    for _ in range(4):
        with pytest.raises(OSError, match="stopped"):
            run_job("stopped")
    resumed_df = run_job("stopped")
    assert len(tasks_per_pass) == 8
    assert_same_rows(
        resumed_df.select(HISTORY_COLUMNS), uninterrupted_df.select(HISTORY_COLUMNS), 0
    )
    assert_same_rows(resumed_df.select("epoch", "attempt"), [(1, 1), (2, 2), (3, 3)])


def test_cnn_beats_majority_baseline(spark, medium_dir, output):
    result_pdf = sentiment.review_cnn_fit(spark, medium_dir, output).toPandas()
    reviews_by_id = {
        review["review_id"]: review for review in read_table_rows(medium_dir, "reviews")
    }
    assert sorted(result_pdf.review_id) == sorted(reviews_by_id)
    assert (result_pdf.split.isna() == result_pdf.label.isna()).all()
    texts = result_pdf.review_id.map(
        lambda review_id: reviews_by_id[review_id]["review"] or ""
    )
    assert (result_pdf.predicted.groupby(texts).nunique() == 1).all()
    test_pdf = result_pdf[result_pdf.split == "test"]
    accuracy = (
        (result_pdf.predicted == result_pdf.label).groupby(result_pdf.split).mean()
    )
    assert accuracy["test"] >= test_pdf.label.value_counts(normalize=True).max() + 0.05
    best_accuracy = max(
        row.val_accuracy for row in EpochJournal(spark, output).history().collect()
    )
    assert 100 * accuracy["val"] == pytest.approx(best_accuracy)
