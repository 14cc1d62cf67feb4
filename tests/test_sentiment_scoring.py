"""Tests for checkpoint scoring, evaluation and storage."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from trainframe.operators.scoring import score_classifier
from trainframe.queries import sentiment
from trainframe.sources.checkpoints import ModelStore, load_checkpoint


@pytest.fixture(scope="module")
def logits(odd_dir):
    """Map each checkpoint epoch to the reference logits of all reviews, ordered by ID."""
    sequences = plain.load_sequences(odd_dir)
    checkpoints = plain.load_checkpoints(odd_dir, "review")
    return {
        epoch: plain.conv_logits(tensors, sequences)
        for epoch, tensors in checkpoints.items()
    }


def reference_metrics(reviews, logits):
    """Return the labelled review count, correct prediction count, accuracy (%) and mean loss."""
    pairs = [
        (r["sentiment"], z)
        for r, z in zip(reviews, logits)
        if r["sentiment"] is not None
    ]
    if not pairs:
        return 0, 0, None, None
    labels, logits = map(np.array, zip(*pairs))
    n_correct = int(np.sum(logits.argmax(1) == labels))
    return (
        len(pairs),
        n_correct,
        100 * n_correct / len(pairs),
        plain.cross_entropy_losses(logits, labels).mean(),
    )


def test_scoring_uses_latest_checkpoint(spark, odd_dir, logits):
    review_logits = zip(plain.reviews(odd_dir), logits[max(logits)])
    expected = [
        (review["review_id"], *z, int(z[1] > z[0])) for review, z in review_logits
    ]
    assert_same_rows(sentiment.review_cnn_score(spark, odd_dir), expected)


def test_evaluation_by_hotel(spark, odd_dir, logits):
    pairs_by_hotel = defaultdict(list)
    for review, z in zip(plain.reviews(odd_dir), logits[max(logits)]):
        pairs_by_hotel[review["hotel_id"]].append((review, z))
    expected = [
        (hotel, len(pairs), *reference_metrics(*zip(*pairs)))
        for hotel, pairs in pairs_by_hotel.items()
    ]
    assert_same_rows(sentiment.review_evaluation_by_hotel(spark, odd_dir), expected)


def test_best_checkpoint_replaces_published_checkpoint(spark, odd_dir, logits, output):
    tensors_df = spark.read.parquet(f"{odd_dir}/saved_tensors.parquet")
    saved_vocab_df = spark.read.parquet(f"{odd_dir}/saved_vocab.parquet")
    store = ModelStore(spark, output)
    stale_checkpoint = load_checkpoint(tensors_df, "review")
    store.publish(replace(stale_checkpoint, epoch=99))
    metrics_by_epoch = {
        epoch: reference_metrics(plain.reviews(odd_dir), z)
        for epoch, z in logits.items()
    }
    n_correct = {epoch: metrics[1] for epoch, metrics in metrics_by_epoch.items()}
    saved_epochs = [
        e
        for e in n_correct
        if all(n_correct[e] > n for other, n in n_correct.items() if other < e)
    ]
    expected = [
        (e, *metrics, e in saved_epochs, e == saved_epochs[-1])
        for e, metrics in metrics_by_epoch.items()
    ]
    assert_same_rows(
        sentiment.review_checkpoint_selection(spark, odd_dir, output), expected
    )
    published = store.restore("review")
    assert published.epoch == saved_epochs[-1]
    vocab_df = store.dictionary(published, "token", "token_index")
    assert_same_rows(vocab_df, saved_vocab_df)


def test_empty_input_publishes_no_checkpoint(spark, empty_dir, output):
    actual = collect_rows(
        sentiment.review_checkpoint_selection(spark, empty_dir, output)
    )
    assert {row[1:] for row in actual} == {(0, 0, None, None, False, False)}
    with pytest.raises(LookupError):
        ModelStore(spark, output).restore("review")
    estimates = collect_rows(sentiment.approx_checkpoint_accuracy(spark, empty_dir))
    assert sorted(estimates) == sorted((row[0], 0, 0, None) for row in actual)


def test_sampled_accuracy(spark, odd_dir, logits):
    exact_metrics = {
        epoch: reference_metrics(plain.reviews(odd_dir), z)
        for epoch, z in logits.items()
    }
    expected_unsampled = [
        (epoch, n, n, accuracy) for epoch, (n, _, accuracy, _) in exact_metrics.items()
    ]
    assert_same_rows(
        sentiment.approx_checkpoint_accuracy(spark, odd_dir), expected_unsampled
    )
    for row in sentiment.approx_checkpoint_accuracy(
        spark, odd_dir, sample_size=400
    ).collect():
        assert (row.n_examples, row.n_sampled) == (exact_metrics[row.epoch][0], 400)
        assert row.accuracy == pytest.approx(exact_metrics[row.epoch][2], abs=7)


def test_random_inputs_produce_two_finite_logits(spark, odd_dir, either_way):
    actual = sentiment.review_network_smoke_check(spark, odd_dir).collect()
    inputs = np.array(
        [x for _, x in sorted({(row.input_no, tuple(row.inputs)) for row in actual})]
    )
    assert inputs.shape == (20, 60) and len(np.unique(inputs, axis=0)) == 20
    assert abs(inputs.mean()) < 0.15 and abs(inputs.std() - 1) < 0.15
    expected = [
        (epoch, input_no, list(inputs[input_no]), 2, *z)
        for epoch, tensors in plain.load_checkpoints(odd_dir, "review").items()
        for input_no, z in enumerate(plain.conv_logits(tensors, inputs))
    ]
    assert_same_rows(actual, expected)


def test_scoring_propagates_nulls_and_rejects_wrong_vector_length(spark, small_dir):
    tensors_df = spark.read.parquet(f"{small_dir}/saved_tensors.parquet")
    checkpoint = load_checkpoint(tensors_df, "flower")
    vectors = [(None,), ([1.0, None, 1.0, 1.0],), ([1.0] * 4,), ([1.0],)]
    df = spark.createDataFrame(vectors, "x array<float>")
    accepted_df = df.filter(F.col("x").isNull() | (F.size("x") == 4))
    scored_df = score_classifier(accepted_df, F.col("x"), checkpoint)
    assert [row.logits is None for row in scored_df.collect()] == [True, True, False]
    with pytest.raises(Exception, match="takes 4 inputs"):
        score_classifier(df.filter(F.size("x") == 1), F.col("x"), checkpoint).collect()


def test_checkpoints_round_trip_exactly(spark, odd_dir, output):
    rows = read_table_rows(odd_dir, "saved_tensors")
    vocab_sizes = {"review": len(read_table_rows(odd_dir, "saved_vocab"))}
    expected = [
        (
            r["network"],
            r["tensor"],
            r["epoch"],
            r["shape"],
            r["numbers"],
            vocab_sizes.get(r["network"]),
        )
        for r in rows
        if r["epoch"]
        == max(other["epoch"] for other in rows if other["network"] == r["network"])
    ]
    for _ in range(2):
        assert_same_rows(
            sentiment.checkpoint_store_restore(spark, odd_dir, output), expected, 0
        )


def test_save_overwrites_only_target_checkpoint(spark, small_dir, output):
    tensors_df = spark.read.parquet(f"{small_dir}/saved_tensors.parquet")
    store = ModelStore(spark, output)
    tensors_df = tensors_df.filter(F.col("network") != "review")
    store.save_all(tensors_df, {"flower": spark.createDataFrame([("old", 0)])})
    latest = store.restore("flower")
    store.save(
        replace(latest, tensors={"only": np.ones(2)}),
        spark.createDataFrame([("new", 0)]),
    )

    is_other_checkpoint = f"network <> 'flower' or epoch <> {latest.epoch}"
    assert list(store.restore("flower", latest.epoch).tensors) == ["only"]
    assert collect_rows(store.dictionary(latest, "name", "number")) == [("new", 0)]
    assert_same_rows(
        store.tensors().filter(is_other_checkpoint),
        tensors_df.filter(is_other_checkpoint),
        0,
    )
    for network, epoch in (("flower", 1000), ("review", None)):
        with pytest.raises(LookupError, match="no checkpoint"):
            store.restore(network, epoch)


def test_publish_preserves_other_networks_and_leaves_tensors_intact_on_failure(
    spark, small_dir, output
):
    tensors_df = spark.read.parquet(f"{small_dir}/saved_tensors.parquet")
    store = ModelStore(spark, output)
    store.save_all(tensors_df, {})
    first_checkpoint = store.restore("review", store.epochs("review")[0])
    store.publish(first_checkpoint)
    expected_df = tensors_df.filter(
        (F.col("network") != "review") | (F.col("epoch") == first_checkpoint.epoch)
    )
    assert_same_rows(store.tensors(), expected_df, 0)
    assert (
        store.latest().filter(F.col("network") == "review").first().epoch
        == first_checkpoint.epoch
    )

    failing_df = spark.range(1).select(F.raise_error("disk full").cast("string"), "id")
    for epoch in (first_checkpoint.epoch, 99):
        with pytest.raises(Exception, match="disk full"):
            store.publish(replace(first_checkpoint, epoch=epoch), failing_df)
    assert_same_rows(store.tensors(), expected_df, 0)
