"""Tests for physical plan shape, which determines the cost of a job on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import NO_BROADCAST_CONF
from trainframe.functions.text import parse_sentiment_label
from trainframe.operators.distribution import SizedTable, repartition_if_needed
from trainframe.operators.scaling import fit_scaler
from trainframe.operators.splits import split_stratified_three_way
from trainframe.operators.tokenizers import build_word_segmenter
from trainframe.operators.vocabulary import compute_token_statistics
from trainframe.plans.text_models import classify_texts
from trainframe.queries import flowers, runs, texts, wines
from trainframe.queries.texts import KEY
from trainframe.sources.checkpoints import load_checkpoint
from trainframe.sources.datasets import parse_labelled_reviews
from trainframe.sources.deliveries import read_input_files
from trainframe.workspace import configured


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        flowers.flower_ordered_batches,
        flowers.species_label_encode,
        wines.wine_three_way_split,
        wines.embedding_standardize,
        texts.review_shuffled_batches,
        texts.review_padded_sequences,
        runs.running_accuracy,
        runs.best_checkpoints,
        runs.prediction_unscale,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_row_udf(
    spark, small_dir, plan_of, query, either_way
):
    slow_operators = "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython"
    assert not re.search(slow_operators, plan_of(query(spark, small_dir)))


def test_raw_text_is_split_and_scored_without_a_shuffle(spark, small_dir, plan_of):
    reviews_df, lexicon_df, vocab_df, tensors_df = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("reviews", "lexicon", "saved_vocab", "saved_tensors")
    )
    labelled_df = reviews_df.withColumn("label", parse_sentiment_label(F.col("label")))
    split_df = split_stratified_three_way(labelled_df, KEY, "label")
    checkpoint = load_checkpoint(tensors_df, "review")
    tokenized_df = build_word_segmenter(lexicon_df)(split_df, KEY, "review")
    plan = plan_of(
        classify_texts(tokenized_df, KEY, checkpoint, SizedTable.measure(vocab_df))
    )
    assert "Exchange" not in plan
    assert plan.count("segment(") == plan.count("predict(") == 1


def test_token_counts_use_partial_hash_aggregation_and_one_shuffle(
    spark, small_dir, plan_of
):
    reviews_df = spark.read.parquet(f"{small_dir}/reviews.parquet")
    segment = build_word_segmenter(spark.read.parquet(f"{small_dir}/lexicon.parquet"))
    plan = plan_of(compute_token_statistics(segment(reviews_df, KEY, "review"), KEY))
    assert "SortAggregate" not in plan and "partial_count" in plan
    assert plan.count("Exchange") == plan.count("segment(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    assert "LessThan(measured_at" in plan_of(wines.wine_scaler_fit(spark, small_dir))
    split_plan = plan_of(texts.review_stratified_split(spark, small_dir))
    assert "ReadSchema: struct<review_id:bigint,label:string>" in split_plan


def test_scaler_builds_feature_array_once_per_row(spark, small_dir, plan_of):
    wines_df = spark.read.parquet(f"{small_dir}/wines.parquet")
    plan = plan_of(fit_scaler(wines_df, ["ph", "alcohol"], ["winery_id"]))
    assert plan.count("array(ph") == 1 and "array<double>" not in plan


def test_file_table_is_scanned_and_decoded_once(spark, small_dir, plan_of):
    files_df = read_input_files(
        spark, f"{small_dir}/csv_files.parquet", "labelled_reviews"
    )
    plan = plan_of(parse_labelled_reviews(files_df))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


def test_no_broadcast_above_threshold(spark, small_dir, plan_of):
    queries = (
        flowers.flower_stratified_split,
        runs.mse_by_epoch,
        texts.review_word_segment,
    )
    with configured(spark, NO_BROADCAST_CONF):
        for query in queries:
            assert "Broadcast" not in plan_of(query(spark, small_dir))


def test_input_with_one_file_per_core_is_not_repartitioned(spark, output):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, cores, 1, cores).write.parquet(output)
    df = spark.read.parquet(output)
    assert repartition_if_needed(df, ["id"]) is df
