"""Tests for distributed training on small synthetic tables."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import (
    assert_same_rows,
    create_regression_df,
    collect_rows,
    read_table_rows,
)
from trainframe.functions.numbers import seeded_hash
from trainframe.kernels.descent import ModelReplica, train_epoch
from trainframe.kernels.runs import Run, Shard, visit
from trainframe.operators import group_training, shards, training
from trainframe.operators.group_training import fit_groups
from trainframe.plans.group_models import train_group_regressors
from trainframe.queries import flowers
from trainframe.sources.checkpoints import ModelStore
from trainframe.sources.tables import FLOWER_FEATURES
from trainframe.workspace import configured


def examples(spark, n_rows):
    split = F.lit(["train", "train", "train", "val", "test"])[F.col("id") % 5].alias(
        "split"
    )
    features = F.array("a", "b").alias("features")
    return create_regression_df(spark, n_rows).select(
        "id", split, features, F.col("y").alias("target")
    )


def test_single_shard_matches_sequential_training(spark):
    recipe = training.regressor_recipe(2, epochs=5)
    df = examples(spark, 200)
    grouped_pdf = df.orderBy("id").toPandas().groupby("split")
    splits = {
        name: (np.stack(g.features).astype("f"), g.target.to_numpy())
        for name, g in grouped_pdf
    }
    local_run = Run.start(recipe, 120, 40, 1)
    while not local_run.is_over:
        local_run.advance(*visit([(local_run, Shard(0, splits))]))
    assert (training.fit(df, ["id"], recipe, shards=1).state == local_run.state).all()


def test_shard_states_are_averaged_after_every_epoch(spark, tasks_per_pass):
    recipe = training.regressor_recipe(2, epochs=8, shards=4)
    df = examples(spark, 1000)
    train_df = df.where(F.col("split") == "train")
    train_df = train_df.withColumn("shard", F.pmod(seeded_hash(0, "shard", "id"), 4))
    state, losses = Run.start(recipe, 600, 200, 4).state, []
    for epoch in range(1, 9):
        avg_state, loss = 0.0, 0.0
        for shard_id, shard_pdf in train_df.orderBy("id").toPandas().groupby("shard"):
            shard_state = state[:, None].copy()
            rng = np.random.default_rng([0, epoch, shard_id])
            data = np.stack(shard_pdf.features).astype("f"), shard_pdf.target.to_numpy()
            replica = ModelReplica(*data, rng, 5 * (epoch - 1), 0.001, 1e-4, 0.3)
            loss += train_epoch(
                recipe.network, recipe.loss, 32, shard_state, [replica]
            )[0]
            avg_state += shard_state[:, 0].astype(float) * (len(shard_pdf) / 600)
        state, losses = avg_state.astype("f"), [*losses, loss / 600]
    run = training.fit(df, ["id"], recipe)
    assert run.train_losses == losses and (run.state == state).all()
    assert tasks_per_pass == [4] * 9
    search_runs = training.init_runs({"train": 600, "val": 200}, [recipe] * 5)
    training.train_search_runs(df, ["id"], search_runs)
    assert all(
        run.train_losses == losses and (run.state == state).all() for run in search_runs
    )


def test_pass_reads_only_required_splits(spark):
    run = Run.start(
        training.text_recipe(8, vocab_size=80, input_size=1.0, epochs=1), 60, 20, 2
    )
    assert run.recipe.input_size == 1 and run.splits_due == {"train"}
    run.advance(np.ones(run.visit_size))

    def count_rows(task_shards):
        return [
            np.array([sum(map(shard.rows, shard.splits))], float)
            for shard in task_shards
        ]

    with shards.sharded(examples(spark, 100), ["id"], 2) as dataset:
        assert dataset.total(count_rows, run.splits_due) == 20


def test_many_shards_converge_and_are_deterministic_across_partitionings(spark):
    recipe = training.regressor_recipe(2, epochs=4, learning_rate=0.01)
    df = examples(spark, 20_000)
    first_run = training.fit(df, ["id"], recipe, shards=shards.FAN_IN + 3)
    assert first_run.best_loss < 0.2
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, conf_overrides):
        second_run = training.fit(
            df.repartition(5), ["id"], recipe, shards=shards.FAN_IN + 3
        )
    assert first_run.train_losses == second_run.train_losses
    assert (first_run.best_weights == second_run.best_weights).all()


def test_clearing_cache_after_each_epoch_does_not_change_result(spark):
    recipe = training.regressor_recipe(2, epochs=3)
    df = examples(spark, 1000)
    runs = training.init_runs({"train": 600, "val": 200}, [recipe], shards=4)
    training.train(df, ["id"], runs, on_progress=lambda run: spark.catalog.clearCache())
    assert (runs[0].state == training.fit(df, ["id"], recipe, shards=4).state).all()


def test_runs_sharing_passes_are_independent(spark):
    df = examples(spark, 1000)
    recipes = [
        training.regressor_recipe(2, hidden, epochs=n) for hidden, n in ((4, 2), (8, 6))
    ]
    runs = training.init_runs({"train": 600, "val": 200}, recipes, shards=2)
    training.train(df, ["id"], runs)
    assert runs[0].last_epoch == 2
    assert (
        runs[1].holdout_losses == training.fit(df, ["id"], recipes[1], 2).holdout_losses
    )


def test_hyperparameter_search_trains_networks_concurrently(spark, monkeypatch):
    df = examples(spark, 1000)
    split_sizes = {"train": 600, "val": 200}
    recipes = [
        training.regressor_recipe(2, *params, epochs=2)
        for params in ((4, 0), (8, 0), (4, 0.3))
    ]
    sequential_runs, search_runs = (
        training.init_runs(split_sizes, recipes, shards=3) for _ in range(2)
    )
    training.train(df, ["id"], sequential_runs)
    barrier = Barrier(2, timeout=120)
    original_total = shards.ShardedDataset.total

    def total_after_barrier(*args):
        barrier.wait()
        return original_total(*args)

    monkeypatch.setattr(shards.ShardedDataset, "total", total_after_barrier)
    training.train_search_runs(df, ["id"], search_runs)
    assert [run.to_row() for run in search_runs] == [
        run.to_row() for run in sequential_runs
    ]


def test_each_example_is_counted_once_with_multiple_shards_per_task(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_TASKS", shards.FAN_IN + 3)
    df = examples(spark, 500).withColumn("target", F.col("id"))

    def sum_targets(task_shards):
        return [
            y.sum(keepdims=True)
            for shard in task_shards
            for _, y in shard.splits.values()
        ]

    with shards.sharded(df, ["id"], 400) as dataset:
        total = dataset.total(sum_targets)
    assert total.sum() == sum(range(500))
    assert not dataset.packed.storageLevel.useMemory


def test_task_processes_one_shard_at_a_time_for_large_network(spark, monkeypatch):
    original_unpack = shards.unpack

    def unpack_single_shard(batch):
        assert len(batch) == 1
        return original_unpack(batch)

    def make_row_counter(runs):
        def count_train_rows(task_shards):
            (shard,) = task_shards
            return [np.full(runs[0][0].visit_size, float(shard.rows("train")))]

        return count_train_rows

    monkeypatch.setattr(shards, "shards_per_task", lambda count: count)
    monkeypatch.setattr(shards, "unpack", unpack_single_shard)
    monkeypatch.setattr(training, "_visit_all", make_row_counter)
    wide_df = examples(spark, 1000).withColumn(
        "features", F.array_repeat(F.lit(1.0), 2000)
    )
    run = Run.start(training.text_recipe(8, vocab_size=80, epochs=1), 600, 200, 3)
    training.train(wide_df, ["id"], [run], views=[None])
    assert run.train_losses == [1]


@pytest.mark.parametrize("n_rows", [1, 10**4, 10**8, 10**12])
def test_default_shard_count_bounds_shard_size(n_rows):
    assert (
        n_rows / shards.default_shard_count(n_rows, 60) * 60 * 4
        <= shards.MAX_SHARD_BYTES
    )


def test_training_rejects_invalid_examples(spark):
    recipe = training.regressor_recipe(2, epochs=20)
    df = examples(spark, 50)
    with pytest.raises(ValueError, match="needs rows"):
        training.fit(df.where(F.col("split") != "val"), ["id"], recipe)
    with pytest.raises(Exception, match="missing feature or target"):
        training.fit(df.withColumn("target", F.nullif("id", F.lit(7))), ["id"], recipe)
    corrupted_target = F.when(F.col("split") == "val", float("inf")).otherwise(
        F.col("target")
    )
    run = training.fit(df.withColumn("target", corrupted_target), ["id"], recipe)
    with pytest.raises(RuntimeError, match="no epoch"):
        training.checkpoint_from_run(run, "hopeless")


def test_fit_groups_matches_standalone_training_for_any_group_size(
    spark, either_way, tasks_per_pass
):
    skewed_group = F.when(F.col("id") < 5000, "hot").when(F.col("id") < 6600, "warm")
    df = examples(spark, 6800).withColumn("group", skewed_group.otherwise("cold"))
    recipe = training.regressor_recipe(2, epochs=3)
    runs_by_group = {
        row.group: row
        for row in fit_groups(df, ["id"], "group", recipe, 1000).collect()
    }
    sizes = {name: (row.n_test, row.n_shards) for name, row in runs_by_group.items()}
    assert sizes == {"hot": (1000, 2), "warm": (320, 2), "cold": (40, 1)}
    assert_same_rows(
        fit_groups(df, ["id"], "group", recipe, 32_768), runs_by_group.values(), 0
    )
    assert tasks_per_pass == [2] * 10
    for name, row in runs_by_group.items():
        standalone_run = training.fit(df.where(F.col("group") == name), ["id"], recipe)
        assert row.holdout_losses == standalone_run.holdout_losses
        assert row.best_weights == standalone_run.best_weights.tolist()


def test_plan_size_estimate_for_large_groups_does_not_compound(spark, monkeypatch):
    estimates = []

    def spy_add_in_tree(vectors_df, *args):
        plan = vectors_df._jdf.queryExecution().optimizedPlan()
        estimates.append(int(str(plan.stats().sizeInBytes())))
        return shards.add_in_tree(vectors_df, *args)

    monkeypatch.setattr(group_training, "add_in_tree", spy_add_in_tree)
    is_corrupted = (F.col("id") < 100) & (F.col("split") == "val")
    corrupted_target = F.when(is_corrupted, float("inf")).otherwise(F.col("target"))
    df = examples(spark, 200).withColumns(
        {"group": F.col("id") < 100, "target": corrupted_target}
    )
    recipe = training.regressor_recipe(2, epochs=5, patience=1)
    run_rows = fit_groups(df, ["id"], "group", recipe, max_solo_rows=0).collect()
    assert {row.group: row.last_epoch for row in run_rows} == {True: 3, False: 5}
    # The actual size of the shards is known only after the first pass has cached them.
    assert len(estimates) == 7 and max(estimates[1:]) < 4 * min(estimates)
    assert_same_rows(fit_groups(df, ["id"], "group", recipe), run_rows, 0)


def test_non_improving_group_does_not_affect_other_groups(spark):
    is_corrupted = (F.col("id") < 50) & (F.col("split") == "val")
    corrupted_target = F.when(is_corrupted, float("inf")).otherwise(F.col("target"))
    df = examples(spark, 100).withColumns(
        {"group": F.col("id") < 50, "target": corrupted_target}
    )
    runs_df = fit_groups(df, ["id"], "group", training.regressor_recipe(2, epochs=20))
    runs_by_group = {row.group: row for row in runs_df.collect()}
    assert (runs_by_group[True].best_epoch, runs_by_group[True].last_epoch) == (
        None,
        17,
    )
    assert runs_by_group[False].best_epoch and np.isfinite(
        runs_by_group[False].test_loss
    )


def test_checkpoint_preserves_sequence_length_despite_pooling(spark, output):
    df = examples(spark, 50).withColumn("target", (F.col("target") > 0).cast("int"))
    df = df.withColumn("features", F.array_repeat(F.col("target") * 5.0, 10))
    run = training.fit(df, ["id"], training.text_recipe(10, vocab_size=8, epochs=3))
    store = ModelStore(spark, output)
    store.save(training.checkpoint_from_run(run, "short"))
    assert store.restore("short").predict(np.ones((1, 10))).shape == (1, 2)


def test_group_models_are_independent_and_reloadable(spark, tmp_path):
    group = F.when(F.col("id") < 600, F.col("id") % 2).when(F.col("id") < 699, 2)
    df = create_regression_df(spark, 720).withColumn("group", group)
    df = df.withColumn(
        "y", F.when(F.col("id") > 0, F.col("y") * 10 + F.col("group") * 100)
    )

    def train_models(input_df, subdir):
        return train_group_regressors(
            input_df, ["id"], "group", ["a", "b"], "y", str(tmp_path / subdir)
        )

    results = {row.group: row for row in train_models(df, "all").collect()}
    assert tuple(results[2]) == (2, 99, None, None, None, None, None)
    assert [(results[g].n_rows, results[g].n_test) for g in (0, 1)] == [
        (299, 60),
        (300, 60),
    ]
    assert len(results) == 3 and all(
        results[g].test_mse < 0.2 * results[g].baseline_mse for g in (0, 1)
    )
    assert collect_rows(train_models(df.where(F.col("group") == 1), "one")) == [
        tuple(results[1])
    ]

    tensor_rows = (
        spark.read.parquet(f"{tmp_path}/all/models")
        .where(F.col("group") == 1)
        .collect()
    )
    tensors = {row.tensor: np.reshape(row.numbers, row.shape) for row in tensor_rows}
    assert plain.dense_outputs(tensors, [[1.0, 0.0]]).item() == pytest.approx(
        110, abs=3
    )


def test_fine_tuning_matches_full_batch_adam(spark, odd_dir, empty_dir, output):
    epoch, tensors = plain.load_checkpoints(odd_dir, "flower").popitem()
    valid_rows = [
        row
        for row in read_table_rows(odd_dir, "flowers")
        if row["species"] in flowers.SAVED_SPECIES
        and plain.all_finite(row, FLOWER_FEATURES)
    ]
    features = np.array([[row[name] for name in FLOWER_FEATURES] for row in valid_rows])
    labels = np.array(
        [flowers.SAVED_SPECIES.index(row["species"]) for row in valid_rows]
    )
    moments, expected = {}, []
    for step in range(1, 52):
        activations = [(features - tensors["input_mean"]) / tensors["input_scale"]]
        for n in (1, 2):
            pre_activation = (
                activations[-1] @ tensors[f"dense{n}_weight"].T
                + tensors[f"dense{n}_bias"]
            )
            activations.append(np.maximum(pre_activation, 0))
        logits = plain.dense_outputs(tensors, features)
        final_tensors = dict(tensors)
        metrics = plain.cross_entropy_losses(logits, labels).mean(), np.mean(
            logits.argmax(1) == labels
        )
        expected.append((step - 1, len(features), *metrics))
        softmax = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        grad_output = (softmax - np.eye(3)[labels]) / len(features)
        for n in (3, 2, 1):
            weight_key = f"dense{n}_weight"
            bias_key = f"dense{n}_bias"
            gradients = {
                weight_key: grad_output.T @ activations[n - 1],
                bias_key: grad_output.sum(0),
            }
            grad_output = grad_output @ tensors[weight_key] * (activations[n - 1] > 0)
            for name, g in gradients.items():
                m, v = moments.get(name, (0, 0))
                m, v = moments[name] = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
                update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                tensors[name] = tensors[name] - 0.01 * update

    assert_same_rows(
        flowers.flower_classifier_fine_tune(spark, odd_dir, output), expected
    )
    checkpoint = ModelStore(spark, output).restore("flower")
    assert checkpoint.epoch == epoch + 50
    for name, tensor in final_tensors.items():
        np.testing.assert_allclose(
            checkpoint.tensors[name], tensor, rtol=1e-6, atol=1e-7
        )
    assert flowers.flower_classifier_fine_tune(spark, empty_dir).count() == 0
