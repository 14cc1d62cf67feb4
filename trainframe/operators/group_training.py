"""Train one model per group, for any number of groups of any size.

Every group is sharded and trained exactly as a standalone table would be. Its size only determines
the execution strategy. A small group is trained entirely within one task. Large groups are trained
together, epoch by epoch, with their state stored as rows of a table. The few dominant groups, which
hold a large share of the input, each use the whole cluster, however small the input is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.kernels.runs import (
    RUN_SCHEMA,
    TrainingConfig,
    Run,
    Shard,
    train_to_completion,
    visit,
)
from trainframe.operators.distribution import (
    SizedTable,
    arrow_schema,
    lookup_join,
    create_small_table,
    get_task_count,
)
from trainframe.operators.shards import (
    MAX_SOLO_ROWS,
    add_in_tree,
    assign_shards,
    pack_shards,
    default_shard_count,
    sharded,
    unpack,
)
from trainframe.operators.training import advance
from trainframe.workspace import cached, materialize, stage_parquet_with_metrics

# Number of runs a task holds in memory and trains as one batch.
_RUN_BATCH_SIZE = 128
# At most three groups can each hold more than this share of the examples.
_DOMINANT_SHARE = 0.25


def fit_groups(
    examples: DataFrame,
    key: Sequence[str],
    group: str,
    config: TrainingConfig,
    max_solo_rows: int = MAX_SOLO_ROWS,
) -> DataFrame:
    """Train and test a model on each group's own examples. Every group needs all three splits.

    Groups may differ in their number of features; the network's input size is set per group.

    Returns one row per group: `n_shards`, `best_epoch`, `last_epoch`, `train_losses`,
    `holdout_losses` and `best_weights` as in `Run`; `n_test`; `test_loss`, the mean test loss of
    the best weights; and `zero_loss`, the baseline loss of a network that always outputs 0.
    """
    schema = f"`{group}` {examples.schema[group].dataType.simpleString()}"
    trainer = _GroupTrainer(key, group, schema, config)

    @F.arrow_udf("int")
    def shard_counts(n_rows: pa.Array, widths: pa.Array) -> pa.Array:
        sizes = zip(n_rows.to_pylist(), widths.to_pylist())
        return pa.array(
            [config.shards or default_shard_count(*size) for size in sizes], pa.int32()
        )

    examples = examples.filter(F.col(group).isNotNull())
    group_stats = examples.groupBy(group).agg(
        F.max(F.array_size("features")).alias("_inputs"),
        F.count_if(F.col("split") == "train").alias("_n_train"),
        F.count_if(F.col("split") == config.holdout).alias("_n_holdout"),
    )
    n_rows = F.col("_n_train") + F.col("_n_holdout")
    sizes = SizedTable.materialize(
        group_stats.withColumn("_shards", shard_counts(n_rows, "_inputs"))
    )
    with_sizes = lookup_join(examples, sizes, group, key, "inner")
    total = sizes.frame.agg(F.sum(n_rows))
    is_dominant = (n_rows > (total.first()[0] or 0) * _DOMINANT_SHARE) & (
        F.col("_shards") > 1
    )
    is_large = (n_rows > max_solo_rows) & ~is_dominant
    results = [trainer.fit_solo(with_sizes.filter(~is_large & ~is_dominant))]
    for name, *size in sizes.frame.filter(is_dominant).collect():
        results.append(
            trainer.fit_alone(examples.filter(F.col(group) == name), name, *size)
        )
    if not (large_groups := sizes.frame.filter(is_large)).isEmpty():
        results.append(trainer.fit_sharded(with_sizes.filter(is_large), large_groups))
    return reduce(DataFrame.unionByName, results)


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches, emitting every row as soon as it is yielded."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in func(batches):
            yield pa.record_batch([[value] for value in row], schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def _flat_map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    return _map_partitions(
        df, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def _iter_chunks(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, _RUN_BATCH_SIZE)):
        yield chunk


def _compute_test_sums(pairs: Sequence[tuple[Run, Shard]]) -> Iterator[np.ndarray]:
    for run, shard in pairs:
        zeros = np.zeros_like(run.state[0])
        best_weights = run.best_weights if run.best_epoch else zeros + math.nan
        losses = run.recipe.evaluate([best_weights, zeros], shard, "test")[:, 0]
        yield np.array([shard.rows("test"), *losses])


def _build_test_result_row(run: Run, sums: np.ndarray) -> tuple:
    counters = run.n_shards, run.best_epoch, run.last_epoch
    losses_and_weights = run.train_losses, run.holdout_losses, run.best_weights
    return *counters, *losses_and_weights, int(sums[0]), *sums[1:] / sums[0]


def _advance_run(run: Run, total: np.ndarray) -> tuple:
    run.advance(total)
    return run.recipe.network.inputs, run.to_row(), run.is_over


_RUN_ROW_SCHEMA = f"_inputs int, run struct<{RUN_SCHEMA}>"
_TEST_RESULT_SCHEMA = (
    "n_shards int, best_epoch int, last_epoch int, "
    "train_losses array<double>, holdout_losses array<double>, best_weights array<float>, "
    "n_test bigint, test_loss double, zero_loss double"
)


@dataclass(frozen=True)
class _GroupTrainer:
    key: Sequence[str]
    group: str
    group_schema: str
    recipe: TrainingConfig

    def fit_solo(self, examples: DataFrame) -> DataFrame:
        def start_run(shards: list[Shard], n_shards: int) -> Run:
            config = self.recipe.with_inputs(shards[0].splits["train"][0].shape[1])
            sizes = [
                sum(s.rows(split) for s in shards)
                for split in ("train", config.holdout)
            ]
            return Run.start(config, *sizes, n_shards)

        def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows = chain.from_iterable(
                zip(
                    batch[self.group].to_pylist(),
                    batch["_shards"].to_pylist(),
                    unpack(batch),
                )
                for batch in batches
            )
            groups = (
                (*group_key, [row[2] for row in group_rows])
                for group_key, group_rows in groupby(rows, itemgetter(0, 1))
            )
            for chunk in _iter_chunks(groups):
                runs = [
                    (start_run(shards, n_shards), shards)
                    for _, n_shards, shards in chunk
                ]
                train_to_completion(runs)
                for (name, *_), (run, shards) in zip(chunk, runs):
                    yield name, *_build_test_result_row(
                        run, sum(_compute_test_sums([(run, shard) for shard in shards]))
                    )

        group_cols = self.group, "_shards"
        assigned = assign_shards(examples, self.key, F.col("_shards"), *group_cols)
        partitioned = assigned.repartition(
            get_task_count(examples.sparkSession), self.group
        )
        shards = pack_shards(partitioned, self.key, *group_cols).sortWithinPartitions(
            self.group, "shard"
        )
        return _map_partitions(
            shards, fit_partition, f"{self.group_schema}, {_TEST_RESULT_SCHEMA}"
        )

    def fit_alone(
        self, examples: DataFrame, name: Any, width: int, *counts: int
    ) -> DataFrame:
        run = Run.start(self.recipe.with_inputs(width), *counts)
        with sharded(examples, self.key, run.n_shards) as shards:
            advance(shards, [run])
            sums = shards.total(
                lambda chunk: _compute_test_sums([(run, shard) for shard in chunk]),
                ["test"],
            )
        schema = f"{self.group_schema}, {_TEST_RESULT_SCHEMA}"
        return create_small_table(
            examples.sparkSession, [(name, *_build_test_result_row(run, sums))], schema
        )

    def fit_sharded(self, examples: DataFrame, sizes: DataFrame) -> DataFrame:
        """Train a table of runs, rewriting it to Parquet after each epoch, finished runs included.

        A checkpoint would not work: it inherits its plan's size estimate, which each pass squares
        by joining the runs twice, so the number of digits in the estimate would double every epoch.
        """
        state_schema = f"{_RUN_ROW_SCHEMA}, over boolean"
        is_finished = F.col("over")

        def start_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
            for name, width, *counts in zip(*batch.to_pydict().values()):
                run = Run.start(self.recipe.with_inputs(width), *counts)
                yield name, width, run.to_row(), False

        runs, metrics = stage_parquet_with_metrics(
            _flat_map_batches(
                sizes, start_runs, f"{self.group_schema}, {state_schema}"
            ),
            "runs",
            going=F.count("*"),
            parts=F.max("run.n_shards"),
        )
        max_shards = metrics["parts"]
        assigned = self._by_shard(
            assign_shards(examples, self.key, F.col("_shards"), self.group)
        )
        packed = materialize(pack_shards(assigned, self.key, self.group))
        with cached(self._by_shard(packed)) as shards:
            while metrics["going"]:
                active, finished = runs.filter(~is_finished), runs.filter(is_finished)
                runs = self._pass(
                    active, shards, max_shards, visit, _advance_run, state_schema
                ).union(finished)
                runs, metrics = stage_parquet_with_metrics(
                    runs, "runs", going=F.count_if(~is_finished)
                )
            return materialize(
                self._pass(
                    runs,
                    shards,
                    max_shards,
                    _compute_test_sums,
                    _build_test_result_row,
                    _TEST_RESULT_SCHEMA,
                )
            )

    def _by_shard(self, df: DataFrame) -> DataFrame:
        # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
        return df.repartition(get_task_count(df.sparkSession), self.group, "shard")

    def _runs(self, batch: pa.RecordBatch) -> Iterator[tuple[Any, Run]]:
        for name, width, row in zip(batch[self.group], batch["_inputs"], batch["run"]):
            yield name.as_py(), Run.from_row(
                self.recipe.with_inputs(width.as_py()), row.as_py()
            )

    def _pass(
        self,
        runs: DataFrame,
        shards: DataFrame,
        parts: int,
        map_fn: Callable[[list[tuple[Run, Shard]]], Iterable[np.ndarray]],
        finalize_fn: Callable[[Run, np.ndarray], tuple],
        schema: str,
    ) -> DataFrame:
        """Join each run to its shards, sum the `map_fn` results, and pass the sum to `finalize_fn`."""

        def map_shards(batch: pa.RecordBatch) -> Iterator[tuple]:
            for chunk in _iter_chunks(zip(self._runs(batch), unpack(batch))):
                vectors = map_fn([(run, shard) for (_, run), shard in chunk])
                for ((name, _), shard), vector in zip(chunk, vectors):
                    yield name, shard.number, vector.tobytes()

        def finalize_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
            for (name, run), total in zip(self._runs(batch), batch["vector"]):
                yield name, *finalize_fn(run, np.frombuffer(total.as_buffer()))

        shard_ids = F.sequence(F.lit(0), F.col("run.n_shards") - 1)
        replicated_runs = self._by_shard(runs.withColumn("shard", F.explode(shard_ids)))
        joined = shards.join(replicated_runs.hint("merge"), [self.group, "shard"])
        vectors = _flat_map_batches(
            joined, map_shards, f"{self.group_schema}, part int, vector binary"
        )
        totals = add_in_tree(vectors, parts, 1, self.group).join(
            runs.hint("merge"), self.group
        )
        return _flat_map_batches(
            totals, finalize_runs, f"{self.group_schema}, {schema}"
        )
