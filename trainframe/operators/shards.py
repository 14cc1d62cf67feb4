"""Hash partitioning of examples into size-bounded shards, and vector aggregation across shards.

Examples have a key, a `split`, a `features` array and a numeric `target`. They are shuffled once,
packed into one row per shard and cached, so each pass only transfers model-sized vectors.
Shard assignment and summation order depend only on the data. Training is therefore deterministic
on any number of identical executors, even after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trainframe.functions.numbers import seeded_hash, integer_divide
from trainframe.kernels.runs import Shard
from trainframe.operators.splits import SPLITS
from trainframe.workspace import (
    SMALL_ARROW_BATCH_CONFIG,
    cached,
    configured,
    materialize,
)

MAX_SHARD_BYTES = 8 * 2**20
MAX_TASKS = 2**15

# When many models train concurrently, a model with at most this many examples may be trained
# entirely within a single task. This does not affect the results.
MAX_SOLO_ROWS = 2**15

_MAX_SINGLE_SHARD_ROWS = 1200
_MAX_SHARDS_PER_TASK = 16

# The number of vectors summed per task, and the maximum number collected to the driver.
FAN_IN = 32
_MAX_COLLECTED_VECTORS = 8

_VECTOR_SCHEMA = StructType().add("part", "integer").add("vector", "binary")


def default_shard_count(n_rows: int, width: int) -> int:
    """Return the default number of shards for a dataset.

    With the square-root term, more data increases both parallelism and the number of updates between
    averaging steps. The linear term keeps each shard small enough to fit in a task's memory.
    """
    n_bytes = n_rows * (4 * width + 8)
    return 1 + int(
        math.sqrt(n_rows / _MAX_SINGLE_SHARD_ROWS) + n_bytes / MAX_SHARD_BYTES
    )


def shards_per_task(count: int) -> int:
    """Return the shards per task. Tasks pre-aggregate their vectors, so more means less shuffle."""
    return min(
        _MAX_SHARDS_PER_TASK,
        _floor_power_of_two(min(math.isqrt(count // 2), count // 8)),
    )


def _floor_power_of_two(limit: int) -> int:
    """Round `limit` down to a power of two, at least 1. Such counts divide evenly across cores."""
    return 2 ** (max(1, limit).bit_length() - 1)


def assign_shards(
    examples: DataFrame, key: Sequence[str], count: Column | int, *by: str
) -> DataFrame:
    """Assign each example a `shard` by key hash, keeping only the columns `pack_shards` needs."""
    return examples.select(
        *by,
        F.pmod(seeded_hash(0, "shard", *key), count).cast("int").alias("shard"),
        (F.array_position(F.lit(list(SPLITS)), F.col("split")) - 1).alias("_split"),
        *key,
        F.col("features").cast("array<float>"),
        F.col("target").cast("double"),
    )


def pack_shards(sharded_df: DataFrame, key: Sequence[str], *by: str) -> DataFrame:
    """Pack each shard into one row with a binary column per split: targets, then inputs, in key order."""
    group_cols = [*by, "shard"]
    sort_keys = [(name, "ascending") for name in ("_split", *key)]

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        inputs = (
            table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        targets = table["target"].to_numpy()
        if np.isnan(inputs).any() or np.isnan(targets).any():
            raise ValueError("an example has a missing feature or target")
        offsets = np.cumsum(
            np.bincount(table["_split"].to_numpy(), minlength=len(SPLITS))
        )
        split_data = zip(
            SPLITS,
            np.split(targets, offsets),
            np.split(inputs.reshape(len(table), -1), offsets),
        )
        packed = {
            f"_{split}": [y.tobytes() + x.tobytes()] for split, y, x in split_data
        }
        shape = {"_width": np.int32([len(inputs) // len(table)])}
        return pa.table({name: table[name][:1] for name in group_cols} | shape | packed)

    ddl_fields = [
        sharded_df.select(*group_cols).schema.toDDL(),
        "_width int",
        *map("_{} binary".format, SPLITS),
    ]
    return sharded_df.groupBy(*group_cols).applyInArrow(
        pack_shard, ", ".join(ddl_fields)
    )


def unpack(batch: pa.RecordBatch) -> Iterator[Shard]:
    """Yield zero-copy shards from a batch of `pack_shards` output, with the splits it contains."""
    splits = [split for split in SPLITS if f"_{split}" in batch.schema.names]
    shard_ids = batch["shard"].to_pylist()
    widths = batch["_width"].to_pylist()
    for i, (shard_id, width) in enumerate(zip(shard_ids, widths)):
        yield Shard(
            shard_id,
            {s: _unpack_examples(batch[f"_{s}"][i].as_buffer(), width) for s in splits},
        )


def _unpack_examples(packed: pa.Buffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    n_rows = len(packed) // (4 * width + 8)
    inputs = np.frombuffer(packed[8 * n_rows :], np.float32).reshape(n_rows, width)
    return inputs, np.frombuffer(packed[: 8 * n_rows])


def add_in_order(vectors: pa.Table) -> np.ndarray:
    """Sum a small table of (`part`, `vector`) rows in `part` order, for bitwise reproducibility."""
    order = np.argsort(vectors["part"].to_numpy())
    return sum(np.frombuffer(vectors["vector"][int(i)].as_buffer()) for i in order)


def add_in_tree(vectors: DataFrame, parts: int, max_parts: int, *by: str) -> DataFrame:
    """Tree-reduce each group, summing `FAN_IN` consecutive parts until at most `max_parts` remain."""

    def sum_vectors(table: pa.Table) -> pa.Table:
        total = {"part": table["_above"][:1], "vector": [add_in_order(table).tobytes()]}
        return pa.table({name: table[name][:1] for name in by} | total)

    while parts > max_parts:
        parts = math.ceil(parts / FAN_IN)
        level_df = vectors.withColumn(
            "_above", integer_divide(F.col("part"), FAN_IN).cast("int")
        )
        level_df = level_df if by else level_df.repartitionById(parts, "_above")
        vectors = level_df.groupBy(*by, "_above").applyInArrow(
            sum_vectors, vectors.schema
        )
    return vectors


@dataclass(frozen=True)
class ShardedDataset:
    """A dataset's packed examples, spread over `n_tasks` tasks with `lanes` or more shards each."""

    packed: DataFrame
    n_tasks: int
    lanes: int
    _scans: dict[tuple[str, ...], DataFrame] = field(default_factory=dict)

    def total(
        self,
        func: Callable[[list[Shard]], Iterable[np.ndarray]],
        splits: Iterable[str] = SPLITS,
        max_chunk_size: int = _MAX_SHARDS_PER_TASK,
    ) -> np.ndarray:
        """Sum the vectors returned by `func`, one per shard, reading only the given `splits`.

        Each call to `func` gets at most `max_chunk_size` shards, which does not affect the result.
        """
        n_tasks = self.n_tasks
        chunk_size = min(self.lanes, max_chunk_size)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = chain.from_iterable(map(unpack, batches))
            part = None
            total = 0.0
            while chunk := list(islice(shards, chunk_size)):
                part = chunk[0].number % n_tasks
                total = sum(func(chunk), total)
            if part is not None:
                yield pa.record_batch(
                    {"part": np.int32([part]), "vector": [total.tobytes()]}
                )

        columns = "shard", "_width", *[f"_{split}" for split in sorted(splits)]
        if columns not in self._scans:
            self._scans[columns] = self.packed.select(*columns)
        partial_sums_df = self._scans[columns].mapInArrow(sum_partition, _VECTOR_SCHEMA)
        return add_in_order(
            add_in_tree(partial_sums_df, n_tasks, _MAX_COLLECTED_VECTORS).toArrow()
        )


@contextmanager
def sharded(
    examples: DataFrame, key: Sequence[str], count: int
) -> Iterator[ShardedDataset]:
    """Partition examples into `count` cached shards. Lost blocks are reloaded from shared storage."""
    n_shards_per_task = shards_per_task(count)
    n_tasks = min(math.ceil(count / n_shards_per_task), MAX_TASKS)
    packed_df = pack_shards(
        assign_shards(examples, key, count).repartitionById(n_tasks, "shard"), key
    )
    with cached(materialize(packed_df)) as cached_df, configured(
        examples.sparkSession, SMALL_ARROW_BATCH_CONFIG
    ):
        yield ShardedDataset(cached_df, n_tasks, n_shards_per_task)
