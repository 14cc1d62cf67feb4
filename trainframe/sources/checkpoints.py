"""Checkpoint serialization as rows of named tensors, and storage alongside model dependencies.

A tensor table has columns `network`, `epoch`, `tensor`, `shape` and `numbers`. Scalers are also
stored as tensors: `input_mean`, `input_scale`, `target_mean` and `target_scale`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.kernels.networks import infer_network
from trainframe.operators.distribution import get_broadcast_limit, create_small_table
from trainframe.sources.tables import SCHEMAS
from trainframe.workspace import claim_output_path, exists

TENSOR_COLUMNS = ("network", "epoch", "tensor", "shape", "numbers")

# Each scoring task holds a full checkpoint in memory, so checkpoints over these limits are rejected.
MAX_TENSORS = 32
MAX_TENSOR_SIZE = 2**22


@dataclass(frozen=True)
class Checkpoint:
    """A snapshot of a network's tensors at the end of an epoch."""

    network: str
    epoch: int
    tensors: dict[str, np.ndarray]

    @property
    def n_inputs(self) -> int:
        """Input size. Prefers `input_length`, as pooling can prevent inferring an odd length."""
        return int(
            self.tensors.get("input_length", [infer_network(self.tensors).inputs])[0]
        )

    def weights(self) -> np.ndarray:
        """Flatten the layer tensors into a single float64 vector."""
        shapes = infer_network(self.tensors).shapes
        return np.concatenate(
            [self.tensors[name].ravel() for name in shapes], dtype=float
        )

    def standardize(self, inputs: np.ndarray) -> np.ndarray:
        if inputs.shape[1] != self.n_inputs:
            raise ValueError(
                f"{self.network} takes {self.n_inputs} inputs, not {inputs.shape[1]}"
            )
        centred = inputs.astype(float) - self.tensors.get("input_mean", 0)
        return centred / self.tensors.get("input_scale", 1)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return float64 predictions in the original target units for unscaled inputs."""
        outputs = infer_network(self.tensors).predict(
            self.weights(), self.standardize(inputs)
        )
        return outputs * self.tensors.get("target_scale", 1) + self.tensors.get(
            "target_mean", 0
        )


def checkpoint_to_df(spark: SparkSession, checkpoint: Checkpoint) -> DataFrame:
    rows = [
        (
            checkpoint.network,
            checkpoint.epoch,
            name,
            tensor.shape,
            np.float32(tensor).ravel(),
        )
        for name, tensor in checkpoint.tensors.items()
    ]
    return create_small_table(spark, rows, SCHEMAS["saved_tensors"])


def load_checkpoint(
    tensors: DataFrame, network: str, epoch: int | None = None
) -> Checkpoint:
    """Load a network's checkpoint at `epoch` (default: latest). Raise `LookupError` if missing."""
    filtered = tensors if epoch is None else tensors.filter(F.col("epoch") == epoch)
    rows = (
        _nullify_oversized_tensors(filtered, network)
        .orderBy(F.desc("epoch"))
        .limit(MAX_TENSORS + 1)
        .toArrow()
    )
    if not len(rows):
        epoch_suffix = "" if epoch is None else f" at epoch {epoch}"
        raise LookupError(
            f"there is no checkpoint of the network '{network}'{epoch_suffix}"
        )
    return checkpoint_from_rows(rows, network, rows["epoch"][0].as_py())


def load_checkpoint_batches(
    tensors: DataFrame, network: str
) -> Iterator[list[Checkpoint]]:
    """Yield a network's checkpoints in epoch order, in batches sized to the broadcast limit."""
    max_bytes = get_broadcast_limit(tensors.sparkSession)
    batches = []
    for epoch, n_bytes in sorted(_checkpoint_sizes(tensors, network)):
        if not batches or sum(batches[-1].values()) + n_bytes > max_bytes:
            batches.append({})
        batches[-1][epoch] = n_bytes
    if not batches:
        raise LookupError(f"there is no checkpoint of the network '{network}'")
    for batch in batches:
        rows = (
            _nullify_oversized_tensors(tensors, network)
            .filter(F.col("epoch").isin(*batch))
            .toArrow()
        )
        yield [checkpoint_from_rows(rows, network, epoch) for epoch in batch]


def _checkpoint_sizes(tensors: DataFrame, network: str) -> list[tuple[int, int]]:
    """Return (epoch, size in bytes) for each of a network's checkpoints."""
    network_tensors = tensors.filter(F.col("network") == network)
    return network_tensors.groupBy("epoch").agg(F.sum(F.size("numbers")) * 4).collect()


def _nullify_oversized_tensors(tensors: DataFrame, network: str) -> DataFrame:
    """Return a network's tensors, with `numbers` set to null for those over `MAX_TENSOR_SIZE`."""
    values = F.when(F.size("numbers") <= MAX_TENSOR_SIZE, F.col("numbers"))
    return tensors.filter(F.col("network") == network).withColumn("numbers", values)


def checkpoint_from_rows(rows: pa.Table, network: str, epoch: int) -> Checkpoint:
    """Build a checkpoint from the tensor rows for `epoch`."""
    epoch_rows = rows.filter(pc.equal(rows["epoch"], epoch))
    if len(epoch_rows) > MAX_TENSORS or epoch_rows["numbers"].null_count:
        raise ValueError(
            f"the checkpoint of '{network}' at epoch {epoch} is too large to load"
        )
    tensors = {
        name.as_py(): data.values.to_numpy().reshape(shape.as_py())
        for name, shape, data in zip(
            epoch_rows["tensor"], epoch_rows["shape"], epoch_rows["numbers"]
        )
    }
    return Checkpoint(network, epoch, tensors)


class ModelStore:
    """A Parquet checkpoint table partitioned by network and epoch, created on first save.

    Each partition holds a checkpoint's tensors and an optional *dictionary*: the token or class
    indexes needed to interpret the weights. Both are overwritten in a single write.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.path = f"{base_path}/checkpoints"

    def save_all(
        self, tensors: DataFrame, dictionaries: Mapping[str, DataFrame]
    ) -> None:
        """Save a table of checkpoints, each with its network's (name, index) dictionary.

        Checkpoints with the same network and epoch are overwritten; all others are unchanged.
        """
        df = tensors.dropDuplicates(["network", "epoch", "tensor"])
        for network, dictionary in dictionaries.items():
            epochs = [epoch for epoch, _ in _checkpoint_sizes(tensors, network)]
            df = _with_dictionary(df, dictionary, network, epochs)
        self._write(df)

    def save(self, checkpoint: Checkpoint, dictionary: DataFrame | None = None) -> None:
        """Save one checkpoint, leaving other partitions unchanged."""
        self._write(self._rows_of(checkpoint, dictionary))

    def publish(
        self, checkpoint: Checkpoint, dictionary: DataFrame | None = None
    ) -> None:
        """Replace all of a network's checkpoints with this one. Other networks are unaffected.

        Stale partitions are cleared only after the new one is fully written, so a failure
        at any point leaves a loadable checkpoint.
        """
        stale_epochs = set(self.epochs(checkpoint.network)) - {checkpoint.epoch}
        self.save(checkpoint, dictionary)
        if stale_epochs:
            tombstones = [
                (checkpoint.network, epoch, None, None, None) for epoch in stale_epochs
            ]
            self._write(
                create_small_table(self.spark, tombstones, SCHEMAS["saved_tensors"])
            )

    def epochs(self, network: str) -> list[int]:
        """Return the sorted epochs for which `network` has a stored checkpoint."""
        if not exists(self.spark, self.path):
            return []
        return sorted(epoch for epoch, _ in _checkpoint_sizes(self.tensors(), network))

    def restore(self, network: str, epoch: int | None = None) -> Checkpoint:
        """Load the checkpoint at `epoch` (default: latest). Raise `LookupError` if missing."""
        return load_checkpoint(self.tensors(), network, epoch)

    def dictionary(
        self, checkpoint: Checkpoint, name_col: str, index_col: str
    ) -> DataFrame:
        """Return the dictionary stored with a checkpoint, using the given column names."""
        predicate = (F.col("network") == checkpoint.network) & (
            F.col("epoch") == checkpoint.epoch
        )
        entries = self._read().filter(predicate & F.col("entry").isNotNull())
        return entries.select("entry", "entry_number").toDF(name_col, index_col)

    def tensors(self) -> DataFrame:
        """Return the tensors of all stored checkpoints."""
        return self._read().filter(F.col("tensor").isNotNull()).select(*TENSOR_COLUMNS)

    def latest(self) -> DataFrame:
        """Return each network's latest tensors, with `dictionary_size` (null if no dictionary)."""
        df = self._read().dropna(how="all", subset=["tensor", "entry"])
        sizes = df.groupBy("network", "epoch").agg(
            F.nullifzero(F.count("entry")).alias("size")
        )
        latest_epochs = sizes.groupBy("network").agg(
            F.max("epoch").alias("epoch"),
            F.max_by("size", "epoch").alias("dictionary_size"),
        )
        return self.tensors().join(latest_epochs, ["network", "epoch"])

    def _read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            raise LookupError(f"no checkpoint has been saved to {self.path}")
        schema = f"{SCHEMAS['saved_tensors']}, entry string, entry_number bigint"
        return self.spark.read.schema(schema).parquet(self.path)

    def _rows_of(
        self, checkpoint: Checkpoint, dictionary: DataFrame | None
    ) -> DataFrame:
        df = checkpoint_to_df(self.spark, checkpoint)
        if dictionary is None:
            return df
        return _with_dictionary(df, dictionary, checkpoint.network, [checkpoint.epoch])

    def _write(self, df: DataFrame) -> None:
        claim_output_path(self.spark, self.path)
        writer = df.write.partitionBy("network", "epoch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )


def _with_dictionary(
    df: DataFrame, dictionary: DataFrame, network: str, epochs: list[int]
) -> DataFrame:
    entries = dictionary.toDF("entry", "entry_number").select(
        "entry",
        F.col("entry_number").cast("long"),
        F.lit(network).alias("network"),
        F.explode(F.lit(epochs).cast("array<int>")).alias("epoch"),
    )
    return df.unionByName(entries, allowMissingColumns=True)
