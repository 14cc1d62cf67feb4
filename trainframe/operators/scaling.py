"""Standardization using the mean and population standard deviation of the training data.

Nulls, NaNs and infinities are ignored per feature, and constant features get a scale of 1.
MLlib's `StandardScaler` does neither, and uses the sample standard deviation (n - 1).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import (
    finite_or_null,
    standardize_value,
    unstandardize_value,
)
from trainframe.operators.distribution import (
    SizedTable,
    lookup_join,
    map_array_elements,
)

SCALER_SCHEMA = "column_name string, n bigint, mean double, scale double"


def fit_vector_scaler(
    df: DataFrame, vector_col: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mean` and `scale` per group and `position`. Supports streaming DataFrames."""
    finite_value = finite_or_null(F.col("_value").cast("double"))
    scale = F.when(F.min("_value") == F.max("_value"), 1.0).otherwise(
        F.stddev_pop("_value")
    )
    return (
        df.select(*by, F.posexplode(vector_col).alias("position", "_value"))
        .withColumn("_value", finite_value)
        .groupBy(*by, "position")
        .agg(
            F.count("_value").alias("n"),
            F.avg("_value").alias("mean"),
            scale.alias("scale"),
        )
    )


def apply_vector_scaler(
    df: DataFrame,
    key: Sequence[str],
    vector_col: str,
    scaler_df: DataFrame,
    output_col: str = "features",
) -> DataFrame:
    """Standardize vectors of any length using the statistics from `fit_vector_scaler`."""
    stats_table = SizedTable.materialize(scaler_df.select("position", "mean", "scale"))
    if not stats_table.is_small:

        def standardize_elements(elements_df: DataFrame) -> DataFrame:
            scaled = standardize_value(F.col("element"), F.col("mean"), F.col("scale"))
            return lookup_join(elements_df, stats_table, "position", key).withColumn(
                "element", scaled
            )

        return map_array_elements(df, key, vector_col, standardize_elements, output_col)
    local_stats = stats_table.frame.toArrow().sort_by("position")
    means, scales = (
        F.from_json(F.lit(json.dumps(local_stats[name].to_pylist())), "array<double>")
        for name in ("mean", "scale")
    )
    return df.withColumn(
        output_col, standardize_vector(F.col(vector_col), means, scales)
    )


def standardize_vector(vector: Column, means: Column, scales: Column) -> Column:
    """Standardize an array element-wise using the corresponding means and scales."""
    return F.transform(
        vector, lambda x, i: standardize_value(x, F.get(means, i), F.get(scales, i))
    )


def fit_scaler(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mean` and `scale` per group and `column_name`.

    For ungrouped batch input, every column gets a row even if the training data is empty.
    """
    # Casting the array would hide its size, making Spark build it twice to check for emptiness.
    values_df = df.select(*by, F.array(*columns).alias("_values"))
    if not by and not df.isStreaming:
        null_array = F.array_repeat(F.lit(None), len(columns))
        values_df = values_df.union(
            df.sparkSession.range(0, 1, 1, 1).select(null_array)
        )
    column_name = F.array(*map(F.lit, columns))[F.col("position")].alias("column_name")
    return fit_vector_scaler(values_df, "_values", by).select(
        *by, column_name, "n", "mean", "scale"
    )


@dataclass(frozen=True)
class Scaler:
    """One mean and scale per named column, embedded in query plans as literals."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def of(cls, stats_df: DataFrame) -> Scaler:
        """Build a scaler from an ungrouped result of `fit_scaler`."""
        names, means, scales = zip(
            *stats_df.select("column_name", "mean", "scale").collect()
        )
        return cls(dict(zip(names, means)), dict(zip(names, scales)))

    def in_single_precision(self) -> Scaler:
        """Return a copy with the statistics rounded to float32, as stored in checkpoints.

        This also discards the low-order bits of the sums, which vary with partition order.
        """
        means = {name: float(np.float32(mean)) for name, mean in self.means.items()}
        scales = {
            name: float(np.float32(scale)) or 1.0 for name, scale in self.scales.items()
        }
        return Scaler(means, scales)

    def apply(self, column: str) -> Column:
        """Standardize `column`, returning null for non-finite values or missing statistics."""
        return standardize_value(F.col(column), self.means[column], self.scales[column])

    def apply_all(self, columns: Sequence[str]) -> Column:
        return F.array(*map(self.apply, columns))

    def undo(self, column: str, value: Column) -> Column:
        """Convert a standardized `value` back to the original units of `column`."""
        return unstandardize_value(value, self.means[column], self.scales[column])
