"""Feature vector assembly and label encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.operators.distribution import SizedTable, lookup_join
from trainframe.operators.ranking import add_row_numbers


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble `columns` into an array of 32-bit floats, preserving nulls, NaN and infinities."""
    return F.array(*[F.col(name).cast("float") for name in columns])


def select_features(
    df: DataFrame, key: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Select the key, the assembled `features` vector and the label."""
    return df.select(*key, feature_vector(features).alias("features"), label)


def select_features_excluding_target(
    df: DataFrame, key: Sequence[str], target: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Assemble features from all columns except the key, the target and those in `ignore`."""
    features = [name for name in df.columns if name not in {*key, target, *ignore}]
    return df.select(
        *key,
        feature_vector(features).alias("features"),
        F.lit(len(features)).alias("n_features"),
        F.col(target).cast("float").alias("target"),
    )


def build_label_dictionary(df: DataFrame, column: str) -> SizedTable:
    """Index the distinct non-null values of `column` from 0, as (`class_name`, `label`).

    Indices follow the sort order of the values, so they do not depend on class frequencies.
    """
    class_names = df.select(F.col(column).alias("class_name")).dropna().distinct()
    return add_row_numbers(class_names, ["class_name"], "label")


def label_encode(
    df: DataFrame, key: Sequence[str], column: str, dictionary: SizedTable
) -> DataFrame:
    """Set `label` to the index of the class in `column`, or null if it is not in `dictionary`."""
    lookup = dictionary.select(_class="class_name", _label="label")
    joined = lookup_join(df.withColumn("_class", F.col(column)), lookup, "_class", key)
    return joined.withColumn("label", F.col("_label")).drop("_class", "_label")


def label_decode(
    df: DataFrame,
    key: Sequence[str],
    label: Column,
    dictionary: SizedTable,
    output: str,
) -> DataFrame:
    """Add the class name for the `label` index as the `output` column."""
    lookup = dictionary.select(_label="label", **{output: "class_name"})
    labelled = df.withColumn("_label", label.cast("long"))
    return lookup_join(labelled, lookup, "_label", key).drop("_label")
