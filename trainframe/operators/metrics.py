"""Accuracy and loss metrics for scored examples, with optional grouping.

Logit arrays are reduced to a few scalars before any shuffle, and every aggregate supports map-side
partial aggregation, so skewed groups are not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trainframe.functions.numbers import (
    cross_entropy_loss,
    finite_or_null,
    percent,
    predict_class,
)


def evaluate_logits(scored_df: DataFrame) -> DataFrame:
    """Replace `logits` with the `predicted` class, a `correct` flag and the cross-entropy `loss`.

    `correct` and `loss` are null unless all logits are finite and `label` is a valid class index.
    """
    logits, label = F.col("logits"), F.col("label")
    is_valid = F.col("predicted").isNotNull() & (label >= 0) & (label < F.size(logits))
    max_logit = F.array_max(logits).cast("double")
    metric_cols = {
        "correct": F.when(is_valid, F.col("predicted") == label),
        "loss": F.when(is_valid, cross_entropy_loss(logits, label, F.col("_largest"))),
    }
    predicted_df = scored_df.withColumns(
        {"predicted": predict_class(logits), "_largest": max_logit}
    )
    return predicted_df.withColumns(metric_cols).drop("logits", "_largest")


def classifier_metrics(evaluated_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `evaluate_logits` output into counts, accuracy and mean loss in one pass."""
    n_valid = F.count("correct")
    n_correct = F.count_if("correct")
    return evaluated_df.groupBy(*by).agg(
        n_valid.alias("n_examples"),
        (F.count("*") - n_valid).alias("n_skipped"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_valid).alias("accuracy"),
        percent(n_correct, n_valid).alias("accuracy_percent"),
        F.avg("loss").alias("loss"),
    )


def per_class_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, `precision`, `recall`, `f1` and one-vs-rest `auc` per group and `class_no`.

    Rows are validated as in `evaluate_logits` and contribute to every class in their `logits`. AUC
    ranks them by margin: the class's logit minus the largest other logit, or minus 0 if there is
    only one class. A metric is null when its denominator is 0.
    """
    logits = F.col("logits")
    label = F.col("label")
    class_no = F.col("class_no")
    top_two = F.slice(F.sort_array(logits, asc=False), 1, 2).cast("array<double>")
    is_actual = label == class_no
    is_predicted = F.col("predicted") == class_no
    max_other = F.coalesce(F.get("_best_two", is_predicted.cast("int")), F.lit(0.0))
    margin_counts_df = (
        scored_df.withColumns(
            {"predicted": predict_class(logits), "_best_two": top_two}
        )
        .filter(
            F.col("predicted").isNotNull() & (label >= 0) & (label < F.size(logits))
        )
        .select("*", F.posexplode(logits).alias("class_no", "_logit"))
        .groupBy(
            *by,
            "class_no",
            (F.col("_logit").cast("double") - max_other).alias("margin"),
        )
        .agg(
            F.count_if(is_actual).alias("n_actual"),
            F.count_if(~is_actual).alias("n_other"),
            F.count_if(is_predicted).alias("n_predicted"),
            F.count_if(is_actual & is_predicted).alias("n_correct"),
        )
    )
    n_actual = F.col("n_actual")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    keys = [*by, "class_no"]
    # Aggregate each margin range separately so that no single task sorts an entire class.
    ranges_df = margin_counts_df.repartitionByRange(*keys, "margin").withColumns(
        {"_range": F.spark_partition_id(), "pairs_won": n_actual / 2 * F.col("n_other")}
    )
    totals_df = _merge_margin_levels(
        _merge_margin_levels(ranges_df, [*keys, "_range"], "margin"), keys, "_range"
    )
    return totals_df.select(
        *keys,
        n_actual,
        n_predicted,
        n_correct,
        F.try_divide(n_correct, n_predicted).alias("precision"),
        F.try_divide(n_correct, n_actual).alias("recall"),
        F.try_divide(2 * n_correct, n_actual + n_predicted).alias("f1"),
        F.try_divide("pairs_won", n_actual.cast("double") * F.col("n_other")).alias(
            "auc"
        ),
    )


def _merge_margin_levels(
    counts_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Sum counts across margin levels, adding each positive/lower-negative pair to `pairs_won`."""
    lower_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_lower_negatives = F.zeroifnull(F.sum("n_other").over(lower_window)).cast("double")
    sum_cols = "n_actual", "n_other", "n_predicted", "n_correct", "pairs_won"
    return (
        counts_df.withColumn(
            "pairs_won", F.col("pairs_won") + F.col("n_actual") * n_lower_negatives
        )
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def squared_error(prediction: Column, target: Column) -> Column:
    """Return the squared error in double precision, or null unless both inputs are finite."""
    error = finite_or_null(prediction).cast("double") - finite_or_null(target)
    return error * error


def regressor_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts and the mean squared error between `prediction` and `target`."""
    errors_df = scored_df.withColumn(
        "_error", squared_error(F.col("prediction"), F.col("target"))
    )
    return errors_df.groupBy(*by).agg(
        F.count("_error").alias("n_examples"),
        F.count_if(F.col("_error").isNull()).alias("n_skipped"),
        F.avg("_error").alias("mse"),
    )
