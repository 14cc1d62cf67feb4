"""Type inference and column profiling for CSV files with an unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trainframe.functions import csv_text
from trainframe.sources.deliveries import InputFiles, parse_fields, get_rejected_records
from trainframe.workspace import stage_parquet


def profile_columns(
    files: InputFiles, separator: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Return the column profile and rejection report for UTF-8 files with a header.

    The profile has one row per file and 1-based header `position`, so columns with duplicate names
    are profiled separately. It counts missing (empty or absent), numeric and non-numeric values and
    gives the mean of the numeric ones. `inferred_type` is 'text' if any value is non-numeric, else
    'decimal' if any number has a decimal point or exponent, else 'integer' if there is any number.

    A file whose `status` is 'undecodable', 'empty' or 'one_column' has a single row, at position 0.
    Records with more fields than the header are excluded from all statistics. Fields are partially
    aggregated in the task that reads them.
    """
    is_rejected = F.col("reason").isNotNull()
    is_rejection_row = F.col("position") == 0
    # Position 0 marks a rejection. A file's first record emits the column names even if rejected.
    emits_columns = ~is_rejected | (F.col("record_no") == 1)
    last_position = F.when(emits_columns, F.size("names")).otherwise(0)
    is_accepted_record = ~is_rejected & F.col("record_no").isNotNull()
    field_index = F.col("position") - 1
    cells = (
        parse_fields(files, separator)
        .withColumn(
            "position", F.explode(F.sequence((~is_rejected).cast("int"), last_position))
        )
        .select(
            "file_id",
            "file_name",
            "position",
            *[
                F.when(is_rejection_row, F.col(name)).alias(name)
                for name in ("record_no", "reason")
            ],
            F.get("names", field_index).alias("column_name"),
            is_accepted_record.alias("counts"),
            F.when(is_accepted_record, F.get("fields", field_index)).alias("field"),
        )
    )
    field, number = F.col("field"), F.col("number")
    column_stats = (
        cells.withColumn("number", csv_text.parse_float_field(field))
        .groupBy(*cells.drop("counts", "field").columns)
        .agg(
            F.count_if("counts").alias("n_records"),
            F.count(csv_text.field_value(field)).alias("n_filled"),
            F.count(number).alias("n_numbers"),
            F.avg(number).alias("mean"),
            F.bool_or(number.isNotNull() & field.rlike("[.eE]")).alias("has_decimal"),
        )
    )
    column_stats = stage_parquet(column_stats, "column-totals")

    n_text = F.col("n_filled") - F.col("n_numbers")
    inferred_type = F.when(n_text > 0, "text").when(F.col("has_decimal"), "decimal")
    profile = column_stats.filter(F.col("record_no").isNull()).select(
        "file_id",
        "file_name",
        "position",
        F.coalesce("reason", F.lit("ok")).alias("status"),
        "column_name",
        F.when(~is_rejection_row, F.col("n_records") - F.col("n_filled")).alias(
            "n_missing"
        ),
        F.when(~is_rejection_row, F.col("n_numbers")).alias("n_numbers"),
        F.when(~is_rejection_row, n_text).alias("n_text"),
        "mean",
        inferred_type.when(F.col("n_numbers") > 0, "integer").alias("inferred_type"),
    )
    return profile, get_rejected_records(column_stats)
