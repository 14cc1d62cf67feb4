"""Read CSV files with an unknown schema into a single typed table.

The first pass infers the schema by counting, for each column, the values that parse as each type.
The second pass casts the fields in the task that reads them. Only the counts are shuffled, and
fields that do not match the schema are preserved alongside their record.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trainframe.functions import csv_text
from trainframe.sources.deliveries import InputFiles, parse_fields

MAX_COLUMNS = 512
MAX_NAME_LENGTH = 256

# Missing-value markers commonly written by spreadsheets and DataFrame libraries.
NULL_MARKERS = (
    "",
    "#N/A",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
_DECIMAL_PATTERN = (
    r"(?i)\A[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\z"
)


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options.

    Files must have a header row unless `names` is given. Files that are not valid UTF-8 are decoded
    with the `fallback` encoding.
    """

    separator: str = ","
    names: Sequence[str] | None = None
    fallback: str | None = None

    def parse(
        self, files: InputFiles, transform_header: Callable[[Column], Column]
    ) -> DataFrame:
        return parse_fields(
            files, self.separator, self.names, self.fallback, transform_header
        )


def infer_columns(
    files: InputFiles, layout: CsvOptions = CsvOptions(), tolerance: float = 0
) -> DataFrame:
    """Infer column types across all files.

    Returns one row per `column_name` and its 1-based `occurrence` within a header.

    `inferred_type` is 'bigint', 'double' or 'boolean' if at most `tolerance` percent of the
    column's values have another type; `n_misfits` counts those mismatches. All other columns,
    including empty ones, are 'string'. A single decimal value widens an integer column to 'double'.
    Null markers do not count as values, and integers that overflow 64 bits count as strings so that
    long identifiers do not lose precision.

    Each row also has the record count of the files that contain the column, and the file and
    position where it first appears. Rejected files and records are excluded from all counts.
    """
    if not 0 <= tolerance < 50:
        raise ValueError(f"the tolerance is a percentage below 50, not {tolerance}")
    value_type = F.col("kind")
    n_values = F.col("n_values")
    type_counts_df = (
        layout.parse(files, _with_occurrence_numbers)
        .filter(F.col("reason").isNull())
        .select(
            "file_id",
            "record_no",
            F.posexplode(_zip_keys_and_fields("names", "fields")),
        )
        .select("file_id", "record_no", "pos", "col.key.*", "col.text")
        .withColumn("kind", _infer_value_type(F.col("text")))
        .groupBy("column_name", "occurrence")
        .agg(
            F.min(F.struct("file_id", "pos")).alias("first"),
            F.count("record_no").alias("n_records"),
            F.count(value_type).alias("n_values"),
            *[
                F.count_if(value_type == name).alias(name)
                for name in ("bigint", "double", "boolean")
            ],
        )
    )

    def is_within_tolerance(n_matching: Column) -> Column:
        return (n_matching > 0) & (
            100 * (n_values - n_matching) <= tolerance * n_values
        )

    n_numbers = F.col("bigint") + F.col("double")
    n_booleans = F.col("boolean")
    numeric_type = F.when(F.col("double") > 0, "double").otherwise("bigint")
    dtype = F.when(is_within_tolerance(n_numbers), numeric_type).when(
        is_within_tolerance(n_booleans), "boolean"
    )
    n_matching = F.when(dtype.isNull(), n_values).otherwise(
        F.greatest(n_numbers, n_booleans)
    )
    return type_counts_df.select(
        "column_name",
        "occurrence",
        dtype.otherwise("string").alias("inferred_type"),
        "n_records",
        n_values,
        (n_values - n_matching).alias("n_misfits"),
        F.col("first.file_id").alias("first_file_id"),
        (F.col("first.pos") + 1).alias("first_position"),
    )


def parse_typed(
    files: InputFiles,
    columns: DataFrame,
    layout: CsvOptions = CsvOptions(),
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Parse files into a typed table using the `columns` returned by `infer_columns`.

    The schema may have been inferred from other files. Columns are ordered by first appearance and
    are null for files that lack them. Column names are sanitized to word characters and get a
    numeric suffix on collision.

    `unplaced` lists the `position`, `column_name` and `text` of every field that was not loaded
    into a column, either because of a type mismatch or because its column is unknown, has too long
    a name or is not among the top `max_columns` by record count. String columns preserve null
    markers such as NA.
    """
    selected = _collect_most_common_columns(columns, max_columns)
    keys = [
        {"column_name": row.column_name, "occurrence": row.occurrence}
        for row in selected
    ]
    keys = F.from_json(
        F.lit(json.dumps(keys)), "array<struct<column_name:string,occurrence:int>>"
    )
    types = F.lit([row.inferred_type for row in selected]).cast("array<string>")

    def map_to_schema(header_keys: Column) -> Column:
        return F.struct(
            header_keys["column_name"].alias("header"),
            F.transform(
                header_keys, lambda key: F.get(types, _key_index(key, keys))
            ).alias("types"),
            F.transform(keys, lambda key: _key_index(key, header_keys)).alias("places"),
        )

    def build_cell(text: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("position"),
            F.get("names.header", index).alias("column_name"),
            text.alias("text"),
            _matches_type(text, F.get("names.types", index)).alias("fits"),
        )

    def cast_column(index: int, column: Row) -> Column:
        cell = F.get("fields", F.col("names.places")[index])
        return F.when(cell["fits"], cell["text"]).try_cast(column.inferred_type)

    parsed_df = layout.parse(
        files,
        lambda names: F.transform(
            F.array(_with_occurrence_numbers(names)), map_to_schema
        )[0],
    )
    metadata_cols = parsed_df.drop("names", "fields").columns
    names = _make_unique_column_names(
        [row.column_name for row in selected], [*metadata_cols, "unplaced"]
    )
    mismatched_cells = F.filter("fields", lambda cell: ~cell["fits"])
    cells = F.transform(F.transform("fields", csv_text.field_value), build_cell)
    return parsed_df.withColumn("fields", cells).select(
        *metadata_cols,
        *[
            cast_column(*indexed_col).alias(name)
            for indexed_col, name in zip(enumerate(selected), names)
        ],
        F.transform(mismatched_cells, lambda cell: cell.dropFields("fits")).alias(
            "unplaced"
        ),
    )


def _with_occurrence_numbers(header: Column) -> Column:
    """Pair each column name with its 1-based occurrence number. Null names become empty strings."""

    def build_key(name: Column, index: Column) -> Column:
        occurrences = F.filter(
            F.slice(header, 1, index + 1), lambda other: other.eqNullSafe(name)
        )
        column_name = F.coalesce(name, F.lit("")).alias("column_name")
        return F.struct(column_name, F.array_size(occurrences).alias("occurrence"))

    return F.transform(header, build_key)


def _zip_keys_and_fields(keys_col: str, fields_col: str) -> Column:
    def build_pair(key: Column, index: Column) -> Column:
        return F.struct(
            key.alias("key"),
            csv_text.field_value(F.get(fields_col, index)).alias("text"),
        )

    return F.transform(keys_col, build_pair)


def _infer_value_type(text: Column) -> Column:
    """Infer a value's type, ignoring surrounding spaces. Return null for a missing value."""
    trimmed = F.trim(text)
    integer_type = F.when(trimmed.try_cast("bigint").isNull(), "string").otherwise(
        "bigint"
    )
    return F.when(
        ~trimmed.isin(*NULL_MARKERS),
        F.when(trimmed.rlike(_INTEGER_PATTERN), integer_type)
        .when(trimmed.rlike(_DECIMAL_PATTERN), "double")
        .when(trimmed.rlike(r"(?i)\A(?:true|false)\z"), "boolean")
        .otherwise("string"),
    )


def _matches_type(text: Column, target_type: Column) -> Column:
    """Return whether `text` is a valid value of `target_type`, or null if the value is missing."""
    dtype = _infer_value_type(text)
    matches = F.when(target_type.isNull(), False).when(target_type == "string", True)
    matches = matches.when(
        target_type == "double", dtype.isin("bigint", "double")
    ).otherwise(dtype == target_type)
    return F.when(text.isNotNull(), matches)


def _key_index(key: Column, keys: Column) -> Column:
    return (F.array_position(keys, key) - 1).cast("int")


def _collect_most_common_columns(columns: DataFrame, limit: int) -> list[Row]:
    eligible_df = columns.filter(F.length("column_name") <= MAX_NAME_LENGTH)
    top_df = eligible_df.orderBy(
        F.desc("n_records"), "first_file_id", "first_position"
    ).limit(limit)
    return sorted(
        top_df.collect(), key=lambda row: (row.first_file_id, row.first_position)
    )


def _make_unique_column_names(
    headers: Iterable[str], reserved: Iterable[str]
) -> list[str]:
    """Sanitize headers into case-insensitively unique column names that need no quoting."""
    used_names, names = set(reserved), []
    for header in headers:
        base_name = re.sub(r"\W+", "_", header).strip("_") or "column"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names.append(
            next(name for name in candidates if name.casefold() not in used_names)
        )
        used_names.add(names[-1].casefold())
    return names
