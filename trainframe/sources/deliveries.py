"""Parse raw CSV files with per-file encoding detection, header handling and validation.

Input is either a binary file table, with `file_id`, `file_name`, `modified_at` and the file's bytes
as `content`, or plain files. Plain files are read as lines, so no file has to fit in a single value
or task. The parsers convert either input into a *parsed* table that holds every outcome, so parsing
once produces both the data and the rejection report:

    record_no   reason    meaning
    set         null      an accepted record, with its values
    set         set       a rejected record
    null        set       a rejected file
    null        null      an accepted file without records
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions import csv_text
from trainframe.operators.distribution import repartition_if_needed
from trainframe.sources.file_parts import (
    FILE_COLUMNS,
    PlainFiles,
    read_lines,
    read_record_chunks,
)
from trainframe.sources.record_bounds import decoded
from trainframe.sources.tables import SCHEMAS
from trainframe.workspace import SMALL_ARROW_BATCH_CONFIG, configured, write_table

RECORD_KEY = ("file_id", "record_no")

InputFiles = DataFrame | PlainFiles

_PARSE_RESULT_COLUMNS = (*FILE_COLUMNS, "record_no", "reason")


def read_input_files(
    spark: SparkSession, path: str, dataset: str, first_id: int = 1
) -> InputFiles:
    """Load the files at `path` for the parsers in this module. Raises if the path does not exist.

    A path ending in '.parquet' is read as a binary file table and filtered to `dataset`. Any other
    path is a CSV file of any size, or a directory or glob of such files, which are assigned IDs in
    path order starting at `first_id`.
    """
    if path.rstrip("/").endswith(".parquet"):
        files_df = spark.read.schema(SCHEMAS["csv_files"]).parquet(path)
        return repartition_if_needed(filter_by_dataset(files_df, dataset), ["file_id"])
    return read_lines(spark, path, first_id)


def filter_by_dataset(df: DataFrame, dataset: str) -> DataFrame:
    """Select the files of one dataset from a batch or streaming binary file table."""
    return df.filter(F.col("dataset") == dataset).select(*FILE_COLUMNS, "content")


def parse_headerless(
    files: InputFiles,
    columns: Sequence[str],
    numbers: Sequence[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Parse headerless UTF-8 files into `columns`, reading those in `numbers` as floats."""
    positions = {name: F.lit(position) for position, name in enumerate(columns)}
    return _parse_columns(
        _split_into_chunks(files, separator),
        separator,
        positions,
        numbers,
        has_header=False,
    )


def parse_by_header(
    files: InputFiles,
    columns: Sequence[str],
    numbers: Sequence[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Parse UTF-8 files whose header contains exactly `columns`, in any order."""
    positions = {name: _header_index(F.lit(name)) for name in columns}
    header_error = F.when(
        F.sort_array("_header") != F.lit(sorted(columns)), "wrong_header"
    )
    return _parse_columns(
        _split_into_chunks(files, separator),
        separator,
        positions,
        numbers,
        [header_error],
    )


def parse_features(
    files: InputFiles,
    target: str,
    features: Sequence[str] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Parse UTF-8 files into a float `target`, a `features` array and the sorted feature `names`.

    `features` defaults to all non-target columns in each file's header. Columns with duplicate
    names are all kept as features, in header order. If several columns match the target name, the
    first one is the target.
    """
    header = F.transform("_header", lambda name: F.coalesce(name, F.lit("")))
    required_features = F.lit(list(features or ())).cast("array<string>")
    columns = F.transform(
        header, lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    feature_columns = F.filter(columns, lambda column: column["at"] != F.col("_aim"))
    if features is not None:
        feature_columns = F.filter(
            feature_columns,
            lambda column: F.array_contains(required_features, column["name"]),
        )
    chunks = (
        _split_into_chunks(files, separator)
        .withColumn("_aim", (F.array_position(header, target) - 1).cast("int"))
        .withColumn("_chosen", F.sort_array(feature_columns))
        .withColumn("names", F.col("_chosen.name"))
    )
    has_missing_features = F.size(F.array_except(required_features, header)) > 0
    header_errors = [
        F.when(F.col("_aim") < 0, "no_target_column"),
        F.when((F.size("names") == 0) | has_missing_features, "no_feature_column"),
    ]
    numeric_positions = F.array_prepend("_chosen.at", F.col("_aim"))
    return _explode_and_validate_records(
        chunks, separator, header_errors, numeric_positions
    ).select(
        *_PARSE_RESULT_COLUMNS,
        "names",
        F.slice("_floats", 2, F.size("names")).alias("features"),
        F.col("_floats")[0].alias("target"),
    )


def parse_fields(
    files: InputFiles,
    separator: str = ",",
    columns: Sequence[str] | None = None,
    fallback_encoding: str | None = None,
    transform_header: Callable[[Column], Column] = lambda header: header,
) -> DataFrame:
    """Parse files into the header `names` and each record's raw `fields`, preserving quotes.

    Files are decoded as UTF-8, or `fallback_encoding` if that fails, and treated as headerless if
    `columns` is given. A file with a single-column header is rejected, since that usually means
    the separator is wrong. `transform_header` maps the header to the value stored in `names`; it
    is evaluated once per chunk rather than per record.
    """
    chunks = _split_into_chunks(files, separator, fallback_encoding)
    header_error = F.when(F.size("_header") == 1, "one_column")
    if columns:
        chunks = chunks.withColumn(
            "_header", F.when(F.isnotnull("_header"), F.lit(list(columns)))
        )
    header_errors, width = ([], len(columns)) if columns else ([header_error], None)
    named_chunks = chunks.withColumn("names", transform_header(F.col("_header")))
    records = _explode_and_validate_records(
        named_chunks, separator, header_errors, F.array().cast("array<int>"), width
    )
    return records.select(
        *_PARSE_RESULT_COLUMNS, "names", F.col("_fields").alias("fields")
    )


def parse_by_position(
    files: InputFiles, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Parse the leading columns of UTF-8 files as `columns`, ignoring the header names."""
    positions = {name: F.lit(position) for position, name in enumerate(columns)}
    header_error = F.when(F.size("_header") < len(columns), "too_few_columns")
    return _parse_columns(
        _split_into_chunks(files, separator),
        separator,
        positions,
        faults=[header_error],
    )


def parse_by_alias(
    files: InputFiles,
    aliases: Mapping[str, Sequence[str]],
    fallback_encoding: str = "GBK",
    separator: str = ",",
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Parse files as UTF-8 or `fallback_encoding`, using each column's first matching alias."""
    positions = {
        name: _header_index(_first_matching_alias(candidates))
        for name, candidates in aliases.items()
    }
    chunks = _split_into_chunks(files, separator, fallback_encoding)
    return _parse_columns(
        chunks, separator, positions, numbers, _missing_column_errors(aliases)
    )


def validate_by_alias(
    files: InputFiles,
    aliases: Mapping[str, Sequence[str]],
    fallback_encoding: str = "GBK",
    separator: str = ",",
) -> DataFrame:
    """Dry-run `parse_by_alias`, reporting each file's encoding, columns, status and counts."""
    status = F.coalesce(
        _file_rejection_reason(_missing_column_errors(aliases)), F.lit("ok")
    )
    width = F.size("_header")
    too_wide = F.filter(
        "_records", lambda record: F.size(csv_text.fields(record, separator)) > width
    )
    matched_columns = {
        f"{name}_column": _first_matching_alias(candidates)
        for name, candidates in aliases.items()
    }
    return (
        _split_into_chunks(files, separator, fallback_encoding)
        .withColumns({**matched_columns, "status": status})
        .withColumn("_too_wide", F.when(F.col("status") == "ok", F.size(too_wide)))
        .groupBy("file_id", "encoding", *matched_columns, "status")
        .agg(
            (F.sum(F.size("_records") - F.col("_too_wide")) - 1).alias("n_records"),
            F.sum("_too_wide").alias("n_rejected"),
        )
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records with their `file_id`, 1-based `record_no` and values."""
    accepted_df = parsed_df.filter(
        F.col("reason").isNull() & F.col("record_no").isNotNull()
    )
    return accepted_df.drop("file_name", "modified_at", "reason")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files and records, each with its `reason`."""
    rejected_df = parsed_df.filter(F.col("reason").isNotNull())
    return rejected_df.select("file_id", "file_name", "record_no", "reason")


def write_parsed_records(parsed_df: DataFrame, output: str) -> DataFrame:
    """Write the parsed table and rejection report under `output`, and return the accepted records.

    The files are parsed once, in small batches; downstream steps read the Parquet output.
    """
    with configured(parsed_df.sparkSession, SMALL_ARROW_BATCH_CONFIG):
        stored_df = write_table(parsed_df, f"{output}/parsed")
    write_table(get_rejected_records(stored_df), f"{output}/rejected")
    return get_accepted_records(stored_df)


def _split_into_chunks(
    files: InputFiles, separator: str, fallback_encoding: str | None = None
) -> DataFrame:
    """Return one row per chunk, with its `_records` and the preceding record count in `_before`.

    Each row of a binary file table is a single chunk. `encoding`, `_header` and `_total` are
    file-level values. The first two are null if the file cannot be decoded, and `_header` is also
    null if the file has no records.
    """
    if isinstance(files, PlainFiles):
        chunks = read_record_chunks(
            files,
            separator,
            ["UTF-8", fallback_encoding] if fallback_encoding else ["UTF-8"],
        )
        return chunks.withColumn("_header", _header_fields(F.col("_first"), separator))
    files = files.withColumn("content", F.coalesce("content", F.lit(b"")))
    decoded_df = _decode_content(files, fallback_encoding)
    records = csv_text.split_csv_records(
        F.regexp_replace("_text", r"\A\x{FEFF}", ""), separator
    )
    return (
        decoded_df.select(*FILE_COLUMNS, "encoding", records.alias("_records"))
        .withColumns({"_before": F.lit(0).cast("long"), "_total": F.size("_records")})
        .withColumn("_header", _header_fields(F.get("_records", 0), separator))
    )


def _decode_content(files: DataFrame, fallback_encoding: str | None) -> DataFrame:
    """Decode `content` into `_text` and add its `encoding`: UTF-8 if valid, else the fallback."""
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    fallback_text = F.lit(None)
    if fallback_encoding:
        fallback_text = _try_decode(
            F.when(~is_utf8, F.col("content")), fallback_encoding
        )
    text = F.when(is_utf8, F.col("content").cast("string")).otherwise(F.col("_other"))
    encoding = F.when(is_utf8, "UTF-8").when(
        F.col("_other").isNotNull(), fallback_encoding
    )
    return files.withColumn("_other", fallback_text).withColumns(
        {"_text": text, "encoding": encoding}
    )


def _header_fields(record: Column, separator: str) -> Column:
    return F.transform(csv_text.fields(record, separator), csv_text.field_value)


def _header_index(name: Column) -> Column:
    return (F.array_position("_header", name) - 1).cast("int")


def _first_matching_alias(candidates: Sequence[str]) -> Column:
    return F.get(F.array_intersect(F.lit(list(candidates)), "_header"), 0)


def _missing_column_errors(aliases: Mapping[str, Sequence[str]]) -> list[Column]:
    return [
        F.when(_first_matching_alias(candidates).isNull(), f"no_{name}_column")
        for name, candidates in aliases.items()
    ]


def _file_rejection_reason(header_errors: Sequence[Column]) -> Column:
    decode_error = F.when(F.col("encoding").isNull(), "undecodable")
    return F.coalesce(
        decode_error.when(F.col("_header").isNull(), "empty"), *header_errors
    )


def _parse_columns(
    chunks: DataFrame,
    separator: str,
    positions: Mapping[str, Column],
    numbers: Sequence[str] = (),
    faults: Sequence[Column] = (),
    has_header: bool = True,
) -> DataFrame:
    text_columns = [name for name in positions if name not in numbers]
    numeric_positions = F.array(*map(positions.get, numbers)).cast("array<int>")
    chunks = chunks.withColumn("_text_at", F.array(*map(positions.get, text_columns)))
    width = None if has_header else len(positions)
    values = {name: F.col("_floats")[i] for i, name in enumerate(numbers)} | {
        name: csv_text.field_value(F.get("_fields", F.col("_text_at")[i]))
        for i, name in enumerate(text_columns)
    }
    records = _explode_and_validate_records(
        chunks, separator, faults, numeric_positions, width
    )
    return records.select(
        *_PARSE_RESULT_COLUMNS, *[values[name].alias(name) for name in positions]
    )


def _explode_and_validate_records(
    chunks: DataFrame,
    separator: str,
    faults: Sequence[Column],
    numeric_positions: Column,
    width: int | None = None,
) -> DataFrame:
    """Explode chunks into one row per record, rejected file or empty file.

    Adds `record_no`, `reason`, `_fields` and the `_floats` parsed from `numeric_positions`. Files
    are assumed to have a header unless `width` is given.
    """
    n_headers = int(width is None)
    is_first_chunk = F.col("_before") == 0
    validated_chunks = chunks.withColumns(
        {
            "reason": _file_rejection_reason(faults),
            "_number_at": numeric_positions,
            "_width": F.size("_header") if width is None else F.lit(width),
            "_skipped": F.when(is_first_chunk, n_headers).otherwise(0),
        }
    )
    data_records = F.slice("_records", F.col("_skipped") + 1, F.size("_records"))
    # For a rejected or empty file, the first chunk emits a null placeholder record.
    has_data = F.col("reason").isNull() & (F.col("_total") > n_headers)
    output_records = F.when(has_data, data_records).when(
        is_first_chunk, F.array(F.lit(None).cast("string"))
    )
    record_no = F.col("_before") + F.col("_skipped") + F.col("_index") + 1 - n_headers
    field_count_error = F.when(F.size("_fields") > F.col("_width"), "too_many_fields")
    # A single loop over all numeric fields keeps the generated code below the JVM's JIT size limit.
    floats = F.transform(
        "_number_at",
        lambda position: csv_text.parse_float_field(F.get("_fields", position)),
    )
    return (
        validated_chunks.select(
            "*", F.posexplode(output_records).alias("_index", "_record")
        )
        .withColumn("_fields", csv_text.fields(F.col("_record"), separator))
        .withColumn("record_no", F.when(F.col("_record").isNotNull(), record_no))
        .withColumns(
            {"_floats": floats, "reason": F.coalesce("reason", field_count_error)}
        )
    )


def _try_decode(data: Column, encoding: str) -> Column:
    """Decode a binary column. Null out values that need no decoding to keep them in the JVM."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array(
            [decoded(value, encoding) for value in values.to_pylist()], pa.string()
        )

    return decode(data)
