"""Split plain CSV files of any size into chunks of complete records in the tasks that read them.

A task that starts mid-file does not know whether it is inside a quoted field, the file's encoding,
or how many records precede it. A first scan therefore summarizes each byte range of a file in one
row. The summaries are resolved into a table of record boundaries, which a second scan uses to split
and decode each range locally. Only the *boundary records*, the first record that ends in each
range, are reassembled from bytes stored in the summaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.operators.distribution import (
    SizedTable,
    arrow_schema,
    lookup_join,
    create_small_table,
)
from trainframe.sources.record_bounds import (
    BLOCK_BYTES,
    Dialect,
    RecordBounds,
    SegmentSummary,
    iter_key_runs,
    resolve_record_bounds,
    iter_complete_records,
)
from trainframe.workspace import stage_parquet

FILE_COLUMNS = ("file_id", "file_name", "modified_at")

MAX_QUOTED_BYTES_CONF = "spark.trainframe.maxQuotedBytes"
DEFAULT_MAX_QUOTED_BYTES = 16 * 2**20

_RANGE_SCHEMA = "range struct<file_id: bigint, start: bigint>"
_RECORD_BOUNDS_SCHEMA = (
    "n_records bigint, head bigint, tail bigint, ends_quoted boolean"
)
_SUMMARIES_SCHEMA = (
    f"{_RANGE_SCHEMA}, n_bytes bigint, before_quote bigint, after_quote bigint, "
    f"readings array<struct<{_RECORD_BOUNDS_SCHEMA}>>, encodings array<string>, edges binary"
)
_BOUNDARIES_SCHEMA = f"{_RANGE_SCHEMA}, n_bytes bigint, encoding string, _before bigint, {_RECORD_BOUNDS_SCHEMA}"
_CHUNKS_SCHEMA = "file_id bigint, _before bigint, _records array<string>"


@dataclass(frozen=True)
class PlainFiles:
    """A file `listing`, including empty files, and a lazy DataFrame of the files' `lines`.

    Each line has its `range`, a `line` number that increases within the range, and its `content`.
    """

    listing: SizedTable
    lines: DataFrame


def read_lines(spark: SparkSession, path: str, first_id: int = 1) -> PlainFiles:
    """Read a file, directory or glob as lines, assigning file IDs in path order from `first_id`."""
    text_df = _clone_session_with_fixed_splits(spark).read.text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    # A scan skips zero-byte files, and formats paths that have no host with a single slash.
    file_names = sorted(
        re.sub("^([^/]*:)///", r"\1/", name) for name in text_df.inputFiles()
    )
    file_names = create_small_table(
        spark, enumerate(file_names, first_id), "file_id bigint, file_name string"
    )
    file_name_col = F.col("_metadata.file_path").alias("file_name")
    modified_times = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    modified_times = modified_times.select(
        file_name_col, F.col("modificationTime").alias("modified_at")
    )
    listing = SizedTable.materialize(
        file_names.join(modified_times.hint("merge"), "file_name", "left")
    )

    lines = text_df.select(
        file_name_col,
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").cast("binary").alias("content"),
    )
    # Union with an empty DataFrame to rebind the lines to the caller's session.
    lines = create_small_table(spark, [], lines.schema.toDDL()).limit(0).union(lines)
    lines_with_ids = lookup_join(lines, listing, "file_name", ["start"])
    file_range = F.struct("file_id", "start").alias("range")
    return PlainFiles(listing, lines_with_ids.select(file_range, "line", "content"))


def read_record_chunks(
    files: PlainFiles, separator: str, encodings: Sequence[str]
) -> DataFrame:
    """Return one row per chunk: its decoded `_records` and the preceding record count, `_before`.

    A chunk holds about a megabyte or a single record. It also carries its file's `_first` record,
    `_total` record count and `encoding`, the first of `encodings` that can decode the whole file.
    An undecodable file or a file without records produces a single empty chunk.

    A quote that is never closed, or not within the byte limit set by `MAX_QUOTED_BYTES_CONF`, is
    treated as a literal character. The files must not change until the chunks have been read.
    """
    if len(separator.encode()) != 1:
        raise ValueError(
            f"plain files need one ASCII character as separator, not {separator!r}"
        )
    max_quoted_bytes = files.lines.sparkSession.conf.get(
        MAX_QUOTED_BYTES_CONF, str(DEFAULT_MAX_QUOTED_BYTES)
    )
    dialect = Dialect(separator, encodings, int(max_quoted_bytes))
    summaries = stage_parquet(_summarize_ranges(files, dialect), "csv-summaries")
    boundaries = SizedTable.materialize(_resolve_range_boundaries(summaries, dialect))
    boundary_records = _reassemble_boundary_records(summaries, boundaries)

    is_decodable = F.col("encoding").isNotNull()
    record_counts = boundaries.frame.groupBy("range.file_id", "encoding").agg(
        F.sum(F.when(is_decodable, F.col("n_records")).otherwise(0)).alias("_total")
    )
    first_records = boundary_records.filter(F.col("_before") == 0).select(
        "file_id", F.col("record").alias("_first")
    )
    encoding = F.when(F.col("_total").isNull(), encodings[0]).otherwise(
        F.col("encoding")
    )
    file_metadata = SizedTable.materialize(
        files.listing.frame.join(record_counts.hint("merge"), "file_id", "left")
        .join(first_records.hint("merge"), "file_id", "left")
        .withColumns({"encoding": encoding, "_total": F.zeroifnull("_total")})
    )
    first_chunks = file_metadata.frame.withColumns(
        {
            "_before": F.lit(0).cast("long"),
            "_records": F.array_compact(F.array("_first")),
        }
    )
    boundary_chunks = boundary_records.filter(F.col("_before") > 0).select(
        "file_id", "_before", F.array("record")
    )
    remaining_chunks = _read_interior_chunks(files, boundaries, dialect).union(
        boundary_chunks
    )
    return lookup_join(
        remaining_chunks, file_metadata, "file_id", ["_before"]
    ).unionByName(first_chunks)


def _clone_session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that file splits stay the same even if config or executors change."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Application-level configs cannot be set here, and already apply to the clone.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    conf_key = "spark.sql.files.minPartitionNum"
    parallelism = spark.sparkContext.defaultParallelism
    cloned_session.conf.set(conf_key, spark.conf.get(conf_key, None) or parallelism)
    return cloned_session


def _summarize_ranges(files: PlainFiles, dialect: Dialect) -> DataFrame:
    """First scan: build each range's `SegmentSummary` by merging the summaries of its blocks."""
    schema = arrow_schema(_SUMMARIES_SCHEMA)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, blocks in _iter_range_blocks(batches):
            summary = SegmentSummary.of(
                next(blocks), dialect, starts_file=row["range"]["start"] == 0
            )
            for block in blocks:
                summary = summary.followed_by(
                    SegmentSummary.of(block, dialect), dialect
                )
            yield pa.RecordBatch.from_pylist([row | summary._asdict()], schema)

    return _ensure_line_order(files.lines, files.listing).mapInArrow(
        summarize, _SUMMARIES_SCHEMA
    )


def _resolve_range_boundaries(summaries: DataFrame, dialect: Dialect) -> DataFrame:
    """Resolve each range's `RecordBounds`, shuffling only a few values per range by file."""
    schema = arrow_schema(_BOUNDARIES_SCHEMA)

    def resolve_file(file_summaries: pa.Table) -> pa.Table:
        rows = sorted(file_summaries.to_pylist(), key=lambda row: row["range"]["start"])
        ranges = [row.pop("range") for row in rows]
        segments = []
        for row in rows:
            segments.append(
                SegmentSummary(
                    **row | {"readings": [RecordBounds(**r) for r in row["readings"]]}
                )
            )
        valid_encodings = (
            name
            for name in dialect.encodings
            if all(name in s.encodings for s in segments)
        )
        encoding = next(valid_encodings, None)
        resolved_bounds = resolve_record_bounds(segments, dialect)
        record_offsets = accumulate(
            (bounds.n_records for bounds in resolved_bounds), initial=0
        )
        resolved_rows = [
            dict(
                zip(
                    schema.names,
                    (file_range, segment.n_bytes, encoding, record_offset, *bounds),
                )
            )
            for file_range, segment, record_offset, bounds in zip(
                ranges, segments, record_offsets, resolved_bounds
            )
        ]
        return pa.Table.from_pylist(resolved_rows, schema)

    return (
        summaries.drop("edges")
        .groupBy("range.file_id")
        .applyInArrow(resolve_file, _BOUNDARIES_SCHEMA)
    )


def _reassemble_boundary_records(
    summaries: DataFrame, boundaries: SizedTable
) -> DataFrame:
    """Reassemble the first `record` ending in each range from fragments in the ranges it spans."""

    @F.arrow_udf("string")
    def decode(records: pa.Array, encodings: pa.Array) -> pa.Array:
        pairs = zip(records.to_pylist(), encodings.to_pylist())
        texts = [
            b"".join(fragments).lstrip(b"\r\n").decode(encoding)
            for fragments, encoding in pairs
        ]
        return pa.array(texts, pa.string())

    edges = F.col("edges")
    has_record_end = F.col("n_records") > 0
    ends_quoted = F.col("ends_quoted")
    head = F.when(
        has_record_end | ends_quoted, F.substr(edges, F.lit(1), F.col("head"))
    )
    tail = F.when(has_record_end & ends_quoted, F.substr(edges, -F.col("tail")))
    fragments = F.stack(
        F.lit(2), "_before", head, F.col("_before") + F.col("n_records"), tail
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"]
    return (
        lookup_join(summaries.select("range", "edges"), boundaries, "range", ["range"])
        .select("range.*", "encoding", fragments.alias("_before", "piece"))
        .dropna()
        .groupBy("file_id", "_before", "encoding")
        .agg(sorted_fragments.alias("pieces"))
        .select("file_id", "_before", decode("pieces", "encoding").alias("record"))
    )


def _read_interior_chunks(
    files: PlainFiles, boundaries: SizedTable, dialect: Dialect
) -> DataFrame:
    """Second scan: read the complete records that follow each range's boundary record."""
    schema = arrow_schema(_CHUNKS_SCHEMA)

    def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, blocks in _iter_range_blocks(batches):
            interior_blocks = _trim_head_and_tail(
                blocks, row["n_bytes"], row["head"], row["tail"] - 1
            )
            record_offset = row["_before"] + 1
            for records in iter_complete_records(
                interior_blocks, dialect, row["encoding"]
            ):
                chunk = pa.ListArray.from_arrays([0, len(records)], records)
                yield pa.record_batch(
                    [[row["range"]["file_id"]], [record_offset], chunk], schema=schema
                )
                record_offset += len(records)

    lines_with_bounds = lookup_join(
        files.lines, boundaries, "range", ["range"], "inner"
    )
    filtered_lines = lines_with_bounds.filter(
        F.col("encoding").isNotNull() & (F.col("n_records") > 1)
    )
    lines = _ensure_line_order(
        filtered_lines.drop("n_records", "ends_quoted"), files.listing, boundaries
    )
    return lines.mapInArrow(split_ranges, _CHUNKS_SCHEMA)


def _ensure_line_order(lines: DataFrame, *joined_tables: SizedTable) -> DataFrame:
    """Re-sort lines if a joined table is too large to broadcast; broadcast joins preserve order."""
    if not all(table.is_small for table in joined_tables):
        lines = lines.sortWithinPartitions("range", "line")
    return lines.drop("line")


def _iter_range_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each range's metadata columns and its lines concatenated into blocks."""

    def iter_blocks() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            file_id, range_start = batch["range"].flatten()
            if file_id.null_count:
                raise RuntimeError("a file was read that is not in the listing")
            content = batch["content"].cast(pa.binary())
            metadata = batch.drop_columns("content")
            line_sizes = pc.binary_length(content).to_numpy().astype(np.int64) + 1
            for start, end in iter_key_runs(
                file_id, range_start, np.cumsum(line_sizes) // BLOCK_BYTES
            ):
                joined_lines = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], content), b"\n"
                )
                yield metadata.slice(start, 1).to_pylist()[0], joined_lines[
                    0
                ].as_py() + b"\n"

    return (
        (row, map(itemgetter(1), group))
        for row, group in groupby(iter_blocks(), itemgetter(0))
    )


def _trim_head_and_tail(
    blocks: Iterable[bytes], n_bytes: int, head: int, tail: int
) -> Iterator[bytes]:
    bytes_read = 0
    for block in blocks:
        yield block[max(0, head - bytes_read) : max(0, n_bytes - tail - bytes_read)]
        bytes_read += len(block)
    if bytes_read != n_bytes:
        raise RuntimeError("a file changed between the two scans that read it")
