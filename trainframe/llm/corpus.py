"""Shared helpers for corpus operators: text chunking, skew-safe aggregation and span removal."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.operators.distribution import SizedTable

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_NUM_SALTS = 64

Span = tuple[int, int]


def valid_utf8_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text().alias("text")
    )


def filter_by_id(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop rows whose doc_id is in `ids`, broadcasting small id sets to avoid a shuffle."""
    distinct_ids = SizedTable.materialize(ids.select("doc_id").distinct())
    lookup = distinct_ids.frame.toDF("listed_id").hint(
        "broadcast" if distinct_ids.is_small else "merge"
    )
    return docs.join(
        lookup, docs["doc_id"] == lookup["listed_id"], "semi" if keep else "anti"
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `n_bytes` of `text`, plus up to one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // n_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add the group's `aggregates` to each row, keeping only the groups that satisfy `having`.

    A window function would send a whole group to one task. Instead, the aggregates are partially
    computed before the shuffle and attached with a salted join, replicated only to the salts
    present in each group. `df` is scanned twice.
    """
    groups = df.groupBy(key).agg(
        salt_bitmask(salt_by),
        (F.lit(True) if having is None else having).alias("_wanted"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    replicated = explode_salts(groups.filter(F.col("_wanted")).drop("_wanted"))
    salted = df.withColumn("_salt", compute_salt(salt_by))
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def compute_salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), _NUM_SALTS).cast("int")


def salt_bitmask(column: str) -> Column:
    """Return an aggregate named `_salts`: a bitmask of the salts present in a group."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), compute_salt(column))
    return F.bit_or(bit).alias("_salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Explode the `_salts` bitmask into one row per set bit, with its index in `_salt`."""
    exploded = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return exploded.filter(F.bit_get("_salts", "_salt") == 1).drop("_salts")


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether a group has multiple distinct values of `column`."""
    return F.min(column) != F.max(column)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_windows_to_spans(starts: np.ndarray, width: int) -> list[Span]:
    """Merge overlapping or adjacent windows of `width` into spans. `starts` must be ascending."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > width)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(zip(first_starts.tolist(), (last_starts + width).tolist()))


def delete_byte_spans(data: bytes, spans: Iterable[Span]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(data[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
