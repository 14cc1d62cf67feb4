"""Shuffle roughly one record per word of a corpus by key, and return per-document annotations.

As individual Spark rows, these records would produce shuffle files several times the corpus size.
Instead, each task serializes all its records for one hash bucket into a single compressed row (a
packet), and Spark groups the packets by bucket. The bucket count scales with the corpus, which
keeps each bucket small. To keep packets from shrinking as well, fan-out is bounded: each sender
writes to a limited number of groups, which forward the records as in a butterfly network. Two hops
support about 250 TB of text.

Each task also emits a key only once per chunk of text, even for hot keys. The annotations this
map-side deduplication yields for the chunk's other documents are already final, and go through the
same shuffle under negative addresses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.llm.corpus import chunk_batches
from trainframe.llm.hashing import to_binary_array, mix64
from trainframe.operators.distribution import get_task_count

MAX_FAN_OUT = 8192

_CHUNK_BYTES = 4 * 2**20
_PACKET_SCHEMA = "address int, payload binary"

ColumnArrays = dict[str, np.ndarray]


def bucket_count(spark: SparkSession, total_size: int | None, bucket_size: int) -> int:
    """Return the bucket count for `total_size`, rounded up to a multiple of the task count."""
    n_tasks = get_task_count(spark)
    return n_tasks * max(1, math.ceil((total_size or 0) / bucket_size / n_tasks))


def compare_in_buckets(
    texts: DataFrame,
    n_buckets: int,
    record_dtype: np.dtype,
    note_dtype: np.dtype,
    emit: Callable[[pa.RecordBatch], tuple[np.ndarray, ColumnArrays, ColumnArrays]],
    compare: Callable[[ColumnArrays], ColumnArrays],
    forward: tuple[Callable[[ColumnArrays], ColumnArrays], np.dtype] | None = None,
) -> DataFrame:
    """Co-locate records by partition key, compare them, and return annotations as (doc_id, notes).

    `emit` maps a chunk of `texts`, sorted by id, to partition keys, records and final annotations.
    `compare` maps a bucket's records to annotations, which have the columns `doc_id` and `note`.
    `forward` is an optional (function, dtype) pair that maps the shuffled annotations to new ones,
    which are returned instead. The result has one row per annotated document.
    """
    record_layout = np.dtype([*record_dtype.descr, ("bucket", "<i4")])
    annotation_layout = _annotation_dtype(note_dtype)
    first_stride, *later_strides = _compute_hop_strides(n_buckets)

    def serialize_annotations(notes: ColumnArrays, origin: int) -> pa.RecordBatch:
        bucketed = notes | {"bucket": ~_assign_buckets(notes["doc_id"], n_buckets)}
        return _serialize_packets(
            bucketed, _annotation_dtype(notes["note"].dtype), first_stride, origin
        )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            partition_keys, records, notes = emit(chunk)
            origin = _assign_buckets(chunk["doc_id"].to_numpy(), n_buckets)[0]
            bucketed = records | {"bucket": _assign_buckets(partition_keys, n_buckets)}
            yield _serialize_packets(bucketed, record_layout, first_stride, origin)
            yield serialize_annotations(notes, origin)

    def compare_bucket(address: int, packets: pa.Table) -> pa.RecordBatch:
        if address < 0:
            return serialize_annotations(
                _deserialize_packets(packets, annotation_layout), address
            )
        return serialize_annotations(
            compare(_deserialize_packets(packets, record_layout)), address
        )

    def forward_annotations(address: int, packets: pa.Table) -> pa.RecordBatch:
        return serialize_annotations(
            forward[0](_deserialize_packets(packets, annotation_layout)), address
        )

    def route_packets(packets: DataFrame, notes: np.dtype) -> DataFrame:
        for stride in later_strides:
            relay = partial(
                _forward_packets, records=record_layout, notes=notes, stride=stride
            )
            packets = _apply_per_address(packets, relay)
        return packets

    # Sort the input so that a retried task produces the same chunks and packets.
    sorted_texts = texts.where(F.col("doc_id").isNotNull()).sortWithinPartitions(
        "doc_id", "text"
    )
    packets = _apply_per_address(
        route_packets(
            sorted_texts.mapInArrow(emit_packets, _PACKET_SCHEMA), annotation_layout
        ),
        compare_bucket,
    )
    output_layout = _annotation_dtype(forward[1]) if forward else annotation_layout
    if forward:
        packets = _apply_per_address(
            route_packets(packets, annotation_layout), forward_annotations
        )
    group_by_doc = partial(_group_annotations_by_doc, layout=output_layout)
    return _apply_per_address(
        route_packets(packets, output_layout),
        group_by_doc,
        "doc_id bigint, notes binary",
    )


def build_annotations(
    doc_ids: np.ndarray, note_dtype: np.dtype, *fields: np.ndarray | int
) -> ColumnArrays:
    notes = np.empty(len(doc_ids), note_dtype)
    for name, values in zip(note_dtype.names, fields, strict=True):
        notes[name] = values
    return {"doc_id": doc_ids, "note": notes}


def find_first_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Factorize `keys`, returning each row's code and each key's first row and minimum doc id."""
    codes = pd.factorize(keys)[0]
    first_rows = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)
    min_doc_ids = doc_ids[first_rows]
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return codes, first_rows, min_doc_ids


def _annotation_dtype(note_dtype: np.dtype) -> np.dtype:
    return np.dtype([("doc_id", "<i8"), ("note", note_dtype), ("bucket", "<i4")])


def _forward_packets(
    address: int, packets: pa.Table, records: np.dtype, notes: np.dtype, stride: int
) -> pa.RecordBatch:
    layout = notes if address < 0 else records
    return _serialize_packets(
        _deserialize_packets(packets, layout), layout, stride, address
    )


def _group_annotations_by_doc(
    _: int, packets: pa.Table, layout: np.dtype
) -> pa.RecordBatch:
    notes = _deserialize_packets(packets, layout)
    order, doc_ids, offsets = _runs(notes["doc_id"])
    notes_per_doc = to_binary_array(notes["note"].take(order), offsets)
    return pa.record_batch({"doc_id": doc_ids, "notes": notes_per_doc})


def _compute_hop_strides(n_buckets: int) -> list[int]:
    """Return the number of buckets per destination group at each hop. The last stride is 1."""
    n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_buckets)
    return [
        math.ceil(n_buckets ** (1 / n_hops)) ** hops_left
        for hops_left in reversed(range(n_hops))
    ]


def _apply_per_address(
    packets: DataFrame,
    handler: Callable[[int, pa.Table], pa.RecordBatch],
    schema: str = _PACKET_SCHEMA,
) -> DataFrame:
    def apply_handler(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([handler(group["address"][0].as_py(), group)])

    repartitioned = packets.repartitionById(
        get_task_count(packets.sparkSession), "address"
    )
    return repartitioned.groupBy("address").applyInArrow(apply_handler, schema)


def _assign_buckets(partition_keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(partition_keys.view(np.uint64)) % n_buckets).astype(np.int32)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices of `keys`, the distinct keys, and their offsets in sorted order."""
    order = pc.sort_indices(pa.array(keys)).to_numpy().view(np.int64)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return order, keys[starts], np.append(starts, len(keys))


def _serialize_packets(
    columns: ColumnArrays, layout: np.dtype, stride: int, origin: int
) -> pa.RecordBatch:
    """Build one packet per `stride` buckets, addressed to the one at index `origin % stride`."""
    order, addresses, offsets = _runs(
        columns["bucket"] // stride * stride + origin % stride
    )
    fields = [
        columns[name].astype(layout[name].base, copy=False).take(order, 0)
        for name in layout.names
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(b"".join(field[start:end].tobytes() for field in fields))
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {"address": addresses, "payload": pa.array(payloads, pa.binary())}
    )


def _deserialize_packets(packets: pa.Table, layout: np.dtype) -> ColumnArrays:
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = [
        memoryview(decompress(payload)) for payload in packets["payload"].to_pylist()
    ]
    row_counts = [len(payload) // layout.itemsize for payload in payloads]
    columns = {}
    for name, (dtype, offset) in layout.fields.items():
        buffers = (
            p[n * offset : n * (offset + dtype.itemsize)]
            for p, n in zip(payloads, row_counts)
        )
        columns[name] = np.frombuffer(b"".join(buffers), dtype)
    return columns
