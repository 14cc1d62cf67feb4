"""Exact substring deduplication: remove byte strings that occur in an earlier document.

Column-wise suffix sorting takes one round per symbol of the longest string, so documents are split
into short overlapping substrings. Anchors (minimizers) partition the substrings so that equal
windows always land in the same group, and each group is sorted independently. In a group's suffix
array, a run of long common prefixes (LCPs) is a set of equal windows, and all windows outside the
run's earliest document are repeats.

Two sources of skew are reduced before sorting. For identical texts, only the first and last copies
are sorted, and the copies between them reuse the last one's result. For hot anchors, each chunk
shuffles each distinct substring only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, TypeVar
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from trainframe.llm.corpus import (
    SPANS_SCHEMA,
    to_record_batch,
    chunk_batches,
    merge_windows_to_spans,
    delete_byte_spans,
    has_multiple_values,
    select_id_and_text,
    with_group_aggregates,
)
from trainframe.llm.hashing import (
    PowerTable,
    RabinKarp,
    flatten_to_bytes,
    mix64,
    expand_runs,
)
from trainframe.llm.packets import (
    ColumnArrays,
    bucket_count,
    compare_in_buckets,
    find_first_occurrences,
    build_annotations,
)
from trainframe.operators.distribution import arrow_schema, salted_join
from trainframe.workspace import ensure_shared_dir, stage_parquet

_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, n_removed bigint, removed {SPANS_SCHEMA}, kept binary"
_WINDOWS_PER_STRING = 64
_ANCHORS_PER_GROUP = 2**17

# `version` is a text hash that distinguishes rows with the same id. Bit i of `windows` marks the
# window at `start` + i as a repeat. A substring that was not shuffled reuses the result of the
# substring at offset `like`.
_REPEAT_DTYPE = np.dtype(
    [("version", "<u4"), ("start", "<u4"), ("like", "<u4"), ("windows", "<u8")]
)
_ORIGIN_FIELDS = [
    ("doc_id", "<i8"),
    ("version", "<u4"),
    ("start", "<u4"),
    ("route", "<u4"),
]

ROUTE_DTYPE = np.dtype([("anchor", "<u8"), ("route", "<u4")])
# Reserved route values. Windows of a hot anchor are partitioned by the anchor, and windows of a
# crowded anchor by their own hash.
UNSHARED, HOT, CROWDED = 0, 1, 2

_MAX_WINDOWS_PER_ANCHOR = 22
_ROUTE_BYTES = 1024
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_HASH_BATCH_BYTES = 2**16

_COUNT_FIELDS = [("uses", "<u4"), ("variants", "<u4"), ("later_holders", "<u4")]
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "<u8"), ("doc_id", "<i8"), ("place", "<u4"), *_COUNT_FIELDS]
)
_FORWARDED_ROUTE_DTYPE = np.dtype([*ROUTE_DTYPE.descr, ("recipient", "<i8")])

Rows = TypeVar("Rows", bound=tuple)

MAX_STRING_LENGTH = 255

# Each entry represents one suffix. The low byte is the preceding symbol (the BWT value), and the
# high byte is the LCP length with the previous entry, so the minimum entry has the shortest LCP.
_ENTRY_DTYPE = np.dtype("<u2")
_SYMBOL_MASK = np.uint16(255)
# Added to a symbol to flag an entry whose rank is needed.
_MARK_BIT = np.uint16(256)


class _Substrings(NamedTuple):
    """Candidate substrings. `start` is a byte offset into the text of `row`."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    route: np.ndarray
    is_hot: np.ndarray
    digest: np.ndarray


class AnchorSkewLimits(NamedTuple):
    """Thresholds at which an anchor is hot (occurrences) or crowded (distinct contexts)."""

    hot_from: int = 2**10
    crowded_from: int = 2**15


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed per document as 50-byte repeats, and a hash of the remaining bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs, min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    limits: AnchorSkewLimits = AnchorSkewLimits(),
    scratch: str | None = None,
) -> DataFrame:
    """Remove every `min_length`-byte window that also occurs in a document with a smaller id.

    Returns one row per input row: doc_id, n_bytes, n_removed, `removed` (maximal UTF-8 byte
    intervals, end exclusive) and the `kept` bytes, which may start or end mid-character. Texts
    shorter than `min_length` are unchanged. Rows with the same id are not deduplicated against each
    other, and rows with a null id are unchanged and cause no removals.

    `limits` only affects load balancing, not the result. Tasks write sequential temporary files
    under `scratch`, a URI that PyArrow can open, which defaults to the cluster's shared directory.
    Each task needs about 50 bytes of memory per byte of the longest text.
    """
    if not 1 <= min_length <= MAX_STRING_LENGTH - _WINDOWS_PER_STRING:
        raise ValueError(
            f"min_length must be 1 to {MAX_STRING_LENGTH - _WINDOWS_PER_STRING}"
        )
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    ensure_shared_dir(spark)
    scratch = scratch or spark.sparkContext.getCheckpointDir()

    duplicates, n_bytes = _find_duplicate_texts(texts)
    texts_to_sort = _exclude_duplicates(texts, duplicates)
    routes = stage_parquet(
        route_shared_anchors(texts_to_sort, n_bytes, min_length, limits), "routes"
    )
    route_bytes = routes.agg(F.sum(F.octet_length("notes"))).first()[0]
    repeats = compare_in_buckets(
        texts_to_sort.join(routes.hint("merge"), "doc_id"),
        bucket_count(spark, route_bytes, _ANCHORS_PER_GROUP * ROUTE_DTYPE.itemsize),
        np.dtype(
            [*_ORIGIN_FIELDS, ("symbols", "u1", (_max_string_length(min_length),))]
        ),
        _REPEAT_DTYPE,
        partial(_build_candidate_strings, width=min_length),
        partial(_find_repeats_in_group, width=min_length, scratch=scratch),
    )
    annotated_df = _attach_repeat_metadata(
        texts, stage_parquet(repeats, "repeated-windows"), duplicates
    )
    remove_spans = partial(
        _remove_repeated_spans, width=min_length, schema=arrow_schema(_RESULT_SCHEMA)
    )
    return annotated_df.mapInArrow(remove_spans, _RESULT_SCHEMA)


def _text_digest() -> Column:
    return F.sha2("text", 256)


def _find_duplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the exact duplicates that can skip sorting, and the total size of all texts in bytes.

    The DataFrame has (doc_id, digest, stand_in) for each copy between a text's first and last.
    All copies after the first have the same result, so these reuse that of the last, `stand_in`.
    """
    size = F.octet_length("text").alias("size")
    doc_id = F.col("doc_id")
    digests = stage_parquet(
        texts.select(doc_id, _text_digest().alias("digest"), size), "digests"
    )
    id_bounds = {"first": F.min(doc_id), "stand_in": F.max(doc_id)}
    groups = with_group_aggregates(
        digests, "digest", "doc_id", has_multiple_values("doc_id"), **id_bounds
    )
    middle_copies = groups.filter(
        (doc_id > F.col("first")) & (doc_id < F.col("stand_in"))
    )
    duplicates = stage_parquet(
        middle_copies.select(doc_id, "digest", "stand_in").distinct(), "copies"
    )
    return duplicates, digests.agg(F.sum("size")).first()[0] or 0


def _exclude_duplicates(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    digests_by_id = duplicates.groupBy("doc_id").agg(
        F.collect_set("digest").alias("copied")
    )
    is_duplicate = F.array_contains("copied", _text_digest()).eqNullSafe(True)
    return (
        texts.join(digests_by_id.hint("merge"), "doc_id", "left")
        .filter(~is_duplicate)
        .drop("copied")
    )


def _attach_repeat_metadata(
    texts: DataFrame, repeats: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Join each text to the `notes` of its `stand_in` copy, falling back to those of its own id."""
    stand_in_repeats = repeats.withColumnRenamed("doc_id", "stand_in")
    notes_by_digest = F.map_from_entries(
        F.collect_list(F.struct("digest", "notes"))
    ).alias("borrowed")
    inherited_notes = (
        salted_join(duplicates, stand_in_repeats, "stand_in", ["doc_id"])
        .groupBy("doc_id")
        .agg(notes_by_digest)
    )
    notes = F.coalesce(F.try_element_at("borrowed", _text_digest()), "notes").alias(
        "notes"
    )
    return (
        texts.join(repeats.hint("merge"), "doc_id", "left")
        .join(inherited_notes.hint("merge"), "doc_id", "left")
        .select("doc_id", "text", notes)
    )


def _max_string_length(width: int) -> int:
    return width + _WINDOWS_PER_STRING - 1


def _split_into_substrings(
    few: pa.RecordBatch, hashes: RabinKarp, bounds: np.ndarray, width: int
) -> _Substrings:
    """Merge adjacent windows with the same route into segments, then split those into substrings."""
    runs = find_anchor_runs(hashes, bounds, width)
    route = lookup_routes(runs.anchor, few["notes"])
    shared_idx = np.flatnonzero(route != UNSHARED)
    row, first, end, anchor, route = (column[shared_idx] for column in (*runs, route))
    is_hot = route <= CROWDED
    extends_previous = (
        (route == np.roll(route, 1))
        & (first == np.roll(end, 1))
        & (row == np.roll(row, 1))
    )
    segment_starts = np.flatnonzero(is_hot | ~extends_previous)
    sizes = np.add.reduceat(end - first, segment_starts)
    step = np.where(route[segment_starts] == CROWDED, 1, _WINDOWS_PER_STRING)

    segment, position = expand_runs(-(-sizes // step))
    run = segment_starts[segment]
    offset = position * step[segment]
    start = first[run] + offset
    n_windows = np.minimum(step[segment], sizes[segment] - offset)
    digest = hashes.spans(start, start + n_windows + width - 1)
    skew_conditions = [route[run] == HOT, route[run] == CROWDED]
    partition_key = np.select(skew_conditions, [anchor[run], digest], route[run])
    return _Substrings(
        row[run],
        start - bounds[row[run]],
        n_windows,
        partition_key,
        is_hot[run],
        digest,
    )


def _build_candidate_strings(
    chunk: pa.RecordBatch, width: int
) -> tuple[np.ndarray, ColumnArrays, ColumnArrays]:
    substrings = map_hashed_batches(chunk, partial(_split_into_substrings, width=width))
    data, bounds = flatten_to_bytes(chunk["text"])
    versions = np.array(
        [xxh32_intdigest(data[a:b]) for a, b in zip(bounds, bounds[1:])]
    )
    doc_ids = chunk["doc_id"].to_numpy()[substrings.row]
    versions = versions[substrings.row]

    hot_idx = np.flatnonzero(substrings.is_hot)
    canonical_idx = np.arange(len(doc_ids))
    group_ids, first_idx, _ = find_first_occurrences(
        substrings.digest[hot_idx], doc_ids[hot_idx]
    )
    canonical_idx[hot_idx] = hot_idx[first_idx[group_ids]]
    is_canonical = canonical_idx == np.arange(len(doc_ids))
    all_windows_mask = ~np.uint64(0) >> (
        _WINDOWS_PER_STRING - substrings.n_windows
    ).astype(np.uint64)
    is_later_doc = doc_ids > doc_ids[canonical_idx]
    reference_starts = np.where(
        is_later_doc, substrings.start, substrings.start[canonical_idx]
    )
    fields = (
        versions,
        substrings.start,
        reference_starts,
        all_windows_mask * is_later_doc,
    )
    annotations = build_annotations(
        doc_ids[~is_canonical],
        _REPEAT_DTYPE,
        *[field[~is_canonical] for field in fields],
    )

    lengths = substrings.n_windows[is_canonical] + width - 1
    ends = (
        bounds[substrings.row[is_canonical]] + substrings.start[is_canonical] + lengths
    )
    origin_columns = doc_ids, versions, substrings.start, substrings.route
    records = {
        name: column[is_canonical]
        for (name, _), column in zip(_ORIGIN_FIELDS, origin_columns)
    }
    records["symbols"] = _reverse_strings(
        data, ends, lengths, _max_string_length(width)
    )
    return substrings.route[is_canonical], records, annotations


def _reverse_strings(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the strings reversed and zero-padded to `max_length`.

    UTF-8 never uses byte 255, so adding 1 to each byte frees 0 for use as the terminator.
    """
    symbols = np.concatenate([data[::-1] + 1, np.zeros(max_length, np.uint8)])
    strings = sliding_window_view(symbols, max_length)[len(data) - ends]
    strings *= np.tri(max_length + 1, max_length, -1, np.uint8)[lengths]
    return strings


def _find_repeats_in_group(
    records: ColumnArrays, width: int, scratch: str
) -> ColumnArrays:
    # Skip routes used by a single document, since they have nothing to compare against.
    route_ids, _, min_doc_ids = find_first_occurrences(
        records["route"], records["doc_id"]
    )
    is_multi_doc = (
        np.bincount(route_ids, records["doc_id"] > min_doc_ids[route_ids])[route_ids]
        > 0
    )
    names = "doc_id", "version", "start", "symbols"
    doc_ids, versions, starts, strings = (records[name][is_multi_doc] for name in names)
    # All documents after the first that contain a string get the same result, so sort only one
    # representative for them.
    string_keys = strings.view(f"S{_max_string_length(width)}").ravel().astype(object)
    content_ids, _, min_doc_ids = find_first_occurrences(string_keys, doc_ids)
    group_ids, unique_idx, _ = find_first_occurrences(
        2 * content_ids + (doc_ids > min_doc_ids[content_ids]), doc_ids
    )
    string_ids, offsets, lcp = sort_suffixes(strings[unique_idx], scratch)

    # Only a suffix that shares a full window with an adjacent suffix can be a repeat or cause one.
    matches_previous = np.append(lcp >= width, False)
    matched_idx = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    run_starts = np.flatnonzero(~matches_previous[matched_idx])
    suffix_doc_ids = doc_ids[unique_idx].take(string_ids.take(matched_idx))
    run_min_doc_ids = np.minimum.reduceat(suffix_doc_ids, run_starts)
    repeat_idx = matched_idx.compress(
        suffix_doc_ids
        > np.repeat(run_min_doc_ids, np.diff(run_starts, append=len(suffix_doc_ids)))
    )
    window_masks = np.zeros(len(unique_idx), np.uint64)
    np.add.at(window_masks, string_ids[repeat_idx], np.uint64(1) << offsets[repeat_idx])
    flagged_idx = np.flatnonzero(window_masks[group_ids])
    fields = versions, starts, starts, window_masks[group_ids]
    return build_annotations(
        doc_ids[flagged_idx], _REPEAT_DTYPE, *[field[flagged_idx] for field in fields]
    )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        results = []
        for row in chunk.to_pylist():
            data = row["text"].encode()
            spans = (
                merge_windows_to_spans(
                    _decode_repeat_offsets(data, row["notes"]), width
                )
                if row["notes"]
                else []
            )
            kept_bytes = delete_byte_spans(data, spans)
            results.append(
                (
                    row["doc_id"],
                    len(data),
                    len(data) - len(kept_bytes),
                    spans,
                    kept_bytes,
                )
            )
        yield to_record_batch(results, schema)


def _decode_repeat_offsets(data: bytes, packed_annotations: bytes) -> np.ndarray:
    """Decode a text's annotations into the sorted start offsets of its repeated windows."""
    annotations = np.frombuffer(packed_annotations, _REPEAT_DTYPE)
    annotations = annotations[annotations["version"] == xxh32_intdigest(data)]
    starts, unique_idx = np.unique(annotations["start"], return_index=True)
    reference_starts = annotations["like"][unique_idx]
    reference_idx = np.searchsorted(starts, reference_starts)
    window_masks = annotations["windows"][unique_idx][reference_idx] * (
        starts[reference_idx] == reference_starts
    )
    set_bits = np.flatnonzero(
        np.unpackbits(window_masks.view(np.uint8), bitorder="little")
    )
    return starts[set_bits // _WINDOWS_PER_STRING] + set_bits % _WINDOWS_PER_STRING


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. `first` and `end` are byte offsets in the concatenated texts."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


class _AnchorUsage(NamedTuple):
    row: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def route_shared_anchors(
    texts: DataFrame, n_bytes: int, width: int, limits: AnchorSkewLimits
) -> DataFrame:
    """Return (doc_id, notes) with a `ROUTE_DTYPE` record per anchor shared with another document.

    A window's anchor is its minimizer: the minimum hash of the shorter substrings it contains.
    Equal windows have equal anchors, so a window whose anchor occurs in no other document cannot be
    a repeat. Every other anchor is assigned a route (partition key), normally derived from the 1 KiB
    block of text where it first occurs, so consecutive anchors of a copied passage share a route.
    """
    return compare_in_buckets(
        texts,
        bucket_count(texts.sparkSession, n_bytes, _TEXT_BYTES_PER_BUCKET),
        _OCCURRENCE_DTYPE,
        _FORWARDED_ROUTE_DTYPE,
        partial(_collect_anchor_occurrences, width=width),
        partial(_choose_routes, limits=limits),
        forward=(_forward_routes, ROUTE_DTYPE),
    )


def lookup_routes(anchors: np.ndarray, notes: pa.Array) -> np.ndarray:
    """Look up each anchor's route in the documents' `notes`, defaulting to `UNSHARED`."""
    route_table = flatten_to_bytes(notes)[0].view(ROUTE_DTYPE)
    order = np.argsort(route_table["anchor"])
    nearest_idx = order.take(
        np.searchsorted(route_table["anchor"][order], anchors), mode="clip"
    )
    return route_table["route"][nearest_idx] * (
        route_table["anchor"][nearest_idx] == anchors
    )


def map_hashed_batches(
    chunk: pa.RecordBatch, func: Callable[[pa.RecordBatch, RabinKarp, np.ndarray], Rows]
) -> Rows:
    """Apply `func` to small batches of texts so that their rolling hashes stay in the CPU cache."""
    results, row_offset, powers = [], 0, PowerTable()
    for batch in chunk_batches([chunk], _HASH_BATCH_BYTES):
        data, bounds = flatten_to_bytes(batch["text"])
        result = func(batch, RabinKarp(data + 1, powers), bounds)
        results.append(result._replace(row=result.row + row_offset))
        row_offset += len(batch)
    return results[0]._make(map(np.concatenate, zip(*results)))


def find_anchor_runs(hashes: RabinKarp, bounds: np.ndarray, width: int) -> AnchorRuns:
    hashes_per_window = min(_MAX_WINDOWS_PER_ANCHOR, width // 2 + 1)
    minimizers = _sliding_minimum(
        hashes.windows(width - hashes_per_window + 1), hashes_per_window
    )
    start_limits = np.maximum(bounds[1:] - width + 1, bounds[:-1])
    is_edge = np.zeros(bounds[-1] + 1, bool)
    is_edge[1 : max(len(minimizers), 1)] = minimizers[1:] != minimizers[:-1]
    is_edge[bounds] = is_edge[start_limits] = True
    edges = np.flatnonzero(is_edge)
    row = np.repeat(
        np.arange(len(start_limits)), np.diff(np.searchsorted(edges, bounds))
    )
    valid_idx = np.flatnonzero(edges[:-1] < start_limits[row])
    return AnchorRuns(
        row[valid_idx],
        edges[valid_idx],
        edges[valid_idx + 1],
        minimizers[edges[valid_idx]],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _collect_anchor_occurrences(
    chunk: pa.RecordBatch, width: int
) -> tuple[np.ndarray, ColumnArrays, ColumnArrays]:
    """Pre-aggregate a chunk's anchor occurrences into one record per anchor.

    The first document containing an anchor requests its route, which is then forwarded to the
    chunk's other documents with that anchor.
    """

    def find_anchor_usage(
        _: pa.RecordBatch, hashes: RabinKarp, bounds: np.ndarray
    ) -> _AnchorUsage:
        row, first, end, anchor = find_anchor_runs(hashes, bounds, width)
        digest = hashes.spans(first, end + width - 1)
        return _AnchorUsage(row, (first - bounds[row]) // _ROUTE_BYTES, anchor, digest)

    row, text_block, anchor, digest = map_hashed_batches(chunk, find_anchor_usage)
    doc_ids = chunk["doc_id"].to_numpy()[row]
    group_ids, first_idx, min_doc_ids = find_first_occurrences(anchor, doc_ids)
    variant_idx = np.flatnonzero(digest != digest[first_idx][group_ids])
    distinct_variant_idx = variant_idx[
        find_first_occurrences(digest[variant_idx], doc_ids[variant_idx])[1]
    ]
    later_idx = np.flatnonzero(doc_ids > min_doc_ids[group_ids])
    records = {
        "anchor": anchor[first_idx],
        "doc_id": min_doc_ids,
        "place": text_block[first_idx],
        "uses": np.bincount(group_ids),
        "variants": 1
        + np.bincount(group_ids[distinct_variant_idx], minlength=len(first_idx)),
        "later_holders": np.bincount(group_ids[later_idx], minlength=len(first_idx)),
    }
    requests = build_annotations(
        min_doc_ids[group_ids[later_idx]],
        _FORWARDED_ROUTE_DTYPE,
        anchor[later_idx],
        UNSHARED,
        doc_ids[later_idx],
    )
    return records["anchor"], records, requests


def _choose_routes(sightings: ColumnArrays, limits: AnchorSkewLimits) -> ColumnArrays:
    anchor = sightings["anchor"]
    doc_ids = sightings["doc_id"]
    group_ids, _, min_doc_ids = find_first_occurrences(anchor, doc_ids)
    n_uses, n_variants, n_later = (
        np.bincount(group_ids, sightings[name]) for name, _ in _COUNT_FIELDS
    )
    is_first_doc = doc_ids == min_doc_ids[group_ids]
    shared_idx = np.flatnonzero(
        (n_later + np.bincount(group_ids, ~is_first_doc))[group_ids]
    )
    text_block = np.zeros(len(min_doc_ids), np.uint32)
    np.maximum.at(text_block, group_ids, sightings["place"] * is_first_doc)

    shared_groups = group_ids[shared_idx]
    origin_hash = mix64(
        mix64(min_doc_ids[shared_groups].view(np.uint64)) + text_block[shared_groups]
    ).astype(np.uint32)
    skew_conditions = [
        n_variants[shared_groups] >= limits.crowded_from,
        n_uses[shared_groups] >= limits.hot_from,
    ]
    route = np.select(
        skew_conditions, np.uint32([CROWDED, HOT]), np.maximum(origin_hash, CROWDED + 1)
    )
    return build_annotations(
        doc_ids[shared_idx],
        _FORWARDED_ROUTE_DTYPE,
        anchor[shared_idx],
        route,
        doc_ids[shared_idx],
    )


def _forward_routes(arrived: ColumnArrays) -> ColumnArrays:
    anchor, route, recipient = (
        arrived["note"][name].copy() for name in _FORWARDED_ROUTE_DTYPE.names
    )
    group_ids, first_idx, _ = find_first_occurrences(anchor, recipient)
    route_by_anchor = np.zeros(len(first_idx), np.uint32)
    np.maximum.at(route_by_anchor, group_ids, route)
    return build_annotations(recipient, ROUTE_DTYPE, anchor, route_by_anchor[group_ids])


class _Insertions(NamedTuple):
    """Suffixes inserted in one round, sorted by position, with their LCPs with both neighbours."""

    string: np.ndarray
    place: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _Block(NamedTuple):
    """Consecutive entries, with the positions of the new ones and their indices in the round."""

    entries: np.ndarray
    new_at: np.ndarray
    insertion: np.ndarray


def sort_suffixes(
    strings: np.ndarray, folder: str, block_size: int = 2**18
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all suffixes and return their string indices, offsets and LCPs with the previous suffix.

    Each round inserts one more suffix of every string into the collection's Burrows-Wheeler
    transform (BWT) and LCP array (Bauer, Cox, Rosone and Sciortino, 2012). A round reads the
    previous round's file sequentially and writes a new one, holding one block of the two arrays in
    memory at a time. Shorter strings start in later rounds, which keeps the early files small.

    Row i of `strings` holds string i, reversed and zero-padded. Equal suffixes are ordered with the
    longer string first. Files are written to a temporary directory under the URI `folder`, and that
    directory is deleted afterwards.
    """
    lengths = np.count_nonzero(strings, axis=1)
    fs, parent_dir = _open_folder(folder)
    temp_dir = f"{parent_dir}/transform-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        with fs.open_input_stream(
            _build_bwt(strings, lengths, fs, temp_dir, block_size)
        ) as stream:
            entries = np.frombuffer(stream.read(), _ENTRY_DTYPE)
    finally:
        fs.delete_dir(temp_dir)
    return *_suffix_array_from_bwt(entries.astype(np.uint8), lengths), entries >> 8


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    parts = urlsplit(uri, "file")
    scheme = "s3" if parts.scheme == "s3a" else parts.scheme
    return FileSystem.from_uri(f"{scheme}://{parts.netloc}{quote(parts.path)}")


def _build_bwt(
    strings: np.ndarray,
    lengths: np.ndarray,
    fs: FileSystem,
    folder: str,
    block_size: int,
) -> str:
    """Run all insertion rounds and return the path of the final BWT and LCP file."""
    width = strings.shape[1]
    n_symbols = int(strings.max(initial=0)) + 1
    shifts = sliding_window_view(
        np.pad(strings, [(0, 0), (width, 1)]), width + 1, axis=1
    )
    columns = shifts[np.arange(len(strings)), lengths].T.copy()
    path, size, n_started = f"{folder}/empty", 0, 0
    fs.open_output_stream(path).close()
    extended = _init_empty_suffixes(lengths[:0], 0)
    for round_idx, column in enumerate(columns):
        empty_suffixes = _init_empty_suffixes(
            np.flatnonzero(lengths == width - round_idx), n_started
        )
        n_started += len(empty_suffixes.string)
        extended = extended._replace(place=extended.place + n_started)
        insertions = _Insertions(*map(np.concatenate, zip(empty_suffixes, extended)))
        if not n_started:
            continue
        symbols = column.take(insertions.string)
        size = size + len(insertions.string)
        previous_path = path
        path = f"{folder}/{round_idx}"
        with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
            path
        ) as sink:
            blocks = _merge_insertions(
                source, sink, insertions, symbols, size, block_size
            )
            extended = _extend_suffixes(blocks, insertions.string, symbols, n_symbols)
        fs.delete_file(previous_path)
    return path


def _init_empty_suffixes(string_ids: np.ndarray, first_position: int) -> _Insertions:
    """Create insertions for empty suffixes, which sort before all others and have an LCP of 0."""
    zero_lcp = np.zeros(len(string_ids), np.uint8)
    return _Insertions(
        string_ids, first_position + np.arange(len(string_ids)), zero_lcp, zero_lcp
    )


def _merge_insertions(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    insertions: _Insertions,
    symbols: np.ndarray,
    size: int,
    block_size: int,
) -> Iterator[_Block]:
    """Copy `source` to `sink`, merging in the new entries, and yield each block written."""
    new_entries = insertions.above.astype(_ENTRY_DTYPE) << 8 | symbols
    next_positions = insertions.place + 1
    for start in range(0, size, block_size):
        end = min(start + block_size, size)
        first, last = np.searchsorted(insertions.place, [start, end])
        positions = insertions.place[first:last] - start
        is_existing = np.ones(end - start, bool)
        insertion_idx = np.arange(first, last)
        is_existing[positions] = False
        entries = np.empty(end - start, _ENTRY_DTYPE)
        existing_bytes = source.read(
            _ENTRY_DTYPE.itemsize * (end - start - len(positions))
        )
        entries[is_existing] = np.frombuffer(existing_bytes, _ENTRY_DTYPE)
        entries[positions] = new_entries[first:last]
        first, last = np.searchsorted(next_positions, [start, end])
        entries.view(np.uint8)[1::2][next_positions[first:last] - start] = (
            insertions.below[first:last]
        )
        sink.write(entries)
        yield _Block(entries, positions, insertion_idx)


def _extend_suffixes(
    blocks: Iterator[_Block],
    string_ids: np.ndarray,
    symbols: np.ndarray,
    n_symbols: int,
) -> _Insertions:
    """Compute the next round's insertions in a single scan of the current round's entries.

    Positions are relative to the non-empty suffixes. A suffix extended by symbol c has the same
    rank among suffixes starting with c as that occurrence of c has in the BWT (LF mapping). Its LCP
    with each neighbour is 1 plus the minimum LCP up to the nearest c on that side. Only the last
    entry for each symbol is needed from earlier blocks, so those entries are carried over.
    """
    rank = np.zeros(len(string_ids), np.int64)
    lcp_above, lcp_below = np.zeros((2, len(string_ids)), np.uint8)
    symbol_counts = np.zeros(n_symbols, np.int64)
    alphabet = np.arange(n_symbols, dtype=np.uint8)
    carry = _Block(np.empty(0, _ENTRY_DTYPE), rank[:0], rank[:0])
    all_complete = not symbols.any()
    for block in blocks:
        if all_complete:
            continue
        block = block._replace(new_at=block.new_at + len(carry.entries))
        entries, positions, insertion_idx = map(np.concatenate, zip(carry, block))
        local_rank, upper, lower, block_counts, last_positions = _rank_by_runs(
            entries, positions, alphabet
        )
        symbol_counts[carry.entries & _SYMBOL_MASK] -= 1
        rank[insertion_idx] = (
            symbol_counts.take(symbols.take(insertion_idx)) + local_rank
        )
        symbol_counts += block_counts
        lcp_above[insertion_idx] |= _extended_lcp(entries, upper, positions)
        lcp_below[insertion_idx] = _extended_lcp(entries, positions, lower)

        range_minima = np.minimum.reduceat(
            entries, np.append(0, last_positions[:-1] + 1)
        )
        is_pending = lower == positions
        carry_entries = (
            range_minima & ~_SYMBOL_MASK | entries[last_positions] & _SYMBOL_MASK
        )
        carry = _Block(
            carry_entries,
            np.searchsorted(last_positions, positions[is_pending]),
            insertion_idx[is_pending],
        )
    symbol_counts[0] = 0
    active_idx = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == 0) :]
    new_positions = (np.cumsum(symbol_counts) - symbol_counts).take(symbols) + rank
    return _Insertions(
        *[
            column.take(active_idx)
            for column in (string_ids, new_positions, lcp_above, lcp_below)
        ]
    )


def _rank_by_runs(
    entries: np.ndarray, positions: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Rank the entries at `positions` among those with the same symbol, by sorting symbol runs.

    For each queried entry, returns the number of preceding entries with its symbol and the
    positions of the nearest such entries above and below (its own position if there is none). Also
    returns each symbol's count and the sorted positions of each occurring symbol's last entry.

    Each queried entry is marked as a run of its own, so it can be located directly after the sort.
    """
    marked_symbols = entries & _SYMBOL_MASK
    query_symbols = marked_symbols.take(positions).astype(np.uint8)
    marked_symbols[positions] = query_symbols + _MARK_BIT
    is_edge = np.ones(len(entries) + 1, bool)
    np.not_equal(marked_symbols[1:], marked_symbols[:-1], out=is_edge[1:-1])
    is_edge[positions] = True
    edges = np.flatnonzero(is_edge)
    run_heads = marked_symbols.take(edges[:-1], mode="wrap")
    order = np.argsort(run_heads.astype(np.uint8), kind="stable")
    run_heads = run_heads.take(order, mode="wrap")
    edges = edges.astype(np.int32)
    bounds = np.append(
        0, np.searchsorted(run_heads.astype(np.uint8), alphabet, "right")
    )
    query_runs = np.flatnonzero(run_heads >= _MARK_BIT)
    inverse_order = np.empty_like(positions)
    inverse_order[np.argsort(query_symbols, kind="stable")] = np.arange(len(positions))

    prefix_sum_at = _build_prefix_sum_lookup(edges[1:] - edges[:-1], order)
    query_symbols = query_symbols.astype(np.intp)
    starts = prefix_sum_at(bounds)
    rank = prefix_sum_at(query_runs).take(inverse_order) - starts.take(query_symbols)
    counts = starts[1:] - starts[:-1]
    run_above = (
        edges[1:].take(
            order.take(query_runs - 1, mode="clip").take(inverse_order), mode="wrap"
        )
        - 1
    )
    run_below = edges.take(
        order.take(query_runs + 1, mode="clip").take(inverse_order), mode="wrap"
    )
    upper = np.where(rank > 0, run_above, positions)
    lower = np.where(rank + 1 < counts.take(query_symbols), run_below, positions)
    last_positions = np.sort(edges[1:].take(order.take(bounds[1:][counts > 0] - 1)) - 1)
    return rank, upper, lower, counts, last_positions


def _build_prefix_sum_lookup(
    sizes: np.ndarray, order: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping positions in `order` to exclusive prefix sums of `sizes`.

    The sums must fit in 31 bits. Viewing adjacent int32 pairs as one int64 accumulates the even and
    odd positions separately in a single pass, which halves the time.
    """
    partial_sums = np.zeros(len(order) + 2 + len(order) % 2, np.int32)
    sizes.take(order, mode="wrap", out=partial_sums[2 : len(order) + 2])
    partial_sums = np.cumsum(partial_sums.view(np.int64)).view(np.int32)
    return lambda positions: partial_sums.take(positions) + partial_sums[1:].take(
        positions
    )


def _extended_lcp(
    entries: np.ndarray, upper: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Return the LCP of two entries after prepending their shared symbol, or 0 if `upper == lower`."""
    gap = lower - upper
    min_entries = np.minimum(
        entries.take(lower, mode="wrap"), entries.take(upper + 1, mode="wrap")
    )
    # Pass the ranges in descending order so that `reduceat` does not scan the gaps between them.
    long_range_idx = np.flatnonzero(gap > 2)[::-1].copy()
    edges = np.empty(2 * len(long_range_idx), np.intp)
    edges[::2], edges[1::2] = upper.take(long_range_idx) + 2, lower.take(long_range_idx)
    min_entries[long_range_idx] = np.minimum(
        min_entries.take(long_range_idx), np.minimum.reduceat(entries, edges)[::2]
    )
    return ((min_entries >> 8).astype(np.uint8) + 1) * (gap > 0)


def _suffix_array_from_bwt(
    bwt: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the suffix array by following the LF mapping from each string's empty suffix."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    string_ids = np.empty(len(bwt), np.int32)
    offsets = np.empty(len(bwt), np.uint8)
    active_ids = np.argsort(-lengths, kind="stable").astype(np.int32)
    positions = np.arange(len(lengths))
    remaining = lengths[active_ids].astype(np.uint8)
    while len(active_ids):
        string_ids[positions], offsets[positions] = active_ids, remaining
        unfinished = slice(np.count_nonzero(remaining))
        active_ids = active_ids[unfinished]
        positions = lf_mapping.take(positions[unfinished]).astype(np.intp)
        remaining = remaining[unfinished] - 1
    return string_ids, offsets
