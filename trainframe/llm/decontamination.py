"""Detect benchmark passages in training text, including near matches with substituted words.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks are chosen so that any allowed set of substitutions in a window leaves at least one seed
intact. Training and benchmark seeds are joined on their hash. Each seed carries the hashes of its
surrounding words, so hits are verified right after the join and no text is shuffled.

A template shared by many benchmark items and documents produces hot seeds, which would join every
such item to every such document. Instead, each window around a hot seed is rehashed under every
mask that ignores an allowed set of words. Equal hashes then imply an overlap, so no pairwise
verification is needed.

Very short items, such as "yes", also occur in uncontaminated text. Their overlaps are reported,
but count as leaks only if the words are too rare in the corpus to co-occur by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainframe.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from trainframe.llm.corpus import (
    chunk_batches,
    filter_by_id,
    select_id_and_text,
    with_group_aggregates,
)
from trainframe.llm.hashing import (
    LOWER_ALPHANUMERIC_TABLE,
    MULTIPLIERS,
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    mix64,
)
from trainframe.operators.distribution import SizedTable, lookup_join, salted_join
from trainframe.workspace import stage_parquet

_SEED_SCHEMA = "doc_id bigint, width int, word int, seed bigint, context binary"
_WINDOW_SCHEMA = (
    "doc_id bigint, passage bigint, start int, end int, words array<bigint>"
)
# An overlap shorter than a window is a leak if the chance of it occurring at random is below this.
_LEAK_PROBABILITY_THRESHOLD = 1e-6
_BYTES_PER_WORD = 4


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks that match `window` aligned words with up to `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11010111",
        "1100011011",
        "1100100111",
        "11001010011",
        "1100101000011",
    )

    def __post_init__(self):
        seed_positions = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(f"the masks would miss substitutions at {substituted}")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        widths = range(1, self.window + 1)
        return max(
            width - len(mask) for width in widths for mask in self.masks_for(width)
        )

    def tolerated(self, width: int | np.ndarray) -> int | np.ndarray:
        """Return the substitutions allowed in `width` words: the full-window rate, rounded down."""
        return width * self.substitutions // self.window

    def masks_for(self, width: int) -> set[str]:
        """Return masks that find every overlap of `width` words, where `width` <= `window`.

        A shorter item that allows k substitutions is split into k + 2 blocks. At least two blocks
        are then always intact, so each pair of blocks forms a mask.
        """
        if width == self.window:
            return set(self.masks)
        n_blocks = self.tolerated(width) + 2
        blocks = [pos * n_blocks // width for pos in range(width)]
        return {
            "".join("1" if block in pair else "0" for block in blocks).strip("0")
            for pair in combinations(range(n_blocks), 2)
        }


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, overlap word count and matched benchmark items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    overlaps = benchmark_overlaps(docs, benchmark)
    items = F.array_join(F.col("item_ids").cast("array<string>"), ",")
    return (
        contamination_report(docs, overlaps).withColumn("items", items).drop("item_ids")
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    crowded_from: int = 512,
) -> DataFrame:
    """Return (doc_id, start, end, item_ids, is_leak) for each maximal span matching the benchmark.

    `benchmark` has `item_id` and `text` columns and can be any size. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. Word positions are zero-based
    and `end` is exclusive. An item shorter than a window must match over its full length, with
    proportionally fewer substitutions; even single-word items are searched. A passage is
    attributed to every item that contains it. Rows with a null `doc_id` are skipped, and spans
    from rows with the same `doc_id` are merged.

    `is_leak` is true if a span contains a full window, or a shorter item whose matching words,
    given their frequencies in `docs`, would co-occur by chance in fewer than one in a million
    corpora of that size.

    A seed is hot if it has at least `crowded_from` hits and at least that many distinct contexts
    in the benchmark. This threshold only controls skew handling and does not affect the result.
    """
    items = select_id_and_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    )
    extract_item_seeds = partial(
        _seeds, family=family, widths=range(1, family.window + 1)
    )
    item_seeds = items.mapInArrow(extract_item_seeds, _SEED_SCHEMA).select(
        F.col("doc_id").alias("item_id"),
        "seed",
        "width",
        "word",
        F.col("context").alias("item_context"),
        F.xxhash64("width", "context").alias("passage"),
    )
    item_seeds = stage_parquet(item_seeds, "item-seeds")
    benchmark_seeds = stage_parquet(
        item_seeds.drop("item_id", "word").distinct(), "benchmark-seeds"
    )
    widths = [row.width for row in benchmark_seeds.select("width").distinct().collect()]
    bloom_filter = broadcast_bloom_filter(benchmark_seeds, "seed")

    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    hits = texts.mapInArrow(
        partial(_seeds, family=family, widths=widths, known=bloom_filter), _SEED_SCHEMA
    )
    hits = stage_parquet(hits.drop("width"), "seed-hits")
    hot_seeds = _find_hot_seeds(hits, benchmark_seeds, crowded_from)
    cold_seeds = lookup_join(benchmark_seeds, hot_seeds, "seed", ["passage"], "anti")
    candidates = salted_join(hits, cold_seeds, "seed", ["doc_id", "word"])
    verified = stage_parquet(
        candidates.mapInArrow(partial(_verify, family=family), _WINDOW_SCHEMA),
        "verified-hits",
    )
    passage_items = item_seeds.select("passage", "item_id")
    if hot_seeds.n_rows:
        windows, masked_items = _match_hot_seed_windows(
            hot_seeds, hits, item_seeds, family, widths
        )
        verified = verified.unionByName(windows)
        passage_items = passage_items.unionByName(masked_items)

    if min(widths, default=family.window) < family.window:
        verified = stage_parquet(
            _classify_short_overlaps(verified, texts), "weighed-hits"
        )
    else:
        verified = verified.withColumn("is_leak", F.lit(True)).drop("words")
    return _attribute_windows_to_items(verified, passage_items)


def contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return (doc_id, contaminated, n_overlap_words, item_ids) for every input row.

    Only leaks mark a document as contaminated. `n_overlap_words` and `item_ids` cover all overlaps.
    """
    per_document = overlaps.groupBy("doc_id").agg(
        F.bool_or("is_leak").alias("has_leak"),
        F.sum(F.col("end") - F.col("start")).alias("n"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "items"
        ),
    )
    return (
        docs.select("doc_id")
        .join(per_document, "doc_id", "left")
        .select(
            "doc_id",
            F.col("has_leak").eqNullSafe(True).alias("contaminated"),
            F.zeroifnull("n").alias("n_overlap_words"),
            F.coalesce("items", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop rows whose doc_id has a benchmark leak. Rows with a null doc_id are kept."""
    overlaps = benchmark_overlaps(docs, benchmark, family)
    return filter_by_id(docs, overlaps.filter(F.col("is_leak")), keep=False)


def _classify_short_overlaps(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the matched `words` column, which is set only for short overlaps, with `is_leak`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes = _word_hashes_32(
                TokenizedTexts.split(chunk["text"], LOWER_ALPHANUMERIC_TABLE)
            )
            yield pa.record_batch(
                [*np.unique(np.int64(hashes), return_counts=True)], ["word", "n"]
            )

    counts = texts.mapInArrow(count_words, "word bigint, n bigint").groupBy("word")
    counts = stage_parquet(counts.agg(F.sum("n").alias("n")), "word-counts")
    log_total = math.log(counts.agg(F.sum("n")).first()[0] or 1)
    short_windows = windows.dropna(subset="words")
    exploded_words = (
        short_windows.select("words").distinct().withColumn("word", F.explode("words"))
    )
    log_expected = log_total + F.sum(F.ln("n") - log_total)
    leak_flags = salted_join(exploded_words, counts, "word", ["words"]).groupBy("words")
    leak_flags = leak_flags.agg(
        (log_expected < math.log(_LEAK_PROBABILITY_THRESHOLD)).alias("is_leak")
    )
    full_windows = windows.filter(F.col("words").isNull()).withColumn(
        "is_leak", F.lit(True)
    )
    return (
        salted_join(short_windows, leak_flags, "words", ["doc_id"])
        .unionByName(full_windows)
        .drop("words")
    )


def _word_hashes_32(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes >> 32).astype(np.uint32) | 1


def _seeds(
    batches: Iterator[pa.RecordBatch],
    family: SeedFamily,
    widths: Sequence[int],
    known: Broadcast | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield seeds with their context: 32-bit hashes of nearby words, zero-padded outside the text.

    With the Bloom filter `known`, each row is a training text and yields the seeds for any of
    `widths` that pass the filter. Without it, each row is a benchmark item and yields all seeds
    for its own width.
    """
    context_offsets = np.arange(-family.lead, family.window)
    widths_by_mask: dict[str, list[int]] = {}
    for width in widths:
        for mask in sorted(family.masks_for(width)):
            widths_by_mask.setdefault(mask, []).append(width)
    for chunk in chunk_batches(batches, 2**18):
        words = TokenizedTexts.split(chunk["text"], LOWER_ALPHANUMERIC_TABLE)
        word_hashes = _word_hashes_32(words)
        text_widths = np.minimum(words.counts, family.window).astype(np.int32)
        for mask, mask_widths in widths_by_mask.items():
            seeds = _spaced_seed_hashes(words.hashes, mask)
            positions = (
                np.arange(len(seeds))
                if known is None
                else probe_bloom_filter(seeds, known)
            )
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            is_valid = positions + len(mask) <= words.bounds[rows + 1]
            if known is None:
                is_valid &= np.isin(text_widths[rows], mask_widths)
            positions = positions[is_valid]
            rows = rows[is_valid]
            context_idx = positions[:, None] + context_offsets
            in_bounds = (context_idx >= words.bounds[rows, None]) & (
                context_idx < words.bounds[rows + 1, None]
            )
            context = word_hashes.take(context_idx, mode="clip") * in_bounds
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "width": text_widths[rows],
                    "word": (positions - words.bounds[rows]).astype(np.int32),
                    "seed": seeds[positions],
                    "context": to_binary_array(
                        context.ravel(),
                        np.arange(len(positions) + 1) * len(context_offsets),
                    ),
                }
            )


def _spaced_seed_hashes(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.full(max(0, len(word_hashes) - len(mask) + 1), int(mask, 2), np.uint64)
    for pos, bit in enumerate(mask):
        if bit == "1":
            seeds *= MULTIPLIERS[0]
            seeds += word_hashes[pos : pos + len(seeds)]
    return seeds.view(np.int64)


def _verify(
    batches: Iterator[pa.RecordBatch], family: SeedFamily
) -> Iterator[pa.RecordBatch]:
    """Drop false-positive hits and yield the span of each remaining hit.

    A span runs from the first to the last matching word in the hit's matching windows. For items
    shorter than a window, `words` holds the 32-bit hashes of the matching words.
    """
    for hits in batches:
        doc_context, item_context = (
            flatten_to_bytes(hits[column])[0]
            .view(np.uint32)
            .reshape(-1, family.lead + family.window)
            for column in ("context", "item_context")
        )
        equal, width = (doc_context == item_context) & (doc_context != 0), hits[
            "width"
        ].to_numpy()[:, None]
        n_equal, n_aligned = (
            sliding_window_view(flags, family.window, axis=1).sum(axis=2)
            for flags in (equal, (doc_context != 0) & (item_context != 0))
        )
        window_matches = (n_aligned == width) & (
            n_equal >= width - family.tolerated(width)
        )
        covered = np.zeros_like(equal)
        for shift, is_match in enumerate(window_matches.T):
            covered[is_match, shift : shift + family.window] = True
        covered &= equal
        context_start = hits["word"].to_numpy() - family.lead
        start = context_start + covered.argmax(axis=1)
        end = context_start + covered.shape[1] - covered[:, ::-1].argmax(axis=1)
        spans = {"start": start.astype(np.int32), "end": end.astype(np.int32)}
        is_short = width < family.window
        offsets = lengths_to_offsets((covered & is_short).sum(axis=1))
        words = doc_context[covered & is_short]
        is_full_window = pa.array(~is_short[:, 0])
        spans["words"] = pa.ListArray.from_arrays(
            offsets, np.int64(words), mask=is_full_window
        )
        candidates = pa.record_batch(
            {"doc_id": hits["doc_id"], "passage": hits["passage"], **spans}
        )
        yield candidates.filter(window_matches.any(axis=1))


def _find_hot_seeds(
    hits: DataFrame, benchmark_seeds: DataFrame, crowded_from: int
) -> SizedTable:
    hot_in_docs, hot_in_benchmark = (
        df.groupBy("seed").count().filter(F.col("count") >= crowded_from).select("seed")
        for df in (hits, benchmark_seeds)
    )
    return SizedTable.materialize(
        hot_in_docs.join(hot_in_benchmark.hint("merge"), "seed")
    )


def _match_hot_seed_windows(
    hot_seeds: SizedTable,
    hits: DataFrame,
    item_seeds: DataFrame,
    family: SeedFamily,
    widths: list[int],
) -> tuple[DataFrame, DataFrame]:
    """Return masked document windows that may match an item, and the (passage, item_id) mapping."""
    items = lookup_join(item_seeds, hot_seeds, "seed", ["item_id"], "semi")
    items = items.withColumnsRenamed({"item_id": "doc_id", "item_context": "context"})
    masked_items = _masked_windows(items, family).select(
        "passage", F.col("doc_id").alias("item_id")
    )
    masked_items = stage_parquet(masked_items, "masked-items")
    hot_hits = lookup_join(hits, hot_seeds, "seed", ["doc_id", "word"], "semi")
    hot_hits = hot_hits.withColumn("width", F.explode(F.lit(widths)))
    windows = _masked_windows(
        hot_hits, family, broadcast_bloom_filter(masked_items, "passage")
    )
    return stage_parquet(windows, "masked-hits"), masked_items


def _masked_windows(
    seeds: DataFrame, family: SeedFamily, known: Broadcast | None = None
) -> DataFrame:
    """Hash every window around `seeds` under every allowed mask, storing the hash as `passage`."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, 2**15):
            widths = chunk["width"].to_numpy()
            for width in np.unique(widths).tolist():
                yield from _hash_masked_windows(
                    chunk.filter(widths == width), width, family, known
                )

    shift, word_size = F.col("shift"), _BYTES_PER_WORD
    text = F.substring(
        "context", word_size * shift + 1, word_size * F.col("width")
    ).alias("text")
    return (
        seeds.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(family.lead))))
        .select(
            "doc_id", "width", (F.col("word") - family.lead + shift).alias("word"), text
        )
        .distinct()
        .mapInArrow(hash_windows, _WINDOW_SCHEMA)
    )


def _hash_masked_windows(
    windows: pa.RecordBatch, width: int, family: SeedFamily, known: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    words = flatten_to_bytes(windows["text"])[0].view(np.uint32).reshape(-1, width)
    positional_hashes = mix64(
        words.astype(np.uint64) << 32 | np.arange(width, dtype=np.uint64) | width << 16
    )
    for weight in range(width - family.tolerated(width), width + 1):
        masks = np.array([*combinations(range(width), weight)], np.int32)
        hashes = positional_hashes[:, masks].sum(axis=2).ravel().view(np.int64)
        indices = (
            np.arange(len(hashes))
            if known is None
            else probe_bloom_filter(hashes, known)
        )
        indices = indices[words.all(axis=1)[indices // len(masks)]]
        rows, mask_idx = np.divmod(indices, len(masks))
        window_start = windows["word"].to_numpy()[rows]
        columns = {"doc_id": windows["doc_id"].take(rows), "passage": hashes[indices]}
        columns |= {
            "start": window_start + masks[mask_idx, 0],
            "end": window_start + masks[mask_idx, -1] + 1,
        }
        columns["words"] = pa.nulls(len(indices), pa.list_(pa.int64()))
        if width < family.window:
            matched_words = (
                words[rows[:, None], masks[mask_idx]].astype(np.int64).ravel()
            )
            columns["words"] = pa.ListArray.from_arrays(
                np.arange(len(indices) + 1) * weight, matched_words
            )
        yield pa.record_batch(columns)


def _attribute_windows_to_items(windows: DataFrame, holders: DataFrame) -> DataFrame:
    """Merge windows that match a benchmark passage into spans, each listing all matching items.

    `holders` maps passages to the items that contain them. Passages with the same set of items are
    merged first, so a document is joined to an item once per span rather than once per window.
    """
    hit_passages = SizedTable.materialize(windows.select("passage").distinct())
    matched = stage_parquet(
        lookup_join(holders, hit_passages, "passage", ["item_id"], "semi").distinct(),
        "met-passages",
    )
    matched = with_group_aggregates(
        matched, "passage", "item_id", owners=F.bit_xor(F.xxhash64("item_id"))
    )
    matched = stage_parquet(matched, "passage-owners")
    matched_windows = salted_join(
        windows, matched.drop("item_id").distinct(), "passage", ["doc_id", "start"]
    )
    spans = stage_parquet(
        _merge_windows(matched_windows.drop("passage"), ["doc_id", "owners"]),
        "owned-runs",
    )
    attributed = salted_join(
        spans, matched.drop("passage").distinct(), "owners", ["doc_id", "start"]
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return _merge_windows(attributed.drop("owners"), ["doc_id"], item_ids)


def _merge_windows(
    windows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    window_spec = Window.partitionBy(*by).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.distinct()
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*by, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *aggregates,
            F.bool_or("is_leak").alias("is_leak"),
        )
        .drop("run")
    )
