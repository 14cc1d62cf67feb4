"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs an independent set of minhashes for every hash table. Here each document has
a small set of half keys, and every pair of them forms the key of one table (Andoni and Indyk,
2006), so m half keys serve m(m - 1)/2 tables. Documents that share an LSH bucket are candidates.

Buckets are never expanded into all pairs. Each candidate is first verified against one leader,
which resolves most buckets regardless of size. Members of the remaining buckets go through an exact
similarity join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import integer_divide
from trainframe.llm.corpus import (
    chunk_batches,
    has_multiple_values,
    filter_by_id,
    select_id_and_text,
    with_group_aggregates,
)
from trainframe.llm.hashing import (
    LOWER_WHITESPACE_TABLE,
    RabinKarp,
    TokenizedTexts,
    lengths_to_offsets,
    mix64,
    expand_runs,
)
from trainframe.operators.distribution import salted_join
from trainframe.workspace import stage_parquet

_MINHASHES_PER_HALF_KEY = 3

_SETS_PER_BLOCK = 512
_SHINGLES_PER_SET = 1024
_SHINGLES_PER_CHUNK = 2048

Counts = TypeVar("Counts", Column, np.ndarray)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity of three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle_words=3, percent=85)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss_rate: float = 1e-6
) -> DataFrame:
    """Group documents into connected components of at least `percent` Jaccard similarity.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, split on ASCII
    whitespace with A-Z lowercased. A shorter text forms a single shingle, and a text without words
    matches nothing. Every link is verified on the full sets, stored as 64-bit hashes. `miss_rate`
    is the false negative rate for a pair exactly at the threshold; it is far lower for more similar
    pairs.

    Returns one row per input row: doc_id, n_shingles, component_id (the group's minimum id) and
    `kept` (whether the row has that id). Rows that share an id count as one document, which can
    match through any of its texts. A row with a null id is kept and has no group.
    """
    if shingle_words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "need shingle_words >= 1, percent in 1..100 and miss_rate between 0 and 1"
        )
    texts = select_id_and_text(docs)
    compute_sketches = partial(
        _compute_minhash_sketches,
        width=shingle_words,
        n_halves=half_key_count(percent, miss_rate),
    )
    sketch_schema = (
        "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    )
    sketches = stage_parquet(
        texts.mapInArrow(compute_sketches, sketch_schema), "sketches"
    )

    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    exact_groups = with_group_aggregates(
        eligible, "digest", "doc_id", node=F.min("doc_id"), copies=F.count("*")
    )
    exact_groups = stage_parquet(
        exact_groups.select("doc_id", "node", "copies", "halves"), "equal-sets"
    )
    buckets = stage_parquet(
        _find_shared_buckets(exact_groups.filter(F.col("doc_id") == F.col("node"))),
        "buckets",
    )
    shingle_sets = stage_parquet(
        _build_candidate_sets(texts, buckets, shingle_words), "shingle-sets"
    )
    classes = stage_parquet(_verify_against_leaders(shingle_sets, percent), "classes")

    bucket_members = stage_parquet(
        buckets.select("key", "node").join(classes, "node"), "bucket-classes"
    )
    unresolved = with_group_aggregates(
        bucket_members, "key", "node", has_multiple_values("class")
    ).select("node", "class")
    cross_class_links = find_links_between_classes(
        shingle_sets.join(unresolved.distinct(), "node"), percent
    )
    links = (
        exact_groups.select("doc_id", "node").union(classes).union(cross_class_links)
    )
    roots = connected_components(links).withColumnRenamed("node", "doc_id")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each group, and deduplicate on (doc_id, text)."""
    groups = near_duplicate_groups(docs, shingle_words, percent)
    duplicate_ids = groups.groupBy("doc_id").count().filter(F.col("count") > 1)
    representatives = filter_by_id(docs, groups.filter(~F.col("kept")), keep=False)
    has_id = F.col("doc_id").isNotNull()
    possible_duplicates = filter_by_id(representatives, duplicate_ids, keep=True).union(
        representatives.filter(~has_id)
    )
    unique_docs = filter_by_id(
        representatives.filter(has_id), duplicate_ids, keep=False
    )
    return unique_docs.union(possible_duplicates.dropDuplicates(["doc_id", "text"]))


def half_key_count(percent: int, miss_rate: float) -> int:
    """Return the minimum number of half keys that meets `miss_rate` at the similarity threshold.

    A pair is missed when it shares fewer than two half keys.
    """
    match_prob = (percent / 100) ** _MINHASHES_PER_HALF_KEY
    return next(
        n
        for n in count(2)
        if (1 - match_prob + n * match_prob) * (1 - match_prob) ** (n - 1) <= miss_rate
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = TokenizedTexts.split(texts, LOWER_WHITESPACE_TABLE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, position = expand_runs(counts)
    starts = words.bounds[text_idx] + position
    ends = np.minimum(starts + width, words.bounds[text_idx + 1])
    shingles = mix64(RabinKarp(words.hashes).spans(starts, ends))
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    is_distinct = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_distinct], lengths_to_offsets(
        np.bincount(text_idx[is_distinct], minlength=len(counts))
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _compute_minhash_sketches(
    batches: Iterator[pa.RecordBatch], width: int, n_halves: int
) -> Iterator[pa.RecordBatch]:
    seeds = mix64(np.arange(1, n_halves * _MINHASHES_PER_HALF_KEY + 1, dtype=np.uint64))
    multipliers = (seeds >> 32).astype(np.uint32) | 1
    increments = seeds.astype(np.uint32)
    for chunk in chunk_batches(batches):
        shingles, offsets = _compute_shingle_sets(chunk["text"], width)
        shingles32 = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        # Seed each half key separately, so equal values always refer to the same half key.
        half_keys = np.tile(seeds[:n_halves], (len(chunk), 1))
        for index, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            minhash = np.minimum.reduceat(
                shingles32 * multiplier + increment, offsets[non_empty]
            )
            half_keys[non_empty, index % n_halves] = mix64(
                half_keys[non_empty, index % n_halves] + minhash
            )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pa.array(digests, pa.binary()),
                "halves": _to_list_array(
                    half_keys.ravel(), np.arange(len(chunk) + 1) * n_halves
                ),
            }
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (key, node, leader) for each member of an LSH bucket with multiple members.

    A bucket key can only be shared if both its half keys are, so only shared half keys are paired.
    A bucket's leader is its most central member: the one whose half keys are the most frequent.
    """
    half_keys = nodes.select("node", "copies", F.explode("halves").alias("half"))
    shared_half_keys = with_group_aggregates(
        half_keys, "half", "node", has_multiple_values("node"), crowd=F.count("*")
    )
    leader_priority = F.struct(
        F.sum("crowd").alias("centrality"),
        F.max("copies").alias("copies"),
        F.bitwise_not("node").alias("inverted_node"),
    )
    candidates = shared_half_keys.groupBy("node").agg(
        leader_priority.alias("standing"),
        F.sort_array(F.collect_set("half")).alias("halves"),
    )
    bucket_keys = (
        stage_parquet(candidates, "half-keys")
        .select("*", F.posexplode("halves").alias("place", "one"))
        .withColumn("other", F.explode(F.slice("halves", 1, F.col("place"))))
        .select(F.xxhash64("one", "other").alias("key"), "node", "standing")
    )
    shared_buckets = with_group_aggregates(
        bucket_keys, "key", "node", F.count("*") > 1, leader=F.max("standing")
    )
    return shared_buckets.select("key", "node", "leader")


def _build_candidate_sets(
    texts: DataFrame, buckets: DataFrame, width: int
) -> DataFrame:
    """Return (node, leader, shingles) per candidate, using the top-ranked leader of its buckets."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = _to_list_array(*_compute_shingle_sets(chunk["text"], width))
            yield chunk.select(["node", "leader"]).append_column(
                "shingles", shingle_sets
            )

    best_leader = F.bitwise_not(F.max("leader")["inverted_node"])
    leaders = buckets.groupBy("node").agg(best_leader.alias("leader"))
    candidate_texts = (
        texts.withColumnRenamed("doc_id", "node").join(leaders, "node").distinct()
    )
    return candidate_texts.mapInArrow(
        add_shingles, "node bigint, leader bigint, shingles array<bigint>"
    )


def _verify_against_leaders(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return (node, class), where class is the node's leader if they match, else the node."""
    leader_sets = shingle_sets.select(
        F.col("node").alias("leader"), F.col("shingles").alias("theirs")
    )
    is_leader = F.col("node") == F.col("leader")
    pairs = salted_join(
        shingle_sets.filter(~is_leader), leader_sets, "leader", ["node"]
    )
    array_cols = F.array_intersect("shingles", "theirs"), "shingles", "theirs"
    is_match = is_similar(
        *[F.array_size(array_col).cast("bigint") for array_col in array_cols], percent
    )
    followers = pairs.select("node", F.when(is_match, F.col("leader")).alias("leader"))
    assignments = followers.union(
        shingle_sets.filter(is_leader).select("node", "leader")
    )
    return assignments.groupBy("node").agg(
        F.coalesce(F.max("leader"), "node").alias("class")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns (node, root) for every node except the root, which is the component's minimum id.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., 2014). The
    edge count never grows, and the number of iterations is logarithmic in the length of a chain.
    """
    directed_edges = links.select(
        F.greatest(*links.columns), F.least(*links.columns)
    ).toDF("node", "root")
    node, root, neighbour, lowest = map(F.col, ("node", "root", "neighbour", "lowest"))
    edges = stage_parquet(directed_edges.filter(node != root).distinct(), "edges")
    while True:
        symmetric_edges = edges.select(F.stack(F.lit(2), node, root, root, node))
        symmetric_edges = symmetric_edges.toDF("node", "neighbour")
        unconverged = (
            symmetric_edges.groupBy("node")
            .agg(F.count("*").alias("degree"), F.min(neighbour).alias("lowest"))
            .filter((F.col("degree") > 1) & (lowest < node))
        )
        if unconverged.count() == 0:
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_stars = (
            with_group_aggregates(
                symmetric_edges, "node", "neighbour", lowest=F.min(neighbour)
            )
            .filter(neighbour > node)
            .select(neighbour.alias("node"), F.least(node, lowest).alias("root"))
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        small_stars = with_group_aggregates(
            large_stars, "node", "root", lowest=F.min(root)
        ).select(
            F.when(root == lowest, node).otherwise(root).alias("node"),
            lowest.alias("root"),
        )
        edges = stage_parquet(small_stars.distinct(), "edges")


def is_similar(
    overlap: Counts, left_size: Counts, right_size: Counts, percent: int
) -> Counts:
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def find_links_between_classes(
    shingle_sets: DataFrame, percent: int, sets_per_block: int = _SETS_PER_BLOCK
) -> DataFrame:
    """Given (node, class, shingles), return enough class pairs to connect all similar sets.

    Uses prefix filtering: two similar sets must overlap in their rarest few shingles. Shingles
    unique to one class count as rarest, which prunes sets that only share a common passage. The
    remaining sets form candidate groups (the `circle` column) around their rare shingles, and are
    compared in tiles (pairs of blocks) of bounded size.

    The first pass compares only one tile per block. This resolves a small group and merges most of
    a large one into its largest class. The second pass compares only the sets still outside that
    class against all others.
    """
    shingle_sets = stage_parquet(
        shingle_sets.select("node", "class", "shingles"), "unsettled-sets"
    )
    groups = stage_parquet(
        _build_candidate_groups(
            stage_parquet(_compute_prefixes(shingle_sets, percent), "prefixes")
        ),
        "circles",
    )
    blocks = stage_parquet(_assign_blocks(groups, sets_per_block), "blocks")
    first_pass_links = stage_parquet(
        _compare_blocks(blocks, _single_partner_blocks(), shingle_sets, percent),
        "first-links",
    )

    merged_classes = first_pass_links.filter(F.col("is_largest"))
    merged_classes = merged_classes.select(
        F.array("circle", "one").alias("part"), "other"
    ).distinct()
    large_groups = blocks.filter(F.col("n_inner") + F.col("n_outer") > 2)
    large_groups = large_groups.withColumn("part", F.array("circle", "class"))
    unresolved = salted_join(
        large_groups, merged_classes, "part", ["node"], "left"
    ).select("circle", "node", F.coalesce("other", "class").alias("class"), "size")
    blocks = _assign_blocks(stage_parquet(unresolved, "large-circles"), sets_per_block)
    return first_pass_links.union(
        _compare_blocks(blocks, _all_partner_blocks(), shingle_sets, percent)
    ).select("one", "other")


def _compute_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix, which must overlap with any similar set from another class."""
    sized_sets = shingle_sets.withColumns(
        {"size": F.array_size("shingles"), "version": F.xxhash64("shingles")}
    )
    shingles = sized_sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    cross_class_shingles = with_group_aggregates(
        shingles, "shingle", "node", has_multiple_values("class"), holders=F.count("*")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    min_overlap = integer_divide(F.col("size").cast("bigint") * percent + 99, 100)
    slack = F.array_size("foreign") - min_overlap
    return (
        cross_class_shingles.groupBy("node", "version", "class", "size")
        .agg(rarest_first.alias("foreign"))
        .filter(slack >= 0)
        .select(
            "node", "class", "size", F.slice("foreign", 1, slack + 1).alias("prefix")
        )
    )


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Return (circle, node, class, size), grouping together sets that share a prefix shingle.

    A shingle's group id (`circle`) is derived from the set with the longest prefix containing it.
    That set also has most of its neighbours' prefix shingles, so each set joins only a few groups.
    """
    length_bits = F.shiftleft(F.array_size("prefix").cast("bigint"), 40)
    labelled = prefixes.withColumn(
        "name", length_bits + F.pmod(F.xxhash64("node"), 2**40)
    )
    prefix_shingles = labelled.withColumn("shingle", F.explode("prefix")).drop("prefix")
    grouped = with_group_aggregates(
        prefix_shingles,
        "shingle",
        "node",
        has_multiple_values("class"),
        circle=F.max("name"),
    )
    return grouped.select("circle", "node", "class", "size").distinct()


def _assign_blocks(groups: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign a `block` to each member of a multi-class group. A large set counts as several sets.

    The `largest` class gets `n_inner` dedicated blocks, numbered down from -1, which never need to
    be compared with each other. All other classes share `n_outer` blocks, numbered up from 0.
    """
    load = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_SET))
    class_loads = groups.groupBy("circle", "class").agg(load.alias("load"))
    block_counts = class_loads.groupBy("circle").agg(
        F.max(F.struct("load", "class"))["class"].alias("largest"),
        F.ceil(F.max("load") / sets_per_block).alias("n_inner"),
        F.ceil((F.sum("load") - F.max("load")) / sets_per_block).alias("n_outer"),
    )
    inner_idx, outer_idx = (
        F.pmod(F.xxhash64("node", "circle"), F.col(n)) for n in ("n_inner", "n_outer")
    )
    block = F.when(F.col("class") == F.col("largest"), -1 - inner_idx).otherwise(
        outer_idx
    )
    members = salted_join(
        groups, block_counts.filter(F.col("n_outer") > 0), "circle", ["node"]
    )
    return members.withColumn("block", block)


def _single_partner_blocks() -> Column:
    """Return a block's partners when each outer block is paired with a single inner block."""
    block = F.col("block")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")
    partners_of_outer = F.array(-1 - block % n_inner)
    partners_of_inner = F.sequence(-1 - block, n_outer - 1, n_inner)
    return F.when(block >= 0, partners_of_outer).when(
        -1 - block < n_outer, partners_of_inner
    )


def _all_partner_blocks() -> Column:
    """Pair an inner block with every outer block, and an outer block with every other block."""
    first_partner = F.when(F.col("block") < 0, 0).otherwise(-F.col("n_inner"))
    return F.array_remove(
        F.sequence(first_partner, F.col("n_outer") - 1), F.col("block")
    )


def _compare_blocks(
    blocks: DataFrame, partners: Column, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    members = blocks.join(shingle_sets.drop("class"), "node").withColumn(
        "partner", F.explode(partners)
    )
    tiles = members.withColumns(tile_keys).groupBy("circle", "low", "high")
    link_schema = "circle bigint, one bigint, other bigint, is_largest boolean"
    return tiles.applyInArrow(lambda tile: _compare_tile(tile, percent), link_schema)


def _compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Compare the high block with the whole tile, and link each class to its component's root."""
    shingle_sets = tile["shingles"].combine_chunks()
    classes = tile["class"].to_numpy()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    high_rows = np.flatnonzero(pc.equal(tile["block"], tile["high"]))
    overlaps = _intersection_sizes(shingle_sets, sizes, high_rows)
    left, right = np.nonzero(
        is_similar(overlaps, sizes[:, None], sizes[high_rows], percent)
    )
    # Encode the largest class as 0, so it becomes the root of every class connected to it.
    encoded = pa.array(
        np.append(tile["largest"][0].as_py(), classes)
    ).dictionary_encode()
    class_ids = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()[1:]
    roots = _find_component_roots(len(class_ids), codes[left], codes[high_rows[right]])
    non_roots = np.flatnonzero(roots != np.arange(len(class_ids)))
    links = {
        "one": class_ids[non_roots],
        "other": class_ids[roots[non_roots]],
        "is_largest": roots[non_roots] == 0,
    }
    return pa.table(
        {"circle": np.full(len(non_roots), tile["circle"][0].as_py()), **links}
    )


def _intersection_sizes(
    shingle_sets: pa.Array, sizes: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    """Count each set's overlap with each selected set by multiplying chunked membership matrices."""
    codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[codes]]
    chunk_idx, column_idx = np.divmod(
        np.cumsum(is_shared)[codes[is_shared[codes]]], _SHINGLES_PER_CHUNK
    )
    overlaps = np.zeros((len(shingle_sets), len(selected)), np.int64)
    for index in np.unique(chunk_idx):
        in_chunk = chunk_idx == index
        membership = np.zeros(
            (len(shingle_sets), column_idx[in_chunk].max() + 1), np.float32
        )
        membership[set_idx[in_chunk], column_idx[in_chunk]] = 1
        overlaps += (membership @ membership[selected].T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node to its component's minimum, so a tile emits fewer links than it has members."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
