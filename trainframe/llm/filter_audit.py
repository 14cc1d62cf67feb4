"""Audit what each document filter removes under every possible filter order.

Filters are evaluated once per document and the failures are stored as a bitmask. All metrics for
all orders are then derived from the document counts per `part` and bitmask.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import integer_divide
from trainframe.llm.corpus import valid_utf8_text
from trainframe.operators.distribution import (
    SizedTable,
    get_salt_bucket_count,
    lookup_join,
)
from trainframe.workspace import stage_parquet

# A filter takes the text and its array of words, and returns true if the document fails.
Filter = Callable[[Column, Column], Column]

# Each `part` gets one row per step of each order: 35,280 rows with seven filters.
MAX_FILTERS = 7


def too_short(text: Column, words: Column) -> Column:
    return F.size(words) < 50


def repetitive(text: Column, words: Column) -> Column:
    return 100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast(
        "long"
    )


def many_capitals(text: Column, words: Column) -> Column:
    return 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(
        text
    ).cast("long")


def holds_symbols(text: Column, words: Column) -> Column:
    return text.rlike(r"[#$%&*|]")


QUALITY_FILTERS = {
    "A": too_short,
    "B": repetitive,
    "C": many_capitals,
    "D": holds_symbols,
}


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the four quality filters and the exact-duplicate filter for each source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return audit_filters(docs, labels)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = QUALITY_FILTERS,
    copy_filter: str = "E",
    group_by: str = "source",
) -> DataFrame:
    """Return document counts for each `part`, `filter_order` and `step`.

    Filters are named by single letters. `copy_filter` names the exact-duplicate filter, which
    fails a document if a smaller doc_id in any part has the same text. `part` is the value of the
    `group_by` column, with null mapped to the empty string.

    Metrics:
        kept: documents remaining after the step.
        removed: documents removed by the step.
        redundant: documents that fail the step's filter but were removed earlier.
        unique_fails: documents that fail only the step's filter.
        good_lost, toxic_lost: documents removed by the step with a `quality` or `toxic` label of 1.
        shapley: the filter's `removed` count summed over all orders.

    Every row of `docs` is counted, including repeated rows. Rows with the same doc_id are not
    duplicates of each other, and rows with a null doc_id are excluded from duplicate detection. A
    label applies if any row of `labels` sets it for the document.
    """
    letters = "".join([*filters, copy_filter])
    if not len(filters) + 1 == len(letters) == len(set(letters)) <= MAX_FILTERS:
        raise ValueError(
            f"give at most {MAX_FILTERS} filters, each with a letter of its own"
        )
    counts = F.struct("failed", "n_docs", "n_good", "n_toxic")
    combinations = count_failure_combinations(docs, labels, filters, group_by)
    parts = combinations.groupBy("part").agg(
        F.collect_list(counts).alias("combinations")
    )
    current_bit = F.col("own")
    earlier_bits = F.col("earlier")

    def sum_by(value_fn: Callable[[Column], Column]) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            "combinations", zero, lambda acc, c: acc + F.zeroifnull(value_fn(c))
        )

    def fails_any(combination: Column, bits: Column) -> Column:
        return combination.failed.bitwiseAND(bits) != 0

    def is_removed_at_step(combination: Column) -> Column:
        return fails_any(combination, current_bit) & ~fails_any(
            combination, earlier_bits
        )

    def shapley_weight(combination: Column) -> Column:
        """Count the orders in which a given failed filter precedes the other failed filters.

        By symmetry, the count is the same for every filter that the document fails.
        """
        return integer_divide(
            F.lit(math.factorial(len(letters))), F.bit_count(combination.failed)
        )

    return parts.select("*", F.inline(_build_filter_steps(letters))).select(
        "part",
        "filter_order",
        "step",
        sum_by(
            lambda c: F.when(~fails_any(c, current_bit + earlier_bits), c.n_docs)
        ).alias("kept"),
        sum_by(lambda c: F.when(is_removed_at_step(c), c.n_docs)).alias("removed"),
        sum_by(
            lambda c: F.when(
                fails_any(c, current_bit) & fails_any(c, earlier_bits), c.n_docs
            )
        ).alias("redundant"),
        sum_by(lambda c: F.when(c.failed == current_bit, c.n_docs)).alias(
            "unique_fails"
        ),
        sum_by(lambda c: F.when(is_removed_at_step(c), c.n_good)).alias("good_lost"),
        sum_by(lambda c: F.when(is_removed_at_step(c), c.n_toxic)).alias("toxic_lost"),
        sum_by(
            lambda c: F.when(fails_any(c, current_bit), c.n_docs * shapley_weight(c))
        ).alias("shapley"),
    )


def count_failure_combinations(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = QUALITY_FILTERS,
    group_by: str = "source",
) -> DataFrame:
    """Return (part, failed, n_docs, n_good, n_toxic) for each combination of failed filters.

    `failed` is a bitmask with one bit per filter; the highest bit is the exact-duplicate filter.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(group_by).cast("string"), F.lit("")).alias("part"),
        valid_utf8_text().alias("text"),
    ).withColumn("hash", F.xxhash64("text"))
    key_cols = ["doc_id", "part", "hash"]
    has_id = F.col("doc_id").isNotNull()

    failures = [
        filter_fn(F.col("text"), F.col("words")) for filter_fn in filters.values()
    ]
    bitmask = sum(
        (F.when(failed, 2**i).otherwise(0) for i, failed in enumerate(failures)),
        F.lit(0),
    )
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    filter_results = stage_parquet(
        tokenized.select(*key_cols, bitmask.alias("failed")), "filter-verdicts"
    )
    filter_results = filter_results.withColumn("n", F.lit(1).cast("long"))

    # Only texts whose hash is shared by multiple doc_ids need to be shuffled and compared.
    hashes = filter_results.groupBy("hash").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_hashes = SizedTable.materialize(
        hashes.filter(F.col("is_shared")).select("hash")
    )
    candidates = stage_parquet(
        lookup_join(texts.filter(has_id), shared_hashes, "hash", ["doc_id"], "semi"),
        "suspects",
    )
    duplicate_bit = F.lit(2 ** len(filters)).alias("failed")
    duplicates = find_exact_duplicates(candidates).select(
        *key_cols, duplicate_bit, F.lit(0).alias("n")
    )

    label_flags = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    return (
        filter_results.filter(has_id)
        .unionByName(duplicates)
        .groupBy(*key_cols)
        .agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
        .join(label_flags.hint("merge"), "doc_id", "left")
        .unionByName(filter_results.filter(~has_id), allowMissingColumns=True)
        .groupBy("part", "failed")
        .agg(
            F.sum("n").alias("n_docs"),
            F.sum(F.when(F.col("is_good"), F.col("n")).otherwise(0)).alias("n_good"),
            F.sum(F.when(F.col("is_toxic"), F.col("n")).otherwise(0)).alias("n_toxic"),
        )
    )


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return rows that have the same `hash` and `text` as a row with a smaller doc_id.

    It is enough to join against each text's first occurrence (its smallest doc_id). Rows are
    salted to avoid skew, and the first occurrence is replicated to the salts present for its text.
    """
    salted = texts.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), get_salt_bucket_count(texts.sparkSession))
    )
    first_occurrences = (
        salted.groupBy("hash", "text", "salt")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("hash", "text")
        .agg(F.min("doc_id").alias("doc_id"), F.collect_list("salt").alias("salts"))
        .select("hash", "text", "doc_id", F.explode("salts").alias("salt"))
    )
    join_conditions = [
        F.col(f"own.{name}") == F.col(f"first.{name}")
        for name in ("hash", "salt", "text")
    ]
    is_earlier = F.col("first.doc_id") < F.col("own.doc_id")
    left = salted.alias("own")
    right = first_occurrences.hint("merge").alias("first")
    return left.join(right, [*join_conditions, is_earlier], "left_semi").drop("salt")


def _build_filter_steps(letters: str) -> Column:
    """Build an array of all steps of all orders, with bitmasks of `own` and `earlier` filters."""
    filter_bits = {letter: 2**i for i, letter in enumerate(letters)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": filter_bits[letter],
            "earlier": sum(map(filter_bits.get, order[:i])),
        }
        for order in permutations(letters)
        for i, letter in enumerate(order)
    ]
    schema = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"
    return F.from_json(F.lit(json.dumps(steps)), schema)


# Equivalent DuckDB query, which evaluates every document under every filter order.
FILTER_AUDIT_SQL = r"""
WITH RECURSIVE
texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
  FROM documents),
judged AS (
  SELECT doc_id, part, concat(
    if(len(words) < 50, 'A', ''),
    if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
    if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
    if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
    if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
  FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
  SELECT letter AS filter_order FROM letters
  UNION ALL
  SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
outcomes AS (
  SELECT part, filter_order, letter, strpos(filter_order, letter)::INT AS step, failed, quality,
         toxic, length(regexp_extract(filter_order, '^[^_' || failed || ']*')) + 1 AS removed_at
  FROM judged LEFT JOIN labels USING (doc_id), orders, letters
  WHERE length(filter_order) = 5)
SELECT part, filter_order, step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM outcomes
GROUP BY part, filter_order, step, letter"""
