from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS, random_text
from trainframe.llm.filter_audit import (
    FILTER_AUDIT_SQL,
    audit_filters,
    count_failure_combinations,
    filter_audit_report,
    find_exact_duplicates,
    too_short,
)
from trainframe.operators.distribution import create_small_table
from trainframe.workspace import configured


def create_audit_tables(spark, rows, labels=()):
    docs = create_small_table(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)
    clashing_columns = (
        *CLASHING_COLUMNS,
        "part",
        "hash",
        "failed",
        "words",
        "n",
        "salt",
        "quality",
    )
    docs = docs.withColumns(dict.fromkeys(clashing_columns, F.lit("clash")))
    return docs, create_small_table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )


def get_failed_filters(doc_id, text, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in rows
        if other_id is not None and (other_text or "") == text
    ]
    failed_by_filter = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {filter_id for filter_id, failed in failed_by_filter.items() if failed}


def reference_audit(rows, labels) -> list[tuple]:
    """Build the expected audit by applying the filters sequentially to each source, in every order."""
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    filter_results = [
        (source or "", i, get_failed_filters(i, text or "", rows))
        for i, text, source in rows
    ]
    steps, shapley = [], Counter()
    for source in {source for source, _, _ in filter_results}:
        source_docs = [
            (i, failed)
            for doc_source, i, failed in filter_results
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = source_docs
            for step, filter_id in enumerate(order, 1):
                removed_ids = [i for i, failed in remaining if filter_id in failed]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                n_redundant = sum(
                    filter_id in failed for _, failed in source_docs
                ) - len(removed_ids)
                n_unique = sum(failed == {filter_id} for _, failed in source_docs)
                removed_by_label = sum(i in high_quality_ids for i in removed_ids), sum(
                    i in toxic_ids for i in removed_ids
                )
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                    )
                )
                shapley[source, filter_id] += len(removed_ids)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps]


def test_report_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "labels"):
            conn.register(name, pq.read_table(f"{medium_dir}/{name}.parquet"))
        expected = conn.sql(FILTER_AUDIT_SQL)
        report_df = filter_audit_report(spark, medium_dir)
        assert report_df.columns == expected.columns
        assert [dtype for _, dtype in report_df.dtypes] == [
            "string",
            "string",
            "int",
            *["bigint"] * 7,
        ]
        assert_same_rows(report_df, expected.fetchall())


def test_edge_case_rows_match_sequential_filtering(spark, either_way):
    sources = [None, "", "web", "Web"]
    rows = [(*row, sources[i % 4]) for i, row in enumerate(EDGE_CASE_ROWS)]
    rows += [
        (1, "SHOUT # " * 9, "web"),
        (2, "SHOUT # " * 9, "books"),
        (3, random_text(60, 1), "x"),
    ] * 2
    labels = [
        (1, 1, 1),
        (1, 1, 0),
        (2, None, 1),
        (9001, 1, None),
        (None, 1, 1),
        (77, 1, 1),
    ]
    assert_same_rows(
        audit_filters(*create_audit_tables(spark, rows, labels)),
        reference_audit(rows, labels),
    )


def test_text_exactly_at_threshold_passes(spark):
    words = [f"w{i}" for i in range(100)]
    texts = {
        "fifty": words[:50],
        "forty-nine": words[:49],
        "65%": words[:65] + words[:35],
        "64%": words[:64] + words[:36],
        "5%": ["A" + "é" * 19],
        "over 5%": ["A" + "é" * 18],
    }
    rows = [(n, " ".join(text), name) for n, (name, text) in enumerate(texts.items())]
    failures_df = count_failure_combinations(*create_audit_tables(spark, rows)).select(
        "part", "failed"
    )
    assert_same_rows(failures_df, zip(texts, [0, 1, 0, 2, 1, 5]))


def test_empty_input_returns_empty_audit(spark):
    assert audit_filters(*create_audit_tables(spark, [], [(1, 1, 1)])).count() == 0


def test_hash_collisions_are_not_duplicates(spark):
    rows = [(1, 7, "a"), (2, 7, "b"), (3, 7, "b"), (4, 7, "c")]
    texts_df = create_small_table(
        spark, rows, "doc_id bigint, hash bigint, text string"
    )
    assert_same_rows(find_exact_duplicates(texts_df), [(3, 7, "b")])


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    texts_df = spark.range(8000).toDF("doc_id").withColumn("hash", F.col("doc_id") * 0)
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        duplicates_df = find_exact_duplicates(
            texts_df.withColumn("text", F.col("hash").cast("string"))
        )
        partition_sizes = [
            n
            for _, n in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 7999 and max(partition_sizes) < 2500


def test_supports_custom_filters(spark):
    docs, labels_df = create_audit_tables(
        spark, [(1, "a", "x"), (2, "a", "x"), (3, random_text(60, 1), "x")]
    )
    audit_df = audit_filters(docs, labels_df, {"s": too_short}, copy_filter="c")
    expected = [("sc", 1, 2, 3), ("sc", 2, 0, 1), ("cs", 1, 1, 1), ("cs", 2, 1, 3)]
    assert_same_rows(
        audit_df.select("filter_order", "step", "removed", "shapley"), expected
    )
    with pytest.raises(ValueError):
        audit_filters(docs, labels_df, {"E": too_short})
