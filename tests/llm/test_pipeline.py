from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text
from trainframe.workspace import stage_parquet


def run_stages(spark, rows, data_dir) -> dict[str, list]:
    docs_df = create_corpus_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    expected_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = stage_parquet(stage(spark, docs_df, data_dir), name)
        results[name] = docs_df.collect()
    return results


def test_each_stage_drops_or_redacts_expected_rows(spark, medium_dir):
    # The insults and the email address are synthetic.
    benchmark_text = read_table_rows(medium_dir, "benchmark")[0]["text"]
    rows = [
        (1, f"{random_text(100, 1)} stupid 1diot"),
        (2, random_text(100, 1)),
        (3, f"{random_text(100, 1)} again"),
        (4, f"{random_text(50, 2)} {benchmark_text}"),
        (5, "mail me@ex.org"),
        *EDGE_CASE_ROWS,
    ]
    results = run_stages(spark, rows, medium_dir)
    ids_by_stage = [
        dict(rows).keys(),
        *[{row.doc_id for row in stage_rows} for stage_rows in results.values()],
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{1}, {3, 9005, 9007, 2**62}, {4}, set(), set()]
    assert [row.doc_id for row in results["near_duplicates"]].count(9006) == 1
    # "mail" appears in no other document, so it is redacted as disclosing the email address.
    sanitised = [(row.text, row.n_chars) for row in results["personal_data"]]
    assert ("[REDACTED] [EMAIL]", 18) in sanitised


def test_empty_corpus_produces_empty_output(spark, small_dir):
    assert not any(run_stages(spark, [], small_dir).values())


def test_end_to_end_run_retains_most_documents_and_packs_efficiently(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    n_documents = len(read_table_rows(small_dir, "documents"))
    assert (
        0.6 * n_documents < len({piece.doc_id for piece in pieces}) < 0.9 * n_documents
    )
    token_capacity = 2048 * len({piece.sequence_id for piece in pieces})
    assert sum(len(piece.ids) // 4 for piece in pieces) == pytest.approx(
        token_capacity, rel=0.03
    )
