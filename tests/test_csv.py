"""Tests for reading and writing CSV. The corrupt files and texts here are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import (
    to_csv_text,
    assert_same_rows,
    create_csv_files_df,
    with_max_partition_bytes,
    collect_rows,
    read_table_rows,
)
from trainframe.queries import files, texts
from trainframe.sources import csv_folders, datasets, deliveries, file_parts

READERS = {
    "flowers": files.flower_csv_read,
    "wines": files.wine_csv_read,
    "raw_reviews": files.review_csv_read_by_position,
    "labelled_reviews": files.review_csv_read_by_alias,
}
SPECIAL_CHARS = ['"', ",", "\n", "\r", "\\", " ", "#", "\0", "\ufeff", "好", "😀"]


def read_exported_records(folder: Path) -> list[tuple]:
    """Read the records of an exported folder with the standard library's CSV reader."""
    records = []
    for part_file in folder.glob("part-*"):
        header, *rows = csv.reader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
        assert header == ["label", "review"]
        records += [(label or None, review or None) for label, review in rows]
    return records


@pytest.mark.parametrize("dataset", READERS)
def test_readers_match_csv_module(spark, odd_dir, dataset, output):
    result_df = READERS[dataset](spark, odd_dir, output)
    assert_same_rows(result_df, plain.load_csv_records(odd_dir, dataset), 0)
    rejected_rows = spark.read.parquet(f"{output}/rejected").collect()
    input_files = plain.load_csv_files(odd_dir, dataset)
    rejected_ids = {
        file["file_id"]
        for file in input_files
        if plain.parse_file_records(file) is None
    }
    assert {
        row.file_id for row in rejected_rows if row.record_no is None
    } == rejected_ids
    assert {row.reason for row in rejected_rows if row.record_no} == {"too_many_fields"}


@pytest.mark.parametrize("query", [*READERS.values(), files.review_file_examples])
def test_empty_input_returns_no_records(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_file_check(spark, odd_dir):
    expected = []
    for file in plain.load_csv_files(odd_dir, "labelled_reviews"):
        encoding, records = plain.decode_and_parse_csv(
            file["content"], encodings=("UTF-8", "GBK")
        )
        text_col, label_col = plain.resolve_column_aliases(
            records[0] if records else []
        )
        checks = {"undecodable": encoding, "empty": records}
        checks |= {"no_text_column": text_col, "no_label_column": label_col}
        status = next((reason for reason, passed in checks.items() if not passed), "ok")
        accepted = plain.parse_file_records(file)
        counts = (
            (None, None)
            if accepted is None
            else (len(accepted), len(records) - 1 - len(accepted))
        )
        expected.append(
            (file["file_id"], encoding, text_col, label_col, status, *counts)
        )
    assert len({row[4] for row in expected}) == 5
    assert_same_rows(files.review_file_check(spark, odd_dir), expected)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_special_characters_are_read_verbatim(spark, quoting):
    values = [
        "".join(chars)
        for size in range(4)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ]
    records = list(zip(values, reversed(values)))
    content = to_csv_text([("a", "b"), *records], quoting=quoting).encode()
    parsed_df = datasets.parse_raw_reviews(create_csv_files_df(spark, [content]))
    expected = [
        (0, n, label or None, text or None)
        for n, (label, text) in enumerate(records, 1)
    ]
    assert_same_rows(deliveries.get_accepted_records(parsed_df), expected)


def test_large_fields_and_records_do_not_overflow_the_stack(spark):
    text = 'a"\n,' * 200_000
    content = to_csv_text([("a", "b"), ("1", text), ["x"] * 100_000]).encode()
    parsed_df = datasets.parse_raw_reviews(create_csv_files_df(spark, [content]))
    assert collect_rows(deliveries.get_accepted_records(parsed_df)) == [
        (0, 1, "1", text)
    ]
    assert collect_rows(deliveries.get_rejected_records(parsed_df)) == [
        (0, "0.csv", 2, "too_many_fields")
    ]


def test_large_file_is_read_in_parallel_in_bounded_chunks(spark, tmp_path):
    records = [
        (n % 2, f"{random.Random(n).getrandbits(256):x}\n") for n in range(80_000)
    ]
    content = to_csv_text([("a", "b"), *records]).encode()
    (tmp_path / "long.csv").write_bytes(content)
    expected = [(0, n, str(label), text) for n, (label, text) in enumerate(records, 1)]
    with with_max_partition_bytes(spark, 2 * 2**20):
        lines = deliveries.read_input_files(
            spark, str(tmp_path), "raw_reviews", first_id=0
        )
        assert lines.lines.select("range").distinct().count() >= 3
        chunks_df = file_parts.read_record_chunks(lines, ",", ["UTF-8"])
        assert (
            chunks_df.agg(F.max(F.length(F.concat_ws("", "_records")))).first()[0]
            < len(content) / 4
        )
        for source in (lines, create_csv_files_df(spark, [content])):
            accepted_df = deliveries.get_accepted_records(
                datasets.parse_raw_reviews(source)
            )
            assert sorted(collect_rows(accepted_df)) == expected


def test_plain_files_and_file_table_give_same_records_and_reports(
    spark, tmp_path, either_way
):
    edge_cases = [
        ("1", 'a\r\nb,"c"\n\n' * 9),
        ("0", "很差"),
        ("1", "x", "too wide"),
        ("0",),
    ] * 3
    contents = [
        to_csv_text([("label", "review"), *edge_cases]).encode("utf-8-sig"),
        to_csv_text(
            [("评论", "情感"), *[record[1::-1] for record in edge_cases]]
        ).encode("gbk"),
        to_csv_text([("label", "text"), *[("1", "plain")] * 20, ("0", "很差")]).encode(
            "gbk"
        ),
        b"\n" * 200
        + b'label,text\n1,a 5" pipe\r0,"b"c"\n1,"two\nlines"\n1,"never closed\n0,d',
        b"label,text\n" + b"1,fine\n" * 30 + b"0,\xff\xff",
        b"stars,text\n" + b"1,fine\n" * 30,
        b"label,text\n",
        b"\r\n\n",
        b"",
        "".encode("utf-8-sig"),
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content)
    files_df = create_csv_files_df(spark, contents)
    expected = (
        datasets.parse_labelled_reviews(files_df)
        .drop("file_name", "modified_at")
        .collect()
    )
    assert {(0, 1, None, *edge_cases[0]), (1, 2, None, "0", "很差")} <= set(
        map(tuple, expected)
    )
    expected_reasons = {
        None,
        "too_many_fields",
        "undecodable",
        "no_label_column",
        "empty",
    }
    assert {row.reason for row in expected} == expected_reasons
    with with_max_partition_bytes(spark, 47):
        lines = deliveries.read_input_files(
            spark, str(tmp_path), "labelled_reviews", first_id=0
        )
        parsed_df = datasets.parse_labelled_reviews(lines)
        reports = [
            deliveries.validate_by_alias(f, datasets.REVIEW_ALIASES)
            for f in (lines, files_df)
        ]
    assert_same_rows(parsed_df.drop("file_name", "modified_at"), expected)
    assert_same_rows(*reports)


def test_file_ids_are_assigned_in_path_order(spark, tmp_path, either_way):
    (tmp_path / "deeper").mkdir()
    (tmp_path / "b c.csv").write_bytes("评论,情感\n很差,负面\n".encode("gbk"))
    (tmp_path / "a.csv").write_text("label,review\n1,很好\n", "utf-8-sig")
    (tmp_path / "deeper" / "c.csv").write_text("内容,text,label\nno,yes,0\n", "utf-8")
    input_files = deliveries.read_input_files(spark, str(tmp_path), "labelled_reviews")
    expected = [(1, 1, "1", "很好"), (2, 1, "负面", "很差"), (3, 1, "0", "yes")]
    assert_same_rows(
        deliveries.get_accepted_records(datasets.parse_labelled_reviews(input_files)),
        expected,
    )


@pytest.mark.parametrize("name", ["nowhere", "nowhere.parquet"])
def test_missing_input_path_raises(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        deliveries.read_input_files(spark, str(tmp_path / name), "flowers")


def test_split_folders_round_trip_special_characters(spark, output):
    values = [
        "".join(chars)
        for size in range(5)
        for chars in product(SPECIAL_CHARS, repeat=size)
    ]
    values += ["NA", "null", None, "label", "\t", "\x85\u2028", "x" * 100_000]
    labels = random.Random(0).sample(values, len(values))
    rows = [
        (("train", "test")[n % 2], *pair) for n, pair in enumerate(zip(labels, values))
    ]
    rows += [("train", "", None), ("train", "label", "review")]
    df = spark.createDataFrame(
        [*rows, (None, "1", "set aside")], ["split", "label", "review"]
    )
    csv_folders.split_csv_sink(df, ["label", "review"], output)

    expected = [(split, label or None, text or None) for split, label, text in rows]
    assert_same_rows(
        csv_folders.read_split_folders(spark, ["label", "review"], output), expected
    )
    for split in ("train", "test", "val"):
        folder = Path(output, "splits", split)
        assert folder.is_dir()
        assert_same_rows(
            read_exported_records(folder),
            [row[1:] for row in expected if row[0] == split],
        )


def test_split_export_is_idempotent(spark, odd_dir, output):
    first_export = collect_rows(texts.review_split_export(spark, odd_dir, output))
    reviews = read_table_rows(odd_dir, "reviews")
    label_counts = Counter(review["label"] for review in reviews)
    eligible = [
        r for r in reviews if r["label"] is not None and label_counts[r["label"]] > 1
    ]
    expected = [
        (review["label"] or None, review["review"] or None) for review in eligible
    ]
    assert_same_rows([row[1:] for row in first_export], expected)
    assert_same_rows(texts.review_split_export(spark, odd_dir, output), first_export)


def test_headerless_file_supports_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('5.5,"two\nlines"\n4,c\n\n1,2,3\n')
    lines = file_parts.read_lines(spark, str(tmp_path))
    parsed_df = deliveries.parse_headerless(lines, ["size", "kind"], numbers=["size"])
    assert_same_rows(
        deliveries.get_accepted_records(parsed_df),
        [(1, 1, 5.5, "two\nlines"), (1, 2, 4.0, "c")],
    )
    assert_same_rows(
        deliveries.get_rejected_records(parsed_df).drop("file_name"),
        [(1, 3, "too_many_fields")],
    )


def test_features_default_to_all_non_target_columns(spark):
    contents = [b"y,pH,a.b\n1,2,3\n4,x", b"a.b,y,pH\n3,1,2\n1,2,3,4"]
    files_df = create_csv_files_df(
        spark, [*contents, b"y\n1", b"Y,pH\n1,2", b"y,k\n1,2"]
    )
    parsed_df = deliveries.parse_features(files_df, "y")
    expected = [
        (0, 1, ["a.b", "pH"], [3, 2], 1),
        (0, 2, ["a.b", "pH"], [None, None], 4),
        (1, 1, ["a.b", "pH"], [3, 2], 1),
        (4, 1, ["k"], [2], 1),
    ]
    assert_same_rows(deliveries.get_accepted_records(parsed_df), expected)
    reasons = [
        (1, "too_many_fields"),
        (2, "no_feature_column"),
        (3, "no_target_column"),
    ]
    assert_same_rows(
        deliveries.get_rejected_records(parsed_df).select("file_id", "reason"), reasons
    )
    selected_df = deliveries.get_accepted_records(
        deliveries.parse_features(files_df, "y", ["pH"])
    )
    assert_same_rows(
        selected_df.select("file_id", "features"), [(0, [2]), (0, [None]), (1, [2])]
    )


def test_columns_with_duplicate_names_are_kept_as_features(spark):
    contents = [b"a,a,y\n1,2,3", b"y,b,a,b\n4,1,2,3", b"a,y,y\n1,2,3", b",,y\n1,2,3"]
    files_df = create_csv_files_df(spark, contents)
    expected = [
        (0, 1, ["a", "a"], [1, 2], 3),
        (1, 1, ["a", "b", "b"], [2, 1, 3], 4),
        (2, 1, ["a", "y"], [1, 3], 2),
        (3, 1, ["", ""], [1, 2], 3),
    ]
    assert_same_rows(
        deliveries.get_accepted_records(deliveries.parse_features(files_df, "y")),
        expected,
    )
    selected_df = deliveries.get_accepted_records(
        deliveries.parse_features(files_df, "y", ["b"])
    )
    assert_same_rows(selected_df, [(1, 1, ["b", "b"], [1, 3], 4)])
