"""Tests for reading plain CSV files in byte ranges. All files, even corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import random
import re
from functools import reduce
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import (
    to_csv_text,
    assert_same_rows,
    create_csv_files_df,
    with_max_partition_bytes,
    collect_rows,
)
from trainframe.cli import main
from trainframe.sources import datasets
from trainframe.sources.file_parts import (
    MAX_QUOTED_BYTES_CONF,
    read_lines,
    read_record_chunks,
)
from trainframe.sources.profiles import profile_columns
from trainframe.sources.record_bounds import (
    Dialect,
    SegmentSummary,
    resolve_record_bounds,
    iter_complete_records,
)
from trainframe.workspace import configured, ensure_shared_dir

LINES = st.text('"",a\r', max_size=6).map(lambda line: f"{line}\n".encode())
BLOCKS = st.lists(LINES, min_size=1, max_size=3).map(b"".join)
RANGES = st.lists(st.lists(BLOCKS, min_size=1, max_size=3), min_size=1, max_size=5)


def reference_split_records(content: bytes, max_quoted: int) -> list[str]:
    records, start, pos = [], 0, 0
    while pos < len(content):
        quoted = re.match(rb'"(?:[^"]|"")*+"', content[pos:])
        if quoted and (pos == start or content[pos - 1] == ord(",")):
            if len(quoted[0].rstrip(b'"')) <= max_quoted:
                pos += quoted.end()
        if content[pos] in b"\r\n":
            records.append(content[start:pos].decode())
            start = pos + 1
        pos += 1
    return list(filter(None, records))


@settings(max_examples=1500, deadline=None)
@given(RANGES, st.sampled_from([3, 8, 20, 10**6]))
def test_record_bounds_are_independent_of_file_splits(ranges, max_quoted):
    dialect = Dialect(",", ["UTF-8"], max_quoted)
    summaries = []
    for blocks in ranges:
        block_summaries = [
            SegmentSummary.of(block, dialect, not (n or summaries))
            for n, block in enumerate(blocks)
        ]
        summaries.append(
            reduce(lambda acc, x: acc.followed_by(x, dialect), block_summaries)
        )
        assert summaries[-1] == SegmentSummary.of(
            b"".join(blocks), dialect, len(summaries) == 1
        )
    actual, boundary_record = [], b""
    for blocks, summary, bounds in zip(
        ranges, summaries, resolve_record_bounds(summaries, dialect)
    ):
        boundary_record += summary.edges[: bounds.head]
        if bounds.n_records:
            body = b"".join(blocks)[bounds.head : summary.n_bytes - bounds.tail + 1]
            chunks = iter_complete_records(
                body.splitlines(keepends=True), dialect, "UTF-8"
            )
            records = [
                boundary_record.lstrip(b"\r\n").decode(),
                *(r.as_py() for chunk in chunks for r in chunk),
            ]
            assert len(records) == bounds.n_records
            actual = actual + records
            boundary_record = summary.edges[-bounds.tail :]
    assert actual == reference_split_records(
        b"".join(map(b"".join, ranges)), max_quoted
    )


def write_and_read_lines(spark, folder: Path, contents):
    folder.mkdir(exist_ok=True)
    for file_id, content in enumerate(contents):
        (folder / f"{file_id:04}.csv").write_bytes(content)
    return read_lines(spark, str(folder), first_id=0)


def parse_review_files(files):
    return datasets.parse_labelled_reviews(files).drop("file_name", "modified_at")


def max_part_bytes(files) -> int:
    chunks_df = read_record_chunks(files, ",", ["UTF-8"])
    return chunks_df.agg(F.max(F.octet_length(F.concat_ws("\n", "_records")))).first()[
        0
    ]


def test_random_content_parses_the_same_from_plain_files_and_file_table(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = ['"', '"', ",", ",", "\n", "\r\n", "\r", "word", "好"]
    texts = [
        "label,text\n" + "".join(rng.choices(fragments, k=n)) for n in range(0, 240, 4)
    ]
    contents = [
        text.encode(rng.choice(["utf-8", "utf-8-sig", "gbk"])) for text in texts
    ]
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.files.openCostInBytes": "0",
    }
    with configured(
        spark, partition_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        parsed_df = parse_review_files(write_and_read_lines(spark, tmp_path, contents))
        assert_same_rows(
            parsed_df, parse_review_files(create_csv_files_df(spark, contents))
        )


def test_unclosed_quote_keeps_chunk_size_bounded(spark, tmp_path):
    lines = [f"{n % 2},{random.Random(n).getrandbits(400):x}" for n in range(60_000)]
    lines[2] = '1,"never closed'
    content = "\n".join(["label,text", *lines]).encode()
    with with_max_partition_bytes(spark, 2 * 2**20):
        files = write_and_read_lines(spark, tmp_path, [content])
    assert max_part_bytes(files) < 1.1 * 2**20 < len(content) / 5
    expected = [(0, n, None, *line.split(",")) for n, line in enumerate(lines, 1)]
    for source in (files, create_csv_files_df(spark, [content])):
        assert sorted(collect_rows(parse_review_files(source))) == expected


def test_stray_quotes_beyond_max_quoted_bytes_do_not_merge_records(spark, tmp_path):
    lines = ['1,"opened', *["0,between"] * 300, '1,a 5" pipe', '0,"two\nlines"']
    with with_max_partition_bytes(spark, 700), configured(
        spark, {MAX_QUOTED_BYTES_CONF: "1000"}
    ):
        parsed_df = parse_review_files(
            write_and_read_lines(
                spark, tmp_path, ["\n".join(["label,text", *lines]).encode()]
            )
        )
    expected_texts = ['"opened', *["between"] * 300, 'a 5" pipe', "two\nlines"]
    assert_same_rows(
        parsed_df.select("record_no", "review"), enumerate(expected_texts, 1)
    )


@pytest.mark.parametrize("encoding", ["utf-8", "gbk"])
def test_file_content_is_not_shuffled_or_materialized(
    spark, tmp_path, encoding, capsys
):
    records = [
        (n % 2, f'{random.Random(n).getrandbits(900):x}\n"好"') for n in range(20_000)
    ]
    content = to_csv_text([("label", "text"), *records]).encode(encoding)
    existing_files = set(Path(ensure_shared_dir(spark)).rglob("part-*"))
    with with_max_partition_bytes(spark, 2**20):
        parsed_df = parse_review_files(write_and_read_lines(spark, tmp_path, [content]))
    staged_files = set(Path(ensure_shared_dir(spark)).rglob("part-*")) - existing_files
    assert 0 < sum(path.stat().st_size for path in staged_files) < len(content) / 50
    parsed_df.explain()
    plan_above_scan, _ = capsys.readouterr().out.split("FileScan text")
    assert "Exchange" not in plan_above_scan
    assert sorted(collect_rows(parsed_df.select("record_no", "review"))) == [
        (n, text) for n, (_, text) in enumerate(records, 1)
    ]


def test_fields_can_span_ranges_and_header_can_follow_blank_lines(spark, tmp_path):
    long_field = 'a\n\n"b",\n' * 90
    header = ("label", "x\n" * 150, "text")
    content = "\n" * 300 + to_csv_text(
        [header, ("1", "", long_field), ("0", "", "short")]
    )
    with with_max_partition_bytes(spark, 128):
        parsed_df = parse_review_files(
            write_and_read_lines(spark, tmp_path, [content.encode()])
        )
    assert_same_rows(
        parsed_df, [(0, 1, None, "1", long_field), (0, 2, None, "0", "short")]
    )


def test_handles_empty_files_gzip_and_special_characters_in_paths(spark, tmp_path):
    (tmp_path / "a 100%.csv").write_bytes(b"")
    (tmp_path / "b#é.csv.gz").write_bytes(gzip.compress(b'label,text\n1,"x\ny"\n0,z\n'))
    parsed_df = parse_review_files(read_lines(spark, str(tmp_path)))
    assert parsed_df.sparkSession is spark
    expected = [
        (1, None, "empty", None, None),
        (2, 1, None, "1", "x\ny"),
        (2, 2, None, "0", "z"),
    ]
    assert_same_rows(parsed_df, expected)
    assert_same_rows(
        parse_review_files(read_lines(spark, str(tmp_path / "a*"))), expected[:1]
    )


def test_file_modified_between_scans_fails_the_job(spark, tmp_path):
    parsed_df = parse_review_files(
        write_and_read_lines(spark, tmp_path, [b"label,text\n1,a\n0,b\n"])
    )
    (tmp_path / "0000.csv").write_bytes(b"label,text\n1,a\n")
    with pytest.raises(Exception, match="changed between"):
        parsed_df.collect()


def test_columns_are_profiled_by_position(spark, tmp_path):
    contents = [
        b'a;a;;b;"c;d"\n1;2.5;;NA;"7"\n 3 ;1e2;"";4\n1;2;3;4;5;6\n-2;;;1e99;"""7"""\n'
        * 9,
        b"n;x;e\n1;2.0\n3;4\n",
        b"only;header",
        b"all;rejected\n1;2;3\n1;2;3",
        b"a,b\n1,2",
        b"a;b\n1;\xff",
        b"\n",
        b"",
    ]
    profiles = [plain.column_profile(content, ";") for content in contents]
    expected = [
        (file_id, *row) for file_id, rows in enumerate(profiles) for row in rows
    ]
    assert profiles[1] == [
        (1, "ok", "n", 0, 2, 0, 2, "integer"),
        (2, "ok", "x", 0, 2, 0, 3, "decimal"),
        (3, "ok", "e", 2, 0, 0, None, None),
    ]
    reason_counts = [
        ("too_many_fields", 11),
        ("one_column", 1),
        ("undecodable", 1),
        ("empty", 2),
    ]
    with with_max_partition_bytes(spark, 200):
        sources = write_and_read_lines(spark, tmp_path, contents), create_csv_files_df(
            spark, contents
        )
    for source in sources:
        profile_df, rejected_df = profile_columns(source, ";")
        assert_same_rows(profile_df.drop("file_name"), expected)
        assert_same_rows(rejected_df.groupBy("reason").count(), reason_counts)


def test_profile_command_reports_zero_byte_file(spark, tmp_path, output):
    write_and_read_lines(spark, tmp_path / "files", [b"", b"a\tb\n1\tx\n"])
    main(["column-profile", str(tmp_path / "files"), output, "--separator", "\t"])
    result_df = spark.read.parquet(f"{output}/result").select("status", "inferred_type")
    assert_same_rows(result_df, [("empty", None), ("ok", "integer"), ("ok", "text")])
    (rejected_row,) = spark.read.parquet(f"{output}/rejected").collect()
    assert (
        rejected_row.file_name.endswith("0000.csv") and rejected_row.reason == "empty"
    )
