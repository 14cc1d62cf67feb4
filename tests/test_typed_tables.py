"""Tests for CSV schema inference. All input files, including the corrupted ones, are synthetic."""

from __future__ import annotations

import io

import pandas as pd
import pytest

from tests import plain
from tests.helpers import (
    to_csv_text,
    assert_same_rows,
    create_csv_files_df,
    with_max_partition_bytes,
)
from trainframe.cli import main
from trainframe.queries.files import wine_csv_read_inferred
from trainframe.sources.deliveries import get_accepted_records
from trainframe.sources.typed_tables import (
    NULL_MARKERS,
    CsvOptions,
    infer_columns,
    parse_typed,
)


def parse_typed_table(spark, csv_texts, layout=CsvOptions(), tolerance=0, **limits):
    files_df = create_csv_files_df(spark, [text.encode() for text in csv_texts])
    return get_accepted_records(
        parse_typed(
            files_df, infer_columns(files_df, layout, tolerance), layout, **limits
        )
    )


def test_inferred_types_and_values_match_pandas(spark):
    text = 'n,x,flag,gaps,note\n+1,2,True,NA,"a,\n""b"""\n-20,.5e1,FALSE,7,5.1f\n3,-inf,true,,12\n'
    df = parse_typed_table(spark, [text]).drop("file_id", "record_no", "unplaced")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "bigint",
        "string",
    ]
    expected = pd.read_csv(io.StringIO(text), dtype_backend="numpy_nullable").to_dict(
        "records"
    )
    assert_same_rows(df, [record.values() for record in expected])


def test_columns_merge_by_name_and_occurrence_without_name_collisions(spark):
    df = parse_typed_table(
        spark, ["a,a,A,,p.H,reason\n1,2,3,4,5,NA\n", "reason,a\nx,6\n", "z,fields\n"]
    )
    expected_columns = (
        "file_id record_no a a_2 A_3 column p_H reason_2 z fields unplaced"
    )
    assert df.columns == expected_columns.split()
    first_row = (1, 2, 3, 4, 5, "NA", None, None, [])
    second_row = (6, *[None] * 4, "x", None, None, [])
    assert_same_rows(df, [(0, 1, *first_row), (1, 1, *second_row)])


def test_type_mismatches_are_preserved_within_tolerance_and_overflowing_integers_are_strings(
    spark,
):
    text = "a,id\n" + f"1,{2**63}\n" * 9 + "?,1\n"
    assert dict(parse_typed_table(spark, [text], tolerance=9).dtypes)["a"] == "string"
    df = parse_typed_table(spark, [text], tolerance=10).drop("file_id", "record_no")
    assert_same_rows(df, [*[(1, str(2**63), [])] * 9, (None, "1", [(1, "a", "?")])])
    with pytest.raises(ValueError, match="below 50"):
        parse_typed_table(spark, [text], tolerance=50)


def test_fields_exceeding_column_limits_are_preserved(spark):
    df = parse_typed_table(
        spark, [f"{'n' * 300},b\n1,2\n3,4\n", "b,c\n5,NA\n"], max_columns=1
    )
    expected = [
        (2, [(1, "n" * 300, "1")]),
        (4, [(1, "n" * 300, "3")]),
        (5, [(2, "c", "NA")]),
    ]
    assert_same_rows(df.drop("file_id", "record_no"), expected)


def test_headerless_files_are_cast_without_shuffle_or_python_udf(spark, capsys):
    df = parse_typed_table(
        spark, ["1.5,x\n2\n1,2,3\n"], CsvOptions(names=["size", "kind"])
    )
    assert_same_rows(df, [(0, 1, 1.5, "x", []), (0, 2, 2.0, None, [])])
    df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_reads_mixed_encoding_files_across_multiple_byte_ranges(
    spark, tmp_path, output
):
    records = [(n, n / 4, f'很好,\n"{n}"') for n in range(300)]
    (tmp_path / "in").mkdir()
    for encoding in ("gbk", "utf-8"):
        content = to_csv_text([("编号", "share", "评论"), *records]).encode(encoding)
        (tmp_path / "in" / f"{encoding}.csv").write_bytes(content)
    (tmp_path / "in" / "void.csv").touch()
    with with_max_partition_bytes(spark, 2000):
        main(
            [
                "typed-table",
                str(tmp_path / "in"),
                output,
                "--separator",
                ",",
                "--fallback",
                "GBK",
            ]
        )
    result_df = spark.read.parquet(f"{output}/result")
    assert_same_rows(result_df.select("编号", "share", "评论"), records * 2)
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected").select("reason"), [("empty",)]
    )


def test_every_wine_csv_field_is_parsed_or_preserved(spark, odd_dir, empty_dir):
    df = wine_csv_read_inferred(spark, odd_dir)
    assert dict(df.dtypes)["alcohol"] == "double"
    rows_by_key = {row[:2]: row for row in df.collect()}
    for file in plain.load_csv_files(odd_dir, "wines"):
        header, *records = plain.decode_and_parse_csv(file["content"], ";")[1] or [[]]
        for record_no, fields in enumerate(records, 1):
            if len(header) < max(2, len(fields)):
                continue
            row = rows_by_key.pop((file["file_id"], record_no))
            for position, (name, text) in enumerate(zip(header, fields), 1):
                if name not in df.columns or name in header[: position - 1]:
                    continue
                is_unplaced = (position, name, text) in row.unplaced
                assert is_unplaced == (
                    row[name] is None and text.strip(" ") not in NULL_MARKERS
                )
                assert row[name] is None or row[name] == type(row[name])(text)
    assert not rows_by_key
    assert wine_csv_read_inferred(spark, empty_dir).count() == 0
