"""Build copies of the standard tables with additional schema-valid edge-case rows.

All added rows, including the corrupted texts and files, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trainframe.sources.tables import SCHEMAS, WINE_COLUMNS

FILES_PER_TABLE = 3
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def _utc_timestamp(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=timezone.utc)


def _make_csv_file_rows() -> list[tuple]:
    header = ";".join(reversed(WINE_COLUMNS))
    contents_by_dataset = {
        "flowers": [
            None,
            b"",
            b"\xef\xbb\xbf",
            b"1,2,3,4,caf\xe9\n",
            b'\n\r\n""\n \n,,,,\n,,,,,\n1,2\n"1","2","3","4","a ""b"",\r\nc"',
            b"1e39,-1e-50,+.5,5.,x\n NaN,inf,0x10,1_0, x \n\t1,1 1,1e,.,NA\n",
            '５,"5,1",5.1f," 5.1 ",\\\n'.encode(),
            '1.00000005960464477539062500001,"1\n",-0,1E+2,\ufeff\n'.encode(),
            b'"5.1";"3,5";"1.4";"0.2";"olumira"\n5,1;3.5;1.4;0.2;olumira\n',
        ],
        "wines": [
            header.encode(),
            f"{header};extra\n{'1;' * 12}1\n".encode(),
            f"{header.replace(';ph', ';pH')}\n{'1;' * 11}1\n".encode(),
            f"{header.replace(';', ',')}\n{'1,' * 11}1\n".encode(),
            f"\ufeff\n{header}\r\n5;9,5\r\n{'1;' * 12}\r\n{'2;' * 11}3".encode(),
        ],
        "raw_reviews": [
            b"only\n1\n",
            b",\n1,a\n",
            b'a,b,c\n1," x\r\n\r\ny\r",z\n"",""\n1\n0,NA,,\n0,null\n'
            b'1,\\\n1,"\\"""\n#,\x00\n#,""""\n',
        ],
        "labelled_reviews": [
            None,
            b"\n\n",
            b"label,text\n1,\x81\n",
            b"label,text\n1,\xed\xa0\x80\n",
            b"Label,text\n1,a\n",
            b"label, text\n1,a\n",
            b"x,y\n",
            b",label,text\n9,1,unnamed first column\n",
            b"label,text\n1,a,b\n",
            "label,text\n1,plain\n0,房间\\很差".encode("gbk"),
            'review,情感,内容,sentiment\na,正面,"很好,\n""好""",0\nb\n'.encode("gbk"),
        ],
    }
    rows = [
        (dataset, f"{dataset}/odd_{file_index}.csv", _utc_timestamp(3, 1), content)
        for dataset, files in contents_by_dataset.items()
        for file_index, content in enumerate(files)
    ]
    file_versions = [
        ("shrinks", _utc_timestamp(1, 1), b"label,text\n1,a\n0,b\n1,c\n"),
        ("shrinks", _utc_timestamp(1, 3), b"label,text\n0,d\n"),
        ("shrinks", _utc_timestamp(1, 2), b"label,text\n1,older\n1,but later\n"),
        ("emptied", _utc_timestamp(1, 1), b"label,text\n1,a\n"),
        ("emptied", _utc_timestamp(1, 1), b"label,text\n"),
        ("all rejected", _utc_timestamp(1, 1), b"label,text\n1,a\n"),
        ("all rejected", _utc_timestamp(1, 2), b"label,text\n1,a,b\n"),
        ("broken later", _utc_timestamp(1, 1), b"label,text\n1,a\n1,a\n"),
        ("broken later", _utc_timestamp(1, 2), b"stars,text\n1,b\n"),
    ]
    rows += [("labelled_reviews", *version) for version in file_versions]
    return [(-500 + n if n % 2 else 2**40 + n, *row) for n, row in enumerate(rows)]


def _make_edge_case_rows(words: list[str]) -> dict[str, list[tuple]]:
    texts = [
        None,
        "",
        "123!!!",
        " \u3000\x1c\x85 ",
        'a "quoted", back\\slash\r\nand\rlines\n',
        "<pad><unk> NA null",
        "café 𠀀龦䷿ ｗｉｆｉ z\u200bw 😀",
        "a " * 30,
        "a " * 29 + "a" + words[0],
        "a " * 31,
        "".join(words),
        "哈" * 301,
        "甲乙丙 丁戊己",
    ]
    labels = ["1", "负面", None, "", " 1", "1.0", "positive"]
    wine_values = [7.0, 0.5, 0.3, 2.0, 0.05, 20.0, 60.0, 0.99, 3.3, 0.6, 10.0, 6.0]
    losses_by_run = {
        901: [1.0, 0.99994, 0.99988],
        902: [0.5] * 40,
        903: [nan] * 17 + [0.1],
        904: [inf, -inf, 0.0, None],
    }
    logits = [[1, 3, 3], [-0.0, 0.0], [0.0, -0.0], [1000, 0]]
    logits += [[], None, [1, None], [nan, 1], [-inf, 1]]
    return {
        "reviews": [
            (LOWEST, "0", "first of all first", None, None),
            (HIGHEST, "1", "last of all last", 7, _utc_timestamp(12, 31, 23)),
            *[
                (n - 5, labels[n % 7], text, 7, _utc_timestamp(1, 1))
                for n, text in enumerate(texts)
            ],
        ],
        "lexicon": [
            *[
                ("哈哈", 50),
                ("哈哈哈", 50),
                ("", 3),
                ("甲乙丙", 0),
                ("丁戊己", None),
                ("丁戊", -4),
            ],
            *[
                ("甲乙", 6),
                ("丙", 4),
                ("甲", 3),
                ("乙丙", 2),
                ("乙丙", 8),
                ("a哈", 10**6),
            ],
        ],
        "flowers": [
            (LOWEST, 5.0, 3.0, 1.0, 0.5, "😀"),
            (HIGHEST, 5.0, 3.0, 1.0, 0.5, "\uffee"),
            (1, None, 3.0, 1.0, 0.5, "😀"),
            (2, nan, inf, -inf, 0.5, "olumira"),
            (3, 5.0, 3.0, 1.0, 0.5, None),
            (4, 5.0, 3.0, 1.0, 0.5, ""),
            (5, 5.0, 3.0, 1.0, 0.5, ""),
        ],
        "wines": [
            (LOWEST, *wine_values, None, None),
            (HIGHEST, *wine_values, 1, _utc_timestamp(10, 1)),
            (1, *wine_values, 1, _utc_timestamp(9, 30, 23)),
            (2, *[None] * 12, 2, _utc_timestamp(1, 1)),
            (3, nan, inf, -inf, *wine_values[3:], 3, _utc_timestamp(1, 1)),
            (4, *wine_values[:-1], nan, 3, _utc_timestamp(1, 1)),
        ],
        "embeddings": [
            (-1, None, 1),
            (-2, [], None),
            (-3, [nan, None, inf], 1),
            (-4, [0.5] * 66 + [nan], 1),
            (-5, [0.5] * 65, 1),
        ],
        "documents": [(-1, None, "en", "web", 0), (-2, "?!", "en", "web", 2)],
        "labels": [(-1, 1, 0), (-2, 7, 0), (-3, 1, 0), (-4, None, 0)],
        "csv_files": _make_csv_file_rows(),
        "training_runs": [
            (901, "wine", _utc_timestamp(1, 1), nan, 2.0),
            (902, "wine", _utc_timestamp(1, 1), 5.0, inf),
            (903, "review", _utc_timestamp(1, 1), None, None),
        ],
        "epoch_logs": [
            *[
                (
                    -run_id * 100 - epoch,
                    run_id,
                    epoch,
                    loss,
                    loss,
                    loss,
                    _utc_timestamp(1, 1),
                )
                for run_id, losses in losses_by_run.items()
                for epoch, loss in enumerate(losses, 1)
            ],
            (-2, 905, 20, 1.0, 1.0, 50.0, _utc_timestamp(1, 1)),
            (-1, 905, 20, None, None, 0.0, _utc_timestamp(1, 1)),
            (-1, 905, 20, None, None, 0.0, _utc_timestamp(1, 1)),
            *[
                (-n, 906, n * 40_000, 1.0, 1 / min(n, 8), n % 7, _utc_timestamp(1, 1))
                for n in range(3, 12)
            ],
        ],
        "batch_logs": [
            (-9, 903, 1, "eval", 0, 16, 1.0, 8, _utc_timestamp(1, 1)),
            (-8, 903, 1, "eval", 0, 0, None, None, _utc_timestamp(1, 1)),
            (-7, 901, 1, "eval", 2**40, 8, inf, 0, _utc_timestamp(1, 1)),
            (-6, 901, 1, "eval", 0, 2**31 - 1, -inf, 2**31 - 1, _utc_timestamp(1, 1)),
            (-5, 904, 3, "train", 0, None, 1.0, None, _utc_timestamp(1, 1)),
            (-4, 904, 4, "other", 0, -3, 1.0, 1, _utc_timestamp(1, 1)),
        ],
        "class_outputs": [
            *[(901, 1, n, "val", 1, scores) for n, scores in enumerate(logits)] * 2,
            *[
                (902, 1, n, "test", label, [3e38, -3e38])
                for n, label in enumerate([-1, 1, 2, None])
            ],
        ],
        "value_outputs": [
            (run_id, 1, n, split, target, 0.5)
            for run_id in (901, 902, 902, 999)
            for n, (split, target) in enumerate(
                [("val", 1.0), ("val", nan), ("test", 3e38)]
            )
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    edge_case_rows = _make_edge_case_rows(tables["lexicon"]["word"][:200].to_pylist())
    for name, table in tables.items():
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in edge_case_rows.get(name, [])
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        path = Path(f"{output_dir}/{name}.parquet")
        path.mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                table.take(shuffled_indices[part::FILES_PER_TABLE]),
                path / f"part-{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        output_table = (
            table if name in ("lexicon", "saved_vocab", "saved_tensors") else table[:0]
        )
        pq.write_table(output_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)
