from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import read_table_rows


@pytest.fixture(scope="session")
def documents(medium_dir) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]


@pytest.fixture
def plans_run(monkeypatch, capsys) -> Callable[[], str]:
    """Return a callable that gets the query plans of all Parquet writes and `explain()` calls so far."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out
