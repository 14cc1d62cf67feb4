"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.operators.distribution import create_small_table

CLASHING_COLUMNS = (
    *"notes bucket node class key root spans risky others score terms matches length".split(),
    *"kept fingerprint weight start _salt".split(),
)


def random_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(random_words(n_words, seed))


_LONG_TEXT = random_text(40_000, 901)
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c"),
    (9003, "?! 12 ..."),
    (9004, "Ünï\x00code 酒店 很好 😀 İ ẞ " * 15),
    (9005, "Ünï\x00code 酒店 很好 😀 İ ẞ " * 15),
    (9006, random_text(70, 902)),
    (9006, random_text(70, 902)),
    (9007, random_text(70, 903)),
    (9007, random_text(70, 902)),
    (9008, _LONG_TEXT),
    (9009, "x" * 100_000),
    (9010, "7" * 100_000),
    (2**62, _LONG_TEXT[5000:] + " and an end"),
    (-(2**62), "x" * 60),
    (None, random_text(70, 902)),
    (None, None),
]


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame in three partitions, plus columns that clash with operator columns."""
    docs = create_small_table(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("clash")))
