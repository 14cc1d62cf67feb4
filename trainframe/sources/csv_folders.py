"""Read and write train, test and val split folders with Spark's built-in CSV source.

Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.operators.splits import SPLITS
from trainframe.workspace import claim_output_path

# `charToEscapeQuoteEscaping` defaults to NUL, which the reader would then drop from quoted text.
# Without an explicit `lineSep`, the reader would normalize CRLF inside quoted fields to LF.
LOSSLESS_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def split_csv_sink(df: DataFrame, columns: Sequence[str], output: str) -> None:
    """Write each split's `columns` to splits/train, splits/test and splits/val under `output`.

    Each split is written directly to its folder, overwriting any complete or partial export.
    `df` is scanned once per split, so it should be cheap to compute.
    """
    root = f"{output}/splits"
    claim_output_path(df.sparkSession, root)
    for split in SPLITS:
        split_df = df.filter(F.col("split") == split).select(*columns)
        split_df.write.csv(
            f"{root}/{split}",
            mode="overwrite",
            header=True,
            emptyValue="",
            **LOSSLESS_CSV_OPTIONS,
        )


def read_split_folders(
    spark: SparkSession, columns: Sequence[str], output: str
) -> DataFrame:
    """Read `split_csv_sink` output as strings, deriving `split` from each record's folder name."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    paths = [f"{output}/splits/{split}" for split in SPLITS]
    df = spark.read.csv(
        paths, schema, header=True, multiLine=True, **LOSSLESS_CSV_OPTIONS
    )
    split = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return df.select(split.alias("split"), *columns)
