"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the input data directory.
All stages except the last preserve their input columns, regardless of column names. Null texts are
treated as empty strings, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.llm.decontamination import drop_contaminated
from trainframe.llm.near_duplicates import drop_near_duplicates
from trainframe.llm.packing import SEQUENCE_LENGTH, build_document_pieces, pack_pieces
from trainframe.llm.personal_data import sanitise
from trainframe.llm.toxicity import drop_toxic, is_held_out, learn_lexicon
from trainframe.workspace import stage_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labelled documents in `sf_dir`.

    Each row is classified independently on its full text, so duplicate rows get the same result.
    """
    corpus_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, learn_lexicon(corpus_df, labels_df.filter(~is_held_out())))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, 80% similarity).

    Rows with the same id and text are deduplicated. Otherwise, rows with a null id never match.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir` anywhere in their text.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that disclose them, keeping every row.

    Rows with the same id count as one document. In rows with a null id, only identifiers are redacted.
    """
    sanitised_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids`, `sequence_id` and `offset`.

    Texts longer than the sequence length are split into chunks. Duplicate rows are each packed.
    """
    return pack_pieces(build_document_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", sanitise_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_parquet(stage(spark, docs, sf_dir), name)
    return docs
