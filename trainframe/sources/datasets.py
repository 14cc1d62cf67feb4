"""Parsers for each dataset's raw file format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trainframe.sources import deliveries
from trainframe.sources.tables import FLOWER_FEATURES, WINE_COLUMNS, WINE_FEATURES

# Accepted header names for the two columns of a labelled review file, in priority order.
REVIEW_ALIASES = {
    "text": ("review_text", "text", "评论", "内容", "review"),
    "label": ("label", "sentiment", "情感"),
}


def parse_flowers(files: deliveries.InputFiles) -> DataFrame:
    """Parse headerless CSV with four feature columns followed by the species."""
    return deliveries.parse_headerless(
        files, (*FLOWER_FEATURES, "species"), numbers=FLOWER_FEATURES
    )


def parse_wines(files: deliveries.InputFiles) -> DataFrame:
    """Parse semicolon-delimited CSV whose header has the 11 features and quality in any order."""
    return deliveries.parse_by_header(
        files, WINE_COLUMNS, numbers=WINE_COLUMNS, separator=";"
    )


def parse_wine_features(files: deliveries.InputFiles) -> DataFrame:
    """Parse semicolon-delimited CSV whose header has the 11 features, allowing extra columns."""
    aliases = {name: [name] for name in WINE_FEATURES}
    return deliveries.parse_by_alias(
        files, aliases, separator=";", numbers=WINE_FEATURES
    )


def parse_raw_reviews(files: deliveries.InputFiles) -> DataFrame:
    """Parse CSV by column position (label, then text), ignoring the header names."""
    return deliveries.parse_by_position(files, ("label", "review"))


def parse_labelled_reviews(files: deliveries.InputFiles) -> DataFrame:
    """Parse UTF-8 or GBK CSV, resolving the label and text columns by alias."""
    parsed = deliveries.parse_by_alias(files, REVIEW_ALIASES)
    return parsed.withColumn("review", parsed["text"]).drop("text")


def parse_review_texts(files: deliveries.InputFiles) -> DataFrame:
    """Parse UTF-8 or GBK CSV, resolving the `text` column by alias. No label is required."""
    return deliveries.parse_by_alias(files, {"text": REVIEW_ALIASES["text"]})
