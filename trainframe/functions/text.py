"""Text cleaning, dictionary-free tokenization, sentiment label parsing and sequence padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters retained by cleaning: Han, ASCII letters, and Unicode whitespace plus the four ASCII
# separators. Java matches these named classes ten times faster than the equivalent explicit ranges.
HAN = r"\x{4E00}-\x{9FA5}"
LETTER = r"\p{Alpha}"
WHITE_SPACE = r"[\p{IsWhite_Space}\x1C-\x1F]"

# Accepted label values for the two sentiment classes.
NEGATIVE_LABELS = ("negative", "负面", "0")
POSITIVE_LABELS = ("positive", "正面", "1")

# Special tokens at the start of every vocabulary, and the sentiment network's input length.
PAD_TOKEN, PAD_INDEX = "<pad>", 0
UNKNOWN_TOKEN, UNKNOWN_INDEX = "<unk>", 1
SEQUENCE_LENGTH = 60


def text_clean(text: Column | str) -> Column:
    """Keep only Han characters, ASCII letters and whitespace, then collapse and trim whitespace.

    Null becomes an empty string. Removed characters are not replaced with a space, so 'good,bad'
    becomes 'goodbad'.
    """
    filtered = F.regexp_replace(
        F.coalesce(text, F.lit("")), f"[^{HAN}[{LETTER}{WHITE_SPACE}]]+", ""
    )
    return F.trim(F.regexp_replace(filtered, f"{WHITE_SPACE}+", " "))


def tokenize_chars(cleaned_text: Column) -> Column:
    """Tokenize cleaned text into Latin words, single Han characters and spaces."""
    return F.regexp_extract_all(cleaned_text, F.lit(f"{LETTER}+|."), 0)


def parse_sentiment_label(label: Column) -> Column:
    """Map a label to 0 (negative) or 1 (positive) by exact match, or null if unrecognized."""
    text = label.cast("string")
    return (
        F.when(text.isin(*NEGATIVE_LABELS), 0)
        .when(text.isin(*POSITIVE_LABELS), 1)
        .cast("long")
    )


def pad_truncate(token_ids: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Truncate or right-pad token IDs to `length` and cast them to 32-bit floats."""
    head = F.slice(token_ids, 1, length).cast("array<float>")
    return F.concat(
        head, F.array_repeat(F.lit(PAD_INDEX).cast("float"), length - F.size(token_ids))
    )


def count_occurrences(items: Column | str, item: int | str) -> Column:
    """Count the occurrences of `item` in an array column."""
    return F.size(items) - F.size(F.array_remove(items, item))
