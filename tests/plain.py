"""Slow, pure-Python reference implementations of the library's logic, independent of Spark."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import cache

import numpy as np

from tests.helpers import read_table_rows
from trainframe.sources.datasets import REVIEW_ALIASES
from trainframe.sources.tables import WINE_COLUMNS

SENTIMENT_LABELS = {"0": 0, "negative": 0, "负面": 0, "1": 1, "positive": 1, "正面": 1}


def is_han(char: str) -> bool:
    return "\u4e00" <= char <= "\u9fa5"


def clean_text(text: str | None) -> str:
    valid_chars = (
        c for c in text or "" if is_han(c) or c.isspace() or c.isascii() and c.isalpha()
    )
    return " ".join("".join(valid_chars).split())


def tokenize_chars(text: str | None) -> list[str]:
    return re.findall("[a-zA-Z]+|.", clean_text(text))


class Segmenter:
    def __init__(self, entries: Iterable[tuple[str, int | None]]):
        self.freq = dict(
            sorted((word, freq) for word, freq in entries if freq and freq > 0)
        )
        self.total = sum(self.freq.values()) or 1
        self.longest = max(map(len, self.freq), default=1) or 1

    def score(self, tokens: Iterable[str]) -> float:
        return math.fsum(
            math.log(self.freq.get(token, 1) / self.total) for token in tokens
        )

    def first_pieces(self, span: str) -> list[str]:
        prefixes = (span[:size] for size in range(min(len(span), self.longest), 0, -1))
        return [
            prefix for prefix in prefixes if len(prefix) == 1 or prefix in self.freq
        ]

    def all_readings(self, span: str) -> Iterator[list[str]]:
        """Yield every segmentation of a span, those with longer leading tokens first."""
        if not span:
            yield []
        for prefix in self.first_pieces(span):
            yield from (
                [prefix, *rest] for rest in self.all_readings(span[len(prefix) :])
            )

    def likeliest(self, segmentations: Iterable[list[str]]) -> list[str]:
        scored = [(self.score(tokens), tokens) for tokens in segmentations]
        max_score = max(score for score, _ in scored)
        return next(tokens for score, tokens in scored if score >= max_score - 1e-9)

    def cut(self, span: str) -> list[str]:
        best = {len(span): []}
        for start in reversed(range(len(span))):
            prefixes = self.first_pieces(span[start:])
            best[start] = self.likeliest([p, *best[start + len(p)]] for p in prefixes)
        return best[0]

    def __call__(self, text: str | None) -> list[str]:
        spans = re.findall("[a-zA-Z]+| |[^a-zA-Z ]+", clean_text(text))
        return [
            token
            for span in spans
            for token in (self.cut(span) if is_han(span[0]) else [span])
        ]


@cache
def segmenter(folder: str) -> Segmenter:
    return Segmenter(
        (row["word"], row["freq"]) for row in read_table_rows(folder, "lexicon")
    )


@cache
def reviews(folder: str) -> list[dict]:
    """Return the reviews sorted by ID, each with its `tokens` and mapped `sentiment`."""
    rows = sorted(read_table_rows(folder, "reviews"), key=lambda row: row["review_id"])
    segment = segmenter(folder)
    return [
        r
        | {
            "tokens": segment(r["review"]),
            "sentiment": SENTIMENT_LABELS.get(r["label"]),
        }
        for r in rows
    ]


def vocabulary(texts: Iterable[list[str]]) -> dict[str, int]:
    counts = Counter(token for tokens in texts for token in tokens)
    vocab = {"<pad>": 0, "<unk>": 1}
    for token in counts:
        if counts[token] > 1:
            vocab[token] = len(vocab)
    return vocab


def encode_sequence(tokens: list[str], vocab: dict[str, int]) -> list[float]:
    return [
        float(vocab.get(tokens[i], 1)) if i < len(tokens) else 0.0 for i in range(60)
    ]


def load_sequences(folder: str) -> np.ndarray:
    vocab = {
        row["token"]: row["token_index"]
        for row in read_table_rows(folder, "saved_vocab")
    }
    return np.array(
        [encode_sequence(review["tokens"], vocab) for review in reviews(folder)]
    )


def load_checkpoints(folder: str, network: str) -> dict[int, dict[str, np.ndarray]]:
    checkpoints = {}
    for row in read_table_rows(folder, "saved_tensors"):
        if row["network"] == network:
            tensor = np.reshape(row["numbers"], row["shape"])
            checkpoints.setdefault(row["epoch"], {})[row["tensor"]] = tensor
    return dict(sorted(checkpoints.items()))


def dense_outputs(tensors: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    x = (np.asarray(x, float) - tensors.get("input_mean", 0)) / tensors.get(
        "input_scale", 1
    )
    for layer in range(1, sum(name.startswith("dense") for name in tensors) // 2 + 1):
        x = x if layer == 1 else np.maximum(x, 0)
        x = x @ tensors[f"dense{layer}_weight"].T + tensors[f"dense{layer}_bias"]
    return x * tensors.get("target_scale", 1) + tensors.get("target_mean", 0)


def conv_logits(tensors: dict[str, np.ndarray], sequences: np.ndarray) -> np.ndarray:
    x = np.asarray(sequences, float)[:, None, :]
    for layer in ("conv1", "conv2"):
        weight, length = tensors[f"{layer}_weight"], x.shape[2]
        padded = np.pad(x, ((0, 0), (0, 0), (1, 1)))
        x = sum(weight[:, :, k] @ padded[:, :, k : k + length] for k in range(3))
        x = np.maximum(x + tensors[f"{layer}_bias"][:, None], 0)
        x = x[:, :, : length // 2 * 2].reshape(*x.shape[:2], -1, 2).max(axis=3)
    return dense_outputs(tensors, x.reshape(len(x), -1))


def cross_entropy_losses(logits: np.ndarray, labels) -> np.ndarray:
    return np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(logits)), labels]


def apportion(sizes: dict, total: int) -> dict:
    shares = {
        label: Fraction(total * n, sum(sizes.values()) or 1)
        for label, n in sizes.items()
    }
    quotas = {label: math.floor(share) for label, share in shares.items()}
    by_remainder = sorted(
        shares, key=lambda label: (quotas[label] - shares[label], label)
    )
    rounded_up = by_remainder[: total - sum(quotas.values())]
    return {label: quota + (label in rounded_up) for label, quota in quotas.items()}


def stratified_sizes(labels: Iterable, three_way: bool) -> Counter:
    """Return the expected row count for each (split, label) pair."""
    sizes = {
        label: n for label, n in Counter(labels).items() if label is not None and n > 1
    }
    train = apportion(sizes, 4 * sum(sizes.values()) // 5)
    holdout = {label: sizes[label] - train[label] for label in sizes}
    test = apportion(holdout, sum(holdout.values()) // 2) if three_way else holdout
    splits = {
        "train": train,
        "test": test,
        "val": {c: holdout[c] - test[c] for c in sizes},
    }
    return +Counter(
        {(s, label): n for s, quotas in splits.items() for label, n in quotas.items()}
    )


def early_stop(val_losses: list[float]) -> tuple[int, int | None]:
    """Return the best epoch and the stopping epoch (None if early stopping never triggers)."""
    best_loss, best_epoch = math.inf, 1
    for epoch, loss in enumerate(val_losses, 1):
        if best_loss - loss > 1e-4:
            best_loss, best_epoch = loss, epoch
        if epoch == best_epoch + 16:
            return best_epoch, epoch
    return best_epoch, None


def number(field: str | None) -> float | None:
    """Parse a decimal string to the nearest 32-bit float, comparing with exact fractions."""
    if not field or set(field) - set("0123456789+-.eE "):
        return None
    try:
        with np.errstate(over="ignore"):
            approx = np.float32(float(field))
    except ValueError:
        return None
    if np.isinf(approx):
        return None
    candidates = [
        float(approx),
        *(float(np.nextafter(approx, np.float32(bound))) for bound in (-3e38, 3e38)),
    ]
    return min(candidates, key=lambda value: abs(Fraction(value) - Fraction(field)))


def decode_and_parse_csv(
    content: bytes | None, separator: str = ",", encodings=("UTF-8",)
):
    """Return a file's detected encoding and its non-empty records."""
    for encoding in encodings:
        try:
            text = (content or b"").decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
        records = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        return encoding, [fields for fields in records if fields]
    return None, []


def resolve_column_aliases(header: list[str]) -> list[str | None]:
    """Return the header's names for the text and label columns."""
    return [
        next((n for n in aliases if n in header), None)
        for aliases in REVIEW_ALIASES.values()
    ]


def parse_file_records(file: dict) -> list[tuple] | None:
    """Return a file's accepted records, or None if the whole file is rejected."""
    dataset = file["dataset"]
    encodings = ("UTF-8", "GBK") if dataset == "labelled_reviews" else ("UTF-8",)
    _, records = decode_and_parse_csv(
        file["content"], ";" if dataset == "wines" else ",", encodings
    )
    if not records:
        return None
    header = list("abcde") if dataset == "flowers" else records.pop(0)
    if dataset == "raw_reviews":
        header = list(range(len(header)))
    required_columns, n_numeric = {
        "flowers": (header, 4),
        "wines": (WINE_COLUMNS if len(header) == 12 else [None], 12),
        "raw_reviews": ((header + [None])[:2], 0),
        "labelled_reviews": (resolve_column_aliases(header)[::-1], 0),
    }[dataset]
    if any(name not in header for name in required_columns):
        return None
    rows = []
    for record_no, fields in enumerate(records, 1):
        if len(fields) <= len(header):
            values = [
                dict(zip(header, fields)).get(name) or None for name in required_columns
            ]
            typed_values = [*map(number, values[:n_numeric]), *values[n_numeric:]]
            rows.append((file["file_id"], record_no, *typed_values))
    return rows


def column_profile(content: bytes | None, separator: str) -> list[tuple]:
    """Profile each column as (position, status, name, missing, numbers, texts, mean, type)."""
    encoding, records = decode_and_parse_csv(content, separator)
    if not records or len(records[0]) == 1:
        status = "one_column" if records else "empty" if encoding else "undecodable"
        return [(0, status, *[None] * 6)]
    header, rows = records[0], []
    body = [
        fields + [""] * len(header)
        for fields in records[1:]
        if len(fields) <= len(header)
    ]
    for index, name in enumerate(header):
        non_empty = [fields[index] for fields in body if fields[index]]
        numeric = [field for field in non_empty if number(field) is not None]
        numeric_type = (
            "decimal"
            if set(".eE") & set("".join(numeric))
            else "integer" if numeric else None
        )
        mean = math.fsum(map(number, numeric)) / len(numeric) if numeric else None
        counts = len(body) - len(non_empty), len(numeric), len(non_empty) - len(numeric)
        rows.append(
            (
                index + 1,
                "ok",
                name or None,
                *counts,
                mean,
                "text" if counts[2] else numeric_type,
            )
        )
    return rows


def load_csv_files(folder: str, dataset: str) -> list[dict]:
    return [
        file
        for file in read_table_rows(folder, "csv_files")
        if file["dataset"] == dataset
    ]


def load_csv_records(folder: str, dataset: str) -> list[tuple]:
    """Return a dataset's accepted records, sorted by file ID and record number."""
    rows = (
        row
        for file in load_csv_files(folder, dataset)
        for row in parse_file_records(file) or []
    )
    return sorted(rows, key=lambda row: row[:2])


def all_finite(row: dict, columns: Iterable[str]) -> bool:
    return all(row[name] is not None and math.isfinite(row[name]) for name in columns)
