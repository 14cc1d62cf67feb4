"""Fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one seed
exactly. An Aho-Corasick automaton finds all seeds in a single pass, and the `regex` library's fuzzy
matching verifies only the words around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.llm.corpus import to_record_batch, chunk_batches, select_id_and_text
from trainframe.llm.hashing import LOWER_ALPHANUMERIC_TABLE
from trainframe.operators.distribution import arrow_schema

# Phrases that identify a licence unambiguously when matched exactly.
_LICENSE_NAMES = ("mit license", "apache license", "general public license")


class LicenseNotice(NamedTuple):
    """A licence phrase and the maximum edit distance allowed when matching it.

    The first `n_exact` characters must match exactly, since a single edit could make a short name
    match ordinary prose.
    """

    label: str
    phrase: str
    max_edits: int
    n_exact: int = 0


# Names and opening phrases of common licences, allowing about one edit per ten characters.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("apache", "apache software license", 2),
    LicenseNotice("apache", "apache license version 2 0", 3),
    LicenseNotice("bsd", "bsd license", 1, n_exact=3),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by", "cc by 4 0", 0),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1, n_exact=3),
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("proprietary", "all rights reserved", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)

_MATCH_SCHEMA = "label string, phrase string, word bigint, start int, end int, edits int, score double"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, matches array<struct<{_MATCH_SCHEMA}>>"
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's exact licence name matches and all of its matched notices.

    The `base` columns cover exact name matches only. `score` is the best match score, or 0 if none.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    exact_name_matches = F.filter(
        "matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(*_LICENSE_NAMES)
    )
    spans = F.transform(
        "matches", lambda m: F.concat_ws(":", m["label"], m["start"], m["end"])
    )
    scanned = scan_licenses(docs).withColumn("named", exact_name_matches)
    return scanned.select(
        "doc_id",
        "n_words",
        F.array_size("named").cast("bigint").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("named.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_distinct("matches.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Find whole-word spans within edit distance `max_edits` of each notice's phrase.

    Matching ignores ASCII case and treats any run of non-alphanumeric ASCII characters as one
    space. Every exact match is reported. A fuzzy match is dropped in favour of an overlapping match
    of the same notice with fewer edits; ties go to the earlier match, then the shorter one.

    Returns one row per input row, regardless of its id: doc_id, n_words and `matches` in text
    order. Each match has its label and phrase, the zero-based index of its first `word`, `start`
    and `end` in code points of the original text, its `edits`, and a `score` of
    1 - edits / len(phrase).
    """
    notices = [
        notice._replace(phrase=" ".join(_split_words(notice.phrase)))
        for notice in notices
    ]
    if not notices or any(not 0 <= n.max_edits < len(n.phrase) for n in notices):
        raise ValueError("notices are needed, each with more characters than edits")
    schema = arrow_schema(_RESULT_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _NoticeMatcher(notices)
        for chunk in chunk_batches(batches):
            results = [
                (row["doc_id"], *matcher.scan(row["text"])) for row in chunk.to_pylist()
            ]
            yield to_record_batch(results, schema)

    return select_id_and_text(docs).mapInArrow(scan_partition, _RESULT_SCHEMA)


def _split_words(text: str) -> list[str]:
    return list(
        filter(
            None, text.encode().translate(LOWER_ALPHANUMERIC_TABLE).decode().split(" ")
        )
    )


class _NoticeMatcher:
    """Match notices against normalised text, in which every word is surrounded by single spaces.

    Internal offsets refer to the normalised text.
    """

    def __init__(self, notices: Sequence[LicenseNotice]):
        notices_by_seed = defaultdict(list)
        self._patterns = {}
        for notice in notices:
            n_seeds, literal = notice.max_edits + 1, regex.escape(notice.phrase)
            seed_offsets = [
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ]
            for start, end in pairwise(seed_offsets):
                notices_by_seed[notice.phrase[start:end]].append((notice, end))
            fuzzy_patterns = [
                regex.compile(f"(?:{literal}){{e<={n}}}") for n in range(1, n_seeds)
            ]
            self._patterns[notice] = [regex.compile(literal), *fuzzy_patterns]
        self._seeds = ahocorasick.Automaton()
        for seed, entries in notices_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _split_words(text)
        normalized = f" {' '.join(words)} "
        raw_matches = sorted(
            (start, end, notice, edits)
            for notice, starts in self._candidates(normalized).items()
            for edits, start, end in _select_non_overlapping(
                self._verify(normalized, notice, starts)
            )
        )
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)]
            if raw_matches
            else []
        )
        matches, word_index, prev_start = [], 0, 1
        for start, end, (label, phrase, *_), edits in raw_matches:
            word_index = word_index + normalized.count(" ", prev_start, start)
            prev_start = start
            span = (
                word_spans[word_index][0],
                word_spans[word_index + normalized.count(" ", start, end)][1],
            )
            matches.append(
                (label, phrase, word_index, *span, edits, 1 - edits / len(phrase))
            )
        return len(words), matches

    def _candidates(self, normalized: str) -> dict[LicenseNotice, set[int]]:
        """Return, per notice, word starts within `max_edits` of the start implied by a seed hit."""
        starts = defaultdict(set)
        for hit_end, entries in self._seeds.iter(normalized):
            for notice, seed_end in entries:
                for space_pos in _find_nearby_spaces(
                    normalized, hit_end - seed_end, notice.max_edits
                ):
                    if normalized.startswith(
                        notice.phrase[: notice.n_exact], space_pos + 1
                    ):
                        starts[notice].add(space_pos + 1)
        return starts

    def _verify(
        self, normalized: str, notice: LicenseNotice, starts: set[int]
    ) -> Iterator[tuple]:
        patterns = self._patterns[notice]
        for start in starts:
            for end in _find_nearby_spaces(
                normalized, start + len(notice.phrase), notice.max_edits
            ):
                candidate = normalized[start:end]
                if patterns[-1].fullmatch(candidate):
                    yield next(
                        n for n, p in enumerate(patterns) if p.fullmatch(candidate)
                    ), start, end


def _find_nearby_spaces(text: str, position: int, max_distance: int) -> list[int]:
    window = range(
        max(0, position - max_distance), min(len(text), position + max_distance + 1)
    )
    return [i for i in window if text[i] == " "]


def _select_non_overlapping(matches: Iterator[tuple]) -> Iterator[tuple]:
    covered_positions: set[int] = set()
    for edits, start, end in sorted(matches):
        if not edits or covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            yield edits, start, end
