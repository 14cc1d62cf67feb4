from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df
from trainframe.llm.licenses import LicenseNotice, license_report, scan_licenses


def test_span_offsets_refer_to_original_text(spark):
    # The misspellings are intentional.
    text = "é😀 MIT\n  License; the Apache-Licence. Permit licenses. GNU Genera1 Pub lic License"
    matches = scan_licenses(create_corpus_df(spark, [(1, text)])).first().matches
    assert [(m.label, m.word, text[m.start : m.end], m.edits) for m in matches] == [
        ("mit", 1, "MIT\n  License", 0),
        ("apache", 4, "Apache-Licence", 1),
        ("gpl", 9, "Genera1 Pub lic License", 2),
    ]
    assert matches[1].score == pytest.approx(13 / 14)


def test_seed_filter_finds_all_matches_within_max_edit_distance(spark):
    notice = LicenseNotice("x", "general public license", 3)
    rng = random.Random(1)

    def mutate_phrase() -> str:
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", " ", "e", "l", "q"])
        return "".join(chars)

    rows = [
        (i, f"{mutate_phrase()} {rng.choice(['', 'a ', 'of it '])}{mutate_phrase()}")
        for i in range(300)
    ]
    expected = []
    for doc_id, text in rows:
        words, covered = text.split(), set()
        spans = [(i, j) for j in range(len(words) + 1) for i in range(j)]
        candidates = [
            (plain.edit_distance(" ".join(words[i:j]), notice.phrase), i, j)
            for i, j in spans
        ]
        for edits, i, j in sorted(candidates):
            if edits <= notice.max_edits and covered.isdisjoint(range(i, j)):
                covered.update(range(i, j))
                expected.append((doc_id, i, edits))
    matches_df = scan_licenses(create_corpus_df(spark, rows), [notice]).select(
        "doc_id", F.inline("matches")
    )
    assert_same_rows(matches_df.select("doc_id", "word", "edits"), expected)


def test_fuzzy_match_of_short_name_requires_longer_phrase(spark):
    # The misspellings are intentional.
    expected_labels = {
        "a bad license plate": [],
        "Does it license the songs?": [],
        "BSD licence": ["bsd"],
        "under the M1T license": ["mit"],
    }
    labels_df = scan_licenses(
        create_corpus_df(spark, enumerate(expected_labels))
    ).select("doc_id", "matches.label")
    assert_same_rows(labels_df, enumerate(expected_labels.values()))


def test_reports_all_overlapping_exact_matches(spark):
    row = scan_licenses(
        create_corpus_df(spark, [(1, "no no no")]), [LicenseNotice("x", "No no", 1)]
    ).first()
    assert [match.word for match in row.matches] == [0, 1]


def test_handles_edge_case_rows_and_empty_input(spark):
    expected = [
        (doc_id, len(plain.alphanumeric_words(text)), [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan_licenses(create_corpus_df(spark, EDGE_CASE_ROWS)), expected)
    assert scan_licenses(create_corpus_df(spark, [])).count() == 0


def test_report_counts_exact_name_matches(spark, medium_dir, documents):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    report = {row.doc_id: row for row in license_report(spark, medium_dir).collect()}
    for doc_id, text in documents:
        words, row = plain.alphanumeric_words(text), report[doc_id]
        phrases = [
            (pos, " ".join(words[pos : pos + n]))
            for n in (2, 3)
            for pos in range(len(words))
        ]
        label_by_pos = {
            pos: label_by_name[phrase]
            for pos, phrase in phrases
            if phrase in label_by_name
        }
        pos_bounds = min(label_by_pos, default=None), max(label_by_pos, default=None)
        assert row[1:6] == (
            len(words),
            len(label_by_pos),
            *pos_bounds,
            ",".join(sorted({*label_by_pos.values()})),
        )
        assert {*label_by_pos.values()} <= {
            *row.labels.split(",")
        } and 0 <= row.score <= 1
    assert any(row.labels and not row.base_labels for row in report.values())
