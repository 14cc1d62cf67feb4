"""Tests for deduplication of repeated word n-grams and byte substrings."""

from __future__ import annotations

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text
from trainframe.llm.suffixes import (
    AnchorSkewLimits,
    _rank_by_runs,
    remove_repeated_bytes,
    repeated_bytes_report,
    sort_suffixes,
)
from trainframe.workspace import configured


def make_repetitive_rows() -> list[tuple[int, str]]:
    rng = random.Random(4)
    fragments = ["a ", "b\n", "é", "a ", "\x00", "a a a a a a "]
    return [
        (i, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for i in range(60, 0, -1)
    ]


def reference_dedup_results(rows: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, size, removed count, removed intervals, remaining items) for each row."""
    results = []
    for (doc_id, items), removed in zip(
        rows, plain.find_repeated_positions(rows, width)
    ):
        remaining = [
            item for position, item in enumerate(items) if position not in removed
        ]
        results.append(
            (doc_id, len(items), len(removed), plain.runs(removed), remaining)
        )
    return results


def to_word_rows(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, plain.split_on_whitespace(text)) for doc_id, text in rows]


def to_byte_rows(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, (text or "").encode()) for doc_id, text in rows]


def test_multi_hop_shuffle_matches_direct_shuffle(spark, monkeypatch):
    docs_df = create_corpus_df(spark, make_repetitive_rows())
    expected = remove_repeated_bytes(docs_df, 20).collect()
    monkeypatch.setattr("trainframe.llm.packets.MAX_FAN_OUT", 3)
    with configured(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert_same_rows(remove_repeated_bytes(docs_df, 20), expected)


@pytest.mark.parametrize(
    ("rows", "min_length", "limits"),
    [
        (EDGE_CASE_ROWS, 50, AnchorSkewLimits()),
        (EDGE_CASE_ROWS, 50, AnchorSkewLimits(hot_from=2)),
        (make_repetitive_rows(), 20, AnchorSkewLimits()),
        (make_repetitive_rows(), 20, AnchorSkewLimits(hot_from=4, crowded_from=9)),
        (make_repetitive_rows(), 1, AnchorSkewLimits()),
        ([], 50, AnchorSkewLimits()),
    ],
)
def test_byte_deduplication_matches_brute_force(
    spark, tmp_path, rows, min_length, limits
):
    result_df = remove_repeated_bytes(
        create_corpus_df(spark, rows), min_length, limits, str(tmp_path)
    )
    expected = [
        (*row[:4], bytes(row[4]))
        for row in reference_dedup_results(to_byte_rows(rows), min_length)
    ]
    assert_same_rows(result_df, expected)
    assert not list(tmp_path.iterdir())


def test_removes_overlapping_repeats_and_keeps_short_duplicates(spark):
    rows = [
        (1, "abcd"),
        (2, "xbcdey"),
        (3, "-abcdey-"),
        (4, "ab"),
        (5, "ab"),
        (6, "abcd"),
    ]
    result_df = remove_repeated_bytes(create_corpus_df(spark, rows), 3).select(
        "doc_id", "kept"
    )
    assert dict(result_df.collect()) == {
        1: b"abcd",
        2: b"xey",
        3: b"--",
        4: b"ab",
        5: b"ab",
        6: b"",
    }


def make_duplicate_rows() -> list[tuple[int, str]]:
    """Return rows with duplicate texts and non-unique IDs.

    ID 5 is mapped to a representative duplicate for one text, and also holds the first
    occurrence of that representative's other text.
    """
    text_a = random_text(40, 1)
    text_b = random_text(40, 2)
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (300, text_a),
        (300, text_b),
    ]
    return rows + [
        (doc_id, text_a if doc_id % 2 else "too short") for doc_id in range(10, 200)
    ]


def test_duplicates_reuse_representative_result_only_for_same_text(spark):
    expected = [
        (*row[:4], bytes(row[4]))
        for row in reference_dedup_results(to_byte_rows(make_duplicate_rows()), 50)
    ]
    assert_same_rows(
        remove_repeated_bytes(create_corpus_df(spark, make_duplicate_rows())), expected
    )


def test_duplicates_are_unchanged_without_suffix_array_matches(spark, monkeypatch):
    def sort_suffixes_without_matches(strings, folder):
        return np.zeros(1, np.int32), np.zeros(1, np.uint8), np.zeros(1, np.uint8)

    monkeypatch.setattr(
        "trainframe.llm.suffixes.sort_suffixes", sort_suffixes_without_matches
    )
    actual = remove_repeated_bytes(
        create_corpus_df(spark, make_duplicate_rows())
    ).collect()
    assert {row.n_removed for row in actual} == {0}


def test_repeated_bytes_report_matches_reference(spark, medium_dir, documents):
    expected = [
        (doc_id, size, n_removed, len(spans), sha256(bytes(remaining)).hexdigest())
        for doc_id, size, n_removed, spans, remaining in reference_dedup_results(
            to_byte_rows(documents), 50
        )
    ]
    assert_same_rows(repeated_bytes_report(spark, medium_dir), expected)


@settings(max_examples=150, deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from([1, 2, 255]), max_size=12), min_size=1, max_size=9
    ),
    block_size=st.sampled_from([1, 3, 16, 1000]),
)
def test_sort_suffixes_matches_naive_sort(tmp_path_factory, strings, block_size):
    rows = np.array([(string[::-1] + [0] * 12)[:12] for string in strings], np.uint8)
    suffixes = sorted(
        (string[offset:], -len(string), string_index, offset)
        for string_index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    expected = [
        (string_index, offset, len(commonprefix([prev_suffix, suffix])))
        for (prev_suffix, *_), (suffix, _, string_index, offset) in zip(
            [([],), *suffixes], suffixes
        )
    ]
    actual = sort_suffixes(rows, str(tmp_path_factory.getbasetemp()), block_size)
    assert list(zip(*actual)) == expected


def test_rank_by_runs_avoids_per_entry_binary_search(monkeypatch):
    rng = np.random.default_rng(0)
    searched_values = []
    original_searchsorted = np.searchsorted
    symbols = np.uint8([0, 7, 255])[rng.integers(3, size=500)].repeat(
        rng.integers(1, 6, size=500)
    )
    positions = np.flatnonzero(rng.random(len(symbols)) < 0.5)
    alphabet = np.arange(256, dtype=np.uint8)

    def searchsorted_spy(sorted_array, values, *args, **kwargs):
        searched_values.extend(values)
        return original_searchsorted(sorted_array, values, *args, **kwargs)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    ranks, prev_positions, next_positions, counts, last_positions = _rank_by_runs(
        symbols, positions, alphabet
    )
    assert len(searched_values) <= len(alphabet)
    positions_by_symbol = [
        np.flatnonzero(symbols == symbol).tolist() for symbol in alphabet
    ]
    for position, *actual in zip(positions, ranks, prev_positions, next_positions):
        occurrences = positions_by_symbol[symbols[position]]
        rank = occurrences.index(position)
        assert actual == [
            rank,
            occurrences[max(rank - 1, 0)],
            occurrences[min(rank + 1, len(occurrences) - 1)],
        ]
    assert counts.tolist() == [len(occurrences) for occurrences in positions_by_symbol]
    assert last_positions.tolist() == sorted(
        occurrences[-1] for occurrences in positions_by_symbol if occurrences
    )
