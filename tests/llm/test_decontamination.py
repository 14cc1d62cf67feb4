from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    random_words,
    random_text,
)
from trainframe.llm import decontamination
from trainframe.llm.decontamination import (
    SeedFamily,
    benchmark_overlaps,
    benchmark_report,
    contamination_report,
    drop_contaminated,
)
from trainframe.operators.distribution import create_small_table


def find_overlaps(spark, rows, items, **options):
    benchmark_df = create_small_table(spark, items, "item_id bigint, text string")
    return benchmark_overlaps(create_corpus_df(spark, rows), benchmark_df, **options)


def test_tolerates_three_substitutions_but_not_four(spark):
    item = random_words(13, 1)
    substitutions = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join("x" if p in positions else w for p, w in enumerate(item))
        for positions in substitutions
    ]
    overlaps = find_overlaps(spark, enumerate(texts), [(1, " ".join(item))]).collect()
    expected_ids = [
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 3
    ]
    assert sorted(row.doc_id for row in overlaps) == expected_ids


def test_spans_match_brute_force_alignment(spark):
    rng = random.Random(5)
    word_lists = [rng.choices("abc", k=rng.randint(13, 50)) for _ in range(64)]
    items, texts = word_lists[:4], word_lists[4:]
    expected = []
    for doc_id, words in enumerate(texts):
        covered = set()
        for window in (
            item[start : start + 13]
            for item in items
            for start in range(len(item) - 12)
        ):
            for start in range(len(words) - 12):
                matched = [
                    start + p for p in range(13) if words[start + p] == window[p]
                ]
                covered.update(
                    range(matched[0], matched[-1] + 1) if len(matched) >= 10 else ()
                )
        expected += [(doc_id, *span) for span in plain.runs(covered)]
    overlaps_df = find_overlaps(
        spark, enumerate(map(" ".join, texts)), enumerate(map(" ".join, items))
    )
    assert_same_rows(overlaps_df.select("doc_id", "start", "end"), expected)


def test_short_items_must_occur_at_full_length(spark):
    items = [(1, "Which river runs through the old town?"), (2, "yes or no"), (3, None)]
    rows = [
        (1, "Quiz: WHICH river runs, through the old town - yes or no"),
        (
            2,
            "Which river runs through the old forest of the north and then on to the sea",
        ),
        (3, "which river runs through the old town"),
        (4, "which river runs through the old"),
        (5, "yes and no"),
    ]
    expected = [(1, 1, 11, [1, 2]), (2, 0, 6, [1]), (3, 0, 7, [1])]
    assert_same_rows(find_overlaps(spark, rows, items).drop("is_leak"), expected)


def test_substitution_tolerance_scales_with_item_length(spark):
    tolerances = dict(enumerate([0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2, 2], 1))
    rows, expected = [], set()
    for width, max_substitutions in tolerances.items():
        for n_substitutions in range(max_substitutions + 2):
            for positions in combinations(range(width), n_substitutions):
                words = [
                    "x" if p in positions else w
                    for p, w in enumerate(random_words(width, width))
                ]
                if n_substitutions <= max_substitutions:
                    expected.add((len(rows), width))
                rows.append((len(rows), " ".join(["y", *words, "y"])))
    overlaps_df = find_overlaps(
        spark, rows, [(width, random_text(width, width)) for width in tolerances]
    )
    assert_same_rows(overlaps_df.select("doc_id", F.explode("item_ids")), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    items = [
        (5, random_text(20, 902)),
        (4, random_text(20, 902)),
        (None, random_text(15, 903)),
        (6, ""),
    ]
    report_df = contamination_report(
        create_corpus_df(spark, EDGE_CASE_ROWS),
        find_overlaps(spark, EDGE_CASE_ROWS, items),
    )
    expected_by_id = {9006: (True, 20, [4, 5]), 9007: (True, 20, [4, 5])}
    assert_same_rows(
        report_df,
        [(i, *expected_by_id.get(i, (False, 0, []))) for i, _ in EDGE_CASE_ROWS],
    )
    assert (
        find_overlaps(spark, [], items).count()
        == find_overlaps(spark, EDGE_CASE_ROWS, []).count()
        == 0
    )


def test_hot_seed_path_matches_pairwise_verification(spark):
    rng = random.Random(7)
    items = [(width, random_text(width, width)) for width in range(1, 20)]
    items += [
        (None, random_text(15, 903)),
        (30, random_text(20, 902)),
        (31, random_text(20, 902)),
    ]
    items += [(40 + n, " ".join(rng.choices("abc", k=30))) for n in range(3)]
    rows = [
        *EDGE_CASE_ROWS,
        *[(-n, " ".join(rng.choices("abc", k=40))) for n in range(1, 30)],
    ]
    for doc_id in range(400):
        words = [
            word if rng.random() > 0.2 else "x" for word in rng.choice(items)[1].split()
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *random_words(doc_id % 3, 50),
                        *words,
                        *random_words(doc_id % 2, 51),
                    ]
                ),
            )
        )
    verified_overlaps = find_overlaps(spark, rows, items).collect()
    assert {row.is_leak for row in verified_overlaps} == {False, True}
    assert_same_rows(
        find_overlaps(spark, rows, items, crowded_from=1), verified_overlaps
    )


def test_template_shared_by_many_items_avoids_pairwise_verification(spark, monkeypatch):
    original_verify = decontamination._verify
    n_pairs = spark.sparkContext.accumulator(0)

    def count_and_verify(batches, family):
        return original_verify(
            (n_pairs.add(len(batch)) or batch for batch in batches), family
        )

    monkeypatch.setattr(decontamination, "_verify", count_and_verify)
    template = random_text(8, 0)
    items = [
        (n, " ".join([template, *[f"q{n}w{pos}" for pos in range(6)]]))
        for n in range(5000)
    ]
    rows = [(n, f"{template} {random_text(9, n)}") for n in range(1, 600)]
    rows += [(-1, f"see {items[77][1]}"), (-2, f"{template} x q8w1 x q8w3 x x")]
    expected = [(-1, 1, 15, [77], True), (-2, 0, 12, [8], True)]
    assert_same_rows(find_overlaps(spark, rows, items), expected)
    assert 0 < n_pairs.value < len(rows)


def test_rejects_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SeedFamily(masks=("111111",))


def test_report_flags_documents_that_quote_benchmark(spark, medium_dir, documents):
    def get_ngrams(text, n):
        return plain.shingles(" ".join(plain.alphanumeric_words(text)), n)

    def find_overlapping_ids(n):
        benchmark_ngrams = {
            g
            for row in read_table_rows(medium_dir, "benchmark")
            for g in get_ngrams(row["text"], n)
        }
        return {
            doc_id
            for doc_id, text in documents
            if benchmark_ngrams & get_ngrams(text, n)
        }

    flagged = (
        benchmark_report(spark, medium_dir).filter(F.col("contaminated")).collect()
    )
    assert (
        set()
        < find_overlapping_ids(13)
        <= {row.doc_id for row in flagged}
        <= find_overlapping_ids(5)
    )


def reference_report(documents, items) -> list[tuple]:
    """Build the expected report from all alignments with 6+ matching bigrams, which any 10-of-13 word match has."""
    items, bigram_index = {
        i: plain.alphanumeric_words(text) for i, text in items
    }, defaultdict(list)
    for item_id, item in items.items():
        for pos, bigram in enumerate(pairwise(item)):
            bigram_index[bigram].append((item_id, pos))
    report = []
    for doc_id, text in documents:
        words, covered, matched_item_ids = plain.alphanumeric_words(text), set(), set()
        bigrams = enumerate(pairwise(words))
        alignment_counts = Counter(
            (i, pos - item_pos)
            for pos, bigram in bigrams
            for i, item_pos in bigram_index.get(bigram, ())
        )
        for item_id, offset in (
            alignment for alignment, n in alignment_counts.items() if n >= 6
        ):
            item = items[item_id]
            for pos in range(max(0, offset), min(len(words), len(item) + offset) - 12):
                matched = [
                    p for p in range(pos, pos + 13) if words[p] == item[p - offset]
                ]
                if len(matched) >= 10:
                    covered.update(range(matched[0], matched[-1] + 1))
                    matched_item_ids.add(item_id)
        report.append(
            (
                doc_id,
                bool(matched_item_ids),
                len(covered),
                ",".join(map(str, sorted(matched_item_ids))),
            )
        )
    return report


def test_short_answers_are_reported_without_dropping_clean_documents(
    spark, medium_dir, documents
):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(medium_dir, "benchmark")
    ]
    expected = reference_report(documents, items)
    assert_same_rows(benchmark_report(spark, medium_dir), expected)

    bigram_counts = Counter(
        p for _, text in documents for p in pairwise(plain.alphanumeric_words(text))
    )
    common_phrase = " ".join(bigram_counts.most_common(1)[0][0])
    rare_phrase = random_text(4, 1)
    items += [(-1, "A"), (-2, "yes"), (-3, common_phrase), (-4, rare_phrase)]
    benchmark_df = create_small_table(spark, items, "item_id bigint, text string")
    docs = create_corpus_df(
        spark, [*documents, (-1, "Yes."), (-2, f"he said {rare_phrase}")]
    )
    clean_ids = [(doc_id,) for doc_id, contaminated, *_ in expected if not contaminated]
    assert_same_rows(
        drop_contaminated(docs, benchmark_df).select("doc_id"), [*clean_ids, (-1,)]
    )
    added_overlaps_df = benchmark_overlaps(docs, benchmark_df).filter(
        F.col("doc_id") < 0
    )
    assert_same_rows(
        added_overlaps_df, [(-1, 0, 1, [-2], False), (-2, 2, 6, [-4], True)]
    )
