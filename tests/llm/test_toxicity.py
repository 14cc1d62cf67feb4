"""Tests for toxicity scoring. All insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product, repeat

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_table_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_text
from trainframe.llm import toxicity
from trainframe.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    drop_toxic,
    fold,
    learn_lexicon,
    score_toxicity,
    toxicity_report,
)
from trainframe.operators.distribution import create_small_table


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT, loser!",
        "1d10t l053r",
        "іdіоt lоsеr",
        "ｉｄｉｏｔ 1oser",
        "id!ot “lo$er”",
        "id\u200biot loser$$$",
    ],
)
def test_fold_normalises_obfuscated_text(disguised):
    assert fold(disguised) == fold("idiot loser")


def test_fold_preserves_numbers_and_accents():
    assert fold("455 é @x") == ["455", "é", "x"]


def test_score_accounts_for_weights_length_and_exceptions(spark):
    weights = {"trash": 0.5, "dolt*": 0.25, "dolts": 1.0, "go away": 1.0}
    lexicon = Lexicon(weights, ("trash can",), 0.01)
    density_by_text = {
        "tra5h, trash": 1 / 52,
        "the Trash can is trash": 0.5 / 55,
        "trashy doltish": 0.25 / 52,
        "dolts go\naway": 2 / 53,
        "trash" + " fine" * 949: 0.5 / 1000,
    }
    scores_df = score_toxicity(
        create_corpus_df(spark, enumerate(density_by_text)), lexicon
    )
    expected = [
        (n, density, density / (density + 0.01))
        for n, density in enumerate(density_by_text.values())
    ]
    assert_same_rows(scores_df.select("doc_id", "density", "score"), expected)


def test_learn_lexicon_finds_stems_and_ignores_benign_cooccurring_words(spark):
    rows = [(n, f"{random_text(30, n)} grawlix{'abcdefg'[n % 7]}") for n in range(40)]
    rows += [(n, f"bystander grawlixa {n}") for n in range(40, 48)]
    rows += [(n, f"{random_text(30, n)} gravel") for n in range(48, 300)]
    label_rows = [(n, int(n < 48)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (9008, None),
        (9000, 0),
    ]
    labels_df = create_small_table(spark, label_rows, "doc_id bigint, toxic int")
    lexicon = learn_lexicon(
        create_corpus_df(spark, rows + EDGE_CASE_ROWS), labels_df, Lexicon({})
    )
    unseen_df = create_corpus_df(
        spark, [(1, "a gr4wlixz"), (2, "a bystander"), (3, "gravel")]
    )
    assert sorted(row.doc_id for row in drop_toxic(unseen_df, lexicon).collect()) == [
        2,
        3,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_corpus_df(spark, EDGE_CASE_ROWS)
    empty_labels_df = create_small_table(spark, [], "doc_id bigint, toxic int")
    assert learn_lexicon(docs_df, empty_labels_df) == STARTER_LEXICON
    for lexicon in (STARTER_LEXICON, Lexicon({})):
        scores_df = score_toxicity(docs_df, lexicon).select(
            "doc_id", F.col("score") < 0.1
        )
        assert_same_rows(scores_df, [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS])
    assert score_toxicity(create_corpus_df(spark, [])).count() == 0


def test_large_lexicon_keeps_all_terms_and_enforces_size_limit(spark, monkeypatch):
    terms = ["".join(letters) for letters in product("abcdefghjkmnq", repeat=4)][
        :21_000
    ]
    rows = [(n, " ".join([*terms, "z" * 60, str(n)])) for n in range(4)]
    rows += [(n, f"clean {n}") for n in range(4, 60)]
    labels_df = create_small_table(
        spark, [(n, int(n < 4)) for n in range(60)], "doc_id bigint, toxic int"
    )
    lexicon = learn_lexicon(create_corpus_df(spark, rows), labels_df, Lexicon({}))
    assert lexicon.weights.keys() == {*terms, "z" * 60}
    monkeypatch.setattr(toxicity, "MAX_LEXICON_BYTES", 1000)
    with pytest.raises(ValueError, match="21001 terms"):
        learn_lexicon(create_corpus_df(spark, rows), labels_df, Lexicon({}))


def reference_scores(rows, lexicon: Lexicon) -> list[tuple]:
    """Score rows by brute force, trying at each word every phrase with the same first letter."""
    phrases_by_initial = defaultdict(list)
    for phrase, weight in [
        *lexicon.weights.items(),
        *zip(lexicon.exceptions, repeat(None)),
    ]:
        phrases_by_initial[fold(phrase)[0][0]].append(
            (" ".join(fold(phrase)), phrase.endswith("*"), weight)
        )
    scores = []
    for doc_id, text in rows:
        words = fold(text or "")
        matches = []
        exempt_offsets = set()
        offset = 0
        for i, word in enumerate(words):
            for phrase, is_stem, weight in phrases_by_initial[word[0]]:
                ngram = " ".join(words[i : i + phrase.count(" ") + 1])
                if ngram == phrase or is_stem and ngram.startswith(phrase):
                    span = range(offset, offset + len(phrase))
                    if weight is None:
                        exempt_offsets.update(span)
                    else:
                        matches.append((weight, span))
            offset += len(word) + 1
        max_weights = defaultdict(float)
        for weight, span in matches:
            max_weights[span[0]] = max(
                max_weights[span[0]], 0 if exempt_offsets.issuperset(span) else weight
            )
        density = sum(max_weights.values()) / (len(words) + 50)
        scores.append((doc_id, density / (density + lexicon.toxic_density)))
    return scores


def test_scores_match_reference_for_tied_weights_and_long_texts(spark):
    lexicon = Lexicon(
        {"dolt*": 0.5, "dolts": 0.5, "go away": 1.0, "trash": 0.3}, ("trash can*",)
    )
    rng = random.Random(0)
    words = "d0lts doltish go away trash cans can fine".split()
    rows = [
        (n, " ".join(rng.choices(words, k=n))) for n in (*range(40), 200_000)
    ] + EDGE_CASE_ROWS
    scores_df = score_toxicity(create_corpus_df(spark, rows), lexicon).select(
        "doc_id", "score"
    )
    assert_same_rows(scores_df, reference_scores(rows, lexicon))


def test_toxicity_report_matches_reference(spark, medium_dir, documents):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    lexicon = learn_lexicon(docs_df, labels_df.filter(~toxicity.is_held_out()))
    report_df = toxicity_report(spark, medium_dir).select("doc_id", "score")
    assert_same_rows(report_df, reference_scores(documents, lexicon))


@pytest.mark.parametrize(
    "tables, found_per_miss", [("medium_dir", 2), ("large_dir", 9)]
)
def test_held_out_accuracy(spark, request, tables, found_per_miss):
    data_dir = request.getfixturevalue(tables)
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    held_out = toxicity_report(spark, data_dir).filter(F.col("held_out")).collect()
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    ]
    assert pairs.count((1, 1)) >= found_per_miss * pairs.count((1, 0))
    assert pairs.count((0, 0)) >= 30 * pairs.count((0, 1))
