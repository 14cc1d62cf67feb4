from __future__ import annotations

import math
import random
import re
import struct
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_words
from trainframe.llm import fingerprints
from trainframe.llm.fingerprints import fingerprint_documents, fingerprint_similarity


def reference_sample(weights: Counter, sample_index: int) -> tuple[str, int]:
    """Return the (term, level) that standard consistent weighted sampling selects for the same random draws."""

    def generate_uniforms(term: str):
        term_hash = struct.pack("<Q", xxh64_intdigest(term.encode(), 42))
        for draw_index in (2 * sample_index, 2 * sample_index + 1):
            bits = xxh64_intdigest(
                term_hash, xxh64_intdigest(struct.pack("<i", draw_index), 42)
            )
            yield from ((half + 0.5) / 2**32 for half in divmod(bits, 2**32)[::-1])

    def score_term(term: str) -> tuple[float, str, int]:
        u, v, x, y = generate_uniforms(term)
        r, c = -math.log(u * v), -math.log(x * y)
        beta = -math.log(v) / r
        level = math.floor(math.log(weights[term]) / r + beta)
        return c / (math.exp(r * (level - beta)) * math.exp(r)), term, level

    return min(map(score_term, weights))[1:]


def random_term_counts(seed: int, vocabulary_seed: int) -> Counter:
    rng = random.Random(seed)
    return +Counter(
        {
            word: rng.choice([0, 1, 1, 2, 5, 40])
            for word in random_words(30, vocabulary_seed)
        }
    )


def fingerprint_term_counts(spark, term_counts: list[Counter]):
    return fingerprint_documents(
        create_corpus_df(
            spark, enumerate(" ".join(counts.elements()) for counts in term_counts)
        )
    )


@pytest.mark.parametrize("bound", [1, 4, 16])
def test_sample_collisions_match_reference_implementation(spark, monkeypatch, bound):
    monkeypatch.setattr(fingerprints, "_HOPELESS", bound)
    term_counts = [random_term_counts(seed, 0) for seed in range(12)]
    fingerprint_by_id = dict(fingerprint_term_counts(spark, term_counts).collect())
    for sample_index in range(len(fingerprint_by_id[0]) // 8):
        expected = [reference_sample(counts, sample_index) for counts in term_counts]
        actual = [
            fingerprint_by_id[n][8 * sample_index : 8 * sample_index + 8]
            for n in range(len(term_counts))
        ]
        for i, j in combinations(range(len(term_counts)), 2):
            assert (actual[i] == actual[j]) == (expected[i] == expected[j])


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    term_counts = [random_term_counts(seed, seed // 2) for seed in range(600)]
    pairs = fingerprint_term_counts(spark, term_counts).groupBy(
        F.floor(F.col("doc_id") / 2)
    )
    collision_rates = pairs.agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
    ).collect()
    expected = mean(map(plain.generalised_jaccard, term_counts[::2], term_counts[1::2]))
    assert mean(rate for _, rate in collision_rates) == pytest.approx(
        expected, abs=0.012
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "One, two TWO"),
        (2, "two\none two!"),
        (3, dict(EDGE_CASE_ROWS)[9006]),
    ]
    fingerprints_df = fingerprint_documents(create_corpus_df(spark, rows), n_samples=8)
    actual = dict(fingerprints_df.collect())
    assert actual.keys() == dict(rows).keys() and {
        len(fingerprint) for fingerprint in actual.values()
    } == {64}
    assert actual[9000] == actual[9001] == actual[9002] != actual[9003]
    assert (actual[9004], actual[1], actual[3]) == (
        actual[9005],
        actual[2],
        actual[9006],
    )
    assert fingerprint_documents(create_corpus_df(spark, []), n_samples=8).count() == 0


def test_query_plans_have_no_python_udfs(spark, plans_run, monkeypatch):
    monkeypatch.setattr(fingerprints, "_HOPELESS", 0)
    fingerprint_documents(
        create_corpus_df(spark, [(1, "a text")]), n_samples=2
    ).explain()
    plans = plans_run()
    assert plans.count("Physical Plan") == 3 and not re.search(
        "Python|Arrow|Pandas", plans
    )
