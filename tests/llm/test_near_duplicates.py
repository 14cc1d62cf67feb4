from __future__ import annotations

import random

import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_words
from trainframe.llm.near_duplicates import (
    connected_components,
    half_key_count,
    find_links_between_classes,
    near_duplicate_groups,
    near_duplicate_report,
)
from trainframe.operators.distribution import create_small_table


def make_adversarial_corpus() -> list[tuple[int, str]]:
    """Build variants of an omitted base text, a chain of sliding windows, and texts sharing only a prefix."""
    rng, texts = random.Random(2), []
    for _ in range(150):
        words = random_words(120, 1)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(120)] = f"edit{rng.randrange(3)}"
        texts.append(words)
    texts += [random_words(400, 2)[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        random_words(100, 3) + random_words(rng.randint(5, 60), 100 + n)
        for n in range(80)
    ]
    texts += [["One"], ["one"], ["ONE", "two"], ["Ä"], ["ä"]]
    # With five-word shingles, the first pair is exactly at the threshold and the second is just below.
    texts += [
        random_words(104, 4),
        random_words(84, 4),
        random_words(104, 5),
        random_words(83, 5),
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = make_adversarial_corpus() + EDGE_CASE_ROWS
    expected = plain.near_duplicate_groups(rows, 5, 80)
    assert_same_rows(near_duplicate_groups(create_corpus_df(spark, rows)), expected)


def test_report_matches_brute_force(spark, medium_dir, documents):
    expected = plain.near_duplicate_groups(documents, 3, 85)
    assert_same_rows(near_duplicate_report(spark, medium_dir), expected)


def test_small_block_size_preserves_connected_components(spark):
    shingle_sets = [
        (i, {hash(shingle) for shingle in plain.shingles(t, 3)})
        for i, t in make_adversarial_corpus()
    ]
    edges = plain.find_similar_pairs(shingle_sets, 85)
    known_roots = plain.find_component_roots(edges[:40])
    rows = [(i, known_roots.get(i, i), sorted(hashes)) for i, hashes in shingle_sets]
    nodes_df = create_small_table(
        spark, rows, "node bigint, class bigint, shingles array<bigint>"
    )
    actual_edges = collect_rows(
        find_links_between_classes(nodes_df, 85, sets_per_block=7)
    )
    assert plain.find_component_roots(
        actual_edges + edges[:40]
    ) == plain.find_component_roots(edges)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(-50, 50), 100)
    edges = [*zip(chain, chain[1:]), *[(999, n) for n in range(100, 300)], (500, 500)]
    components_df = connected_components(
        create_small_table(spark, edges, "a bigint, b bigint")
    )
    assert dict(components_df.collect()) == {
        n: r for n, r in plain.find_component_roots(edges).items() if n != r
    }


def test_half_key_count_depends_on_threshold_and_zero_threshold_is_rejected(spark):
    assert [half_key_count(percent, 1e-6) for percent in (80, 85, 100)] == [24, 19, 2]
    with pytest.raises(ValueError):
        near_duplicate_groups(create_corpus_df(spark, []), percent=0)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).count() == 0
