"""Tests for text cleaning, word segmentation, vocabularies and text datasets."""

from __future__ import annotations

import math
import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from trainframe.functions.text import text_clean
from trainframe.kernels.word_cuts import build_trie, segment_texts
from trainframe.operators import vocabulary
from trainframe.operators.new_words import segment_with_new_words
from trainframe.operators.tokenizers import build_word_segmenter
from trainframe.plans.text_data import merge_vocabulary
from trainframe.queries import files, texts

LEXICON_SCHEMA = "word string, freq bigint"


def create_tokens_df(spark, token_lists, key_type="bigint"):
    df = spark.createDataFrame(
        list(enumerate(token_lists)), "id bigint, tokens array<string>"
    )
    return df.withColumn("id", F.col("id").cast(key_type))


def test_text_clean_matches_python_for_every_code_point(spark):
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    raw_texts = [
        "x".join(map(chr, code_points[start : start + 4096]))
        for start in range(0, len(code_points), 4096)
    ]
    raw_texts += ["房间\u3000很好！ WiFi 5G", "good,bad", "café  über", " ! a ! ", None]
    df = spark.createDataFrame(list(enumerate(raw_texts)), "id int, text string")
    segmented_df = build_word_segmenter(
        spark.createDataFrame([("房间", 1)], LEXICON_SCHEMA)
    )(df, ["id"], "text")
    cleaned_cols = (
        text_clean("text"),
        text_clean(text_clean("text")),
        F.array_join("tokens", ""),
    )
    expected = [
        (n, *[plain.clean_text(text)] * len(cleaned_cols))
        for n, text in enumerate(raw_texts)
    ]
    assert_same_rows(segmented_df.select("id", *cleaned_cols), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("甲乙丙", min_size=1, max_size=4), st.sampled_from([1, 2, 3, 4, 6, 50])
    ),
    st.lists(st.text("甲乙丙丁", max_size=9), max_size=5),
)
def test_segment_texts_returns_most_likely_segmentation(lexicon, input_texts):
    reference = plain.Segmenter(lexicon.items())
    log_prob = np.log(np.array(list(lexicon.values())) / reference.total)
    trie = build_trie(
        pa.array(list(lexicon), pa.string()), log_prob, -math.log(reference.total)
    )
    # Arrow passes sliced arrays, so use a batch with a non-zero buffer offset.
    batch = pa.array(["skipped", *input_texts], pa.string())[1:]
    expected = [
        reference.likeliest(reference.all_readings(text)) for text in input_texts
    ]
    assert segment_texts(trie, batch).to_pylist() == expected


def test_segmenter_has_no_word_or_text_length_limit(spark, either_way):
    long_word = "".join(map(chr, range(0x5000, 0x5000 + 300)))
    lexicon_df = spark.createDataFrame([(long_word, 1), ("哈哈", 9)], LEXICON_SCHEMA)
    rows = [(1, "哈" * 5001), (2, f"ab{long_word}c"), (3, "d")]
    df = spark.createDataFrame(rows, ["id", "text"])
    segmented_df = build_word_segmenter(lexicon_df)(df, ["id"], "text").select(
        "id", "tokens"
    )
    assert_same_rows(
        segmented_df,
        [(1, ["哈哈"] * 2500 + ["哈"]), (2, ["ab", long_word, "c"]), (3, ["d"])],
    )


def test_empty_lexicon_falls_back_to_single_characters(spark, either_way):
    df = spark.createDataFrame([(1, "很好 ok")], ["id", "text"])
    segmented_df = build_word_segmenter(
        spark.createDataFrame([("很好", 0)], LEXICON_SCHEMA)
    )(df, ["id"], "text")
    assert segmented_df.first().tokens == ["很", "好", " ", "ok"]


def test_review_segmentation_matches_reference(spark, odd_dir):
    expected = [
        (r["review_id"], r["tokens"], len(r["tokens"])) for r in plain.reviews(odd_dir)
    ]
    assert_same_rows(texts.review_word_segment(spark, odd_dir), expected)


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_vocabulary_is_ordered_by_first_occurrence(spark, key_type):
    corpus_df = create_tokens_df(
        spark, [["b", "a", "b"], [], ["a", "a", "c"]], key_type
    )
    vocab = vocabulary.build_vocabulary(corpus_df, ["id"])
    assert vocab.n_rows == 4
    assert_same_rows(
        vocab.frame, [("<pad>", 0, 0), ("<unk>", 1, 0), ("b", 2, 2), ("a", 3, 3)]
    )


def test_sequences_are_truncated_and_padded(spark, either_way):
    vocab = vocabulary.build_vocabulary(
        create_tokens_df(spark, [["b", "a", "b", "a"]]), ["id"]
    )
    corpus_df = create_tokens_df(spark, [["a", "c"], [], list("abab"), list("ababa")])
    expected = [
        (0, 2, [3, 1, 0, 0]),
        (1, 0, [0] * 4),
        (2, 4, [3, 2, 3, 2]),
        (3, 5, [3, 2, 3, 2]),
    ]
    encoded_df = vocabulary.encode_sequences(corpus_df, ["id"], vocab, length=4)
    assert_same_rows(encoded_df.select("id", "n_tokens", "indexes"), expected)


def test_merge_vocabulary_preserves_existing_indexes(spark, output):
    saved_df = spark.createDataFrame(
        [("<pad>", 0), ("<unk>", 1), ("a", 9)], ["token", "token_index"]
    )
    special_rows = [("<pad>", 0, 0, False), ("<unk>", 1, 0, False)]
    corpus_df = create_tokens_df(spark, [list("cbxb"), list("ac")])
    expected = [
        *special_rows,
        ("a", 9, 1, False),
        ("c", 10, 2, True),
        ("b", 11, 2, True),
    ]
    for _ in range(2):
        assert_same_rows(
            merge_vocabulary(saved_df, corpus_df, ["id"], output), expected
        )
    updated_df = merge_vocabulary(
        saved_df, create_tokens_df(spark, [list("xxb")]), ["id"], output
    )
    new_rows = [("c", 10, 0, True), ("b", 11, 1, True), ("x", 12, 2, True)]
    assert_same_rows(updated_df, [*special_rows, ("a", 9, 0, False), *new_rows])


def test_review_dataset_is_encoded_with_training_vocabulary(spark, odd_dir, output):
    actual = collect_rows(texts.review_dataset_prepare(spark, odd_dir, output))
    split_by_id = {row[0]: row[1] for row in actual}
    reviews = [
        review for review in plain.reviews(odd_dir) if review["sentiment"] is not None
    ]
    vocab = plain.vocabulary(
        r["tokens"] for r in reviews if split_by_id[r["review_id"]] == "train"
    )
    expected = [
        (r["review_id"], split_by_id[r["review_id"]], r["sentiment"], len(r["tokens"]))
        + (plain.encode_sequence(r["tokens"], vocab),)
        for r in reviews
    ]
    assert_same_rows(actual, expected)
    labels = [review["sentiment"] for review in reviews]
    assert Counter(row[1:3] for row in actual) == plain.stratified_sizes(
        labels, three_way=True
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/vocabulary").drop("freq"), vocab.items()
    )
    unlabelled_ids = [
        r["review_id"] for r in plain.reviews(odd_dir) if r["sentiment"] is None
    ]
    rejected_df = spark.read.parquet(f"{output}/set_aside").select(
        "review_id", "reason"
    )
    assert_same_rows(
        rejected_df, [(review_id, "no_label") for review_id in unlabelled_ids]
    )


def test_document_dataset_and_summary_match_reference(spark, odd_dir):
    actual = collect_rows(texts.document_dataset_prepare(spark, odd_dir))
    split_by_id = {row[0]: row[1] for row in actual}
    tokens = {
        d["doc_id"]: plain.tokenize_chars(d["text"])
        for d in read_table_rows(odd_dir, "documents")
    }
    labels = {r["doc_id"]: r["quality"] for r in read_table_rows(odd_dir, "labels")}
    expected_sizes = plain.stratified_sizes(map(labels.get, tokens), three_way=True)
    assert Counter(row[1:3] for row in actual) == expected_sizes
    vocab = plain.vocabulary(
        tokens[doc_id] for doc_id in split_by_id if split_by_id[doc_id] == "train"
    )
    expected, counts_by_group = [], {}
    for doc_id in split_by_id:
        indexes = plain.encode_sequence(tokens[doc_id], vocab)
        n_tokens = len(tokens[doc_id])
        counts = (n_tokens, n_tokens > 60, indexes.count(0), indexes.count(1))
        expected.append((doc_id, split_by_id[doc_id], labels[doc_id], *counts))
        counts_by_group.setdefault((split_by_id[doc_id], labels[doc_id]), []).append(
            (1, *counts)
        )
    assert_same_rows(actual, expected)
    expected_summary = [
        (*group, *map(sum, zip(*rows))) for group, rows in counts_by_group.items()
    ]
    assert_same_rows(texts.document_encoding_summary(spark, odd_dir), expected_summary)


def test_file_examples_share_one_vocabulary(spark, odd_dir):
    records = plain.load_csv_records(odd_dir, "labelled_reviews")
    token_lists = [plain.segmenter(odd_dir)(text) for *_, text in records]
    vocab = plain.vocabulary(token_lists)
    expected = [
        (
            *key,
            plain.SENTIMENT_LABELS.get(label),
            plain.encode_sequence(tokens, vocab),
            len(vocab),
        )
        for (*key, label, _), tokens in zip(records, token_lists)
    ]
    assert_same_rows(files.review_file_examples(spark, odd_dir), expected)


def test_new_word_discovery_recovers_held_out_words(spark):
    rng = random.Random(0)
    alphabet = list(map(chr, range(0x4E00, 0x4E00 + 900)))
    words = alphabet[:30] + [
        "".join(rng.sample(alphabet, rng.randint(2, 5))) for _ in range(400)
    ]
    freqs = [20_000 // rank for rank in range(10, len(words) + 10)]
    held_out = set(words[30::8])
    ground_truth = [rng.choices(words, freqs, k=20) for _ in range(1500)]
    lexicon_df = spark.createDataFrame(
        [e for e in zip(words, freqs) if e[0] not in held_out], LEXICON_SCHEMA
    )
    df = spark.createDataFrame(
        [(n, "".join(t)) for n, t in enumerate(ground_truth)], ["id", "text"]
    )

    def compute_accuracy(segmented_df):
        return np.mean(
            [
                tokens == ground_truth[n]
                for n, tokens in segmented_df.select("id", "tokens").collect()
            ]
        )

    assert compute_accuracy(build_word_segmenter(lexicon_df)(df, ["id"], "text")) < 0.3
    assert (
        compute_accuracy(segment_with_new_words(df, ["id"], "text", lexicon_df)) > 0.9
    )


def test_new_words_are_not_in_lexicon_and_segmentation_is_lossless(spark, odd_dir):
    new_words = {row.word for row in texts.review_new_words(spark, odd_dir).collect()}
    assert new_words and not new_words & plain.segmenter(odd_dir).freq.keys()
    tokens_by_id = dict(
        collect_rows(texts.review_unknown_word_segment(spark, odd_dir).drop("n_tokens"))
    )
    cleaned_by_id = {
        r["review_id"]: plain.clean_text(r["review"]) for r in plain.reviews(odd_dir)
    }
    assert {
        review_id: "".join(tokens) for review_id, tokens in tokens_by_id.items()
    } == cleaned_by_id
    used_tokens = {token for tokens in tokens_by_id.values() for token in tokens}
    assert len(new_words & used_tokens) > 0.9 * len(new_words)


def test_small_vocabulary_size_estimate_is_exact(spark, odd_dir, empty_dir):
    corpus = [review["tokens"] for review in plain.reviews(odd_dir)]
    counts = Counter(token for tokens in corpus for token in tokens)
    expected = (len(corpus), counts.total(), len(counts), len(plain.vocabulary(corpus)))
    assert collect_rows(texts.approx_vocabulary_size(spark, odd_dir)) == [expected]
    assert collect_rows(texts.approx_vocabulary_size(spark, empty_dir)) == [
        (0, 0, 0, 2)
    ]


@pytest.mark.parametrize("repeated", [100_000, 300])
def test_large_vocabulary_size_estimate_is_within_five_percent(spark, repeated):
    # The two occurrences of each repeated token fall in different partitions.
    corpus_df = spark.range(0, 300_000 + repeated, 1, 8).select(
        F.array((F.col("id") % 300_000).cast("string"), F.lit(" ")).alias("tokens")
    )
    estimate = vocabulary.estimate_vocabulary_size(corpus_df).first()
    assert estimate.n_tokens == 2 * (300_000 + repeated)
    assert estimate.n_distinct == pytest.approx(300_001, rel=0.05)
    assert estimate.vocab_size == pytest.approx(repeated + 3, rel=0.05)
    assert (
        vocabulary.estimate_vocabulary_size(corpus_df.coalesce(3)).first() == estimate
    )


def test_length_quantiles_are_within_rank_error_bound(spark, odd_dir):
    quantiles = texts.approx_review_length_quantiles(spark, odd_dir).collect()
    assert len({(row.label, row.percent) for row in quantiles}) == len(quantiles) == 18
    for row in quantiles:
        lengths = [
            len(r["tokens"])
            for r in plain.reviews(odd_dir)
            if r["sentiment"] == row.label
        ]
        assert row.n_reviews == len(lengths) and row.n_tokens in lengths
        assert np.mean(np.array(lengths) < row.n_tokens) <= row.percent / 100 + 0.005
        assert np.mean(np.array(lengths) <= row.n_tokens) >= row.percent / 100 - 0.005
