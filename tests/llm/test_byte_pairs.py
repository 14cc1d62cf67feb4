"""Test byte-pair encoding against tiktoken. All texts and vocabularies here are synthetic."""

from __future__ import annotations

import hashlib
import pickle
import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df
from trainframe.llm import byte_pairs
from trainframe.llm.byte_pairs import (
    SPLIT_PATTERN,
    BpeVocabulary,
    byte_pair_report,
    decode_documents,
    encode_documents,
    newer_characters,
)
from trainframe.operators.distribution import create_small_table

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks() -> BpeVocabulary:
    return BpeVocabulary.read()


@pytest.fixture(scope="module")
def library(ranks):
    return build_tiktoken_encoder(ranks)


def build_tiktoken_encoder(ranks: BpeVocabulary):
    token_ranks = {token: rank for rank, token in enumerate(ranks.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_to_lists(texts, ranks) -> list[list[int]]:
    pieces = byte_pairs._split(
        pa.array(texts), regex.compile(SPLIT_PATTERN), newer_characters()
    )
    ids, offsets = byte_pairs._encode_texts(pieces, ranks)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_report_matches_tiktoken_for_every_document(
    spark, medium_dir, documents, library
):
    expected = []
    for doc_id, text in documents:
        ids = np.array(library(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(byte_pair_report(spark, medium_dir), expected)


def test_edge_case_rows_round_trip(spark, ranks, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|> it's  2  \n\n tabs\t\tend "),
        (2, "é \U000323b0's"),
    ]
    decoded_df = decode_documents(
        encode_documents(create_corpus_df(spark, rows), ranks), ranks
    )
    expected = [
        (doc_id, len(ids := library(text or "")), ids, (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(decoded_df, expected)
    assert (
        decode_documents(
            encode_documents(create_corpus_df(spark, []), ranks), ranks
        ).count()
        == 0
    )


def test_executors_do_not_need_package_installed(spark, ranks, monkeypatch):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda v: payloads.append(v) or original_broadcast(v),
    )
    decode_documents(encode_documents(create_corpus_df(spark, []), ranks), ranks)
    assert payloads and b"trainframe" not in pickle.dumps(payloads)


def test_invalid_token_ids_decode_to_null(spark):
    ranks = BpeVocabulary.of(SINGLE_BYTES | {b"ab": 300})
    id_lists = [[300, 255], [], None, [97, None], [299], [301], [-1]]
    decoded_df = decode_documents(
        create_small_table(spark, zip(id_lists), "ids array<int>"), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"ab\xff",
        b"",
        *[None] * 5,
    ]
    packed_ids = [b"a\0\0", b"\x2c\x01\0\0", None, b"", b"\xff" * 4]
    decoded_df = decode_documents(
        create_small_table(spark, zip(packed_ids), "ids binary"), ranks
    )
    assert collect_rows(decoded_df.select("decoded")) == [
        (None,),
        (b"ab",),
        (None,),
        (b"",),
        (None,),
    ]


def test_ties_merge_leftmost_pair_and_whole_tokens_skip_merging():
    ranks = BpeVocabulary.of(SINGLE_BYTES | {b"aa": 256, b"xyz": 257})
    assert encode_to_lists(["aaa", "xyz", "xyzx"], ranks) == [
        [256, 97],
        [257],
        [*b"xyzx"],
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text(" \n\t's7aelnrt.é好😀\x1c\x85\xa0", max_size=40),
        min_size=1,
        max_size=20,
    )
)
def test_arbitrary_texts_match_tiktoken(ranks, library, texts):
    assert encode_to_lists(texts, ranks) == [library(text) for text in texts]


def test_splitting_matches_tiktoken_for_all_assigned_code_points(ranks, library):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    texts = [
        f"{character}'s  {character}"
        for character in [*assigned_chars, "\uffff", "\ue000"]
    ]
    assert encode_to_lists(texts, ranks) == [library(text) for text in texts]


def test_long_pieces_merge_across_row_boundaries(ranks, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=9000))
        for alphabet in (string.ascii_lowercase, "ab", "好很店")
    ]
    texts += [
        prefix + pattern * 3001
        for prefix in ("", " ")
        for pattern in ("a", "-", " ", "ha", "0")
    ]
    assert encode_to_lists(texts, ranks) == [library(text) for text in texts]


@pytest.mark.parametrize("seed", range(6))
def test_row_boundary_merges_match_tiktoken_for_any_rank_order(seed, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_ROW_BYTES", 7)
    monkeypatch.setattr(byte_pairs, "_PIECES_AT_ONCE", 5)
    monkeypatch.setattr(byte_pairs, "_CELLS_AT_ONCE", 16)
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in range(2, 7) for token in product(b"ab", repeat=size)
    ]
    ranks = BpeVocabulary.of(
        SINGLE_BYTES | dict(zip(rng.sample(tokens, 90), range(256, 999)))
    )
    texts = ["".join(rng.choices("aab", k=rng.randrange(90))) for _ in range(25)]
    assert encode_to_lists(texts, ranks) == list(
        map(build_tiktoken_encoder(ranks), texts)
    )


@pytest.mark.parametrize(
    "ids", [{b"a": 0}, *[SINGLE_BYTES | {b"ab": n} for n in (3, 2**20)]]
)
def test_rejects_invalid_vocabulary(ids):
    with pytest.raises(ValueError):
        BpeVocabulary.of(ids)
