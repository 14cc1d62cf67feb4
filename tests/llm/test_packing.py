from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df
from trainframe.llm.packing import (
    WordCachingEncoder,
    assemble_sequences,
    best_fit_decreasing,
    build_document_pieces,
    pack_pieces,
    packing_report,
)
from trainframe.operators.distribution import create_small_table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0 \u3000\x85\x1c.,$|'aZé×÷酒1😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def load(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Tokenizer, WordCachingEncoder]:
    tokenizer = load(request.param)
    return tokenizer, WordCachingEncoder(tokenizer.to_str())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_word_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            token_ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 40))
def test_best_fit_decreasing_matches_reference(lengths, capacity):
    fill_levels = Counter()
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for rank in range(step.end_rank - step.first_rank):
            window, slot = divmod(rank, step.per_window)
            assert (
                fill_levels[step.first_window + window]
                == step.first_offset + slot * step.length
            )
            fill_levels[step.first_window + window] += step.length
    assert sorted(fill_levels.values()) == plain.best_fit_fills(lengths, capacity)
    assert sorted(fill_levels) == list(range(len(fill_levels)))


def assert_packed(packed_df, rows):
    tokenizer, expected = load(), []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    pieces = packed_df.orderBy("offset").collect()
    fill_levels = Counter()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    for piece in pieces:
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert sorted(fill_levels.values()) == plain.best_fit_fills(
        [row[2] for row in expected], 2048
    )


def test_packing_report_matches_reference(spark, medium_dir, documents):
    assert_packed(packing_report(spark, medium_dir), documents)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_packs_edge_case_rows_and_empty_input(spark, rows):
    assert_packed(
        pack_pieces(build_document_pieces(create_corpus_df(spark, rows)), 2048), rows
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, np.full(n, n, "<u4").tobytes()) for n in (7, 5, 4, 3)]
    pieces_df = create_small_table(
        spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    sequences = (
        assemble_sequences(pack_pieces(pieces_df, 8), 8, 9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [7, 7, 7, 7, 7, 7, 7, 9],
        [5, 5, 5, 5, 5, 3, 3, 3],
        [4, 4, 4, 4],
    ]
    with pytest.raises(ValueError, match="from 1 to 6"):
        pack_pieces(pieces_df, 6)
