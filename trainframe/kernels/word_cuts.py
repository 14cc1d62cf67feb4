"""Vectorized maximum-likelihood word segmentation.

An Arrow batch is processed as a single character array, so no Python code runs per text. Tokens
are represented as new offsets into the byte buffer of the cleaned batch.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Segmentations whose log-probabilities differ by at most this amount are treated as tied.
TIE_TOLERANCE = 1e-9

# Cleaned text stays inside the Basic Multilingual Plane, so a code point fits in 16 bits.
_CODE_BITS = 16

# Approximate bytes segmented at a time. This bounds task memory regardless of the batch size.
_CHUNK_BYTES = 2**19

# The `text_clean` patterns, ported to Arrow's regex engine, which runs them four times as fast.
_WHITE_SPACE = r"\p{Z}\t-\r\x1C-\x1F\x85"
_STRIP_PATTERN = rf"[^\x{{4E00}}-\x{{9FA5}}a-zA-Z{_WHITE_SPACE}]+"


class WordTrie(NamedTuple):
    """A dictionary stored as a trie. A node ID is its index in `edges`; the root is -1."""

    edges: pd.Index
    log_prob: np.ndarray
    unknown_log_prob: float


class _CharBuffer(NamedTuple):
    """Concatenated texts as bytes and code points, with the offset of each character and text."""

    data: pa.Buffer
    codes: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray


def _decode_characters(texts: pa.Array) -> _CharBuffer:
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8
    )
    data = (texts.buffers()[2] or pa.py_buffer(b""))[bounds[0] : bounds[-1]]
    codes = np.frombuffer(str(data, "utf-8").encode("utf-16-le"), np.uint16).astype(
        np.int64
    )
    leading_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    byte_offsets = np.append(leading_bytes, data.size)
    return _CharBuffer(
        data, codes, byte_offsets, np.searchsorted(byte_offsets, bounds - bounds[0])
    )


def _edge_key(nodes: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
    return (nodes + 1) << _CODE_BITS | codes


def build_trie(
    words: pa.Array, log_prob: np.ndarray, unknown_log_prob: float
) -> WordTrie:
    """Build a trie from distinct, non-empty Han words, one level at a time."""
    chars = _decode_characters(words)
    starts = chars.text_offsets[:-1]
    lengths = np.diff(chars.text_offsets)
    nodes = np.full(len(words), -1)
    levels = [np.empty(0, np.int64)]
    n_nodes = 0
    active = np.arange(len(words))
    for depth in range(lengths.max(initial=0)):
        active = active[lengths[active] > depth]
        indices, level = pd.factorize(
            _edge_key(nodes[active], chars.codes[starts[active] + depth])
        )
        nodes[active] = n_nodes + indices
        levels.append(level)
        n_nodes += len(level)
    node_log_prob = np.full(n_nodes, -np.inf)
    node_log_prob[nodes] = log_prob
    return WordTrie(pd.Index(np.concatenate(levels)), node_log_prob, unknown_log_prob)


def _find_dictionary_matches(
    trie: WordTrie, codes: np.ndarray, is_text_start: np.ndarray
):
    """Return the start, length and log-probability of every dictionary word in the batch."""
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    # Zero out the first character of each text so that matches cannot cross text boundaries.
    next_codes = np.append(codes, 0) * ~is_text_start
    root_children = trie.edges.get_indexer(np.arange(2**_CODE_BITS))
    starts = np.arange(len(codes))
    nodes = root_children[codes]
    length = 1
    while len(starts):
        in_trie = np.flatnonzero(nodes >= 0)
        starts, nodes = starts[in_trie], nodes[in_trie]
        log_prob = trie.log_prob[nodes]
        terminal = np.flatnonzero(log_prob > -np.inf)
        matches.append(
            (starts[terminal], np.full(len(terminal), length), log_prob[terminal])
        )
        nodes = trie.edges.get_indexer(_edge_key(nodes, next_codes[starts + length]))
        length += 1
    return (np.concatenate(arrays) for arrays in zip(*matches))


def _find_token_starts(
    trie: WordTrie, codes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask marking the first character of each token in the most likely segmentation."""
    n = len(codes)
    starts, lengths, log_probs = _find_dictionary_matches(trie, codes, is_text_start)
    n_single = np.searchsorted(lengths, 2)
    char_log_probs = np.full(n, trie.unknown_log_prob)
    char_log_probs[starts[:n_single]] = log_probs[:n_single]
    starts = starts[n_single:]
    lengths = lengths[n_single:]
    log_probs = log_probs[n_single:]

    # A gap that no word crosses is always a boundary, splitting text into short independent spans.
    coverage_delta = np.bincount(starts + 1, minlength=n + 1)
    coverage_delta -= np.bincount(starts + lengths, minlength=n + 1)
    is_boundary = np.cumsum(coverage_delta) == 0
    span_bounds = np.flatnonzero(is_boundary)
    remaining = np.repeat(span_bounds[1:], np.diff(span_bounds)) - np.arange(n)

    # Run Viterbi backward over all spans at once. Shorter tokens go first so longer ones win ties.
    starts = np.concatenate([np.arange(n), starts])
    lengths = np.concatenate([np.ones(n, np.int64), lengths])
    log_probs = np.concatenate([char_log_probs, log_probs])
    distance = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))[starts]
    order = np.argsort(distance, kind="stable")
    starts = starts[order]
    lengths = lengths[order]
    log_probs = log_probs[order]
    distance = distance[order]
    group_starts = (
        np.flatnonzero((distance[1:] != distance[:-1]) | (lengths[1:] != lengths[:-1]))
        + 1
    )
    best_score = np.full(n, -np.inf)
    best_length = np.ones(n, np.int64)
    for lo, hi in pairwise([0, *group_starts, len(starts)] if n else []):
        positions = starts[lo:hi]
        length = lengths[lo]
        score = log_probs[lo:hi]
        if length < distance[lo]:
            score = score + best_score[positions + length]
        current_best = best_score[positions]
        best_length[positions[score >= current_best - TIE_TOLERANCE]] = length
        best_score[positions] = np.maximum(current_best, score)

    cursors = span_bounds[:-1]
    while len(cursors):
        cursors = cursors + best_length[cursors]
        cursors = cursors[~is_boundary[cursors]]
        is_boundary[cursors] = True
    return is_boundary


def segment_texts(trie: WordTrie, texts: pa.Array) -> pa.ListArray:
    """Clean texts and tokenize them into Latin words, spaces and the most likely Han words."""
    filtered = pc.replace_substring_regex(texts.fill_null(""), _STRIP_PATTERN, "")
    cleaned = pc.ascii_trim(
        pc.replace_substring_regex(filtered, f"[{_WHITE_SPACE}]+", " "), " "
    )
    chunk_ids = np.cumsum(pc.binary_length(cleaned).to_numpy()) // _CHUNK_BYTES
    bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(cleaned)]
    return pa.concat_arrays(
        [_segment_chunk(trie, cleaned[lo:hi]) for lo, hi in pairwise(bounds)]
    )


def _segment_chunk(trie: WordTrie, texts: pa.Array) -> pa.ListArray:
    chars = _decode_characters(texts)
    is_text_start = np.zeros(len(chars.codes) + 1, bool)
    is_text_start[chars.text_offsets] = True
    is_boundary = _find_token_starts(trie, chars.codes, is_text_start)
    is_latin = (chars.codes > ord(" ")) & (chars.codes <= ord("z"))
    is_boundary[1:-1] &= ~(is_latin[1:] & is_latin[:-1])
    token_starts = np.flatnonzero(is_boundary | is_text_start)
    byte_offsets = pa.py_buffer(chars.byte_offsets[token_starts].astype(np.int32))
    tokens = pa.StringArray.from_buffers(
        len(token_starts) - 1, byte_offsets, chars.data
    )
    list_offsets = np.searchsorted(token_starts, chars.text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, tokens)
