"""Pack tokenized documents into training windows by best-fit decreasing (Ding et al., 2024).

Only documents longer than a window are split, into full windows plus a remainder. All pieces in the
corpus are then packed together, using a single plan computed from their length histogram.
"""

from __future__ import annotations

import json
import os
import string
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from trainframe.functions.numbers import integer_divide
from trainframe.llm.corpus import chunk_batches, select_id_and_text
from trainframe.llm.hashing import (
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
    expand_runs,
)
from trainframe.operators.distribution import get_salt_bucket_count, create_small_table
from trainframe.operators.ranking import bucket_by_leading_bits, add_running_sums
from trainframe.workspace import stage_parquet

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 6 * 2**20
_WORDS_PER_CALL = 64
_LATIN_WORD_PATTERN = r"\A [A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# A byte-level vocabulary maps each byte to one character: visible Latin-1 characters map to
# themselves, and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
        for b in range(256)
    ],
    "<u2",
)

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, along with its checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_pieces(build_document_pieces(docs).drop("ids"), SEQUENCE_LENGTH)


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte-level BPE pieces with checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row's text, append `eos_id`, and split into pieces of up to `capacity` tokens.

    Returns doc_id, start (the piece's token offset in the document), length, doc_tokens and `ids`
    as little-endian uint32 values. An empty text yields one piece containing `eos_id`. Duplicate
    rows and rows with a null id are processed like any other. Only the driver reads the file.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches):
            encoder = encoder or WordCachingEncoder(tokenizer_json.value)
            ids, offsets = encoder.encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            row_idx, piece_idx = expand_runs(-(-token_counts // capacity))
            lengths = np.minimum(capacity, token_counts[row_idx] - piece_idx * capacity)
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "doc_tokens": token_counts[row_idx],
                    "ids": to_binary_array(ids_with_eos, lengths_to_offsets(lengths)),
                }
            )
        # The Python worker is reused, so release the tokenizer's memory to the OS.
        del encoder
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` (contiguous from 0) and the `offset` within it to rows with a `length`.

    Pieces of equal length are placed in order of a hash of (doc_id, start), which shuffles the
    corpus independently of its partitioning. The order of pieces tied on all three is arbitrary.
    """
    pieces = stage_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    spark = pieces.sparkSession
    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_small_table(
        spark, best_fit_decreasing(length_counts, capacity), plan_schema
    )

    hashed = pieces.select("length", F.xxhash64("doc_id", "start"), F.struct("*"))
    ranked = add_running_sums(
        hashed.toDF("length", "draw", "piece"),
        by=["length"],
        block=bucket_by_leading_bits(F.col("draw"), get_salt_bucket_count(spark)),
        order=["draw"],
        rank=F.lit(1),
    )
    position = F.col("rank") - 1 - F.col("first_rank")
    per_window = F.col("per_window")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter(
            (F.col("rank") > F.col("first_rank")) & (F.col("rank") <= F.col("end_rank"))
        )
        .select(
            "piece.*",
            (F.col("first_window") + integer_divide(position, per_window)).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + position % per_window * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate and pad the packed pieces into (sequence_id, n_tokens, piece_lengths, ids).

    A sequence whose length is a power of two can be batched as is and is not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
        F.rpad(
            concatenated_ids,
            (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
            padding,
        ).alias("ids"),
    )


class Placement(NamedTuple):
    """Assignment of the pieces of `length` ranked in [first_rank, end_rank) to consecutive windows.

    Each window from `first_window` onwards holds `per_window` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_window: int
    per_window: int
    first_offset: int


class _OpenWindows:
    """Ranges of open windows, indexed by free space using a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, deque[range]] = defaultdict(deque)

    def add(self, free_space: int, windows: range) -> None:
        if free_space and windows:
            self._runs[free_space].append(windows)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Remove and return a window range with the least free space that still fits `length`."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        windows = self._runs[free_space].popleft()
        self._update(free_space)
        return free_space, windows

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Place pieces longest first, each into the best-fitting open window or else a new one.

    Pieces of equal length are interchangeable, as are windows with equal free space, so whole
    ranges are assigned at once. The plan is identical to placing pieces one at a time, but its size
    and cost depend only on the capacity, not on the corpus size.
    """
    open_windows = _OpenWindows(capacity)
    n_windows = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, windows = open_windows.take_tightest(length) or (capacity, None)
            # Once a window receives a piece, it remains the best fit as long as another one fits.
            per_window = min(free_space // length, count - rank)
            n_needed = (count - rank) // per_window
            if windows is None:
                windows = range(n_windows, n_windows + n_needed)
                n_windows = n_windows + n_needed
            used_windows = windows[:n_needed]
            end_rank = rank + per_window * len(used_windows)
            yield Placement(
                length,
                rank,
                end_rank,
                used_windows.start,
                per_window,
                capacity - free_space,
            )
            open_windows.add(free_space, windows[n_needed:])
            open_windows.add(free_space - per_window * length, used_windows)
            rank = end_rank


class WordCachingEncoder:
    """Caching encoder that produces the same ids as tokenizing whole texts without special tokens.

    The byte-level pre-tokenizer always splits at the start of whitespace, and between a letter and
    punctuation. Texts are split at the same boundaries, and segment ids are cached until the cache
    is full. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable parallelism because a task has one core, and the model's built-in cache because
        # it would outlive the task in each thread.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        if isinstance(self._tokenizer.model, BPE):
            self._tokenizer.model._resize_cache(0)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._may_cut = _is_plain_byte_level(self._tokenizer)
        added_token_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        delimiters = set(string.punctuation) - {"'", *added_token_chars}
        self._stops = bytes(chr(byte) in delimiters for byte in range(256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known_parts = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array with per-text offsets."""
        if not self._may_cut:
            ids, offsets = flatten_to_bytes(self._encode_each(texts))
            return ids.view(np.uint32), offsets // 4
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[3:-1] = _find_word_boundaries(data, self._stops)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        ids, segment_offsets = flatten_to_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(np.uint32),
            segment_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        cache_idx = (
            pc.index_in(segments, self._known_parts).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_idx < 0)
        is_word = np.asarray(
            pc.match_substring_regex(segments.take(misses), _LATIN_WORD_PATTERN)
        )
        word_idx = misses[is_word]
        non_word_idx = misses[~is_word]
        misses = np.append(word_idx, non_word_idx)
        cache_idx[misses] = len(self._known_parts) + np.arange(len(misses))
        new_ids = self._encode_words(segments.take(word_idx)), self._encode_each(
            segments.take(non_word_idx)
        )
        all_ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known_parts.nbytes + all_ids.nbytes <= _CACHE_BYTES:
            self._known_parts = pa.concat_arrays(
                [self._known_parts, segments.take(misses)]
            )
            self._known_ids = all_ids
        return all_ids.take(cache_idx)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        return to_binary_array(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words in batches: they need no pre-tokenizer and no BPE merge spans two."""
        data, offsets = flatten_to_bytes(words)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        starts = offsets[::_WORDS_PER_CALL].tolist()
        batches = [
            byte_level_text[start:end]
            for start, end in zip(starts, [*starts[1:], len(data)])
        ]
        batch_ids = (
            self._bare_model.encode_batch_fast([batch])[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), np.uint32)
        token_offsets = lengths_to_offsets(self._token_bytes.take(ids, mode="clip"))
        first_token_idx = np.searchsorted(token_offsets, offsets)
        if not np.array_equal(
            token_offsets.take(first_token_idx, mode="clip"), offsets
        ):
            return self._encode_each(words)
        return to_binary_array(ids, first_token_idx)


def _find_word_boundaries(data: np.ndarray, delimiter_table: bytes) -> np.ndarray:
    """Return a mask over `data[3:]` of the bytes that the pre-tokenizer always splits before."""
    byte = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    # Non-ASCII whitespace only uses the UTF-8 lead bytes C2, E1, E2 and E3.
    after_visible = (
        _in_range(prev1, 0x21, 0x7E)
        | _in_range(prev2, 0xC3, 0xDF)
        | (prev3 == 0xE0)
        | _in_range(prev3, 0xE4, 0xEF)
    )
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_delimiter = np.frombuffer(byte.tobytes().translate(delimiter_table), bool)
    # C3 80 to C3 BF are all letters, except for the multiplication and division signs.
    after_accented = (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
    after_letter = _in_range(prev1 | 0x20, ord("a"), ord("z")) | after_accented
    return is_whitespace & after_visible | is_delimiter & after_letter


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    settings = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        settings["type"] == "ByteLevel"
        and settings["use_regex"]
        and not settings["add_prefix_space"]
        and not any(
            t.lstrip or t.rstrip or t.single_word or {*t.content} & {*" \n"}
            for t in added_tokens
        )
    )
