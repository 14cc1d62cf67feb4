"""Byte-level BPE encoding and decoding from a rank file, vectorized over padded NumPy matrices.

A regex pre-tokenizes each text into pieces. The distinct pieces in a chunk are bucketed by length,
and each bucket becomes a matrix with one row of token ids per piece. On each iteration, every row
merges its leftmost lowest-rank pair, shifts the remaining tokens left, and looks up the two new
pairs in a hash table. Rows with no mergeable pair are removed from the matrix. Encoding and
decoding are map-only and need no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.llm.corpus import (
    chunk_batches,
    merge_windows_to_spans,
    select_id_and_text,
)
from trainframe.llm.hashing import (
    MULTIPLIERS,
    to_binary_array,
    lengths_to_offsets,
    flatten_to_bytes,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenizer for the public rank files: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast to every executor, so larger ones are rejected.
MAX_TOKENS = 2**20

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = MAX_TOKENS
_EMPTY_SLOT = -1
_NONCHARACTER = "\uffff"
_ROW_BYTES = 256
_PIECES_AT_ONCE = 2**18
_CELLS_AT_ONCE = 2**18


def byte_pair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(
        docs, BpeVocabulary.read(), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(
    docs: DataFrame,
    vocab: BpeVocabulary,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return (doc_id, n_tokens, ids) for every input row, including null and duplicate doc_ids.

    `ids` is an array or, if `packed`, a binary of little-endian 32-bit integers. Null or empty
    text produces no tokens. There are no special tokens, pieces already in the vocabulary skip
    merging, and rank ties go to the leftmost pair. Texts and pieces are never truncated: matrix
    size is bounded, and a task needs memory for a few copies of the longest text and its ids. The
    pattern treats a character as a letter or digit only if tiktoken does.

    `round_trip` adds the same `decoded` column as `decode_documents`, without starting a second
    Python worker per task.
    """
    # This package may not be installed on executors, so the broadcast must not contain its classes.
    arrays = vocab.tokens, vocab.byte_ids, vocab.pairs.keys, vocab.pairs.merged
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(arrays)
    newer_chars = newer_characters()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, byte_ids, *merge_arrays = vocab_broadcast.value
        splitter = regex.compile(pattern)
        local_vocab = BpeVocabulary(tokens, byte_ids, MergeTable(*merge_arrays))
        for chunk in chunk_batches(batches):
            ids, offsets = _encode_texts(
                _split(chunk["text"], splitter, newer_chars), local_vocab
            )
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            columns = {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets)}
            columns["ids"] = to_binary_array(ids, offsets) if packed else id_lists
            if round_trip:
                columns["decoded"] = _decode(id_lists, tokens)
            yield pa.record_batch(columns)

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return select_id_and_text(docs).mapInArrow(
        encode, schema + (", decoded binary" if round_trip else "")
    )


def decode_documents(encoded: DataFrame, vocab: BpeVocabulary) -> DataFrame:
    """Decode each row's `ids`, in array or packed form, into a binary `decoded` column.

    The bytes may not be valid UTF-8. `decoded` is null if `ids` is null or contains an invalid id.
    """
    tokens_broadcast = encoded.sparkSession.sparkContext.broadcast(vocab.tokens)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(
            ids if pa.types.is_nested(ids.type) else _unpack_ids(ids),
            tokens_broadcast.value,
        )

    return encoded.withColumn("decoded", decode("ids"))


@dataclass(frozen=True)
class MergeTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to the merged token id."""

    keys: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> MergeTable:
        size = 4 << len(merges).bit_length()
        table = cls(
            np.full(size, _EMPTY_SLOT, np.int64), np.full(size, _NO_MERGE, np.int32)
        )
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        keys, slots = table._hashed(left, right)
        while len(keys):
            is_free = table.keys[slots] == _EMPTY_SLOT
            table.keys[slots[is_free]] = keys[is_free]
            inserted = table.keys[slots] == keys
            table.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank (the id of the merged token), or `_NO_MERGE` if it has none."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots].reshape(left.shape)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        slots = (
            keys.view(np.uint64) * MULTIPLIERS[0] >> 65 - len(self.keys).bit_length()
        )
        return keys, slots.view(np.int64)


@dataclass(frozen=True)
class BpeVocabulary:
    """A BPE vocabulary: token bytes by id, the id of each single byte, and the merge table."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: MergeTable

    @classmethod
    def read(cls, path: str | None = None) -> BpeVocabulary:
        """Load a file of `<base64 token> <rank>` lines, by default `RANK_FILE` in TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
        ) as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls.of(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )

    @classmethod
    def of(cls, ids: Mapping[bytes, int]) -> BpeVocabulary:
        """Build a vocabulary from a token-to-id mapping.

        Two tokens can merge if their concatenation is a token, whose id is the rank of the merge.
        """
        single_bytes = [bytes([value]) for value in range(256)]
        tokens_by_id = {rank: token for token, rank in ids.items()}
        if not all(byte in ids for byte in single_bytes):
            raise ValueError("every single byte must be a token")
        if (
            len(tokens_by_id) < len(ids)
            or not 0 <= min(tokens_by_id) <= max(tokens_by_id) < MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must differ and lie between 0 and {MAX_TOKENS - 1}"
            )
        merges = [
            (ids[token[:split]], ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        return cls(
            tokens,
            np.int32([ids[byte] for byte in single_bytes]),
            MergeTable.of(merges),
        )


@cache
def newer_characters() -> str:
    """Return a character class of the code points assigned in `regex` but unassigned in tiktoken.

    Each library ships its own Unicode tables. A tiktoken encoder drops text that its pattern does
    not match, so an encoder that matches only unassigned characters reveals the difference.
    """
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    assigned = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    ids = {bytes([value]): value for value in range(256)}
    encoder = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ids, special_tokens={}
    )
    newer_chars = encoder.decode(encoder.encode_ordinary(assigned + _NONCHARACTER))
    spans = merge_windows_to_spans(np.sort([*map(ord, newer_chars)]), 1)
    return f"[{''.join(f'{chr(start)}-{chr(end - 1)}' for start, end in spans)}]"


def _split(
    texts: pa.Array, splitter: regex.Pattern, newer_chars: str
) -> Iterator[Iterable[str]]:
    """Split each text into pieces, treating characters in the `newer_chars` class as unassigned."""
    masked_texts = pc.replace_substring_regex(texts, newer_chars, _NONCHARACTER)
    for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
        matches = splitter.finditer(masked_text, concurrent=False)
        yield (
            map(itemgetter(0), matches)
            if masked_text == text
            else _iter_match_texts(text, matches)
        )


def _iter_match_texts(text: str, matches: Iterable[regex.Match]) -> Iterator[str]:
    return (text[match.start() : match.end()] for match in matches)


def _encode_texts(
    texts: Iterable[Iterable[str]], vocab: BpeVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets. A null sentinel ends each text."""
    pieces = chain.from_iterable(chain(text_pieces, [None]) for text_pieces in texts)
    ids, offsets, n_ids = [], [[0]], 0
    while batch := list(islice(pieces, _PIECES_AT_ONCE)):
        dict_array = pa.array(batch, pa.string()).cast(pa.binary()).dictionary_encode()
        encoded = _encode_pieces(dict_array.dictionary, vocab).take(dict_array.indices)
        ends = (
            n_ids
            + lengths_to_offsets(pc.list_value_length(encoded).fill_null(0).to_numpy())[
                1:
            ]
        )
        ids.append(encoded.flatten().to_numpy())
        offsets.append(ends[encoded.is_null().to_numpy(zero_copy_only=False)])
        n_ids = ends[-1]
    return np.concatenate(ids, dtype="<i4"), np.concatenate(offsets)


def _encode_pieces(pieces: pa.Array, vocab: BpeVocabulary) -> pa.ListArray:
    token_ids = pc.index_in(pieces, vocab.tokens).fill_null(-1).to_numpy()
    is_long = pc.binary_length(pieces).to_numpy() > _ROW_BYTES
    masks = token_ids >= 0, (token_ids < 0) & ~is_long, (token_ids < 0) & is_long
    in_vocab_idx, short_idx, long_idx = map(np.flatnonzero, masks)
    long_encoded = [
        _merge_long_piece(piece, vocab) for piece in pieces.take(long_idx).to_pylist()
    ]
    encoded = [
        _to_list_array(token_ids[in_vocab_idx, None]),
        _merge_rows(pieces.take(short_idx), vocab),
        pa.array(long_encoded, pa.list_(pa.int32())),
    ]
    return _concat_in_order([in_vocab_idx, short_idx, long_idx], encoded)


def _merge_rows(pieces: pa.Array, vocab: BpeVocabulary) -> pa.ListArray:
    """Apply BPE merges in matrices of power-of-two width, so at most half of each is padding."""
    data, offsets = flatten_to_bytes(pieces)
    ids = np.append(vocab.byte_ids[data], np.int32(_PADDING))
    widths = 2 ** np.ceil(np.log2(np.maximum(np.diff(offsets), 2))).astype(int)
    row_indices = [np.zeros(0, int)]
    encoded = [_to_list_array(np.zeros((0, 1), np.int32))]
    for width in np.unique(widths).tolist():
        bucket = np.flatnonzero(widths == width)
        max_rows = -(-_CELLS_AT_ONCE // width)
        for rows in np.split(bucket, range(max_rows, len(bucket), max_rows)):
            positions = offsets[rows, None] + np.arange(width)
            matrix = ids[np.where(positions < offsets[rows + 1, None], positions, -1)]
            for finished, tokens in _merge_matrix(matrix, vocab.pairs):
                row_indices.append(rows[finished])
                encoded.append(_to_list_array(tokens))
    return _concat_in_order(row_indices, encoded)


def _merge_matrix(
    ids: np.ndarray, merge_table: MergeTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge one pair per row per iteration, yielding the indices and padded ids of finished rows.

    `ranks[row, i]` is the rank of the pair starting at column i. A padding column on each side
    ensures that every merged token has two neighbours.
    """
    row_indices = np.arange(len(ids))
    ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_PADDING)
    ranks = merge_table.look_up(ids[:, :-1], ids[:, 1:])
    while len(row_indices):
        merge_col = ranks.argmin(axis=1)[:, None]
        merged = np.take_along_axis(ranks, merge_col, 1)
        active = merged[:, 0] != _NO_MERGE
        if not active.all():
            yield row_indices[~active], ids[~active]
            row_indices = row_indices[active]
            ids = ids[active]
            ranks = ranks[active]
            merge_col = merge_col[active]
            merged = merged[active]
        unshifted = np.arange(ranks.shape[1]) <= merge_col
        ids = np.where(unshifted, ids[:, :-1], ids[:, 1:])
        ranks = np.where(unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(ids))[:, None]
        pair_cols = merge_col + (-1, 0)
        ids[rows, merge_col] = merged
        ranks[rows, pair_cols] = merge_table.look_up(
            ids[rows, pair_cols], ids[rows, pair_cols + 1]
        )


def _merge_long_piece(piece: bytes, vocab: BpeVocabulary) -> list[int]:
    """Encode a long piece in bounded-width segments, then re-encode across each segment boundary.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
    encoding of its own bytes. A boundary is therefore resolved once re-encoding the window around
    it leaves the outermost tokens unchanged. Until then, the window doubles in size.
    """

    @lru_cache(maxsize=2**12)
    def reencode(ids: tuple[int, ...]) -> list[int]:
        window_bytes = b"".join(vocab.tokens.take(list(ids)).to_pylist())
        return _merge_rows(pa.array([window_bytes]), vocab)[0].as_py()

    offsets = np.append(np.arange(0, len(piece), _ROW_BYTES), len(piece))
    result: list[int] = []
    for encoded in _merge_rows(
        to_binary_array(np.frombuffer(piece, np.uint8), offsets), vocab
    ):
        segment, radius = encoded.as_py(), 2
        while True:
            tail, head = result[-radius:], segment[:radius]
            reencoded = reencode((*tail, *head))
            is_left_stable = radius >= len(result) or reencoded[0] == tail[0]
            if is_left_stable and (radius >= len(segment) or reencoded[-1] == head[-1]):
                break
            radius *= 2
        result[-radius:] = reencoded + segment[radius:]
    return result


def _to_list_array(ids: np.ndarray) -> pa.ListArray:
    is_token = ids != _PADDING
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_token.sum(axis=1)), ids[is_token]
    )


def _concat_in_order(
    numbers: Sequence[np.ndarray], arrays: Sequence[pa.ListArray]
) -> pa.ListArray:
    return pa.concat_arrays(arrays).take(np.argsort(np.concatenate(numbers)))


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    has_valid_length = pc.equal(
        pc.bit_wise_and(pc.binary_length(packed), 3), 0
    ).fill_null(False)
    data, offsets = flatten_to_bytes(pc.if_else(has_valid_length, packed, b""))
    return pa.ListArray.from_arrays(
        offsets // 4, data.view("<i4"), mask=pc.invert(has_valid_length)
    )
