"""Vectorised tokenization and 64-bit hashing over the raw bytes of a batch of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers: the increment and the two finalizer constants of SplitMix64.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * MULTIPLIERS[2]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span of bytes, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    span_indices, block_indices = expand_runs(n_blocks)
    block_starts = starts[span_indices] + (block_indices << 3)
    remaining_bytes = ends[span_indices] - block_starts
    blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    block_hashes = mix64(blocks + remaining_bytes.astype(np.uint64) * MULTIPLIERS[0])
    return np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1])


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


class PowerTable:
    """Cached powers of an odd base and of its inverse modulo 2**64, reusable across hashes."""

    def __init__(self, base: int = MULTIPLIERS[0]):
        self._bases = np.array([[base], [pow(base, -1, 2**64)]], np.uint64)
        self._table = self._bases

    def first(self, count: int) -> np.ndarray:
        if self._table.shape[1] < count:
            self._table = np.cumprod(
                np.broadcast_to(self._bases, (2, count + 2**14)), axis=1
            )
        return self._table[:, :count]


class RabinKarp:
    """Polynomial hashes modulo 2**64 of any slice of `values`, computed from two prefix sums."""

    def __init__(self, values: np.ndarray, powers: PowerTable | None = None):
        self._powers, inverses = (powers or PowerTable()).first(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(inverses[:-1] * values, out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._powers[ends]

    def windows(self, width: int) -> np.ndarray:
        return (self._sums[width:] - self._sums[:-width]) * self._powers[width:]


def make_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte table that maps ASCII `separators` to spaces and, if `lower`, A-Z to a-z."""
    table = bytes.maketrans(separators.encode("ascii"), b" " * len(separators))
    return table.lower() if lower else table


WHITESPACE_TABLE = make_translation_table(string.whitespace, lower=False)
LOWER_WHITESPACE_TABLE = make_translation_table(string.whitespace, lower=True)
LOWER_ALPHANUMERIC_TABLE = make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened words of a batch of texts. Text i spans words `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    byte_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        delimited, text_starts = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = np.frombuffer(delimited.tobytes().translate(translation_table), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(starts, text_starts)
        byte_starts = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(hash_spans(data, starts, ends), byte_starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `width`-word window within a text."""
        text_indices, positions = expand_runs(np.maximum(self.counts - width + 1, 0))
        return text_indices, self.bounds[text_indices] + positions
