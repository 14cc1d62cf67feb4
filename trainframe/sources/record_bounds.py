"""Find record boundaries in a segment of CSV lines before its surrounding context is known.

Only odd-length runs of quotes affect the quote state. Such a run closes a quoted field if one is
open. Otherwise it opens one, provided it is at the start of a field and a closing run follows
within the size limit. Any other quote is a literal character. Parsing a segment therefore depends
on two external facts: whether it starts inside a quoted field, and whether a field it leaves open
is closed later. A `SegmentSummary` holds the results for all four cases, and summaries of adjacent
segments can be merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20

# (starts inside quotes, an open field is closed later), in the order of `SegmentSummary.readings`.
_QUOTE_STATES = list(product((False, True), repeat=2))


class Dialect(NamedTuple):
    """CSV options. `encodings` are tried in order; `max_quoted` is a quoted field's byte limit."""

    separator: str
    encodings: Sequence[str]
    max_quoted: int


class RecordBounds(NamedTuple):
    """Record boundaries of a segment for one quote state.

    Attributes:
        n_records: number of records that end in the segment.
        head: number of bytes before the first record end.
        tail: number of bytes from the last record end onward.
        ends_quoted: whether the segment ends inside a quoted field.
    """

    n_records: int
    head: int
    tail: int
    ends_quoted: bool

    def followed_by(self, other: RecordBounds) -> RecordBounds:
        head = self.head + (0 if self.n_records else other.head)
        tail = other.tail + (0 if other.n_records else self.tail)
        return RecordBounds(
            self.n_records + other.n_records, head, tail, other.ends_quoted
        )


class SegmentSummary(NamedTuple):
    """Mergeable summary of a segment of complete lines.

    Attributes:
        before_quote: number of bytes before the first odd-length quote run, or `n_bytes` if none.
        after_quote: number of bytes from the last such run onward, or `n_bytes` if none.
        readings: candidate record bounds, one per quote state.
        encodings: the dialect's encodings that can decode the segment.
        edges: the longest head followed by the longest tail, omitting the bytes between them.
    """

    n_bytes: int
    before_quote: int
    after_quote: int
    readings: list[RecordBounds]
    encodings: list[str]
    edges: bytes = b""

    @classmethod
    def of(
        cls, block: bytes, dialect: Dialect, starts_file: bool = False
    ) -> SegmentSummary:
        offsets = _BlockOffsets(block, dialect)
        size = len(block)
        candidates = []
        for starts_quoted, closes_later in _QUOTE_STATES:
            ends, ends_quoted = offsets.record_ends(
                starts_quoted and not starts_file, closes_later
            )
            head, tail = (
                (int(ends[0]), size - int(ends[-1])) if len(ends) else (size, size)
            )
            candidates.append(RecordBounds(len(ends), head, tail, ends_quoted))
        encodings = [
            name for name in dialect.encodings if decoded(block, name) is not None
        ]
        summary = cls(
            size,
            offsets.before_quote,
            offsets.after_quote,
            candidates,
            encodings,
            block,
        )
        return summary._trimmed(dialect)

    @property
    def has_quote(self) -> bool:
        return self.before_quote < self.n_bytes

    def reading(self, starts_quoted: bool, closes_later: bool) -> RecordBounds:
        return self.readings[2 * starts_quoted + closes_later]

    def followed_by(self, other: SegmentSummary, dialect: Dialect) -> SegmentSummary:
        is_within_limit = self.after_quote + other.before_quote <= dialect.max_quoted
        candidates = []
        for starts_quoted, closes_later in _QUOTE_STATES:
            left_bounds = self.reading(
                starts_quoted, is_within_limit if other.has_quote else closes_later
            )
            candidates.append(
                left_bounds.followed_by(
                    other.reading(left_bounds.ends_quoted, closes_later)
                )
            )
        return SegmentSummary(
            self.n_bytes + other.n_bytes,
            self.before_quote + (0 if self.has_quote else other.before_quote),
            other.after_quote + (0 if other.has_quote else self.after_quote),
            candidates,
            [name for name in self.encodings if name in other.encodings],
            self.edges + other.edges,
        )._trimmed(dialect)

    def _trimmed(self, dialect: Dialect) -> SegmentSummary:
        """Prune candidates that exceed the quoted field limit and bytes that no candidate needs."""
        can_start_quoted = self.before_quote <= dialect.max_quoted
        can_close_later = self.after_quote <= dialect.max_quoted
        candidates = [
            self.reading(start & can_start_quoted, close & can_close_later)
            for start, close in _QUOTE_STATES
        ]
        head = max(bounds.head for bounds in candidates)
        tail = max(bounds.tail for bounds in candidates)
        edges = self.edges[:head] + self.edges[max(head, len(self.edges) - tail) :]
        return self._replace(readings=candidates, edges=edges)


def resolve_record_bounds(
    segments: Sequence[SegmentSummary], dialect: Dialect
) -> list[RecordBounds]:
    """Select the actual record bounds for each of the consecutive segments that make up a file."""
    bytes_to_next_quote, closes_later = math.inf, []
    for segment in reversed(segments):
        closes_later.append(
            segment.after_quote + bytes_to_next_quote <= dialect.max_quoted
        )
        bytes_to_next_quote = segment.before_quote + (
            0 if segment.has_quote else bytes_to_next_quote
        )
    resolved_bounds, is_quoted = [], False
    for segment in segments:
        resolved_bounds.append(segment.reading(is_quoted, closes_later.pop()))
        is_quoted = resolved_bounds[-1].ends_quoted
    return resolved_bounds


def iter_complete_records(
    blocks: Iterable[bytes], dialect: Dialect, encoding: str
) -> Iterator[pa.Array]:
    """Yield arrays of decoded records from `blocks`.

    Each block must end with a line break, and together they must contain only complete records.
    Lines after an opening quote are buffered until it is closed or found to be a literal character.
    """
    buffer = b""
    for block in chain(filter(None, blocks), [b""]):
        buffer += block
        offsets = _BlockOffsets(buffer, dialect)
        ends, _ = offsets.record_ends(
            False, bool(block) and offsets.after_quote <= dialect.max_quoted
        )
        bounds = np.int32(np.append(0, ends))
        spans = pa.StringArray.from_buffers(
            len(ends), *map(pa.py_buffer, (bounds, buffer))
        )
        for start, end in iter_key_runs(ends // BLOCK_BYTES):
            records = pc.ascii_ltrim(spans[start:end], "\r\n")
            if encoding != "UTF-8":
                raw_records = records.view(pa.binary()).to_pylist()
                records = pa.array([record.decode(encoding) for record in raw_records])
            yield records
        buffer = buffer[bounds[-1] :]


def iter_key_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the half-open index range of each run of consecutive rows with identical `keys`."""
    run_starts = np.flatnonzero(np.diff(np.stack(keys), prepend=-1).any(axis=0))
    return pairwise([*run_starts.tolist(), len(keys[0])])


def decoded(data: bytes | None, encoding: str) -> str | None:
    try:
        return None if data is None else data.decode(encoding)
    except UnicodeDecodeError:
        return None


class _BlockOffsets:
    """Byte offsets of a block's odd-length quote runs and the ends of its non-empty lines.

    The block must end with a line break.
    """

    def __init__(self, block: bytes, dialect: Dialect):
        data = np.frombuffer(block, np.uint8)
        quote_runs = np.flatnonzero(np.diff(data == ord('"'), prepend=False)).reshape(
            -1, 2
        )
        quote_offsets = quote_runs[(quote_runs[:, 1] - quote_runs[:, 0]) % 2 == 1, 0]
        is_line_break = (data == ord("\n")) | (data == ord("\r"))
        self.before_quote = int(quote_offsets[0]) if len(quote_offsets) else len(block)
        self.after_quote = len(block) - int(quote_offsets.max(initial=0))
        self._starts_field = is_line_break[quote_offsets - 1] | (
            data[quote_offsets - 1] == ord(dialect.separator)
        )
        self._is_near_next = np.diff(quote_offsets) <= dialect.max_quoted
        self._breaks = np.flatnonzero(is_line_break[1:] & ~is_line_break[:-1]) + 1
        self._quotes_before = np.searchsorted(quote_offsets, self._breaks)

    def record_ends(
        self, starts_quoted: bool, closes_later: bool
    ) -> tuple[np.ndarray, bool]:
        """Return the offsets of unquoted line ends and whether the block ends inside quotes.

        A quote run that could open a field toggles the quote state; any other resets it to unquoted.
        """
        toggles_state = self._starts_field & np.append(self._is_near_next, closes_later)
        run_index = np.arange(len(toggles_state))
        last_reset = np.maximum.accumulate(
            np.where(toggles_state, -1 - starts_quoted, run_index)
        )
        is_quoted = np.append(starts_quoted, (run_index - last_reset) % 2 == 1)
        return self._breaks[~is_quoted[self._quotes_before]], bool(is_quoted[-1])
