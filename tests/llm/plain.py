"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def runs(positions: set[int]) -> list[tuple[int, int]]:
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in grouped)
    ]


def find_repeated_positions(
    rows: Sequence[tuple[int | None, Sequence]], width: int
) -> list[set[int]]:
    """Return each row's positions covered by a window that also occurs in a row with a smaller id."""
    min_id_by_window = {}
    for doc_id, items in sorted(
        (r for r in rows if r[0] is not None), key=lambda r: r[0]
    ):
        for pos in range(len(items) - width + 1):
            min_id_by_window.setdefault(items[pos : pos + width], doc_id)
    repeated_positions = []
    for doc_id, items in rows:
        starts = range(len(items) - width + 1) if doc_id is not None else ()
        repeat_starts = {
            pos for pos in starts if min_id_by_window[items[pos : pos + width]] < doc_id
        }
        repeated_positions.append(
            {
                p
                for start, end in runs(repeat_starts)
                for p in range(start, end + width - 1)
            }
        )
    return repeated_positions


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_on_whitespace(lower_ascii(text))
    return {
        words[pos : pos + width]
        for pos in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(
    sets: Sequence[tuple[int, set]], percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if a and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def near_duplicate_groups(
    rows: Sequence[tuple], width: int, percent: int
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    roots = find_component_roots(
        find_similar_pairs([row for row in shingle_sets if row[0] is not None], percent)
    )
    return [
        (i, len(doc_shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, doc_shingles in shingle_sets
    ]


def best_fit_fills(lengths: Sequence[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        if {"email": "@", "ip": "."}.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generalised_jaccard(one: Counter, other: Counter) -> float:
    return (one & other).total() / (one | other).total()
