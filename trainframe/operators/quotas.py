"""Quota rules that determine how many rows of each class go to each split.

A rule lists its splits in order, and the last split receives the remaining rows. `for_few` computes
quotas on the driver from each class's remaining row count, in label order. `for_many` does the same
on the executors, adding `_quota` to a DataFrame of classes and their remaining counts (`_left`).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.functions.numbers import integer_divide
from trainframe.operators.ranking import add_row_numbers


def to_exact_fraction(share: float) -> Fraction:
    """Convert `share` to an exact fraction. In floating point, ceil(100 * 0.07) would be 8."""
    if not 0 < share < 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator(10**9)


def _remaining_rows() -> Column:
    """Return `_left` as a decimal so that multiplying it by another count cannot overflow."""
    return F.col("_left").cast("decimal(19,0)")


@dataclass(frozen=True)
class HoldoutRule:
    """Allocate each split its share of the remaining rows, rounded up.

    If `column` is set, each of its values with at least `min_rows` rows is split independently.
    """

    names: tuple[str, ...]
    shares: tuple[Fraction, ...]
    column: str | None = None
    min_rows: int = 1

    @classmethod
    def two_way(cls, test: float = 0.2) -> HoldoutRule:
        return cls(("test", "train"), (to_exact_fraction(test),))

    @classmethod
    def three_way(
        cls,
        test: float = 0.2,
        val: float = 0.2,
        within: str | None = None,
        min_rows: int = 1,
    ) -> HoldoutRule:
        shares = to_exact_fraction(test), to_exact_fraction(val)
        return cls(("test", "val", "train"), shares, within, min_rows)

    def for_few(self, split_index: int, remaining: list[int]) -> list[int]:
        return [math.ceil(n * self.shares[split_index]) for n in remaining]

    def for_many(self, split_index: int, classes_df: DataFrame) -> DataFrame:
        numer, denom = self.shares[split_index].as_integer_ratio()
        return classes_df.withColumn(
            "_quota", integer_divide(_remaining_rows() * numer + (denom - 1), denom)
        )


@dataclass(frozen=True)
class StratifiedRule:
    """Allocate each split its share of all remaining rows, rounded down and stratified by class.

    Leftover slots are assigned by the largest remainder method, with ties going to the lowest label.
    """

    names: tuple[str, ...]
    shares: tuple[Fraction, ...]
    column: str
    min_rows = 2

    @classmethod
    def two_way(cls, label_col: str, test: float = 0.2) -> StratifiedRule:
        return cls(("train", "test"), (1 - to_exact_fraction(test),), label_col)

    @classmethod
    def three_way(
        cls, label_col: str, holdout: float = 0.2, val: float = 0.5
    ) -> StratifiedRule:
        shares = 1 - to_exact_fraction(holdout), 1 - to_exact_fraction(val)
        return cls(("train", "test", "val"), shares, label_col)

    def for_few(self, split_index: int, remaining: list[int]) -> list[int]:
        total = sum(remaining)
        split_size = math.floor(total * self.shares[split_index])
        quotas = [split_size * n // total for n in remaining]
        ranked_indices = sorted(
            range(len(remaining)), key=lambda i: -(split_size * remaining[i] % total)
        )
        for i in ranked_indices[: split_size - sum(quotas)]:
            quotas[i] += 1
        return quotas

    def for_many(self, split_index: int, classes_df: DataFrame) -> DataFrame:
        total = classes_df.agg(F.sum("_left")).first()[0] or 1
        split_size = math.floor(total * self.shares[split_index])
        numer = _remaining_rows() * split_size
        n_leftover = split_size - (
            classes_df.agg(F.sum(integer_divide(numer, total))).first()[0] or 0
        )
        ranked_df = add_row_numbers(
            classes_df, [(numer % total).desc(), self.column], "_claim"
        ).frame
        quota = integer_divide(numer, total) + (F.col("_claim") < n_leftover).cast(
            "long"
        )
        return ranked_df.withColumn("_quota", quota).drop("_claim")


@dataclass(frozen=True)
class SampleRule:
    """Allocate `size` rows to the 'drawn' split, or all rows if fewer are available."""

    size: int
    names = ("drawn", "left")
    column = None
    min_rows = 1

    def for_few(self, split_index: int, remaining: list[int]) -> list[int]:
        return [min(n, self.size) for n in remaining]


QuotaRule = HoldoutRule | StratifiedRule | SampleRule
