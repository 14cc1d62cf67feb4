"""Numeric column expressions: finiteness checks, scaling, logits and seeded random values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(col_names: Iterable[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return reduce(operator.and_, map(is_finite, col_names)).eqNullSafe(True)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Use integer division, which stays exact where a double would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(part: Column, total: Column) -> Column:
    """Return 100 * part / total, or null if total is 0.

    Multiplying first ensures that equal fractions give identical results.
    """
    return F.try_divide(part * 100.0, total)


def standardize_value(
    value: Column, mean: Column | float, scale: Column | float
) -> Column:
    """Return (value - mean) / scale as a double, or null if the value is not finite."""
    return (finite_or_null(value).cast("double") - mean) / scale


def unstandardize_value(
    value: Column, mean: Column | float, scale: Column | float
) -> Column:
    """Invert `standardize_value`, returning null if the value is not finite."""
    return finite_or_null(value).cast("double") * scale + mean


def predict_class(logits: Column) -> Column:
    """Return the 0-based argmax (first on ties), or null if the logits are empty or not finite."""
    is_valid = (F.size(logits) > 0) & F.forall(logits, is_finite)
    return F.when(is_valid, F.array_position(logits, F.array_max(logits)) - 1).cast(
        "int"
    )


def cross_entropy_loss(logits: Column, label: Column, max_logit: Column) -> Column:
    """Compute per-example cross-entropy. Subtracting `max_logit` prevents overflow in exp."""
    sum_exp = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return F.log(sum_exp) + (max_logit - F.get(logits, label.cast("int")))


def seeded_hash(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a seeded 64-bit hash of the key columns. Different salts give independent values.

    Unlike `rand`, the result does not depend on row order, partitioning or task retries.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample in [0, 1) for each key."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *key_cols), 11) / float(2**53)


def standard_normal(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic standard normal sample for each key (Box-Muller transform)."""
    radius = F.sqrt(F.log1p(-uniform(seed, "radius", *key_cols)) * -2)
    return radius * F.cos(uniform(seed, "angle", *key_cols) * math.tau)
