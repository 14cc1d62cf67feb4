"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010) in Spark SQL.

For each sample, a term of weight w draws r and c from Gamma(2, 1) and b from Uniform(0, 1), all by
hashing the term. Its level is t = floor(ln(w) / r + b) and its value is
a = c / exp(r (t - b + 1)). The sample is the minimum value. Two texts produce the same sample with
probability sum(min(w, w')) / sum(max(w, w')), their generalised Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainframe.llm.corpus import let_bind, valid_utf8_text
from trainframe.operators.distribution import SizedTable, lookup_join
from trainframe.workspace import stage_parquet

_HEX_DIGITS = 8
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Pruning threshold. The minimum is exponentially distributed with the total weight as its rate, and
# exceeds this multiple of its mean about once in ten million samples. Terms certain to exceed it
# skip the logarithms. The few texts where all terms of a sample exceed it are recomputed unpruned.
_HOPELESS = 16
_KEY_CELLS = 2**16


def fingerprint_documents(
    docs: DataFrame, key: Sequence[str] = ("doc_id",), n_samples: int = 48
) -> DataFrame:
    """Return the `key` columns and a `fingerprint` with eight hexadecimal digits per sample.

    Terms are lowercased words, split on ASCII whitespace and punctuation and weighted by term
    frequency. All texts without words share one fingerprint. The result has one row per distinct
    key, including null. When several texts share a key, each term takes its maximum weight, so
    duplicate rows have no effect. Terms are counted per row, and only fingerprints are shuffled.
    """
    key_aliases = [f"key_{i}" for i in range(len(key))]
    texts = docs.select(*key, valid_utf8_text()).toDF(*key_aliases, "text")
    fingerprints = stage_parquet(
        _compute_fingerprints(texts, key_aliases, n_samples, _HOPELESS), "fingerprints"
    )
    retry_keys = fingerprints.filter(~F.col("is_sure")).select(
        F.struct(*key_aliases).alias("key")
    )
    result = fingerprints.filter(F.col("is_sure"))
    if (retry_keys := SizedTable.measure(retry_keys)).n_rows:
        retry_texts = _filter_by_keys(texts, key_aliases, retry_keys)
        result = result.union(
            stage_parquet(
                _compute_fingerprints(retry_texts, key_aliases, n_samples, math.inf),
                "fingerprints",
            )
        )
    return result.drop("is_sure").toDF(*key, "fingerprint")


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(one), F.lit(_HEX_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(one, pos, _HEX_DIGITS)
        == F.substring(other, pos, _HEX_DIGITS),
    )
    return F.array_size(matches) / F.array_size(starts)


def _filter_by_keys(
    df: DataFrame, key: Sequence[str], target_keys: SizedTable
) -> DataFrame:
    """Semi-join `df` with `target_keys`, prefiltering on a hash bucket of the first key column.

    Unlike the join, the prefilter can be pushed down below a shuffle on that column.
    """
    bucket = F.pmod(F.xxhash64(key[0]), _KEY_CELLS)
    bucket_ids = [
        bucket_id
        for (bucket_id,) in target_keys.frame.select("key.*")
        .select(bucket)
        .distinct()
        .collect()
    ]
    candidates = df.filter(bucket.isin(bucket_ids)).withColumn("key", F.struct(*key))
    return lookup_join(candidates, target_keys, "key", ["text"], "semi")


def _compute_fingerprints(
    df: DataFrame, key: Sequence[str], n_samples: int, bound: float
) -> DataFrame:
    """Compute one fingerprint per key, pruning term values according to `bound`.

    `is_sure` is true if every sample is below the pruning cutoff, so pruning did not affect it.
    """
    terms = df.select(*key, F.inline_outer(_weighted_terms(F.col("text"), bound)))
    min_values = F.array(*[F.min(_sample_value(i)) for i in range(n_samples)])
    samples = terms.groupBy(*key).agg(
        min_values.alias("samples"), F.min("reach").alias("reach")
    )
    all_below_cutoff = F.forall(
        "samples", lambda value: value < F.col("reach")
    ).eqNullSafe(True)
    return samples.select(
        *key,
        F.lower(F.concat_ws("", F.transform("samples", _to_hex_digits))).alias(
            "fingerprint"
        ),
        (F.col("reach").isNull() | all_below_cutoff).alias("is_sure"),
    )


def _weighted_terms(text: Column, bound: float) -> Column:
    """Return an array of (term, weight, reach): each term's hash, count and pruning cutoff."""

    def count_terms(terms: Column) -> Column:
        n_terms = F.array_size(terms)
        positions = F.sequence(F.lit(1), n_terms)
        run_ends = F.filter(
            positions, lambda pos: ~terms[pos - 1].eqNullSafe(F.get(terms, pos))
        )

        def encode_runs(run_ends: Column) -> Column:
            def to_term_struct(end: Column, run_index: Column) -> Column:
                weight = (
                    end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(0))
                ).cast("double")
                cutoff = (bound / n_terms).alias("reach")
                return F.struct(
                    terms[end - 1].alias("term"), weight.alias("weight"), cutoff
                )

            return F.transform(run_ends, to_term_struct)

        return F.when(n_terms > 0, let_bind(run_ends, encode_runs))

    words = F.array_remove(F.split(F.lower(text), _SEPARATORS), "")
    return let_bind(
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))), count_terms
    )


def _sample_value(sample_index: int) -> Column:
    """Return a term's value for one sample, or null if it is pruned.

    Given four uniform draws, r = -ln(u v), b = -ln(v) / r and c = -ln(x y) are independent and have
    the required distributions. The value then simplifies to c u (u v)^t, the level is 0 whenever
    w u < 1, and the value is at least (1 - x y) u v / w.
    """
    hashes = [F.xxhash64(F.lit(2 * sample_index + draw), "term") for draw in (0, 1)]
    u, v, x, y = (
        (F.shiftright(term_hash, shift).bitwiseAND(2**32 - 1) + 0.5) * 2**-32
        for term_hash in hashes
        for shift in (0, 32)
    )
    weight, cutoff = F.col("weight"), F.col("reach")
    level_zero_value = -F.ln(x * y) * u
    lower_bound = (1.0 - x * y) * u
    level = F.floor(F.ln(weight / v) / -F.ln(u * v))
    return F.when(
        weight * u < 1.0, F.when(lower_bound < cutoff, level_zero_value)
    ).when(lower_bound * v < cutoff * weight, level_zero_value * F.pow(u * v, level))


def _to_hex_digits(value: Column) -> Column:
    """Hash a sample value to a fixed-width hex string.

    The value depends only on the term and level, so it can be hashed in place of that pair.
    """
    return F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(value), 32)), _HEX_DIGITS, "0")
