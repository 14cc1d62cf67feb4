"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

Spark aggregates the scatter matrix of the centred vectors. A pivoted Cholesky factor L of that
matrix reveals its rank. One-sided Jacobi rotations then orthogonalize the columns of L while
preserving L L', so the columns are the eigenvectors and their squared norms the eigenvalues. This
preserves the relative accuracy of small eigenvalues (Demmel and Veselic, 1992).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.functions.numbers import is_finite
from trainframe.llm.hashing import lengths_to_offsets
from trainframe.workspace import stage_parquet

# The driver and every task hold one square matrix in memory, so wider vectors are rejected.
MAX_DIMENSIONS = 2048

_EPSILON = np.finfo(float).eps
_MAX_SWEEPS = 60

# Fixed-point quantization used by the report: steps per unit, and the zero point.
_GRID_STEPS = 1024
_GRID_OFFSET = 100_000


@dataclass(frozen=True)
class ScatterStats:
    """Count, mean and scatter matrix (sum of centred outer products) of a set of vectors."""

    n: int
    mean: np.ndarray
    matrix: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    `components` holds unit-norm columns, sorted by descending `eigenvalues` of the population
    covariance (divisor n). `total_variance` is the trace of the full covariance matrix.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.total_variance


def whitening_report(
    spark: SparkSession, folder: str, n_components: int = 8
) -> DataFrame:
    """Return one row per valid embedding and top component, after flooring to a fixed-point grid.

    `deviation` is the exact squared norm of (n * vector - sum of all vectors), or null if that
    overflows 64 bits. `identity_error` is measured on the stored whitened values.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    valid_df = embeddings.filter(_is_valid_vector(F.col("embedding")))
    quantized = stage_parquet(
        valid_df.select("vec_id", F.transform("embedding", _quantize).alias("x")),
        "grid",
    )
    model = fit_whitening(quantized, "x", n_components)
    quantized = quantized.filter(F.size("x") == len(model.mean))
    whitened = whiten(quantized, model, "x").withColumn(
        "deviation", _squared_deviation(quantized, model.n)
    )
    whitened = stage_parquet(whitened.drop("x"), "whitened")

    scatter = compute_centred_scatter(whitened, "whitened")
    error = np.abs(scatter.matrix / scatter.n - np.eye(len(scatter.mean))).max(
        initial=0
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    exploded = whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    )
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, "place").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def fit_whitening(
    df: DataFrame, vector: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit the top components (all by default) of the vectors `compute_centred_scatter` accepts.

    A zero-variance direction cannot be whitened, so the number of components is capped at the rank
    of the covariance: zero for an empty table or identical vectors. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each component's largest entry is positive.
    """
    scatter = compute_centred_scatter(df, vector)
    columns = orthogonalize_columns(pivoted_cholesky(scatter.matrix))
    norms = np.linalg.norm(columns, axis=0)
    top_indices = np.argsort(-norms, kind="stable")[:n_components]
    components = columns[:, top_indices] / norms[top_indices]
    for component in components.T:
        component *= np.sign(component[np.abs(component).argmax()])
    n = max(scatter.n, 1)
    variances = norms[top_indices] ** 2 / n, float(np.trace(scatter.matrix)) / n
    return WhiteningModel(scatter.n, scatter.mean, components, *variances)


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Set `output` to each row's whitened vector, without a shuffle.

    The result is null where the vector is null, contains a null or non-finite entry, or does not
    match the model's dimension. All rows and all other columns are preserved.
    """
    projection = model.components / np.sqrt(model.eigenvalues)
    broadcast_params = df.sparkSession.sparkContext.broadcast((model.mean, projection))

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, weights = broadcast_params.value
        values = (_to_matrix(vectors, len(mean)) - mean) @ weights
        offsets = lengths_to_offsets(
            vectors.is_valid().to_numpy(zero_copy_only=False) * weights.shape[1]
        )
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=vectors.is_null())

    is_valid = _is_valid_vector(F.col(vector)) & (F.size(vector) == len(model.mean))
    return df.withColumn(output, project(F.when(is_valid, F.col(vector))))


def compute_centred_scatter(df: DataFrame, vector: str = "embedding") -> ScatterStats:
    """Compute the scatter matrix of an array column in two passes: mean, then outer products.

    Skips vectors that are null or empty, or contain a null or non-finite entry. Only vectors of
    the most common length are used, with ties going to the longer. Rows are not deduplicated.
    """
    vectors = df.select(F.col(vector).alias("vector")).filter(
        _is_valid_vector(F.col("vector"))
    )
    initial_mean = _estimate_mean(vectors)
    width = len(initial_mean)
    if not width:
        return ScatterStats(0, initial_mean, np.zeros((0, 0)))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the outer products. A column of ones adds the count and the mean's rounding error."""
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            block = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["vector"], width) - initial_mean]
            )
            total += block.T @ block
        if total[0, 0]:
            cells = np.flatnonzero(np.tri(width + 1))
            yield pa.record_batch({"cell": cells, "product": total.ravel()[cells]})

    same_width_df = vectors.filter(F.size("vector") == width)
    partial_sums = same_width_df.mapInArrow(
        sum_outer_products, "cell bigint, product double"
    )
    cells = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    total = np.zeros((width + 1, width + 1))
    total.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()
    if not np.isfinite(total).all():
        raise ValueError("the squares of the vectors exceed double precision")
    total += np.tril(total, -1).T
    n, residual_sum = total[0, 0], total[0, 1:]
    matrix = total[1:, 1:] - np.outer(residual_sum, residual_sum) / n
    return ScatterStats(int(n), initial_mean + residual_sum / n, matrix)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return L such that L L' = `matrix`, with rank-many columns and triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is within rounding error of zero, relative to its own variance, is treated as linearly dependent
    on the earlier pivots.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    residual = matrix.diagonal().copy()
    tolerance = 64 * size * _EPSILON * np.abs(residual)
    is_unpivoted = np.ones(size, bool)
    for rank in range(size):
        candidates = np.where(is_unpivoted & (residual > tolerance), residual, 0)
        if not candidates.any():
            return factor[:, :rank]
        pivot = candidates.argmax()
        column = matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[is_unpivoted, rank] = column[is_unpivoted] / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        is_unpivoted[pivot] = False
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations until all columns are orthogonal, vectorized over disjoint pairs."""
    columns = factor.T.copy()
    tolerance = 2 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(_MAX_SWEEPS):
        converged = True
        for left, right in _round_robin_pairs(len(columns)):
            a, b = columns[left], columns[right]
            aa = np.vecdot(a, a)
            bb = np.vecdot(b, b)
            ab = np.vecdot(a, b)
            converged &= (np.abs(ab) <= tolerance * np.sqrt(aa) * np.sqrt(bb)).all()
            # Angles below the tolerance still affect the tiny entries of a small-norm column.
            mask = ab != 0
            diag_diff = (bb - aa)[mask, None]
            off_diag = 2 * ab[mask, None]
            tangent = off_diag / (
                diag_diff + np.copysign(np.hypot(diag_diff, off_diag), diag_diff)
            )
            cosine = 1 / np.hypot(1, tangent)
            columns[left[mask]] = cosine * (a[mask] - tangent * b[mask])
            columns[right[mask]] = cosine * (b[mask] + tangent * a[mask])
        if converged:
            return columns.T
    raise ArithmeticError(f"the rotations did not settle in {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of `count` indices, in rounds of disjoint pairs."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        left = indices[: len(indices) // 2]
        right = indices[::-1][: len(indices) // 2]
        in_range = np.maximum(left, right) < count
        yield left[in_range], right[in_range]
        indices = np.append(indices[:1], np.roll(indices[1:], 1))


def _estimate_mean(vectors: DataFrame) -> np.ndarray:
    """Return the mean of the vectors of the most common length, exact in constant dimensions."""
    entries = vectors.select(F.size("vector").alias("width"), F.posexplode("vector"))
    mean = F.least(F.greatest(F.avg("col"), F.min("col")), F.max("col"))
    means = entries.groupBy("width", "pos").agg(
        F.count("*").alias("n"), mean.alias("mean")
    )
    ranked = (
        means.orderBy(F.desc("n"), F.desc("width"), "pos")
        .limit(MAX_DIMENSIONS)
        .collect()
    )
    if ranked and ranked[0].width > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} entries, not {ranked[0].width}"
        )
    return np.array([row.mean for row in ranked if row.width == ranked[0].width], float)


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, is_finite)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the non-null vectors as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, width)


def _quantize(entry: Column) -> Column:
    """Quantize an entry to an integer, stored as a double to avoid overflow on finite input."""
    scaled = entry.cast("double") * _GRID_STEPS
    return (
        F.when(F.abs(scaled) < 2**53, F.floor(scaled)).otherwise(scaled) + _GRID_OFFSET
    )


def _squared_deviation(quantized: DataFrame, n: int) -> Column:
    entries = quantized.select(F.posexplode("x")).withColumn(
        "col", F.col("col").try_cast("long")
    )
    exact_sum = F.when(F.count("col") == n, F.try_sum("col"))
    totals = sorted(entries.groupBy("pos").agg(exact_sum).collect())
    sums = F.lit([total for _, total in totals]).cast("array<long>")

    def squared_difference(entry: Column, total: Column) -> Column:
        difference = F.try_subtract(
            F.try_multiply(entry.try_cast("long"), F.lit(n)), total
        )
        return F.try_multiply(difference, difference)

    return F.aggregate(
        F.zip_with("x", sums, squared_difference), F.lit(0).cast("long"), F.try_add
    )
