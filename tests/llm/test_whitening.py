from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, read_table_rows
from trainframe.llm import whitening
from trainframe.llm.whitening import (
    compute_centred_scatter,
    fit_whitening,
    orthogonalize_columns,
    pivoted_cholesky,
    whiten,
    whitening_report,
)
from trainframe.operators.distribution import create_small_table

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 1.0],
    [0.0, -math.inf, 1.0],
    [1.0, 2.0],
]


def create_embeddings_df(spark, rows, element_type="double"):
    df = create_small_table(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(3)
    conflicting_columns = "x vector width pos col n deviation whitened cell".split()
    return df.withColumns(dict.fromkeys(conflicting_columns, F.lit("clash")))


def run_whitening_report(spark, rows, data_dir):
    create_embeddings_df(spark, rows, "float").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return whitening_report(spark, str(data_dir))


def reference_report(rows, n_components=8) -> list[tuple]:
    """Compute the expected report using LAPACK and arbitrary-precision integers."""
    quantised = [
        [math.floor(1024 * float(np.float32(c))) + 100_000 for c in row]
        for _, row in rows
    ]
    n = len(quantised)
    sums = [sum(column) for column in zip(*quantised)]
    scaled = [[n * x - total for x, total in zip(row, sums)] for row in quantised]
    centred = np.array(scaled, float) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = []
    for component, (value, vector) in enumerate(
        zip(eigenvalues[::-1], eigenvectors.T[::-1][:n_components]), 1
    ):
        projected = (
            centred
            @ vector
            * np.sign(vector[np.abs(vector).argmax()])
            / math.sqrt(value)
        )
        expected += [
            (
                vec_id,
                component,
                n,
                sum(x * x for x in row),
                projection,
                value / eigenvalues.sum(),
                0.0,
            )
            for (vec_id, _), row, projection in zip(rows, scaled, projected.tolist())
        ]
    return expected


def test_whitening_report_matches_reference_eigendecomposition(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(medium_dir, "embeddings")
    ]
    report_df = whitening_report(spark, medium_dir)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in report_df.dtypes] == expected_dtypes
    assert_same_rows(report_df, reference_report(rows), 1e-10)


def test_drops_invalid_vectors_and_keeps_duplicate_and_null_ids(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(9, 3)).tolist()
    valid_rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1])]
    report_df = run_whitening_report(
        spark, [*valid_rows, *enumerate(INVALID_VECTORS, 100)], tmp_path
    )
    assert_same_rows(report_df, reference_report(valid_rows))


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    report_df = run_whitening_report(spark, [(1, [3e38]), (2, [0.0])], tmp_path)
    assert_same_rows(
        report_df, [(1, 1, 2, None, 1.0, 1.0, 0.0), (2, 1, 2, None, -1.0, 1.0, 0.0)]
    )


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS[:5], [[0.1, 0.7]] * 7], ids=len
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert run_whitening_report(spark, list(enumerate(vectors)), tmp_path).count() == 0
    assert not len(
        fit_whitening(create_embeddings_df(spark, enumerate(vectors))).eigenvalues
    )


def test_whitening_preserves_rows_and_detects_rank(spark):
    coplanar_vectors = np.random.default_rng(1).normal(size=(200, 2)) @ [
        [1, 2, 3],
        [0.1, 0, -0.1],
    ]
    embeddings_df = create_embeddings_df(
        spark, enumerate([*coplanar_vectors.tolist(), *INVALID_VECTORS])
    )
    actual = (
        whiten(embeddings_df, fit_whitening(embeddings_df)).orderBy("vec_id").collect()
    )
    assert [row.whitened for row in actual[200:]] == [None] * len(INVALID_VECTORS)
    assert {row.vector for row in actual} == {"clash"}
    whitened = np.array([row.whitened for row in actual[:200]])
    assert whitened.T @ whitened / 200 == pytest.approx(np.eye(2), abs=1e-10)


def test_scatter_matrix_is_numerically_stable_with_large_mean(spark):
    offsets = np.random.default_rng(2).integers(-3, 4, size=(301, 4))
    scatter = compute_centred_scatter(
        create_embeddings_df(spark, enumerate((offsets + 2.0**50).tolist()))
    )
    assert scatter.matrix == pytest.approx(
        np.cov(offsets.T, bias=True) * 301, rel=1e-12
    )


def test_repeated_eigenvalues_yield_orthonormal_basis(spark):
    corners = [[a, b] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    model = fit_whitening(create_embeddings_df(spark, enumerate(corners)))
    assert model.explained == pytest.approx([0.5, 0.5])
    assert model.components.T @ model.components == pytest.approx(np.eye(2))


def test_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="not 3"):
        fit_whitening(create_embeddings_df(spark, [(1, [1.0, 2.0, 3.0])]))


@pytest.mark.parametrize("size, rank", [(1, 1), (7, 7), (64, 64), (65, 20), (150, 150)])
def test_cholesky_factor_is_triangular_and_orthogonalizes_to_eigenvectors(size, rank):
    rows = np.random.default_rng(size).normal(size=(rank, size))
    matrix = rows.T @ rows
    factor = pivoted_cholesky(matrix)
    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(size, size - rank, -1)
    )
    columns = orthogonalize_columns(factor)
    eigenvalues = np.linalg.norm(columns, axis=0) ** 2
    assert columns @ columns.T == pytest.approx(matrix, abs=1e-10)
    assert np.sort(eigenvalues) == pytest.approx(
        np.linalg.eigvalsh(matrix)[-rank:], abs=1e-10
    )


def test_small_eigenvalues_retain_relative_accuracy():
    scales = 10.0 ** np.array([-9, 6, 0, -3, 9])
    rows = np.random.default_rng(3).normal(size=(50, 5)) * scales
    columns = orthogonalize_columns(pivoted_cholesky(rows.T @ rows))
    whitened = rows @ (columns / np.linalg.norm(columns, axis=0) ** 2)
    assert whitened.T @ whitened == pytest.approx(np.eye(5), abs=1e-10)
