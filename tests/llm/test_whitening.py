"""Test spectrum slicing on matrices with known eigenvalues, and whitening against a dense NumPy reference."""

from math import inf, nan
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pytest import approx

from tests.llm.corpora import with_conflicting_columns
from wattfold.llm.queries import embedding_whitening
from wattfold.llm.spectrum import Spectrum
from wattfold.llm.whitening import Whitening, fit_whitening


def make_symmetric_matrix(eigenvalues):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2))[
        0
    ]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_tridiagonal_matrix(diagonal):
    return np.diag(diagonal) + np.eye(len(diagonal), k=1) + np.eye(len(diagonal), k=-1)


MATRICES = {
    "spread": make_symmetric_matrix(np.linspace(-3, 9, 64)),
    "graded": make_symmetric_matrix(np.geomspace(1e-12, 1, 40)),
    "tied": make_symmetric_matrix(np.repeat([0.0, 1, 2], 12)),
    "nearly tied": make_symmetric_matrix(1 + np.geomspace(1e-16, 1e-9, 30)),
    "close pairs": make_tridiagonal_matrix(np.abs(np.arange(-15.0, 16))),
    "zero pivots": make_tridiagonal_matrix(np.zeros(17)),
    "diagonal": np.diag([2.0, 5, 2, 0, 5, 5]),
    "zero": np.zeros((3, 3)),
    "single": np.array([[7.0]]),
    "huge": make_symmetric_matrix(np.arange(5) * 1e300),
    "tiny": make_symmetric_matrix(np.arange(5) * 1e-300),
}


def table(spark, vectors, element_type="double"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)


@pytest.mark.parametrize("name", MATRICES)
def test_computes_all_eigenpairs_to_double_precision(name):
    matrix = MATRICES[name]
    spectrum = Spectrum(MATRICES[name])
    eigenvalues, eigenvectors = spectrum.leading(len(matrix))
    assert eigenvalues / spectrum.bound == approx(
        np.linalg.eigvalsh(matrix / spectrum.bound)[::-1], abs=1e-12
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-12 * spectrum.bound
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-13


@pytest.mark.parametrize(
    "seed", [1, 13, 86, 193, 205, 240, 278, 1006, 1894, 2848, 2865]
)
def test_tightly_clustered_eigenvalues_are_within_error_bound(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.choice([16, 40, 64]))
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    gap = 10.0 ** rng.uniform(-14, -11)
    true_eigenvalues = (
        1 + np.arange(size) * gap
        if seed % 2
        else rng.integers(1, 4, size) + rng.normal(size=size) * gap * 10
    )
    matrix = basis * true_eigenvalues @ basis.T
    spectrum = Spectrum((matrix + matrix.T) / 2)
    eigenvalues, eigenvectors = spectrum.leading(size)
    error_bound = 32 * size**2 * np.finfo(float).eps * spectrum.bound
    assert np.abs(eigenvalues - np.sort(true_eigenvalues)[::-1]).max() <= error_bound
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= error_bound
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() <= 1e-13


def test_inertia_counts_eigenvalues_above_shift():
    spectrum = Spectrum(MATRICES["tied"])
    assert [
        spectrum.count_above(shift) for shift in (-1e-9, 1e-9, 1 - 1e-9, 1 + 1e-9, 3)
    ] == [36, 24, 24, 12, 0]


def test_isolated_eigenvalues_converge_faster_than_bisection():
    with patch.object(
        Spectrum, "_solve", autospec=True, side_effect=Spectrum._solve
    ) as solve_spy:
        Spectrum(MATRICES["spread"]).leading(32)
    assert solve_spy.call_count <= 7 * 32


def test_preserves_precision_with_large_mean_and_skips_invalid_vectors(spark):
    valid = np.random.default_rng(2).normal(size=(60, 4)) * [5, 1, 0.1, 3] + 1e7
    valid = np.vstack([valid, valid[:20]])
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 1.0, 1.0],
        [nan, 1.0, 1.0, 1.0],
        [1.0, 1.0, -inf, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        table(spark, valid.tolist() + invalid), "vector", "entry", "length"
    )
    model = fit_whitening(vectors_df, components=3)
    centred = valid - valid.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., :0:-1] for part in np.linalg.eigh(centred.T @ centred / len(valid))
    )
    assert model.count == 80 and model.variances == approx(eigenvalues, rel=1e-9)
    whitened = [row[0] for row in vectors_df.select(model.whiten(spark)).collect()]
    assert np.abs(whitened[:80]) == approx(
        np.abs(centred @ eigenvectors / eigenvalues**0.5), abs=1e-7
    )
    assert whitened[80:] == [None] * 6
    assert model.identity_error(vectors_df) < 1e-12
    assert model.identity_error(table(spark, (valid + centred).tolist())) == approx(3)


@pytest.mark.parametrize(
    ("vectors", "explained"),
    [
        ([[0.1, 0.7]] * 7, []),
        ([[0.1 * n, 0.3 * n, 1.0] for n in range(5)], [1]),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0], *[[9.0]] * 4], [0.5, 0.5]),
    ],
)
def test_drops_zero_variance_components_and_keeps_tied_components(
    spark, vectors, explained
):
    model = fit_whitening(table(spark, vectors))
    assert (
        model.explained.tolist() == approx(explained)
        and model.identity_error(table(spark, vectors)) < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, [0.5]], []),
        (
            [[0.0], [1.0], [3e38], [nan]],
            [(0, 1, 2, 4096, -1, 1, 0), (1, 1, 2, 4096, 1, 1, 0)],
        ),
        ([[0.0], [2.0**40]], [(0, 1, 2, None, -1, 1, 0), (1, 1, 2, None, 1, 1, 0)]),
    ],
)
def test_query_handles_empty_tables_and_extreme_values(
    spark, tmp_path, vectors, expected
):
    table(spark, vectors, "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        sorted(map(tuple, embedding_whitening(spark, str(tmp_path)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "vectors",
    [
        [],
        [[3, 4]],
        [[2**55 + 1024 * n, 99 * n * n, 999 * (n % 3), 7] for n in range(9)] + [None],
    ],
)
def test_saved_model_round_trips_exactly_and_is_never_overwritten(
    spark, tmp_path, vectors
):
    vectors_df = table(spark, vectors, "long")
    model_path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, model_path)
    model = fit_whitening(vectors_df)
    model.save(spark, model_path)
    loaded = Whitening.load(spark.newSession(), model_path)
    assert loaded.sums == model.sums
    assert all(
        np.array_equal(getattr(loaded, name), value)
        for name, value in vars(model).items()
    )
    assert all(
        before == after
        for before, after in vectors_df.select(
            model.whiten(spark), loaded.whiten(spark)
        ).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, model_path)


def test_query_matches_dense_reference(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/embeddings.parquet").orderBy("vec_id").collect()
    )
    quantized = (
        np.floor(64 * np.array([row.embedding for row in rows])).astype(np.int64)
        + 1_000_000
    )
    n = len(quantized)
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1]
        for part in np.linalg.eigh(scaled_deviations.T @ scaled_deviations / n**3)
    )
    result = (
        embedding_whitening(spark, sample)
        .toArrow()
        .sort_by([("vec_id", "ascending"), ("component", "ascending")])
    )
    actual = {
        name: result[name].to_numpy().reshape(n, 32) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all()
    whitened = (scaled_deviations / n @ eigenvectors / eigenvalues**0.5)[:, :32]
    assert (
        np.abs(
            actual["whitened"]
            - whitened * np.sign((whitened * actual["whitened"]).sum(axis=0))
        ).max()
        < 1e-9
    )
    assert (
        np.abs(actual["explained"] - eigenvalues[:32] / eigenvalues.sum()).max() < 1e-13
    )
    assert 0 < actual["identity_error"].max() < 1e-12
