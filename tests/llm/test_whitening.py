"""Test whitening against dense eigendecompositions. All vectors are synthetic."""

import numpy as np
import pytest

from answercast.llm import queries, whitening
from answercast.llm.jacobi_davidson import leading_eigenpairs, minres
from tests.tables import collect_sorted_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_eigenvalues(spectrum):
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum), len(spectrum)))
    ).Q
    return rotation * spectrum @ rotation.T


@pytest.mark.parametrize(
    ("spectrum", "count"),
    [
        (1 / np.arange(1, 401), 32),
        (np.linspace(1.0, 0.9, 300), 10),
        (np.repeat([5.0, 2.0, 1.0], [3, 40, 200]), 12),
        (np.logspace(6, -6, 200), 32),
        (np.repeat([3.0, 0.0], [2, 98]), 5),
        (np.zeros(20), 3),
        (np.array([2.0]), 32),
    ],
    ids=[
        "falling",
        "flat",
        "repeated",
        "badly scaled",
        "singular",
        "zero",
        "one dimension",
    ],
)
def test_solver_reaches_double_precision(spectrum, count):
    matrix = make_matrix_with_eigenvalues(spectrum)
    eigenvalues, eigenvectors, _ = leading_eigenpairs(
        lambda block: matrix @ block, len(matrix), count
    )
    np.testing.assert_allclose(eigenvalues, spectrum[:count], atol=1e-13 * spectrum[0])
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-13 * spectrum[0]
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )


def test_solver_never_multiplies_by_full_basis():
    matrix = make_matrix_with_eigenvalues(1 / np.arange(1, 501))
    block_widths = []
    leading_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block, 500, 4
    )
    assert max(block_widths) <= 72 and len(block_widths) < 100


def test_solver_raises_when_not_converged():
    matrix = make_matrix_with_eigenvalues(np.linspace(1.0, 0.9, 300))
    with pytest.raises(ArithmeticError, match="converged"):
        leading_eigenpairs(lambda block: matrix @ block, 300, 4, max_iterations=2)


def test_minres_solves_batched_indefinite_systems():
    matrix = make_matrix_with_eigenvalues(np.arange(1.0, 13))
    shifts = np.array([0.0, 4.5, 20.0])
    rhs = np.random.default_rng(2).standard_normal((12, 3)) * [1, 1, 0]
    solutions = minres(
        lambda block: matrix @ block - block * shifts, rhs, steps=40, reduction=1e-13
    )
    np.testing.assert_allclose(matrix @ solutions - solutions * shifts, rhs, atol=1e-10)


def test_whitening_matches_dense_solver_with_large_offset(spark):
    samples = np.random.default_rng(3).integers(-50, 50, (300, 24)) * np.arange(1, 25)
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, enumerate((samples + 1e12).tolist())
    ).repartition(3)
    model = whitening.fit(embeddings_df, components=5)
    centred = samples - samples.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., :-6:-1] for part in np.linalg.eigh(centred.T @ centred / 300)
    )
    whitened = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(whitening.whiten(embeddings_df, model))
        ]
    )
    signs = np.sign((eigenvectors * model.components).sum(axis=0))
    np.testing.assert_allclose(
        whitened, centred @ eigenvectors * signs / np.sqrt(eigenvalues), atol=1e-10
    )
    np.testing.assert_allclose(
        model.explained, eigenvalues / centred.var(axis=0).sum(), rtol=1e-12
    )
    assert whitening.identity_error(embeddings_df, model) < 1e-12
    assert whitening.identity_error(embeddings_df.filter("vec_id < 20"), model) > 0.1


def test_invalid_embeddings_are_excluded_from_fit_and_whitened_to_null(spark):
    valid = [[1.0, 7.0, 0.0], [1.0, 7.0, 0.0], [5.0, 7.0, 0.0], [5.0, 7.0, 0.0]]
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [float("nan"), 1.0, 1.0],
        [float("-inf"), 1.0, 1.0],
        [1.0, 2.0],
    ]
    rows = [
        (vec_id, vector, "mine", None)
        for vec_id, vector in enumerate(invalid[:3] + valid + invalid[3:])
    ]
    embeddings_df = table(spark, f"{EMBEDDINGS_SCHEMA}, vector string, block int", rows)
    model = whitening.fit(embeddings_df)
    assert (model.count, model.variances.tolist()) == (4, [pytest.approx(4.0)])
    whitened_df = whitening.whiten(embeddings_df, model)
    expected = (
        [None] * 3 + [pytest.approx([sign]) for sign in (-1, -1, 1, 1)] + [None] * 3
    )
    assert collect_sorted_rows(whitened_df) == [
        (vec_id, vector, "mine", None) for vec_id, vector in enumerate(expected)
    ]


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_zero_variance_yields_no_components(spark, tmp_path, copies):
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, [(None, [0.1, 0.7])] * copies)
    model = whitening.fit(embeddings_df)
    assert (
        model.count,
        len(model.variances),
        whitening.identity_error(embeddings_df, model),
    ) == (copies, 0, 0.0)
    assert [
        row.embedding for row in whitening.whiten(embeddings_df, model).collect()
    ] == [[]] * copies
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_whitened_embeddings_match_numpy_reference(spark, small_data):
    ids, vectors = zip(
        *collect_sorted_rows(
            queries.read_table(spark, small_data, "embeddings"), "vec_id", "embedding"
        )
    )
    quantized = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    scaled_deviations = len(quantized) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations / len(quantized)
    eigenvalues, eigenvectors = (
        part[..., :-33:-1]
        for part in np.linalg.eigh(centred.T @ centred / len(quantized))
    )

    result = (
        queries.whitened_embeddings(spark, small_data)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 32)
        for name in result.column_names
    }
    expected = centred @ eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign((expected * actual["whitened"]).sum(axis=0)),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues / centred.var(axis=0).sum(), rtol=1e-12
    )
    assert actual["vec_id"][:, 0].tolist() == list(ids) and actual["component"][
        0
    ].tolist() == list(range(1, 33))
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert actual["identity_error"].max() < 1e-12
