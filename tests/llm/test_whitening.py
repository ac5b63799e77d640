import math

import numpy as np
import pytest

from backbeat.llm.whitening import Moments, leading_eigenpairs, run_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, id string, vector int"


def matrices():
    random = np.random.default_rng(2)
    a = random.standard_normal((40, 40))
    yield a @ a.T
    yield np.eye(12)
    yield np.diag([5.0, 5.0, 5.0, 1.0, 1.0, 0.0])
    low = random.standard_normal((30, 3))
    yield low @ low.T
    q, _ = np.linalg.qr(random.standard_normal((60, 60)))
    yield q @ np.diag(np.concatenate([1 + 1e-9 * np.arange(10), np.linspace(0, 0.5, 50)])) @ q.T
    yield 1e-30 * (a @ a.T)
    yield 1e30 * np.diag([1.0, 2.0])
    yield np.array([[3.0]])
    yield np.zeros((3, 3))
    yield np.kron(np.eye(4), np.array([[2.0, 1.0], [1.0, 2.0]]))


@pytest.mark.parametrize("matrix", list(matrices()))
@pytest.mark.parametrize("many", [1, 4, 32])
def test_eigenpairs_hold(matrix, many):
    values, vectors = leading_eigenpairs(matrix, many)
    scale = max(np.abs(matrix).max(), 1e-300)
    many = min(many, len(matrix))
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:many] / scale, atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(many), atol=1e-11)
    assert np.allclose(vectors @ (matrix / scale), values[:, None] / scale * vectors, atol=1e-11)


def test_moments_merge_without_losing_digits():
    rows = np.random.default_rng(4).integers(-9, 9, (1000, 5)) + 10**9
    whole = Moments.of(rows[:1])
    for start, end in ((1, 2), (2, 500), (500, 1000)):
        whole = whole.plus(Moments.of(rows[start:end]))
    assert whole.sums.tolist() == rows.sum(axis=0).tolist()
    centred = (rows - 10**9).astype(float)
    assert np.allclose(whole.products / 1000, np.cov(centred.T, bias=True), rtol=1e-6, atol=1e-6)


def expected(vectors):
    """Whitening by library routines, and exact deviations in plain integers."""
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[c - s / n for c, s in zip(row, sums)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return deviations, centred @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_equals_library_routines_and_skips_broken_vectors(spark, tmp_path):
    random = np.random.default_rng(6)
    vectors = (random.standard_normal((400, 6)) @ random.standard_normal((6, 6))).tolist()
    vectors += [vectors[0]] * 200
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    broken = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5, [1.0] * 7]
    rows += [(1000 + i, v, "x", None) for i, v in enumerate(broken)]
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(f"{tmp_path}/embeddings")

    got = run_whitening(spark, str(tmp_path)).collect()
    deviations, whitened, explained = expected(vectors)
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in range(600) for c in range(1, 7)]
    found = np.zeros((600, 6))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (600, deviations[r.vec_id])
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.allclose(found * signs, whitened, atol=1e-8)


def test_large_deviations_stay_exact(spark):
    vectors = [[2.0**30, -1.0], [0.5, 3.0], [-(2.0**30), 7.0]]
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "i long, v array<float>"), "i", "v")
    assert [int(r.deviation) for r in found.rows.orderBy("i").collect()] == expected(vectors)[0]


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [math.nan])]):
        found = whiten(spark.createDataFrame(rows, "i long, v array<float>"), "i", "v")
        assert (found.rows.count(), found.n) == (0, 0)
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "i long, v array<double>"), "i", "v")
    assert [(r.i, int(r.deviation), r.whitened) for r in found.rows.collect()] == [(1, 0, []), (1, 0, [])]
    assert (found.n, found.explained) == (2, [])
