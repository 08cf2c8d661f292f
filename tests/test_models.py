import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators import pca
from tabml.operators.blocks import pack_blocks
from tabml.operators.clustering import kmeans_plus_plus, lloyd, nearest_centre
from tabml.operators.linear import gram, gradient_descent, solve_normal_equations
from tabml.operators.supervised import fit_least_squares, fit_logistic


def _frame(spark, x, y):
    cols = [f"x{j}" for j in range(x.shape[1])]
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, ", ".join(["id long", *[f"{c} double" for c in cols], "y double"])), cols


def _standardised(x):
    m, s = x.mean(axis=0), x.std(axis=0)
    s[s == 0] = 1.0
    return np.hstack([np.ones((len(x), 1)), (x - m) / s])


def test_least_squares_matches_lstsq(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) * [1, 10, 100] + [5, -3, 1000]
    y = x @ [1.5, -2.0, 0.03] + rng.normal(size=200)
    df, cols = _frame(spark, x, y)
    model = fit_least_squares(df.repartition(3), cols, "y")
    expected, *_ = np.linalg.lstsq(_standardised(x), y, rcond=None)
    assert np.allclose(model.coef, expected, atol=1e-9)


def test_singular_design_uses_small_ridge(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=30)
    x = np.column_stack([a, a])  # identical columns
    y = 2 * a + 1
    df, cols = _frame(spark, x, y)
    design = [F.lit(1.0), F.col("x0"), F.col("x1")]
    w, ridge = solve_normal_equations(gram(df, design, F.col("y")))
    xx = np.column_stack([np.ones(30), x])
    lam = 1e-8 * np.mean(np.diag(xx.T @ xx))
    assert ridge
    assert np.allclose(w, np.linalg.solve(xx.T @ xx + lam * np.eye(3), xx.T @ y))


def test_gradient_descent_matches_loop(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([np.ones(50), rng.normal(size=(50, 2))])
    y = x @ [1.0, 2.0, -1.0]
    df, cols = _frame(spark, x[:, 1:], y)
    g = gram(df, [F.lit(1.0), F.col("x0"), F.col("x1")], F.col("y"))
    got = gradient_descent(g, 300, 0.01).weights
    w = np.zeros(3)
    for _ in range(300):
        w = w - 0.01 * (2 / 50) * x.T @ (x @ w - y)
    assert np.allclose(got, w)


def test_logistic_descent_matches_loop(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 2))
    y = (x[:, 0] + 0.5 * rng.normal(size=80) > 0).astype(float)
    df, cols = _frame(spark, x, y)
    model = fit_logistic(df.repartition(3), cols, "y", solver="descent", epochs=200, lr=0.1, l2=1.0)
    z = _standardised(x)
    w = np.zeros(3)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(z @ w)))
        g = z.T @ (p - y) / 80 + (1.0 / 80) * np.r_[0.0, w[1:]]
        w = w - 0.1 * g
    assert np.allclose(model.coef, w, atol=1e-10)


def test_logistic_newton_reaches_stationary_point(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(150, 3))
    y = (x @ [1.0, -1.0, 0.5] + rng.normal(size=150) > 0).astype(float)
    df, cols = _frame(spark, x, y)
    model = fit_logistic(df, cols, "y", solver="newton", l2=1.0)
    z = _standardised(x)
    w = np.array(model.coef)
    p = 1 / (1 + np.exp(-(z @ w)))
    grad = z.T @ (p - y) / 150 + (1.0 / 150) * np.r_[0.0, w[1:]]
    assert np.max(np.abs(grad)) < 1e-10


def test_pca_matches_eigh_and_six_points(spark):
    six = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (1.0, 0.0), (4.0, 2.0), (4.0, 4.0), (4.0, 0.0)], "x double, y double")
    model = pca.fit_pca(six, [F.col("x"), F.col("y")])
    assert list(model.variances) == pytest.approx([3.2, 2.7])
    rng = np.random.default_rng(6)
    x = rng.normal(size=(100, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    cols = [F.col(c) for c in "abcd"]
    model = pca.fit_pca(df, cols)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    assert np.allclose(model.variances, vals[::-1])
    for j in range(4):
        v = vecs[:, ::-1][:, j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(model.components[j], v, atol=1e-8)
    back = df.select(*model.reconstruction(cols)).collect()
    assert np.allclose(np.array(back), x)


def test_nearest_centre_ties_to_lowest(spark):
    df = spark.createDataFrame([(0.0,)], "x double")
    idx, d2 = nearest_centre(["x"], [[1.0], [-1.0], [5.0]])
    r = df.select(idx.alias("i"), d2.alias("d")).first()
    assert (r.i, r.d) == (0, 1.0)


def test_kmeans_laws(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(loc=c, size=(40, 2)) for c in ([0, 0], [5, 5], [0, 6])])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "id long, a double, b double")
    start = kmeans_plus_plus(df, "id", ["a", "b"], 3, seed=1)
    assert len({k for k, _ in start}) == 3
    assert start == kmeans_plus_plus(df, "id", ["a", "b"], 3, seed=1)
    centres, _ = lloyd(df, ["a", "b"], [c for _, c in start], key="id")
    labels = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    for k in range(3):
        assert (labels == k).any()
        assert np.allclose(centres[k], x[labels == k].mean(axis=0), atol=1e-4)


def test_kmeans_leaves_out_rows_with_missing_features(spark):
    rows = [(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 9.0, 9.0), (4, 9.0, 8.0), (5, None, 1.0), (6, float("nan"), 1.0), (7, None, None)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    start = kmeans_plus_plus(df, "id", ["a", "b"], 4, seed=1)
    assert sorted(k for k, _ in start) == [1, 2, 3, 4]
    centres, rounds = lloyd(df, ["a", "b"], [[0.0, 0.0], [9.0, 9.0]], key="id")
    assert centres.tolist() == [[0.0, 0.5], [9.0, 8.5]] and rounds < 5
    idx, d2 = nearest_centre(["a", "b"], centres.tolist())
    found = {r.id: (r.i, r.d) for r in df.select("id", idx.alias("i"), d2.alias("d")).collect()}
    assert found == {1: (0, 0.25), 2: (0, 0.25), 3: (1, 0.25), 4: (1, 0.25), 5: (None, None), 6: (None, None), 7: (None, None)}


def test_large_partitions_hold_several_blocks(spark):
    df = spark.range(25_000).repartition(1).select(F.col("id").cast("double").alias("x"), "id")
    blocks = pack_blocks(df, [F.col("x")], key=F.col("id"), block_bytes=240_000).collect()
    assert len(blocks) > 1
    assert sorted(v for b in blocks for v in b["x"][:, 0]) == list(range(25_000))
    assert all((b["x"][:, 0] == b["k"]).all() for b in blocks)
