"""Iterative fits and whole reports against NumPy on the same rows."""

import numpy as np
import pytest

from tabml.operators.blocks import pack_blocks
from tabml.operators.clustering import kmeans_runs
from tabml.plans import housing
from tabml.sources.tables import current_blocks


def check_laws(x, centres, sizes, inertia):
    d2 = ((x[:, None] - centres[None]) ** 2).sum(2)
    nearest = d2.argmin(1)
    assert np.bincount(nearest, minlength=len(centres)).tolist() == list(sizes) and min(sizes) > 0
    assert inertia == pytest.approx(d2.min(1).sum())
    for c, centre in enumerate(centres):
        assert np.abs(x[nearest == c].mean(0) - centre).max() <= 1e-4


def test_kmeans_runs_keep_their_laws_and_leave_out_missing_rows(spark):
    x = np.random.default_rng(3).normal(size=(400, 2)).round(3)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(x)] + [(900, None, 1.0), (901, 1.0, float("nan"))], "id long, a double, b double")
    fits = kmeans_runs(df, "id", ["a", "b"], 6, [1, 2, 3])
    again = kmeans_runs(df.repartition(5), "id", ["a", "b"], 6, [1, 2, 3])
    for fit, other in zip(fits, again, strict=True):
        check_laws(x, fit.centres, fit.sizes, fit.inertia)
        assert np.allclose(fit.centres, other.centres)
    assert kmeans_runs(df.where("id > 899"), "id", ["a", "b"], 6, [1]) == []


def test_kmeans_with_fewer_points_than_clusters_ends(spark):
    df = spark.createDataFrame([(i, float(i % 2)) for i in range(10)], "id long, a double")
    (fit,) = kmeans_runs(df, "id", ["a"], 4, [1])
    assert fit.inertia == 0 and fit.sizes.sum() == 10 and fit.rounds < 10


def house_arrays(spark, sf001, columns):
    pdf = current_blocks(spark, sf001).toPandas().sort_values("block_id")
    return pdf, pdf[list(columns)].astype(float)


def test_reconstruction_error_equals_a_second_pass(spark, sf001):
    got = {r["k"]: r for r in housing.pca_reconstruction_error(spark, sf001).collect()}
    blocks, cols, _ = housing._filled_blocks(spark, sf001)
    x = np.array(blocks.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)]).toPandas(), dtype=float)
    x = x - x.mean(0)
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    for k in (1, 3, 7):
        rest = x - (u[:, :k] * s[:k]) @ vt[:k]
        assert got[k]["mse"] == pytest.approx(np.mean(rest**2), rel=1e-6)
        assert got[k]["r2"] == pytest.approx(1 - (rest**2).sum() / (x**2).sum())
