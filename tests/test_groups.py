"""Models per group against NumPy on each group's rows."""

import datetime as dt

import numpy as np
import pytest
from tabml.operators.clustering import nearest_centre


def fit(x, y):
    """Medians, means, deviations and weights of one group."""
    x = np.array(x, float)
    present = ~np.isnan(x)
    medians = np.array([np.median(c[p]) if p.any() else 0.0 for c, p in zip(x.T, present.T)])
    x = np.where(present, x, medians)
    mean, std = x.mean(0), x.std(0)
    std[std == 0] = 1
    design = np.hstack([np.ones((len(x), 1)), (x - mean) / std])
    a = design.T @ design
    if np.linalg.matrix_rank(a) < len(a):
        a += 1e-8 * np.diag(a).mean() * np.eye(len(a))
    return medians, mean, std, np.linalg.solve(a, design.T @ np.array(y, float))


def predict(model, x):
    medians, mean, std, w = model
    x = np.array(x, float)
    return w[0] + (np.where(np.isnan(x), medians, x) - mean) / std @ w[1:]


def errors(y, p):
    y = np.array(y, float)
    sse, sst = ((y - p) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    return sse / len(y), 1 - sse / sst if sst else float(sse == 0)


def test_nearest_centre_of_incomplete_rows_is_null(spark):
    rows = spark.createDataFrame([(0.0, 0.0), (2.0, 2.0), (1.0, 1.0), (None, 1.0), (1.0, float("nan"))], "a double, b double")
    index, distance = nearest_centre(["a", "b"], [[0.0, 0.0], [2.0, 2.0]])
    assert [tuple(r) for r in rows.select(index, distance).collect()] == [(0, 0.0), (1, 0.0), (0, 2.0), (None, None), (None, None)]
