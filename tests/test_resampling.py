"""Resampling intervals against plain resampling, and the comparison of stored versions."""

import numpy as np
import pytest

from tabml.operators.resampling import mean_intervals
from tabml.operators.supervised import FittedModel


def test_interval_equals_plain_resampling(spark):
    rng = np.random.default_rng(3)
    values = {"even": rng.normal(5.0, 2.0, 800), "skewed": rng.exponential(1.0, 800) ** 2}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("same", 1.5)] * 3 + [("same", None), ("broken", float("nan")), ("broken", 1.0)]
    out = mean_intervals(spark.createDataFrame(rows, "g string, v double"), "g", "v", 10_000, seed=1)
    for g, vs in values.items():
        means = rng.choice(vs, (20_000, len(vs))).mean(axis=1)
        low, high = np.quantile(means, [0.025, 0.975])
        n, mean, got_low, got_high = out[g]
        assert n == len(vs) and mean == pytest.approx(vs.mean())
        assert abs(got_low - low) < 0.05 * (high - low) and abs(got_high - high) < 0.05 * (high - low)
    assert out["same"] == (3, 1.5, 1.5, 1.5)
    assert out["broken"][2:] == (None, None)
    assert mean_intervals(spark.createDataFrame([], "g string, v double"), "g", "v", 10, seed=1) == {}


@pytest.mark.parametrize("medians", [(1.0, 7.0), None])
def test_arrays_score_as_columns_do(spark, medians):
    model = FittedModel("linear", "y", ("a", "b"), (0.5, 2.0, -3.0), (1.0, 4.0), (2.0, 0.0), medians)
    rows = [(1.5, 2.0), (None, 3.0), (float("nan"), None), (-4.0, 1e9)]
    df = spark.createDataFrame(rows, "a double, b double")
    columns = {c: np.array([np.nan if r[i] is None else r[i] for r in rows]) for i, c in enumerate("ab")}
    assert model.score_arrays(columns).tolist() == [r[0] for r in df.select(model.score()).collect()]
