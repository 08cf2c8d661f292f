import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tabml.operators.blocks import wide_sum
from tabml.operators.indicators import category_values, fit_logistic_wide, leading_components, pack_wide_rows
from tabml.plans import tracks


def _wide_matrix(spark, df, numbers, categories):
    """The whole matrix that the operators never build, and the same rows as blocks."""
    values = category_values(df, categories)
    place = {(r["column_name"], r["value"]): r["position"] for r in values.collect()}
    assert sorted(place.values()) == list(range(len(place)))
    rows = df.collect()
    x = np.zeros((len(rows), len(numbers) + len(place)))
    for i, r in enumerate(rows):
        x[i, : len(numbers)] = [r[c] for c in numbers]
        for c in categories:
            if r[c] is not None:
                x[i, len(numbers) + place[c, str(r[c])]] = 1
    return x, rows, len(place), pack_wide_rows(df, [F.col(c) for c in numbers], categories, values, F.col("y"))


@pytest.fixture(scope="module")
def made_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(1.0, float(rng.normal()), int(rng.zipf(1.5) % 90), None if i % 17 == 0 else f"g{i % 4}", int(rng.random() < 0.4)) for i in range(400)]
    return spark.createDataFrame(rows, "one double, a double, artist long, genre string, y int").repartition(3).cache()


def test_wide_logistic_fit_equals_newton_on_the_whole_matrix(spark, made_rows):
    x, rows, n_values, blocks = _wide_matrix(spark, made_rows, ["one", "a"], ["artist", "genre"])
    y = np.array([r["y"] for r in rows])
    mask = np.ones(x.shape[1])
    mask[0] = 0
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(mask), x.T @ (p - y) + mask * w)
    assert np.abs(fit_logistic_wide(blocks, 2, n_values) - w).max() < 1e-7


def test_leading_components_equal_the_whole_decomposition(spark, made_rows):
    x, _, n_values, blocks = _wide_matrix(spark, made_rows, ["one", "a"], ["artist", "genre"])
    values, vectors = np.linalg.eigh(np.cov(x.T))
    mean, components, variances, total = leading_components(blocks, 2, n_values, 6)
    assert mean == pytest.approx(x.mean(axis=0))
    assert variances == pytest.approx(values[::-1][:6], rel=1e-9)
    assert total == pytest.approx(values.sum())
    assert np.abs((components * vectors[:, ::-1][:, :6]).sum(axis=0)) == pytest.approx(np.ones(6), abs=1e-6)
    assert (components[np.abs(components).argmax(axis=0), np.arange(6)] > 0).all()


def test_a_hundred_thousand_values(spark):
    df = spark.range(100_000).select(F.lit(1.0).alias("one"), F.col("id").alias("artist"), (F.col("id") % 2).alias("y"))
    values = category_values(df, ["artist"])
    w = fit_logistic_wide(pack_wide_rows(df, [F.col("one")], ["artist"], values, F.col("y")), 1, 100_000)
    assert abs(w[0]) < 1e-6  # half of the labels are 1, and each value's weight solves w = 1 - p
    assert np.abs(w[1:]) == pytest.approx(np.full(100_000, 0.4010581), abs=1e-6)


def test_track_reports(spark, sf001):
    report = tracks.track_popularity_report(spark, sf001).first()
    assert report["n_test"] == int(0.2 * (report["n_train"] + report["n_test"]) + 0.5)
    assert report["log_loss"] > 0
    variances = tracks.track_components_export(spark, sf001).orderBy("component").collect()
    assert [r["component"] for r in variances] == list(range(1, 21))
    scores = spark.read.parquet(spark.conf.get("spark.tabml.output.dir") + "/track_component_scores")
    spread = scores.select(F.var_samp("PC1"), F.var_samp("PC20"), F.avg("PC1")).first()
    assert spread[0] == pytest.approx(variances[0]["explained_variance"], rel=1e-6)
    assert spread[1] == pytest.approx(variances[19]["explained_variance"], rel=1e-6)
    assert spread[2] == pytest.approx(0, abs=1e-9)


def test_wide_sums_are_added_up_by_tasks(spark):
    class Counted:
        """A number that knows how often the driver added to it."""

        def __init__(self, value, on_driver=0):
            self.value, self.on_driver = value, on_driver

        def __add__(self, other):
            here = int(TaskContext.get() is None)
            return Counted(self.value + other.value, self.on_driver + other.on_driver + here)

    for parts in (1, 12, 40):
        found = wide_sum(spark.sparkContext.parallelize(range(30), parts), Counted)
        assert (found.value, found.on_driver) == (435, 0)
