import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators import clustering
from tabml.operators.metrics import (
    classification_report,
    cluster_indices,
    purity_and_ari,
    regression_metrics,
    roc_auc,
    roc_curve,
)

SIX = [(0, 1.0, 2.0, 0), (1, 1.0, 4.0, 0), (2, 1.0, 0.0, 0), (3, 4.0, 2.0, 1), (4, 4.0, 4.0, 1), (5, 4.0, 0.0, 1)]


def test_binary_counts_and_rates(spark):
    df = spark.createDataFrame(list(zip([0, 1, 1, 0, 1], [0.0, 1.0, 0.0, 0.0, 1.0])), "y int, p double")
    r = classification_report(df, "y", "p", with_auc=False, with_log_loss=False).first()
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 0, 1, 2)
    assert r.accuracy == pytest.approx(0.8)
    assert r.precision == pytest.approx(1.0)
    assert r.recall == pytest.approx(2 / 3)
    assert r.f1 == pytest.approx(0.8)


def test_auc_ties_take_average_rank(spark):
    for labels in ([0, 1], [1, 0]):
        df = spark.createDataFrame([(0.5, y) for y in labels], "s double, y int")
        assert roc_auc(df, "s", "y").first().auc == pytest.approx(0.5)


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(1)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < 0.4).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int").repartition(4)
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert roc_auc(df, "s", "y").first().auc == pytest.approx(brute)
    curve = {r.threshold: (r.tp, r.fp) for r in roc_curve(df, "s", "y").collect()}
    t = float(np.unique(s)[5])
    assert curve[t] == (int((pos >= t).sum()), int((neg >= t).sum()))
    assert curve[float("inf")] == (0, 0)


def test_auc_absent_class_is_zero(spark):
    df = spark.createDataFrame([(0.2, 1), (0.7, 1)], "s double, y int")
    assert roc_auc(df, "s", "y").first().auc == 0.0


def test_r2_constant_target(spark):
    exact = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    off = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "y double, p double")
    assert regression_metrics(exact, "y", "p").first().r2 == 1.0
    assert regression_metrics(off, "y", "p").first().r2 == 0.0


def test_six_point_cluster_indices(spark):
    df = spark.createDataFrame(SIX, "id long, x double, y double, c int")
    r = cluster_indices(df, "c", ["x", "y"])
    assert r["inertia"] == pytest.approx(16.0)
    assert r["davies_bouldin"] == pytest.approx(8 / 9)
    assert r["calinski_harabasz"] == pytest.approx(3.375)
    s = clustering.silhouette(df, "id", F.col("c"), ["x", "y"])
    assert s["silhouette"] == pytest.approx(0.287141, abs=1e-6)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 3))
    c = rng.integers(0, 4, size=120)
    c[0] = 3
    c[1:] = np.where(c[1:] == 3, 2, c[1:])  # cluster 3 has a single member
    rows = [(i, int(c[i]), *map(float, x[i])) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, c int, a double, b double, d double")
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(120):
        own = c == c[i]
        a = dist[i, own].sum() / (own.sum() - 1) if own.sum() > 1 else 0.0
        b = min(dist[i, c == k].mean() for k in set(c) if k != c[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    got = clustering.silhouette(df, "id", F.col("c"), ["a", "b", "d"])["silhouette"]
    assert got == pytest.approx(float(np.mean(s)))


def test_purity_ari(spark):
    same = spark.createDataFrame([(1, 1), (1, 1), (1, 1)], "t int, p int")
    assert purity_and_ari(same, F.col("t"), F.col("p"))["ari"] == 0.0
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (1, 2)]
    df = spark.createDataFrame(rows, "t int, p int")
    r = purity_and_ari(df, F.col("t"), F.col("p"))
    assert r["purity"] == pytest.approx(5 / 6)
    # pair counting by hand: index = 1 + 1 = 2; sum_a = 1+3+0 = 4; sum_b = 3+3 = 6; pairs = 15
    expected = (2 - 4 * 6 / 15) / ((4 + 6) / 2 - 4 * 6 / 15)
    assert r["ari"] == pytest.approx(expected)


def test_silhouette_sends_one_row_per_left_row():
    import pandas as pd

    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(40, 3)), np.full((5, 3), 7.1)])
    c = np.arange(45) % 6
    part = pd.DataFrame({"id": np.arange(45), "c": c, "x": list(x)})
    out = clustering._distance_sums(6)(part, part)
    d = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    assert len(out) == 45
    assert np.allclose(np.vstack(out["sums"]), np.stack([d[:, c == j].sum(1) for j in range(6)], 1), atol=1e-12)


def test_silhouette_of_equal_rows_is_zero(spark):
    df = spark.createDataFrame([(i, i % 2, 0.1, 0.7) for i in range(9)], "id long, c int, a double, b double")
    assert clustering.silhouette(df, "id", F.col("c"), ["a", "b"])["silhouette"] == 0


def test_silhouette_copies_rows_few_times(spark, monkeypatch):
    monkeypatch.setattr(clustering, "TILE_ROWS", 5)
    parts = []
    tiled = clustering.tiled
    monkeypatch.setattr(clustering, "tiled", lambda *args: parts.append(args[6] / args[8]) or tiled(*args))
    df = spark.createDataFrame([(i, i % 2, float(i % 7)) for i in range(120)], "id long, c int, a double")
    clustering.silhouette(df, "id", F.col("c"), ["a"])
    assert parts[0] <= 6


def test_kmeans_passes_hold_little_beside_a_block():
    import tracemalloc

    x = np.random.default_rng(8).random((60_000, 7))
    block = {"x": x, "k": np.arange(len(x))}
    tracemalloc.start()
    clustering._run_sums(block, x[:12])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16_000_000
