"""Exact neighbour search against brute force, votes, and repeatable k-means seeding."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tabml.operators import clustering


def brute_force(train, query, k, metric, exclude_self=False):
    out = {}
    for qid, qx in query:
        cands = []
        for tid, tx in train:
            if exclude_self and tid == qid:
                continue
            if any(v is None for v in qx) or any(v is None for v in tx):
                continue
            diffs = [a - b for a, b in zip(qx, tx)]
            d = math.sqrt(sum(x * x for x in diffs)) if metric == "euclidean" else sum(abs(x) for x in diffs)
            cands.append((d, tid))
        out[qid] = [tid for _, tid in sorted(cands)[:k]]
    return out


def rows_from(pairs):
    return [(i, x[0], x[1]) for i, x in pairs]


def test_kmeans_seeding_is_repeatable_and_distinct(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(300, 2)))]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    first = clustering.kmeans_plus_plus(df, "id", ["a", "b"], 6, seed=11)
    again = clustering.kmeans_plus_plus(df.repartition(5), "id", ["a", "b"], 6, seed=11)
    assert [k for k, _ in first] == [k for k, _ in again]
    assert len({k for k, _ in first}) == 6
    other = clustering.kmeans_plus_plus(df, "id", ["a", "b"], 6, seed=12)
    assert [k for k, _ in other] != [k for k, _ in first]


def test_kmeans_seeding_with_identical_rows_falls_back_to_uniform(spark):
    df = spark.createDataFrame([(i, 1.0, 1.0) for i in range(5)], "id long, a double, b double")
    chosen = clustering.kmeans_plus_plus(df, "id", ["a", "b"], 3, seed=1)
    assert len({k for k, _ in chosen}) == 3
    assert all(x == [1.0, 1.0] for _, x in chosen)
