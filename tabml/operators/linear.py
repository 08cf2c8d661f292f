"""Least squares from one distributed Gram aggregate.

X'X, X'y, y'y and n are summed map-side in a single scan; the d x d solve happens on the
driver. Gradient descent on squared error needs nothing else, so any number of epochs
costs that same single scan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.session import ship_package

log = logging.getLogger(__name__)

# Up to this many design columns the Gram entries are JVM aggregate expressions;
# beyond it each partition multiplies its block with NumPy.
NARROW_DESIGN = 24
RIDGE_SCALE = 1e-8


@dataclass
class Gram:
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: int


def gram(df: DataFrame, design: Sequence[Column], target: Column) -> Gram:
    """X'X, X'y, y'y and n over the rows of df, for the given design columns."""
    d = len(design)
    if d <= NARROW_DESIGN:
        base = df.select(*[c.alias(f"x{i}") for i, c in enumerate(design)], target.alias("y"))
        aggs = [F.count("*").alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
        for i in range(d):
            aggs.append(F.sum(F.col(f"x{i}") * F.col("y")).alias(f"b{i}"))
            for j in range(i, d):
                aggs.append(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"a{i}_{j}"))
        row = base.agg(*aggs).first()
        xtx = np.zeros((d, d))
        xty = np.zeros(d)
        for i in range(d):
            xty[i] = row[f"b{i}"] or 0.0
            for j in range(i, d):
                xtx[i, j] = xtx[j, i] = row[f"a{i}_{j}"] or 0.0
        return Gram(xtx, xty, float(row["yy"] or 0.0), int(row["n"]))
    return _wide_gram(df, design, target)


def _wide_gram(df: DataFrame, design: Sequence[Column], target: Column) -> Gram:
    d = len(design)
    ship_package(df.sparkSession)
    base = df.select(F.array(*[c.cast("double") for c in design]).alias("x"), target.cast("double").alias("y"))

    def partial(batches):
        xtx = np.zeros((d + 1, d + 1))
        count = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            y = pdf["y"].to_numpy(dtype=float)
            z = np.hstack([x, y[:, None]])
            xtx += z.T @ z
            count += len(pdf)
        ii, jj = np.triu_indices(d + 1)
        yield pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "v": xtx[ii, jj]})
        yield pd.DataFrame({"i": [-1], "j": [-1], "v": [float(count)]})

    sums = base.mapInPandas(partial, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    full = np.zeros((d + 1, d + 1))
    n = 0
    for r in sums.collect():
        if r["i"] < 0:
            n = int(r["v"])
        else:
            full[r["i"], r["j"]] = full[r["j"], r["i"]] = r["v"]
    return Gram(full[:d, :d], full[:d, d], float(full[d, d]), n)


def solve_normal_equations(g: Gram, ridge_scale: float = RIDGE_SCALE) -> tuple[np.ndarray, bool]:
    """Solve X'X w = X'y. A rank-deficient system gets lambda*I added, lambda being
    ridge_scale times the mean diagonal (intercept included). Returns (w, ridge_used)."""
    a = g.xtx
    d = a.shape[0]
    if d == 0:
        return np.zeros(0), False
    if np.linalg.matrix_rank(a) == d:
        return np.linalg.solve(a, g.xty), False
    lam = ridge_scale * float(np.mean(np.diag(a)))
    return np.linalg.solve(a + lam * np.eye(d), g.xty), True


@dataclass
class GradientDescentResult:
    weights: np.ndarray
    final_loss: float
    history: list[tuple[int, float]] = field(default_factory=list)


def squared_loss(g: Gram, w: np.ndarray) -> float:
    """Mean squared error of weights w from the Gram statistics."""
    return float((w @ g.xtx @ w - 2.0 * w @ g.xty + g.yty) / g.n)


def gradient_descent(g: Gram, epochs: int, lr: float, log_every: int = 100) -> GradientDescentResult:
    """Exactly `epochs` full-batch steps w -= lr * (2/n) X'(Xw - y) from w = 0."""
    w = np.zeros(g.xtx.shape[0])
    history = []
    for step in range(epochs):
        if log_every and step % log_every == 0:
            loss = squared_loss(g, w)
            history.append((step, loss))
            log.info("step %d loss %.6f", step, loss)
        w = w - lr * (2.0 / g.n) * (g.xtx @ w - g.xty)
    return GradientDescentResult(w, squared_loss(g, w), history)


def linear_predict(design: Sequence[Column], weights: Sequence[float]) -> Column:
    """X . w as one expression."""
    out = F.lit(0.0)
    for c, w in zip(design, weights, strict=True):
        out = out + c * F.lit(float(w))
    return out
