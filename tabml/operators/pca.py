"""Principal components from one distributed covariance aggregate.

Means come from one aggregate, the Gram matrix of centred values from a second (JVM
expressions for narrow data, per-partition NumPy blocks for wide); the d x d
eigendecomposition runs on the driver. Components are unit eigenvectors of the sample
covariance by descending eigenvalue, each signed so its largest-magnitude loading is
positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.operators.linear import gram


@dataclass
class PCAModel:
    mean: np.ndarray
    components: np.ndarray  # k x d
    variances: np.ndarray  # k eigenvalues
    all_variances: np.ndarray  # every eigenvalue, descending
    n: int
    total_variance: float  # sum of the features' sample variances

    @property
    def singular_values(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.variances, 0.0) * (self.n - 1))

    def truncate(self, k: int) -> "PCAModel":
        return PCAModel(self.mean, self.components[:k], self.variances[:k], self.all_variances, self.n, self.total_variance)

    def scores(self, cols: Sequence[Column]) -> list[Column]:
        """Score j = (x - mean) . component j, as expressions."""
        centred = [c - F.lit(float(m)) for c, m in zip(cols, self.mean, strict=True)]
        out = []
        for comp in self.components:
            s = F.lit(0.0)
            for c, v in zip(centred, comp):
                s = s + c * F.lit(float(v))
            out.append(s)
        return out

    def reconstruction(self, cols: Sequence[Column]) -> list[Column]:
        """scores . components + mean, per feature."""
        sc = self.scores(cols)
        out = []
        for i, m in enumerate(self.mean):
            r = F.lit(float(m))
            for j, s in enumerate(sc):
                r = r + s * F.lit(float(self.components[j, i]))
            out.append(r)
        return out


def covariance(df: DataFrame, cols: Sequence[Column]) -> tuple[np.ndarray, np.ndarray, int]:
    """(mean, sample covariance, n) of the given columns."""
    row = df.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(row["n"])
    mean = np.array([float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))])
    centred = [c - F.lit(float(m)) for c, m in zip(cols, mean)]
    g = gram(df, centred, F.lit(0.0))
    cov = g.xtx / max(n - 1, 1)
    return mean, cov, n


def fit_pca(df: DataFrame, cols: Sequence[Column], k: int | None = None) -> PCAModel:
    mean, cov, n = covariance(df, cols)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.maximum(values[order], 0.0)
    vectors = vectors[:, order].T
    for j in range(len(vectors)):
        top = int(np.argmax(np.abs(vectors[j])))
        if vectors[j, top] < 0:
            vectors[j] = -vectors[j]
    d = len(cols)
    k = d if k is None else min(k, d)
    return PCAModel(mean, vectors[:k], values[:k], values, n, float(np.trace(cov)))


def explained_table(model: PCAModel, total_variance: float | None = None) -> list[tuple[int, float, float, float]]:
    """(component, variance, ratio, cumulative ratio) for the model's components; the ratio
    divides by the total sample variance of the data given (default: the fitted data)."""
    total = model.total_variance if total_variance is None else total_variance
    rows = []
    cum = 0.0
    for j, v in enumerate(model.variances):
        ratio = float(v) / total if total > 0 else 0.0
        cum += ratio
        rows.append((j + 1, float(v), ratio, cum))
    return rows


def select_k(model: PCAModel, threshold: float = 0.95) -> int:
    """Smallest k whose cumulative explained ratio reaches the threshold, else all."""
    for comp, _, _, cum in explained_table(model):
        if cum >= threshold:
            return comp
    return len(model.variances)


def total_sample_variance(df: DataFrame, cols: Sequence[Column]) -> float:
    row = df.agg(*[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(cols)]).first()
    return float(sum(row[f"v{i}"] or 0.0 for i in range(len(cols))))
