"""Fitted linear and logistic models: prepare (median fill, scaling, intercept), fit, score.

A fitted model is a handful of driver-side vectors; scoring is one projection with the
values inlined as literals, so it fuses with the scan and never joins or broadcasts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.vectors import missing_to_null, sigmoid
from tabml.operators import logistic
from tabml.operators.linear import gram, solve_normal_equations
from tabml.operators.preprocess import prepare_supervised


@dataclass
class FittedModel:
    """coef holds the intercept first, then one weight per feature."""

    kind: str
    target: str
    features: tuple[str, ...]
    coef: tuple[float, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]
    medians: tuple[float, ...] | None

    def standardized(self, j: int, impute: bool = True) -> Column:
        x = missing_to_null(self.features[j])
        if impute:
            x = F.coalesce(x, F.lit(self.medians[j] if self.medians is not None else 0.0))
        std = self.std[j] if self.std[j] != 0 else 1.0
        return (x - F.lit(self.mean[j])) / F.lit(std)

    def score(self, impute: bool = True) -> Column:
        """coef[0] + sum coef[j] * z_j."""
        out = F.lit(self.coef[0])
        for j in range(len(self.features)):
            out = out + F.lit(self.coef[j + 1]) * self.standardized(j, impute)
        return out

    def score_arrays(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        """As `score`, for columns that a task holds as arrays, with NaN for what is missing."""
        out = np.full(len(columns[self.features[0]]), self.coef[0]) if self.features else np.array(self.coef[0])
        for j, feature in enumerate(self.features):
            x = columns[feature]
            x = np.where(np.isnan(x), self.medians[j] if self.medians is not None else 0.0, x)
            out = out + self.coef[j + 1] * ((x - self.mean[j]) / (self.std[j] if self.std[j] != 0 else 1.0))
        return out

    def prediction(self, impute: bool = True) -> Column:
        s = self.score(impute)
        return sigmoid(s) if self.kind == "logistic" else s

    def design(self) -> list[Column]:
        return [F.lit(1.0), *[self.standardized(j) for j in range(len(self.features))]]


def _prepared(train: DataFrame, features: Sequence[str]):
    imputer, scaler = prepare_supervised(train, features)
    return imputer.medians, scaler.mean, scaler.std


def _design(features, medians, mean, std) -> list[Column]:
    cols = [F.lit(1.0)]
    for j, f in enumerate(features):
        x = F.coalesce(missing_to_null(f), F.lit(medians[j]))
        cols.append((x - F.lit(mean[j])) / F.lit(std[j]))
    return cols


def fit_least_squares(train: DataFrame, features: Sequence[str], target: str) -> FittedModel:
    """Training medians, training mean and population deviation, intercept first; weights
    minimise squared error (a small ridge is added only if the system is singular)."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    medians, mean, std = _prepared(train, features)
    g = gram(train, _design(features, medians, mean, std), F.col(target).cast("double"))
    train.unpersist()
    w, _ = solve_normal_equations(g)
    return FittedModel("linear", target, tuple(features), tuple(map(float, w)), mean, std, medians)


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    solver: str = "descent",
    epochs: int = 1000,
    lr: float = 0.1,
    l2: float = 1.0,
) -> FittedModel:
    """Penalised logistic regression on prepared features; the intercept is not penalised.

    solver 'descent' runs exactly `epochs` gradient steps from zero; 'newton' converges
    to the minimum of mean log loss + (l2 / (2n)) * ||w without intercept||^2.
    """
    # medians, scaling and packing each scan the training rows: keep them for the fit
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    medians, mean, std = _prepared(train, features)
    design = _design(features, medians, mean, std)
    blocks = logistic.pack_blocks(train, design, F.col(label))
    blocks.count()
    train.unpersist()
    mask = np.ones(len(design))
    mask[0] = 0.0
    try:
        if solver == "descent":
            w = logistic.descent(blocks, len(design), epochs, lr, l2, penalty_mask=mask)[0]
        elif solver == "newton":
            w = logistic.newton(blocks, len(design), l2, penalty_mask=mask)
        else:
            raise ValueError(f"unknown solver {solver!r}")
    finally:
        blocks.unpersist()
    return FittedModel("logistic", label, tuple(features), tuple(map(float, w)), mean, std, medians)
