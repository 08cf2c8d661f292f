"""Median imputation, standard scaling and the intercept column.

Fitting returns small models (one value per feature) whose transforms are plain column
expressions, so imputing, scaling and scoring fuse into one projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.vectors import missing_to_null
from tabml.operators.stats import exact_medians, mean_std, present_counts


@dataclass(frozen=True)
class MedianImputer:
    features: tuple[str, ...]
    medians: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "MedianImputer":
        return cls(tuple(features), tuple(exact_medians(df, features)))

    def column(self, j: int) -> Column:
        return F.coalesce(missing_to_null(self.features[j]), F.lit(self.medians[j]))

    def columns(self) -> list[Column]:
        return [self.column(j) for j in range(len(self.features))]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: self.column(j) for j, f in enumerate(self.features)})


@dataclass(frozen=True)
class StandardScaler:
    """z = (x - mean) / std with the population deviation; a zero deviation reads as 1."""

    features: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "StandardScaler":
        means, stds = mean_std(df, features)
        return cls(tuple(features), tuple(means), tuple(stds))

    def column(self, j: int, source: Column | None = None) -> Column:
        x = F.col(self.features[j]) if source is None else source
        return (x - F.lit(self.mean[j])) / F.lit(self.std[j])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f: self.column(j) for j, f in enumerate(self.features)})


def normalize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Z-score each feature by its own mean and population deviation (zero read as 1)."""
    return StandardScaler.fit(df, features).transform(df)


def sentinel_to_missing(df: DataFrame, cols: Sequence[str], sentinel: float = 0.0) -> DataFrame:
    """Read a sentinel value (such as 0 for 'not measured') as missing."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(sentinel), F.lit(None)).otherwise(F.col(c)) for c in cols})


def as_double_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast features to double with NaN read as missing."""
    return df.withColumns({f: missing_to_null(f) for f in features})


def prepare_supervised(
    train: DataFrame, features: Sequence[str]
) -> tuple[MedianImputer, StandardScaler]:
    """Fit training medians, then the scaler on median-filled training rows."""
    imputer = MedianImputer.fit(train, features)
    scaler = StandardScaler.fit(imputer.transform(train), features)
    return imputer, scaler


def prepared_columns(imputer: MedianImputer, scaler: StandardScaler) -> list[Column]:
    """Imputed then standardised feature expressions, in feature order."""
    return [scaler.column(j, imputer.column(j)) for j in range(len(imputer.features))]


def shared_design(df: DataFrame, preps: Sequence[tuple[MedianImputer, StandardScaler]]) -> tuple[list[Column], np.ndarray]:
    """Columns from which every preparation of the same features follows, and the maps to it.

    The columns are an intercept, each feature standardised as in the first preparation with 0 where
    it is missing, and a 0/1 column for each feature that has gaps. Columns times maps[m] are an
    intercept and the features imputed and standardised by preparation m.
    """
    first, scaler = preps[0]
    features, n = first.features, df.count()
    gaps = [j for j, present in enumerate(present_counts(df, features)) if present < n]
    columns = [F.lit(1.0)]
    columns += [F.coalesce(scaler.column(j, missing_to_null(f)), F.lit(0.0)) for j, f in enumerate(features)]
    columns += [missing_to_null(features[j]).isNull().cast("double") for j in gaps]
    maps = np.zeros((len(preps), len(columns), len(features) + 1))
    maps[:, 0, 0] = 1
    for m, (imputer, own) in enumerate(preps):
        for j in range(len(features)):
            maps[m, 0, j + 1] = (scaler.mean[j] - own.mean[j]) / own.std[j]
            maps[m, j + 1, j + 1] = scaler.std[j] / own.std[j]
        for at, j in enumerate(gaps, len(features) + 1):
            maps[m, at, j + 1] = (imputer.medians[j] - scaler.mean[j]) / own.std[j]
    return columns, maps
