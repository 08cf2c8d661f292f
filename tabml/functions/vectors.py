"""Vector arithmetic over lists of columns, kept inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms) if terms else F.lit(0.0)


def missing_to_null(c: ColumnLike) -> Column:
    """Double value with NaN read as missing (NULL)."""
    d = _col(c).cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def dot(cols: Sequence[ColumnLike], weights: Sequence[float]) -> Column:
    """Sum of w_j * x_j with the weights inlined as literals."""
    return _sum([_col(c) * F.lit(float(w)) for c, w in zip(cols, weights, strict=True)])


def squared_distance(a: Sequence[ColumnLike], b: Sequence[ColumnLike | float]) -> Column:
    """Squared Euclidean distance, computed from differences."""
    terms = []
    for x, y in zip(a, b, strict=True):
        diff = _col(x) - (F.lit(float(y)) if isinstance(y, (int, float)) else _col(y))
        terms.append(diff * diff)
    return _sum(terms)


def l2_distance(a: Sequence[ColumnLike], b: Sequence[ColumnLike | float]) -> Column:
    return F.sqrt(squared_distance(a, b))


def l1_distance(a: Sequence[ColumnLike], b: Sequence[ColumnLike | float]) -> Column:
    terms = []
    for x, y in zip(a, b, strict=True):
        other = F.lit(float(y)) if isinstance(y, (int, float)) else _col(y)
        terms.append(F.abs(_col(x) - other))
    return _sum(terms)


def sigmoid(z: ColumnLike) -> Column:
    """Logistic function that never overflows: exp is only taken of a non-positive value."""
    z = _col(z)
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))
