"""Models over one 0/1 column for every value of a category, however many values there are.

A wide row is never built. It is kept as its numbers and, for each category, the position of
its one indicator. Positions come from a join with the table of values, and stored weights are
looked up by the same join, so no list of values is inlined in a plan or held by a task. Only
vectors as long as the number of columns reach the driver, never a matrix of columns by columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.hashing import hash_bucket, seeded_hash
from tabml.operators.blocks import pack_blocks, tree_sum, wide_sum
from tabml.operators.ordering import n_buckets_for, prefix_sums
from tabml.session import cut_lineage


def category_values(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """(column_name, value, position): every distinct non-null value of the categories, as stored.
    Positions run from 0 without gaps, in the order of a hash, so no task ranks all values."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in categories])
    values = df.select(F.inline(cells)).where("value IS NOT NULL").distinct()
    values = cut_lineage(values.withColumn("_h", seeded_hash(0, F.concat_ws(":", "column_name", "value"))))
    bucket = hash_bucket(F.col("_h"), n_buckets_for(values.count()))
    ranked = prefix_sums(values, ["_h", "column_name", "value"], bucket, {"position": F.lit(1)})
    return cut_lineage(ranked.select("column_name", "value", F.col("position").cast("int").alias("position")))


def look_up(df: DataFrame, categories: Sequence[str], values: DataFrame, column: str) -> tuple[DataFrame, list[Column]]:
    """df with what `values` holds in `column` for each category's value (null for other values),
    and these new columns."""
    names = [f"_{column}_{i}" for i in range(len(categories))]
    for category, name in zip(categories, names):
        own = values.where(F.col("column_name") == category).select(F.col("value").alias("_value"), F.col(column).alias(name))
        df = df.join(own, F.col(category).cast("string") == F.col("_value"), "left").drop("_value")
    return df, [F.col(name) for name in names]


def pack_wide_rows(df: DataFrame, numbers: Sequence[Column], categories: Sequence[str], values: DataFrame, label: Column | None = None) -> RDD:
    """Cached blocks as of `pack_blocks`, with the indicator positions of every row as c; a null or
    unknown value has position -1."""
    placed, positions = look_up(df, categories, values, "position")
    return pack_blocks(placed, numbers, label, positions=F.array(*[F.coalesce(p, F.lit(-1)) for p in positions]))


def _times(b: dict, w: np.ndarray) -> np.ndarray:
    """Wide rows times a vector, or a matrix with one row per column."""
    m = b["x"].shape[1]
    out = b["x"] @ w[:m]
    for c in b["c"].T:
        out[c >= 0] += w[m + c[c >= 0]]
    return out


def _transposed_times(b: dict, z: np.ndarray, d: int) -> np.ndarray:
    """The transposed wide rows times a matrix with one row per row."""
    m = b["x"].shape[1]
    out = np.zeros((d, z.shape[1]))
    out[:m] = b["x"].T @ z
    for c in b["c"].T:
        order = np.argsort(c, kind="stable")
        order = order[np.searchsorted(c[order], 0) :]
        if len(order):
            used, starts = np.unique(c[order], return_index=True)
            out[m + used] += np.add.reduceat(z[order], starts, axis=0)
    return out


def _logistic_gradient(b: dict, w: np.ndarray) -> np.ndarray:
    z = _times(b, w)
    e = np.exp(-np.abs(z))
    return _transposed_times(b, (np.where(z >= 0, 1, e) / (1 + e) - b["y"])[:, None], len(w))[:, 0]


def minimise(gradient, start: np.ndarray, solve, tol: float, memory: int = 10, max_steps: int = 1000) -> np.ndarray:
    """L-BFGS for a smooth convex function: steps until the gradient is no longer than `tol`.

    `solve` divides a vector by an estimate of the second derivatives. Steps are judged by slopes
    alone, which stay exact where differences of function values drown in rounding. Each step
    takes about one gradient, so one pass over the data.
    """
    w, g, past = start, gradient(start), []
    for _ in range(max_steps):
        if np.linalg.norm(g) <= tol:
            return w
        q, kept = g, []
        for s, y, sy in reversed(past):
            kept.append((s @ q) / sy)
            q = q - kept[-1] * y
        q = solve(q)
        for (s, y, sy), a in zip(past, reversed(kept)):
            q = q + s * (a - (y @ q) / sy)
        slope, size, low, high = -(g @ q), 1.0, 0.0, np.inf
        for _ in range(40):
            ahead = gradient(w - size * q)
            if abs(ahead @ q) <= 0.9 * abs(slope):
                break
            low, high = (low, size) if ahead @ q < 0 else (size, high)
            size = 2 * size if high == np.inf else (low + high) / 2
        s, y = -size * q, ahead - g
        if s @ y > 0:
            past = [*past[1 - memory :], (s, y, s @ y)]
        w, g = w + s, ahead
    raise RuntimeError(f"no minimum within {max_steps} steps: the gradient still has length {np.linalg.norm(g):.3g}")


def _products(b: dict, place: np.ndarray, size: int) -> np.ndarray:
    """Sums of products of those columns that have a place, a few thousand rows at a time."""
    m, out = b["x"].shape[1], np.zeros((size, size))
    for at in range(0, len(b["x"]), 4096):
        numbers, positions = b["x"][at : at + 4096], b["c"][at : at + 4096]
        rows = np.zeros((len(numbers), size))
        rows[:, :m] = numbers
        for c in positions.T:
            held = np.flatnonzero((c >= 0) & (place[m + np.maximum(c, 0)] >= 0))
            rows[held, place[m + c[held]]] = 1
        out += rows.T @ rows
    return out


def fit_logistic_wide(blocks: RDD, n_numbers: int, n_indicators: int, l2: float = 1.0, joint: int = 512) -> np.ndarray:
    """Weights that minimise the summed log loss plus l2/2 times the squared weights but for the
    first, the intercept. With l2 = 1 the remaining gradient bounds the error of the weights.

    Steps account for how the numbers and the most frequent indicators, `joint` columns in all,
    vary together. That only saves steps; the result is the same.
    """
    d = n_numbers + n_indicators
    penalty = np.full(d, float(l2))
    penalty[0] = 0

    def squares(b: dict) -> np.ndarray:
        ones = _transposed_times(b, np.ones((len(b["x"]), 1)), d)[:, 0]
        ones[:n_numbers] = (b["x"] ** 2).sum(axis=0)
        return ones

    total = wide_sum(blocks, squares)
    frequent = np.argsort(-total[n_numbers:], kind="stable")[: max(0, joint - n_numbers)]
    together = np.concatenate([np.arange(n_numbers), n_numbers + frequent])
    place = np.full(d, -1)
    place[together] = np.arange(len(together))
    products = tree_sum(blocks, lambda b: _products(b, place, len(together)))
    inverse = np.linalg.pinv(products / 4 + np.diag(penalty[together]), hermitian=True)
    single = 1 / np.maximum(total / 4 + penalty, 1e-12)

    def solve(v: np.ndarray) -> np.ndarray:
        out = single * v
        out[together] = inverse @ v[together]
        return out

    return minimise(lambda w: wide_sum(blocks, lambda b: _logistic_gradient(b, w)) + penalty * w, np.zeros(d), solve, tol=max(1e-8, 1e-15 * total[0]))


def leading_components(blocks: RDD, n_numbers: int, n_indicators: int, k: int, tol: float = 1e-9, max_passes: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """(means, components, variances, total variance) of the wide rows: the k leading eigenvectors
    of the sample covariance, as columns, by falling eigenvalue, each with its largest entry
    positive. k is lowered to the number of rows or columns.

    Random directions are multiplied by the covariance, one pass over the data each time, and what
    the best combination of all directions so far still misses is the next to be multiplied.
    """
    d = n_numbers + n_indicators

    def moments(b: dict) -> np.ndarray:
        sums = _transposed_times(b, np.ones((len(b["x"]), 1)), d)[:, 0]
        squares = sums.copy()
        squares[:n_numbers] = (b["x"] ** 2).sum(axis=0)
        return np.stack([np.append(sums, len(b["x"])), np.append(squares, 0)])

    sums, squares = wide_sum(blocks, moments)
    n = int(sums[-1])
    mean, freedom = sums[:-1] / n, max(n - 1, 1)
    total = float((squares[:-1] - n * mean**2).sum() / freedom)
    k = min(k, n, d)

    def covariance_times(v: np.ndarray) -> np.ndarray:
        shift = mean @ v
        product, rest = wide_sum(blocks, lambda b: (lambda z: (_transposed_times(b, z, d), z.sum(axis=0)))(_times(b, v) - shift))
        return (product - np.outer(mean, rest)) / freedom

    width = min(k + 10, d)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(d, width)))[0]
    image = covariance_times(basis)
    for _ in range(max_passes):
        projected = basis.T @ image
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1][:width], turn[:, ::-1][:, :width]
        best, best_image = basis @ turn, image @ turn
        missed = best_image - best * values
        if np.linalg.norm(missed[:, :k], axis=0).max() <= tol * max(total, 1e-300):
            break
        if basis.shape[1] >= 5 * width:
            basis, image = best, best_image
        for _ in range(2):
            missed = missed - basis @ (basis.T @ missed)
        left, sizes, _ = np.linalg.svd(missed, full_matrices=False)
        new = left[:, sizes > 1e-13 * max(total, 1e-300)][:, : d - basis.shape[1]]
        if not new.shape[1]:
            break
        new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        basis, image = np.hstack([basis, new]), np.hstack([image, covariance_times(new)])
    components = best[:, :k]
    largest = components[np.abs(components).argmax(axis=0), np.arange(k)]
    return mean, components * np.where(largest < 0, -1, 1), np.maximum(values[:k], 0), total


def with_results(values: DataFrame, column: str, results: np.ndarray) -> DataFrame:
    """The table of category values with each position's result: a number or a list of them."""
    if results.ndim == 2:
        ends = pa.array(np.arange(len(results) + 1) * results.shape[1], pa.int32())
        cells = pa.ListArray.from_arrays(ends, pa.array(results.ravel()))
    else:
        cells = pa.array(results)
    rows = pa.table({"position": pa.array(np.arange(len(results), dtype=np.int32)), column: cells})
    return values.join(values.sparkSession.createDataFrame(rows), "position")
