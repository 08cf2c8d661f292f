"""k-means: seeding by squared-distance sampling, Lloyd iterations, assignment, and the
exact silhouette.

Assignment is one projection: the nearest of k centres by squared distance, ties to the
lowest index, as `array_min` over (distance, index) structs. Lloyd rounds run over cached
dense blocks: each round is one tree reduction returning k x d sums, so rounds neither
re-plan a query nor grow a lineage.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabml.functions.hashing import seeded_uniform
from tabml.operators.blocks import pack_blocks, seeded_uniforms, tree_sum
from tabml.operators.tiles import TILE_ROWS, tiled

log = logging.getLogger(__name__)

#: Blocks that a silhouette cuts its rows into, and the most numbers that a block may need.
SILHOUETTE_BLOCKS = 6
MAX_TILE_NUMBERS = 4_000_000
#: Distances are taken between so many rows and as many others at once, which fit a core's cache.
SQUARE_ROWS = 256
#: Numbers that a pass of k-means over a block holds beside it.
PASS_NUMBERS = 250_000


def nearest_centre(features: Sequence[str | Column], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre; ties go to the lowest index.

    The centres travel as one array literal, which generated code references rather than
    inlines, so the iterations of a fit reuse one compiled plan instead of compiling a new
    one per set of centres. A row with a missing feature has no nearest centre: both are null."""
    cols = [(F.col(f) if isinstance(f, str) else f).cast("double") for f in features]
    x = F.array(*cols)
    # without a table there are no distances, so incomplete rows end up with nulls
    table = F.when(complete(cols), F.lit([[float(v) for v in c] for c in centres]))

    def sq_dist(c: Column) -> Column:
        return F.aggregate(F.zip_with(c, x, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)

    d2 = F.transform(table, sq_dist)
    best = F.array_min(d2)
    return (F.array_position(d2, best) - 1).cast("int"), best


def complete(cols: Sequence[Column]) -> Column:
    """Whether a row has a number in every feature."""
    return ~F.exists(F.array(*cols), lambda v: v.isNull() | F.isnan(v))


def _feature_cols(features: Sequence[str | Column]) -> list[Column]:
    return [(F.col(f) if isinstance(f, str) else f).cast("double") for f in features]


def _sq_dists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """rows x centres squared distances from coordinate differences, in bounded chunks."""
    out = np.empty((len(x), len(centres)))
    step = max(1, PASS_NUMBERS // max(1, centres.size))
    for s in range(0, len(x), step):
        diff = x[s : s + step, None, :] - centres[None, :, :]
        out[s : s + step] = np.einsum("nkd,nkd->nk", diff, diff)
    return out


def _seed_candidates(b: dict, chosen: np.ndarray, taken: np.ndarray, seed: int, r: int):
    """This block's best candidates for draw r: (race score, key, x) among rows with a
    positive squared distance D2 to every chosen centre, the score being -ln(u)/D2, and
    (u, key, x) among unchosen rows for the uniform draw."""
    x, keys = b["x"], b["k"]
    u = seeded_uniforms(keys, seed, r)
    race = None
    if len(chosen):
        d2 = _sq_dists(x, chosen).min(axis=1)
        score = np.where(d2 > 0, -np.log(u) / np.where(d2 > 0, d2, 1.0), np.inf)
        i = int(np.argmin(score))
        if np.isfinite(score[i]):
            race = (float(score[i]), int(keys[i]), x[i])
    free = ~np.isin(keys, taken)
    uniform = None
    if free.any():
        j = int(np.argmin(np.where(free, u, np.inf)))
        uniform = (float(u[j]), int(keys[j]), x[j])
    return race, uniform


def _better(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return a if (a[0], a[1]) <= (b[0], b[1]) else b


def kmeans_plus_plus(
    df: DataFrame, key: str, features: Sequence[str | Column], k: int, seed: int = 42
) -> list[tuple[int, list[float]]]:
    """k starting centres: the first uniformly at random, each next drawn with probability
    proportional to its squared distance from the nearest chosen centre (uniform among
    unchosen rows when every distance is 0). Draws are exponential races over a seeded
    value of (seed, draw, key), so a seed repeats its choice on any partitioning. Rows are
    packed once into dense blocks; each draw is one pass returning one candidate per
    block. Keys are expected to be distinct; keys that are not integers are drawn by their
    64-bit hash, which is also the key returned. Rows with a missing feature are not drawn."""
    cols = _feature_cols(features)
    key_col = F.col(key)
    if not isinstance(df.schema[key].dataType, (IntegralType,)):
        key_col = F.xxhash64(key_col)
    blocks = pack_blocks(df.where(complete(cols)), cols, key=key_col)
    chosen: list[tuple[int, list[float]]] = []
    try:
        for r in range(k):
            centres = np.array([c for _, c in chosen], dtype=float).reshape(len(chosen), len(cols))
            taken = np.array([t for t, _ in chosen], dtype=np.int64)
            race, uniform = tree_sum(
                blocks,
                lambda b, c=centres, t=taken, r=r: _seed_candidates(b, c, t, seed, r),
                lambda a, b: (_better(a[0], b[0]), _better(a[1], b[1])),
            )
            pick = race if race is not None else uniform
            if pick is None:
                break
            chosen.append((pick[1], [float(v) for v in pick[2]]))
    finally:
        blocks.unpersist()
    return chosen


def _lloyd_sums(b: dict, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per-centre coordinate sums and member counts of one block, each row assigned to
    its nearest centre by squared distance (ties to the lowest index)."""
    x = b["x"]
    k, d = centres.shape
    sums = np.zeros((k, d))
    counts = np.zeros(k)
    step = max(1, PASS_NUMBERS // max(1, k * d))
    for s in range(0, len(x), step):
        chunk = x[s : s + step]
        diff = chunk[:, None, :] - centres[None, :, :]
        idx = np.argmin(np.einsum("nkd,nkd->nk", diff, diff), axis=1)
        onehot = np.zeros((len(chunk), k))
        onehot[np.arange(len(chunk)), idx] = 1.0
        sums += onehot.T @ chunk
        counts += onehot.sum(axis=0)
    return sums, counts


def lloyd(
    df: DataFrame,
    features: Sequence[str | Column],
    centres: Sequence[Sequence[float]],
    max_iter: int = 300,
    tol: float = 1e-4,
    key: str | None = None,
    seed: int = 42,
) -> tuple[np.ndarray, int]:
    """Lloyd rounds from the given centres until no centre moves more than tol (L2),
    then on until assignments are stable, within max_iter rounds in all. An empty
    cluster restarts at a seeded random row. Rows with a missing feature take no part.
    Returns (centres, rounds).

    Rows are packed once into cached dense blocks; each round is one tree reduction that
    returns k x d sums and k counts, so a round costs one pass and no query planning."""
    cols = _feature_cols(features)
    names = [f"f{j}" for j in range(len(cols))]
    df = df.where(complete(cols))
    blocks = pack_blocks(df, cols)
    cur = np.array(centres, dtype=float)
    k = len(cur)
    rounds = 0
    converged = False
    try:
        for rounds in range(1, max_iter + 1):
            sums, counts = tree_sum(blocks, lambda b, c=cur: _lloyd_sums(b, c))
            new = cur.copy()
            filled = counts > 0
            new[filled] = sums[filled] / counts[filled, None]
            for c in np.flatnonzero(~filled):
                ident = F.col(key) if key else F.monotonically_increasing_id()
                u = seeded_uniform(f"{seed}:empty:{rounds}:{c}", ident)
                pick = df.agg(F.min_by(F.struct(*[c_.alias(n) for c_, n in zip(cols, names)]), u).alias("p")).first()["p"]
                new[c] = [pick[n] for n in names]
            move = float(np.max(np.sqrt(np.sum((new - cur) ** 2, axis=1)))) if k else 0.0
            cur = new
            log.info("k-means round %d: largest centre move %.3g", rounds, move)
            if move <= tol:
                converged = True
            # once within tolerance, continue until the assignment no longer changes, so
            # every centre is the mean of its final members
            if converged and move <= 1e-9:
                break
    finally:
        blocks.unpersist()
    return cur, rounds


@dataclass
class KMeansRun:
    """One run's outcome: the centres of its last assignment, and members and inertia by them."""

    centres: np.ndarray
    rounds: int
    sizes: np.ndarray
    inertia: float


def _run_sums(b: dict, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, tuple]:
    """Sums and counts per centre, total squared distance, and the row farthest from all centres."""
    sums, counts = _lloyd_sums(b, centres)
    d2 = _sq_dists(b["x"], centres).min(axis=1)
    i = int(np.argmax(d2))
    return sums, counts, float(d2.sum()), (-float(d2[i]), int(b["k"][i]), b["x"][i])


def kmeans_runs(
    df: DataFrame, key: str, features: Sequence[str | Column], k: int, seeds: Sequence[int], max_iter: int = 300, tol: float = 1e-4
) -> list[KMeansRun]:
    """Independent k-means runs, one per seed, each from its own squared-distance start.

    Rows are packed once, and every pass over them serves all runs that still move. A run ends
    when no centre would move more than tol, so each centre is that close to its members' mean.
    An empty cluster restarts at the row farthest from all centres. Rows with a missing feature
    take no part; keys are distinct integers.
    """
    cols = _feature_cols(features)
    blocks = pack_blocks(df.where(complete(cols)), cols, key=F.col(key))
    chosen: list[list[tuple]] = [[] for _ in seeds]
    done: dict[int, KMeansRun] = {}
    try:
        if blocks.isEmpty():
            return []
        for r in range(k):
            picked = [(np.array([c[2] for c in run]).reshape(len(run), len(cols)), np.array([c[1] for c in run], np.int64)) for run in chosen]
            draws = tree_sum(
                blocks,
                lambda b, picked=picked, r=r: [_seed_candidates(b, c, t, s, r) for s, (c, t) in zip(seeds, picked)],
                lambda a, b: [(_better(x[0], y[0]), _better(x[1], y[1])) for x, y in zip(a, b)],
            )
            for run, (race, uniform) in zip(chosen, draws):
                run.extend([c for c in (race or uniform,) if c])
        centres = {i: np.array([c[2] for c in run]) for i, run in enumerate(chosen)}
        for rounds in range(1, max_iter + 1):
            totals = tree_sum(
                blocks,
                lambda b, moving=dict(centres): {i: _run_sums(b, c) for i, c in moving.items()},
                lambda a, b: {i: (a[i][0] + b[i][0], a[i][1] + b[i][1], a[i][2] + b[i][2], _better(a[i][3], b[i][3])) for i in a},
            )
            for i, (sums, counts, inertia, farthest) in totals.items():
                empty = np.flatnonzero(counts == 0)
                new = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres[i])
                move = np.sqrt(np.sum((new - centres[i]) ** 2, axis=1)).max()
                restart = len(empty) > 0 and farthest[0] < 0
                if rounds == max_iter or (move <= tol and not restart):
                    done[i] = KMeansRun(centres.pop(i), rounds, counts.astype(int), inertia)
                    continue
                if restart:
                    new[empty[0]] = farthest[2]
                centres[i] = new
            if not centres:
                break
    finally:
        blocks.unpersist()
    return [done[i] for i in range(len(seeds))]


def assign(df: DataFrame, features: Sequence[str | Column], centres: np.ndarray) -> tuple[Column, Column]:
    cols = _feature_cols(features)
    return nearest_centre(cols, centres.tolist())


def _distance_sums(n_clusters: int):
    """For each left row its summed distances to the right rows of every cluster."""

    def fn(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"id": [], "sums": []})
        lx = np.vstack(left["x"].to_numpy()).astype(float)
        clusters = right["c"].to_numpy(dtype=np.int64)
        order = np.argsort(clusters, kind="stable")
        rx, ends = np.vstack(right["x"].to_numpy()).astype(float)[order], np.cumsum(np.bincount(clusters, minlength=n_clusters))
        sums = np.zeros((len(lx), n_clusters))
        centre = rx.mean(axis=0)
        a, b = lx - centre, rx - centre
        aa, bb = (a * a).sum(axis=1), (b * b).sum(axis=1)
        left_terms, right_terms = np.column_stack([a, aa, np.ones(len(a))]), np.column_stack([-2 * b, np.ones(len(b)), bb])
        # rounding matters where rows are close for their distance from the centre
        close = 1e-8 * (aa + bb.max())
        square = np.empty((SQUARE_ROWS, SQUARE_ROWS))
        for cluster, end in enumerate(ends):
            for t in range(ends[cluster - 1] if cluster else 0, end, SQUARE_ROWS):
                u = min(t + SQUARE_ROWS, end)
                terms, ones = right_terms[t:u].T.copy(), np.ones(u - t)
                for s in range(0, len(lx), SQUARE_ROWS):
                    d2 = np.matmul(left_terms[s : s + SQUARE_ROWS], terms, out=square[: len(lx) - s, : u - t] if u - t == SQUARE_ROWS else None)
                    limits = close[s : s + SQUARE_ROWS]
                    if not d2.min() > limits.max():
                        row, col = np.nonzero(~(d2 > limits[:, None]))
                        d2[row, col] = np.sum((lx[s + row] - rx[t + col]) ** 2, axis=1)
                    sums[s : s + SQUARE_ROWS, cluster] += np.sqrt(d2, out=d2) @ ones
        return pd.DataFrame({"id": left["id"], "sums": list(sums)})

    return fn


def silhouette(df: DataFrame, key: str, cluster: Column, features: Sequence[str | Column]) -> dict:
    """Exact mean silhouette with plain Euclidean distance.

    a = mean distance to the other members of the row's cluster (0 when alone), b = the
    smallest mean distance to another cluster, s = (b - a) / max(a, b), 0 when both are 0.
    None when there are fewer than 2 clusters or n <= number of clusters. Distances are
    summed per cluster inside tiles, and only a row's sums leave a tile. There are about
    SILHOUETTE_BLOCKS blocks however many rows, so what is shuffled grows as the rows do.
    """
    cols = _feature_cols(features)
    base = df.select(F.col(key).cast("long").alias("id"), cluster.alias("label"), F.array(*cols).alias("x"))
    labels = [r["label"] for r in base.select("label").distinct().orderBy("label").collect()]
    n = base.count()
    n_clusters = len(labels)
    if n_clusters < 2 or n <= n_clusters:
        return {"n": n, "k": n_clusters, "silhouette": None}
    code = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(i))])
    points = base.select("id", code[F.col("label")].cast("long").alias("c"), "x")
    rows = min(max(n // SILHOUETTE_BLOCKS, TILE_ROWS), MAX_TILE_NUMBERS // max(n_clusters, len(cols)))
    sums = tiled(points, points, "id", "id", _distance_sums(n_clusters), "id long, sums array<double>", n, n, max(rows, 1))
    total = sums.groupBy("id").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(n_clusters)]).alias("sums"))
    found = {r["c"]: r["count"] for r in points.groupBy("c").count().collect()}
    sizes = F.lit([float(found[i]) for i in range(n_clusters)])
    means = F.transform("sums", lambda v, i: F.when(i != F.col("own"), v / F.get(sizes, i)))
    own_size = F.get(sizes, F.col("own"))
    stats = total.join(points.select("id", F.col("c").cast("int").alias("own")), "id").select(
        F.when(own_size > 1, F.get("sums", F.col("own")) / (own_size - 1)).otherwise(F.lit(0.0)).alias("a"), F.array_min(means).alias("b")
    )
    s = F.when((F.col("a") == 0) & (F.col("b") == 0), F.lit(0.0)).otherwise(
        (F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))
    )
    value = stats.agg(F.avg(s).alias("s")).first()["s"]
    return {"n": n, "k": n_clusters, "silhouette": float(value) if value is not None and not math.isnan(value) else None}
