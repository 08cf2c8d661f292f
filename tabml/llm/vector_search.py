"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and its deviation
(the length of what is left without the mean). The inner product of two segments is at most
length * mean * mean + deviation * deviation, which is the same as a lower bound of their
distance. Few segments give a coarse bound for every pair, more segments a finer one for what
is left, and only the survivors' inner products are computed. A pair is ruled out only if its
bound is below scores that the query has for sure, so the result is exact.

Queries and vectors meet block by block: an equi-join on block numbers, of which every task
holds one pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.session import cut_lineage, ship_package

SEGMENTS = (4, 16)
BLOCK_ROWS = 4096
_QUERIES_AT_ONCE = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means (times the root of the segment's length) and deviations of each vector's segments.
    The inner product of two such rows is never below that of the vectors."""
    out = []
    for part in np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1):
        mean = part.mean(axis=1, keepdims=True) if part.shape[1] else np.zeros((len(part), 1))
        out += [mean * np.sqrt(part.shape[1]), np.sqrt(((part - mean) ** 2).sum(axis=1, keepdims=True))]
    return np.hstack(out)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, vector and score of each query's k best vectors in one block, with all ties of
    the last; a query's own id takes no part. `ids` ascend."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    few = min(4 * k, len(ids))
    for at in range(0, len(queries), _QUERIES_AT_ONCE):
        part = slice(at, at + _QUERIES_AT_ONCE)
        own = query_ids[part][:, None] == ids
        bound = levels[0][0][part] @ levels[0][1].T
        bound[own] = -np.inf
        likely = np.argpartition(-bound, few - 1, axis=1)[:, :few]
        known = np.einsum("qd,qnd->qn", queries[part], vectors[likely])
        known[np.take_along_axis(own, likely, axis=1)] = -np.inf
        sure = np.sort(known, axis=1)[:, -k] if few >= k else np.full(len(known), -np.inf)
        floor = np.where(np.isfinite(sure), sure - 1e-6 * np.abs(sure) - 0.5, -np.inf)[:, None]  # rounding of the bounds
        alive = (bound >= floor) & ~own
        for left, right in levels[1:]:
            columns = np.flatnonzero(alive.any(axis=0))
            alive[:, columns] &= left[part] @ right[columns].T >= floor
        columns = np.flatnonzero(alive.any(axis=0))
        scores = np.where(alive[:, columns], queries[part] @ vectors[columns].T, -np.inf)
        if len(columns) > k:
            last = np.partition(scores, len(columns) - k, axis=1)[:, len(columns) - k][:, None]
        else:
            last = np.full((len(scores), 1), -np.inf)
        query, column = np.nonzero((scores >= last) & (scores > -np.inf))
        score = scores[query, column]
        order = np.lexsort((ids[columns][column], -score, query))
        query, column, score = query[order], column[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        found.append((query_ids[part][query[top]], ids[columns][column[top]], score[top].astype(np.int64)))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row per query and rank: query_id, rank (from 1), the vector's key and its score.

    Both tables hold integer keys and arrays of integers. The k highest inner products of each
    query over all vectors but its own, ties to the smaller key; fewer if there are fewer.
    Rows that repeat one another count once. Of two lengths, the missing components are 0.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        rows = cut_lineage(rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("x")).distinct())
        n = max(1, -(-rows.count() // BLOCK_ROWS))
        return rows.withColumn(name, F.pmod(F.xxhash64("id", "x"), F.lit(n)).cast("int")), n

    left, n_left = blocks(queries, "q")
    right, n_right = blocks(vectors, "v")
    left = left.withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))))
    right = right.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))))

    def matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("id")
        x = table["x"].combine_chunks()
        x = x.chunk(0) if isinstance(x, pa.ChunkedArray) else x
        lengths = np.diff(x.offsets.to_numpy())
        out = np.zeros((len(table), width))
        out[np.arange(width) < lengths[:, None]] = x.flatten().to_numpy()
        return table["id"].to_numpy(), out

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(len(row) for table in (left, right) for row in table["x"])
        found = best_of_block(*matrix(left, width), *matrix(right, width), k)
        return pa.table([pa.array(c) for c in found], names)

    best = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, in steps of 1/64.
    Vectors that are null or hold a null or non-finite component take no part."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(
        F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    )
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_inner_products(rows, rows.where("vec_id % 20 = 0"), k=20)
