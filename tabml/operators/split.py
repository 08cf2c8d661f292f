"""Train/test splits with exact sizes.

Test size is floor(n * test_size + 0.5), clamped to 1..n-1. Ordered splits take the
first rows by a unique key; shuffled splits order by a seeded hash of the key, so the
assignment is repeatable and independent of partitioning. Neither needs a shuffle of
the rows: the cut-off key is located by range narrowing and the split is a filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions.hashing import hash_bucket, seeded_hash
from tabml.operators.ordering import first_rows, n_buckets_for, prefix_sums

HASH_COL = "_h"


def test_count(n: int, test_size: float) -> int:
    """floor(n * test_size + 0.5), clamped to 1..n-1 (0 < test_size < 1, n >= 2)."""
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    if n < 2:
        raise ValueError("a split needs at least two rows")
    return min(max(int(math.floor(n * test_size + 0.5)), 1), n - 1)


def ordered_split(
    df: DataFrame, order_cols: Sequence[str], test_size: float = 0.2, n: int | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """(train, test, n_test): the test set is the first rows in order_cols order."""
    n = df.count() if n is None else n
    m = test_count(n, test_size)
    is_test = first_rows(df, list(order_cols), m)
    return df.filter(~is_test), df.filter(is_test), m


def with_seeded_hash(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.withColumn(HASH_COL, seeded_hash(seed, F.col(key)))


def shuffled_split(
    df: DataFrame, key: str, seed: int = 42, test_size: float = 0.2, n: int | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """(train, test, n_test): the test set is the first rows by (seeded hash of key, key)."""
    hashed = with_seeded_hash(df, key, seed)
    train, test, m = ordered_split(hashed, [HASH_COL, key], test_size, n)
    return train.drop(HASH_COL), test.drop(HASH_COL), m


def split_assignments(
    df: DataFrame, key: str, seed: int = 42, test_size: float = 0.2
) -> DataFrame:
    """(key, split, position): exact-size seeded split with each row's position within its
    side in shuffled order. Positions come from hash-range buckets, never one global window."""
    n = df.count()
    m = test_count(n, test_size)
    hashed = with_seeded_hash(df.select(key), key, seed)
    ranked = prefix_sums(
        hashed, [HASH_COL, key], hash_bucket(F.col(HASH_COL), n_buckets_for(n)), {"_rank": F.lit(1)}
    )
    return ranked.select(
        key,
        F.when(F.col("_rank") < m, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(F.col("_rank") < m, F.col("_rank")).otherwise(F.col("_rank") - m).cast("long").alias("position"),
    )


def stratified_split(
    df: DataFrame, key: str, label: str, seed: int = 42, train_share: float = 0.8
) -> DataFrame:
    """Adds `split`: within each label value exactly floor(train_share * n_label) rows go
    to train, chosen by the seeded hash order. A label holding most rows is spread over
    hash-range buckets, so no single task ranks a whole class."""
    n = df.count()
    hashed = with_seeded_hash(df, key, seed)
    ranked = prefix_sums(
        hashed,
        [HASH_COL, key],
        hash_bucket(F.col(HASH_COL), n_buckets_for(n)),
        {"_rank": F.lit(1)},
        group_cols=[label],
    )
    sizes = df.groupBy(label).agg(F.count("*").alias("_n_label"))
    ranked = ranked.join(sizes, label, "left")
    quota = F.floor(F.lit(train_share) * F.col("_n_label"))
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < quota, F.lit("train")).otherwise(F.lit("test"))
    ).drop(HASH_COL, "_rank", "_n_label")


def stratified_folds(df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds `fold` 0..n_folds-1: within each label value rows are dealt round-robin in
    seeded hash order, so fold sizes per class differ by at most one."""
    n = df.count()
    hashed = with_seeded_hash(df, key, seed)
    ranked = prefix_sums(
        hashed,
        [HASH_COL, key],
        hash_bucket(F.col(HASH_COL), n_buckets_for(n)),
        {"_rank": F.lit(1)},
        group_cols=[label],
    )
    return ranked.withColumn("fold", (F.col("_rank") % n_folds).cast("int")).drop(HASH_COL, "_rank")


def seeded_sample(df: DataFrame, key: str, m: int, seed: int = 42) -> DataFrame:
    """Exactly min(m, n) distinct rows, each equally likely: the first m by seeded hash."""
    n = df.count()
    if m >= n:
        return df
    hashed = with_seeded_hash(df, key, seed)
    keep = first_rows(hashed, [HASH_COL, key], m)
    return hashed.filter(keep).drop(HASH_COL)


__all__ = [
    "ordered_split",
    "seeded_sample",
    "shuffled_split",
    "split_assignments",
    "stratified_folds",
    "stratified_split",
    "test_count",
]
