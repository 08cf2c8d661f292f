"""Dense NumPy blocks for iterative numeric fits.

Gradient descent and Lloyd's k-means make many passes over the same rows, and each pass
returns only a model-sized result (a d-vector, a d x d or k x d matrix). The rows are
packed once into dense blocks (Arrow transfer through `mapInPandas`) and cached, and each
pass is one tree reduction over the blocks, as MLlib does for its iterative solvers.

Blocks are sized by data volume, not by the input's partitioning: a pass costs a fixed
scheduling overhead per block, so many tiny blocks make small fits slow, while a
volume-derived count keeps every executor busy on large inputs. Lost blocks are rebuilt
from lineage, so a pass survives the loss of an executor.
"""

from __future__ import annotations

import io
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.session import ship_package

# Target size of one dense block in bytes.
BLOCK_BYTES = 8 * 1024 * 1024


def _pack(arrays: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def _unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as data:
        return {k: data[k] for k in data.files}


def block_count(n_rows: int, width: int, current: int, block_bytes: int = BLOCK_BYTES) -> int:
    """Number of partitions for n_rows rows of `width` doubles: one per block_bytes, at least
    1, and never more than the input already has; a larger partition holds several blocks."""
    wanted = math.ceil(n_rows * max(1, width) * 8 / block_bytes)
    return max(1, min(current, wanted))


def pack_blocks(
    df: DataFrame,
    design: Sequence[Column],
    label: Column | None = None,
    group: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
    key: Column | None = None,
    positions: Column | None = None,
) -> RDD:
    """Cached RDD of dicts with x (rows x d), and y, g (an integer group per row, such as
    a fold id), k (a 64-bit row key) and c (equally many integers per row) when given. The caller supplies any intercept
    column in `design`."""
    ship_package(df.sparkSession)
    cols = [F.array(*[c.cast("double") for c in design]).alias("x")]
    if label is not None:
        cols.append(label.cast("double").alias("y"))
    if group is not None:
        cols.append(group.cast("int").alias("g"))
    if key is not None:
        cols.append(key.cast("long").alias("k"))
    if positions is not None:
        cols.append(positions.cast("array<int>").alias("c"))
    base = df.select(*cols)
    n_rows = base.count()
    parts = block_count(n_rows, len(design) + 2, base.rdd.getNumPartitions(), block_bytes)
    if parts < base.rdd.getNumPartitions():
        base = base.coalesce(parts)
    block_rows = max(1, block_bytes // (8 * (len(design) + 2)))
    with_label, with_group, with_key, with_positions = (c is not None for c in (label, group, key, positions))

    def arrays_of(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
        arrays = {"x": np.vstack(pdf["x"].to_numpy())}
        if with_label:
            arrays["y"] = pdf["y"].to_numpy(dtype=float)
        if with_group:
            arrays["g"] = pdf["g"].to_numpy(dtype=np.int32)
        if with_key:
            arrays["k"] = pdf["k"].to_numpy(dtype=np.int64)
        if with_positions:
            arrays["c"] = np.vstack(pdf["c"].to_numpy())
        return arrays

    def joined(parts: list[dict[str, np.ndarray]]) -> pd.DataFrame:
        return pd.DataFrame({"blob": [_pack({name: np.concatenate([p[name] for p in parts]) for name in parts[0]})]})

    def to_blocks(batches):
        waiting, rows = [], 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            waiting.append(arrays_of(pdf))
            rows += len(pdf)
            if rows >= block_rows:
                yield joined(waiting)
                waiting, rows = [], 0
        if waiting:
            yield joined(waiting)

    packed = base.mapInPandas(to_blocks, "blob binary")
    blocks = packed.rdd.map(lambda r: _unpack(bytes(r["blob"])))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def tree_sum(blocks: RDD, fn, combine=None) -> object:
    """Sum of fn(block) over all blocks (NumPy arrays or tuples of them), or their fold
    by `combine` when given."""

    def add(a, b):
        if isinstance(a, tuple):
            return tuple(x + y for x, y in zip(a, b))
        return a + b

    merge = combine or add
    depth = 2 if blocks.getNumPartitions() > 64 else 1
    if depth == 1:
        return blocks.map(fn).reduce(merge)
    return blocks.map(fn).treeReduce(merge, depth)


def wide_sum(blocks: RDD, fn) -> object:
    """As `tree_sum` for arrays that grow with the data. There is one array per core, not one per
    partition, and tasks add them up, so the driver gets the sum alone."""

    def add(a, b):
        return tuple(x + y for x, y in zip(a, b)) if isinstance(a, tuple) else a + b

    def total(values):
        values = iter(values)
        for first in values:
            yield reduce(add, values, first)

    sums = blocks.coalesce(blocks.context.defaultParallelism).map(fn).mapPartitions(total)
    while (n := sums.getNumPartitions()) > 1:
        groups = math.ceil(n / 8)
        keyed = sums.mapPartitionsWithIndex(lambda i, values, groups=groups: ((i % groups, v) for v in values))
        sums = keyed.partitionBy(groups, int).values().mapPartitions(total)
    return sums.reduce(add)


_MASK64 = (1 << 64) - 1


def _mix64(z: int) -> int:
    z = (z + 0x9E3779B97F4A7C15) & _MASK64
    z = ((z ^ (z >> 30)) * 0xBF58476D1CE4E5B9) & _MASK64
    z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK64
    return z ^ (z >> 31)


def seeded_uniforms(keys: np.ndarray, *seed_parts: int) -> np.ndarray:
    """Values in (0, 1) from a 64-bit mix of (seed parts, key): the same key and seed
    give the same value wherever the row lies."""
    salt = 0
    for part in seed_parts:
        salt = _mix64(salt ^ (int(part) & _MASK64))
    with np.errstate(over="ignore"):
        z = keys.astype(np.int64).view(np.uint64) ^ np.uint64(salt)
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def allreduce_loop(blocks: RDD, w0: np.ndarray, steps: int, local, update) -> np.ndarray:
    """`steps` rounds of w <- update(w, sum over blocks of local(block, w)), where local
    returns an array shaped like w. Each round is one tree reduction over the cached
    blocks; only w and the partial sums cross between driver and executors."""
    w = np.asarray(w0, dtype=float)
    for _ in range(steps):
        w = update(w, tree_sum(blocks, lambda b, w=w: local(b, w)))
    return w
