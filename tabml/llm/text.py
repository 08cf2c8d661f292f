"""Shared text handling: word hashes over UTF-8 bytes and whole-column Arrow maps.

Words are runs of bytes other than ASCII white space, compared with A-Z lower-cased. A word
is known by a 64-bit hash. Hashes of a whole batch come from one running sum, so the cost is
a few array operations per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabml.session import ship_package

PIECE_BYTES = 1 << 18
BATCH_BYTES = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


#: A fixed random 64-bit value per byte.
CASED = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: The same, but upper-case letters share the value of the lower-case ones.
UNCASED = CASED.copy()
UNCASED[ord("A") : ord("Z") + 1] = CASED[ord("a") : ord("z") + 1]
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces of about PIECE_BYTES that never split a word."""
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data):
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            if row > at:
                end = int(row)
                break
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
                break
            end = min(end + PIECE_BYTES, len(data))
        yield at, end
        at = end


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = UNCASED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the range of words of each row (as offsets), and where words
    begin and end in the bytes. `values` decides whether case counts."""
    hashes, begins, ends = [], [], []
    for at, end in _pieces(data, offsets):
        piece = data[at:end]
        space = _SPACE[piece]
        first = np.zeros(len(piece) + 1, bool)
        first[0] = first[-1] = True
        inside = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[inside] = True
        begin = first[:-1].copy()
        begin[1:] |= space[:-1]
        stop = first[1:].copy()
        stop[:-1] |= space[1:]
        begin, stop = np.flatnonzero(begin & ~space), np.flatnonzero(stop & ~space) + 1
        up, down = _powers(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[:-1], out=total[1:])
        hashes.append(mix((total[stop] - total[begin]) * down[begin]))
        begins.append(begin + at)
        ends.append(stop + at)
    if not hashes:
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), empty, empty
    begin = np.concatenate(begins)
    return np.concatenate(hashes), np.searchsorted(begin, offsets), begin, np.concatenate(ends)


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the runs of k words in their order; of fewer words, the whole sequence as one;
    of no words, none."""
    if not len(hashes):
        return hashes
    k = min(k, len(hashes))
    out = np.full(len(hashes) - k + 1, k, np.uint64)
    for i in range(k):
        out = (out ^ hashes[i : len(hashes) - k + 1 + i]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of k words."""
    return np.unique(runs(hashes, k))


def binary_column(values: list[np.ndarray]) -> pa.Array:
    """One binary cell per array."""
    return pa.array([v.tobytes() for v in values], pa.binary())


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from the values of all rows and the offsets of the rows."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES at most."""
    for batch in batches:
        step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, BATCH_BYTES))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def map_columns(
    df: DataFrame, inputs: list[str], outputs: str, compute: Callable[..., list[pa.Array]], carry: list[str]
) -> DataFrame:
    """`carry` columns beside new columns that `compute` makes from the `inputs`.

    `outputs` is the DDL of the new columns. A carried column of the same name as a new one
    is left out. Partitions are read in batches of about BATCH_BYTES, so memory is bounded
    but for a single longer text.
    """
    ship_package(df.sparkSession)
    new = T.StructType.fromDDL(outputs)
    carry = [c for c in carry if c not in new.names]
    schema = T.StructType([df.schema[c] for c in carry] + new.fields)
    sent = list(dict.fromkeys([*carry, *inputs]))  # a column that is both crosses to Python once
    given = df.select(*[df[c].alias(f"column_{i}") for i, c in enumerate(sent)])
    n, read = len(carry), [sent.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            columns = batch.columns
            yield pa.RecordBatch.from_arrays(columns[:n] + compute(*[columns[i] for i in read]), schema.names)

    return given.mapInArrow(run, schema)
