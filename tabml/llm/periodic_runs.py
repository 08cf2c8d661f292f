"""Find stretches of text that repeat with a period, and drop all but their first period.

A run is a stretch of words in which words `period` apart are equal, at least twice the period
long, that no neighbouring word extends. Texts are read as sequences of numbers. At each dyadic
scale B they are cut into blocks of B words. A run of period 2B to 4B holds a whole block and,
one period later, its copy, so every block is sought in the words that follow it: the sums of
squared differences at all distances come from one convolution, by an exact number-theoretic
transform, and a copy is where the sum is zero. Neighbouring blocks with copies at the same
distance belong to one run, whose ends then lie less than a block away and are bisected.

Blocks in which some word does not occur again soon enough have no copy and are left out before
the transform. That is nearly all of ordinary prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import CASED, map_columns, mix, text_buffer, words

MIN_LENGTH = 12
#: A prime below 2^31 whose multiplicative group has elements of order 2^27.
PRIME = np.uint64(15 * 2**27 + 1)
GENERATOR = 31
#: Numbers that one transform call handles at once.
CHUNK = 1 << 21
_BASES = (1_234_567_891, 987_654_321)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a number modulo the prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), int(PRIME))) % PRIME])
    return out[:n]


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row, whose length is a power of two.

    The forward transform leaves its result in bit-reversed order and the inverse takes it so;
    products of transforms do not mind.
    """
    n = rows.shape[1]
    root = pow(GENERATOR, (int(PRIME) - 1) // n, int(PRIME))
    twiddles = _powers(pow(root, -1, int(PRIME)) if inverse else root, max(n // 2, 1))
    halves = [n >> i for i in range(1, n.bit_length())]
    for half in reversed(halves) if inverse else halves:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        factor = twiddles[:: n // (2 * half)]
        if inverse:
            high = high * factor % PRIME
            rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], 2)
        else:
            rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * factor % PRIME], 2)
        rows = rows.reshape(-1, n)
    return rows * np.uint64(pow(n, -1, int(PRIME))) % PRIME if inverse else rows


def _copies(numbers: np.ndarray, begins: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the distances from low to high - 1 at which the squared differences sum to 0.

    `numbers` goes on for `high + size` places after the last block.
    """
    width = 1 << (high - low + size - 2).bit_length()
    blocks, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(begins), max(1, CHUNK // width)):
        begin = begins[at : at + max(1, CHUNK // width), None]
        block = numbers[begin + np.arange(size)]
        window = numbers[begin + np.arange(low, high + size - 1)]
        reversed_block, later = np.zeros((2, len(begin), width), np.uint64)
        reversed_block[:, :size] = block[:, ::-1]
        later[:, : window.shape[1]] = window
        products = _transform(_transform(reversed_block) * _transform(later) % PRIME, inverse=True)[:, size - 1 : size - 1 + high - low]
        squares = np.zeros((len(begin), window.shape[1] + 1), np.uint64)
        np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
        sums = squares[:, size:] - squares[:, :-size] + (block * block % PRIME).sum(1, keepdims=True)
        found, distance = np.nonzero(sums % PRIME == 2 * products % PRIME)
        blocks.append(begin[found, 0])
        distances.append(distance + low)
    return np.concatenate(blocks), np.concatenate(distances)


class _Stretches:
    """Compares stretches of the sequence in constant time, by sums over two random bases."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.powers = [_powers(base, len(numbers) + 1) for base in _BASES]
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(numbers * p[:-1] % PRIME) % PRIME]) for p in self.powers]

    def equal(self, begin: np.ndarray, distance: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the words from `begin` equal those `distance` later, for `length` words."""
        same = np.ones(len(begin), bool)
        for powers, sums in zip(self.powers, self.sums):
            here = sums[begin + length] + PRIME - sums[begin]
            there = sums[begin + distance + length] + PRIME - sums[begin + distance]
            same &= here % PRIME * powers[distance] % PRIME == there % PRIME
        return same


def find_runs(hashes: np.ndarray, offsets: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and smallest period of every run of the sequences that lie one after another,
    by begin, then period."""
    n = len(hashes)
    lengths = np.diff(offsets)
    longest = int(lengths.max(initial=0))
    if longest < min_length:
        return (np.zeros(0, np.int64),) * 3
    text = np.repeat(np.arange(len(lengths)), lengths)
    numbers = np.concatenate([mix(hashes) % PRIME, np.zeros(2 * longest + 8, np.uint64)])
    order = np.lexsort((hashes, text))
    again = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    next_same = np.full(n, n, np.int64)
    next_same[order[:-1][again]] = (order[1:] - order[:-1])[again]
    stretches = _Stretches(numbers[:n])
    found = []
    size = 2
    while (low := 1 if size == 2 else 2 * size) <= longest // 2:
        high = min(4 * size, longest // 2 + 1)
        begins = np.arange(0, n - size + 1, size)
        recurring = np.concatenate([[0], np.cumsum(next_same < high)])
        begins = begins[(recurring[begins + size] - recurring[begins] == size) & (text[begins] == text[begins + size - 1])]
        begin, distance = _copies(numbers, begins, size, low, high)
        inside = begin + distance + size <= offsets[text[begin] + 1]
        begin, distance = begin[inside], distance[inside]
        true = stretches.equal(begin, distance, size)
        begin, distance = begin[true], distance[true]
        order = np.lexsort((begin, distance))
        begin, distance = begin[order], distance[order]
        joined = (np.diff(begin) == size) & (np.diff(distance) == 0)
        first, last = np.concatenate([[True], ~joined]), np.concatenate([~joined, [True]])
        if len(begin):
            start, stop, distance = begin[first], begin[last] + size, distance[first]
            left, right = np.zeros_like(start), np.zeros_like(start)
            most_left = np.minimum(start - offsets[text[start]], size)
            most_right = np.minimum(offsets[text[start] + 1] - distance - stop, size)
            step = size
            while step:
                more = np.flatnonzero(left + step <= most_left)
                more = more[stretches.equal(start[more] - left[more] - step, distance[more], left[more] + step)]
                left[more] += step
                more = np.flatnonzero(right + step <= most_right)
                more = more[stretches.equal(stop[more], distance[more], right[more] + step)]
                right[more] += step
                step //= 2
            found.append(np.stack([start - left, stop + right + distance, distance]))
        size *= 2
    start, stop, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    long_enough = stop - start >= np.maximum(min_length, 2 * period)
    start, stop, period = start[long_enough], stop[long_enough], period[long_enough]
    # a stretch also repeats with multiples of its period; the smallest is the run's
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (np.diff(start) != 0) | (np.diff(stop) != 0)
    start, stop, period = start[smallest], stop[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def _join_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Texts of the given words, joined by single spaces; `rows` are their offsets."""
    sizes = end - begin + 1
    last = rows[1:][rows[1:] > rows[:-1]] - 1
    sizes[last] -= 1
    stops = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(begin - stops[:-1], sizes) + np.arange(stops[-1])
    spaces = stops[1:] - 1
    keep = np.ones(len(sizes), bool)
    keep[last] = False
    out = data[np.minimum(source, max(len(data) - 1, 0))]
    out[spaces[keep]] = ord(" ")
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(stops[rows]), pa.py_buffer(out)).cast(pa.string())


def _runs_of_texts(texts: pa.Array) -> list[pa.Array]:
    data, offsets = text_buffer(texts)
    hashes, rows, begin, end = words(data, offsets, CASED)
    rows = rows.astype(np.int64)
    start, stop, period = find_runs(hashes, rows)
    dropped = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, stop, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    kept_rows = np.concatenate([[0], np.cumsum(kept)])[rows]
    collapsed = _join_words(data, begin[kept], end[kept], kept_rows)
    run_rows = np.searchsorted(start, rows)
    text = np.searchsorted(rows, start, "right") - 1
    fields = [pa.array(start - rows[text]), pa.array(stop - start), pa.array(period)]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return [pa.ListArray.from_arrays(pa.array(run_rows, pa.int32()), runs), collapsed]


def periodic_runs(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """All runs of every text and the text without their repeats.

    `runs` holds start (the word's number from 0), length and period of each run of at least 12
    words, by start, then period. `collapsed` has the words, joined by single spaces, that lie in
    no run after its first period. A null or empty text has no runs and collapses to ''. Words are
    whatever ASCII white space separates, and case counts. Rows are handled one by one, so repeated
    rows and ids do no harm; a column named `runs` or `collapsed` is replaced.
    """
    carry = docs.columns if carry is None else carry
    return map_columns(docs, [text], f"runs {RUNS}, collapsed string", _runs_of_texts, carry)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: lowest start, then period), and
    digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
