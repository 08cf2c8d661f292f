"""Fingerprints of texts whose agreement estimates how much the texts have in common.

A text's terms are its pairs of neighbouring words, each weighted by how often it occurs. Consistent
weighted sampling draws one term per place of the fingerprint: every term gets two gamma-distributed
values and a uniform one, fixed by the term and the place, from which follow a grid of weights and a
score, and the term of lowest score is drawn together with its grid weight. Two texts then draw the
same with a probability equal to their generalised Jaccard similarity, the sum of the smaller over
the sum of the larger weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.text import map_columns, mix, text_buffer, words

SAMPLES = 128
#: Hexadecimal digits per sample.
DIGITS = 4
TABLE = 1 << 16
#: Terms whose scores are computed at once.
CHUNK = 1 << 10
_EDGE = np.uint64(0x5851F42D4C957F2D)
_PLACES = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def _random_values() -> list[np.ndarray]:
    """Gamma(2, 1) values r, uniform values b and the logarithms of more gamma values, each as all
    windows of SAMPLES neighbours. A term takes the three windows that its hash names."""
    rng = np.random.default_rng(20240517)
    uniform = 1 - rng.random((5, TABLE + SAMPLES - 1))
    steps, scales = -np.log(uniform[0] * uniform[1]), -np.log(uniform[2] * uniform[3])
    return [np.lib.stride_tricks.sliding_window_view(v.astype(np.float32), SAMPLES) for v in (steps, uniform[4], np.log(scales))]


_WINDOWS: list[np.ndarray] = []


def _signature(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The samples of one text as 16-bit numbers, none of them 0."""
    if not _WINDOWS:
        _WINDOWS.extend(_random_values())
    best = np.full(SAMPLES, np.inf, np.float32)
    drawn = np.zeros(SAMPLES, np.uint64)
    places = np.arange(SAMPLES)
    logs = np.log(counts).astype(np.float32)[:, None]
    for at in range(0, len(terms), CHUNK):
        term = terms[at : at + CHUNK]
        step, shift, scale = (w[(term >> np.uint64(16 * i)) % np.uint64(TABLE)] for i, w in enumerate(_WINDOWS))
        level = np.floor(logs[at : at + CHUNK] / step + shift)
        score = scale - step * (level - shift + 1)
        lowest = score.argmin(0)
        value = score[lowest, places]
        better = value < best
        best[better] = value[better]
        grid = level[lowest, places].astype(np.int64).astype(np.uint64)
        drawn[better] = mix(term[lowest] + grid * _EDGE ^ _PLACES)[better]
    return (drawn % np.uint64(0xFFFF) + np.uint64(1)).astype(">u2")


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = text_buffer(texts)
    hashes, rows, _, _ = words(data, offsets)
    out = []
    for begin, end in zip(rows[:-1], rows[1:]):
        if begin == end:
            out.append("0" * DIGITS * SAMPLES)
            continue
        padded = np.concatenate([[_EDGE], hashes[begin:end], [_EDGE]])
        terms, counts = np.unique(mix(padded[:-1] * _EDGE + padded[1:]), return_counts=True)
        out.append(_signature(terms, counts).tobytes().hex())
    return pa.array(out, pa.string())


def _fingerprint_columns(*columns: pa.Array) -> list[pa.Array]:
    """Fingerprints of several columns; texts that recur in the batch are read once."""
    texts = pa.concat_arrays([c.cast(pa.large_string()).fill_null("") for c in columns]).dictionary_encode()
    prints = pc.take(_fingerprints(texts.dictionary), texts.indices)
    return [prints.slice(i * len(columns[0]), len(columns[0])) for i in range(len(columns))]


def fingerprint_texts(docs: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Add fingerprints of text columns; `outputs` names the new column for each text column.

    A fingerprint has 512 hexadecimal digits, four for each of 128 samples. Equal texts have equal
    ones, in any table. Words are whatever ASCII white space separates, with A-Z lower-cased, and
    the text's begin and end count as words. A text that is null, empty or only white space gets
    zeros, which no other text has. Rows are handled one by one; a column that has the name of a new
    one is replaced.
    """
    schema = ", ".join(f"`{name}` string" for name in outputs.values())
    return map_columns(docs, list(outputs), schema, _fingerprint_columns, docs.columns)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints: the estimated similarity, 0 to 1.

    Its standard error is 0.044 at most. Two texts without words are alike.
    """

    def sample(of: Column, place: Column) -> Column:
        return F.substr(of, place, F.lit(DIGITS))

    places = F.sequence(F.lit(1), F.lit(DIGITS * SAMPLES), F.lit(DIGITS))
    return F.size(F.filter(places, lambda p: sample(a, p) == sample(b, p))) / F.lit(float(SAMPLES))
