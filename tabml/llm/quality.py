"""Text quality by compression.

One Zstandard dictionary is built from text labelled good and one from text labelled bad. A
text that resembles good text gets smaller with the first. The difference of the two sizes
over their sum, turned into a probability by a logistic curve, is the score. The curve also
sees how far the text shrinks at all, since endlessly repeated words look alike to both
dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import map_columns
from tabml.session import cut_lineage

PIECE_CHARS = 1000
DICTIONARY_PIECES = 6000
CALIBRATION_TEXTS = 4000
LABELLED_ROWS = 40_000
DICTIONARY_BYTES = 1 << 17
_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the logistic curve over the measures of size."""

    good: bytes
    bad: bytes
    slopes: np.ndarray
    intercept: float

    def score(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measures @ self.slopes + self.intercept, -500, 500)))


def _pieces(text: str) -> Iterator[bytes]:
    """A text in pieces, so that the dictionary matters as much at its end as at its start."""
    for at in range(0, len(text), PIECE_CHARS):
        yield text[at : at + PIECE_CHARS].encode("utf-8", "replace")


def size_measures(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Two columns for each whole text: how much smaller it gets with the good dictionary than
    with the bad one, over the sum of both sizes; and the logarithm of its compressed share,
    never above 0. Both are 0 for an empty text."""
    kinds = [zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in (good, bad)]
    sizes = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        pieces = list(_pieces(text or ""))
        sizes[row] = [*(sum(len(kind.compress(p)) for p in pieces) for kind in kinds), sum(map(len, pieces))]
    both = np.maximum(sizes[:, 0] + sizes[:, 1], 1)
    shrunk = np.minimum(np.log(both / 2 / np.maximum(sizes[:, 2], 1)), 0)
    return np.stack([(sizes[:, 1] - sizes[:, 0]) / both, np.where(sizes[:, 2] > 0, shrunk, 0)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and intercept by Newton steps, with targets drawn in slightly so that separable
    classes have a finite curve."""
    n1 = y.sum()
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (len(y) - n1 + 2))
    scale = np.maximum(x.std(axis=0), 1e-9)
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * weights)
        weights = weights + step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return weights[:-1] / scale, float(weights[-1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", rows: int = LABELLED_ROWS) -> DataFrame:
    """The labelled documents to learn from: about `rows` of them, or all if there are fewer.

    They are drawn by a hash of the key, at one rate for all labels. Only keys are shuffled; the
    drawn ones are few enough to broadcast, so texts stay where they are. Of several labels for
    one key the highest counts.
    """
    known = labels.where(labels[label].isin(0, 1)).groupBy(key).agg(F.max(label).alias(label)).join(docs.select(key), key, "left_semi")
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return cut_lineage(docs.join(F.broadcast(drawn), key))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id") -> QualityModel | None:
    """Learn from rows with a text and a label of 0 or 1; None if a class has none.

    Fitting uses bounded samples drawn by hash: DICTIONARY_PIECES pieces of text per class
    for the dictionaries, and CALIBRATION_TEXTS texts per class, from rows whose pieces the
    dictionaries never hold, for the curve, weighted back to the classes' true shares.
    """
    given = labelled.where(labelled[text].isNotNull() & (F.length(text) > 0) & labelled[label].isin(0, 1))
    given = given.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(F.col(key).cast("string"), F.lit("part")).alias("part"))
    shares = {r["label"]: r["n"] for r in given.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(shares) < 2:
        return None
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_CHARS))
    pieces = given.where("pmod(part, 2) = 0").select("label", F.explode(F.transform(starts, lambda at: F.substring("text", at, PIECE_CHARS))).alias("piece"))

    def drawn(rows: DataFrame, column: str, label_value: int, n: int) -> list[str]:
        own = rows.where(F.col("label") == label_value)
        return [r[0] for r in own.orderBy(F.xxhash64(column, F.lit("draw")), column).limit(n).select(column).collect()]

    dictionaries = []
    for value in (1, 0):
        samples = [p.encode("utf-8", "replace") for p in drawn(pieces, "piece", value, DICTIONARY_PIECES)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=_LEVEL).as_bytes())
        except zstandard.ZstdError:  # too little text to train on: the text itself serves as the dictionary
            dictionaries.append(b" " * 8 + b"\n".join(samples)[-DICTIONARY_BYTES:])
    good, bad = dictionaries
    held = map_columns(given.where("pmod(part, 2) = 1"), ["text"], "measures array<double>", lambda t: [pa.array(list(size_measures(t.to_pylist(), good, bad)), pa.list_(pa.float64()))], ["label", "part"])
    by_label = [np.array([r["measures"] for r in held.where(F.col("label") == v).orderBy("part").limit(CALIBRATION_TEXTS).collect()]) for v in (0, 1)]
    if not all(map(len, by_label)):
        return QualityModel(good, bad, np.array([100.0, 0.0]), 0.0)
    x = np.concatenate(by_label)
    y = np.repeat([0.0, 1.0], [len(v) for v in by_label])
    slopes, intercept = _logistic(x, y)
    intercept += np.log(shares[1] / shares[0]) - np.log(len(by_label[1]) / len(by_label[0]))
    return QualityModel(good, bad, slopes, float(intercept))


def score_quality(df: DataFrame, model: QualityModel | None, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability that a whole text is good. Null and empty texts have no
    size difference and get the curve's value at 0; without a model every score is 0.5."""

    def score(texts: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.array(np.full(len(texts), 0.5))]
        return [pa.array(model.score(size_measures(texts.to_pylist(), model.good, model.bad)))]

    return map_columns(df, [text], "score double", score, df.columns if carry is None else carry)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; a third of them (`held_out`) never trains it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(labelled_sample(docs.where("NOT held_out").select("doc_id", "text"), labels))
    scored = score_quality(docs, model, carry=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
