"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram binds three of them: the
first rotated by two places, the second by one, the third as it is, multiplied together. A
text is the sum of its trigrams' vectors, a language the sum of its texts, and a text gets
the language whose vector has the highest cosine with its own. Runs of non-letters count as
one word boundary, so digits, symbols and mark-up say nothing about the language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import list_column, map_columns

DIMENSIONS = 1024
UNDETERMINED = "und"
_CHUNK_CHARS = 1 << 21
_CELLS = 1 << 23


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    """The fixed random vector of a letter; code 0 is the word boundary."""
    return (np.random.default_rng(code).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.float32)


def _chunks(texts: list[str]):
    """Rows and their texts, about _CHUNK_CHARS characters at a time. A longer text is cut;
    neighbouring parts share two characters, so no trigram is lost."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text) - 2, 1), _CHUNK_CHARS):
            part = text[at : at + _CHUNK_CHARS + 2]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= _CHUNK_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def _trigrams(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per trigram occurrence its part and its number among the distinct trigrams, and the
    three letters of each distinct trigram."""
    lowered = [part.lower() for part in parts]
    codes = np.frombuffer("\0".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    part = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in lowered])
    part = np.concatenate([[0], part])[: len(codes)]
    codes = np.where(_letters()[codes], codes, 0)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    codes, part = codes[keep], part[keep]
    used = np.zeros(0x110000, bool)
    used[codes] = True
    alphabet = np.flatnonzero(used)
    number = np.zeros(0x110000, np.int64)
    number[alphabet] = np.arange(len(alphabet))
    symbols, k = number[codes], len(alphabet)
    grams = (symbols[:-2] * k + symbols[1:-1]) * k + symbols[2:]
    middle = codes[1:-1] != 0
    grams, part = grams[middle], part[1:-1][middle]
    if k**3 <= _CELLS:
        number = np.zeros(k**3, np.int32)
        number[grams] = 1
        distinct = np.flatnonzero(number)
        number[distinct] = np.arange(len(distinct))
        which = number[grams]
    else:
        distinct, which = np.unique(grams, return_inverse=True)
    letters = alphabet[np.stack([distinct // (k * k), distinct // k % k, distinct % k], axis=1)] if len(distinct) else np.zeros((0, 3), np.int64)
    return part, which, letters


def _vectors(letters: np.ndarray) -> np.ndarray:
    """The bound vector of each trigram."""
    alphabet, which = np.unique(letters, return_inverse=True)
    base = np.stack([_letter_vector(int(c)) for c in alphabet])
    which = which.reshape(letters.shape)
    return np.roll(base, 2, axis=1)[which[:, 0]] * np.roll(base, 1, axis=1)[which[:, 1]] * base[which[:, 2]]


def text_vectors(texts: list[str], groups: np.ndarray, n_groups: int) -> np.ndarray:
    """The bundled vector of each group of texts; `groups` numbers the group of each text."""
    out = np.zeros((n_groups, DIMENSIONS), np.float64)
    for rows, parts in _chunks(texts):
        part, which, letters = _trigrams(parts)
        if not len(letters):
            continue
        vectors = _vectors(letters)
        seen, group = np.unique(groups[np.asarray(rows)], return_inverse=True)
        group = group[part]
        step = max(1, _CELLS // len(letters))
        order = np.argsort(group, kind="stable") if len(seen) > step else slice(None)
        group, which = group[order], which[order]
        for low in range(0, len(seen), step):
            high = min(low + step, len(seen))
            own = slice(*np.searchsorted(group, [low, high])) if len(seen) > step else slice(None)
            counts = np.bincount((group[own] - low) * len(letters) + which[own], minlength=(high - low) * len(letters))
            out[seen[low:high]] += counts.reshape(high - low, len(letters)).astype(np.float32) @ vectors
    return out


def fit_language_vectors(df: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The bundled vector of each language, from all rows with a text and a language.

    Each task sums its texts per language and Spark adds the sums, so the result is one
    vector per language whatever the number of rows. Without such rows it is empty.
    """

    def sums(texts: pa.Array, langs: pa.Array) -> list[pa.Array]:
        names, groups = np.unique(np.array(langs.to_pylist(), object).astype(str), return_inverse=True)
        vectors = text_vectors(texts.to_pylist(), groups, len(names))
        n = len(texts)
        rows = [(str(names[i]), vectors[i]) for i in range(len(names))]
        filled = np.concatenate([v for _, v in rows]) if rows else np.zeros(0)
        offsets = np.minimum(np.arange(n + 1), len(rows)) * DIMENSIONS
        return [pa.array([name for name, _ in rows] + [None] * (n - len(rows)), pa.string()), list_column(filled, offsets)]

    given = df.where(df[text].isNotNull() & df[lang].isNotNull())
    parts = map_columns(given, [text, lang], "lang_name string, vector array<double>", sums, []).where("lang_name IS NOT NULL")
    total = parts.select("lang_name", F.posexplode("vector").alias("at", "x")).groupBy("lang_name", "at").agg(F.sum("x").alias("x"))
    whole = total.groupBy("lang_name").agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("vector"))
    return {r["lang_name"]: np.array(r["vector"]) for r in whole.collect() if any(r["vector"])}


def predict_language(df: DataFrame, languages: dict[str, np.ndarray], text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine with that language's vector (0 to 1).

    A text that is null or has no letter, and every text when no language was learned, gets
    `und` and 0. Equal cosines go to the language that sorts first.
    """
    names = sorted(languages)
    table = np.stack([languages[n] / np.linalg.norm(languages[n]) for n in names]) if names else None

    def predict(texts: pa.Array) -> list[pa.Array]:
        n = len(texts)
        vectors = text_vectors([t or "" for t in texts.to_pylist()], np.arange(n), n)
        length = np.linalg.norm(vectors, axis=1)
        known = length > 0
        if table is None:
            return [pa.array([UNDETERMINED] * n, pa.string()), pa.array(np.zeros(n))]
        cosines = vectors @ table.T / np.where(known, length, 1)[:, None]
        best = cosines.argmax(axis=1)
        score = np.where(known, np.clip(cosines[np.arange(n), best], 0, 1), 0.0)
        return [pa.array([names[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()), pa.array(score)]

    return map_columns(df, [text], "lang_pred string, score double", predict, df.columns if carry is None else carry)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    The other quarter (`held_out`, by a checksum of the id) measures the accuracy.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    languages = fit_language_vectors(docs.where("NOT held_out"))
    return predict_language(docs, languages, carry=["doc_id", "held_out"])
