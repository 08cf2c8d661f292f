"""Language-model scores from a hidden Markov model of words.

The model writes a text word by word while it moves between a few latent states, which come to
stand for languages and styles. States emit symbols: each of the most frequent words is one,
other words share a symbol by their last two bytes, and the end of a text is one. Within a
shared symbol, a word has its own probability from its count, and one share is kept for words
never seen, so the probabilities of all texts sum to one.

Training is Baum-Welch: tasks compute the expected counts of their texts, Spark adds them up,
and the driver turns the sums, whose size doesn't depend on the texts, into the next model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import binary_column, map_columns, small_batches, text_buffer, words
from tabml.session import cut_lineage, scratch_path, ship_package

STATES = 8
FREQUENT_WORDS = 4096
COUNTED_WORDS = 1 << 17
ROUNDS = 5
_ENDINGS = 256
_PRIOR = 200.0


@dataclass(frozen=True)
class Vocabulary:
    """Hashes (ascending), counts and symbols of the COUNTED_WORDS most frequent words; for each
    ending the weight of all other words with it; and the totals of tokens, types and texts."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_weights: np.ndarray
    tokens: int
    types: int
    texts: int

    @property
    def n_symbols(self) -> int:
        return FREQUENT_WORDS + _ENDINGS + 1


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word of a column, and the range of words of each row."""
    data, offsets = text_buffer(column)
    hashes, word_offsets, begins, ends = words(data, offsets)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    before = np.where(ends - 2 >= begins, lower[np.maximum(ends - 2, 0)] if len(data) else 0, 0)
    return hashes, (before.astype(np.int32) * 31 + lower[ends - 1]) % _ENDINGS, word_offsets


def count_words(texts: DataFrame) -> DataFrame:
    """The count of every distinct word: hash, ending, n. Each task adds up its batches first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, endings, _ = _tokens(batch.column(0))
            distinct, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(endings[first].astype(np.int32)), pa.array(n)], ["hash", "ending", "n"])

    return texts.mapInArrow(count, "hash long, ending int, n long").groupBy("hash").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """The bounded part of the counts that every task needs."""
    top = counts.orderBy(F.desc("n"), "hash").limit(COUNTED_WORDS).toArrow()
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toArrow()
    hashes, n, ending = (top[c].to_numpy() for c in ("hash", "n", "ending"))
    weights = np.ones(_ENDINGS)
    np.add.at(weights, totals["ending"].to_numpy(), totals["n"].to_numpy() + totals["types"].to_numpy())
    np.subtract.at(weights, ending[:FREQUENT_WORDS], n[:FREQUENT_WORDS] + 1)
    symbols = np.where(np.arange(len(hashes)) < FREQUENT_WORDS, np.arange(len(hashes)), FREQUENT_WORDS + ending)
    order = np.argsort(hashes.view(np.uint64))
    tokens, types = int(totals["n"].to_numpy().sum()) + texts, int(totals["types"].to_numpy().sum()) + (texts > 0)
    return Vocabulary(hashes.view(np.uint64)[order], n[order], symbols[order], weights, tokens, types, texts)


def _symbols(vocabulary: Vocabulary, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word, and its place in the vocabulary or -1."""
    if not len(vocabulary.hashes):
        return FREQUENT_WORDS + endings, np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
    place = np.where(vocabulary.hashes[place] == hashes, place, -1)
    return np.where(place >= 0, vocabulary.symbols[place], FREQUENT_WORDS + endings), place


def _sequences(vocabulary: Vocabulary, column: pa.Array) -> tuple[np.ndarray, ...]:
    """Symbols of all texts with their end symbols, the range of each text, and per word its
    hash, place in the vocabulary and ending, with the range of each text's words."""
    hashes, endings, offsets = _tokens(column)
    symbols, place = _symbols(vocabulary, hashes, endings)
    symbols = np.insert(symbols, offsets[1:], FREQUENT_WORDS + _ENDINGS).astype(np.int32)
    return symbols, offsets + np.arange(len(offsets)), hashes, place, endings, offsets


@dataclass(frozen=True)
class MarkovModel:
    """Start, transition and emission (by symbol) probabilities of the states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _forward(model: MarkovModel, symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray, keep: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Natural-log likelihood of sequences that come longest first, by the scaled recursion, and
    how many of them reach each step; `keep` takes the state probabilities and scales, step by
    step."""
    likelihood, at = np.zeros(len(begins)), 0
    state = None
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")  # longer than each step
    for step, n in enumerate(active):
        emitted = model.emits[symbols[begins[:n] + step]]
        state = emitted * model.start if state is None else (state[:n] @ model.moves) * emitted
        scale = state.sum(axis=1)
        state /= scale[:, None]
        likelihood[:n] += np.log(scale)
        if keep is not None:
            keep[0][at : at + n], keep[1][at : at + n] = state, scale
            at += n
    return likelihood, active


def expected_counts(model: MarkovModel, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of some texts, each taken as a whole."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = offsets[:-1][order], lengths[order]
    states, scales = np.zeros((len(symbols), len(model.start))), np.zeros(len(symbols))
    _, active = _forward(model, symbols, begins, lengths, (states, scales))
    seen = np.zeros(len(symbols), np.int64)
    ahead = np.ones((len(begins), len(model.start)))
    moves = np.zeros_like(model.moves)
    end = len(symbols)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = end - n
        seen[at:end] = symbols[begins[:n] + step]
        if step:
            back = model.emits[seen[at:end]] * ahead[:n] / scales[at:end, None]
            before = at - active[step - 1]
            moves += states[before : before + n].T @ back
        states[at:end] *= ahead[:n]
        if step:
            ahead[:n] = back @ model.moves.T
        end = at
    emits = np.stack([np.bincount(seen, states[:, k], len(model.emits)) for k in range(len(model.start))], axis=1)
    return states[: len(begins)].sum(axis=0), moves * model.moves, emits


def _written_symbols(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The symbols of all texts, written once for all rounds of training: one row for each batch of
    texts, with the range of each text."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            symbols, offsets, *_ = _sequences(shared.value, batch.column(0))
            yield pa.RecordBatch.from_arrays([binary_column([symbols.astype(np.int16)]), binary_column([offsets.astype(np.int64)])], ["symbols", "offsets"])

    path = scratch_path(texts.sparkSession, "word-symbols")
    texts.mapInArrow(pack, "symbols binary, offsets binary").write.option("compression", "zstd").parquet(path)
    return texts.sparkSession.read.parquet(path)


def fit_markov(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> MarkovModel:
    """Baum-Welch over all texts (column `text`), from a fixed random start."""
    spark = texts.sparkSession
    sequences = _written_symbols(texts, vocabulary) if vocabulary.texts else None
    n, random = vocabulary.n_symbols, np.random.default_rng(7)
    model = MarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / (STATES - 1)) + np.eye(STATES) * (0.98 - 0.02 / (STATES - 1)), np.full((n, STATES), 1 / n))
    model = MarkovModel(model.start, model.moves, (lambda e: e / e.sum(axis=0))(random.gamma(2.0, size=(n, STATES))))
    size = STATES + STATES * STATES + n * STATES
    for _ in range(rounds if vocabulary.texts else 0):
        shared = spark.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for symbols, offsets in zip(batch.column(0), batch.column(1)):
                    symbols, offsets = np.frombuffer(symbols.as_py(), np.int16), np.frombuffer(offsets.as_py(), np.int64)
                    total += np.concatenate([c.ravel() for c in expected_counts(shared.value, symbols, offsets)])
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["at", "x"])

        sums = sequences.mapInArrow(count, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
        total = np.zeros(size)
        total[sums["at"].to_numpy()] = sums["x"].to_numpy()
        start, moves, emits = total[:STATES], total[STATES : STATES + STATES**2].reshape(STATES, STATES), total[STATES + STATES**2 :].reshape(n, STATES)
        common = (emits.sum(axis=1) + 1) / (emits.sum() + n)
        model = MarkovModel(
            (start + 1) / (start.sum() + STATES),
            (moves + 0.1) / (moves.sum(axis=1, keepdims=True) + 0.1 * STATES),
            (emits + _PRIOR * common[:, None]) / (emits.sum(axis=0) + _PRIOR),
        )
    return model


def score_texts(df: DataFrame, training: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add to every row the log10 probability of its whole text, learned from `training`.

    New columns: n_tokens (words and one end), n_known (those in the training texts),
    train_tokens, base_score (each token by its own count with one added) and score (the
    model). Words are runs of anything but ASCII white space, A-Z in lower case. A null text is
    an empty one, which is an end alone. Without training texts all tokens are unknown.
    """
    spark = df.sparkSession
    ship_package(spark)
    given = training.select(F.col(text).alias("text"))
    counts = cut_lineage(count_words(given))
    vocabulary = _vocabulary(counts, given.count())
    shared = spark.sparkContext.broadcast((fit_markov(given, vocabulary), vocabulary))
    end_log = float(np.log10(vocabulary.texts + 1))

    def score(column: pa.Array) -> list[pa.Array]:
        model, vocabulary = shared.value
        symbols, ranges, hashes, place, endings, offsets = _sequences(vocabulary, column)
        lengths = np.diff(ranges)
        order = np.argsort(-lengths, kind="stable")
        likelihood = np.zeros(len(column))
        likelihood[order] = _forward(model, symbols, ranges[:-1][order], lengths[order])[0] / np.log(10)
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        known = place >= 0
        logs = np.zeros(len(place))
        logs[known] = np.log10(vocabulary.counts[place[known]] + 1)
        frequent = known.copy()
        frequent[known] = vocabulary.symbols[place[known]] < FREQUENT_WORDS
        inner = np.where(frequent, 0, (logs if len(logs) else 0) - np.log10(vocabulary.ending_weights[endings]))
        sums = [np.bincount(row, w, len(column)).astype(float) for w in (logs, inner, known)]
        pairs = np.stack([row[~known].astype(np.uint64), hashes[~known]], axis=1)
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        new = np.flatnonzero(np.append(True, (np.diff(pairs.view(np.int64), axis=0) != 0).any(axis=1)))[: len(pairs)]
        times = np.diff(np.append(new, len(pairs)))
        rare = pa.StructArray.from_arrays([pa.array(pairs[new, 1].view(np.int64)), pa.array(times.astype(np.int32))], ["hash", "times"])
        ends = np.searchsorted(pairs[new, 0], np.arange(len(column) + 1).astype(np.uint64)).astype(np.int32)
        return [pa.array(lengths), pa.array(sums[2].astype(np.int64)), pa.array(sums[0]), pa.array(likelihood + sums[1]), pa.ListArray.from_arrays(pa.array(ends), rare)]

    new = "n_tokens long, known long, logs double, partial double, rare array<struct<hash: long, times: int>>"
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    carry = [c for c in (df.columns if carry is None else carry) if c not in names]
    packed = df.select(F.struct(*[df[c] for c in carry]).alias("carried"), df[text].alias("text"))
    parts = cut_lineage(map_columns(packed, ["text"], new, score, ["carried"]).withColumn("row", F.monotonically_increasing_id()))
    rare = parts.select("row", F.inline("rare")).join(counts.select("hash", "n"), "hash")
    rare = rare.groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    has_end = int(vocabulary.texts > 0)
    return parts.join(rare, "row", "left").select(
        "carried.*",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + has_end).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs + end_log - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.types + 1))).alias("base_score"),
        (F.col("partial") + rare_logs).alias("score"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document, learned from six sevenths of them; the others are
    `held_out`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)))
    return score_texts(docs, docs.where("NOT held_out"), carry=["doc_id", "held_out"])
