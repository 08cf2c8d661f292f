"""Token-id files packed with Simple-8b.

A file holds blocks of whole documents. A block's ids are packed into 64-bit words: four bits
select how many ids share the other sixty, from 60 ids of one bit to one id of sixty. An id
that needs more than sixty bits is an escape: its word only marks the place, and the id
itself follows the packed words. Every block stores the offsets of its documents, so one
document or one block can be read alone, and unpacking is a few array operations per selector.

The blocks lie in Parquet files, so Spark commits them once however often a task is retried.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.llm.text import binary_column, list_column
from tabml.session import scratch_path, ship_package

END_OF_DOCUMENT = 2
BLOCK_IDS = 1 << 18
_REMEMBERED_WORDS = 600_000
#: A word, or only its Latin letters if an ASCII mark comes next; the rest of it is then the next
#: match. Other letters, and İ, may turn into a letter and a mark when normalised.
_WORD = re.compile(r"[^\W\d_\u0130\u0300-\U0010ffff]++(?=[!-/:-@\[-`{-~])|[^ \n]+")
#: Ids per word and bits per id, by selector; selector 0 is the escape.
_COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(ids: np.ndarray) -> np.ndarray:
    """Simple-8b words of unsigned 64-bit ids, then the escaped ids as they are."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    choice = np.zeros(n, np.uint8)
    wide = np.zeros(n + 61, np.int32)  # how many ids before a place are too wide
    for selector in range(len(_COUNTS) - 1, 0, -1):
        count, bits = int(_COUNTS[selector]), int(_BITS[selector])
        np.cumsum(ids >= np.uint64(1 << bits), out=wide[1 : n + 1])
        wide[n + 1 :] = wide[n]  # the last word may be partly filled
        choice[wide[count : count + n] == wide[:n]] = selector
    steps, at, starts = _COUNTS[choice].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = choice[starts] if n else choice
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector in range(1, len(_COUNTS)):
        own = np.flatnonzero(chosen == selector)
        slots = np.arange(_COUNTS[selector])
        shifts = (slots * _BITS[selector]).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(padded[starts[own][:, None] + slots] << shifts, axis=1)
    return np.concatenate([words, ids[starts[chosen == 0]]]) if n else words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The n ids of a packed block."""
    counts = _COUNTS[np.minimum(words >> np.uint64(60), 14).astype(np.int64)]
    ends = np.cumsum(counts)
    packed = words[: int(np.searchsorted(ends, n)) + 1] if n else words[:0]
    selectors = (packed >> np.uint64(60)).astype(np.int64)
    starts = ends[: len(packed)] - counts[: len(packed)]
    out = np.zeros(n + 60, np.uint64)
    for selector in range(1, len(_COUNTS)):
        own = np.flatnonzero(selectors == selector)
        slots = np.arange(_COUNTS[selector])
        shifts = (slots * _BITS[selector]).astype(np.uint64)
        mask = np.uint64((1 << int(_BITS[selector])) - 1)
        out[starts[own][:, None] + slots] = (packed[own][:, None] >> shifts) & mask
    escaped = starts[selectors == 0]
    out[escaped] = words[len(packed) : len(packed) + len(escaped)]
    return out[:n]


class WordTokenizer:
    """The ids of whole texts from a lower-casing tokenizer that never joins text over a space
    or between a letter and a mark behind it.

    Repeated words are looked up; new ones go through the tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers."""
        if text.isascii() and "<|" not in text:  # special tokens are told apart by case
            text = text.lower()
        words = _WORD.findall(text)
        found = list(map(self.words.get, words))
        if None in found:
            if len(self.words) >= _REMEMBERED_WORDS:
                self.words.clear()
            new = list({w for w, ids in zip(words, found) if ids is None})
            encoded = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, np.uint32)
            at = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(new) + 1))
            fresh = {w: ids[at[i] : at[i + 1]].tobytes() for i, w in enumerate(new)}
            self.words.update(fresh)
            found = [fresh[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


@lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """Kept by a worker process for its next tasks, so they know the words of the earlier ones."""
    return WordTokenizer(path)


_BLOCK_SCHEMA = "part int, block int, n_ids long, doc_ids array<long>, doc_offsets array<long>, words binary"


def write_token_files(df: DataFrame, tokenizer_path: str, path: str, end_id: int = END_OF_DOCUMENT, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each with `end_id` behind it, in ascending order of key.

    Rows are dealt out by key range, so file order is key order and no task sorts more than
    its range. A null text has only the end id. Null keys come first; rows of one key are
    ordered by text. The path must be new.
    """
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = np.uint32(end_id).tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(SparkFiles.get(name))
        part, number = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(t) // 4 for t in texts])]).astype(np.int64)
            packed = pack(np.frombuffer(b"".join(texts), np.uint32))
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([offsets[-1]], pa.int64())]
            columns += [pa.array([keys], pa.list_(pa.int64())), list_column(offsets, np.array([0, len(offsets)])), binary_column([packed])]
            return pa.RecordBatch.from_arrays(columns, ["part", "block", "n_ids", "doc_ids", "doc_offsets", "words"])

        size = 0
        for batch in batches:
            for row_key, row_text in zip(batch.column(0), batch.column(1)):
                keys.append(row_key.as_py())
                texts.append(tokenizer.encode(row_text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    number, size, keys, texts = number + 1, 0, [], []
        if keys:
            yield block()

    given = df.select(df[key].cast("long").alias("key"), df[text].alias("text"))
    ordered = given.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
    ordered.mapInArrow(blocks, _BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and ids (binary,
    little-endian unsigned 32-bit)."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("block_start"))
    placed = blocks.join(within.join(starts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start")), ["part", "block"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, n, keys, offsets, words = (batch.column(i)[row] for i in range(5))
                ids = unpack(np.frombuffer(words.as_py(), np.uint64), n.as_py()).astype(np.uint32)
                offsets = offsets.values.to_numpy()
                cells = binary_column([ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])])
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(offsets[:-1] + start.as_py()), cells], ["doc_id", "start", "ids"])

    return placed.select("start", "n_ids", "doc_ids", "doc_offsets", "words").mapInArrow(documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to packed files and describe what they read back as."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
