"""SentencePiece BPE encoding and decoding with a table of last tokens.

BPE gives every prefix of a text one encoding, and that encoding is the encoding of a
shorter prefix plus one last token. So the encoder stores only the last token of each
prefix: an automaton lists the vocabulary entries that end at a position, and the entry that
may follow the last token of the prefix before it is the one. The ids are then read off
backwards. Two tokens may follow each other if merging their joined text gives back the same
two tokens; these answers are remembered.

No vocabulary entry holds a space or line break after another character, and some marks
never follow a letter in one. So a text is encoded run by run (spaces and a word, or the
marks after it), and repeated runs are looked up.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import list_column, map_columns

SPACE = "▁"
_REMEMBERED_RUNS = 500_000
_REMEMBERED_PAIRS = 500_000


def _run_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Runs between which no entry reaches: spaces and what follows them, line breaks, and
    marks after a word if no entry holds them after a letter."""
    pairs = {pair for piece in pieces for pair in pairwise(piece)}
    marks = set(string.punctuation) - {right for left, right in pairs if left.isalpha()}
    # signs such as ² count as word characters too, and an entry may hold one with a mark
    signs = {left for left, right in pairs if right in marks and re.match(r"[^\W\d_]", left)}
    word = f"{SPACE}*[^\\W\\d_{''.join(sorted(signs))}]++(?=[{re.escape(''.join(sorted(marks)))}])|" if marks else ""
    return re.compile(f"{word}{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class _TokenBytes(dict):
    """Ids of a token as 32-bit integers; a character outside the vocabulary gets the ids of
    its bytes."""

    byte_ids: list[int]

    def __missing__(self, char: str) -> bytes:
        return np.array([self.byte_ids[b] for b in char.encode()], np.int32).tobytes()


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model without begin and end ids."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: library.get_score(i) for i in plain}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for i in range(size):
            if library.is_control(i):
                self.raw[i] = b""
            elif library.is_unknown(i):
                self.raw[i] = " ⁇ ".encode()
        for value, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([value])
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids):
            raise ValueError("the model has pieces that run over a space or line break")
        self.find_runs = _run_pattern(self.ids).findall
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.id_bytes = _TokenBytes({p: np.int32(i).tobytes() for p, i in self.ids.items()})
        self.id_bytes.byte_ids = self.byte_ids
        self.runs: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the neighbours with the best score, leftmost first, to the end. The
        pairs wait in a heap, so long texts take little more than linear time."""
        parts, n, scores = list(text), len(text), self.scores
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(-scores[pair], i, pair) for i in range(n - 1) if (pair := text[i : i + 2]) in scores]
        heapify(heap)
        while heap:
            _, i, joined = heappop(heap)
            right = after[i]
            if not parts[i] or right >= n or parts[i] + parts[right] != joined:
                continue  # one of the two has been joined to another since
            parts[i], parts[right], after[i] = joined, "", after[right]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (pair := parts[left] + parts[after[left]]) in scores:
                    heappush(heap, (-scores[pair], left, pair))
        return [part for part in parts if part]

    def follows(self, left: str, right: str) -> bool:
        """Whether `right` can come straight after `left`; an empty `left` is the start."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.merge(left + right) == ([left, right] if left else [right])
            if len(self.pairs) >= _REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """Ids of each run as 32-bit integers; characters outside the vocabulary as bytes.

        The runs are joined by line breaks, which no entry holds, so one pass of the
        automaton fills the table of last tokens for all of them.
        """
        text = "\n".join(["", *runs])
        last = [""] * (len(text) + 1)
        for char in [c for c in set(text) if c not in self.ids and c != "\n"]:
            at = text.find(char)
            while at >= 0:
                last[at + 1] = char
                at = text.find(char, at + 1)
        pairs, follows = self.pairs, self.follows
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if not last[end]:
                left = last[end - size]
                fits = pairs.get((left, piece))
                if fits if fits is not None else follows(left, piece):
                    last[end] = piece
        out, start = [], 1
        for run in runs:
            tokens, at = [], start + len(run)
            if run.startswith(SPACE * 2):  # entries of spaces alone share one score, so pairs don't settle them
                tokens = self.merge(run)[::-1]
            elif run == "\n":
                tokens = ["\n"]
            else:
                while at > start:
                    tokens.append(last[at])
                    at -= len(last[at])
            tokens.reverse()
            out.append(b"".join(map(self.id_bytes.__getitem__, tokens)))
            start += len(run) + 1
        return out

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers."""
        if not text:
            return b""
        runs = self.find_runs(SPACE + text.replace(" ", SPACE))
        found = list(map(self.runs.get, runs))
        if None in found:
            if len(self.runs) >= _REMEMBERED_RUNS:
                self.runs.clear()
            new = list({run for run, ids in zip(runs, found) if ids is None})
            fresh = dict(zip(new, self.encode_runs(new)))
            self.runs.update(fresh)
            found = [fresh[run] if ids is None else ids for run, ids in zip(runs, found)]
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts first."""
        data = b"".join(map(self.raw.__getitem__, ids))
        first = next((i for i in ids if self.raw[i]), None)
        if first is not None and self.pieces[first].startswith(SPACE):
            data = data[1:]
        return data.decode("utf-8", "replace")


_CODECS: dict[str, PieceCodec] = {}


def _codec(name: str) -> PieceCodec:
    """The codec of a model file that the session ships; one per worker process."""
    if name not in _CODECS:
        with open(SparkFiles.get(name), "rb") as f:
            _CODECS[name] = PieceCodec(f.read())
    return _CODECS[name]


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add `ids` (array<int>), the encoding of each whole text.

    The ids equal the library's own for BPE models with byte fallback and no text
    normalisation. A null or empty text gives an empty array. The model file is read from
    the path on the driver and shipped to the workers.
    """
    df.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(name)
        parts = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts], dtype=np.int64)])
        return [list_column(np.frombuffer(b"".join(parts), np.int32), offsets)]

    return map_columns(df, [text], "ids array<int>", encode, df.columns if carry is None else carry)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """Add `decoded` (string), the text of each array of ids; null ids give an empty text."""
    df.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def decode(column: pa.Array) -> list[pa.Array]:
        codec = _codec(name)
        return [pa.array([codec.decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else []) for row in column], pa.string())]

    return map_columns(df, [ids], "decoded string", decode, df.columns if carry is None else carry)


def round_trip_pieces(df: DataFrame, model_path: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add `ids` and `decoded` as `encode_pieces` and then `decode_pieces` do, in one pass, so that
    each task needs one Python process instead of two."""
    df.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def both(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(name)
        rows = [np.frombuffer(codec.encode(t.as_py() or ""), np.int32) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows], dtype=np.int64)])
        decoded = pa.array([codec.decode(r.tolist()) for r in rows], pa.string())
        return [list_column(np.concatenate([np.zeros(0, np.int32), *rows]), offsets), decoded]

    return map_columns(df, [text], "ids array<int>, decoded string", both, df.columns if carry is None else carry)


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: the number of ids and digests of ids and text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    decoded = decode_pieces(encode_pieces(docs, model, carry=["doc_id"]), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
