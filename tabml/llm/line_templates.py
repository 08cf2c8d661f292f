"""Drop lines that recur across documents, found with a tree of line templates.

The tree has a fixed depth: a line goes to a leaf by its number of words and its first words,
words with digits all alike. Below a leaf, the rest of the line is cut into three parts, and a
template has a variable field in place of one of them: lines that are equal elsewhere share it.
So a line has up to three templates, each known by a hash, and which lines share one depends on
nothing but the lines. Most lines are alone in their leaf and go no further. Rows of numbers agree by nature, so a template needs enough fixed words
without digits; other lines recur only if they are equal.

Short lines recur by chance. They must be equal, and in more documents than their words' shares
of the corpus explain. A line of one word is never more frequent than its word, so it stays.

Near copies of a document count as one with it: their common lines are no boilerplate. A document
is a near copy if most of its text first occurs in one other document. A line that recurs beyond
such a group stays in the group of lowest id and is dropped from all others, so copies stay copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.near_duplicates import _written, word_counts
from tabml.llm.text import _powers, map_columns, mix, text_buffer, words
from tabml.session import ship_package

LEADING_WORDS = 4
MIN_WORDS = 8
#: Parts of a line of which one may vary.
PARTS = 3
FIXED_SHARE = 2 / 3
#: Short lines in no more groups than this are not told from chance.
CHANCE_GROUPS = 10
#: Near copies share this much of the text of either; the rest may be edits and boilerplate.
COPY_SHARE = 0.6
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_FIELD = np.uint64(0x9E3779B97F4A7C15)
OCCURRENCE = "array<struct<place: long, leaf: long, chance: double, templates: array<long>>>"


def _lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of every line of several words: its row, its number in the text, its hash, its bytes, and the
    range of its words in the arrays that come last: all words' hashes, and whether they have digits."""
    data, offsets = text_buffer(texts)
    hashes, word_offsets, begins, ends = words(data, offsets)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data], dtype=np.int64)])
    breaks = np.flatnonzero(data == 10)
    row = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    line = np.searchsorted(breaks, begins)
    new = np.ones(len(hashes), bool)
    new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(hashes))[: len(start)]
    several = stop - start > 1
    start, stop = start[several], stop[several]
    up, down = _powers(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)])
    key = mix((total[stop] - total[start]) * down[start] + (stop - start).astype(np.uint64))
    first_line = np.searchsorted(breaks, offsets[:-1])
    return row[start], line[start] - first_line[row[start]], key, ends[stop - 1] - begins[start], start, stop, hashes, digits[ends] > digits[begins]


def _templates(start: np.ndarray, stop: np.ndarray, hashes: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaf of every line, the hashes of its templates, one per part that may vary, and which
    of them count."""
    masked = np.where(digit, _FIELD, hashes)
    up, down = _powers(len(masked) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(masked * up[:-1], dtype=np.uint64)])
    plain = np.concatenate([[0], np.cumsum(~digit)])
    length = (stop - start)[:, None]
    edges = start[:, None] + np.minimum(LEADING_WORDS + np.arange(PARTS + 1) * (length - LEADING_WORDS) // PARTS, length)
    left, right = edges[:, :-1], edges[:, 1:]
    fixed = (total[stop] - total[start])[:, None] - (total[right] - total[left])
    place = length.astype(np.uint64) * np.uint64(PARTS) + np.arange(PARTS, dtype=np.uint64)
    enough = (plain[stop] - plain[start])[:, None] - (plain[right] - plain[left]) >= FIXED_SHARE * length
    first = edges[:, 0]
    leaf = mix(mix((total[first] - total[start]) * down[start]) ^ length[:, 0].astype(np.uint64))
    return leaf, mix(mix(fixed * down[start][:, None]) ^ place), enough & (length >= MIN_WORDS)


def _occurrences(texts: pa.Array, counts: np.ndarray) -> list[pa.Array]:
    """The lines of every text: place (its number in the high and its bytes in the low 32 bits),
    leaf, templates, and for a short line the number of places where chance would put it. The first
    template is the line itself."""
    row, number, line, size, start, stop, hashes, digit = _lines(texts)
    total = max(int(counts.sum()), 1)
    shares = np.log(np.maximum(counts[(hashes & np.uint64(len(counts) - 1)).astype(np.int64)], 1) / total)
    shares = np.concatenate([[0.0], np.cumsum(shares)])
    chance = total * np.exp(shares[stop] - shares[start])
    leaf, templates, valid = _templates(start, stop, hashes, digit)
    templates = np.concatenate([line[:, None], templates], axis=1)
    valid = np.concatenate([np.ones((len(line), 1), bool), valid], axis=1)
    ends = np.concatenate([[0], np.cumsum(valid.sum(1))])
    fields = {
        "place": pa.array((number << 32) + size),
        "leaf": pa.array(np.where(stop - start >= MIN_WORDS, leaf, line).view(np.int64)),
        "chance": pa.array(chance, mask=stop - start >= MIN_WORDS),
        "templates": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(templates[valid].view(np.int64))),
    }
    offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))]


def _copies(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """(doc, group) of near copies: most of the text of doc, and as much of group's, first occurs
    in group. `shared` has the recurring lines with `first`, the lowest document that has each."""
    by_first = shared.where("first < doc").groupBy("doc", "first").agg(F.sum("size").alias("shared"))
    own, other = sizes.select("doc", F.col("total").alias("own")), sizes.select(F.col("doc").alias("first"), F.col("total").alias("other"))
    near = by_first.join(own, "doc").where(F.col("shared") >= COPY_SHARE * F.col("own")).join(other, "first")
    near = near.where(F.col("shared") >= COPY_SHARE * F.col("other")).groupBy("doc").agg(F.max_by("first", "shared").alias("group"))
    near = _written(near)
    further = near.select(F.col("doc").alias("group"), F.col("group").alias("further"))
    return near.join(further, "group", "left").select("doc", F.coalesce("further", "group").alias("group"))


def drop_recurring_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with recurring lines dropped from `text`, and `n_dropped` beside them.

    Null and empty texts stay as they are. Keys are integers; rows of one key count as one
    document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    none = F.lit(-(2**63))
    given = docs.select(F.coalesce(F.col(key).cast("long"), none).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    counts = spark.sparkContext.broadcast(word_counts(given))
    found = map_columns(given, ["text"], f"lines {OCCURRENCE}", lambda t: _occurrences(t, counts.value), ["doc", "version"])
    # tables, not checkpoints: Spark knows their sizes and broadcasts the small ones only
    lines = _written(found.select("doc", "version", F.inline("lines")))
    in_several = [F.min("doc").alias("first"), F.max("doc").alias("last")]
    shared_leaves = _written(lines.groupBy("leaf").agg(*in_several).where("first < last").select("leaf"))
    placed = lines.join(shared_leaves, "leaf", "left_semi").select("doc", "version", "place", F.explode("templates").alias("template"))
    recurring = placed.groupBy("template").agg(*in_several).where("first < last").select("template", "first")
    placed = _written(placed.join(recurring, "template"))
    size = F.expr("place & 4294967295")
    shared = placed.groupBy("doc", "version", "place").agg(F.min("first").alias("first")).withColumn("size", size)
    groups = _copies(shared, lines.groupBy("doc").agg(F.sum(size).alias("total")))

    grouped = placed.join(groups, "doc", "left").select("version", "doc", "place", "template", F.coalesce("group", "doc").alias("group"))
    spread = grouped.groupBy("template", "group").agg(F.lit(1)).groupBy("template").agg(F.min("group").alias("first_group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    short = lines.where("chance is not null").groupBy(F.col("leaf").alias("template")).agg(F.max("chance").alias("chance"))
    spread = spread.join(short, "template", "left").where(F.col("chance").isNull() | (F.col("n") > CHANCE_GROUPS + 2 * F.col("chance")))
    drops = grouped.join(spread, "template").where(F.col("group") != F.col("first_group"))
    number = F.shiftright("place", 32).cast("int")
    drops = _written(drops.groupBy(F.col("doc").alias("found_doc"), F.col("version").alias("found_version")).agg(F.collect_set(number).alias("drop_numbers")))
    joined = docs.join(drops, (F.coalesce(docs[key].cast("long"), none) == F.col("found_doc")) & (F.xxhash64(docs[text]) == F.col("found_version")), "left")
    dropped = F.col("drop_numbers").isNotNull()
    kept = F.array_join(F.filter(F.split(docs[text], "\n"), lambda _, i: ~F.array_contains("drop_numbers", i)), "\n")
    columns = [F.when(dropped, kept).otherwise(docs[text]).alias(text) if c == text else docs[c] for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.when(dropped, F.size("drop_numbers")).otherwise(0).alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
