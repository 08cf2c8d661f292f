"""Find benchmark items inside documents.

An item counts as leaked into a document if at least CONTAINMENT of its distinct word shingles
occur there. Items are far shorter than documents, so the search asks for containment and not
for similarity: the MinHash signature of an item names, for each hash function, the one
shingle of the item with the lowest hash. A document that contains a share c of the item holds
each named shingle with chance c, so only documents with one of them are candidates. Items are
partitioned by size: a long item needs more functions to keep the chance of a miss below one
in a million, a short one has few shingles to name. Candidates are then verified by counting
the item's shingles in the document.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import cut_lineage

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Largest number of shingles of each size partition, and its number of hash functions.
SIZE_PARTITIONS = ((16, 9), (64, 10), (None, 12))


def _hashed_words(text: Column) -> Column:
    """Hashes of the words of a text: letters and digits, lower-cased, so that case, punctuation
    and spacing don't matter. A text that starts or ends with other characters has an empty
    word there."""
    return F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: F.xxhash64(w))


def _runs(words: str, k: int) -> Column:
    """The runs of k neighbours in an array column, as an array of structs."""
    return F.arrays_zip(*[F.slice(words, i + 1, F.greatest(F.size(words) - (k - 1), F.lit(0))).alias(f"w{i}") for i in range(k)])


def _shingle_sets(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The keys and `shingles`, the distinct runs of k words of `text`, without empty words."""
    hashed = rows.select(*keys, F.array_remove(_hashed_words(F.col("text")), F.xxhash64(F.lit(""))).alias("words"))
    return hashed.select(*keys, F.array_distinct(F.transform(_runs("words", k), lambda run: F.xxhash64(*[run[f"w{i}"] for i in range(k)]))).alias("shingles"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
    k: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and item found in it: the two keys, n_item (the item's distinct
    shingles), n_found (those in the document) and containment.

    Texts that are null or have fewer than k words are in nothing and hold nothing. Repeated
    rows of one key give the pair once, with the highest count. An empty side gives no rows.
    """
    items = _shingle_sets(items.select(F.col(item_key).alias("item"), F.col(text).alias("text")), ["item"], k)
    items = items.where(F.size("shingles") > 0).distinct().withColumnRenamed("shingles", "item_shingles")
    size = F.size("item_shingles")
    functions = F.lit(SIZE_PARTITIONS[-1][1])
    for largest, count in reversed(SIZE_PARTITIONS[:-1]):
        functions = F.when(size <= largest, F.lit(count)).otherwise(functions)
    lowest = F.transform(
        F.sequence(F.lit(1), functions),
        lambda f: F.array_min(F.transform("item_shingles", lambda s: F.struct(F.xxhash64(s, f).alias("h"), s.alias("shingle"))))["shingle"],
    )
    items = cut_lineage(items.select("item", "item_shingles", lowest.alias("signature")))
    signatures = items.select(F.explode(F.array_distinct("signature")).alias("shingle"), "item").distinct()

    given = docs.select(F.col(doc_key).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    held = given.select("doc", "version", F.array_remove(_hashed_words(F.col("text")), F.xxhash64(F.lit(""))).alias("words"))
    held = held.select("doc", "version", F.inline(_runs("words", k)))
    held = held.select("doc", "version", F.xxhash64(*[f"w{i}" for i in range(k)]).alias("shingle"))
    candidates = cut_lineage(held.join(signatures, "shingle").select("doc", "version", "item").distinct())

    texts = given.join(candidates.select("doc", "version").distinct(), ["doc", "version"], "left_semi")
    texts = _shingle_sets(texts, ["doc", "version"], k).withColumnRenamed("shingles", "doc_shingles")
    found = texts.join(candidates, ["doc", "version"]).join(items.select("item", "item_shingles"), "item")
    found = found.select("doc", "item", size.cast("long").alias("n_item"), F.size(F.array_intersect("item_shingles", "doc_shingles")).cast("long").alias("n_found"))
    found = found.where(F.col("n_found") >= containment * F.col("n_item")).groupBy("doc", "item").agg(F.max(F.struct("n_found", "n_item")).alias("m"))
    return found.select(
        F.col("doc").alias(doc_key), F.col("item").alias(item_key), "m.n_item", "m.n_found", (F.col("m.n_found") / F.col("m.n_item")).alias("containment")
    )


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
