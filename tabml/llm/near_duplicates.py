"""Groups of near-duplicate documents by an exact Jaccard join of word shingles.

Two documents link if the Jaccard similarity of their shingle sets reaches a threshold. Sets
are compared by prefixes: with shingles in one global order, rare first, sets that link share
enough of their first shingles. Rare shingles are indexed alone. Frequent ones would give long
lists, so they are indexed in pairs, and the prefix is extended by one shingle for that: of a
prefix with r rare and f frequent shingles, r + max(f - 1, 0) must exceed the number of
shingles that a partner may lack. Two sets that link then share a rare shingle or a pair of
frequent ones. This needs a threshold above one half.

The order comes from word counts: no shingle is in more documents than its rarest word has
occurrences. Counts are kept in a table of fixed size; collisions in it only change the order.

Groups are found without listing all pairs of a group. Equal sets are one node. In each list
of the index every node is compared with the first and the previous one by size, then with the
previous one in an order of the list's own. Only lists that still hold nodes of several groups
are then compared in full, across groups, and a parity bitmap of each set rules out most pairs
before sets are read. Large sets fill a bitmap of fixed size, so they have a second one that is
as wide as they are large. Sets are built again only from the texts of the pairs that are left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.text import binary_column, list_column, map_columns, runs, shingles, small_batches, text_buffer, words
from tabml.session import cut_lineage, scratch_path, ship_package

SHINGLE_WORDS = 5
THRESHOLD = (80, 100)
FREQUENT_SHARE = 1e-5
_COUNTERS = 1 << 20
_BITMAP_WORDS = 8
_KEY_BITS = 1 << 24


def word_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of words by the low bits of their hash, summed over all texts by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in small_batches(batches):
            hashes, *_ = words(*text_buffer(batch.column(0)))
            counts += np.bincount((hashes & np.uint64(_COUNTERS - 1)).astype(np.int64), minlength=_COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["at", "n"])

    table = np.zeros(_COUNTERS, np.int64)
    total = texts.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    table[total["at"].to_numpy()] = total["n"].to_numpy()
    return table


def _prefix(ranks: np.ndarray, hashes: np.ndarray, threshold: tuple[int, int], frequent: float) -> np.ndarray:
    """The index entries of one set: single rare shingles, and pairs of frequent ones."""
    n = len(hashes)
    needed = n - -(-n * threshold[0] // threshold[1]) + 1
    order = np.lexsort((hashes, ranks))
    rare = int(np.searchsorted(ranks[order], frequent, "right"))
    if rare >= needed:
        return hashes[order[:needed]]
    common = hashes[order[rare : needed + 1]]
    left, right = np.triu_indices(len(common), 1)
    pairs = (common[left] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (common[right] + np.uint64(0x165667B19E3779F9))
    return np.concatenate([hashes[order[:rare]], pairs])


def _bitmap(hashes: np.ndarray, size: int = _BITMAP_WORDS) -> np.ndarray:
    """One bit per residue of the hashes: whether an odd number of them has it. The number of
    bits in which two bitmaps differ is never above that of shingles in only one set."""
    odd = np.bincount((hashes % np.uint64(64 * size)).astype(np.int64), minlength=64 * size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _wide_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with at least as many bits as there are hashes, a power of two; none for sets that
    the small one tells apart."""
    if len(hashes) <= 64 * _BITMAP_WORDS:
        return np.zeros(0, np.int64)
    return _bitmap(hashes, 1 << math.ceil(math.log2(len(hashes) / 64)))


def _sets(texts: DataFrame, k: int, threshold: tuple[int, int]) -> DataFrame:
    """Per row its key, the digest and size of its set, its bitmaps and its index entries."""
    counts = word_counts(texts)
    frequent = max(64.0, FREQUENT_SHARE * float(counts.sum()))
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def build(column: pa.Array) -> list[pa.Array]:
        hashes, offsets, *_ = words(*text_buffer(column))
        rarity = shared.value[(hashes & np.uint64(_COUNTERS - 1)).astype(np.int64)]
        digests, sizes, bitmaps, wide, entries = [], [], [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = runs(hashes[a:b], k)
            width = min(k, b - a)
            rank = np.min([rarity[a + i : b - width + 1 + i] for i in range(width)], axis=0) if width else rarity[:0]
            own, first = np.unique(own, return_index=True)
            digests.append(hashlib.md5(own.tobytes()).digest() if len(own) else None)
            sizes.append(len(own))
            bitmaps.append(_bitmap(own))
            wide.append(_wide_bitmap(own))
            entries.append(_prefix(rank[first], own, threshold, frequent) if len(own) else own)
        lists = []
        for values in (bitmaps, wide, entries):
            ends = np.concatenate([[0], np.cumsum([len(v) for v in values])])
            lists.append(list_column(np.concatenate([np.zeros(0, np.int64), *[v.view(np.int64) for v in values]]), ends))
        return [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), *lists]

    return map_columns(texts, ["text"], "digest binary, n long, bitmap array<long>, wide array<long>, entries array<long>", build, ["key"])


def _sets_of_keys(texts: DataFrame, keys: DataFrame, k: int) -> DataFrame:
    """key, digest and shingles of the texts whose key is in `keys`, and of few others: keys are
    marked in a bit table of fixed size, so that no other text leaves its task."""
    place = F.pmod(F.xxhash64("key"), F.lit(_KEY_BITS))
    marks = keys.select(place.alias("at")).groupBy(F.floor(F.col("at") / 8).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(at % 8 as int))")).alias("bits")).toArrow()
    table = np.zeros(_KEY_BITS // 8, np.uint8)
    table[marks["byte"].to_numpy()] = marks["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            at = batch.column(1).to_numpy()
            batch = batch.filter(pa.array((shared.value[at // 8] >> (at % 8) & 1).astype(bool)))
            hashes, offsets, *_ = words(*text_buffer(batch.column(2)))
            own = [shingles(hashes[a:b], k) for a, b in zip(offsets[:-1], offsets[1:])]
            digests = pa.array([hashlib.md5(s.tobytes()).digest() for s in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), digests, binary_column(own)], ["key", "digest", "shingles"])

    return texts.select("key", place.alias("at"), "text").mapInArrow(build, "key long, digest binary, shingles binary")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by index entry, those in lists of several nodes, with the list's first and
    previous node. A list cut by a partition border has a first node on each side."""
    last: tuple[int, int, int] | None = None  # entry, node and first node of the row before
    for batch in batches:
        entry, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(entry):
            continue
        new = np.append(last is None or last[0] != entry[0], entry[1:] != entry[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(entry)), -1))
        first = np.where(start >= 0, node[start], last[2] if last else 0)
        before = np.where(new, node, np.append(last[1] if last else 0, node[:-1]))
        keep = ~new | np.append(~new[1:], True)  # the last row's list may go on
        keep[0] |= last is None
        last = (entry[-1], node[-1], first[-1])
        yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (entry, node, first, before)], ["entry", "node", "first", "before"])


def _written(df: DataFrame) -> DataFrame:
    """The same rows from a table in the shared folder. Unlike a checkpoint, a table does not hand
    the constraints of its plan on; over many rounds these would fill the driver's memory."""
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _components(links: DataFrame) -> DataFrame:
    """The lowest node reachable from each node of `links` (a, b), as (node, group).

    Each round every node takes the lowest group around it, then the group of that group, so
    long chains shrink fast. All state is in written tables.
    """
    both = _written(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = _written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).withColumnRenamed("a", "node"))
    while True:
        around = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(around, groups["node"] == around["a"]).select("node", "group", F.least("group", "near").alias("low"))
        above = groups.select(F.col("node").alias("low"), F.col("group").alias("top"))
        new = _written(nearer.join(above, "low", "left").select("node", F.col("group").alias("old"), F.least("low", "top").alias("group")))
        groups = new.select("node", "group")
        if new.where("old != group").isEmpty():
            return groups


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", k: int = SHINGLE_WORDS, threshold: tuple[int, int] = THRESHOLD
) -> DataFrame:
    """One row per document: its key, n_shingles and component_id, the lowest key that can be
    reached over links, its own included.

    Words are runs of anything but ASCII white space, A-Z in lower case. A set holds the
    distinct runs of k words; with fewer words, all of them as one. Sets link if threshold[1] *
    intersection >= threshold[0] * union. Null and empty texts have no set and link with
    nothing. Keys are integers; rows of one key count as separate documents.
    """
    if not 2 * threshold[0] > threshold[1]:
        raise ValueError("the threshold must be above one half")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    built = cut_lineage(_sets(texts, k, threshold).withColumn("row", F.monotonically_increasing_id()))
    sets = cut_lineage(built.select("key", "n", "digest"))
    # the first row of a set stands for it
    nodes = cut_lineage(built.where("digest IS NOT NULL").groupBy("digest").agg(F.min("row").alias("node"), F.min("key").alias("key")))
    firsts = built.join(nodes.select(F.col("node").alias("row")), "row").withColumnRenamed("row", "node")
    info = cut_lineage(firsts.select("node", "n", "bitmap", "wide"))

    # by size, so that a list's first node is the one with least of its own beside what all share
    index = firsts.select(F.explode("entries").alias("entry"), "node", F.col("n").cast("int").alias("n"))
    index = index.repartitionByRange("entry", "n", "node").sortWithinPartitions("entry", "n", "node")
    lists = cut_lineage(index.mapInArrow(_neighbours, "entry long, node long, first long, before long"))
    del built, firsts, index  # the entries can go from the disk

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose sizes and bitmaps allow a link."""
        a, b = (info.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"bitmap_{s}")) for s in "ab")
        return pairs.join(a, "a").join(b, "b").where(_may_link(threshold)).select("a", "b")

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs whose sets, built again from the texts, do link."""
        a, b = (info.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("wide").alias(f"wide_{s}")) for s in "ab")
        pairs = cut_lineage(pairs.join(a, "a").join(b, "b").where(_may_link_wide(threshold)).select("a", "b"))
        wanted = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").withColumnRenamed("key", "own"))
        found = _sets_of_keys(texts, wanted.select(F.col("own").alias("key")), k).join(wanted, "digest").where(F.col("key").eqNullSafe(F.col("own")))
        built = cut_lineage(found.dropDuplicates(["digest"]).select("node", "shingles"))
        a, b = (built.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab")

        def compare(left: pa.Array, right: pa.Array) -> list[pa.Array]:
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(threshold[1] * both >= threshold[0] * (len(x) + len(y) - both))
            return [pa.array(out, pa.bool_())]

        return map_columns(pairs.join(a, "a").join(b, "b"), ["set_a", "set_b"], "links boolean", compare, ["a", "b"]).where("links").select("a", "b")

    heads = lists.where("node = first").select("entry", "node").distinct()
    heads = heads.join(heads.groupBy("entry").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").select("entry", "first"), "entry")
    pairs = lists.select("node", F.explode(F.array("first", "before")).alias("other")).union(heads.select("node", "first")).where("node != other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    links = cut_lineage(linked(close(pairs)))
    groups = _components(links)

    def spanning(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """The rows (entry, node) of lists that hold several groups, with the group. Copies share
        most of their entries: of lists with the same nodes, one is enough."""
        members = rows.join(groups, "node", "left").select("entry", "node", F.coalesce("group", "node").alias("group"))
        same = [F.count("*").alias("size"), F.sum(F.xxhash64("node") % (1 << 40)).alias("sum"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("xor")]
        mixed = members.groupBy("entry").agg(F.min("group").alias("low"), F.max("group").alias("high"), *same).where("low != high")
        return members.join(mixed.groupBy("size", "sum", "xor").agg(F.min("entry").alias("entry")).select("entry"), "entry")

    # in another order in each list, a node has many different neighbours, and parts of one group meet
    left = cut_lineage(spanning(lists.select("entry", "node").distinct(), groups))
    order = left.select("entry", "node", F.xxhash64("node", "entry").alias("order"))
    order = order.repartitionByRange("entry", "order").sortWithinPartitions("entry", "order").select("entry", "node")
    met = order.mapInArrow(_neighbours, "entry long, node long, first long, before long").where("node != before")
    met = met.select(F.least("node", "before").alias("a"), F.greatest("node", "before").alias("b")).distinct()
    a, b = (groups.select(F.col("node").alias(s), F.col("group").alias(f"group_{s}")) for s in "ab")
    met = close(met).join(a, "a", "left").join(b, "b", "left").where("coalesce(group_a, a) != coalesce(group_b, b)").select("a", "b")
    links = cut_lineage(links.union(linked(met)))
    groups = _components(links)

    left = cut_lineage(spanning(left.select("entry", "node"), groups).join(info.drop("wide"), "node"))
    a, b = (left.select(*[F.col(c).alias(f"{c}_{s}") for c in ("entry", "node", "group", "n", "bitmap")]) for s in "ab")
    across = a.join(b, (F.col("entry_a") == F.col("entry_b")) & (F.col("node_a") < F.col("node_b")) & (F.col("group_a") != F.col("group_b")) & _may_link(threshold))
    across = across.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    groups = _components(links.union(linked(across)))

    grouped = nodes.select("node", "digest", "key").join(groups, "node", "left").select("digest", "key", F.coalesce("group", "node").alias("group"))
    lowest = grouped.groupBy("group").agg(F.min("key").alias("component_id"))
    by_digest = grouped.join(lowest, "group").select("digest", "component_id")
    out = sets.select("key", "n", "digest").join(by_digest, "digest", "left")
    return out.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def _may_link(threshold: tuple[int, int]):
    """Whether sizes n_a and n_b and the bitmaps leave room for a link: a link means that the
    shingles in only one set are at most (1 - t) / (1 + t) of both sizes together."""
    low, high = threshold
    differ = sum((F.bit_count(F.get("bitmap_a", F.lit(i)).bitwiseXOR(F.get("bitmap_b", F.lit(i)))) for i in range(_BITMAP_WORDS)), F.lit(0))
    return (
        (high * F.least("n_a", "n_b") >= low * F.greatest("n_a", "n_b"))
        & (differ * (high + low) <= (high - low) * (F.col("n_a") + F.col("n_b")))
    )


def _may_link_wide(threshold: tuple[int, int]):
    """The same by the wide bitmaps, for pairs that have them. Of sets that may link, one bitmap is
    at most a few times as long; its parts are laid on one another until both are equally long."""
    low, high = threshold
    size = F.least(F.size("wide_a"), F.size("wide_b"))

    def folded(side: str):
        parts = F.sequence(F.lit(0), F.floor(F.size(side) / size).cast("int") - 1)
        return lambda i: F.aggregate(parts, F.lit(0).cast("long"), lambda bits, part: bits.bitwiseXOR(F.get(side, part * size + i)))

    a, b = folded("wide_a"), folded("wide_b")
    differ = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda n, i: n + F.bit_count(a(i).bitwiseXOR(b(i))))
    return F.when(size > 0, differ * (high + low) <= (high - low) * (F.col("n_a") + F.col("n_b"))).otherwise(True)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs, k=3, threshold=(90, 100))
