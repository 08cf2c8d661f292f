"""Show how document filters interact: what each removes in every order they can run in.

A filter seldom works alone. What it removes depends on the filters before it, and its own
merit is hidden if another would have removed the same documents. So every order is counted:
documents are first grouped by the set of filters they fail, of which there are few, and each
such group is then folded over all orders at once. The work on documents is one pass, however
many orders there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[ \t\n\x0B\f\r]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _fold_order(order: Column, failed: Column, weights: Column) -> Column:
    """What each filter of one order does to documents that fail the filters `failed`."""

    def step(state: Column, name: Column) -> Column:
        gone, fails = state["gone"], F.array_contains(failed, name)
        here = fails & ~gone

        def weight(condition: Column, of: str = "n") -> Column:
            return F.when(condition, weights[of]).otherwise(F.lit(0).cast("long"))

        counted = F.struct(
            weight(~fails & ~gone).alias("kept"),
            weight(here).alias("removed"),
            weight(fails & gone).alias("redundant"),
            weight(fails & (F.size(failed) == 1)).alias("unique_fails"),
            weight(here, "good").alias("good_lost"),
            weight(here, "toxic").alias("toxic_lost"),
        )
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(counted)).alias("steps"))

    none = F.lit([]).cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    return F.aggregate(order, F.struct(F.lit(False).alias("gone"), none.alias("steps")), step, lambda state: state["steps"])


def audit_orders(documents: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Counts per part, order of the filters and step. Names of filters hold no comma or semicolon.

    `documents` has a string column `part`, booleans `good` and `toxic`, and one boolean column
    per filter, true where the document fails it. Nulls count as false, and as the part ''.
    `shapley` adds up what a filter removes over all orders, so divided by their number it is the
    filter's fair share of all removals. Every part has a row for every order and step; no
    documents give no rows.
    """
    orders = list(permutations(filters))
    listed = F.lit(";".join(",".join(order) for order in orders))
    all_orders = F.transform(F.split(listed, ";"), lambda order: F.split(order, ","))
    cell = F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in filters]))
    cells = (
        documents.select(F.coalesce("part", F.lit("")).alias("part"), cell.alias("failed"), "good", "toxic")
        .groupBy("part", "failed")
        .agg(F.struct(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")).alias("weights"))
    )
    folded = cells.select("part", F.flatten(F.transform(all_orders, lambda order: _fold_order(order, F.col("failed"), F.col("weights")))).alias("steps"))

    def add(a: Column, b: Column) -> Column:
        return F.struct(*[(a[c] + b[c]).alias(c) for c in COUNTS])

    # a part has one array per set of failed filters at most, so the list is short
    lists = folded.groupBy("part").agg(F.collect_list("steps").alias("lists"))
    merged = lists.select("part", F.reduce(F.slice("lists", 2, F.size("lists")), F.col("lists")[0], lambda a, b: F.zip_with(a, b, add)).alias("steps"))
    rows = merged.select("part", F.posexplode("steps").alias("place", "counts"))
    n = len(filters)
    order = F.split(listed, ";")[F.floor(F.col("place") / n).cast("int")]
    step = (F.col("place") % n).cast("int")
    placed = rows.select("part", F.replace(order, F.lit(",")).alias("filter_order"), (step + 1).alias("step"), F.split(order, ",")[step].alias("filter"), "counts.*")
    return placed.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of five quality filters every text fails; a null text is empty.

    A: under 100 words. B: less than 80 % of the words are distinct. C: more than 10 % of the
    characters are capitals A-Z. D: holds one of # $ % & * |. E: equals the text of a lower doc_id
    (a row without an id counts as later than all with one).
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    words = F.array_remove(F.split(text, SEPARATORS), "")
    marked = docs.select("doc_id", F.col("lang").alias("part"), digest.alias("digest"), words.alias("words"), text.alias("text")).select(
        "doc_id",
        "part",
        "digest",
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    # joined on the id as well, so that a text with many copies is no hot key
    first = docs.groupBy(digest.alias("first_digest")).agg(F.min("doc_id").alias("first_id"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    return marked.join(first, same, "left").withColumn("E", F.col("first_digest").isNull()).drop("digest", "first_digest", "first_id")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from every language in all 120 orders, and how many good
    and toxic documents go with it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(text_failures(docs).join(marks, "doc_id", "left"), ["A", "B", "C", "D", "E"])
