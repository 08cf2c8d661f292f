"""Fingerprints against the similarity that they estimate."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tabml.llm.weighted_fingerprints import SAMPLES, fingerprint_texts, likeness


def similarity(a, b):
    """Generalised Jaccard similarity of two texts' weighted word pairs."""
    counts = []
    for text in (a, b):
        words = ["<", *text.lower().split(), ">"]
        counts.append(Counter(zip(words, words[1:])))
    terms = counts[0].keys() | counts[1].keys()
    return sum(min(c[t] for c in counts) for t in terms) / sum(max(c[t] for c in counts) for t in terms)


def test_likeness_estimates_weighted_similarity(spark):
    rng = random.Random(7)
    pairs = []
    for i in range(200):
        # few different words, so that pairs of words recur and weights matter
        words = [f"w{rng.randrange(3 + i % 40)}" for _ in range(rng.randrange(1, 300))]
        cut = rng.randrange(len(words) + 1)
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(9)}" for _ in words[cut:]])))
    table = spark.createDataFrame(pairs, "a string, b string")
    prints = fingerprint_texts(table, {"a": "fa", "b": "fb"}).select("a", "b", likeness(F.col("fa"), F.col("fb")).alias("near"))
    errors = [r.near - similarity(r.a, r.b) for r in prints.collect()]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert sum(e * e for e in errors) / len(errors) < 1.3 * 0.25 / SAMPLES
    assert max(map(abs, errors)) < 0.2


def test_odd_texts(spark):
    long = " ".join(f"w{i % 9000}" for i in range(50_000))
    texts = [None, "", " \t", "One", "one", "two", long, long + " end", "one"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("input_0", F.lit(1)).withColumn("print", F.lit("old"))
    rows = sorted(fingerprint_texts(table, {"text": "print"}).collect())
    by_id = {r.id: r["print"] for r in rows}
    assert by_id[0] == by_id[1] == by_id[2] == "0" * 4 * SAMPLES
    assert by_id[3] == by_id[4] == by_id[8] != by_id[5]
    near = spark.createDataFrame([(by_id[6], by_id[7]), (by_id[0], by_id[1]), (by_id[0], by_id[3]), (by_id[3], by_id[5])], "a string, b string")
    values = [r[0] for r in near.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert values[0] > 0.95 and values[1:] == [1.0, 0.0, 0.0]
    assert fingerprint_texts(table.limit(0), {"text": "print"}).count() == 0
