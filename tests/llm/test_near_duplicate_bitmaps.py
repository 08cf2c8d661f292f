import numpy as np
from pyspark.sql import functions as F

from tabml.llm.near_duplicates import _bitmap, _may_link, _may_link_wide, _sets_of_keys, _wide_bitmap


def test_bitmaps_tell_large_sets_apart(spark):
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 9000, dtype=np.uint64)
    # equal sizes that share nothing, and sets of different widths that nearly are one
    cases = [("apart", hashes[:3000], hashes[3000:6000]), ("near", hashes[:2000], hashes[:2100]), ("small", hashes[:400], hashes[:390])]
    rows = [(name, *[v for s in (a, b) for v in (len(s), _bitmap(s).tolist(), _wide_bitmap(s).tolist())]) for name, a, b in cases]
    schema = "name string, " + ", ".join(f"n_{s} long, bitmap_{s} array<long>, wide_{s} array<long>" for s in "ab")
    df = spark.createDataFrame(rows, schema)
    found = {r["name"]: (r["small"], r["wide"]) for r in df.select("name", _may_link((80, 100)).alias("small"), _may_link_wide((80, 100)).alias("wide")).collect()}
    assert found == {"apart": (True, False), "near": (True, True), "small": (True, True)}


def test_only_texts_of_wanted_keys_become_sets(spark):
    texts = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.concat(F.lit("some words "), "id").alias("text"))
    keys = texts.where("key IS NULL OR key % 500 = 7").select("key")
    found = {r["key"] for r in _sets_of_keys(texts, keys, 3).select("key").collect()}
    assert {None, 7, 507, 1007, 1507} <= found
    assert len(found) < 10
