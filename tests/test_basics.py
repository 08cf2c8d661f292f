import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.functions.parsing import is_float_literal, parse_double, split_csv_line
from tabml.operators import split as S
from tabml.operators.stats import exact_medians
import tabml.operators.stats as stats_module


def test_test_count_rounds_half_up_and_clamps():
    assert S.test_count(10, 0.25) == 3
    assert S.test_count(10, 0.01) == 1
    assert S.test_count(10, 0.99) == 9
    with pytest.raises(ValueError):
        S.test_count(1, 0.5)


def test_float_literals(spark):
    cases = ["1", "-2.5", ".5", "5.", "1e5", "+3E-2", "NaN", "inf", "-Infinity", "", "?", " 1", "1 ", "0x1p3", "1d", "abc"]
    expected = [True] * 9 + [False] * 7
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(is_float_literal("t")).collect()]
    assert got == expected
    parsed = [r[0] for r in df.select(parse_double("t")).collect()]
    assert parsed[:4] == [1.0, -2.5, 0.5, 5.0]
    assert math.isnan(parsed[6]) and parsed[7] == math.inf and parsed[8] == -math.inf
    assert parsed[9] is None and parsed[10] is None
    assert parsed[11] == 1.0  # trimmed before parsing
    assert parsed[13] is None and parsed[14] is None


def test_split_csv_line(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"say ""hi""",,x',), ("  pad , x",)], "t string")
    got = [r[0] for r in df.select(split_csv_line("t")).collect()]
    assert got == [["a", "b,c", "d"], ['say "hi"', "", "x"], ["  pad ", " x"]]


def test_split_csv_line_with_open_quotes_and_empty_cells(spark):
    df = spark.createDataFrame([('a,b,"c,d',), ("",), (",",), ('x"y,z"w,"",',), ('"',), ("\"a\nb\",c",), (None,)], "t string")
    got = [r[0] for r in df.select(split_csv_line("t")).collect()]
    assert got == [["a", "b", '"c,d'], [""], ["", ""], ['x"y,z"w', "", ""], ['"'], ["a\nb", "c"], None]


def test_split_csv_line_with_many_quotes(spark):
    line = ",".join(['"a,b"'] * 50_000)
    cells = spark.createDataFrame([(line,)], "t string").select(split_csv_line("t").alias("c"))
    assert cells.where("size(c) = 50000 AND c[49999] = 'a,b'").count() == 1


def test_medians_even_odd_missing(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, nan), (4.0, None), (nan, None)], "a double, b double")
    assert exact_medians(df, ["a", "b"]) == [2.5, 0.0]


def test_medians_bracketed_path_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(stats_module, "SMALL_COLUMN_ROWS", 10)
    monkeypatch.setattr(stats_module, "BRACKET_ROWS", 50)
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(size=3001), 1)  # many repeated values
    b = rng.integers(0, 3, size=3001).astype(float)  # a third of rows share each value
    rows = [(float(x), float(y)) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    got = exact_medians(df, ["a", "b"])
    assert got == pytest.approx([float(np.median(a)), float(np.median(b))])


def _md5_key(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:15], 16)


def test_shuffled_split_matches_hash_order(spark):
    keys = list(range(1, 201))
    df = spark.createDataFrame([(k,) for k in keys], "id long").repartition(7)
    train, test, m = S.shuffled_split(df, "id", seed=42, test_size=0.2)
    expected = sorted(keys, key=lambda k: (_md5_key(42, k), k))[:m]
    assert m == 40
    assert sorted(r.id for r in test.collect()) == sorted(expected)
    assert train.count() == 160


def test_split_assignments_dense_positions(spark):
    df = spark.createDataFrame([(k,) for k in range(57)], "id long").repartition(3)
    out = S.split_assignments(df, "id", seed=7, test_size=0.3).collect()
    test = sorted(r.position for r in out if r.split == "test")
    train = sorted(r.position for r in out if r.split == "train")
    assert test == list(range(17)) and train == list(range(40))
    order = sorted(range(57), key=lambda k: (_md5_key(7, k), k))
    pos = {r.id: (r.split, r.position) for r in out}
    assert [pos[k] for k in order[:3]] == [("test", 0), ("test", 1), ("test", 2)]


def test_stratified_split_quota(spark):
    rows = [(i, "rock" if i % 3 else "jazz") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, g string")
    out = S.stratified_split(df, "id", "g", seed=42).groupBy("g", "split").count().collect()
    counts = {(r.g, r.split): r["count"] for r in out}
    assert counts[("rock", "train")] == math.floor(0.8 * 66)
    assert counts[("jazz", "train")] == math.floor(0.8 * 34)


def test_ordered_split_first_rows(spark):
    df = spark.createDataFrame([(k * 3,) for k in range(100)], "id long").repartition(4)
    train, test, m = S.ordered_split(df, ["id"], 0.2)
    assert sorted(r.id for r in test.collect()) == [k * 3 for k in range(20)]
    assert train.filter(F.col("id") < 60).count() == 0
