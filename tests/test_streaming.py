"""Jobs that go on after a stop, and the tables that they merge into. All input is made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tabml.plans import housing
from tabml.sources.keyed_table import merge_rows, read_merged
from tabml.sources.tables import latest_per_key, read_table
from tabml.streaming import jobs


def _at(hour):
    return dt.datetime(2024, 1, 1, hour)


def test_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    table = str(tmp_path / "table")

    def merge(rows):
        df = spark.createDataFrame(rows, "id long, at timestamp, v string")
        return {r["id"]: r["v"] for r in merge_rows(table, df, "id", lambda both: latest_per_key(both, "id", "at")).collect()}

    with pytest.raises(LookupError):
        read_merged(spark, table)
    assert merge([]) == {}
    first = [(i, _at(5), "old") for i in range(100)]
    assert merge(first) == dict.fromkeys(range(100), "old")
    expected = dict.fromkeys(range(100), "old") | {7: "new", 200: "added"}
    change = [(7, _at(6), "new"), (8, _at(4), "late"), (200, _at(1), "added")]
    assert merge(change) == expected
    assert merge(change) == expected and merge([]) == expected
    written = sorted((f for f in os.listdir(table) if f.startswith("merge=")), key=lambda f: os.path.getmtime(f"{table}/{f}"))
    assert len([p for p in os.listdir(f"{table}/{written[-1]}") if p.startswith("part=")]) <= 3
    os.makedirs(f"{table}/merge=stopped/part=1")  # a merge that never reached its commit
    assert {r["id"]: r["v"] for r in read_merged(spark, table).collect()} == expected


def test_block_deliveries_in_any_split(spark, sf001, tmp_path):
    deliveries = read_table(spark, sf001, "housing_blocks")
    whole = housing.merge_block_deliveries(deliveries, str(tmp_path / "whole"))
    for part in (1, 0, 1):
        split = housing.merge_block_deliveries(deliveries.where(F.pmod(F.hash("ingested_at"), F.lit(2)) == part), str(tmp_path / "split"))
    assert whole.count() > 0 and whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def test_csv_lines_that_arrive_in_two_runs(spark, tmp_path):
    files = {
        "good.csv": (1, ["﻿a,b\r", "1,x\r", "", "2,3"]),
        "cut.csv": (2, ["a,b", "1,2", "3"]),
        "blank.csv": (3, ["", "  "]),
        "twice.csv": (4, ["a, A", "1,2"]),
        "late.csv": (5, ["n", "1", "2"]),
    }
    lines = [(name, i + 1, _at(hour), text) for name, (hour, texts) in files.items() for i, text in enumerate(texts)]
    source = str(tmp_path)
    schema = "file_name string, line_no int, received_at timestamp, line_text string"
    # the last line of each file arrives in the second run
    last = {(name, len(texts)) for name, (_, texts) in files.items()}
    for run in (False, True):
        part = [r for r in lines if ((r[0], r[1]) in last) == run]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{source}/csv_lines.parquet")
        judged = {r["file_name"]: (r["status"], r["reason"], r["n_rows"]) for r in jobs.streaming_csv_ingest(spark, source).collect()}
    assert judged == {
        "good.csv": ("loaded", None, 2),
        "cut.csv": ("rejected", "ragged", 2),
        "blank.csv": ("rejected", "no_rows", 0),
        "twice.csv": ("rejected", "duplicate_header", 1),
        "late.csv": ("loaded", None, 2),
    }
    rows = sorted((r["file_name"], r["line_no"], r["column_names"], r["numbers"]) for r in jobs.loaded_csv_rows(spark, source).collect())
    assert rows == [
        ("good.csv", 2, ["a", "b"], [1.0, None]),
        ("good.csv", 4, ["a", "b"], [2.0, 3.0]),
        ("late.csv", 2, ["n"], [1.0]),
        ("late.csv", 3, ["n"], [2.0]),
    ]
