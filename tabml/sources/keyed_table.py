"""A persistent table that is changed by merging rows into it by key.

Rows lie in parts by a hash of their key. A merge reads and rewrites only the parts that its own
rows fall in, in a new folder, and then appends one commit that tells where every part now lies.
A merge that stops early leaves the previous commit current, so it can simply be run again. One
job at a time may merge into a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 64


def merge_rows(table: str, rows: DataFrame, key: str, settle: Callable[[DataFrame], DataFrame], parts: int = PARTS) -> DataFrame:
    """Merge rows into the table at `table` and return the whole table.

    `settle` gets stored and new rows together and returns those to keep. It must treat each key
    by itself and keep a row of each. The number of parts is fixed by a table's first merge.
    """
    spark = rows.sparkSession
    commit = _last_commit(spark, table) or {"number": 0, "parts": parts, "folders": {}, "schema": rows.schema.jsonValue()}
    part = _part(key, commit["parts"])
    touched = [str(r["part"]) for r in rows.select(part.alias("part")).distinct().collect()]
    if touched or not commit["number"]:
        stored = _read(spark, table, commit, touched)
        folder = f"merge=m{uuid.uuid4().hex[:12]}"
        settled = settle(stored.unionByName(rows)).withColumn("part", part)
        # one or a few files for each part, however its rows are spread over tasks
        settled.hint("rebalance", "part").write.partitionBy("part").parquet(f"{table}/{folder}")
        commit["number"] += 1
        commit["folders"] |= dict.fromkeys(touched, folder)
        spark.createDataFrame([(json.dumps(commit),)], "value string").coalesce(1).write.mode("append").text(f"{table}/_commits")
    return _read(spark, table, commit)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The table as its last finished merge left it."""
    commit = _last_commit(spark, table)
    if commit is None:
        raise LookupError(f"nothing was merged into {table} yet")
    return _read(spark, table, commit)


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _last_commit(spark: SparkSession, table: str) -> dict | None:
    try:
        lines = spark.read.text(f"{table}/_commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = lines.agg(F.max_by("value", F.get_json_object("value", "$.number").cast("long")).alias("value")).first()
    return json.loads(last["value"]) if last["value"] else None


def _read(spark: SparkSession, table: str, commit: dict, parts: list[str] | None = None) -> DataFrame:
    schema = StructType.fromJson(commit["schema"])
    wanted = commit["folders"] if parts is None else [p for p in parts if p in commit["folders"]]
    paths = [f"{table}/{commit['folders'][p]}/part={p}" for p in wanted]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
