"""Loaded records as one typed table per header layout, published as a whole.

A run writes into a folder of its own and then appends one commit row naming it. A run that
stops early leaves the previous one current, and running again neither repeats nor loses rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.parsing import ascii_lower, is_float_literal, parse_double


def write_typed_tables(records: DataFrame, keys: Sequence[str], path: str) -> None:
    """One table `layout=<id>` under `path` for each list of column names, ignoring ASCII case.

    `records` holds `column_names`, `cells` (trimmed, null if missing) and the given keys. The
    cells become a struct `record`: a field is a double if every cell of its column that is
    present is a number, else a string.
    """
    layout = F.sha2(F.to_json(F.transform("column_names", ascii_lower)), 256).substr(1, 16)
    records = records.withColumn("layout", layout)
    cells = records.select("layout", "column_names", F.posexplode("cells").alias("position", "cell"))
    columns = cells.groupBy("layout", "position").agg(
        F.min(F.get("column_names", F.col("position"))).alias("name"), F.coalesce(F.bool_and(is_float_literal("cell")), F.lit(True)).alias("number")
    )
    fields, taken = defaultdict(list), defaultdict(set)
    for row in columns.orderBy("layout", "position").collect():
        cell = F.get("cells", F.lit(row["position"]))
        name = row["name"] or f"column_{row['position']}"
        while name.lower() in taken[row["layout"]]:  # Spark also takes É and é for one name
            name += "_"
        taken[row["layout"]].add(name.lower())
        fields[row["layout"]].append((parse_double(cell) if row["number"] else cell).alias(name))
    for name, record in fields.items():
        records.where(F.col("layout") == name).select(*keys, F.struct(*record).alias("record")).write.parquet(f"{path}/layout={name}")


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let `write` fill a new folder under `root`, then make it the current one."""
    path = f"{root}/run-{uuid.uuid4().hex[:12]}"
    write(path)
    commit = spark.createDataFrame([(path, dt.datetime.now(dt.timezone.utc))], "path string, committed_at timestamp")
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return path


def published(spark: SparkSession, root: str) -> str:
    """The folder that the last finished run under `root` wrote."""
    return spark.read.parquet(f"{root}/commits").orderBy(F.desc("committed_at")).first()["path"]
