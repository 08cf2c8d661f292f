"""Streaming sources and the micro-batch sink shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table's parquet files.

    A table stored as a folder is watched as that folder. A table stored as one file is
    watched through a glob that matches exactly that file, since a file stream source
    watches folders or globs.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema: StructType = spark.read.parquet(path).schema
    source = path if os.path.isdir(path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def batch_log_writer(sink: str):
    """foreachBatch function appending each micro-batch's rows under `batch_id=<n>`.

    A replayed batch (after a stop between writing and committing progress) overwrites its
    own folder, so the log never holds a batch twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def latest_per_key(log: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The newest logged row per key (rows of later batches win)."""
    others = [c for c in log.columns if c not in keys and c != order]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])
