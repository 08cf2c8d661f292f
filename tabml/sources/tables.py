"""Reading the input tables and the current state of re-delivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """The row with the greatest version per key (rows equal in key and version are copies).

    A hash aggregate with map-side partial aggregation: a key delivered many times is
    reduced before the shuffle, and the result is one row per key.
    """
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version_col)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key where rows sharing a key are identical copies."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.select(key).distinct()
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def current_blocks(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current survey blocks: per block_id the delivery with the latest ingested_at."""
    blocks = read_table(spark, data_dir, "housing_blocks")
    if columns is not None:
        keep = list(dict.fromkeys(["block_id", *columns, "ingested_at"]))
        blocks = blocks.select(*keep)
    return latest_per_key(blocks, "block_id", "ingested_at")


def distinct_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screenings with repeated deliveries of the same screening_id counted once."""
    return distinct_by_key(read_table(spark, data_dir, "diabetes_screenings"), "screening_id")


def distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Music tracks with repeated rows of the same track_id counted once."""
    return distinct_by_key(read_table(spark, data_dir, "music_tracks"), "track_id")
