"""Structured Streaming jobs: scoring arriving blocks, monitoring arriving screenings and
ingesting arriving CSV lines.

Progress is checkpointed in the shared folder. Every micro-batch is written so that writing it a
second time, after a stop, changes nothing: scored blocks are merged by key, and everything else
lies in a folder named by the batch. A job that was stopped goes on where it was, without loss or
double counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.timeutil import utc_date
from tabml.session import output_path
from tabml.sources import model_store, tables
from tabml.sources.csv_lines import file_layouts, numeric_cells
from tabml.sources.keyed_table import merge_rows, read_merged
from tabml.sources.tables import read_table
from tabml.streaming.sources import batch_log_writer, latest_per_key, table_stream


def _stream_name(name: str, data_dir: str) -> str:
    """Stream state and sinks are kept per source folder, so one source never resumes
    from another's progress."""
    return f"{name}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def _run(rows: DataFrame, name: str, write: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Give all that has arrived since the last run to `write`, in batches."""
    checkpoint = output_path(rows.sparkSession, f"streams/{name}/checkpoint")
    stream = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()


def streaming_block_scoring(spark: SparkSession, data_dir: str, model_name: str = "house_value", files_per_batch: int | None = None) -> DataFrame:
    """Score survey blocks as they arrive with the latest valid stored linear model, and merge the
    predictions into a table of one row per block. A later delivery replaces the prediction; an
    earlier one that arrives late does not. Returns that table."""
    _, model = model_store.load_model(read_table(spark, data_dir, "saved_models"), model_name, "linear")
    blocks = table_stream(spark, data_dir, "housing_blocks", files_per_batch)
    name = _stream_name("block_predictions", data_dir)
    table = output_path(spark, f"streams/{name}/predictions")

    def merge(batch: DataFrame, _: int) -> None:
        merge_rows(table, batch, "block_id", lambda rows: tables.latest_per_key(rows, "block_id", "ingested_at"))

    _run(blocks.select("block_id", "ingested_at", model.prediction().alias("prediction")), name, merge)
    return read_merged(spark, table)


def streaming_screening_monitor(spark: SparkSession, data_dir: str, model_name: str = "screen_risk") -> DataFrame:
    """Per clinic and UTC day over arriving screenings (repeated deliveries counted once):
    counts, positive share and the stored model's accuracy."""
    _, model = model_store.load_model(read_table(spark, data_dir, "saved_models"), model_name, "logistic")
    screenings = table_stream(spark, data_dir, "diabetes_screenings").dropDuplicates(["screening_id"])
    predicted = (model.prediction() >= 0.5).cast("int")
    rows = screenings.select(
        "clinic_id", utc_date("screened_at").alias("day"), F.col("outcome").cast("int").alias("outcome"), predicted.alias("predicted")
    )
    agg = rows.groupBy("clinic_id", "day").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("predicted") == F.col("outcome")).alias("correct"),
    )
    name = _stream_name("screening_monitor", data_dir)
    sink = output_path(spark, f"streams/{name}/log")
    _run(agg, name, batch_log_writer(sink), "update")
    final = latest_per_key(spark.read.parquet(sink), ["clinic_id", "day"])
    return final.select(
        "clinic_id",
        "day",
        F.col("n").cast("long").alias("n"),
        F.col("positives").cast("long").alias("positives"),
        (F.col("positives") / F.col("n")).alias("positive_share"),
        F.col("correct").cast("long").alias("correct"),
        (F.col("correct") / F.col("n")).alias("accuracy"),
    )


def streaming_csv_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Validate uploaded CSV files from their lines as they arrive, and append the rows of good
    files to a typed table (see `loaded_csv_rows`). One row per file.

    A file's lines share one arrival time and come in order of it, so a batch looks for earlier
    lines of its files only among those of its own time span. A file that gets more lines later is
    judged and loaded anew as a whole; its newest batch counts.
    """
    root = _csv_root(spark, data_dir)
    lines = table_stream(spark, data_dir, "csv_lines", files_per_batch).select("file_name", "line_no", "received_at", "line_text")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch_log_writer(f"{root}/lines")(batch, batch_id)
        arrived = spark.read.parquet(f"{root}/lines").where(F.col("batch_id") <= batch_id)
        new = arrived.where(F.col("batch_id") == batch_id)
        first, last = new.agg(F.min("received_at"), F.max("received_at")).first()
        within = arrived.where(F.col("received_at").between(F.lit(first), F.lit(last)))
        whole = within.join(new.select("file_name").distinct(), "file_name", "left_semi")
        data, layouts = file_layouts(whole)
        files = whole.groupBy("file_name").agg(F.max("received_at").alias("received_at")).join(layouts, "file_name", "left")
        status = F.coalesce("status", F.lit("rejected")).alias("status")
        reason = F.when(F.col("status").isNull(), F.lit("no_rows")).otherwise(F.col("reason")).alias("reason")
        rows = data.join(layouts.where("status = 'loaded'").select("file_name"), "file_name", "left_semi")
        names = F.transform("header", lambda h: F.trim(h)).alias("column_names")
        typed = rows.select("file_name", "line_no", names, "cells", numeric_cells(F.col("cells")).alias("numbers"))
        batch_log_writer(f"{root}/loaded")(typed, batch_id)
        judged = files.select("file_name", "received_at", status, reason, F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
        batch_log_writer(f"{root}/files")(judged, batch_id)

    _run(lines, _stream_name("csv_files", data_dir), ingest)
    return latest_per_key(spark.read.parquet(f"{root}/files"), ["file_name"])


def loaded_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data lines of all good files that `streaming_csv_ingest` has loaded from `data_dir`:
    file_name, line_no, column_names, cells, and numbers, null where a cell is no number."""
    root = _csv_root(spark, data_dir)
    newest = spark.read.parquet(f"{root}/files").groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{root}/loaded").join(newest, ["file_name", "batch_id"], "left_semi").drop("batch_id")


def _csv_root(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, f"streams/{_stream_name('csv_files', data_dir)}")
