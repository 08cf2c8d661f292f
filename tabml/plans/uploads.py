"""Jobs over uploaded CSV files: raw reading, numeric loading by target, type detection,
validated ingest and a regression over the ad-spend uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.parsing import ascii_lower, is_float_literal, parse_double
from tabml.operators.metrics import one_row, regression_metrics
from tabml.operators.split import ordered_split
from tabml.operators.supervised import fit_least_squares
from tabml.session import cut_lineage, output_path
from tabml.sources.csv_files import csv_records
from tabml.sources.csv_lines import all_files, cell_is_number, file_layouts, numeric_cells, without_position
from tabml.sources.tables import read_table
from tabml.sources.typed_tables import publish, write_typed_tables


def _layouts(spark: SparkSession, data_dir: str):
    return file_layouts(read_table(spark, data_dir, "csv_lines"))


def _report_skipped(spark: SparkSession, lines: DataFrame, files: DataFrame, reason, name: str) -> None:
    """Write (file_name, reason) for every file not loaded, including files with no header."""
    judged = all_files(lines).join(files.select("file_name", reason.alias("reason")), "file_name", "left")
    skipped = judged.select("file_name", F.coalesce("reason", F.lit("no_rows")).alias("reason")).filter(
        F.col("reason").isNotNull() & (F.col("reason") != "")
    )
    skipped.write.mode("overwrite").parquet(output_path(spark, name))


def csv_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrimmed string cells of every data line of files without ragged lines and with at
    least one data line; rejected files are listed with a reason."""
    lines = read_table(spark, data_dir, "csv_lines")
    data, files = file_layouts(lines)
    raw_reason = F.when(F.col("n_rows") == 0, F.lit("no_rows")).when(F.col("n_ragged") > 0, F.lit("ragged"))
    _report_skipped(spark, lines, files, F.coalesce(raw_reason, F.lit("")), "csv_raw_rejected")
    ok = files.filter(raw_reason.isNull()).select("file_name")
    return data.join(ok, "file_name", "left_semi").select(
        "file_name", "line_no", "header", F.transform("cells", lambda c: F.coalesce(c, F.lit(""))).alias("cells")
    )


def _load_numeric(spark: SparkSession, data_dir: str, target_pos: F.Column, report: str) -> DataFrame:
    lines = read_table(spark, data_dir, "csv_lines")
    data, files = file_layouts(lines)
    files = files.withColumn("target_pos", target_pos)
    skip = (
        F.when(F.col("target_pos").isNull(), F.lit("no_target"))
        .when(F.col("n_rows") == 0, F.lit("no_rows"))
        .when(F.col("n_ragged") > 0, F.lit("ragged"))
    )
    _report_skipped(spark, lines, files, F.coalesce(skip, F.lit("")), report)
    ok = files.filter(skip.isNull()).select("file_name", "target_pos")
    values = data.join(F.broadcast(ok) if ok.count() <= 200_000 else ok, "file_name").select(
        "file_name", "line_no", numeric_cells(F.col("cells")).alias("v"), "target_pos"
    )
    return values.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        without_position(F.col("v"), F.col("target_pos")).alias("features"),
        F.get(F.col("v"), F.col("target_pos")).alias("target"),
    )


def csv_by_name(spark: SparkSession, data_dir: str, target: str = "Sales") -> DataFrame:
    """Every accepted uploaded file as numeric features plus the target chosen by header
    name (trimmed, ASCII case ignored); skipped files are reported with a reason."""
    lowered = F.transform("header", lambda h: ascii_lower(F.trim(h)))
    pos = F.array_position(lowered, target.strip().lower())
    target_pos = F.when(pos > 0, (pos - 1).cast("int"))
    return _load_numeric(spark, data_dir, target_pos, "csv_by_name_skipped")


def csv_by_index(spark: SparkSession, data_dir: str, target_index: int = 0) -> DataFrame:
    """Every accepted uploaded file as numeric features plus the target at a zero-based
    position; files whose header has no cell there are skipped and reported."""
    target_pos = F.when(F.col("n_columns") > target_index, F.lit(target_index))
    return _load_numeric(spark, data_dir, target_pos, "csv_by_index_skipped")


def detect_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted file and header position: is the column categorical (some data cell,
    untrimmed, is not a floating-point literal)? One grouped aggregate over exploded cells."""
    data, files = _layouts(spark, data_dir)
    ok = files.filter((F.col("n_rows") > 0) & (F.col("n_ragged") == 0)).select("file_name", "header")
    cells = data.join(ok.select("file_name"), "file_name", "left_semi").select("file_name", F.posexplode("cells").alias("position", "cell"))
    flags = cells.groupBy("file_name", "position").agg(F.bool_or(~cell_is_number(F.col("cell"))).alias("is_categorical"))
    names = ok.select("file_name", F.posexplode("header").alias("position", "name"))
    return names.join(flags, ["file_name", "position"], "left").select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.trim("name").alias("column_name"),
        F.coalesce("is_categorical", F.lit(False)).alias("is_categorical"),
    )


def csv_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every uploaded file; load good files' rows into tables per header layout
    and quarantine rejected files with their reason. Both are published together, so a rerun
    after a stop neither duplicates nor loses files."""
    lines = read_table(spark, data_dir, "csv_lines")
    data, files = file_layouts(lines)
    judged = all_files(lines).join(files, "file_name", "left")
    judged = judged.select(
        "file_name",
        F.coalesce("status", F.lit("rejected")).alias("status"),
        F.when(F.col("status").isNull(), F.lit("no_rows")).otherwise(F.col("reason")).alias("reason"),
        F.coalesce("n_columns", F.lit(0)).cast("int").alias("n_columns"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )
    loaded = data.join(judged.filter(F.col("status") == "loaded").select("file_name"), "file_name", "left_semi")
    missing = F.aggregate(
        F.transform("cells", lambda c: F.when(F.trim(c).isin("", "?"), F.lit(1)).otherwise(F.lit(0))), F.lit(0), lambda a, b: a + b
    )
    per_file_missing = loaded.groupBy("file_name").agg(F.sum(missing).cast("long").alias("n_missing"))

    def write(path: str) -> None:
        write_typed_tables(_present_cells(loaded, "file_name", "line_no"), ["file_name", "line_no"], f"{path}/loaded")
        judged.filter(F.col("status") == "rejected").write.parquet(f"{path}/quarantine")

    publish(spark, output_path(spark, "csv_ingest"), write)
    out = judged.join(per_file_missing, "file_name", "left")
    return out.select(
        "file_name", "status", "reason", "n_columns", "n_rows", F.coalesce("n_missing", F.lit(0)).cast("long").alias("n_missing")
    )


def _present_cells(data: DataFrame, *keys: str) -> DataFrame:
    """The keys of data lines, their trimmed header as column_names, and trimmed cells, null
    where empty or '?'."""
    cells = F.transform("cells", lambda c: F.when(~F.trim(c).isin("", "?"), F.trim(c)))
    return data.select(*keys, F.transform("header", lambda h: F.trim(h)).alias("column_names"), cells.alias("cells"))


def csv_upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per layout of the accepted uploads and header position: files, data lines, missing
    cells, whether the column is numeric, and the range of its finite numbers. Files share a
    layout if their header names are equal in order, ignoring ASCII case."""
    data, files = _layouts(spark, data_dir)
    good = files.filter(F.col("status") == "loaded").select("file_name")
    rows = _present_cells(data.join(good, "file_name", "left_semi"), "file_name")
    names = F.transform("column_names", ascii_lower)
    cells = rows.select("file_name", F.array_join(names, "|").alias("layout"), names.alias("names"), F.posexplode("cells").alias("position", "cell"))
    number = F.when(F.abs(parse_double("cell")) < float("inf"), parse_double("cell"))
    measures = {
        "n_rows": F.count("*"),
        "n_missing": F.count_if(F.col("cell").isNull()),
        "numeric": F.coalesce(F.bool_and(is_float_literal("cell")), F.lit(True)),
        "low": F.min(number),
        "high": F.max(number),
    }
    per_file = cells.groupBy("layout", "position", F.get("names", F.col("position")).alias("column_name"), "file_name")
    per_file = per_file.agg(*[value.alias(name) for name, value in measures.items()])
    out = per_file.groupBy("layout", "position", "column_name").agg(
        F.count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.when(F.bool_and("numeric"), F.lit("number")).otherwise(F.lit("text")).alias("column_type"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    ranges = [F.when(F.col("column_type") == "number", F.col(c)).alias(name) for c, name in (("low", "min_value"), ("high", "max_value"))]
    return out.select("layout", "position", "column_name", "n_files", "n_rows", "n_missing", "column_type", *ranges)


def csv_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of every good CSV file of the uploads folder. Files are judged as a
    whole; rejected ones are quarantined with their reason, and the records of the others are
    written as typed tables per header layout. One row per loaded record."""
    files = read_table(spark, data_dir, "upload_files").filter(ascii_lower(F.col("path")).endswith(".csv"))
    records = cut_lineage(csv_records(files))
    loaded = records.filter(F.col("reason").isNull()).drop("reason")

    def write(path: str) -> None:
        write_typed_tables(loaded, ["file_id", "record_no"], f"{path}/loaded")
        records.filter(F.col("reason").isNotNull()).select("file_id", "reason").write.parquet(f"{path}/quarantine")

    publish(spark, output_path(spark, "csv_folder"), write)
    numbers = F.transform("cells", lambda c: F.when(c.rlike("[0-9]"), parse_double(c)))
    return loaded.select("file_id", "record_no", "column_names", "cells", numbers.alias("numbers"))


SPEND_HEADER = ["tv", "radio", "newspaper", "sales"]


def spend_csv_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales from TV, radio and newspaper spend over every valid ad-spend upload: rows
    ordered by (file_name, line_no), the first 20% are the test set; training medians,
    scaling, least squares. One row: n_files, n_train, n_test, mse, r2."""
    data, files = _layouts(spark, data_dir)
    lowered = F.transform("header", lambda h: ascii_lower(F.trim(h)))
    spend = files.filter((lowered == F.array(*[F.lit(h) for h in SPEND_HEADER])) & (F.col("n_rows") > 0) & (F.col("n_ragged") == 0))
    spend_files = spend.select("file_name")
    n_files = spend_files.count()
    ordinal = spend_files.withColumn("file_ord", F.row_number().over(Window.orderBy("file_name")).cast("long"))
    rows = data.join(ordinal, "file_name").select(
        "file_ord",
        F.col("line_no").cast("long").alias("line_no"),
        *[F.get(numeric_cells(F.col("cells")), i).alias(n) for i, n in enumerate(SPEND_HEADER)],
    ).filter(F.col("sales").isNotNull())
    n = rows.count()
    if n < 2:
        return one_row(spark, {"n_files": int(n_files), "n_train": int(n), "n_test": 0, "mse": None, "r2": None})
    train, test, n_test = ordered_split(rows, ["file_ord", "line_no"], 0.2, n)
    model = fit_least_squares(train, ["tv", "radio", "newspaper"], "sales")
    m = regression_metrics(test, "sales", model.prediction()).first()
    return one_row(
        spark, {"n_files": int(n_files), "n_train": int(n - n_test), "n_test": int(n_test), "mse": m["mse"], "r2": m["r2"]}
    )
