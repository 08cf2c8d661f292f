"""Uploaded CSV files stored one physical line per row (file_name, line_no, line_text).

A file's layout is found with grouped aggregates, never by gathering a file into one
task: the header is the first non-blank line (`min_by` over line numbers), and checks
such as ragged lines are counts per file. Lines are then joined to their file's header;
the per-file table is broadcast only while its size is below a checked bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.parsing import ascii_lower, is_float_literal, parse_double, split_csv_line
from tabml.session import cut_lineage

# Files whose per-file summary may be broadcast to every task.
BROADCAST_FILES = 200_000


def clean_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text, blank): byte-order mark at the start of a line and a
    trailing carriage return removed; blank when only white space is left."""
    text = F.regexp_replace(F.regexp_replace("line_text", "^﻿", ""), "\r$", "")
    return lines.select("file_name", "line_no", text.alias("text")).withColumn("blank", F.trim("text") == "")


def _maybe_broadcast(df: DataFrame, limit: int = BROADCAST_FILES) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def file_layouts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data lines, files).

    files: file_name, header_no, header (cells), n_columns, n_rows (non-blank data lines),
    n_ragged (data lines whose cell count differs from the header's), duplicate_header
    (two trimmed names equal ignoring case), status ('loaded'/'rejected') and reason
    ('no_rows', 'duplicate_header' or 'ragged', first that applies).
    data lines: file_name, line_no, cells, joined with the file's header fields."""
    clean = clean_lines(lines)
    present = clean.filter(~F.col("blank"))
    heads = present.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), F.min_by("text", "line_no").alias("header_text")
    )
    heads = heads.select(
        "file_name", "header_no", split_csv_line("header_text").alias("header")
    ).withColumn("n_columns", F.size("header"))
    data = present.join(_maybe_broadcast(heads), "file_name").filter(F.col("line_no") > F.col("header_no"))
    data = data.select("file_name", "line_no", split_csv_line("text").alias("cells"), "header", "n_columns")
    counts = data.groupBy("file_name").agg(
        F.count("*").alias("n_rows"), F.count_if(F.size("cells") != F.col("n_columns")).alias("n_ragged")
    )
    files = heads.join(counts, "file_name", "left").fillna(0, ["n_rows", "n_ragged"])
    lowered = F.transform("header", lambda h: ascii_lower(F.trim(h)))
    files = files.withColumn("duplicate_header", F.size(F.array_distinct(lowered)) < F.size("header"))
    reason = (
        F.when(F.col("n_rows") == 0, F.lit("no_rows"))
        .when(F.col("duplicate_header"), F.lit("duplicate_header"))
        .when(F.col("n_ragged") > 0, F.lit("ragged"))
    )
    files = files.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    )
    # one row per file, used by several jobs (reports, size checks, loads): materialise it
    # once in the shared checkpoint folder instead of re-aggregating every line per use
    return data, cut_lineage(files)


def all_files(lines: DataFrame) -> DataFrame:
    """Every uploaded file name, including files with no non-blank line."""
    return lines.select("file_name").distinct()


def numeric_cells(cells: Column) -> Column:
    """Cells trimmed and parsed; empty or unparsable cells are NULL."""
    return F.transform(cells, lambda c: parse_double(c, trim=True))


def without_position(values: Column, position: Column) -> Column:
    """The array without its element at a zero-based position."""
    return F.filter(values, lambda _, i: i != position)


def cell_is_number(cell: Column) -> Column:
    """Untrimmed text is a floating-point literal (so '', '?' and ' 1' are not)."""
    return is_float_literal(cell)
