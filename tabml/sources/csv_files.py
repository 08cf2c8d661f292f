"""Whole CSV files, held as one binary cell per file.

Each file is parsed where its bytes are, and its records leave in bounded batches. A file is
judged as a whole before its first record is emitted, so a bad file adds no records.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import ship_package

BATCH_RECORDS = 10_000
RECORDS = "file_id long, reason string, record_no long, header array<string>, cells array<string>"
_ARROW = pa.schema(
    [("file_id", pa.int64()), ("reason", pa.string()), ("record_no", pa.int64()), ("header", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))]
)


def _records(text: str) -> Iterator[list[str]]:
    """Records of a CSV text; line ends of any kind, and empty lines skipped."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    return (record for record in csv.reader(io.StringIO(text, newline="")) if record)


def _judge(text: str) -> str | None:
    """Why a text cannot be loaded, if so: the first reason that applies."""
    records = _records(text)
    header = next(records, [])
    sizes = {len(record) for record in records}
    if not sizes:
        return "no_rows"
    if len({name.strip(" ").encode().lower() for name in header}) < len(header):  # bytes fold A-Z alone
        return "duplicate_header"
    return "ragged" if sizes != {len(header)} else None


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = []
            try:
                text = content.as_py().decode("utf-8").removeprefix("\ufeff")
            except UnicodeDecodeError:
                yield pa.RecordBatch.from_pylist([{"file_id": file_id, "reason": "not_utf8"}], _ARROW)
                continue
            records = _records(text)
            header = next(records, [])
            reason = _judge(text)
            if reason:
                yield pa.RecordBatch.from_pylist([{"file_id": file_id, "reason": reason, "header": header}], _ARROW)
                continue
            for number, cells in enumerate(records, 1):
                rows.append({"file_id": file_id, "record_no": number, "header": header, "cells": cells})
                if len(rows) == BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW)


def csv_records(files: DataFrame) -> DataFrame:
    """(file_id, reason, record_no, header, cells) of files (file_id, content).

    A good file gives one row per data record, with a null reason. A rejected file gives one row
    with its reason ('not_utf8', 'no_rows', 'duplicate_header' or 'ragged', the first that
    applies). Header names are trimmed; empty cells and '?' are null.
    """
    ship_package(files.sparkSession)
    parsed = files.select("file_id", "content").mapInArrow(_parse, RECORDS)
    names = F.transform("header", lambda h: F.trim(h))
    cells = F.transform("cells", lambda c: F.when(~F.trim(c).isin("", "?"), F.trim(c)))
    return parsed.select("file_id", "reason", "record_no", names.alias("column_names"), cells.alias("cells"))
