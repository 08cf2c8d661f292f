"""CSV files read whole, and typed tables per header layout. All file contents are made up."""

import pytest

from tabml.plans import uploads
from tabml.sources.csv_files import csv_records
from tabml.sources.typed_tables import publish, published, write_typed_tables

GOOD = '﻿ Name ,Score\r"a, ""b""",1.5\r\n\n"two\nlines", ? \n'.encode()
FILES = {
    1: (GOOD, None),
    2: (b"a,b\n1,2\n\xff,3\n", "not_utf8"),
    3: (b"", "no_rows"),
    4: (b"a,A\n", "no_rows"),
    5: (b"a, A \n1,2,3\n", "duplicate_header"),
    6: (b"a,b\n1,2\n3\n", "ragged"),
    7: ("É,é\n1,2".encode(), None),
    8: (b'a\n"never closed\n1\n', None),
}


def records(spark):
    return csv_records(spark.createDataFrame([(i, content) for i, (content, _) in FILES.items()], "file_id long, content binary"))


def test_files_are_judged_as_a_whole(spark):
    rows = records(spark).collect()
    assert {r["file_id"]: r["reason"] for r in rows} == {i: reason for i, (_, reason) in FILES.items()}
    good = sorted((r["record_no"], r["column_names"], r["cells"]) for r in rows if r["file_id"] == 1)
    assert good == [(1, ["Name", "Score"], ['a, "b"', "1.5"]), (2, ["Name", "Score"], ["two\nlines", None])]
    assert [r["cells"] for r in rows if r["file_id"] == 8] == [["never closed\n1\n"]]


def test_typed_tables_and_publishing(spark, tmp_path):
    loaded = records(spark).where("reason IS NULL AND file_id IN (1, 7)")
    root = str(tmp_path)
    first = publish(spark, root, lambda path: write_typed_tables(loaded, ["file_id"], path))

    def stopped(path):
        write_typed_tables(loaded, ["file_id"], path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, root, stopped)
    assert published(spark, root) == first
    second = publish(spark, root, lambda path: write_typed_tables(loaded, ["file_id"], path))
    assert published(spark, root) == second
    folders = [str(p) for p in (tmp_path / second.rsplit("/", 1)[1]).iterdir() if p.is_dir()]
    tables = {tuple(f.dataType.simpleString() for f in spark.read.parquet(p).schema["record"].dataType): spark.read.parquet(p).count() for p in folders}
    assert tables == {("string", "double"): 2, ("double", "double"): 1}


@pytest.fixture
def csv_dir(spark, tmp_path):
    files = {
        "x/one.csv": ["﻿Value, Name", "1,a", "", "?,b\r"],
        "two.csv": ["VALUE,name", "inf,c", "-3e1,"],
        "ragged.csv": ["Value,Name", "1"],
        "empty.csv": ["Value,Name"],
    }
    lines = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    spark.createDataFrame(lines, "file_name string, line_no int, line_text string").write.parquet(f"{tmp_path}/csv_lines.parquet")
    return str(tmp_path)


def test_profile_of_uploads(spark, csv_dir):
    rows = sorted(map(tuple, uploads.csv_upload_profile(spark, csv_dir).collect()))
    assert rows == [("value|name", 0, "value", 2, 4, 1, "number", -30.0, 1.0), ("value|name", 1, "name", 2, 4, 1, "text", None, None)]


def test_uploads_by_name_and_index(spark, csv_dir):
    by_name = {(r["file_name"], r["line_no"]): r["target"] for r in uploads.csv_by_name(spark, csv_dir, target="value").collect()}
    assert by_name == {("x/one.csv", 2): 1.0, ("x/one.csv", 4): None, ("two.csv", 2): float("inf"), ("two.csv", 3): -30.0}
    by_index = uploads.csv_by_index(spark, csv_dir, target_index=1).toPandas()
    assert len(by_index) == 4 and by_index["target"].isna().all()


def test_ingest_of_uploads(spark, csv_dir):
    rows = uploads.csv_upload_ingest(spark, csv_dir).toPandas().set_index("file_name")
    assert rows["reason"].where(rows["reason"].notna(), None).to_dict() == {"x/one.csv": None, "two.csv": None, "ragged.csv": "ragged", "empty.csv": "no_rows"}
    assert rows["n_missing"].to_dict() == {"x/one.csv": 1, "two.csv": 1, "ragged.csv": 0, "empty.csv": 0}
