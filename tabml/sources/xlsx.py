"""A folder of binary spreadsheet files (Office Open XML workbooks) as cell rows.

Spark has no spreadsheet source, so the files are read with the `binaryFile` source and
decoded on the workers by `mapInPandas`: each task opens its workbooks with the standard
library's `zipfile` and `xml.etree`, resolves shared strings and cell styles, and emits
one row per non-empty cell. Parallelism is per file; the driver only lists paths.

The cell rows have the layout of uploaded spreadsheet cells (workbook_id, sheet_name,
row_num, col_num, cell_type, number_format, cell_value), so the loaders and the ingest
job over uploaded cells apply unchanged. cell_id orders cells by sheet position, then row
and column, so the workbook's first sheet holds its lowest cell_id.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import ship_package

CELL_SCHEMA = (
    "path string, workbook_id long, cell_id long, sheet_name string, row_num int, col_num int, "
    "cell_type string, number_format string, cell_value string"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats of the file format (ECMA-376 ids): general and plain numbers,
# and those that display dates or times (ids 14-22 and 45-47). Cells styled with an id
# not listed here and without a custom code read as general numbers.
BUILTIN_FORMATS = {
    0: "General",
    1: "0",
    2: "0.00",
    3: "#,##0",
    4: "#,##0.00",
    9: "0%",
    10: "0.00%",
    11: "0.00E+00",
    14: "mm-dd-yy",
    15: "d-mmm-yy",
    16: "d-mmm",
    17: "mmm-yy",
    18: "h:mm AM/PM",
    19: "h:mm:ss AM/PM",
    20: "h:mm",
    21: "h:mm:ss",
    22: "m/d/yy h:mm",
    45: "mm:ss",
    46: "[h]:mm:ss",
    47: "mmss.0",
    49: "@",
}

#: Cells that a task hands on together.
CELLS_AT_ONCE = 20_000

_REF = re.compile(r"([A-Z]+)(\d+)")


def column_number(letters: str) -> int:
    """1-based column number of a column reference such as 'A' or 'AB'."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node) -> str:
    """Concatenated text runs of a shared or inline string."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.findall(f"{_MAIN}si")]


def _style_formats(zf: zipfile.ZipFile) -> list[str | None]:
    """Number format code of each cell style index."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return ["General"]
    custom = {}
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.findall(f"{_MAIN}numFmt"):
            custom[int(f.get("numFmtId"))] = f.get("formatCode")
    out: list[str | None] = []
    xfs = root.find(f"{_MAIN}cellXfs")
    if xfs is not None:
        for xf in xfs.findall(f"{_MAIN}xf"):
            fid = int(xf.get("numFmtId", "0"))
            out.append(custom.get(fid, BUILTIN_FORMATS.get(fid, "General")))
    return out


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{_PKG_REL}Relationship")}
    out = []
    for s in book.find(f"{_MAIN}sheets").findall(f"{_MAIN}sheet"):
        target = targets[s.get(f"{_REL}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


#: What reading a file that broke off or is no workbook can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, EOFError, AttributeError, NotImplementedError)


def decode_workbook(content: bytes) -> list[tuple]:
    """(sheet_index, sheet_name, row_num, col_num, cell_type, number_format, cell_value)
    for every non-empty cell; types follow the file: n, s, b, e, str (inline text is s)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        styles = _style_formats(zf)
        out = []
        for si, (name, part) in enumerate(_sheets(zf)):
            root = ET.fromstring(zf.read(part))
            data = root.find(f"{_MAIN}sheetData")
            if data is None:
                continue
            for row in data.findall(f"{_MAIN}row"):
                for c in row.findall(f"{_MAIN}c"):
                    m = _REF.fullmatch(c.get("r", ""))
                    if not m:
                        continue
                    col, rnum = column_number(m.group(1)), int(m.group(2))
                    t = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if t == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        if node is None:
                            continue
                        t, value = "s", _text(node)
                    elif v is None or v.text is None:
                        continue
                    elif t == "s":
                        value = strings[int(v.text)]
                    else:
                        value = v.text
                    fmt = None
                    if t == "n":
                        s_idx = int(c.get("s", "0"))
                        fmt = styles[s_idx] if s_idx < len(styles) else "General"
                    out.append((si, name, rnum, col, t, fmt, value))
        return out


def workbook_files(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """(path, content) of every workbook file under `folder`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content")


def _cell_frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of every workbook in (path, workbook_id, content). They leave about CELLS_AT_ONCE at
    a time, so memory does not grow with the number of workbooks in a batch."""
    names = ["path", "workbook_id", "cell_id", "sheet_name", "row_num", "col_num", "cell_type", "number_format", "cell_value", "problem"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"cell_id": "Int64", "row_num": "Int64", "col_num": "Int64"})

    rows = []
    for pdf in batches:
        for path, wid, content in zip(pdf["path"], pdf["workbook_id"], pdf["content"]):
            problem, cells = None, []
            try:
                cells = decode_workbook(bytes(content or b""))
            except UNREADABLE as err:
                problem = f"unreadable: {type(err).__name__}"
            if not cells:
                rows.append((path, int(wid), *[None] * 7, problem or "no_cells"))
            for si, name, r, c, t, fmt, value in cells:
                rows.append((path, int(wid), (si << 41) | (r << 15) | c, name, r, c, t, fmt, value, None))
                if len(rows) >= CELLS_AT_ONCE:
                    yield frame(rows)
                    rows = []
    if rows:
        yield frame(rows)


def decode_files(files: DataFrame) -> DataFrame:
    """Every non-empty cell of the workbooks in (path, content), one row per cell.

    workbook_id is a 64-bit hash of the path, stable across runs. A file that cannot be read, or
    has no cells, gives one row with only path, workbook_id and `problem`.
    """
    ship_package(files.sparkSession)

    return files.select("path", F.xxhash64("path").alias("workbook_id"), "content").mapInPandas(_cell_frames, f"{CELL_SCHEMA}, problem string")
