"""Binary workbooks, good and damaged, through the whole ingest."""

import io
import zipfile

import pandas as pd

from tabml.sources import xlsx

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows):
    """A small workbook file of one sheet; texts are shared, numbers may carry a date style."""
    texts, cells = [], []
    for r, row in enumerate(rows, 1):
        line = ""
        for c, v in zip("ABCD", row):
            if isinstance(v, str):
                texts.append(v)
                line += f'<c r="{c}{r}" t="s"><v>{len(texts) - 1}</v></c>'
            elif isinstance(v, tuple):  # a date
                line += f'<c r="{c}{r}" s="1"><v>{v[0]}</v></c>'
            elif v is not None:
                line += f'<c r="{c}{r}"><v>{v}</v></c>'
        cells.append(f'<row r="{r}">{line}</row>')
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{''.join(f'<si><t>{t}</t></si>' for t in texts)}</sst>",
        "xl/styles.xml": f'<styleSheet {MAIN}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData>{''.join(cells)}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buffer.getvalue()


def test_cells_leave_before_all_workbooks_are_decoded(monkeypatch):
    decoded, decode = [], xlsx.decode_workbook
    monkeypatch.setattr(xlsx, "CELLS_AT_ONCE", 5)
    monkeypatch.setattr(xlsx, "decode_workbook", lambda content: decoded.append(1) or decode(content))
    content = workbook([["a", "value"], [1, 2], [3, 4]])
    batch = pd.DataFrame({"path": [f"{i}.xlsx" for i in range(20)], "workbook_id": range(20), "content": [content] * 19 + [b"damaged for this test"]})
    frames = xlsx._cell_frames(iter([batch]))
    first = next(frames)
    assert len(decoded) == 1
    out = pd.concat([first, *frames])
    assert len(first) == 5 and len(out) == 19 * 6 + 1
    assert (out.groupby("workbook_id").size().iloc[:19] == 6).all() and out["problem"].notna().sum() == 1
