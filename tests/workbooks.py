"""Builds small XLSX workbooks in memory (made-up contents) for reader tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref: str, value, style: int | None = None, shared: dict | None = None) -> str:
    s = f' s="{style}"' if style is not None else ""
    if value is None:
        return f'<c r="{ref}"{s}/>'
    if isinstance(value, tuple) and value[0] == "shared":
        idx = shared.setdefault(value[1], len(shared))
        return f'<c r="{ref}" t="s"{s}><v>{idx}</v></c>'
    if isinstance(value, tuple) and value[0] == "error":
        return f'<c r="{ref}" t="e"><v>{value[1]}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"{s}><v>{value!r}</v></c>'
    return f'<c r="{ref}" t="inlineStr"{s}><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def build_xlsx(rows: dict[int, dict[str, object]], date_style_cells=(), date1904=False, second_sheet_first_in_zip=True) -> bytes:
    """``rows`` maps sheet row numbers to {column letter: value}; cells listed in
    ``date_style_cells`` get a date number format."""
    shared: dict[str, int] = {}
    body = []
    for rnum in sorted(rows):
        cells = []
        for col, value in rows[rnum].items():
            ref = f"{col}{rnum}"
            cells.append(_cell(ref, value, 1 if ref in date_style_cells else None, shared))
        body.append(f'<row r="{rnum}">{"".join(cells)}</row>')
    sheet1 = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'
    sheet2 = f'<?xml version="1.0"?><worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>'
    sst = "".join(f"<si><t>{escape(k)}</t></si>" for k, _ in sorted(shared.items(), key=lambda kv: kv[1]))
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    workbook = (
        f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>'
        '<sheet name="Roster" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId8"/>'
        "</sheets></workbook>"
    )
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId7" Type="worksheet" Target="worksheets/sheet2.xml"/>'
        "</Relationships>"
    )
    styles = (
        f'<?xml version="1.0"?><styleSheet xmlns="{MAIN}"><numFmts count="1">'
        '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
        '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/styles.xml", styles)
        # The roster is the first sheet in workbook order, stored as sheet2.xml.
        z.writestr("xl/worksheets/sheet2.xml", sheet1)
        z.writestr("xl/worksheets/sheet1.xml", sheet2)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{sst}</sst>')
    return buf.getvalue()
