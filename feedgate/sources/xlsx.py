"""Minimal Office Open XML workbook codec for feed intake and error reports.

Only what the jobs need: read one sheet of a workbook as rows of text,
and write one sheet of text cells with column widths. It runs inside Spark
tasks (one workbook per call) using only ``zipfile`` and ``xml.etree``.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

_NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{%s}" % _NS_MAIN

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Characters XML 1.0 cannot carry, or changes (a carriage return); the format writes them as _xHHHH_.
_XML_BAD = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


class WorkbookError(ValueError):
    """The bytes are not a readable workbook."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, r = divmod(index - 1, 26)
        out = chr(65 + r) + out
    return out


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _escape(text: str) -> str:
    text = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), text)
    text = _XML_BAD.sub(lambda m: "_x%04X_" % ord(m.group(0)), text)
    return escape(text)


def _number_text(raw: str) -> str:
    value = float(raw)
    if math.isfinite(value) and value == int(value) and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


# Number formats that show a date: the built-in ones, and custom ones that name a day, month or year.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_NOT_A_CODE = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Numbers of the cell styles that show a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    dates = _DATE_FORMATS | {int(f.get("numFmtId")) for f in styles.iter(_M + "numFmt")
                             if re.search("[dmy]", _NOT_A_CODE.sub("", f.get("formatCode", "")), re.I)}
    cells = styles.find(_M + "cellXfs")
    return {i for i, x in enumerate(cells if cells is not None else ()) if int(x.get("numFmtId", 0)) in dates}


def _date_text(raw: str, first_day: datetime) -> str:
    """A day count as yyyy-MM-dd HH:mm:ss, or as a number where it lies outside the calendar."""
    try:
        return str((first_day + timedelta(seconds=round(float(raw) * 86400))))
    except (OverflowError, ValueError):
        return _number_text(raw)


def _text_of(node) -> str:
    """Concatenated text of a string item (plain ``t`` or rich-text runs)."""
    return "".join(t.text or "" for t in node.iter(_M + "t"))


def _sheet_path(z: zipfile.ZipFile, name: str | None) -> str:
    """The part that holds the sheet called ``name``, or the first sheet."""
    sheets = ET.fromstring(z.read("xl/workbook.xml")).findall(f"{_M}sheets/{_M}sheet")
    sheet = next((s for s in sheets if name is None or s.get("name") == name), None)
    if sheet is None:
        raise WorkbookError("workbook has no sheet" + (f" {name!r}" if name else ""))
    rid = sheet.get("{%s}id" % _NS_REL)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % _NS_PKG_REL):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise WorkbookError("sheet not found")


def read_sheet(content: bytes, name: str | None = None, empty_rows: bool = False) -> list[list[str | None]]:
    """Rows of the sheet called ``name`` (default: the first), as text; gaps are None.

    Rows without any value are left out unless ``empty_rows`` is set.

    Strings are returned as stored, whole numbers as plain digits, other numbers
    as their shortest decimal text, and dates as yyyy-MM-dd HH:mm:ss.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            shared: list[str] = []
            if "xl/sharedStrings.xml" in z.namelist():
                sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
                shared = [_unescape(_text_of(si)) for si in sst.iter(_M + "si")]
            sheet = ET.fromstring(z.read(_sheet_path(z, name)))
            dates = _date_styles(z)
            book = ET.fromstring(z.read("xl/workbook.xml")).find(_M + "workbookPr")
            late = book is not None and book.get("date1904") in ("1", "true")
            first_day = datetime(1904, 1, 1) if late else datetime(1899, 12, 30)
    except (zipfile.BadZipFile, KeyError, ET.ParseError, EOFError, OSError) as e:
        raise WorkbookError(str(e)) from e

    rows: list[list[str | None]] = []
    data = sheet.find(_M + "sheetData")
    if data is None:
        return rows
    for row in data.iter(_M + "row"):
        cells: dict[int, str] = {}
        next_col = 0
        for c in row.iter(_M + "c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find(_M + "v")
            if kind == "inlineStr":
                node = c.find(_M + "is")
                value = _unescape(_text_of(node)) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind in ("str", "e"):
                value = _unescape(v.text)
            elif kind == "b":
                value = "True" if v.text.strip() == "1" else "False"
            elif int(c.get("s", 0)) in dates:
                value = _date_text(v.text, first_day)
            else:
                value = _number_text(v.text)
            if value is not None:
                cells[col] = value
        if cells or empty_rows:
            width = max(cells, default=-1) + 1
            rows.append([cells.get(i) for i in range(width)])
    return rows


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_NS_PKG_REL}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    f'<Relationships xmlns="{_NS_PKG_REL}">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)


def _entry(name: str) -> zipfile.ZipInfo:
    """A zip entry with a fixed time stamp, so equal content gives equal bytes."""
    info = zipfile.ZipInfo(name, date_time=(1980, 1, 1, 0, 0, 0))
    info.compress_type = zipfile.ZIP_DEFLATED
    return info


def write_sheet(header: list[str], rows, widths: list[int] | None = None,
                sheet_name: str = "Sheet1") -> bytes:
    """A workbook with one sheet: the header row, then ``rows`` as text cells.

    ``None`` values leave their cell empty. ``widths`` sets each column's width
    in characters.
    """
    def row_xml(r: int, values) -> str:
        cells = []
        for i, v in enumerate(values):
            if v is None:
                continue
            cells.append(f'<c r="{_column_letters(i)}{r}" t="inlineStr"><is>'
                         f'<t xml:space="preserve">{_escape(str(v))}</t></is></c>')
        return f'<row r="{r}">{"".join(cells)}</row>'

    head = [f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS_MAIN}">']
    if widths:
        head.append("<cols>" + "".join(
            f'<col min="{i + 1}" max="{i + 1}" width="{w}" customWidth="1"/>' for i, w in enumerate(widths)
        ) + "</cols>")
    head.append("<sheetData>")
    head.append(row_xml(1, header))
    workbook = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        f'<workbook xmlns="{_NS_MAIN}" xmlns:r="{_NS_REL}"><sheets>'
        f'<sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(_entry("[Content_Types].xml"), _CONTENT_TYPES)
        z.writestr(_entry("_rels/.rels"), _ROOT_RELS)
        z.writestr(_entry("xl/workbook.xml"), workbook)
        z.writestr(_entry("xl/_rels/workbook.xml.rels"), _WORKBOOK_RELS)
        with z.open(_entry("xl/worksheets/sheet1.xml"), "w", force_zip64=True) as sheet:
            sheet.write("".join(head).encode("utf-8"))
            for n, values in enumerate(rows, start=2):
                sheet.write(row_xml(n, values).encode("utf-8"))
            sheet.write(b"</sheetData></worksheet>")
    return buf.getvalue()


def sheet_names(content: bytes) -> list[str]:
    """Names of the sheets of a workbook, in order."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
    return [s.get("name") for s in wb.iter(_M + "sheet")]
