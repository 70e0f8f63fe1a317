"""Helpers for building minimal .xlsx files in tests."""

import io
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

from tillhouse.tables import LINE_COLUMNS

HEADER = [name.upper() for name in LINE_COLUMNS]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, style 2 a custom one, and style 3 a number format with a quoted unit.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """Raw XML for a cell, from its attributes through its closing tag."""


def build_workbook_from_lines(lines, header=HEADER):
    """Build a workbook with a header row and one row per receipt line."""
    rows = [header, *([line[name] for name in LINE_COLUMNS] for line in lines)]
    return build_workbook(dict(enumerate(rows, start=1)))


def build_workbook(rows, properties="", sheet_end="</sheetData></worksheet>"):
    """Build a workbook whose first tab contains ``rows``, a mapping of row number to cell values.

    A notes sheet is stored before the data sheet, so archive order differs from tab order.
    """
    shared_strings = []
    rows_xml = "".join(
        f'<row r="{row_number}">{"".join(_render_cell(value, index, row_number, shared_strings) for index, value in enumerate(cells))}</row>'
        for row_number, cells in rows.items()
    )
    relationship_types = {
        "notes": "worksheet",
        "lines": "worksheet",
        "styles": "styles",
        "strings": "sharedStrings",
    }
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{name}.xml"/>'
        for name, rel_type in relationship_types.items()
    )
    sheets_xml = '<sheets><sheet name="Lines" r:id="lines"/><sheet name="Notes" r:id="notes"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "notes.xml": f'<worksheet {_MAIN_XMLNS}><sheetData><row r="1"><c><v>1</v></c></row></sheetData></worksheet>',
        "lines.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}{sheet_end}",
        "styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "strings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si><t>{escape(text)}</t></si>' for text in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def write_files(folder, files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def _render_cell(value, index, row_number, shared_strings):
    tag_prefix = f'<c r="{"A" * (index // 26)}{chr(ord("A") + index % 26)}{row_number}"'
    if value is None:
        return ""
    if isinstance(value, RawCell):
        return f"{tag_prefix} {value}"
    if isinstance(value, str):
        shared_strings.append(value)
        return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'
    if isinstance(value, datetime):
        return f'{tag_prefix} s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v></c>'
    return f"{tag_prefix}><v>{value}</v></c>"
