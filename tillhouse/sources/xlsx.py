"""Parse cell text from a workbook's first sheet. Called inside tasks, as Spark has no spreadsheet data source.

This module only extracts cells. Null handling, casting and validation are applied later as Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when parsing a truncated, encrypted or non-XLSX file.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Built-in date and time number format IDs, and the epochs of the two date systems (ECMA-376).
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DAY_ZERO = datetime(1899, 12, 30)
_DAY_ZERO_1904 = datetime(1904, 1, 1)

_CHUNK_BYTES = 1 << 16

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_PLAIN_NUMBER = re.compile(r"-?[1-9][0-9]*(?:\.[0-9]*[1-9])?")
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Workbook:
    """An in-memory .xlsx file. Opening or reading a corrupt file raises one of the exceptions in ``DAMAGE``."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._parse("xl/workbook.xml")
        parts = {}
        for relationship in self._parse("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(
                posixpath.join("xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts[relationship.attrib["Id"]] = parts[
                posixpath.basename(relationship.attrib["Type"])
            ] = path

        # Strict and Transitional OOXML use different namespaces for the same elements.
        namespace = workbook.tag.removesuffix("workbook")
        self._tags = {
            name: namespace + name for name in ("sheetData", "v", "is", "sst", "r", "t")
        }
        first_sheet = workbook.findall("{*}sheets/*")[0]
        self._sheet = parts[
            {name.rpartition("}")[2]: value for name, value in first_sheet.items()}[
                "id"
            ]
        ]
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        epoch = _DAY_ZERO_1904 if uses_1904_epoch else _DAY_ZERO
        # Cache date conversions, since the lines of a receipt are consecutive and share the same timestamps.
        self._date_text = lru_cache(lambda days: _date_text(epoch, days))
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else set()
        )
        shared_strings = (
            self._stream(parts["sharedStrings"], "sst")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._rich_text(entry) for entry in shared_strings]

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each non-empty row as its row number and its cell text keyed by zero-based column index."""
        row_number = 0
        get_column_index = cache(_column_index)
        for row in self._stream(self._sheet, "sheetData"):
            row_number = int(row.get("r", row_number + 1))
            cells, column_index = {}, -1
            for cell in row:
                cell_ref = cell.get("r")
                column_index = (
                    get_column_index(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else column_index + 1
                )
                if (text := self._text(cell)) is not None:
                    cells[column_index] = text
            if cells:
                yield row_number, cells

    def _text(self, cell: Element) -> str | None:
        value = cell.findtext(self._tags["v"])
        cell_type = cell.get("t", "n")
        if not value:
            inline_string = cell.find(self._tags["is"])
            return None if inline_string is None else self._rich_text(inline_string)
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "d":
            return _format_timestamp(datetime.fromisoformat(value).replace(tzinfo=None))
        if cell_type != "n":
            return value
        return (
            self._date_text(value)
            if cell.get("s", "0") in self._date_styles
            else _format_number(value)
        )

    def _rich_text(self, entry: Element) -> str:
        """Concatenate plain text and rich text runs, excluding phonetic hints."""
        text = entry.findtext(self._tags["t"], "")
        for run in entry.findall(self._tags["r"]):
            text += run.findtext(self._tags["t"], "")
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, parent_name: str) -> Iterator[Element]:
        """Yield an element's children as they are parsed, to avoid holding a large sheet in memory."""
        builder = ElementTree.TreeBuilder()
        tree = builder.start("part", {})
        parser = ElementTree.XMLParser(target=builder)
        parent_tag = self._tags[parent_name]
        with self._archive.open(part) as xml:
            while chunk := xml.read(_CHUNK_BYTES):
                parser.feed(chunk)
                parent = next(tree.iter(parent_tag), [])
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
        parser.close()
        yield from next(tree.iter(parent_tag), [])


def _date_styles(styles: Element) -> set[str]:
    date_format_ids = set(_DATE_FORMATS)
    for custom_format in styles.findall("{*}numFmts/*"):
        if re.search(
            "[dmyhs]",
            _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]),
            re.IGNORECASE,
        ):
            date_format_ids.add(int(custom_format.attrib["numFmtId"]))
    cell_styles = enumerate(styles.findall("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _format_number(value: str) -> str:
    """Format integers as plain digits ('1.2E+3' becomes '1200'), since codes are often stored in numeric cells."""
    if _PLAIN_NUMBER.fullmatch(value):
        return value
    number = Decimal(value)
    rounded = number.to_integral_value()
    return (
        f"{rounded:f}" if rounded == number and abs(number.adjusted()) <= 308 else value
    )


def _date_text(epoch: datetime, days: str) -> str:
    try:
        return _format_timestamp(epoch + timedelta(days=float(days)))
    except OverflowError:
        return days


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp + timedelta(seconds=0.5)).isoformat(" ", "seconds")


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 'A' is 0 and 'AA' is 26."""
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
