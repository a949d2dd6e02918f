"""Per-file parser for the workbook reader: unzip an .xlsx file and extract its non-empty cells."""

import io
import itertools
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = pa.schema(
    {
        "sheet_name": pa.string(),
        "row_idx": pa.int32(),
        "col_idx": pa.int32(),
        "cell_value": pa.string(),
        "cell_type": pa.string(),
        "reason": pa.string(),
    }
)

# IDs of the built-in date and time number formats, including East Asian and Thai ones (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_FILE_ERRORS = (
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
_CELLS_PER_BATCH = 50_000


def _extract_text(item: Element) -> str:
    """Return a string item's text, concatenating rich-text runs and ignoring phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        element.findtext(f"{namespace}t", "")
        for element in (item, *item.findall(f"{namespace}r"))
    )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + int(letter, 36) - 9
    return index - 1


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date or time number format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = any(
            letter in format_code for letter in "ymdhs"
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


class _Workbook:
    """An open workbook: its sheets in order, plus the shared strings and date styles needed to decode cell values."""

    def __init__(self, content: bytes) -> None:
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        self.strings: list[str] = []
        self.date_styles: set[str] = set()
        parts_by_id = {}
        for relationship in self._parse("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts_by_id[relationship.attrib["Id"]] = part
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                self.strings = [_extract_text(item) for item in self._parse(part)]
            elif relationship.attrib["Type"].endswith("/styles"):
                self.date_styles = _find_date_styles(self._parse(part))
        workbook_xml = self._parse("xl/workbook.xml")
        self.from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook_xml.iterfind("{*}workbookPr")
        )
        self.sheets = [
            (sheet.attrib["name"], parts_by_id[value])
            for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet")
            for key, value in sheet.items()
            if key.endswith("}id")
        ]

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _date(self, serial: float) -> str:
        # Excel's 1900 date system wrongly treats 1900 as a leap year, so its first two months use an epoch a day later.
        epoch = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
        )
        return str(epoch + timedelta(seconds=(serial * 86_400 + 0.5) // 1))

    def _value(self, cell: Element, namespace: str) -> tuple[str | None, str]:
        type_code = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if type_code == "inlineStr":
            return "".join(map(_extract_text, cell.findall(f"{namespace}is"))), "text"
        if not raw_value or type_code == "e":
            return None, "blank"
        if type_code in ("s", "str"):
            return (
                self.strings[int(raw_value)] if type_code == "s" else raw_value
            ), "text"
        if type_code == "b":
            return "true" if raw_value in ("1", "true") else "false", "bool"
        if type_code == "d":
            return (
                f"{datetime.fromisoformat(raw_value) + timedelta(seconds=0.5):%Y-%m-%d %H:%M:%S}",
                "date",
            )
        if (
            cell.get("s", "0") in self.date_styles
            and -693_593 <= float(raw_value) < 2_957_003
        ):
            return self._date(float(raw_value)), "date"
        if raw_value.isdecimal():
            return raw_value.lstrip("0") or "0", "int"
        number = Decimal(raw_value)
        return (
            (str(int(number)), "int")
            if number == number.to_integral_value()
            else (raw_value, "float")
        )

    def cells(self, sheet_name: str, part: str) -> Iterator[tuple]:
        row_idx = -1
        for _, row in ElementTree.iterparse(self.archive.open(part)):
            if not row.tag.endswith("}row"):
                continue
            namespace = row.tag.removesuffix("row")
            row_idx = int(row.get("r", row_idx + 2)) - 1
            col_idx = -1
            for cell in row.findall(f"{namespace}c"):
                address = cell.get("r")
                col_idx = _parse_column_index(address) if address else col_idx + 1
                value, cell_type = self._value(cell, namespace)
                if value:
                    yield sheet_name, row_idx, col_idx, value, cell_type, None
            row.clear()


def _to_arrow(cells: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*cells))), schema=CELL_SCHEMA)


def decode(content: bytes, sheet: int | str | None) -> list[pa.RecordBatch]:
    """Decode the cells of one sheet, or all sheets, into Arrow batches.

    If any part that is read is corrupt, or no cells are found, return a single row with the ``reason`` instead.
    """
    try:
        workbook = _Workbook(content)
        selected_sheets = [
            (name, part)
            for i, (name, part) in enumerate(workbook.sheets)
            if sheet in (None, i, name)
        ]
        cells = itertools.chain.from_iterable(
            itertools.starmap(workbook.cells, selected_sheets)
        )
        batches = [
            _to_arrow(chunk) for chunk in itertools.batched(cells, _CELLS_PER_BATCH)
        ]
        reason = "no filled cell" if selected_sheets else f"no sheet {sheet!r}"
    except _CORRUPT_FILE_ERRORS as error:
        batches, reason = [], f"unreadable: {error}"
    return batches or [_to_arrow([(None, None, None, None, None, reason)])]


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet: int | str | None
) -> Iterator[pa.RecordBatch]:
    """Explode ``file_bytes`` into one row per cell, repeating the file's other columns on each row."""
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        for file_idx, content in enumerate(batch["file_bytes"]):
            for cells in decode(content.as_py(), sheet):
                repeated = metadata.take(pa.repeat(file_idx, len(cells)))
                yield pa.record_batch(
                    repeated.columns + cells.columns,
                    metadata.schema.names + CELL_SCHEMA.names,
                )
