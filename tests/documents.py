"""Builders for test workbooks and web pages. All generated data is synthetic."""

import io
import zipfile
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are a built-in and a custom date format; style 3 has date format characters only inside literals.
_STYLES_XML = (
    f'<styleSheet {_SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


class RawCell(NamedTuple):
    """A cell specified by its raw XML attributes and content."""

    attributes: str
    content: str


def make_workbook(sheets, properties=""):
    """Build .xlsx bytes from a mapping of sheet names to rows. Worksheet parts are numbered in reverse sheet order."""
    shared_strings = []

    def render_cell(value, row, column):
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        column_letters = (chr(64 + column // 26) if column >= 26 else "") + chr(
            65 + column % 26
        )
        return f'<c r="{column_letters}{row}" {value.attributes}>{value.content}</c>'

    parts = {}
    sheet_elements = []
    relationships = {"styles": "styles.xml", "sharedStrings": "/xl/sharedStrings.xml"}
    for sheet_idx, (name, rows) in enumerate(sheets.items()):
        relationships[f"{sheet_idx}/worksheet"] = part_name = (
            f"worksheets/sheet{len(sheets) - sheet_idx}.xml"
        )
        sheet_elements.append(f'<sheet name="{name}" r:id="{sheet_idx}/worksheet"/>')
        rows_xml = "".join(
            f'<row r="{row}">{"".join(render_cell(v, row, column) for column, v in enumerate(values) if v is not None)}</row>'
            for row, values in enumerate(rows, 1)
            if values
        )
        parts[f"xl/{part_name}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_id}" Target="{target}"/>'
        for rel_id, target in relationships.items()
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = (
        f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    )
    parts["xl/styles.xml"] = _STYLES_XML
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def report(*data_rows, banner="Period: Jan-01-2024 - Jan-31-2024"):
    """Build the rows of a cross-tab report with two branches and a total."""
    return [
        [banner],
        [None, None, "Branch_Code: 001", None, "Branch_Code: 002", None, "Total"],
        ["Article", "Description", *["Sales (Qty.)", "Sales (THB)"] * 3],
        *data_rows,
    ]


def make_cell_rows(file_name, sheet_name, rows):
    """Convert a sheet's rows to ``report_cells`` rows, one per non-null cell."""
    type_names = {str: "text", int: "int", float: "float"}
    return [
        (file_name, sheet_name, row, column, str(value), type_names[type(value)])
        for row, values in enumerate(rows)
        for column, value in enumerate(values)
        if value is not None
    ]


def make_calendar_page(body, months=("ม.ค.", "ก.พ.")):
    """Build a calendar page from the HTML of its body rows."""
    header = "".join(f"<td> <b>{month}</b>\n</td>" for month in ("วันที่", *months))
    return (
        f'<table><tr class="table-header text-center align-middle">{header}</tr>'
        f'<tbody class="text-center align-middle">{body}</tbody></table>'
    )


def make_sunrise_row(day, *times):
    return (
        f'<tr><td rowspan="2">{day}</td>'
        + "".join(f'<td class="sunrise">{time}</td>' for time in times)
        + "</tr>"
    )


def make_sunset_row(*times):
    return "<tr>" + "".join(f'<td class="dusk">{time}</td>' for time in times) + "</tr>"


def make_place_page_row(
    page_id,
    key_word,
    address="1 Sample Rd 10330",
    phone=None,
    at="13.5,100.5",
    fetched_at="2024-01-01",
):
    """Build a ``place_pages`` row."""
    html = (
        ""
        if address is None
        else f'<button data-item-id="address" aria-label="ที่อยู่: {address} "></button>'
    )
    if phone is not None:
        html += f'<button data-item-id="phone:tel:0" aria-label="โทรศัพท์: {phone}"></button>'
    return (
        page_id,
        key_word,
        f"https://maps.example/place/x/@{at},17z",
        html,
        "https://link.example/1",
        fetched_at,
    )


def write_files(directory, contents):
    """Write a mapping of relative paths to bytes under ``directory`` and return the directory path."""
    for name, content in contents.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content)
    return str(directory)
