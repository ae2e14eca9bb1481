"""Workbook builders and a naive reference reader for verifying the library's .xlsx handling."""

import io
import re
import zipfile
from decimal import Decimal
from xml.dom import minidom

from offerprep.functions.text import NULL_WORDS, WHITE_SPACE
from offerprep.sources.xlsx import write_sheet

FIELDS = ["barcode", "description", "price", "qnty", "brand"]


def build_workbook(headers, rows=(), numeric: bool = False) -> bytes:
    """Build a workbook, inferring cell types from values. With ``numeric``, store numeric strings as numbers."""

    def infer_cell_type(cell) -> str:
        return (
            "b"
            if isinstance(cell, bool)
            else "t" if isinstance(cell, str) and not numeric else "n"
        )

    def format_cell(cell) -> str | None:
        return cell if cell is None or isinstance(cell, str) else str(cell).upper()

    buffer = io.BytesIO()
    write_sheet(
        buffer,
        headers,
        [
            (list(map(format_cell, row)), list(map(infer_cell_type, row)))
            for row in rows
        ],
    )
    return buffer.getvalue()


def workbook_from_xml(
    rows_xml: str, shared_strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build a workbook whose first tab contains ``rows_xml`` but is stored as the second sheet in the archive."""
    parts = {
        "xl/worksheets/sheet1.xml": '<worksheet xmlns="urn:s"><sheetData><row r="1"/></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="urn:s"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="urn:s">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="urn:s">{styles}</styleSheet>',
        "xl/workbook.xml": (
            f'<workbook xmlns="urn:s" xmlns:r="urn:r">{properties}<sheets>'
            '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Type="r/worksheet" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Type="r/worksheet" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def open_workbook(
    content: bytes, parse_number=Decimal, boolean_values=(False, True)
) -> dict[int, dict[int, object]]:
    """Return the first tab's cells, keyed by row number and column index. Supports only columns A to Z."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for parent in element.getElementsByTagName(tag)
            for node in parent.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cell_parsers = {
        "s": lambda cell: shared_strings[int(get_text(cell, "v"))],
        "inlineStr": lambda cell: get_text(cell, "t"),
        "str": lambda cell: get_text(cell, "v"),
        "b": lambda cell: boolean_values[int(get_text(cell, "v"))],
        "e": lambda cell: None,
        "": lambda cell: parse_number(get_text(cell, "v")),
    }
    rows = {}
    for cell in find_elements(
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "c",
    ):
        column_letter, row_number = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        rows.setdefault(int(row_number), {})[ord(column_letter) - ord("A")] = (
            cell_parsers[cell.getAttribute("t")](cell)
        )
    return rows


def read_report_records(content: bytes) -> tuple[list[str], list[list]]:
    """Return a report workbook's headers and data rows."""
    header, *rows = open_workbook(content).values()
    return list(header.values()), [[row.get(index) for index in header] for row in rows]


def reference_scan_workbook(
    content: bytes, aliases: dict[str, str]
) -> tuple[str, list[str], list[str], list[tuple]]:
    """Parse a supplier workbook and return its status, conflicting headers, missing fields and offer lines."""
    try:
        rows = open_workbook(content, str, ("FALSE", "TRUE"))
    except zipfile.BadZipFile:
        return "unreadable", [], [], []
    headers = rows.pop(1, {})
    normalized_headers = {
        index: (header or "").lower().strip(WHITE_SPACE)
        for index, header in headers.items()
    }
    name_by_index = {
        index: aliases.get(header, header)
        for index, header in normalized_headers.items()
        if header
    }
    names = list(name_by_index.values())
    conflicting = [
        headers[index]
        for index, name in name_by_index.items()
        if name in FIELDS and names.count(name) > 1
    ]
    missing = [field for field in FIELDS[:3] if field not in names]
    if conflicting or missing:
        return "clash" if conflicting else "missing", conflicting, missing, []

    lines = []
    for row_pos, row in rows.items():
        non_null_cells = [
            (name, row[index])
            for index, name in name_by_index.items()
            if row.get(index) not in (None, *NULL_WORDS)
        ]
        extras = [
            f"{name}={cell}" for name, cell in non_null_cells if name not in FIELDS
        ]
        if non_null_cells:
            lines.append(
                (
                    row_pos,
                    *map(dict(non_null_cells).get, FIELDS),
                    "qnty" in names,
                    "brand" in names,
                    extras,
                )
            )
    return "ok", [], [], lines
