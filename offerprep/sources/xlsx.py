"""Read and write the cells of a single .xlsx file. Called from tasks, since Spark has no reader for the format."""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from decimal import Decimal
from itertools import repeat
from string import ascii_uppercase, digits
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

Cells = list[str | None]
# A row's kinds string has one type code per cell: 'n' for number, 'd' for date, 'b' for boolean and 't' for text.
Row = tuple[int, Cells, str]
_SparseCells = dict[int, str]

_HELD_BYTES = 32 << 20
_CELL_BYTES = 160
_BLOCK_BYTES = 16 << 10
_FIRST_COLUMNS = {letter: index for index, letter in enumerate(ascii_uppercase)}

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_RELATIONSHIPS_TEMPLATE = f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{{}}</Relationships>'
_RELATIONSHIP_TEMPLATE = (
    f'<Relationship Id="rId{{}}" Type="{_RELATIONSHIPS_NS}/{{}}" Target="{{}}"/>'
)
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SHEET_START = f'{_PROLOG}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
_SHEET_END = b"</sheetData></worksheet>"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/><Override PartName="/xl/workbook.xml" '
        f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/><Override PartName="/{_SHEET_PART}" '
        f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/><Override PartName="/xl/styles.xml" '
        f'ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.styles+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIPS_TEMPLATE.format(
        _RELATIONSHIP_TEMPLATE.format(1, "officeDocument", "xl/workbook.xml")
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIPS_TEMPLATE.format(
        _RELATIONSHIP_TEMPLATE.format(1, "worksheet", "worksheets/sheet1.xml")
        + _RELATIONSHIP_TEMPLATE.format(2, "styles", "styles.xml")
    ),
    # Style 1 is a date format, and style 2 is a datetime format.
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NS}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/>'
        '</fill></fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="3"><xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>'
        "</cellXfs></styleSheet>"
    ),
}

# Built-in OOXML date format IDs, and a pattern for the non-placeholder parts of a custom number format.
_DATE_FORMATS = ("14", "15", "16", "17", "22")
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^]]*]')
_DAYS_FROM_1900_TO_1904 = 1_462

_NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:|[eE][+-]?[0-9]+)")
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# OOXML escapes illegal XML characters as _xHHHH_, so the '_' in text that resembles an escape is escaped too.
_UNSAFE = re.compile(
    rf"[&<>\x00-\x08\x0b-\x1f{chr(0xFFFE)}{chr(0xFFFF)}_](?:(?<!_)|(?=x[0-9A-Fa-f]{{4}}))"
)
_ESCAPED = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_ENTITY = re.compile(r"&[^&;]*;?")
_CHARACTERS = {entity: character for character, entity in _ENTITIES.items()}

# Maps the markup that ``write_sheet`` emits between a cell's address and value to its kind and value pattern.
_CELL_PREFIXES = {
    "><v>": ("n", "[-+.0-9eE]+</v>"),
    ' t="inlineStr"><is><t xml:space="preserve">': ("t", "[^<]*</t>"),
    ' s="1"><v>': ("d", f"{_NUMBER.pattern}</v>"),
    ' s="2"><v>': ("d", f"{_NUMBER.pattern}</v>"),
    ' t="b"><v>': ("b", "[01]</v>"),
}
_KIND_BY_PREFIX = {
    None: "t",
    **{prefix: kind for prefix, (kind, _) in _CELL_PREFIXES.items()},
}
_CELL_PREFIX_PATTERN = "|".join(
    f"{prefix}(?={value})" for prefix, (_, value) in _CELL_PREFIXES.items()
)
_FAST_PATH_CELL_PATTERN = rf'(?><c r="{{}}[0-9]+"({_CELL_PREFIX_PATTERN})([^<>\x00-\x08\x0b-\x1f\ufffe\uffff]*)</(?:v|t></is)></c>|)'


class _FastPathUnsupported(Exception):
    """Raised when a workbook doesn't match the ``write_sheet`` layout and requires the XML parser."""


def read_first_sheet(
    content: bytes, beyond_header: bool = False
) -> tuple[Cells, Iterator[Row]]:
    """Return the header (row 1) and the (number, cells, kinds) data rows of the first sheet in tab order.

    Raises if the file is corrupt. Skips empty rows and, unless ``beyond_header`` is set, cells past the last
    header. Large sheets are never fully loaded into memory: they are validated in one pass, then re-read lazily.
    """
    with suppress(_FastPathUnsupported, UnicodeDecodeError):
        header, rows = _read_validated_rows(
            lambda: _parse_rows_fast(content), lambda cells: filter(None, cells)
        )
        return header[0], (row for row in rows if row[1])

    header, rows = _read_validated_rows(
        lambda: _parse_sparse_rows(content), dict.values
    )
    width = MAX_COLUMNS if beyond_header else max(header[0], default=-1) + 1

    def to_dense(texts: _SparseCells, kinds: _SparseCells) -> tuple[Cells, str]:
        indexes = range(max(texts, default=-1) + 1)
        if len(indexes) > width:
            indexes = range(
                max((index + 1 for index in texts if index < width), default=0)
            )
        return list(map(texts.get, indexes)), "".join(
            map(kinds.get, indexes, repeat("t"))
        )

    return to_dense(*header)[0], (
        (number, *row)
        for number, *sparse_row in rows
        if (row := to_dense(*sparse_row))[0]
    )


def write_sheet(
    target: BinaryIO,
    headers: Cells,
    rows: Iterable[tuple[Cells, Sequence[str]]],
    large: bool = False,
) -> None:
    """Write a single-sheet workbook from (cells, kinds) rows, compressing them incrementally.

    Cells marked as numeric that aren't valid numbers, such as '80+' or 'NaN', are written as text.
    ``large`` enables ZIP64 for sheets over 2 GiB uncompressed.
    """
    letters = [_column_letters(index) for index in range(len(headers))]
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, text in _FIXED_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_PROLOG + text).encode())
        with archive.open(_SHEET_PART, "w", force_zip64=large) as part:
            buffer = bytearray(_SHEET_START)
            buffer += _row_xml("1", letters, headers, "t" * len(headers))
            for number, (cells, kinds) in enumerate(rows, 2):
                buffer += _row_xml(str(number), letters, cells, kinds)
                if len(buffer) >= _BLOCK_BYTES:
                    part.write(buffer)
                    buffer.clear()
            part.write(buffer + _SHEET_END)


def _read_validated_rows(
    read_rows: Callable[[], Iterator[tuple]], get_texts: Callable
) -> tuple[tuple, Iterator[tuple]]:
    """Validate all rows, then return the header and data rows. Data rows are re-read if too large to buffer."""
    header, buffered_rows, size = ({}, {}), [], 0
    for number, cells, kinds in read_rows():
        size += sum(map(len, get_texts(cells))) + _CELL_BYTES * (len(cells) + 4)
        header = (cells, kinds) if number == 1 else header
        if size <= _HELD_BYTES:
            buffered_rows.append((number, cells, kinds))
    return header, (
        row
        for row in (buffered_rows if size <= _HELD_BYTES else read_rows())
        if row[0] > 1
    )


def _parse_rows_fast(content: bytes) -> Iterator[Row]:
    """Parse a ``write_sheet`` workbook with one regex match per row instead of one XML element per cell.

    The layout must match byte for byte, so this raises for corrupt files and files saved by other programs.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_to_check = [
            name for name in _FIXED_PARTS if name != "[Content_Types].xml"
        ]
        parts_match = (
            archive.read(name) == (_PROLOG + _FIXED_PARTS[name]).encode()
            for name in parts_to_check
        )
        if archive.namelist() != [*_FIXED_PARTS, _SHEET_PART] or not all(parts_match):
            raise _FastPathUnsupported
        with archive.open(_SHEET_PART) as stream:
            if stream.read(len(_SHEET_START)) != _SHEET_START:
                raise _FastPathUnsupported
            pattern, number, remainder = None, 0, b""
            while block := stream.read(max(_BLOCK_BYTES, len(remainder))):
                *rows, remainder = (remainder + block).split(b"</row>")
                for number, row in enumerate(map(bytes.decode, rows), number + 1):
                    pattern = pattern or _compile_row_pattern(
                        min(row.count("<c "), MAX_COLUMNS)
                    )
                    yield _parse_row_fast(number, row, pattern)
                if len(remainder) > _HELD_BYTES:
                    raise _FastPathUnsupported
    if remainder != _SHEET_END or not 0 < number <= MAX_ROWS:
        raise _FastPathUnsupported


def _compile_row_pattern(width: int) -> re.Pattern:
    """Compile a regex that captures the row number, followed by each cell's prefix and value."""
    return re.compile(
        '<row r="([0-9]+)">'
        + "".join(
            map(_FAST_PATH_CELL_PATTERN.format, map(_column_letters, range(width)))
        )
    )


def _parse_row_fast(number: int, row: str, pattern: re.Pattern) -> Row:
    match = pattern.fullmatch(row)
    if not match or match[1] != str(number):
        raise _FastPathUnsupported
    groups = match.groups()[1 : match.lastindex]
    cells, kinds = list(groups[1::2]), "".join(map(_KIND_BY_PREFIX.get, groups[::2]))
    if "&" in row or "_x" in row:
        cells = [
            text
            and _unescape(_ENTITY.sub(_decode_entity, text) if "&" in text else text)
            for text in cells
        ]
    if "b" in kinds:
        cells = [
            ("FALSE", "TRUE")[int(text)] if kind == "b" else text
            for text, kind in zip(cells, kinds)
        ]
    return number, cells, kinds


def _decode_entity(entity: re.Match) -> str:
    if entity[0] not in _CHARACTERS:
        raise _FastPathUnsupported
    return _CHARACTERS[entity[0]]


def _parse_sparse_rows(
    content: bytes,
) -> Iterator[tuple[int, _SparseCells, _SparseCells]]:
    """Yield each row's number with the texts and kinds of its populated cells, keyed by column index."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _find_relationship_target(
            _read_relationships(archive, ""), "officeDocument", "xl/workbook.xml"
        )
        relationships = _read_relationships(archive, workbook_part)
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        sheet = workbook.find("{*}sheets/{*}sheet")
        if sheet is None:
            raise ValueError("the workbook has no sheet")
        rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]

        strings_part = _find_relationship_target(
            relationships, "sharedStrings", "xl/sharedStrings.xml"
        )
        shared_strings = []
        if strings_part in archive.namelist():
            shared_strings = [
                _parse_string_item(item, ns + "t")
                for item, ns in _iter_elements(archive, strings_part, "si")
            ]

        date_styles = _read_date_styles(
            archive, _find_relationship_target(relationships, "styles", "xl/styles.xml")
        )
        uses_1904_epoch = any(
            entry.get("date1904") in ("1", "true")
            for entry in workbook.iterfind("{*}workbookPr")
        )

        seen, number = bytearray(MAX_ROWS + 1), 0
        for row, ns in _iter_elements(archive, relationships[rel_id][1], "row"):
            number = int(row.get("r") or number + 1)
            if not 0 < number <= MAX_ROWS or seen[number]:
                raise ValueError(f"{number} is no new row number")
            seen[number], texts, kinds, index = True, {}, {}, -1
            tags = ns + "v", ns + "is", ns + "t"
            for cell in row.findall(ns + "c"):
                address = cell.get("r")
                index = (
                    _FIRST_COLUMNS.get(address.rstrip(digits)) if address else index + 1
                )
                if index is None:
                    index = _column_index(address)
                if parsed := _parse_cell(cell, tags, shared_strings):
                    is_date = cell.get("s", "0") in date_styles
                    texts[index], kinds[index] = (
                        _convert_date_cell(*parsed, uses_1904_epoch)
                        if is_date
                        else parsed
                    )
            yield number, texts, kinds


def _read_date_styles(archive: zipfile.ZipFile, part: str) -> set[str]:
    """Return the indexes of cell styles with a date format. Only the style distinguishes a date from a number."""
    if part not in archive.namelist():
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date[custom_format.get("numFmtId")] = (
            "d" in placeholders or "y" in placeholders
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _convert_date_cell(text: str, kind: str, uses_1904_epoch: bool) -> tuple[str, str]:
    """Mark a date-styled numeric cell as a date, normalizing its serial number to the 1900 date system."""
    if kind != "n" or not _NUMBER.fullmatch(text):
        return text, kind
    return (
        str(Decimal(text) + _DAYS_FROM_1900_TO_1904) if uses_1904_epoch else text
    ), "d"


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    folder, name = posixpath.split(part)
    rels_part = posixpath.join(folder, "_rels", f"{name}.rels")
    entries = (
        ElementTree.fromstring(archive.read(rels_part))
        if rels_part in archive.namelist()
        else ()
    )
    return {
        entry.get("Id"): (
            entry.get("Type"),
            posixpath.normpath(posixpath.join("/", folder, entry.get("Target")))[1:],
        )
        for entry in entries
    }


def _find_relationship_target(
    links: dict[str, tuple[str, str]], kind: str, default: str
) -> str:
    return next(
        (
            target
            for rel_type, target in links.values()
            if rel_type.endswith(f"/{kind}")
        ),
        default,
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Yield each element named ``name`` with its namespace, without loading the whole part into memory.

    The tree is pruned after each block, since per-element events would cost more than the parsing itself.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(_BLOCK_BYTES):
            parser.feed(block)
            yield from _pop_completed_elements(document, name, is_open=True)
    parser.close()
    yield from _pop_completed_elements(document, name, is_open=False)


def _pop_completed_elements(
    parent: ElementTree.Element, name: str, is_open: bool
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Remove completed elements from a partial tree, yielding those named ``name``. Only a last child can be open."""
    num_completed = len(parent) - is_open
    for index, child in enumerate(parent):
        if child.tag.rpartition("}")[2] != name:
            yield from _pop_completed_elements(
                child, name, is_open=index == num_completed
            )
        elif index < num_completed:
            yield child, child.tag.removesuffix(name)
    del parent[:num_completed]


def _parse_string_item(item: ElementTree.Element, text_tag: str) -> str:
    if len(item) == 1 and (child := item[0]).tag == text_tag:
        return _unescape(child.text or "")
    runs = item.findall(text_tag.removesuffix("t") + "r")
    return _unescape(
        "".join(element.findtext(text_tag, "") for element in (item, *runs))
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell(
    cell: ElementTree.Element, tags: tuple[str, str, str], shared_strings: list[str]
) -> tuple[str, str] | None:
    """Return a cell's (text, kind), or None for empty and error cells. Formulas take their cached result's type."""
    value_tag, inline_tag, text_tag = tags
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        item = cell.find(inline_tag)
        return None if item is None else (_parse_string_item(item, text_tag), "t")
    value = cell.findtext(value_tag)
    if not value or cell_type == "e":
        return None
    if cell_type == "n":
        return value, "n"
    if cell_type == "b":
        return "TRUE" if value.strip() in ("1", "true") else "FALSE", "b"
    return shared_strings[int(value)] if cell_type == "s" else _unescape(value), "t"


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789").upper():
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 0 < index <= MAX_COLUMNS:
        raise ValueError(f"{address!r} is no cell address")
    return index - 1


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _escape(match: re.Match) -> str:
    return _ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _row_xml(
    number: str, letters: list[str], cells: Cells, kinds: Sequence[str]
) -> bytes:
    parts = []
    for letter, text, kind in zip(letters, cells, kinds):
        if text is None:
            continue
        if kind == "n" and _NUMBER.fullmatch(text):
            parts.append(f'<c r="{letter}{number}"><v>{text}</v></c>')
        elif kind == "d" and _NUMBER.fullmatch(text):
            parts.append(
                f'<c r="{letter}{number}" s="{1 if float(text).is_integer() else 2}"><v>{text}</v></c>'
            )
        elif kind == "b":
            parts.append(
                f'<c r="{letter}{number}" t="b"><v>{int(text == "TRUE")}</v></c>'
            )
        else:
            escaped = _UNSAFE.sub(_escape, text)
            parts.append(
                f'<c r="{letter}{number}" t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'
            )
    return f'<row r="{number}">{"".join(parts)}</row>'.encode()
