"""Text normalisation helpers for headers, brands and identifiers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. By default, Spark's trim only removes ASCII spaces.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Null markers: strings that spreadsheet readers treat as missing values.
NULL_WORDS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, since supplier headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: ColumnOrName) -> Column:
    """Reference a column by its literal name. A Column is returned unchanged."""
    return name if isinstance(name, Column) else F.expr(quote_identifier(name))


def as_text(cell: ColumnOrName) -> Column:
    """Cast a cell to string, regardless of its source type."""
    return (
        cell.cast("string")
        if isinstance(cell, Column)
        else F.expr(f"CAST({quote_identifier(cell)} AS STRING)")
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. ``F.lit`` would make several JVM calls per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def fold(text: ColumnOrName) -> Column:
    """Normalise a name for comparison: trim, lowercase, and convert blanks to null."""
    return null_if_empty(F.lower(strip(text)))


def nullify_null_words(
    cell: ColumnOrName, null_words: tuple[str, ...] = NULL_WORDS
) -> Column:
    """Replace exact matches of ``null_words`` with null, leaving other text unchanged."""
    text = as_text(cell)
    return F.when(~F.array_contains(string_array_literal(null_words), text), text)


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def tokens(text: ColumnOrName) -> Column:
    """Split text into distinct lowercase alphabetic or numeric tokens: '50ML' gives '50' and 'ml'."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|[0-9]+"), 0)
    )
