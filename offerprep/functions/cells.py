"""Parsers that convert manually entered cells to typed values.

Unparseable text returns null instead of raising an error. Each parser tries a fast path for plain
digits first, since that covers most cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerprep.functions.text import (
    ColumnOrName,
    as_text,
    nullify_null_words,
    column,
    null_if_empty,
    strip,
)

MONEY_TYPE = "decimal(18,4)"
STOCK_TYPE = "decimal(18,3)"

# Sentinel value that suppliers use for unknown stock.
UNKNOWN_STOCK = -1

# A shekel price is written as right-to-left mark, number, no-break space, shekel sign.
RIGHT_TO_LEFT_MARK = "\N{RIGHT-TO-LEFT MARK}"
SHEKEL_SUFFIX = "\N{NO-BREAK SPACE}\N{NEW SHEQEL SIGN}"

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Limit the exponent's length, because even try_cast throws on very long exponents.
_NUMBER = rf"({_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?)\s*+\z"
# Matches zero with any exponent, or any number with a negative exponent large enough to underflow.
_ZERO_OR_UNDERFLOW = rf"(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{5,}}+)\s*+\z"
# A number with 20 or more significant digits cannot be an integer that fits in a bigint.
_EXCESS_PRECISION = r"[+-]?[0.]*+(?:[0-9]\.?){19}[0.]*+[1-9]"
_LEADING_WHITESPACE = r"(?U)^\s*+"

_BOTTLE_SIZE = r'(?U)(?<![0-9.,])([0-9.,]++)\s*+(?:[mM][lL]|מ"ל)'


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent, rounding half away from zero."""
    text = column(text)
    numeric_text = (
        F.when(text.rlike(r"^[0-9]++\.?[0-9]*+\z"), text)
        .when(text.rlike(_LEADING_WHITESPACE + _ZERO_OR_UNDERFLOW), "0")
        .otherwise(_extract(text, _LEADING_WHITESPACE + _NUMBER))
    )
    return numeric_text.try_cast(data_type)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a floating-point number in the format used by exports."""
    pattern = (
        rf"{_LEADING_WHITESPACE}({_MANTISSA}(?:[eE][+-]?[0-9]++)?|[+-]?Infinity)\s*+\z"
    )
    return _extract(column(text), pattern).try_cast("double")


def parse_barcode(cell: ColumnOrName) -> Column:
    """Parse a barcode as a non-zero integer, returning null for any other value.

    Barcodes are compared numerically, so a UPC equals its zero-padded EAN, and spreadsheet
    formats ('4006381333931.0', '4.006381333931E12') parse to the same barcode.
    """
    text = as_text(cell)
    number = _extract(
        text, f"{_LEADING_WHITESPACE}(?!{_EXCESS_PRECISION}){_NUMBER}"
    ).try_cast("decimal(38,19)")
    integer_text = _extract(number.cast("string"), r"^(-?[1-9][0-9]*)\.0+\z")
    return (
        F.when(text.rlike(r"^ *+0*+[1-9][0-9]{0,17}\z"), text)
        .otherwise(integer_text)
        .try_cast("long")
    )


def parse_price(cell: ColumnOrName) -> Column:
    """Parse a price with a decimal point or comma, or in shekel format. '1,234' parses as 1.234."""
    text = F.replace(as_text(cell), F.lit(RIGHT_TO_LEFT_MARK))
    text = F.replace(text, F.lit(","), F.lit("."))
    return parse_decimal(F.replace(text, F.lit(SHEKEL_SUFFIX)), MONEY_TYPE)


def parse_stock(cell: ColumnOrName) -> tuple[Column, Column]:
    """Return the stock quantity (null if unknown) and an open-ended flag (true for '50+', false for '+50')."""
    text, plus = as_text(cell), F.lit("+")
    fast_path = F.when(
        text.rlike(r"^[0-9]{1,9}\+?\z"),
        F.rtrim(text, plus).try_cast("int").cast(STOCK_TYPE),
    )
    qty = fast_path.otherwise(parse_decimal(F.btrim(strip(text), plus), STOCK_TYPE))
    return F.nullif(qty, F.lit(UNKNOWN_STOCK)), F.coalesce(
        text.rlike(r"(?U)\+\s*+\z"), F.lit(False)
    )


def parse_size_ml(description: ColumnOrName) -> Column:
    """Extract the first size in millilitres from a description in Latin or Hebrew script."""
    return parse_price(F.regexp_extract(description, _BOTTLE_SIZE, 1))


def clean_asin(cell: ColumnOrName) -> Column:
    """Trim the ASIN, preserving case. Blank cells and null markers become null."""
    return null_if_empty(strip(nullify_null_words(cell)))


def select_barcodes(ean_codes: ColumnOrName, upc_codes: ColumnOrName) -> Column:
    """Return a lookup row's EAN list, falling back to its UPC list only if the EAN cell is empty."""
    return F.coalesce(nullify_null_words(ean_codes), nullify_null_words(upc_codes))


def _extract(text: Column, pattern: str) -> Column:
    # Return null instead of an empty string on no match: a failed cast costs about 50x a successful one.
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
