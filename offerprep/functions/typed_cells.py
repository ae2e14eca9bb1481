"""Typed cells for spreadsheet columns that mix numbers, dates, booleans and text.

A typed cell is a struct of ``kind`` and ``text``, where ``text`` holds a number exactly as stored,
'TRUE' or 'FALSE', or the original string. Dates are stored as serial numbers (days since 30 December
1899). An empty cell is null. When whole rows are passed to or from Python, their kinds are encoded
as a single string of type codes, using the first letter of each kind.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from offerprep.functions.dates import MICROS_PER_DAY

NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"
TEXT = "text"
TYPED_CELL = StructType().add("kind", StringType()).add("text", StringType())

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Serial dates for 1 January 1970 and 1 January 10000, the first date that spreadsheets cannot display.
_DAY_OF_1970, _DAY_OF_10000 = 25_569, 2_958_466


def typed_cell(kind: Column, text: Column) -> Column:
    return F.when(text.isNotNull(), F.struct(kind.alias("kind"), text.alias("text")))


def is_typed_cell(data_type: DataType) -> bool:
    return data_type.simpleString() == TYPED_CELL.simpleString()


def kind_and_text(value: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return the spreadsheet kind and text for any value, including a typed cell. Timestamps use UTC."""
    if is_typed_cell(data_type):
        return value["kind"], value["text"]
    if isinstance(data_type, BooleanType):
        return F.lit(BOOLEAN), F.upper(value.cast("string"))
    if data_type.typeName() == "timestamp":
        return F.lit(DATE), _micros_to_serial_date(F.unix_micros(value))
    if data_type.typeName() in ("date", "timestamp_ntz"):
        seconds = (value.cast("timestamp_ntz") - F.expr(_EPOCH_NTZ)).cast(
            "decimal(20,6)"
        )
        return F.lit(DATE), _micros_to_serial_date((seconds * 1_000_000).cast("long"))
    return F.lit(NUMBER if isinstance(data_type, NumericType) else TEXT), value.cast(
        "string"
    )


def castable_text(kind: Column, text: Column) -> Column:
    """Return a cell's text, converting serial dates to timestamp strings so they can be cast.

    Dates are rounded to the millisecond. Out-of-range dates become null.
    """
    days = text.try_cast("double")
    millis = F.round((days - _DAY_OF_1970) * (MICROS_PER_DAY // 1_000)).cast("long")
    timestamp = F.expr(_EPOCH_NTZ) + F.expr("INTERVAL 1 MILLISECOND") * millis
    return F.when(
        kind == DATE,
        F.when((days >= 0) & (days < _DAY_OF_10000), timestamp.cast("string")),
    ).otherwise(text)


def kind_at(type_codes: Column, position: Column) -> Column:
    """Decode the cell kind at a 1-based position, defaulting to text if it has no type code."""
    type_code = F.substr(type_codes, position, F.lit(1))
    return F.coalesce(
        *[F.when(type_code == kind[0], kind) for kind in (NUMBER, DATE, BOOLEAN)],
        F.lit(TEXT),
    )


def initial_of(kind: Column) -> Column:
    return F.substring(F.coalesce(kind, F.lit(TEXT)), 1, 1)


def _micros_to_serial_date(micros: Column) -> Column:
    days = micros / MICROS_PER_DAY + _DAY_OF_1970
    return F.when(days % 1 == 0, days.cast("long").cast("string")).otherwise(
        days.cast("string")
    )
