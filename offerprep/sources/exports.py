"""Read folders of fixed-schema files: the catalog, the restrictions and the service's two exports."""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from offerprep.functions.cells import (
    MONEY_TYPE,
    clean_asin,
    parse_decimal,
    parse_double,
)
from offerprep.functions.text import NULL_WORDS, WHITE_SPACE, nullify_null_words, column
from offerprep.functions.typed_cells import (
    BOOLEAN,
    DATE,
    NUMBER,
    TEXT,
    castable_text,
    is_typed_cell,
    kind_and_text,
    typed_cell,
)
from offerprep.operators.columns import (
    make_unique_name,
    alias_with_header,
    restore_headers,
)
from offerprep.operators.joins import stack
from offerprep.operators.sequences import with_global_measures, row_number
from offerprep.sources.export_files import FileGroup, find_exports, read_exports
from offerprep.sources.inputs import InputError
from offerprep.storage.folders import materialize, materialize_with_metrics, save_table

# Matches numbers that a spreadsheet can store without dropping a leading zero or rounding the integer part.
_PLAIN_NUMBER = r"^-?(0|[1-9][0-9]{0,14})(\.[0-9]+(E-?[0-9]{1,2})?)?\z"
_ROW_METADATA_COLUMNS = ("_path", "_row", "_cells", "_malformed")


class Field(NamedTuple):
    header: str
    name: str
    parse: Callable[[Column], Column] = column


def _parse_money(text: Column) -> Column:
    return parse_decimal(text, MONEY_TYPE)


def _parse_timestamp(text: Column) -> Column:
    """Parse a timestamp, treating values without an offset as UTC regardless of the session time zone."""
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return (
        F.when(text.rlike(r":.*[A-Za-z+-]"), text)
        .otherwise(utc_text)
        .try_cast("timestamp")
    )


def _parse_flag(text: Column) -> Column:
    number = parse_decimal(text, MONEY_TYPE)
    return F.when(F.upper(text) == "TRUE", 1).when(
        number % 1 == 0, number.try_cast("int")
    )


_NUMBER_PARSERS = (parse_double, _parse_money, _parse_flag)

# Required columns for each kind of file.
FILE_KINDS = {
    "catalog": (
        Field("Barcode", "barcode"),
        Field("ASIN", "asin"),
        Field("SKU", "sku"),
        Field("prohibited", "prohibited", _parse_flag),
    ),
    "restrictions": (Field("brand", "brand"),),
    "lookup": (
        Field("ASIN", "asin", clean_asin),
        Field("Product Codes: EAN", "ean_codes"),
        Field("Product Codes: UPC", "upc_codes"),
    ),
    "market": (
        Field("ASIN", "asin", clean_asin),
        Field("Sales Rank: Current", "rank_current", parse_double),
        Field("Sales Rank: 30 days avg.", "rank_avg30", parse_double),
        Field("Buy Box: Current", "bb_current", _parse_money),
        Field("Buy Box: 30 days avg.", "bb_avg30", _parse_money),
        Field("Buy Box: 90 days avg.", "bb_avg90", _parse_money),
        Field("FBA Fees:", "fba_fee", _parse_money),
    ),
}


def scan_table(
    spark: SparkSession,
    path: str,
    kind: str,
    file_format: str | None = None,
    folder_columns: dict[str, str] | None = None,
    null_words: tuple[str, ...] = NULL_WORDS,
    multi_line: bool | None = None,
    further_types: dict[str, str] | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Read the 'csv', 'parquet' or 'xlsx' files under a path (all three by default) into one typed DataFrame.

    Columns are resolved from each file's header, in any order and case-insensitively, by either the
    service's headers or the table's column names. Values may be numeric or text; ``null_words`` and
    unparseable numbers become null. The scan fails if a file has a different format or lacks a required
    column. It also fails on rows with more cells than headers, unless ``rejects`` names a table to write
    them to. ``folder_columns`` gives the names and types of partition columns taken from folders such as
    'export_day=2026-06-30'. CSV files may be delimited by commas, tabs or semicolons; with semicolons,
    ranks and prices may use a decimal comma.

    Extra columns keep their original headers. A catalog retains all of them; other tables retain only
    ``exported_at`` and those in ``further_types``. Each uses the type declared there, falling back to
    the common type of its cells and then to typed cells. CSV is untyped, so a column is inferred as
    numeric if all its values are plain numbers. If a catalog has no catalog_row, one is generated in
    path and row order.
    """
    groups = read_exports(find_exports(spark, path, file_format), multi_line)
    df = align_rows(spark, groups, kind, folder_columns, null_words, further_types)
    if rejects:
        df = materialize(df)
        save_table(
            df.filter("_malformed").selectExpr("_path AS file", "_cells AS cells"),
            rejects,
        )
        df = df.filter("NOT _malformed")
    else:
        error_message = F.concat(
            "_path",
            F.lit(" has a row with more cells than headers: "),
            F.to_json("_cells"),
        )
        df = df.filter(F.assert_true(~F.col("_malformed"), error_message).isNull())
    if kind == "catalog":
        df = restore_headers(
            df, _with_catalog_rows(_infer_column_types(df.drop("_cells", "_malformed")))
        )
    return df.drop(*_ROW_METADATA_COLUMNS)


def align_rows(
    spark: SparkSession,
    groups: list[FileGroup],
    kind: str,
    folder_columns: dict[str, str] | None = None,
    null_words: tuple[str, ...] = NULL_WORDS,
    further_types: dict[str, str] | None = None,
) -> DataFrame:
    """Align file groups to the ``scan_table`` schema and union them, keeping row metadata and malformed rows."""
    fields = FILE_KINDS[kind]
    partition_types = folder_columns or {}
    declared_types = {
        _normalize_header(header): data_type
        for header, data_type in (further_types or {}).items()
    }
    groups = groups or [_empty_file_group(spark, fields)]
    positions_by_group = [_get_column_positions(group.header, kind) for group in groups]
    _check_headers(groups, positions_by_group, fields)

    names = {(field.name, 0): field.name for field in fields}
    for key in dict.fromkeys(
        key for positions in positions_by_group for key in positions if key not in names
    ):
        if kind == "catalog" or _normalize_header(key[0]) in (
            "exported_at",
            *declared_types,
        ):
            names[key] = make_unique_name(
                key[0], [*_ROW_METADATA_COLUMNS, *partition_types, *names.values()]
            )
    parsers = {(field.name, 0): field.parse for field in fields} | {
        ("brand", 0): column
    }
    types_by_group = [
        {
            key: group.rows.schema[f"c{index}"].dataType
            for key, index in positions.items()
        }
        for group, positions in zip(groups, positions_by_group)
    ]

    def convert_column(
        key: tuple[str, int], value: Column, data_type: DataType, decimal_comma: bool
    ) -> Column:
        cell_kind, raw_text = kind_and_text(value, data_type)
        text = nullify_null_words(raw_text, null_words)
        scalar = (
            castable_text(cell_kind, text)
            if is_typed_cell(data_type) or data_type == StringType()
            else value
        )
        if key in parsers:
            uses_decimal_comma = decimal_comma and parsers[key] in _NUMBER_PARSERS
            return parsers[key](
                F.translate(text, ",", ".") if uses_decimal_comma else text
            )
        if _normalize_header(key[0]) in declared_types or key == ("catalog_row", 0):
            return scalar.try_cast(
                declared_types.get(_normalize_header(key[0]), "long")
            )
        if key == ("exported_at", 0):
            return (
                value
                if data_type == TimestampType()
                else _parse_timestamp(scalar.cast("string"))
            )
        is_uniform = not is_typed_cell(data_type) and all(
            types.get(key, data_type) == data_type for types in types_by_group
        )
        return scalar if is_uniform else typed_cell(cell_kind, text)

    df = stack(
        *[
            group.rows.select(
                *_ROW_METADATA_COLUMNS,
                *[
                    convert_column(
                        key,
                        F.col(f"c{positions[key]}"),
                        types[key],
                        group.decimal_comma,
                    ).alias(name)
                    for key, name in names.items()
                    if key in positions
                ],
            )
            for group, positions, types in zip(
                groups, positions_by_group, types_by_group
            )
        ]
    )
    return df.select(
        *_ROW_METADATA_COLUMNS,
        *[
            F.regexp_extract("_path", f".*/{name}=([^/]*)/", 1)
            .try_cast(partition_types[name])
            .alias(name)
            for name in partition_types
        ],
        *[
            alias_with_header(column(name), name, header)
            for (header, _), name in names.items()
        ],
    )


def _normalize_header(header: str) -> str:
    return header.lower().strip(WHITE_SPACE)


def _get_column_positions(
    header: list[str | None], kind: str
) -> dict[tuple[str, int], int]:
    """Return column indexes keyed by (canonical name or exact header, zero-based occurrence)."""
    canonical_names = {
        alias: field.name
        for field in FILE_KINDS[kind]
        for alias in (field.name, field.header.lower())
    }
    canonical_names |= {"catalog_row": "catalog_row", "exported_at": "exported_at"}
    positions, occurrences = {}, Counter()
    for index, text in enumerate(header):
        if trimmed := (text or "").strip(WHITE_SPACE):
            name = canonical_names.get(_normalize_header(trimmed), trimmed)
            name = trimmed if occurrences[name] else name
            positions[name, occurrences[name]] = index
            occurrences[name] += 1
    return positions


def _check_headers(
    groups: list[FileGroup], positions_by_group: list[dict], fields: tuple[Field, ...]
) -> None:
    missing = [
        ", ".join(
            repr(field.header) for field in fields if (field.name, 0) not in positions
        )
        for positions in positions_by_group
    ]
    invalid = [(group, headers) for group, headers in zip(groups, missing) if headers]
    if invalid:
        file_count = sum(group.files for group, _ in invalid)
        raise InputError(
            f"{invalid[0][0].first_path} lacks {invalid[0][1]}. Files that lack a column: {file_count}."
        )


def _empty_file_group(spark: SparkSession, fields: tuple[Field, ...]) -> FileGroup:
    columns_ddl = "".join(f", c{index} string" for index in range(len(fields)))
    df = spark.createDataFrame(
        [],
        f"_path string, _row long, _cells array<string>, _malformed boolean{columns_ddl}",
    )
    return FileGroup([field.header for field in fields], 0, "", df.limit(0))


def _infer_column_types(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and cast typed-cell columns to scalar types where all cells share one kind."""
    names = [field.name for field in df.schema if is_typed_cell(field.dataType)]
    metric_exprs = {}
    for index, name in enumerate(names):
        kind = column(name)["kind"]
        text = column(name)["text"]
        all_numeric = F.bool_and(F.when(kind.isNull(), text.rlike(_PLAIN_NUMBER)))
        metric_exprs |= {
            f"first{index}": F.min(kind),
            f"last{index}": F.max(kind),
            f"untyped{index}": F.when(all_numeric, NUMBER).when(~all_numeric, TEXT),
            f"whole{index}": F.bool_and(text.rlike(r"^-?[0-9]{1,18}\z")),
            f"impossible{index}": F.bool_or(
                text.isNotNull() & castable_text(kind, text).isNull()
            ),
        }
    materialized_df, metrics = materialize_with_metrics(
        df, rows=F.count("*"), **metric_exprs
    )

    def apply_inferred_type(index: int, cell: Column) -> Column:
        kinds = {
            metrics[f"{metric}{index}"] for metric in ("first", "last", "untyped")
        } - {None}
        if len(kinds) > 1 or metrics[f"impossible{index}"]:
            return typed_cell(
                F.coalesce(cell["kind"], F.lit(metrics[f"untyped{index}"])),
                cell["text"],
            )
        number_type, date_type = (
            ("long", "date")
            if metrics[f"whole{index}"]
            else ("double", "timestamp_ntz")
        )
        scalar_types = {
            NUMBER: number_type,
            DATE: date_type,
            BOOLEAN: "boolean",
            TEXT: "string",
        }
        return castable_text(cell["kind"], cell["text"]).try_cast(
            scalar_types[min(kinds, default=TEXT)]
        )

    return materialized_df.withColumns(
        {
            name: apply_inferred_type(index, column(name))
            for index, name in enumerate(names)
        }
    )


def _with_catalog_rows(df: DataFrame) -> DataFrame:
    other_columns = [column(name) for name in df.columns if name != "catalog_row"]
    if "catalog_row" not in df.columns:
        numbered_df = with_global_measures(
            df, ["_path", "_row"], catalog_row=row_number()
        )
        return numbered_df.select("catalog_row", *other_columns)
    null_error = F.raise_error(
        F.concat("_path", F.lit(" has a row without a readable catalog_row"))
    )
    return df.select(
        F.coalesce("catalog_row", null_error).alias("catalog_row"), *other_columns
    )
