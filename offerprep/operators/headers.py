"""Map sheet headers, which vary in language, case and order, to the five canonical fields.

A grid has one row per sheet row: ``sheet_id``, ``row_pos`` (1 for the header row) and ``cells``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.functions.text import (
    NULL_WORDS,
    nullify_null_words,
    fold,
    string_array_literal,
)
from offerprep.functions.typed_cells import kind_at, typed_cell
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import pushdown_barrier
from offerprep.sources.inputs import InputError

REQUIRED_FIELDS = ("barcode", "description", "price")
FIELDS = (*REQUIRED_FIELDS, "qnty", "brand")
MAX_ALIASES = 100_000


def detect_sheet_layouts(grid: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the column mapping and validation status of each sheet that has a header row."""
    return with_layout(
        grid.filter("row_pos = 1").selectExpr("sheet_id", "cells AS header"), aliases
    )


def with_layout(sheets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each row's ``header`` array with its resolved layout. Aliases are embedded in the plan as a literal.

    ``columns`` lists column_pos, header and column_name: the canonical field for the header, or the
    lowercased header if no alias matches. ``status`` is 'clash' if two columns map to the same field
    (``clashing_headers``), else 'missing' if a required field is absent (``missing_fields``), else 'ok'.
    """
    alias_rows = (
        aliases.select("header_text", "field_name")
        .dropna()
        .limit(MAX_ALIASES + 1)
        .collect()
    )
    if len(alias_rows) > MAX_ALIASES:
        raise InputError(f"header_aliases has more than {MAX_ALIASES} rows.")
    field_by_alias = dict(sorted(alias_rows))
    alias_map = F.map_from_arrays(
        string_array_literal(field_by_alias),
        string_array_literal(field_by_alias.values()),
    )

    def resolve_header(header: Column, index: Column) -> Column:
        name = F.coalesce(F.try_element_at(alias_map, fold(header)), fold(header))
        return F.struct(
            (index + 1).alias("column_pos"),
            header.alias("header"),
            name.alias("column_name"),
        )

    resolved = sheets.withColumn(
        "columns",
        pushdown_barrier(F.transform(F.coalesce("header", F.array()), resolve_header)),
    )
    names = F.col("columns.column_name")
    duplicate_fields = F.filter(
        string_array_literal(FIELDS),
        lambda field: F.size(F.filter(names, lambda name: name == field)) > 1,
    )
    validated = resolved.withColumn("_repeated", duplicate_fields).select(
        *resolved.drop("header").columns,
        F.expr(
            "filter(columns, c -> array_contains(_repeated, c.column_name)).header AS clashing_headers"
        ),
        F.array_except(F.lit(list(REQUIRED_FIELDS)), names).alias("missing_fields"),
        F.expr("array_contains(columns.column_name, 'qnty') IS TRUE AS has_stock"),
        F.expr("array_contains(columns.column_name, 'brand') IS TRUE AS has_brand"),
        F.filter("columns", lambda entry: ~entry["column_name"].isin(*FIELDS)).alias(
            "extra_columns"
        ),
    )
    status_expr = "CASE WHEN size(clashing_headers) > 0 THEN 'clash' WHEN size(missing_fields) > 0 THEN 'missing' END"
    return validated.withColumn("status", F.expr(f"coalesce({status_expr}, 'ok')"))


def explode_header_columns(layouts: DataFrame) -> DataFrame:
    """Return one row per header cell, with its sheet's status."""
    return layouts.selectExpr("sheet_id", "inline(columns)", "status AS sheet_status")


def find_rejected_sheets(grid: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return invalid sheets with their rejection reasons, including sheets that have no header row."""
    sheets = grid.select("sheet_id").distinct().join(layouts, "sheet_id", "left")
    return sheets.filter("status IS DISTINCT FROM 'ok'").select(
        "sheet_id",
        F.expr("coalesce(status, 'missing') AS status"),
        F.expr("coalesce(clashing_headers, array()) AS clashing_headers"),
        F.coalesce("missing_fields", F.lit(list(REQUIRED_FIELDS))).alias(
            "missing_fields"
        ),
    )


def bind_lines(
    grid: DataFrame, layouts: DataFrame, null_words: tuple[str, ...] = NULL_WORDS
) -> DataFrame:
    """Convert the data rows of valid sheets to raw offer lines, dropping empty rows.

    Extra supplier columns are returned in two forms: ``extra_cells`` has a typed cell for each extra
    column in the layout, and ``extras`` has 'name=cell' for the non-null ones. Grid cells are always text.
    """
    rows = grid.filter("row_pos > 1").selectExpr(
        "sheet_id", "row_pos", "cells", "'' AS kinds"
    )
    return _to_offer_lines(
        skew_join(rows, _select_usable_layouts(layouts), "sheet_id"), null_words
    )


def bind_rows(
    layouts: DataFrame, null_words: tuple[str, ...] = NULL_WORDS
) -> DataFrame:
    """Build offer lines like ``bind_lines``, but without a join, from layouts that already include their ``rows``."""
    return _to_offer_lines(
        _select_usable_layouts(layouts, "rows").selectExpr("*", "inline(rows)"),
        null_words,
    )


def _select_usable_layouts(layouts: DataFrame, *passthrough_cols: str) -> DataFrame:
    position_exprs = [
        f"nullif(CAST(array_position(columns.column_name, '{name}') AS INT), 0) AS {name}"
        for name in FIELDS
    ]
    valid_layouts = layouts.filter("status = 'ok'")
    return valid_layouts.selectExpr(
        "sheet_id",
        *position_exprs,
        "has_stock",
        "has_brand",
        "extra_columns",
        *passthrough_cols,
    )


def _to_offer_lines(rows: DataFrame, null_words: tuple[str, ...]) -> DataFrame:
    def get_cell(position: Column | str) -> Column:
        return F.try_element_at("cells", position)

    def get_typed_cell(position: Column) -> Column:
        return typed_cell(kind_at(F.col("kinds"), position), get_cell(position))

    cleaned_cells = pushdown_barrier(
        F.transform("cells", lambda text: nullify_null_words(text, null_words))
    )
    lines = rows.withColumn("cells", cleaned_cells).select(
        "sheet_id",
        "row_pos",
        *[get_cell(name).alias(name) for name in FIELDS],
        "has_stock",
        "has_brand",
        F.transform("extra_columns.column_pos", get_typed_cell).alias("extra_cells"),
        "extra_columns",
    )
    extras_expr = "array_compact(zip_with(extra_columns.column_name, extra_cells, (name, c) -> name || '=' || c.text))"
    is_non_empty = f"coalesce({', '.join(FIELDS)}) IS NOT NULL OR size(extras) > 0"
    return (
        lines.withColumn("extras", F.expr(extras_expr))
        .drop("extra_columns")
        .filter(is_non_empty)
    )
