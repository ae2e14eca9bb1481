"""Export one workbook per offer for analysts, written in parallel on the executors."""

import hashlib
import re
import sys
from collections.abc import Iterator
from datetime import date
from itertools import batched, chain, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from offerprep.functions.labels import report_name
from offerprep.functions.text import column
from offerprep.functions.typed_cells import (
    DATE,
    NUMBER,
    TYPED_CELL,
    initial_of,
    kind_and_text,
    kind_at,
)
from offerprep.operators.columns import get_column_headers
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.report import HEADERS, LAYOUT
from offerprep.operators.tuning import get_shuffle_partition_count
from offerprep.sources.workbooks import decode_workbooks
from offerprep.sources.xlsx import MAX_ROWS, write_sheet
from offerprep.storage.files import open_location, whole_file, with_content
from offerprep.storage.folders import qualify_path, save_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INDEX_SCHEMA = pa.schema(
    {
        "offer_id": pa.int64(),
        "file_name": pa.string(),
        "headers": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "path": pa.string(),
    }
)
_HIDDEN_COLUMNS = ("offer_id", "row_pos", "extras", "extra_cells")
_LARGE_SHEET_ROWS = 50_000
_ENTRIES_PER_BATCH = 1_000
_MAX_NAME_BYTES = 255


def export_workbooks(
    report: DataFrame,
    offers: DataFrame,
    run_date: date,
    folder: str,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Write each offer's workbook to ``<folder>/files/<offer_id>/``, overwriting any with the same name.

    Other workbooks are preserved. The index of this export, as produced by ``write_workbooks``,
    is saved to ``<folder>/index`` and returned.
    """
    return save_table(
        write_workbooks(report, offers, run_date, folder, max_rows), f"{folder}/index"
    )


def write_workbooks(
    report: DataFrame,
    offers: DataFrame,
    run_date: date,
    folder: str,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Return one index row per offer. Evaluating the result writes the workbooks, so save it exactly once.

    Each row has offer_id, file_name, headers, row_count and the file's ``path`` relative to the folder.
    An offer too large for one sheet is skipped, not truncated: its path is null and its rows are not sent
    to a writer. Rows of other offers are streamed to their files without holding a full sheet in memory.

    The report is read twice, so pass a materialized DataFrame. Qnty is included only for offers that
    have stock. Columns use their display headers and cell types are preserved. If ``offers`` has
    ``extra_names``, the report's ``extra_cells`` are expanded into those columns, each replacing any
    catalog column with exactly the same header.
    """
    if "extra_names" not in offers.columns:
        offers = offers.withColumn("extra_names", F.array().cast("array<string>"))
        report = report.withColumn("extra_cells", F.array().cast(ArrayType(TYPED_CELL)))
    visible_cols = [name for name in report.columns if name not in _HIDDEN_COLUMNS]

    row_counts = report.groupBy("offer_id").count()
    sheet = F.struct(
        "offer_id",
        F.concat(report_name("report_name", run_date), F.lit(".xlsx")).alias(
            "file_name"
        ),
        _sheet_columns(report, visible_cols).alias("columns"),
        F.zeroifnull("count").alias("row_count"),
        (F.zeroifnull("count") < max_rows).alias("fits"),
    )
    sheets = offers.join(row_counts, "offer_id", "left").select(
        "offer_id", sheet.alias("sheet")
    )
    rows = skew_join(
        report, sheets.where("sheet.fits").select("offer_id"), "offer_id", "left_semi"
    ).select(
        "offer_id", "barcode", "asin", "row_pos", *_row_cells(report, visible_cols)
    )
    # Encoding is expensive relative to the data size, so small partitions must not be coalesced.
    # Hash offer_id to force a new shuffle. Otherwise Spark reuses the join partitioning, which it may later split.
    partitioned_df = stack(sheets, rows).repartition(
        get_shuffle_partition_count(report.sparkSession), F.xxhash64("offer_id")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "offer_id", F.isnull("sheet"), "barcode", "asin", "row_pos"
    )
    location = qualify_path(report.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in batched(_write_sheets(batches, location), _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)

    return sorted_df.select("sheet", "cells", "kinds").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_exported_workbooks(index: DataFrame, folder: str) -> DataFrame:
    """Return the export index with each workbook's path replaced by its contents in ``file_bytes``."""
    files = with_content(index, f"{qualify_path(index.sparkSession, folder)}/")
    return files.drop("path").withColumnRenamed("content", "file_bytes")


def read_exported_cells(index: DataFrame, folder: str) -> DataFrame:
    """Return one row per non-empty data cell in the exported workbooks, as a spreadsheet application reads it.

    Each row has offer_id, file_name, the sheet row's ``row_pos``, ``barcode`` and ``asin``, and the cell's
    ``header`` and ``cell_type``. ``number_value`` holds a 'number' or the serial number of a 'date',
    and ``text_value`` holds a 'boolean' or 'text'.
    """
    files = read_exported_workbooks(
        index.where("path IS NOT NULL"), folder
    ).withColumnRenamed("offer_id", "workbook_id")
    error_message = F.concat(
        "file_name",
        F.lit(" of offer "),
        "sheet_id",
        F.lit(" is unreadable: "),
        "problem",
    )
    chunks = decode_workbooks(files).where(
        F.assert_true(F.isnull("problem"), error_message).isNull()
    )
    cells = chunks.selectExpr(
        "sheet_id", "file_name", "header", "inline(rows)"
    ).selectExpr(
        "sheet_id AS offer_id",
        "file_name",
        "row_pos",
        "bigint(cells[0]) AS barcode",
        "cells[1] AS asin",
        "kinds",
        "posexplode(arrays_zip(header, cells)) AS (place, cell)",
    )
    cell_type = kind_at(F.col("kinds"), F.col("place") + 1)
    text = F.col("cell.cells")
    return cells.where(text.isNotNull()).select(
        "offer_id",
        "file_name",
        "row_pos",
        "barcode",
        "asin",
        "cell.header",
        cell_type.alias("cell_type"),
        F.when(cell_type.isin(NUMBER, DATE), text.try_cast("double")).alias(
            "number_value"
        ),
        F.when(~cell_type.isin(NUMBER, DATE), text).alias("text_value"),
    )


def _row_cells(report: DataFrame, visible_cols: list[str]) -> list[Column]:
    """Build a row's string ``cells`` and type codes (``kinds``). Stock and price are numeric unless labelled."""
    kinds, texts = zip(
        *[
            kind_and_text(column(name), report.schema[name].dataType)
            for name in visible_cols
        ]
    )
    type_codes = [
        initial_of(F.lit(NUMBER) if name in ("qnty", "price") else kind)
        for name, kind in zip(visible_cols, kinds)
    ]
    return [
        F.concat(F.array(*texts), "extra_cells.text").alias("cells"),
        F.concat(
            *type_codes, F.array_join(F.transform("extra_cells.kind", initial_of), "")
        ).alias("kinds"),
    ]


def _sheet_columns(report: DataFrame, visible_cols: list[str]) -> Column:
    """Build each offer's column specs in report order. A spec holds a header and an index into the cells array."""
    headers = get_column_headers(report) | HEADERS

    def build_column_spec(header: Column, source_index: Column) -> Column:
        return F.struct(header.alias("header"), source_index.alias("source"))

    def build_report_column_spec(name: str) -> Column:
        spec = build_column_spec(F.lit(headers[name]), F.lit(visible_cols.index(name)))
        if name == "qnty":
            return F.when(F.col("has_stock"), spec)
        return (
            spec
            if name in HEADERS
            else F.when(~F.array_contains("extra_names", headers[name]), spec)
        )

    other_specs = F.concat(
        F.array_compact(
            F.array(
                *[
                    build_report_column_spec(name)
                    for name in visible_cols
                    if name not in LAYOUT
                ]
            )
        ),
        F.transform(
            "extra_names",
            lambda name, index: build_column_spec(name, index + len(visible_cols)),
        ),
    )

    def resolve_layout_item(item: str | slice) -> Column:
        if isinstance(item, str):
            return F.array(build_report_column_spec(item))
        return F.slice(
            other_specs,
            item.start + 1,
            item.stop - item.start if item.stop else F.size(other_specs),
        )

    return F.array_compact(F.concat(*map(resolve_layout_item, LAYOUT)))


def _write_sheets(batches: Iterator[pa.RecordBatch], location: str) -> Iterator[tuple]:
    """Write each sheet from its metadata record and the data rows that follow, and yield its index entry."""
    file_system, root = open_location(location)
    records = chain.from_iterable(map(_iter_sheet_rows, batches))
    for sheet_metadata, *_ in records:
        sheet, path = sheet_metadata.as_py(), None
        headers, source_indices = zip(*[spec.values() for spec in sheet["columns"]])
        if sheet["fits"]:
            path = f"files/{sheet['offer_id']}/{_safe_file_name(sheet['file_name'])}"
            reorder = itemgetter(*source_indices)
            rows = (
                (reorder(cells), reorder(kinds))
                for _, cells, kinds in islice(records, sheet["row_count"])
            )
            with whole_file(file_system, f"{root}/{path}") as file:
                write_sheet(
                    file, headers, rows, large=sheet["row_count"] > _LARGE_SHEET_ROWS
                )
        yield sheet["offer_id"], sheet["file_name"], headers, sheet["row_count"], path


def _iter_sheet_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over (sheet, cells, kinds) rows. Strings are converted per column, which is faster than per row."""
    texts, kinds = (
        arr.to_numpy(zero_copy_only=False).tolist()
        for arr in (batch["cells"].values, batch["kinds"])
    )
    cells = (
        texts[start:end]
        for start, end in pairwise(batch["cells"].offsets.to_numpy().tolist())
    )
    return zip(batch["sheet"], cells, kinds)


def _safe_file_name(file_name: str) -> str:
    """Return the file name if valid. Otherwise sanitize and truncate it, adding a hash to avoid collisions."""
    sanitized = re.sub(r'[/\\:*?"<>|\x00-\x1f\x7f]', "_", file_name)
    if sanitized == file_name and len(file_name.encode()) <= _MAX_NAME_BYTES:
        return file_name
    name, _, date_and_extension = sanitized.rpartition(" ")
    suffix = (
        f"~{hashlib.sha256(file_name.encode()).hexdigest()[:12]} {date_and_extension}"
    )
    return (
        name.encode()[: _MAX_NAME_BYTES - len(suffix)].decode(errors="ignore") + suffix
    )
