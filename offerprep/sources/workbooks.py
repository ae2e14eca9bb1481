"""Read supplier workbooks as DataFrames. Python tasks only decode files; Spark SQL resolves headers and lines."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from offerprep.functions.text import NULL_WORDS
from offerprep.operators.headers import bind_rows, with_layout
from offerprep.sources.inbox import read_inbox
from offerprep.sources.xlsx import Cells, read_first_sheet
from offerprep.storage.files import list_files, with_content, write_files
from offerprep.storage.folders import make_folder, materialize, qualify_path

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "sheet_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "header": _CELLS_TYPE,
        "piece": pa.int32(),
        "rows": pa.list_(
            pa.struct(
                {"row_pos": pa.int64(), "cells": _CELLS_TYPE, "kinds": pa.string()}
            )
        ),
    }
)
_CHUNK_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20


class OfferScan(NamedTuple):
    """Result of scanning a set of workbooks.

    lines: raw offer lines from the accepted workbooks.
    files: one row per workbook, with its ``file_status`` and a ``reason`` if the status is not 'ok'.
    """

    lines: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.files.where("file_status != 'ok'").select(
            "workbook_id", "file_name", "file_status", "reason"
        )


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every .xlsx file under a folder as workbook_id, file_name (the full path) and file_bytes.

    The ID is a hash of the full path, so files with the same name in different subfolders are distinct.
    Files at a ``restore_workbooks`` output path keep their archive ID. No file names are skipped as hidden.
    """
    paths_df = (
        list_files(spark, folder)
        .where(F.lower("path").endswith(".xlsx"))
        .selectExpr("path", "1 AS version_no")
    )
    return _assign_workbook_ids(with_content(paths_df), folder).drop("version_no")


def stream_workbook_files(
    spark: SparkSession, folder: str, log_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream new and overwritten workbook files. Each version has its own ``version_no`` and workbook ID."""
    return _assign_workbook_ids(
        read_inbox(spark, folder, ".xlsx", log_dir, files_per_batch), folder
    )


def restore_workbooks(archive_df: DataFrame, folder: str, replace: bool = True) -> int:
    """Restore an archive table's workbooks as files in subfolders of ``folder`` and return the file count."""
    make_folder(archive_df.sparkSession, folder)
    files_df = archive_df.select(
        _restored_path(F.col("workbook_id")).alias("path"),
        F.col("file_bytes").alias("content"),
    )
    return write_files(files_df, folder, replace)


def decode_workbooks(files_df: DataFrame, beyond_header: bool = False) -> DataFrame:
    """Decode each file's first sheet into chunks of bounded size, using the workbook ID as ``sheet_id``.

    Each chunk holds the ``file_name``, the ``header`` and a ``rows`` array of row_pos, cells and kinds.
    Every file yields a chunk with ``piece`` 0; if the file is unreadable, its ``problem`` holds the error.
    """
    content_df = files_df.select("workbook_id", "file_name", "file_bytes")
    return content_df.mapInArrow(
        lambda batches: _decode_batches(batches, beyond_header),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def scan_offers(
    files_df: DataFrame, aliases_df: DataFrame, null_words: tuple[str, ...] = NULL_WORDS
) -> OfferScan:
    """Read workbooks with differing headers, without a shuffle. Invalid files are reported without failing the scan."""
    chunks_df = materialize(with_layout(decode_workbooks(files_df), aliases_df))
    empty_if_unreadable = "if(problem IS NULL, {0}, array()) AS {0}".format
    status_df = chunks_df.where("piece = 0").selectExpr(
        "sheet_id AS workbook_id",
        "file_name",
        "if(problem IS NULL, status, 'unreadable') AS file_status",
        empty_if_unreadable("clashing_headers"),
        empty_if_unreadable("missing_fields"),
        """coalesce(problem, CASE status
             WHEN 'clash' THEN 'headers mean the same field: ' || array_join(clashing_headers, ', ')
             WHEN 'missing' THEN 'no column for: ' || array_join(missing_fields, ', ') END) AS reason""",
        "has_stock",
        "has_brand",
        "extra_columns.column_name AS extra_names",
    )
    return OfferScan(
        bind_rows(chunks_df, null_words).withColumnRenamed("sheet_id", "workbook_id"),
        status_df,
    )


def _restored_path(workbook_id: Column) -> Column:
    """Build a workbook's relative restore path, bucketed into up to 4,096 subfolders to parallelize listing."""
    return F.format_string(
        "archive-%d/workbook-%d.xlsx",
        F.pmod(F.shiftright(workbook_id, 6), 4_096),
        workbook_id,
    )


def _assign_workbook_ids(df: DataFrame, folder: str) -> DataFrame:
    archive_id = F.regexp_extract("path", r"/workbook-(-?[0-9]+)\.xlsx$", 1).try_cast(
        "long"
    )
    is_restored = F.col("path") == F.concat(
        F.lit(f"{qualify_path(df.sparkSession, folder)}/"), _restored_path(archive_id)
    )
    first_version_id = F.coalesce(F.when(is_restored, archive_id), F.xxhash64("path"))
    workbook_id = F.when(F.col("version_no") == 1, first_version_id).otherwise(
        F.xxhash64("path", "version_no")
    )
    with_id_df = df.withColumn("workbook_id", workbook_id)
    return with_id_df.selectExpr(
        "workbook_id", "path AS file_name", "version_no", "content AS file_bytes"
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], beyond_header: bool
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.columns))
    chunks = (
        chunk
        for file in files
        for chunk in _iter_sized_chunks(
            *[value.as_py() for value in file], beyond_header
        )
    )
    for records, _ in _chunk_by_size(chunks, _BATCH_BYTES):
        if records:
            yield pa.record_batch(list(zip(*records)), schema=_CHUNK_SCHEMA)


def _iter_sized_chunks(
    workbook_id: int, file_name: str, content: bytes | None, beyond_header: bool
) -> Iterator[tuple[tuple, int]]:
    try:
        if content is None:
            raise FileNotFoundError(
                "it was replaced or removed before it could be read"
            )
        (header, rows), error_message = read_first_sheet(content, beyond_header), None
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise any exception from the ZIP, deflate or XML layer.
        header, rows, error_message = [], [], f"{type(error).__name__}: {error}"
    for index, (chunk_rows, size) in enumerate(
        _chunk_by_size(((row, _size(row[1])) for row in rows), _CHUNK_BYTES)
    ):
        yield (
            workbook_id,
            file_name,
            error_message,
            header,
            index,
            chunk_rows,
        ), size + _size([file_name, *header])


def _size(cells: Cells) -> int:
    return 8 * len(cells) + sum(map(len, filter(None, cells)))


def _chunk_by_size(
    sized_items: Iterable[tuple[object, int]], limit: int
) -> Iterator[tuple[list, int]]:
    """Yield (items, total size) chunks, closing each once it reaches ``limit``. Always yields at least one chunk."""
    items, total = [], 0
    for item, size in sized_items:
        if total >= limit:
            yield items, total
            items, total = [], 0
        items.append(item)
        total += size
    yield items, total
