"""Read a folder of CSV, Parquet and .xlsx files with arbitrary names, headers and types.

Headers are read on the executors. Files with the same format, dialect, header and types then share a
native Spark scan, so no file is read with another file's schema. As with any file scan, paths are
collected to the driver, but data rows are not.
"""

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import (
    as_text,
    column,
    null_if_empty,
    string_array_literal,
)
from offerprep.functions.typed_cells import kind_at, typed_cell
from offerprep.sources.inputs import InputError
from offerprep.sources.workbooks import decode_workbooks
from offerprep.storage.files import copy_file, list_files, open_location, with_content
from offerprep.storage.folders import exists, materialize, create_scratch_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spreadsheet-style CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# File extension pattern for each format.
FILE_FORMATS = {
    "csv": r"\.[ct]sv(\.gz|\.bz2)?",
    "parquet": r"\.parquet",
    "xlsx": r"\.xlsx",
}

# Non-data files left by writers and file systems: markers, checksums and partial writes.
_NON_DATA_PATH_PATTERN = (
    r"/(_temporary|_spark_metadata)/|/(_SUCCESS|_(common_)?metadata|_(committed|started)_[0-9]+|\.DS_Store)\z"
    r"|/\.[^/]*\.(crc|part)\z|(\._COPYING_|_\$folder\$)\z"
)
_SEPARATORS = ",;\t"
_HEADER_BYTES = 1 << 20
_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
# Spark skips file names that start with a dot or underscore, and fails on names that contain a colon.
_UNSCANNABLE = re.compile(r"/([_.]|[^/]*:)[^/]*\Z")
_ESCAPED_IN_COPIES = re.compile(r"[%+:]|(?<=/)[_./]")


class FileGroup(NamedTuple):
    """A group of files that share a header.

    ``rows`` contains the source ``_path``, a ``_row`` sort key within the file, all ``_cells`` as strings,
    a ``_malformed`` flag for rows with more cells than headers, and one column per header:
    c0, c1 and so on. Parquet columns keep their native types. Other formats use typed cells, with a
    null kind for CSV. ``decimal_comma`` is set for semicolon-delimited files, which spreadsheets
    write in locales that use a decimal comma.
    """

    header: list[str | None]
    files: int
    first_path: str
    rows: DataFrame
    decimal_comma: bool = False


def find_exports(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """List the files under a path with their ``path``, ``size``, ``modified`` time and ``file_format``.

    The format is inferred from the extension, and is null if it is unknown or differs from the requested
    format. If CSV or Parquet is requested, unknown extensions are treated as that format. Markers such as
    '_SUCCESS', checksums and partially written files are excluded.
    """
    if file_format not in (None, *FILE_FORMATS):
        raise InputError(f"Unknown file format {file_format!r}.")
    if not exists(spark, path):
        raise InputError(f"{path} does not exist.")
    inferred_format = F.coalesce(
        *[
            F.when(F.col("path").rlike(rf"(?i){ext}\z"), name)
            for name, ext in FILE_FORMATS.items()
        ]
    )
    files = list_files(spark, path).filter(
        ~F.col("below").rlike(_NON_DATA_PATH_PATTERN)
    )
    if file_format:
        fallback_format = F.lit(None if file_format == "xlsx" else file_format)
        inferred_format = F.when(
            F.coalesce(inferred_format, fallback_format) == file_format, file_format
        )
    return files.select(
        "path", "size", "modified", inferred_format.alias("file_format")
    )


def read_exports(files: DataFrame, multi_line: bool | None = None) -> list[FileGroup]:
    """Read the files from ``find_exports`` into groups sorted by first path. Raise InputError if one is unreadable.

    CSV files are read as UTF-8 unless they start with a UTF-16 byte order mark. The delimiter is a comma,
    semicolon or tab, whichever yields the most header fields. A CSV file is splittable only if it is
    UTF-8 and no cell contains a line break. If ``multi_line`` is None, each file large enough to split
    is checked individually for multiline cells.
    """
    spark = files.sparkSession
    staging_dir = create_scratch_folder(spark)
    metadata = materialize(_with_file_metadata(files, staging_dir))
    is_large = (
        F.col("size")
        > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    layouts = metadata.withColumn(
        "is_large", is_large & (F.col("file_format") == "csv")
    )

    groups = []
    group_keys = ["file_format", "header", "types", "separator", "encoding", "is_large"]
    for group in _collect_file_groups(layouts, group_keys, F.collect_list("location")):
        locations = sorted(group[-1])
        if group.file_format == "xlsx":
            groups += _workbook_groups(metadata.filter("file_format = 'xlsx'"))
            continue
        if group.file_format == "parquet":
            rows = _parquet_rows(spark, locations)
        else:
            rows = _csv_rows(spark, locations, group, multi_line)
        scan_path = _url_decode_path(F.col("_path"))
        source_path = F.when(
            scan_path.startswith(f"{staging_dir}/"),
            _url_decode_path(F.substr(scan_path, F.lit(len(staging_dir) + 2))),
        )
        rows = rows.withColumn("_path", F.coalesce(source_path, scan_path))
        groups.append(
            FileGroup(
                group.header,
                group.files,
                group.first_path,
                rows,
                group.separator == ";",
            )
        )
    return sorted(groups, key=lambda group: group.first_path)


def _collect_file_groups(
    files: DataFrame, group_keys: list[str], *aggregates: Column
) -> list[Row]:
    first_error = F.min(F.concat("path", F.lit(" is unreadable: "), "problem")).alias(
        "problem"
    )
    base_aggregates = F.expr("count(*) AS files"), F.expr("min(path) AS first_path")
    groups = (
        files.groupBy(*group_keys)
        .agg(*base_aggregates, first_error, *aggregates)
        .collect()
    )
    if errors := [group.problem for group in groups if group.problem]:
        raise InputError(min(errors))
    return groups


def _with_file_metadata(files: DataFrame, staging_dir: str) -> DataFrame:
    """Add each file's ``header``, plus ``types`` for Parquet or ``separator`` and ``encoding`` for CSV.

    ``location`` is the path for Spark to scan. Files with names that Spark cannot scan are copied to
    ``staging_dir``, under a path that encodes the original path.
    """
    metadata_schema = pa.schema(
        {
            "header": pa.list_(pa.string()),
            **dict.fromkeys(
                ("types", "separator", "encoding", "problem", "location"), pa.string()
            ),
        }
    )

    def inspect_file(path: str, file_format: str | None) -> dict:
        if file_format is None:
            return {"problem": "its ending is not that of a format asked for"}
        if file_format == "xlsx":
            return {}
        try:
            layout = _read_file_layout(path, file_format)
        except (pa.ArrowInvalid, csv.Error) as error:
            return {"problem": str(error)}
        location = path
        if _UNSCANNABLE.search(path):
            location = f"{staging_dir}/" + _ESCAPED_IN_COPIES.sub(
                lambda match: f"%{ord(match[0]):02X}", path
            )
            copy_file(path, location)
        return {**layout, "location": location}

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = list(
                map(
                    inspect_file,
                    batch["path"].to_pylist(),
                    batch["file_format"].to_pylist(),
                )
            )
            columns = (
                batch.columns
                + pa.RecordBatch.from_pylist(metadata, metadata_schema).columns
            )
            yield pa.record_batch(columns, batch.schema.names + metadata_schema.names)

    return files.select("path", "size", "file_format").mapInArrow(
        inspect_partition,
        "path string, size long, file_format string, header array<string>, types string, separator string, "
        "encoding string, problem string, location string",
    )


def _read_file_layout(path: str, file_format: str) -> dict:
    file_system, file_path = open_location(path)
    if file_format == "parquet":
        schema = pq.read_schema(file_path, filesystem=file_system)
        return {"header": schema.names, "types": str(schema.types)}
    with file_system.open_input_stream(file_path) as stream:
        sample = stream.read(_HEADER_BYTES)
    encoding = (
        "UTF-16"
        if sample.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        else "UTF-8"
    )
    text = sample.decode(encoding, "replace").removeprefix("\N{BYTE ORDER MARK}")

    def parse_header(separator: str) -> list[str]:
        return next(
            filter(None, csv.reader(io.StringIO(text, ""), delimiter=separator)), []
        )

    separator = max(_SEPARATORS, key=lambda sep: len(parse_header(sep)))
    return {
        "header": parse_header(separator),
        "separator": separator,
        "encoding": encoding,
    }


def _workbook_groups(files: DataFrame) -> list[FileGroup]:
    workbooks = with_content(files.select("path")).selectExpr(
        "xxhash64(path) AS workbook_id", "path AS file_name", "content AS file_bytes"
    )
    chunks = materialize(
        decode_workbooks(workbooks, beyond_header=True)
    ).withColumnRenamed("file_name", "path")
    groups = []
    for group in _collect_file_groups(chunks.filter("piece = 0"), ["header"]):
        num_cols, kinds = len(group.header), F.col("kinds")
        rows = (
            chunks.filter(F.col("header") == string_array_literal(group.header))
            .select("path", F.inline("rows"))
            .select(
                F.expr("path AS _path"),
                _row_order("0L", "row_pos"),
                F.expr("cells AS _cells"),
                F.expr(
                    f"exists(slice(cells, {num_cols + 1}, size(cells)), cell -> cell != '') IS TRUE AS _malformed"
                ),
                *[
                    typed_cell(kind_at(kinds, F.lit(i + 1)), F.get("cells", i)).alias(
                        f"c{i}"
                    )
                    for i in range(num_cols)
                ],
            )
        )
        groups.append(FileGroup(group.header, group.files, group.first_path, rows))
    return groups


def _parquet_rows(spark: SparkSession, locations: list[str]) -> DataFrame:
    df = spark.read.parquet(*_escape_globs(locations), recursiveFileLookup=True)
    return df.select(
        F.expr("_metadata.file_path AS _path"),
        _row_order("0L", "_metadata.row_index"),
        F.array(*map(as_text, df.columns)).alias("_cells"),
        F.expr("false AS _malformed"),
        *[column(name).alias(f"c{i}") for i, name in enumerate(df.columns)],
    )


def _csv_rows(
    spark: SparkSession, locations: list[str], layout: Row, multi_line: bool | None
) -> DataFrame:
    if layout.encoding != "UTF-8":
        return _scan_csv(spark, locations, layout, True)
    if multi_line is not None or not layout.is_large:
        return _scan_csv(spark, locations, layout, multi_line is not False)
    lines = spark.read.text(_escape_globs(locations), recursiveFileLookup=True).filter(
        F.col("value").contains('"')
    )
    cell_start = f"(^|{layout.separator})"
    open_quote_lines = lines.filter(
        F.regexp_replace("value", cell_start + _QUOTED_CELL, "$1x").rlike(
            f'{cell_start}"'
        )
    )
    multiline_paths = {
        path
        for (path,) in open_quote_lines.select(
            _url_decode_path(F.col("_metadata.file_path"))
        )
        .distinct()
        .collect()
    }
    paths_by_mode = {
        True: sorted(multiline_paths),
        False: sorted(set(locations) - multiline_paths),
    }
    first_df, *other_dfs = (
        _scan_csv(spark, paths, layout, is_multiline)
        for is_multiline, paths in paths_by_mode.items()
        if paths
    )
    return first_df.union(*other_dfs) if other_dfs else first_df


def _scan_csv(
    spark: SparkSession, locations: list[str], layout: Row, multi_line: bool
) -> DataFrame:
    """Read CSV files that share a layout, flagging rows with too many cells as malformed.

    Spark keeps the raw text of rows with too few or too many cells, but only the latter lose data in parsing.
    """
    num_cols = len(layout.header)
    separator = layout.separator
    col_names = [f"c{i}" for i in range(max(1, num_cols))]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*col_names, "_text"])
    )
    # With column pruning enabled, the parser does not check the number of cells in a row.
    df = reader.option("columnPruning", False).csv(
        _escape_globs(locations),
        recursiveFileLookup=True,
        multiLine=multi_line,
        columnNameOfCorruptRecord="_text",
        sep=separator,
        encoding=layout.encoding,
        **CSV_DIALECT,
    )

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return null_if_empty(
            F.when(cell.rlike(rf"^{_QUOTED_CELL}\z"), unescaped).otherwise(cell)
        )

    record = F.concat(F.lit(separator), F.btrim("_text", F.lit("\r\n")))
    raw_cells = F.regexp_extract_all(
        record,
        F.lit(rf"{separator}({_QUOTED_CELL}(?={separator}|\z)|[^{separator}]*+)"),
        1,
    )
    is_malformed = F.isnotnull("_text") & (
        F.isnotnull(col_names[-1]) | (F.size(raw_cells) > num_cols)
    )
    return df.select(
        F.expr("_metadata.file_path AS _path"),
        _row_order("_metadata.file_block_start", "monotonically_increasing_id()"),
        F.when(is_malformed, F.transform(raw_cells, unquote))
        .otherwise(F.array(*col_names))
        .alias("_cells"),
        is_malformed.alias("_malformed"),
        *[
            typed_cell(F.lit(None).cast("string"), F.col(name)).alias(name)
            for name in col_names
        ],
    )


def _row_order(block_expr: str, row_expr: str) -> Column:
    return F.expr(f"named_struct('block', {block_expr}, 'row', {row_expr}) AS _row")


def _escape_globs(locations: list[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location) for location in locations]


def _url_decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
