"""Load manually saved lookup exports into one table, tracking rejected rows and skipped files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.cells import select_barcodes, parse_barcode
from offerprep.functions.digests import content_digest
from offerprep.functions.text import nullify_null_words
from offerprep.operators.joins import skew_join, stack
from offerprep.sources.export_files import find_exports, read_exports
from offerprep.sources.exports import align_rows
from offerprep.sources.inputs import InputError
from offerprep.storage.folders import (
    materialize,
    read_marker,
    save_table,
    scratch_scope,
    write_marker,
)

LOADED = "loaded"
MALFORMED = "malformed"
NO_ASIN = "no_asin"
_FILE_VERSION_COLUMNS = ["path", "size", "modified"]


class LookupStore:
    """Stores lookup exports as three Parquet tables in a folder.

    lookup: valid rows with an ASIN, and their source ``file``. Runs use it as their lookup_listings.
    rejects: invalid rows, with ``file``, all their ``cells`` and the ``reason``: 'malformed' if there
        are more cells than headers (e.g. an unquoted barcode list), otherwise 'no_asin'.
    files: a manifest of all files in the export folder. Those with a null ``file_format`` were skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._receipt = f"{folder}/_loaded"

    def load(self, exports: str, folder_columns: dict[str, str] | None = None) -> bool:
        """Sync the tables with all CSV, Parquet and .xlsx files under ``exports`` and return whether they changed.

        Loads are incremental: only new or modified files are read, and nothing is written if the folder
        is unchanged. A corrupt file or missing required header fails the load before any table is
        modified. Rows containing only empty cells and null placeholders are skipped.
        """
        with scratch_scope(self.spark):
            files = materialize(find_exports(self.spark, exports))
            settings_prefix = f"{folder_columns} "
            previous_fingerprint = read_marker(self.spark, self._receipt) or ""
            fingerprint = settings_prefix + " ".join(
                map(str, files.agg(content_digest(*_FILE_VERSION_COLUMNS)).first()[0])
            )
            if previous_fingerprint == fingerprint:
                return False
            pending_files, retained_dfs = files.filter("file_format IS NOT NULL"), []
            if previous_fingerprint.startswith(settings_prefix):
                unchanged_files = pending_files.join(
                    self.files(), _FILE_VERSION_COLUMNS, "left_semi"
                ).selectExpr("path AS file")
                retained_dfs = [
                    skew_join(table, unchanged_files, "file", "left_semi")
                    for table in (self.lookup(), self.rejects())
                ]
                pending_files = pending_files.join(
                    self.files(), _FILE_VERSION_COLUMNS, "left_anti"
                )
            new_rows = _validate_rows(
                align_rows(
                    self.spark, read_exports(pending_files), "lookup", folder_columns
                )
            )
            all_rows = materialize(stack(new_rows, *retained_dfs))
            write_marker(self.spark, self._receipt, "")
            save_table(
                all_rows.filter("reason IS NULL").drop("reason", "cells"),
                f"{self.folder}/lookup",
            )
            save_table(
                all_rows.filter("reason IS NOT NULL").drop("asin"),
                f"{self.folder}/rejects",
            )
            save_table(files, f"{self.folder}/files")
            write_marker(self.spark, self._receipt, fingerprint)
        return True

    def lookup(self) -> DataFrame:
        return self._read("lookup")

    def rejects(self) -> DataFrame:
        return self._read("rejects")

    def files(self) -> DataFrame:
        return self._read("files")

    def outcomes(self) -> DataFrame:
        """Return loaded and rejected rows, each with its ``row_status`` and parsed ``barcodes`` in source order."""
        all_rows = stack(
            self.lookup().withColumn("reason", F.lit(LOADED)),
            self.rejects().drop("cells"),
        )
        barcode_tokens = F.coalesce(
            F.split(select_barcodes("ean_codes", "upc_codes"), ","), F.array()
        )
        parsed_rows = all_rows.withColumn(
            "barcodes",
            F.filter(F.transform(barcode_tokens, parse_barcode), F.isnotnull),
        )
        return parsed_rows.withColumnRenamed("reason", "row_status").drop(
            "ean_codes", "upc_codes"
        )

    def _read(self, table_name: str) -> DataFrame:
        if not read_marker(self.spark, self._receipt):
            raise InputError(f"No load is complete in {self.folder}.")
        return self.spark.read.parquet(f"{self.folder}/{table_name}")


def _validate_rows(df: DataFrame) -> DataFrame:
    """Drop blank rows and flag rejects. Malformed rows have shifted cells, so their ASIN and barcodes are nulled."""
    is_malformed = F.col("_malformed")

    def has_value(cell: Column) -> Column:
        return nullify_null_words(cell).isNotNull()

    reason = F.when(is_malformed, MALFORMED).when(F.isnull("asin"), NO_ASIN)
    validated_df = df.filter(is_malformed | F.exists("_cells", has_value)).withColumns(
        {
            **{
                name: F.when(~is_malformed, F.col(name))
                for name in ("asin", "ean_codes", "upc_codes")
            },
            "file": F.col("_path"),
            "reason": reason,
            "cells": F.when(reason.isNotNull(), F.col("_cells")),
        }
    )
    return validated_df.drop("_path", "_row", "_cells", "_malformed")
