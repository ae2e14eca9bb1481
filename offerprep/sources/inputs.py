"""Named input tables for jobs, and their required columns."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerprep.session import apply_default_settings

_MARKET_COLUMNS = (
    "asin",
    "rank_current",
    "rank_avg30",
    "bb_current",
    "bb_avg30",
    "bb_avg90",
    "fba_fee",
)

REQUIRED_COLUMNS = {
    "offer_files": ("offer_id", "has_stock", "has_brand"),
    "offer_lines": (
        "offer_id",
        "row_pos",
        "barcode",
        "description",
        "price",
        "qnty",
        "brand",
    ),
    "sheet_rows": ("sheet_id", "row_pos", "cells"),
    "offer_workbooks": ("workbook_id", "file_name", "file_bytes"),
    "header_aliases": ("header_text", "field_name"),
    "catalog_listings": ("catalog_row", "barcode", "asin", "sku", "prohibited"),
    "restricted_brands": ("brand",),
    "lookup_listings": ("asin", "ean_codes", "upc_codes"),
    "market_listings": _MARKET_COLUMNS,
    "market_history": ("snapshot_id", *_MARKET_COLUMNS, "exported_at"),
    "exchange_rates": ("rate_date", "currency", "usd_per_unit"),
}


class InputError(ValueError):
    """Raised when an input or a required column is missing. The message identifies which."""


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(
            f"{path} is no Parquet table: {error.getCondition()}."
        ) from error


class Inputs:
    """Input tables by name, lazily loaded and validated.

    Each name resolves to the DataFrame passed for it, falling back to ``<data_dir>/<name>.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        **tables: DataFrame | None,
    ) -> None:
        unknown = sorted(set(tables) - set(REQUIRED_COLUMNS))
        if unknown:
            raise InputError(f"Unknown inputs: {', '.join(unknown)}.")
        apply_default_settings(spark)
        self.spark = spark
        self._data_dir = data_dir
        self._tables = {
            name: table for name, table in tables.items() if table is not None
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables or self._data_dir is not None

    def __getitem__(self, name: str) -> DataFrame:
        self.check([name])
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy of these inputs with the given tables replaced."""
        return Inputs(self.spark, self._data_dir, **{**self._tables, **tables})

    def check(self, names: Iterable[str]) -> None:
        """Validate the named inputs, raising a single InputError that lists all missing tables and columns."""
        errors = []
        for name in names:
            if name not in self:
                errors.append(f"{name} is not given")
                continue
            if name not in self._tables:
                self._tables[name] = read_parquet(
                    self.spark, f"{self._data_dir}/{name}.parquet"
                )
            missing = [
                column
                for column in REQUIRED_COLUMNS[name]
                if column not in self._tables[name].columns
            ]
            if missing:
                errors.append(f"{name} lacks {', '.join(missing)}")
        if errors:
            raise InputError("; ".join(errors) + ".")
