"""Helpers for building small input tables in tests. All test rows are synthetic."""

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_FLAG = pa.bool_()
_TIME = pa.timestamp("us", "UTC")
_MONEY = pa.decimal128(18, 4)
_MARKET = {
    "asin": _TEXT,
    "rank_current": pa.float64(),
    "rank_avg30": pa.float64(),
    "bb_current": _MONEY,
    "bb_avg30": _MONEY,
    "bb_avg90": _MONEY,
    "fba_fee": _MONEY,
    "exported_at": _TIME,
}

COLUMNS = {
    "offer_files": {
        "offer_id": _ID,
        "supplier_id": _ID,
        "report_name": _TEXT,
        "sent_at": _TIME,
        "received_at": _TIME,
        "currency": _TEXT,
        "has_stock": _FLAG,
        "has_brand": _FLAG,
        "brand_rule": _TEXT,
        "allowed_brands": pa.list_(_TEXT),
        "drop_restricted": _FLAG,
        "use_lookup": _FLAG,
        "min_stock": _INT,
        "max_rank": _INT,
    },
    "offer_lines": {
        "offer_id": _ID,
        "row_pos": _ID,
        "barcode": _TEXT,
        "description": _TEXT,
        "price": _TEXT,
        "qnty": _TEXT,
        "brand": _TEXT,
        "lot": _TEXT,
        "notes": _TEXT,
        "loaded_at": _TIME,
    },
    "sheet_rows": {"sheet_id": _ID, "row_pos": _ID, "cells": pa.list_(_TEXT)},
    "offer_workbooks": {
        "workbook_id": _ID,
        "file_name": _TEXT,
        "received_at": _TIME,
        "file_bytes": pa.binary(),
    },
    "header_aliases": {"header_text": _TEXT, "field_name": _TEXT},
    "catalog_listings": {
        "catalog_row": _ID,
        "barcode": _TEXT,
        "asin": _TEXT,
        "sku": _TEXT,
        "prohibited": _INT,
        "size_ml": _INT,
        "gender": _TEXT,
        "product_type": _TEXT,
        "weight_g": _INT,
        "brand": _TEXT,
        "notes": _TEXT,
        "old_cost": _MONEY,
        "old_target": _MONEY,
        "old_bb": _MONEY,
        "old_fba_fee": _MONEY,
        "old_stock": _INT,
        "old_avg_sold": pa.float64(),
    },
    "restricted_brands": {"brand": _TEXT},
    "lookup_listings": {
        "asin": _TEXT,
        "ean_codes": _TEXT,
        "upc_codes": _TEXT,
        "exported_at": _TIME,
        "title": _TEXT,
    },
    "market_listings": _MARKET,
    "market_history": {"snapshot_id": _ID, **_MARKET, "loaded_at": _TIME},
    "exchange_rates": {
        "rate_date": pa.date32(),
        "currency": _TEXT,
        "usd_per_unit": pa.decimal128(18, 6),
    },
}

_DEFAULTS = {
    "supplier_id": 1,
    "has_stock": True,
    "has_brand": False,
    "sent_at": NEW_YEAR,
    "received_at": NEW_YEAR,
    "loaded_at": NEW_YEAR,
    "exported_at": NEW_YEAR,
}


def table(name: str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from partial rows: dicts keyed by column name, or tuples of the leading columns."""
    column_types = COLUMNS[name]
    records = [
        {
            **_DEFAULTS,
            **(row if isinstance(row, dict) else dict(zip(column_types, row))),
        }
        for row in rows
    ]

    def get_column_values(column: str) -> list:
        values = [record.get(column) for record in records]
        if pa.types.is_decimal(column_types[column]):
            return [None if value is None else Decimal(str(value)) for value in values]
        return values

    return pa.table(
        {column: get_column_values(column) for column in column_types},
        pa.schema(column_types),
    )


def write_tables(data_dir: Path, **rows: list[dict | tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(table(name, rows.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
