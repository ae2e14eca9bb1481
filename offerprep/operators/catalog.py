"""Transformations for the buyer's manually maintained catalog of barcodes and listings."""

from pyspark.sql import DataFrame

from offerprep.functions.cells import clean_asin, parse_barcode
from offerprep.functions.text import nullify_null_words
from offerprep.operators.columns import get_column_headers, restore_headers
from offerprep.operators.sequences import first_per_group
from offerprep.operators.tuning import pushdown_barrier

# Catalog columns left over from a previous analysis: table column names first, then spreadsheet headers.
STALE_COLUMNS = (
    "old_cost",
    "old_stock",
    "old_target",
    "old_avg_sold",
    "old_bb",
    "old_fba_fee",
    "Cost",
    "Raanana",
    "Target",
    "Avg(FQ>0)",
    "BB",
    "FBA Fee",
)
# Catalog columns that reports omit in favour of the offer's values.
SUPERSEDED_COLUMNS = ("description", "qnty", "price", "Value")


def prune_catalog(catalog: DataFrame) -> DataFrame:
    """Drop any stale or superseded columns from the catalog."""
    excluded = {name.lower() for name in STALE_COLUMNS + SUPERSEDED_COLUMNS}
    return catalog.drop(
        *[
            name
            for name, header in get_column_headers(catalog).items()
            if header.lower() in excluded
        ]
    )


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Prune the catalog, convert null placeholders to null, parse barcodes and trim ASINs."""
    pruned = prune_catalog(catalog)
    string_cols = [
        name
        for name, data_type in pruned.dtypes
        if data_type == "string" and name != "barcode"
    ]
    cleaned = pruned.withColumns(
        {
            **{name: nullify_null_words(name) for name in string_cols},
            "asin": clean_asin("asin"),
        }
    )
    return restore_headers(
        catalog,
        cleaned.withColumn("barcode", pushdown_barrier(parse_barcode("barcode"))),
    )


def dedupe_listings(catalog: DataFrame) -> DataFrame:
    """Deduplicate by barcode and ASIN, keeping the first row. Rows where either key is null are dropped."""
    listings = catalog.filter("barcode IS NOT NULL AND asin IS NOT NULL")
    return restore_headers(
        catalog, first_per_group(listings, ["barcode", "asin"], ["catalog_row"])
    )


def filter_prohibited(listings: DataFrame) -> DataFrame:
    """Drop rows where ``prohibited`` is 1. The flag is per row, so the ASIN may remain under another barcode."""
    return listings.filter("prohibited IS DISTINCT FROM 1")


def known_barcodes(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct barcodes, including those whose rows are prohibited or have no ASIN."""
    return catalog.select("barcode").distinct()
