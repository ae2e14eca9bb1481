"""Transformations for the market-data service's barcode lookup exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.functions.cells import select_barcodes, clean_asin, parse_barcode
from offerprep.operators.tuning import pushdown_barrier


def explode_barcodes(lookup: DataFrame, barcodes: Column | None = None) -> DataFrame:
    """Explode comma-separated barcodes into one row per valid barcode, dropping rows with no ASIN.

    ``barcodes`` defaults to the row's EANs, falling back to its UPCs.
    """
    barcodes = (
        select_barcodes("ean_codes", "upc_codes") if barcodes is None else barcodes
    )
    with_asin = lookup.withColumn("asin", pushdown_barrier(clean_asin("asin"))).filter(
        "asin IS NOT NULL"
    )
    exploded = with_asin.withColumn("barcode", F.explode(F.split(barcodes, ","))).drop(
        "ean_codes", "upc_codes"
    )
    return exploded.withColumn(
        "barcode", pushdown_barrier(parse_barcode("barcode"))
    ).filter("barcode IS NOT NULL")


def lookup_pairs(lookup: DataFrame, barcodes: Column | None = None) -> DataFrame:
    """Return the distinct barcode-ASIN pairs in the exports."""
    return explode_barcodes(lookup, barcodes).select("barcode", "asin").distinct()


def count_mentions(lookup: DataFrame) -> DataFrame:
    """Return the occurrence count and earliest export time of each barcode-ASIN pair."""
    return (
        explode_barcodes(lookup)
        .groupBy("barcode", "asin")
        .agg(
            F.expr("count(*) AS mention_count"),
            F.expr("min(exported_at) AS first_exported_at"),
        )
    )
