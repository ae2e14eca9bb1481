"""Match offer barcodes to marketplace listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.operators.catalog import (
    dedupe_listings,
    filter_prohibited,
    known_barcodes,
)
from offerprep.operators.joins import skew_join


def permitted_listings(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog to the first row per barcode-ASIN pair, then drop prohibited listings."""
    return filter_prohibited(dedupe_listings(catalog))


def match_catalog(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join offer rows, including unpriced ones, to the permitted catalog listings on barcode."""
    listings = permitted_listings(catalog).select(
        "barcode", "asin", "catalog_row", "sku"
    )
    return skew_join(offers, listings, "barcode")


def find_missing_barcodes(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose barcode is not in the catalog."""
    return skew_join(df, known_barcodes(catalog), "barcode", "left_anti")


def recover_listings(unmatched: DataFrame, lookup_pairs: DataFrame) -> DataFrame:
    """Join rows with no catalog match to the lookup's listings on barcode."""
    return skew_join(unmatched, lookup_pairs, "barcode")


def union_listings(matched: DataFrame, recovered: DataFrame | None) -> DataFrame:
    """Union catalog and recovered listings, recording each row's source in ``origin``."""
    listings = matched.withColumn("origin", F.lit("catalog"))
    if recovered is None:
        return listings
    return listings.unionByName(
        recovered.withColumn("origin", F.lit("lookup")), allowMissingColumns=True
    )


def listing_index(catalog: DataFrame, lookup_pairs: DataFrame | None) -> DataFrame:
    """Return each barcode's permitted listings, using the lookup for barcodes not in the catalog.

    A barcode's listings do not depend on the supplier. Resolving them here, on tables that scale
    only with the number of products, means the much larger offers table is joined just once.
    """
    recovered = (
        None if lookup_pairs is None else find_missing_barcodes(lookup_pairs, catalog)
    )
    return union_listings(permitted_listings(catalog), recovered)


def distinct_asins(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null candidate ASINs."""
    return listings.select("asin").dropna().distinct()
