"""Standalone steps for matching offered barcodes to sellable listings."""

from pyspark.sql import DataFrame, SparkSession

from offerprep.operators import catalog, listings, lookup, market
from offerprep.operators.offers import OFFER_BARCODE
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize


def prune_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with its stale columns dropped."""
    return catalog.prune_catalog(Inputs(spark, data_dir)["catalog_listings"])


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by barcode and ASIN."""
    return catalog.dedupe_listings(SourcingRun.standard(spark, data_dir).catalog)


def filter_prohibited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out prohibited catalog rows."""
    return catalog.filter_prohibited(SourcingRun.standard(spark, data_dir).catalog)


def explode_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the lookup exports into one row per parseable barcode, including duplicates."""
    return lookup.explode_barcodes(Inputs(spark, data_dir)["lookup_listings"]).select(
        "barcode", "asin", "exported_at"
    )


def match_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each offer's barcodes to permitted catalog listings."""
    run = SourcingRun.standard(spark, data_dir)
    return listings.match_catalog(run.offered_barcodes, run.catalog)


def find_missing_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's barcodes that are missing from the catalog."""
    run = SourcingRun.standard(spark, data_dir)
    return listings.find_missing_barcodes(run.offered_barcodes, run.catalog)


def recover_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listings for each offer's missing barcodes from the lookup."""
    run = SourcingRun.standard(spark, data_dir)
    missing = listings.find_missing_barcodes(run.offered_barcodes, run.catalog)
    return listings.recover_listings(missing, run.lookup_pairs)


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the matched and recovered listings for all offered barcodes."""
    run = SourcingRun.standard(spark, data_dir)
    offered = materialize(run.kept_lines.select("barcode").distinct())
    recovered = listings.recover_listings(
        listings.find_missing_barcodes(offered, run.catalog), run.lookup_pairs
    )
    return listings.union_listings(
        listings.match_catalog(offered, run.catalog), recovered
    )


def distinct_asins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ASINs matched by any offer."""
    return listings.distinct_asins(SourcingRun.standard(spark, data_dir).listings)


def filter_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market rows that pass the sales rank threshold."""
    return market.filter_sales_rank(
        SourcingRun.standard(spark, data_dir).market
    ).select("asin", *market.MARKET_VALUES)


def filter_complete_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market rows that have both a selling price and a fee."""
    market_rows = SourcingRun.standard(spark, data_dir).market
    return market.filter_complete_market(market_rows).select(
        "asin", *market.MARKET_VALUES
    )


def attach_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's sellable listings with their FBA fee and selling price."""
    run = SourcingRun.standard(spark, data_dir)
    return market.attach_market(run.listings, run.sellable_market).select(
        *OFFER_BARCODE, "asin", "fba_fee", "bb"
    )
