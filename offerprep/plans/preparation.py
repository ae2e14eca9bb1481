"""Jobs that expose the intermediate tables of a sourcing run."""

from pyspark.sql import DataFrame, SparkSession

from offerprep.functions.labels import format_stock
from offerprep.functions.text import column
from offerprep.operators.lookup import count_mentions
from offerprep.operators.market import MARKET_VALUES
from offerprep.operators.offers import count_barcodes
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs


def parse_offer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's barcode, price and stock as numbers; malformed values become null."""
    lines = SourcingRun.standard(spark, data_dir).parsed_lines
    return lines.select("offer_id", "row_pos", "barcode", "price", "qty", "qty_open")


def flag_restricted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's brand and flag the lines with a restricted brand."""
    lines = SourcingRun.standard(spark, data_dir).flagged_lines
    return lines.select("offer_id", "row_pos", "brand", "brand_key", "restricted")


def prepare_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out invalid barcodes, restricted brands and low stock, then merge duplicate barcodes per offer."""
    run = SourcingRun.standard(spark, data_dir)
    return run.prepared.select(
        "offer_id",
        "row_pos",
        "barcode",
        "description",
        "price",
        "qty",
        "qty_open",
        format_stock("qty", "qty_open").alias("qty_label"),
        *map(column, run.offer_columns),
        "line_count",
    )


def barcode_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each offer for duplicate barcodes before any filtering."""
    return count_barcodes(SourcingRun.standard(spark, data_dir).parsed_lines)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog with typed barcodes and cleaned ASINs, dropping its stale columns."""
    return SourcingRun.standard(spark, data_dir).catalog


def load_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the code lists in the lookup exports into (barcode, listing) pairs."""
    return count_mentions(Inputs(spark, data_dir)["lookup_listings"])


def screen_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market rows that meet the sales rank threshold and have both a selling price and a fee."""
    return SourcingRun.standard(spark, data_dir).sellable_market.select(
        "asin", *MARKET_VALUES
    )


def resolve_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each offered barcode to its permitted listings in the catalog, falling back to the lookup."""
    return SourcingRun.standard(spark, data_dir).listings
