"""Standalone steps for cleaning offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators import brands, offers
from offerprep.plans.run import SourcingRun


def filter_valid_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer lines with a valid barcode."""
    lines = SourcingRun.standard(spark, data_dir).parsed_lines
    return offers.filter_valid_barcodes(lines).select("offer_id", "row_pos", "barcode")


def effective_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active brand restriction with counts of the lines it drops and the lines exempted from it."""
    run = SourcingRun.standard(spark, data_dir)
    counts = run.flagged_lines.groupBy(F.col("brand_key").alias("brand")).agg(
        F.expr("count_if(restricted) AS dropped_lines"),
        F.expr("count_if(NOT restricted) AS spared_lines"),
    )
    return run.restrictions.join(counts, "brand", "left").fillna(0)


def exclude_restricted_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out offer lines with a restricted brand."""
    run = SourcingRun.standard(spark, data_dir)
    return brands.exclude_restricted_brands(run.lines, run.restrictions).select(
        "offer_id", "row_pos", "brand"
    )


def filter_min_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer lines whose stock meets the minimum or is unknown."""
    lines = SourcingRun.standard(spark, data_dir).lines
    return offers.filter_min_stock(lines).select(
        "offer_id", "row_pos", "has_stock", "qty"
    )


def consolidate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate barcodes within each offer, without filtering on brand or stock."""
    lines = offers.filter_valid_barcodes(SourcingRun.standard(spark, data_dir).lines)
    return offers.consolidate_offers(lines).drop("has_stock")


def first_line_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line per offer and barcode, which supplies the additional columns."""
    lines = offers.filter_valid_barcodes(
        SourcingRun.standard(spark, data_dir).parsed_lines
    )
    return offers.first_line_per_barcode(
        lines.drop("price", "qty", "qty_open", "loaded_at")
    )
