"""Data quality audits for the catalog and the lookup exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import nullify_null_words
from offerprep.operators.joins import skew_join
from offerprep.operators.lookup import lookup_pairs
from offerprep.plans.run import SourcingRun


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (barcode, ASIN) catalog pairs and any flag or SKU conflicts hidden by keeping the first row."""
    catalog = SourcingRun.standard(spark, data_dir).catalog.dropna(
        subset=["barcode", "asin"]
    )
    pairs = catalog.groupBy("barcode", "asin").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(catalog_row) AS first_row"),
        F.expr("min_by(prohibited <=> 1, catalog_row) AS first_prohibited"),
        F.expr(
            "bool_or(prohibited <=> 1) AND NOT bool_and(prohibited <=> 1) AS flag_conflict"
        ),
        F.expr("count(DISTINCT sku) AS sku_count"),
    )
    return pairs.filter("row_count > 1")


def prohibited_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that appear in the report even though another catalog row prohibits their ASIN."""
    run = SourcingRun.standard(spark, data_dir)
    prohibited = (
        run.catalog.filter("prohibited = 1")
        .groupBy("asin", "barcode")
        .agg(F.expr("min(catalog_row) AS own_ban"))
    )
    prohibited_sellable = (
        prohibited.groupBy("asin")
        .agg(F.expr("min(own_ban) AS prohibiting_row"))
        .join(run.sellable_market.select("asin").distinct(), "asin")
    )
    offer_counts = run.offered_barcodes.groupBy("barcode").agg(
        F.expr("count(*) AS offer_count")
    )
    leaks = skew_join(
        skew_join(run.listing_index, prohibited_sellable, "asin"),
        offer_counts,
        "barcode",
    )
    return leaks.join(prohibited, ["asin", "barcode"], "left").selectExpr(
        "barcode",
        "asin",
        "origin",
        "prohibiting_row",
        "own_ban IS NOT NULL AS same_barcode",
        "offer_count",
    )


def hidden_upc_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UPC matches that the lookup misses because the EAN cell takes precedence."""
    run = SourcingRun.standard(spark, data_dir)
    upc_pairs = lookup_pairs(
        run.inputs["lookup_listings"], nullify_null_words("upc_codes")
    )
    upc_only_pairs = upc_pairs.join(run.lookup_pairs, ["barcode", "asin"], "left_anti")
    resolved = run.lookup_pairs.selectExpr("barcode", "true AS resolved").distinct()
    missing = run.missing_barcodes.join(resolved, "barcode", "left")
    return skew_join(upc_only_pairs, missing, "barcode").selectExpr(
        "barcode", "asin", "offer_count", "resolved IS NULL AS otherwise_unresolved"
    )
