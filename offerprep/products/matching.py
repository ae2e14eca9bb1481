"""Similarity matching for records that have no common join key."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import tokens
from offerprep.operators.joins import shuffle_join, skew_join
from offerprep.operators.offers import filter_valid_barcodes
from offerprep.operators.similarity import find_best_matches, find_similar_sets
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import materialize


def assortments(run: SourcingRun) -> DataFrame:
    """Return each supplier's distinct barcodes across all offers, regardless of brand or stock."""
    suppliers = run.inputs["offer_files"].select("offer_id", "supplier_id")
    lines = skew_join(filter_valid_barcodes(run.parsed_lines), suppliers, "offer_id")
    return lines.select("supplier_id", "barcode").distinct()


def similar_suppliers(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find all supplier pairs with similar assortments, which suggests they resell the same stock."""
    members = materialize(
        assortments(SourcingRun.standard(spark, data_dir)).toDF("set_id", "member")
    )
    return find_similar_sets(members, threshold).toDF(
        "supplier_a", "supplier_b", "shared_barcodes", "similarity"
    )


def match_uncoded_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Suggest the catalog product with the most similar name for each line without a valid barcode."""
    run = SourcingRun.standard(spark, data_dir)
    uncoded_lines = run.parsed_lines.filter(
        "barcode IS NULL AND description IS NOT NULL"
    )
    tokenized_lines = uncoded_lines.select(
        "offer_id", "row_pos", F.sort_array(tokens("description")).alias("tokens")
    )
    # Key lines by token hash so that each distinct token set is matched only once.
    lines = materialize(
        tokenized_lines.withColumn(
            "id", F.unhex(F.sha2(F.array_join("tokens", " "), 256))
        )
    )
    valid_catalog = run.catalog.filter("barcode IS NOT NULL AND sku IS NOT NULL")
    products = materialize(
        valid_catalog.select("catalog_row", "barcode", tokens("sku").alias("tokens"))
    )
    product_tokens = products.selectExpr("catalog_row AS id", "tokens")

    matches = find_best_matches(
        lines.select("id", "tokens").distinct(), product_tokens, threshold
    )
    matched_df = shuffle_join(
        matches.withColumnRenamed("target", "catalog_row"),
        products.select("catalog_row", "barcode"),
        "catalog_row",
    )
    return shuffle_join(lines, matched_df, "id").select(
        "offer_id", "row_pos", "catalog_row", "barcode", "similarity"
    )
