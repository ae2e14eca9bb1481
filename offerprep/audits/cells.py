"""Data quality audits for supplier-entered cell values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.cells import (
    parse_barcode,
    parse_price,
    parse_size_ml,
    parse_stock,
)
from offerprep.operators.catalog import known_barcodes
from offerprep.operators.joins import skew_join
from offerprep.operators.listings import find_missing_barcodes, permitted_listings
from offerprep.operators.offers import filter_valid_barcodes
from offerprep.operators.tuning import pushdown_barrier, repartition_small_scan
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize_with_metrics

MAX_BARCODE_DIGITS = 14


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid barcode, price and stock cells per supplier, with the most frequent invalid value."""
    inputs = Inputs(spark, data_dir)
    offers = inputs["offer_files"].select("offer_id", "supplier_id", "has_stock")
    parsed = {
        "barcode": parse_barcode("barcode"),
        "price": parse_price("price"),
        "qnty": parse_stock("qnty")[0],
    }
    field_checks = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.isnull(name).alias("is_null"),
            F.when(value.isNull(), F.col(name)).alias("unusable"),
        )
        for name, value in parsed.items()
    ]
    value_counts = (
        skew_join(
            repartition_small_scan(inputs["offer_lines"], "offer_id", "row_pos"),
            offers,
            "offer_id",
        )
        .select("supplier_id", "has_stock", F.inline(F.array(*field_checks)))
        .filter("has_stock OR field_name != 'qnty'")
        .groupBy("supplier_id", "field_name", "is_null", "unusable")
        .count()
    )
    return value_counts.groupBy("supplier_id", "field_name").agg(
        F.expr("sum(count) AS cell_count"),
        F.expr("sum(if(is_null, count, 0)) AS null_cells"),
        F.expr("sum(if(unusable IS NULL, 0, count)) AS unusable_cells"),
        F.expr(
            "min_by(unusable, if(unusable IS NULL, NULL, struct(-count, unusable))) AS top_unusable"
        ),
        F.expr("max(if(unusable IS NULL, 0, count)) AS top_unusable_count"),
    )


def with_correct_check_digit(barcode_col: str) -> Column:
    """Return the barcode with its GS1 check digit recomputed, or null if it is out of range."""
    weighted_sum = " + ".join(
        f"{3 if position % 2 else 1} * ({barcode_col} DIV {10 ** position} % 10)"
        for position in range(1, MAX_BARCODE_DIGITS)
    )
    in_range = F.col(barcode_col).between(0, 10**MAX_BARCODE_DIGITS - 1)
    return F.when(
        in_range, F.expr(f"{barcode_col} DIV 10 * 10 + pmod(-({weighted_sum}), 10)")
    )


def barcode_check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid barcodes in offers and flag whether the corrected barcode is in the catalog."""
    run = SourcingRun.standard(spark, data_dir)
    invalid_barcodes = (
        filter_valid_barcodes(run.parsed_lines)
        .withColumn("corrected", with_correct_check_digit("barcode"))
        .filter("corrected IS DISTINCT FROM barcode")
        .groupBy("barcode", "corrected")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT offer_id) AS offer_count"),
        )
    )
    catalog_barcodes = known_barcodes(run.catalog).selectExpr(
        "barcode AS corrected", "true AS known"
    )
    return skew_join(
        invalid_barcodes, catalog_barcodes, "corrected", "left"
    ).selectExpr(
        "barcode",
        "if(corrected IS NULL, 'out_of_range', 'check_digit') AS problem",
        "corrected",
        "known IS TRUE AS corrected_in_catalog",
        "line_count",
        "offer_count",
    )


def frequent_missing_barcodes(
    spark: SparkSession, data_dir: str, one_in_n: int = 1_000
) -> DataFrame:
    """Find the most frequent missing barcodes, to prioritize adding them to the catalog.

    A barcode qualifies if it accounts for at least 1 / ``one_in_n`` of the unmatched lines.
    Counts are exact: with map-side partial aggregation, a sketch would save little.
    """
    run = SourcingRun.standard(spark, data_dir)
    counts = (
        filter_valid_barcodes(run.parsed_lines)
        .groupBy("barcode")
        .agg(F.expr("count(*) AS line_estimate"))
    )
    missing, metrics = materialize_with_metrics(
        find_missing_barcodes(counts, run.catalog), lines=F.sum("line_estimate")
    )
    with_total = missing.withColumn("total_lines", F.lit(metrics["lines"]).cast("long"))
    return with_total.filter(F.col("line_estimate") * one_in_n >= F.col("total_lines"))


def size_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcode matches where the supplier's bottle size differs from the catalog's."""
    run = SourcingRun.standard(spark, data_dir)
    with_size = run.prepared.withColumn(
        "offered_ml", pushdown_barrier(parse_size_ml("description"))
    )
    listings = permitted_listings(
        run.catalog.select("catalog_row", "barcode", "asin", "prohibited", "size_ml")
    )
    mismatches = skew_join(with_size, listings, "barcode").filter(
        "offered_ml != size_ml"
    )
    return mismatches.select(
        "offer_id", "row_pos", "asin", "barcode", "offered_ml", "size_ml"
    )
