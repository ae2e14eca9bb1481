"""Approximate assortment sizes (HyperLogLog) and price quantiles (KLL)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.cells import MONEY_TYPE
from offerprep.functions.dates import utc_month
from offerprep.operators.brands import derive_brands
from offerprep.operators.joins import skew_join
from offerprep.operators.offers import filter_valid_barcodes
from offerprep.operators.tuning import pushdown_barrier
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import resolve_output_folder, save_table

# HyperLogLog with 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.2% at 99% confidence.
_KLL_SIZE = 2_000
_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def build_monthly_sketches(run: SourcingRun) -> DataFrame:
    """Count lines with a valid barcode and build an HLL sketch of their ``barcodes`` per supplier and month."""
    offers = run.inputs["offer_files"].select(
        "offer_id", "supplier_id", utc_month("sent_at").alias("sent_month")
    )
    lines = skew_join(filter_valid_barcodes(run.parsed_lines), offers, "offer_id")
    return lines.groupBy("supplier_id", "sent_month").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("barcode", _REGISTER_BITS).alias("barcodes"),
    )


def merge_assortment_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Aggregate line counts and distinct barcode estimates by supplier-month, supplier, month and overall."""
    return (
        monthly_sketches.cube("supplier_id", "sent_month")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'supplier_month', 'supplier', 'month', 'all') AS grain"
            ),
            F.expr("sum(line_count) AS line_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(barcodes)) AS barcode_estimate"),
        )
        .select("grain", "supplier_id", "sent_month", "line_count", "barcode_estimate")
    )


def approx_assortment_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct products offered at four grains from stored monthly sketches."""
    monthly_sketches = build_monthly_sketches(SourcingRun.standard(spark, data_dir))
    return merge_assortment_sketches(
        save_table(
            monthly_sketches,
            resolve_output_folder(spark, out_dir, "assortments") + "/monthly",
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per brand and currency."""
    run = SourcingRun.standard(spark, data_dir)
    currencies = run.inputs["offer_files"].select("offer_id", "currency").dropna()
    branded_lines = derive_brands(run.lines).withColumn(
        "price", pushdown_barrier(F.col("price"))
    )
    lines = skew_join(branded_lines, currencies, "offer_id").filter(
        "price > 0 AND brand_key IS NOT NULL"
    )
    # Scale prices by 10,000 to integers so that each estimate exactly matches an input price.
    price_stats = lines.groupBy("brand_key", "currency").agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(price) AS min_price"),
        F.expr("max(price) AS max_price"),
        F.kll_sketch_get_quantile_bigint(
            F.kll_sketch_agg_bigint((F.col("price") * 10_000).cast("long"), _KLL_SIZE),
            F.lit(list(_PERCENTILES.values())),
        ).alias("estimates"),
    )
    percentile_columns = {
        name: (F.get("estimates", i).cast("decimal(18,0)") / 10_000).cast(MONEY_TYPE)
        for i, name in enumerate(_PERCENTILES)
    }
    return price_stats.withColumns(percentile_columns).drop("estimates")
