"""Audits that explain why offer lines are included in or excluded from the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.dates import utc_month
from offerprep.functions.market import has_price_and_fee, sells_well
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.offers import has_enough_stock
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import materialize

# Outcomes for a known barcode, in funnel order. A barcode takes the furthest outcome among its listings.
_OUTCOME_ORDER = (
    "no_permitted_listing",
    "no_market_data",
    "slow_seller",
    "incomplete_market",
    "reported",
)

_FUNNEL_STEPS = {
    "bad_barcode_lines": ["bad_barcode"],
    "restricted_lines": ["restricted"],
    "low_stock_lines": ["low_stock"],
    "unlisted_lines": ["unmatched", "no_permitted_listing"],
    "market_lines": ["no_market_data", "slow_seller", "incomplete_market"],
    "reported_lines": ["reported"],
}


def explain_lines(run: SourcingRun) -> DataFrame:
    """Return each line's barcode and ``outcome``: the first rule it fails, or 'reported'."""
    step_index = _OUTCOME_ORDER.index
    market_step = (
        F.when(~sells_well(run.options.max_rank), step_index("slow_seller"))
        .when(~has_price_and_fee(), step_index("incomplete_market"))
        .otherwise(step_index("reported"))
    )
    per_asin = run.market.groupBy("asin").agg(F.max(market_step).alias("step"))
    listing_steps = skew_join(run.listing_index, per_asin, "asin", "left").select(
        "barcode", "step"
    )
    catalog_steps = run.catalog.select(
        "barcode", F.lit(step_index("no_permitted_listing")).alias("step")
    )
    per_barcode = (
        stack(
            listing_steps.fillna({"step": step_index("no_market_data")}), catalog_steps
        )
        .groupBy("barcode")
        .agg(F.get(F.lit(list(_OUTCOME_ORDER)), F.max("step")).alias("furthest"))
    )
    outcome = (
        F.when(F.isnull("barcode"), "bad_barcode")
        .when(F.col("restricted"), "restricted")
        .when(~has_enough_stock(run.options.min_stock), "low_stock")
        .otherwise(F.coalesce("furthest", F.lit("unmatched")))
    )
    lines = skew_join(run.flagged_lines, per_barcode, "barcode", "left")
    return lines.select("offer_id", "row_pos", "barcode", outcome.alias("outcome"))


def line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each supplier line was included in or excluded from the report."""
    return explain_lines(SourcingRun.standard(spark, data_dir))


def supplier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped at each funnel step by supplier and month, with subtotals and a grand total."""
    run = SourcingRun.standard(spark, data_dir)
    group_cols = ["supplier_id", "sent_month"]
    offers = run.inputs["offer_files"].select(
        "offer_id", "supplier_id", utc_month("sent_at").alias("sent_month")
    )
    reported_barcode = F.expr("if(outcome = 'reported', barcode, NULL) AS barcode")
    outcome_counts = materialize(
        explain_lines(run).groupBy("offer_id", "outcome", reported_barcode).count()
    )

    step_aggs = [
        F.sum(F.when(F.col("outcome").isin(outcomes), F.col("count"))).alias(name)
        for name, outcomes in _FUNNEL_STEPS.items()
    ]
    per_offer = outcome_counts.groupBy("offer_id").agg(
        F.expr("1 AS offer_count"), F.expr("sum(count) AS line_count"), *step_aggs
    )
    sum_cols = ["offer_count", "line_count", *_FUNNEL_STEPS]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'supplier' ELSE 'all' END AS grain"
    )
    line_counts = (
        per_offer.join(offers, "offer_id")
        .rollup(*group_cols)
        .agg(grain, *[F.sum(name).alias(name) for name in sum_cols])
    )
    barcode_counts = (
        skew_join(outcome_counts.filter("barcode IS NOT NULL"), offers, "offer_id")
        .rollup(*group_cols)
        .agg(grain, F.expr("count(DISTINCT barcode) AS reported_barcodes"))
    )
    # A rollup over empty input has no grand total, so add a placeholder row.
    placeholder_row = spark.range(1, numPartitions=1).selectExpr("'all' AS grain")
    total_aggs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*sum_cols, "reported_barcodes")
    ]
    funnel = (
        stack(line_counts, barcode_counts, placeholder_row)
        .groupBy("grain", *group_cols)
        .agg(*total_aggs)
    )
    return funnel.withColumn(
        "reported_share", F.try_divide("reported_lines", "line_count")
    )
