"""Supplier selection and purchase planning based on the latest prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join
from offerprep.operators.sequences import (
    with_global_measures,
    first_per_group,
    row_number,
    running_sum,
)
from offerprep.options import MIN_STOCK
from offerprep.plans.run import SourcingRun
from offerprep.pricing.margins import compute_net_proceeds
from offerprep.pricing.quotes import get_latest_usd_prices
from offerprep.pricing.rates import USD_TYPE
from offerprep.storage.folders import materialize


def best_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest of the latest quotes for each sellable listing, across all its suppliers and barcodes."""
    run = SourcingRun.standard(spark, data_dir)
    sort_keys = ["price_usd", "supplier_id", "barcode"]
    per_barcode = first_per_group(
        get_latest_usd_prices(run).filter("price_usd > 0"), ["barcode"], sort_keys
    )
    per_listing = first_per_group(
        skew_join(compute_net_proceeds(run), per_barcode, "barcode"),
        ["asin"],
        sort_keys,
    )
    return per_listing.selectExpr(
        "asin",
        "barcode",
        "supplier_id",
        "offer_id",
        "price_usd",
        "net_usd",
        f"CAST(net_usd - price_usd AS {USD_TYPE}) AS margin_usd",
    )


def purchase_plan(
    spark: SparkSession,
    data_dir: str,
    budget_usd: int = 100_000,
    units: int = MIN_STOCK,
) -> DataFrame:
    """Rank profitable listings by ROI and flag those within the budget.

    Each listing is bought from its cheapest source in a quantity of ``units``. ``spent_usd`` is the
    cumulative cost including the current row, so the plan can be reused for any other budget.
    """
    profitable = best_sources(spark, data_dir).filter("margin_usd > 0")
    # Scale to integers before dividing so equal ROIs get identical sort keys and ties are broken by ASIN.
    with_sort_key = materialize(
        profitable.selectExpr(
            "*", "-double(margin_usd * 10000) / double(price_usd * 10000) AS _rank"
        )
    )
    ranked = with_global_measures(
        with_sort_key,
        ["_rank", "asin"],
        place=row_number(),
        unit_costs=running_sum("price_usd"),
    )
    cumulative_cost = (F.col("unit_costs") * units).cast(USD_TYPE)
    return ranked.select(
        "place",
        "asin",
        "barcode",
        "supplier_id",
        "price_usd",
        "margin_usd",
        cumulative_cost.alias("spent_usd"),
        (cumulative_cost <= budget_usd).alias("funded"),
    )
