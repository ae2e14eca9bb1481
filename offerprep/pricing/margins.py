"""Unit margins for shortlisted listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.dates import utc_day
from offerprep.operators.joins import skew_join
from offerprep.operators.sequences import first_per_group, top_per_group
from offerprep.plans.run import SourcingRun
from offerprep.pricing.rates import USD_TYPE, to_usd, with_rate_as_of


def compute_net_proceeds(run: SourcingRun) -> DataFrame:
    """Return each barcode's sellable listings with ``net_usd``, the ASIN's minimum selling price net of fees."""
    net_proceeds = run.sellable_market.groupBy("asin").agg(
        F.expr(f"CAST(min(bb - fba_fee) AS {USD_TYPE}) AS net_usd")
    )
    return skew_join(run.listing_index.select("barcode", "asin"), net_proceeds, "asin")


def listing_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit margin in USD for every shortlisted listing with a positive price.

    Prices are converted at the exchange rate as of the offer's sent date; the margin is null if there
    is no rate. For a listing with multiple market rows, the lowest net proceeds are used.
    """
    run = SourcingRun.standard(spark, data_dir)
    rates = with_rate_as_of(
        run.inputs["offer_files"], utc_day("sent_at"), run.inputs["exchange_rates"]
    )
    priced = skew_join(
        run.prepared.filter("price > 0"),
        rates.select("offer_id", "usd_per_unit"),
        "offer_id",
    )

    price = to_usd("price")
    margin = (F.col("net_usd") - price).cast(USD_TYPE)
    return skew_join(priced, compute_net_proceeds(run), "barcode").select(
        "offer_id",
        "row_pos",
        "asin",
        "barcode",
        "net_usd",
        price.alias("price_usd"),
        margin.alias("margin_usd"),
        F.try_divide(margin.cast("double"), price.cast("double")).alias("roi"),
    )


def top_margin_listings(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each offer's ``top_n`` profitable listings by margin, using the cheapest row per listing."""
    profitable = (
        listing_margins(spark, data_dir).filter("margin_usd > 0").drop("net_usd", "roi")
    )
    cheapest = first_per_group(
        profitable, ["offer_id", "asin"], ["price_usd", "row_pos"]
    )
    top_listings = top_per_group(
        cheapest, ["offer_id"], [F.desc("margin_usd"), "asin"], top_n
    )
    return top_listings.select(
        "offer_id", "place", "asin", "row_pos", "barcode", "margin_usd"
    )
