"""Extract each offer's price per barcode and compare the resulting quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join
from offerprep.operators.offers import OFFER_BARCODE
from offerprep.operators.sequences import (
    OrderedGroups,
    group_sum,
    last_per_group,
    running_sum,
    top_per_group,
)
from offerprep.plans.run import SourcingRun
from offerprep.pricing.rates import to_usd, with_latest_rate
from offerprep.storage.folders import materialize, resolve_output_folder, save_table

SUPPLIER_BARCODE = ["supplier_id", "barcode"]
OFFER_ORDER = ["sent_at", "offer_id"]
QUOTE_COLUMNS = [*SUPPLIER_BARCODE, "price", "currency", "offer_id", "sent_at"]


def extract_quotes(run: SourcingRun) -> DataFrame:
    """Return the lowest positive price per offer and barcode among the prepared rows.

    A merged row takes the minimum price of its lines, so it yields no quote if any line is priced at zero.
    """
    min_price = F.expr("min(price) FILTER (WHERE has_stock OR price > 0) AS price")
    prices = run.kept_lines.groupBy(*OFFER_BARCODE).agg(min_price).filter("price > 0")
    offers = run.inputs["offer_files"].select(
        "offer_id", "supplier_id", "currency", "sent_at", "received_at"
    )
    return skew_join(prices, offers, "offer_id")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the most recently sent quote per supplier and barcode, regardless of arrival time."""
    return last_per_group(quotes.select(*QUOTE_COLUMNS), SUPPLIER_BARCODE, OFFER_ORDER)


def get_latest_usd_prices(run: SourcingRun) -> DataFrame:
    """Convert the latest quotes to USD at the latest rates, dropping those whose currency has no rate."""
    quotes_with_rates = with_latest_rate(
        get_latest_quotes(extract_quotes(run)), run.inputs["exchange_rates"]
    )
    return quotes_with_rates.select(
        *SUPPLIER_BARCODE, "offer_id", to_usd("price").alias("price_usd")
    )


def cheapest_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's cheapest and second-cheapest suppliers by latest USD price."""
    prices = materialize(get_latest_usd_prices(SourcingRun.standard(spark, data_dir)))
    cheapest_two = (
        top_per_group(prices, ["barcode"], ["price_usd", "supplier_id"], 2)
        .groupBy("barcode")
        .agg(
            *[
                F.expr(f"min_by({name}, place) AS {name}")
                for name in ("supplier_id", "offer_id", "price_usd")
            ],
            *[
                F.expr(f"min({name}) FILTER (WHERE place = 2) AS next_{name}")
                for name in ("supplier_id", "price_usd")
            ],
        )
    )
    return cheapest_two.join(
        prices.groupBy("barcode").agg(F.expr("count(*) AS supplier_count")), "barcode"
    )


def supplier_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the price history per supplier and barcode as validity intervals (SCD Type 2)."""
    quotes = materialize(
        extract_quotes(SourcingRun.standard(spark, data_dir)).select(*QUOTE_COLUMNS)
    )
    versions = OrderedGroups(quotes, SUPPLIER_BARCODE, OFFER_ORDER).runs(
        quotes, ["price", "currency"]
    )
    history = versions.withColumnsRenamed(
        {
            "run_no": "version_no",
            "run_from": "valid_from",
            "run_to": "valid_to",
            "row_count": "quote_count",
        }
    )
    return save_table(
        history, resolve_output_folder(spark, out_dir, "price_history") + "/history"
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 3, min_quotes: int = 5
) -> DataFrame:
    """Flag quotes far from their product's exact median, such as per-dozen prices or misplaced decimal separators."""
    group_keys = ["barcode", "currency"]
    quotes = extract_quotes(SourcingRun.standard(spark, data_dir)).filter(
        "currency IS NOT NULL"
    )
    quotes = materialize(quotes.select("offer_id", *group_keys, "price"))
    cumulative_counts = OrderedGroups(quotes, group_keys, ["price"]).annotate(
        quotes.groupBy(*group_keys, "price").count(),
        up_to=running_sum("count"),
        quote_count=group_sum("count"),
    )
    medians = (
        cumulative_counts.filter(F.col("quote_count") >= min_quotes)
        .filter("(quote_count + 1) DIV 2 BETWEEN up_to - count + 1 AND up_to")
        .selectExpr(*group_keys, "price AS median_price", "quote_count")
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    classified_quotes = skew_join(quotes, medians, group_keys).select(
        "offer_id",
        *group_keys,
        "price",
        "median_price",
        "quote_count",
        direction.alias("direction"),
    )
    return classified_quotes.filter("direction IS NOT NULL")
