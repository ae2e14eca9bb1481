"""Backtests of the shortlist rules against subsequent market data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.dates import MICROS_PER_DAY, utc_day
from offerprep.functions.market import sells_well
from offerprep.history.snapshots import shortlist_on_receipt
from offerprep.operators.joins import skew_join
from offerprep.operators.market import clean_market
from offerprep.operators.ranges import aggregate_following
from offerprep.plans.run import SourcingRun
from offerprep.pricing.rates import USD_TYPE, to_usd, with_rate_as_of
from offerprep.storage.folders import materialize

FOLLOW_UP_DAYS = 30


def with_follow_up_metrics(
    shortlist: DataFrame, history: DataFrame, max_rank: int, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Add follow-up metrics to a materialized shortlist with ``asin``, ``received_at`` and an assumed price ``bb``.

    The follow-up window covers the listing's snapshots exported after ``received_at`` and at most
    ``days`` * 24 hours later. Snapshots delivered more than once are deduplicated.

    followup_count, selling_count: number of snapshots in total and within the rank limit.
    mean_price, low_price: mean and minimum current Buy Box price, regardless of rank.
    price_outcome: 'held' if the exact mean is at least ``bb``, else 'fell'; 'unobserved' if there are no prices.
    period_complete: whether the history, across all listings, extends to the end of the window.
    """
    snapshots = clean_market(history).select(
        "snapshot_id",
        "asin",
        F.unix_micros("exported_at").alias("moment"),
        "bb_current",
        sells_well(max_rank).cast("int").alias("sells"),
    )
    last_export = F.lit(snapshots.agg(F.max("moment")).first()[0])
    window_micros = days * MICROS_PER_DAY
    price = F.col("bb_current")
    metrics = aggregate_following(
        shortlist.withColumn("moment", F.unix_micros("received_at")),
        snapshots.distinct(),
        "asin",
        window_micros,
        sums={
            "followup_count": F.lit(1),
            "selling_count": F.col("sells"),
            "priced": price.isNotNull().cast("int"),
            "price_sum": price,
        },
        minima={"low_price": price},
    )
    outcome = "CASE WHEN priced = 0 THEN 'unobserved' WHEN price_sum >= bb * priced THEN 'held' ELSE 'fell' END"
    return metrics.select(
        *shortlist.columns,
        "followup_count",
        "selling_count",
        F.expr("try_divide(double(price_sum), priced) AS mean_price"),
        "low_price",
        F.expr(f"{outcome} AS price_outcome"),
        F.coalesce(F.col("moment") + window_micros <= last_export, F.lit(False)).alias(
            "period_complete"
        ),
    )


def shortlist_backtest(
    spark: SparkSession, data_dir: str, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Report whether listings shortlisted on receipt kept their rank and selling price over the follow-up window."""
    run = SourcingRun.standard(spark, data_dir)
    shortlist = materialize(
        shortlist_on_receipt(run).select(
            "offer_id", "barcode", "asin", "bb", "received_at"
        )
    )
    return with_follow_up_metrics(
        shortlist, run.inputs["market_history"], run.options.max_rank, days
    ).drop("received_at")


def backtest_rank_limits(
    spark: SparkSession, data_dir: str, days: int = FOLLOW_UP_DAYS, steps: int = 10
) -> DataFrame:
    """Report shortlist row counts and outcomes for progressively stricter rank limits.

    The limits are evenly spaced up to the configured limit, and those that match no rows are omitted.
    Only complete follow-up windows are included. A row is ``steady`` if it has follow-up snapshots and
    all pass the configured limit, and ``undercut`` if any price in the window was below the assumed price.
    """
    run = SourcingRun.standard(spark, data_dir)
    shortlist = materialize(
        shortlist_on_receipt(run).select("asin", "bb", "received_at", "rank")
    )
    metrics = with_follow_up_metrics(
        shortlist, run.inputs["market_history"], run.options.max_rank, days
    ).filter("period_complete")
    limits = F.lit(
        [run.options.max_rank * step // steps for step in range(1, steps + 1)]
    )
    within_limit = metrics.withColumn(
        "max_rank", F.explode(F.filter(limits, lambda limit: F.col("rank") < limit))
    )
    return within_limit.groupBy("max_rank").agg(
        F.expr("count(*) AS shortlist_rows"),
        F.expr("count_if(followup_count > 0) AS followed_rows"),
        F.expr(
            "count_if(followup_count > 0 AND selling_count = followup_count) AS steady_rows"
        ),
        F.expr("count_if(price_outcome = 'held') AS held_rows"),
        F.expr("count_if(price_outcome = 'fell') AS fell_rows"),
        F.expr("count_if(low_price < bb) AS undercut_rows"),
    )


def backtest_margins(
    spark: SparkSession, data_dir: str, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Report whether listings that were profitable on receipt could be sold without a loss in the follow-up window.

    The break-even price is the offer's lowest price, converted at the exchange rate on the send date,
    plus the fee as of receipt. ``margin_outcome`` is 'safe' if no later selling price was below break-even,
    'dipped' if some were but the mean was not, 'lost' if the mean was, and 'unobserved' if there are no prices.
    """
    run = SourcingRun.standard(spark, data_dir)
    offers_with_rates = with_rate_as_of(
        run.inputs["offer_files"], utc_day("sent_at"), run.inputs["exchange_rates"]
    )
    prices = (
        run.prepared.filter("price > 0")
        .groupBy("offer_id", "barcode")
        .agg(F.expr("min(price) AS price"))
    )
    costs = skew_join(
        prices,
        offers_with_rates.select("offer_id", "supplier_id", "usd_per_unit"),
        "offer_id",
    )

    key_columns = ["offer_id", "supplier_id", "barcode", "asin"]
    break_even = (to_usd("price") + F.col("fba_fee")).cast(USD_TYPE)
    margins = skew_join(
        shortlist_on_receipt(run), costs, ["offer_id", "barcode"]
    ).select(
        *key_columns,
        "received_at",
        (F.col("bb") - break_even).alias("expected_margin_usd"),
        break_even.alias("bb"),
    )
    profitable = materialize(margins.filter("expected_margin_usd > 0"))
    return with_follow_up_metrics(
        profitable, run.inputs["market_history"], run.options.max_rank, days
    ).selectExpr(
        *key_columns,
        "bb AS break_even_usd",
        "expected_margin_usd",
        "low_price - bb AS worst_margin_usd",
        """CASE WHEN low_price IS NULL THEN 'unobserved' WHEN low_price >= bb THEN 'safe'
                WHEN price_outcome = 'held' THEN 'dipped' ELSE 'lost' END AS margin_outcome""",
        "period_complete",
    )
