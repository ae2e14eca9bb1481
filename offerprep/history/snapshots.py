"""Time series analysis of listing snapshots. Listings with many snapshots are split across tasks to avoid skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.dates import add_days
from offerprep.functions.market import buy_box_floor, has_price_and_fee, sells_well
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.market import SNAPSHOT_ORDER, clean_market
from offerprep.operators.sequences import OrderedGroups, last_non_null, running_sum
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize

_TRAILING_DAYS = (30, 90)


def rank_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each listing stayed inside or outside the rank limit, to identify consistent sellers."""
    history = clean_market(Inputs(spark, data_dir)["market_history"])
    snapshots = history.select(
        "asin", *SNAPSHOT_ORDER, sells_well().alias("sells_well")
    ).distinct()
    return (
        OrderedGroups(history, ["asin"], SNAPSHOT_ORDER)
        .runs(snapshots, ["sells_well"])
        .withColumnsRenamed(
            {
                "run_no": "spell_no",
                "run_from": "started_at",
                "run_to": "ended_at",
                "row_count": "snapshot_count",
            }
        )
    )


def market_trailing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each listing's trailing 30- and 90-day average Buy Box price at every snapshot.

    Each price is added to running totals at export time and subtracted 30 and 90 days later. Unlike
    a sliding window frame, the cost per row is constant regardless of the number of snapshots in the window.
    """
    history = clean_market(Inputs(spark, data_dir)["market_history"])
    history = history.select("asin", *SNAPSHOT_ORDER, "bb_current")

    def expand_to_events(snapshots: DataFrame) -> DataFrame:
        # The event with a null delay reads the totals. It sorts after all updates with the same timestamp.
        events = snapshots.withColumn(
            "delay", F.explode(F.lit([None, 0, *_TRAILING_DAYS]))
        )
        return events.filter("delay IS NULL OR bb_current IS NOT NULL").withColumns(
            {
                "moment": add_days("exported_at", F.zeroifnull("delay")),
                "reads": F.isnull("delay"),
            }
        )

    totals = {}
    for days in _TRAILING_DAYS:
        count_delta = F.expr(f"CASE delay WHEN 0 THEN 1 WHEN {days} THEN -1 ELSE 0 END")
        sum_delta = F.expr(
            f"CASE delay WHEN 0 THEN bb_current WHEN {days} THEN -bb_current ELSE 0 END"
        )
        totals |= {
            f"priced_{days}": running_sum(count_delta),
            f"sum_{days}": running_sum(sum_delta),
        }
    timelines = OrderedGroups(
        expand_to_events(history), ["asin"], ["moment", "reads", "snapshot_id"]
    )
    averages = (
        timelines.annotate_expanded(history, expand_to_events, **totals)
        .filter("reads")
        .withColumns(
            {
                f"own_avg{days}": F.try_divide(
                    F.col(f"sum_{days}").cast("double"), f"priced_{days}"
                )
                for days in _TRAILING_DAYS
            }
        )
    )
    return averages.select(
        "snapshot_id",
        "asin",
        "exported_at",
        "priced_30",
        "priced_90",
        "own_avg30",
        "own_avg90",
        buy_box_floor(
            F.col("bb_current").cast("double"), "own_avg30", "own_avg90"
        ).alias("own_bb"),
    )


def report_as_of_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each offer's shortlist using market data as of the time the offer was received."""
    return shortlist_on_receipt(SourcingRun.standard(spark, data_dir)).drop(
        "received_at", "rank"
    )


def shortlist_on_receipt(run: SourcingRun) -> DataFrame:
    """Return listings sellable as of their offer's ``received_at``, with the matching snapshot and its worse ``rank``.

    Performs an as-of join by unioning listings and snapshots into one timeline per ASIN and forward-filling
    the latest snapshot. If that snapshot fails the market checks, there is no fallback to an older one.
    """
    snapshots = clean_market(run.inputs["market_history"]).select(
        "asin",
        *SNAPSHOT_ORDER,
        "bb",
        "fba_fee",
        F.greatest("rank_current", "rank_avg30").alias("rank"),
        (sells_well(run.options.max_rank) & has_price_and_fee()).alias("sellable"),
    )
    export_events = snapshots.distinct().selectExpr(
        "asin",
        "exported_at AS moment",
        "false AS asks",
        "snapshot_id AS id",
        "0L AS barcode",
        "struct(snapshot_id, exported_at, bb, fba_fee, rank, sellable) AS snapshot",
    )
    receipts = run.inputs["offer_files"].select("offer_id", "received_at")
    receipt_events = skew_join(run.listings, receipts, "offer_id").selectExpr(
        "asin", "received_at AS moment", "true AS asks", "offer_id AS id", "barcode"
    )
    events = materialize(stack(export_events, receipt_events))
    forward_filled = OrderedGroups(
        events, ["asin"], ["moment", "asks", "id", "barcode"]
    ).annotate(events, latest=last_non_null("snapshot"))
    sellable = forward_filled.filter("asks AND latest.sellable")
    return sellable.selectExpr(
        "id AS offer_id", "barcode", "asin", "latest.*", "moment AS received_at"
    ).drop("sellable")
