"""Streaming jobs for market exports, which may contain late and duplicate rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.dates import utc_week
from offerprep.functions.market import has_price_and_fee, sells_well
from offerprep.operators.market import clean_market, get_latest_snapshots
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import resolve_output_folder
from offerprep.storage.tables import KeyedTable
from offerprep.streaming.base import StreamJob
from offerprep.streaming.feeds import replay_as_stream


class UpsertStream(StreamJob):
    """Syncs a keyed table with a streaming aggregate by upserting each micro-batch's changed rows."""

    output_mode = "update"

    def __init__(self, aggregate: DataFrame, key: list[str], folder: str) -> None:
        super().__init__(aggregate, folder)
        self.table = KeyedTable(self.spark, f"{folder}/table", key, aggregate.schema)

    def store(self, batch: DataFrame, label: str) -> None:
        # Do not skip replayed batches: Spark commits the aggregation state only if the batch is consumed.
        self.table.merge(batch, label)

    def read(self) -> DataFrame:
        return self.table.read()


def latest_market_stream(exports: DataFrame, folder: str) -> UpsertStream:
    """Build a job that maintains each listing's latest snapshot with a ``sellable`` flag."""
    latest_snapshots = get_latest_snapshots(clean_market(exports))
    return UpsertStream(
        latest_snapshots.withColumn("sellable", sells_well() & has_price_and_fee()),
        ["asin"],
        folder,
    )


def price_swing_stream(
    exports: DataFrame, folder: str, max_low_high_ratio: Decimal = Decimal("0.8")
) -> UpsertStream:
    """Build a job that flags weeks where a listing's low/high price ratio is at most ``max_low_high_ratio``.

    Later rows can only widen a week's price range, so an alert may be updated but is never retracted.
    """
    prices = (
        clean_market(exports)
        .filter("bb_current > 0")
        .select(
            "snapshot_id",
            "asin",
            utc_week("exported_at").alias("week_start"),
            "bb_current",
        )
    )
    weekly_ranges = (
        prices.dropDuplicates(["snapshot_id"])
        .groupBy("asin", "week_start")
        .agg(
            F.expr("count(*) AS snapshot_count"),
            F.expr("min(bb_current) AS low_price"),
            F.expr("max(bb_current) AS high_price"),
        )
    )
    swings = weekly_ranges.filter(
        F.col("low_price") <= F.col("high_price") * max_low_high_ratio
    )
    return UpsertStream(swings, ["asin", "week_start"], folder)


def stream_market_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each listing's latest market data from the export stream."""
    folder = resolve_output_folder(spark, out_dir, "latest_market_stream")
    return latest_market_stream(
        replay_as_stream(Inputs(spark, data_dir), "market_history", folder), folder
    ).catch_up()


def stream_price_swings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect listings in the export stream whose weekly low price is at least 20% below the weekly high."""
    folder = resolve_output_folder(spark, out_dir, "price_swing_stream")
    return price_swing_stream(
        replay_as_stream(Inputs(spark, data_dir), "market_history", folder), folder
    ).catch_up()
