"""A persisted shortlist, refreshed incrementally from market exports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join
from offerprep.operators.market import (
    SNAPSHOT_ORDER,
    clean_market,
    filter_sellable,
    get_latest_snapshots,
)
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import materialize, resolve_output_folder, save_table
from offerprep.storage.tables import KeyedTable

_LISTING_KEY = ["offer_id", "barcode", "asin"]


class StoredShortlist:
    """Persists the offers' listings, the latest snapshot per ASIN, and the resulting sellable listings."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/shortlist", _LISTING_KEY)
        # Snapshots are always written last, so retrying an interrupted run on the same exports gives the same changes.
        self.snapshots = KeyedTable(spark, f"{folder}/snapshots", ["asin"])

    def exists(self) -> bool:
        return self.snapshots.exists()

    def create(self, listings_df: DataFrame, exports_df: DataFrame) -> None:
        """Build and persist the initial shortlist from the given market exports."""
        candidates_df = save_table(
            listings_df.select(*_LISTING_KEY), f"{self.folder}/listings"
        )
        latest_df = get_latest_snapshots(clean_market(exports_df))
        self.table.replace(
            skew_join(candidates_df, filter_sellable(latest_df), "asin").select(
                *_LISTING_KEY, "bb", "fba_fee"
            )
        )
        self.snapshots.replace(latest_df)

    def refresh(self, exports_df: DataFrame) -> DataFrame:
        """Apply new exports and return the listings that 'entered', 'left' or were 'repriced'.

        Changes are detected per ASIN, so only listings of changed ASINs are updated.
        """
        existing_df = self.snapshots.read()
        snapshot_order = F.struct(*SNAPSHOT_ORDER)
        incoming_df = get_latest_snapshots(clean_market(exports_df)).join(
            existing_df.select("asin", snapshot_order.alias("held")), "asin", "left"
        )
        updates_df = materialize(
            incoming_df.filter(
                F.isnull("held") | (snapshot_order > F.col("held"))
            ).drop("held")
        )

        before_df = filter_sellable(existing_df).selectExpr(
            "asin", "bb AS old_bb", "fba_fee AS old_fba_fee"
        )
        after_df = filter_sellable(updates_df).selectExpr(
            "asin", "bb AS new_bb", "fba_fee AS new_fba_fee"
        )
        changed_asins_df = (
            updates_df.select("asin")
            .join(before_df, "asin", "left")
            .join(after_df, "asin", "left")
            .filter(
                "old_bb IS DISTINCT FROM new_bb OR old_fba_fee IS DISTINCT FROM new_fba_fee"
            )
        )
        change_kind = (
            F.when(F.isnull("old_bb"), "entered")
            .when(F.isnull("new_bb"), "left")
            .otherwise("repriced")
        )
        changes_df = skew_join(
            self.spark.read.parquet(f"{self.folder}/listings"), changed_asins_df, "asin"
        ).select(
            *_LISTING_KEY,
            change_kind.alias("change_kind"),
            "old_bb",
            "new_bb",
            "old_fba_fee",
            "new_fba_fee",
        )
        changes_df = save_table(changes_df, f"{self.folder}/changes")

        upserts_df = changes_df.filter("change_kind != 'left'").selectExpr(
            *_LISTING_KEY, "new_bb AS bb", "new_fba_fee AS fba_fee"
        )
        self.table.merge(
            upserts_df, "refresh", delete=changes_df.filter("change_kind = 'left'")
        )
        self.snapshots.merge(updates_df, "refresh")
        return changes_df


def refresh_shortlist_market(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 6, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Persist the shortlist as of the cutoff, apply the later exports, and return the changes."""
    run = SourcingRun.standard(spark, data_dir)
    history_df = run.inputs["market_history"]
    is_before_cutoff = F.col("exported_at") < cutoff
    shortlist = StoredShortlist(
        spark, resolve_output_folder(spark, out_dir, "shortlist")
    )
    if not shortlist.exists():
        shortlist.create(run.listings, history_df.filter(is_before_cutoff))
    return shortlist.refresh(history_df.filter(~is_before_cutoff))
