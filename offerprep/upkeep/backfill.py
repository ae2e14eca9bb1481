"""Backfill a stored report with matches from later lookup exports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import column
from offerprep.operators.joins import skew_join
from offerprep.operators.listings import find_missing_barcodes
from offerprep.options import STANDARD
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize, resolve_output_folder, save_table
from offerprep.storage.tables import KeyedTable


class BackfilledReport:
    """A stored report, together with the prepared rows that had no catalog match."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/report", ["offer_id", "barcode", "asin"]
        )
        self._unmatched = f"{folder}/unmatched"

    def create(self, run: SourcingRun) -> None:
        """Write the initial report and save the unmatched rows for later backfills."""
        prepared = materialize(run.prepared)
        save_table(find_missing_barcodes(prepared, run.catalog), self._unmatched)
        self.table.replace(
            run.report_of(prepared, run.sellable_listings).withColumn(
                "backfilled", F.lit(False)
            )
        )

    def backfill(self, run: SourcingRun) -> None:
        """Merge in the rows newly matched by the run's lookup exports, without rerunning offer preparation."""
        unmatched = self.table.spark.read.parquet(self._unmatched)
        matched = run.report_of(
            unmatched, run.sellable_listings.filter("origin = 'lookup'")
        )
        existing_keys = self.table.read().select(*self.table.key).distinct()
        new_rows = skew_join(matched, existing_keys, self.table.key, "left_anti")
        self.table.merge(
            new_rows.select(
                *map(column, matched.columns), F.lit(True).alias("backfilled")
            ),
            "backfill",
        )


def backfill_report_after_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the report using lookup exports from before the cutoff, then backfill it from the later exports."""
    inputs = Inputs(spark, data_dir)
    lookup = inputs["lookup_listings"]
    is_before_cutoff = F.col("exported_at") < cutoff
    report = BackfilledReport(
        spark, resolve_output_folder(spark, out_dir, "backfilled_report")
    )
    if not report.table.exists():
        report.create(
            SourcingRun(
                inputs.replacing(lookup_listings=lookup.filter(is_before_cutoff)),
                STANDARD,
            )
        )
    report.backfill(
        SourcingRun(
            inputs.replacing(lookup_listings=lookup.filter(~is_before_cutoff)), STANDARD
        )
    )
    return report.table.read().select(
        "offer_id",
        "row_pos",
        "barcode",
        "asin",
        "description",
        "qnty",
        "price",
        "fba_fee",
        "bb",
        "backfilled",
    )
