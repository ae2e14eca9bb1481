"""Jobs that export the barcodes and ASINs to request from the market-data service."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.options import RUN_DATE
from offerprep.plans.run import SourcingRun
from offerprep.sinks.worklists import export_worklist
from offerprep.storage.folders import resolve_output_folder


def candidate_asins(listings: DataFrame) -> DataFrame:
    """Aggregate listings by ASIN, counting distinct offers and barcodes and flagging lookup-only ASINs."""
    return listings.groupBy("asin").agg(
        F.expr("count(DISTINCT offer_id) AS offer_count"),
        F.expr("count(DISTINCT barcode) AS barcode_count"),
        F.expr("bool_and(origin = 'lookup') AS recovered_only"),
    )


def barcode_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a lookup worklist of the offered barcodes missing from the catalog."""
    missing = SourcingRun.standard(spark, data_dir).missing_barcodes
    return export_worklist(
        missing, "barcode", resolve_output_folder(spark, out_dir, "barcode_worklist")
    )


def asin_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the distinct candidate ASINs so their ranks, prices and fees can be requested."""
    candidates = candidate_asins(SourcingRun.standard(spark, data_dir).listings)
    return export_worklist(
        candidates, "asin", resolve_output_folder(spark, out_dir, "asin_worklist")
    )


def market_refresh_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    max_age_days: int = 30,
) -> DataFrame:
    """Export the candidate ASINs whose market data is missing or stale at the start of ``run_date`` (UTC)."""
    run = SourcingRun.standard(spark, data_dir)
    freshness_cutoff = datetime.combine(run_date, time(), timezone.utc) - timedelta(
        days=max_age_days
    )
    latest_exports = run.market.groupBy("asin").agg(
        F.expr("max(exported_at) AS last_exported_at")
    )
    asins_to_refresh = (
        candidate_asins(run.listings)
        .join(latest_exports, "asin", "left")
        .filter(
            F.isnull("last_exported_at")
            | (F.col("last_exported_at") < freshness_cutoff)
        )
        .selectExpr(
            "asin",
            "if(last_exported_at IS NULL, 'absent', 'stale') AS reason",
            "last_exported_at",
            "offer_count",
        )
    )
    return export_worklist(
        asins_to_refresh,
        "asin",
        resolve_output_folder(spark, out_dir, "market_refresh_worklist"),
    )
