"""Jobs that build, publish and export sourcing reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.labels import NO_PRICE
from offerprep.options import CATALOG_ONLY, RUN_DATE, STANDARD, Options
from offerprep.plans.run import SourcingRun
from offerprep.sinks.reports import ReportStore
from offerprep.sinks.workbooks import export_workbooks, read_exported_workbooks
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize, resolve_output_folder, save_table


def sourcing_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each offer's permitted, sellable listings with stock, price, fee and Buy Box price."""
    report = SourcingRun.standard(spark, data_dir).report
    return save_table(
        report, resolve_output_folder(spark, out_dir, "sourcing_report") + "/report"
    )


def sourcing_report_catalog_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the report from catalog listings only; requires no brand restrictions or lookup data."""
    report = SourcingRun(Inputs(spark, data_dir), CATALOG_ONLY).report
    return save_table(
        report, resolve_output_folder(spark, out_dir, "catalog_only_report") + "/report"
    )


def sourcing_report_own_options(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    defaults: Options = Options(),
) -> DataFrame:
    """Build the report using the threshold and flag overrides set by each offer's analyst."""
    report = SourcingRun(Inputs(spark, data_dir), defaults, own_options=True).report
    return save_table(
        report, resolve_output_folder(spark, out_dir, "own_options_report") + "/report"
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a catalog-only report for every offer, then the full report for offers with ``drop_restricted``.

    Returns each offer's dated report name and its final counts of rows, distinct ASINs and unpriced rows.
    """
    store = ReportStore(
        spark, resolve_output_folder(spark, out_dir, "published_reports")
    )
    inputs = Inputs(spark, data_dir)
    store.publish(
        SourcingRun(inputs, CATALOG_ONLY).report, inputs["offer_files"], run_date
    )
    full_report_offers = inputs["offer_files"].filter("drop_restricted")
    store.publish(
        SourcingRun(inputs.replacing(offer_files=full_report_offers), STANDARD).report,
        full_report_offers,
        run_date,
    )

    counts = (
        store.read()
        .groupBy("offer_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT asin) AS asin_count"),
            F.count_if(F.col("price") == NO_PRICE).alias("unpriced_rows"),
        )
    )
    return (
        store.index.read()
        .select("offer_id", "dated_name")
        .join(counts, "offer_id", "left")
        .fillna(0)
    )


def export_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export a report workbook for every offer, including offers with an empty report."""
    run = SourcingRun.standard(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "report_workbooks")
    return read_exported_workbooks(
        export_workbooks(
            materialize(run.report), run.inputs["offer_files"], run_date, folder
        ),
        folder,
    )
