"""Standalone steps for reading offer files and for building and exporting reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators import joins, report
from offerprep.operators.listings import permitted_listings
from offerprep.operators.tuning import repartition_small_scan
from offerprep.options import RUN_DATE
from offerprep.plans.run import SourcingRun
from offerprep.sinks import reports, workbooks, worklists
from offerprep.sources import workbooks as supplier_workbooks
from offerprep.sources.aliases import build_alias_table
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize, resolve_output_folder

_ROW_KEY_COLUMNS = ["offer_id", "row_pos", "barcode", "asin"]


def scan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read offer lines from the archived workbooks using only the built-in header aliases."""
    files = repartition_small_scan(
        Inputs(spark, data_dir)["offer_workbooks"], "workbook_id"
    )
    return supplier_workbooks.scan_offers(files, build_alias_table(spark)).lines.drop(
        "extra_cells"
    )


def resolve_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand and notes after resolving column name collisions between the catalog and the offer."""
    run = SourcingRun.standard(spark, data_dir)
    joined = joins.resolve_collisions(
        permitted_listings(run.catalog), run.prepared, ["barcode"]
    )
    return joined.select(*_ROW_KEY_COLUMNS, "brand", "notes")


def attach_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the supplier's price and stock to every listing, without applying market filters."""
    run = SourcingRun.standard(spark, data_dir)
    return report.attach_offer(run.listing_index, run.prepared).select(
        *_ROW_KEY_COLUMNS, "origin", "price", "qty", "qty_open"
    )


def backfill_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfilled report description for each offer's listings."""
    run = SourcingRun.standard(spark, data_dir)
    rows = report.attach_offer(
        run.listing_index, report.propagate_first_description(materialize(run.prepared))
    )
    return report.backfill_description(rows).select(*_ROW_KEY_COLUMNS, "description")


def layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the report layout to the shortlist, using the supplier's text and no pass-through columns."""
    run = SourcingRun.standard(spark, data_dir)
    return report.layout_report(run.shortlist(run.prepared, run.sellable_listings))


def export_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the barcode worklist as text files and read the lines back."""
    folder = resolve_output_folder(spark, out_dir, "barcode_worklist")
    worklists.export_worklist(
        SourcingRun.standard(spark, data_dir).missing_barcodes, "barcode", folder
    )
    return spark.read.text(f"{folder}/list").toDF("line")


def write_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    name: str = "Shortlist",
) -> DataFrame:
    """Write all offers' reports as CSV under one dated name and read the rows back."""
    rows = materialize(SourcingRun.standard(spark, data_dir).report)
    folder = resolve_output_folder(spark, out_dir, "csv_reports") + "/reports"
    reports.write_report(rows, folder, name, run_date)
    return reports.read_report(spark, folder, rows.schema)


def export_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export one workbook per offer and read back the barcode, ASIN and description columns."""
    run = SourcingRun.standard(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "reopened_workbooks")
    index = workbooks.export_workbooks(
        materialize(run.report), run.inputs["offer_files"], run_date, folder
    )
    files = workbooks.read_exported_workbooks(index, folder).withColumnRenamed(
        "offer_id", "workbook_id"
    )
    sheet_rows = supplier_workbooks.decode_workbooks(files).select(
        "sheet_id", F.inline("rows")
    )
    columns = [
        F.get("cells", i).alias(name)
        for i, name in enumerate(("barcode", "asin", "description"))
    ]
    return sheet_rows.select(F.col("sheet_id").alias("offer_id"), *columns)
