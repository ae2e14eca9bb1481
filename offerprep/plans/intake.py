"""Jobs that ingest raw supplier price lists from cell grids and workbook files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.headers import (
    bind_lines,
    explode_header_columns,
    find_rejected_sheets,
    detect_sheet_layouts,
)
from offerprep.operators.report import HEADERS
from offerprep.operators.sequences import with_global_measures, row_number
from offerprep.operators.tuning import repartition_small_scan
from offerprep.options import RUN_DATE, STANDARD, Options
from offerprep.sinks.workbooks import export_workbooks, read_exported_cells
from offerprep.sources.exports import scan_table
from offerprep.sources.inputs import Inputs
from offerprep.sources.workbooks import (
    OfferScan,
    restore_workbooks,
    scan_offers,
    read_workbook_files,
)
from offerprep.storage.folders import materialize, resolve_output_folder, save_table
from offerprep.upkeep.index import ListingIndex, open_run


def load_workbook_folder(inputs: Inputs, inbox: str, folder: str) -> OfferScan:
    """Scan the workbooks in ``inbox`` and record the invalid ones in ``<folder>/rejected``."""
    scan = scan_offers(
        read_workbook_files(inputs.spark, inbox), inputs["header_aliases"]
    )
    save_table(scan.rejected, f"{folder}/rejected")
    return scan


def to_offer_inputs(
    scan: OfferScan, report_name: str | None = None
) -> dict[str, DataFrame]:
    """Build the offer_files and offer_lines inputs, with one offer per valid workbook.

    ``report_name`` defaults to each workbook's file stem.
    """
    stem = F.regexp_extract("file_name", r"(?i)([^/]*?)(\.xlsx)?\z", 1)
    offers = scan.files.filter("file_status = 'ok'").withColumn(
        "report_name", stem if report_name is None else F.lit(report_name)
    )
    return {
        "offer_files": offers.withColumnRenamed("workbook_id", "offer_id"),
        "offer_lines": scan.lines.drop("has_stock", "has_brand").withColumnRenamed(
            "workbook_id", "offer_id"
        ),
    }


def report_on_workbooks(
    inputs: Inputs,
    scan: OfferScan,
    folder: str,
    run_date: date,
    options: Options = STANDARD,
    report_name: str | None = None,
    index: ListingIndex | None = None,
) -> DataFrame:
    """Export a dated report workbook for each valid workbook in the scan and return the report rows."""
    run = open_run(
        inputs.replacing(**to_offer_inputs(scan, report_name)), options, index=index
    )
    report = save_table(run.report, f"{folder}/report")
    export_workbooks(report, run.inputs["offer_files"], run_date, f"{folder}/workbooks")
    return report


def deliver_in_buyer_format(
    inputs: Inputs,
    inbox: str,
    catalog_path: str,
    folder: str,
    report_name: str,
    run_date: date,
    options: Options = STANDARD,
) -> DataFrame:
    """Export a report for each workbook in ``inbox`` using the buyer's catalog files.

    All reports share ``report_name`` and each is written to its own folder. Returns the catalog and
    supplier passthrough cells read back from the exported files, so their headers and types can be
    validated against the source files.
    """
    inputs = inputs.replacing(
        catalog_listings=scan_table(inputs.spark, catalog_path, "catalog")
    )
    report_on_workbooks(
        inputs,
        load_workbook_folder(inputs, inbox, folder),
        folder,
        run_date,
        options,
        report_name,
    )
    cells = read_exported_cells(
        inputs.spark.read.parquet(f"{folder}/workbooks/index"), f"{folder}/workbooks"
    )
    return cells.filter(~F.col("header").isin("brand", *HEADERS.values()))


def workbook_sourcing_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the pipeline end to end: restore the archived workbooks and export a report workbook for each."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "workbook_reports")
    restore_workbooks(inputs["offer_workbooks"], f"{folder}/inbox")
    lines, files = load_workbook_folder(inputs, f"{folder}/inbox", folder)
    original_files = files.drop("file_name").join(
        inputs["offer_workbooks"].select("workbook_id", "file_name"), "workbook_id"
    )
    return report_on_workbooks(
        inputs, OfferScan(lines, original_files), folder, run_date
    ).selectExpr(
        "offer_id AS workbook_id",
        "row_pos",
        "barcode",
        "asin",
        "description",
        "qnty",
        "price",
        "fba_fee",
        "bb",
        "brand",
        "extras",
    )


def scan_offer_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the archived workbooks to a folder and load them into one table of raw offer lines."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "workbook_lines")
    restore_workbooks(inputs["offer_workbooks"], f"{folder}/inbox")
    lines = load_workbook_folder(inputs, f"{folder}/inbox", folder).lines
    return save_table(lines, f"{folder}/lines").drop("extra_cells")


def validate_offer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation status, conflicting headers, missing fields and line count."""
    inputs = Inputs(spark, data_dir)
    scan = scan_offers(
        repartition_small_scan(inputs["offer_workbooks"], "workbook_id"),
        inputs["header_aliases"],
    )
    return scan.files.join(
        scan.lines.groupBy("workbook_id").count(), "workbook_id", "left"
    ).selectExpr(
        "workbook_id",
        "file_status",
        "clashing_headers",
        "missing_fields",
        "coalesce(count, 0) AS line_count",
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's headers to the five canonical fields and report whether the sheet is valid."""
    return explode_header_columns(_load_sheet_layouts(Inputs(spark, data_dir)))


def bind_sheet_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine sheets with different headers into one table of raw offer lines, quarantining invalid sheets."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "sheet_lines")
    sheet_rows = inputs["sheet_rows"]
    layouts = materialize(_load_sheet_layouts(inputs))
    save_table(find_rejected_sheets(sheet_rows, layouts), f"{folder}/rejected")
    return save_table(
        bind_lines(sheet_rows, layouts).drop("extra_cells"), f"{folder}/lines"
    )


def unknown_header_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped headers by the number of sheets they may be blocking, to prioritize new aliases."""
    unknown_headers = _load_sheet_layouts(Inputs(spark, data_dir)).selectExpr(
        "explode(array_distinct(extra_columns.column_name)) AS column_name",
        "status",
        "has_stock",
    )
    counts = unknown_headers.groupBy("column_name").agg(
        F.expr("count(*) AS sheet_count"),
        F.expr("count_if(status = 'missing') AS blocked_sheets"),
        F.expr("count_if(status = 'ok' AND NOT has_stock) AS stockless_sheets"),
    )
    with_sort_key = materialize(
        counts.selectExpr("*", "struct(-blocked_sheets, -sheet_count) AS urgency")
    )
    return with_global_measures(
        with_sort_key, ["urgency", "column_name"], priority=row_number()
    ).drop("urgency")


def _load_sheet_layouts(inputs: Inputs) -> DataFrame:
    return detect_sheet_layouts(inputs["sheet_rows"], inputs["header_aliases"])
