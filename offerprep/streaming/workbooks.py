"""Streaming ingestion of supplier workbooks from an inbox folder, where file names are often reused."""

from abc import abstractmethod
from datetime import date, datetime, timezone
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.cells import parse_barcode, parse_price
from offerprep.operators.joins import skew_join, stack
from offerprep.options import STANDARD, Options
from offerprep.plans.intake import to_offer_inputs
from offerprep.sinks.workbooks import write_workbooks
from offerprep.sources.inputs import Inputs
from offerprep.sources.workbooks import (
    OfferScan,
    restore_workbooks,
    scan_offers,
    stream_workbook_files,
)
from offerprep.storage.folders import resolve_output_folder
from offerprep.storage.tables import AppendTable
from offerprep.streaming.base import StreamJob
from offerprep.upkeep.index import IndexedRun, ListingIndex, ensure_indexed, open_run

_LEDGER_SCHEMA = "workbook_id long, file_name string, version_no int, file_status string, reason string, line_count long"


class InboxJob(StreamJob):
    """Ingests each version of each .xlsx file once, regardless of name or age. Files must arrive atomically.

    Each version is a separate offer. Its contents are staged in ``received`` first, so an
    interrupted batch can resume even if the supplier has since overwritten the file. As the final
    step, the version is recorded in ``ledger``, along with any rejection reason.
    """

    def __init__(
        self,
        inbox: str,
        aliases: DataFrame,
        folder: str,
        files_per_batch: int,
        extra_columns_ddl: str,
    ) -> None:
        spark = aliases.sparkSession
        super().__init__(
            stream_workbook_files(
                spark, inbox, f"{folder}/progress/versions", files_per_batch
            ),
            folder,
        )
        self.aliases = aliases
        self.received = AppendTable(spark, f"{folder}/received")
        self.ledger = AppendTable(
            spark,
            f"{folder}/ledger",
            StructType.fromDDL(f"{_LEDGER_SCHEMA}, {extra_columns_ddl}"),
        )

    @abstractmethod
    def process(self, files: DataFrame, scan: OfferScan, label: str) -> list[DataFrame]:
        """Write the output for a batch of workbooks and return extra ledger columns, keyed by workbook_id."""

    def store(self, batch: DataFrame, label: str) -> None:
        if self.ledger.has_batch(label):
            return
        files = self.received.append(
            batch.withColumn("received_on", F.lit(datetime.now(timezone.utc).date())),
            label,
        )
        scan = scan_offers(files, self.aliases)
        ledger_columns = self.ledger.schema.names
        partial_entries = stack(
            files.select("workbook_id", "version_no"),
            scan.files,
            *self.process(files, scan, label),
        )
        entries = partial_entries.groupBy("workbook_id").agg(
            *[F.max(name).alias(name) for name in ledger_columns[1:]]
        )
        self.ledger.append(entries.fillna(0), label)

    def catch_up(self) -> DataFrame:
        query = self.start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return self.read()

    def read(self) -> DataFrame:
        return self.ledger.read()

    def rejected(self) -> DataFrame:
        """Return the rejected file versions and their rejection reasons."""
        entries = self.ledger.read().filter("file_status != 'ok'")
        return entries.select(
            "workbook_id", "file_name", "version_no", "file_status", "reason"
        )


class WorkbookIntake(InboxJob):
    """Appends the lines of the accepted workbooks to ``lines``."""

    def __init__(
        self, inbox: str, aliases: DataFrame, folder: str, files_per_batch: int = 10_000
    ) -> None:
        super().__init__(
            inbox,
            aliases,
            folder,
            files_per_batch,
            "coded_lines long, priced_lines long",
        )
        self.lines = AppendTable(self.spark, f"{folder}/lines")

    def process(self, files: DataFrame, scan: OfferScan, label: str) -> list[DataFrame]:
        counts = (
            self.lines.append(scan.lines, label)
            .groupBy("workbook_id")
            .agg(
                F.count("*").alias("line_count"),
                F.count(parse_barcode("barcode")).alias("coded_lines"),
                F.count(parse_price("price")).alias("priced_lines"),
            )
        )
        return [counts]


class InboxReports(InboxJob):
    """Writes a report workbook for each accepted version as it arrives, and appends its rows to ``reports``.

    The workbook is named after the price list and dated ``run_date``, which defaults to the UTC
    arrival date. The ledger records its ``report_path`` under ``<folder>/workbooks``; later versions
    never overwrite it. Listings come from ``index``, and rebuilds take effect in the next
    micro-batch. Without an index, they come from a snapshot of the inputs taken at startup.
    """

    def __init__(
        self,
        inputs: Inputs,
        inbox: str,
        folder: str,
        options: Options = STANDARD,
        run_date: date | None = None,
        index: ListingIndex | None = None,
        files_per_batch: int = 10_000,
    ) -> None:
        extra_columns_ddl = "report_rows long, asin_count long, report_path string"
        super().__init__(
            inbox, inputs["header_aliases"], folder, files_per_batch, extra_columns_ddl
        )
        self.inputs = inputs
        self.options = options
        self.run_date = run_date
        self.index = ensure_indexed(open_run(inputs, options, index=index)).index
        self.reports = AppendTable(
            self.spark, f"{folder}/reports", cluster_by=("offer_id", "barcode")
        )

    def process(self, files: DataFrame, scan: OfferScan, label: str) -> list[DataFrame]:
        run = IndexedRun(
            self.inputs.replacing(**to_offer_inputs(scan)), self.index, self.options
        )
        report = self.reports.append(run.report, label)
        run_date = (
            self.run_date or files.agg(F.max("received_on")).first()[0] or date.min
        )
        report_files = write_workbooks(
            report, run.inputs["offer_files"], run_date, f"{self.folder}/workbooks"
        )
        return [
            scan.lines.groupBy("workbook_id").agg(F.expr("count(*) AS line_count")),
            report.groupBy(F.expr("offer_id AS workbook_id")).agg(
                F.expr("count(*) AS report_rows"),
                F.expr("count(DISTINCT asin) AS asin_count"),
            ),
            report_files.selectExpr("offer_id AS workbook_id", "path AS report_path"),
        ]

    def read(self) -> DataFrame:
        """Return the ledger with each file's latest accepted version flagged as ``is_current``."""
        entries = self.ledger.read()
        latest_versions = (
            entries.filter("file_status = 'ok'")
            .groupBy("file_name")
            .agg(F.expr("max(version_no) AS last_accepted"))
        )
        return skew_join(entries, latest_versions, "file_name", "left").select(
            *entries.columns, F.expr("version_no <=> last_accepted AS is_current")
        )


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Restore the archived workbooks to an inbox, load each exactly once, and return the ledger."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "workbook_intake")
    file_count = restore_workbooks(
        inputs["offer_workbooks"], f"{folder}/inbox", replace=False
    )
    intake = WorkbookIntake(
        f"{folder}/inbox",
        inputs["header_aliases"],
        folder,
        max(1, ceil(file_count / num_batches)),
    )
    return intake.catch_up().drop("file_name", "version_no", "reason")
