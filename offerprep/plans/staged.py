"""A resumable three-stage sourcing run that pauses between stages for manually fetched exports."""

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join, stack
from offerprep.operators.listings import distinct_asins, find_missing_barcodes
from offerprep.operators.offers import OFFER_BARCODE
from offerprep.options import STANDARD, Options
from offerprep.plans.run import SourcingRun
from offerprep.sinks.workbooks import export_workbooks
from offerprep.sinks.worklists import export_worklist
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import (
    resolve_output_folder,
    read_marker,
    save_table,
    write_marker,
)

STAGES = ("prepare", "resolve", "report")


class StageError(RuntimeError):
    """Raised when a stage starts before its upstream stage is complete."""


class StagedRun:
    """A sourcing run whose stages share state only through a folder and can run in separate sessions.

    Rerunning a completed stage with the same options is a no-op unless ``redo`` is set.
    A partially written stage is rerun, and rerunning a stage invalidates all downstream stages.
    """

    def __init__(
        self, inputs: Inputs, folder: str, options: Options = STANDARD
    ) -> None:
        self.inputs = inputs
        self.folder = folder
        self.options = options

    def prepare(self, redo: bool = False) -> None:
        """Save the prepared offers and the barcode worklist. Requires no lookup or market data."""

        def run_prepare() -> None:
            run = SourcingRun(self.inputs, self.options)
            prepared = save_table(run.prepared, f"{self.folder}/prepared")
            save_table(self.inputs["offer_files"], f"{self.folder}/offers")
            missing = find_missing_barcodes(
                prepared.select("barcode").distinct(), run.catalog
            )
            export_worklist(missing, "barcode", f"{self.folder}/barcode_worklist")

        self._run_stage("prepare", self.options, redo, run_prepare)

    def resolve(self, skip_lookup: bool = False, redo: bool = False) -> None:
        """Save the listings for the offered barcodes and the ASIN worklist. Requires no market data.

        If the stage completed without lookup data, it reruns once that input is available. If it
        completed with lookup data, it remains complete even when that input is no longer provided.
        """
        requested_options = (
            replace(self.options, use_lookup=False) if skip_lookup else self.options
        )
        effective_options = replace(
            requested_options,
            use_lookup=SourcingRun(self.inputs, requested_options).uses_lookup,
        )

        def run_resolve() -> None:
            offered_barcodes = self.saved("prepared").select("barcode").distinct()
            index = SourcingRun(self.inputs, effective_options).listings_of(
                self.saved("prepared")
            )
            listings = save_table(
                skew_join(index, offered_barcodes, "barcode", "left_semi"),
                f"{self.folder}/listings",
            )
            export_worklist(
                distinct_asins(listings), "asin", f"{self.folder}/asin_worklist"
            )

        if redo or not self._is_complete("resolve", requested_options):
            self._run_stage("resolve", effective_options, redo, run_resolve)

    def report(self, redo: bool = False) -> None:
        """Save the report. Requires only the market data and the upstream stages' outputs."""

        def run_report() -> None:
            run = SourcingRun(self.inputs, self.options)
            report = run.report_of(
                self.saved("prepared"), run.with_market(self.saved("listings"))
            )
            save_table(report, f"{self.folder}/report")

        self._run_stage("report", self.options, redo, run_report)

    def deliver(self, run_date: date, report_name: str | None = None) -> DataFrame:
        """Export the saved report as one workbook per offer and return the workbook index.

        If given, ``report_name`` overrides each offer's report name.
        """
        self._require("report")
        offers = (
            self.saved("offers")
            if report_name is None
            else self.saved("offers").withColumn("report_name", F.lit(report_name))
        )
        return export_workbooks(
            self.saved("report"), offers, run_date, f"{self.folder}/workbooks"
        )

    def saved(self, table: str) -> DataFrame:
        return self.inputs.spark.read.parquet(f"{self.folder}/{table}")

    def summary(self) -> DataFrame:
        """Return each stage's output row counts per offer."""
        self._require("report")
        missing = self.saved("barcode_worklist/table").withColumn(
            "origin", F.lit("missing")
        )
        barcode_counts = (
            stack(self.saved("listings"), missing)
            .groupBy("barcode")
            .agg(
                F.expr("count_if(origin = 'missing') AS missing_barcodes"),
                F.expr("count(asin) AS listing_count"),
                F.expr("count_if(origin = 'lookup') AS recovered_count"),
            )
        )
        prepared_counts = (
            self.saved("prepared")
            .groupBy(*OFFER_BARCODE)
            .agg(F.expr("count(*) AS prepared_rows"))
        )
        stage_counts = stack(
            self.saved("offers").select("offer_id"),
            skew_join(prepared_counts, barcode_counts, "barcode", "left"),
            self.saved("report").selectExpr("offer_id", "1 AS report_rows"),
        )

        def sum_or_zero(name: str) -> Column:
            return F.zeroifnull(F.sum(name)).alias(name)

        return stage_counts.groupBy("offer_id").agg(
            sum_or_zero("prepared_rows"),
            sum_or_zero("missing_barcodes"),
            F.expr("count_if(missing_barcodes > 0) = 0 AS lookup_skipped"),
            sum_or_zero("listing_count"),
            sum_or_zero("recovered_count"),
            sum_or_zero("report_rows"),
        )

    def _run_stage(
        self, stage: str, options: Options, redo: bool, stage_fn: Callable[[], None]
    ) -> None:
        if not redo and self._is_complete(stage, options):
            return
        marker_prefix = self._heading(stage, options)
        write_marker(self.inputs.spark, self._marker(stage), "")
        stage_fn()
        write_marker(
            self.inputs.spark,
            self._marker(stage),
            f"{marker_prefix}{uuid.uuid4().hex}\n",
        )

    def _is_complete(self, stage: str, options: Options) -> bool:
        return (self._receipt(stage) or "").startswith(self._heading(stage, options))

    def _heading(self, stage: str, options: Options) -> str:
        stage_index = STAGES.index(stage)
        lineage = self._require(STAGES[stage_index - 1]) if stage_index else ""
        return f"{lineage}{stage} {options!r} "

    def _receipt(self, stage: str) -> str | None:
        """Return the stage's completion marker, or None if the stage is incomplete or stale.

        A marker contains the upstream stage's marker followed by one line for this stage.
        """
        stage_index = STAGES.index(stage)
        lineage = self._receipt(STAGES[stage_index - 1]) if stage_index else ""
        marker_text = read_marker(self.inputs.spark, self._marker(stage)) or ""
        if lineage is None or not marker_text.startswith(lineage):
            return None
        return marker_text if marker_text.removeprefix(lineage).endswith("\n") else None

    def _require(self, stage: str) -> str:
        marker_text = self._receipt(stage)
        if marker_text is None:
            raise StageError(f"Stage {stage!r} is not complete in {self.folder}.")
        return marker_text

    def _marker(self, stage: str) -> str:
        return f"{self.folder}/_{stage}.complete"


def staged_sourcing_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run or resume all three stages and return their output row counts per offer."""
    run = StagedRun(
        Inputs(spark, data_dir), resolve_output_folder(spark, out_dir, "staged_run")
    )
    run.prepare()
    run.resolve()
    run.report()
    return run.summary()
