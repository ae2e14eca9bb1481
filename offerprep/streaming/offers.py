"""Streaming jobs for incoming offer lines."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.dates import MICROS_PER_DAY
from offerprep.operators.catalog import known_barcodes
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.listings import find_missing_barcodes
from offerprep.operators.lookup import explode_barcodes
from offerprep.operators.offers import OFFER_BARCODE, filter_valid_barcodes
from offerprep.operators.tuning import build_range_filter
from offerprep.options import STANDARD
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import (
    materialize,
    materialize_partitioned,
    resolve_output_folder,
    create_scratch_folder,
)
from offerprep.storage.tables import AppendTable, BucketedTable, KeyedTable
from offerprep.streaming.base import StreamJob
from offerprep.streaming.feeds import replay_as_stream
from offerprep.upkeep.index import IndexedRun, ensure_indexed


class ReportStream(StreamJob):
    """Incrementally maintains the report for a run with streaming offer_lines.

    Lines that pass the run's filters are appended on arrival. Each micro-batch recomputes only the
    report rows for its (offer, barcode) keys, using all lines received for those keys. The scan
    skips offers between the affected ones, so a late line does not force a scan of all later data.
    Listings come from the run's stored index, or from one built at startup if it has none.
    """

    def __init__(self, run: SourcingRun, folder: str) -> None:
        run.check_inputs()
        super().__init__(
            run.kept_lines.drop("allowed_brands", "brand_rule", "loaded_at"), folder
        )
        self.run = ensure_indexed(run)
        self.lines = AppendTable(
            self.spark, f"{folder}/lines", self.rows.schema, cluster_by="offer_id"
        )
        schema = run.report_of(
            run.merge_lines(self.lines.read()), self.run.sellable_listings
        ).schema
        self.report = KeyedTable(self.spark, f"{folder}/report", OFFER_BARCODE, schema)

    def store(self, batch: DataFrame, label: str) -> None:
        if self.report.has_batch(label):
            return
        new_lines, bounds = self._add_lines(batch, label)
        candidate_lines = self.lines.read().filter(
            build_range_filter(new_lines, "offer_id", bounds=bounds)
        )
        affected_lines = skew_join(
            candidate_lines,
            new_lines.select(*OFFER_BARCODE).distinct(),
            OFFER_BARCODE,
            "left_semi",
        )
        # The report scans offers with and without stock separately, so partition by has_stock to prune each scan.
        prepared = materialize_partitioned(
            self.run.merge_lines(affected_lines), "has_stock"
        )
        self.report.merge(
            self.run.report_of(prepared, self.run.sellable_listings_of(prepared)), label
        )

    def read(self) -> DataFrame:
        return self.report.read()

    def _add_lines(
        self, batch: DataFrame, label: str
    ) -> tuple[DataFrame, tuple[int, int] | None]:
        """Append the batch and return its stored rows and offer_id bounds (None if written before a restart)."""
        if self.lines.has_batch(label):
            return self.lines.append(batch, label), None
        observation = Observation()
        observed_batch = batch.observe(
            observation, F.expr("min(offer_id) AS low"), F.expr("max(offer_id) AS high")
        )
        new_lines = self.lines.append(observed_batch, label)
        return new_lines, (observation.get["low"], observation.get["high"])


class BarcodeWorklistStream(StreamJob):
    """Appends each unknown barcode to the lookup worklist once, for a run with streaming offer_lines.

    The stored worklist serves as the deduplication state. Each micro-batch is deduplicated before
    the shuffle, which streaming dropDuplicates would not do for a hot key. Barcodes are checked
    against the bucketed catalog (the run's index, if it has one), and only unmatched ones are then
    checked against the sorted worklist.
    """

    def __init__(self, run: SourcingRun, folder: str) -> None:
        super().__init__(run.kept_lines.select("barcode"), folder)
        if isinstance(run, IndexedRun):
            self.known = run.index
        else:
            self.known = BucketedTable(
                self.spark, create_scratch_folder(self.spark), "barcode"
            )
            self.known.replace(
                known_barcodes(run.catalog).withColumn("origin", F.lit("catalog"))
            )
        self.worklist = AppendTable(
            self.spark, f"{folder}/worklist", self.rows.schema, cluster_by="barcode"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        barcodes = materialize(batch.distinct())
        missing = materialize(
            find_missing_barcodes(
                barcodes, self.known.rows_for(barcodes).filter("origin = 'catalog'")
            )
        )
        self.worklist.append(
            missing.join(self.worklist.rows_for(missing), "barcode", "left_anti"), label
        )

    def read(self) -> DataFrame:
        return self.worklist.read()


class LookupAnswerStream(StreamJob):
    """Joins lines with unknown barcodes to lookup rows exported within ``days`` days of their arrival.

    The run's offer_lines and lookup_listings are both streams. Either side can be arbitrarily late,
    so no rows can be evicted. They are stored in a table rather than in stream-stream join state,
    where a hot barcode would also overload a single partition.
    """

    def __init__(self, run: SourcingRun, folder: str, days: int = 14) -> None:
        lines = filter_valid_barcodes(run.parsed_lines).selectExpr(
            "barcode", "unix_micros(loaded_at) AS micros", "offer_id", "row_pos"
        )
        lookups = explode_barcodes(run.inputs["lookup_listings"]).selectExpr(
            "barcode", "unix_micros(exported_at) AS micros", "asin"
        )
        super().__init__(
            find_missing_barcodes(
                stack(lines, lookups), materialize(known_barcodes(run.catalog))
            ),
            folder,
        )
        self.reach = days * MICROS_PER_DAY
        self.seen = AppendTable(
            self.spark, f"{folder}/seen", self.rows.schema, cluster_by="micros"
        )
        schema = StructType.fromDDL(
            "offer_id long, row_pos long, asin string, exported_at timestamp, barcode long"
        )
        self.answers = AppendTable(self.spark, f"{folder}/answers", schema)

    def store(self, batch: DataFrame, label: str) -> None:
        new_rows = self.seen.append(batch, label)
        candidate_rows = self.seen.read(except_label=label).filter(
            build_range_filter(new_rows, "micros", self.reach)
        )
        previous_rows = skew_join(
            candidate_rows,
            new_rows.select("barcode").distinct(),
            "barcode",
            "left_semi",
        )

        combined_rows = stack(
            new_rows.withColumn("is_new", F.lit(True)),
            previous_rows.withColumn("is_new", F.lit(False)),
        )
        lookups = combined_rows.filter("asin IS NOT NULL")
        unique_lookups = lookups.groupBy("barcode", "asin", "micros").agg(
            F.expr("bool_and(is_new) AS is_new")
        )
        self.answers.append(
            self._answer(new_rows, unique_lookups).union(
                self._answer(previous_rows, unique_lookups.filter("is_new"))
            ),
            label,
        )

    def read(self) -> DataFrame:
        return self.answers.read()

    def _answer(self, df: DataFrame, lookups: DataFrame) -> DataFrame:
        """Range-join the offer lines in ``df`` to lookups, using barcode and time bin to limit candidate pairs."""
        lines = df.filter("asin IS NULL").selectExpr(
            "barcode", "offer_id", "row_pos", "micros AS loaded"
        )
        bin_width = 2 * self.reach + 1
        time_bins = F.sequence(
            *[
                F.floor((F.col("micros") + offset) / bin_width)
                for offset in (-self.reach, self.reach)
            ]
        )
        candidate_pairs = skew_join(
            lines.withColumn("period", F.floor(F.col("loaded") / bin_width)),
            lookups.withColumn("period", F.explode(time_bins)),
            ["barcode", "period"],
        )
        return candidate_pairs.filter(
            F.expr("abs(micros - loaded)") <= self.reach
        ).selectExpr(
            "offer_id",
            "row_pos",
            "asin",
            "timestamp_micros(micros) AS exported_at",
            "barcode",
        )


def stream_sourcing_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the report as offer lines arrive, even when an offer spans multiple micro-batches."""
    folder = resolve_output_folder(spark, out_dir, "report_stream")
    run = _build_replay_run(Inputs(spark, data_dir), folder, "offer_lines")
    return (
        ReportStream(run, folder)
        .catch_up()
        .select(
            "offer_id",
            "row_pos",
            "barcode",
            "asin",
            "description",
            "qnty",
            "price",
            "fba_fee",
            "bb",
            "brand",
            "lot",
        )
    )


def stream_barcode_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue each unknown barcode for lookup once, when its first valid line arrives."""
    folder = resolve_output_folder(spark, out_dir, "worklist_stream")
    run = _build_replay_run(Inputs(spark, data_dir), folder, "offer_lines")
    return BarcodeWorklistStream(run, folder).catch_up()


def stream_lookup_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match unknown barcodes on incoming lines to lookup exports within a time window."""
    folder = resolve_output_folder(spark, out_dir, "answer_stream")
    run = _build_replay_run(
        Inputs(spark, data_dir), folder, "offer_lines", "lookup_listings"
    )
    return LookupAnswerStream(run, folder).catch_up()


def _build_replay_run(inputs: Inputs, folder: str, *table_names: str) -> SourcingRun:
    return SourcingRun(
        inputs.replacing(
            **{name: replay_as_stream(inputs, name, folder) for name in table_names}
        ),
        STANDARD,
    )
