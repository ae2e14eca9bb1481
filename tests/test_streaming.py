"""Tests for streaming jobs, which must recover from a failure between a table write and the checkpoint commit."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from offerprep import Inputs, SourcingRun
from offerprep.jobs import all_jobs
from offerprep.storage.folders import materialize_partitioned
from offerprep.storage.tables import AppendTable
from offerprep.streaming.feeds import read_feed
from offerprep.streaming.market import latest_market_stream
from offerprep.streaming.offers import (
    BarcodeWorklistStream,
    LookupAnswerStream,
    ReportStream,
)
from offerprep.streaming.workbooks import stream_workbook_intake
from tests import worked_example
from tests.plans import count_records_read, count_scanned_records
from tests.tables import NEW_YEAR, collect_sorted_rows, table, write_tables

OLD_FILE_TIMES = (1_000_000_000, 1_000_000_000)


def stop_after_call(monkeypatch, target, method_name: str, call_number: int) -> None:
    original = getattr(target, method_name)
    results = []

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == call_number:
            raise InterruptedError("power cut")
        return results[-1]

    monkeypatch.setattr(target, method_name, wrapper)


def test_workbooks_are_ingested_exactly_once_after_restart(
    spark, sample_dir, tmp_path, monkeypatch
):
    stop_after_call(monkeypatch, AppendTable, "append", 3)
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream_workbook_intake(spark, sample_dir, str(tmp_path))
    ledger_df = stream_workbook_intake(spark, sample_dir, str(tmp_path))

    columns = "workbook_id", "file_status", "line_count"
    assert collect_sorted_rows(ledger_df, *columns) == collect_sorted_rows(
        all_jobs()["validate_offer_workbooks"](spark, sample_dir), *columns
    )
    lines_df = all_jobs()["scan_offer_workbooks"](spark, sample_dir)
    assert collect_sorted_rows(
        AppendTable(spark, str(tmp_path / "lines")).read(), *lines_df.columns
    ) == collect_sorted_rows(lines_df)


class FileStreamFeeder:
    """Write test rows as Parquet files to a table's streaming source directory, backdating all but the first file."""

    def __init__(self, inputs, name, base_dir):
        self.name, self.folder = name, base_dir / name
        self.folder.mkdir()
        self.stream = read_feed(inputs.spark, name, str(self.folder))

    def deliver(self, *rows):
        staging_path = self.folder / ".draft"
        pq.write_table(table(self.name, list(rows)), staging_path)
        if any(self.folder.glob("*.parquet")):
            os.utime(staging_path, OLD_FILE_TIMES)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def test_late_arriving_line_updates_report_row(spark, example_dir, tmp_path):
    inputs = Inputs(spark, example_dir)
    feeder = FileStreamFeeder(inputs, "offer_lines", tmp_path)
    job = ReportStream(
        SourcingRun(inputs.replacing(offer_lines=feeder.stream)), str(tmp_path)
    )
    columns = "row_pos", "description", "qnty", "price"

    feeder.deliver((1, 9, "4000000000042", "tail", "5", "30"))
    assert collect_sorted_rows(job.catch_up(), *columns) == [
        (9, "tail", "30", "5.0000")
    ]
    feeder.deliver((1, 5, "no barcode", "dropped", "1", "99"))
    assert collect_sorted_rows(job.catch_up(), *columns) == [
        (9, "tail", "30", "5.0000")
    ]
    feeder.deliver((1, 2, "4000000000042.0", "head", "6", "50+"))
    assert collect_sorted_rows(job.catch_up(), *columns) == [
        (2, "head", "80+", "5.0000")
    ]


@pytest.fixture
def two_offers(spark, tmp_path):
    """Return a feeder and a report stream for offer 1 (with stock data) and offer 2 (without)."""
    offers = [{"offer_id": 1}, {"offer_id": 2, "has_stock": False}]
    inputs = Inputs(
        spark,
        write_tables(tmp_path / "tables", **worked_example.TABLES, offer_files=offers),
    )
    feeder = FileStreamFeeder(inputs, "offer_lines", tmp_path)
    return feeder, ReportStream(
        SourcingRun(inputs.replacing(offer_lines=feeder.stream)), str(tmp_path)
    )


def test_micro_batch_read_amplification_is_bounded(spark, two_offers):
    feeder, job = two_offers
    row_count = 30_000
    feeder.deliver(
        *[
            (2 if i % 10 else 1, i, str(1 + i // 10), "x", "5", "30")
            for i in range(row_count)
        ]
    )
    assert count_records_read(spark, job.catch_up) < 7.5 * row_count


def test_report_stream_handles_nulls_duplicates_and_empty_batches(two_offers):
    feeder, job = two_offers
    barcode = "4000000000042"

    feeder.deliver(
        (None, 1, barcode, "no offer", "1", "99"), (1, 1, None, "no barcode", "1", "99")
    )
    assert job.catch_up().isEmpty()
    feeder.deliver(
        *[(1, 2, barcode, None, None, "30"), (2, 2, barcode, "later", "5", None)] * 2
    )
    job.catch_up()
    feeder.deliver((2, 1, barcode, None, "6", None))
    assert collect_sorted_rows(
        job.catch_up(), "offer_id", "row_pos", "description", "qnty", "price"
    ) == [
        (1, 2, None, "60", "no price"),
        (2, 1, None, None, "6.0000"),
        (2, 2, None, None, "5.0000"),
    ]


def test_materialize_partitioned_preserves_nulls_and_prunes_partitions(spark):
    df = spark.range(30).selectExpr("id", "array(true, false, NULL)[id % 3] AS flag")
    partitioned_df = materialize_partitioned(df, "flag")
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(df)
    assert count_scanned_records(partitioned_df.filter("NOT flag")) == 10
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_market_stream_ingests_files_with_old_modification_time(
    spark, example_dir, tmp_path
):
    feeder = FileStreamFeeder(Inputs(spark, example_dir), "market_history", tmp_path)
    job = latest_market_stream(feeder.stream, str(tmp_path))
    for count, asin in enumerate("AB", start=1):
        feeder.deliver((count, asin))
        assert job.catch_up().count() == count


def test_running_stream_processes_new_files(spark, example_dir, tmp_path):
    inputs = Inputs(spark, example_dir)
    feeder = FileStreamFeeder(inputs, "offer_lines", tmp_path)
    job = BarcodeWorklistStream(
        SourcingRun(inputs.replacing(offer_lines=feeder.stream)), str(tmp_path)
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        for batch in (
            [(1, 1, "7"), (1, 2, "4000000000011")],
            [(1, 3, "007"), (1, 4, "8")],
        ):
            feeder.deliver(*batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [(7,), (8,)]


def test_lines_join_lookups_within_14_days_in_either_arrival_order(
    spark, example_dir, tmp_path
):
    inputs = Inputs(spark, example_dir)
    line_feeder = FileStreamFeeder(inputs, "offer_lines", tmp_path)
    lookup_feeder = FileStreamFeeder(inputs, "lookup_listings", tmp_path)
    run = SourcingRun(
        inputs.replacing(
            offer_lines=line_feeder.stream, lookup_listings=lookup_feeder.stream
        )
    )
    job = LookupAnswerStream(run, str(tmp_path))
    join_window = timedelta(days=14)
    epsilon = timedelta(microseconds=1)

    lookup_feeder.deliver(
        ("early", "7,7", None, NEW_YEAR - join_window),
        ("too early", "7", None, NEW_YEAR - join_window - epsilon),
    )
    assert job.catch_up().isEmpty()
    line_feeder.deliver((1, 1, "7"))
    assert collect_sorted_rows(job.catch_up(), "asin") == [("early",)]
    lookup_feeder.deliver(
        ("early", "7", None, NEW_YEAR - join_window),
        ("late", "7", None, NEW_YEAR + join_window),
    )
    assert collect_sorted_rows(job.catch_up(), "asin") == [("early",), ("late",)]
