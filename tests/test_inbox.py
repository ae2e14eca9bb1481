import os
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from offerprep import Inputs
from offerprep.cli import main
from offerprep.sources.aliases import build_alias_table
from offerprep.storage.tables import AppendTable
from offerprep.streaming.workbooks import InboxReports, WorkbookIntake
from tests.spreadsheets import read_report_records, build_workbook
from tests.tables import collect_sorted_rows
from tests.test_streaming import OLD_FILE_TIMES, stop_after_call


def build_price_list(price):
    return build_workbook(
        ["barcode", "description", "price"],
        [[4000000000011, "Alba", value] for value in (price, 9)],
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_writes_one_report_per_file_version_across_restart(
    spark, example_dir, inbox, tmp_path, monkeypatch
):
    def create_job():
        return InboxReports(
            Inputs(spark, example_dir),
            str(inbox),
            str(tmp_path),
            run_date=date(2026, 3, 9),
        )

    def get_report_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("workbooks/files/*/*.xlsx")
        }

    for name in ("prices.xlsx", "_metadata.xlsx", "untouched.xlsx"):
        (inbox / name).write_bytes(build_price_list(1))
    create_job().catch_up()
    initial_mtimes = get_report_mtimes()

    (inbox / "prices.xlsx").write_bytes(build_price_list(2))
    (inbox / "_metadata.xlsx").write_bytes((inbox / "_metadata.xlsx").read_bytes())
    os.utime(inbox / "prices.xlsx", OLD_FILE_TIMES)
    stop_after_call(monkeypatch, AppendTable, "append", 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        create_job().catch_up()
    (inbox / "prices.xlsx").write_bytes(b"")

    resumed_job = create_job()
    ledger = resumed_job.catch_up().selectExpr(
        "substring_index(file_name, '/', -1) AS name", "*"
    )
    columns = (
        "name",
        "version_no",
        "file_status",
        "line_count",
        "report_rows",
        "asin_count",
        "is_current",
    )
    assert collect_sorted_rows(ledger, *columns) == [
        ("_metadata.xlsx", 1, "ok", 2, 2, 1, False),
        ("_metadata.xlsx", 2, "ok", 2, 2, 1, True),
        ("prices.xlsx", 1, "ok", 2, 2, 1, False),
        ("prices.xlsx", 2, "ok", 2, 2, 1, True),
        ("prices.xlsx", 3, "unreadable", 0, 0, 0, False),
        ("untouched.xlsx", 1, "ok", 2, 2, 1, True),
    ]
    assert (
        resumed_job.rejected().first().reason
        and len(get_report_mtimes()) == 5
        and get_report_mtimes().items() >= initial_mtimes.items()
    )
    for version, path in collect_sorted_rows(
        ledger.filter("name = 'prices.xlsx' AND report_rows > 0"),
        "version_no",
        "report_path",
    ):
        headers, rows = read_report_records(
            (tmp_path / "workbooks" / path).read_bytes()
        )
        assert (
            path.endswith("/prices 09.03.2026.xlsx")
            and rows[0][headers.index("Price")] == version
        )


def test_version_overwritten_before_read_is_marked_unreadable(
    spark, inbox, tmp_path, monkeypatch
):
    job = WorkbookIntake(str(inbox), build_alias_table(spark), str(tmp_path))
    (inbox / "prices.xlsx").write_bytes(build_price_list(1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        stop_after_call(patch, AppendTable, "has_batch", 1)
        job.catch_up()
    (inbox / "prices.xlsx").write_bytes(build_price_list(2))
    assert collect_sorted_rows(job.catch_up(), "version_no", "file_status") == [
        (1, "unreadable"),
        (2, "ok"),
    ]
    assert "replaced or removed" in job.rejected().first().reason
    assert collect_sorted_rows(job.lines.read(), "price") == [("2",), ("9",)]


def test_running_stream_names_reports_by_arrival_date(
    spark, example_dir, inbox, tmp_path, capsys
):
    expected_dates = {datetime.now(timezone.utc).date()}
    query = InboxReports(Inputs(spark, example_dir), str(inbox), str(tmp_path)).start(
        processingTime="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        (inbox / "upload.part").write_bytes(build_price_list(1))
        (inbox / "upload.part").rename(inbox / "prices.xlsx")
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    [report] = tmp_path.glob("workbooks/files/*/*")
    assert report.name in {
        f"prices {day:%d.%m.%Y}.xlsx"
        for day in expected_dates | {datetime.now(timezone.utc).date()}
    }

    assert (
        main(
            [
                "watch",
                str(inbox),
                f"--data={example_dir}",
                f"--out={tmp_path}",
                "--compact",
            ]
        )
        == 0
    )
    assert "1 versions in" in capsys.readouterr().out
