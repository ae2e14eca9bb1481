import csv
from datetime import date

import pytest

from offerprep.sinks.reports import ReportStore, read_report, write_report
from tests.tables import collect_sorted_rows

REPORT_DATE = date(2026, 7, 1)


def report(spark, *rows):
    return spark.createDataFrame(list(rows), "offer_id long, barcode long, asin string")


def offers(spark, *rows):
    return spark.createDataFrame(list(rows), "offer_id long, report_name string")


def test_publish_replaces_only_reprocessed_offers(spark, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    store = ReportStore(spark, str(tmp_path))
    initial_df = report(
        spark, (1, 7, "A"), (1, 5, "B"), (1, 5, "A"), (2, 5, "A"), (3, 5, "A")
    )
    store.publish(
        initial_df, offers(spark, (1, "a/b"), (2, "a/b"), (3, None)), REPORT_DATE
    )
    initial_mtimes = get_file_mtimes()
    for _ in range(2):
        store.publish(
            report(spark, (2, 6, "B")),
            offers(spark, (2, "a/b"), (3, None)),
            date(2026, 7, 2),
        )
        assert collect_sorted_rows(store.read()) == [
            (1, 5, "A"),
            (1, 5, "B"),
            (1, 7, "A"),
            (2, 6, "B"),
        ]
    assert initial_mtimes.items() <= get_file_mtimes().items()
    assert collect_sorted_rows(store.index.read(), "dated_name") == [
        ("FINAL",),
        ("a/b 01.07.2026",),
        ("a/b 02.07.2026",),
    ]
    assert [collect_sorted_rows(store.read_offer(offer_id)) for offer_id in (2, 3)] == [
        [(2, 6, "B")],
        [],
    ]


def test_failed_publish_preserves_existing_reports(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path))
    store.publish(report(spark, (1, 5, "A")), offers(spark, (1, "x")), REPORT_DATE)
    failing_df = offers(spark, (1, "x")).selectExpr(
        "offer_id", "string(raise_error('stop')) AS report_name"
    )
    with pytest.raises(Exception, match="stop"):
        store.publish(report(spark, (1, 6, "B")), failing_df, REPORT_DATE)
    assert (
        collect_sorted_rows(store.read())
        == collect_sorted_rows(store.read_offer(1))
        == [(1, 5, "A")]
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_report_overwrites_only_report_with_same_name(
    spark, tmp_path, file_format
):
    for name, asin in ((None, "A"), ("סחר a/b", "B"), ("סחר a/b", "C")):
        write_report(
            report(spark, (1, 5, asin)), str(tmp_path), name, REPORT_DATE, file_format
        )
    stored_df = read_report(spark, str(tmp_path), report(spark).schema, file_format)
    assert collect_sorted_rows(stored_df) == [
        (1, 5, "A", "FINAL"),
        (1, 5, "C", "סחר a/b 01.07.2026"),
    ]


def test_large_offer_is_globally_sorted_across_part_files(spark, tmp_path):
    rows = [(1, i * 7919 % 500, asin) for i in range(500) for asin in "BA"]
    write_report(report(spark, *rows), str(tmp_path), None, REPORT_DATE)
    part_files = sorted(tmp_path.glob("dated_name=FINAL/part-*"))
    stored_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(part_files) > 1 and [
        (1, int(row["Barcode"]), row["ASIN"]) for row in stored_rows
    ] == sorted(rows)


def test_write_report_uses_single_directory_and_removes_stale_rows(spark, tmp_path):
    full_df = report(spark, *[(offer_id, 5, "A") for offer_id in range(50)]).selectExpr(
        "*", "7 AS row_pos"
    )
    for df, expected_ids in (
        (full_df, range(50)),
        (full_df.filter("offer_id = 3"), [3]),
        (full_df.limit(0), []),
    ):
        write_report(df, str(tmp_path), "June [2] 100%", REPORT_DATE)
        assert collect_sorted_rows(
            read_report(spark, str(tmp_path), full_df.schema), "offer_id"
        ) == [(offer_id,) for offer_id in expected_ids]
        [report_dir] = [path for path in tmp_path.rglob("*") if path.is_dir()]
        assert (
            min(report_dir.glob("part-*")).read_text().splitlines()[0]
            == "offer_id,Barcode,ASIN"
        )
