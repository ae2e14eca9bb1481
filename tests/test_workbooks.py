import os
import tracemalloc
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from offerprep import Inputs, Options, SourcingRun
from offerprep.definitions import build_query
from offerprep.plans import intake
from offerprep.plans.reports import export_report_workbooks
from offerprep.sinks.workbooks import export_workbooks
from offerprep.sources import workbooks, xlsx
from offerprep.sources.aliases import DEFAULT_ALIASES, build_alias_table
from offerprep.steps.reports import scan_offers
from offerprep.storage.folders import materialize
from offerprep.storage.tables import AppendTable
from offerprep.streaming.workbooks import WorkbookIntake, stream_workbook_intake
from tests import worked_example as example
from tests.comparison import assert_matches_sql, run_sql
from tests.spreadsheets import (
    read_report_records,
    reference_scan_workbook,
    workbook_from_xml,
    build_workbook,
)
from tests.tables import read_table, collect_sorted_rows, write_tables
from tests.test_streaming import OLD_FILE_TIMES, stop_after_call

REPORT_DATE = date(2026, 7, 1)
REPORT_HEADERS = [
    "Barcode",
    "ASIN",
    "Description",
    "size_ml",
    "Qnty",
    "Price",
    "FBA Fee",
    "BB",
    "gender",
    "product_type",
    "weight_g",
    "brand",
    "Target",
    "lot",
    "Cost",
    "notes",
]


def read_first_sheet(content):
    header, rows = xlsx.read_first_sheet(content)
    return {1: header, **{row_num: cells for row_num, cells, _ in rows}}


def reference_scan_archive(data_dir, aliases):
    return {
        row["workbook_id"]: reference_scan_workbook(row["file_bytes"], aliases)
        for row in read_table(data_dir, "offer_workbooks")
    }


def flatten_scan_lines(scans):
    return sorted(
        (workbook_id, *line)
        for workbook_id, (*_, lines) in scans.items()
        for line in lines
    )


@pytest.fixture(scope="module")
def scans(sample_dir):
    aliases = {
        row["header_text"]: row["field_name"]
        for row in read_table(sample_dir, "header_aliases")
    }
    return reference_scan_archive(sample_dir, aliases)


@pytest.fixture(scope="module")
def scans_as_offers(scans, sample_dir, tmp_path_factory):
    """Write the sample tables, replacing the offers with the lines parsed from the workbooks."""
    lines = flatten_scan_lines(scans)
    offers = {
        line[0]: {"offer_id": line[0], "has_stock": line[7], "has_brand": line[8]}
        for line in lines
    }
    return write_tables(
        tmp_path_factory.mktemp("scanned"),
        offer_files=list(offers.values()),
        offer_lines=[(*line[:7], "\f".join(line[9]) or None) for line in lines],
        **{name: read_table(sample_dir, name) for name in example.TABLES},
    )


def test_reads_all_cell_types_at_correct_positions():
    content = workbook_from_xml(
        '<row r="1"><c r="E1"><v>1</v></c></row>'
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="b"><v>1</v></c><c r="E2"><v>4.0E12</v></c></row>'
        '<row><c t="e"><v>#DIV/0!</v></c><c t="str"><f>A1</f><v>a_x000D_b</v></c><c><f>A1</f></c>'
        '<c t="inlineStr"><is><t> x </t></is></c></row>',
        "<si><r><t>Al</t></r><r><t>ba </t></r><rPh><t>sound</t></rPh></si>",
    )
    assert read_first_sheet(content) == {
        1: [None, None, None, None, "1"],
        2: [None, "Alba ", "TRUE", None, "4.0E12"],
        3: [None, "a\rb", None, " x "],
    }
    assert [cell_types for *_, cell_types in xlsx.read_first_sheet(content)[1]] == [
        "ttbtn",
        "tttt",
    ]


@pytest.mark.parametrize(
    "far_cell", ['<c r="XFD{0}" s="1"/>', '<c r="XFD{0}"><v>9</v></c>']
)
def test_reads_sparse_sheet_with_bounded_memory(monkeypatch, far_cell):
    monkeypatch.setattr(xlsx, "_HELD_BYTES", 1 << 20)
    rows_xml = "".join(
        f'<row r="{n}"><c><v>{n}</v></c>{far_cell.format(n)}</row>'
        for n in range(2, 20_000)
    )
    content = workbook_from_xml('<row r="1"><c><v>1</v></c></row>' + rows_xml)
    tracemalloc.start()
    try:
        assert (
            sum(
                cells == [str(row_num)]
                for row_num, cells, _ in xlsx.read_first_sheet(content)[1]
            )
            == 19_998
        )
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


def test_writer_preserves_cell_types():
    cells = [
        50,
        "50",
        "24.10",
        Decimal("1.5E+20"),
        Decimal("-0.25"),
        "007",
        True,
        False,
        "TRUE",
    ]
    [row] = read_report_records(build_workbook(["x"] * len(cells), [cells]))[1]
    assert row == cells and [type(cell) for cell in row[1:]] == [
        type(cell) for cell in cells[1:]
    ]


@settings(max_examples=200)
@given(
    st.lists(
        st.text() | st.sampled_from(["_x000D_", "_x005F_x0041_", "_x0041\0"]),
        min_size=1,
        max_size=30,
    )
)
def test_arbitrary_text_round_trips(cells):
    assert read_first_sheet(build_workbook(cells, [cells])) == {1: cells, 2: cells}


def test_scan_matches_reference(spark, sample_dir, scans, tmp_path):
    assert collect_sorted_rows(
        intake.scan_offer_workbooks(spark, sample_dir, str(tmp_path))
    ) == flatten_scan_lines(scans)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).filter(
        "reason IS NOT NULL"
    )
    expected = sorted(
        (workbook_id, scan[0]) for workbook_id, scan in scans.items() if scan[0] != "ok"
    )
    assert (
        expected
        and collect_sorted_rows(rejected_df, "workbook_id", "file_status") == expected
    )


def test_scan_with_default_aliases_matches_reference(spark, sample_dir):
    assert collect_sorted_rows(scan_offers(spark, sample_dir)) == flatten_scan_lines(
        reference_scan_archive(sample_dir, DEFAULT_ALIASES)
    )


def test_validation_matches_reference(spark, sample_dir, scans):
    expected = sorted(
        (workbook_id, *scan[:3], len(scan[3])) for workbook_id, scan in scans.items()
    )
    assert (
        collect_sorted_rows(intake.validate_offer_workbooks(spark, sample_dir))
        == expected
    )


def test_ledger_counts_match_reference(spark, sample_dir, scans_as_offers):
    expected_sql = f"""
        SELECT offer_id AS workbook_id, count(*) AS line_count, count(barcode) AS coded_lines,
            count(price) AS priced_lines
        FROM ({build_query("parse_offer_lines")}) GROUP BY offer_id"""
    ledger_df = stream_workbook_intake(spark, sample_dir)
    assert_matches_sql(
        ledger_df.filter("line_count > 0").drop("file_status"),
        expected_sql,
        scans_as_offers,
    )


def test_workbook_report_matches_sourcing_report_on_parsed_lines(
    spark, sample_dir, scans, scans_as_offers, tmp_path
):
    expected_sql = f"""
        SELECT offer_id AS workbook_id, row_pos, barcode, asin, description, qnty, price, fba_fee, bb, brand,
            coalesce(string_split(lot, chr(12)), []) AS extras
        FROM ({build_query("sourcing_report")})"""
    row_count = assert_matches_sql(
        intake.workbook_sourcing_report(spark, sample_dir, str(tmp_path)),
        expected_sql,
        scans_as_offers,
    )
    report_paths = list(tmp_path.glob("workbooks/files/*/*01.07.2026.xlsx"))
    assert len(report_paths) == sum(scan[0] == "ok" for scan in scans.values())
    assert (
        sum(len(read_report_records(path.read_bytes())[1]) for path in report_paths)
        == row_count
    )


def test_exported_workbooks_match_report(spark, data_dir, tmp_path):
    def to_cell_value(header, value):
        is_numeric_label = (
            header in ("Qnty", "Price") and value is not None and value[-1].isdigit()
        )
        return Decimal(value) if is_numeric_label or isinstance(value, int) else value

    report_rows = run_sql(build_query("sourcing_report"), data_dir).to_pylist()
    exported = {
        row.offer_id: row
        for row in export_report_workbooks(spark, data_dir, str(tmp_path)).collect()
    }
    for offer in read_table(data_dir, "offer_files"):
        workbook = exported.pop(offer["offer_id"])
        headers, rows = read_report_records(workbook.file_bytes)
        expected_rows = [
            dict(zip(REPORT_HEADERS, list(row.values())[2:]))
            for row in report_rows
            if row["offer_id"] == offer["offer_id"]
        ]
        assert (
            headers
            == workbook.headers
            == [name for name in REPORT_HEADERS if name != "Qnty" or offer["has_stock"]]
        )
        assert sorted(map(repr, rows)) == sorted(
            repr([to_cell_value(name, row[name]) for name in headers])
            for row in expected_rows
        )
        assert [row[:2] for row in rows] == sorted(row[:2] for row in rows)
        assert workbook.row_count == len(rows)
        assert workbook.file_name == (
            f"{offer['report_name']} 01.07.2026.xlsx"
            if offer["report_name"]
            else "FINAL.xlsx"
        )
        [file] = (tmp_path / "files" / str(offer["offer_id"])).iterdir()
        assert file.read_bytes() == workbook.file_bytes and file.name.endswith(
            workbook.file_name[-10:]
        )
    assert not exported


@pytest.mark.parametrize(("max_rows", "fits"), [(5, True), (4, False)])
def test_report_over_sheet_row_limit_is_skipped_not_truncated(
    spark, example_dir, tmp_path, max_rows, fits
):
    run = SourcingRun.standard(spark, example_dir)
    [row] = export_workbooks(
        run.report, run.inputs["offer_files"], REPORT_DATE, str(tmp_path), max_rows
    ).collect()
    assert (row.row_count, row.path is not None, any(tmp_path.rglob("*.xlsx"))) == (
        4,
        fits,
        fits,
    )


def test_exports_only_requested_offers(spark, awkward_dir, tmp_path):
    run = SourcingRun.standard(spark, awkward_dir)
    [row] = export_workbooks(
        run.report,
        run.inputs["offer_files"].filter("offer_id = 0"),
        REPORT_DATE,
        str(tmp_path),
    ).collect()
    assert (
        len(read_report_records((tmp_path / row.path).read_bytes())[1])
        == run.report.filter("offer_id = 0").count()
        > 0
    )


def test_long_and_sanitized_file_names_do_not_collide(
    spark, example_dir, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    run = SourcingRun.standard(spark, example_dir)
    report_df, paths = materialize(run.report), []
    variants = ["north", "south"]
    names = [
        *[f"{'x' * 50} {s} {'y' * 20}" for s in variants],
        *[f"{'א' * 200} {s} y" for s in variants],
        "a/b",
        "a_b",
    ]
    for name in names:
        offers_df = run.inputs["offer_files"].withColumn("report_name", F.lit(name))
        paths.append(
            tmp_path
            / export_workbooks(report_df, offers_df, REPORT_DATE, str(tmp_path))
            .first()
            .path
        )
    assert (
        sorted(tmp_path.glob("files/1/*")) == sorted(paths)
        and paths[0].name == f"{names[0]} 01.07.2026.xlsx"
    )
    assert all(len(read_report_records(path.read_bytes())[1]) == 4 for path in paths)


@pytest.fixture
def inbox(tmp_path):
    """Create an inbox with one valid price list and several files that are corrupt or have invalid headers."""
    inbox_dir = tmp_path / "in box"
    (inbox_dir / "März").mkdir(parents=True)
    valid_workbook = build_workbook(
        [*example.HEADERS, "Gender", "lot"],
        [[*line, None, "again"] for line in example.LINES],
    )
    files = {
        "März/Angebot 1.2.XLSX": valid_workbook,
        "März/empty.xlsx": b"",
        "also empty.xlsx": b"",
        "cut short.xlsx": valid_workbook[:-30],
        "broken xml.xlsx": workbook_from_xml("<row>"),
        "clash.xlsx": build_workbook(["EAN", "item", " UPC"]),
        "no header row.xlsx": workbook_from_xml('<row r="2"><c><v>1</v></c></row>'),
        "notes.txt": b"",
    }
    for name, content in files.items():
        (inbox_dir / name).write_bytes(content)
    return inbox_dir


def collect_file_statuses(files_df):
    return {
        row.file_name.rpartition("/")[2]: row.file_status for row in files_df.collect()
    }


REJECTED_FILE_STATUSES = {
    "empty.xlsx": "unreadable",
    "also empty.xlsx": "unreadable",
    "cut short.xlsx": "unreadable",
    "broken xml.xlsx": "unreadable",
    "clash.xlsx": "clash",
    "no header row.xlsx": "missing",
}


def test_supplier_file_to_report_file_end_to_end(spark, example_dir, inbox, tmp_path):
    inputs = Inputs(spark, example_dir, header_aliases=build_alias_table(spark))
    scan = intake.load_workbook_folder(inputs, str(inbox), str(tmp_path / "out"))
    for allowed_brands in ((), ("Duna",)):
        options = Options(drop_restricted=True, allowed_brands=allowed_brands)
        intake.report_on_workbooks(
            inputs, scan, str(tmp_path / "out"), REPORT_DATE, options
        )

    [file] = tmp_path.glob("out/workbooks/files/*/*")
    headers, rows = read_report_records(file.read_bytes())
    assert file.name == "Angebot 1.2 01.07.2026.xlsx"
    assert headers[8:] == [
        "product_type",
        "weight_g",
        "notes",
        "brand",
        "Target",
        "lot",
        "Cost",
        "gender",
        "lot",
    ]
    assert [row[1] for row in rows] == ["B08", "B01", "B05", "B09"]
    assert rows[1][:8] == [
        4000000000011,
        "B01",
        "ALBA-ROSE-50",
        None,
        "80+",
        *map(Decimal, ("11.9", "5.1", "28.5")),
    ]
    assert rows[1][11:] == ["alba", None, "L1", None, None, "again"]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert collect_file_statuses(rejected_df) == REJECTED_FILE_STATUSES
    assert (
        rejected_df.filter("file_status = 'clash'").first().reason.endswith("EAN,  UPC")
    )


def test_inbox_stream_records_invalid_and_empty_files_once(spark, inbox, tmp_path):
    job = WorkbookIntake(
        str(inbox), build_alias_table(spark), str(tmp_path / "out"), files_per_batch=4
    )
    assert job.catch_up().count() == 7
    (inbox / "late and empty.xlsx").write_bytes(b"")
    assert job.catch_up().count() == 8
    assert collect_file_statuses(job.rejected()) == {
        **REJECTED_FILE_STATUSES,
        "late and empty.xlsx": "unreadable",
    }
    assert job.lines.read().count() == len(example.LINES)


@pytest.fixture
def inbox_of_namesakes(tmp_path):
    """Create price lists with duplicate names or names Spark treats as hidden, using each file's index as its barcode."""
    names = [
        "a/workbook-1.xlsx",
        "b/workbook-1.xlsx",
        "archive-0/workbook-1.xlsx",
        "_june.xlsx",
        "_old/x.xlsx",
    ]
    for i, name in enumerate(
        [*names, "_a=b.xlsx", ".draft.xlsx", "_metadata june.xlsx"], start=1
    ):
        column_step = 1 if i % 2 else -1
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        content = build_workbook(
            ["ean", "item", "price"][::column_step],
            [[str(i), "x", "0.5"][::column_step]],
        )
        (tmp_path / "inbox" / name).write_bytes(content)
    return tmp_path / "inbox"


def test_each_file_is_scanned_as_separate_offer(spark, inbox_of_namesakes):
    scan = workbooks.scan_offers(
        workbooks.read_workbook_files(spark, str(inbox_of_namesakes)),
        build_alias_table(spark),
    )
    lines = collect_sorted_rows(scan.lines, "barcode", "price", "workbook_id")
    assert [line[:2] for line in lines] == [(str(i), "0.5") for i in range(1, 9)]
    assert len({line[2] for line in lines}) == 8 and lines[2][2] == 1


def test_chunked_sheet_scan_preserves_lines_without_shuffle(spark):
    rows = [[str(row_num), "x" * 100, "1"] for row_num in range(2, 1_000)]
    files = [(1, "long.xlsx", build_workbook(["ean", "item", "price"], rows))]
    archive_df = spark.createDataFrame(
        files, "workbook_id long, file_name string, file_bytes binary"
    )
    scan = workbooks.scan_offers(archive_df, build_alias_table(spark))
    assert collect_sorted_rows(scan.lines, "row_pos", "barcode") == [
        (row_num, str(row_num)) for row_num in range(2, 1_000)
    ]
    assert (
        scan.files.count() == 1
        and "Exchange" not in scan.lines._jdf.queryExecution().executedPlan().toString()
    )


def test_inbox_stream_ingests_backdated_and_hidden_files_exactly_once(
    spark, inbox_of_namesakes, tmp_path, monkeypatch
):
    def create_job():
        return WorkbookIntake(
            str(inbox_of_namesakes), build_alias_table(spark), str(tmp_path / "out")
        )

    # Fail after the files' lines are written but before their ledger entries are.
    stop_after_call(monkeypatch, AppendTable, "append", 2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        create_job().catch_up()
    for name, barcode in (("old.xlsx", "9"), ("_june.xlsx", "10")):
        (inbox_of_namesakes / name).write_bytes(
            build_workbook(["ean", "item", "price"], [[barcode, "x", "1"]])
        )
        os.utime(inbox_of_namesakes / name, OLD_FILE_TIMES)
    for _ in range(2):
        assert create_job().catch_up().select("workbook_id").distinct().count() == 10
    assert collect_sorted_rows(create_job().lines.read(), "barcode") == sorted(
        (str(i),) for i in range(1, 11)
    )
    assert collect_sorted_rows(create_job().read(), "version_no") == [(1,)] * 9 + [(2,)]
