"""Tests that custom buyer and supplier columns pass through from the source files to the report workbook."""

from datetime import date
from decimal import Decimal

import pytest

from offerprep import Inputs, SourcingRun
from offerprep.cli import main
from offerprep.operators.columns import get_column_headers
from offerprep.operators.joins import resolve_collisions
from offerprep.plans.intake import deliver_in_buyer_format
from offerprep.sinks.reports import write_report
from offerprep.sources.frames import single_offer
from tests.spreadsheets import read_report_records, build_workbook
from tests.tables import collect_sorted_rows

ALBA = 4000000000011
DUNA = 4000000000042
RECOVERED = 4000000000066
REQUIRED_HEADERS = ["Barcode", "ASIN", "SKU", "prohibited"]


@pytest.fixture
def files(tmp_path):
    sheets = {
        "catalog/1.xlsx": [
            [
                *REQUIRED_HEADERS,
                "Size (ML)",
                "Notes",
                "notes",
                "Origin",
                "Net Wt.",
                "Brand",
                "qty",
                "Cost",
            ],
            [
                ALBA,
                "B01",
                "Alba",
                0,
                50,
                "buyer's",
                "replaced",
                "FR",
                1.5,
                "Own",
                True,
                9,
            ],
        ],
        "catalog/_2.xlsx": [
            ["Size (ML)", *REQUIRED_HEADERS, "Notes"],
            ["3 x 10", DUNA, "B05", "Duna", 0, "N/A"],
        ],
        "inbox/a.xlsx": [
            ["barcode", "description", "price", "Notes", "Lot", "LOT", "Origin"],
            [ALBA, "Alba", 5, "supplier's", "24.10", Decimal("1.5E+20"), False],
            [DUNA, "Sol", 5, "NULL", 7, "007", "TRUE"],
            [RECOVERED, "Halo", 5, None, None, None, "x"],
        ],
        "inbox/b.xlsx": [["barcode", "description", "price"], [ALBA, "Alba", 6]],
    }
    for name, (headers, *rows) in sheets.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(build_workbook(headers, rows))
    return tmp_path


def test_passthrough_columns_preserve_headers_and_cell_types(spark, example_dir, files):
    inbox_path, catalog_path, out_dir = (
        f"{files}/{name}" for name in ("inbox/a.xlsx", "catalog", "out")
    )
    cells_df = deliver_in_buyer_format(
        Inputs(spark, example_dir),
        inbox_path,
        catalog_path,
        out_dir,
        "June",
        date(2026, 6, 2),
    )
    assert collect_sorted_rows(cells_df.select("file_name").distinct()) == [
        ("June 02.06.2026.xlsx",)
    ]
    assert collect_sorted_rows(
        cells_df, "asin", "header", "cell_type", "number_value", "text_value"
    ) == [
        ("B01", "Brand", "text", None, "Own"),
        ("B01", "Net Wt.", "number", 1.5, None),
        ("B01", "Notes", "text", None, "buyer's"),
        ("B01", "Origin", "text", None, "FR"),
        ("B01", "Size (ML)", "number", 50, None),
        ("B01", "lot", "number", 1.5e20, None),
        ("B01", "lot", "text", None, "24.10"),
        ("B01", "notes", "text", None, "supplier's"),
        ("B01", "origin", "boolean", None, "FALSE"),
        ("B01", "qty", "boolean", None, "TRUE"),
        ("B05", "Size (ML)", "text", None, "3 x 10"),
        ("B05", "lot", "number", 7, None),
        ("B05", "lot", "text", None, "007"),
        ("B05", "origin", "text", None, "TRUE"),
        ("B09", "origin", "text", None, "x"),
    ]


@pytest.mark.parametrize("way", ["at once", "in stages", "by index"])
def test_report_preserves_headers_and_types_in_every_run_mode(
    spark, example_dir, files, way
):
    catalog_arg = f"--catalog={files}/catalog"
    inbox_path = f"{files}/inbox"
    name_arg = "--report-name=Summer"
    commands = {
        "at once": [
            ["workbooks", inbox_path, catalog_arg, "--report-name=Spring"],
            ["workbooks", inbox_path, catalog_arg, name_arg],
        ],
        "in stages": [
            ["stage", "prepare", "--inbox", inbox_path],
            ["stage", "resolve", catalog_arg],
            ["stage", "report", "--workbooks", name_arg],
        ],
        "by index": [
            ["index", catalog_arg],
            ["workbooks", inbox_path, f"--index={files}/out/index", name_arg],
        ],
    }
    for command in commands[way]:
        assert (
            main(
                [
                    *command,
                    f"--data={example_dir}",
                    "--run-date=2026-07-01",
                    f"--out={files}/out",
                ]
            )
            == 0
        )

    assert len(
        list(files.glob("out/workbooks/files/*/Spring 01.07.2026.xlsx"))
    ) == 2 * (way == "at once")
    sheets = [
        read_report_records(path.read_bytes())
        for path in files.glob("out/workbooks/files/*/Summer 01.07.2026.xlsx")
    ]
    without_extras, with_extras = sorted(
        (list(zip(headers, rows[0])) for headers, rows in sheets), key=len
    )
    assert without_extras == [
        ("Barcode", ALBA),
        ("ASIN", "B01"),
        ("Description", "Alba"),
        ("Size (ML)", 50),
        ("Price", 6),
        ("FBA Fee", Decimal("5.1")),
        ("BB", Decimal("28.5")),
        ("Notes", "buyer's"),
        ("notes", "replaced"),
        ("Origin", "FR"),
        ("Net Wt.", 1.5),
        ("Target", None),
        ("Brand", "Own"),
        ("Cost", None),
        ("qty", True),
        ("brand", None),
    ]
    assert [cell for cell in with_extras if cell[0].lower() in ("notes", "origin")] == [
        ("Notes", "buyer's"),
        ("Origin", "FR"),
        ("notes", "supplier's"),
        ("origin", False),
    ]


def test_catalog_supports_arbitrary_headers(spark, example_dir, files):
    headers = [
        "a.b",
        "`x`",
        "Notes",
        "NOTES",
        "Notes",
        "_all",
        "_row",
        "_key_0",
        "cells",
        "offer_id",
        "Asin",
        "גודל",
    ]
    rows = [
        [ALBA, "B01", "x", 0, *range(len(headers))],
        [DUNA, "B05", "x", 0, *headers],
    ]
    (files / "odd.xlsx").write_bytes(
        build_workbook([*REQUIRED_HEADERS, *headers], rows)
    )
    inbox_path, catalog_path, out_dir = (
        f"{files}/{name}" for name in ("inbox/b.xlsx", "odd.xlsx", "out")
    )
    cells_df = deliver_in_buyer_format(
        Inputs(spark, example_dir),
        inbox_path,
        catalog_path,
        out_dir,
        "June",
        date(2026, 6, 2),
    )
    assert collect_sorted_rows(cells_df, "number_value", "header") == list(
        enumerate(headers)
    )


def test_column_name_collisions_are_case_sensitive(spark):
    left_df = spark.sql("SELECT 1 AS key, 'left' AS Notes, 'left' AS lot")
    joined_df = resolve_collisions(
        left_df,
        spark.sql("SELECT 1 AS key, 'right' AS notes, string(NULL) AS lot"),
        ["key"],
    )
    assert dict(zip(get_column_headers(joined_df).values(), joined_df.first())) == {
        "key": 1,
        "notes": "right",
        "lot": None,
        "Notes": "left",
    }


def test_columns_sharing_internal_names_are_resolved_by_header(
    spark, example_dir, tmp_path
):
    inputs = Inputs(spark, example_dir)
    offer_df = spark.sql(
        f"SELECT 1 AS place, '{ALBA}' AS ean, 'Alba' AS item, '5' AS cost, 'supplier' AS Origin"
    )
    catalog_df = inputs["catalog_listings"].selectExpr(
        "*", "'buyer' AS origin", "'buyer' AS extras"
    )
    report_df = SourcingRun(
        inputs.replacing(catalog_listings=catalog_df, **single_offer(offer_df, "place"))
    ).report
    cells = zip(get_column_headers(report_df).values(), report_df.first())
    assert [cell for cell in cells if cell[0] in ("origin", "extras")] == [
        ("extras", "buyer"),
        ("origin", "supplier"),
    ]
    write_report(report_df, str(tmp_path), None, date(2026, 7, 1))
    assert {"Barcode", "extras", "origin"} <= set(
        next(tmp_path.glob("*/*.csv")).read_text().splitlines()[0].split(",")
    )
