from decimal import Decimal
from pathlib import Path

import pytest

from offerprep.cli import main
from offerprep.sources.exports import FILE_KINDS
from tests import worked_example as example
from tests.spreadsheets import read_report_records, build_workbook
from tests.tables import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_and_documented_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100 and all(line.endswith(".") for line in lines)
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, description in (line.split(maxsplit=1) for line in lines):
        assert f"`{name}`" in job_docs and description in job_docs


def test_report_with_default_options(spark, example_dir, tmp_path):
    input_args = [
        "--data",
        example_dir,
        "--market",
        f"{example_dir}/market_listings.parquet",
    ]
    assert (
        main(
            [
                "report",
                *input_args,
                "--out",
                str(tmp_path),
                "--min-stock",
                "15",
                "--max-rank",
                "600",
                "--skip-lookup",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "report")), "asin", "qnty"
    ) == [("B03", "30"), ("B04", "100")]


@pytest.mark.parametrize("in_stages", [False, True])
def test_xlsx_inputs_produce_xlsx_report(tmp_path, in_stages):
    def write_workbook(name, headers, rows):
        string_rows = [
            [None if cell is None else str(cell) for cell in row] for row in rows
        ]
        (tmp_path / f"{name}.xlsx").write_bytes(
            build_workbook(headers, string_rows, numeric=True)
        )
        return str(tmp_path / f"{name}.xlsx")

    exports = {
        "catalog": [row[1:] for row in example.TABLES["catalog_listings"]],
        "restrictions": example.TABLES["restricted_brands"],
        "lookup": example.TABLES["lookup_listings"],
        "market": example.TABLES["market_listings"],
    }
    input_args = [
        f"--{kind}={write_workbook(kind, [field.header for field in FILE_KINDS[kind]], rows)}"
        for kind, rows in exports.items()
    ]
    options = [
        "--format=xlsx",
        "--drop-restricted",
        "--allow-brand=Duna",
        "--run-date=2026-03-09",
        f"--out={tmp_path}/out",
    ]
    offer_path = write_workbook("Angebot", example.HEADERS, example.LINES)
    catalog_arg, restrictions_arg, lookup_arg, market_arg = input_args
    stage_commands = [
        ["stage", "prepare", "--inbox", offer_path, catalog_arg, restrictions_arg],
        ["stage", "resolve", catalog_arg, lookup_arg],
        ["stage", "report", market_arg, "--workbooks"],
    ]
    for command in (
        stage_commands if in_stages else [["workbooks", offer_path, *input_args]]
    ):
        assert main([*command, *options]) == 0

    [report_path] = tmp_path.glob("out/workbooks/files/*/Angebot 09.03.2026.xlsx")
    assert sorted(
        (row[1], row[0], row[2])
        for row in read_report_records(report_path.read_bytes())[1]
    ) == [row[:3] for row in example.EXPECTED_REPORT]


def test_report_preserves_numbers_and_headers_and_uses_custom_name(tmp_path):
    files = {
        "offer": (["EAN", "Item", "Price", "Cartons"], [7, "Alba", 5, 12]),
        "catalog": (
            ["Barcode", "ASIN", "SKU", "prohibited", "Size ML", "Shelf"],
            [7, "B1", "x", 0, 7.5, "007"],
        ),
        "market": (
            [field.header for field in FILE_KINDS["market"]],
            ["B1", 1, 1, 9, 9, 9, 2],
        ),
    }
    for name, (headers, row) in files.items():
        (tmp_path / f"{name}.xlsx").write_bytes(build_workbook(headers, [row]))
    assert (
        main(
            [
                "workbooks",
                f"{tmp_path}/offer.xlsx",
                f"--catalog={tmp_path}/catalog.xlsx",
                f"--market={tmp_path}/market.xlsx",
                "--format=xlsx",
                "--report-name=Spring deal",
                "--run-date=2026-03-09",
                f"--out={tmp_path}/out",
            ]
        )
        == 0
    )
    [report_path] = tmp_path.glob("out/workbooks/files/*/Spring deal 09.03.2026.xlsx")
    headers, [row] = read_report_records(report_path.read_bytes())
    assert (
        dict(zip(headers, row)).items()
        >= {"Size ML": Decimal("7.5"), "Shelf": "007", "cartons": 12}.items()
    )


def test_out_of_order_stage_or_missing_input_fails_with_clear_error(
    example_dir, tmp_path, capsys
):
    assert (
        main(["stage", "resolve", "--data", example_dir, "--out", str(tmp_path)]) == 1
    )
    assert "Stage 'prepare' is not complete" in capsys.readouterr().err
    assert main(["stage", "prepare", "--out", str(tmp_path)]) == 1
    assert "offer_lines is not given" in capsys.readouterr().err
    assert (
        main(["report", "--data", str(tmp_path / "absent"), "--out", str(tmp_path)])
        == 1
    )
    assert "absent/offer_files.parquet is no Parquet table" in capsys.readouterr().err


def test_runs_job_by_name(spark, example_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "report_name",
                "--data",
                example_dir,
                "--out",
                str(tmp_path),
                "--run-date",
                "2026-03-09",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, "Angebot 09.03.2026")
    ]
