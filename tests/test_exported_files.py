import csv
import gzip
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerprep import InputError
from offerprep.operators.catalog import clean_catalog
from offerprep.operators.columns import get_column_headers
from offerprep.sources.exports import FILE_KINDS, scan_table
from tests.spreadsheets import build_workbook
from tests.tables import NEW_YEAR, collect_sorted_rows

MARKET_HEADERS = [field.header for field in FILE_KINDS["market"]]


@pytest.fixture(params=["csv", "parquet", "xlsx"])
def file_format(request):
    return request.param


@pytest.fixture
def export(tmp_path, file_format):
    def write_export(name, headers, *rows):
        path = tmp_path / f"{name}.{file_format}"
        path.parent.mkdir(exist_ok=True)
        if file_format == "csv":
            with path.open("w", encoding="utf-8-sig", newline="") as file:
                csv.writer(file).writerows([headers, *rows])
        elif file_format == "parquet":
            columns = [
                pa.array([row[index] for row in rows], pa.string())
                for index in range(len(headers))
            ]
            pq.write_table(pa.table(columns, names=headers), path)
        else:
            path.write_bytes(build_workbook(headers, rows))

    return write_export


def test_market_columns_are_resolved_by_header_per_file(
    spark, tmp_path, file_format, export
):
    row = [" B1 ", "1.0E7", "NaN", "12.34565", "N/A", "12d", "0"]
    export("export_day=2026-06-01/first file", MARKET_HEADERS, row, row)
    export(
        "export_day=2026-06-02/100%",
        ["Title", *MARKET_HEADERS[::-1]],
        ['a "b",\nc', *row[::-1]],
    )
    export("export_day=2026-06-02/no rows", MARKET_HEADERS)
    df = scan_table(
        spark,
        str(tmp_path),
        "market",
        file_format,
        folder_columns={"export_day": "date"},
    )
    expected_values = ("B1", 1e7, None, Decimal("12.3457"), None, None, 0)
    assert collect_sorted_rows(df) == [
        (date(2026, 6, day), *expected_values) for day in (1, 1, 2)
    ]


def test_missing_header_error_includes_file_and_column(
    spark, tmp_path, file_format, export
):
    export(
        "good",
        ["ASIN", "Product Codes: EAN", "Product Codes: UPC"],
        ["B1", "1,2", None],
    )
    export("bad", ["ASIN", "Product Codes: EAN"], ["B1", "1"])
    with pytest.raises(
        InputError, match=rf"bad\.{file_format} lacks 'Product Codes: UPC'"
    ):
        scan_table(spark, str(tmp_path), "lookup", file_format)
    assert collect_sorted_rows(
        scan_table(spark, str(tmp_path / f"good.{file_format}"), "lookup", file_format)
    ) == [("B1", "1,2", None)]


def test_catalog_preserves_row_order_and_extra_columns(
    spark, tmp_path, file_format, export
):
    export("b", ["prohibited", "SKU", "ASIN", "Barcode"], ["TRUE", "third", "B3", "3"])
    export(
        "a",
        ["Barcode", "ASIN", "SKU", "prohibited", "Avg(FQ>0)", "Vol. ml", " "],
        ["02", "B2", "first", "1.0", "9", "50", "x"],
        ["1", "B1", "#N/A", "no", "9", None, None],
    )
    catalog = clean_catalog(scan_table(spark, str(tmp_path), "catalog", file_format))
    assert catalog.columns == [
        "catalog_row",
        "barcode",
        "asin",
        "sku",
        "prohibited",
        "Vol. ml",
    ]
    volume = 50 if file_format == "csv" else "50"
    assert collect_sorted_rows(catalog) == [
        (1, 2, "B2", "first", 1, volume),
        (2, 1, "B1", None, None, None),
        (3, 3, "B3", "third", 1, None),
    ]


def test_catalog_rejects_null_row_numbers(spark, tmp_path, file_format, export):
    headers = ["catalog_row", "Barcode", "ASIN", "SKU", "prohibited"]
    export("numbered", headers, ["70", "1", "B1", "x", "1"])
    assert collect_sorted_rows(
        scan_table(spark, str(tmp_path), "catalog", file_format),
        "catalog_row",
        "prohibited",
    ) == [(70, 1)]
    export("gap", headers, [None, "2", "B2", "y", "1"])
    with pytest.raises(Exception, match=rf"gap\.{file_format} has a row without"):
        scan_table(spark, str(tmp_path), "catalog", file_format).collect()


def test_restrictions_are_read_verbatim(spark, tmp_path, file_format, export):
    export("list", ["Brand"], ["Blue"], ["corvo "], ["NA"])
    df = scan_table(spark, str(tmp_path), "restrictions", file_format, null_words=("",))
    assert collect_sorted_rows(df) == [("Blue",), ("NA",), ("corvo ",)]


def test_export_timestamp_and_declared_columns_are_preserved(
    spark, tmp_path, file_format, export
):
    timestamps = ["2026-01-01", "2026-01-01 00:00:00", "2026-01-01T02:00:00+02:00"]
    rows = [["B1", *"111111", timestamp, "3", "x"] for timestamp in timestamps]
    export("market", [*MARKET_HEADERS, "Exported_At", "Sellers", "Title"], *rows)
    df = scan_table(
        spark, str(tmp_path), "market", file_format, further_types={"sellers": "int"}
    )
    assert df.columns[-2:] == ["exported_at", "Sellers"]
    assert (
        collect_sorted_rows(df.selectExpr("unix_seconds(exported_at)", "Sellers"))
        == [(NEW_YEAR.timestamp(), 3)] * 3
    )


def test_extra_parquet_column_types_are_preserved(spark, small_dir):
    path = f"{small_dir}/catalog_listings.parquet"
    assert (
        scan_table(spark, path, "catalog", "parquet").dtypes
        == spark.read.parquet(path).dtypes
    )


@pytest.mark.parametrize(
    ("title", "splits"), [('"5"" tall, boxed"', True), ('"two\nlines"', False)]
)
def test_csv_is_splittable_unless_multiline(spark, tmp_path, configure, title, splits):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "list.csv").write_text(
        "title,brand\n" + "".join(f"{title},{n}\n" for n in range(500))
    )
    df = scan_table(spark, str(tmp_path), "restrictions")
    assert collect_sorted_rows(df) == sorted((str(n),) for n in range(500))
    assert (df.rdd.getNumPartitions() > 1) == splits


def test_multiline_csv_does_not_prevent_splitting_other_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    for name, title in (("plain", "one line"), ("with breaks", '"two\nlines"')):
        (tmp_path / f"{name}.csv").write_text(
            "title,brand\n" + "".join(f"{title},{n}\n" for n in range(500))
        )
    df = scan_table(spark, str(tmp_path), "restrictions")
    assert (
        collect_sorted_rows(df) == sorted([(str(n),) for n in range(500)] * 2)
        and df.rdd.getNumPartitions() > 3
    )


def test_reads_hidden_data_files_and_paths_with_special_characters(
    spark, tmp_path, file_format, export
):
    names = [
        "a",
        "_june",
        ".july",
        "_metadata 5",
        "_old/b",
        "day=3/_12:30 +%41",
        "day=4/[1] {a,b}* +%41",
    ]
    for name in names:
        export(name, ["brand"], [name])
    for marker in ("_SUCCESS", ".a.csv.crc", "_committed_1"):
        (tmp_path / marker).write_text("no data")
    df = scan_table(spark, str(tmp_path), "restrictions", file_format, {"day": "int"})
    assert collect_sorted_rows(df, "brand", "day") == sorted(
        zip(names, [None] * 5 + [3, 4])
    )
    assert collect_sorted_rows(
        scan_table(spark, str(tmp_path / f"_june.{file_format}"), "restrictions")
    ) == [("_june",)]


def test_reads_mixed_numeric_and_string_codes_across_files(spark, tmp_path):
    headers = [field.header for field in FILE_KINDS["lookup"]]
    for name, code in (
        ("long", 4006381333931),
        ("double", 4006381333931.0),
        ("text", "01,02"),
    ):
        pq.write_table(
            pa.table([[name], [code], pa.array([None], pa.string())], headers),
            tmp_path / f"{name}.parquet",
        )
    (tmp_path / "book.xlsx").write_bytes(build_workbook(headers, [["book", 7, "08"]]))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{','.join(headers)}\npacked,9\n".encode())
    )
    assert collect_sorted_rows(scan_table(spark, str(tmp_path), "lookup")) == [
        ("book", "7", "08"),
        ("double", "4.006381333931E12", None),
        ("long", "4006381333931", None),
        ("packed", "9", None),
        ("text", "01,02", None),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_row_with_extra_fields_fails_scan_or_is_quarantined(
    spark, tmp_path, multi_line
):
    path = tmp_path / "list.csv"
    rejects_path = str(tmp_path / "rejects")
    path.write_text(
        'ASIN,Product Codes: EAN,Product Codes: UPC\nB1,111,"2,""2",333\nB2,"4,5",\nB3\nB4,,,\n'
    )
    with pytest.raises(
        Exception, match=r"list\.csv has a row with more cells than headers"
    ):
        scan_table(spark, str(path), "lookup", multi_line=multi_line).count()
    df = scan_table(
        spark, str(path), "lookup", multi_line=multi_line, rejects=rejects_path
    )
    assert collect_sorted_rows(df) == [("B2", "4,5", None), ("B3", None, None)]
    assert collect_sorted_rows(spark.read.parquet(rejects_path)) == [
        (f"file:{path}", ["B1", "111", '2,"2', "333"]),
        (f"file:{path}", ["B4", None, None, None]),
    ]


def test_extra_column_types_are_inferred_or_tagged_per_cell_when_mixed(spark, tmp_path):
    headers = [
        "Barcode",
        "ASIN",
        "SKU",
        "prohibited",
        "Size",
        "Boxed",
        "Lot",
        "lot",
        "Wt.",
    ]
    (tmp_path / "a.xlsx").write_bytes(
        build_workbook(headers, [[1, "B1", "x", 0, 50, True, "24.10", 3, 1.5]])
    )
    (tmp_path / "b.xlsx").write_bytes(
        build_workbook(
            headers[::-1], [[2, "B2", "y", 0, "set", False, "7", 4, 2][::-1]]
        )
    )
    catalog = scan_table(spark, str(tmp_path), "catalog")
    assert list(get_column_headers(catalog).values())[5:] == headers[4:]
    assert [row[5:] for row in collect_sorted_rows(catalog)] == [
        (("number", "50"), True, "24.10", 3, 1.5),
        (("text", "set"), False, "7", 4, 2.0),
    ]


def test_empty_directory_returns_no_rows_and_corrupt_file_raises(
    spark, tmp_path, file_format
):
    assert (
        collect_sorted_rows(
            scan_table(spark, str(tmp_path), "catalog", file_format),
            "catalog_row",
            "prohibited",
        )
        == []
    )
    (tmp_path / f"cut.{file_format}").write_bytes(b"")
    with pytest.raises(
        InputError, match=rf"cut\.{file_format} (is unreadable|lacks 'Barcode')"
    ):
        scan_table(spark, str(tmp_path), "catalog")


def test_unknown_extension_requires_explicit_format(spark, tmp_path):
    for name in ("a.csv", "_june.txt"):
        (tmp_path / name).write_text(f"brand\n{name}\n")
    assert collect_sorted_rows(
        scan_table(spark, str(tmp_path), "restrictions", "csv")
    ) == [("_june.txt",), ("a.csv",)]
    with pytest.raises(InputError, match=r"_june\.txt is unreadable"):
        scan_table(spark, str(tmp_path), "restrictions")
