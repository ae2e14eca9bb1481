"""Tests for applying lookup and market exports to a stored index incrementally, without a rebuild."""

from decimal import Decimal

import pytest

from offerprep import Inputs, Options, SourcingRun
from offerprep.cli import main
from offerprep.operators.columns import get_column_headers
from offerprep.storage.folders import materialize
from offerprep.upkeep.index import ListingIndex
from tests import worked_example as example
from tests.tables import collect_sorted_rows, table, write_tables

CATALOG = [
    (1, "1", "A", "a", 0),
    (2, "2", "A", "a", 0),
    (3, "3", "B", "b", 0),
    (4, "4", "C", "c", 1),
]
DUPLICATE_MARKET_ROWS = [("A", 1, 1, 10, 10, 10, 2)] * 2


@pytest.fixture
def index(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        catalog_listings=CATALOG,
        market_listings=DUPLICATE_MARKET_ROWS,
    )
    inputs = Inputs(spark, data_dir)
    listing_index = ListingIndex(spark, str(tmp_path / "index"))
    catalog_df = inputs["catalog_listings"].selectExpr(
        "*", "50 AS `Net Wt.`", "'FR' AS Origin"
    )
    listing_index.rebuild(
        SourcingRun(
            inputs.replacing(catalog_listings=catalog_df), Options(max_rank=1_000)
        )
    )
    return listing_index


def export(spark, export_type, *rows):
    return spark.createDataFrame(table(f"{export_type}_listings", list(rows)))


def prices(df):
    return collect_sorted_rows(df, "barcode", "asin", "bb")


def test_add_lookup_inserts_only_new_pairs_for_barcodes_missing_from_catalog(
    spark, index, tmp_path
):
    bucket_files = sorted(tmp_path.glob("index/*/rows/*"))
    index.add_lookup(
        export(spark, "lookup", ("A", "05, 5, 3"), (" D", "4,6"), (None, "7")), "monday"
    )
    index.add_lookup(export(spark, "lookup", ("D", "6"), ("E", None, "6")), "tuesday")
    index.add_lookup(export(spark, "lookup", ("F", "8")), "monday")

    reopened_index = ListingIndex(spark, index.path)
    added_df = reopened_index.read().filter("origin = 'lookup'")
    assert prices(added_df) == [
        (5, "A", 10),
        (5, "A", 10),
        (6, "D", None),
        (6, "E", None),
    ]
    assert collect_sorted_rows(reopened_index.unpriced_asins()) == [("D",), ("E",)]
    assert sorted(tmp_path.glob("index/*/rows/*")) == bucket_files


def test_apply_market_uses_latest_export_per_listing(spark, index):
    headers = get_column_headers(index.read())
    monday_df = export(
        spark,
        "market",
        ("B", 1, 1, 7, 7, 7, 1),
        ("B ", 1, 1, 8, 8, 8, 1),
        ("D", 1, 1, 9, 9, 9, 1),
    )
    index.apply_market(monday_df, "monday")
    index.add_lookup(export(spark, "lookup", ("D", "6")), "monday")
    matched_df = index.rows_for(
        materialize(spark.createDataFrame([(1,), (3,), (4,), (6,)], "barcode long"))
    )
    assert prices(matched_df) == [
        (1, "A", 10),
        (1, "A", 10),
        (3, "B", 7),
        (3, "B", 8),
        (4, None, None),
        (6, "D", 9),
    ]
    assert (
        list(get_column_headers(matched_df).items()) == list(headers.items())
        and index.unpriced_asins().isEmpty()
    )

    tuesday_rows = [
        ("A", 1_000, 1, 10, 10, 10, 2),
        ("B", 1, 1, 6.5, 7, 7, 1),
        ("B", 1, 1, 5, 5, 5, None),
    ]
    index.apply_market(export(spark, "market", *tuesday_rows), "tuesday")
    index.apply_market(monday_df, "monday")
    expected = [
        (1, "A", None),
        (2, "A", None),
        (3, "B", Decimal("6.5")),
        (4, None, None),
        (6, "D", 9),
    ]
    assert prices(index.read()) == expected


def test_rebuild_discards_incremental_updates(spark, index, tmp_path):
    original_prices = prices(index.read())
    index.apply_market(export(spark, "market", ("A",)), "monday")
    index.rebuild(SourcingRun(Inputs(spark, str(tmp_path / "data"))))
    assert prices(index.read()) == original_prices
    assert [path.rpartition("/index/")[2] for path in index.release()] == ["updates/1"]


def test_cli_builds_index_applies_both_exports_and_writes_report(
    spark, example_dir, empty_dir, tmp_path
):
    def format_input_arg(option, table_name, data_dir=example_dir):
        return f"--{option}={data_dir}/{table_name}.parquet"

    out_arg = f"--out={tmp_path}"
    empty_market_arg = format_input_arg("market", "market_listings", empty_dir)
    assert main(["update", out_arg, "--label=june", empty_market_arg]) == 1
    assert (
        main(
            [
                "index",
                out_arg,
                format_input_arg("catalog", "catalog_listings"),
                empty_market_arg,
            ]
        )
        == 0
    )
    assert main(["update", out_arg, "--label=june"]) == 1
    assert (
        main(
            [
                "update",
                out_arg,
                "--label=june",
                format_input_arg("lookup", "lookup_listings"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.text(f"{tmp_path}/asin_worklist/list")) == [
        ("B08",),
        ("B09",),
        ("B10",),
    ]
    assert (
        main(
            [
                "update",
                out_arg,
                "--label=june",
                format_input_arg("market", "market_listings"),
            ]
        )
        == 0
    )

    offer_args = [
        format_input_arg("offer-files", "offer_files"),
        format_input_arg("offer-lines", "offer_lines"),
    ]
    offer_args += [
        format_input_arg("restrictions", "restricted_brands"),
        "--drop-restricted",
    ]
    assert main(["report", out_arg, *offer_args, f"--index={tmp_path}/index"]) == 0
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/report"), *example.COMPARED_COLUMNS
        )
        == example.EXPECTED_REPORT
    )
