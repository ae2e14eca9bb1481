from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from offerprep import InputError, Inputs, Options, SourcingRun
from offerprep.audits.restrictions import restriction_misses
from offerprep.options import STANDARD
from offerprep.plans.reports import sourcing_report
from offerprep.plans.worklists import asin_worklist, barcode_worklist
from offerprep.sources.aliases import DEFAULT_ALIASES
from offerprep.sources.frames import rename_headers, single_offer
from tests import worked_example as example
from tests.tables import collect_sorted_rows, table, write_tables

ALLOWED_BRAND_OPTIONS = Options(drop_restricted=True, allowed_brands=("Duna",))


def sheet(spark, headers, lines):
    schema = ", ".join(
        ["place long", *[f"c{index} string" for index in range(len(headers))]]
    )
    return spark.createDataFrame(
        [(row_pos, *line) for row_pos, line in enumerate(lines)], schema
    ).toDF("place", *headers)


def build_single_offer_report(
    spark, data_dir, headers, lines, options=ALLOWED_BRAND_OPTIONS
):
    return SourcingRun(
        Inputs(spark, data_dir, **single_offer(sheet(spark, headers, lines), "place")),
        options,
    ).report


@pytest.mark.parametrize(
    "headers", [example.HEADERS, ["ברקוד", "שם פריט", " מחיר", "כמות במלאי", "LOT"]]
)
def test_worked_example(spark, example_dir, headers):
    assert (
        collect_sorted_rows(
            build_single_offer_report(spark, example_dir, headers, example.LINES),
            *example.COMPARED_COLUMNS,
        )
        == example.EXPECTED_REPORT
    )


def test_missing_empty_and_disabled_lookup_produce_same_report(spark, example_dir):
    inputs = Inputs(spark, example_dir)
    non_lookup_tables = (
        "offer_files",
        "offer_lines",
        "restricted_brands",
        "catalog_listings",
        "market_listings",
    )
    runs = [
        SourcingRun(
            Inputs(spark, **{name: inputs[name] for name in non_lookup_tables}),
            STANDARD,
        ),
        SourcingRun(
            inputs.replacing(lookup_listings=inputs["lookup_listings"].limit(0)),
            STANDARD,
        ),
        SourcingRun(inputs, replace(STANDARD, use_lookup=False)),
    ]
    for run in runs:
        assert (
            collect_sorted_rows(run.report, *example.COMPARED_COLUMNS)
            == example.EXPECTED_REPORT[:2]
        )


def test_lines_without_stock_are_not_merged_and_use_first_description(
    spark, example_dir
):
    lines = [
        ["4000000000042", "Sol - Alba", None],
        ["4000000000042", "Other words", "3"],
    ]
    report_df = build_single_offer_report(
        spark,
        example_dir,
        ["ean", "item", "cost"],
        lines,
        replace(STANDARD, brand_rule="hyphen"),
    )
    assert collect_sorted_rows(
        report_df, "row_pos", "description", "price", "qnty", "brand"
    ) == [
        (0, "Sol - Alba", "no price", None, "sol"),
        (1, "Sol - Alba", "3.0000", None, "other words"),
    ]


def test_preserves_supplier_columns_with_special_or_conflicting_names(
    spark, example_dir
):
    headers = ["ean", "item", "cost", "Art. `No`", "Origin", "SKU", "Gender"]
    report_df = build_single_offer_report(
        spark,
        example_dir,
        headers,
        [["4000000000011", "Alba", "1", "A-1", "FR", "S-1", "W"]],
    )
    assert report_df.columns.count("gender") == 1
    row = report_df.first().asDict()
    assert row["description"] == "ALBA-ROSE-50"
    assert [
        row[name] for name in ("art. `no`", "supplier origin", "supplier sku", "gender")
    ] == ["A-1", "FR", "S-1", "W"]


def test_offer_report_is_independent_of_other_offers_and_partitioning(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    single_offer_inputs = inputs.replacing(
        offer_lines=inputs["offer_lines"].filter("offer_id = 0").repartition(7)
    )
    expected = collect_sorted_rows(
        SourcingRun(inputs, own_options=True).report.filter("offer_id = 0")
    )
    assert (
        expected
        and collect_sorted_rows(
            SourcingRun(single_offer_inputs, own_options=True).report
        )
        == expected
    )


def test_input_error_lists_all_missing_columns(spark, example_dir):
    inputs = Inputs(spark, example_dir)
    invalid_inputs = inputs.replacing(
        catalog_listings=inputs["catalog_listings"].drop("sku", "prohibited"),
        lookup_listings=inputs["lookup_listings"].drop("upc_codes"),
    )
    with pytest.raises(
        InputError,
        match="catalog_listings lacks sku, prohibited; lookup_listings lacks upc_codes",
    ):
        SourcingRun(invalid_inputs, STANDARD).report.collect()


def test_accepts_catalog_with_only_required_columns(spark, example_dir):
    inputs = Inputs(spark, example_dir)
    minimal_catalog_df = inputs["catalog_listings"].select(
        "catalog_row", "barcode", "asin", "sku", "prohibited"
    )
    report_df = SourcingRun(
        inputs.replacing(catalog_listings=minimal_catalog_df), STANDARD
    ).report
    assert (
        collect_sorted_rows(report_df, *example.COMPARED_COLUMNS)
        == example.EXPECTED_REPORT
    )


@pytest.mark.parametrize(
    ("headers", "message"),
    [
        (["EAN", "UPC", "item", "cost"], "EAN, UPC"),
        (["EAN", "Ware"], "description, price"),
    ],
)
def test_input_error_lists_ambiguous_or_missing_headers(spark, headers, message):
    with pytest.raises(InputError, match=message):
        rename_headers(sheet(spark, headers, []))


def test_offer_option_columns_are_not_required(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, offer_lines=[(1, 1, None, "Blue Sea")], restricted_brands=[("Blue",)]
    )
    minimal_offer_files = table("offer_files", [(1,)]).select(
        ["offer_id", "has_stock", "has_brand"]
    )
    pq.write_table(minimal_offer_files, tmp_path / "offer_files.parquet")
    assert collect_sorted_rows(restriction_misses(spark, data_dir)) == [
        (1, 1, "blue", "list_spelling")
    ]


def test_default_aliases_are_normalized():
    assert len(DEFAULT_ALIASES) == 129
    assert all(header == header.lower().strip() for header in DEFAULT_ALIASES)


def test_jobs_overwrite_previous_output(
    spark, example_dir, empty_dir, small_dir, tmp_path
):
    sourcing_report(spark, small_dir, str(tmp_path))
    assert (
        collect_sorted_rows(
            sourcing_report(spark, example_dir, str(tmp_path)),
            *example.COMPARED_COLUMNS,
        )
        == example.EXPECTED_REPORT
    )

    def read_worklist() -> list[str]:
        return sorted(
            line
            for part_file in tmp_path.glob("list/part-*")
            for line in part_file.read_text().splitlines()
        )

    barcode_worklist(spark, example_dir, str(tmp_path))
    assert read_worklist() == example.MISSING_BARCODES
    asin_worklist(spark, example_dir, str(tmp_path))
    assert read_worklist() == example.CANDIDATE_ASINS
    barcode_worklist(spark, empty_dir, str(tmp_path))
    assert read_worklist() == []


def test_query_plan_is_jvm_only_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    run = SourcingRun.standard(spark, sample_dir)
    run.report_of(run.prepared, run.sellable_listings).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        token in plan
        for token in (
            "Python",
            "Cartesian",
            "NestedLoop",
            "Window",
            "old_cost",
            "loaded_at",
        )
    )
    assert "LessThan(rank_current,250000.0)" in plan
