"""Tests for processing a few offers without recomputing the full catalog, lookup and market tables."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from offerprep import InputError, Inputs, Options, SourcingRun
from offerprep.cli import main
from offerprep.plans import run as plans
from offerprep.storage import tables
from offerprep.storage.folders import materialize
from offerprep.upkeep.index import IndexedRun, ListingIndex
from tests import worked_example as example
from tests.plans import count_scanned_records, shuffled_records
from tests.tables import collect_sorted_rows
from tests.test_streaming import stop_after_call

PRODUCT_COUNT = 50_000


def load_offer_inputs(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    return Inputs(
        spark,
        **{
            name: inputs[name]
            for name in ("offer_files", "offer_lines", "restricted_brands")
        },
    )


@pytest.fixture(scope="module")
def large_run(spark):
    products_df = spark.range(1, 2 * PRODUCT_COUNT + 1).selectExpr(
        "id", "string(id) AS code", "'B' || id AS asin"
    )
    catalog_df = products_df.filter("id % 2 = 0").selectExpr(
        "id AS catalog_row", "code AS barcode", "asin", "'x' AS sku", "0 AS prohibited"
    )
    price_exprs = [
        f"9.5 AS {name}" for name in ("bb_current", "bb_avg30", "bb_avg90", "fba_fee")
    ]
    return SourcingRun(
        Inputs(
            spark,
            catalog_listings=materialize(catalog_df),
            lookup_listings=materialize(
                products_df.selectExpr("asin", "code AS ean_codes", "code AS upc_codes")
            ),
            market_listings=materialize(
                products_df.selectExpr(
                    "asin", "1D AS rank_current", "1D AS rank_avg30", *price_exprs
                )
            ),
        )
    )


def test_small_offer_shuffles_only_rows_matching_its_barcodes(
    spark, large_run, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    intermediate_dfs = []
    monkeypatch.setattr(
        plans, "materialize", lambda df: intermediate_dfs.append(df) or materialize(df)
    )
    listings_df = large_run.sellable_listings_of(
        materialize(spark.range(1, 21).toDF("barcode"))
    )
    assert collect_sorted_rows(listings_df, "barcode", "origin") == [
        (n, "lookup" if n % 2 else "catalog") for n in range(1, 21)
    ]
    assert sum(map(shuffled_records, [listings_df, *intermediate_dfs])) <= 10 * 20
    assert (
        shuffled_records(large_run.sellable_listings.agg(F.max("sku")))
        > 4 * PRODUCT_COUNT
    )


@pytest.mark.parametrize(("max_listed", "max_sent"), [(0, 0), (0, 10**6), (100, 0)])
def test_reopened_index_is_never_shuffled(
    spark, large_run, tmp_path, monkeypatch, configure, max_listed, max_sent
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "MAX_LISTED_KEYS", max_listed)
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", max_sent)
    index_dir = str(tmp_path / "buyer's index")
    ListingIndex(spark, index_dir).rebuild(large_run)
    matched_df = ListingIndex(spark, index_dir).rows_for(
        materialize(spark.range(9_000).selectExpr("7 + id % 2 AS barcode"))
    )
    assert collect_sorted_rows(matched_df, "asin", "origin") == [
        ("B7", "lookup"),
        ("B8", "catalog"),
    ]
    assert shuffled_records(matched_df) < 100 and not spark.catalog.listTables()
    assert not max_listed or count_scanned_records(matched_df) < PRODUCT_COUNT * 0.6


def test_interrupted_rebuild_preserves_previous_index(
    spark, example_dir, tmp_path, monkeypatch
):
    def count_sellable_listings():
        return (
            ListingIndex(spark, str(tmp_path)).read().filter("bb IS NOT NULL").count()
        )

    index = ListingIndex(spark, str(tmp_path))
    inputs = Inputs(spark, example_dir)
    with pytest.raises(InputError, match="no listing index"):
        IndexedRun(inputs, index)
    index.rebuild(SourcingRun(inputs))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_after_call(patch, DataFrameWriter, "saveAsTable", 1)
        index.rebuild(SourcingRun(inputs, Options(max_rank=101)))
    assert count_sellable_listings() == 9
    index.rebuild(SourcingRun(inputs, Options(max_rank=101)))
    assert index.release() == [] and count_sellable_listings() == 3


def test_cli_builds_and_uses_index(spark, example_dir, tmp_path):
    offer_args = [
        f"--{name.replace('_', '-')}={example_dir}/{name}.parquet"
        for name in ("offer_files", "offer_lines")
    ]
    offer_args += [
        f"--restrictions={example_dir}/restricted_brands.parquet",
        "--drop-restricted",
    ]
    assert main(["index", f"--data={example_dir}", f"--out={tmp_path}"]) == 0
    for command in ("report", "worklist"):
        assert (
            main(
                [command, *offer_args, f"--index={tmp_path}/index", f"--out={tmp_path}"]
            )
            == 0
        )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/report"), *example.COMPARED_COLUMNS
        )
        == example.EXPECTED_REPORT
    )
    worklist_rows = collect_sorted_rows(
        spark.read.text(f"{tmp_path}/barcode_worklist/list")
    )
    assert [barcode for (barcode,) in worklist_rows] == example.MISSING_BARCODES
