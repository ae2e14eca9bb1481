"""Tests for sparse key lookups in a sorted append table."""

import pytest

from offerprep.storage import tables
from offerprep.storage.folders import materialize
from offerprep.storage.tables import AppendTable
from tests.plans import count_records_read, count_scanned_records, shuffled_records
from tests.tables import collect_sorted_rows

STORED_ROW_COUNT = 4_000_000
PAGE_ROWS = 20_000


@pytest.fixture(scope="module")
def even_barcodes(spark, tmp_path_factory):
    table = AppendTable(
        spark, str(tmp_path_factory.mktemp("barcodes")), cluster_by="barcode"
    )
    table.append(spark.range(0, 2 * STORED_ROW_COUNT, 2, 2).toDF("barcode"), "first")
    return table


def make_lookup_keys_df(spark, barcodes):
    return materialize(
        spark.createDataFrame([(barcode,) for barcode in barcodes], "barcode long")
    )


@pytest.mark.parametrize("count", [0, 3, 41])
def test_sparse_lookup_scans_at_most_one_page_per_key(spark, even_barcodes, count):
    barcodes = [i * 195_001 for i in range(count)]
    matched_df = even_barcodes.rows_for(
        make_lookup_keys_df(spark, [None, *barcodes, *barcodes])
    )
    assert count_scanned_records(matched_df) <= count * PAGE_ROWS
    assert collect_sorted_rows(matched_df) == [
        (barcode,) for barcode in barcodes if barcode % 2 == 0
    ]


@pytest.mark.parametrize("count", [248, 249, 5_000])
def test_lookup_with_many_keys_does_not_shuffle_table(
    spark, even_barcodes, configure, count
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    barcodes = [i * 1_501 for i in range(count)]
    matched_df = even_barcodes.rows_for(
        make_lookup_keys_df(spark, [-(2**63), *barcodes, 2**63 - 1])
    )
    assert shuffled_records(matched_df) <= count + 2
    assert collect_sorted_rows(matched_df) == [(barcode,) for barcode in barcodes[::2]]


def test_lookup_keys_are_scanned_once(spark):
    keys_df = materialize(spark.range(100_000).selectExpr("id % 3000 AS barcode"))
    stored_df = materialize(spark.range(10).toDF("barcode"))
    assert (
        count_records_read(
            spark,
            lambda: tables.lookup_by_keys(stored_df, keys_df, "barcode").collect(),
        )
        < 110_000
    )


def test_lookup_falls_back_to_join_above_broadcast_limit(
    spark, even_barcodes, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    assert collect_sorted_rows(
        even_barcodes.rows_for(make_lookup_keys_df(spark, [7, 8, 8, None]))
    ) == [(8,)]
