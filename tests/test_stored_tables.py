from datetime import timedelta

import pytest

from offerprep import Inputs
from offerprep.definitions import build_query
from offerprep.jobs import all_jobs
from offerprep.operators.tuning import build_range_filter
from offerprep.storage import tables
from offerprep.storage.tables import AppendTable, KeyedTable
from offerprep.upkeep import price_book
from offerprep.upkeep.catalog import refresh_catalog_market_values
from offerprep.upkeep.shortlist import refresh_shortlist_market
from tests.comparison import assert_matches_sql
from tests.tables import NEW_YEAR, collect_sorted_rows, write_tables


def make_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "value string, key int")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_merge_upserts_and_deletes_by_key(spark, tmp_path, monkeypatch, compact_after):
    monkeypatch.setattr(tables, "COMPACT_AFTER", compact_after)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(
        make_key_value_df(
            spark, ("a", 1), ("a", 1), ("b", 2), ("b", 2), ("c", 3), ("d", 4)
        )
    )
    initial_df = table.read()
    table.merge(
        make_key_value_df(spark, (None, 2), ("e", 5)),
        delete=make_key_value_df(spark, ("c", 3), ("d", 4)),
    )
    table.merge(make_key_value_df(spark, ("again", 4)))
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert collect_sorted_rows(reopened.read()) == [
        (None, 2),
        ("a", 1),
        ("a", 1),
        ("again", 4),
        ("e", 5),
    ]
    assert initial_df.count() == 6


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, ("old", 1)))
    failing_df = spark.range(64, numPartitions=16).selectExpr(
        "if(id = 63, raise_error('stop'), 'new') AS value", "int(id) key"
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df)
    assert collect_sorted_rows(table.read()) == [("old", 1)]
    table.merge(make_key_value_df(spark, ("new", 2)))
    assert collect_sorted_rows(table.read()) == [("new", 2), ("old", 1)]


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for label in ("first", "second", "first"):
        assert collect_sorted_rows(
            table.append(make_key_value_df(spark, (label, 1)), label)
        ) == [(label, 1)]
    assert collect_sorted_rows(table.read()) == [("first", 1), ("second", 1)]


def test_append_compacts_batches_without_relisting_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = AppendTable(spark, str(tmp_path), cluster_by="key")
    table.append(make_key_value_df(spark, ("x", 0)), "batch0")
    with monkeypatch.context() as patch:
        patch.delattr(tables, "glob")
        for key in (1, 2, 3, 4, 1):
            table.append(make_key_value_df(spark, ("x", key)), f"batch{key}")

    reopened = AppendTable(spark, str(tmp_path))
    assert len({path.split("/")[-2] for path in reopened.read().inputFiles()}) == 2
    assert collect_sorted_rows(reopened.read(except_label="batch4"), "key") == [
        (key,) for key in range(4)
    ]
    reopened.append(make_key_value_df(spark, ("x", 5)), "batch5")
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in range(6)]


def test_range_filter_pushes_down_separate_ranges_for_distant_keys(spark, tmp_path):
    stored_df = AppendTable(spark, str(tmp_path), cluster_by="id").append(
        spark.range(100_000), "history"
    )
    filtered_df = stored_df.filter(
        build_range_filter(spark.range(5, 100_000, 99_990), "id", reach=1)
    )
    assert [key for (key,) in collect_sorted_rows(filtered_df)] == [
        4,
        5,
        6,
        99_994,
        99_995,
        99_996,
    ]
    assert (
        "PushedFilters: [Or(And("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )

    sparse_df = (
        spark.range(500)
        .selectExpr("xxhash64(id) AS id")
        .union(spark.sql(f"VALUES ({-(2**63)}), (NULL)"))
    )
    assert sparse_df.filter(build_range_filter(sparse_df, "id")).count() == 501
    assert stored_df.filter(build_range_filter(stored_df.limit(0), "id")).isEmpty()


@pytest.mark.parametrize(
    "name", ["merge_recovered_into_catalog", "backfill_report_after_lookup"]
)
def test_rerun_writes_no_rows(spark, small_dir, tmp_path, name):
    all_jobs()[name](spark, small_dir, str(tmp_path))
    assert_matches_sql(
        all_jobs()[name](spark, small_dir, str(tmp_path)), build_query(name), small_dir
    )
    assert spark.read.parquet(str(max(tmp_path.glob("*/*-part-*")))).isEmpty()


def test_catalog_refresh_updates_only_market_values(spark, awkward_dir, tmp_path):
    outcomes_df = refresh_catalog_market_values(spark, awkward_dir, str(tmp_path))
    stored_df = KeyedTable(spark, str(tmp_path / "catalog"), ["catalog_row"]).read()
    original_df = Inputs(spark, awkward_dir)["catalog_listings"]
    assert collect_sorted_rows(
        stored_df, "catalog_row", "old_bb", "old_fba_fee"
    ) == collect_sorted_rows(outcomes_df, "catalog_row", "bb", "fba_fee")
    assert collect_sorted_rows(
        stored_df.drop("old_bb", "old_fba_fee")
    ) == collect_sorted_rows(original_df.drop("old_bb", "old_fba_fee"))
    assert (
        refresh_catalog_market_values(spark, awkward_dir, str(tmp_path))
        .filter("outcome = 'updated'")
        .isEmpty()
    )


def test_price_book_resumes_from_first_unprocessed_month(
    spark, awkward_dir, tmp_path, monkeypatch
):
    apply_quotes = price_book.apply_quotes
    attempted_months = []

    def fail_on_third_call(table, batch_df, label):
        attempted_months.append(label[:7])
        if len(attempted_months) == 3:
            raise InterruptedError
        apply_quotes(table, batch_df, label)

    monkeypatch.setattr(price_book, "apply_quotes", fail_on_third_call)
    with pytest.raises(InterruptedError):
        price_book.supplier_price_book(spark, awkward_dir, str(tmp_path))
    price_book_df = price_book.supplier_price_book(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(price_book_df, build_query("supplier_price_book"), awkward_dir)
    assert attempted_months == [f"2026-0{month}" for month in (1, 2, 3, 3, 4, 5, 6)]


def test_price_book_reprocesses_month_with_new_offers(spark, tmp_path):
    offers = [{"offer_id": 2}, {"offer_id": 1, "sent_at": NEW_YEAR - timedelta(days=9)}]
    lines = [(2, 1, "7", "x", "10"), (1, 1, "7", "x", "3"), (1, 2, "8", "x", "4")]
    for offer_count, expected in ((1, [(7, 10)]), (2, [(7, 10), (8, 4)])):
        data_dir = write_tables(
            tmp_path / f"after{offer_count}",
            offer_files=offers[:offer_count],
            offer_lines=lines,
        )
        price_book_df = price_book.supplier_price_book(spark, data_dir, str(tmp_path))
        assert collect_sorted_rows(price_book_df, "barcode", "price") == expected


def test_late_arriving_lines_insert_update_and_retract_quotes(spark, tmp_path):
    march = NEW_YEAR + timedelta(days=70)
    offers = [{"offer_id": 1}, {"offer_id": 2, "sent_at": march, "received_at": march}]
    initial_lines = [
        (1, 1, "7", "x", "3"),
        (2, 1, "6", "x", "10"),
        (2, 2, "7", "x", "10"),
        (2, 3, "8", "x", "10"),
    ]
    late_lines = [
        (2, 4, "6", "x", "9"),
        (2, 5, "7", "x", "0"),
        (2, 6, "8", "x", "0"),
        (2, 7, "9", "x", "4"),
    ]
    initial_dir = write_tables(
        tmp_path / "early", offer_files=offers, offer_lines=initial_lines
    )
    updated_dir = write_tables(
        tmp_path / "late", offer_files=offers, offer_lines=initial_lines + late_lines
    )

    def run_price_book(data_dir):
        return collect_sorted_rows(
            price_book.supplier_price_book(spark, data_dir, str(tmp_path)),
            "barcode",
            "price",
            "offer_id",
        )

    assert run_price_book(initial_dir) == [(6, 10, 2), (7, 10, 2), (8, 10, 2)]
    assert run_price_book(updated_dir) == [(6, 9, 2), (7, 3, 1), (9, 4, 2)]
    batch_paths = sorted(tmp_path.glob("book/*"))
    assert (
        run_price_book(updated_dir) == [(6, 9, 2), (7, 3, 1), (9, 4, 2)]
        and sorted(tmp_path.glob("book/*")) == batch_paths
    )
