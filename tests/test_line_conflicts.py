"""Tests for conflict detection in merged lines, with both uniform and skewed offer sizes."""

import pytest

from offerprep.audits import merging
from offerprep.audits.merging import merged_line_conflicts
from offerprep.definitions import build_query
from offerprep.operators.tuning import hot_values
from tests.comparison import assert_matches_sql
from tests.plans import shuffled_records
from tests.tables import collect_sorted_rows, write_tables

LINE_COUNT = 20_000


@pytest.fixture
def many_splits(configure):
    """Scan small files in multiple splits, like large files, so no repartition shuffle is needed."""
    configure({"spark.sql.files.openCostInBytes": "1"})


def write_offers(data_dir, lines):
    offers = [{"offer_id": offer_id} for offer_id in {line[0] for line in lines}]
    return write_tables(data_dir, offer_files=offers, offer_lines=lines)


def make_regular_line(row_pos):
    return (
        row_pos // 10,
        row_pos,
        str(1 + row_pos % 9),
        f"item {row_pos % 4}",
        str(row_pos % 7),
        "30",
    )


def test_each_line_is_shuffled_at_most_once(spark, tmp_path, many_splits):
    data_dir = write_offers(
        tmp_path, [make_regular_line(row_pos) for row_pos in range(LINE_COUNT)]
    )
    assert shuffled_records(merged_line_conflicts(spark, data_dir)) <= LINE_COUNT


def test_hot_barcode_is_aggregated_before_shuffle(spark, tmp_path, many_splits):
    skewed_lines = [
        (-1, row_pos, "7", *make_regular_line(row_pos)[3:])
        for row_pos in range(LINE_COUNT)
    ]
    data_dir = write_offers(
        tmp_path,
        skewed_lines + [make_regular_line(row_pos) for row_pos in range(1_000)],
    )
    conflicts_df = merged_line_conflicts(spark, data_dir)
    assert shuffled_records(conflicts_df) < 2_000
    assert_matches_sql(conflicts_df, build_query("merged_line_conflicts"), data_dir)


@pytest.mark.parametrize("large_offers", [[], [1]])
def test_null_and_duplicate_handling_is_independent_of_skew(
    spark, tmp_path, monkeypatch, large_offers
):
    monkeypatch.setattr(merging, "hot_values", lambda df, key: large_offers)
    data_dir = write_offers(
        tmp_path,
        [
            *[(1, 1, "1", "Rose", "5", "30")] * 2,
            (1, 2, "1", " rose ", "6", "40"),
            (1, 3, "1", None, None, "50"),
            (1, 4, "2", "Rose", None, None),
            (1, 5, "2", "Oud", None, None),
            (1, 6, "2", " ", None, None),
            (1, 7, "3", None, "5", None),
            (1, 8, "3", "", "6", "20"),
            (1, 9, "4", "Rose", "5", "30"),
            (1, 10, "4", None, None, "30"),
            (1, 11, "5", "Oud", "5", "30"),
            (1, 12, None, "Rose", "5", "30"),
            (1, 13, None, "Oud", "6", "30"),
            (None, 1, "1", "Rose", "5", "30"),
            (None, 2, "1", "Oud", "6", "30"),
        ],
    )
    assert collect_sorted_rows(merged_line_conflicts(spark, data_dir)) == [
        (1, 1, 4, 1, 5, 6, 150, 60),
        (1, 2, 3, 2, None, None, None, None),
        (1, 3, 2, 0, 5, 6, 20, None),
    ]


@pytest.mark.parametrize(
    ("key", "hot"),
    [
        ("id", []),
        ("7", [7]),
        ("nullif(id, id)", []),
        ("array(-1, NULL, id, id, id)[id % 5]", [-1]),
    ],
)
def test_hot_values_returns_frequent_non_null_keys(spark, key, hot):
    assert hot_values(spark.range(10_000).selectExpr(f"{key} AS key"), "key") == hot
