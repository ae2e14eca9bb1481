"""Tests for trailing prices on evenly distributed and skewed listing histories."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from offerprep.history.snapshots import market_trailing_prices
from offerprep.operators.sequences import OrderedGroups, row_number, running_min
from tests.plans import shuffled_records
from tests.tables import NEW_YEAR, collect_sorted_rows, write_tables

SNAPSHOT_COUNT = 5_000


def write_history(data_dir, asins):
    """Write snapshots at ten-day intervals, with tied timestamps, some null prices and the first 100 rows duplicated."""
    rows = [
        {
            "snapshot_id": i,
            "asin": asin,
            "bb_current": i % 13 if i % 7 else None,
            "exported_at": NEW_YEAR + timedelta(days=i % 17 * 10),
        }
        for i, asin in enumerate(asins)
    ]
    return write_tables(data_dir, market_history=rows + rows[:100])


def test_each_input_row_is_shuffled_at_most_once(spark, tmp_path):
    data_dir = write_history(tmp_path, [f"B{i // 20}" for i in range(SNAPSHOT_COUNT)])
    assert (
        shuffled_records(market_trailing_prices(spark, data_dir))
        <= SNAPSHOT_COUNT + 100
    )


@pytest.mark.parametrize(
    ("count", "min_slice_rows"), [(0, 1), (600, 70), (600, 10_000)]
)
def test_expanding_after_shuffle_matches_expanding_deduplicated_rows(
    spark, count, min_slice_rows
):
    input_df = spark.range(count).selectExpr(
        "array('hot', 'hot', NULL, string(id))[id % 4] AS key",
        "id",
        "nullif(id % 7, 0) AS value",
    )
    input_df = input_df.union(input_df.filter("id % 3 = 0"))

    def explode_times(df):
        return df.withColumn("time", F.expr("explode(array(id, id + 50))"))

    groups = OrderedGroups(
        explode_times(input_df), ["key"], ["time", "id"], min_slice_rows
    )
    measures = {"place": row_number(), "lowest": running_min("value")}
    expected_df = groups.annotate(explode_times(input_df.distinct()), **measures)
    assert collect_sorted_rows(
        groups.annotate_expanded(input_df, explode_times, **measures)
    ) == collect_sorted_rows(expected_df)
