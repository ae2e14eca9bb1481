import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerprep.operators import sequences
from offerprep.operators.joins import skew_join
from offerprep.operators.sequences import OrderedGroups
from offerprep.operators.tuning import broadcast_if_small, spread_if_small
from tests.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events: half share one key, and half of those share one time. Values form long runs, often of nulls."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 4 + ["warm", "warm", None, f"cold{serial}"]),
            rng.choice([5, serial % 11]),
            serial,
        )
        for serial in range(600)
    ]
    rows = [(*row, [None, 1, None, 2][row[2] // 90 % 4]) for row in rows]
    return spark.createDataFrame(
        rows, "key string, time int, serial int, value int"
    ).cache()


@pytest.mark.parametrize("min_slice_rows", [1, 70, 10_000])
def test_sliced_windows_match_native_window_functions(events, min_slice_rows):
    window = Window.partitionBy("key").orderBy("time", "serial")
    expected = events.select(
        "*",
        F.lag("value").over(window),
        F.lead("value").over(window),
        F.last("value", ignorenulls=True).over(window),
        F.sum("serial").over(window),
        F.min(F.col("value") - F.col("serial") % 97).over(window),
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
    )
    actual = OrderedGroups(
        events, ["key"], ["time", "serial"], min_slice_rows
    ).annotate(
        events,
        before=sequences.previous("value"),
        after=sequences.next_value("value"),
        known=sequences.last_non_null("value"),
        so_far=sequences.running_sum("serial"),
        lowest=sequences.running_min(F.col("value") - F.col("serial") % 97),
        number=sequences.row_number(),
        total=sequences.row_count(),
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_runs_span_slice_boundaries(events):
    sliced, unsliced = (
        OrderedGroups(events, ["key"], ["time", "serial"], min_rows)
        for min_rows in (1, 10_000)
    )
    assert collect_sorted_rows(sliced.runs(events, ["value"])) == collect_sorted_rows(
        unsliced.runs(events, ["value"])
    )


def test_global_ranking_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(100_000).selectExpr("99999 - id AS value")
    ranked = sequences.with_global_measures(df, ["value"], place=sequences.row_number())
    partition_stats = (
        ranked.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("bool_and(place = value + 1)"))
        .collect()
    )
    assert all(
        ranks_correct and row_count < 33_000
        for _, row_count, ranks_correct in partition_stats
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_partition_is_split_when_joined_to_aggregate(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "xxhash64(id) AS payload"
    )
    joined = skew_join(
        df, spark.range(1_000).groupBy(F.col("id").alias("key")).count(), "key", how
    )
    aggregated = joined.agg(
        F.max("payload"), *[F.max("count")] * (how in ("inner", "left"))
    )
    aggregated.collect()
    aggregated.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("entries", "join"), [(100, "BroadcastHashJoin"), (10**9, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_when_small(
    spark, configure, capsys, entries, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skew_join(
        spark.range(10**10), broadcast_if_small(spark.range(entries)).distinct(), "id"
    ).explain()
    assert join in capsys.readouterr().out


def test_small_file_is_repartitioned_despite_many_splits(spark, configure, tmp_path):
    spark.range(50_000, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    scan = spark.read.parquet(str(tmp_path / "rows"))

    def count_nonempty_partitions(df):
        return df.select(F.spark_partition_id()).distinct().count()

    assert count_nonempty_partitions(scan) == 1
    assert (
        count_nonempty_partitions(spread_if_small(scan))
        == spark.sparkContext.defaultParallelism
    )


def test_large_scan_is_not_repartitioned(spark):
    large_df = spark.range(10**10)
    assert spread_if_small(large_df) is large_df


def test_top_per_group_applies_partial_limit_before_shuffle(events, capsys):
    sequences.top_per_group(events, ["key"], ["serial"], 3).explain()
    assert "Partial" in capsys.readouterr().out
