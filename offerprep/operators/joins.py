"""Join utilities that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.operators.columns import rename_without_collisions

MAX_BROADCAST_KEYS = 2_000_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE only splits a skewed partition if both sides come directly from a shuffle. A side that was
    just grouped by the join key is not shuffled again, so all rows of a hot key end up in one
    task. Passing the right side's key through a generator hides its partitioning from the planner.
    Spark still chooses the join strategy, so a side is only broadcast if it is small enough.
    """
    keys = [on] if isinstance(on, str) else on
    alias_to_key = {f"_key_{i}": key for i, key in enumerate(keys)}
    aliased = right.selectExpr(
        "*", f"inline(array(struct({', '.join(keys)}))) AS ({', '.join(alias_to_key)})"
    )
    return left.join(aliased.drop(*keys).withColumnsRenamed(alias_to_key), keys, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join, for two tables that both scale with the input.

    Spark estimates a side's size from its share of the compressed source files and ignores rows
    added by exploding arrays. Without the hint, it can broadcast tables far above its threshold.
    """
    return skew_join(left.hint("merge"), right, on, how)


def resolve_collisions(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join two DataFrames, taking overlapping columns from the right side even where they are null."""
    return skew_join(right, drop_overlapping_columns(left, right, on), on)


def drop_overlapping_columns(
    left: DataFrame, right: DataFrame, keep_cols: list[str]
) -> DataFrame:
    """Drop the columns of ``left`` that also exist in ``right``, except for ``keep_cols``.

    Matching is case-sensitive. A left column that differs only in case is renamed and keeps its header.
    """
    pruned = left.drop(
        *[
            name
            for name in left.columns
            if name in right.columns and name not in keep_cols
        ]
    )
    right_names = {name.lower() for name in right.columns}
    case_conflicts = [
        name
        for name in pruned.columns
        if name.lower() in right_names and name not in keep_cols
    ]
    return rename_without_collisions(
        pruned, dict(zip(case_conflicts, case_conflicts)), right.columns
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in the materialized ``keys_df``, without shuffling ``df``.

    This requires a broadcast, so ``keys_df`` is counted first. If it exceeds ``MAX_BROADCAST_KEYS``
    rows, ``df`` is returned unfiltered and the downstream join must do the filtering.
    """
    if keys_df.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")


def stack(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result replaces several outer joins with one shuffle of partially aggregated rows.
    """
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
