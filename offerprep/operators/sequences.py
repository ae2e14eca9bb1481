"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into
slices: each slice is windowed separately, and one summary row per slice carries its state over to
the other slices. Results do not depend on the slice boundaries.
"""

from collections.abc import Callable
from copy import copy
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerprep.functions.text import ColumnOrName, column
from offerprep.operators.tuning import estimate_size_bytes, get_shuffle_partition_count
from offerprep.storage.folders import materialize_with_metrics

MIN_SLICE_ROWS = 2_000
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32
# Approximate maximum input size per task for a stored table whose rows will be expanded.
_EXPANDED_TASK_BYTES = 16 << 20


class WindowMeasure(NamedTuple):
    """A window function decomposed into four steps so it can be evaluated per slice.

    within: computes the slice-local value, given the slice's ordered window.
    summary: aggregates a whole slice, given the rows' sort key.
    carried: computes a slice's carry-over from the slice summaries, given the window over slices.
    combine: merges the slice-local value and the carry-over into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(col: ColumnOrName) -> WindowMeasure:
    """Return a measure for the previous row's value (``lag``)."""
    return _adjacent_row_measure(col, F.lag, F.max_by)


def next_value(col: ColumnOrName) -> WindowMeasure:
    """Return a measure for the next row's value (``lead``)."""
    return _adjacent_row_measure(col, F.lead, F.min_by)


def last_non_null(col: ColumnOrName) -> WindowMeasure:
    """Return a measure for the last non-null value up to the current row (forward fill)."""
    return WindowMeasure(
        lambda window: F.last(col, ignorenulls=True).over(_cumulative_frame(window, 0)),
        lambda sort_key: F.max_by(col, F.when(F.isnotnull(col), sort_key)),
        lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(summary_window, -1)
        ),
        F.coalesce,
    )


def running_sum(col: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative sum. Values must be non-null."""
    return WindowMeasure(
        lambda window: F.sum(col).over(_cumulative_frame(window, 0)),
        lambda sort_key: F.sum(col),
        lambda summary, summary_window: F.sum(summary).over(
            _cumulative_frame(summary_window, -1)
        ),
        lambda local, carryover: local + F.zeroifnull(carryover),
    )


def running_min(col: ColumnOrName) -> WindowMeasure:
    """Return a measure for the cumulative minimum, ignoring nulls."""
    return WindowMeasure(
        lambda window: F.min(col).over(_cumulative_frame(window, 0)),
        lambda sort_key: F.min(col),
        lambda summary, summary_window: F.min(summary).over(
            _cumulative_frame(summary_window, -1)
        ),
        F.least,
    )


def group_sum(col: ColumnOrName) -> WindowMeasure:
    """Return a measure for the sum over all rows in the group."""
    return WindowMeasure(
        lambda window: F.sum(col).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        lambda sort_key: F.sum(col),
        lambda summary, summary_window: F.sum(summary).over(
            _cumulative_frame(summary_window, Window.unboundedFollowing)
        ),
        lambda local, carryover: F.coalesce(carryover, local),
    )


def row_number() -> WindowMeasure:
    return running_sum(F.lit(1))


def row_count() -> WindowMeasure:
    return group_sum(F.lit(1))


class OrderedGroups:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be non-null and unique per key.

    ``reference_df`` is sampled to find hot keys and their slice boundaries. It can be any DataFrame
    that is cheap to read and has roughly the same distribution as the rows to be processed.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: list[str],
        order: list[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ) -> None:
        self.keys = keys
        self.order = order
        self._cuts, self._most_cuts = self._find_cuts(
            reference_df.select(*keys, *order), min_slice_rows
        )

    def annotate(self, rows: DataFrame, /, **measures: WindowMeasure) -> DataFrame:
        """Add one column for each measure."""
        if not self._most_cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            exprs = {
                name: measure.combine(measure.within(window), F.lit(None))
                for name, measure in measures.items()
            }
            return rows.withColumns(exprs)

        slice_key = [*self.keys, "_slice"]
        sort_key = F.struct(*self.order)
        summaries = (
            self._with_slice(rows, "inner")
            .groupBy(*slice_key)
            .agg(
                *[
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carryover = summaries.select(
            *slice_key,
            *[
                measure.carried(F.col(name), summary_window).alias(f"_{name}")
                for name, measure in measures.items()
            ],
        )
        window = Window.partitionBy(*slice_key).orderBy(*self.order)
        measure_cols = [
            measure.combine(measure.within(window), F.col(f"_{name}")).alias(name)
            for name, measure in measures.items()
        ]
        # Safe to broadcast: one row per hot-key slice, bounded by the task count regardless of data size.
        sliced = self._with_slice(rows, "left").join(
            F.broadcast(carryover), slice_key, "left"
        )
        return sliced.select(*map(column, rows.columns), *measure_cols)

    def annotate_expanded(
        self,
        rows: DataFrame,
        expand: Callable[[DataFrame], DataFrame],
        /,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Compute ``annotate(expand(rows.distinct()))`` for a table scan, shuffling much less data.

        ``expand`` turns each row into several distinct rows by adding columns. Rows are shuffled once,
        before expansion. Only hot-key rows are expanded first, so they can be assigned to slices.
        """
        if self._most_cuts:
            hot_keys = F.broadcast(self._cuts.select(*self.keys))
            unsliced_groups = copy(self)
            unsliced_groups._cuts, unsliced_groups._most_cuts = None, 0
            skewed = rows.join(hot_keys, self.keys, "left_semi")
            unskewed = rows.join(hot_keys, self.keys, "left_anti")
            sliced = self.annotate(expand(skewed.distinct()), **measures)
            return sliced.unionByName(
                unsliced_groups.annotate_expanded(unskewed, expand, **measures)
            )

        # Set the partition count explicitly, or Spark would size partitions for the unexpanded rows.
        num_partitions = max(
            get_shuffle_partition_count(rows.sparkSession),
            ceil(estimate_size_bytes(rows) / _EXPANDED_TASK_BYTES),
        )
        expanded = expand(rows.repartition(num_partitions, *self.keys))
        # Duplicates tie in this ordering. The measures' ordering is a prefix of it, so both share one sort.
        other_cols = [
            column(name)
            for name in expanded.columns
            if name not in (*self.keys, *self.order)
        ]
        window = Window.partitionBy(*self.keys).orderBy(*self.order, *other_cols)
        flagged = expanded.withColumn(
            "_copy", F.row_number().over(window) > F.rank().over(window)
        )
        return self.annotate(flagged.filter("NOT _copy").drop("_copy"), **measures)

    def runs(self, rows: DataFrame, value_cols: list[str]) -> DataFrame:
        """Collapse consecutive rows with equal values into one row per run (gaps and islands); nulls compare equal.

        Returns the keys, ``value_cols``, a 1-based ``run_no``, ``row_count``, and the first order
        column's value at the start of this run (``run_from``) and of the next run (``run_to``).
        """
        state = F.struct(*value_cols)
        first_order_col = self.order[0]
        numbered = self.annotate(
            rows.select(*self.keys, *self.order, *value_cols),
            before=previous(state),
            place=row_number(),
            total=row_count(),
        )
        run_starts = self.annotate(
            numbered.filter(~state.eqNullSafe(F.col("before"))),
            run_no=row_number(),
            run_to=next_value(first_order_col),
            next_place=next_value("place"),
        )
        return run_starts.selectExpr(
            *self.keys,
            "CAST(run_no AS INT) AS run_no",
            *value_cols,
            f"{first_order_col} AS run_from",
            "run_to",
            "coalesce(next_place, total + 1) - place AS row_count",
        )

    def _find_cuts(
        self, rows: DataFrame, min_slice_rows: int
    ) -> tuple[DataFrame | None, int]:
        """Estimate slice boundaries for hot keys from a sample whose size scales only with the task count."""
        total_rows = rows.count()
        slice_rows = max(
            min_slice_rows,
            total_rows
            // (_SLICES_PER_TASK * get_shuffle_partition_count(rows.sparkSession)),
        )
        if total_rows <= slice_rows:
            return None, 0
        samples_per_slice = min(slice_rows, _SAMPLES_PER_SLICE)
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        boundaries = (
            rows.sample(samples_per_slice / slice_rows, seed=0)
            .withColumn("_number", row_num)
            .filter(F.col("_number") % samples_per_slice == 0)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list(F.struct(*self.order))).alias("_cuts"))
        )
        boundaries, metrics = materialize_with_metrics(
            boundaries, most=F.max(F.size("_cuts"))
        )
        return boundaries, metrics["most"] or 0

    def _with_slice(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's slice index by binary search over its key's boundaries (a few per task in total)."""
        sliced = rows.join(F.broadcast(self._cuts), self.keys, how).withColumn(
            "_slice", F.lit(0)
        )
        sort_key = f"struct({', '.join(self.order)})"
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = f"_slice + {2 ** bit}"
            sliced = sliced.withColumn(
                "_slice",
                F.expr(
                    f"if(get(_cuts, {candidate} - 1) <= {sort_key}, {candidate}, _slice)"
                ),
            )
        return sliced.drop("_cuts")


def with_global_measures(
    rows: DataFrame, order: list[str], /, **measures: WindowMeasure
) -> DataFrame:
    """Add measures over a global ordering without a single-partition sort. ``rows`` is read several times."""
    keyed = rows.withColumn("_all", F.lit(True))
    return (
        OrderedGroups(keyed, ["_all"], order).annotate(keyed, **measures).drop("_all")
    )


def top_per_group(
    rows: DataFrame, keys: list[str], order: list[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in ``place``.

    Spark applies the window group limit in each task before the shuffle, so hot keys stay small.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_num).filter(F.col("place") <= limit)


def first_per_group(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the first row per group using map-side partial aggregation. ``order`` columns must be non-null."""
    return _pick_row_per_group(rows, keys, order, F.min_by)


def last_per_group(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Return the last row per group using map-side partial aggregation. ``order`` columns must be non-null."""
    return _pick_row_per_group(rows, keys, order, F.max_by)


def _pick_row_per_group(
    rows: DataFrame, keys: list[str], order: list[str], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # Aggregate each column separately so that unused columns can be pruned from the scan.
        return grouped.agg(
            *[agg_fn(column(name), order[0]).alias(name) for name in value_cols]
        )
    return grouped.agg(
        agg_fn(F.struct(*map(column, value_cols)), F.struct(*order)).alias("_row")
    ).select(*keys, "_row.*")


def _adjacent_row_measure(
    col: ColumnOrName, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap in a struct to distinguish a null value from the absence of an adjacent row in this slice.
    wrapped = F.struct(column(col).alias("value"))
    return WindowMeasure(
        lambda window: offset_fn(wrapped).over(window),
        lambda sort_key: boundary_fn(wrapped, sort_key),
        lambda summary, summary_window: offset_fn(summary).over(summary_window),
        lambda local, carryover: F.coalesce(local, carryover)["value"],
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
