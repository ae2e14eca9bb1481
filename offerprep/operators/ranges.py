"""Forward-looking sliding window sums and minima, computed without a range join.

Time is split into blocks of the window length. Each window then spans a suffix of one block and a
prefix of the next, and both are running aggregates: backward from the end of the block, or forward
from its start (van Herk 1992). Unlike subtracting prefix sums, this also works for minima. Each
row is processed twice, regardless of how many events a window contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join, stack
from offerprep.operators.sequences import OrderedGroups, running_min, running_sum
from offerprep.storage.folders import materialize


def aggregate_following(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    duration: int,
    sums: dict[str, Column],
    minima: dict[str, Column],
) -> DataFrame:
    """For each row of ``anchors``, add sums and minima over its key's ``events`` in the following window.

    Both inputs need a non-null key and a non-null integer ``moment``; ``anchors`` is read twice.
    The window is ``(moment, moment + duration]``. Null values are ignored. If a window has no
    values, its sum is 0 and its minimum is null. Hot keys are split across tasks.
    """
    per_moment = events.groupBy(key, "moment").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        *[F.min(value).alias(name) for name, value in minima.items()],
    )
    offset = f"pmod(moment, {duration}L)"
    block = f"moment - {offset}"

    def explode_directions(
        df: DataFrame, blocks_ahead: int, tiebreak: int
    ) -> DataFrame:
        # On ties, an anchor sorts before the event at the window start (exclusive) and after it at the end (inclusive).
        backward = f"named_struct('block', {block}, 'forwards', false, 'position', -{offset}, 'turn', {-tiebreak})"
        forward_block = f"{block} + {blocks_ahead * duration}L"
        forward = f"named_struct('block', {forward_block}, 'forwards', true, 'position', {offset}, 'turn', {tiebreak})"
        return df.selectExpr("*", f"inline(array({backward}, {forward}))")

    window_starts = anchors.select(key, "moment").distinct()
    timeline = materialize(
        stack(
            explode_directions(per_moment, 0, 0),
            explode_directions(window_starts, 1, 1),
        )
    )
    partial_aggs = OrderedGroups(
        timeline, [key, "block", "forwards"], ["position", "turn"]
    ).annotate(
        timeline,
        **{f"{name}_so_far": running_sum(F.zeroifnull(name)) for name in sums},
        **{f"{name}_so_far": running_min(name) for name in minima},
    )
    window_aggs = (
        partial_aggs.filter("turn != 0")
        .groupBy(key, "moment")
        .agg(
            *[F.sum(f"{name}_so_far").alias(name) for name in sums],
            *[F.min(f"{name}_so_far").alias(name) for name in minima],
        )
    )
    return skew_join(anchors, window_aggs, [key, "moment"])
