"""Exact top-k selection by an integer ``score``, without a global sort.

A quantile sketch brackets the score of the k-th row. Exact counts of the rows outside the bracket
determine whether it must be widened. Only the rows inside the bracket are then sorted.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from offerprep.llm.arrays import sizes_to_offsets
from offerprep.operators.sequences import OrderedGroups, row_number
from offerprep.storage.folders import materialize, scratch_scope

_WIDENING_FACTOR = 4


class Bracket(NamedTuple):
    """An inclusive score range, with exact counts of the rows above and inside it."""

    low: float
    high: float
    above: int
    inside: int


def find_bracket(
    df: DataFrame, k: int, n_rows: int, relative_error: float = 0.001
) -> Bracket:
    """Return the narrowest candidate bracket that contains the ``k``-th highest of ``n_rows`` rows.

    The first candidate is tighter than the sketch's error bound, which sketches usually beat. The last covers all rows.
    """
    quantile = 1 - (k - 0.5) / n_rows
    score = F.col("score")
    margins = [relative_error / 2]
    while margins[-1] < 1:
        margins.append(margins[-1] * _WIDENING_FACTOR)
    probabilities = [
        min(1.0, max(0.0, quantile + sign * margin))
        for margin in margins
        for sign in (-1, 1)
    ]
    bounds = df.approxQuantile("score", probabilities, relative_error)
    for low, high in dict.fromkeys(zip(bounds[::2], bounds[1::2])):
        n_above, n_below = df.agg(
            F.count_if(score > high), F.count_if(score < low)
        ).first()
        if n_above < k <= n_rows - n_below:
            return Bracket(low, high, n_above, n_rows - n_above - n_below)
    return Bracket(float("-inf"), float("inf"), 0, n_rows)


def find_cutoff(
    df: DataFrame,
    tiebreakers: list[str],
    k: int,
    n_rows: int,
    relative_error: float = 0.001,
) -> Row | None:
    """Return the ``k``-th highest of ``n_rows`` materialized rows, or None if ``k`` is 0.

    Equal scores are ordered by the ``tiebreakers`` columns, which must be non-null and form a unique key.
    """
    if not k:
        return None
    bracket = find_bracket(df, k, n_rows, relative_error)
    with scratch_scope(df.sparkSession):
        inside = materialize(
            df.filter(F.col("score").between(bracket.low, bracket.high)).select(
                "score", *tiebreakers
            )
        )
        return (
            with_ranks(inside, tiebreakers)
            .filter(F.col("rank") == k - bracket.above)
            .first()
        )


def is_within_cutoff(cutoff: Row | None, tiebreakers: list[str]) -> Column:
    """Return whether a row ranks at or ahead of the cutoff, by score and then by the ``tiebreakers`` columns."""
    if cutoff is None:
        return F.lit(False)
    passes_tiebreak = F.struct(*tiebreakers) <= F.struct(
        *[F.lit(cutoff[name]).alias(name) for name in tiebreakers]
    )
    return (F.col("score") > cutoff.score) | (
        (F.col("score") == cutoff.score) & passes_tiebreak
    )


def with_ranks(df: DataFrame, tiebreakers: list[str]) -> DataFrame:
    """Add a 1-based ``rank``: the number of rows with a higher score plus the row number among tied rows.

    One count per distinct score is collected and broadcast, so scores must have a bounded
    range. Rows with a skewed score value are split across tasks.
    """
    counts = df.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    rank_offsets = pa.table(
        {
            "score": counts["score"],
            "higher": sizes_to_offsets(counts["count"].to_numpy())[:-1],
        }
    )
    numbered = OrderedGroups(df, ["score"], tiebreakers).annotate(
        df, place=row_number()
    )
    ranked = numbered.join(
        F.broadcast(df.sparkSession.createDataFrame(rank_offsets)), "score"
    )
    return ranked.select(*df.columns, F.expr("higher + place AS rank"))
