"""Row-level predicates and price expressions for market data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerprep.functions.text import ColumnOrName
from offerprep.options import MAX_RANK


def buy_box_floor(
    current: ColumnOrName, avg30: ColumnOrName, avg90: ColumnOrName
) -> Column:
    """Return the lowest non-null Buy Box price as a conservative selling price."""
    return F.least(current, avg30, avg90)


def sells_well(max_rank: int | Column = MAX_RANK) -> Column:
    """Return whether both sales ranks are strictly below the limit. False if either is null or NaN."""
    current = F.col("rank_current")
    average = F.col("rank_avg30")
    return (
        current.isNotNull()
        & average.isNotNull()
        & (current < max_rank)
        & (average < max_rank)
    )


def has_price_and_fee() -> Column:
    """Return whether the price and fee needed to calculate a margin are non-null. Zero is valid."""
    return F.isnotnull("bb") & F.isnotnull("fba_fee")
