"""Transformations for the market-data service's ASIN exports."""

from pyspark.sql import Column, DataFrame

from offerprep.functions.cells import clean_asin
from offerprep.functions.market import buy_box_floor, has_price_and_fee, sells_well
from offerprep.operators.joins import skew_join
from offerprep.operators.sequences import last_per_group
from offerprep.operators.tuning import pushdown_barrier
from offerprep.options import MAX_RANK

MARKET_VALUES = ["rank_current", "rank_avg30", "bb", "fba_fee"]
SNAPSHOT_ORDER = ["exported_at", "snapshot_id"]


def clean_market(market: DataFrame) -> DataFrame:
    """Clean ``asin``, drop rows without one, and add the conservative selling price ``bb``."""
    with_asin = market.withColumn("asin", pushdown_barrier(clean_asin("asin"))).filter(
        "asin IS NOT NULL"
    )
    return with_asin.withColumn(
        "bb", buy_box_floor("bb_current", "bb_avg30", "bb_avg90")
    )


def filter_sales_rank(
    market: DataFrame, max_rank: int | Column = MAX_RANK
) -> DataFrame:
    """Keep rows whose current and 30-day sales ranks are both below ``max_rank``."""
    return market.filter(sells_well(max_rank))


def filter_complete_market(market: DataFrame) -> DataFrame:
    """Keep rows that have both a selling price and a fee."""
    return market.filter(has_price_and_fee())


def filter_sellable(market: DataFrame, max_rank: int | Column = MAX_RANK) -> DataFrame:
    """Keep cleaned rows that qualify for a shortlist: ranks below ``max_rank``, with a price and a fee."""
    return filter_complete_market(filter_sales_rank(market, max_rank))


def attach_market(listings: DataFrame, market: DataFrame) -> DataFrame:
    """Join ranks, selling price and fee on ASIN. A listing appears once per matching market row."""
    return skew_join(listings, market.select("asin", *MARKET_VALUES), "asin")


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest cleaned snapshot for each ASIN, from a batch or streaming DataFrame."""
    return last_per_group(
        snapshots.select("asin", "snapshot_id", "exported_at", *MARKET_VALUES),
        ["asin"],
        SNAPSHOT_ORDER,
    )
