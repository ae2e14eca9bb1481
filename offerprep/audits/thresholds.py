"""Sensitivity analysis of the shortlist's stock and rank thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.market import sells_well
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.market import filter_complete_market
from offerprep.operators.offers import OFFER_BARCODE, has_enough_stock
from offerprep.plans.run import SourcingRun

_MAX_SETTINGS = 63


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    min_stocks: Sequence[int] = (0, 10, 20, 50, 100),
    max_ranks: Sequence[int] = (50_000, 100_000, 250_000, 500_000),
) -> DataFrame:
    """Count the report's rows, offers, barcodes and ASINs for each combination of stock and rank thresholds.

    The report is computed only once. Each row carries a bitmask of the combinations it satisfies,
    so the cost does not grow with the number of combinations.
    """
    settings = list(product(min_stocks, max_ranks))
    if not 0 < len(settings) <= _MAX_SETTINGS:
        raise ValueError(
            f"Give between 1 and {_MAX_SETTINGS} combinations of thresholds."
        )

    def build_bitmask(predicates: dict[int, Column], axis: int) -> Column:
        masks = {
            limit: sum(
                1 << bit for bit, pair in enumerate(settings) if pair[axis] == limit
            )
            for limit in predicates
        }
        return sum(
            F.when(predicate, masks[limit]).otherwise(0).cast("long")
            for limit, predicate in predicates.items()
        )

    run = SourcingRun.standard(spark, data_dir)
    offered = run.permitted_lines.groupBy(*OFFER_BARCODE).agg(
        F.bit_or(
            build_bitmask({stock: has_enough_stock(stock) for stock in min_stocks}, 0)
        ).alias("stock_bits"),
        F.expr("if(bool_or(has_stock), 1, count(*)) AS prepared_rows"),
    )
    rank_bits = build_bitmask({rank: sells_well(rank) for rank in max_ranks}, 1).alias(
        "rank_bits"
    )
    market = (
        filter_complete_market(run.market)
        .groupBy("asin", rank_bits)
        .count()
        .filter("rank_bits != 0")
    )
    sellable = skew_join(run.listing_index.select("barcode", "asin"), market, "asin")

    count_cols = {
        "offer_count": "offer_id",
        "barcode_count": "barcode",
        "asin_count": "asin",
    }
    per_key = (
        skew_join(offered, sellable, "barcode")
        .selectExpr("*", "stock_bits & rank_bits AS row_bits")
        .groupingSets(
            [[name] for name in (*count_cols.values(), "row_bits")],
            *count_cols.values(),
            "row_bits",
        )
        .agg(
            F.expr("bit_or(stock_bits & rank_bits) AS bits"),
            F.expr("sum(prepared_rows * count) AS rows"),
        )
    )
    per_bitmask = per_key.groupBy("bits").agg(
        F.expr("sum(rows) FILTER (WHERE row_bits IS NOT NULL) AS report_rows"),
        *[F.count(key_col).alias(name) for name, key_col in count_cols.items()],
    )
    # A zero-bitmask row keeps every combination in the output, even if no rows satisfy it.
    placeholder_row = spark.range(1, numPartitions=1).selectExpr("id AS bits")
    grid = ", ".join(
        f"struct({bit}, {stock}, {rank})" for bit, (stock, rank) in enumerate(settings)
    )
    total_aggs = [
        f"coalesce(sum({name} * getbit(bits, bit)), 0) AS {name}"
        for name in ("report_rows", *count_cols)
    ]
    return (
        stack(per_bitmask, placeholder_row)
        .selectExpr("*", f"inline(array({grid})) AS (bit, min_stock, max_rank)")
        .groupBy("min_stock", "max_rank")
        .agg(*map(F.expr, total_aggs))
    )
