"""Audits of the information lost when offer lines are filtered and merged by barcode."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerprep.functions.cells import UNKNOWN_STOCK
from offerprep.functions.text import fold
from offerprep.operators.offers import (
    OFFER_BARCODE,
    consolidate_offers,
    has_enough_stock,
)
from offerprep.operators.tuning import hot_values
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs


def consolidate_legacy_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy stock totals (unknown stock as -1) alongside current totals, to reconcile old reports."""
    lines = SourcingRun(Inputs(spark, data_dir)).kept_lines.filter("has_stock")
    merged = consolidate_offers(
        lines,
        unknown_stock=UNKNOWN_STOCK,
        known_qty=F.sum("qty"),
        unknown_lines=F.count_if(F.isnull("qty")),
    )
    return merged.selectExpr(
        *OFFER_BARCODE,
        "qty AS legacy_qty",
        "known_qty AS qty",
        "qty_open",
        "unknown_lines",
        "line_count",
    )


def merged_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merged lines with conflicting prices or descriptions, and report the stock at the lowest price.

    Most lines are shuffled once, by offer and barcode. Offers large enough for a skewed barcode
    to overload a task take two shuffles instead, each preceded by partial aggregation.
    """
    run = SourcingRun.standard(spark, data_dir)
    lines = run.kept_lines.filter("has_stock")
    lines = lines.select(
        *OFFER_BARCODE, "price", "qty", fold("description").alias("wording")
    )
    is_hot_key = F.col("offer_id").isin(
        hot_values(run.inputs["offer_lines"], "offer_id")
    )
    regular_totals = _aggregate_totals_by_sort(lines.filter(~is_hot_key))
    skewed_totals = _aggregate_totals_by_reduce(lines.filter(is_hot_key))
    return regular_totals.unionByName(skewed_totals).filter(
        "min_price < max_price OR description_count > 1"
    )


def split_stock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products dropped only because the stock threshold is applied per line, before aggregation."""
    run = SourcingRun.standard(spark, data_dir)
    totals = (
        run.permitted_lines.filter("has_stock")
        .groupBy(*OFFER_BARCODE)
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("sum(qty) AS qty"),
            F.expr("min(price) AS min_price"),
            F.bool_or(has_enough_stock(run.options.min_stock)).alias("kept"),
        )
    )
    return totals.filter(~F.col("kept") & (F.col("qty") >= run.options.min_stock)).drop(
        "kept"
    )


def _aggregate_totals_by_sort(lines: DataFrame) -> DataFrame:
    """Aggregate multi-line (offer, barcode) groups with window functions. Each group runs in a single task."""
    ordered_window = Window.partitionBy(*OFFER_BARCODE).orderBy(
        F.asc_nulls_first("wording")
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed = lines.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "previous": F.lag("wording").over(ordered_window),
            "line_count": F.count("*").over(full_window),
            "min_price": F.min("price").over(full_window),
        }
    )
    totals = windowed.filter("line_count > 1").select(
        *OFFER_BARCODE,
        "place",
        "line_count",
        F.expr("count_if(wording IS DISTINCT FROM previous)")
        .over(full_window)
        .alias("description_count"),
        "min_price",
        F.max("price").over(full_window).alias("max_price"),
        F.sum("qty").over(full_window).alias("qty"),
        F.expr("sum(if(price = min_price, qty, NULL))")
        .over(full_window)
        .alias("qty_at_min_price"),
    )
    return totals.filter("place = 1").drop("place")


def _aggregate_totals_by_reduce(lines: DataFrame) -> DataFrame:
    """Aggregate (offer, barcode) groups in two phases to handle skewed keys."""
    # Grouping sets compute each barcode's distinct prices and descriptions in a single pass.
    partial_totals = lines.groupingSets(
        [[*OFFER_BARCODE, "price"], [*OFFER_BARCODE, "wording"]],
        *OFFER_BARCODE,
        "price",
        "wording",
    ).agg(
        F.expr("grouping(price) = 0 AS by_price"),
        F.expr("count(*) AS lines"),
        F.expr("sum(qty) AS stock"),
    )
    return partial_totals.groupBy(*OFFER_BARCODE).agg(
        F.expr("sum(lines) FILTER (WHERE by_price) AS line_count"),
        F.expr("count(wording) AS description_count"),
        F.expr("min(price) AS min_price"),
        F.expr("max(price) AS max_price"),
        F.expr("CAST(sum(stock) FILTER (WHERE by_price) AS DECIMAL(28,3)) AS qty"),
        F.expr("min_by(stock, price) AS qty_at_min_price"),
    )
