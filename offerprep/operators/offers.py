"""Clean and merge the lines of supplier price lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.functions.cells import parse_barcode, parse_price, parse_stock
from offerprep.functions.text import column
from offerprep.operators.sequences import first_per_group
from offerprep.operators.tuning import pushdown_barrier
from offerprep.options import MIN_STOCK

OFFER_BARCODE = ["offer_id", "barcode"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``barcode`` and ``price``, and convert the raw stock ``qnty`` into ``qty`` and ``qty_open``."""
    qty, qty_open = parse_stock("qnty")
    parsed = lines.withColumns(
        {"price": parse_price("price"), "qty": qty, "qty_open": qty_open}
    )
    return parsed.drop("qnty").withColumn(
        "barcode", pushdown_barrier(parse_barcode("barcode"))
    )


def filter_valid_barcodes(lines: DataFrame) -> DataFrame:
    """Drop parsed lines whose raw barcode was empty, zero or not an integer."""
    return lines.filter("barcode IS NOT NULL")


def has_enough_stock(min_stock: int | Column = MIN_STOCK) -> Column:
    """Return a predicate that is true when a line's stock is at least ``min_stock`` or unknown."""
    return F.expr("NOT has_stock") | F.coalesce(F.col("qty") >= min_stock, F.lit(True))


def filter_min_stock(
    lines: DataFrame, min_stock: int | Column = MIN_STOCK
) -> DataFrame:
    """Drop lines below ``min_stock``. Runs before merging, so two lines of 15 both fail a minimum of 20."""
    return lines.filter(has_enough_stock(min_stock))


def consolidate_offers(
    lines: DataFrame,
    passthrough_cols: Sequence[str] = (),
    unknown_stock: int | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Merge lines by offer and barcode. Offers that do not report stock keep every line.

    A merged row has the first line's position, the first non-null description, the minimum price
    and the total stock, which is open-ended if any line's was. ``passthrough_cols`` come from the
    first line, including nulls. Unknown stock is excluded from the sum unless ``unknown_stock``
    provides a fill value. ``extra_aggs`` are additional named aggregates computed in the same pass.
    """
    qty_sql = "qty" if unknown_stock is None else f"coalesce(qty, {int(unknown_stock)})"
    first_line = F.struct("has_stock", *[column(name) for name in passthrough_cols])
    merged = lines.groupBy(
        *OFFER_BARCODE, F.expr("if(has_stock, NULL, row_pos) AS _unmerged")
    ).agg(
        F.expr("min(row_pos) AS row_pos"),
        F.expr(
            "min_by(description, if(description IS NULL, NULL, row_pos)) AS description"
        ),
        F.expr("min(price) AS price"),
        F.expr(f"sum(if(has_stock, {qty_sql}, NULL)) AS qty"),
        F.expr("bool_or(has_stock AND qty_open) AS qty_open"),
        F.expr("count(*) AS line_count"),
        F.min_by(first_line, "row_pos").alias("_first"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    return merged.select("*", "_first.*").drop("_unmerged", "_first")


def first_line_per_barcode(lines: DataFrame) -> DataFrame:
    """Deduplicate by offer and barcode, keeping the first line."""
    return first_per_group(lines, OFFER_BARCODE, ["row_pos"])


def count_barcodes(lines: DataFrame) -> DataFrame:
    """Count lines, lines with a barcode and distinct barcodes per offer, and flag offers with no duplicates."""
    per_barcode = lines.groupBy(*OFFER_BARCODE).count()
    counts = per_barcode.groupBy("offer_id").agg(
        F.expr("sum(count) AS line_count"),
        F.expr("sum(if(barcode IS NULL, 0, count)) AS coded_lines"),
        F.expr("count(barcode) AS barcode_count"),
    )
    return counts.withColumn("all_unique", F.expr("coded_lines = barcode_count"))
