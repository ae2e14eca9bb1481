"""Build the analyst's report from prepared offers and sellable listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.functions.cells import MONEY_TYPE
from offerprep.functions.labels import format_price, format_stock
from offerprep.functions.text import column
from offerprep.operators.joins import resolve_collisions, skew_join
from offerprep.operators.offers import OFFER_BARCODE, first_line_per_barcode

# Report column order. Each slice indexes into the remaining columns: barcode, ASIN,
# the catalog's passthrough columns and the offer's passthrough columns.
LAYOUT = (
    slice(0, 2),
    "description",
    slice(2, 3),
    "qnty",
    "price",
    "fba_fee",
    "bb",
    slice(3, 7),
    "target",
    slice(7, 8),
    "cost",
    slice(8, None),
)

# Spreadsheet headers for the standard report columns. Other columns keep their names.
HEADERS = {
    "barcode": "Barcode",
    "asin": "ASIN",
    "description": "Description",
    "qnty": "Qnty",
    "price": "Price",
    "fba_fee": "FBA Fee",
    "bb": "BB",
    "target": "Target",
    "cost": "Cost",
}


def propagate_first_description(offers: DataFrame) -> DataFrame:
    """Copy the first row's description, even if null, to all rows with the same offer and barcode.

    Only offers that do not report stock can still have duplicate barcodes, so only they are shuffled.
    """
    unmerged = offers.filter("NOT has_stock")
    first_lines = first_line_per_barcode(
        unmerged.select(*OFFER_BARCODE, "row_pos", "description")
    )
    propagated = skew_join(
        unmerged.drop("description"), first_lines.drop("row_pos"), OFFER_BARCODE
    )
    return offers.filter("has_stock").unionByName(propagated)


def attach_offer(listings: DataFrame, offers: DataFrame) -> DataFrame:
    """Join prepared offers to listings on barcode. Offer columns take precedence on name collisions.

    Prepared offers always have a ``brand`` column, so ``has_brand`` indicates whether to use it.
    Otherwise the catalog's brand is used.
    """
    catalog_brand = F.col("brand") if "brand" in listings.columns else F.lit(None)
    joined = resolve_collisions(
        listings.withColumn("_catalog_brand", catalog_brand), offers, ["barcode"]
    )
    return joined.withColumn(
        "brand", F.expr("if(has_brand, brand, _catalog_brand)")
    ).drop("_catalog_brand")


def backfill_description(df: DataFrame) -> DataFrame:
    """Use the buyer's product name (``sku``) as the description, falling back to the supplier's."""
    return df.withColumn("description", F.coalesce("sku", "description")).drop("sku")


def layout_report(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Format stock and price, add blank Target and Cost columns for the analyst, and order the columns."""
    blank = F.lit(None).cast(MONEY_TYPE)
    formatted = {
        "qnty": format_stock("qty", "qty_open"),
        "price": format_price("price"),
        "target": blank,
        "cost": blank,
    }
    other_cols = ["barcode", "asin", *passthrough_cols]
    ordered_cols = [
        name
        for entry in LAYOUT
        for name in (other_cols[entry] if isinstance(entry, slice) else [entry])
    ]
    return df.withColumns(formatted).select(
        "offer_id", "row_pos", *[column(name) for name in ordered_cols]
    )
