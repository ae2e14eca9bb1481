"""Steps that apply a single parsing or formatting function and return its input and output side by side."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from offerprep.functions import brands, cells, labels, market
from offerprep.options import RUN_DATE
from offerprep.sources.inputs import Inputs


def parse_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer line's barcode into a number."""
    return _select_with_parsed_columns(
        spark, data_dir, "barcode", number=cells.parse_barcode("barcode")
    )


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer line's price into a numeric amount."""
    return _select_with_parsed_columns(
        spark, data_dir, "price", amount=cells.parse_price("price")
    )


def label_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each offer line's price as it would appear in a report."""
    return _select_with_parsed_columns(
        spark,
        data_dir,
        "price",
        price_label=labels.format_price(cells.parse_price("price")),
    )


def parse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer line's stock into a quantity and an open-ended flag."""
    qty, qty_open = cells.parse_stock("qnty")
    return _select_with_parsed_columns(
        spark, data_dir, "qnty", qty=qty, qty_open=qty_open
    )


def label_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each offer line's stock as it would appear in a report."""
    return _select_with_parsed_columns(
        spark,
        data_dir,
        "qnty",
        qty_label=labels.format_stock(*cells.parse_stock("qnty")),
    )


def starts_with_hebrew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag descriptions that start with Hebrew text."""
    return _select_with_parsed_columns(
        spark,
        data_dir,
        "description",
        is_hebrew=brands.starts_with_hebrew("description"),
    )


def brand_from_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand from each description using the first-token rule."""
    return _select_with_parsed_columns(
        spark,
        data_dir,
        "description",
        brand=brands.brand_from_first_token("description"),
    )


def brand_from_hyphen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the brand from each description using the hyphen rule."""
    return _select_with_parsed_columns(
        spark, data_dir, "description", brand=brands.brand_from_hyphen("description")
    )


def brand_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each supplied brand into its join key."""
    return _select_with_parsed_columns(
        spark, data_dir, "brand", brand_key=brands.brand_key("brand")
    )


def clean_asin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned ASIN for each catalog row."""
    catalog = Inputs(spark, data_dir)["catalog_listings"]
    return catalog.select(
        "catalog_row", "asin", cells.clean_asin("asin").alias("cleaned")
    )


def choose_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the EAN or UPC barcode list for each lookup row."""
    lookup = Inputs(spark, data_dir)["lookup_listings"]
    return lookup.select(
        "asin",
        "ean_codes",
        "upc_codes",
        cells.select_barcodes("ean_codes", "upc_codes").alias("codes"),
    )


def buy_box_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Buy Box floor, the assumed selling price, for each market row."""
    price_cols = ("bb_current", "bb_avg30", "bb_avg90")
    return Inputs(spark, data_dir)["market_listings"].select(
        "asin", *price_cols, market.buy_box_floor(*price_cols).alias("bb")
    )


def report_name(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the dated report name for each offer."""
    offers = Inputs(spark, data_dir)["offer_files"]
    return offers.select(
        "offer_id", labels.report_name("report_name", run_date).alias("dated_name")
    )


def _select_with_parsed_columns(
    spark: SparkSession, data_dir: str, source_col: str, **parsed_cols: Column
) -> DataFrame:
    return (
        Inputs(spark, data_dir)["offer_lines"]
        .select("offer_id", "row_pos", source_col)
        .withColumns(parsed_cols)
    )
