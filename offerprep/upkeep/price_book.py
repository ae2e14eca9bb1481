"""Incrementally maintain the latest price per supplier and barcode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.cells import MONEY_TYPE
from offerprep.functions.dates import utc_month
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.offers import OFFER_BARCODE
from offerprep.plans.run import SourcingRun
from offerprep.pricing.quotes import (
    OFFER_ORDER,
    QUOTE_COLUMNS,
    SUPPLIER_BARCODE,
    get_latest_quotes,
    extract_quotes,
)
from offerprep.storage.folders import materialize, resolve_output_folder
from offerprep.storage.tables import KeyedTable


def open_price_book(spark: SparkSession, path: str) -> KeyedTable:
    schema_ddl = f"supplier_id long, barcode long, price {MONEY_TYPE}, currency string, offer_id long, sent_at timestamp"
    return KeyedTable(spark, path, SUPPLIER_BARCODE, StructType.fromDDL(schema_ddl))


def apply_quotes(book: KeyedTable, batch: DataFrame, label: str) -> None:
    """Upsert quotes from the batch that were sent later than the stored quotes or that revise them."""
    offer_order = F.struct(*OFFER_ORDER)
    quote = F.struct(*QUOTE_COLUMNS)
    existing_df = book.read().select(
        *SUPPLIER_BARCODE, offer_order.alias("held"), quote.alias("held_quote")
    )
    joined_df = get_latest_quotes(batch).join(existing_df, SUPPLIER_BARCODE, "left")
    should_upsert = F.isnull("held") | (
        (offer_order >= F.col("held")) & (quote != F.col("held_quote"))
    )
    book.merge(joined_df.filter(should_upsert).select(*QUOTE_COLUMNS), label)


def withdraw_quotes(
    book: KeyedTable, offers_df: DataFrame, quotes_df: DataFrame
) -> None:
    """Delete quotes these offers no longer contain, falling back to the supplier's latest remaining quote, if any."""
    existing_df = skew_join(book.read(), offers_df, "offer_id", "left_semi")
    withdrawn_df = materialize(
        existing_df.join(quotes_df, OFFER_BARCODE, "left_anti").select(
            *SUPPLIER_BARCODE
        )
    )
    fallback_df = materialize(
        get_latest_quotes(
            skew_join(quotes_df, withdrawn_df, SUPPLIER_BARCODE, "left_semi")
        )
    )
    book.merge(
        fallback_df,
        "withdrawal",
        delete=withdrawn_df.join(fallback_df, SUPPLIER_BARCODE, "left_anti"),
    )


def supplier_price_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each supplier's latest price per barcode, batching offers by month of receipt.

    A month is skipped if its quotes are unchanged since it was last applied. Late-arriving lines
    may add a quote, lower it or, with a price of zero, withdraw it.
    """
    run = SourcingRun.standard(spark, data_dir)
    book = open_price_book(
        spark, resolve_output_folder(spark, out_dir, "price_book") + "/book"
    )
    month = utc_month("received_at").alias("month")
    # Sort by month before materializing so each batch can skip the data pages of other months.
    quotes_df = materialize(
        extract_quotes(run).select(*QUOTE_COLUMNS, month).sortWithinPartitions("month")
    )
    hashes_df = stack(
        run.inputs["offer_files"].select(month),
        quotes_df.withColumn("hash", F.xxhash64(*QUOTE_COLUMNS)),
    )
    # Safe to collect: one row per calendar month, regardless of the number of offers.
    monthly_digests = (
        hashes_df.groupBy("month").agg(F.hex(F.zeroifnull(F.bit_xor("hash")))).collect()
    )
    labels = {
        month_start: f"{month_start:%Y-%m}-{digest}"
        for month_start, digest in sorted(monthly_digests)
    }
    applied_labels = {
        label.rpartition("-")[0]: label for label in book.labels()
    }.values()
    pending_batches = {
        month_start: label
        for month_start, label in labels.items()
        if label not in applied_labels
    }

    if pending_batches and applied_labels:
        withdraw_quotes(book, run.lines.select("offer_id").distinct(), quotes_df)
    for month_start, label in pending_batches.items():
        apply_quotes(book, quotes_df.filter(F.col("month") == month_start), label)
    return book.read()
