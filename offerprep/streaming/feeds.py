"""Streaming sources that read Parquet files from a folder."""

from pyspark.sql import DataFrame, SparkSession

from offerprep.functions.cells import MONEY_TYPE
from offerprep.sources.inputs import Inputs
from offerprep.storage.files import NO_FILE_AGE_LIMIT
from offerprep.storage.folders import glob

SCHEMAS = {
    "offer_lines": (
        "offer_id long, row_pos long, barcode string, description string, price string, qnty string, "
        "brand string, lot string, notes string, loaded_at timestamp"
    ),
    "lookup_listings": "asin string, ean_codes string, upc_codes string, exported_at timestamp",
    "market_history": (
        f"snapshot_id long, asin string, rank_current double, rank_avg30 double, bb_current {MONEY_TYPE}, "
        f"bb_avg30 {MONEY_TYPE}, bb_avg90 {MONEY_TYPE}, fba_fee {MONEY_TYPE}, exported_at timestamp, loaded_at timestamp"
    ),
}

_ARRIVAL_ORDER_COLUMNS = {
    "offer_lines": ["loaded_at", "offer_id", "row_pos"],
    "lookup_listings": ["exported_at", "asin"],
    "market_history": ["loaded_at", "snapshot_id"],
}


def read_feed(
    spark: SparkSession, table_name: str, folder: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a table's Parquet files as they arrive in a folder, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT
    ).parquet(folder)


def replay_as_stream(
    inputs: Inputs, table_name: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in micro-batches so a streaming job can process its history.

    The table is copied once to ``<folder>/feeds/<table_name>``, range-partitioned by time. The
    stream also picks up files added there later.
    """
    feed_path = f"{folder}/feeds/{table_name}"
    files_per_batch = max(2, inputs[table_name].rdd.getNumPartitions())
    if not glob(inputs.spark, f"{feed_path}/_SUCCESS"):
        history = inputs[table_name].repartitionByRange(
            num_batches * files_per_batch, *_ARRIVAL_ORDER_COLUMNS[table_name]
        )
        history.write.mode("overwrite").parquet(feed_path)
    return read_feed(inputs.spark, table_name, feed_path, files_per_batch)
