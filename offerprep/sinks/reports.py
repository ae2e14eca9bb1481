"""Read and write Parquet or CSV reports, sorted by offer, barcode and ASIN."""

import re
import uuid
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.labels import report_name
from offerprep.functions.text import column
from offerprep.operators.columns import get_column_headers, restore_headers
from offerprep.operators.joins import skew_join
from offerprep.operators.report import HEADERS
from offerprep.operators.tuning import get_shuffle_partition_count
from offerprep.sources.export_files import CSV_DIALECT
from offerprep.storage.tables import KeyedTable

_SORT_COLUMNS = ["offer_id", "barcode", "asin"]


class ReportStore:
    """Stores each offer's current report so that it can be read and replaced independently.

    Publishing writes the rows to new files, sorted by offer, and then atomically updates the index.
    Files are immutable, so other offers are unaffected, an empty report still replaces the previous
    version, and an interrupted publication has no visible effect.
    Small offers share a file and large offers span several, so the file count scales with data
    size rather than the number of offers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.index = KeyedTable(spark, f"{folder}/index", ["offer_id"])
        self._rows = f"{folder}/rows"

    def publish(self, report: DataFrame, offers: DataFrame, run_date: date) -> None:
        """Write the report and upsert each offer's index entry, named after its report_name and the run date."""
        publication_id = f"{run_date:%Y%m%d}-{uuid.uuid4().hex}"
        _ordered_writer(report).parquet(f"{self._rows}/publication={publication_id}")
        report_names = offers.select(
            "offer_id", report_name("report_name", run_date).alias("dated_name")
        )
        self.index.merge(report_names.withColumn("publication", F.lit(publication_id)))

    def read_offer(self, offer_id: int) -> DataFrame:
        """Read one offer's report, scanning only the row groups that contain it."""
        offer_filter = F.col("offer_id") == offer_id
        entry = self.index.read().filter(offer_filter).first()
        if entry is None:
            raise KeyError(f"No report is published for offer {offer_id}.")
        return self.spark.read.parquet(
            f"{self._rows}/publication={entry.publication}"
        ).filter(offer_filter)

    def read(self) -> DataFrame:
        """Read all current reports, pruning the partitions of fully superseded publications."""
        index = self.index.read()
        # Collects at most one row per publish() call, regardless of the number of offers.
        active_publications = [
            row.publication for row in index.select("publication").distinct().collect()
        ]
        rows = self.spark.read.parquet(self._rows).filter(
            F.col("publication").isin(active_publications)
        )
        return skew_join(rows, index, ["offer_id", "publication"], "left_semi").drop(
            "publication"
        )


def write_report(
    report: DataFrame,
    folder: str,
    name: str | None,
    run_date: date,
    file_format: str = "csv",
) -> None:
    """Write a user-facing report to '<folder>/dated_name=<name and date>/', overwriting that partition.

    The files use the spreadsheet headers and omit row numbers. They are range-partitioned in offer order,
    so the file count does not grow with the number of offers. For CSV, nested columns are serialized as JSON.
    """
    if file_format == "csv":
        nested_cols = [field for field, data_type in report.dtypes if "<" in data_type]
        report = restore_headers(
            report,
            report.withColumns(
                {field: F.to_json(column(field)) for field in nested_cols}
            ),
        )
    dated_name = (
        report.sparkSession.range(1)
        .select(report_name(F.lit(name), run_date))
        .first()[0]
    )
    escaped = re.sub(
        r"[^\w .-]",
        lambda match: f"%{ord(match[0]):02X}" if match[0].isascii() else match[0],
        dated_name,
    )
    _ordered_writer(_with_display_headers(report)).save(
        f"{folder}/dated_name={escaped}", file_format, "overwrite", **CSV_DIALECT
    )


def read_report(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read all reports of this schema that ``write_report`` saved in a folder, including their dated_name."""
    read_schema = StructType(
        list(_with_display_headers(spark.createDataFrame([], schema)).schema)
    ).add("dated_name", "string")
    # With the default nullValue, quoted empty strings in CSV would also be read as null.
    df = spark.read.load(
        folder, file_format, read_schema, multiLine=True, nullValue="\0", **CSV_DIALECT
    )
    return df.select(*map(column, read_schema.names))


def _with_display_headers(report: DataFrame) -> DataFrame:
    """Drop row_pos and rename columns to their display headers, skipping case-insensitive name collisions."""
    display_df = report.drop("row_pos")
    for name, header in (get_column_headers(display_df) | HEADERS).items():
        if header != name and header.lower() not in [
            other.lower() for other in display_df.columns if other != name
        ]:
            display_df = display_df.withColumnRenamed(name, header)
    return display_df


def _ordered_writer(report: DataFrame) -> DataFrameWriter:
    """Return a writer for globally sorted output. Range partitioning spreads large offers across tasks."""
    return (
        report.repartitionByRange(
            get_shuffle_partition_count(report.sparkSession), *_SORT_COLUMNS
        )
        .sortWithinPartitions(*_SORT_COLUMNS)
        .write
    )
