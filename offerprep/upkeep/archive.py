"""Append-only archive of all raw offer lines."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.dates import utc_month
from offerprep.storage.tables import AppendTable
from offerprep.streaming.feeds import SCHEMAS


class LineArchive(AppendTable):
    """Offer lines, appended in batches and compacted into files clustered by offer.

    Appends are idempotent by batch label, even after compaction has removed the batch's original
    files. Duplicate lines and late lines for an already compacted offer are stored as normal rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        super().__init__(
            spark,
            path,
            schema or StructType.fromDDL(SCHEMAS["offer_lines"]),
            ("offer_id", "row_pos"),
        )

    def read_offer(self, offer_id: int) -> DataFrame:
        """Read one offer's lines, using Parquet statistics to skip unrelated files, row groups and pages."""
        return self.read().filter(F.col("offer_id") == offer_id)


def split_by_month(
    lines: DataFrame, cutoff: date | None = None
) -> dict[str, DataFrame]:
    """Split lines by the UTC month of ``loaded_at``, oldest first, keyed by labels like '2026-03'.

    Each label identifies a whole month, so pass today's date as ``cutoff`` to exclude the incomplete month.
    """

    def get_month_start(day: date) -> datetime:
        return datetime.combine(day.replace(day=1), time(), timezone.utc)

    loaded_at = F.col("loaded_at")
    months = sorted(
        month for (month,) in lines.select(utc_month(loaded_at)).distinct().collect()
    )
    return {
        f"{month:%Y-%m}": lines.filter(
            (loaded_at >= get_month_start(month))
            & (loaded_at < get_month_start(month + timedelta(days=31)))
        )
        for month in months
        if cutoff is None or month < cutoff.replace(day=1)
    }
