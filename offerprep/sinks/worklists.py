"""Export worklists to paste into the market-data service."""

from pyspark.sql import DataFrame

from offerprep.functions.text import as_text
from offerprep.storage.folders import save_table


def export_worklist(df: DataFrame, column: str, folder: str) -> DataFrame:
    """Write one column to ``<folder>/list``, one value per line, overwriting the previous list.

    The full DataFrame is saved to ``<folder>/table``, then read back and returned.
    """
    table = save_table(df, f"{folder}/table")
    table.select(as_text(column)).write.mode("overwrite").text(f"{folder}/list")
    return table
