"""Display formatting. Values stay typed during processing and are formatted as the last step."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerprep.functions.text import ColumnOrName, as_text, column

NO_PRICE = "no price"
DEFAULT_REPORT_NAME = "FINAL"


def format_price(price: ColumnOrName) -> Column:
    """Format a price with all its decimal places, or return 'no price' if it is null."""
    return F.coalesce(as_text(price), F.lit(NO_PRICE))


def format_stock(qty: ColumnOrName, qty_open: ColumnOrName) -> Column:
    """Format a stock quantity without trailing decimal zeros, appending '+' if it is open-ended."""
    qty_text = F.rtrim(
        F.rtrim(as_text(column(qty).cast("decimal(38,3)")), F.lit("0")), F.lit(".")
    )
    return F.concat(qty_text, F.when(column(qty_open), "+").otherwise(""))


def report_name(name: ColumnOrName, run_date: date) -> Column:
    """Return '<name> DD.MM.YYYY', or 'FINAL' if the name is null."""
    return F.coalesce(
        F.concat(name, F.lit(f" {run_date:%d.%m.%Y}")), F.lit(DEFAULT_REPORT_NAME)
    )
