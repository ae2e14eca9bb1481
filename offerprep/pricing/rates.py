"""Currency conversion and exchange rate lookups. Rates are not available for every date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import broadcast_if_small

USD_TYPE = "decimal(38,4)"


def to_usd(price_col: str) -> Column:
    """Convert a price column to USD using each row's ``usd_per_unit``, rounded to four decimal places."""
    return (F.col(price_col) * F.col("usd_per_unit")).cast(USD_TYPE)


def with_latest_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest ``usd_per_unit``, dropping rows whose currency has no rate."""
    latest_rates = rates.groupBy("currency").agg(
        F.expr("max_by(usd_per_unit, rate_date) AS usd_per_unit")
    )
    return skew_join(df, broadcast_if_small(latest_rates), "currency")


def with_rate_as_of(df: DataFrame, as_of_date: Column, rates: DataFrame) -> DataFrame:
    """Add the latest ``usd_per_unit`` for each row's currency on or before ``as_of_date``, or null if none exists.

    Rates are forward-filled to one row per currency and day, which stays small and allows an equi-join.
    """
    rates = broadcast_if_small(rates)
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = rates.withColumn(
        "valid_to", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
    ).selectExpr(
        "currency", "explode(sequence(rate_date, valid_to)) AS _day", "usd_per_unit"
    )
    max_dates = rates.groupBy("currency").agg(F.expr("max(rate_date) AS _last_day"))
    keyed_df = skew_join(df, max_dates, "currency", "left").withColumn(
        "_day", F.least(as_of_date, "_last_day")
    )
    return skew_join(keyed_df, daily_rates, ["currency", "_day"], "left").drop(
        "_day", "_last_day"
    )
