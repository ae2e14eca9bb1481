"""Brand restrictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.functions.brands import extract_brand, brand_key
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import broadcast_if_small, pushdown_barrier


def effective_restrictions(
    restrictions: DataFrame, allowed_brands: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct restricted brands that are not in ``allowed_brands``.

    Restriction entries are not normalized, so one with uppercase letters or padding matches no offer line.
    """
    allowlist = [brand.lower() for brand in allowed_brands]
    return (
        restrictions.select("brand")
        .dropna()
        .filter(~F.col("brand").isin(allowlist))
        .distinct()
    )


def derive_brands(lines: DataFrame) -> DataFrame:
    """Set ``brand`` and ``brand_key`` on lines that include their offer's ``has_brand`` and ``brand_rule``.

    If the offer has a brand column, its values are kept as is, and empty values are not backfilled.
    """
    raw_brand = F.when(F.col("has_brand"), F.col("brand")).otherwise(
        extract_brand("description", "brand_rule")
    )
    keyed_lines = lines.withColumn("brand_key", pushdown_barrier(brand_key(raw_brand)))
    return keyed_lines.withColumn("brand", F.expr("if(has_brand, brand, brand_key)"))


def flag_restricted(lines: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Add a ``restricted`` flag, true if the line's ``brand_key`` is restricted and its offer does not allow it."""
    restricted_brands = broadcast_if_small(restrictions).selectExpr(
        "brand AS brand_key", "true AS restricted"
    )
    is_restricted = F.expr(
        "restricted IS TRUE AND array_contains(allowed_brands, brand_key) IS NOT TRUE"
    )
    return skew_join(lines, restricted_brands, "brand_key", "left").withColumn(
        "restricted", is_restricted
    )


def exclude_restricted_brands(
    lines: DataFrame, restrictions: DataFrame, condition: bool | Column = True
) -> DataFrame:
    """Derive brands and drop restricted lines from offers that satisfy ``condition`` (all offers by default)."""
    flagged = flag_restricted(derive_brands(lines), restrictions)
    return flagged.filter(~(F.col("restricted") & condition)).drop(
        "restricted", "brand_key"
    )
