"""Build job inputs from a single price list DataFrame that uses the supplier's original headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.functions.text import WHITE_SPACE, nullify_null_words, column
from offerprep.operators.headers import FIELDS, REQUIRED_FIELDS
from offerprep.sources.aliases import DEFAULT_ALIASES
from offerprep.sources.inputs import InputError


def rename_headers(
    df: DataFrame, aliases: dict[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Rename each column to its canonical field name, falling back to its trimmed, lowercase header.

    Raises InputError if two headers map to the same name, or if barcode, description or price is missing.
    """
    normalized_headers = [header.lower().strip(WHITE_SPACE) for header in df.columns]
    names = [aliases.get(header, header) for header in normalized_headers]
    conflicting_headers = [
        header for header, name in zip(df.columns, names) if names.count(name) > 1
    ]
    if conflicting_headers:
        raise InputError(
            f"These headers name the same column: {', '.join(conflicting_headers)}."
        )
    missing_fields = [field for field in REQUIRED_FIELDS if field not in names]
    if missing_fields:
        raise InputError(f"No header is known for {', '.join(missing_fields)}.")
    return df.toDF(*names)


def single_offer(
    df: DataFrame,
    row_pos: str,
    offer_id: int = 1,
    aliases: dict[str, str] = DEFAULT_ALIASES,
) -> dict[str, DataFrame]:
    """Build the offer_files and offer_lines inputs for one price list.

    ``row_pos`` names a column of unique numbers that defines the line order.
    """
    renamed_df = rename_headers(df.withColumnRenamed(row_pos, "row_pos"), aliases)
    columns = renamed_df.columns
    offer_id_col = F.lit(offer_id).cast("long").alias("offer_id")
    lines_df = renamed_df.select(
        offer_id_col,
        F.col("row_pos").cast("long"),
        *[
            nullify_null_words(field if field in columns else F.lit(None)).alias(field)
            for field in FIELDS
        ],
        *[column(name) for name in columns if name not in (*FIELDS, "row_pos")],
    )
    files_df = df.sparkSession.range(1, numPartitions=1).select(
        offer_id_col,
        F.lit("qnty" in columns).alias("has_stock"),
        F.lit("brand" in columns).alias("has_brand"),
    )
    return {"offer_files": files_df, "offer_lines": lines_df}
