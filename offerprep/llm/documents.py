"""Reader for the documents table, and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.sequences import top_per_group
from offerprep.operators.tuning import spread_if_small
from offerprep.session import apply_default_settings
from offerprep.sources.inputs import read_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_default_settings(spark)
    return spread_if_small(read_parquet(spark, f"{data_dir}/documents.parquet"))


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_id() -> Column:
    """Return a unique id that distinguishes duplicate rows. It is stable only once the rows are materialized."""
    return F.monotonically_increasing_id().alias("row_id")


def seeded_random_ints(seed: int, count: int) -> Column:
    """Derive up to eight unsigned 32-bit integers per ``doc_id`` by splitting the SHA-256 of '<seed>:<doc_id>'."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("long")), 256
    )
    return F.array(
        *[
            F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
            for i in range(count)
        ]
    )


def doc_id_sort_key(tie_break: Column) -> Column:
    """Build a sort key that orders rows by ``doc_id`` (nulls last), then by ``tie_break``."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), document_id(), tie_break.alias("tie_break")
    )


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the ``row`` struct with the smallest ``doc_id`` per key, breaking ties by content hash."""
    order_by = [F.asc_nulls_last("row.doc_id"), F.xxhash64(F.col("row").cast("string"))]
    return top_per_group(rows, [key], order_by, 1).select("row")


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
