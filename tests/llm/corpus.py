"""Small corpora for tests. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import read_table

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' own columns, plus some that need quoting.
CLASHING_NAMES = (
    "row",
    "row_id",
    "digest",
    "word",
    "bits",
    "identity",
    "fingerprint",
    "leader",
    "size",
    "draw",
    "source_key",
    "copies",
    "threshold",
    "verdict",
    "kept",
    "host",
    "lines",
    "removed",
    "page_high",
    "found",
    "spans",
    "ids",
    "n_tokens",
    "count",
    "model",
    "language",
    "col",
    "a.b",
    "back`tick",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "One", "en", "b"),
    (5, "one  TWO", "en", "b"),
    (5, "one  TWO", "en", "b"),
    (5, "same id, other text", "de", "b"),
    (None, "no id at all", "de", ""),
    (None, "no id at all", None, None),
    (None, None, None, None),
    (
        -(2**63),
        "\x00nul\x1f\x85 no\xa0break\u2028 ÉCOLE İß Σ 😀𝔘 e\u0301 \u0301 שלום 世界",
        "xx",
        "😀",
    ),
    (2**63 - 1, "it's 1234567 <|endoftext|> we'LL  \n\n  go...\r\n", "en", "\uffff"),
    (6, generate_text(1, 40_000), "en", "a"),
    (7, "a" * 100_000 + " " * 3_000 + "7" * 30_000 + "\n" * 3_000, "en", "a"),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = [F.lit(name).alias(name) for name in CLASHING_NAMES]
    return docs_df.select(
        *extra_columns, "*", F.create_map(F.lit("key"), "source").alias("mapped")
    )


def read_document_rows(data_dir: str) -> list[tuple]:
    return [
        tuple(row[name] for name in SCHEMA.names)
        for row in read_table(data_dir, "documents")
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def smallest_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
