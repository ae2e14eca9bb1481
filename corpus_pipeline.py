"""Prepare documents for training: language filtering, deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir). Every stage but the last preserves the columns of ``docs``,
whatever their names. No stage truncates long texts, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerprep.llm.bpe import encode_documents
from offerprep.llm.documents import read_documents
from offerprep.llm.exact_dedup import drop_exact_duplicates
from offerprep.llm.language_id import fit_language_identifier
from offerprep.llm.mixing import SourceMix
from offerprep.llm.queries import (
    BYTE_VOCABULARY,
    MAX_BIT_DISTANCE,
    MAX_REPEATS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    byte_codec,
)
from offerprep.llm.simhash import drop_near_duplicates
from offerprep.llm.stages import run_stages
from offerprep.session import build_session
from offerprep.storage.folders import materialize_step, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are also dropped. Rows with a null ``lang`` are
    classified but not used for training; if no row is labelled, every text containing a letter is
    kept. Duplicate rows are kept or dropped together.
    """
    return fit_language_identifier(docs).accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the smallest doc_id.

    Null text is treated as empty, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of SimHash near-duplicates.

    Null and empty texts have fingerprint 0, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their doc_id.

    Null counts as a separate source, null or empty text has zero words, and duplicate rows are sampled together.
    """
    return SourceMix(docs, SOURCE_WEIGHTS, MAX_REPEATS).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``n_tokens``, byte-level ``ids`` and ``decoded_sha256``.

    ``decoded_sha256`` is the hash of the decoded text, for round-trip checks against the original.
    Null text produces no token ids and the hash of the empty string.
    """
    encoded = encode_documents(docs, byte_codec(), decoded=True)
    return encoded.selectExpr(
        "doc_id", "n_tokens", "ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = (
            materialize_step(spark, partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write each stage's output under ``--out`` and print its row count and path. Completed stages are skipped."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for the results; name it again to resume",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(args.master)
    settings = repr(
        (SHINGLE_WORDS, MAX_BIT_DISTANCE, SOURCE_WEIGHTS, MAX_REPEATS, BYTE_VOCABULARY)
    )
    for name, folder in run_stages(
        spark, STAGES, args.data, args.out, settings
    ).items():
        print(f"{name}: {spark.read.parquet(folder).count()} rows in {folder}")


if __name__ == "__main__":
    main()
