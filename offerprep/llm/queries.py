"""Entry points that run each operator on its full table in a data directory, using production settings."""

from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.llm.bpe import BytePairCodec, encode_documents
from offerprep.llm.documents import read_documents
from offerprep.llm.exact_dedup import exact_duplicate_groups
from offerprep.llm.fill_in_middle import FillInMiddle
from offerprep.llm.language_id import fit_language_identifier
from offerprep.llm.mixing import SourceMix
from offerprep.llm.pii import detect_pii
from offerprep.llm.pii_labelers import BASE_KINDS
from offerprep.llm.quality import QualityFilter
from offerprep.llm.resampling import ImportanceSample
from offerprep.llm.secret_scan import BASE_PATTERNS, find_secrets
from offerprep.llm.simhash import find_near_duplicate_groups
from offerprep.llm.token_counts import LengthHistogram
from offerprep.llm.token_files import read_token_files, write_token_files
from offerprep.llm.tokenizing import WordTokenizer, vocabulary_file
from offerprep.llm.url_filter import UrlFilter, parse_host_and_path, build_rule_table
from offerprep.operators.joins import skew_join
from offerprep.sources.inputs import read_parquet
from offerprep.storage.folders import resolve_output_folder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
END_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    folder = resolve_output_folder(spark, out_dir, "token_files")
    tokenizer = WordTokenizer(vocabulary_file(WORD_VOCABULARY, tokenizer_dir))
    write_token_files(read_documents(spark, data_dir), tokenizer, folder, END_ID)
    stored = read_token_files(spark, folder, packed=True)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and the digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir),
        byte_codec(tokenizer_dir),
        packed=True,
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of credentials and other random-looking strings in each document."""
    return _summarize_spans(
        find_secrets(read_documents(spark, data_dir)), tuple(BASE_PATTERNS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a source mix the same size as the corpus."""
    return SourceMix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, MAX_REPEATS
    ).allocation()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among all documents with identical text."""
    return exact_duplicate_groups(read_documents(spark, data_dir))


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document count, quantile and tokens left after truncation for each byte-level token length."""
    return LengthHistogram(
        read_documents(spark, data_dir), byte_codec(tokenizer_dir)
    ).table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the quarter of the corpus marked ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = fit_language_identifier(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document."""
    return _summarize_spans(detect_pii(read_documents(spark, data_dir)), BASE_KINDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter, using ``source`` as the host."""
    return QualityFilter(read_documents(spark, data_dir), host="source").report()


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the text restored from it."""
    infilling = FillInMiddle()
    return (
        infilling.examples(read_documents(spark, data_dir))
        .withColumns(
            {
                "output_sha256": F.sha2("output", 256),
                "restored_sha256": F.sha2(
                    infilling.restore(F.col("output"), F.col("form")), 256
                ),
            }
        )
        .drop("output")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of ``pages`` as allowed or blocked, based on URL rules or host reputation."""
    pages, labels = (
        read_parquet(spark, f"{data_dir}/{name}.parquet")
        for name in ("pages", "labels")
    )
    return UrlFilter(
        pages, page_outcomes(pages, labels), build_rule_table(spark, URL_RULES)
    ).report()


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the ``benchmark`` texts, and its rank if it is in the 10% sample."""
    target = read_parquet(spark, f"{data_dir}/benchmark.parquet")
    return ImportanceSample(read_documents(spark, data_dir), target).report()


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Join pages to labels on the doc_id that ends the URL path, flagging low-quality or toxic pages as ``bad``."""
    doc_id = F.regexp_extract(
        parse_host_and_path()[1], r"/([0-9]++)(?:/|\.html?)?\z", 1
    ).try_cast("long")
    doc_flags = labels.groupBy("doc_id").agg(
        F.expr("greatest(bool_or(quality = 0), bool_or(toxic = 1)) AS bad")
    )
    return skew_join(
        pages.select("url", doc_id.alias("doc_id")), doc_flags, "doc_id"
    ).select("url", "bad")


def byte_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    return _load_codec(vocabulary_file(BYTE_VOCABULARY, tokenizer_dir))


@cache
def _load_codec(path: Path) -> BytePairCodec:
    return BytePairCodec.from_file(path)


def _summarize_spans(detections: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans as comma-separated ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *[
            F.expr(
                f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in base_kinds
        ],
        F.sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )
