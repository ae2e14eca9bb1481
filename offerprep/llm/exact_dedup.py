"""Two-pass exact deduplication using Bloom filters and only built-in DataFrame functions.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as
empty. The first pass finds hashes that may be duplicated. The second shuffles only those candidate
rows and compares them by SHA-256; all other rows skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.documents import (
    document_id,
    deduplicate_by_key,
    doc_id_sort_key,
    row_id,
    row_struct,
    sanitized_text,
)
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import pushdown_barrier
from offerprep.session import apply_default_settings
from offerprep.storage.folders import materialize, materialize_with_metrics

MAX_FILTER_WORDS = 1 << 22
_ROWS_PER_WORD = 2
# Each hash sets one bit in each third of a single 64-bit word, so a probe needs only one lookup.
_BITS_PER_HASH = 3
_SECTION_BITS = 21


class BloomFilter:
    """A Bloom filter on the ``digest`` of up to ``num_rows`` rows, capped at ``max_words`` words for broadcasting."""

    def __init__(
        self, digests: DataFrame, rows: int, max_words: int = MAX_FILTER_WORDS
    ) -> None:
        self._words = max(1, min(max_words, rows // _ROWS_PER_WORD))
        self._table = materialize(self._set_bits(digests, rows))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``digest`` into definite non-matches and possible matches, without a shuffle."""
        mask = sum(_bloom_bit_masks())
        probed = rows.withColumn("word", _bloom_word_index(self._words)).join(
            F.broadcast(self._table), "word", "left"
        )
        might_contain = F.zeroifnull("bits").bitwiseAND(mask) == mask
        return probed.filter(~might_contain).select(*rows.columns), probed.filter(
            might_contain
        ).select(*rows.columns)

    def _set_bits(self, digests: DataFrame, rows: int) -> DataFrame:
        return digests.groupBy(_bloom_word_index(self._words).alias("word")).agg(
            F.bit_or(sum(_bloom_bit_masks())).alias("bits")
        )


class RepeatFilter(BloomFilter):
    """A Bloom filter that matches every duplicated ``digest``, with a false positive rate of about 1%.

    Tasks compute an OR bitmap (bits set at least once), an XOR bitmap (bits set an odd number of
    times) and a row count per word. Merged, these identify bits set more than once. The bitmaps grow
    with the input and stay distributed. The repeated bits are folded into at most ``max_words`` words
    for broadcasting; saturating these adds false positives, but never false negatives.
    """

    def _set_bits(self, digests: DataFrame, rows: int) -> DataFrame:
        fold_factor = max(1, -(-(rows // _ROWS_PER_WORD) // self._words))
        mask = sum(_bloom_bit_masks())
        word_stats = digests.groupBy(
            _bloom_word_index(fold_factor * self._words).alias("word")
        ).agg(
            F.bit_or(mask).alias("seen"),
            F.bit_xor(mask).alias("odd"),
            F.count("*").alias("rows"),
        )

        def find_repeated_bits(section: int) -> Column:
            seen_bits = F.col("seen").bitwiseAND(
                (2**_SECTION_BITS - 1) << section * _SECTION_BITS
            )
            even_bits = seen_bits.bitwiseAND(F.bitwise_not("odd"))
            # Unaccounted rows mean that some bit was set at least three times. It could be any, so keep them all.
            return F.when(
                F.bit_count(seen_bits) + F.bit_count(even_bits) == F.col("rows"),
                even_bits,
            ).otherwise(seen_bits)

        repeated_bits = [
            find_repeated_bits(section) for section in range(_BITS_PER_HASH)
        ]
        filter_words = word_stats.filter(F.least(*repeated_bits) != 0).select(
            "word", sum(repeated_bits).alias("bits")
        )
        if fold_factor > 1:
            filter_words = filter_words.groupBy(
                F.expr(f"word % {self._words} AS word")
            ).agg(F.expr("bit_or(bits) AS bits"))
        return filter_words


def exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Report each row's duplicate group as ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is marked as kept, even among identical rows: the smallest ``doc_id``, nulls last.
    Texts are not truncated, empty input gives empty output, and extra columns may have any name.
    """
    apply_default_settings(docs.sparkSession)
    digests, metrics = materialize_with_metrics(
        docs.select(document_id(), row_id(), _digest()), rows=F.count("*")
    )
    unique, candidates = RepeatFilter(digests, metrics["rows"], max_filter_words).split(
        digests
    )
    groups = candidates.groupBy("digest").agg(
        F.min(doc_id_sort_key(F.col("row_id"))).alias("first"),
        F.expr("count(*) AS group_size"),
    )
    resolved = skew_join(candidates, groups, "digest").selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row_id = first.tie_break AS kept",
        "digest AS text_sha256",
    )
    return resolved.union(unique.selectExpr("doc_id", "doc_id", "1L", "true", "digest"))


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping all columns of the row with the smallest ``doc_id`` (nulls last).

    Candidates from the first pass are re-identified by a fast hash of their raw text, so only their
    texts are normalised and hashed with SHA-256 a second time.
    """
    raw_text_hash = F.xxhash64("text")
    digests, metrics = materialize_with_metrics(
        docs.select(_digest(), raw_text_hash.alias("quick")), rows=F.count("*")
    )
    _, candidate_hashes = RepeatFilter(
        digests, metrics["rows"], max_filter_words
    ).split(digests)
    candidate_filter = BloomFilter(
        candidate_hashes.selectExpr("quick AS digest"),
        metrics["rows"],
        max_filter_words,
    )
    unique, candidates = candidate_filter.split(
        docs.select(row_struct(), raw_text_hash.alias("digest"))
    )
    hashed_candidates = candidates.select("row", "row.text").select("row", _digest())
    return (
        unique.select("row")
        .union(deduplicate_by_key(hashed_candidates, "digest"))
        .select("row.*")
    )


def _digest() -> Column:
    # Skip single spaces: they are by far the most common whitespace run and need no replacement.
    normalised = F.regexp_replace(
        sanitized_text(), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    )
    return pushdown_barrier(F.sha2(normalised, 256)).alias("digest")


def _bloom_word_index(num_words: int) -> Column:
    return F.expr(f"pmod(xxhash64(digest), {num_words}L)")


def _bloom_bit_masks() -> list[Column]:
    return [
        F.expr(
            f"shiftleft(1L, {section * _SECTION_BITS} + int(pmod(xxhash64(digest, {section}), {_SECTION_BITS})))"
        )
        for section in range(_BITS_PER_HASH)
    ]
