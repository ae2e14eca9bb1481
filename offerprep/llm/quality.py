"""Quality filters for in-document repetition and per-host boilerplate, using only built-in DataFrame functions.

Boilerplate such as menus, footers and notices is detected as lines shared by many documents from one
host. These lines are removed, and documents that are mostly boilerplate are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerprep.llm.documents import (
    bind_once,
    document_id,
    total,
    row_struct,
    sanitized_text,
    split_words,
)
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import broadcast_if_small
from offerprep.session import apply_default_settings
from offerprep.storage.folders import materialize

WINDOW_WORDS = 8
_SYMBOLS = r"[#*$%&|<>]"
# Keys for a host's distinct texts and its pages (texts with identical normalised lines). Each key uses
# two hashes, since a single 64-bit hash would have collisions across billions of documents.
_TEXT_HASH_COLUMNS = ["text_high", "text_low"]
_PAGE_HASH_COLUMNS = ["page_high", "page_low"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated n-grams. A line is removed if it appears in more than
    ``line_docs_limit`` documents of a host, regardless of host size. A document is marked ``depleted``
    if line removal drops more than ``max_removed_percent`` of its words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    line_docs_limit: int = 5
    max_removed_percent: int = 60


class QualityFilter:
    """Apply quality rules to a corpus, grouping documents by the ``host`` column.

    Null is treated as a regular host. Lines are compared after lowercasing, replacing numbers with 0
    and collapsing whitespace; blank lines are preserved. Texts with identical normalised lines,
    including duplicate rows, count as one document.

    Near-duplicate pages keep one copy of their content. If every document containing a frequent line
    would be depleted, the line is treated as content rather than boilerplate. It is retained in the
    document with the smallest ``doc_id`` that passes the base rules.

    A null or empty text has no words and fails. Long texts are not truncated, empty input gives
    empty output, and extra columns may have any name.
    """

    def __init__(
        self,
        docs: DataFrame,
        host: str = "source",
        rules: QualityRules = QualityRules(),
    ) -> None:
        apply_default_settings(docs.sparkSession)
        self._docs, self._rules = docs, rules
        host_key = F.xxhash64(host)
        self._keys = _hash_pair(host_key, F.col("text"), _TEXT_HASH_COLUMNS)
        metrics = bind_once(sanitized_text(), _compute_text_metrics).alias("measures")
        metrics_df = docs.select(
            document_id(), host_key.alias("host"), *self._keys, metrics
        )
        failure_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        self._measured = materialize(
            metrics_df.select(
                "doc_id", "host", *_TEXT_HASH_COLUMNS, F.inline(F.array("measures"))
            ).select(
                "*",
                F.expr(failure_expr).alias("base_failed"),
                *_hash_pair(F.col("host"), F.col("lines.line"), _PAGE_HASH_COLUMNS),
            )
        )
        self._removals = materialize(self._find_removals())

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, quality metrics and filter result.

        word_chars: code points in words. n_symbols: characters in ``#*$%&|<>``.
        n_dup_lines: non-blank lines that duplicate an earlier line.
        n_repeat_words: words in 8-grams that occur at least twice, including the first occurrence.
        n_removed_lines, n_removed_words: lines and words removed as host boilerplate.
        """
        return self._verdicts().select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "n_removed_lines",
            "n_removed_words",
            "depleted",
        )

    def cleaned(self) -> DataFrame:
        """Return the rows that pass the filter, with all their columns and boilerplate removed from ``text``."""
        removed_indices = F.expr(
            "first(transform(removed, ordinal -> lines[ordinal].place)) AS removed"
        )
        passing_texts = (
            self._verdicts()
            .filter("kept")
            .groupBy(*_TEXT_HASH_COLUMNS)
            .agg(removed_indices)
        )
        passing_docs = skew_join(
            self._docs.select(row_struct(), *self._keys),
            passing_texts,
            _TEXT_HASH_COLUMNS,
        )

        def remove_boilerplate(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1),
                F.coalesce("removed", F.array()),
            )
            return F.array_join(
                F.transform(kept_indices, lambda index: lines[index]), "\n"
            )

        text = bind_once(F.split("row.text", "\n"), remove_boilerplate)
        return passing_docs.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _find_removals(self) -> DataFrame:
        """Return the ordinals (among non-blank lines) and total word count of the lines to remove per affected page."""
        rules = self._rules
        pages = materialize(
            self._measured.groupBy(*_PAGE_HASH_COLUMNS, "host", "n_words").agg(
                F.expr("first(lines) AS lines"),
                F.expr("min((base_failed, isnull(doc_id), doc_id)) AS precedence"),
            )
        )
        frequent_lines = materialize(
            pages.selectExpr("host", "explode(array_distinct(lines.line)) AS line")
            .groupBy("host", "line")
            .agg(F.expr("count(*) AS docs"))
            .filter(F.col("docs") > rules.line_docs_limit)
            .select("host", "line")
        )
        lines = pages.selectExpr(
            *_PAGE_HASH_COLUMNS,
            "host",
            "n_words",
            "precedence",
            "posexplode(lines) AS (ordinal, one)",
        )
        matched = (
            lines.select("*", "one.*")
            .drop("one")
            .join(broadcast_if_small(frequent_lines), ["host", "line"], "left_semi")
        )
        exceeds_limit = 100 * F.sum("words").over(
            Window.partitionBy(*_PAGE_HASH_COLUMNS)
        ) > rules.max_removed_percent * F.col("n_words")
        removal_candidates = materialize(matched.withColumn("depletes", exceeds_limit))
        line_stats = removal_candidates.groupBy("host", "line").agg(
            F.expr("bool_and(depletes) AS is_content"),
            F.min(F.struct("precedence", *_PAGE_HASH_COLUMNS)).alias("first"),
        )
        retained_lines = materialize(
            line_stats.filter("is_content").select("line", "first.*").drop("precedence")
        )
        return (
            removal_candidates.join(
                broadcast_if_small(retained_lines),
                [*_PAGE_HASH_COLUMNS, "line"],
                "left_anti",
            )
            .groupBy(*_PAGE_HASH_COLUMNS)
            .agg(
                F.expr("collect_list(ordinal) AS removed"),
                F.expr("sum(words) AS removed_words"),
            )
        )

    def _verdicts(self) -> DataFrame:
        rules = self._rules
        return self._measured.join(
            broadcast_if_small(self._removals), _PAGE_HASH_COLUMNS, "left"
        ).selectExpr(
            "*",
            "bigint(coalesce(array_size(removed), 0)) AS n_removed_lines",
            "coalesce(removed_words, 0) AS n_removed_words",
            f"100 * n_removed_words > {rules.max_removed_percent} * n_words AS depleted",
            "NOT (base_failed OR depleted) AS kept",
        )


def _hash_pair(host: Column, content: Column, aliases: list[str]) -> list[Column]:
    return [
        F.xxhash64(host, content).alias(aliases[0]),
        F.xxhash64(content, host).alias(aliases[1]),
    ]


def _compute_text_metrics(text: Column) -> Column:
    """Compute a text's base metrics, plus the index, hash and word count of each of its non-blank ``lines``."""

    def summarise_line(line: Column) -> Column:
        normalised = F.regexp_replace(
            F.lower(F.array_join(line["words"], " ")), "[0-9]+", "0"
        )
        return F.struct(
            line["place"].alias("place"),
            F.xxhash64(normalised).alias("line"),
            F.size(line["words"]).alias("words"),
        )

    def build_metrics(lines: Column, words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines["text"])),
            "n_repeat_words": _count_repeated_words(words),
        }
        columns = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*columns, F.transform(lines, summarise_line).alias("lines"))

    all_lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.struct(
            index.alias("place"), line.alias("text"), split_words(line).alias("words")
        ),
    )
    non_blank_lines = F.filter(all_lines, lambda line: F.size(line["words"]) > 0)
    return bind_once(
        non_blank_lines,
        lambda lines: bind_once(
            F.flatten(lines["words"]), lambda words: build_metrics(lines, words)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash check rules out most texts; the rest are verified by sorting."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, index - 1)["text"], F.get(ngrams, index + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_repeated)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        # Each n-gram contributes its words up to the next one's start. ``least`` ignores the null after the last.
        width = F.lit(WINDOW_WORDS)
        return total(
            F.transform(
                repeated_starts,
                lambda start, index: F.least(
                    F.get(repeated_starts, index + 1) - start, width
                ),
            )
        )

    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            bind_once(
                bind_once(
                    F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )
