"""Exact corpus token statistics, computed from a histogram of document lengths."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.documents import sanitized_text
from offerprep.llm.tokenizing import Encoder
from offerprep.operators.sequences import with_global_measures, running_sum
from offerprep.storage.folders import materialize_with_metrics


def token_count(text: Column, encoder: Encoder) -> Column:
    """Return the number of tokens in a non-null text."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in encoder.encode(batches):
            yield pa.array(np.diff(block.offsets), pa.int64())

    return count_tokens(text)


class LengthHistogram:
    """Histogram of document lengths in tokens. The corpus is read once; all statistics come from suffix sums.

    A null or empty text has length 0, long texts are counted in full, and duplicate rows count separately.
    Empty input gives an empty histogram, and extra columns may have any name. ``table`` has one row per
    distinct length ``n_tokens``:

    n_docs: the number of documents of exactly this length.
    docs_at_least, tokens_at_least: the number of documents of at least this length, and their total tokens.
    share_at_most: the fraction of documents that fit in a context window of this length.
    truncated_tokens: the number of tokens left if every document is truncated to this length.
    total_docs, total_tokens: the corpus totals.
    """

    def __init__(self, docs: DataFrame, encoder: Encoder) -> None:
        lengths = docs.select(token_count(sanitized_text(), encoder).alias("n_tokens"))
        tokens = F.col("n_tokens") * F.col("n_docs")
        histogram, totals = materialize_with_metrics(
            lengths.groupBy("n_tokens").agg(F.expr("count(*) AS n_docs")),
            docs=F.sum("n_docs"),
            tokens=F.sum(tokens),
        )
        self.total_docs = totals["docs"] or 0
        self.total_tokens = totals["tokens"] or 0
        cumulative = with_global_measures(
            histogram.selectExpr("*", "-n_tokens AS longest_first"),
            ["longest_first"],
            docs_at_least=running_sum("n_docs"),
            tokens_at_least=running_sum(tokens),
        )
        self.table = cumulative.selectExpr(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            f"{self.total_docs}L AS total_docs",
            f"{self.total_tokens}L AS total_tokens",
            "try_divide(total_docs - docs_at_least + n_docs, total_docs) AS share_at_most",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        )

    def quantiles(self, probabilities: Sequence[float]) -> list[int | None]:
        """Return the shortest length that covers each given fraction of documents, or None if the corpus is empty."""
        if not all(0 <= prob <= 1 for prob in probabilities):
            raise ValueError("Shares lie between 0 and 1.")
        ranks = [
            max(1, ceil(Fraction(str(prob)) * self.total_docs))
            for prob in probabilities
        ]
        return self._ask(
            [
                f"max(if(docs_at_least > {self.total_docs - rank}, n_tokens, NULL))"
                for rank in ranks
            ]
        )

    def truncated_totals(self, limits: Sequence[int]) -> list[int]:
        """For each context limit, return the number of tokens left if every document is truncated to it."""
        if any(limit < 0 for limit in limits):
            raise ValueError("A context limit cannot be negative.")
        # The excess peaks at the shortest length above the limit, where it covers every truncated document.
        excess_sql = "max(if(n_tokens > {0:d}, tokens_at_least - {0:d} * docs_at_least, 0))".format
        return [
            self.total_tokens - (excess or 0)
            for excess in self._ask(list(map(excess_sql, limits)))
        ]

    def _ask(self, aggregates: list[str]) -> list:
        return self.table.selectExpr(f"array({', '.join(aggregates)})").first()[0]
