"""Importance resampling towards a target corpus, using hashed n-gram features (Xie et al. 2023).

Each bucket's gain is the log ratio of its probabilities in the target and raw corpora. Tasks look up a
text's buckets in a single array of gains. Adding Gumbel noise to the mean gains and taking the top k gives
a sample without replacement, weighted towards the target. All values are integers in thousandths of a nat.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.arrays import sizes_to_offsets, iter_text_blocks
from offerprep.llm.documents import (
    document_id,
    row_id,
    seeded_random_ints,
    row_struct,
    sanitized_text,
)
from offerprep.llm.selection import find_cutoff, is_within_cutoff, with_ranks
from offerprep.operators.joins import stack
from offerprep.storage.folders import materialize, materialize_with_metrics

_UNITS_PER_NAT = 1_000
_ID_SORT_COLUMNS = ["no_id", "id"]
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets all space-joined n-grams of 1 to ``longest`` words by their CRC-32.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    longest: int = 1
    buckets: int = 10_000

    def counts(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket across all texts. Each task pre-aggregates to at most one row per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in iter_text_blocks(batch["text"] for batch in batches):
                counts += np.bincount(self._of(texts)[2], minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        partial = docs.select(sanitized_text().alias("text")).mapInArrow(
            count_partition, "bucket long, features long"
        )
        buckets, feature_counts = (
            partial.groupBy("bucket").sum("features").toArrow().columns
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = feature_counts.to_numpy()
        return totals

    def weigh(self, text: Column, gains: np.ndarray) -> Column:
        """Return ``n_words``, ``n_features`` and ``weight``: the text's floored mean gain, or 0 without features."""

        @F.arrow_udf("n_words long, n_features long, weight long")
        def mean_gains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_blocks(batches):
                n_words, n_features, buckets = self._of(texts)
                gain_sums = np.diff(
                    sizes_to_offsets(gains[buckets])[sizes_to_offsets(n_features)]
                )
                columns = [n_words, n_features, gain_sums // n_features.clip(min=1)]
                yield pa.StructArray.from_arrays(
                    columns, ["n_words", "n_features", "weight"]
                )

        return mean_gains(text)

    def _of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text word and feature counts, and a flat array of all feature buckets in text order."""
        tokenized = [
            text.translate(_NORMALIZATION_TABLE).split()
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        n_words = np.fromiter(map(len, tokenized), np.int64)
        n_features = sum(
            (n_words - offset).clip(min=0) for offset in range(self.longest)
        )
        hashes = np.fromiter(
            map(zlib.crc32, chain.from_iterable(map(self._runs, tokenized))), np.int64
        )
        return n_words, n_features, hashes % self.buckets

    def _runs(self, words: list[bytes]) -> Iterable[bytes]:
        ngrams = (
            zip(*[words[offset:] for offset in range(n)])
            for n in range(2, self.longest + 1)
        )
        return chain(words, map(b" ".join, chain.from_iterable(ngrams)))


def bucket_log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to raw probability, with add-one smoothing of the counts."""
    raw_total = float(raw.sum() + len(raw))
    target_total = float(target.sum() + len(target))
    ratios = (target + 1) * raw_total / ((raw + 1) * target_total)
    # NumPy's logarithm may differ in the last bit across CPUs, which could change the floored result.
    return np.array(
        [math.floor(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


class ImportanceSample:
    """Sample ``percent`` (rounded down) of the documents with at least ``min_words`` words to resemble ``target``.

    Texts are read twice in full and never shuffled. A null or empty text has no features and
    weight 0. Ties are broken by ascending ``doc_id``, nulls last; a null id gets the same noise as an
    empty one. Duplicate rows count separately, and the cutoff may fall between them. An empty target is
    treated as a uniform distribution, an empty corpus gives an empty result, and extra columns may have any name.
    """

    def __init__(
        self,
        docs: DataFrame,
        target: DataFrame,
        percent: float = 10,
        min_words: int = 20,
        seed: int = 2024,
        features: HashedNgrams = HashedNgrams(),
    ) -> None:
        if not 0 <= percent <= 100:
            raise ValueError(f"percent must be from 0 to 100, not {percent}")
        self._docs = docs
        self._seed = seed
        self._features = features
        self._is_eligible = F.col("n_words") >= min_words
        self.gains = bucket_log_ratios(features.counts(docs), features.counts(target))

        scored = (
            self._score(document_id())
            .withColumnRenamed("tag", "doc_id")
            .select("*", row_id())
        )
        self._scored, metrics = materialize_with_metrics(
            scored, eligible=F.count_if(self._is_eligible)
        )
        self.size = int(metrics["eligible"] * percent // 100)
        eligible = self._scored.filter(self._is_eligible)
        self._cutoff = find_cutoff(
            eligible, [*_ID_SORT_COLUMNS, "row_id"], self.size, metrics["eligible"]
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, 1-based ``rank``.

        Counts fit in 64 bits and random draws in 32, so there are fewer than 120,000 possible scores to rank by.
        """
        ranked = with_ranks(
            materialize(self._scored.filter(self._is_drawn())),
            [*_ID_SORT_COLUMNS, "row_id"],
        )
        rows = stack(ranked, self._scored.filter(~self._is_drawn()))
        return rows.select("doc_id", "n_features", "weight", "score", "rank")

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns. The texts are rescored and filtered by the cutoff."""
        if self._cutoff is None:
            return self._docs.limit(0)
        filtered = self._score(row_struct()).filter(
            self._is_eligible & is_within_cutoff(self._cutoff, _ID_SORT_COLUMNS)
        )
        rows = materialize(
            filtered.select(
                "*", row_id(), F.xxhash64(F.col("tag").cast("string")).alias("content")
            )
        )
        # Rows tied with the cutoff on both id and score could push the sample over its size.
        at_cutoff = F.col("score") == self._cutoff.score
        quota = self._scored.filter(self._is_drawn() & at_cutoff).count()
        tied = with_ranks(
            rows.filter(at_cutoff), [*_ID_SORT_COLUMNS, "content", "row_id"]
        ).filter(F.col("rank") <= quota)
        return rows.filter(~at_cutoff).select("tag.*").union(tied.select("tag.*"))

    def _is_drawn(self) -> Column:
        return self._is_eligible & is_within_cutoff(
            self._cutoff, [*_ID_SORT_COLUMNS, "row_id"]
        )

    def _score(self, tag: Column) -> DataFrame:
        uniform = (seeded_random_ints(self._seed, 1)[0] + 0.5) / 2.0**32
        weighted = self._docs.select(
            tag.alias("tag"),
            F.isnull("doc_id").alias("no_id"),
            F.zeroifnull(document_id()).alias("id"),
            self._features.weigh(sanitized_text(), self.gains).alias("text"),
            F.floor(-_UNITS_PER_NAT * F.ln(-F.ln(uniform))).alias("noise"),
        )
        return weighted.selectExpr(
            "tag", *_ID_SORT_COLUMNS, "text.*", "text.weight + noise AS score"
        )
