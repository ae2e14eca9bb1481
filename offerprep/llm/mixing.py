"""Mix sources to target weights using hash-based document sampling.

A source whose target is 1.4 times its size contributes every document once, then repeats those with
the lowest hashes to cover the remaining 0.4. The hash threshold comes from a histogram of tokens per
hash bucket, refined only within the boundary bucket. Documents are never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerprep.llm.documents import document_id, row_struct, sanitized_text, word_count
from offerprep.operators.joins import stack
from offerprep.operators.sequences import (
    with_global_measures,
    group_sum,
    row_number,
    running_sum,
)
from offerprep.operators.tuning import broadcast_if_small
from offerprep.session import apply_default_settings
from offerprep.storage.folders import materialize, materialize_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_HASH_BITS = 60


class SourceMix:
    """Compute per-source statistics once, then sample weighted mixes for any token budget.

    weights: a mapping of source to weight, where unlisted sources get 0; or a list assigned
        round-robin to the sources in code point order. Null is treated as a source and sorts last.
    max_repeats: caps each target at this multiple of the source's size. The excess is redistributed
        to the other sources by weight.
    size: a document's token count; defaults to its word count. Null counts as 0.

    Mixes are nested: a larger budget includes every document at least as often as a smaller one.
    Documents are never split, so a source misses its target by at most half a document. Rows with the
    same doc_id and text are sampled together, and count as one document in that bound.
    Long texts are not truncated, empty input gives an empty mix, and extra columns may have any name.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        max_repeats: int = 3,
        size: Column | None = None,
        seed: int = 0,
        bucket_bits: int = 12,
    ) -> None:
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(weight_values) < 0 or max_repeats < 1:
            raise ValueError(
                "A mix needs weights that are not negative, and max_repeats of at least 1."
            )
        apply_default_settings(docs.sparkSession)
        self._docs, self._max_repeats = docs, max_repeats
        self._shifts = [*range(_HASH_BITS - bucket_bits, 0, -bucket_bits), 0]
        self._keys = [
            F.expr("coalesce(concat('0', source), '1') AS source_key"),
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
            ).alias("draw"),
        ]
        size = (
            word_count(sanitized_text())
            if size is None
            else F.zeroifnull(size).cast("long")
        )
        self._sized, metrics = materialize_with_metrics(
            docs.select(document_id(), "source", size.alias("size"), *self._keys),
            total=F.sum("size"),
        )
        self.total_size = metrics["total"] or 0
        self._histogram = materialize(_histogram(self._sized, self._shifts[0]))
        sources = materialize(
            self._histogram.groupBy("source_key").agg(
                F.expr("sum(tokens) AS source_size")
            )
        )
        self._sources = _with_weights(sources, weights)

    def allocation(self, budget: float | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies``.

        The budget is the total size of the mix; it defaults to the corpus size.
        """
        return self._with_copies(self._sized, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "source",
            "copies",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated once per allocated copy."""
        allocated = self._with_copies(
            self._docs.select(row_struct(), *self._keys), budget
        )
        return allocated.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )

    def _with_copies(self, df: DataFrame, budget: float | None) -> DataFrame:
        targets = self._targets(self.total_size if budget is None else budget)
        sampling_plan = materialize(
            targets.join(self._thresholds(targets), "source_key", "left")
        )
        joined = df.join(broadcast_if_small(sampling_plan), "source_key")
        return joined.selectExpr(
            "*", "int(passes) + if(draw < threshold, 1, 0) AS copies"
        )

    def _targets(self, budget: float) -> DataFrame:
        """Compute each source's ``target``, split into full ``passes`` and the remaining tokens (``need``)."""
        if budget < 0:
            raise ValueError("The budget cannot be negative.")
        sources = self._sources.selectExpr(
            "*", f"source_size * {self._max_repeats} AS cap"
        )
        running_totals = with_global_measures(
            sources.filter("weight > 0").selectExpr("*", "cap / weight AS full_at"),
            ["full_at", "source_key"],
            caps=running_sum("cap"),
            weights=running_sum("weight"),
            all_weights=group_sum("weight"),
        )
        # Water-filling: capping sources in saturation order raises the others' share, which peaks at the first unsaturated one.
        share = F.try_divide(
            float(budget) - F.expr("caps - cap"),
            F.expr("all_weights - weights + weight"),
        )
        tokens_per_weight = running_totals.agg(F.max(share)).first()[0] or 0.0
        targets = sources.withColumn(
            "target",
            F.least(F.col("cap").cast("double"), F.col("weight") * tokens_per_weight),
        )
        return materialize(
            targets.selectExpr(
                "source_key",
                "source_size",
                "target",
                "floor(target) DIV greatest(source_size, 1) AS passes",
                "target - passes * source_size AS need",
            )
        )

    def _thresholds(self, targets: DataFrame) -> DataFrame:
        """Find each source's hash threshold, such that the total size of documents below it is closest to ``need``."""
        boundaries = targets.select("source_key", "need")
        resolved = []
        bucket_window = Window.partitionBy("source_key").orderBy("bucket")
        for prev_shift, shift in zip([None, *self._shifts], self._shifts):
            histogram = self._histogram
            if prev_shift is not None:
                bucketed = self._sized.withColumn(
                    "bucket", F.shiftright("draw", prev_shift)
                )
                boundary_rows = bucketed.join(
                    broadcast_if_small(boundaries),
                    ["source_key", "bucket"],
                    "left_semi",
                )
                histogram = _histogram(boundary_rows, shift)
            buckets = histogram.join(
                broadcast_if_small(boundaries.select("source_key", "need")),
                "source_key",
            )
            remainders = buckets.withColumn(
                "need",
                F.col("need") - (F.sum("tokens").over(bucket_window) - F.col("tokens")),
            )
            boundary_buckets, metrics = materialize_with_metrics(
                remainders.filter("need >= 0 AND need < tokens"),
                divisible=F.expr("count_if(lowest < highest)"),
            )
            resolved.append(boundary_buckets.filter("lowest = highest"))
            boundaries = boundary_buckets.filter("lowest < highest")
            if not metrics["divisible"]:
                break
        return stack(*resolved).selectExpr(
            "source_key", "lowest + if(2 * need > tokens, 1, 0) AS threshold"
        )


def _histogram(df: DataFrame, shift: int) -> DataFrame:
    return df.groupBy("source_key", F.shiftright("draw", shift).alias("bucket")).agg(
        F.expr("sum(size) AS tokens"),
        F.expr("min(draw) AS lowest"),
        F.expr("max(draw) AS highest"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [
            ("1" if source is None else f"0{source}", float(weight))
            for source, weight in weights.items()
        ]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source_key string, weight double"
        )
        return materialize(
            sources.join(weights_df, "source_key", "left").fillna(0.0, "weight")
        )
    weight_array = F.array(*[F.lit(float(weight)) for weight in weights])
    numbered = with_global_measures(sources, ["source_key"], place=row_number())
    return numbered.select(
        *sources.columns,
        weight_array[((F.col("place") - 1) % len(weights)).cast("int")].alias("weight"),
    )
