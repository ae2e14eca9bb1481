"""Language identification: predict the language whose character model has the lowest cross-entropy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.functions.text import string_array_literal
from offerprep.llm.documents import document_id, row_struct, sanitized_text
from offerprep.llm.kneser_ney import (
    UNIFORM_BITS,
    CharacterModels,
    count_ngrams,
    compute_smoothed_weights,
)
from offerprep.operators.tuning import broadcast_if_small
from offerprep.storage.folders import materialize, scratch_scope

UNDETERMINED = "und"

_CALIBRATION_ONE_IN = 8
_TEMPERATURES = (1, 2, 4, 8, 16, 32, 64, 128, 256)
# Short texts have higher variance, so thresholds are set per length band. Inclusive upper bounds, in symbols.
_LENGTH_BANDS = (16, 64, 256, 1024)
# A text that is half in another language scores halfway to foreign texts and should still be accepted.
_FOREIGN_COST_RATIO = 0.75
_BINS_PER_BIT = 8
_NUM_BINS = 4 * UNIFORM_BITS * _BINS_PER_BIT


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with a rejection threshold in bits per symbol for each language and length band."""

    languages: list[str]
    models: CharacterModels
    limits: np.ndarray
    temperature: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred``, ``score``, ``bits_per_symbol`` and ``rejected``.

        The score is the predicted language's probability among the trained languages; ties are broken
        alphabetically. A text is rejected if it exceeds that language's threshold. Texts that are null
        or have no letters are ``und`` with score 0, and rejected. With no trained languages, all texts
        are ``und``, but only those without letters are rejected. Predictions depend only on the text,
        so duplicate rows get the same result. Long texts are not truncated, and extra columns may have
        any name.
        """
        return self._verdicts(docs, document_id()).withColumnRenamed("tag", "doc_id")

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, keeping all columns."""
        digest = F.unhex(F.sha2(sanitized_text(), 256))
        rejected_df = materialize(
            self._verdicts(docs, digest).filter("rejected").select("tag").distinct()
        )
        keyed_df = docs.select(row_struct(), digest.alias("tag"))
        return keyed_df.join(
            broadcast_if_small(rejected_df), "tag", "left_anti"
        ).select("row.*")

    def _verdicts(self, docs: DataFrame, tag: Column) -> DataFrame:
        scored_df = self.models.cross_entropies(docs, tag).withColumn(
            "fewest", F.array_min("bits")
        )
        min_bits = F.col("fewest")
        has_letter = F.col("has_letter")
        best_idx = F.array_position("bits", min_bits) - 1
        is_known = has_letter & min_bits.isNotNull()

        def add_odds(acc: Column, bits: Column) -> Column:
            return acc + F.pow(
                2.0, (min_bits - bits) * F.col("symbols") / self.temperature
            )

        thresholds = F.from_json(
            F.lit(str(self.limits.tolist())), "array<array<double>>"
        )
        return scored_df.select(
            "tag",
            F.when(is_known, string_array_literal(self.languages)[best_idx])
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(is_known, 1 / F.aggregate("bits", F.lit(0.0), add_odds))
            .otherwise(0.0)
            .alias("score"),
            F.when(is_known, min_bits).alias("bits_per_symbol"),
            F.when(is_known, min_bits > thresholds[best_idx][_length_band()])
            .otherwise(~has_letter)
            .alias("rejected"),
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_ngrams: int = 1_000_000,
) -> LanguageIdentifier:
    """Train an identifier on all rows that have both ``text`` and ``lang``. Rows are not deduplicated.

    Each language gets an unpruned model; tasks cache up to ``max_ngrams`` weights and join the rest.
    One text in eight is held out from separate calibration models, which score it to fit the temperature
    and rejection thresholds. The result reads from a scratch table and is valid only while that table exists.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled_df.select("lang").distinct().collect()
    )
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    indexed_df = labelled_df.select(
        "text",
        (F.array_position(string_array_literal(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        (F.xxhash64("text") % _CALIBRATION_ONE_IN == 0).alias("set_aside"),
    )
    # For language n, model 2n is the final model and 2n + 1 the calibration model, whose counts feed both.
    counts_df = count_ngrams(
        indexed_df.selectExpr("2 * language + if(set_aside, 0, 1) AS model", "text"),
        order,
    )
    exploded_df = counts_df.selectExpr(
        "explode(sequence(model - model % 2, model)) AS model", "gram", "count"
    )
    weights_df = compute_smoothed_weights(exploded_df, order)
    trained_ids = sorted(
        {row.model // 2 for row in weights_df.select("model").distinct().collect()}
    )
    final_models = CharacterModels(
        weights_df, [2 * lang_id for lang_id in trained_ids], order, max_ngrams
    )
    if not trained_ids:
        return LanguageIdentifier([], final_models, np.empty((0, 0)), 1)
    with scratch_scope(docs.sparkSession):
        calibration_models = CharacterModels(
            weights_df, range(1, 2 * len(languages), 2), order, max_ngrams
        )
        scored_df = calibration_models.cross_entropies(
            indexed_df.filter("set_aside"), F.col("language")
        )
        scored_df = materialize(scored_df.withColumnRenamed("tag", "language")).filter(
            "symbols > 0"
        )
        thresholds = _fit_rejection_thresholds(
            scored_df, len(languages), false_rejection_rate
        )
        temperature = _fit_temperature(scored_df)
    return LanguageIdentifier(
        [languages[lang_id] for lang_id in trained_ids],
        final_models,
        thresholds[trained_ids],
        temperature,
    )


def _length_band() -> Column:
    return sum((F.col("symbols") > edge).cast("int") for edge in _LENGTH_BANDS)


def _fit_rejection_thresholds(
    scored_df: DataFrame, num_languages: int, false_rejection_rate: float
) -> np.ndarray:
    """Fit thresholds that reject a text only if it is an outlier for its language and scores close to foreign text.

    Each threshold is the larger of two values: the ``1 - false_rejection_rate`` quantile for the
    language and length band, and the point three quarters of the way from the in-language median to
    the foreign median. Languages that score no better than the uniform baseline, such as those in
    another script, are excluded from the foreign median. If none remain, only the quantile is used,
    and empty bands are forward-filled from the next shorter band. A median with no data defaults to
    ``UNIFORM_BITS``.
    """
    costs_df = scored_df.select(
        "language",
        _length_band().alias("band"),
        F.posexplode("bits").alias("model", "cost"),
    )
    binned_df = costs_df.withColumn(
        "bin", F.expr(f"least(ceil(cost * {_BINS_PER_BIT}), {_NUM_BINS - 1})")
    )
    bin_groups = binned_df.filter("model = language").groupBy("model", "band", "bin")
    *indices, counts = (
        column.to_numpy() for column in bin_groups.count().toArrow().columns
    )
    histogram = np.zeros((num_languages, len(_LENGTH_BANDS) + 1, _NUM_BINS), np.int64)
    histogram[tuple(indices)] = counts

    foreign_median = np.full((num_languages, 1), float(UNIFORM_BITS))
    foreign_df = binned_df.filter("model != language")
    join_keys = ["model", "language"]
    median = F.expr(
        f"percentile_disc(0.5) WITHIN GROUP (ORDER BY bin) / {_BINS_PER_BIT} AS median"
    )
    comparable_df = (
        foreign_df.groupBy(*join_keys)
        .agg(median)
        .filter(F.col("median") < UNIFORM_BITS)
    )
    for row in (
        foreign_df.join(comparable_df, join_keys, "left_semi")
        .groupBy("model")
        .agg(median)
        .collect()
    ):
        foreign_median[row.model] = row.median

    def compute_quantile(
        bin_counts: np.ndarray, q: float, default: float
    ) -> np.ndarray:
        cumulative = bin_counts.cumsum(axis=-1)
        return np.where(
            cumulative[..., -1],
            (cumulative >= q * cumulative[..., -1:]).argmax(axis=-1) / _BINS_PER_BIT,
            default,
        )

    in_lang_median = compute_quantile(
        histogram.sum(axis=1, keepdims=True), 0.5, UNIFORM_BITS
    )
    upper_quantiles = compute_quantile(histogram, 1 - false_rejection_rate, 0)
    thresholds = np.maximum(
        upper_quantiles,
        in_lang_median + _FOREIGN_COST_RATIO * (foreign_median - in_lang_median),
    )
    last_nonempty_band = np.maximum.accumulate(
        histogram.any(axis=-1) * np.arange(upper_quantiles.shape[1]), axis=1
    )
    filled_quantiles = np.take_along_axis(upper_quantiles, last_nonempty_band, axis=1)
    return np.where(
        (foreign_median >= UNIFORM_BITS) & (filled_quantiles > 0),
        filled_quantiles,
        thresholds,
    )


def _fit_temperature(scored_df: DataFrame) -> float:
    """Return the candidate softmax temperature that minimizes the log loss on the true languages."""
    gaps_df = scored_df.selectExpr(
        "language",
        "transform(bits, cost -> (cost - array_min(bits)) * symbols) AS gaps",
    )
    losses_df = gaps_df.selectExpr(
        *[
            f"coalesce(round(avg(gaps[language] / {temperature}"
            f" + log2(aggregate(gaps, 0D, (odds, gap) -> odds + pow(2, -gap / {temperature})))), 9), 0)"
            for temperature in _TEMPERATURES
        ]
    )
    return _TEMPERATURES[int(np.argmin(list(losses_df.first())))]
