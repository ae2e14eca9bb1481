"""Detect personally identifiable information (PII) in text using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The name
gazetteer is learned from the corpus itself. From labeler agreement across the corpus,
expectation-maximisation estimates each PII kind's class prior and how each labeler votes on true
and false spans. The resulting soft labels are used to train the final classifier.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from offerprep.llm.arrays import sizes_to_offsets, slice_by_size, iter_text_blocks
from offerprep.llm.documents import document_id, row_id, sanitized_text
from offerprep.llm.name_gazetteer import LEARNED_ACCURACIES, with_learned_votes
from offerprep.llm.pii_labelers import (
    FEATURE_COUNT,
    KINDS,
    LABELERS,
    features,
    find_candidates,
    name_words,
)
from offerprep.llm.weak_labels import LabelModel, fit_label_model, fit_logistic, sigmoid
from offerprep.storage.folders import materialize, materialize_step

# Labelers are not truly independent, and a single vote cannot be cross-checked, so an unconstrained fit
# drifts to unrelated classes. Each vote's log odds are clipped to these multiples of their assumed value,
# and the prior to a range where a span needs a positive vote but one reliable vote is enough.
_EVIDENCE_RANGE = (0.75, 2)
_PRIOR_RANGE = (0.2, 0.45)

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "base": pa.bool_(),
}
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            **_SPAN_FIELDS,
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int32()),
            "name_words": pa.list_(pa.string()),
        }
    )
)
_SPANS_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "probability": pa.float64()}))
_TEXT_BATCH_BYTES = 256 << 10
_SPAN_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier over hashed features, with the fitted label model for each PII kind."""

    weights: np.ndarray
    label_models: dict[str, LabelModel]

    def classify(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify the output of ``generate_candidate_spans``, returning spans as described in ``detect_pii``."""

        @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
        def select_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for batch_slice in slice_by_size(
                    batch.value_lengths().to_numpy(), _SPAN_BATCH_SIZE
                ):
                    accepted = self._likely(batch[batch_slice], threshold).to_pylist()
                    yield pa.array(
                        [spans and self._without_overlaps(spans) for spans in accepted],
                        _SPANS_TYPE,
                    )

        return candidates.select("doc_id", select_spans("candidates").alias("spans"))

    def _likely(self, batch: pa.Array, threshold: float) -> pa.Array:
        """Score a batch of per-document candidate lists, keeping base spans and those above the threshold."""
        spans = batch.flatten()
        feature_ids = spans.field("features")
        starts = sizes_to_offsets(feature_ids.value_lengths().to_numpy())[:-1]
        probability = sigmoid(
            np.add.reduceat(
                self.weights[feature_ids.flatten().to_numpy()], starts, dtype=np.float64
            )
        )
        keep_mask = spans.field("base").to_numpy(zero_copy_only=False) | (
            probability > threshold
        )
        scored = pa.StructArray.from_arrays(
            [*map(spans.field, _SPAN_FIELDS), probability],
            fields=list(_SPANS_TYPE.value_type),
        )
        offsets = sizes_to_offsets(keep_mask)[
            sizes_to_offsets(batch.value_lengths().to_numpy())
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), scored.filter(keep_mask)
        )

    @staticmethod
    def _without_overlaps(candidates: list[dict]) -> list[dict]:
        base_spans, predicted_spans = [], []
        for span in candidates:
            if span["base"]:
                base_spans.append(span)
            elif not predicted_spans or predicted_spans[-1]["end"] <= span["start"]:
                predicted_spans.append(span)
            elif span["probability"] > predicted_spans[-1]["probability"]:
                predicted_spans[-1] = span
        return sorted(base_spans + predicted_spans, key=_span_sort_key)


def detect_pii(
    docs: DataFrame, threshold: float = 0.5, max_training_spans: int = 4_000
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Spans are ordered by start, then kind. Offsets are zero-based code point positions, and the end is
    exclusive. A null or empty text has no spans, and duplicate rows get identical spans.

    Base spans are well-formed email and IPv4 addresses, card numbers and international phone
    numbers. They are always kept. Other spans are included if their probability exceeds the threshold
    and they overlap no base span; when two of them overlap, the more probable is kept. Long texts
    are not truncated, empty input gives empty output, and extra columns may have any name.
    """
    candidates = generate_candidate_spans(docs)
    return fit_span_classifier(candidates, max_training_spans).classify(
        candidates, threshold
    )


def generate_candidate_spans(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``candidates``, with votes and features, in one scan of the texts."""

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def extract_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches, _TEXT_BATCH_BYTES):
            yield pa.array(
                [
                    sorted(_label_candidates(text), key=_span_sort_key)
                    for text in texts.to_pylist()
                ],
                _CANDIDATES_TYPE,
            )

    candidates = docs.select(
        document_id(), extract_spans(sanitized_text()).alias("candidates")
    ).select("*", row_id())
    return materialize_step(
        docs.sparkSession, lambda: with_learned_votes(materialize(candidates))
    )


def fit_span_classifier(
    candidates: DataFrame, max_training_spans: int = 4_000
) -> SpanClassifier:
    """Fit a label model per kind on all candidates, then train the classifier on ``max_training_spans`` per kind.

    Candidates with identical features are deduplicated so that heavily copied texts do not dominate.
    Base spans serve as known positive examples.
    """
    pattern_cols = ["kind", "votes", "base"]
    distinct_spans = materialize(
        candidates.select(F.inline("candidates"))
        .select(*pattern_cols, "features")
        .distinct()
    )
    # Collects at most two rows per kind and vote pattern: 3^11 patterns for names and 3^7 for other kinds.
    patterns = sorted(
        distinct_spans.groupBy(*pattern_cols).agg(F.expr("count(*) AS spans")).collect()
    )
    models = {}
    strata = []
    accuracies = np.array([*LABELERS.values(), *LEARNED_ACCURACIES])
    for kind in KINDS:
        kind_rows = [row for row in patterns if row.kind == kind]
        votes = np.array([row.votes for row in kind_rows], int).reshape(
            -1, len(accuracies)
        )
        counts = np.array([row.spans for row in kind_rows])
        is_base = np.array([row.base for row in kind_rows], bool)
        models[kind] = fit_label_model(
            votes, counts, is_base, accuracies, _EVIDENCE_RANGE, _PRIOR_RANGE
        )
        labels = np.where(is_base, 1.0, models[kind].soft_labels(votes)).tolist()
        # Stratify the sample equally across vote patterns so that rare ones are also learned.
        strata += [
            (*row[:3], max_training_spans / len(kind_rows) / row.spans, label)
            for row, label in zip(kind_rows, labels)
        ]

    schema = (
        "kind string, votes array<tinyint>, base boolean, rate double, label double"
    )
    hashed = distinct_spans.selectExpr(
        "*", f"pmod(xxhash64(features), {2**53}) / {2**53} AS draw"
    )
    with_rates = hashed.join(
        F.broadcast(candidates.sparkSession.createDataFrame(strata, schema)),
        pattern_cols,
    )
    sorted_sample = with_rates.where("draw < rate").orderBy(
        F.expr("draw / rate"), "features", "base"
    )
    sample = sorted_sample.select("features", "label").take(
        max_training_spans * len(KINDS)
    )
    labels = np.array([span.label for span in sample])
    return SpanClassifier(
        fit_logistic([span.features for span in sample], labels, FEATURE_COUNT), models
    )


def _label_candidates(text: str) -> Iterator[dict]:
    """Yield labeled candidates. Skip non-base spans overlapping a base span: they are never kept and would bias the fit."""
    candidates = list(find_candidates(text))
    base_spans = sorted((span.start, span.end) for span in candidates if span.base)
    running_max_end = list(accumulate((end for _, end in base_spans), max, initial=0))
    for span in candidates:
        if (
            span.base
            or running_max_end[bisect_left(base_spans, (span.end,))] <= span.start
        ):
            votes = [labeler(span) for labeler in LABELERS]
            annotations = {
                "votes": votes,
                "features": features(span, votes),
                "name_words": name_words(span),
            }
            yield dict(zip(_SPAN_FIELDS, span)) | annotations


def _span_sort_key(span: dict) -> tuple[int, int]:
    return span["start"], KINDS.index(span["kind"])
