import re
import zlib
from collections import Counter
from functools import cache
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerprep.llm import kneser_ney
from offerprep.llm.kneser_ney import (
    UNIFORM_BITS,
    CharacterModel,
    CharacterModels,
    WeightKeys,
    count_ngrams,
    compute_smoothed_weights,
    build_weight_arrays,
)
from offerprep.llm.language_id import fit_language_identifier
from offerprep.llm.queries import document_languages
from offerprep.storage.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_document_rows,
)
from tests.tables import collect_sorted_rows

TRAINING_TEXTS = [generate_text(1, 80), "Él, BAde! x-ray 42 ba2de", ""]


def ngrams(text, order):
    words = re.findall(r"[^\W\d_]+", text.lower())
    return [
        f"{' ' * (order - 1)}{word} "[start : start + order]
        for word in words
        for start in range(len(word) + 1)
    ]


def reference_probability(ngram, texts):
    order = len(ngram)
    levels = [Counter(ngram for text in texts for ngram in ngrams(text, order))]
    for _ in range(order - 1):
        levels.append(Counter())
        for higher_order_ngram, count in levels[-2].items():
            levels[-1][higher_order_ngram[1:]] += (
                count if higher_order_ngram.startswith("  ") else 1
            )
    probability = 2**-UNIFORM_BITS
    for length, counts in enumerate(reversed(levels), start=1):
        n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        if successor_counts := [
            count
            for candidate, count in counts.items()
            if candidate[:-1] == ngram[-length:-1]
        ]:
            discounted_count = max(counts[ngram[-length:]] - discount, 0)
            probability = (
                discounted_count + discount * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


@cache
def weights_of_order(spark, order):
    training_df = spark.createDataFrame(
        [(0, text) for text in TRAINING_TEXTS], "model int, text string"
    )
    return compute_smoothed_weights(count_ngrams(training_df, order), order)


@pytest.mark.parametrize(
    ("order", "max_ngrams"), [(3, 10_000), (3, 40), (3, 0), (4, 10_000), (4, 40)]
)
def test_cross_entropy_matches_reference_formula(spark, order, max_ngrams):
    texts = [generate_text(2, 10), "ba, unseen ωords", "É"]
    models = CharacterModels(weights_of_order(spark, order), [0], order, max_ngrams)
    scored_df = models.cross_entropies(
        documents(spark, list(enumerate(texts)), 1), F.col("doc_id")
    )
    _, bits, symbols = zip(
        *collect_sorted_rows(scored_df.selectExpr("tag", "bits[0] AS bits", "symbols"))
    )
    expected = [
        np.mean(
            [
                -log2(reference_probability(ngram, TRAINING_TEXTS))
                for ngram in ngrams(t, order)
            ]
        )
        for t in texts
    ]
    assert list(bits) == pytest.approx(expected, rel=1e-5) and list(symbols) == [
        len(ngrams(t, order)) for t in texts
    ]


def test_predictions_are_independent_of_max_ngrams(spark, small_dir):
    labeled_rows = read_document_rows(small_dir)
    # The long text pushes subsequent rows into a later block of the same batch.
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (-1, f"{generate_text(5, 400)} " * 1_000, None, None),
            *labeled_rows,
        ],
        1,
    )

    def fit_and_predict(**fit_kwargs):
        identifier = fit_language_identifier(
            documents(spark, labeled_rows), **fit_kwargs
        )
        predictions = collect_sorted_rows(
            identifier.identify(docs_df),
            "doc_id",
            "lang_pred",
            "rejected",
            "bits_per_symbol",
            "score",
        )
        return [value for row in predictions for value in row], collect_sorted_rows(
            identifier.accepted(docs_df), "doc_id"
        )

    (in_memory_predictions, in_memory_accepted), (join_predictions, join_accepted) = (
        fit_and_predict(),
        fit_and_predict(max_ngrams=2_000),
    )
    assert (
        join_predictions == pytest.approx(in_memory_predictions, abs=1e-9)
        and join_accepted == in_memory_accepted
    )


@pytest.mark.parametrize(
    ("request_bytes", "requests"), [(kneser_ney.REQUEST_BYTES, 1), (0, 3)]
)
def test_weight_lookups_are_deduplicated_per_request(
    spark, monkeypatch, request_bytes, requests
):
    # Each text fills more than half a block, so no two texts share a block.
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 400)} " * 700) for n in range(3)], 1
    )
    materialized_dfs = []
    monkeypatch.setattr(kneser_ney, "REQUEST_BYTES", request_bytes)
    monkeypatch.setattr(
        kneser_ney,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )

    def compute_cross_entropies(max_ngrams):
        scored_df = CharacterModels(
            weights_of_order(spark, 4), [0], 4, max_ngrams
        ).cross_entropies(docs_df, F.col("doc_id"))
        return [
            bits
            for _, bits in collect_sorted_rows(
                scored_df.selectExpr("tag", "bits[0] AS bits")
            )
        ]

    assert compute_cross_entropies(10_000) == pytest.approx(
        compute_cross_entropies(40), abs=1e-9
    )
    lookups = collect_sorted_rows(
        materialized_dfs[-1].filter("wanted IS NOT NULL"), "request", "wanted"
    )
    assert (
        len(set(lookups)) == len(lookups)
        and len({request for request, _ in lookups}) == requests
    )


def test_model_probabilities_sum_to_one(spark):
    model = CharacterModel(
        *build_weight_arrays(weights_of_order(spark, 3).toArrow(), [0])
    )
    for context in ("  ", " b", "ba", "zz"):
        trigrams = np.array(
            [[*map(ord, context), code_point] for code_point in range(2**UNIFORM_BITS)],
            np.uint32,
        )
        assert np.exp2(-model.bits(WeightKeys(trigrams))).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        doc_id: lang for doc_id, _, lang, _ in read_document_rows(sample_dir)
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    mislabeled_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(F.col("lang")),
    )
    mislabeled_df.write.parquet(str(tmp_path / "documents.parquet"))

    predictions = {
        row.doc_id: row for row in document_languages(spark, str(tmp_path)).collect()
    }
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == set(
        held_out_ids
    ) and len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )
    assert all(0.25 <= row.score <= 1 for row in predictions.values())
    assert np.mean([row.rejected for row in predictions.values()]) < 0.005


def test_rejects_unseen_languages_but_accepts_mix_of_known_languages(spark, small_dir):
    known_rows = read_document_rows(small_dir)
    unseen_rows = [
        (-3, "Съешь же ещё этих мягких французских булок, да выпей чаю"),
        (-2, generate_text(3, 60, "kyk szcz wyj qat xo jyv zhu")),
        (-1, "12 34 !?"),
    ]
    identifier = fit_language_identifier(documents(spark, known_rows))
    predictions = collect_sorted_rows(
        identifier.identify(documents(spark, unseen_rows)),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert [(lang == "und", rejected) for _, lang, rejected in predictions] == [
        (False, True),
        (False, True),
        (True, True),
    ]
    text_by_lang = {
        lang: text
        for _, text, lang, _ in sorted(
            known_rows, key=lambda row: len(set(row[1].split()))
        )
    }
    known_rows.append(
        (-4, text_by_lang["de"][:900] + text_by_lang["en"][:900], None, None)
    )
    assert collect_sorted_rows(
        identifier.accepted(documents(spark, known_rows + unseen_rows))
    ) == sorted(known_rows)


@pytest.mark.parametrize("labels", [["en"], ["en", "ru"], ["en", "de", "ru"]])
def test_rejects_unseen_language_in_same_script_regardless_of_training_labels(
    spark, labels
):
    # Synthetic languages. When a second script is included, most labeled texts use it.
    syllables = {
        "en": "ba de ki lo mu na pe ri",
        "de": "ba de ki lo mi no pu ra",
        "ru": "ба де ки ло му на пе ри",
    }
    labeled_rows = [
        (n, generate_text(n, 80, syllables[lang]), lang)
        for lang in labels
        for n in range(600 if lang == "ru" else 200)
    ]
    unseen_syllables = "bo da ku li me nu pa re"
    test_rows = [
        (0, generate_text(1_000, 80, syllables["en"])),
        (1, generate_text(1_001, 80, unseen_syllables)),
        (2, generate_text(1_002, 400, unseen_syllables)),
    ]
    predictions_df = fit_language_identifier(documents(spark, labeled_rows)).identify(
        documents(spark, test_rows)
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "rejected") == [
        (0, False),
        (1, True),
        (2, True),
    ]


def test_handles_edge_case_rows(odd_docs):
    identifier = fit_language_identifier(odd_docs)
    assert identifier.languages == ["de", "en", "xx"]
    result_df = identifier.identify(odd_docs).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    no_letter_flags = [
        (row[0], not any(map(str.isalpha, row[1] or ""))) for row in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, has_no_letters, has_no_letters)
        for doc_id, has_no_letters in no_letter_flags
    )
    accepted_df = identifier.accepted(odd_docs)
    assert accepted_df.dtypes == odd_docs.dtypes and (6,) in collect_sorted_rows(
        accepted_df, "doc_id"
    )


def test_handles_tied_languages_and_empty_training_set(spark, no_docs):
    tied_df = documents(
        spark, [(1, "same text", "b"), (2, "same text", "a"), (3, "123", "c")]
    )
    predictions_df = fit_language_identifier(tied_df).identify(tied_df)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [
        ("a", 0.5),
        ("a", 0.5),
        ("und", 0),
    ]
    empty_identifier = fit_language_identifier(no_docs)
    assert empty_identifier.identify(no_docs).isEmpty()
    assert collect_sorted_rows(
        empty_identifier.identify(tied_df), "lang_pred", "rejected"
    ) == [("und", False), ("und", False), ("und", True)]


def test_identifies_300_languages(spark):
    # Synthetic languages, each with a three-character alphabet.
    alphabets = [
        " ".join(chr(0x4E00 + 3 * lang_index + offset) for offset in range(3))
        for lang_index in range(300)
    ]
    rows = [
        (n, generate_text(n, 20, alphabets[n % 300]), f"l{n % 300}") for n in range(900)
    ]
    predictions_df = fit_language_identifier(documents(spark, rows[:600])).identify(
        documents(spark, rows[600:])
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows[600:]
    ]
