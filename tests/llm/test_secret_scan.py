"""Tests for secret detection. All keys, tokens and passwords in this file are synthetic."""

import hashlib
import random
import re
import uuid
from collections import Counter
from itertools import pairwise
from math import erfc, exp, factorial, log, sqrt
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest

from offerprep.llm.queries import secret_spans
from offerprep.llm.randomness import ENCODINGS, filter_likely_random, with_p_values
from offerprep.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    listed,
    read_document_rows,
)
from tests.tables import collect_sorted_rows

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
NON_SECRET_TEXTS = [
    "AbstractSingletonProxyFactoryBean",
    "getUserAccountBalanceByIdentifier",
    "internationalization2024",
    "src/main/java/org/example/service",
    "a-very-long-slug-of-a-blog-post-2024",
    "MAX_CONCURRENT_CONNECTIONS_PER_HOST",
    "0123456789ABCDEF0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Donaudampfschifffahrtsgesellschaft",
    "-" * 40,
    "A1" * 20,
    "XXXXXXXXXXXXXXXXXXXX1234",
    "test_reads_all_files_in_order_2",
]


def reference_base_spans(text):
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_spans(docs, is_base):
    rows = find_secrets(docs).collect()
    return sort_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.base == is_base])
        for row in rows
    )


def test_sample_corpus_matches_reference_without_false_positives(spark, sample_dir):
    def build_expected_row(doc_id, spans):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(listed(spans).encode()).hexdigest(),
            listed(spans),
        )

    expected = sorted(
        build_expected_row(row[0], reference_base_spans(row[1]))
        for row in read_document_rows(sample_dir)
    )
    assert collect_sorted_rows(secret_spans(spark, sample_dir)) == expected and any(
        row[1] for row in expected
    )


def test_dense_and_overlapping_base_spans_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        ": ",
        "AKIA",
        "12345678",
        "abcdef01",
        *"=' \n😀Z",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=80))) for n in range(300)]
    rows += [(300, "token: token: abcdefg"), (301, ("ab12" * 6 + " ") * 20_000)]
    assert collect_detected_spans(documents(spark, rows), True) == [
        (doc_id, reference_base_spans(text)) for doc_id, text in rows
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_detected_spans(odd_docs, True) == sort_rows(
        (row[0], reference_base_spans(row[1])) for row in EDGE_CASE_ROWS
    )
    assert find_secrets(no_docs).isEmpty()


def test_detects_random_keys_and_ignores_non_secrets(spark):
    rng = random.Random(3)
    alphabets = [
        alphabet
        for name, alphabet in ENCODINGS.items()
        if name not in ("decimal", "hex")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(24, 90)
    ]
    assigned_secret = "".join(rng.choices(ENCODINGS["base64url"], k=89))
    texts = [f"é {value}, then" for value in keys + NON_SECRET_TEXTS] + [
        f"token = {assigned_secret}"
    ]
    spans = [
        spans
        for _, spans in collect_detected_spans(
            documents(spark, list(enumerate(texts))), False
        )
    ]
    assert (
        np.mean(
            [
                detected == [("random", 2, 2 + len(key))]
                for key, detected in zip(keys, spans)
            ]
        )
        > 0.97
    )
    assert [
        value
        for value, detected in zip([*NON_SECRET_TEXTS, "token"], spans[len(keys) :])
        if detected
    ] == []


def test_detects_short_and_single_case_keys_and_ignores_long_words(spark):
    rng = random.Random(5)
    key_formats = [
        (alphabet, length)
        for alphabet in (ascii_lowercase, ascii_uppercase)
        for length in (16, 20, 32)
    ]
    key_formats += [(ascii_uppercase + "234567", 16), (ascii_letters + digits, 19)]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats
        for _ in range(200)
    ]
    words = [
        "responsibilities",
        "INTERNATIONALIZATION",
        "verantwortlichkeiten",
        "desafortunadamente",
        "1234" * 4,
    ]
    spans = [
        spans
        for _, spans in collect_detected_spans(
            documents(spark, list(enumerate(keys + words))), False
        )
    ]
    hits = np.reshape(
        [detected == [("random", 0, len(key))] for key, detected in zip(keys, spans)],
        (len(key_formats), -1),
    )
    assert hits.mean(axis=1).min() > 0.97 and not any(spans[len(keys) :])


def test_p_values_are_near_uniform_for_random_strings_and_low_for_patterned_strings(
    spark,
):
    rng = random.Random(4)
    values = [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in ENCODINGS.values()
        for _ in range(100)
    ]
    patterned_values = {
        "p_symbols": "aB3aB3xB3aB7aB3aQ3aB3aB3",
        "p_classes": "qwhzkdmxbvpltjgfyrcnsuoE",
        "p_runs": "qwhzkdmxbvPLTJGFYRCN5184",
        "p_serial": "0A1B0C1D0E1F0A1B0C1D0E1F",
    }
    values_df = spark.createDataFrame(
        [(value,) for value in [*values, *patterned_values.values()]], "value string"
    )
    results = {row.value: row for row in with_p_values(values_df).collect()}
    assert {results[value].encoding for value in values} == set(ENCODINGS)
    for column in (*patterned_values, "p_value"):
        p_values = np.array([results[value][column] for value in values])
        assert (
            0.02 < np.mean(p_values < 0.05) < 0.1
            and 0.42 < np.mean(p_values < 0.5) < 0.58
        ), column
    assert all(
        results[value][column] < 0.01 for column, value in patterned_values.items()
    )


def test_controls_false_discovery_rate_per_length_band(spark):
    short_rows = [
        (f"{'s' * 20}{n}", "hex", p) for n, p in enumerate([0.02, 0.3, 0.6, 0.9])
    ]
    long_rows = [
        (f"{'l' * 40}{n}", "hex", p) for n, p in enumerate([1e-30, 0.03, 0.03, 0.9])
    ]
    p_values_df = spark.createDataFrame(
        short_rows + long_rows + short_rows[:1] * 50,
        "value string, encoding string, p_value double",
    )
    assert set(collect_sorted_rows(filter_likely_random(p_values_df, 0.05))) == {
        *short_rows,
        long_rows[-1],
    }


def test_detects_uuids_long_numbers_and_passwords_with_special_characters(spark):
    rng = random.Random(6)
    keys = [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(200)]
    for name, length in (("decimal", 20), ("printable", 24)):
        keys += ["".join(rng.choices(ENCODINGS[name], k=length)) for _ in range(200)]
    non_secrets = [
        "00000000-0000-0000-0000-000000000000",
        "20240101000000000001",
        "1" + "0" * 20,
        "12345678901234567890",
        "4929817305266481",
        "https://www.example.com/docs/index.html?page=2",
        "first.last@mail.example.org",
        "self.assertEqual(result,expected)",
        "std::vector<std::string>",
        '{"name":"value","count":12}',
    ]
    contexts = [("use ", " now"), ("use ", ", then"), ('is "', '".')]
    texts = [value.join(contexts[i % 3]) for i, value in enumerate(keys + non_secrets)]
    spans = [
        spans
        for _, spans in collect_detected_spans(
            documents(spark, list(enumerate(texts))), False
        )
    ]
    hits = np.reshape(
        [
            detected == [("random", 4, 4 + len(key))]
            for key, detected in zip(keys, spans)
        ],
        (3, -1),
    )
    assert (
        hits.mean(axis=1).min() > 0.9
        and [
            value
            for value, detected in zip(non_secrets, spans[len(keys) :])
            if detected
        ]
        == []
    )


def test_p_values_match_reference_formulas(spark):
    def chi_squared_tail(statistic, dof):
        half = statistic / 2
        return exp(-half) * sum(
            half**term / factorial(term) for term in range(dof // 2)
        )

    def reference_p_values(value, alphabet=ENCODINGS["base62"]):
        length = len(value)
        n_pairs = len(value) - 1
        char_classes = [(char.isupper(), char.islower()) for char in value]
        class_probs = {
            (True, False): 26 / 62,
            (False, True): 26 / 62,
            (False, False): 10 / 62,
        }
        symbol_chi2 = sum(
            (value.count(char) - length / 62) ** 2 / (length / 62) for char in alphabet
        )
        class_chi2 = sum(
            (Counter(char_classes)[char_class] - length * prob) ** 2 / (length * prob)
            for char_class, prob in class_probs.items()
        )
        sum_p2, sum_p3 = (
            sum(prob**power for prob in class_probs.values()) for power in (2, 3)
        )
        runs_deviation = sum(
            left != right for left, right in pairwise(char_classes)
        ) - n_pairs * (1 - sum_p2)
        lag_product_sum = sum(
            (alphabet.index(a) - 30.5) * (alphabet.index(b) - 30.5)
            for a, b in pairwise(value)
        )
        return (
            (chi_squared_tail(symbol_chi2, 60) + chi_squared_tail(symbol_chi2, 62)) / 2,
            chi_squared_tail(class_chi2, 2),
            erfc(
                abs(runs_deviation)
                / sqrt(
                    2
                    * (
                        n_pairs * sum_p2 * (1 - sum_p2)
                        + 2 * (n_pairs - 1) * (sum_p3 - sum_p2**2)
                    )
                )
            ),
            erfc(abs(lag_product_sum) / np.var(range(62)) / sqrt(2 * n_pairs)),
        )

    rng = random.Random(7)
    values = [
        ("zZ" + "".join(rng.choices(ENCODINGS["base62"], k=length)),)
        for length in range(20, 120)
    ]
    for row in with_p_values(spark.createDataFrame(values, "value string")).collect():
        p_values = row.p_symbols, row.p_classes, row.p_runs, row.p_serial
        assert p_values == pytest.approx(reference_p_values(row.value), abs=0.015)
        assert row.p_value == pytest.approx(
            chi_squared_tail(-2 * sum(map(log, p_values)), 8)
        )
