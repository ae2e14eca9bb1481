import pytest

from offerprep.llm.queries import byte_codec, token_length_histogram
from offerprep.llm.token_counts import LengthHistogram
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_document_rows
from tests.tables import collect_sorted_rows


def reference_length_stats(lengths):
    return [
        (
            limit,
            lengths.count(limit),
            sum(n >= limit for n in lengths),
            sum(n for n in lengths if n >= limit),
            len(lengths),
            sum(lengths),
            sum(n <= limit for n in lengths) / len(lengths),
            sum(min(n, limit) for n in lengths),
        )
        for limit in sorted(set(lengths))
    ]


def get_token_lengths(rows, encoding):
    return [len(encoding.encode_ordinary(row[1] or "")) for row in rows]


def test_sample_corpus_matches_reference(spark, sample_dir, library_encoding):
    expected = reference_length_stats(
        get_token_lengths(read_document_rows(sample_dir), library_encoding())
    )
    assert collect_sorted_rows(token_length_histogram(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_truncation_limits_between_lengths(
    odd_docs, library_encoding
):
    histogram = LengthHistogram(odd_docs, byte_codec())
    lengths = get_token_lengths(EDGE_CASE_ROWS, library_encoding())
    assert collect_sorted_rows(histogram.table) == reference_length_stats(lengths)
    limits = [*range(8), 100, 50_000, 10**12]
    assert histogram.truncated_totals(limits) == [
        sum(min(n, limit) for n in lengths) for limit in limits
    ]


def test_quantiles_are_exact_when_lengths_span_multiple_tasks(spark):
    histogram = LengthHistogram(
        documents(spark, [(n, " a" * n) for n in range(1, 2_501)]), byte_codec()
    )
    assert histogram.quantiles([0, 0.07, 0.5, 0.5001, 1]) == [
        1,
        175,
        1_250,
        1_251,
        2_500,
    ]
    assert (histogram.total_docs, histogram.total_tokens) == (2_500, 2_500 * 2_501 // 2)
    with pytest.raises(ValueError):
        histogram.quantiles([1.5])


def test_handles_empty_input(no_docs):
    histogram = LengthHistogram(no_docs, byte_codec())
    assert histogram.table.isEmpty() and histogram.total_tokens == 0
    assert histogram.quantiles([0.5]) == [None] and histogram.truncated_totals([9]) == [
        0
    ]
