from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from offerprep.llm.mixing import SourceMix
from offerprep.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_document_rows,
    words,
)
from tests.tables import collect_sorted_rows


def reference_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = Fraction(sizes.total() - sum(capped.values()))
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | shares
        capped |= newly_capped


def assert_valid_allocation(allocation, rows):
    sizes, targets = reference_targets(rows)
    assert sort_rows((row.doc_id, row.size) for row in allocation) == sort_rows(
        (r[0], len(words(r[1]))) for r in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= min(3, min(copies) + 1)


def test_sample_corpus_allocation_meets_targets(spark, sample_dir):
    assert_valid_allocation(
        source_mix(spark, sample_dir).collect(), read_document_rows(sample_dir)
    )


def test_edge_case_rows_are_repeated_as_allocated(odd_docs):
    mix = SourceMix(odd_docs, [5, 2, 1])
    allocation = mix.allocation().collect()
    mixed_df = mix.documents()
    assert_valid_allocation(allocation, EDGE_CASE_ROWS)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [
        (row.doc_id, row.source) for row in allocation for _ in range(row.copies)
    ]
    assert collect_sorted_rows(mixed_df, "doc_id", "source") == sort_rows(expected)


def test_handles_empty_input_and_empty_text(spark, no_docs):
    assert SourceMix(no_docs, [1]).documents().isEmpty()
    assert collect_sorted_rows(
        SourceMix(documents(spark, [(1, "")]), [1]).allocation()
    ) == [(1, 0, 0, 0.0, 0, None, 0)]


def test_skewed_source_allocation_is_independent_of_partitioning_and_bucket_size(spark):
    rows = [
        (n, "word " * (1 + n % 5), None, "hot" if n % 10 else f"small{n % 40}")
        for n in range(3_000)
    ]
    fine = SourceMix(documents(spark, rows, 7), [5, 2, 1]).allocation().collect()
    coarse = (
        SourceMix(documents(spark, rows[::-1], 2), [5, 2, 1], bucket_bits=4)
        .allocation()
        .collect()
    )
    assert_valid_allocation(fine, rows)
    assert sorted(fine) == sorted(coarse)


def test_allocation_follows_named_weights_and_is_monotonic_in_budget(spark):
    rows = [(n, "one two", None, ["web", None, "unwanted"][n % 3]) for n in range(300)]
    mix = SourceMix(
        documents(spark, rows), {"web": 3, None: 1, "absent": 9}, max_repeats=2
    )
    allocations = [
        collect_sorted_rows(mix.allocation(budget), "doc_id", "copies")
        for budget in (80, 320, 10_000)
    ]
    totals = [
        [sum(copies for _, copies in allocation[source::3]) for source in range(3)]
        for allocation in allocations
    ]
    assert totals == [[30, 10, 0], [120, 40, 0], [200, 200, 0]]
    assert all(small <= medium <= large for small, medium, large in zip(*allocations))


def test_sampling_matches_selection_in_hash_order(spark, small_dir):
    rows, expected = read_document_rows(small_dir), {}
    hashed_df = documents(spark, rows).selectExpr(
        "doc_id", "shiftrightunsigned(xxhash64(0, doc_id, text), 4)"
    )
    hash_by_id, (sizes, targets) = dict(hashed_df.collect()), reference_targets(rows)
    remaining = {source: target % sizes[source] for source, target in targets.items()}
    for doc_id, text, _, source in sorted(rows, key=lambda row: hash_by_id[row[0]]):
        expected[doc_id] = targets[source] // sizes[source] + (
            2 * remaining[source] > len(words(text))
        )
        remaining[source] -= len(words(text))
    assert (
        dict(collect_sorted_rows(source_mix(spark, small_dir), "doc_id", "copies"))
        == expected
    )
