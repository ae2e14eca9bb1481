import hashlib
import re

import pytest

from offerprep.definitions import build_query
from offerprep.llm import exact_dedup
from offerprep.llm.exact_dedup import (
    RepeatFilter,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from offerprep.llm.queries import exact_duplicates
from offerprep.storage.folders import materialize
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows
from tests.plans import shuffled_records
from tests.tables import collect_sorted_rows


def reference_exact_dedup(rows):
    groups = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    return sort_rows(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        exact_duplicates(spark, sample_dir), build_query("exact_duplicates"), sample_dir
    )


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs):
    expected = reference_exact_dedup(EDGE_CASE_ROWS)
    assert collect_sorted_rows(exact_duplicate_groups(odd_docs)) == expected
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        row[:1] for row in expected if row[3]
    ]


def test_handles_empty_input(no_docs):
    assert (
        exact_duplicate_groups(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\tb",
        "a \r\n b",
        "a\x0b b",
        " a b",
        "\na b",
        "a b ",
        "a\xa0b",
        "A b",
    ]
    groups_df = exact_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert [
        keep_id for _, keep_id in collect_sorted_rows(groups_df, "doc_id", "keep_id")
    ] == [0, 0, 0, 0, 4, 4, 6, 7, 8]


def test_saturated_filter_does_not_change_results(spark):
    rows = [
        (doc_id, str(doc_id % 700 if doc_id % 3 else "hot")) for doc_id in range(1_000)
    ]
    assert collect_sorted_rows(
        exact_duplicate_groups(documents(spark, rows), max_filter_words=3)
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize("max_words", [1 << 22, 1_500])
def test_filter_flags_all_duplicates_with_few_false_positives_without_shuffling_unique_rows(
    spark, max_words
):
    digests_df = spark.range(20_000).selectExpr(
        "id", "sha2(string(id % 19500), 256) AS digest"
    )
    unique_df, candidates_df = RepeatFilter(digests_df, 20_000, max_words).split(
        digests_df
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= {*range(500), *range(19_500, 20_000)}
        and len(candidate_ids) < 1_200
    )
    assert unique_df.count() == 20_000 - len(candidate_ids)
    assert (
        "hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_filter_flags_duplicate_groups_of_any_size_and_shuffles_fewer_records_than_input(
    spark, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    digests_df = spark.range(3_000).selectExpr(
        "id", "explode(array_repeat(string(id), int(1 + id % 7))) AS digest"
    )
    unique_df, _ = RepeatFilter(digests_df, digests_df.count()).split(digests_df)
    assert {row.id % 7 for row in unique_df.collect()} == {0} and shuffled_records(
        captured_dfs[0]
    ) < 3_000
