import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerprep.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from offerprep.llm.fill_in_middle import FillInMiddle
from offerprep.llm.queries import infilling_examples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, read_document_rows
from tests.tables import collect_sorted_rows

UNIT_PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "line": "[^\n]*\n|[^\n]+",
    "character": "(?s).",
}


def reference_fill_in_middle(doc_id, text, unit="token"):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_hash_a, split_hash_b, rate_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or rate_hash % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in (split_hash_a, split_hash_b)
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    form = "psm"
    output = f"<P>{prefix}<S>{suffix}<M>{middle}"
    if order_hash % 100 < 20:
        form = "spm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output


def assert_ranks_and_selects(mask):
    boundaries = BoundarySet(mask)
    members = np.flatnonzero(mask)
    positions = np.arange(len(mask) + CHUNK_SIZE)[::-1]
    assert len(boundaries) == len(members)
    assert np.array_equal(boundaries.select(np.arange(len(members))), members)
    assert np.array_equal(
        boundaries.rank(positions), np.searchsorted(members, positions)
    )
    return boundaries


def test_each_chunk_uses_most_compact_container():
    samples = np.random.default_rng(0).random(CHUNK_SIZE)
    positions = np.arange(CHUNK_SIZE)
    chunks = [
        samples < 0.01,
        samples < 0,
        samples < 0.5,
        positions // 1000 % 2 == 1,
        samples < 1,
        samples < 0.9,
        samples[:9] < 0.5,
    ]
    assert [
        type(container)
        for container in assert_ranks_and_selects(np.concatenate(chunks)).containers
    ][:5] == [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]


@settings(max_examples=30)
@given(
    st.lists(
        st.tuples(
            st.integers(0, CHUNK_SIZE + 1), st.sampled_from([0, 0.001, 0.4, 0.999, 1])
        ),
        max_size=5,
    )
)
def test_rank_and_select_match_sorted_array(segments):
    rng = np.random.default_rng(1)
    masks = [rng.random(length) < density for length, density in segments]
    assert_ranks_and_selects(np.concatenate([np.zeros(0, bool), *masks]))


def test_query_matches_reference_implementation(spark, sample_dir):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    reference_examples = [
        (reference_fill_in_middle(doc_id, text), text or "")
        for doc_id, text, *_ in read_document_rows(sample_dir)
    ]
    expected = [
        (*example[:5], sha256(example[5]), sha256(text))
        for example, text in reference_examples
    ]
    assert collect_sorted_rows(infilling_examples(spark, sample_dir)) == sort_rows(
        expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_match_reference_for_each_split_unit(odd_docs, unit):
    expected = [
        reference_fill_in_middle(doc_id, text, unit)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(FillInMiddle(unit=unit).examples(odd_docs)) == sort_rows(
        expected
    )


@given(st.lists(st.text("<>PSMa é😀\n", max_size=12), min_size=1, max_size=60))
def test_texts_with_partial_sentinels_round_trip(spark, texts):
    fim = FillInMiddle()
    examples_df = fim.examples(documents(spark, list(enumerate(texts))))
    restored_df = examples_df.withColumn(
        "text", fim.restore(F.col("output"), F.col("form"))
    )
    assert collect_sorted_rows(restored_df) == [
        (*reference_fill_in_middle(doc_id, text), text)
        for doc_id, text in enumerate(texts)
    ]


def test_preserves_schema_and_avoids_shuffle(odd_docs, no_docs):
    transformed_df = FillInMiddle().documents(odd_docs)
    assert transformed_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(transformed_df, "doc_id", "text") == sort_rows(
        (row[0], reference_fill_in_middle(*row[:2])[5]) for row in EDGE_CASE_ROWS
    )
    empty_df = FillInMiddle().examples(no_docs)
    assert (
        empty_df.isEmpty()
        and "Exchange" not in empty_df._jdf.queryExecution().executedPlan().toString()
    )


def test_custom_sentinels_must_be_unambiguous(spark):
    fim = FillInMiddle(
        percent=100,
        suffix_first_percent=100,
        sentinels=("<|pre|>", "<|suf|>", "<|mid|>"),
    )
    examples_df = fim.examples(documents(spark, [(1, "a <P> b | c")]))
    restored_text = fim.restore(examples_df.output, examples_df.form)
    assert collect_sorted_rows(examples_df.select("form", restored_text)) == [
        ("spm", "a <P> b | c")
    ]
    for sentinels in (("|P|", "|S|", "|M|"), ("<P>", "<P>", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError, match="Sentinels"):
            FillInMiddle(sentinels=sentinels)
