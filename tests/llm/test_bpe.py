import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerprep.llm import bpe, tokenizing
from offerprep.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_documents
from offerprep.llm.queries import bpe_round_trip, byte_codec
from offerprep.llm.tokenizing import TokenBlock, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    read_document_rows,
)
from tests.tables import collect_sorted_rows


def encode(codec, *batches):
    blocks = codec.encode(pa.array(texts, pa.string()) for texts in batches)
    return [ids for block in blocks for ids in block.as_column().to_pylist()]


def test_sample_corpus_matches_tiktoken(spark, sample_dir, library_encoding):
    def build_expected_row(doc_id, text, ids):
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (np.array(ids, "<u4").tobytes(), text.encode())
        ]
        return doc_id, len(ids), *digests

    reference = library_encoding()
    expected = [
        build_expected_row(doc_id, text, reference.encode_ordinary(text))
        for doc_id, text, *_ in read_document_rows(sample_dir)
    ]
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == sorted(expected)


def test_edge_case_rows_round_trip(odd_docs, library_encoding):
    reference = library_encoding()
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    encoded_df = encode_documents(odd_docs, byte_codec())
    result_df = encoded_df.select(
        "doc_id", "ids", decode_ids(F.col("ids"), byte_codec()).cast("string")
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, reference.encode_ordinary(text), text) for doc_id, text in texts
    )


def test_handles_empty_input_and_invalid_utf8(spark, no_docs):
    assert encode_documents(no_docs, byte_codec()).isEmpty()
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_documents(invalid_df, byte_codec(), decoded=True)
        .first()
        .decoded.decode()
        == "a\ufffdb"
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_arbitrary_text_matches_tiktoken(library_encoding, name):
    codec = BytePairCodec.from_file(vocabulary_file(name))
    reference = library_encoding(name)

    @settings(max_examples=200)
    @given(
        st.lists(
            st.text() | st.text("ae sl'\n\t.=0\x1c\x85\xa0é\u0558\U00011de0"),
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert encode(codec, texts) == [
            reference.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()
    unicode_sample = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encode(codec, [unicode_sample]) == [
        reference.encode_ordinary(unicode_sample)
    ]


def test_arbitrary_merge_ranks_match_tiktoken(monkeypatch):
    monkeypatch.setattr(bpe, "_characters_unknown_to_tiktoken", frozenset)

    @settings(max_examples=300)
    @given(
        st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
        st.lists(st.text("ab", max_size=24)),
    )
    def assert_matches_reference(tokens, texts):
        ranks = {bytes([byte]): byte for byte in range(256)} | {
            t.encode(): 300 + n for n, t in enumerate(tokens)
        }
        reference = tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        assert encode(BytePairCodec(ranks), texts) == [
            reference.encode_ordinary(text) for text in texts
        ]

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(monkeypatch, library_encoding):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2_000)
    texts = [generate_text(seed, 60) for seed in range(8)]
    reference = library_encoding()
    assert encode(byte_codec(), *[[text] for text in texts]) == [
        reference.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("unknown", [-1, 50_256])
def test_decode_raises_on_unknown_token_id(unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        byte_codec().decode(TokenBlock(np.array([5, unknown]), np.array([0, 2])))
