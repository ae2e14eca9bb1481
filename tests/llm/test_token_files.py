import zlib
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerprep.llm.huffman import HuffmanCode, limited_code_lengths
from offerprep.llm.queries import WORD_VOCABULARY, token_file_index
from offerprep.llm.token_files import Shard, read_token_files, write_token_files
from offerprep.llm.tokenizing import TokenBlock, WordTokenizer, vocabulary_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, read_document_rows
from tests.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(vocabulary_file(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def whole_text_ids():
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file(WORD_VOCABULARY)))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def test_sample_corpus_round_trips_through_compressed_files(
    spark, small_dir, tmp_path, whole_text_ids
):
    encoded = sorted(
        (doc_id, [*whole_text_ids(text), 2])
        for doc_id, text, *_ in read_document_rows(small_dir)
    )
    offsets = list(accumulate((len(ids) for _, ids in encoded), initial=0))
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert (
        collect_sorted_rows(token_file_index(spark, small_dir, str(tmp_path)))
        == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/*.tok"))
        < 1.3 * offsets[-1]
    )


@pytest.mark.parametrize(("end_id", "shard_tokens"), [(2, 2 << 20), (70_000, 6)])
def test_edge_case_rows_round_trip_in_order(
    spark, odd_docs, tmp_path, tokenizer, whole_text_ids, end_id, shard_tokens
):
    write_token_files(
        odd_docs,
        tokenizer,
        str(tmp_path),
        end_id,
        block_size=7,
        shard_tokens=shard_tokens,
    )
    offsets, lengths, doc_ids, ids = zip(
        *collect_sorted_rows(
            read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
        )
    )
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        (row[0], [*whole_text_ids(row[1]), end_id]) for row in EDGE_CASE_ROWS
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert offsets == tuple(accumulate(lengths[:-1], initial=0)) and lengths == tuple(
        map(len, ids)
    )


def test_handles_empty_input_and_single_token_id_and_rejects_existing_output(
    spark, no_docs, tmp_path, tokenizer
):
    write_token_files(no_docs, tokenizer, f"{tmp_path}/none", 2)
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()
    write_token_files(
        documents(spark, [(9, None), (8, "")]), tokenizer, f"{tmp_path}/ends", 2
    )
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/ends")) == [
        (8, 0, 1, [2]),
        (9, 1, 1, [2]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, tokenizer, f"{tmp_path}/ends", 2)


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aΣİs' \n\x0b\x1c\x85\xa0\u0301<|>.1"),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(
    tokenizer, whole_text_ids, texts
):
    [block] = tokenizer.encode([pa.array(texts)])
    assert block.as_column().to_pylist() == list(map(whole_text_ids, texts))


def test_encodes_latin_greek_cyrillic_and_special_tokens(tokenizer, whole_text_ids):
    texts = [
        f"{a} {a}x{a}{b} Z{a}, {b}{a}." for a, b in pairwise(map(chr, range(0x600)))
    ]
    texts.append("a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>")
    [block] = tokenizer.encode([pa.array(texts)])
    assert block.as_column().to_pylist() == list(map(whole_text_ids, texts))


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(vocabulary_file("byte_bpe_50k.json"))


@settings(max_examples=200)
@given(st.lists(st.integers(1, 10**12), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_huffman_code_is_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(sorted(counts, reverse=True), candidate)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    ]
    assert (
        lengths.max() <= max_bits
        and sum(0.5**lengths) == 1
        and lengths @ counts == min(costs)
    )


def test_huffman_codes_are_canonical():
    payload, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), 2
    )
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(max_examples=100)
@given(
    st.lists(st.integers(0, 39), max_size=200),
    st.integers(1, 40),
    st.integers(6, 20),
    st.data(),
)
def test_shard_supports_random_access_decoding(ids, block_size, max_bits, data):
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), max_bits))
    tokens = TokenBlock(np.array(ids, np.int32), np.array([0, len(ids)]))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        Shard(Shard.build(pa.array([1]), tokens, code, block_size))
        .ids(start, stop)
        .tolist()
        == ids[start:stop]
    )


def test_rejects_corrupt_shard():
    code = HuffmanCode(np.array([1, 1], np.uint8))
    shard_bytes = Shard.build(
        pa.array([1]), TokenBlock(np.array([0, 1, 1]), np.array([0, 3])), code, 2
    )
    with pytest.raises(ValueError, match="damaged"):
        Shard(shard_bytes[:-1] + b"\xff")
