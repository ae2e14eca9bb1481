"""Batch tokenization with a word-level cache, so each distinct word is encoded once."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from string import ascii_letters, punctuation
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from offerprep.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    iter_text_blocks,
    unpack_binary,
)

# Cached words are rehashed for every block, so use larger blocks than other operators to amortize the cost.
WORD_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
# Exclusive upper bound of the Latin, Greek and Cyrillic code points.
_PLAIN_CODE_POINT_LIMIT = 0x530


class TokenBlock(NamedTuple):
    """Concatenated token ids of several texts, with offsets marking the text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray

    def as_column(self, packed: bool = False) -> pa.Array:
        """Return one list of ids per text or, if ``packed``, one binary value of little-endian 32-bit integers."""
        if packed:
            return pack_binary(self.ids, self.offsets, "<u4")
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.ids, pa.int32())
        )


class Encoder(Protocol):
    vocabulary_size: int

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[TokenBlock]:
        """Yield the token ids of all texts, preserving input order."""


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_distinct_words(
    blocks: Iterable[pa.ListArray], encode_words: Callable[[pa.Array], TokenBlock]
) -> Iterator[TokenBlock]:
    """Encode texts already split into words, calling ``encode_words`` only on words the task has not cached.

    The cache is cleared when it exceeds a fixed size, which affects performance but not results.
    """
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for texts in blocks:
        if cached_words.nbytes + cached_ids.nbytes > _CACHE_BYTES:
            cached_words = cached_words[:0]
            cached_ids = cached_ids[:0]
        dict_encoded = pa.concat_arrays(
            [cached_words, texts.flatten().cast(pa.string())]
        ).dictionary_encode()
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                encode_words(dict_encoded.dictionary[len(cached_words) :]).as_column(),
            ]
        )
        ids_per_word = cached_ids.take(dict_encoded.indices[len(cached_words) :])
        cached_words = dict_encoded.dictionary
        word_offsets = sizes_to_offsets(texts.value_lengths().to_numpy())
        yield TokenBlock(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[word_offsets],
        )


class WordTokenizer:
    """Encoder backed by a Hugging Face ``tokenizers`` file whose tokenizer discards whitespace.

    For these tokenizers, encoding word by word is equivalent to encoding the whole text. For
    byte-level vocabularies, which preserve whitespace, use ``BytePairCodec``.
    """

    def __init__(self, path: str | Path) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._plain = self._plain_spellings()
        sample_text = " It's  two\twords,\r\nthen\x0b3 more.\x0c"
        word_tokens = self._encode_words(pa.array(sample_text.split()))
        if (
            word_tokens.ids.tolist()
            != self._tokenizer.encode(sample_text, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} does not drop white space.")
        self._is_letter = np.array([chr(byte) in ascii_letters for byte in range(256)])
        self._ends_word = np.array(
            [
                chr(byte) in punctuation and self._parts_at(chr(byte))
                for byte in range(256)
            ]
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[TokenBlock]:
        return encode_distinct_words(
            map(self._split, iter_text_blocks(batches, WORD_BLOCK_BYTES)),
            self._encode_words,
        )

    def _parts_at(self, char: str) -> bool:
        """Return whether inserting a space between a letter and ``char`` leaves tokenization unchanged."""
        if self._tokenizer.pre_tokenizer is None or any(
            char in token for token in self._added
        ):
            return False
        return self._pieces(char.join(ascii_letters)) == self._pieces(
            f" {char}".join(ascii_letters)
        )

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Split on whitespace and before trailing punctuation, which greatly reduces the number of distinct words."""
        content, offsets = unpack_binary(texts, "u1")
        punct_positions = np.flatnonzero(self._ends_word[content])
        split_points = punct_positions[self._is_letter[content[punct_positions - 1]]]
        spaced = pack_binary(
            np.insert(content, split_points, ord(" ")),
            offsets + np.searchsorted(split_points, offsets),
            "u1",
        )
        return pc.ascii_split_whitespace(spaced.view(pa.string()))

    def _plain_spellings(self) -> dict[str, str]:
        """Map each letter that the pre-tokenizer does not split on to its normalized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(token.isalpha() for token in self._added):
            return {}

        def pre_tokenize(word: str) -> list[str]:
            return self._pieces(normalizer.normalize_str(word) if normalizer else word)

        pieces = {
            letter: pre_tokenize(f"a{letter}a")
            for letter in map(chr, range(_PLAIN_CODE_POINT_LIMIT))
            if letter.isalpha()
        }
        normalized = {
            letter: word[1:-1] for letter, (word, *rest) in pieces.items() if not rest
        }
        return (
            normalized
            if pre_tokenize("".join(normalized)) == ["".join(normalized.values())]
            else {}
        )

    def _pieces(self, text: str) -> list[str]:
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_words(self, words: pa.Array) -> TokenBlock:
        """Encode each word. Words with only ``_plain`` letters go directly to the model, which is twice as fast."""
        is_plain = frozenset(self._plain).issuperset
        translation_table = str.maketrans(self._plain)
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids, offsets = array("i"), array("q", [0])
        for word in words.to_numpy(zero_copy_only=False):
            if word and is_plain(word):
                ids.extend(
                    [token.id for token in tokenize(word.translate(translation_table))]
                )
            else:
                ids.extend(encode(word, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return TokenBlock(np.asarray(ids), np.asarray(offsets))
