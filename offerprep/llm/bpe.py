"""Vectorized byte-level BPE that applies a vocabulary's merges to many words at once.

Each task collects the distinct words in its partition and indexes the positions of every mergeable
token pair. Each merge is then applied once, in rank order, at all of its positions, and only the
adjacent pairs are reindexed. Neither texts nor words are shuffled.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    segment_positions,
    iter_text_blocks,
    iter_text_slices,
    unpack_binary,
)
from offerprep.llm.documents import document_id, sanitized_text
from offerprep.llm.tokenizing import (
    WORD_BLOCK_BYTES,
    TokenBlock,
    encode_distinct_words,
    ids_type,
)

# Pre-tokenization pattern of the 50,000-token byte-level vocabularies. Merges never cross its word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_BYTES = 256 << 10
_POSITION_BATCH_SIZE = 1 << 18
_NO_TOKEN = -1


class BytePairCodec:
    """BPE encoder and decoder that matches tiktoken, given the same ranks and no special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.vocabulary_size = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self.vocabulary_size)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = _MergeTable(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _characters_unknown_to_tiktoken()

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = [
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[TokenBlock]:
        blocks = map(self._split_block, iter_text_blocks(batches, WORD_BLOCK_BYTES))
        return encode_distinct_words(blocks, self._encode_words)

    def decode(self, block: TokenBlock) -> pa.Array:
        """The bytes of each text. An id that is not in the vocabulary is an error."""
        in_range = (block.ids >= 0) & (block.ids < self.vocabulary_size)
        tokens = self._tokens.take(pa.array(block.ids, mask=~in_range))
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary.")
        token_bytes, token_offsets = unpack_binary(tokens, "u1")
        return pack_binary(token_bytes, token_offsets[block.offsets], "u1")

    def _split_block(self, texts: pa.Array) -> pa.ListArray:
        parts = (
            map(self._split, chunk.to_pylist())
            for chunk in iter_text_slices(texts, _SPLIT_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(part, pa.list_(pa.string())) for part in parts]
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join("\ufffd" if char in self._too_new else char for char in text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_words(self, words: pa.Array) -> TokenBlock:
        word_bytes, offsets = unpack_binary(words, "u1")
        tokens = self._byte_ids[word_bytes]
        # An in-vocabulary word is encoded as a single token, even if no merge sequence produces it.
        vocab_ids = (
            pc.index_in(words.cast(pa.binary()), self._tokens)
            .fill_null(_NO_TOKEN)
            .to_numpy()
        )
        tokens[np.repeat(vocab_ids >= 0, np.diff(offsets))] = _NO_TOKEN
        tokens[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        merged = _MergeState(self._merges, tokens, offsets).run()
        token_positions = np.flatnonzero(merged != _NO_TOKEN)
        return TokenBlock(
            merged[token_positions], np.searchsorted(token_positions, offsets)
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids``. Null or empty text yields no ids.

    ``packed`` returns the ids as one binary value of little-endian 32-bit integers instead of an
    array. ``decoded`` adds a column with the decoded bytes. Texts are not truncated, duplicate rows
    are each encoded, empty input gives empty output, and extra columns may have any name.
    """
    names = ["n_tokens", "ids", "decoded"] if decoded else ["n_tokens", "ids"]
    fields = ", ".join(map(" ".join, zip(names, ["long", ids_type(packed), "binary"])))

    @F.arrow_udf(f"struct<{fields}>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in codec.encode(batches):
            columns = [
                pa.array(np.diff(block.offsets), pa.int64()),
                block.as_column(packed),
            ]
            yield pa.StructArray.from_arrays(
                [*columns, codec.decode(block)] if decoded else columns, names
            )

    return docs.select(document_id(), encode(sanitized_text()).alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_ids(ids: Column, codec: BytePairCodec) -> Column:
    """Decode an array of token ids to bytes. Null arrays and null elements produce no bytes."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        return codec.decode(
            TokenBlock(id_lists.flatten().to_numpy(), sizes_to_offsets(sizes))
        )

    return decode(F.array_compact(ids))


class _MergeTable:
    """Maps each token to the pair of tokens that is merged to produce it.

    Rank files do not list merge pairs. However, a token can only be built by the same merges as
    when its bytes are encoded in isolation, so its pair is the final merge of that encoding.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pairs = {
            rank: pair
            for token, rank in ranks.items()
            if (pair := self._last_pair(token, ranks))
        }
        # Tokens that are inputs to a merge with a lower rank. Empty if the vocabulary is in training order.
        self.out_of_order = {
            part for rank, pair in self.pairs.items() for part in pair if part > rank
        }
        table = sorted(
            (left << 32 | right, rank) for rank, (left, right) in self.pairs.items()
        )
        self._keys, self._ranks = np.array([*table, (2**63 - 1, _NO_TOKEN)]).T.copy()

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_TOKEN)

    @staticmethod
    def _last_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            candidates = [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]
            if not candidates:
                return None
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


class _MergeState:
    """Stores words as doubly linked lists of tokens, with an inverted index from merge rank to positions.

    An extra sentinel position, which holds no token, is linked to both ends of every word.
    """

    def __init__(
        self, merges: _MergeTable, tokens: np.ndarray, offsets: np.ndarray
    ) -> None:
        sentinel = len(tokens)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._merges, self._offsets = merges, offsets
        self._tokens = np.append(tokens, np.int32(_NO_TOKEN))
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = sentinel
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        for start in range(0, sentinel, _POSITION_BATCH_SIZE):
            self._index_pairs(positions[start : start + _POSITION_BATCH_SIZE])

    def run(self) -> np.ndarray:
        tokens = self._tokens
        prev_pos = self._before
        next_pos = self._after
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            left, right = self._merges.pairs[rank]
            candidates = np.concatenate(self._index.pop(rank))
            matches = candidates[
                (tokens[candidates] == left) & (tokens[next_pos[candidates]] == right)
            ]
            if not len(matches):
                continue
            if rank in self._merges.out_of_order:
                matches = self._first_in_each_word(np.unique(matches))
            elif left == right:
                matches = self._without_overlaps(np.unique(matches))
            right_positions = next_pos[matches]
            tokens[matches], tokens[right_positions] = rank, _NO_TOKEN
            next_pos[matches] = next_pos[right_positions]
            prev_pos[next_pos[matches]] = matches
            self._index_pairs(np.concatenate([prev_pos[matches], matches]))
        return tokens[:-1]

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks_of(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NO_TOKEN)
        if not len(mergeable):
            return
        positions_by_rank = positions[mergeable[np.argsort(ranks[mergeable])]]
        unique_ranks, counts = np.unique(ranks[mergeable], return_counts=True)
        for rank, (start, stop) in zip(
            unique_ranks.tolist(), pairwise(accumulate(counts.tolist(), initial=0))
        ):
            if rank not in self._index:
                heapq.heappush(self._waiting, rank)
            self._index.setdefault(rank, []).append(positions_by_rank[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical tokens by keeping every other pair from the left."""
        run_starts = np.flatnonzero(self._after[positions[:-1]] != positions[1:]) + 1
        return positions[
            segment_positions(np.diff(run_starts, prepend=0, append=len(positions))) % 2
            == 0
        ]

    def _first_in_each_word(self, positions: np.ndarray) -> np.ndarray:
        """Return each word's first match and requeue the rest, as this merge may enable a higher-priority one."""
        is_first = (
            np.diff(np.searchsorted(self._offsets, positions, "right"), prepend=0) > 0
        )
        self._index_pairs(positions[~is_first])
        return positions[is_first]


def _characters_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and numbers that are newer than tiktoken's Unicode version, which it splits as symbols."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    alphanumerics = "".join(regex.findall(f"{pattern}+", all_chars))
    encoding = tiktoken.Encoding(
        "letters", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumerics) - frozenset(
        bytes(encoding.encode_ordinary(alphanumerics)).decode()
    )
