"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

# A code must fit in one 32-bit read, of which up to 7 bits belong to preceding codes.
MAX_CODE_LENGTH = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length of each symbol, up to ``max_bits``, or 0 for unused symbols.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_LENGTH} and leave room for {len(used)} codes."
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths

    symbols_by_count = used[np.argsort(counts[used], kind="stable")]
    packages, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        weights = np.concatenate([counts[symbols_by_count], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)

    num_selected = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[symbols_by_count[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are ordered by length, then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        self._in_order = used[np.argsort(lengths[used], kind="stable")].astype(np.int32)
        self._table_cells = 1 << (
            self._width - lengths[self._in_order].astype(np.int64)
        )
        table_offsets = (np.cumsum(self._table_cells) - self._table_cells).astype(
            np.uint64
        )
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[self._in_order] = table_offsets << np.uint64(
            64 - self._width
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table that maps each pattern of ``_width`` bits to its first symbol."""
        return np.repeat(self._in_order, self._table_cells)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bytes, most significant bit first, and the starting bit offset of each block."""
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("A symbol has no code.")
        if not len(symbols):
            return b"", np.empty(0, np.int64)
        bit_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        shifted_codes = self._left_aligned[symbols] >> (bit_offsets & 31).view(
            np.uint64
        )
        # A code spans at most two consecutive 32-bit words.
        word_starts = np.searchsorted(
            bit_offsets, np.arange(0, bit_offsets[-1] + 1, 32)
        )
        word_pairs = np.bitwise_or.reduceat(shifted_codes, word_starts)
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        num_bytes = (int(bit_offsets[-1]) + int(lengths[-1]) + 7) // 8
        return (
            words.astype(">u4").tobytes()[:num_bytes],
            bit_offsets[::block_size].copy(),
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Return the first ``count`` symbols of the blocks at the given bit offsets, decoding blocks in lockstep."""
        windows = np.ndarray(
            len(payload) + 1, ">u4", payload + bytes(4), strides=1
        ).astype(np.uint32)
        positions = block_offsets.astype(np.int64)
        symbols = np.empty((min(block_size, count), len(positions)), np.int32)
        for row in symbols:
            bits = windows.take(positions >> 3, mode="clip") >> (
                32 - self._width - (positions & 7)
            )
            row[:] = self._table[bits & ((1 << self._width) - 1)]
            positions += self.lengths[row]
        return symbols.T.ravel()[:count]
