"""A compressed set of positions with rank and select, based on Roaring bitmaps (Lemire et al. 2016).

Positions are grouped by their high bits into chunks of 65,536. Each non-empty chunk uses the most
compact of three container types. ``rank`` counts the members below a position, and ``select``
returns the member with a given rank; both are zero-based and vectorized.
"""

from collections.abc import Iterator

import numpy as np

from offerprep.llm.arrays import sizes_to_offsets

CHUNK_SIZE = 1 << 16
_WORD_BITS = 64


class ArrayContainer:
    """Stores a sparse chunk as a sorted array of members."""

    def __init__(self, mask: np.ndarray) -> None:
        self._members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._members, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self._members[ranks]


class BitmapContainer:
    """Stores a dense, scattered chunk as a bitmap, with the cumulative cardinality before each word."""

    def __init__(self, mask: np.ndarray) -> None:
        self._words = np.packbits(mask, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))[:-1].astype(
            np.uint16
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(positions, _WORD_BITS)
        low_mask = (np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = _floor_index(self._before, ranks)
        bits = np.unpackbits(
            self._words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, _WORD_BITS)
        exceeds_rank = (
            bits.cumsum(axis=1, dtype=np.uint8)
            > (ranks - self._before[word_idx])[:, None]
        )
        return word_idx * _WORD_BITS + exceeds_rank.argmax(axis=1)


class RunContainer:
    """Run-length encodes a chunk with few runs as each run's start and the cumulative cardinality before it."""

    def __init__(self, mask: np.ndarray) -> None:
        run_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self._starts = run_bounds[::2].astype(np.uint16)
        self._before = sizes_to_offsets(run_bounds[1::2] - run_bounds[::2]).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run = _floor_index(self._starts, positions).clip(min=0)
        return (self._before[run] + positions - self._starts[run]).clip(
            self._before[run], self._before[run + 1]
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = _floor_index(self._before, ranks)
        return self._starts[run] + ranks - self._before[run]


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """A compressed set of the positions where ``mask`` is true."""

    def __init__(self, mask: np.ndarray) -> None:
        chunks = np.pad(mask, (0, -len(mask) % CHUNK_SIZE)).reshape(-1, CHUNK_SIZE)
        cardinalities = np.array(
            [np.count_nonzero(chunk) for chunk in chunks], np.int64
        )
        self._keys = np.flatnonzero(cardinalities)
        self._before = sizes_to_offsets(cardinalities[self._keys])
        self.containers = [
            _smallest_container(chunks[key], cardinalities[key]) for key in self._keys
        ]

    def __len__(self) -> int:
        return int(self._before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        keys, low_bits = np.divmod(positions, CHUNK_SIZE)
        container_ids = np.searchsorted(self._keys, keys)
        ranks = self._before[container_ids]
        for container_id, indices in _group_indices(container_ids):
            if container_id < len(self._keys):
                in_chunk = indices[keys[indices] == self._keys[container_id]]
                ranks[in_chunk] += self.containers[container_id].rank(
                    low_bits[in_chunk]
                )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each rank, using the cumulative cardinalities to locate its container."""
        container_ids = _floor_index(self._before, ranks)
        positions = self._keys[container_ids] * CHUNK_SIZE
        for container_id, indices in _group_indices(container_ids):
            positions[indices] += self.containers[container_id].select(
                ranks[indices] - self._before[container_id]
            )
        return positions


def _smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    num_runs = np.count_nonzero(mask[1:] > mask[:-1]) + mask[0]
    sizes = {
        ArrayContainer: 2 * cardinality,
        BitmapContainer: 10 * CHUNK_SIZE // _WORD_BITS,
        RunContainer: 6 * num_runs,
    }
    return min(sizes, key=sizes.get)(mask)


def _floor_index(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_array, values, "right") - 1


def _group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs."""
    order = np.argsort(values)
    unique_values, starts = np.unique(values[order], return_index=True)
    return zip(unique_values, np.split(order, starts[1:]))
