"""Hamming-distance similarity join of 64-bit fingerprints, using the anchor points algorithm.

The anchors are the codewords of a covering code, so every point has a home (nearest) anchor within
the covering radius. Replicating a point to every anchor within that radius plus the threshold sends
it to the home anchor of each near duplicate (Afrati et al. 2012, "Fuzzy joins using MapReduce").

Covering all 64 bits needs about 10,000 replicas per fingerprint at a threshold of 3. However, one half
of any pair contains at most half of the differing bits. Instead, 31 bits of each half are covered
by the perfect Hamming code of radius 1, giving 31 replicas on average across 2^27 anchors.
Skewed anchors (all of them, in a very large corpus) are subpartitioned by the other half's bits.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.llm.arrays import sizes_to_offsets, segment_positions, slice_by_size
from offerprep.operators.tuning import broadcast_if_small
from offerprep.storage.folders import materialize

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
TILE_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance``.

    Tasks emit spanning trees over distinct fingerprints, so the edge count stays low even with many near duplicates.
    """
    tiles = assign_tiles(
        replicate_to_anchors(fingerprints, max_distance), max_distance, tile_size
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_edges(batch, max_distance)
            for batch in _rebatch_by_tile(batches)
        )

    return sorted_tiles.mapInArrow(build_edges, "high long, low long").distinct()


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit a probe row per ``fingerprint`` and ``anchor`` in range, plus ``resident`` rows for its two home anchors."""
    flip_masks = F.from_json(
        F.lit(json.dumps(_flip_masks_by_syndrome(COVERING_RADIUS + max_distance // 2))),
        "array<array<long>>",
    )
    parity_masks = [
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> i & 1)
        for i in range(CHECK_BITS)
    ]
    syndrome = " + ".join(
        f"bit_count(point & {mask}L) % 2 * {1 << i}"
        for i, mask in enumerate(parity_masks)
    )
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .selectExpr(
            "*",
            f"shiftrightunsigned(fingerprint, 32 * half) & {2**CODE_BITS - 1}L AS point",
        )
        .select(
            "*", F.posexplode(flip_masks[F.expr(syndrome)]).alias("nearness", "move")
        )
        .selectExpr(
            f"half * {2**CODE_BITS}L + (point ^ move) AS anchor",
            "fingerprint",
            "explode(if(nearness = 0, array(false, true), array(false))) AS resident",
        )
    )


def assign_tiles(replicas: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Assign each replica a ``tile``, the bucket within which resident and probe rows are compared.

    Near duplicates match on at least one of the ``max_distance + 1`` blocks of their other half, so
    an anchor with more than ``tile_size`` probe rows is subpartitioned by block index and value.
    """
    probe_counts = replicas.groupBy("anchor").agg(
        F.expr("count_if(NOT resident) AS visitors")
    )
    skewed_anchors = materialize(
        probe_counts.filter(f"visitors > {tile_size}").hint("rebalance")
    )
    block_bits = 32 // (max_distance + 1)
    other_half_shift = f"if(anchor < {2**CODE_BITS}L, 32, 0)"
    block_keys = ", ".join(
        f"xxhash64(anchor, {block}, shiftright(fingerprint, {other_half_shift} + {block * block_bits}) & {2**block_bits - 1}L)"
        for block in range(max_distance + 1)
    )
    subpartitioned = replicas.join(
        broadcast_if_small(skewed_anchors), "anchor", "left"
    ).selectExpr(
        f"explode(if(visitors IS NULL, array(anchor), array({block_keys}))) AS anchor",
        "fingerprint",
        "resident",
        "visitors",
    )
    return _split_skewed_anchors(subpartitioned, tile_size)


def _flip_masks_by_syndrome(max_flips: int) -> list[list[int]]:
    """List, per syndrome, the XOR masks of at most ``max_flips`` bits that yield a codeword, fewest bits first."""
    masks = [[] for _ in range(CODE_BITS + 1)]
    for num_flips in range(max_flips + 1):
        for bits in combinations(range(CODE_BITS), num_flips):
            masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return masks


def _split_skewed_anchors(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Split anchors that are still skewed, e.g. by many near duplicates, into a resident-by-probe grid of tiles."""
    grid_sizes = (
        replicas.filter("visitors IS NOT NULL")
        .groupBy("anchor")
        .agg(
            F.expr(f"greatest(ceil(count_if(resident) / {tile_size}), 1) AS height"),
            F.expr(f"ceil(count_if(NOT resident) / {tile_size}) AS width"),
        )
    )
    skewed_anchors = materialize(grid_sizes.filter("width > 1").hint("rebalance"))
    with_grid_size = replicas.join(
        broadcast_if_small(skewed_anchors), "anchor", "left"
    ).fillna(1, ["height", "width"])
    salted = with_grid_size.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), height) * width AS row_start",
        "pmod(xxhash64(fingerprint), width) AS column_start",
    ).selectExpr(
        "*",
        "explode(if(resident, sequence(row_start, row_start + width - 1),"
        " sequence(column_start, height * width - 1, width))) AS place",
    )
    # Tile hash collisions only add comparisons; they cannot produce false edges.
    return salted.selectExpr(
        "xxhash64(anchor, place) AS tile", "fingerprint", "resident"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _build_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's probe and resident rows, and link each fingerprint to the smallest in its component."""
    tile_ids = np.unique(batch["tile"].to_numpy(), return_inverse=True)[1]
    fingerprints, vertex_ids = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    is_resident = batch["resident"].to_numpy(zero_copy_only=False)
    residents = vertex_ids[is_resident]
    probes = vertex_ids[~is_resident]
    probe_tiles = tile_ids[~is_resident]
    resident_counts = np.bincount(tile_ids[is_resident], minlength=tile_ids[-1] + 1)
    pair_counts = resident_counts[probe_tiles]
    resident_offsets = sizes_to_offsets(resident_counts)[probe_tiles]

    roots = np.arange(len(fingerprints))
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], pair_counts[chunk])
        right = residents[
            np.repeat(resident_offsets[chunk], pair_counts[chunk])
            + segment_positions(pair_counts[chunk])
        ]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"high": fingerprints[has_parent], "low": fingerprints[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each vertex pair's disjoint sets in place. ``roots`` maps each vertex to the smallest in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots[:] = roots[roots]
