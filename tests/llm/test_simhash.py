import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from offerprep.llm.anchors import (
    CODE_BITS,
    assign_tiles,
    find_near_duplicate_edges,
    replicate_to_anchors,
)
from offerprep.llm.queries import near_duplicates
from offerprep.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    smallest_id,
    read_document_rows,
    words,
)
from tests.tables import collect_sorted_rows


def reference_fingerprint(text):
    doc_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(doc_words[start : start + 3])
        for start in range(max(len(doc_words) - 2, bool(doc_words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(merged := components[left] | components[right], merged)
        )
    return components


def brute_force_components(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def reference_simhash_clusters(rows):
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    components = brute_force_components([value for _, value in fingerprints])
    return [
        (
            doc_id,
            fingerprint,
            smallest_id(
                i for i, value in fingerprints if value in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


def collect_unsigned_rows(df):
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_sorted_rows(df)
    )


def test_sample_corpus_matches_brute_force_reference(spark, small_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in reference_simhash_clusters(
            read_document_rows(small_dir)
        )
    ]
    assert collect_sorted_rows(near_duplicates(spark, small_dir)) == sort_rows(expected)
    assert any(doc_id != component for doc_id, _, component in expected)


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    assert collect_unsigned_rows(find_near_duplicate_groups(odd_docs)) == sort_rows(
        reference_simhash_clusters(EDGE_CASE_ROWS)
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (i,) for i in (None, -(2**63), 1, 4, 5, 5, 6, 7, 2**63 - 1)
    ]


def test_handles_empty_input(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )


def test_finds_large_near_duplicate_group_with_small_tiles(spark):
    rows = [(n, f"{generate_text(0, 300)} {generate_text(n, 12)}") for n in range(150)]
    expected = sort_rows(reference_simhash_clusters(rows))
    assert (
        len({row[1] for row in expected}) > 50
        and sum(row[2] == 0 for row in expected) > 100
    )
    assert (
        collect_unsigned_rows(
            find_near_duplicate_groups(documents(spark, rows), tile_side=8)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(1, 512), (3, 512), (3, 2), (4, 512), (4, 1)]
)
def test_anchor_edges_produce_same_components_as_brute_force(
    spark, distance, tile_side
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(250):
        fingerprint = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(fingerprint - 2**63)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
        ),
        distance,
        tile_side,
    )
    assert find_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == brute_force_components(fingerprints, distance)


def test_fingerprint_is_replicated_to_codewords_within_two_bits_and_assigned_to_nearest(
    spark,
):
    def is_codeword(word):
        return not any(
            sum(word >> bit & (bit + 1) >> parity_bit & 1 for bit in range(CODE_BITS))
            % 2
            for parity_bit in range(5)
        )

    fingerprint = 0x1234_5678
    hamming_ball = {
        fingerprint ^ sum(1 << bit for bit in bits)
        for count in range(3)
        for bits in combinations(range(31), count)
    }
    replicas_df = replicate_to_anchors(
        spark.createDataFrame([(fingerprint,)], "fingerprint long"), 3
    ).filter(f"anchor < {2**CODE_BITS}")
    assert collect_sorted_rows(replicas_df.filter("NOT resident"), "anchor") == sorted(
        (word,) for word in hamming_ball if is_codeword(word)
    )
    [(nearest_anchor,)] = collect_sorted_rows(replicas_df.filter("resident"), "anchor")
    assert (
        is_codeword(nearest_anchor) and (nearest_anchor ^ fingerprint).bit_count() <= 1
    )


def test_skewed_anchor_limits_comparisons_of_unrelated_fingerprints(spark):
    same_low_bits_df = spark.range(3_000).selectExpr(
        "shiftleft(xxhash64(id), 32) AS fingerprint"
    )
    tiles = assign_tiles(replicate_to_anchors(same_low_bits_df, 3), 3, 512).groupBy(
        "tile"
    )
    comparisons_df = tiles.agg(
        F.expr("count_if(resident) * count_if(NOT resident) AS pairs")
    ).agg(F.sum("pairs"))
    assert comparisons_df.first()[0] < 3_000**2 / 50
