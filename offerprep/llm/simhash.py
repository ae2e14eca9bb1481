"""Near-duplicate detection: connected components of SimHash fingerprints within a small Hamming distance."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.anchors import TILE_SIZE, find_near_duplicate_edges
from offerprep.llm.arrays import iter_text_blocks
from offerprep.llm.documents import (
    deduplicate_by_key,
    doc_id_sort_key,
    row_struct,
    sanitized_text,
)
from offerprep.operators.graph import find_component_roots
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import broadcast_if_small
from offerprep.session import apply_default_settings
from offerprep.storage.folders import materialize, materialize_with_metrics

SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the text's shingles.

    Shingles are space-joined words with A-Z lowercased, weighted by frequency. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            yield pa.array(
                [
                    _compute_simhash(content, shingle_words)
                    for content in texts.to_pylist()
                ],
                pa.int64(),
            )

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id in its component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and no edge is missed. Null and
    empty texts are matched like any other. A group whose doc_ids are all null has a null component_id. Long
    texts are hashed in full, duplicate rows share a group, empty input gives an empty result, and
    extra columns may have any name.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance, tile_side)
    return grouped.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the one with the smallest ``doc_id``, nulls last."""
    identity_stats = (
        _with_representatives(docs, shingle_words, max_distance, tile_side)
        .groupBy("identity")
        .agg(
            F.expr("bool_or(identity = leader) AS leads"), F.expr("count(*) AS copies")
        )
    )
    duplicates, metrics = materialize_with_metrics(
        identity_stats.filter("NOT leads OR copies > 1").hint("rebalance"),
        leaders=F.count_if("leads"),
    )
    rows = docs.select(_row_identity(), row_struct())
    deduplicated = rows.join(
        broadcast_if_small(duplicates), "identity", "left_anti"
    ).select("row")
    if metrics["leaders"]:
        tied = rows.join(
            broadcast_if_small(duplicates.filter("leads")), "identity", "left_semi"
        )
        deduplicated = deduplicated.union(deduplicate_by_key(tied, "identity"))
    return deduplicated.select("row.*")


def _row_identity() -> Column:
    return doc_id_sort_key(F.xxhash64("text")).alias("identity")


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_side: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and ``leader``, the smallest identity in its group."""
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "Shingles have at least one word, and max_distance lies between 0 and 7."
        )
    apply_default_settings(docs.sparkSession)
    rows = materialize(
        docs.select(
            _row_identity(),
            fingerprint(sanitized_text(), shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints so each is a single node in the search, however many rows share it.
    nodes = materialize(
        rows.groupBy("fingerprint").agg(F.expr("min(identity) AS first"))
    )
    roots = find_component_roots(
        materialize(find_near_duplicate_edges(nodes, max_distance, tile_side))
    )
    components = nodes.join(
        roots.withColumnRenamed("high", "fingerprint"), "fingerprint", "left"
    ).selectExpr("fingerprint", "first", "coalesce(low, fingerprint) AS root")
    leaders = components.groupBy("root").agg(F.expr("min(first) AS leader"))
    return skew_join(
        rows,
        skew_join(components, leaders, "root").select("fingerprint", "leader"),
        "fingerprint",
    )


def _compute_simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little").tobytes(), "little", signed=True
    )
