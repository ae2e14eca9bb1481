"""Exact Jaccard similarity joins that avoid comparing all pairs.

Both joins use prefix filtering: set members are sorted by ascending global frequency, so similar
sets must share members in their prefixes. Very common members sort too late to become join keys.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.functions.digests import content_digest
from offerprep.operators.joins import shuffle_join, skew_join, stack
from offerprep.operators.sequences import (
    OrderedGroups,
    first_per_group,
    row_count,
    row_number,
)
from offerprep.operators.tuning import pushdown_barrier
from offerprep.storage.folders import materialize


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all set pairs that meet ``threshold``: ``set_a`` < ``set_b``, ``shared`` and ``similarity``.

    ``members`` must have distinct (``set_id``, ``member``) rows and is read several times. Identical
    sets are deduplicated before the search, so duplicates only increase the output size.
    """
    digests = members.groupBy("set_id").agg(
        F.expr("count(*) AS size"), content_digest("member").alias("digest")
    )
    canonical_ids = digests.groupBy("size", "digest").agg(
        F.expr("min(set_id) AS original")
    )
    id_mapping = materialize(
        skew_join(digests, canonical_ids, ["size", "digest"]).drop("digest")
    )
    canonical_sets = id_mapping.filter("set_id = original")

    similar_pairs = _find_similar_distinct_sets(
        skew_join(members, canonical_sets, "set_id", "left_semi"), threshold
    )
    self_pairs = canonical_sets.selectExpr(
        "set_id AS x", "set_id AS y", "size AS shared", "1D AS similarity"
    )
    with_x = skew_join(
        stack(similar_pairs, self_pairs),
        id_mapping.selectExpr("original AS x", "set_id AS one"),
        "x",
    )
    pairs = skew_join(
        with_x, id_mapping.selectExpr("original AS y", "set_id AS other"), "y"
    )
    return pairs.filter("x != y OR one < other").selectExpr(
        "least(one, other) AS set_a",
        "greatest(one, other) AS set_b",
        "shared",
        "similarity",
    )


def _find_similar_distinct_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similar pairs using prefix filtering with extended prefixes (Wang, Li and Feng, 2012).

    If two sets share n members, the first k are followed by at least n - k members in each set.
    Setting k to a quarter of the required overlap n leaves very few false-positive candidates.
    """
    with_freq = materialize(
        skew_join(members, members.groupBy("member").count(), "member")
    )
    ranked = OrderedGroups(with_freq, ["set_id"], ["count", "member"]).annotate(
        with_freq, place=row_number(), size=row_count()
    )

    def build_ceil_product(size_sql: str, fraction: Fraction) -> str:
        return f"(({size_sql}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"

    def select_prefix(side: str, overlap_ratio: Fraction) -> DataFrame:
        prefix = ranked.filter(
            f"count > 1 AND size - place >= {build_ceil_product('size', overlap_ratio)} * 3 DIV 4"
        )
        return prefix.selectExpr(
            "member",
            f"set_id AS {side}",
            f"size AS {side}_size",
            f"size - place AS {side}_rest",
        )

    min_overlap = build_ceil_product("x_size + y_size", threshold / (1 + threshold))
    candidates = (
        skew_join(
            select_prefix("x", 2 * threshold / (1 + threshold)),
            select_prefix("y", threshold),
            "member",
        )
        .filter(
            f"(x_size < y_size OR x_size = y_size AND x < y) AND x_size >= {min_overlap}"
        )
        .filter(f"least(x_rest, y_rest) >= {min_overlap} * 3 DIV 4")
        .groupBy("x", "y", "x_size", "y_size")
        .count()
        .filter(f"count >= {min_overlap} - {min_overlap} * 3 DIV 4")
    )
    x_members = skew_join(
        with_freq.selectExpr("set_id AS x", "member"), candidates, "x"
    )
    shared_members = skew_join(
        x_members, with_freq.selectExpr("set_id AS y", "member"), ["y", "member"]
    )
    overlaps = shared_members.groupBy("x", "y", "x_size", "y_size").agg(
        F.expr("count(*) AS shared")
    )
    return overlaps.filter(f"shared >= {min_overlap}").selectExpr(
        "x", "y", "shared", "shared / (x_size + y_size - shared) AS similarity"
    )


def find_best_matches(
    queries: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Return each query's most similar ``target`` and its ``similarity``, if it meets ``threshold``.

    Both inputs have an ``id`` and distinct ``tokens``. A query and a target overlap only in the suffixes
    starting at their first shared token. Among targets with the same suffix, the smallest always scores
    best, so only that one is indexed: rare tokens have few targets and common tokens have few suffixes.
    Queries probe with their rarest token first, then only with tokens that could improve the score.
    Queries, targets and their vocabulary may all be large, so none of them is broadcast.
    """
    frequencies = (
        targets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    combined = stack(
        queries.selectExpr("id", "tokens"), targets.selectExpr("id AS target", "tokens")
    )
    exploded = combined.selectExpr(
        "id", "target", "size(tokens) AS size", "explode(tokens) AS token"
    )
    tokens_by_freq = F.expr(
        "sort_array(collect_list(struct(count, token))).token AS tokens"
    )
    with_freq = shuffle_join(exploded, frequencies, "token")
    ordered = materialize(with_freq.groupBy("id", "target", "size").agg(tokens_by_freq))
    suffixes = (
        ordered.selectExpr("*", "posexplode(tokens) AS (place, token)")
        .withColumn("ceiling", F.expr("(size(tokens) - place) / size"))
        .filter(F.col("ceiling") >= threshold)
        .withColumn("tail", F.expr("slice(tokens, place + 1, size)"))
    )
    index_entries = suffixes.filter("target IS NOT NULL").selectExpr(
        "token", "tail AS target_tail", "size AS target_size", "target"
    )
    inverted_index = materialize(
        first_per_group(
            index_entries, ["token", "target_tail"], ["target_size", "target"]
        )
    )

    def score_candidates(probes: DataFrame) -> DataFrame:
        pairs = shuffle_join(probes, inverted_index, "token").withColumn(
            "shared", pushdown_barrier(F.size(F.array_intersect("tail", "target_tail")))
        )
        scored = pairs.selectExpr(
            "id", "target", "shared / (size + target_size - shared) AS similarity"
        )
        return scored.filter(F.col("similarity") >= threshold)

    def select_best(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("id").agg(
            F.expr("min_by(target, struct(-similarity, target)) AS target"),
            F.expr("max(similarity) AS similarity"),
        )

    probes = suffixes.filter("id IS NOT NULL").drop("target")
    first_pass = materialize(select_best(score_candidates(probes.filter("place = 0"))))
    remaining = shuffle_join(
        probes.filter("place > 0"),
        first_pass.selectExpr("id", "similarity AS to_beat"),
        "id",
        "left",
    )
    return select_best(
        first_pass.union(
            score_candidates(remaining.filter("to_beat IS NULL OR ceiling > to_beat"))
        )
    )
