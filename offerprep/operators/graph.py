"""Searches in a graph of distinct links (``node``, ``hub``), in which nodes with a common hub are neighbours.

No step pairs up the nodes of a hub, so a hub may have any number of them.
"""

import sys
from collections import defaultdict, deque

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join, stack
from offerprep.operators.tuning import broadcast_if_small, get_shuffle_partition_count
from offerprep.storage.folders import materialize, materialize_with_metrics, release

# Tasks carry this module's functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL_COMPONENT_LINKS = 50_000
_LEVELS_PER_TABLE = 32
_LINKS_PER_VISITED_NODE = 10


def with_connected_components(links: DataFrame) -> DataFrame:
    """Add to each link its node's smallest hub, ``anchor``, and the smallest hub connected to it, ``component``."""
    anchors = links.groupBy("node").agg(F.expr("min(hub) AS anchor"))
    anchored = materialize(skew_join(links, anchors, "node"))
    # Tying each hub of a node to the smallest connects as much as tying them all in pairs.
    roots = find_component_roots(
        anchored.filter("hub > anchor").selectExpr("hub AS high", "anchor AS low")
    )
    rooted = skew_join(
        anchored, roots.withColumnRenamed("high", "anchor"), "anchor", "left"
    )
    return rooted.selectExpr(
        "node", "hub", "anchor", "coalesce(low, anchor) AS component"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """From edges (``high``, ``low``) with high above low, tie each vertex straight to the smallest it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of
    iterations grows with the logarithm of the longest chain. The smallest vertices get no row.
    """

    def lowest_neighbours(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("high").agg(F.expr("min(low) AS lowest"))

    moving, earlier = True, []
    while moving:
        onward = lowest_neighbours(edges).withColumnRenamed("high", "low")
        shortened = skew_join(edges, onward, "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        gathered = skew_join(
            shortened, lowest_neighbours(shortened), "high"
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        merged = gathered.groupBy("high", "low").agg(F.expr("bool_or(moved) AS moved"))
        merged, measured = materialize_with_metrics(merged, moving=F.bool_or("moved"))
        release(*earlier)
        edges = merged.drop("moved")
        moving = measured["moving"]
        earlier = [merged]
    return edges


def find_nearest_seeds(
    links: DataFrame, seeds: DataFrame, small_links: int = SMALL_COMPONENT_LINKS
) -> DataFrame:
    """Each reachable ``node`` with its ``hops`` from the nearest ``seed``, the smallest of equally near ones.

    Components of at most ``small_links`` links are shared out among the tasks and searched there,
    so a long thin chain costs no more than a short one. Larger ones are searched by joins.
    """
    seeds = materialize(
        seeds.selectExpr("node", "0 AS hops", "node AS seed").distinct()
    )
    marked = skew_join(
        with_connected_components(links), seeds.select("node", "seed"), "node", "left"
    )
    seeded = marked.groupBy("component").agg(
        F.expr("count(*) AS size"), F.expr("count(seed) AS seeds")
    )
    is_small = F.col("size") <= small_links
    reachable, measured = materialize_with_metrics(
        skew_join(marked, seeded.filter("seeds > 0"), "component"),
        small=F.count_if(is_small),
        total=F.count("*"),
    )

    blocks = max(
        get_shuffle_partition_count(links.sparkSession),
        measured["small"] // small_links,
    )
    in_blocks = reachable.filter(is_small).withColumn(
        "block", F.pmod(F.xxhash64("component"), blocks)
    )
    found = stack(
        seeds, in_blocks.groupBy("block").applyInArrow(_local_bfs, seeds.schema)
    )
    if measured["small"] == measured["total"]:
        return found
    large = reachable.filter(~is_small).select("node", "hub")
    return stack(
        found, _distributed_bfs(large, seeds, measured["total"] - measured["small"])
    )


def _local_bfs(links: pa.Table) -> pa.Table:
    """Breadth-first search from the seeds in order, so that the smallest is the first to arrive anywhere."""
    hubs, nodes = defaultdict(list), defaultdict(list)
    for node, hub in zip(links["node"].to_pylist(), links["hub"].to_pylist()):
        hubs[node].append(hub)
        nodes[hub].append(node)
    seen = set(links["seed"].drop_null().to_pylist())
    queue = deque((seed, 0, seed) for seed in sorted(seen))
    found = []
    while queue:
        node, hops, seed = queue.popleft()
        for neighbour in {
            other for hub in hubs[node] for other in nodes.pop(hub, ())
        } - seen:
            seen.add(neighbour)
            queue.append((neighbour, hops + 1, seed))
            found.append({"node": neighbour, "hops": hops + 1, "seed": seed})
    node_type = links["node"].type
    return pa.Table.from_pylist(
        found, pa.schema({"node": node_type, "hops": pa.int32(), "seed": node_type})
    )


def _distributed_bfs(links: DataFrame, seeds: DataFrame, link_count: int) -> DataFrame:
    """Breadth-first search with one iteration per hop, each of which follows only the newest level's links.

    Levels too large to broadcast make the links shuffle, so after those the spent links are dropped.
    """
    done = []
    recent = [seeds]
    hops = 0
    spent_nodes = 0
    while True:
        hops += 1
        onward = skew_join(links, broadcast_if_small(recent[-1]), "node")
        hubs = materialize(onward.groupBy("hub").agg(F.expr("min(seed) AS seed")))
        reached = skew_join(links, broadcast_if_small(hubs), "hub").select(
            "node", F.lit(hops).alias("hops"), "seed"
        )
        # A level's neighbours lie in that level, the one before it or the next.
        nearest = (
            stack(reached, *recent)
            .groupBy("node")
            .agg(F.expr("min(hops) AS hops"), F.expr("min(seed) AS seed"))
        )
        level, measured = materialize_with_metrics(
            nearest.filter(F.col("hops") == hops), nodes=F.count("*")
        )
        release(hubs)
        if not measured["nodes"]:
            release(links)
            return stack(*done, *recent).filter("hops > 0")
        if spent_nodes * _LINKS_PER_VISITED_NODE > link_count:
            unspent = skew_join(links, stack(*done, *recent), "node", "left_anti")
            (links, left), before = (
                materialize_with_metrics(unspent, links=F.count("*")),
                links,
            )
            release(before)
            link_count, spent_nodes = left["links"], 0
        done = done + recent[:-1]
        recent = [recent[-1], level]
        spent_nodes = spent_nodes + measured["nodes"]
        if len(done) == _LEVELS_PER_TABLE:
            done, merged = [seeds, materialize(stack(*done[1:]))], done[1:]
            release(*merged)
