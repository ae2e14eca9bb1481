import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
import regex

from offerprep.definitions import build_query
from offerprep.operators import graph
from offerprep.operators.similarity import find_best_matches, find_similar_sets
from offerprep.products.matching import match_uncoded_lines
from offerprep.storage import folders
from tests.comparison import run_sql
from tests.plans import sum_plan_metric
from tests.tables import collect_sorted_rows, write_tables


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left | right) or 1)


def generate_skewed_sets(
    rng: random.Random, count: int, max_size: int
) -> list[set[int]]:
    return [
        set(
            rng.choices(
                range(40), [1 / (n + 1) for n in range(40)], k=rng.randint(1, max_size)
            )
        )
        for _ in range(count)
    ]


def test_finds_connected_components_of_long_chains_and_stars(spark):
    shuffled = random.Random(0).sample(range(1_000, 1_400), 400)
    pairs = [
        *pairwise(range(-5, 300)),
        *pairwise(shuffled),
        *[(9_999, leaf) for leaf in range(5_000, 5_500)] * 2,
    ]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high long, low long"
    )
    components = [range(-5, 300), range(1_000, 1_400), [*range(5_000, 5_500), 9_999]]
    assert collect_sorted_rows(graph.find_component_roots(edges)) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


@pytest.mark.parametrize(
    ("size", "small_links"), [(24, 5), (24, 1_000), (2_000, 10_000)]
)
def test_finds_nearest_seed_in_ring_with_two_seeds(spark, size, small_links):
    def get_distance_and_seed(node: int, seed: int) -> tuple[int, str]:
        return min((node - seed) % size, (seed - node) % size), f"n{seed:04}"

    ring = [
        (f"n{node:04}", hub) for hub in range(size) for node in (hub, (hub + 1) % size)
    ]
    disconnected_links = [
        ("apart", -1),
        ("also apart", -1),
        ("pair", -2),
        ("partner", -2),
    ]
    links = spark.createDataFrame(ring + disconnected_links, "node string, hub long")
    seeds = spark.createDataFrame(
        [("n0004",), ("n0000",), ("n0000",), ("pair",), ("unlinked",)], "node string"
    )
    assert collect_sorted_rows(graph.find_nearest_seeds(links, seeds, small_links)) == [
        *[
            (
                f"n{node:04}",
                *min(get_distance_and_seed(node, 0), get_distance_and_seed(node, 4)),
            )
            for node in range(size)
        ],
        ("pair", 0, "pair"),
        ("partner", 1, "pair"),
        ("unlinked", 0, "unlinked"),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(4, 5)])
def test_similar_sets_match_brute_force(spark, threshold):
    sets = generate_skewed_sets(random.Random(1), 150, 60)
    sets += sets[:5] * 2
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (left_id, right_id, len(left & right), jaccard(left, right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if len(left & right) >= threshold * len(left | right)
    ]
    assert (
        collect_sorted_rows(
            find_similar_sets(
                spark.createDataFrame(rows, "set_id long, member long"), threshold
            )
        )
        == expected
    )


def assert_best_matches(matches: dict, texts: dict, targets: dict) -> None:
    best_scores = {
        key: max(jaccard(tokens, target) for target in targets.values())
        for key, tokens in texts.items()
    }
    assert matches and {key: match[1] for key, match in matches.items()} == {
        key: score for key, score in best_scores.items() if score >= 0.5
    }
    assert all(
        jaccard(texts[key], targets[target]) == similarity
        for key, (target, similarity) in matches.items()
    )


def test_finds_best_matches_with_small_skewed_vocabulary(spark):
    rng = random.Random(2)
    texts, targets = (
        dict(
            enumerate(
                {str(n) for n in tokens}
                for tokens in generate_skewed_sets(rng, 300, 12)
            )
        )
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame(
            [(key, list(tokens)) for key, tokens in side.items()],
            "id long, tokens array<string>",
        )
        for side in (texts, targets)
    ]
    assert_best_matches(
        {
            key: match
            for key, *match in collect_sorted_rows(find_best_matches(*dfs, 0.5))
        },
        texts,
        targets,
    )


def test_uncoded_lines_match_most_similar_catalog_row(spark, data_dir):
    def tokenize(text):
        return set(regex.findall(r"\p{L}+|[0-9]+", (text or "").lower()))

    uncoded_sql = f"FROM offer_lines ANTI JOIN ({build_query('filter_valid_barcodes')}) USING (offer_id, row_pos)"
    texts = {
        (row["offer_id"], row["row_pos"]): tokenize(row["description"])
        for row in run_sql(uncoded_sql, data_dir).to_pylist()
    }
    catalog = run_sql(build_query("load_catalog"), data_dir).to_pylist()
    targets = {
        (row["catalog_row"], row["barcode"]): tokenize(row["sku"])
        for row in catalog
        if row["barcode"]
    }
    assert_best_matches(
        {
            row[:2]: (row[2:4], row[4])
            for row in collect_sorted_rows(match_uncoded_lines(spark, data_dir))
        },
        texts,
        targets,
    )


def test_matching_avoids_broadcast_regardless_of_size_estimate(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1g"})
    saved_dfs = []
    original_save_table = folders.save_table

    def record_and_save(df, path):
        saved_dfs.append(df)
        return original_save_table(df, path)

    monkeypatch.setattr(folders, "save_table", record_and_save)
    input_dir = write_tables(
        tmp_path,
        offer_files=[(1,)],
        offer_lines=[
            (1, 1, None, "Rose Alba 50ML"),
            (1, 2, "none", "Brio Noir"),
            (1, 3, None, "Corvo Oud 50ml"),
        ],
        catalog_listings=[
            (7, "4000000000011", "A1", "ALBA ROSE 50 ML"),
            (8, "4000000000028", "A2", "BRIO NOIR 9 ML"),
        ],
    )
    matches = match_uncoded_lines(spark, input_dir)
    assert collect_sorted_rows(matches) == [
        (1, 1, 7, 4000000000011, 1.0),
        (1, 2, 8, 4000000000028, 0.5),
    ]
    assert saved_dfs and not any(
        sum_plan_metric(df, "BroadcastExchangeExec", "dataSize")
        for df in [*saved_dfs, matches]
    )
