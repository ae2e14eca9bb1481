"""Tests for URL filtering and host reputation. All hosts and labels are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerprep.llm import host_reputation
from offerprep.llm.host_reputation import (
    beta_lower_bound,
    compute_host_reputations,
    label_correlation,
)
from offerprep.llm.queries import URL_RULES, page_outcomes, url_verdicts
from offerprep.llm.url_filter import UrlFilter, build_rule_table
from offerprep.storage import folders
from tests.llm.corpus import sort_rows
from tests.tables import read_table, collect_sorted_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://.",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/#x",
    "http://notexample.com/en/",
    "http://com/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://ÉCOLE.net/fr/\n?a#b",
    "x?u=ftp://b.net/es/://c.com/",
    "http://" + "a." * 50_000 + "net/es/" + "p" * 100_000,
    "HTTP://WWW.Example.COM/en/a",
    "http://[::1]:8/",
]
# (bad pages, labelled pages) per host, covering good domains, one bad domain, and an entirely bad suffix.
HOST_LABEL_COUNTS = {
    **{
        f"h{host}.good{domain}.org": (host % 3, 20)
        for domain in range(60)
        for host in range(3)
    },
    **{f"shop{domain}.co.uk": (1, 20) for domain in range(40)},
    **{f"h{host}.farm.co.uk": (18 + host % 3, 20) for host in range(12)},
    **{f"www.d{domain}.test": (39, 40) for domain in range(200)},
}


def reference_url_filter(page_id, url, rules=URL_RULES):
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path, host = re.split("[?#]", after_scheme[len(host) :])[0], re.sub(
        "[A-Z]", lambda match: match[0].lower(), host
    )
    matching_rules = []
    for verdict, rule in map(str.split, rules):
        domain, _, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            matching_rules.append(((len(rule), len(domain)), rule, verdict))
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_outcomes_df(spark, counts):
    """Build one labelled row per page from a mapping of host to (bad pages, total pages)."""
    rows = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def make_site_counts_df(spark, rows):
    return spark.createDataFrame(rows, "site string, labelled long, bad long")


def test_query_matches_reference_without_python_udfs(spark, sample_dir, monkeypatch):
    plans, save_table = [], folders.save_table

    def capture_plan_and_save(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save_table(df, path)

    monkeypatch.setattr(folders, "save_table", capture_plan_and_save)
    result_df = folders.materialize(url_verdicts(spark, sample_dir))
    expected = [
        reference_url_filter(page["page_id"], page["url"])
        for page in read_table(sample_dir, "pages")
    ]
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|ExistingRDD|Cartesian|NestedLoop|html:", "".join(plans)
    )


@pytest.mark.parametrize("carried", [32, 0])
def test_edge_case_rows_without_labels_match_reference(spark, carried):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (4, EDGE_CASE_URLS[4]),
        (None, EDGE_CASE_URLS[8]),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string")
    pages_df = pages_df.withColumns(
        {
            name: F.lit(name)
            for name in ("host", "path", "tag", "rules", "verdict", "a.b")
        }
    )
    url_filter = UrlFilter(
        pages_df,
        make_outcomes_df(spark, {}),
        build_rule_table(spark, URL_RULES),
        max_carried_rules=carried,
    )
    expected = sort_rows(reference_url_filter(*row) for row in rows)
    assert (
        collect_sorted_rows(url_filter.report().drop("bad_rate", "lower_bound"))
        == expected
    )
    assert url_filter.allowed().dtypes == pages_df.dtypes
    assert collect_sorted_rows(url_filter.allowed(), "page_id") == [
        row[:1] for row in expected if row[4] == "allow"
    ]


def test_domain_with_thousands_of_rules_matches_reference_with_bounded_rule_arrays(
    spark,
):
    rules = [
        f"{'allow' if n % 3 else 'block'} big.test/{n}" for n in range(0, 9_000, 2)
    ]
    rules += [
        "block big.test/8",
        "block test/",
        "allow a.big.test/1",
        "block test/4444444",
        "allow big.test/é😀",
    ]
    paths = [*range(0, 50_000, 97), 8, 1_002, 44_444_440, "", "é😀x"]
    urls = [
        f"http://{host}/{path}"
        for host in ("big.test", "a.big.test", "notbig.test")
        for path in paths
    ]
    url_filter = UrlFilter(
        make_pages_df(spark, urls),
        make_outcomes_df(spark, {}),
        build_rule_table(spark, rules),
    )
    assert collect_sorted_rows(url_filter.report().drop("bad_rate", "lower_bound")) == [
        reference_url_filter(*row, rules) for row in enumerate(urls)
    ]
    assert url_filter._hosts.agg(F.max(F.size("rules"))).first()[0] == 3


def test_accepts_empty_inputs_and_rejects_invalid_rules(spark):
    outcomes_df = make_outcomes_df(spark, {"a.test": (1, 2)})
    assert (
        UrlFilter(make_pages_df(spark, []), outcomes_df, build_rule_table(spark, []))
        .report()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="2 rules"):
        UrlFilter(
            make_pages_df(spark, []),
            outcomes_df,
            build_rule_table(spark, ["deny a.test/", "a.test", "block a.test"]),
        )


def assert_verdicts(spark, outcomes_df, rules, expected):
    report_df = UrlFilter(
        make_pages_df(spark, expected), outcomes_df, build_rule_table(spark, rules)
    ).report()
    assert (
        dict(
            zip(
                expected,
                [
                    row[1]
                    for row in collect_sorted_rows(report_df, "page_id", "verdict")
                ],
            )
        )
        == expected
    )


def test_hosts_with_few_labels_shrink_toward_domain_and_suffix_priors(spark):
    duplicates_df = spark.createDataFrame(
        [(f"https://unlucky.good0.org/0?{n}", True) for n in range(500)], ["url", "bad"]
    )
    assert_verdicts(
        spark,
        make_outcomes_df(
            spark, HOST_LABEL_COUNTS | {"unlucky.good0.org": (2, 2)}
        ).union(duplicates_df),
        [],
        {
            "http://unlucky.good0.org/": "allow",
            "http://new.good1.org/": "allow",
            "http://new.farm.co.uk/": "block",
            "http://neighbour.co.uk/": "allow",
            "http://unseen.test/": "block",
            "http://unseen.invalid/": "allow",
        },
    )


def test_many_labels_outweigh_prior_and_rules_override_both(spark):
    outcomes_df = make_outcomes_df(
        spark,
        HOST_LABEL_COUNTS
        | {"hacked.good1.org": (280, 300), "honest.farm.co.uk": (3, 300)},
    )
    assert_verdicts(
        spark,
        outcomes_df,
        ["allow hacked.good1.org/about", "allow org/ads/", "block ORG/ads/"],
        {
            "http://hacked.good1.org/": "block",
            "http://me@HACKED.good1.org.:8080/": "block",
            "http://hacked.good1.org/about/": "allow",
            "http://new.good1.org/": "allow",
            "http://new.good1.org/ads/": "block",
            "http://honest.farm.co.uk/": "allow",
        },
    )


def test_hosts_map_to_registered_domain_and_suffix(spark):
    expected = [
        ("", "", ""),
        ("10.0.0.1", "10.0.0.1", "(address)"),
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.b.example.com", "example.com", "com"),
        ("a.me.pages.test", "me.pages.test", "pages.test"),
        ("disco.uk", "disco.uk", "uk"),
        ("localhost", "localhost", "localhost"),
    ]
    reputations_df = compute_host_reputations(
        make_site_counts_df(spark, [(site, 0, 0) for site, *_ in expected]),
        0.95,
        ["pages.test"],
    )
    assert collect_sorted_rows(reputations_df, "site", "domain", "suffix") == expected


def test_posteriors_match_recursive_reference(spark, monkeypatch):
    monkeypatch.setattr(host_reputation, "label_correlation", lambda *_: 0.2)
    counts = {
        "a.x.com": (10, 9),
        "b.x.com": (3, 0),
        "c.x.com": (0, 0),
        "a.y.com": (500, 20),
        "a.z.org": (1, 1),
    }
    children = defaultdict(set)
    for site in counts:
        while site:
            children[site.partition(".")[2]].add(site)
            site = site.partition(".")[2]

    def effective_counts(node):
        node_counts = (
            np.array(counts[node])
            if node in counts
            else sum(map(effective_counts, children[node]))
        )
        return node_counts / (1 + (node_counts[0] - 1) * 0.2)

    def prior(node):
        parent = node.partition(".")[2]
        pseudo_counts = (prior(parent) if parent else np.array([2, 1])) + sum(
            map(effective_counts, children[parent] - {node})
        )
        return pseudo_counts * 0.8 / (1 + 0.2 * pseudo_counts[0])

    expected = [
        (prior(site)[1] + bad) / (prior(site)[0] + total)
        for site, (total, bad) in sorted(counts.items())
    ]
    reputations_df = compute_host_reputations(
        make_site_counts_df(
            spark, [(site, *site_counts) for site, site_counts in counts.items()]
        )
    )
    assert [
        rate for _, rate in collect_sorted_rows(reputations_df, "site", "bad_rate")
    ] == pytest.approx(expected)


def test_shrinkage_recovers_true_rates_with_calibrated_bounds(spark):
    rng = np.random.default_rng(0)
    domain_means = rng.beta(2, 4, 300)
    rates = {
        f"h{h}.d{d}.test": rng.beta(9 * mean, 9 - 9 * mean)
        for d, mean in enumerate(domain_means)
        for h in range(10)
    }
    sample_sizes = dict(zip(rates, rng.integers(1, 12, len(rates)).tolist()))
    rows = [
        (site, sample_sizes[site], int(rng.binomial(sample_sizes[site], rate)))
        for site, rate in rates.items()
    ]
    reputations_df = compute_host_reputations(make_site_counts_df(spark, rows))
    assert label_correlation(reputations_df, ["domain"]) == pytest.approx(0.1, abs=0.02)

    sites, *columns = zip(
        *collect_sorted_rows(
            reputations_df, "site", "labelled", "bad", "bad_rate", "lower_bound"
        )
    )
    true_rates, labelled, bad, shrunk_rates, lower_bounds = map(
        np.array, (list(map(rates.get, sites)), *columns)
    )
    assert np.mean((shrunk_rates - true_rates) ** 2) < 0.4 * np.mean(
        (bad / labelled - true_rates) ** 2
    )
    assert np.mean(true_rates > lower_bounds) == pytest.approx(0.95, abs=0.02)


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (alpha, beta)
        for alpha in (0.05, 0.5, 1.0, 3.0, 40.0, 900.0)
        for beta in (0.5, 1.0, 7.0, 300.0)
    ]
    bounds_df = spark.createDataFrame(shapes, ["alpha", "beta"]).withColumn(
        "bound", beta_lower_bound(F.col("alpha"), F.col("beta"), 0.95)
    )
    rng = np.random.default_rng(0)
    for alpha, beta, bound in collect_sorted_rows(bounds_df):
        error = abs(bound - np.quantile(rng.beta(alpha, beta, 1_000_000), 0.05))
        assert error < (0.01 if min(alpha, beta) >= 1 else 0.02)


def test_pages_inherit_labels_by_doc_id_in_url(spark):
    pages_df = make_pages_df(
        spark,
        [
            "x://h/en/1",
            "x://h/2/?p=1",
            "x://h/3.html#1",
            "x://h/4",
            "x://h/5",
            "x://h/a1",
            None,
        ],
    )
    label_rows = [(1, 1, 0), (2, 1, 1), (3, 1, None), (4, None, None), (None, 0, 1)]
    outcomes_df = page_outcomes(
        pages_df,
        spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int"),
    )
    assert dict(collect_sorted_rows(outcomes_df)) == {
        "x://h/en/1": False,
        "x://h/2/?p=1": True,
        "x://h/3.html#1": False,
        "x://h/4": None,
    }
