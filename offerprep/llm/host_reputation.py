"""Estimate each host's bad-page rate with hierarchical empirical Bayes, using only DataFrame functions.

A host's rate has a beta prior centred on its registered domain's rate, the domain's on its public
suffix's rate, and the suffix's on the global rate. The prior strength at each level is estimated
from the labels. A host with many labels therefore stays close to its observed rate, while one with
few or none shrinks towards related hosts.
"""

import re
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join
from offerprep.storage.folders import materialize

# Second-level labels under which many countries register domains, as in co.uk and com.au.
SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
# Placeholder suffix for hosts that are IP addresses.
NUMERIC_SUFFIX = "(address)"

# Intraclass label correlation assumed in the absence of data. Equivalent to a prior strength of 19 pages.
_DEFAULT_CORRELATION = 0.05
# Equivalent to prior strengths from 999 pages down to 1.
_CORRELATION_RANGE = (0.001, 0.5)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def compute_host_reputations(
    label_counts_df: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Compute the posterior of each ``site`` from its ``labelled`` and ``bad`` page counts, which may be 0.

    Adds ``domain``, ``suffix``, the ``prior_rate`` estimated from related sites, the posterior
    mean ``bad_rate``, and the ``lower_bound`` that the rate exceeds with the given confidence.
    ``public_suffixes`` lists additional domains whose subdomains belong to different owners.
    """
    suffix_pattern = "|".join(
        [
            *map(re.escape, public_suffixes),
            rf"(?:{'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}",
            "[^.]*+",
        ]
    )
    is_ip_address = F.col("site").rlike(r"^(\[|[0-9.]++\z)")
    with_suffix_df = label_counts_df.withColumn(
        "suffix", F.regexp_extract("site", rf"(?:^|\.)({suffix_pattern})\z", 1)
    )
    registered_domain = F.expr(
        "substring_index(site, '.', -1 - size(split(suffix, '[.]')))"
    )
    sites_df = materialize(
        with_suffix_df.withColumns(
            {
                "domain": F.when(is_ip_address, F.col("site")).otherwise(
                    registered_domain
                ),
                "suffix": F.when(is_ip_address, NUMERIC_SUFFIX).otherwise(
                    F.col("suffix")
                ),
            }
        )
    )
    alpha = F.col("alpha")
    strength = F.col("strength")
    return _with_posteriors(sites_df, ["domain", "suffix"]).select(
        "site",
        "domain",
        "suffix",
        "labelled",
        "bad",
        "prior_rate",
        (alpha / strength).alias("bad_rate"),
        beta_lower_bound(alpha, strength - alpha, confidence).alias("lower_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the lower bound of Beta(alpha, beta) at a confidence above 0.5, using Paulson's approximation (1942).

    The error is up to 0.02 when a shape parameter is 0.5, and under 0.01 from 1 upwards. The
    approximation fails for ``beta`` below 0.5, so it is clamped to 0.5, which only lowers the bound.
    """
    if not 0.5 < confidence < 1:
        raise ValueError(f"confidence must lie between 0.5 and 1, not {confidence}")
    beta = F.greatest(beta, F.lit(0.5))
    z_squared = NormalDist().inv_cdf(confidence) ** 2
    # The cube roots of the two underlying gamma variables are approximately normal, with these variances.
    var_alpha = 1 / (9 * alpha)
    var_beta = 1 / (9 * beta)
    constant, leading = (
        (1 - variance) ** 2 - z_squared * variance for variance in (var_alpha, var_beta)
    )
    cross_term = (1 - var_alpha) * (1 - var_beta)
    odds = (
        alpha
        / beta
        * (constant / (cross_term + F.sqrt(cross_term**2 - leading * constant))) ** 3
    )
    return F.when((alpha > 1 / 9) & (constant > 0), odds / (1 + odds)).otherwise(0.0)


def label_correlation(groups_df: DataFrame, ancestor_cols: list[str]) -> float:
    """Estimate the intraclass correlation of labels, controlling for the parent group, by the method of moments.

    The corresponding beta prior has a strength of ``1 / correlation - 1`` pages. Only parents with
    at least two labelled groups contribute. Groups are weighted following Kleinman (1973), so that
    a few large ones do not dominate the estimate.
    """
    weighted_df = groups_df.filter("labelled > 0").withColumns(
        {
            "weight": F.col("labelled") * _effective_label_weight(_DEFAULT_CORRELATION),
            "rate": F.expr("bad / labelled"),
        }
    )
    parent_stats_df = weighted_df.groupBy(*ancestor_cols).agg(
        F.expr("count(*) AS members"),
        F.expr("sum(weight) AS total"),
        F.expr("sum(weight * rate) / sum(weight) AS mean"),
        F.expr("sum(weight * rate * rate) AS squares"),
        F.expr(
            "sum(weight / labelled) - sum(weight * weight / labelled) / sum(weight) AS if_unrelated"
        ),
        F.expr("sum(weight) - sum(weight * weight) / sum(weight) AS if_identical"),
    )
    variance = "mean * (1 - mean) * total / (total - 1)"
    excess_variance, max_excess = (
        parent_stats_df.filter("members > 1")
        .selectExpr(
            f"coalesce(sum(squares - total * mean * mean - {variance} * if_unrelated), 0)",
            f"coalesce(sum({variance} * (if_identical - if_unrelated)), 0)",
        )
        .first()
    )
    min_corr, max_corr = _CORRELATION_RANGE
    # Round away floating-point differences caused by the summation order across tasks.
    return round(
        min(
            max_corr,
            max(min_corr, (excess_variance + _DEFAULT_CORRELATION) / (max_excess + 1)),
        ),
        9,
    )


def _effective_label_weight(correlation: float) -> Column:
    """Return a group's effective sample size per label (the inverse of the design effect)."""
    return 1 / (1 + (F.col("labelled") - 1) * correlation)


def _with_posteriors(groups_df: DataFrame, ancestor_cols: list[str]) -> DataFrame:
    """Add ``prior_rate`` and the posterior (``alpha`` bad pages out of ``strength``) to materialized groups.

    Correlated labels are down-weighted in the parent, so no single large group dominates its rate. A
    group's prior is its parent's posterior excluding the group's own labels, to avoid double counting.
    """
    correlation = label_correlation(groups_df, ancestor_cols)
    labelled = F.col("labelled")
    bad = F.col("bad")
    weight = _effective_label_weight(correlation)
    parents_df = groups_df.groupBy(*ancestor_cols).agg(
        F.zeroifnull(F.sum(weight * labelled)).alias("labelled"),
        F.zeroifnull(F.sum(weight * bad)).alias("bad"),
    )
    if ancestor_cols:
        posteriors_df = _with_posteriors(materialize(parents_df), ancestor_cols[1:])
        with_parent_df = skew_join(
            groups_df,
            posteriors_df.select(ancestor_cols[0], "alpha", "strength"),
            ancestor_cols[0],
        )
    else:
        totals = parents_df.first()
        with_parent_df = groups_df.withColumns(
            {"alpha": F.lit(1 + totals.bad), "strength": F.lit(2 + totals.labelled)}
        )

    remaining_strength = F.col("strength") - weight * labelled
    prior_rate = (F.col("alpha") - weight * bad) / remaining_strength
    prior_strength = (
        remaining_strength * (1 - correlation) / (1 + remaining_strength * correlation)
    )
    return with_parent_df.withColumns(
        {
            "prior_rate": prior_rate,
            "alpha": prior_strength * prior_rate + bad,
            "strength": prior_strength + labelled,
        }
    )
