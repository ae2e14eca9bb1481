"""URL filtering using only DataFrame functions: apply explicit rules, then fall back to host reputation.

Rules and reputations are resolved once per distinct host and attached to pages in a single join
on host, in which skewed hosts are split. For domains with many rules, such as page-level
blocklists, rules are not inlined as an array. They are matched by a join on path prefix instead.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import string_array_literal
from offerprep.llm.documents import row_struct
from offerprep.llm.host_reputation import compute_host_reputations, normalize_host
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.tuning import broadcast_if_small
from offerprep.session import apply_default_settings
from offerprep.storage.folders import materialize

ALLOW, BLOCK = "allow", "block"
_URL_KEY = ["host", "path"]


def build_rule_table(spark: SparkSession, rules: Iterable[str]) -> DataFrame:
    """Parse rules such as 'block example.com/ads/' into ``verdict``, ``host`` and ``path`` columns."""
    raw_rules = spark.range(1, numPartitions=1).select(
        F.explode(string_array_literal(rules)).alias("rule")
    )
    return raw_rules.select(
        *[
            F.regexp_extract("rule", r"^(\S*) +([^/]*)(.*)", group).alias(name)
            for group, name in enumerate(("verdict", "host", "path"), start=1)
        ]
    )


def parse_host_and_path() -> list[Column]:
    """Extract the ASCII-lowercased host and the path from ``url``. Both are empty if it is null or has no '://'."""
    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


class UrlFilter:
    """Allow or block each row of ``pages``, which must have ``page_id`` and ``url`` columns.

    labels: labelled pages with ``url`` and ``bad``; they need not appear in ``pages``. Labels are
        deduplicated by host and path, counting as bad if any duplicate is bad. Null labels are ignored.
    rules: ``verdict``, ``host`` and ``path``, as returned by ``build_rule_table``. A rule matches by path prefix
        on its host and all subdomains. The longest rule takes precedence, then the longer host, then 'block'.
    max_carried_rules: the maximum number of rules per domain to inline with its pages. Larger rule
        sets are matched by a join. This setting never changes a verdict.

    A page with no matching rule is blocked if its host's bad-page rate exceeds ``max_bad_rate`` at the
    given confidence level, so without labels all such pages are allowed. URLs that are null, empty or
    lack '://' share the empty host. Long URLs are not truncated, duplicate rows get the same verdict,
    empty input produces empty output, and extra columns may have any name.
    """

    def __init__(
        self,
        pages: DataFrame,
        labels: DataFrame,
        rules: DataFrame,
        max_bad_rate: float = 0.5,
        confidence: float = 0.95,
        public_suffixes: Sequence[str] = (),
        max_carried_rules: int = 32,
    ) -> None:
        apply_default_settings(pages.sparkSession)
        self._pages = pages
        self._max_bad_rate = max_bad_rate
        hosts = materialize(pages.select(parse_host_and_path()[0]).distinct())
        candidate_rules, self._listed = _collect_candidate_rules(
            pages, hosts, rules, max_carried_rules
        )

        url_labels = labels.groupBy(*parse_host_and_path()).agg(
            F.bool_or(F.col("bad").cast("boolean")).alias("bad")
        )
        label_counts = (
            stack(hosts, url_labels)
            .groupBy(normalize_host(F.col("host")).alias("site"))
            .agg(F.expr("count(bad) AS labelled"), F.expr("count_if(bad) AS bad"))
        )
        self.reputations = materialize(
            compute_host_reputations(label_counts, confidence, public_suffixes)
        )
        hosts_with_rules = hosts.join(candidate_rules, "host", "left").withColumn(
            "site", normalize_host(F.col("host"))
        )
        scored_hosts = skew_join(hosts_with_rules, self.reputations, "site")
        self._hosts = materialize(
            scored_hosts.select("host", "rules", "bad_rate", "lower_bound")
        )

    def report(self) -> DataFrame:
        """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

        The host's ``bad_rate`` and ``lower_bound`` are included even if they did not determine the verdict.
        """
        return self._verdicts(F.col("page_id")).withColumnRenamed("tag", "page_id")

    def allowed(self) -> DataFrame:
        """Return the rows that are not blocked, with all their original columns."""
        return (
            self._verdicts(row_struct())
            .filter(F.col("verdict") == ALLOW)
            .select("tag.*")
        )

    def _verdicts(self, passthrough_col: Column) -> DataFrame:
        pages = self._pages.select(passthrough_col.alias("tag"), *parse_host_and_path())
        best_rule = F.expr(
            "array_max(filter(rules, rule -> startswith(path, rule.path)))"
        )
        if self._listed is not None:
            pages = pages.join(broadcast_if_small(self._listed), _URL_KEY, "left")
            best_rule = F.greatest(best_rule, "listed")
        reputation_verdict = F.when(
            F.col("lower_bound") > self._max_bad_rate, BLOCK
        ).otherwise(ALLOW)
        return (
            pages.join(broadcast_if_small(self._hosts), "host", "left")
            .withColumn("winner", best_rule)
            .select(
                "tag",
                "host",
                "path",
                F.concat("winner.host", "winner.path").alias("rule"),
                F.coalesce("winner.verdict", reputation_verdict).alias("verdict"),
                "bad_rate",
                "lower_bound",
            )
        )


def _collect_candidate_rules(
    pages: DataFrame, hosts: DataFrame, rules: DataFrame, max_carried_rules: int
) -> tuple[DataFrame, DataFrame | None]:
    """Collect the ``rules`` of each host and its parent domains, as structs whose maximum takes precedence.

    Domains over ``max_carried_rules`` are excluded. If any exist, a second DataFrame holds their best rule per URL.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = host.isNotNull() & F.coalesce(
        F.col("verdict").isin(ALLOW, BLOCK), F.lit(False)
    )
    domain_stats = rules.groupBy(host.alias("ending")).agg(
        (F.count("*") > max_carried_rules).alias("is_crowded"),
        F.count_if(~is_valid).alias("unsound"),
    )
    max_depth, invalid_count, has_large_domains = domain_stats.selectExpr(
        "max(size(split(ending, '[.]')))", "sum(unsound)", "bool_or(is_crowded)"
    ).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} rules lack a host, or have a verdict other than {ALLOW!r} and {BLOCK!r}."
        )
    precedence = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        host.alias("host"),
        path.alias("path"),
    )
    suffixes = F.array(
        *[
            F.substring_index("host", ".", -depth)
            for depth in range(1, (max_depth or 1) + 1)
        ]
    )
    host_suffixes = hosts.select(
        "host", F.explode(F.array_distinct(suffixes)).alias("ending")
    )
    domain_rules = rules.select(host.alias("ending"), precedence.alias("rule"))
    url_rules = None
    if has_large_domains:
        large_domains = broadcast_if_small(
            materialize(domain_stats.filter("is_crowded").select("ending"))
        )
        url_rules = materialize(
            _match_best_rule_by_url(
                pages,
                host_suffixes,
                materialize(domain_rules.join(large_domains, "ending", "left_semi")),
            )
        )
        domain_rules = domain_rules.join(large_domains, "ending", "left_anti")
    return (
        host_suffixes.join(domain_rules, "ending")
        .groupBy("host")
        .agg(F.collect_set("rule").alias("rules")),
        url_rules,
    )


def _match_best_rule_by_url(
    pages: DataFrame, host_suffixes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find the best rule for each URL with an equi-join on path prefix.

    Each URL yields one prefix per distinct rule path length in its domain, so only matching rules are joined.
    """
    prefix_lengths = rules.groupBy("ending").agg(
        F.collect_set(F.length("rule.path")).alias("lengths")
    )
    matched_hosts = broadcast_if_small(
        materialize(skew_join(host_suffixes, prefix_lengths, "ending"))
    )
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    urls = pages.select(*parse_host_and_path()).join(matched_hosts, "host")
    url_prefixes = urls.selectExpr(
        *_URL_KEY, "ending", f"explode({prefixes_expr}) AS start"
    )
    rules_by_prefix = rules.groupBy("ending", F.expr("rule.path AS start")).agg(
        F.expr("max(rule) AS rule")
    )
    return (
        skew_join(url_prefixes, rules_by_prefix, ["ending", "start"])
        .groupBy(*_URL_KEY)
        .agg(F.max("rule").alias("listed"))
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
