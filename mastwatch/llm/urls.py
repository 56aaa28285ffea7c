"""Rule-based and link-graph URL filtering, implemented entirely with Spark SQL expressions.

Trust propagates forward along links from trusted hosts (TrustRank), and distrust propagates backward from blocked
hosts (Anti-TrustRank). Both are computed with personalised PageRank.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
)

from mastwatch.llm.frames import join_lookup, temp_column_name, settle
from mastwatch.llm.pagerank import personalised_pagerank

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for propagating trust and distrust through the link graph.

    Each seed starts with a score of 1, and a host's score times `damping` is split across its links. Iteration stops
    once the total error over all hosts is below `tolerance`, for both trust and distrust. A host is blocked if it is
    a blocked seed, or if its distrust is at least `threshold` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.05

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError("Needs 0 <= damping < 1 and a positive tolerance.")


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return _ascii_lower(coalesce(regexp_extract(url, _URL_PATTERN, 1), lit("")))


def extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the distinct host-level links (`source`, `target`) found in `pages`, excluding self-links."""
    targets = array_distinct(
        regexp_extract_all(col(html_column), lit(_HREF_HOST_PATTERN), 1)
    )
    links = pages.select(
        extract_host(col(url_column)).alias("source"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def label_seed_hosts(
    hosts: DataFrame, rules: Sequence[UrlRule], domain_list: DataFrame
) -> DataFrame:
    """Return the `verdict` of each `host` that matches `domain_list` or, failing that, a host-wide rule.

    Nothing is inferred from the wording of a host name. `domain_list` has `host` and `verdict` columns and can be
    arbitrarily large. An entry also matches its subdomains. The longest match takes precedence, and a host listed as
    both allowed and blocked is blocked.
    """
    hosts = settle(hosts.select("host").dropna().distinct())
    entries = settle(
        domain_list.select(_ascii_lower(col("host")).alias("domain"), "verdict")
        .dropna()
        .distinct()
    )
    max_labels = entries.agg(F.max(_label_count("domain"))).first()[0] or 1
    label_counts = explode(
        sequence(lit(1), least(_label_count("host"), lit(max_labels)))
    ).alias("labels")
    suffixes = hosts.select("host", label_counts).selectExpr(
        "host", "substring_index(host, '.', -labels) AS domain"
    )
    matches = suffixes.join(entries, "domain")
    longest_matches = matches.groupBy("host").agg(
        F.max(struct(length("domain"), "verdict"))["verdict"].alias("verdict")
    )
    rule_verdict = _longest_matching_rule(
        [rule for rule in rules if rule.path in ("", "/")], col("host"), lit("/")
    )["verdict"]
    labelled = hosts.join(longest_matches, "host", "left").select(
        "host", coalesce("verdict", rule_verdict).alias("verdict")
    )
    return labelled.filter(isnotnull("verdict"))


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust`, `distrust` and `blocked` for every `host` reachable from a seed.

    Duplicate rows and rows with nulls are ignored.
    """
    links = settle(links.select("source", "target").dropna().distinct())
    edges = links.select(lit(ALLOW), "source", "target").union(
        links.select(lit(BLOCK), "target", "source")
    )
    seeds = seeds.select("verdict", "host").dropna().distinct()
    ranks = personalised_pagerank(edges, seeds, config.damping, config.tolerance)

    def sum_ranks(verdict: str) -> Column:
        return F.sum(when(col("walk") == verdict, col("rank")).otherwise(0.0))

    is_distrusted = (sum_ranks(BLOCK) >= config.threshold) & (
        sum_ranks(BLOCK) > sum_ranks(ALLOW)
    )
    is_blocked = bool_or(col("is_seed") & (col("walk") == BLOCK)) | is_distrusted
    return ranks.groupBy(col("node").alias("host")).agg(
        sum_ranks(ALLOW).alias("trust"),
        sum_ranks(BLOCK).alias("distrust"),
        is_blocked.alias("blocked"),
    )


def classify_urls(
    df: DataFrame, rules: Sequence[UrlRule], scores: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust`, using `scores` from `compute_host_scores`.

    The longest matching rule sets the verdict, with ties going to the first rule. If no rule matches, the host's
    scores decide, and a host without scores is allowed. A URL that is null or has no `://` gets an empty host and
    path, and long URLs are not truncated. Duplicate rows are preserved, other columns pass through unless an added
    column overwrites them, and empty input produces empty output.
    """
    url = col(url_column).cast("string")
    scores_column = temp_column_name()
    parsed = df.withColumns({"host": extract_host(url), "path": extract_path(url)})
    score_lookup = scores.select(
        "host", struct("trust", "distrust", "blocked").alias(scores_column)
    )
    scored = join_lookup(parsed, col("host"), score_lookup, spread_by=col("path"))
    rule = _longest_matching_rule(rules, col("host"), col("path"))
    host_scores = col(scores_column)
    new_columns = {
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"], when(host_scores["blocked"], BLOCK).otherwise(ALLOW)
        ),
        "trust": coalesce(host_scores["trust"], lit(0.0)),
        "distrust": coalesce(host_scores["distrust"], lit(0.0)),
    }
    return scored.withColumns(new_columns).drop(scores_column)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _label_count(column_name: str) -> Column:
    return regexp_count(column_name, lit(r"\.")) + 1


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
