"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from mastwatch.llm.queries import url_verdicts
from mastwatch.llm.settings import BLOCKED_HOSTS, URL_RULES
from mastwatch.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    extract_host_links,
    compute_host_scores,
    classify_urls,
    label_seed_hosts,
)
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, explain_plan, collect_sorted_rows

LINKS = "source string, target string"
SEEDS = "host string, verdict string"


def empty_host_scores(spark):
    return compute_host_scores(make_df(spark, [], LINKS), make_df(spark, [], SEEDS))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/es/#y",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/es/", "example.org", "/es/", "example.org/es/", BLOCK),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://É.com/de/\nx://y/", "É.com", "/de/\nx://y/", "com/de/", BLOCK),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("://com/fr/" + "x" * 200_000, "com", "/fr/" + "x" * 200_000, "com/fr/", ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("example.org/es/", "", None, None)],
    ]
    pages = with_conflicting_columns(
        make_df(spark, enumerate(case[0] for case in cases), "page_id long, url string")
    )
    classified = classify_urls(pages, URL_RULES, empty_host_scores(spark))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert_conflicting_columns_preserved(classified, "host", "rule")
    assert "Python" not in explain_plan(classified) and "Arrow" not in explain_plan(
        classified
    ).replace("Arrow Scan", "")
    assert classify_urls(pages.limit(0), [], empty_host_scores(spark)).collect() == []


def test_host_scores_match_forward_and_reverse_pagerank(spark):
    rng = np.random.default_rng(2)
    adjacency = rng.random((12, 12)) < 0.25
    links = make_df(
        spark,
        [(f"h{a:02}", f"h{b:02}") for a, b in zip(*np.nonzero(adjacency))] * 2
        + [(None, "h00")],
        LINKS,
    )
    seeds = make_df(
        spark,
        [("h00", ALLOW), ("h01", ALLOW), ("h01", ALLOW), ("h02", BLOCK), (None, BLOCK)],
        SEEDS,
    )
    scores = {
        row.host: row
        for row in compute_host_scores(
            links, seeds, PropagationConfig(damping=0.4, tolerance=1e-4)
        ).collect()
    }
    for score_col, edges, seed_nodes in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        transition = 0.4 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - transition.T, np.isin(np.arange(12), seed_nodes)
        )
        assert [
            scores.get(f"h{host:02}", {score_col: 0})[score_col] for host in range(12)
        ] == pytest.approx(expected, abs=1e-3)


def test_distrust_propagates_through_large_link_farm_to_upstream_host(spark):
    farm_hosts = [f"farm{i}.net" for i in range(3000)]
    links = make_df(
        spark,
        [
            link
            for host in farm_hosts
            for link in ((host, "bad.net"), ("feeder.net", host))
        ],
        LINKS,
    )
    scores = compute_host_scores(links, make_df(spark, [("bad.net", BLOCK)], SEEDS))
    assert collect_sorted_rows(scores.where("blocked"), "host", "distrust") == [
        ("bad.net", 1),
        ("feeder.net", pytest.approx(0.85**2)),
    ]


def test_blocks_link_farm_but_allows_host_with_trusted_inlinks(spark):
    pages = [
        (
            "http://library.org/",
            '<a href="https://News.net/x">a</a> <a href="/own">b</a> <a data-href="//no.net">',
        ),
        (
            "http://news.net/",
            "<A class=x HREF='//big-casino.net?y'>c</A><a href=http://news.net/z>",
        ),
        ("http://farm.net/", '<a href="http://big-casino.net">d</a>' * 3),
        ("http://feeder.net/", '<a href="http://farm.net/">e</a>'),
        ("http://big-casino.net/", '<a href="http://victim.net/">f</a>'),
        ("http://victim.net/", None),
        ("http://casinos-history.net/", ""),
        (None, '<a href="http://farm.net/">g</a>'),
    ]
    pages = make_df(spark, pages, "url string, html string")
    links = extract_host_links(pages)
    assert links.count() == 5
    hosts = links.selectExpr("explode(array(source, target)) AS host")
    seeds = label_seed_hosts(
        hosts, URL_RULES, make_df(spark, [("big-casino.net", BLOCK)], SEEDS)
    )
    classified = classify_urls(pages, URL_RULES, compute_host_scores(links, seeds))
    assert collect_sorted_rows(classified.where(f"verdict = '{BLOCK}'"), "host") == [
        ("big-casino.net",),
        ("farm.net",),
        ("feeder.net",),
    ]


def test_seed_labels_use_host_list_and_rules_not_hostname_keywords(spark):
    host_list = [
        ("Bad.NET", BLOCK),
        ("fine.bad.net", ALLOW),
        ("both.org", ALLOW),
        ("both.org", BLOCK),
        (None, BLOCK),
    ]
    expected = {
        "a.b.bad.net": BLOCK,
        "anti-spam.org": ALLOW,
        "bad.net": BLOCK,
        "both.org": BLOCK,
        "x.fine.bad.net": ALLOW,
    }
    non_seeds = [
        "notbad.net",
        "ads.university.edu",
        "onlinecasino.net",
        "",
        None,
        "a." * 50_000,
    ]
    hosts = make_df(
        spark, [(host,) for host in [*expected, *expected, *non_seeds]], "host string"
    )
    assert (
        dict(
            collect_sorted_rows(
                label_seed_hosts(hosts, URL_RULES, make_df(spark, host_list, SEEDS))
            )
        )
        == expected
    )


def test_url_verdicts_match_pagerank_on_linked_pages(spark, tmp_path):
    rng = np.random.default_rng(5)
    hosts = [
        *BLOCKED_HOSTS[:3],
        *(f"library{n}.org" for n in range(3)),
        *(f"site{n}.net" for n in range(54)),
    ]
    adjacency = (rng.random((60, 60)) < 0.018) & ~np.eye(60, dtype=bool)
    adjacency[6:26, 0] = True
    pages = [
        (
            page_id,
            f"https://{host}/page",
            "".join(
                f'<a href="//{hosts[target]}/">x</a>' for target in np.flatnonzero(row)
            ),
        )
        for page_id, (host, row) in enumerate(zip(hosts, adjacency))
    ]
    make_df(spark, pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def reference_pagerank(edges, seed_nodes):
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(60) - transition.T, np.isin(np.arange(60), seed_nodes)
        )

    trust = reference_pagerank(adjacency, [3, 4, 5])
    distrust = reference_pagerank(adjacency.T, [0, 1, 2])
    result = url_verdicts(spark, str(tmp_path)).orderBy("page_id").toPandas()
    assert np.allclose(result[["trust", "distrust"]].T, [trust, distrust], atol=0.005)
    blocked_by_links = (distrust >= 0.05) & (distrust > trust)
    assert (
        list(result.verdict == BLOCK)
        == [True] * 3 + [False] * 3 + list(blocked_by_links[6:])
        and 3 < blocked_by_links.sum() < 40
    )
