"""Tests for URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from spatewatch.llm import queries, statements, url_filter
from spatewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm import made_up
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_tables_equal, collect_by_key

pytestmark = pytest.mark.usefixtures("without_python_workers")


def create_linked_pages_df(spark, links):
    html_by_url = {
        url: "".join(f'<a href="https://{host}/">x</a>' for host in hosts)
        for url, hosts in links.items()
    }
    return spark.createDataFrame(
        made_up.table(
            [(page_id, *page) for page_id, page in enumerate(html_by_url.items())],
            made_up.PAGE_SCHEMA,
        )
    )


def test_rule_verdicts_match_reference_sql(spark, corpus):
    classified_df = queries.url_verdicts(spark, corpus)
    rule_matches_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS ruling"
    )
    assert_tables_equal(
        rule_matches_df.toArrow(),
        run_reference_sql(statements.URL_RULE_MATCHES, corpus),
    )
    assert {row.verdict for row in classified_df.collect()} <= {ALLOW, BLOCK}


def test_host_links_extracts_only_anchors_to_external_hosts(spark):
    html = (
        """<a href="/local"><a href="http://own.test/"><A class=x HREF = 'HTTPS://One.test?q'><a\nhref=//two.test>
        <a href="mailto:me@no.test"><link href="http://no.test/"><a data-href="http://no.test/"><a href="//one.test/b">
        <!-- <a href="http://no.test/"> --><script>'<a href="http://no.test/">'</script>"""
        + "<a " * 50_000
    )
    pages = made_up.table(
        [(1, "http://OWN.test/", html), (2, None, html), (3, "http://x.test/", None)],
        made_up.PAGE_SCHEMA,
    )
    links_df = host_links(spark.createDataFrame(pages))
    assert sorted(links_df.collect()) == [
        ("own.test", "one.test"),
        ("own.test", "two.test"),
    ]


@pytest.mark.parametrize("way", ["configure", "as_if_large"])
def test_host_reputation_matches_exact_pagerank_solution(
    spark, request, monkeypatch, way
):
    request.getfixturevalue(way)
    monkeypatch.setattr(url_filter, "LINKS_PER_ROW", 4)
    has_link = np.random.default_rng(0).random((30, 30)) < 0.08
    has_link[0, 5:], has_link[5:, 3], has_link[29] = True, True, False
    links = pa.table(
        [indices.astype(str) for indices in np.nonzero(has_link)], ["host", "linked"]
    )
    seeds = pa.table(
        {"host": ["0", "1", "1", "3"], "verdict": [ALLOW, ALLOW, ALLOW, BLOCK]}
    )
    actual = collect_by_key(
        compute_host_reputation(
            *map(spark.createDataFrame, (links, seeds)), PropagationConfig(0.3, 1e-4)
        ),
        "host",
    )
    for score_col, adjacency, seed_hosts in (
        ("trust", has_link, [0, 1]),
        ("distrust", has_link.T, [3]),
    ):
        transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True).clip(min=1)
        expected = np.linalg.solve(
            np.eye(30) - 0.3 * transition_matrix.T, np.isin(np.arange(30), seed_hosts)
        )
        assert [
            actual.get(str(host), {score_col: 0})[score_col] for host in range(30)
        ] == pytest.approx(expected, abs=2e-4)


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    links = {
        "http://spam.test/": ["victim.test"],
        "http://farm.test/": ["spam.test"],
        "http://farm.test/open/": [],
        "http://feeder.test/": ["farm.test"],
        "http://victim.test/": [],
        "http://library.test/": ["critic.test"],
        "http://critic.test/": ["spam.test"],
        "http://alone.test/": [],
        "http://fan.test/": ["listed.test"],
    }
    rules = [
        UrlRule(BLOCK, "spam.test"),
        UrlRule(ALLOW, "library.test"),
        UrlRule(ALLOW, "farm.test", "/open/"),
    ]
    blocklist_df = spark.createDataFrame(
        pa.table({"host": ["listed.test"], "verdict": [BLOCK]})
    )
    classified_df = classify_urls(
        with_conflicting_columns(create_linked_pages_df(spark, links)),
        rules,
        blocklist_df,
    )
    blocked_urls = {
        f"{row.host}{row.path}"
        for row in classified_df.collect()
        if row.verdict == BLOCK
    }
    assert blocked_urls == {"spam.test/", "farm.test/", "feeder.test/", "fan.test/"}


@pytest.mark.parametrize(
    ("rules", "verdict"),
    [([], ALLOW), ([UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "test", "/a/")], BLOCK)],
)
def test_allows_by_default_and_blocks_when_rules_tie(spark, rules, verdict):
    assert (
        classify_urls(create_linked_pages_df(spark, {"http://a.test/a/": []}), rules)
        .first()
        .verdict
        == verdict
    )


@pytest.mark.parametrize("verdict", [ALLOW, BLOCK])
def test_unlinked_seeds_do_not_affect_verdicts(spark, verdict):
    links = {"http://feeder.test/": ["farm.test"], "http://farm.test/": ["spam.test"]}
    if verdict == ALLOW:
        links = {
            "http://library.test/": ["shelf.test"],
            "http://shelf.test/": ["book.test"],
            "http://book.test/": [],
        }
    pages_df = create_linked_pages_df(spark, links)
    rules = [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "library.test")]
    blocklist_df = spark.createDataFrame(
        pa.table({"host": ["spam.test"], "verdict": [BLOCK]})
    )
    unlinked_df = spark.range(5000).selectExpr(
        "concat(id, '.test') AS host", f"'{verdict}' AS verdict"
    )
    baseline, actual = (
        collect_by_key(classify_urls(pages_df, rules, seeds_df), "host")
        for seeds_df in (blocklist_df, blocklist_df.union(unlinked_df))
    )
    assert actual == baseline
    two_hop_row = actual["book.test" if verdict == ALLOW else "feeder.test"]
    assert (two_hop_row["verdict"], two_hop_row["trust"] + two_hop_row["distrust"]) == (
        verdict,
        pytest.approx(0.85**2),
    )
