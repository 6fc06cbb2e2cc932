"""Tests for URL rule matching, and for host reputation against a closed-form solution. All hosts are fictional."""

import random
from collections import Counter

import numpy as np
import pytest

from tallymart.llm import queries
from tallymart.llm.url_filter import (
    PropagationConfig,
    host_links,
    classify_urls,
    reputation,
)
from tests.llm.support import with_conflicting_columns
from tests.support import frame, sorted_lines

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def make_html_links(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_applies_longest_matching_rule_and_preserves_edge_case_rows(spark):
    cases = [
        (
            1,
            "https://Blog.EXAMPLE.org/es/A?x=/y#z",
            "blog.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        (
            2,
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        (3, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (4, "http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (
            5,
            "http://plain.org?to=http://example.com/de/",
            "plain.org",
            "",
            None,
            "allow",
        ),
        (6, "http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (7, "http://É.test/a\nb", "É.test", "/a\nb", None, "allow"),
        (8, "example.org/es/", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        *[(9, "ftp://tie.test#top", "tie.test", "", "tie.test", "block")] * 2,
    ]
    edge_case_rules = [
        ("TIE.test", None, "allow"),
        ("tie.test", "", "block"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, [(*case[:2], None) for case in cases])
    )
    classified_df = classify_urls(
        pages_df, frame(spark, RULES_SCHEMA, [*queries.URL_RULES, *edge_case_rules])
    )
    assert Counter(row[:5] for row in classified_df.collect()) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_distrust_depends_on_outbound_not_inbound_links(spark):
    html_by_host = {
        "good.test": make_html_links("news.test"),
        "news.test": make_html_links("farm.test"),
        "bad.test": make_html_links("victim.test"),
        "farm.test": "filler " * 100_000 + make_html_links("BAD.test", "farm.test"),
        "feeder.test": make_html_links("bad.test"),
        "second.test": make_html_links("feeder.test"),
        "victim.test": "",
    }
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(1, f"https://{host}/", html) for host, html in html_by_host.items()],
    )
    classified_df = classify_urls(
        pages_df, frame(spark, RULES_SCHEMA, "good.test,/,allow\nbad.test,/,block")
    )
    assert sorted_lines(classified_df.where("verdict = 'block'").select("host")) == [
        "bad.test",
        "feeder.test",
        "second.test",
    ]
    assert sorted_lines(classified_df.where("distrust = 0").select("host")) == [
        "victim.test"
    ]


def test_extracts_links_only_from_anchor_tags_with_a_host(spark):
    html = """<A HREF='//a.test'> <a\nhref = http://b.test?q> <a href="/own"> <a href="mailto:x@c.test">
        <link href="https://d.test/"> <a data-href="https://e.test/"> <article href="https://f.test/">"""
    pages_df = frame(
        spark, PAGES_SCHEMA, [(1, "http://x.test/", html), (2, None, html)]
    )
    assert sorted_lines(host_links(pages_df)) == ["x.test,a.test", "x.test,b.test"]


def test_reputation_solves_the_pagerank_equations(spark):
    rng, hosts = random.Random(0), range(30)
    edges = [
        (rng.choice(hosts), rng.choice([0, *rng.choices(hosts, k=2)]))
        for _ in range(80)
    ]
    seeds = np.zeros((30, 2))
    seeds[[1, 2, 3], [0, 0, 1]] = 1, 0.5, 1
    reputation_df = reputation(
        frame(
            spark,
            "host string, target string",
            [(str(host), str(target)) for host, target in edges],
        ),
        frame(
            spark,
            "host string, trust double, distrust double",
            [(str(host), *seeds[host]) for host in hosts],
        ),
        PropagationConfig(damping=0.4, tolerance=1e-5),
    )
    actual = np.zeros((30, 2))
    adjacency = np.zeros((30, 30))
    for host, *scores in reputation_df.collect():
        actual[int(host)] = scores
    for host, target in edges:
        adjacency[host, target] = host != target
    for score_index, matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, 0.6 * seeds[:, score_index]
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=1e-4)


def test_reputation_converges_on_graph_without_dangling_nodes(spark):
    cycle_df = frame(
        spark,
        "host string, target string",
        [(str(host), str((host + 1) % 30)) for host in range(30)],
    )
    scores = reputation(
        cycle_df,
        frame(spark, "host string, trust double, distrust double", [("0", 1.0, 1.0)]),
    ).collect()
    expected = {hops: 0.15 * 0.85**hops / (1 - 0.85**30) for hops in range(30)}
    assert {int(row.host): row.trust for row in scores} == pytest.approx(
        expected, abs=1e-4
    )
    assert {-int(row.host) % 30: row.distrust for row in scores} == pytest.approx(
        expected, abs=1e-4
    )
    assert sum(row.trust for row in scores) == pytest.approx(1, abs=1e-4)


def test_subdomains_share_reputation_only_when_domain_links_enabled(spark):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        "1,http://a.spam.test/,\n2,http://b.spam.test/,\n3,http://other.test/,",
    )
    rules_df = frame(spark, RULES_SCHEMA, "a.spam.test,/,block")
    for domain_links, blocked_ids in [(False, ["1"]), (True, ["1", "2"])]:
        classified_df = classify_urls(
            pages_df, rules_df, PropagationConfig(rounds=2, domain_links=domain_links)
        )
        assert (
            sorted_lines(classified_df.where("verdict = 'block'").select("page_id"))
            == blocked_ids
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(frame(spark, PAGES_SCHEMA), frame(spark, RULES_SCHEMA)).collect()
        == []
    )


def test_classifies_every_sample_page_with_default_rules(spark, sample_tables):
    classified_pages = queries.url_verdicts(spark, sample_tables).collect()
    assert (
        len(classified_pages)
        == spark.read.parquet(f"{sample_tables}/pages.parquet").count()
    )
    for page in classified_pages:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(path)
        ]
        reputation_verdict = (
            "block" if page.distrust > 0.6 * (page.trust + page.distrust) else "allow"
        )
        assert (page.rule, page.verdict) == max(
            matching_rules, default=(0, None, reputation_verdict)
        )[1:]
