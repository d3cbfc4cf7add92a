"""Tests for URL rules, and for link-based host scores against an exact PageRank solution."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.urls import compute_host_scores, classify_urls
from tallyhouse.sources.literals import create_small_df
from tests.support import assert_same_rows, data_dir, collect_tuples


def make_pages_df(spark, rows):
    df = create_small_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: lit(0) for name in ("host", "verdict", "linked", "trust")}
    )


def make_seeds_df(spark, *rows):
    return create_small_df(spark, rows, "host string, verdict string")


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs are fictitious.
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://bare.net#/en/", "bare.net", "", None, "allow"),
        ("http://port.net:80/", "port.net:80", "/", None, "allow"),
        (
            "x://example.com/de/a://b\nc",
            "example.com",
            "/de/a://b\nc",
            "example.com/de/",
            "block",
        ),
        ("://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("http://free-casino.org/fr/", "free-casino.org", "/fr/", "org/fr/", "allow"),
        ("http://free-casino.org/en/", "free-casino.org", "/en/", None, "block"),
        ("example.net/en/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    classified_df = classify_urls(
        make_pages_df(spark, [(None, case[0], None) for case in cases]),
        queries.URL_RULES,
    )
    actual = collect_tuples(classified_df.select("host", "path", "rule", "verdict"))
    assert_same_rows(actual, [case[1:] for case in cases])


def test_classifies_hosts_by_link_graph(spark):
    blocked_link = '<a href="http://bad.test/">'
    html_by_host = {
        "good": '<a href="https://news.test">',
        "news": blocked_link,
        "farm": "<p>" * 50_000 + "<A class=x HREF = '//BAD.test?x'>" * 3,
        "feeder": "<a\nhref=http://farm.test/page>",
        "bad": '<a href="http://victim.test/"> <a href="http://bad.test/own">',
        "victim": '<a href="/bad.test">',
        "quoting": f"<!-- {blocked_link} --><script>'{blocked_link}'</script><a data-href='//bad.test'>",
    }
    rows = [
        (n, f"http://{name}.test/", text)
        for n, (name, text) in enumerate(html_by_host.items())
    ]
    seeds_df = make_seeds_df(
        spark, ("good.test", "allow"), ("bad.test", "block"), (None, "block")
    )
    results = {
        row.host[:-5]: row
        for row in classify_urls(make_pages_df(spark, rows), seeds=seeds_df).collect()
    }
    assert {name for name in html_by_host if results[name].verdict == "block"} == {
        "bad",
        "farm",
        "feeder",
    }
    assert (results["news"].trust, results["news"].distrust) == (0.85, 0.425)


def test_normalises_hosts_before_link_scoring(spark):
    # All URLs are fictitious.
    targets = [
        "bad.test:8080",
        "good.test@bad.test",
        "BAD.test.",
        "bad.test.:",
        "bad.test@ok.test",
    ]
    rows = [
        (n, f"http://h{n}.test/", f'<a href="//{target}/">')
        for n, target in enumerate(targets)
    ]
    rows += [(5, "http://h0.test:81/", None), (6, "http://guest@bad.test./", None)]
    results = classify_urls(
        make_pages_df(spark, rows), seeds=make_seeds_df(spark, ("Bad.Test", "block"))
    ).collect()
    assert [row.page_id for row in results if row.verdict == "allow"] == [4]
    assert {row.host for row in results} >= {"h0.test:81", "guest@bad.test."}


def test_distrust_propagates_from_uncrawled_hosts(spark):
    # All URLs are fictitious.
    rows = [
        (1, "http://farm.test/", '<a href="http://free-casino.test/">'),
        (2, "http://blog.test/", '<a href="http://roads.test/">'),
    ]
    verdicts_df = classify_urls(make_pages_df(spark, rows)).select("page_id", "verdict")
    assert_same_rows(collect_tuples(verdicts_df), [(1, "block"), (2, "allow")])


def test_scores_match_exact_personalised_pagerank(spark):
    rng = random.Random(0)
    num_hosts = 30
    damping = 0.5
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    links_df = create_small_df(
        spark, [(str(a), str(b)) for a, b in links], "host string, target string"
    )
    seeds_df = make_seeds_df(spark, ("1", "allow"), ("2", "allow"), ("0", "block"))
    actual = np.zeros((2, num_hosts))
    for host, *scores in collect_tuples(
        compute_host_scores(links_df, seeds_df, damping, tolerance=1e-3)
    ):
        actual[:, int(host)] = scores

    matrix = np.array(
        [
            [(a, b) in links and a != b for b in range(num_hosts)]
            for a in range(num_hosts)
        ]
    )
    for scores, adjacency, seed_hosts in zip(
        actual, (matrix, matrix.T), ([1, 2], [0]), strict=True
    ):
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(range(num_hosts), seed_hosts),
        )
        assert scores == pytest.approx(expected, abs=2e-3)


def test_small_distrust_contributions_accumulate_after_fan_out(spark):
    # All URLs are fictitious.
    link_farm_urls = [f"http://farm{n}.test/" for n in range(100)]
    rows = [
        (n, url, '<a href="http://bad.test/">') for n, url in enumerate(link_farm_urls)
    ]
    rows.append(
        (
            100,
            "http://hub.test/",
            "".join(f'<a href="{url}">' for url in link_farm_urls),
        )
    )
    classified_df = classify_urls(
        make_pages_df(spark, rows), seeds=make_seeds_df(spark, ("bad.test", "block"))
    )
    hub = classified_df.where("host = 'hub.test'").first()
    assert (hub.verdict, hub.distrust) == ("block", pytest.approx(0.85**2))


def test_handles_empty_input(spark):
    assert classify_urls(make_pages_df(spark, []), queries.URL_RULES).count() == 0


def test_classifies_sample_pages(spark):
    folder = data_dir("sf0.01")
    verdicts_pdf = queries.url_verdicts(spark, folder).toPandas()
    assert len(verdicts_pdf) == queries.read_table(spark, folder, "pages").count()
    is_non_english_net = verdicts_pdf.host.str.endswith(
        ".net"
    ) & ~verdicts_pdf.path.str.startswith("/en/")
    assert (
        is_non_english_net.any()
        and (is_non_english_net == (verdicts_pdf.rule == "net/")).all()
    )
