"""All hosts in this module are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from debtdrift.llm.reputation import beta_lower_bound, compute_host_reputation
from debtdrift.llm.urls import UrlRule, classify_urls
from tests.llm.corpus import table
from tests.rows import collect_by_key

PAGES_SCHEMA = "page_id long, url string"
OUTCOMES_SCHEMA = "url string, is_bad boolean"
RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "spam.test", "/kept"),
)


def make_outcomes(host: str, bad_count: int, total_count: int) -> list[tuple]:
    return [(f"http://{host}/{n}", n < bad_count) for n in range(total_count)]


def test_url_parsing_and_rule_matching(spark):
    cases = {
        "https://WWW.Example.NET/en/A?q=/x#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "x://net/a\nb://c": ("net", "/a\nb://c", "net/"),
        "https://example.net?to=/en/": ("example.net", "", None),
        "https://É@internet:80/": ("É@internet:80", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = table(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    actual = classify_urls(pages_df, table(spark, [], OUTCOMES_SCHEMA), RULES).collect()
    expected = [
        (*case, "block" if case[2] == "net/" else "allow") for case in cases.values()
    ] * 2
    assert sorted((row[1:5] for row in actual), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("is_split_up", [False, True])
def test_hosts_with_few_labels_inherit_domain_reputation(request, spark, is_split_up):
    if is_split_up:
        request.getfixturevalue("split_up")
    outcomes = [(None, True), ("http://new.fine0.test/", None)]
    outcomes += [("http://a.fine1.test/", True)] * 99
    for n in range(40):
        outcomes += make_outcomes(f"h{n}.spam.test", 17 + n % 3, 20)
        for domain in range(6):
            outcomes += make_outcomes(f"h{n}.fine{domain}.test", n % 3, 20)
    outcomes += make_outcomes("hacked.fine0.test", 1900, 2000) + make_outcomes(
        "ok.spam.test", 0, 200
    )
    expected = {
        "new.spam.test/": "block",
        "new.spam.test/kept": "allow",
        "ok.spam.test/": "allow",
        "hacked.fine0.test/": "block",
        "me@hacked.fine0.test.:8080/": "block",
        "new.fine0.test/": "allow",
        "a.fine1.test/": "allow",
        "unknown.example/": "allow",
    }
    pages_df = table(spark, [(1, f"http://{url}") for url in expected], PAGES_SCHEMA)
    classified_df = classify_urls(
        pages_df, table(spark, outcomes, OUTCOMES_SCHEMA), RULES, confidence=0.8
    )
    assert {
        row.host + row.path: row.verdict for row in classified_df.collect()
    } == expected


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    pages = []
    for domain, domain_rate in enumerate(rng.beta(2, 5, 60)):
        for n, rate in enumerate(
            rng.beta(20 * domain_rate, 20 * (1 - domain_rate), 12)
        ):
            host = f"h{n}.d{domain}.co.uk"
            true_rates[host] = rate
            pages += [(host, bool(draw < rate)) for draw in rng.random(1 + 2 * n)]
    reputations = compute_host_reputation(
        table(spark, pages, "host string, is_bad boolean")
    ).collect()
    raw_sse = sum(
        (row.bad / row.labelled - true_rates[row.host]) ** 2 for row in reputations
    )
    assert (
        sum((row.bad_rate - true_rates[row.host]) ** 2 for row in reputations)
        < 0.4 * raw_sse
    )
    assert (
        0.9
        < np.mean([true_rates[row.host] >= row.bad_rate_low for row in reputations])
        < 0.99
    )


def test_extracts_registered_domains(spark):
    domains = {
        "a.b.shop.co.uk": "shop.co.uk",
        "x.y.example:8080": "y.example",
        "10.1.2.3:80": "10.1.2.3",
        "[::1]:80": "[::1]",
        "localhost": "localhost",
    }
    pages_df = table(
        spark, [(host, None) for host in domains], "host string, is_bad boolean"
    )
    reputations = collect_by_key(compute_host_reputation(pages_df), "host")
    assert {host: row.domain for host, row in reputations.items()} == domains


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [
        (a, b) for a in (0.01, 0.4, 1.0, 3.0, 40.0, 9e3) for b in (0.5, 1.0, 7.0, 500.0)
    ]
    bound_col = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    for a, b, lower_bound in (
        table(spark, shapes, "a double, b double").select("a", "b", bound_col).collect()
    ):
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert lower_bound == pytest.approx(
            np.quantile(samples, 0.05), abs=0.003 if min(a, b) >= 3 else 0.02
        )
