"""Test URL parsing, rule matching and host reputation. All hosts and pages are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import urls
from daybook.llm.queries import URL_RULES
from tests.build import make_df, get_physical_plan, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"

CASES = {
    "http://A.Example.NET/x?y#z": ("a.example.net", "/x", "net/", "block"),
    "https://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
    "https://www.example.com/de/": (
        "www.example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "https://www.example.com/de": ("www.example.com", "/de", None, "allow"),
    "ftp://org/fr/a://b": ("org", "/fr/a://b", "org/fr/", "allow"),
    "http://a.net?x=/": ("a.net", "", None, "allow"),
    "http://Me@É.net:80/\n": ("me@É.net:80", "/\n", None, "allow"),
    "example.net/x": ("", "", None, "allow"),
    "file:///x": ("", "/x", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, host_counts):
    rows = [
        (f"http://{host}/fr/", index < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for index in range(n_pages)
    ]
    rows += [(f"http://{host}/", None) for host in host_counts]
    return make_df(
        spark, PAGES_SCHEMA, [(page_id, *row) for page_id, row in enumerate(rows)]
    )


def test_url_parsing_and_rule_matching(spark):
    verdicts_df = urls.judge_urls(
        make_df(spark, PAGES_SCHEMA, [(*row, None) for row in enumerate(CASES)]),
        F.col("bad"),
        URL_RULES,
    )
    assert [
        row[1:]
        for row in collect_sorted(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(CASES.values())
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))


def test_hosts_with_few_pages_inherit_domain_and_suffix_reputation(spark):
    host_counts = {f"h{n}.fine{d}.com": (n % 2, 30) for d in range(6) for n in range(4)}
    host_counts |= {f"h{n}.spam.co.uk": (27, 30) for n in range(8)} | {
        f"h{n}.shop{n}.co.uk": (0, 30) for n in range(5)
    }
    host_counts |= {
        f"h{n}.junk{d}.zip": (28, 30) for d in range(12) for n in range(3)
    } | {"rotten.org": (99, 100)}
    host_counts |= {
        "new.spam.co.uk": (0, 0),
        "other.co.uk": (0, 0),
        "new.zip": (0, 0),
        "new.com": (0, 0),
    }
    host_counts |= {
        "unlucky.fine0.com": (1, 1),
        "hacked.fine1.com:8080": (90, 100),
        "honest.spam.co.uk": (1, 200),
    }
    rows = urls.judge_urls(
        make_pages_df(spark, host_counts), F.col("bad"), URL_RULES
    ).collect()
    homepages = {row.host: row for row in rows if row.path == "/"}

    assert (
        homepages["new.spam.co.uk"].bad_rate > 0.6
        and homepages["other.co.uk"].bad_rate < 0.4
    )
    assert homepages["new.zip"].bad_rate > 0.7 and homepages["new.com"].bad_rate < 0.2
    assert (
        homepages["hacked.fine1.com:8080"].verdict
        == homepages["h0.spam.co.uk"].verdict
        == "block"
    )
    assert (
        homepages["unlucky.fine0.com"].verdict
        == homepages["honest.spam.co.uk"].verdict
        == "allow"
    )
    path_verdicts = {
        (row.path, row.verdict) for row in rows if row.host == "rotten.org"
    }
    assert path_verdicts == {("/", "block"), ("/fr/", "allow")}


def test_estimates_approximate_posterior_under_true_prior(spark):
    rng = np.random.default_rng(2)
    true_rates = rng.beta(4, 16, 600)
    bad_counts = rng.binomial(15, true_rates)
    outcomes = [
        (f"h{n:03d}.one.com", bool(page < count))
        for n, count in enumerate(bad_counts)
        for page in range(15)
    ]
    reputation_df = urls.host_reputation(
        make_df(spark, "host string, bad boolean", outcomes)
    )
    _, rates, lower_bounds = zip(
        *collect_sorted(reputation_df, "site", "bad_rate", "bad_rate_bound")
    )
    assert np.array(rates) == pytest.approx((4 + bad_counts) / (20 + 15), abs=0.04)
    assert 0.91 < np.mean(true_rates > np.array(lower_bounds)) < 0.99


def test_spam_detection_uses_visible_text_only(spark):
    expected_by_html = {
        "<p>buy$$$ now!!</p>": True,
        "<style>#a*{}</style><script>a||$('</p>')</script><!-- ### --><a href='#'>plain &#38; calm</a>": False,
        "<script>" + "<" * 100_000: None,
        "<" * 100_000: False,
        "": None,
        None: None,
    }
    labeled_df = make_df(
        spark, "html string", [(html,) for html in expected_by_html]
    ).withColumn("bad", urls.looks_like_spam("html"))
    assert dict(labeled_df.collect()) == expected_by_html
