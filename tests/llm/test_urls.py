"""Test URL filtering rules and host reputation scoring. All URLs and labels are synthetic."""

import numpy as np
import pytest

from riskframe.llm.jobs import URL_RULES, label_pages, url_verdicts
from riskframe.llm.jobs_sql import URL_RULE_MATCHES
from riskframe.llm.urls import UrlRule, host_reputation, classify_urls
from tests.helpers import assert_same_rows, explain_plan, run_sql
from tests.llm.corpora import assert_columns_preserved, create_corpus_df, collect_dicts

PAGES = "url string"
OUTCOMES = "url string, bad boolean"
EXPECTED_BY_URL = {
    "http://A.Example.ORG/en/2?x=/en/1": ("a.example.org", "/en/2", "org/", "allow"),
    "https://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "x://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
    "http://É.com/fr/\nx": ("É.com", "/fr/\nx", "com/fr/", "allow"),
    "http://tie.test/a": ("tie.test", "/a", "tie.test/", "block"),
    "http://x.net/" + "a" * 100_000: ("x.net", "/" + "a" * 100_000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(host, n_bad, n_good):
    return [(f"http://{host}/", is_bad) for is_bad in [True] * n_bad + [False] * n_good]


def test_longest_matching_rule_wins_and_unlabelled_hosts_are_allowed(spark):
    pages_df = create_corpus_df(
        spark, [(url,) for url in EXPECTED_BY_URL] * 2, PAGES
    ).selectExpr("*", "'old' as Host")
    rules = [*URL_RULES, UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]

    classified = collect_dicts(
        classify_urls(
            pages_df,
            host_reputation(pages_df, create_corpus_df(spark, [], OUTCOMES)),
            rules,
        )
    )

    assert_columns_preserved(classified)
    assert len(classified) == 2 * len(EXPECTED_BY_URL)
    for row in classified:
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == EXPECTED_BY_URL[row["url"]]


@pytest.mark.parametrize(
    ("own_labels", "expected"),
    [
        (
            make_labelled_urls("once.fine0.test", 1, 0),
            {
                "new.spam.test": "block",
                "www.new.invalid": "block",
                "once.fine0.test": "allow",
                "new.example": "allow",
            },
        ),
        (
            make_labelled_urls("rogue.fine1.test", 190, 10)
            + make_labelled_urls("honest.spam.test", 2, 198),
            {
                "rogue.fine1.test": "block",
                "honest.spam.test": "allow",
                "new.fine2.test": "allow",
                "new.test": "allow",
            },
        ),
    ],
)
def test_host_follows_domain_and_suffix_priors_until_it_has_enough_labels(
    spark, as_if_huge, own_labels, expected
):
    outcomes = [(None, True), ("http://a.fine0.test/", None), *own_labels]
    for host in "abcdef":
        outcomes += make_labelled_urls(f"{host}.spam.test", 19, 1) + make_labelled_urls(
            f"www.{host}.invalid", 19, 1
        )
        for domain in range(8):
            outcomes += make_labelled_urls(f"{host}.fine{domain}.test", 1, 19)
    pages_df = create_corpus_df(
        spark, [(f"https://{host}/x",) for host in expected], PAGES
    )

    classified_df = classify_urls(
        pages_df, host_reputation(pages_df, create_corpus_df(spark, outcomes, OUTCOMES))
    )

    assert {row.host: row.verdict for row in classified_df.collect()} == expected


def test_shrinkage_reduces_rate_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(2)
    domain_means = np.tile(rng.beta(3, 7, 30), 20)
    rates = {
        f"h{i}.d{i % 30}.test": rate
        for i, rate in enumerate(rng.beta(15 * domain_means, 15 * (1 - domain_means)))
    }
    bad_counts = {host: int(rng.binomial(8, rate)) for host, rate in rates.items()}
    outcomes_df = create_corpus_df(
        spark,
        [
            row
            for host, count in bad_counts.items()
            for row in make_labelled_urls(host, count, 8 - count)
        ],
        OUTCOMES,
    )

    reputation = host_reputation(
        create_corpus_df(spark, [], PAGES), outcomes_df
    ).toPandas()

    true_rates = reputation.host.map(rates)
    raw_rates = reputation.host.map(bad_counts) / 8
    assert ((reputation.bad_rate - true_rates) ** 2).mean() < 0.5 * (
        (raw_rates - true_rates) ** 2
    ).mean()
    assert 0.92 < (reputation.bad_rate_low <= true_rates).mean() < 0.995


def test_extracts_domain_and_suffix_from_host(spark):
    expected = {
        "a.b.shop.co.uk": ("shop.co.uk", "co.uk"),
        "me@www.site.com.:8080": ("site.com", "com"),
        "x.blog.pages.test": ("blog.pages.test", "pages.test"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    pages_df = create_corpus_df(
        spark, [(f"http://{host}/",) for host in expected], PAGES
    )

    reputation_df = host_reputation(
        pages_df, create_corpus_df(spark, [], OUTCOMES), suffixes=["pages.test"]
    )

    assert {
        row.host: (row.domain, row.suffix) for row in reputation_df.collect()
    } == expected
    assert classify_urls(create_corpus_df(spark, [], PAGES), reputation_df).count() == 0


def test_label_pages_joins_labels_on_doc_id_in_url(spark):
    urls = [
        "x://h/en/1.html",
        "x://h/en/2/?p=1",
        "x://h/3#1",
        "x://h/1/about",
        "x://h/" + "9" * 30,
        None,
    ]
    labels_df = create_corpus_df(
        spark,
        [(1, 1, 0), (2, 1, 1), (2, 1, 0), (3, 0, None)],
        "doc_id bigint, quality int, toxic int",
    )

    outcomes_df = label_pages(
        create_corpus_df(spark, [(url,) for url in urls], PAGES), labels_df
    )

    assert sorted(map(tuple, outcomes_df.collect())) == sorted(
        zip(urls, [False, True, True])
    )


def test_job_rule_verdicts_match_reference_sql(spark, small):
    result_df = url_verdicts(spark, small)

    rule_matches_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule is null, null, verdict) as verdict"
    )
    assert_same_rows(rule_matches_df, run_sql(small, URL_RULE_MATCHES))
    assert not any(
        keyword in explain_plan(result_df) for keyword in ("Python", "Arrow", "html")
    )
