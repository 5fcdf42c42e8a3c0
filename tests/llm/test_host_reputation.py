"""Test host reputation shrinkage toward domain and suffix priors. All hostnames are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from kickstand.llm import urls
from kickstand.llm.host_reputation import (
    beta_quantile,
    compute_host_reputations,
    classify_urls,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns


def outcomes(spark, counts):
    rows = [
        (f"https://{host}/{n}", n < n_good)
        for host, (n_good, n_total) in counts.items()
        for n in range(n_total)
    ]
    return make_df(
        spark, "url string, is_good boolean", [*rows, ("http://a.test/", None)]
    )


def test_beta_quantiles_match_empirical_quantiles():
    rng = np.random.default_rng(1)
    shapes = np.array([(1, 1), (0.05, 3), (3, 0.05), (0.3, 0.3), (2, 40), (4e5, 1e5)])
    for probability in (0.05, 0.5, 0.95):
        empirical = [
            np.quantile(rng.beta(*shape, 400_000), probability) for shape in shapes
        ]
        assert beta_quantile(*shapes.T, probability) == pytest.approx(
            empirical, abs=0.006
        )


def test_extracts_suffix_and_domain_from_host(spark):
    expected = [
        ("a.b.shop.co.uk", "co.uk", "shop.co.uk"),
        ("me:x@www.shop.test.:8080", "test", "shop.test"),
        ("10.0.0.1:80", "", "10.0.0.1"),
        ("[::1]", "", "[::1]"),
        ("0x7f.0.1", "", "0x7f.0.1"),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    hierarchy_cols = urls.extract_suffix_and_domain(
        urls.normalize_host(col("host")), urls.COMPOUND_SUFFIXES
    )
    assert_same_rows(
        make_df(spark, "host string", expected).select("host", *hierarchy_cols),
        expected,
    )


@pytest.mark.parametrize("joins", ["default_joins", "no_broadcasts"])
def test_blocks_only_high_confidence_bad_hosts_unless_rule_overrides(
    request, spark, joins
):
    request.getfixturevalue(joins)
    counts = {f"h{h}.fine{d}.test": (26 + h, 30) for d in range(8) for h in range(4)}
    counts |= {f"h{h}.farm.test": (h % 3, 30) for h in range(20)}
    counts |= {f"h{h}.d{d}.invalid": (h % 2, 20) for d in range(25) for h in range(2)}
    counts |= {"unlucky.fine0.test": (0, 1), "hacked.fine1.test": (2, 80)}
    expected = {
        "http://h1.fine0.test/": (None, "allow"),
        "http://unlucky.fine0.test/": (None, "allow"),
        "http://hacked.fine1.test/": (None, "block"),
        "http://me@H1.farm.test:80/": (None, "block"),
        "http://unseen.farm.test/": (None, "block"),
        "http://unseen.example/": (None, "allow"),
        "http://h1.farm.test/press/1": ("farm.test/press/", "allow"),
        "http://h1.fine2.test/": ("fine2.test/", "block"),
        None: (None, "allow"),
    }
    rules = [
        urls.Rule("allow", "farm.test", "/press/"),
        *(urls.Rule(verdict, "fine2.test", "/") for verdict in ("allow", "block")),
    ]
    page_urls = [*expected, *expected]
    pages_df = make_df(
        spark, "url string", [(url,) for url in [*page_urls, "http://new.invalid/"]]
    )
    pages_df = with_conflicting_columns(pages_df, "host verdict site fit page n")
    results = classify_urls(pages_df, outcomes(spark, counts), rules).collect()

    actual = [
        (row.url, row.rule, row.verdict, row.site)
        for row in results
        if row.url in expected
    ]
    assert_same_rows(actual, [(url, *expected[url], "mine") for url in page_urls])
    reputations = {row.host: row.reputation for row in results}
    assert reputations["new.invalid"] < 0.15 < 0.3 < reputations["unseen.example"]


def test_shrinkage_reduces_mse_and_bounds_have_nominal_coverage(spark):
    rng, true_rates = np.random.default_rng(2), {}
    for domain in range(150):
        mean = rng.beta(4, 2)
        true_rates |= {
            f"h{h}.d{domain}.test": rng.beta(20 * mean, 20 - 20 * mean)
            for h in range(6)
        }
    counts = {host: (rng.binomial(5, rate), 5) for host, rate in true_rates.items()}
    sites_df = make_df(spark, "site string", [(host,) for host in true_rates])
    estimates = compute_host_reputations(sites_df, outcomes(spark, counts)).collect()

    raw_mse = np.mean(
        [(counts[host][0] / 5 - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert (
        np.mean([(row.reputation - true_rates[row.site]) ** 2 for row in estimates])
        < raw_mse / 2
    )
    coverage = np.mean([true_rates[row.site] <= row.upper_bound for row in estimates])
    assert coverage == pytest.approx(0.95, abs=0.04)


def test_blocks_nothing_without_labelled_outcomes(spark):
    pages_df = make_df(spark, "url string", [("http://a.test/",)])
    (row,) = classify_urls(pages_df, outcomes(spark, {})).collect()
    assert (row.verdict, row.n_labelled, row.reputation) == (
        "allow",
        0,
        pytest.approx(0.5),
    )
