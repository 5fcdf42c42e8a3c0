"""Filter URLs by the quality of their host's labelled pages, with empirical-Bayes shrinkage.

Most hosts have few or no labelled pages, so a host's good-page rate gets a beta prior centred on
the rate of its registered domain. Likewise, domains shrink toward their suffix, and suffixes toward
the whole crawl. The variance between siblings is estimated from the data at each level, using the
method of moments.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from kickstand.llm import urls
from kickstand.llm.texts import columns_except, with_struct_fields
from kickstand.operators.lookup import Lookup
from kickstand.shipping import ship_package

_HOST_LEVELS = ("suffix", "domain", "site")
# Bounds on the correlation of outcomes within a site, domain or suffix, and the default used when
# no two siblings have labels.
_MIN_CORRELATION = 0.002
_DEFAULT_CORRELATION = 0.1
_MAX_CORRELATION = 0.5
_OUTPUT_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "n_labelled",
    "reputation",
    "upper_bound",
)


class _Level(NamedTuple):
    name: str
    evidence: Lookup
    correlation: float


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[urls.Rule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = urls.COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's
    good-page rate is below ``min_good_share`` at the given ``confidence``. The metrics from
    ``compute_host_reputations`` are also added. A null url, or one without ``://``, gets an empty
    host and path and is classified under the empty host.
    """
    host, path = col("host"), col("path")
    parsed = pages.select(
        struct(*columns_except(pages, _OUTPUT_COLUMNS)).alias("page"),
        urls.extract_host().alias("host"),
        urls.extract_path().alias("path"),
    ).withColumns(
        {
            "site": urls.normalize_host(host),
            "fit": urls.match_longest_rule(rules, host, path),
        }
    )
    reputations = compute_host_reputations(
        parsed.select("site"), outcomes, confidence, compound_suffixes
    )
    reputation_verdict = when(
        col("upper_bound") < min_good_share, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return (
        Lookup(reputations, "site")
        .attach(parsed, "site")
        .withColumns(
            {
                "rule": col("fit.rule"),
                "verdict": coalesce("fit.verdict", reputation_verdict),
            }
        )
        .select("page.*", *_OUTPUT_COLUMNS)
    )


def compute_host_reputations(
    sites: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Collection[str] = urls.COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return ``(site, n_labelled, reputation, upper_bound)`` per distinct normalized ``site``.

    ``outcomes`` contains ``(url, is_good)`` for labelled pages. Duplicate rows are each counted,
    and null outcomes are ignored. ``reputation`` is the posterior mean of the good-page rate, and
    ``upper_bound`` is the posterior quantile at ``confidence``. With no outcomes, the mean is 0.5
    and the bound is close to 1.
    """
    suffix, domain = urls.extract_suffix_and_domain(col("site"), compound_suffixes)
    ancestor_columns = {"suffix": suffix, "domain": domain}
    site_counts = (
        outcomes.filter("is_good IS NOT NULL")
        .groupBy(urls.normalize_host(urls.extract_host()).alias("site"))
        .agg(expr("double(count_if(is_good)) AS good"), expr("double(count(*)) AS n"))
    )
    levels, crawl_good, crawl_n = _aggregate_outcomes(
        site_counts.withColumns(ancestor_columns)
    )

    # Use a uniform prior at the crawl level.
    crawl_posterior = {"alpha": lit(crawl_good + 1), "strength": lit(crawl_n + 2)}
    posteriors = (
        sites.select("site").distinct().withColumns(ancestor_columns | crawl_posterior)
    )
    for level in levels:
        posteriors = _update_posteriors(
            level.evidence.attach(posteriors.drop("good", "n"), level.name), level
        )

    @arrow_udf("double")
    def compute_upper_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(beta_quantile(alpha.to_numpy(), beta.to_numpy(), confidence))

    ship_package(sites.sparkSession)
    return posteriors.select(
        "site",
        expr("bigint(zeroifnull(n)) AS n_labelled"),
        expr("alpha / strength AS reputation"),
        compute_upper_bound("alpha", expr("strength - alpha")).alias("upper_bound"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute quantiles of beta distributions by integrating their densities over log-odds."""
    alpha, beta = (np.maximum(shape, 1e-3)[:, None] for shape in (alpha, beta))
    # The grid is dense near the mode and widens to cover the long tail of a tiny shape parameter.
    scale = np.minimum(np.sqrt(1 / alpha + 1 / beta), 4)
    edges = np.log(alpha / beta) + scale * np.sinh(np.linspace(-8, 8, 257))
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(edges)
    mass /= mass.sum(axis=1, keepdims=True)
    fraction_below = np.clip(
        (probability - mass.cumsum(axis=1) + mass) / (mass + 1e-300), 0, 1
    )
    log_odds = edges[:, 0] + (fraction_below * np.diff(edges)).sum(axis=1)
    return np.exp(-np.logaddexp(0, -log_odds))


def _correlation_discount(n: Column, correlation: float) -> Column:
    """Down-weight ``n`` correlated outcomes so that a large child cannot dominate its parent."""
    return 1 / (1 + (n - 1) * correlation)


def _aggregate_outcomes(counts: DataFrame) -> tuple[list[_Level], float, float]:
    """Roll up site-level outcomes. Return the levels in top-down order, and the crawl totals."""
    levels: list[_Level] = []
    for depth, name in reversed(list(enumerate(_HOST_LEVELS))):
        parent_keys = _HOST_LEVELS[:depth]
        evidence = Lookup(
            counts.select(name, "good", "n", *_prefix_columns(parent_keys, name)), name
        )
        counts = evidence.table.toDF(name, "good", "n", *parent_keys)
        levels.insert(
            0,
            _Level(name, evidence, _estimate_sibling_correlation(counts, parent_keys)),
        )
        discount = _correlation_discount(col("n"), levels[0].correlation)
        weighted_sums = (
            F.sum(discount * col(column)).alias(column) for column in ("good", "n")
        )
        counts = counts.groupBy(*parent_keys).agg(*weighted_sums)
    return levels, *counts.fillna(0.0).first()


def _prefix_columns(columns: Sequence[str], prefix: str) -> list[Column]:
    return [col(name).alias(f"{prefix}_{name}") for name in columns]


def _estimate_sibling_correlation(
    counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the intraclass correlation from the overdispersion of sibling good-page rates."""
    parent_stats = counts.groupBy(*parent_keys).agg(
        expr("sum(good * good / n) - sum(good) * sum(good) / sum(n) AS scatter"),
        expr("sum(good) / sum(n) * (1 - sum(good) / sum(n)) AS variance"),
        expr("count(*) - 1 AS by_chance"),
        expr("sum(n) - sum(n * n) / sum(n) AS if_all_alike"),
    )
    excess_dispersion, max_excess = (
        parent_stats.filter("by_chance > 0")
        .selectExpr(
            "sum(scatter - variance * by_chance)",
            "sum(variance * (if_all_alike - by_chance))",
        )
        .first()
    )
    if not max_excess or max_excess < 1:
        return _DEFAULT_CORRELATION
    return min(max(excess_dispersion / max_excess, _MIN_CORRELATION), _MAX_CORRELATION)


def _update_posteriors(parent_posteriors: DataFrame, level: _Level) -> DataFrame:
    """Derive each child's beta posterior from its parent's and its own ``good`` and ``n``."""
    good = zeroifnull("good")
    n = zeroifnull("n")
    correlation = level.correlation
    # Exclude the child's own outcomes from its prior to avoid double counting.
    remaining_strength = col("strength") - n * _correlation_discount(n, correlation)
    prior_mean = (
        col("alpha") - good * _correlation_discount(n, correlation)
    ) / remaining_strength
    # The prior variance reflects both the variance between siblings and the parent's uncertainty.
    prior_strength = (
        1 / (correlation + (1 - correlation) / (remaining_strength + 1)) - 1
    )
    posterior = struct(
        (prior_strength * prior_mean + good).alias("alpha"),
        (prior_strength + n).alias("strength"),
    )
    return with_struct_fields(parent_posteriors, posterior)
