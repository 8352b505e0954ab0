"""Classify URLs using explicit rules and empirical-Bayes host reputation.

Bad-page rates are modelled hierarchically: each suffix varies around the overall rate, each registered domain around
its suffix, and each host around its domain. The priors are beta distributions whose strength is estimated from the
variance among siblings. A host with few labels shrinks toward its parent, while one with many stays close to its
observed rate.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import AliasedFrame, materialise
from riskframe.operators.joins import lookup

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Common second-level labels under country-code TLDs, as in co.uk.
SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
HOST_HIERARCHY = ["host", "domain", "suffix"]
# Prior strength is measured in labelled pages. USUAL_STRENGTH is the fallback when no siblings can be compared.
MIN_STRENGTH = 1.0
USUAL_STRENGTH = 20.0
MAX_STRENGTH = 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.coalesce(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain`` and ``suffix``, ignoring user info, port and a trailing dot. An IP address is its own domain."""
    suffix_pattern = "|".join(
        [
            *map(re.escape, suffixes),
            rf"(?:{'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}",
            r"[^.]*",
        ]
    )
    hostname = F.regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    is_ip = hostname.rlike(r"^(\[.*\]|[\d.]+)\z")
    domain = F.regexp_extract(
        hostname, rf"(?:^|\.)((?:[^.]*\.)?(?:{suffix_pattern}))\z", 1
    )
    return hosts.withColumns(
        {
            "domain": F.when(is_ip, hostname).otherwise(domain),
            "suffix": F.when(is_ip, "").otherwise(
                F.regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1)
            ),
        }
    )


def _estimate_prior_strength(nodes: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate prior strength by the method of moments, from the sibling chi-square minus its degrees of freedom."""
    aggs = (
        "count(*) - 1 as dof",
        "sum(n) as n",
        "sum(n * n) as squares",
        "sum(bad) / sum(n) as rate",
    )
    sibling_stats = (
        nodes.filter("n > 0")
        .groupBy(*parent_keys)
        .agg(*map(F.expr, (*aggs, "sum(bad * bad / n) as spread")))
    )
    excess, scale = (
        sibling_stats.filter("rate > 1e-9 and rate < 1 - 1e-9")
        .selectExpr(
            "sum((spread - n * rate * rate) / (rate * (1 - rate)) - dof)",
            "sum(n - squares / n - dof)",
        )
        .first()
    )
    if scale is None or scale < 1:
        return USUAL_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def _discount_factor(strength: float) -> Column:
    """Return the weight of a node's labels in its parent, capping their effective count at ``strength`` + 1."""
    return (strength + 1) / (strength + F.col("n"))


def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return one materialized reputation row per host in the ``url`` column of either table.

    ``outcomes`` must also have a boolean ``bad`` column. Nulls are unlabelled, and duplicates each count.

    The output columns are ``host``, ``domain``, ``suffix``, ``n_labelled``, the posterior mean ``bad_rate``, and
    ``bad_rate_low``, its one-sided lower bound at ``confidence`` under the normal approximation.
    ``suffixes`` lists additional multi-label public suffixes.
    """
    labels = outcomes.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    counts = labels.groupBy(url_host("url").alias("host")).agg(
        F.count("bad").cast("double").alias("n"),
        F.count_if("bad").cast("double").alias("bad"),
    )
    nodes = _with_domain_and_suffix(counts, suffixes)
    levels = []
    for depth in range(len(HOST_HIERARCHY)):
        nodes = materialise(nodes)
        parent_keys = HOST_HIERARCHY[depth + 1 :]
        strength = _estimate_prior_strength(nodes, parent_keys)
        levels.append((nodes, parent_keys, strength))
        nodes = nodes.groupBy(*parent_keys).agg(
            *(
                F.sum(F.col(c) * _discount_factor(strength)).alias(c)
                for c in ("n", "bad")
            )
        )

    # Posteriors are pseudo-counts: `alpha` for bad pages, `weight` for all. The overall rate has a uniform prior.
    overall = nodes.selectExpr(
        "1 + coalesce(bad, 0) as alpha", "2 + coalesce(n, 0) as weight"
    ).first()
    posteriors = None
    for nodes, parent_keys, strength in reversed(levels):
        if parent_keys:
            nodes = lookup(
                nodes, posteriors.select(*parent_keys, "alpha", "weight"), parent_keys
            )
        else:
            nodes = nodes.withColumns(
                {name: F.lit(value) for name, value in overall.asDict().items()}
            )
        posteriors = materialise(_update_posterior(nodes, strength))

    rate = F.col("alpha") / F.col("weight")
    margin = NormalDist().inv_cdf(confidence) * F.sqrt(
        rate * (1 - rate) / (F.col("weight") + 1)
    )
    lower_bound = F.greatest(rate - margin, F.lit(0.0))
    n_labelled = F.col("n").cast("bigint").alias("n_labelled")
    return posteriors.select(
        *HOST_HIERARCHY,
        n_labelled,
        rate.alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )


def _update_posterior(nodes: DataFrame, strength: float) -> DataFrame:
    """Replace the parent's ``alpha`` and ``weight`` with the node's own posterior.

    The node's labels are first subtracted from the parent's posterior to avoid double counting. The prior is then
    weakened to reflect the remaining uncertainty about the parent.
    """
    parent_weight = F.col("weight") - F.col("n") * _discount_factor(strength)
    prior_mean = (
        F.col("alpha") - F.col("bad") * _discount_factor(strength)
    ) / parent_weight
    prior_weight = strength * parent_weight / (strength + parent_weight + 1)
    return nodes.withColumns(
        {
            "alpha": prior_mean * prior_weight + F.col("bad"),
            "weight": prior_weight + F.col("n"),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``. Block rules win ties."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.4,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's reputation to rows that have a ``url``.

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's ``bad_rate_low``
    exceeds ``max_bad_rate`` and allowed otherwise, including when the host is missing from ``reputation``. A null
    URL, or one without ``://``, has an empty host and path. Duplicate rows get identical results.
    """
    aliased = AliasedFrame(pages)
    parsed = aliased.rows.withColumns(
        {"host": url_host(aliased["url"]), "path": url_path(aliased["url"])}
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    classified = (
        lookup(parsed, reputation, ["host"])
        .withColumn("fit", _match_longest_rule(rules))
        .withColumns(
            {
                "rule": F.col("fit.rule"),
                "verdict": F.coalesce("fit.verdict", reputation_verdict),
            }
        )
    )
    return aliased.restore(
        classified,
        ["host", "path", "rule", "verdict", *reputation.drop("host").columns],
    )
