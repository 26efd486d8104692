"""Judging URLs by fixed rules and by the reputation of their hosts, in built-in expressions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from shelflife.operators.joins import lookup_join, hide_partitioning
from shelflife.session import materialize

# Common public suffixes of more than one label. Any other host's suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

_HIERARCHY_LEVELS = ("web", "suffix", "domain", "site")
# The least and the most pages that a parent's rate may be found to be worth to its children.
PRIOR_STRENGTH_LIMITS = (0.1, 200.0)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalize_host(host: Column) -> Column:
    """A host without the user, port and final dot behind which it could hide from its record."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _with_domain_hierarchy(sites: DataFrame, suffixes: Collection[str]) -> DataFrame:
    def last(labels: int) -> Column:
        return substring_index("site", ".", -labels)

    suffix, domain = last(1), last(2)
    for labels in sorted({known.count(".") + 1 for known in suffixes}):
        listed = last(labels).isin(
            [known for known in suffixes if known.count(".") + 1 == labels]
        )
        suffix = when(listed, last(labels)).otherwise(suffix)
        domain = when(listed, last(labels + 1)).otherwise(domain)
    # An address is its own domain, and all addresses share the empty suffix.
    is_address = col("site").rlike(r"^([0-9.]+|\[.*\])\z")
    suffix = when(is_address, "").otherwise(suffix)
    domain = when(is_address, col("site")).otherwise(domain)
    return sites.withColumns({"web": lit(0), "suffix": suffix, "domain": domain})


def _aggregate_by_parent(
    children: DataFrame, parent: Sequence[str], weight: Column
) -> DataFrame:
    totals = (F.sum(weight * col(name)).alias(name) for name in ("pages", "bad"))
    return children.groupBy(*parent).agg(*totals)


def _estimate_prior_strength(
    children: DataFrame,
    parent: Sequence[str],
    confidence: float,
    limits: tuple[float, float],
) -> float:
    """The strength s of the beta law by which children scatter around their parents, by moments.

    Two pages of one child differ s / (s + 1) times as often as two pages of siblings. Too strong a
    prior would make every bound too sure, so the gap between the two is taken at its upper bound of
    ``confidence``. No child weighs more than the upper limit, which also holds without siblings.
    """
    families = _aggregate_by_parent(children, parent, lit(1)).toDF(
        *parent, "all_pages", "all_bad"
    )
    pages = col("pages")
    rate = expr("bad / pages")
    siblings_rate = expr("(all_bad - bad) / (all_pages - pages)")
    weight = least(pages - 1, lit(limits[1]))
    between = weight * (rate + siblings_rate - 2 * rate * siblings_rate)
    gap = between - weight * 2 * rate * (1 - rate) * pages / (pages - 1)
    # Siblings are compared with each other, so it is whole families that are independent.
    differing, gaps, *products = (
        hide_partitioning(lookup_join(children, families, parent), parent)
        .filter("pages > 1.01 AND all_pages - pages > 0.5")
        .groupBy(*parent)
        .agg(F.sum(between).alias("b"), F.sum(gap).alias("g"))
        .selectExpr("sum(b)", "sum(g)", "sum(g * g)", "sum(g * b)", "sum(b * b)")
        .first()
    )
    if not differing:
        return limits[1]
    share = gaps / differing
    variance = max(0.0, products[0] - 2 * share * products[1] + share**2 * products[2])
    highest = (
        max(0.0, share) + NormalDist().inv_cdf(confidence) * variance**0.5 / differing
    )
    return max(limits[0], 1 / max(highest, 1 / (limits[1] + 1)) - 1)


def _effective_page_weight(strength: float) -> Column:
    """What each of a child's pages counts for its parent. Together they never exceed s + 1."""
    return (strength + 1) / (col("pages") + strength)


def _compute_posteriors(
    children: DataFrame, parents: DataFrame, parent: Sequence[str], strength: float
) -> DataFrame:
    """Each child's ``alpha`` and ``beta``, from its own counts and its parent's posterior.

    The prior is that posterior less what the child itself gave to it, so no page counts twice. It
    is then widened by the children's scatter, so it is never surer than the parent.
    """
    bad = col("bad")
    good = col("pages") - col("bad")
    alpha = col("alpha") - _effective_page_weight(strength) * bad
    beta = col("beta") - _effective_page_weight(strength) * good
    widening = strength / (alpha + beta + strength + 1)
    posterior = {"alpha": widening * alpha + bad, "beta": widening * beta + good}
    return lookup_join(children, parents.drop("pages", "bad"), parent).withColumns(
        posterior
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """What a Beta(alpha, beta) rate exceeds with ``confidence``, by Paulson's approximation."""
    z = NormalDist().inv_cdf(confidence)
    # Below these floors the approximation fails. The first gives 0; the second only lowers it.
    a = 1 / (9 * greatest(alpha, lit(0.125)))
    b = 1 / (9 * greatest(beta, lit(1.0)))
    spread = a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b
    reach = (1 - a) * (1 - b) + z * sqrt(greatest(spread, lit(0.0)))
    odds = (greatest((1 - a) ** 2 - z * z * a, lit(0.0)) / reach) ** 3 * b / a
    return odds / (1 + odds)


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    strength_limits: tuple[float, float] = PRIOR_STRENGTH_LIMITS,
) -> DataFrame:
    """Per ``site`` in ``outcomes`` (``url``, ``bad``): a ``bad_rate`` and its ``lower_bound``.

    A suffix's rate is shrunk towards that of all pages, a registered domain's towards its suffix's
    and a host's towards its domain's, each by a beta-binomial prior whose strength the data gives.
    That strength is held within ``strength_limits``, as a few siblings cannot prove that all are
    alike. Evidence is first passed up the levels, and then posteriors down.

    A null outcome teaches nothing but lists its host, which then inherits from its ancestors.
    """
    bad = col("bad").cast("boolean")
    counted = outcomes.groupBy(_normalize_host(extract_host("url")).alias("site")).agg(
        count(bad).alias("pages"), count_if(bad).alias("bad")
    )
    groups = materialize(_with_domain_hierarchy(counted.filter("site != ''"), suffixes))
    levels = []
    for depth in reversed(range(1, len(_HIERARCHY_LEVELS))):
        parent = _HIERARCHY_LEVELS[:depth][::-1]
        strength = _estimate_prior_strength(groups, parent, confidence, strength_limits)
        levels.append((groups, parent, strength))
        groups = materialize(
            _aggregate_by_parent(groups, parent, _effective_page_weight(strength))
        )

    parents = groups.withColumns(
        {"alpha": expr("1 + bad"), "beta": expr("1 + pages - bad")}
    )
    for children, parent, strength in reversed(levels):
        parents = _compute_posteriors(children, parents, parent, strength)
    bound = beta_lower_bound(col("alpha"), col("beta"), confidence)
    rate = expr("alpha / (alpha + beta) AS bad_rate")
    return materialize(parents.select("site", rate, bound.alias("lower_bound")))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits; of equally long ones, a block."""
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    dotted = concat(lit("."), host)
    fitting = [
        when(
            dotted.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in ordered
    ]
    return coalesce(*fitting, lit(None)).cast("struct<name: string, verdict: string>")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
    page_id: str = "page_id",
    url: str = "url",
    strength_limits: tuple[float, float] = PRIOR_STRENGTH_LIMITS,
) -> DataFrame:
    """For every row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the reputation.

    The longest fitting rule decides. Without one, a page is blocked if :func:`host_reputation` has
    ``confidence`` that over ``max_bad_rate`` of its host's pages are bad.

    A null URL, or one without ``://``, has an empty host and path, no reputation, and is allowed.
    Long URLs are read whole, repeated rows get the same verdict and other columns are ignored.
    Without outcomes every host's rate is one half; without pages the result is empty.
    """
    unlabelled = pages.select(
        col(url).alias("url"), lit(None).cast("boolean").alias("bad")
    )
    labelled = outcomes.select("url", col("bad").cast("boolean"))
    seen = labelled.unionByName(unlabelled)
    reputation = compute_host_reputation(seen, confidence, suffixes, strength_limits)

    parts = pages.select(page_id, extract_host(url), extract_path(url)).toDF(
        "page_id", "host", "path"
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    parts = parts.withColumns({"site": _normalize_host(col("host")), "rule": rule})
    by_reputation = when(col("lower_bound") > max_bad_rate, "block").otherwise("allow")
    return lookup_join(parts, reputation, "site").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", by_reputation).alias("verdict"),
        "bad_rate",
        "lower_bound",
    )
