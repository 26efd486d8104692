"""Test URL rule precedence and hierarchical host reputation. All hosts are fictitious."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from shelflife.llm import queries
from shelflife.llm.url_filter import (
    Rule,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from shelflife.operators.frames import create_local_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import frame

OUTCOMES_SCHEMA = "url string, bad boolean"
LONG_PATH = "/fr/" + "x" * 200_000
URL_RULE_CASES = {
    "https://WWW.Example.NET/en/1?a=/b#c": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://Ä.internet/\n": ("Ä.internet", "/\n", None, "allow"),
    "://a.example.com/de/#": ("a.example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    f"ftp://a.org{LONG_PATH}": ("a.org", LONG_PATH, "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def labelled(host, num_bad, num_good):
    return [(f"http://{host}/", True)] * num_bad + [
        (f"http://{host}/", False)
    ] * num_good


def test_parses_urls_and_applies_longest_matching_rule_without_udfs(spark, folder_of):
    pages = [(page_id, url, None) for page_id, url in enumerate(URL_RULE_CASES)]
    verdicts_df = queries.url_verdicts(spark, folder_of(pages=pages * 2))
    expected = [
        (page_id, *fields) for page_id, fields in enumerate(URL_RULE_CASES.values())
    ]
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    ) == sorted(expected * 2)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Python", "Arrow", "Pandas", "NestedLoop") if node in plan
    ]


def test_blocks_hosts_by_host_or_domain_reputation(spark):
    outcomes = [
        row for n in range(40) for row in labelled(f"www.shop{n}.co.uk", n % 3, 20)
    ]
    outcomes += labelled("a.spam.co.uk", 60, 2) + labelled("b.spam.co.uk", 50, 1)
    outcomes += [
        *labelled("unlucky.co.uk", 1, 0),
        (None, True),
        ("http://www.shop1.co.uk/", None),
    ]
    expected = {
        "http://a.spam.co.uk/": "block",
        "http://user@A.spam.co.uk.:8080/": "block",
        "http://unseen.spam.co.uk/": "block",
        "http://a.spam.co.uk/vetted/1": "allow",
        "http://unlucky.co.uk/": "allow",
        "http://www.shop2.co.uk/": "allow",
        "http://unseen.example/": "allow",
        "http://192.0.2.1/": "allow",
    }
    pages_df = frame(
        spark, "pages", [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    rules = [Rule("allow", "spam.co.uk", "/vetted/")]
    verdicts_df = classify_urls(
        pages_df, create_local_df(spark, outcomes, OUTCOMES_SCHEMA), rules
    )
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == list(
        enumerate(expected.values())
    )


def test_document_labels_propagate_to_hosts(spark, folder_of):
    hosts = ["spam.example", *(f"fine{n}.example" for n in range(9))]
    pages = [(n, f"http://{hosts[n % 10]}/en/{n}.html?ref=1", None) for n in range(400)]
    labels = [(n, int(n % 20 != 0), None if n % 20 != 10 else 1) for n in range(300)]
    verdicts_df = queries.url_verdicts(spark, folder_of(pages=pages, labels=labels))
    assert (
        collect_sorted_rows(verdicts_df.where("verdict = 'block'"), "host")
        == [("spam.example",)] * 40
    )


def simulate_rate_estimates(spark, true_rates, hosts_per_domain, pages_per_host, rng):
    """Simulate hosts from ``true_rates``; return bad-page counts, estimated rates and lower bounds."""
    bad_counts = rng.binomial(pages_per_host, true_rates)
    hosts = [
        f"h{n:04}.d{n // hosts_per_domain}.example" for n in range(len(true_rates))
    ]
    outcomes = [
        row
        for host, n in zip(hosts, bad_counts)
        for row in labelled(host, n, pages_per_host - n)
    ]
    reputation = collect_sorted_rows(
        compute_host_reputation(create_local_df(spark, outcomes, OUTCOMES_SCHEMA))
    )
    return bad_counts, *map(np.array, list(zip(*reputation))[1:])


def test_shrinkage_estimates_have_lower_mse_than_observed_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 6, 40).repeat(10)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    bad_counts, estimated_rates, _ = simulate_rate_estimates(
        spark, true_rates, 10, 6, rng
    )
    assert np.mean((estimated_rates - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / 6 - true_rates) ** 2
    )


@pytest.mark.parametrize(("per_domain", "strength"), [(1, 1e9), (10, 30), (10, 4)])
def test_lower_bound_achieves_nominal_coverage(spark, per_domain, strength):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(1, 3, 3000 // per_domain).repeat(per_domain)
    true_rates = rng.beta(strength * domain_rates, strength * (1 - domain_rates))
    _, _, lower_bounds = simulate_rate_estimates(spark, true_rates, per_domain, 5, rng)
    assert 0.93 <= np.mean(lower_bounds <= true_rates) <= 0.98


def reference_posteriors(counts):
    """Return each path's posterior (alpha, beta) from its (bad, good) counts, recursing by level."""
    if () in counts:
        return {(): counts[()] + 1}
    sums_by_parent = defaultdict(float)
    for path, path_counts in counts.items():
        siblings = [
            counts[other]
            for other in counts
            if other[:-1] == path[:-1] and other != path
        ]
        if (num_pages := path_counts.sum()) > 1.01 and siblings:
            within = 2 * path_counts.prod() / (num_pages * (num_pages - 1))
            between = path_counts @ sum(siblings)[::-1] / (num_pages * np.sum(siblings))
            sums_by_parent[path[:-1]] += min(num_pages - 1, 200) * np.array(
                [between, between - within]
            )
    between_sums, excess_sums = np.transpose(list(sums_by_parent.values()))
    correlation = excess_sums.sum() / between_sums.sum()
    margin = (
        1.644853627
        * np.linalg.norm(excess_sums - correlation * between_sums)
        / between_sums.sum()
    )
    strength = 1 / np.clip(max(correlation, 0) + margin, 1 / 201, 1 / 1.1) - 1
    effective_counts = {
        path: n * (strength + 1) / (n.sum() + strength) for path, n in counts.items()
    }
    parent_counts = defaultdict(float)
    for path, evidence in effective_counts.items():
        parent_counts[path[:-1]] += evidence
    parent_posteriors = reference_posteriors(dict(parent_counts))
    priors = {
        path: parent_posteriors[path[:-1]] - evidence
        for path, evidence in effective_counts.items()
    }
    return {
        path: counts[path] + prior * strength / (prior.sum() + strength + 1)
        for path, prior in priors.items()
    }


def test_query_matches_python_reference(spark, folder_of):
    rng = np.random.default_rng(1)
    pages = []
    labels = []
    counts = {}
    for domain in range(30):
        rate = rng.beta(1, 2)
        for host in range(rng.integers(1, 5)):
            path = (("example", "co.uk", "test")[domain % 3], f"d{domain}", f"h{host}")
            bad_mask = rng.random(rng.integers(1, 20)) < rng.beta(
                8 * rate, 8 - 8 * rate
            )
            counts[path] = np.array([bad_mask.sum(), (~bad_mask).sum()], float)
            for is_bad in bad_mask:
                labels.append((len(pages), int(not is_bad), 0))
                pages.append(
                    (len(pages), f"http://{'.'.join(path[::-1])}/{len(pages)}", None)
                )
    posteriors = [
        (".".join(path[::-1]), *params)
        for path, params in reference_posteriors(counts).items()
    ]
    bound_col = beta_lower_bound(col("alpha"), col("beta"), 0.95)
    posteriors_df = create_local_df(
        spark, posteriors, "host string, alpha double, beta double"
    )
    expected = collect_sorted_rows(
        posteriors_df.select("host", expr("alpha / (alpha + beta)"), bound_col)
    )

    verdicts_df = queries.url_verdicts(spark, folder_of(pages=pages, labels=labels))
    actual = sorted(
        set(
            collect_sorted_rows(
                verdicts_df, "host", "bad_rate", "lower_bound", "verdict"
            )
        )
    )
    assert [row[:3] for row in actual] == [pytest.approx(row) for row in expected]
    blocked_hosts = [host for host, _, _, verdict in actual if verdict == "block"]
    assert blocked_hosts and blocked_hosts == [
        host for host, _, lower_bound in expected if lower_bound > 0.5
    ]


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (0.01, 3.0),
        (0.5, 4.0),
        (2.0, 2.0),
        (6.0, 30.0),
        (40.0, 1.5),
        (1e7, 3e7),
    ]
    bound_col = beta_lower_bound(col("alpha"), col("beta"), 0.95)
    actual = collect_sorted_rows(
        create_local_df(spark, shape_params, "alpha double, beta double").select(
            "*", bound_col
        )
    )
    for alpha, beta, lower_bound in actual:
        samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
        assert lower_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.005)
