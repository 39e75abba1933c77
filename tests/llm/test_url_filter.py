"""Tests for URL rules and host reputation, using synthetic sites."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from gapledger.llm.production import URL_RULES
from gapledger.llm.public_suffixes import read_suffixes
from gapledger.llm.url_filter import (
    ReputationConfig,
    beta_lower_bound,
    label_pages_by_content,
    filter_urls,
    compute_host_reputation,
)
from tests.llm.corpus import sort_rows, generate_prose, uses_python_udf


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(list(rows), "page_id long, url string")
    return pages_df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("host", "path", "rule", "verdict", "bad")),
    )


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", index < n_bad)
        for host, (n_bad, n) in counts.items()
        for index in range(n)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/en/15?x=/es/#y": (
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/es/": ("example.org", "/es/", "example.org/es/", "block"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
        "http://É.com/fr/"
        + "a" * 100_000: ("É.com", "/fr/" + "a" * 100_000, "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        ":///de/": ("", "/de/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    result_df = filter_urls(
        make_pages_df(spark, rows), make_outcomes_df(spark, {}), URL_RULES
    )
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )
    assert not uses_python_udf(result_df)


def test_reputation_requires_enough_samples_and_is_inherited_from_domain(spread_spark):
    counts = {
        f"h{host}.site{site}.co.uk": (site % 3, 30)
        for site in range(12)
        for host in range(3)
    }
    counts |= {f"h{host}.farm.co.uk": (29, 30) for host in range(8)}
    counts |= {"unlucky.site0.co.uk": (2, 2), "rogue.site1.co.uk": (2900, 3000)}
    cases = {
        "h0.farm.co.uk": "block",
        "me@unseen.farm.co.uk:8080": "block",
        "rogue.site1.co.uk": "block",
        "unseen.site1.co.uk": "allow",
        "unlucky.site0.co.uk": "allow",
        "unseen.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    pages_df = make_pages_df(
        spread_spark, enumerate(f"http://{host}/" for host in cases)
    )
    result = filter_urls(pages_df, make_outcomes_df(spread_spark, counts)).collect()
    assert {row.host: row.verdict for row in result} == cases


def test_public_suffix_list_determines_registrable_domain(spark, tmp_path):
    rules = "// a comment\n\ntest\nsites.cloud.test a remark\n*.wild.test\n!city.wild.test\nbücher.test\n"
    (tmp_path / "suffixes.dat").write_text(rules, encoding="utf-8")
    cases = {
        "www.cloud.test": ("cloud.test", "test"),
        "www.shop.sites.cloud.test.:80": ("shop.sites.cloud.test", "sites.cloud.test"),
        "a.b.c.wild.test": ("b.c.wild.test", "c.wild.test"),
        "www.city.wild.test": ("city.wild.test", "wild.test"),
        "a.b.bücher.test": ("b.bücher.test", "bücher.test"),
        "a.b.xn--bcher-kva.test": ("b.xn--bcher-kva.test", "xn--bcher-kva.test"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
        "192.0.2.1": ("192.0.2.1", ""),
        "": ("", ""),
    }
    labelled_df = spark.createDataFrame(
        [(host, False) for host in cases], "host string, bad boolean"
    )
    result_df = compute_host_reputation(
        labelled_df, ReputationConfig(suffixes=read_suffixes(tmp_path / "suffixes.dat"))
    )
    assert {row.host: (row.domain, row.suffix) for row in result_df.collect()} == cases


def test_shrinkage_reduces_error_and_lower_bound_is_calibrated(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(2, 4, 60).repeat(10)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    hosts = [f"h{index}.d{index // 10}.test" for index in range(600)]
    rows = [
        (host, bool(rng.random() < rate))
        for host, rate in zip(hosts, true_rates)
        for _ in range(12)
    ]
    labelled_df = spark.createDataFrame(rows, "host string, bad boolean")
    result = (
        compute_host_reputation(labelled_df).toPandas().set_index("host").loc[hosts]
    )
    assert ((result.bad_share - true_rates) ** 2).mean() < 0.5 * (
        (result.n_bad / result.n - true_rates) ** 2
    ).mean()
    assert 0.9 < (result.bad_share_bound <= true_rates).mean() < 0.995


@pytest.mark.parametrize("confidence", [0.9, 0.95, 0.99])
def test_lower_bound_matches_quantile_for_skewed_posteriors(spark, confidence):
    shapes = list(product([1.0, 2.0, 5.0, 40.0, 1e6], [0.5, 1.0, 3.0, 40.0, 1e6])) + [
        (0.001, 5.0),
        (50.0, 0.001),
    ]
    shapes_df = spark.createDataFrame(shapes, "alpha double, beta double")
    bounds = [
        bound
        for (bound,) in shapes_df.select(
            beta_lower_bound(shapes_df.alpha, shapes_df.beta, confidence)
        ).collect()
    ]
    samples = np.random.default_rng(1).beta(
        *np.transpose(shapes), size=(200_000, len(shapes))
    )
    assert bounds == pytest.approx(
        np.quantile(samples, 1 - confidence, axis=0), abs=0.015
    )


@pytest.mark.parametrize("bad", [False, True])
def test_lower_bound_is_defined_when_all_labels_are_identical(spark, bad):
    hosts_df = spark.range(200_000).selectExpr(
        "concat('h', id % 50000, '.d', id % 500, '.test') AS host", f"{bad} AS bad"
    )
    bound_range = (
        compute_host_reputation(hosts_df)
        .selectExpr("min(bad_share_bound)", "max(bad_share_bound)")
        .first()
    )
    assert list(bound_range) == pytest.approx([float(bad)] * 2, abs=0.01)


def test_pages_are_labelled_by_visible_text(spark):
    text = generate_prose(1, 80)
    # All but the first two pages are deliberately low quality or empty.
    cases = [
        (f"<script>{'$$ ' * 99}</script><!-- {'x ' * 9} --><p>{text}</p>", False),
        (f"<p>{generate_prose(2, 100_000)}", False),
        (f"<script>{text}</script><p>thin</p>", True),
        (f"<p>{text.replace(' ', '!! ')}</p>", True),
        (f"<p>{text} {'buy ' * 9}</p>", True),
        ("", True),
        (None, None),
    ]
    pages_df = spark.createDataFrame(
        [(str(index), html) for index, (html, _) in enumerate(cases)],
        "url string, html string",
    )
    assert [
        row.bad for row in label_pages_by_content(pages_df).orderBy("url").collect()
    ] == [bad for _, bad in cases]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(
        make_pages_df(spark, []), make_outcomes_df(spark, {}), URL_RULES
    ).isEmpty()
