"""Allow or block URLs based on explicit rules and host reputation, using only DataFrame operations.

Reputation is a hierarchical model: a host's bad-page rate has a beta prior centred on its registered domain,
whose own prior is centred on its public suffix. Prior strength is estimated from the data at each level: the
more overdispersed the siblings, the less they are shrunk towards their parent. A host is blocked only if its
posterior lower bound is high, so two bad pages alone are not enough, while an unseen host in a consistently
bad domain is still blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapledger.llm.public_suffixes import COMMON_SUFFIXES, suffix_length
from gapledger.llm.texts import WORD, lower_ascii
from gapledger.operators.frames import with_computed_once
from gapledger.operators.skew import lookup_join
from gapledger.storage.workspace import stored

_URL = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
_HIERARCHY_LEVELS = ("host", "domain", "suffix", "web")
_USUAL_STRENGTH = 10.0
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 200.0
_MIN_SHAPE = 1e-9


@dataclass(frozen=True)
class UrlRule:
    """A `verdict` for a host and all its subdomains, on URLs whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col(
            "path"
        ).startswith(self.path)


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts whose bad-page rate exceeds `max_bad_share` at the given `confidence` level.

    `suffixes` holds the Public Suffix List rules used to extract a host's registered domain.
    """

    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] = COMMON_SUFFIXES

    def __post_init__(self) -> None:
        if not 0.5 <= self.confidence < 1:
            raise ValueError("confidence must be at least 0.5 and below 1")


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return the `host`, `path`, `rule`, `verdict` and host posterior for each row of `page_id` and `url`.

    The longest matching rule takes precedence, with ties going to the first. If none matches, the verdict is
    based on host reputation, estimated from `labels`: rows of `url` and `bad` (null if unknown). URLs that are
    null or lack `://` get an empty host and path, and are grouped as one host. Without labels, no host is
    blocked by reputation. URLs are never truncated, and every row is evaluated, including duplicates and rows
    with null IDs. Empty input returns no rows, and other columns are ignored.
    """
    urls = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    host_labels = labels.select(_host().alias("host"), "bad").unionByName(
        urls.select("host"), allowMissingColumns=True
    )
    host_reputation = stored(
        compute_host_reputation(host_labels, config).select(
            "host", "bad_share", "bad_share_bound"
        )
    )
    rule_exprs = [
        F.when(rule.fits(), F.lit([rule.host + rule.path, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matched_rule = F.coalesce(*rule_exprs, F.lit(None).cast("array<string>"))
    reputation_verdict = F.when(
        F.col("bad_share_bound") > config.max_bad_share, "block"
    ).otherwise("allow")
    return lookup_join(urls, host_reputation, ["host"]).select(
        *urls.columns,
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def label_pages_by_content(pages: DataFrame) -> DataFrame:
    """Label a `url` as `bad` if the visible text of its `html` is too short, symbol-heavy or repetitive.

    These heuristics are a fallback when no manual labels exist. Pages with null `html` get a null label.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    texts = with_computed_once(
        pages.select("url", "html"), {"text": F.regexp_replace("html", _MARKUP, " ")}
    )
    n_words = F.col("n_words")
    has_repeated_words = F.col("text").rlike(r"\s(\S++)(?:\s++\1(?!\S)){7}")
    is_bad = (
        (n_words < 20)
        | (3 * count_matches(r"[#*$%|]++|!!++") > n_words)
        | has_repeated_words
    )
    return texts.withColumn("n_words", count_matches(WORD)).select(
        "url", is_bad.alias("bad")
    )


def compute_host_reputation(
    host_labels: DataFrame, config: ReputationConfig = ReputationConfig()
) -> DataFrame:
    """Compute each host's posterior mean `bad_share` and lower bound `bad_share_bound` from `host` and `bad`.

    The bottom-up pass discounts each child's correlated pages to an effective sample size, so one large host
    cannot dominate its domain. The top-down pass uses each posterior mean as the next level's prior mean.
    """
    host_counts = host_labels.groupBy("host").agg(
        F.expr("double(count(bad)) AS n"), F.expr("double(count_if(bad)) AS n_bad")
    )
    counts = stored(_with_domain_and_suffix(host_counts, config.suffixes))
    levels = []
    for depth in range(1, len(_HIERARCHY_LEVELS)):
        prior_strength = _estimate_prior_strength(counts, _HIERARCHY_LEVELS[depth:])
        levels.append((counts, _HIERARCHY_LEVELS[depth:], prior_strength))
        weight = (prior_strength + 1) / (prior_strength + F.col("n"))
        weighted_sums = [
            F.sum(weight * F.col(name)).alias(name) for name in ("n", "n_bad")
        ]
        counts = stored(counts.groupBy(*_HIERARCHY_LEVELS[depth:]).agg(*weighted_sums))
    posterior = counts.selectExpr(
        "web", "(n_bad + 0.5) / (n + 1) AS bad_share", "n + 1 AS firmness"
    )
    posterior = posterior.withColumn(
        "variance", F.expr("bad_share * (1 - bad_share) / (firmness + 1)")
    )
    for counts, parent_keys, prior_strength in reversed(levels):
        priors = stored(
            posterior.selectExpr(
                *parent_keys, "bad_share AS prior", "variance AS prior_variance"
            )
        )
        posterior = _with_posterior(
            lookup_join(counts, priors, parent_keys), prior_strength
        )
    concentration = F.expr("try_divide(bad_share * (1 - bad_share), variance) - 1")
    shape_params = {
        "alpha": concentration * F.col("bad_share"),
        "beta": concentration * (1 - F.col("bad_share")),
    }
    posterior = posterior.withColumns(
        {
            name: F.greatest(shape, F.lit(_MIN_SHAPE))
            for name, shape in shape_params.items()
        }
    )
    lower_bound = beta_lower_bound(F.col("alpha"), F.col("beta"), config.confidence)
    lower_bound = F.when(
        F.expr("variance > 0 AND bad_share < 1"), lower_bound
    ).otherwise(F.col("bad_share"))
    return posterior.select(
        *_HIERARCHY_LEVELS[:-1],
        "n",
        "n_bad",
        "bad_share",
        lower_bound.alias("bad_share_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of a beta distribution. `confidence` must be at least 0.5.

    The cube root of the odds is approximately a ratio of two normal variables (Paulson, "An Approximate
    Normalization of the Analysis of Variance Distribution", 1942), so the bound comes from solving a quadratic.
    Unlike a normal approximation, this accounts for the skewed posterior of a host with few pages.
    """
    z = NormalDist().inv_cdf(confidence)
    bad_variance = 1 / (9 * alpha)
    good_variance = 1 / (9 * beta)
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    numerator = bad_mean**2 - z**2 * bad_variance
    denominator = bad_mean * good_mean + z * F.sqrt(
        numerator * good_variance + good_mean**2 * bad_variance
    )
    lower_bound = (
        alpha
        * numerator**3
        / (alpha * numerator**3 + beta * F.greatest(denominator, F.lit(0.0)) ** 3)
    )
    return F.when((bad_mean > 0) & (numerator > 0), lower_bound).otherwise(0.0)


def _with_posterior(counts: DataFrame, prior_strength: float) -> DataFrame:
    """Add the beta posterior's mean and variance. The variance includes uncertainty in the prior mean."""
    concentration = F.col("n") + prior_strength
    mean = (F.col("n_bad") + prior_strength * F.col("prior")) / concentration
    variance = mean * (1 - mean) / (concentration + 1) + (
        prior_strength / concentration
    ) ** 2 * F.col("prior_variance")
    return counts.withColumns({"bad_share": mean, "variance": variance})


def _estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's concentration (alpha + beta) from the overdispersion among siblings."""
    parent_stats = (
        counts.where("n > 0")
        .groupBy(*parent_keys)
        .agg(
            F.expr("sum(n_bad * n_bad / n) - pow(sum(n_bad), 2) / sum(n) AS spread"),
            F.expr("sum(n_bad) / sum(n) * (1 - sum(n_bad) / sum(n)) AS unit"),
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(n) - sum(n * n) / sum(n) AS mass"),
        )
    )
    excess_dispersion, max_excess = parent_stats.selectExpr(
        "sum(spread - unit * freedom)", "sum(unit * (mass - freedom))"
    ).first()
    if not max_excess or max_excess < 1:
        return _USUAL_STRENGTH
    prior_strength = (
        max_excess / excess_dispersion - 1 if excess_dispersion > 0 else _MAX_STRENGTH
    )
    return round(min(max(prior_strength, _MIN_STRENGTH), _MAX_STRENGTH), 6)


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add `domain` and `suffix`, ignoring userinfo and port. An IP address is its own domain, with no suffix."""
    hostname = F.col("name")
    hosts = hosts.withColumn(
        "name", F.regexp_replace("host", r"(?s)\A.*@|\.?(?::[0-9]*)?\z", "")
    )
    is_ip_address = hostname.rlike(r"\A(?:[0-9.]+\z|\[)")
    ancestor_cols = {
        "domain": F.when(is_ip_address, hostname).otherwise(
            F.expr("substring_index(name, '.', -n_labels - 1)")
        ),
        "suffix": F.when(is_ip_address, "").otherwise(
            F.expr("substring_index(name, '.', -n_labels)")
        ),
        "web": F.lit(""),
    }
    return (
        hosts.withColumn("n_labels", suffix_length(hostname, suffixes))
        .withColumns(ancestor_cols)
        .drop("name", "n_labels")
    )


def _host() -> Column:
    return lower_ascii(_url_part(1))


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL, group)
