"""Find a hostname's public suffix using rules in Public Suffix List format.

Sites under the same suffix have different owners. Without a rule for a hosting provider, all of its customers
would be grouped into one domain and share its reputation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common two-label public suffixes.
COMMON_SUFFIXES = (
    "ac.jp",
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
    "com.tw",
    "edu.au",
    "gov.uk",
    "ne.jp",
    "net.au",
    "or.jp",
    "org.au",
    "org.uk",
)


def read_suffixes(path: str | Path) -> tuple[str, ...]:
    """Read the rules from a local Public Suffix List file, adding Punycode forms of internationalised rules."""
    lines = map(str.split, Path(path).read_text(encoding="utf-8").splitlines())
    rules = {
        tokens[0].lower()
        for tokens in lines
        if tokens and not tokens[0].startswith("//")
    }
    return tuple(
        sorted(rules | {".".join(map(_to_punycode, rule.split("."))) for rule in rules})
    )


def suffix_length(hostname: Column, rules: Sequence[str]) -> Column:
    """Return the number of labels in the hostname's public suffix: 1 unless a longer rule matches.

    The wildcard `*.ck` matches any label before `ck`. An exception such as `!www.ck` marks a registrable
    domain and overrides all other rules.
    """
    suffix_groups = defaultdict(list)
    for rule in rules:
        suffix = rule.lstrip("!*.")
        suffix_groups[rule.removesuffix(suffix), suffix.count(".") + 1].append(suffix)
    exceptions, lengths = [], [F.lit(1)]
    for (prefix, n_labels), suffixes in suffix_groups.items():
        is_match = F.substring_index(hostname, ".", -n_labels).isin(suffixes)
        if prefix == "!":
            exceptions.append(F.when(is_match, n_labels - 1))
        else:
            lengths.append(F.when(is_match, n_labels + prefix.count("*")))
    return F.coalesce(*exceptions, F.array_max(F.array(*lengths)))


def _to_punycode(label: str) -> str:
    return label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
