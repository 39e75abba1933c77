"""Tests for the trigram index and secret scanning. All credentials are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapledger.llm import trigrams
from gapledger.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, find_secrets
from gapledger.llm.trigrams import TrigramQuery
from tests.llm import by_hand
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    lower_ascii,
    generate_prose,
    uses_python_udf,
    with_edge_case_rows,
)

PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\d", "é", "[a-c]"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])).map(
            lambda pair: f"(?:{pair[0]}){pair[1]}"
        ),
    ),
    max_leaves=8,
)


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in lower_ascii(text)
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("api_?key", "api i_k ike key pi_ pik _ke"),
        ("abcd?", "abc"),
        ("(abc.*def)+", "abc def"),
        ("abc|x", ""),
        ("(abc)*", ""),
        ("[0-9a-f]{24,}", ""),
    ],
)
def test_query_extracts_required_trigrams(pattern, expected):
    assert TrigramQuery.of(pattern).trigrams() == set(expected.split())


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_query_has_no_false_negatives(data):
    pattern = data.draw(PATTERNS)
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), TrigramQuery.of(pattern)
    )


def test_search_returns_exactly_the_matching_texts(spark):
    rng = random.Random(1)
    texts = {7 * i - 500: "".join(rng.choices("abcAB é", k=40)) for i in range(300)}
    queries = {
        pattern: TrigramQuery.of(pattern) for pattern in ("abca", "(aab|bbc).*cab")
    }
    index = trigrams.build_index(
        spark.createDataFrame(list(texts.items()), "slot long, text string")
    )
    expected = {
        slot: [name for name in queries if matches_query(text, queries[name])]
        for slot, text in texts.items()
    }
    assert dict(trigrams.search(index, queries).collect()) == {
        slot: names for slot, names in expected.items() if names
    }


def test_base_rule_spans_match_full_scan(spread_spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "x1",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "EXAMPLE0", "0123456789ab"]
    texts = [
        "😀 Secret\" = '"
        + "ab" * 12
        + "' token=abc AKIA"
        + "X" * 16
        + " AKIA"
        + "X" * 15,
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
        generate_prose(1, 100_000) + " passwd: madeup",
        "token=madeup " * 20_000,
    ]
    rows = [*with_edge_case_rows(texts), (0, "another text under the first ID")]
    result_df = find_secrets(make_documents_df(spread_spark, rows), BASE_RULES)
    actual = [
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.spans])
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, by_hand.base_secrets(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(result_df)


def test_detects_each_known_secret_format(spark):
    secrets = {
        "private_key": "-----BEGIN EC PRIVATE KEY-----\n" + "A" * 20,
        "forge_token": "ghp_" + "x" * 36,
        "chat_token": "xoxb-" + "x" * 12,
        "payment_key": "sk_live_" + "x" * 16,
        "cloud_api_key": "AIza" + "x" * 35,
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxx",
        "bearer": "Authorization: Bearer " + "x" * 16,
        "url_password": "://nobody:madeup@",
    }
    texts = [
        f"{generate_prose(1, 30)} {secret} {generate_prose(2, 30)}"
        for secret in secrets.values()
    ]
    rows = (
        find_secrets(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert list(secrets) == [rule.kind for rule in FORMAT_RULES]
    assert [
        (s.kind, texts[row.doc_id][s.start : s.end]) for row in rows for s in row.spans
    ] == list(secrets.items())


def test_rules_without_trigrams_bypass_index(spark):
    [row] = find_secrets(
        make_documents_df(spark, [(1, "pin 1234")]), [SecretRule("pin", "[0-9]{4}")]
    ).collect()
    assert [(span.start, span.end) for span in row.spans] == [(4, 8)]


def test_handles_empty_input(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
