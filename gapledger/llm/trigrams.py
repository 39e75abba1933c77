"""Build a trigram index of documents and compile regular expressions into Boolean queries against it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012): a text can match
`secret|token` only if it contains `sec`, `ecr`, `cre` and `ret`, or `tok`, `oke` and `ken`. Trigrams are ASCII
and lower-cased. Queries may produce false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, product
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_EXPANSIONS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    @classmethod
    def of(cls, pattern: str) -> TrigramQuery:
        """Build a prefilter query for `pattern`, which must have the same semantics in Python and Java."""
        return _sequence_query(_parser.parse(pattern))

    @classmethod
    def all_of(cls, queries: Iterable[TrigramQuery]) -> TrigramQuery:
        return cls(
            True,
            frozenset().union(
                *(query.terms if query.needs_all else {query} for query in queries)
            ),
        )

    @classmethod
    def any_of(cls, queries: Iterable[TrigramQuery]) -> TrigramQuery:
        """Combine queries with OR, dropping alternatives that are subsumed by a less restrictive one."""
        queries = {cls.all_of([query]) for query in queries}
        minimal_queries = [
            query
            for query in queries
            if not any(other.terms < query.terms for other in queries)
        ]
        return (
            minimal_queries[0]
            if len(minimal_queries) == 1
            else cls(False, frozenset(minimal_queries))
        )

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query. If there are none, the index cannot prune any documents."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def bitmap(self, postings: Column) -> Column:
        """Evaluate the query with bitwise AND/OR over one shard's map of trigram to posting bitmap."""
        operands = [
            (
                F.coalesce(postings[term], F.lit(0))
                if isinstance(term, str)
                else term.bitmap(postings)
            )
            for term in self.terms
        ]
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR, operands
        )


def build_index(texts: DataFrame, vocabulary: set[str] | None = None) -> DataFrame:
    """Index each `text` by its numeric `slot`, with one `slots` bitmap per `trigram` and 64-slot `shard`.

    Pass `vocabulary` to index only the trigrams that a known set of queries needs.
    Posting lists are split across shards, so frequent trigrams do not become hot keys.
    """
    trigram_pattern = (
        r"[\x00-\x7F]{3}" if vocabulary is None else _trie_pattern(sorted(vocabulary))
    )
    trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({trigram_pattern}))"), 1)
    )
    return (
        texts.select("slot", F.explode_outer(trigrams).alias("trigram"))
        .where("trigram IS NOT NULL")
        .groupBy(
            F.lower("trigram").alias("trigram"), F.shiftright("slot", 6).alias("shard")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS slots"))
    )


def search(
    index: DataFrame, queries: Mapping[str, TrigramQuery] | Mapping[int, TrigramQuery]
) -> DataFrame:
    """Return each matching `slot` with its matched query keys in `satisfied`. Every query must contain a trigram."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    postings = F.expr(
        "map_from_entries(collect_list(struct(trigram, slots))) AS postings"
    )
    shards = (
        index.where(F.col("trigram").isin(*query_trigrams))
        .groupBy("shard")
        .agg(postings)
    )
    bitmaps = F.map_from_arrays(
        F.lit(list(queries)),
        F.array(*(q.bitmap(F.col("postings")) for q in queries.values())),
    )
    return (
        shards.select("shard", bitmaps.alias("bitmaps"))
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .selectExpr(
            "shiftleft(shard, 6) | bit AS slot",
            "map_keys(map_filter(bitmaps, (name, slots) -> getbit(slots, bit) = 1)) AS satisfied",
        )
        .where("size(satisfied) > 0")
    )


def _sequence_query(sequence: Iterable[tuple]) -> TrigramQuery:
    """Split a regex sequence into segments with few literal expansions, and require one expansion of each."""
    subqueries, segment_expansions = [], {""}
    for opcode, argument in sequence:
        expansions = _expand_element(opcode, argument)
        if concatenated := _concat_expansions([segment_expansions, expansions]):
            segment_expansions = concatenated
            continue
        subqueries.append(_any_literal_query(segment_expansions))
        segment_expansions = expansions or {""}
        if expansions is None:
            subqueries.append(_element_query(opcode, argument))
    return TrigramQuery.all_of([*subqueries, _any_literal_query(segment_expansions)])


def _element_query(opcode: object, argument: tuple) -> TrigramQuery:
    if opcode is node.BRANCH:
        return TrigramQuery.any_of(map(_sequence_query, argument[-1]))
    if opcode is node.SUBPATTERN or (_is_repeat(opcode) and argument[0] > 0):
        return _sequence_query(argument[-1])
    return TrigramQuery.all_of([])


def _expand_element(opcode: object, argument) -> set[str] | None:
    """Return the lower-cased strings a regex element can match, or None if they are too many or unknown."""
    if opcode is node.LITERAL:
        return _expand_char_range(argument, argument)
    if opcode is node.RANGE:
        return _expand_char_range(*argument)
    if opcode is node.IN:
        return _union_expansions(_expand_element(*member) for member in argument)
    if opcode is node.BRANCH:
        return _union_expansions(map(_expand_sequence, argument[-1]))
    if opcode is node.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if _is_repeat(opcode) and argument[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, body = argument
        return _union_expansions(
            _concat_expansions([_expand_sequence(body)] * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return {""} if opcode in (node.AT, node.ASSERT, node.ASSERT_NOT) else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return _concat_expansions(_expand_element(*element) for element in sequence)


def _is_repeat(opcode: object) -> bool:
    return opcode in (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT)


def _expand_char_range(first: int, last: int) -> set[str] | None:
    """Expand a narrow ASCII range, or return None. Wide ranges such as 0-9 would add many unselective trigrams."""
    return (
        {chr(code).lower() for code in range(first, last + 1)}
        if last < 0x80 and last - first < 8
        else None
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    return (
        None
        if None in alternatives
        or len(union := set().union(*alternatives)) > _MAX_EXPANSIONS
        else union
    )


def _concat_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for part in parts:
        if part is None or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = set(map("".join, product(expansions, part)))
    return expansions


def _any_literal_query(literals: set[str]) -> TrigramQuery:
    trigrams = (
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in literals
    )
    return TrigramQuery.any_of(TrigramQuery(True, terms) for terms in trigrams)


def _trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words that tests each common prefix only once."""
    if not words[0]:
        return ""
    branches = groupby(words, key=lambda word: word[0])
    alternatives = (
        rf"\x{ord(char):02x}{_trie_pattern([word[1:] for word in group])}"
        for char, group in branches
    )
    return f"(?:{'|'.join(alternatives)})"
