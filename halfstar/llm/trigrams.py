"""An inverted trigram index, and Boolean queries on it derived from regular expressions.

A text can match ``api_?key`` only if it has all trigrams of ``apikey`` or all of ``api_key`` (Cox,
"Regular Expression Matching with a Trigram Index", 2012). Trigrams are lowercased, so one index
serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.columns import text_or_empty
from halfstar.sources.outputs import write_stored

# A subpattern is expanded into literals only if it matches at most this many strings.
MAX_EXPANSIONS = 12
# The queries that a document satisfies are stored as a bitmask in one 64-bit integer.
MAX_QUERIES = 63

_REPEAT_OPCODES = syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT
_ZERO_WIDTH_OPCODES = syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of terms. Always true if there are no terms."""

    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of terms."""

    terms: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for the pattern.

    Returns ``MATCH_ALL`` if no trigram is required, or if the pattern uses Java-only syntax.
    """
    with warnings.catch_warnings():
        warnings.simplefilter("error", FutureWarning)
        try:
            return _build_sequence_query(syntax.parse(pattern))
        except (re.error, FutureWarning):
            return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def build_index(docs: DataFrame, include: Collection[str] | None = None) -> DataFrame:
    """Build the postings: each ``trigram`` with the ``doc_id`` of every text that contains it.

    For a single scan, use ``include`` to index only the trigrams that its queries reference.
    """
    pattern = (
        "(?s:...)" if include is None else _build_alternation_pattern(sorted(include))
    )
    matches = F.regexp_extract_all(text_or_empty(), F.lit(f"(?i)(?=({pattern}))"), 1)
    trigrams = F.array_distinct(F.transform(F.array_distinct(matches), F.lower))
    return docs.select(F.explode(trigrams).alias("trigram"), "doc_id")


def write_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the full index, sorted by trigram so that queries can skip most unrelated postings."""
    return write_stored(build_index(docs).orderBy("trigram", "doc_id"), folder)


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with a ``satisfied`` bitmask of its matches.

    Postings are intersected in one aggregation by document, so frequent trigrams cause no skew.
    Documents that share an id have their trigrams combined, which can only add candidates.
    """
    if len(queries) > MAX_QUERIES:
        raise ValueError(f"at most {MAX_QUERIES} queries can be answered at once")
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    bits = [
        F.when(_query_to_condition(query), 1 << i).otherwise(0)
        for i, query in enumerate(queries)
    ]
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select("doc_id", sum(bits, F.lit(0).cast("bigint")).alias("satisfied"))
        .filter("satisfied <> 0")
    )


def _query_to_condition(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("trigrams", query)
    is_all_of = isinstance(query, AllOf)
    return reduce(
        and_ if is_all_of else or_,
        map(_query_to_condition, query.terms),
        F.lit(is_all_of),
    )


def _build_alternation_pattern(trigrams: Sequence[str]) -> str:
    """Build a regex matching any of the sorted trigrams, testing each first character only once."""
    branches = [
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for prefix, group in groupby(trigrams, itemgetter(0))
    ]
    return "|".join(branches) or "(?!)"


def _build_sequence_query(items: Iterable[tuple]) -> Query:
    """Expand runs of items into literals where possible, then AND the runs and remaining items."""
    terms, run = [], {""}
    for item in _flatten_subpatterns(items):
        expansions = _expand_item(*item)
        if extended_run := _concat_expansions(run, expansions):
            run = extended_run
            continue
        terms.append(_strings_to_query(run))
        run = expansions or {""}
        if not expansions:
            terms.append(_build_item_query(*item))
    return _all_of([*terms, _strings_to_query(run)])


def _build_item_query(opcode: object, argument) -> Query:
    if opcode is syntax.BRANCH:
        return _any_of(map(_build_sequence_query, argument[1]))
    if opcode in _REPEAT_OPCODES and argument[0]:
        min_repeats, _, body = argument
        return _build_sequence_query(list(body) * min(min_repeats, 3))
    return MATCH_ALL


def _flatten_subpatterns(items: Iterable[tuple]) -> Iterator[tuple]:
    for opcode, argument in items:
        if opcode is syntax.SUBPATTERN:
            yield from _flatten_subpatterns(argument[-1])
        else:
            yield opcode, argument


def _expand_item(opcode: object, argument) -> set[str] | None:
    """Return the lowercased strings an item can match, or None if too many or not all ASCII."""
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if chr(argument).isascii() else None
    if opcode is syntax.RANGE and argument[1] - argument[0] < MAX_EXPANSIONS:
        branches = [
            [(syntax.LITERAL, code)] for code in range(argument[0], argument[1] + 1)
        ]
    elif opcode is syntax.IN:
        branches = [[member] for member in argument]
    elif opcode is syntax.BRANCH:
        branches = argument[1]
    elif opcode in _REPEAT_OPCODES and argument[1] < MAX_EXPANSIONS:
        branches = [
            list(argument[2]) * repeats
            for repeats in range(argument[0], argument[1] + 1)
        ]
    else:
        return None
    expansions = [
        reduce(
            _concat_expansions,
            (_expand_item(*item) for item in _flatten_subpatterns(branch)),
            {""},
        )
        for branch in branches
    ]
    return _limit_expansions(set().union(*expansions)) if all(expansions) else None


def _concat_expansions(
    left: set[str] | None, right: set[str] | None
) -> set[str] | None:
    return (
        _limit_expansions({a + b for a in left for b in right})
        if left and right
        else None
    )


def _limit_expansions(strings: set[str]) -> set[str] | None:
    return strings if len(strings) <= MAX_EXPANSIONS else None


def _strings_to_query(strings: set[str]) -> Query:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)
