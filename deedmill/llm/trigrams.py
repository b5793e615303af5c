"""A trigram index for finding the candidate documents that a regular expression may match.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A posting list is stored as
one bitmap per block of 64 consecutive ids, so lists are intersected 64 documents at a time and a
very common trigram is never collected into one partition. The index is case-insensitive.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    length,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    substring,
)

from deedmill.llm.text import select_texts

# A subpattern is expanded into its exact set of matching strings up to this size.
_MAX_STRINGS = 16
# Nested character classes, class intersections and ``\v`` differ between Java and Python.
_AMBIGUOUS_SYNTAX_PATTERN = re.compile(r"\[(?:\\.|[^]\\])*\[|&&|\\v")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """Conjunction: a text must satisfy every subquery."""

    parts: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    """Disjunction: a text must satisfy at least one subquery."""

    parts: tuple["Query", ...]


# A plain string matches texts that contain that trigram.
Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())


def _all_of(parts: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(parts))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _to_query(match_info: set[str] | Query) -> Query:
    """Convert a subpattern's exact set of matches to a query. Return a query unchanged."""
    if not isinstance(match_info, set):
        return match_info
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(match_info)
    )


def _analyze_alternation(alternatives: Sequence[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_to_query, alternatives))


def _analyze_element(opcode: int, value) -> set[str] | Query:
    """Analyze one element of a parsed pattern. Unsupported elements match any text."""
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_element(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = value
        if (min_count, max_count) == (0, 1):
            return _analyze_alternation([{""}, _analyze_sequence(body)])
        return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | Query:
    """Analyze a concatenation, expanding adjacent elements together to find trigrams across them."""
    parts, prefixes = [], {""}
    for element in elements:
        match_info = _analyze_element(*element)
        if not isinstance(match_info, set):
            parts, prefixes = [*parts, prefixes, match_info], {""}
        elif len(prefixes) * len(match_info) > _MAX_STRINGS:
            parts, prefixes = [*parts, prefixes], match_info
        else:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in match_info}
    return _all_of(map(_to_query, [*parts, prefixes])) if parts else prefixes


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that is satisfied by every text containing a match for ``pattern``.

    Return :data:`MATCH_ALL` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _AMBIGUOUS_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _extract_query_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_extract_query_trigrams, query.parts))
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a ``documents`` bitmap per ``block`` and ``trigram`` of lowercased UTF-8 bytes.

    Written out sorted by trigram, the index can be reused for any pattern. If it is queried
    directly, Spark pushes the trigram filter down to the scan and builds only those posting lists.
    """
    lowercased = select_texts(docs).selectExpr(
        "shiftright(doc_id, 6) AS block",
        "shiftleft(1L, int(coalesce(doc_id, 0) & 63)) AS bit",
        # In a Turkish locale, ``lower`` would map the letter I to a non-ASCII character.
        "binary(lower(replace(text, 'I', 'i'))) AS bytes",
    )
    starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)))
    return (
        lowercased.select("*", explode(starts).alias("start"))
        .groupBy(substring("bytes", col("start"), 3).alias("trigram"), "block")
        .agg(bit_or("bit").alias("documents"))
    )


def _evaluate_query(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(postings[query], lit(0))
    bitmaps = [_evaluate_query(part, postings) for part in query.parts]
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the indices of those ``queries``."""
    query_trigrams = sorted(set().union(*map(_extract_query_trigrams, queries)))
    trigram = col("trigram").cast("string")
    blocks = (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct(trigram, "documents"))).alias(
                "postings"
            )
        )
    )
    bitmaps = array(*[_evaluate_query(query, col("postings")) for query in queries])
    return (
        blocks.select("block", posexplode(bitmaps).alias("query", "documents"))
        .filter("documents != 0")
        .withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter("getbit(documents, place) = 1")
        .groupBy(expr("shiftleft(block, 6) + place").alias("doc_id"))
        .agg(collect_set("query").alias("queries"))
    )
