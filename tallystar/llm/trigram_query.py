"""Compile regular expressions into trigram queries for prefiltering documents.

This follows Russ Cox, "Regular Expression Matching with a Trigram Index" (2012), using the syntax
tree from Python's regex parser. Trigrams are built from ASCII-lowercased UTF-8 bytes, and patterns
are parsed in ASCII mode. Unsupported constructs add no constraint, so there are no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# Maximum number of alternative strings tracked at once.
_MAX_STRINGS = 64


@dataclass(frozen=True)
class AllOf:
    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return a trigram query satisfied by every text that matches `pattern`."""
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def _all_of(terms: Iterable[Query]) -> Query:
    return AllOf(frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else AnyOf(terms)


def _as_query(known: set[bytes] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return all strings the concatenated nodes can match, or a query if there are too many."""
    required, strings = [], {b""}
    for node_info in (_analyze_node(*node) for node in nodes):
        if not isinstance(node_info, set):
            required += [_as_query(strings), node_info]
            strings = {b""}
            continue
        if len(strings) * len(node_info) > _MAX_STRINGS:
            required.append(_as_query(strings))
            suffixes = {text[-2:] for text in strings}
            strings = (
                suffixes if len(suffixes) * len(node_info) <= _MAX_STRINGS else {b""}
            )
        strings = {prefix + suffix for prefix in strings for suffix in node_info}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _analyze_alternation(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if all(isinstance(branch, set) for branch in branches):
        strings = set().union(*branches)
        return strings if len(strings) <= _MAX_STRINGS else _as_query(strings)
    return _any_of(map(_as_query, branches))


def _analyze_node(opcode, value) -> set[bytes] | Query:
    match opcode.name, value:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_STRINGS:
            return _analyze_alternation(
                [_analyze_node(_parser.LITERAL, code) for code in range(low, high + 1)]
            )
        case "IN", members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, added_flags, _, subpattern) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_sequence(subpattern)
        case ("AT" | "ASSERT" | "ASSERT_NOT"), _:
            return {b""}
        case ("MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT"), (
            min_count,
            max_count,
            subpattern,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_sequence(subpattern)])
            prefix_info = _analyze_sequence(list(subpattern) * min(min_count, 3))
            return (
                prefix_info if min_count == max_count <= 3 else _as_query(prefix_info)
            )
    return MATCH_ALL
