"""Scan texts for credentials using a trigram index.

Each rule's regex is compiled to a Boolean trigram query. Posting lists narrow each segment to
candidate texts, and the regex runs only on those. A rule with no required trigrams, such as the
hexadecimal key rule, must scan every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallystar.llm.batches import Batches
from tallystar.llm.documents import sanitize_texts
from tallystar.llm.trigram_index import index_batches, iter_segments
from tallystar.llm.trigram_query import trigram_query

_FINDINGS_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting credentials.

    Reports leftmost non-overlapping matches, except those whose `group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials that can be identified by their published formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Index and search the texts in one pass. Returns the same result as `search_index`."""
    search = _make_search_fn(rules)
    return sanitize_texts(docs_df).mapInArrow(
        lambda batches: search(index_batches(batches)), _FINDINGS_SCHEMA
    )


def search_index(index_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id` and the `spans` matched by the rules for every indexed row, regardless of id.

    Spans are end-exclusive code point offsets, sorted by start and then by rule order. Spans from
    different rules may overlap. Null or empty texts have no spans, and long texts are searched in
    full. Duplicate rows each produce a result, other columns are ignored, and empty input returns
    no rows.
    """
    return index_df.mapInArrow(_make_search_fn(rules), _FINDINGS_SCHEMA)


def _make_search_fn(rules: Sequence[Rule]):
    compiled_rules = [
        (rule, trigram_query(rule.pattern), re.compile(rule.pattern, re.ASCII))
        for rule in rules
    ]

    def search(batches: Batches) -> Batches:
        for segment in iter_segments(batches):
            spans_by_row = [[] for _ in range(len(segment.texts))]
            for rule, query, pattern in compiled_rules:
                for row in segment.candidates(query).tolist():
                    spans_by_row[row] += [
                        (rule.kind, *match.span())
                        for match in pattern.finditer(segment.texts[row].as_py())
                        if len(match[rule.group] or "") >= rule.min_length
                    ]
            spans = [
                sorted(row_spans, key=lambda span: span[1])
                for row_spans in spans_by_row
            ]
            yield pa.record_batch(
                {"doc_id": segment.doc_ids, "spans": pa.array(spans, _SPANS_TYPE)}
            )

    return search
