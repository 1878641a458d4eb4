import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import queries
from tallystar.llm.secret_scan import RULES, Rule, search_index
from tallystar.llm.trigram_index import build_index, index_batches, iter_segments
from tallystar.llm.trigram_query import MATCH_ALL, trigram_query
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
    sha256,
)

# All credentials below are fake test data.
SECRET_TEST_CASES = {
    "🙂é PassWord = 'hunter22' and API_KEY:abcdef": "assign:3:23,assign:29:43",
    "token=short secret=token: abcdefgh": "",
    "toKen=abcdefgh ſecret=abcdefgh": "",
    f'apikey"="{"ab12" * 6}"': "assign:0:33,hex:9:33",
    f"AKIA{'X' * 16} AKIA{'X' * 15} akia{'X' * 16}": "access:0:20",
    f"{'f' * 23} {'F' * 30} {'0' * 24}": "hex:55:79",
    f"{'1' * 24}apikey=abcdef": "hex:0:25,assign:24:37",
    "-----BEGIN EC PRIVATE KEY-----": "private_key:0:30",
    f"ghp_{'x' * 36} xoxb-{'1' * 10}": "github:0:40,slack:41:56",
    f"Bearer eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8}": "bearer:0:39,jwt:7:39",
    "db://user:made-up@host and http://host:80/a@b": "url_password:2:18",
}
PATTERNS = st.recursive(
    st.sampled_from(
        [*"abcAé.", "abc", "bca", "[ab]", "[^a]", "[a-c]", r"\b", r"\w", "(?!b)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}"] * 4
            + "(?:{}|{}) ({})?{} ({})+{} ({})*{} ({}){{2}}{} (?i:{}){}".split()
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


def candidates(pattern: str, texts: list[str]) -> list[int]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (segment,) = iter_segments(index_batches([batch]))
    return segment.candidates(trigram_query(pattern)).tolist()


@settings(deadline=None, database=None, max_examples=500)
@given(
    PATTERNS,
    st.lists(st.lists(st.sampled_from([*"abcABé ", "abc"]), max_size=6), min_size=8),
)
def test_trigram_index_has_no_false_negatives(pattern, fragments):
    texts = list(map("".join, fragments))
    matching_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= set(candidates(pattern, texts))


def test_posting_lists_prune_candidates_unless_rule_has_no_trigrams():
    texts = ["a TOKEN here", "tok", "en", "", "api key", "my_apikey"]
    assert candidates(RULES[0].pattern, texts) == [0, 5]
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_detects_injected_secrets_without_false_positives(spark, tmp_path):
    long_text = generate_long_row()[1]
    trailing_secret_case = {
        f"{long_text} {'a' * 24}": f"hex:{len(long_text) + 1}:{len(long_text) + 25}"
    }
    spans_by_text = SECRET_TEST_CASES | trailing_secret_case
    rows = [
        *generate_rows(30),
        *EDGE_CASE_ROWS,
        *((n, text, "a") for n, text in enumerate(spans_by_text, 100)),
    ]
    expected = Counter()
    for doc_id, text, _ in rows:
        spans, base_kinds = spans_by_text.get(text, ""), ("assign", "access", "hex")
        base_spans = ",".join(
            span for span in spans.split(",") if span.startswith(base_kinds)
        )
        expected[doc_id, *map(spans.count, base_kinds), sha256(base_spans), spans] += 1
    assert (
        collect_multiset(queries.secret_findings(spark, write_corpus(tmp_path, rows)))
        == expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_saved_index_supports_new_rules(spark, tmp_path, rows):
    build_index(make_documents_df(spark, rows)).write.parquet(str(tmp_path / "index"))
    result_df = search_index(
        spark.read.parquet(str(tmp_path / "index")), [Rule("x", "tw(ice|ine)")]
    )
    assert Counter((row.doc_id, *row.spans) for row in result_df.collect()) == Counter(
        (9007, ("x", 17, 22)) if row[0] == 9007 else row[:1] for row in rows
    )
