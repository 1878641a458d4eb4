import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import loser_tree, queries
from tallystar.llm.anchors import AnchorSelector
from tallystar.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
    generate_text,
    sha256,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, size, removed spans and retained bytes by counting all byte windows."""
    texts = [(text or "").encode() for _, text, _ in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        removed_mask = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed_mask[i + 1 : i + 1 + length] = True
        spans = tuple(
            map(tuple, np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist())
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask[1:-1]].tobytes()
        results.append((row[0], len(text), spans, retained_bytes))
    return results


def lcps_of(strings: list[bytes]) -> list[int]:
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def merge_sorted_runs(runs: list[list[bytes]]) -> tuple[list[bytes], list[int]]:
    strings = sum(runs, [])
    bounds = list(accumulate(map(len, runs), initial=0))
    order, lcps = loser_tree.merge_runs(strings, sum(map(lcps_of, runs), []), bounds)
    return [strings[i] for i in order], lcps


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("\x00ab", max_size=6).map(str.encode)).map(sorted), min_size=1
    )
)
def test_loser_tree_returns_sorted_strings_and_lcps(runs):
    strings = sorted(sum(runs, []))
    assert merge_sorted_runs(runs) == (strings, lcps_of(strings))


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    rng = random.Random(0)
    original_compare = loser_tree._compare
    compared_lengths = []

    def spy_compare(left: bytes, right: bytes, known_lcp: int):
        result = original_compare(left, right, known_lcp)
        compared_lengths.append(result[0] - known_lcp)
        return result

    monkeypatch.setattr(loser_tree, "_compare", spy_compare)
    runs = [sorted(b"x" * 500 + rng.randbytes(4) for _ in range(50)) for _ in range(16)]
    _, lcps = merge_sorted_runs(runs)
    assert sum(compared_lengths) == sum(lcps) - sum(sum(lcps_of(run)) for run in runs)


def test_anchor_selection_avoids_frequent_line():
    rng = random.Random(3)
    line = generate_text(rng, 40).encode()[:150]
    texts = [
        generate_text(rng, 60).encode() + line + generate_text(rng, 60).encode()
        for _ in range(200)
    ]
    data = b"".join(texts)
    offsets = np.array(list(accumulate(map(len, texts), initial=0)))

    def count_anchors_in_line(selector: AnchorSelector) -> int:
        segments = selector.stretches(np.frombuffer(data, np.uint8), offsets)
        return sum(
            data[i : i + 32] in line
            for _, _, anchor_offsets, _ in segments
            for i in anchor_offsets
        )

    seeds = [line[i : i + 32] for i in range(len(line) - 31)]
    assert count_anchors_in_line(AnchorSelector(200)) >= 200
    assert count_anchors_in_line(AnchorSelector(200, seeds, [200] * len(seeds))) == 0


def test_duplicate_substrings_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    passage = generate_text(rng, 90)
    digits = "".join(rng.choices("0123456789", k=900))
    rows = [
        *generate_rows(30),
        *EDGE_CASE_ROWS,
        generate_long_row(40_000),
        *(
            (
                100 + n,
                f"{generate_text(rng, n)} {passage} {generate_text(rng, 30 - n)}",
                "a",
            )
            for n in range(30)
        ),
        (None, passage[7:300], "a"),
        *[(140, generate_text(rng, 100), "a")] * 2,
        (141, f"<{digits[:200]}>", "a"),
        (142, f"[{digits[:200]}]", "a"),
        (143, f"<{digits[200:399]}>", "a"),
        (144, f"[{digits[200:399]}]", "a"),
        (145, f"{digits[400:650]}|{digits[400:650]}", "a"),
        (146, "z" * 200, "a"),
        (147, "y" * 201, "a"),
        (148, "漢字" * 30_000, "a"),
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, write_corpus(tmp_path, rows))
    ) == Counter(
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force_dedup(rows, 200)
    )


@pytest.mark.parametrize("length", [1, 17, 21])
def test_dedup_matches_brute_force_on_random_binary_alphabet_texts(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("\x00b", k=rng.randrange(300))), "a")
        for n in range(150)
    ]
    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), length, range_bytes=999
    ).collect()
    assert Counter(
        (*row[:2], tuple(row.spans), bytes(row.kept)) for row in actual
    ) == Counter(brute_force_dedup(rows + EDGE_CASE_ROWS, length))


def test_dedup_matches_brute_force_with_small_ranges_low_fan_out_and_frequent_seeds(
    spark,
):
    rows = [
        (n, f"{text} a line that all of them have {n}", s)
        for n, text, s in generate_rows(150)
    ]
    rows += rows[:5]
    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows), 32, range_bytes=999, fan_out=3
    ).collect()
    assert Counter(
        (*row[:2], tuple(row.spans), bytes(row.kept)) for row in actual
    ) == Counter(brute_force_dedup(rows, 32))


def test_empty_table_returns_no_duplicate_substrings(spark, tmp_path):
    assert queries.repeated_passages(spark, write_corpus(tmp_path, [])).count() == 0
