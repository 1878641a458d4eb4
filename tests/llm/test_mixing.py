from collections import Counter
from itertools import cycle

import pytest

from tallystar.llm import queries
from tallystar.llm.mixing import mix_sources
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
    split_words,
)

ROWS = generate_rows(600) + EDGE_CASE_ROWS + [(9200, " ", "wordless")]


def compute_redistributed_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: remaining_budget * weight / uncapped_weight
            for s, weight in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 2 * source_sizes[s]
            for s, share in shares.items()
            if share > 2 * source_sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return queries.training_mix(make_documents_df(spark, ROWS))


def test_sampled_sizes_approximate_redistributed_targets(mix):
    result = mix.per_document().collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for row in result:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in result)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 2 * max_doc_size
        for source in source_sizes
    )
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < max_doc_size


def test_mix_emits_planned_copies_and_interleaves_sources_evenly(mix):
    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    rows = mixed_df.collect()
    planned_copies = Counter()
    for row in mix.per_document().collect():
        planned_copies[row.doc_id, row.source] += row.copies
    assert Counter((row.doc_id, row.source) for row in rows) == +planned_copies

    def compute_source_a_share(batch: list) -> float:
        sizes = [(row.source, len(split_words(row.text))) for row in batch]
        return sum(size for source, size in sizes if source == "a") / sum(
            n for _, n in sizes
        )

    assert compute_source_a_share(rows[:200]) == pytest.approx(
        compute_source_a_share(rows[-200:]), abs=0.03
    )


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(spark, mix):
    result_df = queries.training_mix(
        make_documents_df(spark, ROWS[::-1], partitions=7)
    ).per_document()
    assert collect_multiset(result_df) == collect_multiset(mix.per_document())
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_excludes_unweighted_sources_and_caps_copies_at_max_epochs(spark):
    rows = [*ROWS[:40], generate_long_row()]
    weights_df = spark.createDataFrame(
        [("b", 1.0), ("c", 0.0), ("x", 9.0)], ["source", "weight"]
    )
    result = mix_sources(
        make_documents_df(spark, rows), weights_df, budget_share=9, max_epochs=3
    )
    assert set(collect_multiset(result.per_document(), "source", "copies")) == {
        ("a", 0),
        ("b", 3),
        ("c", 0),
        ("d", 0),
    }


def test_empty_table_returns_empty_mix(spark, tmp_path):
    assert queries.source_mix(spark, write_corpus(tmp_path, [])).count() == 0
