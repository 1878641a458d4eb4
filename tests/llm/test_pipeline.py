import random
from collections import Counter

import corpus_pipeline
from tallystar.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    corrupt_text,
    make_labels_table,
    generate_long_row,
    generate_rows,
    generate_text,
    sha256,
    split_words,
)


def collect_stage_results(spark, folder: str) -> list[list]:
    docs = queries.read_table(spark, folder)
    results = []
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes or stage_number == len(
            corpus_pipeline.STAGES
        )
        result_df.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    long_text = generate_text(random.Random(5), 4000)
    high_quality = [*generate_rows(120), (200, long_text, "b")]
    low_quality = [
        (300 + n, corrupt_text(n, text), source)
        for n, text, source in generate_rows(30, seed=1)
    ]
    duplicates = [(400, high_quality[0][1], "c")]
    near_duplicates = [(500, f"{long_text} ta", "c")]
    labels = make_labels_table(
        [(row[0], 1) for row in high_quality[::2]]
        + [(row[0], 0) for row in low_quality[:20]]
    )
    folder = write_corpus(
        tmp_path,
        high_quality + low_quality + duplicates + near_duplicates,
        labels=labels,
    )
    *filtered, mixed, encoded = collect_stage_results(spark, folder)
    for actual, expected in zip(
        filtered,
        [
            high_quality + duplicates + near_duplicates,
            high_quality + near_duplicates,
            high_quality,
        ],
    ):
        assert sorted(row.doc_id for row in actual) == [row[0] for row in expected]
    budget = 1.5 * sum(len(split_words(row[1])) for row in high_quality)
    assert budget - 4000 < sum(len(split_words(row.text)) for row in mixed) <= budget
    doc_counts = Counter((row.doc_id, sha256(row.text)) for row in mixed)
    assert max(doc_counts.values()) == 2
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == doc_counts


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, generate_long_row()]
    quality_filtered, exact_deduped, near_deduped, mixed, encoded = (
        collect_stage_results(
            spark, write_corpus(tmp_path, rows, labels=make_labels_table([]))
        )
    )
    # Deduplication drops two of the three null or blank texts and one of the two identical rows.
    assert (len(quality_filtered), len(exact_deduped), len(near_deduped)) == (
        len(rows),
        *[len(rows) - 3] * 2,
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not collect_multiset(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], labels=make_labels_table([]))
        )
    )
