import random

import pytest

from tallystar.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    is_in_fold,
    corrupt_text,
    make_labels_table,
    generate_long_row,
    generate_rows,
)

HIGH_QUALITY_ROWS = generate_rows(160)
LOW_QUALITY_ROWS = [
    (1000 + doc_id, corrupt_text(doc_id, text), source)
    for doc_id, text, source in generate_rows(40, 1)
]
LABELS = [(row[0], 1) for row in HIGH_QUALITY_ROWS] + [
    (row[0], 0) for row in LOW_QUALITY_ROWS
]


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    scores_df = queries.quality_scores(spark, folder).filter("held_out")
    labeled_df = scores_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    pass_rate_by_label = dict(labeled_df.groupBy("quality").avg("predicted").collect())
    assert pass_rate_by_label[1] >= 0.97 and pass_rate_by_label[0] <= 0.1


def test_scores_depend_only_on_text_and_training_labels(spark, tmp_path):
    rows = [
        *HIGH_QUALITY_ROWS,
        *LOW_QUALITY_ROWS,
        *EDGE_CASE_ROWS,
        generate_long_row(),
        (5000, HIGH_QUALITY_ROWS[0][1], "elsewhere"),
    ]
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9004, 0),
        (9004, 1),
        (777_777, 0),
        LABELS[0],
    ]
    flipped_labels = [
        (doc_id, 1 - label if is_in_fold(doc_id, 4) else label)
        for doc_id, label in LABELS
    ]
    first_df, second_df = (
        queries.quality_scores(
            spark, write_corpus(tmp_path / name, docs, labels=make_labels_table(labels))
        )
        for name, docs, labels in (
            ("a", rows, LABELS + edge_case_labels),
            ("b", rows[::-1], flipped_labels),
        )
    )
    scored_rows = first_df.collect()
    assert len(scored_rows) == len(rows) and collect_multiset(
        first_df
    ) == collect_multiset(second_df)
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == is_in_fold(row.doc_id, 4)
    by_id = {row.doc_id: row for row in scored_rows}
    assert (
        by_id[5000].score == by_id[0].score and by_id[9001].score == by_id[9002].score
    )
    assert all(by_id[doc_id].predicted == label for doc_id, label in LABELS)


def test_ranking_from_pairwise_preferences_filters_at_quantile_threshold(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, text + " ###" * doc_id, source)
        for doc_id, text, source in HIGH_QUALITY_ROWS[:100]
    ]
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(500)]
    docs = make_documents_df(spark, rows)
    features_df = quality.extract_features(docs)
    ranking = quality.fit_ranking(
        features_df, spark.createDataFrame(pairs, ["winner", "loser"])
    )
    threshold = quality.StrengthDistribution.of(ranking, features_df).quantile(0.3)
    passing_df = quality.QualityClassifier(ranking, threshold, pass_mark=0.5).passing(
        docs
    )
    passing_ids = {row.doc_id for row in passing_df.collect()}
    assert passing_df.columns == docs.columns and abs(len(passing_ids) - 70) <= 1
    assert len(passing_ids & set(range(70))) >= 65


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_documents_pass_without_labels(spark, tmp_path, rows):
    scores_df = queries.quality_scores(
        spark, write_corpus(tmp_path, rows, labels=make_labels_table([]))
    )
    assert [row.predicted for row in scores_df.collect()] == [1] * len(rows)
