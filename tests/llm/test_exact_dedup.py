from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from tallystar.llm import exact_dedup, queries
from tallystar.llm.duckdb_sql import EXACT_DEDUP_SQL
from tallystar.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_corpus,
    make_documents_df,
    generate_long_row,
    generate_rows,
    make_documents_table,
)

ROWS = [
    *generate_rows(30),
    *EDGE_CASE_ROWS,
    generate_long_row(),
    (9101, generate_long_row()[1] + "!", "a"),
    (100, "same text", "a"),
    (101, "s a m e\ttext", "a"),
    (102, "s\na\nm\ne text", "b"),
    (103, "Same text", "a"),
    (104, "same text", "a"),
    (None, "same   te xt", "a"),
    *((200 + i, "a much copied text", "c") for i in range(150)),
]
DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def compute_expected_rows(rows: list[tuple], num_columns: int = 5) -> Counter:
    connection = duckdb.connect()
    connection.register(
        "documents", make_documents_table(rows).select(["doc_id", "text"])
    )
    return Counter(
        row[:num_columns] for row in connection.sql(EXACT_DEDUP_SQL).fetchall()
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_dedup_decisions_match_duckdb(spark, tmp_path, rows):
    assert collect_multiset(
        queries.exact_copies(spark, write_corpus(tmp_path, rows))
    ) == compute_expected_rows(rows)


def test_hash_collisions_do_not_merge_distinct_texts(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_MASKS", 0)
    source_path = f"{write_corpus(tmp_path, ROWS)}/documents.parquet"
    stream = DedupStream(
        spark, source_path, f"{tmp_path}/state", lambda text: substring(text, 1, 1)
    )
    assert collect_multiset(
        stream.catch_up().decisions(), *DECISION_COLUMNS
    ) == compute_expected_rows(ROWS, 4)


def test_state_survives_restart_and_longer_late_duplicate_is_retained(spark, tmp_path):
    initial_rows = [(1, "ab", "a"), (2, "a b", "a"), (3, "other", "a")]
    late_rows = [(4, "a  b", "a"), (5, "other", "a"), (6, "new", "a")]
    source_path = f"{write_corpus(tmp_path, initial_rows)}/documents.parquet"
    state_path = f"{tmp_path}/state"
    DedupStream(spark, source_path, state_path).catch_up(files_per_batch=2)
    pq.write_table(make_documents_table(late_rows), f"{source_path}/part-9.parquet")
    stream = DedupStream(spark, source_path, state_path).catch_up()
    assert collect_multiset(
        stream.decisions(), *DECISION_COLUMNS
    ) == compute_expected_rows(initial_rows + late_rows, 4)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        row[:1] for row in compute_expected_rows(ROWS).elements() if row[3]
    )


def test_streams_source_files_in_place_unless_filtered(spark, tmp_path):
    source_path = (
        f"{write_corpus(tmp_path, [(1, 'x ', 'a'), (2, 'x', 'a')])}/documents.parquet"
    )
    docs = spark.read.parquet(source_path)
    deduped_df = drop_exact_duplicates(docs)
    assert set(docs.inputFiles()) <= set(deduped_df.inputFiles())
    assert collect_multiset(deduped_df, "doc_id") == {(1,): 1}
    assert collect_multiset(
        drop_exact_duplicates(docs.filter("doc_id > 1")), "doc_id"
    ) == {(2,): 1}
