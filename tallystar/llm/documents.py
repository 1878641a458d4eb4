"""Shared schema conventions and column helpers for document tables.

A table must have an integer `doc_id` and a `text` column. Both are nullable, null text is treated
as empty, and ids need not be unique. Other columns can have any name and are passed through or
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallystar.operators.ordering import first_per_key

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_KEY = ["doc_id", "row_hash"]


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def sanitize_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing invalid UTF-8 with U+FFFD."""
    return docs_df.select(doc_id(), make_valid_utf8(text()).alias("text"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key(docs_df: DataFrame) -> list[Column]:
    """Build the `ROW_KEY` columns, which distinguish rows even with null or duplicate ids."""
    non_text_columns = [
        docs_df[f"`{name.replace('`', '``')}`"]
        for name in docs_df.columns
        if name != "text"
    ]
    return [
        doc_id(),
        xxhash64(text(), struct(*non_text_columns).cast("string")).alias("row_hash"),
    ]


def join_documents(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join `selected_df` to its source rows on `ROW_KEY`, adding each as a `document` struct.

    Concatenating the key into one string makes the join null-safe and lets it reuse the
    deduplication shuffle.
    """
    join_key = concat_ws(":", *ROW_KEY).alias("key")
    keyed_df = docs_df.select(*row_key(docs_df), struct("*").alias("document")).select(
        join_key, "document"
    )
    return (
        first_per_key(keyed_df, ["key"], "key")
        .join(selected_df.select("*", join_key), "key")
        .drop("key")
    )
