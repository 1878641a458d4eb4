"""Corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
All stages except the last preserve the input columns. Null text is treated as empty, rows are
processed regardless of their IDs, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm import quality, queries
from tallystar.llm.exact_dedup import drop_exact_duplicates
from tallystar.operators.frames import materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return queries.quality_classifier(quality.extract_features(docs), labels).passing(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each cluster."""
    return queries.similar_documents(docs).kept_documents()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by weight, returning one row each time a document is sampled."""
    return queries.training_mix(docs).documents()


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, with digests of the IDs and the decoded bytes."""
    encoded = queries.multilingual_bpe(spark).round_trip(docs)
    return encoded.select("doc_id", *queries.round_trip_digests(), "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results to Parquet."""
    *filter_stages, (_, mix), (_, encode) = STAGES
    docs = queries.read_table(spark, sf_dir)
    with workspace(spark) as work_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), work_dir)
        docs = materialize(mix(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)
