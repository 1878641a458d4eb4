"""Queries that run each operator on a folder of tables with its production settings.

Results are kept compact: where an operator returns texts, ids or spans, the query returns their
counts and digests so that runs can be compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallystar.llm import neighbours, quality, secret_scan
from tallystar.llm.byte_bpe import ByteBpe
from tallystar.llm.documents import in_fold
from tallystar.llm.exact_dedup import DedupStream
from tallystar.llm.language_model import fit_language_model
from tallystar.llm.mixing import MixSchedule, assign_cyclic_weights, mix_sources
from tallystar.llm.simhash import NearDuplicates, find_near_duplicates
from tallystar.llm.suffix_dedup import remove_duplicate_substrings
from tallystar.llm.token_files import read_token_files, write_token_files
from tallystar.llm.tokenizing import TextEncoder
from tallystar.session import apply_defaults, new_scratch_path


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def training_mix(docs_df: DataFrame) -> MixSchedule:
    """Mix sources with weights 5, 2, 1 cycled by name, a 150% word budget and at most two epochs."""
    return mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, [5, 2, 1]),
        budget_share=1.5,
        max_epochs=2,
    )


def similar_documents(docs_df: DataFrame) -> NearDuplicates:
    """Group near duplicates by SimHash of three-word shingles, within a Hamming distance of 2."""
    return find_near_duplicates(docs_df, shingle_words=3, max_distance=2)


def _is_held_out() -> Column:
    return in_fold(4, 2)


def quality_classifier(
    features_df: DataFrame, labels_df: DataFrame
) -> quality.QualityClassifier:
    """Fit a classifier with a score threshold of 0.7, holding out a quarter of the labels."""
    return quality.fit_classifier(
        features_df, labels_df.filter(~_is_held_out()), pass_mark=0.7
    )


def multilingual_bpe(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> ByteBpe:
    return ByteBpe(
        spark, _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_folder)
    )


def round_trip_digests() -> list[Column]:
    """Return the token count and digest columns that summarise a `ByteBpe.round_trip` row."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the mix, and its source's target."""
    return training_mix(
        read_table(spark, folder).select("doc_id", "text", "source")
    ).per_document()


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    components_df = similar_documents(
        read_table(spark, folder).select("doc_id", "text")
    ).components()
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under a trigram model trained on six of seven folds."""
    docs_df = read_table(spark, folder)
    model_folder = new_scratch_path(spark, "language-model")
    model, corpus = fit_language_model(
        docs_df, model_folder, order=3, trains=~in_fold(7, 2)
    )
    return model.score(corpus).selectExpr(
        "doc_id",
        "NOT trains AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    stream = DedupStream(
        apply_defaults(spark),
        f"{folder}/documents.parquet",
        new_scratch_path(spark, "dedup"),
    )
    decisions_df = stream.catch_up().decisions()
    return decisions_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each whose id is divisible by 50."""
    vectors_df = read_table(spark, folder, "embeddings")
    return neighbours.build_index(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def token_file_contents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back their offsets, counts and checksums."""
    encoder = TextEncoder(
        _tokenizer_file("byte_bpe_50k.json", tokenizer_folder), end_id=0
    )
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder), encoder, output_path)
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and summarise what is removed and kept per text."""
    return remove_duplicate_substrings(
        read_table(spark, folder), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and whether its label was held out."""
    features_df = quality.extract_features(read_table(spark, folder))
    scores_df = quality_classifier(
        features_df, read_table(spark, folder, "labels")
    ).scores(features_df)
    return scores_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        col("passes").cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return digests of each text's token ids and decoded bytes."""
    encoded_df = multilingual_bpe(spark, tokenizer_folder).round_trip(
        read_table(spark, folder)
    )
    return encoded_df.select("doc_id", *round_trip_digests())


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credential spans in each text, with match counts and a digest for the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
