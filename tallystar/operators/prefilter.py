"""Bloom filtering to drop rows with no matching join key before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum filter size in 64-bit words. At this cap, more keys only raise the false positive rate.
MAX_WORDS = 2**21
_KEYS_PER_WORD = 4
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def bloom_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep `probe_df` rows whose `keys` occur in `build_df` (null-safe), plus some false positives.

    The build-side keys are broadcast as a Bloom filter, so `probe_df` is not shuffled. `build_df`
    is read twice and should be materialized.
    """
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, max_words)
    dtypes = dict(probe_df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)}) AS _hash"
    word_index_sql = f"shiftrightunsigned(_hash, 18) % {num_words} AS _word"
    bloom_filter = (
        build_df.selectExpr(hash_sql)
        .groupBy(expr(word_index_sql))
        .agg(expr(f"bit_or({_KEY_BITS})"))
    )
    return (
        probe_df.selectExpr("*", hash_sql)
        .selectExpr("*", word_index_sql, f"{_KEY_BITS} AS _needed")
        .join(broadcast(bloom_filter.toDF("_word", "_bits")), "_word")
        .filter("(_bits & _needed) = _needed")
        .select(*probe_df.columns)
    )
