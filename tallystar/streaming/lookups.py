"""Data skipping for micro-batch lookups against large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallystar.operators.frames import materialize

# Maximum number of bounded ranges per scan. Any others collapse into one open-ended range.
MAX_RANGES = 64
_KEYS_PER_RANGE = 2**20


def sorted_copy(frame: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame sorted by an integer key so `scan_key_ranges` can skip most of it."""
    return materialize(frame.orderBy(key))


def scan_key_ranges(df: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows whose integer `key` is in the single-column `lookup_keys`.

    The keys are grouped into a few range predicates that are pushed down to the scan. If the table
    is stored roughly in key order, only the files and pages overlapping those ranges are read.
    """
    key_groups = (
        lookup_keys.toDF("key").dropna().groupBy(expr(f"key DIV {_KEYS_PER_RANGE}"))
    )
    bounds_df = key_groups.agg(F.min("key").alias("low"), F.max("key").alias("high"))
    ranges = bounds_df.orderBy("low").limit(MAX_RANGES + 1).collect()
    predicates = [
        f"{key} BETWEEN {bounds.low} AND {bounds.high}"
        for bounds in ranges[:MAX_RANGES]
    ]
    predicates += [f"{key} >= {bounds.low}" for bounds in ranges[MAX_RANGES:]]
    return df.filter(" OR ".join(predicates) or "false")
