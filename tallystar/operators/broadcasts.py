"""Broadcast join helpers for lookup tables whose measured size fits in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

# Maximum fraction of the smallest driver or executor heap that one lookup table may use.
HEAP_SHARE = 1 / 8

# Size of a hash table entry, excluding variable-length columns.
_ENTRY_BYTES = 88

# A packed pair costs an integer, a string offset and its share of the map's hash table entry.
_PAIRS_PER_MAP = 16
_PAIR_BYTES = 21


def fits_broadcast(
    lookup: DataFrame, row_bytes_expr: str, entry_bytes: int = _ENTRY_BYTES
) -> bool:
    """Return whether broadcasts are enabled and a stored DataFrame is small enough to broadcast.

    `row_bytes_expr` is a SQL expression for the size of a row's strings and arrays. Spark's own
    threshold ignores the other side of the join, and would shuffle the entire fact table to avoid
    broadcasting a few MB of codes.
    """
    spark = lookup.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    size = lookup.selectExpr(
        f"{entry_bytes} * count(*) + coalesce(sum({row_bytes_expr}), 0)"
    )
    return size.first()[0] <= HEAP_SHARE * _smallest_heap(spark)


def fits_packed_broadcast(lookup: DataFrame, text: str) -> bool:
    """Return whether `join_packed` can broadcast a stored lookup of `text` and integer pairs."""
    return fits_broadcast(lookup, f"8 * ceil(octet_length({text}) / 8)", _PAIR_BYTES)


def join_packed(rows: DataFrame, pairs: DataFrame, key: str, size: int) -> DataFrame:
    """Left-join roughly `size` key-value pairs, unique on `key`, without shuffling `rows`.

    The pairs are broadcast as small maps. For short strings, this uses about a third of the memory
    of a hash table with one entry per pair.
    """
    (value_col,) = set(pairs.columns) - {key}
    key_expr = f"try_cast({key} AS {dict(pairs.dtypes)[key]})"
    bucket_id = expr(
        f"pmod(xxhash64({key_expr}), {size // _PAIRS_PER_MAP + 1}) AS _map_no"
    )
    maps = (
        pairs.filter(f"{key} IS NOT NULL")
        .select("*", bucket_id)
        .repartition("_map_no")
        .groupBy("_map_no")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct({key}, {value_col}))) AS _pairs"
            )
        )
    )
    return (
        rows.select("*", bucket_id)
        .join(broadcast(maps), "_map_no", "left")
        .selectExpr(
            key,
            f"* EXCEPT ({key})",
            f"try_element_at(_pairs, {key_expr}) AS {value_col}",
        )
        .drop("_map_no", "_pairs")
    )


def _smallest_heap(spark: SparkSession) -> int:
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    roles = ["driver"] if is_local else ["driver", "executor"]
    return min(_bytes(spark.conf.get(f"spark.{role}.memory", "1g")) for role in roles)


def _bytes(memory: str) -> int:
    """Parse a memory setting such as 512m or 4GB into bytes. The default unit is MiB."""
    text = memory.strip().lower()
    number = text.rstrip("bkmgtp")
    return int(number) * 1024 ** "bkmgtp".index((text[len(number) :] or "m")[0])
