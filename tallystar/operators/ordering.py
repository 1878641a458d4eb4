"""Order-dependent operators that avoid shuffling a large table or group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tallystar.operators.frames import (
    exprs,
    join_null_safe,
    materialize,
    prepare_skew_join,
    union_all,
)

# A DataFrame known to have at most this many rows is sorted in a single task.
ROWS_PER_SLICE = 200_000


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, name: str = "position"
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in column `name`.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles few rows.
    """
    rank_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {name}"
    )
    return df.selectExpr("*", rank_sql).filter(f"{name} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    totals: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running totals per `keys`, sorted ascending by the `order` expressions.

    `totals` maps each new column to the non-null expression it sums. Rows are split into range
    partitions of similar size, regardless of key boundaries, and each is summed independently.
    A group that spans partitions is offset by its total from the preceding ones. At most one group
    crosses each boundary, so the broadcast size is bounded by the number of shuffle partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*exprs(*keys, *order)).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offset_window = f"({partition_by} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = (
        partitioned.groupBy(*slice_keys)
        .agg(*exprs(*(f"sum({value}) AS {name}" for name, value in totals.items())))
        .selectExpr(
            *slice_keys,
            *(
                f"sum({name}) OVER {offset_window} AS _carried_{name}"
                for name in totals
            ),
        )
        .dropna(subset=[f"_carried_{name}" for name in totals])
    )
    running_window = f"(PARTITION BY {', '.join(slice_keys)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    return join_null_safe(
        partitioned, broadcast(offsets), slice_keys, "left"
    ).selectExpr(
        *df.columns,
        *(
            f"coalesce(_carried_{name}, 0) + sum({value}) OVER {running_window} AS {name}"
            for name, value in totals.items()
        ),
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], name: str, rows: int | None = None
) -> DataFrame:
    """Number all rows from 1 by `order`. A known, small `rows` count skips range partitioning."""
    if rows is not None and rows <= ROWS_PER_SLICE:
        ordered = df.coalesce(1).sortWithinPartitions(*exprs(*order))
        return ordered.selectExpr("*", f"monotonically_increasing_id() + 1 AS {name}")
    return with_running_totals(df, order, {name: "1"})


def with_medians(
    df: DataFrame, keys: Sequence[str], value: str, max_group_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add each key's exact `median` and row count (`rows`) to a materialized DataFrame.

    Groups of at most `max_group_rows` are computed in one task, so their rows are shuffled once.
    The few larger groups use `compute_exact_medians`, and their medians are joined back.
    """
    keys = list(keys)
    hot_keys = materialize(
        df.groupBy(*keys).count().filter(f"count > {max_group_rows}")
    )
    small_groups, large_groups = (
        df.join(hot_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    results = [
        small_groups.selectExpr(
            "*",
            f"count(*) {window} AS rows",
            f"percentile({value}, 0.5) {window} AS median",
        ),
        large_groups.join(
            materialize(compute_exact_medians(large_groups, keys, value)), keys
        ),
    ]
    return union_all(results)


def compute_exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the `median` and row count (`rows`) of a non-null double column per non-null key.

    Value frequencies are aggregated before the shuffle and the median is located from cumulative
    counts, so a key may have any number of rows and distinct values.
    """
    value_counts = df.groupBy(*keys, value).agg(expr("count(*) AS copies"))
    ranked = with_running_totals(value_counts, [value], {"last_rank": "copies"}, keys)
    group_sizes = ranked.groupBy(*keys).agg(expr("sum(copies) AS rows"))
    return (
        ranked.join(prepare_skew_join(group_sizes), list(keys))
        .filter("2 * last_rank >= rows AND 2 * (last_rank - copies) <= rows")
        .groupBy(*keys, "rows")
        .agg(expr(f"(min({value}) + max({value})) / 2 AS median"))
    )
