"""Small DataFrame helpers shared by all jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallystar.functions.text import literal
from tallystar.schemas import Columns
from tallystar.session import overriding, new_scratch_path
from tallystar.sources.files import FileSystem

_COALESCE_MAX_PARTITIONS = 2**24
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def exprs(*sql_exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns for `groupBy` and `agg`, which do not parse SQL."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def conform_to_schema(frame: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast exactly the declared columns, in order. Missing columns are null."""
    existing_cols = set(frame.columns)
    return frame.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small or empty DataFrame of string and integer literals the optimizer can fold."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    if not values:
        return conform_to_schema(spark.sql("SELECT 1 LIMIT 0"), columns)
    return conform_to_schema(spark.sql(f"VALUES {values}").toDF(*columns), columns)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prepare_skew_join(grouped: DataFrame) -> DataFrame:
    """Prepare a DataFrame grouped by the join key for a join with data skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, and a side already partitioned by the key is not shuffled again. This no-op
    coalesce keeps the partitions but discards their partitioning metadata. A small side is still
    broadcast.
    """
    return grouped.coalesce(_COALESCE_MAX_PARTITIONS)


def observe_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that computes aggregate metrics while `frame` is written.

    Do not shuffle between this and the write: retried tasks can be double-counted in any stage but
    a job's last.
    """
    observation = Observation()
    metrics = exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    )
    return frame.observe(observation, *metrics), observation


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder in shared scratch space and remove it on exit.

    Within the context, Spark also deletes each job's shuffle files as soon as the job finishes, so
    peak disk usage for a long chain of jobs is that of its largest step rather than the total.
    """
    folder = new_scratch_path(spark, "work")
    try:
        with overriding(spark, _SHUFFLE_CLEANUP_CONF):
            yield folder
    finally:
        FileSystem(spark, folder).remove_folder(folder)


def materialize(frame: DataFrame, within: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space, or to the workspace `within`, and read it back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan downstream
    joins using the result's actual size.
    """
    spark = frame.sparkSession
    folder = (
        f"{within}/{uuid.uuid4().hex[:12]}"
        if within
        else new_scratch_path(spark, "step")
    )
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_with_count(
    frame: DataFrame, condition: str = "true", within: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the number of rows matching `condition`."""
    frame, observation = observe_metrics(frame, rows=f"count_if({condition})")
    return materialize(frame, within), observation.get["rows"]


def deduplicate_by_key(frame: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, shuffling only duplicates. Suited to wide rows that rarely repeat."""
    duplicate_keys = materialize(
        frame.groupBy(key).count().filter("count > 1").select(key)
    )
    unique_df, duplicates_df = (
        join_null_safe(frame, duplicate_keys, [key], how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key]))
