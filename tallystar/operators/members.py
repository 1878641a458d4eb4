"""Validation, deduplication and key lookups for dimension members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, count_distinct, expr

from tallystar.functions.text import all_reasons, literal, normalized, trimmed
from tallystar.operators.broadcasts import (
    fits_broadcast,
    fits_packed_broadcast,
    join_packed,
)
from tallystar.operators.frames import create_literal_df, prepare_skew_join
from tallystar.operators.ordering import first_per_key
from tallystar.schemas import Dimension


def rejection_reasons_sql(dimension: Dimension) -> str:
    """Build a SQL expression listing a row's dimension constraint violations; null if valid."""
    return all_reasons(
        {
            "null_code": f"{dimension.code} IS NULL",
            "blank_code": f"{trimmed(dimension.code)} = ''",
            "null_name": "name IS NULL",
            **{
                f"{column}_too_long": f"length({column}) > {limit}"
                for column, limit in dimension.limits.items()
            },
        }
    )


def build_seed_members(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the seed members that a dimension contains regardless of source data."""
    return create_literal_df(spark, dimension.fixed, dimension.columns)


def get_valid_rows(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Return candidates that satisfy the dimension's required-column and length constraints."""
    return candidates.filter(f"{rejection_reasons_sql(dimension)} IS NULL")


def get_rejected_rows(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Return invalid candidates with their original code and name and their rejection reasons."""
    return candidates.selectExpr(
        "row_id",
        f"{dimension.code} AS code",
        "name",
        f"{rejection_reasons_sql(dimension)} AS reasons",
    ).filter("reasons IS NOT NULL")


def deduplicate_members(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the first valid row per name (if names must be unique), then per normalised code."""
    valid_rows = get_valid_rows(candidates, dimension)
    if dimension.unique_name:
        valid_rows = first_per_key(valid_rows, ["name"], "row_id")
    return first_per_key(valid_rows, [normalized(dimension.code)], "row_id")


def filter_new_codes(
    df: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return rows whose normalised code is not already in the dimension."""
    code_sql = normalized(dimension.code)
    existing_codes = existing.selectExpr(f"{code_sql} AS stored_code")
    return df.join(existing_codes, expr(f"{code_sql} = stored_code"), "left_anti")


def get_new_members(
    candidates: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the candidates to insert. Attribute changes to existing members are ignored."""
    new_rows = filter_new_codes(
        deduplicate_members(candidates, dimension), existing, dimension
    )
    return (
        new_rows.join(existing.select("name"), "name", "left_anti")
        if dimension.unique_name
        else new_rows
    )


def build_code_lookup(
    members: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Select each member's normalised code, aliased as `dimension.member`, and `attributes`."""
    return members.selectExpr(
        f"{normalized(dimension.code)} AS {dimension.member}", *attributes
    )


def with_surrogate_key(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the surrogate key for the normalised code in `dimension.member`; null if unmatched.

    Grouping by code prevents join fan-out and lets Spark eliminate an unused lookup.
    """
    key_lookup = (
        build_code_lookup(members, dimension, dimension.key)
        .groupBy(dimension.member)
        .agg(expr(f"min({dimension.key}) AS {dimension.key}"))
    )
    if _needs_broadcast(members, dimension):
        return df.join(broadcast(key_lookup), dimension.member, "left")
    if _can_pack(members, dimension):
        return join_packed(df, key_lookup, dimension.member, members.count())
    return df.join(prepare_skew_join(key_lookup), dimension.member, "left")


def surrogate_key_subquery(
    members: DataFrame, dimension: Dimension, code: str
) -> Column:
    """Return a scalar subquery for the surrogate key of a normalised code; null if not found."""
    member = members.filter(f"{normalized(dimension.code)} = {literal(code)}")
    return member.selectExpr(f"min({dimension.key})").scalar()


def with_business_key(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the normalised code for each surrogate key; the inverse of `with_surrogate_key`."""
    code_lookup = build_code_lookup(members, dimension, dimension.key)
    if _needs_broadcast(members, dimension):
        return df.join(broadcast(code_lookup), dimension.key, "left")
    if _can_pack(members, dimension):
        key_count, distinct_count = members.agg(
            count(dimension.key), count_distinct(dimension.key)
        ).first()
        if key_count == distinct_count:
            return join_packed(df, code_lookup, dimension.key, key_count)
    return df.join(code_lookup, dimension.key, "left")


def _needs_broadcast(members: DataFrame, dimension: Dimension) -> bool:
    """Check whether a large key lookup fits in memory. Spark auto-broadcasts small ones."""
    return dimension.grows and fits_broadcast(
        members, f"2 * octet_length({dimension.code})"
    )


def _can_pack(members: DataFrame, dimension: Dimension) -> bool:
    return dimension.grows and fits_packed_broadcast(members, dimension.code)
