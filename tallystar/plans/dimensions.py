"""Insert-only dimension loading: existing members' keys and attributes are never updated."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallystar.ledger import datasets
from tallystar.operators.frames import materialize_with_count
from tallystar.operators.members import (
    get_new_members,
    get_rejected_rows,
    get_valid_rows,
)
from tallystar.operators.ordering import with_row_number
from tallystar.schemas import COUNTRY, CURRENCY, CUSTOMER, DIMENSIONS, Dimension
from tallystar.session import run_concurrently
from tallystar.sources.inputs import Inputs
from tallystar.warehouse.star import Warehouse
from tallystar.warehouse.table import Table

log = logging.getLogger(__name__)


def append_members(
    table: Table, dimension: Dimension, rows: DataFrame, order: str
) -> int:
    """Append rows with consecutive surrogate keys after the current maximum; return the count."""
    rows, row_count = materialize_with_count(rows)
    if row_count:
        max_key = table.read().selectExpr(f"coalesce(max({dimension.key}), 0)").scalar()
        numbered_rows = with_row_number(rows, [order], "position", rows=row_count)
        table.append(numbered_rows.withColumn(dimension.key, max_key + col("position")))
    return row_count


def insert_new_members(
    table: Table, dimension: Dimension, candidates: DataFrame
) -> int:
    """Insert valid candidates that are not yet in the dimension, in `row_id` order."""
    new_members = get_new_members(candidates, table.read(), dimension)
    return append_members(table, dimension, new_members, "row_id")


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, candidates: DataFrame
) -> dict:
    """Ensure fixed members exist, insert new members and overwrite the rejected rows table."""
    table_name = dimension.table
    rejects_table = warehouse[f"rejected_{dimension.table}"]
    warehouse.ensure_fixed_members(dimension)
    jobs = {
        "inserted": partial(
            insert_new_members, warehouse[table_name], dimension, candidates
        ),
        "rejected": partial(
            rejects_table.replace, get_rejected_rows(candidates, dimension)
        ),
    }
    if dimension.unique_name:
        jobs["shared_name"] = partial(
            _count_duplicate_names, get_valid_rows(candidates, dimension)
        )
    counts = run_concurrently(warehouse.spark, *jobs.values())
    report = {f"{table_name}_{metric}": count for metric, count in zip(jobs, counts)}
    log.info("Loaded %s: %s", table_name, report)
    return report


def _count_duplicate_names(rows: DataFrame) -> int:
    return rows.selectExpr("count(DISTINCT row_id) - count(DISTINCT name)").first()[0]


def load_masters(
    warehouse: Warehouse, inputs: Inputs, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict:
    """Load dimensions from ERP master data concurrently, except customers depend on countries."""
    dependency_chain = [
        dimension for dimension in (COUNTRY, CUSTOMER) if dimension in dimensions
    ]
    chains = [
        dependency_chain,
        *([other] for other in dimensions if other not in dependency_chain),
    ]
    jobs = (partial(_load_sequentially, warehouse, inputs, chain) for chain in chains)
    return dict(ChainMap(*run_concurrently(warehouse.spark, *jobs)))


def _load_sequentially(
    warehouse: Warehouse, inputs: Inputs, dimensions: Sequence[Dimension]
) -> dict:
    report = {}
    for dimension in dimensions:
        if dimension is CURRENCY:
            warehouse.ensure_fixed_members(CURRENCY)
        else:
            candidates = datasets.candidates(inputs, dimension, warehouse.members)
            report |= load_dimension(warehouse, dimension, candidates)
    return report


def load_by_extract(
    table: Table, dimension: Dimension, candidates: DataFrame
) -> dict[int, int]:
    """Load one extract at a time in `extract_no` order and return the insert count for each."""
    insert_counts = {}
    for (extract_no,) in sorted(candidates.select("extract_no").distinct().collect()):
        extract = candidates.filter(f"extract_no = {extract_no}")
        insert_counts[extract_no] = insert_new_members(table, dimension, extract)
    log.info("Members inserted into %s per extract: %s", dimension.table, insert_counts)
    return insert_counts
