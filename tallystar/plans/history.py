"""SCD Type 2 history of master data, which the insert-only dimensions do not track."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tallystar.functions.text import normalized, trimmed
from tallystar.operators.frames import conform_to_schema, observe_metrics, union_all
from tallystar.operators.masters import filter_customers
from tallystar.operators.ordering import first_per_key
from tallystar.sources.inputs import Inputs
from tallystar.warehouse.table import Table, part_of

log = logging.getLogger(__name__)

_KEY = ["dimension", "code"]
_ATTRIBUTES = ["name", "u_zona", "country", "u_marca"]

VERSIONS_SCHEMA = {
    **dict.fromkeys(_KEY, "string"),
    "version": "int",
    **dict.fromkeys(_ATTRIBUTES, "string"),
    "from_extract": "int",
    "to_extract": "int",
}


def load_history(history: Table, inputs: Inputs) -> dict[int, dict]:
    """Apply all customer and product extracts, in ascending order, to a `VERSIONS_SCHEMA` table."""
    customers_df = filter_customers(inputs["erp_partners"])
    master_dfs = [
        _select_tracked_attributes(
            customers_df, "customer", "card_code", "card_name", "u_zona", "country"
        ),
        _select_tracked_attributes(
            inputs["erp_products"], "product", "item_code", "item_name", "u_marca"
        ),
    ]
    extracts_df = union_all(master_dfs).dropna(subset=["code", "extract_no"])
    report = {
        extract_no: apply_extract(
            history, extract_no, extracts_df.filter(f"extract_no = {extract_no}")
        )
        for (extract_no,) in sorted(
            extracts_df.select("extract_no").distinct().collect()
        )
    }
    log.info("Versions per extract: %s", report)
    return report


def apply_extract(history: Table, extract_no: int, extract_df: DataFrame) -> dict:
    """Insert a version for each new or changed member and close its previous version.

    Closed versions are stored in separate partitions that later extracts never read or rewrite.
    Idempotent: reapplying an extract is a no-op.
    """
    if extract_no <= history.note("extract_no", extract_no - 1):
        return {"opened": 0, "closed": 0}
    current_folders = [
        folder for folder in history.folders() if part_of(folder) == "current"
    ]
    attributes_expr = f"struct({', '.join(_ATTRIBUTES)})"
    current_df = history.read(current_folders).selectExpr(
        *_KEY, "version", "from_extract", f"{attributes_expr} AS old"
    )
    incoming_df = first_per_key(extract_df, _KEY, "row_id").selectExpr(
        *_KEY, f"{attributes_expr} AS new"
    )
    versions_expr = f"""
        stack(2,
            old, version, from_extract, IF(new != old, {extract_no}, NULL),
            nullif(new, old), coalesce(version, 0) + 1, {extract_no}, NULL)
        AS (attributes, version, from_extract, to_extract)"""
    versions_df, metrics = observe_metrics(
        current_df.join(incoming_df, _KEY, "full")
        .selectExpr(*_KEY, versions_expr)
        .filter("attributes IS NOT NULL"),
        opened=f"count_if(from_extract = {extract_no})",
        closed="count(to_extract)",
    )
    output_df = conform_to_schema(
        versions_df.select("*", "attributes.*"), VERSIONS_SCHEMA
    ).selectExpr("*", "IF(to_extract IS NULL, 'current', 'closed') AS part")
    history.swap(current_folders, history.stage_parts(output_df), extract_no=extract_no)
    return metrics.get


def _select_tracked_attributes(
    master_df: DataFrame,
    dimension: str,
    code_column: str,
    name_column: str,
    *extra_columns: str,
) -> DataFrame:
    return master_df.selectExpr(
        f"'{dimension}' AS dimension",
        f"{normalized(code_column)} AS code",
        "row_id",
        "extract_no",
        f"{trimmed(name_column)} AS name",
        *(f"{trimmed(column)} AS {column}" for column in extra_columns),
    )
