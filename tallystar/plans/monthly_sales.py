"""Load monthly JSON sales, adding inferred members for missing products and dates."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tallystar.operators.facts import monthly_facts, with_monthly_keys
from tallystar.operators.frames import create_literal_df
from tallystar.operators.members import filter_new_codes
from tallystar.plans.calendar import add_missing_days
from tallystar.plans.dimensions import append_members
from tallystar.schemas import (
    CURRENCY,
    CUSTOMER,
    JSON_BRAND,
    JSON_CUSTOMER,
    JSON_SOURCE,
    PRODUCT,
    WAREHOUSE,
)
from tallystar.session import run_concurrently
from tallystar.sources.sales_json import (
    get_accepted_items,
    get_accepted_months,
    read_entries,
    get_rejected_files,
)
from tallystar.warehouse.fact_table import replace_facts
from tallystar.warehouse.star import Warehouse

log = logging.getLogger(__name__)


def load_monthly_sales(warehouse: Warehouse, files_df: DataFrame) -> dict:
    """Replace the monthly sales facts with the entries from the valid files."""
    entries_df = read_entries(files_df)
    return load_monthly_members(warehouse, entries_df) | load_monthly_facts(
        warehouse, entries_df
    )


def load_monthly_members(warehouse: Warehouse, entries_df: DataFrame) -> dict:
    """Ensure that every dimension member referenced by the parsed sales entries exists."""
    product_count, date_count, *_ = run_concurrently(
        warehouse.spark,
        partial(add_missing_products, warehouse, get_accepted_items(entries_df)),
        partial(add_missing_days, warehouse, get_accepted_months(entries_df)),
        partial(_ensure_customer, warehouse),
        partial(warehouse.ensure_fixed_members, CURRENCY),
        partial(warehouse.ensure_fixed_members, WAREHOUSE),
    )
    return {"products_inferred": product_count, "dates_inferred": date_count}


def add_missing_products(warehouse: Warehouse, items: DataFrame) -> int:
    """Append a placeholder product for each distinct unknown `item_code`, named after its code."""
    new_items_df = filter_new_codes(items, warehouse.members(PRODUCT), PRODUCT)
    placeholders_df = new_items_df.selectExpr(
        "item_code", "item_code AS name", f"'{JSON_BRAND}' AS brand"
    )
    return append_members(
        warehouse[PRODUCT.table], PRODUCT, placeholders_df, "item_code"
    )


def _ensure_customer(warehouse: Warehouse) -> None:
    warehouse.ensure_fixed_members(CUSTOMER)
    if not warehouse.stored_codes(CUSTOMER, JSON_CUSTOMER["card_code"]):
        schema = dict.fromkeys(JSON_CUSTOMER, "string")
        customer_df = create_literal_df(
            warehouse.spark, [list(JSON_CUSTOMER.values())], schema
        )
        append_members(warehouse[CUSTOMER.table], CUSTOMER, customer_df, "card_code")


def load_monthly_facts(warehouse: Warehouse, entries_df: DataFrame) -> dict:
    """Compute amounts and surrogate keys for entries, publish the facts and record rejected files."""
    facts_df = with_monthly_keys(
        monthly_facts(entries_df, warehouse.calendar()), warehouse.members
    )
    (deleted_count, loaded_count), rejected_count = run_concurrently(
        warehouse.spark,
        partial(
            replace_facts,
            warehouse,
            JSON_SOURCE,
            facts_df,
            ("total_usd", "id_currency"),
        ),
        partial(
            warehouse["rejected_sales_files"].replace, get_rejected_files(entries_df)
        ),
    )
    report = {
        "json_facts_cleared": deleted_count,
        "json_facts": loaded_count,
        "json_files_rejected": rejected_count,
    }
    log.info("Loaded monthly sales: %s", report)
    return report
