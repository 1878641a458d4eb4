"""Backfill the CRC amounts of stored USD facts once an exchange rate exists for their date."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallystar.operators.conversion import CRC_AT_DAILY_RATE, convert_pending
from tallystar.operators.rates import with_rate
from tallystar.plans.calendar import iter_cleaned_batches, upsert_rates
from tallystar.schemas import FACTS_SCHEMA
from tallystar.warehouse.fact_table import FACT_PART, waiting_folders
from tallystar.warehouse.star import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """Converted facts with their rates, plus row counts. `changed` excludes zeros that stay zero."""

    facts: DataFrame
    converted: int
    changed: int


def backfill_crc(warehouse: Warehouse) -> BackfillResult:
    """Convert pending facts from all sources to CRC, preserving rows, ids and load timestamps.

    Only pending facts are read. They are rewritten, without a shuffle, only if at least one changes.
    Converted amounts are final: a later rate correction does not recalculate them.
    """
    table = warehouse["fact_sales"]
    calendar = warehouse.calendar()
    folders = waiting_folders(table)
    facts_df = convert_pending(table.read(folders), calendar)
    count_exprs = ("count_if(converted) AS converted", "count_if(changed) AS changed")
    report = facts_df.selectExpr(*count_exprs).first().asDict()
    if report["changed"]:
        staged_folders = table.stage_parts(
            facts_df.selectExpr(*FACTS_SCHEMA, f"{FACT_PART} AS part")
        )
        table.swap(folders, staged_folders)
        folders = staged_folders
    log.info("Backfilled CRC amounts: %s", report)
    converted_df = with_rate(table.read(folders), calendar).filter(
        f"{CRC_AT_DAILY_RATE} IS NOT NULL"
    )
    return BackfillResult(converted_df, **report)


def refresh_rates(warehouse: Warehouse, cells: DataFrame) -> dict[int, dict]:
    """Run the standalone rate job: upsert each rate file and backfill pending facts after each."""
    return {
        batch_no: upsert_rates(warehouse, batch_df)
        | {"converted": backfill_crc(warehouse).converted}
        for batch_no, batch_df in iter_cleaned_batches(cells)
    }
