"""Maintain the calendar dimension and its exchange rates."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tallystar.operators.frames import exprs, materialize, observe_metrics
from tallystar.operators.quality import ValidationError
from tallystar.operators.rates import (
    ARRIVAL_ORDER,
    BATCH_ORDER,
    to_calendar_rows,
    deduplicate_rates_per_file,
    build_missing_calendar_rows,
    parse_rates,
)
from tallystar.sources.rate_files import read_rate_files
from tallystar.warehouse.star import Warehouse

log = logging.getLogger(__name__)


def upsert_rates(
    warehouse: Warehouse,
    rates_df: DataFrame,
    order_columns: Sequence[str] = BATCH_ORDER,
) -> dict:
    """Upsert cleaned rate files into the calendar in a single write, ordered by `order_columns`.

    A later file overwrites the dates it contains, even with a null rate; other dates are unchanged.
    Raises `ValidationError` without modifying the calendar if a file contains duplicate dates.
    """
    incoming_df = (
        rates_df.groupBy(*order_columns, "cal_date")
        .agg(*exprs("count(*) AS copies", "max(tc_usd_crc) AS rate"))
        .groupBy("cal_date")
        .agg(
            *exprs(
                f"max_by(rate, struct({', '.join(order_columns)})) AS new_rate",
                "count(*) AS files",
                "max(copies) AS copies",
            )
        )
    )
    merged_df, metrics = observe_metrics(
        warehouse.calendar().join(incoming_df, "cal_date", "full"),
        rate_dates="count(files)",
        first_rate_date="string(min(IF(files > 0, cal_date, NULL)))",
        last_rate_date="string(max(IF(files > 0, cal_date, NULL)))",
        rate_inserts="count_if(id_date IS NULL)",
        rate_updates="coalesce(sum(files), 0) - count_if(id_date IS NULL)",
        repeated_dates="count_if(copies > 1)",
    )
    table = warehouse["dim_time"]
    staged = table.stage(
        to_calendar_rows(
            merged_df.selectExpr(
                "cal_date", "IF(files > 0, new_rate, tc_usd_crc) AS tc_usd_crc"
            )
        )
    )
    report = dict(metrics.get)
    if duplicate_count := report.pop("repeated_dates"):
        raise ValidationError(
            f"{duplicate_count} days occur more than once in one rate file"
        )
    table.publish(staged)
    log.info("Upserted rates: %s", report)
    return report


def iter_cleaned_batches(cells: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield `(batch_no, rates)` for each official rate file in batch order, deduplicated by date."""
    rates_df = deduplicate_rates_per_file(parse_rates(cells))
    for (batch_no,) in sorted(cells.select("batch_no").distinct().collect()):
        yield batch_no, rates_df.filter(f"batch_no = {batch_no}")


def load_rate_batches(warehouse: Warehouse, cells: DataFrame) -> dict[int, dict]:
    """Upsert the official rate files sequentially and return a report per batch."""
    return {
        batch_no: upsert_rates(warehouse, batch_df)
        for batch_no, batch_df in iter_cleaned_batches(cells)
    }


def load_rate_cells(warehouse: Warehouse, cells: DataFrame) -> dict:
    """Upsert all batches like `load_rate_batches`, but with a single write and a single report."""
    return upsert_rates(warehouse, deduplicate_rates_per_file(parse_rates(cells)))


def load_rate_files(
    warehouse: Warehouse, files_df: DataFrame, sheet: str | None = None
) -> tuple[DataFrame, dict]:
    """Upsert whole CSV and workbook files in arrival order and return their rates and a report."""
    parsed_df = materialize(read_rate_files(files_df, sheet))
    rejected_count = warehouse["rejected_rate_files"].replace(
        parsed_df.filter("reason IS NOT NULL")
    )
    rates_df = parsed_df.filter("reason IS NULL")
    report = upsert_rates(
        warehouse, deduplicate_rates_per_file(rates_df, ARRIVAL_ORDER), ARRIVAL_ORDER
    )
    log.info("Rejected %d rate files", rejected_count)
    return rates_df, report | {"rate_files_rejected": rejected_count}


def add_missing_days(warehouse: Warehouse, needed: DataFrame) -> int:
    """Append missing `cal_date` values to the calendar with a null rate and return the count."""
    return warehouse["dim_time"].append(
        build_missing_calendar_rows(needed, warehouse.calendar())
    )
