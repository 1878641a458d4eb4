"""Parse exchange rates from successive files and deduplicate them to one rate per calendar day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallystar.functions.dates import calendar_attributes, parse_day
from tallystar.functions.money import parse_rate
from tallystar.operators.ordering import first_per_key
from tallystar.schemas import RATE_TYPE

# Sort keys for the delivery order of rate files: by batch number or by arrival time.
BATCH_ORDER = ("batch_no",)
ARRIVAL_ORDER = ("received_at", "file_id")


def parse_rates(raw_rates: DataFrame) -> DataFrame:
    """Parse raw rate rows. Rows with invalid dates are dropped; invalid rates become null."""
    return raw_rates.selectExpr(
        "batch_no",
        "row_no",
        f"{parse_day('fecha')} AS cal_date",
        f"{parse_rate('tipocambio_usd_crc')} AS tc_usd_crc",
    ).filter("cal_date IS NOT NULL")


def deduplicate_rates_per_file(
    rates: DataFrame, file_order: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Keep the first row per file and day, even if its rate is null."""
    return first_per_key(rates, [*file_order, "cal_date"], "row_no")


def get_latest_rates(
    rates: DataFrame, file_order: Sequence[str] = BATCH_ORDER
) -> DataFrame:
    """Return the first row for each day from the latest file that contains that day."""
    latest_first = ", ".join(f"{column} DESC" for column in file_order)
    return first_per_key(rates, ["cal_date"], f"{latest_first}, row_no")


def classify_changes(rates: DataFrame) -> DataFrame:
    """Classify each batch's daily rates as inserts or updates, starting from an empty calendar."""
    window = "OVER (PARTITION BY cal_date ORDER BY batch_no)"
    return (
        deduplicate_rates_per_file(rates)
        .selectExpr(
            "batch_no",
            "cal_date",
            f"IF(lag(batch_no) {window} IS NULL, 'insert', 'update') AS action",
            f"lag(tc_usd_crc) {window} AS old_rate",
            "tc_usd_crc AS new_rate",
        )
        .selectExpr("*", "action = 'update' AND NOT (old_rate <=> new_rate) AS changed")
    )


def to_calendar_rows(rates: DataFrame) -> DataFrame:
    """Build calendar rows from a DataFrame with one rate per `cal_date`."""
    return rates.selectExpr(*calendar_attributes("cal_date"), "tc_usd_crc")


def build_missing_calendar_rows(
    required_dates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build rows with a null rate for the `cal_date` values missing from the calendar."""
    dates = required_dates.select("cal_date").filter("cal_date IS NOT NULL").distinct()
    missing_dates = dates.join(calendar, "cal_date", "left_anti")
    return to_calendar_rows(
        missing_dates.selectExpr("cal_date", f"CAST(NULL AS {RATE_TYPE}) AS tc_usd_crc")
    )


def with_rate(df: DataFrame, calendar: DataFrame, how: str = "left") -> DataFrame:
    """Add `tc_usd_crc` by exact match on `id_date`. Rates are never forward-filled.

    The calendar has at most one row per day for the years 1 to 9999, so it is always broadcast.
    """
    return df.join(broadcast(calendar.select("id_date", "tc_usd_crc")), "id_date", how)
