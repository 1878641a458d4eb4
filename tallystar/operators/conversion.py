"""Convert USD amounts to CRC. CRC amounts are never converted to USD.

Zero is intentionally handled in three different ways. Monthly sales treat a zero rate as missing.
The backfill applies a zero rate and treats a zero amount as unconverted. The view preserves a
stored zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import date_key
from tallystar.functions.money import as_measure, currency_code, usd_to_crc
from tallystar.functions.text import normalized
from tallystar.operators.rates import with_rate

NEEDS_CONVERSION = "(total_usd IS NOT NULL AND coalesce(total_crc, 0) = 0)"
CRC_AT_DAILY_RATE = usd_to_crc("total_usd", "tc_usd_crc")
FINAL_CRC = f"coalesce(total_crc, {CRC_AT_DAILY_RATE})"


def convert_pending(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Backfill `total_crc` for unconverted USD facts that have an exchange rate for their date.

    All rows are kept. `converted` flags the converted rows and `changed` those whose value changed.
    """
    with_new_crc = with_rate(facts, calendar).selectExpr(
        "*", f"IF({NEEDS_CONVERSION}, {CRC_AT_DAILY_RATE}, NULL) AS new_crc"
    )
    return with_new_crc.withColumns(
        {
            "converted": expr("new_crc IS NOT NULL"),
            "changed": expr("new_crc IS NOT NULL AND NOT (new_crc <=> total_crc)"),
            "total_crc": expr("coalesce(new_crc, total_crc)"),
        }
    ).drop("new_crc")


def with_final_crc(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `total_crc_final` (stored, else converted), dropping facts dated outside the calendar."""
    return with_rate(facts, calendar, "inner").selectExpr(
        *facts.columns, f"{FINAL_CRC} AS total_crc_final"
    )


def price_net_sales(net_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return dated net sales with normalised codes and `amount_crc` (null if not convertible)."""
    dated_sales = net_sales.filter("doc_date IS NOT NULL").selectExpr(
        "*",
        f"{date_key('doc_date')} AS id_date",
        f"{currency_code('doc_cur')} AS currency",
    )
    return with_rate(dated_sales, calendar).selectExpr(
        "doc_entry",
        "line_num",
        "unlinked_credit",
        "doc_date",
        f"{normalized('card_code')} AS customer",
        f"{normalized('item_code')} AS product",
        "slp_code",
        "currency",
        "quantity",
        "amount",
        f"""CASE currency
              WHEN 'CRC' THEN {as_measure("amount")}
              WHEN 'USD' THEN {usd_to_crc("amount", "tc_usd_crc")}
            END AS amount_crc""",
    )
