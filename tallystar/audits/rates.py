"""Exchange rate audits: missing or incorrect rates and their impact on CRC amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import date_key
from tallystar.functions.money import total, usd_to_crc
from tallystar.functions.text import first_reason, normalized
from tallystar.operators.conversion import NEEDS_CONVERSION, convert_pending
from tallystar.operators.frames import exprs, union_all
from tallystar.operators.rates import deduplicate_rates_per_file, with_rate


def rate_coverage(calendar: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return date ranges with and without a usable rate, and the USD invoice count for each.

    A range can only start on a date in `calendar`, the day after one, or the first invoice date,
    so intermediate dates are never generated. Window functions process at most one row per date.
    """
    status_expr = first_reason(
        {"no_rate": "tc_usd_crc IS NULL", "zero": "tc_usd_crc = 0"}, "usable"
    )
    usd_invoices = invoices.filter(
        f"doc_date IS NOT NULL AND {normalized('doc_cur')} = 'USD'"
    )
    boundary_dfs = [
        calendar.selectExpr(
            "cal_date AS day", f"{status_expr} AS status", "cal_date AS seen"
        ),
        calendar.selectExpr("date_add(cal_date, 1) AS day"),
        usd_invoices.selectExpr("doc_date AS day", "doc_date AS seen", "doc_entry"),
    ]
    return (
        union_all(boundary_dfs)
        .groupBy("day")
        .agg(
            *exprs(
                "coalesce(max(status), 'absent') AS status",
                "count(doc_entry) AS usd_invoices",
                "max(seen) AS seen",
            )
        )
        .selectExpr(
            "*",
            "max(seen) OVER () AS final_day",
            "NOT (status <=> lag(status) OVER (ORDER BY day)) AS starts",
        )
        .filter("day <= final_day")
        .selectExpr("*", "max(IF(starts, day, NULL)) OVER (ORDER BY day) AS first_day")
        .groupBy("first_day", "status", "final_day")
        .agg(expr("sum(usd_invoices) AS usd_invoices"))
        .selectExpr(
            "*",
            "coalesce(lead(first_day) OVER (ORDER BY first_day) - 1, final_day) AS last_day",
        )
        .selectExpr(
            "first_day",
            "last_day",
            "status",
            "datediff(last_day, first_day) + 1 AS days",
            "usd_invoices",
        )
    )


def unconverted_sales(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize non-zero USD sales with no CRC value after backfill, by source, date and cause."""
    causes = {
        "no_rate": "tc_usd_crc IS NULL",
        "zero_rate": "tc_usd_crc = 0",
        "out_of_range": f"{usd_to_crc('total_usd', 'tc_usd_crc')} IS NULL",
    }
    cause_expr = first_reason(causes, "rounds_to_zero")
    return (
        convert_pending(facts.filter("total_usd != 0"), calendar)
        .filter(NEEDS_CONVERSION)
        .groupBy("source_system", "id_date", expr(f"{cause_expr} AS cause"))
        .agg(*exprs("count(*) AS facts", f"{total('total_usd')} AS total_usd"))
    )


def compute_correction_impact(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare USD facts converted at the first usable and the latest rate, per corrected date.

    A fact converted as soon as a rate is available keeps that first rate. `difference` is the
    change a full reload would make, and is null if the correction removed the rate.
    """
    corrected_rates = (
        deduplicate_rates_per_file(rates)
        .groupBy(expr(f"{date_key('cal_date')} AS id_date"))
        .agg(
            *exprs(
                "min_by(tc_usd_crc, batch_no) FILTER (WHERE tc_usd_crc != 0) AS first_rate",
                "max_by(tc_usd_crc, batch_no) AS last_rate",
            )
        )
        .filter("first_rate IS NOT NULL AND NOT (first_rate <=> last_rate)")
    )
    return (
        facts.filter("total_usd IS NOT NULL")
        .join(corrected_rates, "id_date")
        .groupBy("id_date", "first_rate", "last_rate")
        .agg(
            *exprs(
                "count(*) AS facts",
                f"{total(usd_to_crc('total_usd', 'first_rate'))} AS booked_crc",
                f"sum({usd_to_crc('total_usd', 'last_rate')}) AS corrected_crc",
            )
        )
        .selectExpr(
            "* EXCEPT (corrected_crc)", "corrected_crc - booked_crc AS difference"
        )
    )


def summarize_branch_rate_mismatches(
    file_rates: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count mismatches with the official rates per branch file, with the date of the largest."""
    branch_rates = deduplicate_rates_per_file(
        file_rates.filter("reason IS NULL"), ["file_id"]
    ).selectExpr(
        "file_id",
        "file_name",
        f"{date_key('cal_date')} AS id_date",
        "tc_usd_crc AS branch_rate",
    )
    return (
        with_rate(branch_rates, calendar)
        .filter("branch_rate > 0 AND tc_usd_crc > 0")
        .selectExpr("*", "abs(branch_rate - tc_usd_crc) AS gap")
        .groupBy("file_id", "file_name")
        .agg(
            *exprs(
                "count(*) AS days_compared",
                "count_if(gap > 0) AS days_differing",
                "max(gap) AS largest_gap",
                "max_by(id_date, struct(gap, -id_date)) AS worst_id_date",
            )
        )
        .filter("days_differing > 0")
    )
