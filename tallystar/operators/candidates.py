"""Find candidate invoice lines for unlinked credit lines.

A candidate has the credit's raw customer, item and currency (the match key), the same salesperson
if the credit specifies one, and a unit price within tolerance of the credit's.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.functions.money import unit_price
from tallystar.operators.documents import LINE_KEY
from tallystar.operators.frames import (
    exprs,
    join_null_safe,
    materialize,
    materialize_with_count,
    prepare_skew_join,
    union_all,
)

MATCH_KEY = ["card_code", "item_code", "doc_cur"]
HAS_MATCH_KEY = " AND ".join(f"{key} IS NOT NULL" for key in MATCH_KEY)

# Join key for the candidate search. A null salesperson or price cell is a wildcard.
SEARCH_KEY = [*MATCH_KEY, "slp_code", "cell"]

# Number of slots (sub-buckets) that each price cell is aggregated into.
_SLOTS_PER_CELL = 16

# Sentinel for null dates: undated invoices sort last and undated credits sort first, so neither
# ever satisfies "invoice on or before credit".
_MAX_DAY = 2**31 - 1


@dataclass(frozen=True)
class Tolerances:
    """Match tolerances. `quantity` is absolute; `price` is relative, but absolute below one."""

    quantity: Decimal = Decimal("0.000001")
    amount: Decimal = Decimal("0.0001")
    price: float = 0.0001

    def band(self, price: str) -> str:
        """Return SQL for the maximum difference between a candidate's unit price and `price`."""
        return f"greatest({self.price}D, {self.price}D * {price})"

    def cell(self, price: str, subdivisions: int = 1) -> str:
        """Return SQL that buckets a price into a grid cell, optionally subdivided.

        Cells widen with the tolerance band. Joining on them turns a range join into an equi-join.
        """
        return f"floor(asinh({price}) / {max(4 * self.price, 1e-9) / subdivisions}D)"

    def cells(self, price: str) -> str:
        """Return SQL for the one or two cells that overlap the tolerance band around `price`."""
        margin = f"1.01D * {self.band(price)}"
        low = self.cell(f"({price} - {margin})")
        high = self.cell(f"({price} + {margin})")
        return f"array_distinct(array({low}, {high}))"

    def is_substantial(self) -> str:
        """Return SQL that checks a credit line has enough quantity and amount to be matched."""
        return (
            f"coalesce(abs(quantity) > {self.quantity:f} AND abs(line_total) > {self.amount:f},"
            " false)"
        )


def prepare_invoice_lines(sales: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return the invoice lines eligible for credit matching, with their `day` and `price`.

    If `sales` has a `remaining` column, it replaces the full quantity as the available quantity.
    """
    available_col = "remaining" if "remaining" in sales.columns else "quantity"
    return sales.filter(
        f"{HAS_MATCH_KEY} AND {available_col} > {tolerances.quantity:f}"
    ).selectExpr(
        *LINE_KEY,
        *MATCH_KEY,
        "slp_code",
        f"coalesce(unix_date(doc_date), {_MAX_DAY}) AS day",
        f"{unit_price('line_total', 'quantity')} AS price",
        f"{available_col} AS quantity",
    )


def prepare_credit_lines(credits: DataFrame) -> DataFrame:
    """Project credits to the `prepare_invoice_lines` schema, with absolute quantity and price."""
    return credits.selectExpr(
        *LINE_KEY,
        *MATCH_KEY,
        "slp_code",
        f"coalesce(unix_date(doc_date), {-_MAX_DAY}) AS day",
        f"abs({unit_price('line_total', 'quantity')}) AS price",
        "abs(quantity) AS quantity",
    )


def add_wildcard_salesperson(lines: DataFrame) -> DataFrame:
    """Explode each invoice line into rows for its own salesperson and the null wildcard."""
    return lines.withColumn(
        "slp_code", expr("explode(array_distinct(array(slp_code, NULL)))")
    )


def find_nearest_candidates(
    sales: DataFrame, credits: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Count each credit line's candidates and pick the latest on or before it, else the earliest.

    To avoid a line-to-line join, invoice lines are aggregated into narrow price slots, and each
    credit uses the slots fully contained in its tolerance band. Slots that only partially overlap
    the band (at most two) are subdivided and checked again.
    """
    searches = prepare_credit_lines(credits).selectExpr(
        "*", f"explode({tolerances.cells('price')}) AS cell"
    )
    match_keys = prepare_skew_join(credits.select(*MATCH_KEY).distinct())
    eligible_lines = prepare_invoice_lines(sales, tolerances).join(
        match_keys, MATCH_KEY, "left_semi"
    )
    exploded_lines = add_wildcard_salesperson(eligible_lines).selectExpr(
        "* EXCEPT (quantity)",
        f"explode(array_distinct(array({tolerances.cell('price')}, NULL))) AS cell",
    )
    lines = join_null_safe(
        exploded_lines, searches.select(*SEARCH_KEY).distinct(), SEARCH_KEY, "left_semi"
    )
    lines = lines.selectExpr(
        "*", f"IF(cell IS NULL, 0, {tolerances.cell('price', _SLOTS_PER_CELL)}) AS slot"
    )

    summaries = []
    while True:
        lines = materialize(lines)
        overlaps, partial_count = materialize_with_count(
            _join_overlapping_slots(searches, lines, tolerances), "NOT is_whole"
        )
        summaries.append(overlaps.filter("is_whole"))
        if not partial_count:
            break
        lines, searches = _subdivide_slots(
            lines, overlaps.filter("NOT is_whole"), searches.columns
        )

    newest_first = "struct(-prior.day AS day, prior.doc_entry, prior.line_num)"
    return (
        union_all([prepare_credit_lines(credits), *summaries])
        .groupBy(*LINE_KEY, "price")
        .agg(
            *exprs(
                "coalesce(sum(lines), 0) AS candidates",
                f"coalesce(min(IF(prior IS NULL, NULL, {newest_first})), min(earliest)) AS base",
            )
        )
        .selectExpr(
            *LINE_KEY,
            "price AS unit_price",
            "candidates",
            "base.doc_entry AS base_entry",
            "base.line_num AS base_line",
        )
    )


def _join_overlapping_slots(
    searches: DataFrame, lines: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Join each search to the slots in its cell that overlap its tolerance band.

    A slot's summary keeps only the first line per day, so the number of days bounds its size.
    """
    slots = (
        lines.groupBy(*SEARCH_KEY, "slot", "day")
        .agg(
            *exprs(
                "count(*) AS lines",
                "min(price) AS low",
                "max(price) AS high",
                "min(struct(day, doc_entry, line_num)) AS first_line",
            )
        )
        .groupBy(*SEARCH_KEY, "slot")
        .agg(
            *exprs(
                "sum(lines) AS lines",
                "min(low) AS low",
                "max(high) AS high",
                "sort_array(collect_list(first_line)) AS history",
            )
        )
    )
    band = tolerances.band("price")
    return (
        join_null_safe(searches, slots, SEARCH_KEY)
        .filter(f"price IS NULL OR greatest(low - price, price - high) <= {band}")
        .selectExpr(
            "* EXCEPT (history)",
            f"price IS NULL OR greatest(price - low, high - price) <= {band} AS is_whole",
            "history[0] AS earliest",
            "try_element_at(filter(history, line -> line.day <= day), -1) AS prior",
        )
    )


def _subdivide_slots(
    lines: DataFrame, partial_overlaps: DataFrame, search_columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Turn each partially overlapping slot into a cell keyed by its minimum price, and split it."""
    slot_key = [*SEARCH_KEY, "slot"]
    slot_lines = join_null_safe(
        lines, partial_overlaps.select(*slot_key, "low", "high").distinct(), slot_key
    )
    slot = expr(f"floor({_SLOTS_PER_CELL} * (price - low) / (high - low))")
    return (
        slot_lines.withColumns({"cell": col("low"), "slot": slot}).drop("low", "high"),
        partial_overlaps.withColumn("cell", col("low")).select(*search_columns),
    )
