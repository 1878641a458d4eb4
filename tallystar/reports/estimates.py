"""Approximate reports using mergeable sketches, whose state stays small for any group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import month_of, quarter_label, quarter_of
from tallystar.functions.money import currency_label, total
from tallystar.functions.text import normalized
from tallystar.operators.frames import exprs, materialize, prepare_skew_join
from tallystar.reports.periods import rolled_up

PERCENTILES = (50, 90, 99)


def active_customers(purchases: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count lines and estimate distinct customers over a cube of product and quarter.

    One HyperLogLog sketch is built per product and quarter, then merged for subtotals and the
    grand total. At 13 bits the standard error is about 1%.
    """
    return (
        purchases.groupBy("product", expr(f"{quarter_of('doc_date')} AS quarter"))
        .agg(
            *exprs(
                "count(*) AS lines",
                f"hll_sketch_agg(customer, {precision_bits}) AS buyers",
            )
        )
        .selectExpr("*", f"{quarter_label('quarter')} AS period")
        .cube("product", "period")
        .agg(
            *exprs(
                "sum(lines) AS lines",
                "hll_sketch_estimate(hll_union_agg(buyers)) AS customers",
            )
        )
        .selectExpr(rolled_up("product"), rolled_up("period"), "lines", "customers")
    )


def estimate_invoice_quantiles(
    invoices: DataFrame, lines: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the `PERCENTILES` of invoice value per month and currency.

    The sketch operates on doubles, so each quantile is joined back to an actual invoice value to
    preserve full decimal precision.
    """
    group_keys = ["month", "currency"]
    invoice_totals = materialize(
        lines.filter("line_total IS NOT NULL")
        .groupBy("doc_entry")
        .agg(expr(f"{total('line_total')} AS value"))
        .join(invoices.filter("doc_date IS NOT NULL"), "doc_entry")
        .selectExpr(
            f"{month_of('doc_date')} AS month",
            f"{currency_label('doc_cur')} AS currency",
            "value",
            "double(value) AS rough",
        )
    )
    probs = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    quantiles = invoice_totals.groupBy(*group_keys).agg(
        expr(
            f"percentile_approx(rough, array({probs}), {math.ceil(1 / rank_error)}) AS picks"
        )
    )
    decimal_exprs = (
        f"min(IF(rough = picks[{i}], value, NULL)) AS p{p}"
        for i, p in enumerate(PERCENTILES)
    )
    return (
        invoice_totals.join(prepare_skew_join(quantiles), group_keys)
        .groupBy(*group_keys)
        .agg(*exprs("count(*) AS invoices", *decimal_exprs))
    )


def estimate_frequent_products(
    lines: DataFrame, share: float = 0.005, error: float = 0.0004
) -> DataFrame:
    """Find products on at least `share` of a quarter's lines, using a frequent-items sketch.

    Count error is at most `error` times the quarter's line count. The threshold is lowered by that
    amount, so there are no false negatives and no product below `share - 2 * error` is returned.
    """
    top_k = math.ceil(1 / (share - 2 * error))
    max_tracked = math.ceil(3.5 / error)
    return (
        lines.selectExpr(
            f"{quarter_of('doc_date')} AS quarter",
            f"{normalized('item_code')} AS product",
        )
        .dropna()
        .groupBy("quarter")
        .agg(
            *exprs(
                "count(*) AS quarter_lines",
                f"approx_top_k(product, {top_k}, {max_tracked}) AS top",
            )
        )
        .selectExpr("quarter", "quarter_lines", "inline(top) AS (product, lines)")
        .filter(f"lines >= {share - error}D * quarter_lines")
        .select("quarter", "product", "quarter_lines", "lines")
    )
