"""Netting of credit notes against invoice lines, so that a return restates the sale's period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.money import total
from tallystar.operators.documents import LINE_KEY, TARGET_ENTRY, with_base_invoice
from tallystar.operators.frames import exprs, prepare_skew_join
from tallystar.schemas import NET_SALES_SCHEMA, TOTAL_TYPE

# Invoices and credit notes are numbered independently, so `unlinked_credit` is part of the key:
# it stops an unlinked credit from colliding with an unrelated invoice that has the same number.
NET_CODES = ["item_code", "card_code", "slp_code", "doc_cur"]
NET_KEY = [*LINE_KEY, *NET_CODES, "unlinked_credit"]

IS_ZERO = "(quantity = 0 AND amount = 0)"

# The line number a credit applies to. Falls back to its own if it has no valid line reference.
TARGET_LINE = "IF(base_entry IS NOT NULL AND base_line >= 0, base_line, line_num)"


def aggregate_net_groups(
    sales: DataFrame,
    credits: DataFrame,
    invoices: DataFrame,
    extra_columns: Sequence[str] = (),
    part: str | None = None,
) -> DataFrame:
    """Return one row per net line, including zero nets, with its source line counts.

    `sales` and `credits` are lines joined to their headers. Each group has at most one invoice
    line, so only the credits are aggregated. They are then shuffled to match the invoice lines'
    partitioning for a one-to-one join. `extra_columns` lists pass-through columns present on both
    sides, which must be functionally dependent on `NET_CODES`.

    If `with_headers` partitioned the sales by `part`, pass it here to preserve that partitioning.
    """
    invoice_lines = sales.selectExpr("*", "false AS unlinked_credit").alias("sold")
    credit_totals, join_keys = (
        _aggregate_credits(credits, invoices, extra_columns),
        LINE_KEY,
    )
    if part is not None:
        credit_totals, join_keys = prepare_skew_join(credit_totals).withColumn(
            "part", expr(part)
        ), ["part", *LINE_KEY]
    code_conditions = (f"sold.{code} <=> returned.{code}" for code in NET_CODES)
    join_condition = " AND ".join(
        [*(f"sold.{key} = returned.{key}" for key in join_keys), *code_conditions]
    )
    return invoice_lines.join(
        credit_totals.alias("returned"),
        expr(f"{join_condition} AND NOT returned.unlinked_credit"),
        "full",
    ).selectExpr(
        *(
            f"coalesce(sold.{name}, returned.{name}) AS {name}"
            for name in (*NET_KEY, "doc_date", "doc_num", *extra_columns)
        ),
        f"CAST(coalesce(sold.quantity, 0) - coalesce(returned.quantity, 0) AS {TOTAL_TYPE}) AS quantity",
        f"CAST(coalesce(line_total, 0) - coalesce(amount, 0) AS {TOTAL_TYPE}) AS amount",
        "first_numbered_credit",
        "int(sold.doc_entry IS NOT NULL) AS invoice_lines",
        "coalesce(credit_lines, 0) AS credit_lines",
    )


def _aggregate_credits(
    credits: DataFrame, invoices: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Sum credits by `NET_KEY`, using the base invoice's date and number when available."""
    enriched_credits = with_base_invoice(credits, invoices)
    credit_totals = enriched_credits.groupBy(
        *exprs(f"{TARGET_ENTRY} AS target_entry", f"{TARGET_LINE} AS line_num"),
        *NET_CODES,
        "base_entry",
        "base_doc_num",
        "base_doc_date",
    ).agg(
        *exprs(
            "min(doc_date) AS doc_date",
            "min_by(doc_num, IF(doc_num IS NULL, NULL, doc_entry)) AS doc_num",
            "min(IF(doc_num IS NULL, NULL, doc_entry)) AS first_numbered_credit",
            "sum(quantity) AS quantity",
            "sum(line_total) AS amount",
            "count(*) AS credit_lines",
            *(f"max({name}) AS {name}" for name in extra_columns),
        )
    )
    return credit_totals.selectExpr(
        "* EXCEPT (doc_date, doc_num)",
        "target_entry AS doc_entry",
        "base_entry IS NULL AS unlinked_credit",
        "coalesce(base_doc_date, doc_date) AS doc_date",
        "coalesce(base_doc_num, doc_num) AS doc_num",
    )


def merge_net_groups(groups: DataFrame) -> DataFrame:
    """Merge per-batch results of `aggregate_net_groups` into overall totals."""
    doc_num_order = "IF(doc_num IS NULL, NULL, struct(first_numbered_credit))"
    return groups.groupBy(*NET_KEY).agg(
        *exprs(
            "min(doc_date) AS doc_date",
            f"min_by(doc_num, {doc_num_order}) AS doc_num",
            f"{total('quantity')} AS quantity",
            f"{total('amount')} AS amount",
            "min(first_numbered_credit) AS first_numbered_credit",
        )
    )


def drop_zero_nets(groups: DataFrame) -> DataFrame:
    """Return groups with a non-zero quantity or amount, projected to the net sales schema."""
    return groups.filter(f"NOT {IS_ZERO}").selectExpr(*NET_SALES_SCHEMA)
