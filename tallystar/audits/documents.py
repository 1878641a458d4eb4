"""Invoice and credit note audits: invalid links, duplicates, price outliers and late postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import month_of
from tallystar.functions.money import currency_code, total, unit_price
from tallystar.functions.text import all_reasons, first_reason, normalized
from tallystar.operators.documents import LINE_KEY
from tallystar.operators.frames import (
    exprs,
    join_null_safe,
    materialize,
    materialize_with_count,
    prepare_skew_join,
    union_all,
)
from tallystar.operators.matching import match_credits
from tallystar.operators.netting import NET_CODES, TARGET_LINE
from tallystar.operators.ordering import with_running_totals, with_medians

_NET_CODES_STRUCT = f"struct({', '.join(NET_CODES)})"
_LINE_CONTENT_COLUMNS = ["product", "quantity", "line_total"]
_INVOICE_DEDUP_KEY = ["doc_date", "customer", "currency", "lines", "fingerprint"]


def find_invalid_credit_links(sales: DataFrame, credits: DataFrame) -> DataFrame:
    """Return linked credit lines that cannot be netted cleanly, with the reasons in `faults`."""
    linked_credits = credits.filter("base_entry IS NOT NULL").selectExpr(
        *LINE_KEY,
        "base_entry",
        f"{TARGET_LINE} AS target_line",
        "doc_date",
        "quantity",
        f"{_NET_CODES_STRUCT} AS codes",
    )
    target_lines = sales.selectExpr(
        "doc_entry AS base_entry",
        "line_num AS target_line",
        "doc_date AS invoice_date",
        "quantity AS invoiced",
        f"{_NET_CODES_STRUCT} AS invoice_codes",
    )
    faults_expr = all_reasons(
        {
            "key_mismatch": "NOT (codes <=> invoice_codes)",
            "before_invoice": "doc_date < invoice_date",
            "over_credited": "credited_so_far > coalesce(invoiced, 0)",
        }
    )
    join_keys = ["base_entry", "target_line"]
    return (
        with_running_totals(
            linked_credits,
            LINE_KEY,
            {"credited_so_far": "coalesce(quantity, 0)"},
            join_keys,
        )
        .join(target_lines, join_keys, "left")
        .selectExpr(
            *LINE_KEY,
            *join_keys,
            f"IF(invoice_codes IS NULL, 'no_target', {faults_expr}) AS faults",
            "invoiced",
            "credited_so_far",
        )
        .filter("faults IS NOT NULL")
    )


def match_agreement(
    sales: DataFrame, credits: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Summarize agreement between inferred and stored links for credits with a valid link."""
    matches = match_credits(sales, credits).selectExpr(
        *LINE_KEY, "base_entry AS found_entry", "base_line AS found_line"
    )
    target_lines = sales.selectExpr(
        "doc_entry AS base_entry",
        "line_num AS base_line",
        f"{month_of('doc_date')} AS base_month",
    )
    invoice_months = invoices.selectExpr(
        "doc_entry AS found_entry", f"{month_of('doc_date')} AS found_month"
    )
    outcome_expr = first_reason(
        {
            "unmatched": "found_entry IS NULL",
            "same_line": "found_entry = base_entry AND found_line = base_line",
            "same_invoice": "found_entry = base_entry",
            "same_month": "found_month = base_month",
        },
        otherwise="other_month",
    )
    return (
        credits.join(target_lines, ["base_entry", "base_line"])
        .join(matches, LINE_KEY)
        .join(invoice_months, "found_entry", "left")
        .groupBy(expr(f"{outcome_expr} AS outcome"))
        .agg(*exprs("count(*) AS credit_lines", f"{total('quantity')} AS quantity"))
        .selectExpr("*", "credit_lines / sum(credit_lines) OVER () AS share")
    )


def find_duplicate_invoices(
    invoices: DataFrame, lines: DataFrame, hash_bits: int = 32
) -> DataFrame:
    """Return invoices with the same date, customer, currency and lines as an earlier invoice.

    Candidates are identified by summing line hashes, which avoids collecting an invoice's lines
    in one partition. Each candidate is then compared line by line with its original only. The few
    hash collisions are regrouped and compared again, so `hash_bits` affects performance but never
    the result.
    """
    line_items = lines.selectExpr(
        "doc_entry", f"{normalized('item_code')} AS product", "quantity", "line_total"
    )
    line_hash = f"shiftrightunsigned(xxhash64({', '.join(_LINE_CONTENT_COLUMNS)}), {64 - hash_bits})"
    candidates = (
        invoices.selectExpr(
            "doc_entry",
            "doc_date",
            "posted_at",
            f"{normalized('card_code')} AS customer",
            f"{currency_code('doc_cur')} AS currency",
        )
        .filter("doc_date IS NOT NULL AND customer IS NOT NULL")
        .join(
            line_items.groupBy("doc_entry").agg(
                *exprs("count(*) AS lines", f"sum({line_hash}) AS fingerprint")
            ),
            "doc_entry",
        )
    )
    candidates = materialize(candidates)
    duplicate_dfs = []
    while True:
        compared, mismatch_count = materialize_with_count(
            _compare_with_originals(candidates, line_items), "differs"
        )
        duplicate_dfs.append(compared.filter("differs IS NULL"))
        if not mismatch_count:
            break
        candidates = compared.filter("differs").drop("original_entry", "differs")
    duplicates = union_all(duplicate_dfs)
    group_sizes = duplicates.groupBy("original_entry").agg(
        expr("count(*) + 1 AS copies")
    )
    return duplicates.join(prepare_skew_join(group_sizes), "original_entry").select(
        "doc_entry", "original_entry", "lines", "copies"
    )


def _compare_with_originals(candidates: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return all but the earliest invoice per dedup key, flagging any whose lines differ from it."""
    originals = (
        candidates.groupBy(*_INVOICE_DEDUP_KEY)
        .agg(
            *exprs(
                "min_by(doc_entry, struct(posted_at, doc_entry)) AS original_entry",
                "count(*) AS n",
            )
        )
        .filter("n > 1")
        .drop("n")
    )
    pairs = materialize(
        join_null_safe(candidates, originals, _INVOICE_DEDUP_KEY).filter(
            "doc_entry != original_entry"
        )
    )
    invoice_keys = pairs.selectExpr(
        "explode(array(doc_entry, original_entry)) AS doc_entry"
    )
    line_counts = (
        line_items.join(prepare_skew_join(invoice_keys.distinct()), "doc_entry")
        .groupBy("doc_entry", *_LINE_CONTENT_COLUMNS)
        .count()
    )
    unmatched_lines = join_null_safe(
        line_counts.join(pairs.select("doc_entry", "original_entry"), "doc_entry"),
        line_counts.withColumnRenamed("doc_entry", "original_entry"),
        ["original_entry", *_LINE_CONTENT_COLUMNS, "count"],
        "left_anti",
    )
    mismatched_invoices = unmatched_lines.selectExpr(
        "doc_entry", "true AS differs"
    ).distinct()
    return pairs.join(mismatched_invoices, "doc_entry", "left")


def flag_price_outliers(
    sales: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Return priced invoice lines with the exact median unit price per product and currency.

    `is_outlier` flags prices more than `factor` times above or below the median, in groups with
    at least `min_lines` lines.
    """
    group_keys = ["product", "currency"]
    priced_lines = (
        sales.filter("quantity > 0 AND line_total > 0")
        .selectExpr(
            *LINE_KEY,
            f"{normalized('item_code')} AS product",
            f"{currency_code('doc_cur')} AS currency",
            "quantity",
            f"{unit_price('line_total', 'quantity')} AS unit_price",
        )
        .dropna(subset=group_keys)
    )
    exceeds_threshold = (
        f"unit_price > {factor} * median OR median > {factor} * unit_price"
    )
    return with_medians(materialize(priced_lines), group_keys, "unit_price").selectExpr(
        *priced_lines.columns,
        "median AS median_price",
        f"rows >= {min_lines} AND ({exceeds_threshold}) AS is_outlier",
    )


def summarize_posting_delays(documents: DataFrame) -> DataFrame:
    """Summarize the delay between document date and posting date by `doc_type` and month.

    The exact 99th percentile is computed from a histogram of the delays in days.
    """
    partition = "PARTITION BY doc_type, month"
    return (
        documents.filter("doc_date IS NOT NULL")
        .groupBy(
            "doc_type",
            *exprs(
                f"{month_of('doc_date')} AS month",
                "datediff(date(posted_at), doc_date) AS delay",
            ),
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "count_if(date(posted_at) > last_day(doc_date)) AS late",
            )
        )
        .selectExpr(
            "*",
            f"100 * sum(n) OVER ({partition} ORDER BY delay) >= 99 * sum(n) OVER ({partition}) AS covers",
        )
        .groupBy("doc_type", "month")
        .agg(
            *exprs(
                "sum(n) AS documents",
                "sum(late) AS after_month_end",
                "min(delay) FILTER (WHERE covers) AS p99_delay",
                "max(delay) AS max_delay",
            )
        )
    )
