"""Streaming pipelines for invoices and credit notes.

The cost of a micro-batch is roughly proportional to its size: scans of the static tables and of the
stream's own history are pruned to the key ranges around its documents. No stream uses a watermark,
so late data is never dropped.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tallystar.functions.money import currency_label, total
from tallystar.operators.candidates import MATCH_KEY
from tallystar.operators.documents import LINE_KEY, by_document_type, with_headers
from tallystar.operators.frames import exprs, materialize, union_all, workspace
from tallystar.operators.matching import match_credits
from tallystar.operators.netting import merge_net_groups, aggregate_net_groups
from tallystar.operators.prefilter import bloom_prefilter
from tallystar.schemas import (
    CREDIT_LINKS_SCHEMA,
    MEASURE_TYPE,
    NET_SALES_SCHEMA,
    TOTAL_TYPE,
)
from tallystar.streaming.lookups import MAX_RANGES, scan_key_ranges, sorted_copy
from tallystar.streaming.sink import is_new_batch, build_stream_writer
from tallystar.warehouse.table import Table, part_of

# Net sales lines, including those that net to zero, plus the state needed for incremental merges.
NET_GROUPS_SCHEMA = {**NET_SALES_SCHEMA, "first_numbered_credit": "bigint"}

MATCH_DECISIONS_SCHEMA = {
    "doc_entry": "bigint",
    "line_num": "int",
    **CREDIT_LINKS_SCHEMA,
    "remaining": MEASURE_TYPE,
}

DAILY_INVOICING_SCHEMA = {
    "doc_date": "date",
    "currency": "string",
    "invoices": "bigint",
    "amount": TOTAL_TYPE,
    "late_invoices": "bigint",
    "late_amount": TOTAL_TYPE,
}

QUICK_RETURNS_SCHEMA = {
    "credit_entry": "bigint",
    "invoice_entry": "bigint",
    "card_code": "string",
    "minutes_later": "bigint",
    "credit_lines": "bigint",
    "credited": TOTAL_TYPE,
}

_POSTED_DOCUMENTS_SCHEMA = {
    "doc_type": "string",
    "doc_entry": "bigint",
    "card_code": "string",
    "posted_at": "timestamp_ntz",
}

_IS_INVOICE = "doc_type = 'INVOICE'"
_IS_CREDIT = "doc_type != 'INVOICE'"


def net_sales(
    invoice_lines: DataFrame,
    credit_lines: DataFrame,
    invoices: DataFrame,
    credit_notes: DataFrame,
    net_table: Table,
    documents_per_range: int = 250_000,
    num_buckets: int = 4096,
) -> DataStreamWriter:
    """Merge invoice and credit lines, arriving in any order, into a `NET_GROUPS_SCHEMA` table.

    The table is bucketed by ranges of `doc_entry`. New lines and returns mostly reference recent
    documents, so a batch rewrites few buckets, and no state accumulates in executor memory. The
    header tables should be stored sorted by `doc_entry`, the order in which an ERP issues them.
    """
    bucket_expr = f"pmod(doc_entry DIV {documents_per_range}, {num_buckets})"

    def with_bucket(groups: DataFrame) -> DataFrame:
        return groups.selectExpr(*NET_GROUPS_SCHEMA, f"{bucket_expr} AS part")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        invoice_batch = batch_df.filter(_IS_INVOICE)
        credit_batch = batch_df.filter(_IS_CREDIT)
        invoice_keys = batch_df.selectExpr(f"IF({_IS_INVOICE}, doc_entry, base_entry)")
        invoice_headers = scan_key_ranges(invoices, "doc_entry", invoice_keys)
        credit_headers = scan_key_ranges(
            credit_notes, "doc_entry", credit_batch.select("doc_entry")
        )
        sales = with_headers(invoice_batch, invoice_headers, bucket_expr)
        credits = with_headers(credit_batch, credit_headers)
        staged = net_table.stage_parts(
            with_bucket(
                aggregate_net_groups(sales, credits, invoice_headers, part=bucket_expr)
            )
        )
        published = net_table.folders()
        overlapping_buckets = set(map(part_of, published)) & set(map(part_of, staged))
        folders = [
            name
            for name in published + staged
            if part_of(name) not in overlapping_buckets
        ]
        if overlapping_buckets:
            overlap_df = net_table.read(
                [
                    name
                    for name in published + staged
                    if part_of(name) in overlapping_buckets
                ]
            )
            folders += net_table.stage_parts(
                with_bucket(merge_net_groups(overlap_df)).hint("rebalance", "part")
            )
        net_table.publish(folders, batch_id=batch_id)

    return build_stream_writer(
        by_document_type(invoice_lines, credit_lines), net_table, merge_batch
    )


def credit_matching(
    credit_lines: DataFrame, credit_notes: DataFrame, sales: DataFrame, decisions: Table
) -> DataStreamWriter:
    """Match credit lines that arrive in order, appending immutable `MATCH_DECISIONS_SCHEMA` rows.

    The decisions also serve as state: an invoice line's minimum `remaining` is its open quantity.
    Each batch is pruned to roughly the lines in its own `MATCH_KEY` pools and their decisions. The
    lines come from a lazily materialized copy sorted by pool. An initial backlog spanning many
    pools would gain no data skipping from that copy, so it reads `sales` directly.
    """
    sales = sales.drop("doc_num", "posted_at", "whs_code")
    pool_hash = xxhash64(*MATCH_KEY).alias("pool_hash")

    @cache
    def get_sorted_sales() -> DataFrame:
        return sorted_copy(sales.select("*", pool_hash), "pool_hash")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(sales.sparkSession) as scratch:
            credit_headers = scan_key_ranges(
                credit_notes, "doc_entry", batch_df.select("doc_entry")
            )
            credits = materialize(with_headers(batch_df, credit_headers), scratch)
            pool_keys = credits.select(pool_hash)
            is_backlog = batch_id == 0 and pool_keys.distinct().count() > MAX_RANGES
            candidates = (
                sales
                if is_backlog
                else scan_key_ranges(get_sorted_sales(), "pool_hash", pool_keys)
            )
            lines = materialize(
                bloom_prefilter(candidates, credits, MATCH_KEY), scratch
            )
            balances = (
                scan_key_ranges(
                    decisions.read(), "base_entry", lines.select("doc_entry")
                )
                .selectExpr(
                    "base_entry AS doc_entry", "base_line AS line_num", "remaining"
                )
                .join(lines, LINE_KEY, "left_semi")
                .groupBy(*LINE_KEY)
                .agg(expr("min(remaining) AS left_over"))
            )
            lines_with_remaining = lines.join(balances, LINE_KEY, "left").selectExpr(
                "*", "coalesce(left_over, quantity) AS remaining"
            )
            decisions.append(
                match_credits(lines_with_remaining, credits), batch_id=batch_id
            )

    return build_stream_writer(credit_lines, decisions, match_batch)


def daily_invoicing(
    invoices: DataFrame, lines: DataFrame, totals: Table, late_after_days: int = 7
) -> DataStreamWriter:
    """Incrementally update a `DAILY_INVOICING_SCHEMA` table from a stream of invoice headers.

    The totals, one row per day and currency, are the only state. Each batch is added exactly once.
    """
    invoice_amounts = sorted_copy(
        lines.groupBy("doc_entry").agg(expr("sum(line_total) AS amount")), "doc_entry"
    )
    is_late = f"(datediff(date(posted_at), doc_date) > {late_after_days}) IS TRUE"

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.filter("doc_date IS NOT NULL")
            .join(
                scan_key_ranges(
                    invoice_amounts, "doc_entry", batch_df.select("doc_entry")
                ),
                "doc_entry",
                "left",
            )
            .selectExpr(
                "doc_date",
                f"{currency_label('doc_cur')} AS currency",
                "1L AS invoices",
                "amount",
                f"bigint({is_late}) AS late_invoices",
                f"IF({is_late}, amount, 0) AS late_amount",
            )
        )
        sum_exprs = exprs(
            *(f"sum({name}) AS {name}" for name in ("invoices", "late_invoices")),
            *(f"{total(name)} AS {name}" for name in ("amount", "late_amount")),
        )
        daily_totals = (
            union_all([totals.read(), increments])
            .groupBy("doc_date", "currency")
            .agg(*sum_exprs)
        )
        totals.replace(daily_totals, batch_id=batch_id)

    return build_stream_writer(invoices, totals, update_totals)


def quick_returns(
    invoices: DataFrame,
    credit_notes: DataFrame,
    credit_lines: DataFrame,
    alerts: Table,
    within_hours: int = 72,
) -> DataStreamWriter:
    """Append a `QUICK_RETURNS_SCHEMA` alert for each invoice credited soon after it was posted.

    Headers are persisted in a state table under the alerts path. Each invoice/credit pair is
    evaluated in the batch that completes it, so rows may arrive out of order or arbitrarily late.
    """
    spark = alerts.spark
    posted_docs = Table(
        spark, f"{alerts.path}/posted_documents", _POSTED_DOCUMENTS_SCHEMA
    )
    links_by_credit = sorted_copy(
        credit_lines.filter("base_entry IS NOT NULL")
        .groupBy(*exprs("doc_entry AS credit_entry", "base_entry AS invoice_entry"))
        .agg(*exprs("count(*) AS credit_lines", f"{total('line_total')} AS credited")),
        "credit_entry",
    )
    join_sides = [
        (_IS_CREDIT, "credit", links_by_credit),
        (_IS_INVOICE, "invoice", sorted_copy(links_by_credit, "invoice_entry")),
    ]

    def find_links(
        batch_df: DataFrame, side_filter: str, side: str, links: DataFrame
    ) -> DataFrame:
        batch_keys = batch_df.filter(side_filter).selectExpr(
            f"doc_entry AS {side}_entry"
        )
        return scan_key_ranges(links, f"{side}_entry", batch_keys).join(
            batch_keys, f"{side}_entry", "semi"
        )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(posted_docs, batch_id):
            posted_docs.append(
                batch_df.sortWithinPartitions("doc_type", "doc_entry"),
                batch_id=batch_id,
            )
        with workspace(spark) as scratch:
            affected_links = union_all(
                find_links(batch_df, *side) for side in join_sides
            ).distinct()
            pairs = affected_links = materialize(affected_links, scratch)
            for side_filter, side, _ in join_sides:
                join_key = f"{side}_entry"
                headers = scan_key_ranges(
                    posted_docs.read().filter(side_filter),
                    "doc_entry",
                    affected_links.select(join_key),
                )
                headers = headers.selectExpr(
                    f"doc_entry AS {join_key}", f"struct(*) AS {side}"
                )
                pairs = pairs.join(headers, join_key)
            gap_micros = (
                "timestampdiff(MICROSECOND, invoice.posted_at, credit.posted_at)"
            )
            new_alerts = pairs.filter(
                f"{gap_micros} BETWEEN 0 AND {within_hours * 3600 * 10**6}"
            ).selectExpr(
                "*", "invoice.card_code", f"{gap_micros} DIV 60000000 AS minutes_later"
            )
            alerts.append(new_alerts, batch_id=batch_id)

    return build_stream_writer(
        by_document_type(invoices, credit_notes), alerts, append_alerts
    )
