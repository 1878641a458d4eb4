"""Run each stream over the files currently in an input directory, writing to scratch tables.

Each function returns the stored result once all available input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.functions.dates import month_of_key
from tallystar.functions.text import normalized
from tallystar.ledger import datasets
from tallystar.operators.frames import exprs, materialize
from tallystar.operators.netting import drop_zero_nets
from tallystar.schemas import REJECTED_MEMBERS_SCHEMA, TOTAL_TYPE
from tallystar.sources.inputs import Inputs
from tallystar.streaming import documents, feeds
from tallystar.streaming.sink import catch_up
from tallystar.warehouse.table import Table

# Maximum files per micro-batch when a large, order-independent stream processes a backlog.
FILES_PER_BATCH = 1000


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly sales files as they arrive, then aggregate the facts by month and product."""
    inputs = Inputs(spark, data_dir)
    facts = Table.scratch(spark, "monthly-facts", feeds.MONTHLY_FACTS_SCHEMA)
    received_files = Table.scratch(spark, "received-files", feeds.RECEIVED_FILES_SCHEMA)
    calendar = materialize(datasets.calendar(inputs))
    files = inputs.stream("monthly_sales_files", FILES_PER_BATCH)
    catch_up(feeds.build_monthly_sales_writer(files, calendar, facts, received_files))
    sum_exprs = (
        f"CAST(sum({m}) AS {TOTAL_TYPE}) AS {m}"
        for m in ("quantity", "total_usd", "total_crc")
    )
    return (
        facts.read()
        .groupBy(expr(f"{month_of_key('id_date')} AS month"), "product")
        .agg(
            *exprs("count(DISTINCT file_id) AS files", "count(*) AS facts", *sum_exprs)
        )
    )


def stream_rate_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's latest exchange rate from rows that may arrive out of order."""
    calendar = Table.scratch(spark, "calendar", feeds.SOURCED_CALENDAR_SCHEMA)
    catch_up(
        feeds.build_rate_upsert_writer(
            Inputs(spark, data_dir).stream("fx_rates"), calendar
        )
    )
    return calendar.read().select(
        "id_date", "cal_date", "tc_usd_crc", "batch_no", "row_no"
    )


def stream_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert customers into a dimension as partner rows arrive, assigning stable surrogate keys."""
    customers = Table.scratch(spark, "customers", feeds.STREAMING_CUSTOMER.columns)
    rejects = Table.scratch(spark, "rejected-customers", REJECTED_MEMBERS_SCHEMA)
    catch_up(
        feeds.new_customers(
            Inputs(spark, data_dir).stream("erp_partners"), customers, rejects
        )
    )
    return customers.read().selectExpr(
        f"{normalized('card_code')} AS customer",
        "id_customer",
        "row_id",
        "name AS card_name",
        "u_zona",
        "country",
    )


def stream_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update net sales incrementally as invoice and credit lines arrive, avoiding a full reload."""
    inputs = Inputs(spark, data_dir)
    net_table = Table.scratch(spark, "net-sales", documents.NET_GROUPS_SCHEMA)
    line_streams = [
        inputs.stream(name, FILES_PER_BATCH)
        for name in ("erp_invoice_lines", "erp_credit_lines")
    ]
    catch_up(
        documents.net_sales(
            *line_streams, inputs["erp_invoices"], inputs["erp_credit_notes"], net_table
        )
    )
    return drop_zero_nets(net_table.read())


def stream_match_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match credit lines as they arrive, tracking each invoice line's remaining quantity."""
    inputs = Inputs(spark, data_dir)
    decisions = Table.scratch(
        spark, "match-decisions", documents.MATCH_DECISIONS_SCHEMA
    )
    credits = inputs.stream("erp_credit_lines")
    sales = datasets.invoice_lines(inputs)
    catch_up(
        documents.credit_matching(credits, inputs["erp_credit_notes"], sales, decisions)
    )
    return decisions.read()


def stream_daily_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily invoice totals per currency, breaking out invoices posted over a week late."""
    inputs = Inputs(spark, data_dir)
    totals = Table.scratch(spark, "daily-invoicing", documents.DAILY_INVOICING_SCHEMA)
    invoices = inputs.stream("erp_invoices")
    catch_up(documents.daily_invoicing(invoices, inputs["erp_invoice_lines"], totals))
    return totals.read()


def stream_quick_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on invoices that are credited within three days of being posted."""
    inputs = Inputs(spark, data_dir)
    alerts = Table.scratch(spark, "quick-returns", documents.QUICK_RETURNS_SCHEMA)
    header_streams = inputs.stream("erp_invoices"), inputs.stream("erp_credit_notes")
    catch_up(
        documents.quick_returns(*header_streams, inputs["erp_credit_lines"], alerts)
    )
    return alerts.read()
