"""Ledger queries over a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallystar.ledger import datasets
from tallystar.operators import documents
from tallystar.operators.candidates import find_nearest_candidates
from tallystar.operators.documents import LINE_KEY
from tallystar.operators.facts import CODED_FACT_COLUMNS, monthly_facts
from tallystar.operators.frames import materialize_with_count
from tallystar.operators.masters import resolve_customer_geography
from tallystar.operators.matching import explain_unmatched
from tallystar.operators.rates import classify_changes, parse_rates
from tallystar.schemas import CREDIT_LINKS_SCHEMA, MEASURE_TYPE
from tallystar.sources.inputs import Inputs
from tallystar.sources.sales_json import read_entries

log = logging.getLogger(__name__)


def union_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union invoice and credit lines into a signed ledger, linking each credit to its invoice."""
    inputs = Inputs(spark, data_dir)
    return documents.build_signed_ledger(
        datasets.invoice_lines(inputs),
        datasets.linked_credits(inputs),
        inputs["erp_invoices"],
    )


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales net of returns. Linked returns reduce the invoice line on the invoice date."""
    return datasets.net_sales(Inputs(spark, data_dir))


def net_sales_crc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales with normalized codes, priced in CRC at the sale date's exchange rate."""
    return datasets.build_net_sales_crc(Inputs(spark, data_dir))


def fact_erp_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ERP load and return its facts without writing to a warehouse."""
    facts_df = datasets.loadable_erp_facts(Inputs(spark, data_dir))
    return facts_df.withColumn(
        "quantity", col("quantity").cast(MEASURE_TYPE)
    ).selectExpr(*CODED_FACT_COLUMNS)


def fact_json_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the monthly sales load and return each fact with its source file."""
    inputs = Inputs(spark, data_dir)
    return monthly_facts(
        read_entries(inputs["monthly_sales_files"]), datasets.calendar(inputs)
    )


def credit_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of candidate invoice lines and the nearest one for each credit line.

    Invoice lines are not consumed, so multiple credits can share a candidate.
    """
    inputs = Inputs(spark, data_dir)
    return find_nearest_candidates(
        datasets.invoice_lines(inputs), datasets.credit_lines(inputs)
    )


def match_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit line to the invoice line it consumes, ignoring stored links."""
    inputs = Inputs(spark, data_dir)
    matches_df = datasets.matched_credits(inputs).select(
        *LINE_KEY, *CREDIT_LINKS_SCHEMA
    )
    return documents.with_base_invoice(matches_df, inputs["erp_invoices"])


def unmatched_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit lines with no matching invoice, each with a reason, for manual review."""
    inputs = Inputs(spark, data_dir)
    unmatched_df, unmatched_count = materialize_with_count(
        datasets.matched_credits(inputs).filter("base_entry IS NULL")
    )
    log.info("%d credit lines have no invoice", unmatched_count)
    return explain_unmatched(datasets.invoice_lines(inputs), unmatched_df).select(
        *LINE_KEY,
        "reason",
        "doc_date",
        "card_code",
        "doc_cur",
        "item_code",
        "quantity",
        "line_total",
    )


def shift_dates(spark: SparkSession, data_dir: str, years: int = 4) -> DataFrame:
    """Shift document dates forward by `years` and rank the three earliest of each document type."""
    inputs = Inputs(spark, data_dir)
    headers = documents.by_document_type(
        inputs["erp_invoices"], inputs["erp_credit_notes"]
    )
    shifted_df = documents.shift_dates(headers, years, "shifted_date")
    earliest_df = documents.get_earliest_documents(shifted_df, "shifted_date", limit=3)
    join_keys = ["doc_type", "doc_entry"]
    return shifted_df.select(*join_keys, "doc_date", "shifted_date").join(
        broadcast(earliest_df.select(*join_keys, "earliest_rank")), join_keys, "left"
    )


def classify_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calendar dates each rate file inserts and the rates it updates."""
    return classify_changes(parse_rates(Inputs(spark, data_dir)["fx_rates"]))


def choose_country_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's resolved country and its source: the country field or the zone."""
    inputs = Inputs(spark, data_dir)
    return (
        resolve_customer_geography(inputs["erp_partners"], inputs["erp_code_lists"])
        .select(
            "row_id",
            "zone_column",
            "country_source",
            "own_country",
            "zone_country",
            "country_code",
        )
        .distinct()
    )
