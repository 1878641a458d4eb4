"""Streaming ingestion of exchange rates, customers and monthly sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallystar.functions.dates import calendar_attributes
from tallystar.operators.facts import monthly_facts
from tallystar.operators.masters import filter_customers
from tallystar.operators.members import get_rejected_rows
from tallystar.operators.rates import parse_rates, get_latest_rates
from tallystar.plans.dimensions import insert_new_members
from tallystar.schemas import (
    CALENDAR_SCHEMA,
    CUSTOMER,
    MEASURE_TYPE,
    REJECTED_FILES_SCHEMA,
    Dimension,
)
from tallystar.sources.sales_json import IS_FIRST_ROW, read_entries
from tallystar.streaming.sink import is_new_batch, build_stream_writer
from tallystar.warehouse.table import Table

# The calendar, plus lineage columns identifying the source row of each day's rate.
SOURCED_CALENDAR_SCHEMA = {**CALENDAR_SCHEMA, "batch_no": "int", "row_no": "bigint"}

STREAMING_CUSTOMER = Dimension(
    "customers",
    "customer",
    {
        "id_customer": "bigint",
        "card_code": "string",
        "name": "string",
        "row_id": "bigint",
        "u_zona": "string",
        "country": "string",
    },
    limits={column: CUSTOMER.limits[column] for column in ("card_code", "name")},
)

# The `reason` of an accepted file is null.
RECEIVED_FILES_SCHEMA = REJECTED_FILES_SCHEMA

MONTHLY_FACTS_SCHEMA = {
    "file_id": "bigint",
    "id_date": "int",
    "product": "string",
    "quantity": MEASURE_TYPE,
    "total_usd": MEASURE_TYPE,
    "total_crc": MEASURE_TYPE,
    "source_doc_id": "string",
}


def build_rate_upsert_writer(raw_rates: DataFrame, calendar: Table) -> DataStreamWriter:
    """Upsert rates into a `SOURCED_CALENDAR_SCHEMA` table.

    A late-arriving row never overwrites one from a newer file.
    """

    def upsert_rates(batch_df: DataFrame, batch_id: int) -> None:
        new_rates = parse_rates(batch_df)
        latest_rates = get_latest_rates(
            calendar.read().select(*new_rates.columns).unionByName(new_rates)
        )
        calendar_df = latest_rates.selectExpr(
            *calendar_attributes("cal_date"), "* EXCEPT (cal_date)"
        )
        calendar.replace(calendar_df, batch_id=batch_id)

    return build_stream_writer(raw_rates, calendar, upsert_rates)


def new_customers(
    partners: DataFrame, customers: Table, rejects: Table
) -> DataStreamWriter:
    """Insert new `STREAMING_CUSTOMER` members, assigning each a stable surrogate key.

    Partner rows must arrive in `row_id` order.
    """

    def insert_customers(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.withColumnRenamed("card_name", "name")
        insert_new_members(customers, STREAMING_CUSTOMER, candidates)
        rejects.append(
            get_rejected_rows(candidates, STREAMING_CUSTOMER), batch_id=batch_id
        )

    return build_stream_writer(filter_customers(partners), rejects, insert_customers)


def build_monthly_sales_writer(
    files: DataFrame, calendar: DataFrame, facts: Table, received_files: Table
) -> DataStreamWriter:
    """Append each file's `MONTHLY_FACTS_SCHEMA` rows once, no matter when it is redelivered.

    Every file is logged in `received_files` (`RECEIVED_FILES_SCHEMA`). Using a table instead of
    streaming state lets the log grow without limit and duplicates be dropped before a shuffle.
    """

    def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
        new_files = batch_df.dropDuplicates(["file_id"]).join(
            received_files.read(), "file_id", "left_anti"
        )
        entries = read_entries(new_files)
        if is_new_batch(facts, batch_id):
            facts.append(monthly_facts(entries, calendar), batch_id=batch_id)
        received_files.append(entries.filter(IS_FIRST_ROW), batch_id=batch_id)

    return build_stream_writer(files, received_files, ingest_files)
