"""Test streaming queries by delivering input in several batches and stopping after each one.

One run also crashes immediately after writing, which forces Spark to replay that micro-batch.
"""

import random
from itertools import product
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar.duckdb_sql import build_query
from tallystar.ledger import datasets
from tallystar.operators.frames import conform_to_schema, materialize
from tallystar.operators.netting import drop_zero_nets
from tallystar.schemas import INPUT_TABLES, REJECTED_MEMBERS_SCHEMA
from tallystar.sources.inputs import Inputs
from tallystar.sources.sales_json import read_entries, get_rejected_files
from tallystar.streaming import documents, feeds, lookups, queries
from tallystar.streaming.sink import catch_up
from tallystar.warehouse.table import Table
from tests.builders import make_arrow_table, line, collect_sorted_rows, write_tables
from tests.compare import assert_matches_sql
from tests.messy_tables import generate_messy_tables

TABLES = generate_messy_tables(seed=4)


def split_into_three_batches(table_name: str, *order: str) -> list[list[dict]]:
    """Split a table's rows into three batches, sorted by `order` if given, otherwise shuffled."""
    rows = random.Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
    if order:
        rows.sort(key=itemgetter(*order))
    return [rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)]


class LandingZone:
    """A landing directory for streaming input, plus the full tables for expected results."""

    def __init__(self, spark, folder: Path, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.whole = Inputs(spark, write_tables(folder, TABLES))

    def stream(self, name: str):
        (self.folder / "inbox" / f"{name}.parquet").mkdir(parents=True)
        return Inputs(self.spark, str(self.folder / "inbox")).stream(name)

    def table(self, name: str, schema) -> Table:
        return Table(self.spark, str(self.folder / name), schema)

    def run(self, writer, **batches_by_table: list[list[dict]]) -> None:
        for batch_index, batches in enumerate(zip(*batches_by_table.values())):
            for name, rows in zip(batches_by_table, batches):
                path = (
                    self.folder / "inbox" / f"{name}.parquet" / f"{batch_index}.parquet"
                )
                pq.write_table(make_arrow_table(INPUT_TABLES[name], rows), path)
            if batch_index == 1:
                self._crash_after_first_write(writer)
            catch_up(writer)

    def _crash_after_first_write(self, writer) -> None:
        original_publish = Table.publish

        def publish_and_crash(table, *folders, **metadata):
            original_publish(table, *folders, **metadata)
            raise ConnectionError("made up for the test")

        with self.monkeypatch.context() as patch:
            patch.setattr(Table, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                catch_up(writer)

    def assert_holds(self, result_df, query_name: str) -> None:
        sql = f"SELECT {', '.join(result_df.columns)} FROM ({build_query(query_name)})"
        assert not result_df.isEmpty()
        assert_matches_sql(result_df, self.whole.folder, sql)


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch, settings) -> LandingZone:
    settings("spark.sql.shuffle.partitions", "2")
    return LandingZone(spark, tmp_path, monkeypatch)


def test_rate_upsert_handles_out_of_order_rows(inbox):
    calendar = inbox.table("calendar", feeds.SOURCED_CALENDAR_SCHEMA)
    inbox.run(
        feeds.build_rate_upsert_writer(inbox.stream("fx_rates"), calendar),
        fx_rates=split_into_three_batches("fx_rates"),
    )
    inbox.assert_holds(calendar.read().drop("batch_no", "row_no"), "load_rates")


def test_sales_files_are_deduplicated_across_batches(inbox):
    facts = inbox.table("facts", feeds.MONTHLY_FACTS_SCHEMA)
    received_files = inbox.table("received", feeds.RECEIVED_FILES_SCHEMA)
    files_stream = inbox.stream("monthly_sales_files")
    writer = feeds.build_monthly_sales_writer(
        files_stream, datasets.calendar(inbox.whole), facts, received_files
    )
    inbox.run(
        writer, monthly_sales_files=split_into_three_batches("monthly_sales_files")
    )
    inbox.assert_holds(facts.read(), "fact_json_sales")
    expected_rejects = collect_sorted_rows(
        get_rejected_files(read_entries(inbox.whole["monthly_sales_files"]))
    )
    assert (
        expected_rejects
        and collect_sorted_rows(received_files.read().filter("reason IS NOT NULL"))
        == expected_rejects
    )


def get_first_valid_customers() -> tuple[dict, int]:
    first_row_ids, rejected_count = {}, 0
    for row in sorted(TABLES["erp_partners"], key=itemgetter("row_id")):
        code = row["card_code"] or ""
        name = row["card_name"]
        if row["card_type"] != "C":
            continue
        if code.strip() and len(code) <= 50 and name is not None and len(name) <= 200:
            first_row_ids.setdefault(code.strip().upper(), row["row_id"])
        else:
            rejected_count += 1
    return first_row_ids, rejected_count


def test_assigns_one_surrogate_key_per_customer(spark, inbox):
    customers = inbox.table("customers", feeds.STREAMING_CUSTOMER.columns)
    rejects = inbox.table("bad", REJECTED_MEMBERS_SCHEMA)
    partners = sum(split_into_three_batches("erp_partners", "row_id"), [])
    writer = feeds.new_customers(inbox.stream("erp_partners"), customers, rejects)
    inbox.run(writer, erp_partners=[partners[:4], partners[4:20], partners[20:]])
    first_row_ids, rejected_count = get_first_valid_customers()
    assert collect_sorted_rows(customers.read(), "id_customer", "row_id") == list(
        enumerate(first_row_ids.values(), 1)
    )
    assert rejects.read().count() == rejected_count
    single_run_df = queries.stream_new_customers(spark, inbox.whole.folder)
    assert (
        dict(collect_sorted_rows(single_run_df, "customer", "row_id")) == first_row_ids
    )


def test_net_sales_handles_credits_arriving_before_or_after_invoice_lines(inbox):
    net_groups = inbox.table("nets", documents.NET_GROUPS_SCHEMA)
    source_names = ("erp_invoice_lines", "erp_credit_lines")
    header_dfs = inbox.whole["erp_invoices"], inbox.whole["erp_credit_notes"]
    writer = documents.net_sales(
        *map(inbox.stream, source_names),
        *header_dfs,
        net_groups,
        documents_per_range=70,
    )
    inbox.run(writer, **{name: split_into_three_batches(name) for name in source_names})
    inbox.assert_holds(drop_zero_nets(net_groups.read()), "net_sales")


def test_consumed_quantity_persists_across_restarts(inbox):
    decisions = inbox.table("decisions", documents.MATCH_DECISIONS_SCHEMA)
    static_dfs = inbox.whole["erp_credit_notes"], datasets.invoice_lines(inbox.whole)
    writer = documents.credit_matching(
        inbox.stream("erp_credit_lines"), *static_dfs, decisions
    )
    inbox.run(
        writer,
        erp_credit_lines=split_into_three_batches(
            "erp_credit_lines", "doc_entry", "line_num"
        ),
    )
    inbox.assert_holds(decisions.read(), "stream_match_credits")


def test_late_invoices_update_past_daily_totals(inbox):
    totals = inbox.table("totals", documents.DAILY_INVOICING_SCHEMA)
    lines_df = inbox.whole["erp_invoice_lines"]
    writer = documents.daily_invoicing(inbox.stream("erp_invoices"), lines_df, totals)
    inbox.run(
        writer, erp_invoices=split_into_three_batches("erp_invoices", "posted_at")
    )
    inbox.assert_holds(totals.read(), "stream_daily_invoicing")


@pytest.mark.parametrize(
    "ahead, behind",
    [("erp_invoices", "erp_credit_notes"), ("erp_credit_notes", "erp_invoices")],
)
def test_quick_returns_tolerates_lag_in_either_stream(inbox, settings, ahead, behind):
    settings("spark.sql.session.timeZone", "America/New_York")
    alerts = inbox.table("alerts", documents.QUICK_RETURNS_SCHEMA)
    streams = inbox.stream("erp_invoices"), inbox.stream("erp_credit_notes")
    writer = documents.quick_returns(*streams, inbox.whole["erp_credit_lines"], alerts)
    inbox.run(
        writer,
        **{
            ahead: [TABLES[ahead], [], []],
            behind: split_into_three_batches(behind, "posted_at"),
        },
    )
    inbox.assert_holds(alerts.read(), "stream_quick_returns")


def test_quick_returns_does_not_drop_out_of_order_rows(inbox):
    alerts = inbox.table("alerts", documents.QUICK_RETURNS_SCHEMA)
    source_names = ("erp_invoices", "erp_credit_notes")
    lines_df = inbox.whole["erp_credit_lines"]
    writer = documents.quick_returns(*map(inbox.stream, source_names), lines_df, alerts)
    inbox.run(writer, **{name: split_into_three_batches(name) for name in source_names})
    inbox.assert_holds(alerts.read(), "stream_quick_returns")


def test_lookup_returns_all_keys_when_max_ranges_is_exceeded(spark):
    keys_df = spark.range(-5, 2 * lookups.MAX_RANGES).selectExpr("id * 10000000 AS key")
    assert lookups.scan_key_ranges(keys_df, "key", keys_df).count() == keys_df.count()


def get_input_records_by_stage(spark) -> dict[int, int]:
    context = spark.sparkContext
    context._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = context._jsc.sc().statusStore()
    jvm = context._jvm
    empty_quantiles = context._gateway.new_array(jvm.double, 0)
    recent_stages = status_store.stageList(
        None, False, False, empty_quantiles, None
    ).take(200)
    stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(recent_stages)
    return {stage.stageId(): stage.inputRecords() for stage in stages}


@pytest.mark.parametrize(
    "job", ["net_sales", "credit_matching", "daily_invoicing", "quick_returns"]
)
def test_small_batch_scans_few_records_and_writes_few_files(
    spark, inbox, settings, job
):
    row_count = 200_000
    settings("spark.sql.shuffle.partitions", "8")
    settings("parquet.page.row.count.limit", "1000")
    select_list = (
        "id AS doc_entry, 0 AS line_num, id AS doc_num, DATE '2024-01-01' AS doc_date,"
        " string(id) AS card_code, 1L AS slp_code, 'USD' AS doc_cur, 'P1' AS item_code,"
        " 1.0 AS quantity, 9.0 AS line_total, id AS base_entry, 0 AS base_line"
    )
    base_df = spark.sql(f"SELECT {select_list} FROM range({row_count})")
    headers_df, lines_df = (
        materialize(conform_to_schema(base_df, INPUT_TABLES[name]))
        for name in ("erp_invoices", "erp_credit_lines")
    )
    source_names, static_dfs, schema = {
        "net_sales": (
            ["erp_invoice_lines", "erp_credit_lines"],
            [headers_df, headers_df],
            documents.NET_GROUPS_SCHEMA,
        ),
        "credit_matching": (
            ["erp_credit_lines"],
            [
                headers_df,
                lines_df.drop("base_entry", "base_line").join(headers_df, "doc_entry"),
            ],
            documents.MATCH_DECISIONS_SCHEMA,
        ),
        "daily_invoicing": (
            ["erp_invoices"],
            [lines_df],
            documents.DAILY_INVOICING_SCHEMA,
        ),
        "quick_returns": (
            ["erp_invoices", "erp_credit_notes"],
            [lines_df],
            documents.QUICK_RETURNS_SCHEMA,
        ),
    }[job]
    output_table = inbox.table("result", schema)
    writer = getattr(documents, job)(
        *map(inbox.stream, source_names), *static_dfs, output_table
    )
    for first_entry in (0, 90_000):
        previous_stages = get_input_records_by_stage(spark)
        for name, entry in product(source_names, range(first_entry, first_entry + 4)):
            row = line(entry, "2024-01-01", 1, 9, base_entry=entry, base_line=0)
            path = inbox.folder / "inbox" / f"{name}.parquet" / f"{entry}.parquet"
            pq.write_table(make_arrow_table(INPUT_TABLES[name], [row]), path)
        catch_up(writer)
    records_read = sum(
        count
        for stage_id, count in get_input_records_by_stage(spark).items()
        if stage_id > max(previous_stages)
    )
    assert 0 < records_read < row_count / 10 and not output_table.read().isEmpty()
    if job == "net_sales":
        assert len(output_table.read().inputFiles()) == len(output_table.folders()) == 1
