"""Entry points that run each load from a directory of input tables into a new scratch warehouse.

The functions return the load's output, read back from the warehouse.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.dates import month_of_key
from tallystar.functions.money import total
from tallystar.functions.text import all_reasons, normalized, trimmed
from tallystar.ledger import datasets
from tallystar.operators.facts import BLOCKING_RULES, with_business_keys
from tallystar.operators.frames import (
    exprs,
    create_literal_df,
    materialize,
    observe_metrics,
    union_all,
)
from tallystar.operators.masters import filter_customers
from tallystar.operators.members import with_surrogate_key, with_business_key
from tallystar.operators.rates import ARRIVAL_ORDER, get_latest_rates, with_rate
from tallystar.plans import (
    backfill,
    calendar,
    dimensions,
    erp,
    full_load,
    monthly_sales,
)
from tallystar.plans.full_load import LoadOptions
from tallystar.plans.history import VERSIONS_SCHEMA, load_history
from tallystar.schemas import (
    CALENDAR_SCHEMA,
    COUNTRY,
    CURRENCY,
    CUSTOMER,
    NET_SALES_SCHEMA,
    PRODUCT,
    QUARANTINED_SALES_SCHEMA,
    SALESPERSON,
    WAREHOUSE,
    Dimension,
)
from tallystar.session import run_concurrently
from tallystar.sources import sales_json
from tallystar.sources.inputs import Inputs
from tallystar.sources.rate_files import DEFAULT_SHEET
from tallystar.warehouse.star import Warehouse
from tallystar.warehouse.table import Table, part_of

log = logging.getLogger(__name__)

AUDIT_METRICS = (
    "rate_inserts",
    "rate_updates",
    "invoice_lines",
    "credit_lines",
    "net_rows",
    "zero_nets",
    "quarantined",
    "erp_facts",
    "product_fallbacks",
    "unknown_currency",
    "json_files_rejected",
    "json_facts",
    "products_inferred",
    "converted",
)


def _init_warehouse_and_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Inputs]:
    return Warehouse.scratch(spark), Inputs(spark, data_dir)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema from rates, ERP and monthly sales, and return its facts."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    full_load.load_warehouse(warehouse, inputs, LoadOptions(reset=True))
    return warehouse.coded_facts()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema and return how many rows each stage read, dropped and created."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    report = full_load.load_warehouse(warehouse, inputs, LoadOptions(reset=True))
    rows = [(metric, report[metric]) for metric in AUDIT_METRICS]
    return create_literal_df(spark, rows, {"metric": "string", "value": "bigint"})


def load_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP master data and net sales, and return the facts before currency conversion."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    erp.load_erp(warehouse, inputs)
    return warehouse.coded_facts()


def load_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rates and the monthly sales files, and return the facts in USD and CRC."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    calendar.load_rate_cells(warehouse, inputs["fx_rates"])
    monthly_sales.load_monthly_sales(warehouse, inputs["monthly_sales_files"])
    return warehouse.coded_facts()


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the official rate files sequentially and return the calendar."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    calendar.load_rate_batches(warehouse, inputs["fx_rates"])
    return warehouse.calendar()


def load_rate_files(
    spark: SparkSession, data_dir: str, sheet: str | None = DEFAULT_SHEET
) -> DataFrame:
    """Upsert branch CSV and workbook files and return the calendar with each date's latest file."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    rates_df, _ = calendar.load_rate_files(warehouse, inputs["fx_rate_files"], sheet)
    latest_files_df = get_latest_rates(rates_df, ARRIVAL_ORDER).select(
        "cal_date", "file_id"
    )
    return (
        warehouse.calendar()
        .join(latest_files_df, "cal_date")
        .selectExpr(*CALENDAR_SCHEMA, "file_id")
    )


def _build_unconverted_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with rates and both sales sources, without running the backfill."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    entries_df, *_ = run_concurrently(
        spark,
        partial(sales_json.read_entries, inputs["monthly_sales_files"]),
        partial(calendar.load_rate_cells, warehouse, inputs["fx_rates"]),
        partial(erp.load_erp, warehouse, inputs),
    )
    monthly_sales.load_monthly_members(warehouse, entries_df)
    monthly_sales.load_monthly_facts(warehouse, entries_df)
    return warehouse


def backfill_crc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources, run the backfill, and return the facts that it converted."""
    warehouse = _build_unconverted_warehouse(spark, data_dir)
    converted_df = backfill.backfill_crc(warehouse).facts
    return with_business_key(converted_df, warehouse.members(PRODUCT), PRODUCT).select(
        "source_system",
        "source_doc_id",
        "id_date",
        "product",
        "total_usd",
        "tc_usd_crc",
        "total_crc",
    )


def fact_sales_crc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources and query the view that computes each fact's final CRC amount."""
    warehouse = _build_unconverted_warehouse(spark, data_dir)
    warehouse.publish_view()
    return with_business_keys(warehouse.view(), warehouse.members, "total_crc_final")


def refresh_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ERP data, then apply the rate files in order, and return daily totals of the USD facts."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    erp.load_erp(warehouse, inputs)
    backfill.refresh_rates(warehouse, inputs["fx_rates"])
    daily_totals_df = (
        warehouse.facts()
        .filter("total_usd IS NOT NULL")
        .groupBy("id_date")
        .agg(
            *exprs(
                "count(*) AS facts",
                "count_if(total_crc IS NULL) AS unconverted",
                f"{total('total_usd')} AS total_usd",
                f"{total('total_crc')} AS total_crc",
            )
        )
    )
    return with_rate(daily_totals_df, warehouse.calendar()).withColumnRenamed(
        "tc_usd_crc", "final_rate"
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load countries, then customers, and return the customers with zone and country."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    dimensions.load_masters(warehouse, inputs, (COUNTRY, CUSTOMER))
    customers_df = with_business_key(
        warehouse.members(CUSTOMER), warehouse.members(COUNTRY), COUNTRY
    )
    return customers_df.selectExpr(*CUSTOMER.columns, "country")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the products, unique in both code and name, with their brands."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    dimensions.load_masters(warehouse, inputs, (PRODUCT,))
    return warehouse.members(PRODUCT)


def small_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return warehouses, countries, salespeople and currencies, fixed members included."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    small_dims = (WAREHOUSE, COUNTRY, SALESPERSON, CURRENCY)
    dimensions.load_masters(warehouse, inputs, small_dims)
    return union_all(
        warehouse.members(dimension)
        .toDF("member_id", "code", "name")
        .selectExpr(f"'{dimension.member}' AS dimension", "*")
        for dimension in small_dims
    )


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers and products incrementally and return each with the extract that inserted it."""
    inputs = Inputs(spark, data_dir)
    schema = {
        "member_id": "int",
        "code": "string",
        "name": "string",
        "extract_no": "int",
    }
    limits = {"code": CUSTOMER.limits[CUSTOMER.code], "name": CUSTOMER.limits["name"]}
    customer_dim = Dimension("customers", "customer", schema, limits)
    product_dim = replace(
        customer_dim, table="products", member="product", unique_name=True
    )

    def load_members(
        dimension: Dimension, master_df: DataFrame, code_expr: str, name_expr: str
    ) -> DataFrame:
        table = Table.scratch(spark, dimension.table, schema)
        candidates_df = master_df.selectExpr(
            "row_id", "extract_no", f"{code_expr} AS code", f"{name_expr} AS name"
        )
        dimensions.load_by_extract(table, dimension, candidates_df)
        return table.read().selectExpr(f"'{dimension.member}' AS dimension", "*")

    return union_all(
        run_concurrently(
            spark,
            partial(
                load_members,
                customer_dim,
                filter_customers(inputs["erp_partners"]),
                "card_code",
                "card_name",
            ),
            partial(
                load_members,
                product_dim,
                inputs["erp_products"],
                "item_code",
                trimmed("item_name"),
            ),
        )
    )


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of customers and products, with each version's extract range."""
    history = Table.scratch(spark, "history", VERSIONS_SCHEMA)
    load_history(history, Inputs(spark, data_dir))
    return history.read()


def infer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return placeholders for monthly sales items missing from the product master data."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    entries_df, _ = run_concurrently(
        spark,
        partial(sales_json.read_entries, inputs["monthly_sales_files"]),
        partial(dimensions.load_masters, warehouse, inputs, (PRODUCT,)),
    )
    items_df = sales_json.get_accepted_items(entries_df)
    existing_df = warehouse.members(PRODUCT)
    monthly_sales.add_missing_products(warehouse, items_df)
    inferred_df = warehouse.members(PRODUCT).join(existing_df, PRODUCT.key, "left_anti")
    return inferred_df.join(items_df, "item_code").selectExpr(
        *PRODUCT.columns, "entries"
    )


def infer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and return sales dates missing from the rate files, flagging the sources that use each."""
    warehouse, inputs = _init_warehouse_and_inputs(spark, data_dir)
    entries_df, _ = run_concurrently(
        spark,
        partial(sales_json.read_entries, inputs["monthly_sales_files"]),
        partial(calendar.load_rate_cells, warehouse, inputs["fx_rates"]),
    )
    headers_df = inputs["erp_invoices"].unionByName(inputs["erp_credit_notes"])
    required_dates_df = (
        sales_json.get_accepted_months(entries_df)
        .selectExpr("cal_date", "true AS is_json")
        .union(headers_df.selectExpr("doc_date", "false"))
        .groupBy("cal_date")
        .agg(*exprs("bool_or(is_json) AS for_json", "bool_or(NOT is_json) AS for_erp"))
    )
    existing_df = warehouse.calendar()
    calendar.add_missing_days(warehouse, required_dates_df)
    inferred_df = warehouse.calendar().join(existing_df, "id_date", "left_anti")
    return inferred_df.join(required_dates_df, "cal_date").selectExpr(
        *CALENDAR_SCHEMA, "for_json", "for_erp"
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split net sales into valid and rejected tables, and return the rejected rows with reasons.

    The only master data required is customers, so this can validate an extract before any load.
    """
    inputs = Inputs(spark, data_dir)
    net_sales_df = datasets.net_sales(inputs).selectExpr(
        "*", f"{normalized('card_code')} AS customer"
    )
    customers_df = datasets.initial_load_members(inputs)(CUSTOMER).select(
        CUSTOMER.key, CUSTOMER.code
    )
    keyed_df = with_surrogate_key(net_sales_df, materialize(customers_df), CUSTOMER)
    checked_df, metrics = observe_metrics(
        keyed_df.selectExpr("*", f"{all_reasons(BLOCKING_RULES)} AS reasons"),
        good="count_if(reasons IS NULL)",
        rejected="count(reasons)",
    )
    valid_table = Table.scratch(spark, "good-sales", NET_SALES_SCHEMA)
    rejected_table = Table.scratch(spark, "rejected-sales", QUARANTINED_SALES_SCHEMA)
    staged_folders = valid_table.stage_parts(
        checked_df.selectExpr(
            *QUARANTINED_SALES_SCHEMA, "IF(reasons IS NULL, 'good', 'rejected') AS part"
        )
    )
    rejected_folders = [
        folder for folder in staged_folders if part_of(folder) == "rejected"
    ]
    rejected_table.replace(valid_table.read(rejected_folders, QUARANTINED_SALES_SCHEMA))
    valid_table.publish(
        [folder for folder in staged_folders if folder not in rejected_folders]
    )
    log.info(
        "Screened net sales into %s and %s: %s",
        valid_table.path,
        rejected_table.path,
        metrics.get,
    )
    return rejected_table.read()
