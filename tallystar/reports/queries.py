"""Reports computed directly from a directory of input tables; no persisted warehouse is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.ledger import datasets
from tallystar.operators.documents import by_document_type, filter_purchases
from tallystar.operators.facts import monthly_facts
from tallystar.plans.dimensions import load_masters
from tallystar.reports import baskets, customers, estimates, periods, products
from tallystar.schemas import COUNTRY, CUSTOMER, PRODUCT, SALESPERSON, WAREHOUSE
from tallystar.sources.inputs import Inputs
from tallystar.sources.sales_json import read_entries
from tallystar.warehouse.star import Warehouse


def monthly_net_sales_crc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main report: net CRC sales by month and source, matching the sales view."""
    return periods.compute_monthly_totals(
        datasets.facts_in_crc(Inputs(spark, data_dir))
    )


def brand_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the sales view by brand, quarter and source, for dashboards."""
    inputs = Inputs(spark, data_dir)
    get_members = datasets.initial_load_members(inputs)
    return periods.build_brand_cube(datasets.facts_in_crc(inputs), get_members(PRODUCT))


def erp_vs_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ERP sales with the monthly sales files, at the files' month and product grain."""
    inputs = Inputs(spark, data_dir)
    json_facts = monthly_facts(
        read_entries(inputs["monthly_sales_files"]), datasets.calendar(inputs)
    )
    return periods.compare_sources(datasets.build_net_sales_crc(inputs), json_facts)


def sales_in_both_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net sales in USD and CRC, forward-filling missing exchange rates."""
    inputs = Inputs(spark, data_dir)
    return periods.convert_daily_sales(
        datasets.build_net_sales_crc(inputs), datasets.calendar(inputs)
    )


def period_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales restatements caused by returns, by sale month and return month."""
    inputs = Inputs(spark, data_dir)
    return periods.compute_restatements(
        datasets.linked_credits(inputs), inputs["erp_invoices"]
    )


def lookup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units moved by warehouse and month, loading the warehouse dimension for its keys."""
    inputs = Inputs(spark, data_dir)
    scratch_warehouse = Warehouse.scratch(spark)
    load_masters(scratch_warehouse, inputs, (WAREHOUSE,))
    lines = by_document_type(
        datasets.invoice_lines(inputs), datasets.credit_lines(inputs)
    )
    return periods.compute_warehouse_movements(
        lines, scratch_warehouse.members(WAREHOUSE)
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by net CRC sales."""
    inputs = Inputs(spark, data_dir)
    get_members = datasets.initial_load_members(inputs)
    return products.rank_top_products(
        datasets.build_net_sales_crc(inputs), get_members(PRODUCT)
    )


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales per product, with prior-month, prior-year and year-to-date figures."""
    return products.compute_sales_growth(
        datasets.build_net_sales_crc(Inputs(spark, data_dir))
    )


def sales_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's yearly change in CRC sales into volume, price and FX effects."""
    return products.build_variance_bridge(
        datasets.build_net_sales_crc(Inputs(spark, data_dir))
    )


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly gross margin per product."""
    inputs = Inputs(spark, data_dir)
    return products.gross_margin(
        datasets.build_net_sales_crc(inputs), inputs["erp_product_costs"]
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and median days to return."""
    inputs = Inputs(spark, data_dir)
    return products.return_rates(
        datasets.invoice_lines(inputs),
        datasets.linked_credits(inputs),
        inputs["erp_invoices"],
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product, flagging stock-outs and dead stock."""
    inputs = Inputs(spark, data_dir)
    return products.stock_cover(
        datasets.net_sales(inputs), inputs["erp_products"], inputs["erp_invoices"]
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products invoiced together at least five times, with confidence and lift."""
    return baskets.mine_association_rules(
        datasets.invoice_lines(Inputs(spark, data_dir))
    )


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net CRC sales from customer zone to country to year."""
    inputs = Inputs(spark, data_dir)
    get_members = datasets.initial_load_members(inputs)
    return customers.rollup_sales_by_geography(
        datasets.build_net_sales_crc(inputs),
        get_members(CUSTOMER),
        get_members(COUNTRY),
    )


def customer_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by net sales: class A up to 80% cumulative share, B up to 95%, then C."""
    return customers.assign_abc_classes(
        datasets.build_net_sales_crc(Inputs(spark, data_dir))
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by month of first purchase."""
    return customers.compute_cohort_retention(
        datasets.build_net_sales_crc(Inputs(spark, data_dir))
    )


def salesperson_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by quarterly net sales, with counts of customers served and acquired."""
    inputs = Inputs(spark, data_dir)
    get_members = datasets.initial_load_members(inputs)
    return customers.salesperson_scorecard(
        datasets.build_net_sales_crc(inputs), get_members(SALESPERSON)
    )


def sales_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net CRC sales through the sales manager hierarchy, to any depth."""
    inputs = Inputs(spark, data_dir)
    return customers.rollup_team_sales(
        datasets.build_net_sales_crc(inputs), inputs["erp_salespeople"]
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product and quarter, and across all products and quarters."""
    return estimates.active_customers(
        filter_purchases(datasets.invoice_lines(Inputs(spark, data_dir)))
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice value per month and currency."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_invoice_quantiles(
        inputs["erp_invoices"], inputs["erp_invoice_lines"]
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products on at least 0.5% of a quarter's invoice lines, with estimated counts."""
    return estimates.estimate_frequent_products(
        datasets.invoice_lines(Inputs(spark, data_dir))
    )
