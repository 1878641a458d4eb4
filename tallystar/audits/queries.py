"""Entry points that run each audit on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.audits import documents, loads, masters, rates
from tallystar.ledger import datasets
from tallystar.operators.documents import by_document_type
from tallystar.operators.frames import union_all
from tallystar.operators.masters import filter_customers
from tallystar.operators.rates import parse_rates
from tallystar.plans.erp import load_erp
from tallystar.schemas import PRODUCT
from tallystar.sources.inputs import Inputs
from tallystar.sources.rate_files import DEFAULT_SHEET, read_rate_files
from tallystar.warehouse.star import Warehouse


def check_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the net ERP rows that violate each load rule, with example documents."""
    inputs = Inputs(spark, data_dir)
    members = datasets.initial_load_keys(inputs)
    return loads.summarize_rule_violations(datasets.keyed_net_sales(inputs, members))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input keys, product names and rate dates that violate uniqueness."""
    return masters.find_duplicate_keys(Inputs(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master data values that the warehouse would reject as missing or too long."""
    return masters.find_invalid_master_values(Inputs(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan foreign key values with the row count for each."""
    return loads.find_orphan_keys(Inputs(spark, data_dir))


def product_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose sales a load maps to the fallback product."""
    inputs = Inputs(spark, data_dir)
    products = datasets.initial_load_members(inputs)(PRODUCT)
    return loads.product_fallbacks(
        datasets.net_sales(inputs), products, inputs["erp_products"]
    )


def rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date ranges with and without a usable rate, and the USD invoice count for each."""
    inputs = Inputs(spark, data_dir)
    return rates.rate_coverage(datasets.calendar(inputs), inputs["erp_invoices"])


def unconverted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group USD sales missing from CRC totals by source, date and cause, to find rates to fix."""
    return rates.unconverted_sales(*datasets.coded_facts(Inputs(spark, data_dir)))


def rate_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily discrepancy in ERP amounts converted at a rate that was later corrected."""
    inputs = Inputs(spark, data_dir)
    return rates.compute_correction_impact(
        datasets.loadable_erp_facts(inputs), parse_rates(inputs["fx_rates"])
    )


def branch_rate_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branch rate files that conflict with the official rates, for review before loading."""
    inputs = Inputs(spark, data_dir)
    file_rates = read_rate_files(inputs["fx_rate_files"], DEFAULT_SHEET)
    return rates.summarize_branch_rate_mismatches(file_rates, datasets.calendar(inputs))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product changes that the insert-only dimensions do not capture."""
    inputs = Inputs(spark, data_dir)
    customers = filter_customers(inputs["erp_partners"])
    drift_by_dimension = {
        "customer": masters.find_attribute_drift(
            customers, "card_code", ["card_name", "u_zona", "country"]
        ),
        "product": masters.find_attribute_drift(
            inputs["erp_products"], "item_code", ["item_name", "u_marca"]
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS dimension", "*")
        for name, df in drift_by_dimension.items()
    )


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of product codes linked by conflicts on the unique name constraint."""
    return masters.product_alias_groups(Inputs(spark, data_dir)["erp_products"])


def credit_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked credits with no target, mismatched codes, an earlier date or excess quantity."""
    inputs = Inputs(spark, data_dir)
    return documents.find_invalid_credit_links(
        datasets.invoice_lines(inputs), datasets.credit_lines(inputs)
    )


def match_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate credit matching against ERP links to estimate accuracy on sources without links."""
    inputs = Inputs(spark, data_dir)
    return documents.match_agreement(
        datasets.invoice_lines(inputs),
        datasets.credit_lines(inputs),
        inputs["erp_invoices"],
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate invoices, which would be double-counted."""
    inputs = Inputs(spark, data_dir)
    return documents.find_duplicate_invoices(
        inputs["erp_invoices"], inputs["erp_invoice_lines"]
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines priced over 5x above or below the product's median (likely typos)."""
    lines = documents.flag_price_outliers(
        datasets.invoice_lines(Inputs(spark, data_dir))
    )
    return lines.filter("is_outlier").drop("quantity", "is_outlier")


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting delays by month, to show when each month's figures are final."""
    inputs = Inputs(spark, data_dir)
    return documents.summarize_posting_delays(
        by_document_type(inputs["erp_invoices"], inputs["erp_credit_notes"])
    )
