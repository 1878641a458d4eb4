"""Entry points that train and apply each model on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallystar.audits.documents import flag_price_outliers
from tallystar.ledger import datasets
from tallystar.operators.documents import filter_purchases
from tallystar.predictions import credit_links, customers, demand, returns
from tallystar.sources.inputs import Inputs


def learn_credit_links(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Link credit lines dated on or after `cutoff` to invoice lines, training on earlier links."""
    inputs = Inputs(spark, data_dir)
    return credit_links.predict_links(
        datasets.invoice_lines(inputs), datasets.credit_lines(inputs), cutoff
    )


def predict_returns(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 1)
) -> DataFrame:
    """Predict the return probability of each invoice line dated on or after `cutoff`."""
    inputs = Inputs(spark, data_dir)
    return returns.predict_return_probabilities(
        datasets.invoice_lines(inputs), datasets.credit_lines(inputs), cutoff
    )


def forecast_demand(
    spark: SparkSession, data_dir: str, first_month: date = date(2025, 10, 1)
) -> DataFrame:
    """Forecast each product's invoiced units for three months, alongside the actuals."""
    return demand.forecast_demand(
        datasets.invoice_lines(Inputs(spark, data_dir)), first_month
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand, excluding price outliers."""
    lines = flag_price_outliers(datasets.invoice_lines(Inputs(spark, data_dir)))
    return demand.price_elasticity(lines.filter("NOT is_outlier"))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency, product count and volume."""
    return customers.segment_customers(
        filter_purchases(datasets.invoice_lines(Inputs(spark, data_dir)))
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend ten products per customer, based on purchases before `cutoff`."""
    return customers.recommend_products(
        filter_purchases(datasets.invoice_lines(Inputs(spark, data_dir))), cutoff
    )
