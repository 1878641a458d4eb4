"""Sales, margin, returns and stock by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, year

from tallystar.functions.dates import month_of, months_between
from tallystar.functions.money import as_measure, safe_divide, multiply_decimals, total
from tallystar.functions.text import first_reason, normalized
from tallystar.operators.documents import with_base_invoice
from tallystar.operators.frames import exprs, materialize
from tallystar.operators.members import build_code_lookup
from tallystar.operators.ordering import top_n_per_key
from tallystar.schemas import PRODUCT, TOTAL_TYPE


def _aggregate_by_product(sales: DataFrame, period_expr: str) -> DataFrame:
    """Sum quantity and CRC sales by product and period, skipping null products and amounts.

    `period_expr` is an aliased SQL expression.
    """
    return (
        sales.filter("product IS NOT NULL AND amount_crc IS NOT NULL")
        .groupBy(expr(period_expr), "product")
        .agg(
            *exprs(
                f"{total('quantity')} AS quantity",
                f"{total('amount_crc')} AS sales_crc",
            )
        )
    )


def rank_top_products(
    sales: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each month's best-selling products, with their names and share of monthly sales."""
    monthly_sales = materialize(
        _aggregate_by_product(sales, f"{month_of('doc_date')} AS month")
    )
    monthly_totals = monthly_sales.groupBy("month").agg(
        expr("sum(sales_crc) AS month_crc")
    )
    return (
        top_n_per_key(monthly_sales, ["month"], "sales_crc DESC, product", limit)
        .join(monthly_totals, "month")
        .join(build_code_lookup(products, PRODUCT, "name"), "product", "left")
        .selectExpr(
            "month",
            "position",
            "product",
            "name",
            "quantity",
            "sales_crc",
            f"{safe_divide('sales_crc', 'month_crc')} AS share",
        )
    )


def compute_sales_growth(sales: DataFrame) -> DataFrame:
    """Compare each product's monthly sales with prior periods, starting from its first sale.

    Missing months are filled with zero, so each window partition has one row per month.
    """
    monthly_sales = materialize(
        _aggregate_by_product(sales, f"{month_of('doc_date')} AS month").drop(
            "quantity"
        )
    )
    product_window = "OVER (PARTITION BY product ORDER BY month)"
    next_month = f"coalesce(lead(month) {product_window}, add_months(final_month, 1))"
    yoy_growth = safe_divide("sales_crc - previous_year_crc", "previous_year_crc")
    return (
        monthly_sales.withColumn(
            "final_month", monthly_sales.selectExpr("max(month)").scalar()
        )
        .selectExpr("*", f"{next_month} AS next_month")
        .selectExpr(
            "*",
            f"explode(sequence(0, {months_between('next_month', 'month')} - 1)) AS later",
        )
        .selectExpr(
            "product",
            "add_months(month, later) AS month",
            "IF(later = 0, sales_crc, 0) AS sales_crc",
        )
        .selectExpr(
            "*",
            f"lag(sales_crc) {product_window} AS previous_month_crc",
            f"lag(sales_crc, 12) {product_window} AS previous_year_crc",
            "sum(sales_crc) OVER (PARTITION BY product, year(month) ORDER BY month)"
            " AS year_to_date_crc",
        )
        .selectExpr(
            "*", f"IF(previous_year_crc > 0, {yoy_growth}, NULL) AS yearly_growth"
        )
    )


def gross_margin(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute yearly gross margin per product, using its mean positive cost across warehouses."""
    unit_costs = (
        costs.filter("avg_price > 0")
        .distinct()
        .groupBy(expr(f"{normalized('item_code')} AS product"))
        .agg(expr(as_measure(f"{total('avg_price')} / count(*)") + " AS unit_cost"))
    )
    return (
        _aggregate_by_product(sales, "year(doc_date) AS year")
        .join(unit_costs, "product", "left")
        .selectExpr(
            "year",
            "product",
            "quantity",
            "sales_crc",
            "unit_cost",
            f"{multiply_decimals('quantity', 'unit_cost')} AS cost_crc",
        )
        .selectExpr("*", "sales_crc - cost_crc AS margin_crc")
        .selectExpr(
            "*",
            f"IF(sales_crc > 0, {safe_divide('margin_crc', 'sales_crc')}, NULL) AS margin_share",
        )
    )


def return_rates(
    invoice_lines: DataFrame, credit_lines: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute each product's unit return rate and exact median days from invoice to return.

    The median aggregate keeps one count per distinct value and merges the counts across tasks.
    """
    product = expr(f"{normalized('item_code')} AS product")
    sold = (
        invoice_lines.filter("quantity > 0")
        .groupBy(product)
        .agg(expr("sum(quantity) AS sold"))
    )
    returned = (
        with_base_invoice(credit_lines.filter("quantity > 0"), invoices)
        .groupBy(product)
        .agg(
            *exprs(
                "sum(quantity) AS returned",
                "median(datediff(doc_date, base_doc_date)) AS median_days",
            )
        )
    )
    return (
        sold.join(returned, "product", "full")
        .filter("product IS NOT NULL")
        .selectExpr(
            "product",
            *(
                f"CAST(coalesce({name}, 0) AS {TOTAL_TYPE}) AS {name}"
                for name in ("sold", "returned")
            ),
            f"{safe_divide('coalesce(returned, 0)', 'sold')} AS return_rate",
            "median_days",
        )
    )


def stock_cover(
    net_sales: DataFrame, product_master: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compute each product's stock status and days of cover.

    Uses the latest on-hand quantity and net units sold in the 90 days up to the last invoice.
    """
    product = expr(f"{normalized('item_code')} AS product")
    recent_sales = (
        net_sales.withColumn("today", invoices.selectExpr("max(doc_date)").scalar())
        .filter("doc_date BETWEEN today - 89 AND today")
        .groupBy(product)
        .agg(expr("sum(quantity) AS sold"))
    )
    status = first_reason(
        {
            "covered": "sold_90d > 0 AND on_hand > 0",
            "stock_out": "sold_90d > 0",
            "dead_stock": "on_hand > 0",
        },
        otherwise="idle",
    )
    return (
        product_master.groupBy(product)
        .agg(expr("coalesce(max_by(on_hand, row_id), 0) AS on_hand"))
        .filter("product IS NOT NULL")
        .join(recent_sales, "product", "left")
        .selectExpr("product", "on_hand", "coalesce(sold, 0) AS sold_90d")
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "*",
            f"IF(status = 'covered', {safe_divide('90 * on_hand', 'sold_90d')}, NULL) AS cover_days",
        )
    )


def build_variance_bridge(net_sales: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year CRC sales change into volume, price and FX effects.

    A year is `comparable` if both it and the prior year have positive quantities and amounts.
    Otherwise (e.g. for a new or discontinued product), the entire change goes to `other_effect`.
    """
    key_columns = ["product", "currency", "year"]
    sum_exprs = exprs(
        *(f"{total(name)} AS {name}" for name in ("quantity", "amount", "amount_crc"))
    )
    sales_with_year = net_sales.dropna(subset=["product", "amount_crc"]).withColumn(
        "year", year("doc_date")
    )
    yearly_sales = materialize(sales_with_year.groupBy(*key_columns).agg(*sum_exprs))
    min_year, max_year = (
        yearly_sales.select(agg_fn("year")).scalar() for agg_fn in (F.min, F.max)
    )
    prior_year_sales = yearly_sales.withColumn("year", col("year") + 1)

    def growth_rate_sql(column: str) -> str:
        return f"double(now.{column} - old.{column}) / double(old.{column})"

    positive_checks = (
        f"{side}.{name} > 0"
        for side in ("now", "old")
        for name in ("quantity", "amount")
    )
    is_comparable = f"({' AND '.join(positive_checks)}) IS TRUE"
    prior_rate = "double(old.amount_crc) / double(old.amount)"
    effects = {
        "volume_effect": f"old.amount_crc * ({growth_rate_sql('quantity')})",
        "price_effect": f"old.amount_crc * ({growth_rate_sql('amount')} - {growth_rate_sql('quantity')})",
        "rate_effect": f"now.amount_crc - now.amount * ({prior_rate})",
    }
    return (
        yearly_sales.alias("now")
        .join(prior_year_sales.alias("old"), key_columns, "full")
        .filter((col("year") > min_year) & (col("year") <= max_year))
        .selectExpr(
            *key_columns,
            "coalesce(old.amount_crc, 0) AS previous_crc",
            "coalesce(now.amount_crc, 0) AS sales_crc",
            f"{is_comparable} AS comparable",
            *(
                f"IF({is_comparable}, {effect}, 0) AS {name}"
                for name, effect in effects.items()
            ),
        )
        .selectExpr(
            "*", "double(IF(comparable, 0, sales_crc - previous_crc)) AS other_effect"
        )
    )
