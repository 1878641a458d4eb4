"""Sales by day and month, across sources, currencies and warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.functions.dates import (
    month_of,
    month_of_key,
    months_between,
    quarter_label,
)
from tallystar.functions.money import currency_label, out_of_range, total
from tallystar.functions.text import first_reason
from tallystar.operators.documents import with_base_invoice
from tallystar.operators.facts import with_warehouse_key
from tallystar.operators.frames import exprs
from tallystar.operators.members import build_code_lookup
from tallystar.schemas import JSON_BRAND, PRODUCT, TOTAL_TYPE

ALL_LABEL = "(all)"


def rolled_up(column: str) -> str:
    """Return SQL that replaces nulls in a cube or rollup grouping column with `ALL_LABEL`."""
    return f"coalesce({column}, '{ALL_LABEL}') AS {column}"


def compute_monthly_totals(facts: DataFrame) -> DataFrame:
    """Total fact counts, quantity and amounts by month and source. Accepts the warehouse view too."""
    return facts.groupBy(
        *exprs("int(id_date DIV 10000) AS year", "int(id_date DIV 100 % 100) AS month"),
        "source_system",
    ).agg(
        *exprs(
            "count(*) AS facts",
            "count_if(total_crc_final IS NULL) AS unpriced",
            *(
                f"{total(name)} AS {name}"
                for name in ("quantity", "total_usd", "total_crc_final")
            ),
        )
    )


def build_brand_cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build a sales cube over brand, quarter and source."""
    dimensions = ["brand", "quarter", "source_system"]
    return (
        facts.groupBy(
            "product",
            expr(f"{quarter_label(month_of_key('id_date'))} AS quarter"),
            "source_system",
        )
        .agg(
            *exprs(
                "count(*) AS facts",
                "sum(quantity) AS quantity",
                "sum(total_crc_final) AS crc",
            )
        )
        .join(build_code_lookup(products, PRODUCT, "brand"), "product", "left")
        .fillna({"brand": JSON_BRAND})
        .cube(*dimensions)
        .agg(
            *exprs(
                "sum(facts) AS facts",
                "count(DISTINCT product) AS products",
                f"{total('quantity')} AS quantity",
                f"{total('crc')} AS sales_crc",
            )
        )
        .selectExpr(
            *map(rolled_up, dimensions), "facts", "products", "quantity", "sales_crc"
        )
    )


def compare_sources(sales: DataFrame, monthly_facts: DataFrame) -> DataFrame:
    """Compare ERP sales with sales from the monthly JSON files, per month and product."""
    erp_sales = (
        sales.filter("product IS NOT NULL")
        .groupBy(expr(f"{month_of('doc_date')} AS month"), "product")
        .agg(*exprs("sum(quantity) AS erp_quantity", "sum(amount_crc) AS erp_crc"))
    )
    json_sales = monthly_facts.groupBy(
        expr(f"{month_of_key('id_date')} AS month"), "product"
    ).agg(
        *exprs(
            "sum(quantity) AS json_quantity",
            "sum(total_usd) AS json_usd",
            "sum(total_crc) AS json_crc",
        )
    )
    presence = first_reason(
        {"json_only": "erp_quantity IS NULL", "erp_only": "json_quantity IS NULL"},
        "both",
    )
    measures = ("erp_quantity", "erp_crc", "json_quantity", "json_usd", "json_crc")
    return erp_sales.join(json_sales, ["month", "product"], "full").selectExpr(
        "month",
        "product",
        f"{presence} AS presence",
        *(f"CAST({name} AS {TOTAL_TYPE}) AS {name}" for name in measures),
    )


def convert_daily_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Convert daily sales totals to both CRC and USD at the last known positive exchange rate.

    The window that forward-fills rates processes only one row per day.
    """
    daily = (
        sales.filter(f"currency IN ('USD', 'CRC') AND NOT {out_of_range('amount')}")
        .groupBy("doc_date")
        .agg(
            *exprs(
                total("IF(currency = 'USD', amount, 0)") + " AS native_usd",
                total("IF(currency = 'CRC', amount, 0)") + " AS native_crc",
            )
        )
    )
    rates = calendar.filter("tc_usd_crc > 0").selectExpr(
        "cal_date AS doc_date", "cal_date AS rate_date", "tc_usd_crc"
    )
    return (
        daily.join(rates, "doc_date", "full")
        .selectExpr(
            *daily.columns,
            "last(rate_date, true) OVER (ORDER BY doc_date) AS rate_date",
            "last(tc_usd_crc, true) OVER (ORDER BY doc_date) AS tc_usd_crc",
        )
        .filter("native_usd IS NOT NULL")
        .selectExpr(
            "*",
            "double(native_crc) + double(native_usd) * double(tc_usd_crc) AS all_in_crc",
            "double(native_usd) + double(native_crc) / double(tc_usd_crc) AS all_in_usd",
        )
    )


def compute_restatements(credits: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum linked credits by original sales month, credit month and currency, with running totals."""
    window_spec = "PARTITION BY sales_month, currency ORDER BY credit_month"
    return (
        with_base_invoice(credits, invoices)
        .filter("doc_date IS NOT NULL AND base_doc_date IS NOT NULL")
        .groupBy(
            *exprs(
                f"{month_of('base_doc_date')} AS sales_month",
                f"{month_of('doc_date')} AS credit_month",
                f"{currency_label('doc_cur')} AS currency",
            )
        )
        .agg(*exprs("count(*) AS credit_lines", f"{total('line_total')} AS credited"))
        .selectExpr(
            "sales_month",
            "credit_month",
            "currency",
            f"{months_between('credit_month', 'sales_month')} AS months_later",
            "credit_lines",
            "credited",
            f"sum(credited) OVER ({window_spec}) AS credited_to_date",
        )
    )


def compute_warehouse_movements(
    document_lines: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Sum units shipped and returned per warehouse and month. Requires a `doc_type` column."""
    per_code = (
        document_lines.filter("doc_date IS NOT NULL")
        .groupBy("whs_code", expr(f"{month_of('doc_date')} AS month"), "doc_type")
        .agg(*exprs("count(*) AS lines", "sum(quantity) AS quantity"))
    )
    return (
        with_warehouse_key(per_code, warehouses)
        .groupBy("id_warehouse", "month", "warehouse")
        .agg(
            *exprs(
                "sum(lines) AS lines",
                "sum(IF(defaulted, lines, 0)) AS defaulted",
                total("IF(doc_type = 'INVOICE', quantity, 0)") + " AS shipped",
                total("IF(doc_type = 'INVOICE', 0, quantity)") + " AS returned",
            )
        )
        .selectExpr("*", "shipped - returned AS net_quantity")
    )
