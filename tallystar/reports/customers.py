"""Sales by customer, geography and salesperson."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.functions.dates import month_of, months_between, quarter_of
from tallystar.functions.money import safe_divide, total
from tallystar.functions.text import first_reason
from tallystar.operators.frames import exprs, materialize
from tallystar.operators.graph import find_ancestors
from tallystar.operators.members import build_code_lookup, with_business_key
from tallystar.operators.ordering import with_running_totals
from tallystar.reports.periods import rolled_up
from tallystar.schemas import COUNTRY, CUSTOMER

# A fully returned line nets to zero and does not count as a purchase.
_IS_PURCHASE = "(customer IS NOT NULL AND amount > 0)"


def rollup_sales_by_geography(
    sales: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate yearly sales by customer zone, with country subtotals and yearly totals."""
    geo_lookup = build_code_lookup(
        with_business_key(customers, countries, COUNTRY), CUSTOMER, "country", "zona"
    )
    level = first_reason(
        {"year": "grouping(country) = 1", "country": "grouping(zona) = 1"}, "zone"
    )
    return (
        sales.groupBy(expr("year(doc_date) AS year"), "customer")
        .agg(
            *exprs(
                "count(*) AS net_rows",
                "sum(quantity) AS quantity",
                "sum(amount_crc) AS crc",
            )
        )
        .join(geo_lookup, "customer", "left")
        .fillna("(unknown)", ["country", "zona"])
        .rollup("year", "country", "zona")
        .agg(
            *exprs(
                f"{level} AS level",
                "sum(net_rows) AS net_rows",
                "count(customer) AS customers",
                f"{total('quantity')} AS quantity",
                f"{total('crc')} AS sales_crc",
            )
        )
        .filter("year IS NOT NULL")
        .selectExpr(
            "level",
            "year",
            rolled_up("country"),
            rolled_up("zona"),
            "net_rows",
            "customers",
            "quantity",
            "sales_crc",
        )
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with positive sales and classify them by the preceding cumulative share."""
    per_customer = materialize(
        sales.filter("customer IS NOT NULL")
        .groupBy("customer")
        .agg(expr(f"{total('amount_crc')} AS sales_crc"))
        .filter("sales_crc > 0")
    )
    preceding = "100 * (cumulative_crc - sales_crc)"
    abc_class = first_reason(
        {
            "A": f"{preceding} < {a_percent} * all_crc",
            "B": f"{preceding} < {b_percent} * all_crc",
        },
        "C",
    )
    totals = {"position": "1", "cumulative_crc": "sales_crc"}
    return (
        with_running_totals(per_customer, ["-sales_crc", "customer"], totals)
        .withColumn("all_crc", per_customer.selectExpr("sum(sales_crc)").scalar())
        .selectExpr(
            "customer",
            "position",
            "sales_crc",
            "cumulative_crc",
            f"{safe_divide('cumulative_crc', 'all_crc')} AS cumulative_share",
            f"{abc_class} AS abc_class",
        )
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    return (
        sales.filter(_IS_PURCHASE)
        .groupBy("customer", expr(f"{month_of('doc_date')} AS month"))
        .agg(expr("sum(amount_crc) AS crc"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer) AS cohort")
        .groupBy("cohort", expr(f"{months_between('month', 'cohort')} AS months_since"))
        .agg(*exprs("count(*) AS active_customers", f"{total('crc')} AS sales_crc"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size"
        )
        .selectExpr(
            "cohort",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "sales_crc",
        )
    )


def salesperson_scorecard(sales: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Rank salespeople by quarterly sales, with their active and new customer counts."""
    first_quarter = "min(IF(buyer IS NULL, NULL, quarter)) OVER (PARTITION BY buyer)"
    names = salespeople.selectExpr("bigint(sp_code) AS slp_code", "name")
    return (
        sales.groupBy(
            *exprs(
                f"{quarter_of('doc_date')} AS quarter",
                f"IF({_IS_PURCHASE}, customer, NULL) AS buyer",
            ),
            "slp_code",
        )
        .agg(expr("sum(amount_crc) AS crc"))
        .selectExpr("*", f"{first_quarter} AS first_quarter")
        .groupBy("quarter", "slp_code")
        .agg(
            *exprs(
                f"{total('crc')} AS sales_crc",
                "count(buyer) AS customers",
                "count_if(quarter = first_quarter) AS new_customers",
            )
        )
        .join(names, "slp_code")
        .selectExpr(
            "quarter",
            "slp_code",
            "name",
            "sales_crc",
            "customers",
            "new_customers",
            "rank() OVER (PARTITION BY quarter ORDER BY sales_crc DESC) AS position",
        )
    )


def rollup_team_sales(sales: DataFrame, salespeople_master: DataFrame) -> DataFrame:
    """Return each salesperson's own sales and team total, including direct and indirect reports."""
    managers = (
        salespeople_master.filter("slp_code IS NOT NULL")
        .groupBy("slp_code")
        .agg(expr("min_by(u_gestor, row_id) AS manager"))
    )
    own_sales = sales.groupBy(col("slp_code").alias("node")).agg(
        expr("sum(amount_crc) AS crc")
    )
    return (
        find_ancestors(managers)
        .join(own_sales, "node", "left")
        .groupBy(col("ancestor").alias("slp_code"))
        .agg(
            *exprs(
                "count(*) AS team_size",
                f"{total('IF(node = ancestor, crc, 0)')} AS own_crc",
                f"{total('crc')} AS team_crc",
            )
        )
    )
