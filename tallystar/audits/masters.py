"""Master data audits: duplicate keys, invalid values and attribute drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.functions.text import normalized, trimmed
from tallystar.operators.frames import exprs, prepare_skew_join, union_all
from tallystar.operators.graph import connected_components
from tallystar.operators.masters import get_code_list, filter_customers
from tallystar.operators.quality import (
    unpivot_expressions,
    find_limit_violations,
    find_duplicate_values,
)
from tallystar.operators.rates import parse_rates
from tallystar.schemas import COUNTRY, CUSTOMER, PRODUCT, SALESPERSON, WAREHOUSE
from tallystar.sources.inputs import Inputs

_PRODUCT_NAME = f"nullif({trimmed('item_name')}, '')"


def find_duplicate_keys(inputs: Inputs) -> DataFrame:
    """Return business keys, product names and rate dates that appear in more than one row.

    `distinct_rows` is 1 when the rows are exact duplicates.
    """
    rules = [
        (
            filter_customers(inputs["erp_partners"]),
            {"customer_code": normalized("card_code")},
        ),
        (
            inputs["erp_products"],
            {"product_code": normalized("item_code"), "product_name": _PRODUCT_NAME},
        ),
        (inputs["erp_salespeople"], {"salesperson_code": "string(slp_code)"}),
        (
            inputs["erp_code_lists"],
            {"list_code": f"concat(list_name, ':', {normalized('code')})"},
        ),
        (
            parse_rates(inputs["fx_rates"]).withColumnRenamed("row_no", "row_id"),
            {"rate_date": "concat(batch_no, ':', cal_date)"},
        ),
    ]
    return find_duplicate_values(
        union_all(
            unpivot_expressions(df, key_exprs, "rule", "row_id")
            for df, key_exprs in rules
        )
    )


def find_invalid_master_values(inputs: Inputs) -> DataFrame:
    """Return master codes and names that are missing or exceed their dimension's length limit."""
    products = inputs["erp_products"].withColumn(
        "item_name", expr(trimmed("item_name"))
    )
    code_lists = inputs["erp_code_lists"]
    master_tables = [
        (
            "erp_partners",
            filter_customers(inputs["erp_partners"]),
            "card_code",
            "card_name",
            CUSTOMER,
        ),
        ("erp_products", products, "item_code", "item_name", PRODUCT),
        (
            "erp_salespeople",
            inputs["erp_salespeople"],
            "slp_code",
            "slp_name",
            SALESPERSON,
        ),
        (
            "erp_code_lists",
            get_code_list(code_lists, "country"),
            "code",
            "name",
            COUNTRY,
        ),
        (
            "erp_code_lists",
            get_code_list(code_lists, "warehouse"),
            "code",
            "name",
            WAREHOUSE,
        ),
    ]
    return union_all(
        find_limit_violations(
            df,
            (code_col, dimension.limits[dimension.code]),
            (name_col, dimension.limits["name"]),
        ).selectExpr(f"'{table_name}' AS table_name", "*")
        for table_name, df, code_col, name_col, dimension in master_tables
    )


def find_attribute_drift(
    master: DataFrame, code_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return attributes whose trimmed value differs between a code's first and last row."""
    values_expr = f"array({', '.join(map(trimmed, attributes))})"
    stack_args = ", ".join(
        f"'{name}', oldest[{i}], newest[{i}]" for i, name in enumerate(attributes)
    )
    return (
        master.selectExpr(
            f"{normalized(code_col)} AS code", "row_id", f"{values_expr} AS version"
        )
        .filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            *exprs(
                "min_by(version, row_id) AS oldest",
                "max_by(version, row_id) AS newest",
                "count(DISTINCT row_id) AS versions",
            )
        )
        .selectExpr(
            "code",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, old_value, new_value)",
            "versions",
        )
        .filter("NOT (old_value <=> new_value)")
    )


def product_alias_groups(products: DataFrame) -> DataFrame:
    """Assign each product to a connected component of products linked by shared names.

    Products that share a name are linked to the lowest code with that name, not pairwise.
    """
    product_names = products.selectExpr(
        f"{normalized('item_code')} AS product", f"{_PRODUCT_NAME} AS name"
    ).filter("product IS NOT NULL")
    min_codes = prepare_skew_join(
        product_names.groupBy("name").agg(expr("min(product) AS lowest"))
    )
    components = connected_components(
        product_names.join(min_codes, "name").select("product", "lowest")
    )
    alias_counts = components.groupBy(col("root").alias("group_code")).agg(
        expr("count(*) AS others")
    )
    return (
        product_names.select("product")
        .distinct()
        .join(components.toDF("product", "root"), "product", "left")
        .selectExpr("product", "coalesce(root, product) AS group_code")
        .join(prepare_skew_join(alias_counts), "group_code", "left")
        .selectExpr("product", "group_code", "coalesce(others, 0) + 1 AS group_size")
    )
