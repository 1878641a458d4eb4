"""Pre-load audits of the rows that a load would reject or map to a fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.functions.money import currency_label, total
from tallystar.functions.text import first_reason, normalized
from tallystar.ledger import datasets
from tallystar.operators.documents import has_link_columns
from tallystar.operators.facts import ADVISORY_RULES, BLOCKING_RULES, erp_facts
from tallystar.operators.frames import exprs, materialize, union_all
from tallystar.operators.members import build_code_lookup, with_business_key
from tallystar.operators.quality import (
    count_rule_violations,
    dangling_values,
    summarize_violations,
)
from tallystar.schemas import (
    CURRENCY,
    CUSTOMER,
    ERP_SOURCE,
    PRODUCT,
    SALESPERSON,
    WAREHOUSE,
)
from tallystar.sources.inputs import Inputs
from tallystar.warehouse.star import Warehouse


def summarize_rule_violations(keyed_net_sales: DataFrame) -> DataFrame:
    """Return each rule's blocking flag, violation count in net sales, and example documents."""
    rules = BLOCKING_RULES | ADVISORY_RULES
    violation_counts = materialize(
        count_rule_violations(keyed_net_sales, rules, "doc_entry")
    )
    return summarize_violations(violation_counts, rules).select(
        "rule",
        col("rule").isin(*BLOCKING_RULES).alias("blocking"),
        "violations",
        "examples",
    )


def find_orphan_keys(inputs: Inputs) -> DataFrame:
    """Return foreign keys with no matching header, invoice, dimension member or calendar date."""
    invoices = inputs["erp_invoices"]
    credit_notes = inputs["erp_credit_notes"]
    invoice_lines = inputs["erp_invoice_lines"]
    credit_lines = inputs["erp_credit_lines"]
    headers = union_all([invoices, credit_notes])
    lines = union_all([invoice_lines, credit_lines])
    members = datasets.initial_load_keys(inputs)
    facts = erp_facts(datasets.keyed_net_sales(inputs, members), members).filter(
        "reasons IS NULL"
    )
    foreign_keys = {
        "invoice_header": (invoice_lines, "doc_entry", invoices.select("doc_entry")),
        "credit_header": (credit_lines, "doc_entry", credit_notes.select("doc_entry")),
        "customer": (
            headers,
            normalized("card_code"),
            build_code_lookup(members(CUSTOMER), CUSTOMER),
        ),
        "salesperson": (
            headers,
            "string(slp_code)",
            build_code_lookup(members(SALESPERSON), SALESPERSON),
        ),
        "product": (
            lines,
            normalized("item_code"),
            build_code_lookup(members(PRODUCT), PRODUCT),
        ),
        "warehouse": (
            lines,
            normalized("whs_code"),
            build_code_lookup(members(WAREHOUSE), WAREHOUSE),
        ),
        "calendar": (facts, "id_date", datasets.calendar(inputs).select("id_date")),
    }
    if has_link_columns(credit_lines):
        foreign_keys["base_invoice"] = (
            credit_lines,
            "base_entry",
            invoices.select("doc_entry"),
        )
    return union_all(
        dangling_values(relation, child_df.selectExpr(key_expr), parent_keys)
        for relation, (child_df, key_expr, parent_keys) in foreign_keys.items()
    )


def reconcile(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Reconcile ERP amounts against the warehouse by currency. `difference` must be zero.

    Amounts in unknown currencies are not stored, so only those are recomputed.
    """
    amount_columns = ["invoiced", "credited", "quarantined", "amount_dropped", "loaded"]
    recomputed_facts = erp_facts(
        datasets.keyed_net_sales(inputs, warehouse.members), warehouse.members
    )
    loaded_facts = warehouse.facts().filter(
        f"source_system = '{ERP_SOURCE}' AND id_currency IS NOT NULL"
    )
    amount_dfs = [
        datasets.invoice_lines(inputs).selectExpr("doc_cur", "line_total AS invoiced"),
        datasets.credit_lines(inputs).selectExpr("doc_cur", "line_total AS credited"),
        warehouse["quarantined_sales"]
        .read()
        .selectExpr("doc_cur", "amount AS quarantined"),
        recomputed_facts.filter("reasons IS NULL AND currency IS NULL").selectExpr(
            "doc_cur", "amount AS amount_dropped"
        ),
        with_business_key(
            loaded_facts, warehouse.members(CURRENCY), CURRENCY
        ).selectExpr(
            "currency AS doc_cur",
            "IF(currency = 'USD', total_usd, total_crc) AS loaded",
        ),
    ]
    return (
        union_all(amount_dfs)
        .groupBy(expr(f"{currency_label('doc_cur')} AS currency"))
        .agg(*exprs(*(f"{total(name)} AS {name}" for name in amount_columns)))
        .selectExpr("*", f"{' - '.join(amount_columns)} AS difference")
    )


def product_fallbacks(
    net_sales: DataFrame, products: DataFrame, master: DataFrame
) -> DataFrame:
    """Return items missing from `products`, with the cause and the volume mapped to the fallback."""
    product_lookup = build_code_lookup(products, PRODUCT, PRODUCT.key)
    master_codes = master.selectExpr(
        f"{normalized('item_code')} AS product", "true AS in_master"
    )
    cause_expr = first_reason(
        {"no_item": "product IS NULL", "dropped_from_dimension": "in_master"},
        "not_in_master",
    )
    return (
        net_sales.groupBy(expr(f"{normalized('item_code')} AS product"))
        .agg(*exprs("count(*) AS net_rows", f"{total('quantity')} AS quantity"))
        .join(product_lookup, "product", "left_anti")
        .join(master_codes.distinct(), "product", "left")
        .withColumn(
            "fallback",
            product_lookup.selectExpr("min_by(product, id_product)").scalar(),
        )
        .selectExpr(
            "coalesce(product, '') AS item",
            f"{cause_expr} AS cause",
            "fallback",
            "net_rows",
            "quantity",
        )
    )
