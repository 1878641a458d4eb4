"""Join invoice and credit note lines to their headers, and combine them into a signed ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, expr

from tallystar.functions.text import normalized
from tallystar.operators.frames import union_all
from tallystar.operators.ordering import top_n_per_key
from tallystar.schemas import CREDIT_LINKS_SCHEMA

LINE_KEY = ["doc_entry", "line_num"]

# The document that a credit references. An unlinked credit falls back to its own `doc_entry`.
TARGET_ENTRY = "coalesce(base_entry, doc_entry)"


def with_headers(
    lines: DataFrame, headers: DataFrame, partition_expr: str | None = None
) -> DataFrame:
    """Inner-join lines to their document headers.

    `partition_expr` is a SQL expression over `doc_entry`. If given, it is added as the `part`
    column and both sides are repartitioned by it.
    """
    if partition_expr is None:
        return lines.join(headers, "doc_entry")
    lines, headers = (
        df.withColumn("part", expr(partition_expr)) for df in (lines, headers)
    )
    return lines.repartition("part").join(
        headers.repartition("part"), ["part", "doc_entry"]
    )


def has_link_columns(credit_lines: DataFrame) -> bool:
    """Return whether the source has both columns that link a credit to an invoice line."""
    return set(CREDIT_LINKS_SCHEMA) <= set(credit_lines.columns)


def with_base_invoice(credits: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add the number and date of the invoice referenced by `base_entry`, or null if there is none.

    Unlinked credits use their own `doc_entry` as the join key to avoid skew on null keys.
    """
    base_invoices = invoices.selectExpr(
        "doc_entry AS invoice_entry",
        "doc_num AS base_doc_num",
        "doc_date AS base_doc_date",
    )
    join_condition = expr(f"{TARGET_ENTRY} = invoice_entry AND base_entry IS NOT NULL")
    return credits.join(base_invoices, join_condition, "left").drop("invoice_entry")


def by_document_type(invoices: DataFrame, credits: DataFrame) -> DataFrame:
    """Union invoice and credit note rows, tagging each with its `doc_type`."""
    return union_all(
        [
            invoices.selectExpr("'INVOICE' AS doc_type", "*"),
            credits.selectExpr("'CREDIT_NOTE' AS doc_type", "*"),
        ]
    )


def build_signed_ledger(
    sales: DataFrame, credits: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return one row per document line, with credits negated and joined to their base invoice."""
    return by_document_type(sales, with_base_invoice(credits, invoices)).selectExpr(
        "doc_type",
        *LINE_KEY,
        "doc_num",
        "doc_date",
        "card_code",
        "slp_code",
        "doc_cur",
        "item_code",
        "IF(doc_type = 'INVOICE', quantity, -quantity) AS quantity",
        "IF(doc_type = 'INVOICE', line_total, -line_total) AS amount",
        *CREDIT_LINKS_SCHEMA,
        "base_doc_num",
        "base_doc_date",
    )


def shift_dates(
    headers: DataFrame, years: int = 4, output_col: str = "doc_date"
) -> DataFrame:
    """Shift the document date by whole years and store the result in `output_col`.

    29 February becomes 28 February where needed. The source is never modified, so shifts do not
    accumulate across runs.
    """
    return headers.withColumn(output_col, add_months("doc_date", 12 * years))


def get_earliest_documents(
    documents: DataFrame, date_col: str = "doc_date", limit: int = 3
) -> DataFrame:
    """Return the `limit` earliest dated documents per `doc_type`, ranked in `earliest_rank`."""
    dated_documents = documents.filter(f"{date_col} IS NOT NULL")
    return top_n_per_key(
        dated_documents, ["doc_type"], f"{date_col}, doc_entry", limit, "earliest_rank"
    )


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Return invoice lines with a positive quantity and non-null date, `customer` and `product`."""
    return (
        sales.filter("quantity > 0")
        .selectExpr(
            "doc_entry",
            "doc_date",
            f"{normalized('card_code')} AS customer",
            f"{normalized('item_code')} AS product",
            "quantity",
        )
        .filter("doc_date IS NOT NULL AND customer IS NOT NULL AND product IS NOT NULL")
    )
