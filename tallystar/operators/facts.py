"""Build fact table rows from net ERP lines and monthly sales entries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallystar.functions.dates import date_key
from tallystar.functions.money import (
    as_measure,
    currency_code,
    extended_price,
    out_of_range,
)
from tallystar.functions.text import all_reasons, normalized
from tallystar.operators.documents import with_headers
from tallystar.operators.members import (
    build_code_lookup,
    surrogate_key_subquery,
    with_surrogate_key,
    with_business_key,
)
from tallystar.operators.netting import aggregate_net_groups
from tallystar.operators.pricing import arbitrary_precision_extended_price
from tallystar.operators.rates import with_rate
from tallystar.schemas import (
    CRC_KEY,
    CURRENCY,
    CUSTOMER,
    ERP_SOURCE,
    FACT_DIMENSIONS,
    JSON_CUSTOMER,
    JSON_SOURCE,
    PRODUCT,
    SALESPERSON,
    UNKNOWN_WAREHOUSE_CODE,
    UNKNOWN_WAREHOUSE_KEY,
    USD_KEY,
    WAREHOUSE,
    Dimension,
)

# Returns the current members of a dimension, either stored or derived from master data.
Members = Callable[[Dimension], DataFrame]

_HEADER_DIMENSIONS = (CURRENCY, SALESPERSON, CUSTOMER)
_HEADER_CODES = (
    f"{currency_code('doc_cur')} AS currency",
    "string(slp_code) AS salesperson",
    f"{normalized('card_code')} AS customer",
)

# Data quality rules for `build_keyed_net_groups` rows. A blocking rule stops a row from loading.
BLOCKING_RULES = {
    "null_date": "doc_date IS NULL",
    "unknown_customer": "id_customer IS NULL",
    "quantity_range": out_of_range("quantity"),
    "amount_range": out_of_range("amount"),
}
ADVISORY_RULES = {
    "unknown_product": "unknown_product",
    "unknown_currency": "id_currency IS NULL",
}

# Human-readable fact columns, with normalised business keys in place of surrogate keys.
CODED_FACT_COLUMNS = [
    "id_date",
    *(dimension.member for dimension in FACT_DIMENSIONS),
    "quantity",
    "total_usd",
    "total_crc",
    "source_system",
    "source_doc_id",
]


def build_keyed_net_groups(
    invoice_lines: DataFrame,
    invoices: DataFrame,
    credits: DataFrame,
    get_members: Members,
) -> DataFrame:
    """Run `aggregate_net_groups` and add customer, product, salesperson and currency keys.

    Unmatched keys are null. Header dimensions are looked up per invoice before joining the lines,
    so if the customer dimension is too large to broadcast, the lookup shuffles headers, not lines.
    """
    # Spark overestimates the size of the keyed headers and would treat the lines as the small side.
    sales = with_headers(
        invoice_lines, _with_header_keys(invoices, get_members).hint("merge")
    )
    keys = [dimension.key for dimension in _HEADER_DIMENSIONS]
    # The shuffle that joins credits to invoice headers also co-partitions them with the lines.
    groups = aggregate_net_groups(
        sales, _with_header_keys(credits, get_members), invoices.hint("merge"), keys
    )
    with_codes = groups.selectExpr(
        "*", *_HEADER_CODES, f"{normalized('item_code')} AS product"
    )
    return with_surrogate_key(with_codes, get_members(PRODUCT), PRODUCT).selectExpr(
        "*", "id_product IS NULL AS unknown_product"
    )


def _with_header_keys(headers: DataFrame, get_members: Members) -> DataFrame:
    headers = headers.selectExpr("*", *_HEADER_CODES)
    for dimension in _HEADER_DIMENSIONS:
        headers = with_surrogate_key(headers, get_members(dimension), dimension)
    return headers


def with_fallback_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Assign unknown items to the product with the lowest key, so that their sales still count."""
    fallback = build_code_lookup(products, PRODUCT, PRODUCT.key).selectExpr(
        "min(struct(id_product, product))"
    )
    return (
        df.withColumn("fallback", fallback.scalar())
        .withColumns(
            {
                "id_product": expr(
                    "IF(unknown_product, fallback.id_product, id_product)"
                ),
                "product": expr("IF(unknown_product, fallback.product, product)"),
            }
        )
        .drop("fallback")
    )


def with_warehouse_key(lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Look up each line's warehouse key by `whs_code`.

    Unmatched lines get the unknown warehouse and are flagged as `defaulted`.
    """
    with_codes = lines.selectExpr("*", f"{normalized('whs_code')} AS warehouse")
    return with_surrogate_key(with_codes, warehouses, WAREHOUSE).withColumns(
        {
            "defaulted": expr("id_warehouse IS NULL"),
            "warehouse": expr(
                f"IF(id_warehouse IS NULL, '{UNKNOWN_WAREHOUSE_CODE}', warehouse)"
            ),
            "id_warehouse": expr(f"coalesce(id_warehouse, {UNKNOWN_WAREHOUSE_KEY})"),
        }
    )


def erp_facts(
    net_lines: DataFrame, get_members: Members, use_fallback_product: bool = True
) -> DataFrame:
    """Add the fact columns and any rejection `reasons` to keyed net lines.

    A net line may combine movements from several warehouses, so it gets the unknown warehouse.
    Totals are null for currencies other than USD and CRC. If `use_fallback_product` is false, an
    unknown item is also a rejection reason.
    """
    if use_fallback_product:
        net_lines = with_fallback_product(net_lines, get_members(PRODUCT))
    return net_lines.selectExpr(
        "* EXCEPT (salesperson, currency)",
        "IF(id_salesperson IS NULL, NULL, salesperson) AS salesperson",
        "IF(id_currency IS NULL, NULL, currency) AS currency",
        f"'{UNKNOWN_WAREHOUSE_CODE}' AS warehouse",
        f"{UNKNOWN_WAREHOUSE_KEY} AS id_warehouse",
        f"{date_key('doc_date')} AS id_date",
        f"IF(id_currency = {USD_KEY}, {as_measure('amount')}, NULL) AS total_usd",
        f"IF(id_currency = {CRC_KEY}, {as_measure('amount')}, NULL) AS total_crc",
        f"'{ERP_SOURCE}' AS source_system",
        "string(doc_num) AS source_doc_id",
        f"{all_reasons(BLOCKING_RULES | {'no_product': 'id_product IS NULL'})} AS reasons",
    )


def monthly_facts(entries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build one fact per valid sales entry, with business keys and the source `file_id`.

    Facts are dated on the first of the month. The CRC amount is computed from the unrounded USD
    amount, and is null if the rate is missing or zero.
    """
    valid_entries = entries.filter("reason IS NULL AND entry_no > 0")
    entries_with_rate = with_rate(
        valid_entries.selectExpr("*", f"{date_key('month')} AS id_date"), calendar
    )
    factors = "quantity_text", "price_text", "nullif(tc_usd_crc, 0)"
    fixed_precision_df = entries_with_rate.filter("NOT is_long").withColumn(
        "total_crc", expr(extended_price(*factors))
    )
    arbitrary_precision_df = entries_with_rate.filter("is_long").withColumn(
        "total_crc", arbitrary_precision_extended_price(*factors)
    )
    return fixed_precision_df.union(arbitrary_precision_df).selectExpr(
        "file_id",
        "id_date",
        f"'{JSON_CUSTOMER['card_code']}' AS customer",
        "product",
        "string(NULL) AS salesperson",
        f"'{UNKNOWN_WAREHOUSE_CODE}' AS warehouse",
        "'USD' AS currency",
        "quantity",
        "total_usd",
        "total_crc",
        f"'{JSON_SOURCE}' AS source_system",
        "concat(left(string(month), 8), product) AS source_doc_id",
    )


def with_monthly_keys(facts: DataFrame, get_members: Members) -> DataFrame:
    """Add surrogate keys to `monthly_facts`. Only the product varies, so only it needs a join."""
    return with_surrogate_key(facts, get_members(PRODUCT), PRODUCT).withColumns(
        {
            "id_customer": surrogate_key_subquery(
                get_members(CUSTOMER), CUSTOMER, JSON_CUSTOMER["card_code"]
            ),
            "id_currency": lit(USD_KEY),
            "id_warehouse": lit(UNKNOWN_WAREHOUSE_KEY),
            "id_salesperson": expr("int(NULL)"),
        }
    )


def with_business_keys(
    facts: DataFrame, get_members: Members, *extra_cols: str
) -> DataFrame:
    """Add business keys to stored facts and select `CODED_FACT_COLUMNS`, then `extra_cols`."""
    for dimension in FACT_DIMENSIONS:
        facts = with_business_key(facts, get_members(dimension), dimension)
    return facts.selectExpr(*CODED_FACT_COLUMNS, *extra_cols)
