"""Transform ERP master data into dimension candidates: `row_id` plus the stored attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallystar.functions.text import first_reason, normalized, trimmed
from tallystar.operators.frames import prepare_skew_join
from tallystar.operators.members import with_surrogate_key
from tallystar.operators.ordering import first_per_key
from tallystar.schemas import COUNTRY, CUSTOMER, Dimension

# Minimum share of two-character values for a zone column to be treated as country codes.
COUNTRY_CODE_SHARE = 0.25

_STANDARD_LIST_COLUMNS = ("row_id", "list_name", "code", "name")


def filter_customers(partners: DataFrame) -> DataFrame:
    """Filter business partners to customers, excluding suppliers and leads."""
    return partners.filter("card_type = 'C'")


def get_code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Return all rows of one code list: countries, zones, brands or warehouses."""
    return code_lists.filter(f"list_name = '{list_name}'")


def _deduplicate_code_list(code_lists: DataFrame, list_name: str) -> DataFrame:
    return prepare_skew_join(
        first_per_key(get_code_list(code_lists, list_name), ["code"], "row_id")
    )


def build_code_list_candidates(
    code_lists: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build candidates for the country or warehouse dimension."""
    return get_code_list(code_lists, dimension.member).selectExpr(
        "row_id", f"code AS {dimension.code}", "name"
    )


def build_salesperson_candidates(salespeople: DataFrame) -> DataFrame:
    """Build salesperson candidates, including inactive ones because past sales reference them."""
    return salespeople.selectExpr(
        "row_id", "string(slp_code) AS sp_code", "slp_name AS name"
    )


def build_product_candidates(
    products: DataFrame, code_lists: DataFrame, use_brand_names: bool = True
) -> DataFrame:
    """Build candidates for the product dimension.

    `brand` is the name from the code list, falling back to the code and then an empty string.
    If `use_brand_names` is false, the name is skipped.
    """
    brands = _deduplicate_code_list(code_lists, "brand").selectExpr(
        "code AS u_marca", "name AS brand_name"
    )
    brand_sql = (
        "coalesce(brand_name, u_marca, '')"
        if use_brand_names
        else "coalesce(u_marca, '')"
    )
    return products.join(brands, "u_marca", "left").selectExpr(
        "row_id",
        "item_code",
        f"{trimmed('item_name')} AS name",
        f"{trimmed(brand_sql)} AS brand",
    )


def build_customer_candidates(
    partners: DataFrame, code_lists: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build customer candidates. An unknown zone or country becomes null and is not an error."""
    customers = resolve_customer_geography(partners, code_lists).selectExpr(
        "row_id",
        "card_code",
        "card_name AS name",
        f"IF(length(zone_name) <= {CUSTOMER.limits['zona']}, zone_name, NULL) AS zona",
        "country_code AS country",
    )
    return with_surrogate_key(customers, countries, COUNTRY).drop("country")


def resolve_customer_geography(partners: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return customers enriched with their zone name and `country_code`.

    One country source is used for all rows: the customer's country column if any row populates it,
    otherwise the zone column detected as holding country codes. With neither, the code is null.
    """
    customers = filter_customers(partners)
    extra_columns = [
        name for name in code_lists.columns if name not in _STANDARD_LIST_COLUMNS
    ]
    zones = _deduplicate_code_list(code_lists, "zone").selectExpr(
        "code AS u_zona", "name AS zone_name", *extra_columns
    )
    zone_country_args = ", ".join(
        [
            *(f"IF(zone_column = '{name}', {name}, NULL)" for name in extra_columns),
            "string(NULL)",
        ]
    )
    source_sql = first_reason(
        {"customer": "any_own", "zone": "zone_column IS NOT NULL"}, "none"
    )
    return (
        customers.join(zones, "u_zona", "left")
        .withColumns(
            {
                "zone_column": detect_country_column(
                    code_lists, extra_columns
                ).scalar(),
                "any_own": customers.selectExpr("count(country) > 0").scalar(),
            }
        )
        .selectExpr(
            "*",
            f"{source_sql} AS country_source",
            f"{normalized('country')} AS own_country",
            f"{normalized(f'coalesce({zone_country_args})')} AS zone_country",
        )
        .selectExpr("*", "IF(any_own, own_country, zone_country) AS country_code")
    )


def detect_country_column(code_lists: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row naming the first of the zone `columns` that holds country codes, or null."""
    country_code_checks = {
        name: f"avg(int(length({trimmed(name)}) = 2)) >= {COUNTRY_CODE_SHARE}"
        for name in columns
    }
    column_sql = first_reason(country_code_checks) if columns else "min(string(NULL))"
    return (
        get_code_list(code_lists, "zone")
        .distinct()
        .selectExpr(f"{column_sql} AS zone_column")
    )
