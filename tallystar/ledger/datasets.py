"""Datasets built from the inputs using the same rules as the loads, with no warehouse required."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame

from tallystar.operators import masters
from tallystar.operators.conversion import price_net_sales, with_final_crc
from tallystar.operators.documents import has_link_columns, with_headers
from tallystar.operators.facts import (
    CODED_FACT_COLUMNS,
    Members,
    erp_facts,
    build_keyed_net_groups,
    monthly_facts,
)
from tallystar.operators.frames import materialize, union_all
from tallystar.operators.matching import match_credits
from tallystar.operators.members import (
    deduplicate_members,
    build_seed_members,
    filter_new_codes,
)
from tallystar.operators.netting import IS_ZERO, drop_zero_nets, aggregate_net_groups
from tallystar.operators.rates import (
    to_calendar_rows,
    build_missing_calendar_rows,
    parse_rates,
    get_latest_rates,
)
from tallystar.schemas import (
    COUNTRY,
    CURRENCY,
    CUSTOMER,
    PRODUCT,
    SALESPERSON,
    Dimension,
)
from tallystar.session import run_concurrently
from tallystar.sources.inputs import Inputs
from tallystar.sources.sales_json import get_accepted_months, read_entries


def invoice_lines(inputs: Inputs) -> DataFrame:
    """Join invoice lines to their headers."""
    return with_headers(inputs["erp_invoice_lines"], inputs["erp_invoices"])


def credit_lines(inputs: Inputs) -> DataFrame:
    """Join credit lines to their headers, keeping any invoice links from the source."""
    return with_headers(inputs["erp_credit_lines"], inputs["erp_credit_notes"])


def matched_credits(inputs: Inputs) -> DataFrame:
    """Match credit lines to invoice lines, replacing any stored links."""
    return match_credits(invoice_lines(inputs), credit_lines(inputs))


def linked_credits(inputs: Inputs) -> DataFrame:
    """Return credit lines with stored links, or with matched links if a link column is missing."""
    has_stored_links = has_link_columns(inputs["erp_credit_lines"])
    return credit_lines(inputs) if has_stored_links else matched_credits(inputs)


def net_sales(inputs: Inputs) -> DataFrame:
    """Return invoice lines net of their linked credits, plus any unlinked credits."""
    net_groups_df = aggregate_net_groups(
        invoice_lines(inputs), linked_credits(inputs), inputs["erp_invoices"]
    )
    return drop_zero_nets(net_groups_df)


def calendar(inputs: Inputs) -> DataFrame:
    """Build a calendar row with the latest rate for each date in the official rate files."""
    return to_calendar_rows(get_latest_rates(parse_rates(inputs["fx_rates"])))


def build_net_sales_crc(inputs: Inputs) -> DataFrame:
    """Return dated net sales with normalized codes, priced in CRC, without master data lookups."""
    return price_net_sales(net_sales(inputs), calendar(inputs))


def candidates(inputs: Inputs, dimension: Dimension, get_members: Members) -> DataFrame:
    """Build a dimension's candidate rows from master data.

    Customer country keys are looked up through `get_members`.
    """
    if dimension is SALESPERSON:
        return masters.build_salesperson_candidates(inputs["erp_salespeople"])
    code_lists_df = inputs["erp_code_lists"]
    if dimension is PRODUCT:
        return masters.build_product_candidates(inputs["erp_products"], code_lists_df)
    if dimension is CUSTOMER:
        return masters.build_customer_candidates(
            inputs["erp_partners"], code_lists_df, get_members(COUNTRY)
        )
    return masters.build_code_list_candidates(code_lists_df, dimension)


def initial_load_members(inputs: Inputs) -> Members:
    """Return a lookup of the members an initial load would store, using `row_id` as the key."""

    @cache
    def get_members(dimension: Dimension) -> DataFrame:
        seed_df = build_seed_members(inputs.spark, dimension)
        if dimension is CURRENCY:
            return seed_df
        members_df = deduplicate_members(
            candidates(inputs, dimension, get_members), dimension
        )
        members_df = members_df.withColumnRenamed("row_id", dimension.key)
        return (
            seed_df.unionByName(filter_new_codes(members_df, seed_df, dimension))
            if dimension.fixed
            else members_df
        )

    return get_members


def initial_load_keys(inputs: Inputs) -> Members:
    """Return a key and code lookup for `initial_load_members`, evaluating each master once."""
    get_members = initial_load_members(inputs)

    def build_key_map(dimension: Dimension) -> DataFrame:
        return materialize(get_members(dimension).select(dimension.key, dimension.code))

    master_dimensions = (CUSTOMER, PRODUCT, SALESPERSON)
    jobs = (partial(build_key_map, dimension) for dimension in master_dimensions)
    key_maps = dict(zip(master_dimensions, run_concurrently(inputs.spark, *jobs)))
    return lambda dimension: (
        key_maps[dimension] if dimension in key_maps else get_members(dimension)
    )


def keyed_net_sales(inputs: Inputs, get_members: Members) -> DataFrame:
    """Return net sales with dimension keys looked up by code through `get_members`."""
    document_dfs = (
        inputs["erp_invoice_lines"],
        inputs["erp_invoices"],
        linked_credits(inputs),
    )
    return build_keyed_net_groups(*document_dfs, get_members).filter(f"NOT {IS_ZERO}")


def validated_erp_facts(inputs: Inputs) -> DataFrame:
    """Validate every net line as an initial load would. Rows with null `reasons` are loadable."""
    get_members = initial_load_keys(inputs)
    return erp_facts(keyed_net_sales(inputs, get_members), get_members)


def loadable_erp_facts(inputs: Inputs) -> DataFrame:
    """Return the ERP facts an initial load would store, before currency conversion."""
    return validated_erp_facts(inputs).filter("reasons IS NULL")


def coded_facts(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the facts and calendar for an initial load of both sources, before the backfill."""
    erp_facts_df, entries_df, rate_calendar_df = run_concurrently(
        inputs.spark,
        lambda: loadable_erp_facts(inputs),
        lambda: read_entries(inputs["monthly_sales_files"]),
        lambda: materialize(calendar(inputs)),
    )
    fact_dfs = [erp_facts_df, monthly_facts(entries_df, rate_calendar_df)]
    full_calendar_df = rate_calendar_df.unionByName(
        build_missing_calendar_rows(get_accepted_months(entries_df), rate_calendar_df)
    )
    return (
        union_all(df.selectExpr(*CODED_FACT_COLUMNS) for df in fact_dfs),
        full_calendar_df,
    )


def facts_in_crc(inputs: Inputs) -> DataFrame:
    """Return the coded rows the reporting view would show after an initial load of both sources."""
    return with_final_crc(*coded_facts(inputs))
