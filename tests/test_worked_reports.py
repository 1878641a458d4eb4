"""Test each report on small synthetic inputs against hand-calculated expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from tallystar.schemas import ERP_SOURCE, JSON_SOURCE
from tests.builders import documents, line
from tests.small_company import TABLES

crc_line = partial(line, doc_cur="CRC")


def test_monthly_totals_exclude_dates_outside_calendar(run):
    assert run("monthly_net_sales_crc", TABLES) == [
        (2024, 1, JSON_SOURCE, 2, 0, 3, Decimal("20.250001"), Decimal("10337.625255")),
        (2024, 1, ERP_SOURCE, 4, 1, 8, 50, 35430),
        (2024, 3, JSON_SOURCE, 2, 2, 2, 6, 0),
    ]


def test_brand_cube_assigns_separate_brand_to_products_without_master_data(run):
    by_brand = [
        row[:1] + row[3:] for row in run("brand_sales_cube", TABLES) if row[1] == row[2]
    ]
    assert by_brand == [
        ("(all)", 8, 4, 13, Decimal("45767.625255")),
        ("AGG_JSON", 2, 2, 2, Decimal("0.000255")),
        ("Acme", 5, 1, 9, Decimal("35767.625")),
        ("B9", 1, 1, 2, 10000),
    ]


def test_erp_and_json_sales_are_reconciled_without_product_fallback(run):
    columns = ("month(month)", "product", "presence", "erp_crc", "json_quantity")
    assert run("erp_vs_monthly_sales", TABLES, *columns) == [
        (1, "N1", "json_only", None, 1),
        (1, "P1", "both", 25430, 2),
        (1, "P2", "erp_only", 10000, None),
        (3, "P1", "json_only", None, 1),
        (3, "P3", "json_only", None, 1),
        (12, "P3", "erp_only", None, None),
    ]


def test_sales_by_geography_includes_customers_with_unknown_location(run):
    assert [row for row in run("sales_by_geography", TABLES) if row[1] == 2024] == [
        ("country", 2024, "(unknown)", "(all)", 2, 1, 1, 4800),
        ("country", 2024, "CR", "(all)", 2, 1, 7, 30630),
        ("year", 2024, "(all)", "(all)", 4, 2, 8, 35430),
        ("zone", 2024, "(unknown)", "(unknown)", 2, 1, 1, 4800),
        ("zone", 2024, "CR", "Central", 2, 1, 7, 30630),
    ]


def test_abc_classes_end_at_exactly_80_and_95_percent_cumulative_share(run):
    amounts = {"W": 40, "V": 40, "X": 15, "Y": 5, "Z": -3}
    sales = [
        crc_line(ord(code), "2024-01-01", 1, amounts[code], card_code=code)
        for code in amounts
    ]
    assert run(
        "customer_abc", documents(sales), "position", "customer", "abc_class"
    ) == [
        (1, "V", "A"),
        (2, "W", "A"),
        (3, "X", "B"),
        (4, "Y", "C"),
    ]


def test_stock_cover_lookback_includes_day_90_and_excludes_day_91(run):
    ages = {"A": 0, "B": 89, "C": 90}
    last_day = date(2024, 6, 30)
    sales = [
        crc_line(n, last_day - timedelta(n), 6, 6, item_code=code)
        for code, n in ages.items()
    ]
    stock = [
        (ord(code), code, code, None, units)
        for code, units in zip("ABCD", [0, 2, 2, 0])
    ]
    assert run("stock_cover", documents(sales) | {"erp_products": stock}) == [
        ("A", 0, 6, "stock_out", None),
        ("B", 2, 6, "covered", 30),
        ("C", 2, 0, "dead_stock", None),
        ("D", 0, 0, "idle", None),
    ]


def test_price_elasticity_recovers_known_slope_from_twenty_lines(run):
    demand = [(16, 16), (4, 8), (1, 4), (4, 8)] * 5
    sales = [line(n, None, *point) for n, point in enumerate([*demand, (1, 1000)])]
    sales += [
        line(50 + n, None, *point, item_code="P2") for n, point in enumerate(demand[1:])
    ]
    assert run("price_elasticity", documents(sales)) == [
        ("P1", "USD", 20, pytest.approx(-2), pytest.approx(math.log(16)))
    ]


def test_currency_conversion_forward_fills_last_positive_rate(run):
    sales = [line(1, "2024-01-01", 1, 3), line(2, "2024-01-09", 1, 2)]
    sales.append(crc_line(3, "2024-01-09", 1, 250))
    fx_rows = [
        (1, 1, "2024-01-02", "500"),
        (1, 2, "2024-01-08", "0"),
        (1, 3, "2024-01-10", "9"),
    ]
    assert run(
        "sales_in_both_currencies", documents(sales) | {"fx_rates": fx_rows}
    ) == [
        (date(2024, 1, 1), 3, 0, None, None, None, None),
        (date(2024, 1, 9), 2, 250, date(2024, 1, 2), 500, 1250, 2.5),
    ]


def test_period_restatements_accumulate_by_credit_month(run):
    days = ["2023-12-31", "2024-03-01", "2024-03-31"]
    credits = [line(n, day, 1, 10**n, base_entry=1) for n, day in enumerate(days)]
    tables = documents([line(1, "2024-01-31", 9, 900)], credits)
    columns = ("months_later", "credit_lines", "credited", "credited_to_date")
    assert run("period_restatements", tables, *columns) == [
        (-1, 1, 1, 1),
        (2, 2, 110, 111),
    ]


def test_unmatched_warehouses_default_to_unknown_member(run):
    codes = [" w1", "?", None]
    sales = [line(n, "2024-01-05", 5, 5, whs_code=code) for n, code in enumerate(codes)]
    tables = TABLES | documents(sales, [line(1, "2024-01-06", 2, 2, whs_code="W1")])
    assert run("lookup_warehouse", tables) == [
        (0, date(2024, 1, 1), "UNK", 2, 2, 10, 0, 10),
        (1, date(2024, 1, 1), "W1", 2, 0, 5, 2, 3),
    ]


def test_top_ten_shares_are_relative_to_total_of_all_products(run):
    sales = [crc_line(n, "2024-01-05", 1, 5, item_code=f"P{n}") for n in range(10)]
    sales.append(crc_line(10, "2024-01-05", 1, 50, item_code="Z"))
    columns = ("position", "product", "name", "share")
    top = run("top_products_by_month", TABLES | documents(sales), *columns)
    assert top[:3] == [
        (1, "Z", None, 0.5),
        (2, "P0", None, 0.05),
        (3, "P1", "Bolt", 0.05),
    ]
    assert top[-1][:2] == (10, "P8")


def test_sales_growth_fills_missing_months_and_resets_ytd_in_january(run):
    amounts = {"2024-02-01": 100, "2024-12-31": 30, "2025-02-01": 150}
    sales = [crc_line(n, day, 1, amounts[day]) for n, day in enumerate(amounts)]
    months = [row[2:] for row in run("sales_growth", documents(sales))]
    assert months[:2] == [(100, None, None, 100, None), (0, 100, None, 100, None)]
    assert months[10:12] == [(30, 0, None, 130, None), (0, 30, None, 0, None)]
    assert months[12:] == [(150, 0, 100, 150, 0.5)]


def test_unit_cost_is_mean_of_distinct_positive_costs(run):
    costs = [("P1", "A", 2), ("P1", "A", 2), (" p1", "B", 5), ("P1", "C", 0)]
    sales = [
        crc_line(1, "2024-01-01", 4, 20),
        crc_line(2, "2024-01-01", 1, 9, item_code="P2"),
    ]
    assert run("gross_margin", documents(sales) | {"erp_product_costs": costs}) == [
        (2024, "P1", 4, 20, Decimal("3.5"), 14, 6, 0.3),
        (2024, "P2", 1, 9, None, None, None, None),
    ]


def test_unlinked_credits_count_toward_return_rate_but_not_return_delay(run):
    credits = [line(n, f"2024-01-{n:02}", 1, 1, base_entry=1) for n in (9, 14)]
    credits += [line(1, "2024-06-01", 3, 3), line(2, None, 1, 1, item_code="P2")]
    assert run("return_rates", documents([line(1, "2024-01-10", 4, 4)], credits)) == [
        ("P1", 4, 5, 1.25, 1.5),
        ("P2", 0, 1, None, None),
    ]


def test_cohort_assignment_ignores_fully_returned_lines(run):
    purchases = [
        ("A", "2023-12-01"),
        ("A", "2024-01-31"),
        ("B", "2024-01-01"),
        ("B", "2024-03-01"),
    ]
    sales = [
        crc_line(n, day, 1, 10, card_code=code)
        for n, (code, day) in enumerate(purchases)
    ]
    assert run(
        "customer_cohorts", documents(sales, [sales[0] | {"base_entry": 0}])
    ) == [
        (date(2024, 1, 1), 0, 2, 2, 1, 20),
        (date(2024, 1, 1), 2, 2, 1, 0.5, 10),
    ]


def test_customer_is_new_only_on_first_purchase_across_salespeople(run):
    salespeople = [(n, n, f"Rep {n}") for n in (1, 2, 3)]
    deals = [
        (9, "A", "2024-03-31", 1),
        (1, "A", "2024-04-01", 5),
        (2, "B", "2024-05-01", 5),
    ]
    deals.append((3, "B", "2024-06-30", 4))
    sales = [
        crc_line(rep, day, 1, total, slp_code=rep, card_code=code)
        for rep, code, day, total in deals
    ]
    tables = documents(sales) | {"erp_salespeople": salespeople}
    actual = run(
        "salesperson_scorecard", tables, "slp_code", "new_customers", "position"
    )
    assert actual == [(1, 0, 1), (2, 1, 1), (3, 1, 3)]


def test_sales_team_rollup_handles_cycles_in_manager_hierarchy(run):
    salespeople = [
        (n, n, "Rep", "Y", manager)
        for n, manager in {1: 2, 2: 1, 3: 2, 4: 3, 5: 99}.items()
    ]
    sales = [crc_line(n, "2024-01-01", 1, 10**n, slp_code=n) for n in (1, 3, 4)]
    assert run(
        "sales_team_rollup", documents(sales) | {"erp_salespeople": salespeople}
    ) == [
        (1, 4, 10, 11010),
        (2, 4, 0, 11010),
        (3, 2, 1000, 11000),
        (4, 1, 10000, 10000),
        (5, 1, 0, 0),
    ]


def test_variance_bridge_separates_volume_price_and_fx_effects(run):
    fx_rows = [(1, 1, "2024-05-01", "500"), (1, 2, "2025-05-01", "520")]
    sales = [line(1, "2024-05-01", 10, 100), line(2, "2025-05-01", 15, 200)]
    sales.append(crc_line(3, "2024-05-01", 1, 7, item_code="P2"))
    assert run("sales_variance_bridge", documents(sales) | {"fx_rates": fx_rows}) == [
        ("P1", "USD", 2025, 50000, 104000, True, 25000, 25000, 4000, 0),
        ("P2", "CRC", 2025, 7, 0, False, 0, 0, 0, -7),
    ]
