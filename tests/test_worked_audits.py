"""Test each audit on small synthetic inputs against hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import documents, line
from tests.small_company import TABLES


@pytest.mark.parametrize(
    "name, expected",
    {
        "check_facts": [
            ("amount_range", True, 0, None),
            ("null_date", True, 1, "5"),
            ("quantity_range", True, 0, None),
            ("unknown_currency", False, 1, "3"),
            ("unknown_customer", True, 1, "5"),
            ("unknown_product", False, 1, "4"),
        ],
        "check_unique": [("product_name", "Nut", 2, 2)],
        "check_foreign_keys": [
            ("calendar", "20231231", 1),
            ("customer", "S1", 1),
            ("product", "P3", 1),
        ],
        "product_fallbacks": [("P3", "dropped_from_dimension", "P1", 1, 1)],
    }.items(),
)
def test_audit_results_on_small_company_dataset(run, name, expected):
    assert run(name, TABLES) == expected


def test_unconverted_sales_reports_each_cause(run):
    amounts = {1: 7, 2: 8, 3: 10**14, 4: "0.000001", 5: 9, 6: 0}
    sales = [line(day, f"2024-01-0{day}", 1, amount) for day, amount in amounts.items()]
    rates = {2: "0", 3: "10", 4: "0.4", 5: "500"}
    fx_rows = [(1, day, f"2024-01-0{day}", rate) for day, rate in rates.items()]
    tables = (
        TABLES | documents(sales) | {"fx_rates": fx_rows, "monthly_sales_files": []}
    )
    assert run(
        "unconverted_sales", tables, "id_date % 100", "cause", "double(total_usd)"
    ) == [
        (1, "no_rate", 7),
        (2, "zero_rate", 8),
        (3, "out_of_range", 1e14),
        (4, "rounds_to_zero", 1e-6),
    ]


def test_rate_correction_impact_uses_first_usable_rate_as_baseline(run):
    history = {1: ["0", "500", "510"], 2: ["500", "520", "500"], 3: ["500", "500", ""]}
    fx_rows = [
        (n, day, f"2024-01-0{day}", history[day][n])
        for day in history
        for n in range(3)
    ]
    sales = [line(n, f"2024-01-0{day}", 1, 10) for n, day in enumerate([1, 1, 2, 3])]
    assert run(
        "rate_correction_impact", TABLES | documents(sales) | {"fx_rates": fx_rows}
    ) == [
        (20240101, 500, 510, 2, 10000, 200),
        (20240103, 500, None, 1, 5000, None),
    ]


def test_rate_coverage_groups_consecutive_days_by_status(run):
    rates = {3: "500", 4: "501", 5: "0", 6: ""}
    fx_rows = [(1, day, f"2024-01-0{day}", rate) for day, rate in rates.items()]
    sales = [line(1, "2024-01-01", 1, 1), line(2, "2024-01-04", 1, 1, doc_cur=" usd")]
    sales.append(line(3, "2024-01-09", 1, 1, doc_cur="CRC"))
    columns = ("day(first_day)", "status", "days", "usd_invoices")
    assert run("rate_coverage", documents(sales) | {"fx_rates": fx_rows}, *columns) == [
        (1, "absent", 2, 1),
        (3, "usable", 2, 1),
        (5, "zero", 1, 0),
        (6, "no_rate", 1, 0),
    ]


def test_price_outliers_require_over_5x_deviation_and_at_least_five_lines(run):
    prices = [10, 10, 10, 50, "50.01", 2, "1.99"]
    sales = [line(n, None, 1, price) for n, price in enumerate(prices)]
    sales += [
        line(10 + n, None, 1, price, item_code="P2")
        for n, price in enumerate([1, 1, 1, 99])
    ]
    actual = run("price_outliers", documents(sales), "doc_entry", "median_price")
    assert actual == [(4, 10), (6, 10)]


def test_late_postings_p99_delay_excludes_top_one_percent(run):
    def make_delayed_lines(delays: list[int]) -> list[dict]:
        timestamps = (datetime(2024, 1, 20, 23) + timedelta(delay) for delay in delays)
        return [
            line(n, "2024-01-20", 1, 1, posted_at=ts) for n, ts in enumerate(timestamps)
        ]

    tables = documents(
        make_delayed_lines([-1] * 98 + [11, 40]),
        make_delayed_lines([-1] * 97 + [12, 40]),
    )
    assert run("late_postings", tables) == [
        ("CREDIT_NOTE", date(2024, 1, 1), 99, 2, 40, 40),
        ("INVOICE", date(2024, 1, 1), 100, 1, 11, 40),
    ]


def test_quick_return_window_is_72_hours_inclusive(run):
    gaps = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (0, 72)
        for micros in (-1, 0, 1)
    ]
    credits = [
        line(n, None, 1, 5, base_entry=1, posted_at=datetime(2024, 1, 1) + gap)
        for n, gap in enumerate(gaps)
    ]
    tables = documents([line(1, None, 1, 5)], credits)
    actual = run("stream_quick_returns", tables, "credit_entry", "minutes_later")
    assert actual == [(1, 0), (2, 0), (3, 4319), (4, 4320)]


def test_column_limits_are_inclusive_and_trim_only_product_names(run):
    name = " " + "n" * 200
    tables = {
        "erp_partners": [
            (1, "c" * 50, name, None, None, "C"),
            (2, None, None, None, None, "S"),
        ],
        "erp_products": [(1, " ", name), (2, "p", None)],
    }
    assert run("check_column_limits", tables) == [
        ("erp_partners", 1, "card_name", "too_long", 201, 200),
        ("erp_products", 1, "item_code", "blank", 1, 50),
        ("erp_products", 2, "item_name", "null", None, 200),
    ]


def test_dimension_drift_ignores_padding_and_reverted_changes(run):
    products = [
        (1, "P1", "Bolt", "B1"),
        (2, "p1", "Screw", "B1"),
        (3, " P1", "Bolt ", None),
    ]
    assert run("dimension_drift", {"erp_products": products}) == [
        ("product", "P1", "u_marca", "B1", None, 3)
    ]


def test_product_aliases_are_grouped_transitively_by_shared_name(run):
    products = [
        (1, "C", "x"),
        (2, "b", " x"),
        (3, "B", "y"),
        (4, "A", "y"),
        (5, "D", "X"),
    ]
    assert run("product_alias_groups", {"erp_products": products}) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]


def test_credit_link_audit_reports_each_fault_type(run):
    credits = [
        line(1, "2024-01-10", 4, 40, base_entry=1, base_line=-1),
        line(2, "2024-01-09", 1, 10, base_entry=1, slp_code=2),
        line(3, "2024-01-11", 1, 10, base_entry=1),
        line(4, "2024-01-11", 1, 10, base_entry=1, base_line=7),
    ]
    tables = documents([line(1, "2024-01-10", 5, 50)], credits)
    assert run(
        "credit_link_audit", tables, "doc_entry", "faults", "credited_so_far"
    ) == [
        (2, "key_mismatch,before_invoice", 5),
        (3, "over_credited", 6),
        (4, "no_target", 1),
    ]


def test_match_agreement_reports_each_outcome(run):
    days = ["2023-02-20", "2024-02-01", "2024-02-20"]
    sales = [line(n, day, 9, 90) for n, day in enumerate(days)]
    sales.append(sales[2] | {"line_num": 1})
    links = [(2, 0, 1), (2, 1, 1), (1, 0, 1), (0, 0, 1), (2, 0, 50)]
    credits = [
        line(n, "2024-03-01", units, 10 * units, base_entry=entry, base_line=line_num)
        for n, (entry, line_num, units) in enumerate(links)
    ]
    outcomes = ["other_month", "same_invoice", "same_line", "same_month"]
    assert run("match_agreement", documents(sales, credits)) == [
        *((outcome, 1, 1, 0.2) for outcome in outcomes),
        ("unmatched", 1, 50, 0.2),
    ]
