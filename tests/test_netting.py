from datetime import date

from tallystar.ledger.datasets import net_sales
from tallystar.operators.documents import shift_dates
from tests.builders import documents, make_df, make_inputs, line, collect_sorted_rows

JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 1)
BASE_LINE_REF = {"base_entry": 1, "base_line": 0}


def net(spark, sales, credits) -> list[tuple]:
    net_df = net_sales(make_inputs(spark, documents(sales, credits)))
    return collect_sorted_rows(
        net_df, "doc_entry", "line_num", "doc_date", "doc_num", "quantity", "amount"
    )


def test_returns_net_against_invoice_and_may_exceed_it(spark):
    credits = [
        line(8, MARCH, 4, 40, **BASE_LINE_REF),
        line(9, MARCH, 7, None, **BASE_LINE_REF),
    ]
    assert net(spark, [line(1, JANUARY, 10, 100)], credits) == [
        (1, 0, JANUARY, 1001, -1, 60)
    ]


def test_line_is_dropped_only_when_quantity_and_amount_both_net_to_zero(spark):
    sales = [line(1, JANUARY, 5, 50), line(1, JANUARY, 5, 50, line_num=1)]
    credits = [
        line(8, MARCH, 5, 50, **BASE_LINE_REF),
        line(9, MARCH, 5, 45, base_entry=1, base_line=1),
    ]
    assert net(spark, sales, credits) == [(1, 1, JANUARY, 1001, 0, 5)]


def test_unlinked_credit_is_not_netted_against_invoice_with_same_doc_entry(spark):
    assert net(
        spark, [line(1, JANUARY, 5, 50)], [line(1, MARCH, 5, 50, doc_num=7)]
    ) == [
        (1, 0, JANUARY, 1001, 5, 50),
        (1, 0, MARCH, 7, -5, -50),
    ]


def test_credit_with_different_raw_codes_is_separate_row_with_invoice_date(spark):
    credits = [line(8, MARCH, 1, 10, doc_cur="usd", **BASE_LINE_REF)]
    assert net(spark, [line(1, JANUARY, 5, 50)], credits) == [
        (1, 0, JANUARY, 1001, -1, -10),
        (1, 0, JANUARY, 1001, 5, 50),
    ]


def test_netting_is_null_safe_and_negative_base_line_falls_back_to_line_num(spark):
    overrides = {"item_code": None, "slp_code": None, "line_num": 3}
    credits = [line(8, MARCH, 1, 10, base_entry=1, base_line=-1, **overrides)]
    assert net(spark, [line(1, JANUARY, 5, 50, **overrides)], credits) == [
        (1, 3, JANUARY, 1001, 4, 40)
    ]


def test_null_invoice_date_and_number_are_filled_from_credits(spark):
    credits = [
        line(7, MARCH, 1, 10, doc_num=None, **BASE_LINE_REF),
        line(8, None, 1, 10, doc_num=99, **BASE_LINE_REF),
        line(9, JANUARY, 1, 10, doc_num=11, **BASE_LINE_REF),
    ]
    assert net(spark, [line(1, None, 5, 50, doc_num=None)], credits) == [
        (1, 0, JANUARY, 99, 2, 20)
    ]


def test_shift_dates_handles_leap_days(spark):
    headers_df = make_df(
        spark, {"doc_date": "date"}, [("2024-02-29",), ("2096-02-29",), (None,)]
    )
    assert collect_sorted_rows(shift_dates(headers_df)) == [
        (date(2028, 2, 29),),
        (date(2100, 2, 28),),
        (None,),
    ]
