"""The broken files here are made up for the tests."""

import json
from datetime import date
from decimal import Decimal

from tallystar.operators.facts import monthly_facts
from tallystar.schemas import RATE_TYPE
from tallystar.sources.sales_json import (
    get_accepted_months,
    read_entries,
    get_rejected_files,
)
from tests.builders import (
    make_file_rows,
    make_df,
    make_month_block,
    collect_sorted_rows,
)

VALID_MONTH_BLOCK = make_month_block(2024, 1, ("P1", 2, 10))


def read_entries_from_contents(spark, contents: dict, copies: int = 1):
    return read_entries(
        make_df(spark, "monthly_sales_files", make_file_rows(contents) * copies)
    )


def test_single_validation_error_rejects_entire_file(spark):
    contents_by_reason = {
        "not_a_json_array_of_months": [
            "",
            "null",
            "[1]",
            json.dumps(VALID_MONTH_BLOCK),
            json.dumps([VALID_MONTH_BLOCK])[:-3],
            json.dumps([VALID_MONTH_BLOCK]) + "]",
            json.dumps([VALID_MONTH_BLOCK]) + "}",
            json.dumps([VALID_MONTH_BLOCK]) + ', "more": []',
            json.dumps([VALID_MONTH_BLOCK]) * 2,
            json.dumps([VALID_MONTH_BLOCK]) + "]}",
            json.dumps([VALID_MONTH_BLOCK]) + '], "x": [1',
            json.dumps([VALID_MONTH_BLOCK])
            + "]} garbage"
            + json.dumps([VALID_MONTH_BLOCK]),
            json.dumps([VALID_MONTH_BLOCK])
            + '], "documents": [[], '
            + json.dumps([VALID_MONTH_BLOCK]),
            json.dumps([VALID_MONTH_BLOCK]).replace('"', "'"),
            json.dumps([VALID_MONTH_BLOCK]).replace("10", "NaN"),
            json.dumps([VALID_MONTH_BLOCK]).replace("10", "010"),
            [[VALID_MONTH_BLOCK]],
            [
                VALID_MONTH_BLOCK,
                VALID_MONTH_BLOCK | {"ventas": VALID_MONTH_BLOCK["ventas"][0]},
            ],
            [VALID_MONTH_BLOCK | {"ventas": ["P1"]}],
        ],
        "missing_or_impossible_month": [
            [VALID_MONTH_BLOCK, make_month_block(2024, 13)],
            [make_month_block(0, 1)],
            [make_month_block(10000, 1)],
            [make_month_block(2024, 1.5)],
            [make_month_block(None, 1)],
            [None],
        ],
        "missing_sales_list": [
            [{"anio": 2024, "mes": 1}],
            [VALID_MONTH_BLOCK | {"ventas": None}],
        ],
        "missing_item": [
            [make_month_block(2024, 1, ("P1", 1, 1), (item, 1, 1))]
            for item in (" ", None, {"code": 1}, ["P1"], True)
        ],
        "missing_or_unparseable_quantity": [
            [make_month_block(2024, 1, ("P1", quantity, 1))]
            for quantity in (None, "", "1,5", True, [1])
        ],
        "missing_or_unparseable_price": [
            [make_month_block(2024, 1, ("P1", 1, "Infinity"))]
        ],
        "item_too_long": [
            [VALID_MONTH_BLOCK, make_month_block(2024, 1, ("x" * 51, 1, 1))]
        ],
        "quantity_range": [[make_month_block(2024, 1, ("P1", -(10**15), 0))]],
        "amount_range": [
            [make_month_block(2024, 1, ("P1", 10**8, 10**7))],
            [make_month_block(2024, 1, ("P1", 1, "1e15"), (None, 1, 1))],
            [make_month_block(2024, 1, ("P1", 1, "1e99999999999999999999"))],
        ],
    }
    files = {
        f"{reason} {n}": content
        for reason in contents_by_reason
        for n, content in enumerate(contents_by_reason[reason])
    }
    entries_df = read_entries_from_contents(spark, files, copies=2)
    assert entries_df.filter("reason IS NULL").select("file_name").collect() == []
    assert collect_sorted_rows(
        get_rejected_files(entries_df), "file_name", "reason"
    ) == sorted((name, name.split()[0]) for name in files)


def test_preserves_positions_duplicate_entries_and_empty_months(spark):
    blocks = [
        make_month_block("2024", 2.0, (" p1 ", "2", "1.5"), (" p1 ", "2", "1.5"))
        | {"note": [1]},
        make_month_block(1, 12),
        make_month_block(9999, 1, (" " + "x" * 50, -1e2, 0)),
    ]
    entries_df = read_entries_from_contents(
        spark, {"a": json.dumps(blocks, indent=2), "b": " [ ]\n"}, copies=2
    )
    columns = ("block_no", "entry_no", "product", "quantity", "total_usd", "reason")
    assert collect_sorted_rows(entries_df, *columns) == [
        (0, 0, None, None, None, None),
        (1, 1, "P1", 2, 3, None),
        (1, 2, "P1", 2, 3, None),
        (2, 0, None, None, None, None),
        (3, 1, "X" * 50, -100, 0, None),
    ]
    months = {day for (day,) in get_accepted_months(entries_df).collect()}
    assert months == {date(2024, 2, 1), date(1, 12, 1), date(9999, 1, 1)}


def test_unquoted_numbers_retain_more_than_double_precision(spark):
    sale = '{"item": "P1", "cantidad": 123456789012345.678901, "precio": 1.00000000000000001}'
    entries_df = read_entries_from_contents(
        spark, {"a": f'[{{"anio": 2024, "mes": 1, "ventas": [{sale}]}}]'}
    )
    assert collect_sorted_rows(entries_df, "quantity", "total_usd") == [
        (Decimal("123456789012345.678901"), Decimal("123456789012345.680136"))
    ]


def test_amounts_are_exact_for_arbitrary_precision_inputs(spark):
    # Each case is (quantity, price, expected USD amount, expected CRC amount at a rate of 2).
    cases = [
        ("0.000001", "1e18", "1000000000000", "2000000000000"),
        ("0", "1e19", "0", "0"),
        ("1", "0.000000499999999999999999", "0", "0.000001"),
        ("-1", "0.00000024" + "9" * 60, "0", "0"),
        ("-1", "25E-8", "0", "-0.000001"),
        ("-1", "0.00000025", "0", "-0.000001"),
        ("1", "999999999999999.9999994", "999999999999999.999999", None),
    ]
    sales = [(n, quantity, price) for n, (quantity, price, _, _) in enumerate(cases)]
    entries_df = read_entries_from_contents(
        spark, {"a": [make_month_block(2024, 1, *sales)]}
    )
    calendar_df = make_df(
        spark, {"id_date": "int", "tc_usd_crc": RATE_TYPE}, [(20240101, 2)]
    )
    assert collect_sorted_rows(
        monthly_facts(entries_df, calendar_df), "product", "total_usd", "total_crc"
    ) == [
        (str(n), Decimal(usd), crc and Decimal(crc))
        for n, (_, _, usd, crc) in enumerate(cases)
    ]


def test_unquoted_numeric_item_preserves_source_text(spark):
    content = json.dumps([VALID_MONTH_BLOCK]).replace('"P1"', "1.50")
    assert collect_sorted_rows(
        read_entries_from_contents(spark, {"a": content}), "item", "reason"
    ) == [("1.50", None)]
