import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tallystar.functions import dates, money, text
from tallystar.schemas import MEASURE_TYPE, RATE_TYPE
from tests.builders import make_df, collect_sorted_rows


def evaluate_sql_function(spark, function, values) -> dict:
    df = make_df(spark, {"cell": "string"}, [(value,) for value in values])
    return dict(df.selectExpr("cell", function("cell")).collect())


def compute_exact_measure(*factors) -> Decimal | None:
    with localcontext() as context:
        context.prec = 100
        product = Decimal(1)
        for factor in factors:
            product *= Decimal(factor)
        rounded = product.quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**15 else None


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.normalized,
            {
                "a1": "A1",
                " ñ b\t": "Ñ B",
                "x　": "X",
                "~": "~",
                " \n": None,
                None: None,
            },
        ),
        (text.trimmed, {" Nut\r\n": "Nut", "​Nut": "​Nut", " ": ""}),
        (text.header_name, {" TipoCambio USD CRC ": "tipocambio_usd_crc"}),
        (
            money.currency_code,
            {" col": "CRC", "usd": "USD", "##": "##", "": None, "nan": "NAN"},
        ),
        (money.currency_label, {"": "NONE", None: "NONE"}),
        (
            money.whole_number,
            {"2024": 2024, " 2024.0": 2024, "2e3": 2000, "1.5": None, "x": None},
        ),
        (
            money.parse_rate,
            {
                " 511.24 ": Decimal("511.24"),
                "+1.0000005": Decimal("1.000001"),
                "-1.0000005": Decimal("-1.000001"),
                "1.00000049999999999999999999999999999999999999": Decimal(1),
                "0": Decimal(0),
                **dict.fromkeys(
                    ["5,1", "1e3", ".5", "5.", "", "n/d", "999999999999.9999995", None]
                ),
            },
        ),
        (
            dates.parse_day,
            {
                "2024-02-29": date(2024, 2, 29),
                " 2024/01/02 ": date(2024, 1, 2),
                "2024-01-03 23:59:59": date(2024, 1, 3),
                **dict.fromkeys(
                    ["2023-02-29", "2024-1-2", "2024/01-02", "0000-01-01", "Total"]
                ),
                **dict.fromkeys(
                    ["2024-01-03 24:00:00", "2024-01-03T10:00:00", "2024", None]
                ),
            },
        ),
        (
            dates.serial_day,
            {
                "45292": date(2024, 1, 1),
                "45292.9": date(2024, 1, 1),
                "1E+30": None,
                "3e9": None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_sql_functions_return_expected_values(spark, function, expected):
    assert evaluate_sql_function(spark, function, expected) == expected


def test_calendar_attributes_and_periods(spark):
    dates_df = make_df(spark, {"d": "date"}, [("2024-11-30",)])
    assert collect_sorted_rows(dates_df, *dates.calendar_attributes("d")) == [
        (20241130, date(2024, 11, 30), 2024, 11, 30, 4, "November")
    ]
    assert collect_sorted_rows(
        dates_df,
        dates.quarter_label("d"),
        dates.month_of_key(dates.date_key("d")),
        dates.months_between("DATE '2025-01-01'", "d"),
    ) == [("2024-Q4", date(2024, 11, 1), 2)]


def test_literal_escapes_quotes_and_backslashes(spark):
    assert spark.range(1).selectExpr(text.literal("it's \\n")).first()[0] == "it's \\n"


def test_currency_conversion_rounds_once(spark):
    rng = random.Random(0)
    rows = [
        ("0.000001", "0.499999"),
        ("-0.000001", "0.5"),
        ("2000000000000", "500"),
        ("5", "0"),
    ]
    rows += [
        (f"{rng.randrange(-(10**digits), 10**digits)}E-6", f"{rng.randrange(10**9)}E-6")
        for digits in range(1, 22)
        for _ in range(10)
    ]
    df = make_df(spark, {"usd": MEASURE_TYPE, "rate": RATE_TYPE}, rows)
    for usd, rate, crc in collect_sorted_rows(
        df, "usd", "rate", money.usd_to_crc("usd", "rate")
    ):
        assert crc == compute_exact_measure(usd, rate)


def test_extended_price_is_exact_for_high_precision_inputs(spark):
    rng = random.Random(0)
    rows = [
        ("1", "0.0000005", "511.24"),
        ("1", "0.00000049999999999999", "1"),
        ("999999999999999", "1.000000000000001", "1"),
        ("1e14", "10", "1"),
    ]
    rows += [
        (
            f"{rng.randrange(-(10**9), 10**9)}E-3",
            repr(rng.uniform(0.01, 999)),
            "523.456789",
        )
        for _ in range(200)
    ]
    df = make_df(spark, {"q": "string", "p": "string", "r": RATE_TYPE}, rows)
    for *factors, amount in collect_sorted_rows(
        df, "q", "p", "r", money.extended_price("q", "p", "r")
    ):
        assert amount == compute_exact_measure(*factors)
