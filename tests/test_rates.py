from datetime import date

import pytest
from tallystar.operators.quality import ValidationError
from tallystar.operators.rates import parse_rates
from tallystar.plans.backfill import backfill_crc, refresh_rates
from tallystar.plans.calendar import (
    add_missing_days,
    load_rate_batches,
    load_rate_cells,
    upsert_rates,
)
from tests.builders import make_df, collect_sorted_rows


def cells(spark, *rows):
    """Build an fx_rates DataFrame from (batch, day of January, rate) tuples in file order."""
    numbered_rows = [
        (batch, n, f"2024-01-{day:02}", rate)
        for n, (batch, day, rate) in enumerate(rows)
    ]
    return make_df(spark, "fx_rates", numbered_rows)


def rates(warehouse):
    return collect_sorted_rows(warehouse.calendar(), "day", "tc_usd_crc")


def test_later_batches_overwrite_matching_dates_even_with_null(spark, warehouse):
    batches_df = cells(
        spark,
        (2, 2, "n/d"),
        (2, 2, "9"),
        (2, 4, "0"),
        (1, 1, "5"),
        (1, 2, "6"),
        (1, 32, "7"),
    )
    reports = load_rate_batches(warehouse, batches_df)
    assert rates(warehouse) == [(1, 5), (2, None), (4, 0)]
    assert reports[2] == {
        "rate_dates": 2,
        "first_rate_date": "2024-01-02",
        "last_rate_date": "2024-01-04",
        "rate_inserts": 1,
        "rate_updates": 1,
    }
    assert (
        load_rate_cells(warehouse, batches_df.filter("batch_no = 2"))["rate_inserts"]
        == 0
    )
    assert rates(warehouse) == [(1, 5), (2, None), (4, 0)]


def test_upsert_rejects_duplicate_dates(spark, warehouse):
    load_rate_cells(warehouse, cells(spark, (1, 1, "5")))
    with pytest.raises(ValidationError):
        upsert_rates(warehouse, parse_rates(cells(spark, (2, 1, "6"), (2, 1, "7"))))
    assert rates(warehouse) == [(1, 5)]


def test_add_missing_days_preserves_existing_rates(spark, warehouse):
    load_rate_cells(warehouse, cells(spark, (1, 1, "5")))
    days = [(date(2024, 1, 1),), (date(2024, 1, 9),), (date(2024, 1, 9),), (None,)]
    required_dates_df = make_df(spark, {"cal_date": "date"}, days)
    assert [add_missing_days(warehouse, required_dates_df) for _ in range(2)] == [1, 0]
    assert rates(warehouse) == [(1, 5), (9, None)]
