import random
import statistics
from collections import Counter

import pytest

from tallystar.operators.ordering import (
    compute_exact_medians,
    first_per_key,
    with_row_number,
    with_running_totals,
)
from tests.builders import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = {"key": "string", "place": "int", "value": "double"}


@pytest.fixture
def rows() -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 5 + ["a", "b", "z", None]
    rows = [
        (rng.choice(keys), position, float(rng.randrange(40)))
        for position in range(600)
    ]
    rows += [("one", 600, 1.0), ("two", 601, 1.0), ("two", 602, 4.0)]
    return rng.sample(rows, len(rows))


def test_running_totals_span_partitions_for_skewed_key(spark, rows):
    totals_by_key, expected = Counter(), []
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        totals_by_key[key] += value
        expected.append((position, totals_by_key[key]))
    totals_df = with_running_totals(
        make_df(spark, SCHEMA, rows), ["place"], {"total": "value"}, ["key"]
    )
    assert collect_sorted_rows(totals_df, "place", "total") == expected


@pytest.mark.parametrize("known_count", [None, 603])
def test_row_numbers_are_consecutive(spark, rows, known_count):
    ranked_df = with_row_number(
        make_df(spark, SCHEMA, rows), ["-place"], "n", known_count
    )
    assert collect_sorted_rows(ranked_df, "n", "place") == [
        (n, 603 - n) for n in range(1, 604)
    ]


def test_medians_are_exact(spark, rows):
    rows = [row for row in rows if row[0]]
    values_by_key = {
        key: [value for k, _, value in rows if k == key] for key, _, _ in rows
    }
    medians_df = compute_exact_medians(make_df(spark, SCHEMA, rows), ["key"], "value")
    assert collect_sorted_rows(medians_df, "key", "rows", "median") == sorted(
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    )


def test_first_per_key_keeps_null_keys_and_null_values(spark):
    df = make_df(
        spark, SCHEMA, [("a", 2, 1.0), ("a", 1, None), (None, 5, 2.0), (None, 5, 2.0)]
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], "place")) == [
        ("a", 1, None),
        (None, 5, 2.0),
    ]
