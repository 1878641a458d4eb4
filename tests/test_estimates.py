"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tallystar.duckdb_sql import build_query
from tallystar.reports import estimates, queries
from tests.builders import documents, make_df, line, collect_sorted_rows, write_tables
from tests.compare import connect_duckdb


def test_active_customer_estimates_are_within_tolerance_on_sample_data(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.01")
    exact_counts = connect_duckdb(data_dir).sql(
        f"""SELECT coalesce(product, '(all)'), coalesce(period, '(all)'), count(*),
                   count(DISTINCT customer)
            FROM (SELECT *, year(doc_date) || '-Q' || quarter(doc_date) AS period
                  FROM ({build_query("invoice_rows")}))
            WHERE quantity > 0 AND product || customer || period IS NOT NULL
            GROUP BY CUBE (product, period)"""
    )
    expected = sorted(exact_counts.fetchall())
    estimated = collect_sorted_rows(queries.approx_active_customers(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_active_customer_estimates_are_within_tolerance_at_high_cardinality(spark):
    purchases_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS customer",
        "string(id % 3) AS product",
        "DATE '2024-01-01' AS doc_date",
    )
    counts = [
        count
        for (count,) in collect_sorted_rows(
            estimates.active_customers(purchases_df), "customers"
        )
    ]
    assert counts == pytest.approx([100_000] * 8, rel=0.05)


def test_quantiles_are_actual_invoice_values_within_rank_error(spark, tmp_path):
    rng = random.Random(0)
    # Use values that exceed double precision.
    values = sorted(
        Decimal(rng.randrange(-(10**20), 10**20)) / 10**6 for _ in range(3000)
    )
    sales = [
        line(n, "2024-01-09", 1, value, doc_cur="col") for n, value in enumerate(values)
    ]
    sales += [line(5000, None, 1, 1), line(5001, "2024-01-09", 1, None)]
    sales += [line(5002, "2024-02-01", 1, 4, doc_cur=" ", line_num=n) for n in range(2)]
    quantiles_df = queries.approx_invoice_quantiles(
        spark, write_tables(tmp_path, documents(sales))
    )
    january, february = collect_sorted_rows(quantiles_df)
    assert january[:3] == (date(2024, 1, 1), "CRC", 3000)
    for percentile, estimate in zip(estimates.PERCENTILES, january[3:]):
        assert bisect_right(values, estimate) - bisect_left(values, estimate) == 1
        assert abs(bisect_right(values, estimate) - 30 * percentile) <= 0.001 * 3000 + 1
    assert february == (date(2024, 2, 1), "NONE", 1, 8, 8, 8)


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    items = (
        [f"RARE{n}" for n in range(65_101)]
        + ["hot "] * 34_000
        + ["IN"] * 500
        + ["OUT"] * 399
    )
    random.Random(0).shuffle(items)
    rows = [(item, "2024-02-02") for item in [*items, " ", None]] + [("HOT", None)]
    frequent_df = estimates.estimate_frequent_products(
        make_df(spark, {"item_code": "string", "doc_date": "date"}, rows)
    )
    exact_counts = Counter(item.strip().upper() for item in items)
    assert collect_sorted_rows(frequent_df) == [
        (
            date(2024, 1, 1),
            product,
            100_000,
            pytest.approx(exact_counts[product], abs=40),
        )
        for product in ("HOT", "IN")
    ]
