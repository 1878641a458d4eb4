import logging
import random
import time
from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from tallystar.ledger.datasets import credit_lines, invoice_lines
from tallystar.operators.allocation import BLOCK_KEY, serve_blocks
from tallystar.operators.candidates import find_nearest_candidates
from tallystar.operators.matching import BLOCK_ROWS, match_credits
from tests.builders import documents, make_inputs, line, collect_sorted_rows

TOLERANCE = Decimal("0.000001")

# Invoices and credits are (day of January, quantity[, column overrides]); the unit price is 10. The
# last list holds the index of the invoice each credit should match, or None if unmatched.
CASES = {
    "latest earlier line wins": ([(1, 10), (5, 10)], [(10, 4)], [1]),
    "ties go to the lowest entry": ([(5, 10), (5, 10)], [(5, 4)], [0]),
    "too small a line is skipped": ([(1, 10), (5, 3)], [(10, 4)], [0]),
    "quantity is used up": ([(1, 10)], [(10, 6), (10, 6), (10, 4)], [0, None, 0]),
    "credits are never split": ([(1, 3), (5, 3)], [(10, 4)], [None]),
    "oldest later line otherwise": ([(25, 10), (20, 10)], [(10, 4)], [1]),
    "small earlier line blocks": ([(1, 2), (20, 10)], [(10, 4)], [None]),
    "used-up line stops blocking": ([(1, 2), (20, 10)], [(10, 2), (10, 4)], [0, 1]),
    "price band": (
        [(1, 10)],
        [(10, 1, {"line_total": "10.0009"}), (10, 1, {"line_total": "10.002"})],
        [0, None],
    ),
    "salesperson": (
        [(1, 10)],
        [(10, 1, {"slp_code": 2}), (10, 1, {"slp_code": None})],
        [None, 0],
    ),
    "undated credit takes the oldest": (
        [(None, 10), (5, 10), (1, 10)],
        [(None, 1)],
        [2],
    ),
    "undated invoice comes last": ([(None, 10), (20, 1)], [(10, 1), (10, 1)], [1, 0]),
    "negative credit counts as absolute": ([(1, 10)], [(10, -4)], [0]),
    "a millionth too much still fits": (
        [(1, 1)],
        [(10, 1 + 2 * TOLERANCE), (10, 1 + TOLERANCE)],
        [None, 0],
    ),
    "no quantity or amount": (
        [(1, 10)],
        [(10, 0), (10, 1, {"line_total": 0}), (10, 1, {"quantity": None})],
        [None] * 3,
    ),
    "null item": (
        [(1, 10, {"item_code": None})],
        [(10, 1, {"item_code": None})],
        [None],
    ),
}


def build_line_dataframes(spark, sales, credits):
    inputs = make_inputs(spark, documents(sales, credits))
    return invoice_lines(inputs), credit_lines(inputs)


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS, 1])
def test_credits_match_expected_invoices(spark, block_rows):
    sales, credits, expected = [], [], []

    def append_line(rows, case, day, quantity, overrides=None):
        doc_date = day and date(2024, 1, day)
        rows.append(
            line(len(rows), doc_date, quantity, 10 * quantity, card_code=case)
            | (overrides or {})
        )

    for case, (case_invoices, case_credits, match_indices) in CASES.items():
        for n, match_index in enumerate(match_indices, len(credits)):
            expected.append(
                (n, case, None if match_index is None else len(sales) + match_index)
            )
        for row in case_invoices:
            append_line(sales, case, *row)
        for row in case_credits:
            append_line(credits, case, *row)
    matches_df = match_credits(
        *build_line_dataframes(spark, sales, credits), block_rows=block_rows
    )
    assert (
        collect_sorted_rows(matches_df, "doc_entry", "card_code", "base_entry")
        == expected
    )


def generate_skewed_lines(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed lines: most share one match key and about a third share one date."""
    rows = []
    for entry in range(count):
        offset = rng.choice([rng.randrange(40), rng.randrange(40), 20])
        doc_date = None if rng.random() < 0.04 else date(2024, 1, 1) + timedelta(offset)
        quantity = Decimal(rng.choice([1, 1, 2, 3, 5, 8, 0]))
        jitter = Decimal(rng.randrange(-300, 300)) / 100_000
        price = rng.choice([10, 10, 12, 10 + jitter, 12 + 4 * jitter])
        overrides = {
            "card_code": rng.choice("AAAAAB"),
            "slp_code": rng.choice([1, 1, 2, None]),
        }
        rows.append(line(entry, doc_date, quantity, quantity * price, **overrides))
    return rows


def brute_force_rank_candidates(
    credit: dict, sales: list[dict], remaining_qty: dict
) -> tuple[int, list[dict]]:
    """Return a credit's total candidate count and its eligible candidates, ranked best first."""

    def unit_price(row):
        return float(row["line_total"]) / float(row["quantity"])

    candidates = [
        sale
        for sale in sales
        if remaining_qty[sale["doc_entry"]] > TOLERANCE
        and sale["card_code"] == credit["card_code"]
        and credit["slp_code"] in (None, sale["slp_code"])
        and (
            not credit["quantity"]
            or abs(unit_price(sale) - unit_price(credit)) <= 1e-4 * unit_price(credit)
        )
    ]
    credit_date = credit["doc_date"] or date.min
    prior_candidates = [
        sale for sale in candidates if (sale["doc_date"] or date.max) <= credit_date
    ]
    return len(candidates), sorted(
        prior_candidates or candidates,
        key=lambda s: abs((s["doc_date"] or date.max) - credit_date),
    )


def match_credits_sequentially(sales: list[dict], credits: list[dict]) -> list[tuple]:
    remaining_qty = {sale["doc_entry"]: sale["quantity"] for sale in sales}
    matches = []
    for credit in credits:
        credit_qty = credit["quantity"]
        candidate_entries = [
            sale["doc_entry"]
            for sale in brute_force_rank_candidates(credit, sales, remaining_qty)[1]
        ]
        matched_entry = next(
            (
                entry
                for entry in candidate_entries
                if credit_qty and remaining_qty[entry] >= credit_qty
            ),
            None,
        )
        if matched_entry is not None:
            remaining_qty[matched_entry] -= credit_qty
        matches.append(
            (credit["doc_entry"], matched_entry, remaining_qty.get(matched_entry))
        )
    return matches


@pytest.mark.parametrize(
    "credit_count, block_rows", [(400, BLOCK_ROWS), (80, 20), (400, 150)], ids=str
)
def test_matches_equal_sequential_reference_for_any_block_size(
    spark, credit_count, block_rows
):
    rng = random.Random(block_rows)
    sales = generate_skewed_lines(rng, 400)
    credits = generate_skewed_lines(rng, credit_count)
    matches_df = match_credits(
        *build_line_dataframes(spark, sales, credits), block_rows=block_rows
    )
    assert collect_sorted_rows(
        matches_df, "doc_entry", "base_entry", "remaining"
    ) == match_credits_sequentially(sales, credits)


@pytest.mark.parametrize("days", [1, 200])
def test_fully_returned_pool_of_64_blocks_converges_in_few_passes(spark, caplog, days):
    quantity = Decimal(1)
    sales = [
        line(n, date(2024, 1, 1) + timedelta(n % days), quantity, 10)
        for n in range(640)
    ]
    credits = [line(n, date(2025, 1, 1), quantity, 10) for n in range(650)]
    with caplog.at_level(logging.INFO, "tallystar.operators.matching"):
        matches_df = match_credits(
            *build_line_dataframes(spark, sales, credits), block_rows=10
        )
    actual = collect_sorted_rows(matches_df, "doc_entry", "base_entry", "remaining")
    assert actual == match_credits_sequentially(sales, credits)
    assert 1 <= caplog.text.count("still to settle") <= 3


def test_oversized_credits_do_not_scan_every_invoice_line():
    row_count = 25_000
    shared_values = dict.fromkeys([*BLOCK_KEY, "line_num", "step", "day"], 0)
    shared_values |= {
        "price": 10.0,
        "band": 0.001,
        "seller": "1",
        "looks_back": True,
        "looks_ahead": True,
    }
    batches = (
        pd.DataFrame(
            shared_values
            | {
                "doc_entry": range(row_count),
                "is_credit": n > 1,
                "quantity": Decimal(n),
            }
        )
        for n in (1, 2)
    )
    start_time = time.process_time()
    results_pdf = pd.concat(serve_blocks(batches, TOLERANCE))
    assert time.process_time() - start_time < 10
    assert (
        len(results_pdf) == row_count
        and results_pdf.saw_earlier.all()
        and results_pdf.base_entry.isna().all()
    )


def test_price_tolerance_boundaries_for_tiny_negative_and_large_prices(spark):
    prices = [Decimal(n) / 100_000 for n in range(-12, 35)]
    prices += [
        base * (1 + Decimal(n) / 20_000) for base in (1, 10**11) for n in range(-4, 5)
    ]
    rows = [line(n, "2024-01-01", 1000, 1000 * price) for n, price in enumerate(prices)]
    float_prices = [float(row["line_total"]) / 1000 for row in rows]
    expected_candidates = [
        [
            n
            for n, invoice_price in enumerate(float_prices)
            if abs(invoice_price - price) <= max(1e-4, 1e-4 * price)
        ]
        for price in map(abs, float_prices)
    ]
    nearest_df = find_nearest_candidates(*build_line_dataframes(spark, rows, rows))
    assert collect_sorted_rows(nearest_df, "doc_entry", "candidates", "base_entry") == [
        (n, len(candidates), candidates[0])
        for n, candidates in enumerate(expected_candidates)
    ]


def test_nearest_candidates_equal_brute_force(spark):
    rng = random.Random(0)
    sales = generate_skewed_lines(rng, 900)
    credits = generate_skewed_lines(rng, 300)
    remaining_qty = {sale["doc_entry"]: sale["quantity"] for sale in sales}
    expected = []
    for credit in credits:
        count, ranked = brute_force_rank_candidates(credit, sales, remaining_qty)
        expected.append(
            (credit["doc_entry"], count, ranked[0]["doc_entry"] if ranked else None)
        )
    nearest_df = find_nearest_candidates(*build_line_dataframes(spark, sales, credits))
    assert (
        collect_sorted_rows(nearest_df, "doc_entry", "candidates", "base_entry")
        == expected
    )
