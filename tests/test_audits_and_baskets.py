import random
from collections import Counter
from datetime import datetime
from itertools import permutations

import pytest

from tallystar.audits.documents import find_duplicate_invoices
from tallystar.reports.baskets import mine_association_rules
from tests.builders import documents, make_df, make_inputs, line, collect_sorted_rows


@pytest.mark.parametrize("hash_bits", [32, 1])
def test_duplicate_detection_is_exact_despite_hash_collisions(spark, hash_bits):
    a, b = ("P1", 1, 10), ("P2", None, 5)
    lines_by_invoice = {
        1: [a, b],
        2: [b, (" p1", 1, 10)],
        3: [a, b],
        4: [a, a, b],
        5: [a, b, b],
        6: [a, ("P2", 5, None)],
        7: [("P2", 5, None), a],
        8: [(None, 1, 1), a],
        9: [a, (" ", 1, 1)],
    }
    sales = [
        line(
            entry,
            "2024-01-01",
            quantity,
            amount,
            line_num=n,
            item_code=item,
            doc_cur=None,
        )
        | {"posted_at": datetime(2024, 1, 1 if entry == 3 else 2)}
        for entry, lines in lines_by_invoice.items()
        for n, (item, quantity, amount) in enumerate(lines)
    ]
    inputs = make_inputs(spark, documents(sales))
    duplicates_df = find_duplicate_invoices(
        inputs["erp_invoices"], inputs["erp_invoice_lines"], hash_bits
    )
    assert collect_sorted_rows(duplicates_df) == [
        (1, 3, 2, 3),
        (2, 3, 2, 3),
        (7, 6, 2, 2),
        (9, 8, 2, 2),
    ]


@pytest.mark.parametrize("tile_size", [256, 4])
def test_basket_counts_are_exact_when_baskets_are_probed_or_tiled(spark, tile_size):
    rng = random.Random(0)
    products = [f"P{n}" for n in range(40)]
    baskets = [
        rng.sample(products, size)
        for size in [40, 39, 30, 25, 25, 18, 9] + [1, 3, 4] * 20
    ]
    lines = [
        {"doc_entry": entry, "item_code": raw_code, "quantity": 1}
        for entry, basket in enumerate(baskets)
        for product in basket
        for raw_code in (product, f"{product.lower()} ")
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    rules_df = mine_association_rules(
        make_df(spark, "erp_invoice_lines", lines), tile_size=tile_size
    )
    assert collect_sorted_rows(
        rules_df, "product", "also_product", "baskets"
    ) == sorted((*pair, count) for pair, count in pair_counts.items() if count >= 5)
