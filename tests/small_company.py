"""Test data for a fictional company, small enough to compute the expected warehouse by hand."""

from decimal import Decimal

from tests.builders import (
    make_file_rows,
    documents,
    line,
    make_month_block,
    collect_sorted_rows,
)

SALES_BLOCKS = [
    make_month_block(2024, 1, (" p1 ", 2, 10.125), ("N1", "1", "0.0000005")),
    make_month_block(2024, 3, ("P1", 1, 5), ("P3", 1, 1)),
    make_month_block(2024, 4),
]

TABLES = {
    **documents(
        [
            line(1, "2024-01-01", 10, 100),
            line(1, "2024-01-01", 5, 50, line_num=1, item_code="P2"),
            line(
                2,
                "2024-01-02",
                2,
                10000,
                item_code="P2",
                card_code="c2 ",
                doc_cur="COL",
            ),
            line(3, "2024-01-03", 1, 9, doc_cur="EUR"),
            line(4, "2023-12-31", 1, 20, item_code="P3"),
            line(5, None, 1, 20, card_code="S1"),
        ],
        [
            line(51, "2024-02-01", 4, 40, base_entry=1, base_line=0),
            line(
                51,
                "2024-02-01",
                5,
                50,
                line_num=1,
                item_code="P2",
                base_entry=1,
                base_line=1,
            ),
            line(52, "2024-01-03", 1, 10, card_code="C2"),
        ],
    ),
    "erp_partners": [
        (1, "C1", "One", "Z1", " cr", "C", 1),
        (2, "C2", "Two", "Z9", None, "C", 1),
        (3, "S1", "Vendor", "Z1", "CR", "S", 1),
    ],
    "erp_products": [
        (1, "P1", "Bolt", "B1"),
        (2, "P2", "Nut", "B9"),
        (3, "P3", " Nut ", None),
    ],
    "erp_salespeople": [(1, 1, "Rep One")],
    "erp_code_lists": [
        (1, "country", "CR", "Costa Rica"),
        (2, "zone", "Z1", "Central"),
        (3, "brand", "B1", "Acme"),
        (4, "warehouse", "W1", "Main"),
    ],
    "fx_rates": [
        (1, 1, "2024-01-01", "510.5"),
        (1, 2, "2024-01-02", "530"),
        (1, 3, "2024-01-03", "520"),
    ],
    "monthly_sales_files": make_file_rows(
        {"outlets.json": SALES_BLOCKS, "cut off.json": "[{"}
    ),
}

EXPECTED_ERP_FACTS = [
    # Partial return, netted at the invoice date and rate. The other line was fully returned.
    ("1001", 20240101, "C1", "P1", 6, 60, 30630),
    ("1002", 20240102, "C2", "P2", 2, None, 10000),
    # Unknown currency: the quantity is preserved and the amounts are null.
    ("1003", 20240103, "C1", "P1", 1, None, None),
    # P3 has the same name as P2, so it maps to the fallback product. This date has no FX rate.
    ("1004", 20231231, "C1", "P1", 1, 20, None),
    ("1052", 20240103, "C2", "P1", -1, -10, -5200),
]
EXPECTED_JSON_FACTS = [
    (
        "2024-01-N1",
        20240101,
        "C_JSON",
        "N1",
        1,
        Decimal("0.000001"),
        Decimal("0.000255"),
    ),
    ("2024-01-P1", 20240101, "C_JSON", "P1", 2, Decimal("20.25"), Decimal("10337.625")),
    ("2024-03-P1", 20240301, "C_JSON", "P1", 1, 5, None),
    ("2024-03-P3", 20240301, "C_JSON", "P3", 1, 1, None),
]


def collect_fact_rows(warehouse) -> list[tuple]:
    """Collect sorted fact rows in the format of `EXPECTED_ERP_FACTS` and `EXPECTED_JSON_FACTS`."""
    measures = ("quantity", "total_usd", "total_crc")
    return collect_sorted_rows(
        warehouse.coded_facts(),
        "source_doc_id",
        "id_date",
        "customer",
        "product",
        *measures
    )
