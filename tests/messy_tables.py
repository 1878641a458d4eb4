"""Generate synthetic input tables with far more data quality issues than real data.

Values are drawn from small sets to force key collisions and exercise boundary conditions.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import Tables, make_month_block

MAX_DECIMAL = Decimal("999999999999999.999999")

CUSTOMERS = ["C1"] * 8 + [
    "C2",
    "c2\t",
    " Ñ3",
    "ñ3",
    "C4",
    "C5",
    "agg_json",
    "NOBODY",
    " ",
    None,
]
ITEMS = ["P1"] * 6 + ["P2", " p2", "P3", "P4", "P5", "ñ6", "WEB-1", "", None]
CURRENCIES = ["USD"] * 6 + ["COL", "COL", "CRC", " usd", "EUR", "", None]
DAYS = [
    date(2024, 1, 1) + timedelta(days)
    for days in (0, 1, 2, 3, 31, 59, 60, 366, 550, 640)
]
QUANTITIES = [1, 1, 2, 2, 3, 5, 10, Decimal("0.5"), Decimal("0.000001"), 0, -2, None]
PRICES = [10] * 8 + [Decimal("10.0009"), Decimal("10.002"), 12, 15, 100, 0, -10]
NAMES = [
    "Bolt",
    " Bolt ",
    "bolt",
    "Nut",
    "Saw",
    "Tap",
    "Vise",
    "WEB-1",
    "",
    "n" * 201,
    None,
]


def generate_messy_tables(seed: int) -> Tables:
    rng = random.Random(seed)
    invoices = _generate_headers(rng, 150)
    credit_notes = _generate_headers(rng, 70)
    invoice_lines, credit_lines = _generate_lines(rng, 153), _generate_lines(rng, 72)
    for duplicate_entry, original in enumerate(invoices[:12] + invoices[:3], 200):
        invoices.append(original | {"doc_entry": duplicate_entry})
        invoice_lines += [
            row | {"doc_entry": duplicate_entry}
            for row in invoice_lines
            if row["doc_entry"] == original["doc_entry"]
        ]
    _link_credits_to_invoices(rng, credit_lines, credit_notes, invoice_lines, invoices)
    return {
        "erp_invoices": invoices,
        "erp_invoice_lines": invoice_lines,
        "erp_credit_notes": credit_notes,
        "erp_credit_lines": credit_lines,
        **_generate_master_tables(rng),
        "fx_rates": _rates(rng),
        "monthly_sales_files": _generate_sales_files(rng),
    }


def _generate_rows(
    rng: random.Random, count: int, key: str, **choices: list
) -> list[dict]:
    return [
        {key: index} | {name: rng.choice(values) for name, values in choices.items()}
        for index in range(count)
    ]


def _add_duplicates_and_shuffle(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_headers(rng: random.Random, count: int) -> list[dict]:
    headers = _generate_rows(
        rng,
        count,
        "doc_entry",
        doc_num=[*range(500, 505), None],
        doc_date=[*DAYS, None],
        card_code=CUSTOMERS,
        slp_code=[1, 1, 1, 2, -1, 77, None],
        doc_cur=CURRENCIES,
    )
    for header in headers:
        day_start = datetime.combine(header["doc_date"] or DAYS[0], datetime.min.time())
        delay = timedelta(
            hours=rng.choice([-30, 0, 0, 72, 190, 192, 900]),
            seconds=rng.choice([0, 59]),
        )
        header["posted_at"] = day_start + delay
    return headers


def _generate_lines(rng: random.Random, document_count: int) -> list[dict]:
    lines = []
    for doc_entry in range(document_count):
        choices = {
            "item_code": ITEMS,
            "quantity": QUANTITIES,
            "whs_code": ["A", " b", "unk", "Z", None],
        }
        for row in _generate_rows(
            rng, rng.choice([0, 1, 2, 3, 6]), "line_num", **choices
        ):
            amount = round(Decimal(row["quantity"] or 1) * rng.choice(PRICES), 6)
            row["line_total"] = rng.choice(
                [amount] * 20 + [None, MAX_DECIMAL, -MAX_DECIMAL]
            )
            lines.append(row | {"doc_entry": doc_entry})
    return lines


def _link_credits_to_invoices(
    rng: random.Random,
    credit_lines: list,
    credit_notes: list,
    invoice_lines: list,
    invoices: list,
) -> None:
    """Link most credits to an invoice line and copy its codes; give the rest arbitrary links."""
    for row in credit_lines:
        base_line = rng.choice(
            [line for line in invoice_lines if line["doc_entry"] < 30]
        )
        row["base_entry"] = rng.choice([base_line["doc_entry"]] * 6 + [None, 999])
        row["base_line"] = rng.choice([base_line["line_num"]] * 6 + [None, -1])
        if rng.random() < 0.7 and row["doc_entry"] < len(credit_notes):
            invoice = invoices[base_line["doc_entry"]]
            credit_notes[row["doc_entry"]] |= {
                key: invoice[key] for key in ("card_code", "slp_code", "doc_cur")
            }
            copied_columns = rng.choice(
                [["item_code"], ["item_code", "quantity", "line_total"]]
            )
            row |= {key: base_line[key] for key in copied_columns}
            if rng.random() < 0.1:
                measure = rng.choice(["quantity", "line_total"])
                base_line[measure], row[measure] = MAX_DECIMAL, -MAX_DECIMAL


def _generate_master_tables(rng: random.Random) -> Tables:
    codes = ["A", "a ", "B", "CR", " cr", "unk", "", "c" * 51, None]
    tables = {
        "erp_partners": _generate_rows(
            rng,
            60,
            "row_id",
            card_code=[code for code in CUSTOMERS if code != "NOBODY"] + ["c" * 51],
            card_name=NAMES,
            u_zona=codes,
            country=codes,
            card_type=["C"] * 5 + ["c", "C ", "S", None],
            extract_no=[1, 2, 4],
        ),
        "erp_products": _generate_rows(
            rng,
            30,
            "row_id",
            item_code=[item for item in ITEMS if item != "WEB-1"]
            + ["P7", "P8", "p" * 51],
            item_name=NAMES,
            u_marca=codes,
            on_hand=QUANTITIES,
            extract_no=[1, 2, 4],
        ),
        "erp_salespeople": _generate_rows(
            rng,
            14,
            "row_id",
            slp_code=[-1, 1, 2, 3, 4, 5, None],
            slp_name=NAMES,
            u_gestor=[-1, 1, 2, 3, 4, 5, 99, None],
        ),
        "erp_code_lists": _generate_rows(
            rng,
            70,
            "row_id",
            list_name=["country", "zone", "brand", "warehouse", "Zone"],
            code=codes,
            name=[*NAMES, "z" * 101],
            u_ruta=["north", "south", "N1", None],
            u_pais=codes,
        ),
        "erp_product_costs": [
            {
                "item_code": item,
                "whs_code": whs_code,
                "avg_price": rng.choice(QUANTITIES),
            }
            for item in ("P1", "p1 ", "P2", "P3")
            for whs_code in "AB"
        ],
    }
    return {
        name: _add_duplicates_and_shuffle(rng, rows) for name, rows in tables.items()
    }


def _rates(rng: random.Random) -> list[dict]:
    date_formats = ("%Y-%m-%d", " %Y/%m/%d\t", "%Y-%m-%d 13:05:00")
    date_strings = [day.strftime(fmt) for day in DAYS[:-1] for fmt in date_formats]
    choices = {
        "batch_no": [1, 2, 5],
        "fecha": [*date_strings, "2024-02-30", "01/02/2024", "Total", None],
        "tipocambio_usd_crc": [
            "500",
            " 511.24 ",
            "+0.4999995",
            "523.7",
            "0",
            "5,1",
            "1e3",
            "",
            None,
        ],
    }
    return _generate_rows(rng, 40, "row_no", **choices)


def _generate_sales_files(rng: random.Random) -> list[dict]:
    def generate_sale() -> tuple:
        return (
            rng.choice([*ITEMS[:-2] * 4, "i" * 51, ""]),
            rng.choice([1, "2", 2.5, 0, -3] * 9 + [10**15, None]),
            rng.choice([10.125, "0.0000005", 7, 3e12] * 9 + ["n/d"]),
        )

    def generate_content() -> str:
        months = (
            rng.choice([1, 1, 1, 2, "3", 3, 4, 13]) for _ in range(rng.randrange(3))
        )
        text = json.dumps(
            [
                make_month_block(
                    2024, m, *(generate_sale() for _ in range(rng.randrange(4)))
                )
                for m in months
            ]
        )
        return rng.choice([text] * 12 + [text[:-2], "", "{}"])

    files = [
        {
            "file_id": n,
            "file_name": f"{n}.json",
            "received_at": datetime(2024, 5, 1),
            "content": generate_content(),
        }
        for n in range(60)
    ]
    return _add_duplicates_and_shuffle(rng, files)
