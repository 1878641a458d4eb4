"""The damaged files here are made up for the tests."""

import csv
import io
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from tallystar.audits.queries import branch_rate_disagreements
from tallystar.plans.queries import load_rate_files
from tallystar.sources.queries import rejected_files, scan_fx_csv, scan_fx_workbooks
from tallystar.sources.rate_files import read_rate_files
from tests.builders import (
    make_file_rows,
    make_df,
    collect_sorted_rows,
    workbook,
    write_tables,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


def read(spark, contents: dict, sheet=None) -> list[tuple]:
    rates_df = read_rate_files(
        make_df(spark, "fx_rate_files", make_file_rows(contents) * 2), sheet
    )
    return collect_sorted_rows(
        rates_df, "file_name", "cal_date", "tc_usd_crc", "reason"
    )


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    files = {
        "a.CSV": '﻿\r\n TipoCambio USD CRC,"Fecha"\r\n"5,1",2024-01-01\r\n\r\n" 7 ",2024/01/02',
        "b.csv": "note,fecha,tc_usd_crc\n"
        '"say ""a,b""\n2024-01-09,9",2024-01-01,1\n5" tape,2024-01-02',
        "c.csv": "fecha,date,tc_usd_crc,tipocambio_usd_crc\n"
        "2024-01-02,2024-01-01,1,2,extra\nSum,,3",
        "d.csv": "Date\r2024-01-01\r",
        "e.csv": "Date,tc_usd_crc\n",
    }
    assert read(spark, {name: text.encode() for name, text in files.items()}) == [
        ("a.CSV", FIRST, None, None),
        ("a.CSV", SECOND, 7, None),
        ("b.csv", FIRST, 1, None),
        ("b.csv", SECOND, None, None),
        ("c.csv", FIRST, 2, None),
        ("d.csv", FIRST, None, None),
    ]


@pytest.mark.parametrize("inline", [False, True])
def test_workbook_cell_parsing_and_sheet_selection(spark, inline):
    sheets = {
        "Draft": [["date", "tc_usd_crc"], [45292, 1]],
        "Rates": [
            ["Note", None, "TipoCambio USD CRC", " FECHA "],
            [None, "stray", Decimal("5.1124E+2"), 45292.75],
            ["a & b", None, "5.1E+2", " 2024/01/02"],
            ["serial numbers as text are no dates", None, 3, "45294"],
            [],
        ],
    }
    files = {"a.xlsx": workbook(sheets, inline)}
    assert read(spark, files) == [("a.xlsx", FIRST, 1, None)]
    assert read(spark, files, "Rates") == [
        ("a.xlsx", FIRST, Decimal("511.24"), None),
        ("a.xlsx", SECOND, None, None),
    ]


def test_rejected_files_are_listed_once_with_reason(spark, tmp_path):
    valid_workbook = workbook({"Sheet1": [["date"], [45292]]})
    invalid_files = {
        "empty 1.csv": b"\n",
        "empty 2.xlsx": workbook({"Sheet1": []}),
        "missing_sheet .xlsx": workbook({"Other": [["date"], [45292]]}),
        "no_date_column 1.csv": b"day,tc_usd_crc\n2024-01-01,5",
        "no_date_column 2.xlsx": workbook({"Sheet1": [["day"], [45292]]}),
        "unreadable 1.csv": b"date\n2024-01-01\n\xff",
        "unreadable 2.csv": b'date,note\n2024-01-01,"cut o',
        "unreadable 3.xlsx": valid_workbook[:-40],
        "unreadable 4.txt": b"",
    }
    tables = {
        "fx_rate_files": make_file_rows(invalid_files | {"good.xlsx": valid_workbook})
        * 2,
        "monthly_sales_files": make_file_rows(
            {"not_a_json_array_of_months .json": "[", "good.json": []}
        ),
    }
    rejected_df = rejected_files(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(rejected_df, "feed", "file_name", "reason") == [
        *(("rates", name, name.split()[0]) for name in invalid_files),
        ("sales", "not_a_json_array_of_months .json", "not_a_json_array_of_months"),
    ]


def test_branch_files_are_compared_on_days_where_both_sides_have_a_rate(
    spark, tmp_path
):
    def make_rate_csv(*rates) -> bytes:
        return "\n".join(
            ["date,tc_usd_crc", *(f"2024-01-0{d},{r}" for d, r in rates)]
        ).encode()

    files = {
        "agrees.csv": make_rate_csv((1, 500), (1, 9), (2, 0), (9, 1)),
        "differs.csv": make_rate_csv(
            (1, 500), (2, 503), (3, 497), (4, 501), (5, "n/d")
        ),
    }
    official_rates = [(1, day, f"2024-01-0{day}", "500") for day in range(1, 6)]
    data_dir = write_tables(
        tmp_path,
        {"fx_rate_files": make_file_rows(files) * 2, "fx_rates": official_rates},
    )
    mismatches_df = branch_rate_disagreements(spark, data_dir)
    assert collect_sorted_rows(mismatches_df) == [(2, "differs.csv", 4, 3, 3, 20240102)]


def parse_sample_sheet(content: bytes) -> list[dict]:
    """Parse a sample workbook's Sheet1 into rows keyed by column letter, without an XML parser."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return []
    parts = {
        name.split("/")[-1]: archive.read(name).decode() for name in archive.namelist()
    }
    sheet_match = re.search(r'name="Sheet1" sheetId="(\d)"', parts["workbook.xml"])
    shared_strings = re.findall(r"<t[^>]*>([^<]*)", parts["sharedStrings.xml"])

    def parse_cell(attributes: str, body: str):
        text = re.sub("<[^>]*>", "", body)
        if '"s"' in attributes:
            return shared_strings[int(text)]
        return text if "t=" in attributes else Decimal(text)

    rows = (
        re.findall("<row.*?</row>", parts[f"sheet{sheet_match[1]}.xml"])
        if sheet_match
        else []
    )
    cell_pattern = r'<c r="([A-Z])\d+"([^>]*)>(.*?)</c>'
    return [
        {letter: parse_cell(*rest) for letter, *rest in re.findall(cell_pattern, row)}
        for row in rows
    ]


def compute_expected_rates(file: dict) -> dict:
    if file["file_name"].lower().endswith(".csv"):
        lines = csv.reader(io.StringIO(file["content"].decode("utf-8-sig")))
        rows = [dict(enumerate(line)) for line in lines if line]
    else:
        rows = parse_sample_sheet(file["content"])
    column_by_header = {
        name.strip().lower().replace(" ", "_"): key
        for row in rows[:1]
        for key, name in row.items()
    }
    rates = {}
    for row in rows[1:]:
        day = row.get(column_by_header.get("date", column_by_header.get("fecha")), "")
        rate = str(
            row.get(
                column_by_header.get(
                    "tipocambio_usd_crc", column_by_header.get("tc_usd_crc")
                ),
                "",
            )
        ).strip()
        try:
            if isinstance(day, Decimal):
                day = date(1899, 12, 30) + timedelta(int(day))
            else:
                day = datetime.fromisoformat(day.strip().replace("/", "-")).date()
        except ValueError:
            continue
        is_number = re.fullmatch(r"\d+(\.\d+)?", rate)
        rates.setdefault(
            day, is_number and Decimal(rate).quantize(Decimal("1e-6"), ROUND_HALF_UP)
        )
    return rates


def test_sample_file_rates_match_reference_parser(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    files = pq.read_table(data_dir / "fx_rate_files.parquet").to_pylist()
    expected_rates, expected_calendar = set(), {}
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        for day, rate in compute_expected_rates(file).items():
            expected_rates.add((file["file_id"], day, rate))
            expected_calendar[day] = (day, rate, file["file_id"])
    scanned_df = scan_fx_csv(spark, str(data_dir)).union(
        scan_fx_workbooks(spark, str(data_dir))
    )
    assert collect_sorted_rows(scanned_df) == sorted(expected_rates)
    loaded_df = load_rate_files(spark, str(data_dir))
    assert collect_sorted_rows(
        loaded_df, "cal_date", "tc_usd_crc", "file_id"
    ) == sorted(expected_calendar.values())
