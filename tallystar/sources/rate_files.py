"""Readers for CSV and workbook exchange-rate files, whose column names and order vary by file.

Spark's CSV source applies one header to all files, so both formats are first parsed into a common
structure: an array of rows of cells per file. Columns are then resolved by header name.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallystar.functions.dates import parse_day, serial_day
from tallystar.functions.money import parse_rate
from tallystar.functions.text import first_reason, header_name
from tallystar.operators.frames import conform_to_schema, deduplicate_by_key
from tallystar.schemas import INPUT_TABLES, RATE_TYPE, to_ddl
from tallystar.sources.workbooks import SHEET_DDL, read_sheets

# Accepted date and rate column headers, in order of preference, and the default sheet name.
DATE_HEADERS = ("date", "fecha")
RATE_HEADERS = ("tipocambio_usd_crc", "tc_usd_crc")
DEFAULT_SHEET = "Sheet1"

IS_CSV = "endswith(lower(file_name), '.csv')"

_FILE_COLUMNS = ["file_id", "file_name", "received_at"]

# A quoted field may contain commas, line breaks and escaped (doubled) quotes.
_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _parse_csv_rows(files: DataFrame) -> DataFrame:
    text = r"regexp_replace(try_validate_utf8(string(content)), r'^\x{FEFF}', '')"
    records = rf"filter(regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0), line -> line RLIKE r'\S')"
    fields = f"regexp_extract_all(concat(',', line), r',({_FIELD_PATTERN})', 1)"
    inner_text = "substr(field, 2, length(field) - 2)"
    unquoted = f"""IF(field LIKE '"%"', replace({inner_text}, '""', '"'), field)"""
    has_unclosed_quote = (
        f"""exists(flatten(grid), field -> field RLIKE r'^(?!{_QUOTED_PATTERN})"')"""
    )
    return files.selectExpr(
        *_FILE_COLUMNS,
        f"explode(array(transform({records}, line -> {fields}))) AS grid",
    ).selectExpr(
        *_FILE_COLUMNS,
        f"IF(grid IS NULL OR {has_unclosed_quote}, 'unreadable', NULL) AS problem",
        f"""transform(grid, line -> named_struct(
                'cells', transform(line, field -> {unquoted}),
                'numeric', CAST(NULL AS ARRAY<BOOLEAN>))) AS rows""",
    )


def _parse_workbook_rows(files: DataFrame, sheet: str | None) -> DataFrame:
    columns = INPUT_TABLES["fx_rate_files"]
    schema = f"{to_ddl({name: columns[name] for name in _FILE_COLUMNS})}, {SHEET_DDL}"
    return conform_to_schema(files, columns).mapInPandas(
        partial(read_sheets, sheet_name=sheet), schema
    )


def _column_index_sql(accepted_headers: tuple[str, ...]) -> str:
    headers = f"transform(get(rows, 0).cells, cell -> {header_name('cell')})"
    positions = ", ".join(
        f"nullif(array_position({headers}, '{name}'), 0)" for name in accepted_headers
    )
    return f"int(coalesce({positions})) - 1"


def _parse_rate_rows(sheets: DataFrame) -> DataFrame:
    reason = first_reason(
        {"empty": "size(rows) = 0", "no_date_column": "date_index IS NULL"}
    )
    date_cell = "get(row.cells, date_index)"
    rate_cell = "get(row.cells, rate_index)"
    return (
        sheets.selectExpr(
            "*",
            f"{_column_index_sql(DATE_HEADERS)} AS date_index",
            f"{_column_index_sql(RATE_HEADERS)} AS rate_index",
        )
        .selectExpr("*", f"coalesce(problem, {reason}) AS reason")
        .selectExpr(
            "* EXCEPT (rows)",
            "posexplode_outer(IF(reason IS NULL, rows, NULL)) AS (row_no, row)",
        )
        .where("row_no IS NULL OR row_no > 0")
        .selectExpr(
            *_FILE_COLUMNS,
            "reason",
            "row_no",
            f"IF(get(row.numeric, date_index), {serial_day(date_cell)}, {parse_day(date_cell)}) AS cal_date",
            f"IF(get(row.numeric, rate_index), try_cast({rate_cell} AS {RATE_TYPE}), {parse_rate(rate_cell)})"
            " AS tc_usd_crc",
        )
        .where("reason IS NOT NULL OR cal_date IS NOT NULL")
    )


def read_csv_rates(files: DataFrame) -> DataFrame:
    """Read rates from CSV files, deduplicated by `file_id`.

    Returns the rows with a valid date, plus one row with a `reason` per rejected file.
    """
    return _parse_rate_rows(
        _parse_csv_rows(deduplicate_by_key(files.where(IS_CSV), "file_id"))
    )


def read_workbook_rates(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Read rates from all non-CSV files, using `sheet` or the first sheet if None.

    Deduplication and output are the same as for `read_csv_rates`.
    """
    workbooks = deduplicate_by_key(files.where(f"NOT {IS_CSV}"), "file_id")
    return _parse_rate_rows(_parse_workbook_rows(workbooks, sheet))


def read_rate_files(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Read each file as CSV or as a workbook, based on its extension."""
    return read_csv_rates(files).unionByName(read_workbook_rates(files, sheet))
