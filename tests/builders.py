"""Builders for small, synthetic test inputs."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallystar.schemas import INPUT_TABLES, MEASURE_TYPE, RATE_TYPE, Columns
from tallystar.sources.inputs import Inputs

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MEASURE_TYPE: pa.decimal128(21, 6),
    RATE_TYPE: pa.decimal128(18, 6),
}


def make_arrow_table(columns: Columns, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or positional rows. Missing values default to null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]

    def cast_value(value, dtype: str):
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if dtype == "date" and isinstance(value, str)
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [cast_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def make_df(spark: SparkSession, columns: Columns | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame with the given schema, or with the schema of the named input table."""
    columns = INPUT_TABLES[columns] if isinstance(columns, str) else columns
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return spark.createDataFrame(make_arrow_table(columns, rows), schema)


def make_inputs(spark: SparkSession, tables: Tables) -> Inputs:
    """Build `Inputs` from the given tables. Omitted tables default to empty."""
    return Inputs(
        spark,
        **{name: make_df(spark, name, tables.get(name, [])) for name in INPUT_TABLES},
    )


def write_tables(folder: Path, tables: Tables) -> str:
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def line(doc_entry: int, doc_date: str | None, quantity, line_total, **others) -> dict:
    """Build a document line that includes its header fields."""
    return {
        "doc_entry": doc_entry,
        "line_num": 0,
        "doc_num": 1000 + doc_entry,
        "doc_date": doc_date,
        "posted_at": datetime(2024, 1, 1),
        "card_code": "C1",
        "slp_code": 1,
        "doc_cur": "USD",
        "item_code": "P1",
        "quantity": quantity,
        "line_total": line_total,
    } | others


def documents(sales: Sequence[dict] = (), credits: Sequence[dict] = ()) -> Tables:
    """Build the invoice and credit note header and line tables from rows created by `line`."""
    return {
        "erp_invoices": list({row["doc_entry"]: row for row in sales}.values()),
        "erp_invoice_lines": list(sales),
        "erp_credit_notes": list({row["doc_entry"]: row for row in credits}.values()),
        "erp_credit_lines": list(credits),
    }


def make_file_rows(contents: Mapping[str, object]) -> list[dict]:
    """Build file table rows with IDs from 1 in arrival order. Lists are serialized as JSON."""
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "received_at": datetime(2024, 1, 1, 0, file_id),
            "content": json.dumps(content) if isinstance(content, list) else content,
        }
        for file_id, (name, content) in enumerate(contents.items(), 1)
    ]


def make_month_block(year, month, *sales: tuple) -> dict:
    entries = [dict(zip(("item", "cantidad", "precio"), sale)) for sale in sales]
    return {"anio": year, "mes": month, "ventas": entries}


def workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline_strings: bool = False
) -> bytes:
    """Build an .xlsx file. Strings become text cells, None is omitted, and the rest are numeric."""
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return (
                "" if value is None else f'<x:c r="{address}"><x:v>{value}</x:v></x:c>'
            )
        text = f'<x:t xml:space="preserve">{escape(value)}</x:t>'
        if inline_strings:
            return f'<x:c r="{address}" t="inlineStr"><x:is>{text}</x:is></x:c>'
        shared_strings.append(f"<x:si><x:r>{text}</x:r></x:si>")
        return f'<x:c r="{address}" t="s"><x:v>{len(shared_strings) - 1}</x:v></x:c>'

    def render_xml(root: str, children: Iterable[str]) -> str:
        body = "".join(children)
        return (
            f'<x:{root} xmlns:x="urn:test" xmlns:r="urn:test:links">{body}</x:{root}>'
        )

    def render_row(row_num: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{letter}{row_num}", value)
            for letter, value in zip("ABCDEF", values)
        )
        return f'<x:row r="{row_num}">{cells}</x:row>'

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for n, rows in enumerate(sheets.values()):
            data = "".join(
                render_row(row_num, values) for row_num, values in enumerate(rows, 1)
            )
            sheet = render_xml("worksheet", [f"<x:sheetData>{data}</x:sheetData>"])
            archive.writestr(f"xl/worksheets/part{n}.xml", sheet)
        sheet_tags = "".join(
            f'<x:sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
        )
        links = (
            f'<x:Link Id="s{n}" Target="worksheets/part{n}.xml"/>'
            for n in range(len(sheets))
        )
        archive.writestr(
            "xl/workbook.xml",
            render_xml("workbook", [f"<x:sheets>{sheet_tags}</x:sheets>"]),
        )
        archive.writestr("xl/_rels/workbook.xml.rels", render_xml("Links", links))
        if shared_strings:
            archive.writestr("xl/sharedStrings.xml", render_xml("sst", shared_strings))
    return buffer.getvalue()
