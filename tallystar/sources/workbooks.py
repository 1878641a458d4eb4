"""Read cell values from one sheet of each .xlsx workbook, since Spark has no built-in reader.

This runs in Python workers and is shipped with the job, so it imports nothing from the package.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pandas as pd
from pyspark import cloudpickle

SHEET_DDL = (
    "problem STRING, rows ARRAY<STRUCT<cells: ARRAY<STRING>, numeric: ARRAY<BOOLEAN>>>"
)

_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)


def _read_xml_part(archive: ZipFile, name: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(name))


def _get_attributes(element: ElementTree.Element) -> dict[str, str]:
    return {name.rpartition("}")[2]: value for name, value in element.attrib.items()}


def _extract_text(element: ElementTree.Element) -> str:
    runs = element.findall("{*}t") + element.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _find_sheet_part(archive: ZipFile, sheet_name: str | None) -> str | None:
    relationships = map(
        _get_attributes, _read_xml_part(archive, "xl/_rels/workbook.xml.rels")
    )
    targets = {rel["Id"]: rel["Target"] for rel in relationships}
    for sheet in map(
        _get_attributes,
        _read_xml_part(archive, "xl/workbook.xml").iterfind(".//{*}sheet"),
    ):
        if sheet_name in (None, sheet["name"]):
            return posixpath.normpath(
                posixpath.join("xl", targets[sheet["id"]])
            ).lstrip("/")
    return None


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, tuple[str | None, bool]]:
    """Map each column number to its cell's `(text, is_numeric)`. Empty cells may be omitted."""
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "s" and value:
            value = shared_strings[int(value)]
        elif cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.iterfind("{*}is")))
        elif cell_type == "d" and value:
            value = value.partition("T")[0]
        cells[column] = (None if cell_type in ("b", "e") else value, cell_type == "n")
    return cells


def _read_sheet(
    content: bytes, sheet_name: str | None
) -> tuple[str | None, list[dict]]:
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            part = _find_sheet_part(archive, sheet_name)
            if part is None:
                return "missing_sheet", []
            has_shared = "xl/sharedStrings.xml" in archive.namelist()
            shared_strings = (
                list(
                    map(_extract_text, _read_xml_part(archive, "xl/sharedStrings.xml"))
                )
                if has_shared
                else []
            )
            rows = [
                _parse_cells(row, shared_strings)
                for row in _read_xml_part(archive, part).iterfind(".//{*}row")
            ]
    except _CORRUPT_FILE_ERRORS:
        return "unreadable", []
    aligned_rows = [
        [row.get(column, (None, False)) for column in sorted(rows[0])] for row in rows
    ]
    return None, [
        {
            "cells": [text for text, _ in row],
            "numeric": [is_numeric for _, is_numeric in row],
        }
        for row in aligned_rows
    ]


def read_sheets(
    batches: Iterator[pd.DataFrame], sheet_name: str | None
) -> Iterator[pd.DataFrame]:
    """Replace each file's `content` with `SHEET_DDL` columns, aligning cells to the first row."""
    for batch in batches:
        sheets = [_read_sheet(content, sheet_name) for content in batch.pop("content")]
        yield batch.assign(
            problem=[problem for problem, _ in sheets],
            rows=[rows for _, rows in sheets],
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
