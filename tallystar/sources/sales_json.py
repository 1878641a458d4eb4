"""Reader for monthly sales files, each a JSON array of month blocks containing sales entries.

    [{"anio": 2024, "mes": 1, "ventas": [{"item": "P1", "cantidad": 2, "precio": 10.5}]}]

A file is accepted or rejected as a whole. Numbers may be quoted and extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallystar.functions.dates import first_of_month
from tallystar.functions.money import (
    as_measure,
    extended_price,
    fits_decimal_precision,
    extract_numeric_text,
    whole_number,
)
from tallystar.functions.text import first_reason, normalized, trimmed
from tallystar.operators.frames import (
    deduplicate_by_key,
    materialize,
    materialize_with_count,
)
from tallystar.operators.pricing import arbitrary_precision_extended_price
from tallystar.schemas import PRODUCT

# Matches exactly one row per file in the output of `read_entries`.
IS_FIRST_ROW = "(block_no <= 1 AND entry_no <= 1)"

_ENTRY_DDL = "STRUCT<item: STRING, cantidad: STRING, precio: STRING>"
_BLOCK_DDL = f"STRUCT<anio: STRING, mes: STRING, ventas: ARRAY<{_ENTRY_DDL}>>"
_STRICT_JSON_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'bad', 'allowSingleQuotes', 'false',"
    " 'allowNonNumericNumbers', 'false')"
)

# Spark parses unquoted JSON numbers as doubles. Quoting them first preserves full precision.
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?:item|cantidad|precio)"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'
)

# Spark would coerce an object, array or boolean item to a string. Renaming the key makes it null.
_STRUCTURED_ITEM_PATTERN = r'"item"(?=\s*:\s*[\[{tf])'

_IN_BLOCK = "row.read.block_no > 0"
_IS_ENTRY = "row.read.entry_no > 0"
_SHAPE_RULES = {
    "not_a_json_array_of_months": "malformed",
    "missing_or_impossible_month": f"{_IN_BLOCK} AND row.read.month IS NULL",
    "missing_sales_list": f"{_IN_BLOCK} AND NOT row.read.has_sales_list",
    "missing_item": f"{_IS_ENTRY} AND row.read.product IS NULL",
    "missing_or_unparseable_quantity": f"{_IS_ENTRY} AND row.read.quantity_text IS NULL",
    "missing_or_unparseable_price": f"{_IS_ENTRY} AND row.read.price_text IS NULL",
}
_SIZE_RULES = {
    "item_too_long": f"length({trimmed('row.read.item')}) > {PRODUCT.limits['item_code']}",
    "quantity_range": f"{_IS_ENTRY} AND row.quantity IS NULL",
    "amount_range": f"{_IS_ENTRY} AND row.total_usd IS NULL AND NOT row.is_long",
}


def read_entries(files: DataFrame) -> DataFrame:
    """Parse entries as in `scan_entries`, compute their amounts and write them to scratch space.

    Values that do not fit the warehouse schema also fail validation. `is_long` flags entries that
    need `arbitrary_precision_extended_price`. If there are none, the column is replaced with a
    literal so that downstream plans run entirely in the JVM.
    """
    entries, high_precision_count = materialize_with_count(
        _flatten(files, _SHAPE_RULES | _SIZE_RULES), "is_long"
    )
    if high_precision_count:
        repriced = materialize(
            _reprice_high_precision_entries(entries.filter("has_long"))
        )
        entries = entries.filter("NOT has_long").unionByName(repriced)
    else:
        entries = entries.withColumn("is_long", lit(False))
    return entries.drop("fault", "has_long")


def scan_entries(files: DataFrame) -> DataFrame:
    """Deduplicate files and flatten them to one row per sales entry.

    `block_no` and `entry_no` are 1-based. A month without sales yields a row with `entry_no` 0, and
    a file without months yields a row with `block_no` 0. On every row, `reason` holds the file's
    first validation error, or null if the file is valid.
    """
    return _flatten(files, _SHAPE_RULES).drop(
        "total_usd", "is_long", "fault", "has_long"
    )


def _flatten(files: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Flatten files into rows, finding each file's first error before exploding to avoid a shuffle."""
    numbered_blocks = f"""
        transform({_pad_empty_array("blocks")}, (block, place) -> struct(
            IF(size(blocks) > 0, place + 1, 0) AS block_no,
            {whole_number("block.anio")} AS year_no,
            {whole_number("block.mes")} AS month_no,
            block.ventas AS sales))"""
    numbered_entries = f"""
        flatten(transform({numbered_blocks}, block ->
            transform({_pad_empty_array("block.sales")}, (entry, place) -> struct(
                block.block_no AS block_no,
                IF(size(block.sales) > 0, place + 1, 0) AS entry_no,
                {first_of_month("block.year_no", "block.month_no")} AS month,
                block.sales IS NOT NULL AS has_sales_list,
                entry.item AS item,
                {normalized("entry.item")} AS product,
                {extract_numeric_text("entry.cantidad")} AS quantity_text,
                {extract_numeric_text("entry.precio")} AS price_text))))"""
    operands = "read.quantity_text", "read.price_text"
    priced_entries = f"""
        transform({numbered_entries}, read -> struct(
            read AS read,
            {as_measure("read.quantity_text")} AS quantity,
            {extended_price(*operands)} AS total_usd,
            {fits_decimal_precision(*operands)} IS FALSE
                AND {as_measure("read.quantity_text")} IS NOT NULL AS is_long))"""
    return (
        _parse(deduplicate_by_key(files, "file_id"))
        .selectExpr(
            "* EXCEPT (blocks)",
            "blocks IS NULL AS malformed",
            f"{priced_entries} AS rows",
        )
        .selectExpr("*", f"transform(rows, row -> {first_reason(rules)}) AS faults")
        .selectExpr(
            "*",
            "get(array_compact(faults), 0) AS reason",
            "exists(rows, row -> row.is_long) AS has_long",
        )
        .selectExpr(
            "file_id",
            "file_name",
            "reason",
            "has_long",
            "inline_outer(arrays_zip(rows, faults)) AS (row, fault)",
        )
        .select(
            "file_id", "file_name", "row.read.*", "row.*", "reason", "fault", "has_long"
        )
        .drop("read", "has_sales_list")
    )


def _pad_empty_array(array_expr: str) -> str:
    return f"IF(size({array_expr}) > 0, {array_expr}, array(get({array_expr}, 0)))"


def _parse(files: DataFrame) -> DataFrame:
    """Parse each file into `blocks`, or null unless it is exactly one array matching the schema.

    By default, Spark accepts a bare object and ignores anything after the first JSON value. To
    detect both cases, the content is wrapped in an array between two sentinel documents. The
    sentinels contain the content's hash, which the content cannot forge, so it cannot close the
    wrapper array or open another one undetected.
    """
    text = f"""regexp_replace(content, r'{_UNQUOTED_NUMBER_PATTERN}', '$1"$2"')"""
    text = f"""regexp_replace({text}, r'{_STRUCTURED_ITEM_PATTERN}', '"structured_item"')"""
    sentinel = """'[{"anio": "', seal, '"}]'"""
    wrapped = f"""concat('{{"documents": [', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    parsed = f"from_json({wrapped}, 'documents ARRAY<ARRAY<{_BLOCK_DDL}>>, bad STRING', {_STRICT_JSON_OPTIONS})"
    sentinel_checks = (
        f"get(get(documents, {index}), 0).anio = seal" for index in (0, 2)
    )
    is_well_formed = " AND ".join(
        ["bad IS NULL", "size(documents) = 3", *sentinel_checks]
    )
    return (
        files.selectExpr(
            "file_id", "file_name", "content", "sha2(content, 256) AS seal"
        )
        .selectExpr("file_id", "file_name", "seal", f"inline(array({parsed}))")
        .selectExpr(
            "file_id",
            "file_name",
            f"IF({is_well_formed}, get(documents, 1), NULL) AS blocks",
        )
    )


def _reprice_high_precision_entries(entries: DataFrame) -> DataFrame:
    """Recompute amounts for whole files with arbitrary precision and update `reason`.

    An out-of-range amount may become the file's first validation error.
    """
    error_expr = (
        "coalesce(fault, IF(is_long AND total_usd IS NULL, 'amount_range', NULL))"
    )
    file_window = (
        "PARTITION BY file_id ORDER BY block_no, entry_no"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    repriced = entries.withColumn(
        "total_usd", arbitrary_precision_extended_price("quantity_text", "price_text")
    )
    return repriced.withColumn(
        "reason", expr(f"first({error_expr}, true) OVER ({file_window})")
    )


def get_rejected_files(entries: DataFrame) -> DataFrame:
    """Return one row per rejected file in the output of `read_entries`, with the reason."""
    first_rows = entries.filter(f"reason IS NOT NULL AND {IS_FIRST_ROW}")
    return first_rows.select("file_id", "file_name", "reason")


def get_accepted_months(entries: DataFrame) -> DataFrame:
    """Return the first day (`cal_date`) of each month block in accepted files, even if empty."""
    return entries.filter("reason IS NULL AND block_no > 0").selectExpr(
        "month AS cal_date"
    )


def get_accepted_items(entries: DataFrame) -> DataFrame:
    """Count the sales entries per normalised item code in accepted files."""
    accepted_entries = entries.filter("reason IS NULL AND entry_no > 0")
    return accepted_entries.groupBy("product").count().toDF("item_code", "entries")
