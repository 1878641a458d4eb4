"""Queries for inspecting the source files in a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import conform_to_schema, materialize, union_all
from tallystar.operators.rates import deduplicate_rates_per_file
from tallystar.schemas import REJECTED_FILES_SCHEMA
from tallystar.session import new_scratch_path
from tallystar.sources import rate_files, sales_json
from tallystar.sources.inputs import Inputs

log = logging.getLogger(__name__)


def scan_sales_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales entries with their file positions, plus empty months and unreadable files."""
    files = Inputs(spark, data_dir)["monthly_sales_files"]
    entries = sales_json.scan_entries(files)
    return entries.filter(
        f"IF(reason IS NULL, block_no > 0, {sales_json.IS_FIRST_ROW})"
    ).selectExpr(
        "file_id",
        "IF(reason IS NULL, block_no, 0) AS block_no",
        "IF(reason IS NULL, entry_no, 0) AS entry_no",
        "IF(reason IS NULL, IF(entry_no = 0, 'empty_month', 'entry'), 'unreadable') AS status",
        "IF(reason IS NULL, month, NULL) AS month",
        "IF(reason IS NULL, item, NULL) AS item",
        "IF(reason IS NULL, double(quantity_text), NULL) AS quantity",
        "IF(reason IS NULL, double(price_text), NULL) AS unit_price",
    )


def scan_fx_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily exchange rates from each CSV file, resolving columns from its own header."""
    return _log_rejects_and_get_rates(
        rate_files.read_csv_rates(Inputs(spark, data_dir)["fx_rate_files"])
    )


def scan_fx_workbooks(
    spark: SparkSession, data_dir: str, sheet: str | None = rate_files.DEFAULT_SHEET
) -> DataFrame:
    """Read daily exchange rates from `sheet` in each workbook, or the first sheet if None."""
    files = Inputs(spark, data_dir)["fx_rate_files"]
    return _log_rejects_and_get_rates(rate_files.read_workbook_rates(files, sheet))


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales or rate file that a load would reject, with the reason."""
    inputs = Inputs(spark, data_dir)
    rates = rate_files.read_rate_files(
        inputs["fx_rate_files"], rate_files.DEFAULT_SHEET
    )
    rejected_by_feed = {
        "sales": sales_json.get_rejected_files(
            sales_json.read_entries(inputs["monthly_sales_files"])
        ),
        "rates": rates.filter("reason IS NOT NULL"),
    }
    return union_all(
        files.selectExpr(f"'{feed}' AS feed", *REJECTED_FILES_SCHEMA)
        for feed, files in rejected_by_feed.items()
    )


def _log_rejects_and_get_rates(rate_rows: DataFrame) -> DataFrame:
    """Write the list of rejected files to scratch space and return the accepted files' rates."""
    rate_rows = materialize(rate_rows)
    rejects_path = new_scratch_path(rate_rows.sparkSession, "rejected-rate-files")
    conform_to_schema(
        rate_rows.filter("reason IS NOT NULL"), REJECTED_FILES_SCHEMA
    ).write.parquet(rejects_path)
    log.info("Rejected rate files are listed in %s", rejects_path)
    rates = deduplicate_rates_per_file(rate_rows.filter("reason IS NULL"), ["file_id"])
    return rates.select("file_id", "cal_date", "tc_usd_crc")
