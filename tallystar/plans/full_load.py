"""Resumable full load: exchange rates, ERP, monthly sales and the CRC backfill."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tallystar.plans import calendar, monthly_sales
from tallystar.plans.backfill import backfill_crc
from tallystar.plans.dimensions import load_masters
from tallystar.plans.erp import load_erp_facts, recheck_keys
from tallystar.schemas import ERP_SOURCE, ERP_TABLES
from tallystar.session import run_concurrently
from tallystar.sources.files import FileSystem, read_files
from tallystar.sources.inputs import Inputs
from tallystar.sources.rate_files import DEFAULT_SHEET
from tallystar.sources.sales_json import read_entries
from tallystar.warehouse.star import Warehouse

log = logging.getLogger(__name__)

STAGES = ("dimensions", "erp_facts", "json_members", "json_facts", "backfill")


@dataclass(frozen=True)
class LoadOptions:
    """Stage options and input paths for a load.

    `json_path` and `rate_path` name a file, folder or glob to use instead of the input tables
    `monthly_sales_files` and `fx_rates`; `sheet` is the sheet to read in rate workbooks, or None for
    the first. `skip_rates` also skips the backfill. `strict` fails on invalid ERP rows instead of
    quarantining them. `stop_after` ends the run after one of `STAGES`, and `resume` continues after
    the last completed stage of a stopped or failed run.
    """

    reset: bool = False
    skip_erp: bool = False
    skip_json: bool = False
    skip_rates: bool = False
    json_path: str | None = None
    rate_path: str | None = None
    sheet: str | None = DEFAULT_SHEET
    strict: bool = False
    resume: bool = False
    stop_after: str = STAGES[-1]


def load_warehouse(
    warehouse: Warehouse, inputs: Inputs, options: LoadOptions = LoadOptions()
) -> dict:
    """Run the load and return metrics for all stages, including those completed before a resume.

    Inputs are checked before any write: missing rates are skipped with a warning, and
    missing sales raise `FileNotFoundError`.

    Prefer resuming a stopped run to rerunning it. A rerun is safe, but acts as a second load,
    in which ERP items also match the products inferred from the monthly sales.
    """
    stages = STAGES[: STAGES.index(options.stop_after) + 1]
    run = _LoadRun(warehouse, inputs, options)
    run.check_inputs()
    if options.reset:
        warehouse.reset()
    else:
        warehouse.publish_view()

    completed_stages, report = [], {}
    checkpoint = warehouse.progress.latest()
    if options.resume and 0 < len(checkpoint.get("finished", [])) < len(STAGES):
        completed_stages = checkpoint["finished"]
        report = checkpoint["report"]
        log.info("Resuming after stage %s", completed_stages[-1])
    elif checkpoint.get("finished"):
        warehouse.progress.record(finished=[], report={})
    for stage in stages[len(completed_stages) :]:
        stage_report = getattr(run, stage)()
        converted_count = report.get("converted", 0) + stage_report.get("converted", 0)
        report = report | stage_report | {"converted": converted_count}
        completed_stages = [*completed_stages, stage]
        warehouse.progress.record(finished=completed_stages, report=report)
    log.info("Load report: %s", report)
    return report


@dataclass
class _LoadRun:
    """A single load run. Each entry in `STAGES` names a method that returns that stage's metrics."""

    warehouse: Warehouse
    inputs: Inputs
    options: LoadOptions

    def check_inputs(self) -> None:
        required = {} if self.options.skip_erp else dict.fromkeys(ERP_TABLES)
        required.pop("erp_product_costs", None)
        if not self.options.skip_json:
            required["monthly_sales_files"] = self.options.json_path
        if missing := [
            path or name for name, path in required.items() if not self._has(name, path)
        ]:
            raise FileNotFoundError(f"Missing input: {', '.join(missing)}")

    def dimensions(self) -> dict:
        """Load rates and master data, parsing sales files concurrently if this run needs them."""
        stops_before_json = STAGES.index(self.options.stop_after) < STAGES.index(
            "json_members"
        )
        rates_report, masters_report, _ = run_concurrently(
            self.warehouse.spark,
            lambda: {} if self.options.skip_rates else self._rates(),
            lambda: (
                {}
                if self.options.skip_erp
                else load_masters(self.warehouse, self.inputs)
            ),
            lambda: (
                None if self.options.skip_json or stops_before_json else self._entries
            ),
        )
        return rates_report | masters_report

    def erp_facts(self) -> dict:
        if self.options.skip_erp:
            return {}
        convert = not self.options.skip_rates
        return load_erp_facts(
            self.warehouse, self.inputs, strict=self.options.strict, convert=convert
        )

    def json_members(self) -> dict:
        if self.options.skip_json:
            return {}
        return monthly_sales.load_monthly_members(self.warehouse, self._entries)

    def json_facts(self) -> dict:
        if self.options.skip_json:
            return {}
        return monthly_sales.load_monthly_facts(self.warehouse, self._entries)

    def backfill(self) -> dict:
        """Backfill CRC amounts and check foreign keys, now that all members and dates are loaded."""
        check_keys = partial(recheck_keys, self.warehouse)
        conversion_report, key_report = run_concurrently(
            self.warehouse.spark, self._convert, check_keys
        )
        return conversion_report | key_report

    def _convert(self) -> dict:
        """Convert pending facts. Newly loaded ERP facts were already converted and counted."""
        if self.options.skip_rates:
            return {}
        converted_df = backfill_crc(self.warehouse).facts
        if not self.options.skip_erp:
            converted_df = converted_df.filter(f"source_system != '{ERP_SOURCE}'")
        return {"converted": converted_df.count()}

    def _has(self, table: str, path: str | None) -> bool:
        return (
            FileSystem(self.inputs.spark, path).exists(path)
            if path
            else table in self.inputs
        )

    def _rates(self) -> dict:
        path = self.options.rate_path
        if not self._has("fx_rates", path):
            log.warning("Skipping the rate load: %s is missing", path or "fx_rates")
            return {}
        if path:
            files_df = read_files(self.inputs.spark, path)
            return calendar.load_rate_files(
                self.warehouse, files_df, self.options.sheet
            )[1]
        return calendar.load_rate_cells(self.warehouse, self.inputs["fx_rates"])

    @cached_property
    def _entries(self) -> DataFrame:
        if path := self.options.json_path:
            return read_entries(read_files(self.inputs.spark, path, as_text=True))
        return read_entries(self.inputs["monthly_sales_files"])
