"""Access, seed and reset a warehouse's tables and publish its reporting view."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.functions.text import literal
from tallystar.operators.conversion import FINAL_CRC
from tallystar.operators.facts import with_business_keys
from tallystar.operators.frames import create_literal_df
from tallystar.operators.members import build_code_lookup
from tallystar.schemas import (
    CURRENCY,
    CUSTOMER,
    DIMENSIONS,
    QUARANTINED_SALES_SCHEMA,
    REJECTED_FILES_SCHEMA,
    REJECTED_MEMBERS_SCHEMA,
    STAR_TABLES,
    Dimension,
)
from tallystar.session import apply_defaults, run_concurrently, new_scratch_path
from tallystar.sources.files import FileSystem
from tallystar.warehouse.table import Journal, Table

VIEW_NAME = "fact_sales_crc"

# Records rejected by the latest load of each type, with their rejection reasons.
REJECT_TABLES = {
    "quarantined_sales": QUARANTINED_SALES_SCHEMA,
    "rejected_sales_files": REJECTED_FILES_SCHEMA,
    "rejected_rate_files": REJECTED_FILES_SCHEMA,
    **{
        f"rejected_{dimension.table}": REJECTED_MEMBERS_SCHEMA
        for dimension in DIMENSIONS
    },
}

_TABLE_SCHEMAS = {**STAR_TABLES, **REJECT_TABLES}


class Warehouse:
    """A star schema stored under `path`, which may not exist yet.

    All state is stored in that directory. `publish_view` also registers the star schema in the
    catalog under `database` for SQL access.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = apply_defaults(spark)
        fs = FileSystem(spark, path)
        self.path = fs.absolute(path)
        self.database = (
            database or f"sales_{hashlib.sha256(self.path.encode()).hexdigest()[:12]}"
        )
        self.progress = Journal(fs, f"{self.path}/_progress")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            catalog_name = f"{self.database}.{name}" if name in STAR_TABLES else None
            self._tables[name] = Table(
                self.spark, f"{self.path}/{name}", _TABLE_SCHEMAS[name], catalog_name
            )
        return self._tables[name]

    def members(self, dimension: Dimension) -> DataFrame:
        return self[dimension.table].read()

    def calendar(self) -> DataFrame:
        return self["dim_time"].read()

    def facts(self) -> DataFrame:
        return self["fact_sales"].read()

    def coded_facts(self) -> DataFrame:
        """Return the stored facts with normalised business keys in place of surrogate keys."""
        return with_business_keys(self.facts(), self.members)

    def view(self) -> DataFrame:
        """Return the published view: facts with a matching calendar date and `total_crc_final`."""
        return self.spark.table(f"{self.database}.{VIEW_NAME}")

    def publish_view(self) -> None:
        """Register the star schema tables and view in the catalog. They reflect all later loads."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database}"
            f" LOCATION {literal(f'{self.path}/_catalog')}"
        )
        for name in STAR_TABLES:
            self[name].register()
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {self.database}.{VIEW_NAME} AS
                SELECT /*+ BROADCAST(calendar) */ fact.*, {FINAL_CRC} AS total_crc_final
                FROM {self.database}.fact_sales AS fact
                JOIN {self.database}.dim_time AS calendar ON calendar.id_date = fact.id_date"""
        )

    def stored_codes(self, dimension: Dimension, *codes: str) -> set[str]:
        """Return the given normalised codes that exist in a dimension. Intended for short lists."""
        if not codes:
            return set()
        lookup_df = build_code_lookup(self.members(dimension), dimension)
        return {
            code
            for (code,) in lookup_df.filter(
                col(dimension.member).isin(*codes)
            ).collect()
        }

    def ensure_fixed_members(self, dimension: Dimension) -> None:
        """Insert any fixed members whose code is missing from the dimension."""
        existing_codes = self.stored_codes(
            dimension, *(code for _, code, *_ in dimension.fixed)
        )
        if missing := [
            member for member in dimension.fixed if member[1] not in existing_codes
        ]:
            self[dimension.table].append(
                create_literal_df(self.spark, missing, dimension.columns)
            )

    def seed(self) -> None:
        """Seed the currency and customer dimensions with the members every warehouse requires."""
        jobs = (
            partial(self.ensure_fixed_members, dimension)
            for dimension in (CURRENCY, CUSTOMER)
        )
        run_concurrently(self.spark, *jobs)

    def expire(self) -> None:
        """Delete superseded data written through this instance; see `Table.expire`."""
        for table in self._tables.values():
            table.expire()

    def reset(self) -> None:
        """Drop and recreate the tables and the view, leaving only the seed rows.

        Facts are cleared before dimensions, so an interrupted reset leaves no orphaned facts. The
        old files are no longer read, but are not deleted.
        """
        if self.spark.catalog.databaseExists(self.database):
            for name in STAR_TABLES:
                self[name].unregister()
            self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{VIEW_NAME}")
        self.progress.record(finished=[])
        for name in reversed(_TABLE_SCHEMAS):
            if self[name].folders():
                self[name].publish([])
        self.seed()
        self.publish_view()
