"""Access to raw input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.schemas import CREDIT_LINKS_SCHEMA, INPUT_TABLES, to_ddl
from tallystar.session import apply_defaults
from tallystar.sources.files import FileSystem


class Inputs:
    """The `schemas.INPUT_TABLES`, passed as DataFrames or read from `<folder>/<name>.parquet`."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = apply_defaults(spark)
        self.folder = folder
        self._frames = tables

    def __contains__(self, name: str) -> bool:
        if name in self._frames or self.folder is None:
            return name in self._frames
        return FileSystem(self.spark, self.folder).exists(self._path(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def replace(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self.folder, **(self._frames | overrides))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's Parquet files from the input folder as a stream, oldest first."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single-file table if its path is a glob.
        return reader.parquet(self._path(f"{{{name}}}"))

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"No input table {name} was given")
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        columns = dict(INPUT_TABLES[name])
        if name == "erp_credit_lines":
            for missing_column in set(CREDIT_LINKS_SCHEMA) - set(
                self.spark.read.parquet(self._path(name)).columns
            ):
                del columns[missing_column]
        return self.spark.read.schema(to_ddl(columns)).parquet(self._path(name))
