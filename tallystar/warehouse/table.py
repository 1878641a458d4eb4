"""Write-audit-publish for plain Parquet tables.

Overwriting a Parquet folder deletes before it writes, so a failed job would lose data and a
reader could see a partial load. Instead, Spark always writes to new folders. A versioned JSON
manifest then lists the folders that make up the table, and no change is visible until it exists.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.text import literal
from tallystar.operators.frames import (
    conform_to_schema,
    create_literal_df,
    observe_metrics,
)
from tallystar.schemas import Columns, to_ddl
from tallystar.session import new_scratch_path
from tallystar.sources.files import FileSystem

_COMPRESSION = "zstd"


class Journal:
    """An append-only log of small JSON files, where the latest entry holds the current state."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self._folder = folder
        self._last_seen: str | None = None

    def latest(self) -> dict[str, Any]:
        """Return the latest entry.

        Only the first call lists the folder; later calls probe for newer versions.
        """
        text = (
            self._last_seen or self._files.read_last(f"{self._folder}/*.json") or "{}"
        )
        while text:
            self._last_seen, entry = text, json.loads(text)
            text = self._files.read_last(self._path(entry.get("version", 0) + 1))
        return entry

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def record(self, **changes: Any) -> None:
        """Merge `changes` into the latest entry and append the result as a new version."""
        entry = self.latest() | changes
        entry["version"] = entry.get("version", 0) + 1
        self._files.create(
            self._path(entry["version"]),
            json.dumps(entry, indent=1),
            draft=f"{self._folder}/{uuid.uuid4().hex}.draft",
        )


class Table:
    """A Parquet table stored under `path`. It reads as empty until it is first published.

    If `catalog_name` is registered, its location is kept in sync with the published folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.columns = columns
        self.catalog_name = catalog_name
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self._journal = Journal(self._files, f"{self.path}/_journal")
        self._written: set[str] = set()
        self._superseded: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, label: str, columns: Columns) -> Table:
        """Create an empty table in shared scratch space."""
        return cls(spark, new_scratch_path(spark, label), columns)

    def folders(self) -> list[str]:
        """Return the published folders, relative to the table's path."""
        return self.note("folders", [])

    def note(self, key: str, default: Any = None) -> Any:
        """Return a value from the latest commit metadata."""
        return self._journal.latest().get(key, default)

    def read(
        self, folders: Sequence[str] | None = None, columns: Columns | None = None
    ) -> DataFrame:
        """Read a snapshot of the published data, or of `folders`, unaffected by later commits."""
        paths = [
            f"{self.path}/{name}"
            for name in (self.folders() if folders is None else folders)
        ]
        if not paths:
            return create_literal_df(self.spark, [], columns or self.columns)
        reader = self.spark.read.schema(to_ddl(columns or self.columns))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def stage(self, rows: DataFrame) -> list[str]:
        """Write rows to a new folder that is not visible to readers until published."""
        folder = uuid.uuid4().hex[:12]
        writer = conform_to_schema(rows, self.columns).write.option(
            "compression", _COMPRESSION
        )
        writer.parquet(f"{self.path}/{folder}")
        self._written.add(folder)
        return [folder]

    def stage_parts(self, rows: DataFrame) -> list[str]:
        """Stage rows partitioned by `part`, without conforming them to the table schema."""
        folder = uuid.uuid4().hex[:12]
        writer = rows.write.partitionBy("part").option("compression", _COMPRESSION)
        writer.parquet(f"{self.path}/{folder}")
        partitions = [
            f"{folder}/{name}"
            for name in self._files.names(f"{self.path}/{folder}/part=*")
        ]
        self._written.update(partitions)
        return partitions

    def publish(self, folders: Sequence[str], **metadata: Any) -> None:
        """Atomically commit `folders` as the table's full contents."""
        self._journal.record(folders=list(folders), **metadata)
        self._superseded = self._written - set(folders)
        if self._is_registered():
            self._point_catalog()

    def expire(self) -> None:
        """Delete the folders that this instance wrote and that its last commit excluded.

        Existing DataFrames may still reference them, so this never runs automatically. Folders
        written by other runs are never deleted.
        """
        for folder in self._superseded - set(self.folders()):
            self._files.remove_folder(f"{self.path}/{folder}")
            self._written.discard(folder)
        self._superseded = set()

    def swap(
        self, old_folders: Sequence[str], new_folders: Sequence[str], **metadata: Any
    ) -> None:
        """Publish `new_folders` in place of `old_folders`, keeping all others."""
        self.publish(
            [
                *(name for name in self.folders() if name not in old_folders),
                *new_folders,
            ],
            **metadata,
        )

    def replace(self, rows: DataFrame, **metadata: Any) -> int:
        """Overwrite the table with `rows` and return the number of rows written."""
        return self._write(rows, self.folders(), metadata)

    def append(self, rows: DataFrame, **metadata: Any) -> int:
        """Append `rows` to the table and return the number of rows written."""
        return self._write(rows, [], metadata)

    def _write(
        self, rows: DataFrame, old_folders: Sequence[str], metadata: dict[str, Any]
    ) -> int:
        rows, observation = observe_metrics(rows, rows="count(*)")
        staged = self.stage(rows)
        row_count = observation.get["rows"]
        if row_count or old_folders or metadata:
            self.swap(old_folders, staged if row_count else [], **metadata)
        return row_count

    def register(self) -> None:
        """Register the table in the catalog as an external table."""
        if self._is_registered():
            self._point_catalog()
        else:
            self.spark.sql(
                f"CREATE TABLE {self.catalog_name} ({to_ddl(self.columns)})"
                f" USING parquet LOCATION {literal(self._location())}"
            )

    def unregister(self) -> None:
        """Drop the table from the catalog. It is external, so its data files are preserved."""
        if self._is_registered():
            self.spark.sql(f"DROP TABLE {self.catalog_name}")

    def _is_registered(self) -> bool:
        catalog = self.spark.catalog
        if not (self.catalog_name and catalog.tableExists(self.catalog_name)):
            return False
        if catalog.getTable(self.catalog_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.catalog_name} exists, but is not a table of this warehouse"
            )
        return True

    def _point_catalog(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.catalog_name} SET LOCATION {literal(self._location())}"
        )

    def _location(self) -> str:
        """Return one path or glob covering all published folders, so catalog updates are atomic."""
        folders = self.folders()
        if not folders:
            folders = ["empty"]
            self._files.make_folder(f"{self.path}/empty")
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        return f"{self.path}/{pattern}"


def part_of(folder: str) -> str:
    """Extract the `part` partition value from a folder path returned by `Table.stage_parts`."""
    return folder.rpartition("part=")[2]
