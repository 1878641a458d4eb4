"""Helpers for accessing any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A thin wrapper for metadata operations on the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Recursively delete a directory. Only use on directories this run created and named."""
        self._files.delete(self._path(path), True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def exists(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file in sort order matching a glob, or None if none match.

        The file is read into memory, so it must be small.
        """
        matches = self._matches(pattern)
        if len(matches) == 0:
            return None
        stream = self._files.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str, draft: str) -> None:
        """Stage a small file at `draft`, then rename it to `path`, which must not exist."""
        stream = self._files.create(self._path(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(
            self._path(draft), self._path(path)
        ):
            raise FileExistsError(path)


def read_files(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read one row per file under a path or glob, using the schema of the source file tables.

    `file_id` is a hash of the file's path, and `received_at` is its modification time.
    """
    content_expr = "try_validate_utf8(string(content))" if as_text else "content"
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .selectExpr(
            "xxhash64(path) AS file_id",
            "substring_index(path, '/', -1) AS file_name",
            "convert_timezone('UTC', modificationTime) AS received_at",
            f"{content_expr} AS content",
        )
    )
