"""Exact deduplication with stateful streaming, using only built-in Spark functions.

Texts are duplicates if they match after removing ASCII whitespace. Each group keeps the text with
the most code points, breaking ties by smallest id (nulls last), then by file and row index.

Each incoming row is hashed once and logged as an occurrence: its digest, id and row location.
A second stream tracks the best occurrence per digest in RocksDB, with no state expiry, and emits
the digests seen more than once. Only those rows are re-read and compared byte for byte, so a hash
collision cannot merge different texts, and no text is ever held in the state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    length,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from tallystar.llm.documents import WHITESPACE_PATTERN, text
from tallystar.operators.frames import (
    materialize,
    materialize_with_count,
    prepare_skew_join,
)
from tallystar.session import overriding, new_scratch_path
from tallystar.streaming.sink import catch_up, build_stream_writer
from tallystar.warehouse.table import Table

# Maximum number of row-selection bitmasks to broadcast. Each mask covers 64 rows.
MAX_BROADCAST_MASKS = 500_000

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# Fields are in priority order, so the minimum occurrence is the row to keep.
_OCCURRENCE_SCHEMA = "struct<brevity: int, nameless: boolean, doc_id: long, file: string, row_index: long>"
_ROW_LOCATION_COLUMNS = ["file", "row_index"]


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


class DedupStream:
    """Incrementally deduplicates the Parquet files in `source`, storing state under `folder`.

    Source files must be immutable. Null, empty and blank texts are treated as equal. Texts are
    compared in full regardless of length. Of fully identical rows, exactly one is kept. Other
    columns are ignored, whatever their names. Empty files produce no decisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder
        self._digest = digest
        self._schema = spark.read.parquet(source).schema
        self._hits = Table(
            spark,
            f"{folder}/hits",
            {"digest": "binary", "keeper": _OCCURRENCE_SCHEMA, "copies": "long"},
        )

    def catch_up(self, files_per_batch: int | None = None) -> DedupStream:
        """Process files added since the last call, resuming from the checkpoint after a crash."""
        reader = self.spark.readStream.schema(self._schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        parent, _, name = self.source.rpartition("/")
        incoming = _with_row_location(reader.parquet(f"{parent}/{{{name}}}"))
        occurrences = incoming.select(
            self._digest(_normalized_content()).alias("digest"),
            _occurrence_struct().alias("sighting"),
        )
        catch_up(
            occurrences.writeStream.format("parquet").options(
                path=f"{self.folder}/sightings",
                checkpointLocation=f"{self.folder}/arrivals",
            )
        )

        def append_duplicates(batch_df: DataFrame, batch_id: int) -> None:
            self._hits.append(batch_df.filter("copies > 1"), batch_id=batch_id)

        state = _aggregate_duplicates(self._sightings(self.spark.readStream), "digest")
        with overriding(self.spark, _ROCKSDB_STATE_CONF):
            catch_up(
                build_stream_writer(state, self._hits, append_duplicates, mode="update")
            )
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and location per ingested row."""
        by_digest = self._hits.read().groupBy("digest")
        duplicate_digests = materialize(
            by_digest.agg(
                F.min("keeper").alias("keeper"), F.max("copies").alias("copies")
            )
        )
        occurrences = self._sightings(self.spark.read)
        unique_rows = occurrences.join(
            duplicate_digests, "digest", "left_anti"
        ).selectExpr("*", "sighting AS keeper", "1L AS copies")
        return unique_rows.unionByName(
            self._verified(occurrences.join(duplicate_digests, "digest"))
        ).selectExpr(
            "sighting.doc_id",
            "keeper.doc_id AS keep_id",
            "copies AS group_size",
            "sighting = keeper AS kept",
            "digest",
            "sighting.file",
            "sighting.row_index",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated rows with the source schema."""
        return self._fetch(self.decisions().filter("kept")).select("document.*")

    def _sightings(self, reader) -> DataFrame:
        schema = f"digest binary, sighting {_OCCURRENCE_SCHEMA}"
        return reader.schema(schema).parquet(f"{self.folder}/sightings")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compare each candidate's bytes with the kept row's; regroup hash collisions by content."""
        candidates = materialize(
            candidates.select("*", "sighting.file", "sighting.row_index")
        )
        contents = self._fetch(candidates).select(
            *_ROW_LOCATION_COLUMNS, _normalized_content().alias("content")
        )
        candidates = materialize(
            candidates.join(contents, _ROW_LOCATION_COLUMNS).drop(
                *_ROW_LOCATION_COLUMNS
            )
        )
        canonical = candidates.filter("sighting = keeper").selectExpr(
            "digest", "content AS original"
        )
        compared, collision_count = materialize_with_count(
            candidates.join(canonical, "digest").selectExpr(
                "digest",
                "sighting",
                "keeper",
                "copies",
                "nullif(content, original) AS stray",
            ),
            "stray IS NOT NULL",
        )
        confirmed = compared.filter("stray IS NULL").drop("stray")
        if not collision_count:
            return confirmed
        collisions = compared.filter("stray IS NOT NULL").select(
            "digest", "sighting", "stray"
        )
        collisions_per_digest = prepare_skew_join(collisions.groupBy("digest").count())
        recounted = confirmed.join(collisions_per_digest, "digest", "left").selectExpr(
            "digest", "sighting", "keeper", "copies - coalesce(count, 0) AS copies"
        )
        regrouped = collisions.join(
            prepare_skew_join(_aggregate_duplicates(collisions, "stray")), "stray"
        ).drop("stray")
        return recounted.unionByName(regrouped)

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Read the source rows at `locations`, shuffling text only above the broadcast limit."""
        mask_index = expr("row_index DIV 64").alias("stretch")
        masks, mask_count = materialize_with_count(
            locations.groupBy("file", mask_index).agg(
                expr("bit_or(shiftleft(1L, int(row_index % 64))) AS mask")
            )
        )
        if mask_count <= MAX_BROADCAST_MASKS:
            masks = broadcast(masks)
        rows = _with_row_location(
            self.spark.read.schema(self._schema).parquet(self.source)
        )
        return (
            rows.select("*", mask_index)
            .join(masks, ["file", "stretch"])
            .filter("getbit(mask, int(row_index % 64)) = 1")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per group of equal texts, with all columns. Empty input returns no rows."""
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "dedup")
    source = _get_source_folder(docs)
    if source is None:
        source = f"{folder}/documents"
        docs.write.parquet(source)
    return DedupStream(spark, source, folder).catch_up().kept_documents()


def _get_source_folder(docs: DataFrame) -> str | None:
    """Return the source folder if `docs` is a plain scan of a whole Parquet folder, else None."""
    files = docs.inputFiles()
    folders = {file.rpartition("/")[0] for file in files}
    written_by_spark = all(
        "/part-" in file and file.endswith(".parquet") for file in files
    )
    if len(folders) != 1 or not written_by_spark or "%" in files[0]:
        return None
    (folder,) = folders
    scan = docs.sparkSession.read.parquet(folder)
    is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    matches_folder = scan.schema == docs.schema and set(scan.inputFiles()) == set(files)
    return folder if is_scan and matches_folder else None


def _with_row_location(scan: DataFrame) -> DataFrame:
    metadata = scan.metadataColumn("_metadata")
    return scan.select(
        col("doc_id").cast("long"),
        "text",
        struct("*").alias("document"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
    )


def _normalized_content() -> Column:
    return regexp_replace(text(), WHITESPACE_PATTERN, "").cast("binary")


def _occurrence_struct() -> Column:
    return struct(
        (-length(text())).alias("brevity"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        *_ROW_LOCATION_COLUMNS,
    )


def _aggregate_duplicates(occurrences: DataFrame, key: str) -> DataFrame:
    return occurrences.groupBy(key).agg(
        F.min("sighting").alias("keeper"), count("*").alias("copies")
    )
