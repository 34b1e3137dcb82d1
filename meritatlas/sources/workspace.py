"""Access to a job's input tables, caches and outputs."""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritatlas.functions.owners import UNKNOWN
from meritatlas.operators.frames import union_all
from meritatlas.scratch import materialize, new_scratch_path, write_table
from meritatlas.sources import filesystem
from meritatlas.sources.result_files import parquet_writer
from meritatlas.sources.statistics_files import read_lines, read_school_results
from meritatlas.sources.streamed import (
    ADDRESSES,
    JOBS_BY_TABLE,
    StreamedTables,
    StreamTable,
)
from meritatlas.sources.tables import (
    LANDING_TABLES,
    SCHEMAS,
    source_file_metadata,
    empty_dataframe,
    table_path,
)
from meritatlas.sources.versions import VersionedTable, VersionStore, Writer

log = logging.getLogger(__name__)


class Cache(VersionedTable):
    """The address or coordinate cache. Saved entries are final, including failed lookups."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        key: str,
        stream_table: StreamTable | None = None,
    ) -> None:
        super().__init__(
            workspace.spark,
            f"{workspace.work_dir}/{name}",
            SCHEMAS[name],
            table_path(workspace.data_dir, name),
        )
        self.key = key
        self._space = workspace
        self._streamed = stream_table
        self._unsettled = workspace.output(f"unsettled/{name}")

    def read(self) -> DataFrame:
        """Read the saved entries, plus entries from streaming jobs for keys that are not yet saved."""
        saved_df = self.saved()
        stores = self._space.streams_keeping(self._streamed) if self._streamed else []
        if not stores:
            return saved_df
        streamed_df = self._streamed.merge(
            union_all(store.unmerged(self._streamed) for store in stores)
        )
        return saved_df.unionByName(
            streamed_df.select(*saved_df.columns).join(saved_df, self.key, "left_anti")
        )

    def saved(self) -> DataFrame:
        """Read the last saved version, falling back to the data directory's table, then to an empty DataFrame."""
        return super().read()

    def extend(self, rows: DataFrame) -> DataFrame:
        """Append new entries, skipping unresolved keys, and return all input rows read back from storage."""
        if not self._unsettled.current():
            return super().extend(rows)
        rows = materialize(rows)
        super().extend(rows.join(self._unsettled_keys(), self.key, "left_anti"))
        return rows

    def note_lookups(self, requested_df: DataFrame, unsettled: DataFrame) -> None:
        """Record which requested keys are unresolved: they have no final response and must not be cached yet."""
        unresolved_keys = (
            self._unsettled_keys()
            .subtract(requested_df.select(self.key))
            .union(unsettled.select(self.key))
        )
        self._unsettled.publish({"keys": parquet_writer(unresolved_keys.distinct())})

    def _unsettled_keys(self) -> DataFrame:
        return self._unsettled.read_part("keys", f"{self.key} string")


class Workspace:
    """A read-only data directory and a work directory for saved caches, landed responses and results.

    Jobs that share a work directory resume from each other's state. Without one, a job starts from the data
    directory alone and writes to a new directory in the cluster's shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        self.opened_at = time.monotonic()
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or new_scratch_path(spark, "work")
        self.address_cache = Cache(self, "address_cache", "school_id", ADDRESSES)
        self.coord_cache = Cache(self, "coord_cache", "cache_key")

    def table(self, name: str, written_since: Column | None = None) -> DataFrame:
        """Read an input table, including any rows landed for it in the work directory.

        If ``written_since`` is set, files modified before that timestamp are not opened.
        """
        source_paths, landed_paths = self._paths(name)
        scans = [
            self.spark.read.schema(SCHEMAS[name]).parquet(*paths)
            for paths in (source_paths, landed_paths)
            if paths
        ]
        if written_since is not None:
            scans = [
                scan.filter(F.col("_metadata.file_modification_time") >= written_since)
                for scan in scans
            ]
        return union_all(scans)

    def files_of(self, name: str) -> DataFrame:
        """List the files that ``table`` would currently read as ``FILE_SCHEMA`` rows, without opening them."""
        source_paths, landed_paths = self._paths(name)
        files = self.spark.read.load(
            source_paths + landed_paths, "binaryFile", recursiveFileLookup=True
        )
        return files.select(source_file_metadata()).select("file.*")

    def table_or_empty(self, name: str) -> DataFrame:
        """Like ``table``, but return an empty DataFrame if the table does not exist yet."""
        table_exists = self.landing(name).current() or filesystem.exists(
            self.spark, table_path(self.data_dir, name)
        )
        return (
            self.table(name)
            if table_exists
            else empty_dataframe(self.spark, SCHEMAS[name])
        )

    def stream(
        self, name: str, files_per_batch: int, *extra_columns: Column
    ) -> DataFrame:
        """Read an input table as a file stream."""
        # A plain path must be a directory; a glob can also match a single file, or nothing yet.
        patterns = [table_path(self.data_dir, f"{{{name}}}")]
        if name in LANDING_TABLES:
            patterns.append(f"{self.landing(name).folder}/v*/part-*")
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return union_all(
            reader.parquet(pattern).select("*", *extra_columns) for pattern in patterns
        )

    def streams_keeping(self, table: StreamTable) -> list[StreamedTables]:
        """Return the stores of the streaming jobs that maintain ``table`` and have run in this work directory."""
        return [
            store
            for job in JOBS_BY_TABLE[table]
            if (store := StreamedTables(self.output(job))).batches
        ]

    def results(self, statistics: str | None = None) -> DataFrame:
        """Read this year's results from the semicolon-delimited file ``statistics`` if set, or from the table."""
        if statistics:
            return read_school_results(self.spark, statistics)
        df = self.spark.read.parquet(table_path(self.data_dir, "school_results"))
        return (
            df
            if "owner_type" in df.columns
            else df.withColumn("owner_type", F.lit(UNKNOWN))
        )

    def export_lines(self, exports_dir: str | None = None) -> DataFrame:
        """Read raw export lines from the files in ``exports_dir`` if set, or from the ``stat_lines`` table."""
        return (
            read_lines(self.spark, exports_dir)
            if exports_dir
            else self.table("stat_lines")
        )

    def caches(self) -> tuple[DataFrame, DataFrame]:
        """Read the address cache and the coordinate cache."""
        return self.address_cache.read(), self.coord_cache.read()

    def landing(self, name: str) -> VersionStore:
        """Return the version store for an input table's landed batches."""
        return self.output(f"landed/{name}")

    def output(self, name: str) -> VersionStore:
        """Return the version store for an output."""
        return VersionStore(self.spark, f"{self.work_dir}/{name}")

    def publish(self, name: str, **writers: Writer) -> str:
        """Atomically replace an output with the named parts and return the new version's path."""
        path = self.output(name).publish(writers)
        log.info("Wrote %s to %s", ", ".join(writers), path)
        return path

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an output with a single Parquet table and return it read back from storage."""
        with self.output(name).writing() as path:
            written_df = write_table(df, path)
        log.info("Wrote %s", path)
        return written_df

    def _paths(self, name: str) -> tuple[list[str], list[str]]:
        """Return a table's source and landed paths. The source is optional once a batch has landed."""
        source_path = table_path(self.data_dir, name)
        landed_paths = list(self.landing(name).complete().values())
        return (
            [source_path]
            if not landed_paths or filesystem.exists(self.spark, source_path)
            else []
        ), landed_paths
