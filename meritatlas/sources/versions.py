"""Versioned outputs with atomic commits.

Nothing is overwritten. Each write goes to a new numbered directory and is committed by writing a marker file, so an
interrupted write leaves the previous version readable. Assumes a single writer per output.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from meritatlas.concurrency import run_concurrently
from meritatlas.operators.frames import union_all
from meritatlas.scratch import write_table
from meritatlas.sources import filesystem
from meritatlas.sources.tables import empty_dataframe

COMMIT_MARKER = "_COMPLETE"
MANIFEST_FILE = "_PIECES"
MOST_PIECES = 16

Writer = Callable[[str], object]


class VersionStore:
    """Manages the numbered versions of an output in one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def complete(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number, oldest first."""
        paths = map(
            posixpath.dirname,
            filesystem.glob_paths(self.spark, f"{self.folder}/v*/{COMMIT_MARKER}"),
        )
        return dict(
            sorted(
                (int(posixpath.basename(path)[1:].split("-")[0]), path)
                for path in paths
            )
        )

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        return next(reversed(self.complete().values()), None)

    def read_part(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet part of the latest committed version, or return an empty DataFrame if no version exists."""
        path = self.current()
        return (
            self.spark.read.schema(schema).parquet(f"{path}/{name}")
            if path
            else empty_dataframe(self.spark, schema)
        )

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        if version is None:
            version = max(self.complete(), default=0) + 1
        path = f"{self.folder}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        yield path
        filesystem.write_text(self.spark, f"{path}/{COMMIT_MARKER}", "")

    def publish(self, writers: Mapping[str, Writer], version: int | None = None) -> str:
        """Write the named parts concurrently as one version and return its path."""
        with self.writing(version) as path:
            run_concurrently(
                self.spark,
                *(
                    partial(writer, f"{path}/{name}")
                    for name, writer in writers.items()
                ),
            )
        return path


class VersionedTable:
    """A versioned Parquet table, seeded from the path ``given``, or initially empty if there is no seed table.

    Each version has a manifest of the table's data directories, including the seed table, so appends never rewrite
    the whole table. An instance sees the snapshot it first loaded plus its own changes, regardless of later commits
    by other jobs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, given: str | None = None
    ) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, folder)
        self.schema = schema
        self.given = given
        self.base: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read the columns in the table schema. Any other stored columns are change metadata."""
        given = [data_path for data_path in self._pieces if urlsplit(data_path).scheme]
        saved_paths = [
            f"{self.versions.folder}/{data_path}"
            for data_path in self._pieces
            if data_path not in given
        ]
        scans = [
            self.spark.read.schema(self.schema).parquet(*paths)
            for paths in (given, saved_paths)
            if paths
        ]
        return union_all(scans) if scans else empty_dataframe(self.spark, self.schema)

    def save(self, rows: DataFrame) -> DataFrame:
        """Replace the table with ``rows`` and return them read back from storage."""
        return self._commit([], {"whole": rows})

    def extend(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return them read back from storage.

        Once the table has ``MOST_PIECES`` directories, all but the first are compacted into one.
        """
        if len(self._pieces) < MOST_PIECES:
            return self._commit(self._pieces, {"added": rows})
        appended_paths = (
            f"{self.versions.folder}/{data_path}" for data_path in self._pieces[1:]
        )
        compacted_df = self.spark.read.schema(self.schema).parquet(*appended_paths)
        return self._commit(self._pieces[:1], {"merged": compacted_df, "added": rows})

    def overlay(self, base: DataFrame, rows: DataFrame) -> None:
        """Replace the table with ``base`` plus ``rows``. A base reused from the previous call is not rewritten."""
        is_base_stored = base is self.base
        self._commit(
            self._pieces[:is_base_stored],
            {"added": rows} if is_base_stored else {"whole": base, "added": rows},
        )
        self.base = base

    @cached_property
    def _pieces(self) -> list[str]:
        """The manifest entries: a full URI for the seed table and table-relative paths for saved directories."""
        if version_path := self.versions.current():
            return filesystem.read_text(
                self.spark, f"{version_path}/{MANIFEST_FILE}"
            ).splitlines()
        return filesystem.glob_paths(self.spark, self.given) if self.given else []

    def _commit(self, kept: list[str], new_parts: Mapping[str, DataFrame]) -> DataFrame:
        """Commit the ``kept`` directories and ``new_parts`` as a version, and return the last new part from storage."""
        with self.versions.writing() as path:
            write_tasks = (
                partial(write_table, rows, f"{path}/{name}")
                for name, rows in new_parts.items()
            )
            written_dfs = run_concurrently(self.spark, *write_tasks)
            manifest_entries = kept + [
                f"{posixpath.basename(path)}/{name}" for name in new_parts
            ]
            filesystem.write_text(
                self.spark,
                f"{path}/{MANIFEST_FILE}",
                "\n".join(manifest_entries) + "\n",
            )
        self._pieces = manifest_entries
        return written_dfs[-1]
