"""Read access to tables maintained by streaming jobs. Each micro-batch writes one version, numbered by batch ID."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from meritatlas.operators.keyed import get_latest_per_key
from meritatlas.sources.tables import (
    ANSWER_SCHEMA,
    CALL_ORDER,
    FETCH_ORDER,
    FILE_SCHEMA,
    empty_dataframe,
)
from meritatlas.sources.versions import VersionStore

# Number of parts of a large table that are merged in each compaction.
FAN_IN = 16


@dataclass(frozen=True, eq=False)
class StreamTable:
    """A table maintained by a streaming job.

    ``merge`` combines stored and incoming rows, and must give the same result regardless of how they are batched.
    Every batch rewrites the table unless ``large`` is set. In that case, each batch writes only its own rows as a
    part, and parts are merged on read. Tiered compaction merges ``FAN_IN`` parts of one tier into one part of the
    next, which keeps write amplification low for long-running streams. If ``replaced`` is set, each batch overwrites
    the stored rows.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    large: bool = False
    replaced: bool = False
    start: DataFrame | None = None

    def first_batch_in(self, batch_id: int) -> int:
        """Return the ID of the earliest batch included in the part written by ``batch_id``."""
        if not self.large:
            return 0
        num_batches = 1
        while (batch_id + 1) % (num_batches * FAN_IN) == 0:
            num_batches *= FAN_IN
        return batch_id + 1 - num_batches


# Streaming outputs consumed by batch jobs: the address from each uncached school's latest page, the latest geocoder
# response for each query, and the call log files that those responses already cover.
ADDRESSES = StreamTable(
    "addresses",
    "school_id string, address string, fetch_id bigint, fetched_at timestamp",
    lambda entries: get_latest_per_key(entries, ["school_id"], FETCH_ORDER),
    large=True,
)
ANSWERS = StreamTable(
    "answers",
    ANSWER_SCHEMA,
    lambda responses: get_latest_per_key(
        responses, ["query_text", "provider"], CALL_ORDER
    ).select(*responses.columns),
    large=True,
)
CALL_FILES = StreamTable(
    "files", FILE_SCHEMA, lambda files: files.distinct(), large=True
)
JOBS_BY_TABLE = {
    ADDRESSES: ("stream_address_cache", "stream_live_map"),
    ANSWERS: ("stream_gazetteer", "stream_live_map"),
}


class StreamedTables:
    """A snapshot of one streaming job's tables, covering the batches completed so far."""

    def __init__(self, versions: VersionStore) -> None:
        self.spark = versions.spark
        self.versions = versions
        self.batches = versions.complete()

    def read(self, table: StreamTable) -> DataFrame:
        """Read the table as of the last completed batch."""
        df = self.unmerged(table)
        return table.merge(df) if len(self._paths(table, since=0)) > 1 else df

    def unmerged(self, table: StreamTable) -> DataFrame:
        """Read all parts without merging, including superseded rows, for callers that need only some keys."""
        if paths := self._paths(table, since=0):
            return self.spark.read.schema(table.schema).parquet(*paths)
        return (
            empty_dataframe(self.spark, table.schema)
            if table.start is None
            else table.start
        )

    def _paths(self, table: StreamTable, since: int) -> list[str]:
        """Return the paths of the parts that cover the table's rows from batch ``since`` onward."""
        paths = []
        batch_id = max(self.batches, default=-1)
        while batch_id >= since:
            paths.append(f"{self.batches[batch_id]}/{table.name}")
            batch_id = table.first_batch_in(batch_id) - 1
        return paths
