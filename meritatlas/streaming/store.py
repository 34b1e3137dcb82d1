"""Write a stream to Parquet tables with exactly-once semantics.

A micro-batch's updates to all of a job's tables are published as one version, numbered by batch id. Spark may replay
a batch after a restart: it is skipped if its version is already complete, and partial output is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meritatlas.functions.clock import micros_to_timestamp
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import prefilter_if_few_keys
from meritatlas.scratch import discarding_steps, materialize_with_metrics
from meritatlas.sources.result_files import parquet_writer
from meritatlas.sources.streamed import StreamedTables, StreamTable
from meritatlas.sources.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process all available data, or run at interval ``every`` (e.g. ``"1 minute"``) until stopped."""

    files_per_batch: int = 1_000
    every: str | None = None

    def read(
        self, workspace: Workspace, table: str, *extra_columns: Column
    ) -> DataFrame:
        """Read an input table as a stream, including the rows that the live jobs write for it."""
        return workspace.stream(table, self.files_per_batch, *extra_columns)

    def run(self, writer: DataStreamWriter, checkpoint_root: str) -> None:
        """Start a streaming query that checkpoints under ``checkpoint_root``, and wait for it to terminate."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{checkpoint_root}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


class StreamStore(StreamedTables):
    """Read and write access to a streaming job's own tables."""

    def __init__(self, workspace: Workspace, job: str) -> None:
        super().__init__(workspace.output(job))

    def run(
        self,
        stream: DataFrame,
        trigger_config: Pace,
        build_updates: Callable[[DataFrame], Mapping[StreamTable, DataFrame]],
        afterwards: Callable[[], object] = lambda: None,
    ) -> None:
        """Run the stream. ``build_updates`` maps each micro-batch to the incoming rows for every table of the job."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id in self.batches:
                return
            with discarding_steps(self.spark):
                parts = {
                    table.name: self._part(table, df, batch_id)
                    for table, df in build_updates(batch).items()
                }
                writers = {name: parquet_writer(df) for name, df in parts.items()}
                self.batches[batch_id] = self.versions.publish(writers, batch_id)
                afterwards()

        trigger_config.run(
            stream.writeStream.foreachBatch(process_batch), self.versions.folder
        )

    def first_arrivals(
        self, df: DataFrame, seen: StreamTable, key: str, time_column: str
    ) -> DataFrame:
        """Deduplicate the rows and drop those whose ``key`` an earlier batch added to ``seen``.

        Duplicates have the same ``time_column`` value, so only that time range of ``seen`` is read. Unlike Spark's
        streaming deduplication, this collapses duplicates before the shuffle and keeps no old keys on the executors.
        """
        micros = F.unix_micros(time_column)
        deduplicated, (min_micros, max_micros, row_count) = materialize_with_metrics(
            df.distinct(),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
            F.count("*").alias("size"),
        )
        seen_in_range = self.read(seen).filter(
            F.col(time_column).between(
                micros_to_timestamp(min_micros), micros_to_timestamp(max_micros)
            )
        )
        return deduplicated.join(
            prefilter_if_few_keys(
                seen_in_range, key, deduplicated.select(key), row_count
            ),
            key,
            "left_anti",
        )

    def _part(self, table: StreamTable, df: DataFrame, batch_id: int) -> DataFrame:
        """Build the rows that batch ``batch_id`` writes for a table."""
        columns = StructType.fromDDL(table.schema).names
        sources = [df.select(*columns)]
        if table.start is not None and not self.batches and not table.replaced:
            sources.append(table.start)
        if not table.replaced and (
            paths := self._paths(table, since=table.first_batch_in(batch_id))
        ):
            sources.append(self.spark.read.schema(table.schema).parquet(*paths))
        return table.merge(union_all(sources)).select(*columns)
